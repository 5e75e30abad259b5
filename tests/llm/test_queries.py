"""Test the built-in queries and the corpus pipeline on the sample tables."""

import html
import re
import shutil
import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from corpusmill.llm import queries, queries_sql
from corpusmill.workspace import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, collect_kept_rows
from tests.support import assert_matches_sql, make_df, records

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.near_dedup, queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL),
        (queries.decontamination, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_license_scan(spark, sample_dir):
    result_df = queries.license_scan(spark, sample_dir)
    base_df = result_df.drop("labels", "score", "spans")
    assert_matches_sql(base_df, queries_sql.COMMON_LICENSE_NAMES_SQL, sample_dir)
    rows = result_df.collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in rows
    )
    assert any("cc-by-nc" in row.labels for row in rows)


def test_main_text_extracts_article_element(spark, sample_dir):
    expected = {}
    for page in records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in queries.main_text(spark, sample_dir).collect()
    } == expected


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in records(sample_dir, "documents")
    }
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_scores_generalize_without_label_leakage(spark, sample_dir, tmp_path):
    labels = records(sample_dir, "labels")
    scored_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scored_by_id) == len(records(sample_dir, "documents"))
    for quality in (0, 1):
        rows = [
            scored_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        is_correct = [row.predicted == quality for row in rows if row.held_out]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    shutil.copy(Path(sample_dir, "documents.parquet"), tmp_path)
    true_labels = {label["doc_id"]: label["quality"] for label in labels}
    flipped_labels = [
        (doc_id, quality ^ scored_by_id[doc_id].held_out, 0)
        for doc_id, quality in true_labels.items()
    ]
    make_df(spark, flipped_labels, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scored_by_id[row.doc_id].score)


def test_each_stage_removes_only_its_target_documents(spark, sample_dir, tmp_path):
    sample_docs = records(sample_dir, "documents")
    high_quality_ids = {
        label["doc_id"] for label in records(sample_dir, "labels") if label["quality"]
    }
    clean_texts = [
        doc["text"]
        for doc in sample_docs
        if doc["doc_id"] in high_quality_ids and len(doc["text"]) > 3_000
    ]
    # Inject synthetic cases. Reversing the word order preserves a text's style but none of its shingles.
    first, second, third = (
        " ".join(reversed(text.split())) for text in clean_texts[:30:10]
    )
    injected_docs = {
        -1: first,
        -2: first,
        -3: f"{second} and",
        -4: second,
        -5: f"{third[:900]} {records(sample_dir, 'benchmark')[0]['text']}",
        -6: prose(1, 80).upper().replace(" ", "!! "),
        -7: third,
    }
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    docs_df = documents(spark, [*rows, *injected_docs.items(), *EDGE_CASE_ROWS])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    remaining_ids = set(injected_docs)
    removed_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        kept_ids = {doc_id for doc_id, _ in collect_kept_rows(docs_df)}
        removed_per_stage.append(remaining_ids - kept_ids)
        remaining_ids &= kept_ids
    assert removed_per_stage == [{-6}, {-2}, {-3}, {-5}]

    for name in ("labels", "benchmark"):
        shutil.copy(Path(sample_dir, f"{name}.parquet"), tmp_path)
    sequences = corpus_pipeline.run(spark, str(tmp_path)).select("doc_ids").collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == kept_ids


def test_all_stages_handle_empty_input(spark, sample_dir):
    docs_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
    assert docs_df.count() == 0 and "token_ids" in docs_df.columns
