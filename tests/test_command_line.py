"""End-to-end tests that chain CLI commands into complete workflows.

The texts, the requests and the malformed record are synthetic test data.
"""

import json

import pyarrow.parquet as pq
import pytest

from corpusmill import cli, schemas
from corpusmill.queries import monitoring_sql, sampling_sql
from corpusmill.sources.stored_table import StoredTable
from tests.brute_force import assign_split
from tests.support import make_arrow_table, assert_matches_sql, at, tuples

TEXT_BY_LABEL = {
    "billing": "The <b>invoice</b> is wrong!",
    "shipping": "Where is the PARCEL?",
}


def run(*args):
    cli.main([str(arg) for arg in args])


def stored(spark, folder, *columns):
    return tuples(StoredTable(spark, str(folder)).read().select(*columns))


def write_settings(tmp_path, **sections):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps({"folders": {"root": str(tmp_path / "out")}, **sections})
    )
    return path


def write_input_file(folder, table_name, rows):
    input_dir = folder / f"{table_name}.parquet"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table_name),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def test_ingest_train_and_classify_end_to_end(spark, tmp_path):
    records = [
        {"text_id": n, "lang": "en", "class_label": label, "raw_text": text}
        for n, (label, text) in enumerate(list(TEXT_BY_LABEL.items()) * 20)
    ]
    (tmp_path / "day.jsonl").write_text(
        "\n".join([*map(json.dumps, records), "{damaged"])
    )
    manifest = "bucket_name,object_name,file_path\ninbox,2025/day.jsonl,day.jsonl\n"
    (tmp_path / "files.csv").write_text(manifest)
    store_dir = tmp_path / "store"
    report_dir = tmp_path / "report"
    run(
        "upload",
        store_dir,
        tmp_path / "files.csv",
        tmp_path,
        report_dir,
        "--file-format",
        "csv",
    )
    run("ingest", store_dir, ".jsonl", "monday", tmp_path / "ingested")
    assert stored(spark, tmp_path / "ingested" / "quarantine", "record") == [
        ("{damaged",)
    ]

    raw_data = {
        "path": str(tmp_path / "ingested" / "corpus"),
        "schema": schemas.CORPUS_RECORD,
    }
    settings = write_settings(
        tmp_path, raw_data=raw_data, cleaning={"frequent_words": 0}
    )
    run("train-classifier", settings)
    run("score-classifier", settings)
    n_test = sum(assign_split(record["text_id"]) == "test" for record in records)
    scores = stored(
        spark, tmp_path / "out/reports/test_accuracy", "is_total", "n_rows", "accuracy"
    )
    assert scores[-1] == (True, n_test, 1.0)

    new_texts = [(1, "en", None, "my Invoice"), (2, "en", None, "that parcel")]
    pq.write_table(
        make_arrow_table(new_texts, schemas.CORPUS_RECORD), tmp_path / "new.parquet"
    )
    run("classify", settings, tmp_path / "new.parquet", report_dir)
    assert stored(spark, report_dir, "clean_text", "predicted_label") == [
        ("<bos> invoice <eos>", "billing"),
        ("<bos> parcel <eos>", "shipping"),
    ]

    write_input_file(
        tmp_path,
        "text_updates",
        [(1, 7, "put", "s", "en", "shipping", "A box", at(0), at(0))],
    )
    run("stream", "clean-texts", tmp_path, tmp_path / "live", "--settings", settings)
    streamed_rows = stored(
        spark, tmp_path / "live" / "clean_texts", "clean_text", "label_id"
    )
    assert streamed_rows == [("<bos> box <eos>", 1)]

    run("prepare", settings, "--force")
    with pytest.raises(ValueError, match="older than the cleaner"):
        run("classify", settings, tmp_path / "new.parquet", report_dir)


def test_trains_sequence_model_from_saved_batches(spark, awkward_dir, tmp_path):
    raw_data = {
        "path": f"{awkward_dir}/text_pairs.parquet",
        "schema": schemas.TABLES["text_pairs"],
    }
    columns = {"key": "pair_id", "text": "input_text"}
    settings = write_settings(tmp_path, raw_data=raw_data, columns=columns)
    with pytest.raises(FileNotFoundError):
        run("train-sequence-model", settings)
    run("batch-pairs", settings)
    run("train-sequence-model", settings, "--epochs", 1)
    assert (
        StoredTable(spark, str(tmp_path / "out/models/sequence_model")).notes()["epoch"]
        == 1
    )
    predictions = stored(spark, tmp_path / "out/reports/val_predictions", "pair_id")
    assert {assign_split(pair_id) for (pair_id,) in predictions} == {"val"}


def test_shuffle_writes_configured_number_of_train_shards(spark, awkward_dir, tmp_path):
    raw_data = {"path": f"{awkward_dir}/raw_texts.parquet"}
    settings = write_settings(tmp_path, raw_data=raw_data, batching={"n_shards": 3})
    run("shuffle", settings, tmp_path / "epochs", "--epochs", 2)
    assert len(list(tmp_path.glob("epochs/epoch=*/shard=*"))) == 6
    second_epoch_df = spark.read.parquet(str(tmp_path / "epochs" / "epoch=2")).select(
        "text_id"
    )
    assert tuples(second_epoch_df) == stored(
        spark, tmp_path / "out/clean_data/train", "text_id"
    )


def test_mirrors_lists_and_downloads_objects(spark, tmp_path):
    store_dir = tmp_path / "store"
    mirror_dir = tmp_path / "copy"
    report_dir = tmp_path / "report"
    (store_dir / "one").mkdir(parents=True)
    (store_dir / "one" / "a").write_bytes(b"abc")
    run("mirror", store_dir, mirror_dir, report_dir)
    run("list-objects", mirror_dir, report_dir)
    assert stored(spark, report_dir, "*") == [("one", "a", 3)]
    pq.write_table(
        make_arrow_table([("one", "a", "b")], schemas.FILE_MANIFEST),
        tmp_path / "wanted",
    )
    run("download", mirror_dir, tmp_path / "wanted", tmp_path / "files", report_dir)
    assert (tmp_path / "files" / "b").read_bytes() == b"abc"


@pytest.mark.parametrize(
    ("ending", "content", "text"),
    [(".csv", 'id,lang,label,text\n1,en,a,"x,y"', "x,y"), (".txt", "a\nb", "a\nb")],
)
def test_ingests_only_corpus_files_matching_prefix_and_extension(
    spark, tmp_path, ending, content, text
):
    bucket = tmp_path / "store" / "inbox"
    for day in ("sunday", "monday"):
        (bucket / day).mkdir(parents=True)
        for name in (f"a{ending}", "a.bin", "vocab.txt"):
            (bucket / day / name).write_text(content)
    run(
        "ingest",
        bucket.parent,
        ending,
        "monday",
        tmp_path / "out",
        "--under",
        "inbox/monday",
    )
    ingested_rows = stored(
        spark, tmp_path / "out" / "corpus", "object_name", "raw_text"
    )
    assert ingested_rows == [(f"monday/a{ending}", text)]


def test_loads_logs_and_compacts_table(spark, awkward_dir, folder, capsys):
    run("load-scrapes", f"{awkward_dir}/metric_scrapes.parquet", folder)
    samples = StoredTable(spark, folder, "samples")
    assert_matches_sql(samples.read(), monitoring_sql.SAMPLES, awkward_dir)

    run("load-requests", f"{awkward_dir}/http_requests.parquet", folder)
    counts = StoredTable(spark, folder, "hourly_counts")
    run("compact", counts.folder)
    assert_matches_sql(counts.read(), monitoring_sql.HOURLY_REQUEST_COUNTS, awkward_dir)
    assert capsys.readouterr().out.split() == counts.superseded() != []


def test_scheduled_stream_resumes_from_checkpoint(spark, tmp_path):
    for request_ids, expected_total in (([1, 2], 2), ([2, 3], 3)):
        requests = [(n, "a", "GET", "/", at(n), at(n)) for n in request_ids]
        write_input_file(tmp_path, "http_requests", requests)
        run("stream", "request-totals", tmp_path, tmp_path / "out")
        assert stored(spark, tmp_path / "out" / "request_totals", "*") == [
            ("a", expected_total)
        ]


def test_stream_using_fitted_state_requires_settings(spark, tmp_path):
    with pytest.raises(ValueError, match="needs the settings"):
        run("stream", "encoded-texts", tmp_path, tmp_path / "out")


def test_saves_predefined_query_result(spark, awkward_dir, folder):
    run("query", "sampling.split_label_report", awkward_dir, folder)
    assert_matches_sql(
        StoredTable(spark, folder).read(), sampling_sql.LABEL_DISTRIBUTION, awkward_dir
    )
