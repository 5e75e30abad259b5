"""Tests for preparing, reusing, updating and batching a corpus, including failure recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from corpusmill import cli, schemas
from corpusmill.operators.cleaner import Cleaner
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.plans import datasets, updates
from corpusmill.plans.export import export_datasets
from corpusmill.plans.prepare import get_or_prepare, prepare, prepare_splits
from corpusmill.plans.refit import refit
from corpusmill.settings import (
    BatchSettings,
    CleaningSteps,
    ColumnSettings,
    OutputPaths,
    RawDataSettings,
    Settings,
    SplitSettings,
)
from corpusmill.sources.splits import SplitsFolder
from corpusmill.sources.stored_table import StoredTable
from tests.brute_force import assign_split
from tests.support import (
    Stop,
    make_arrow_table,
    at,
    with_read_counter,
    get_file_mtimes,
    make_df,
    recording_scans,
    stop_at,
    tuples,
)

TEXTS = [
    (n, f"s{n % 7}", "en", "aab"[n % 3], f"<p>Often {assign_split(n)}", at(n))
    for n in range(90)
]
VAL_ID, TEST_ID, TRAIN_ID = 0, 1, 2


@pytest.fixture
def settings(spark, tmp_path, folder):
    pq.write_table(
        make_arrow_table(TEXTS + TEXTS[:5], "raw_texts"), tmp_path / "raw.parquet"
    )
    steps = CleaningSteps(remove_stop_words=False, frequent_words=1)
    return Settings(
        RawDataSettings(str(tmp_path / "raw.parquet")),
        OutputPaths(folder),
        cleaning=steps,
    )


def edit(update_id, text_id, text, second=0, kind=None):
    kind = kind or ("put" if text else "delete")
    return update_id, text_id, kind, "s", "en", "new", text, at(second), at(99)


def collect_texts_by_id(df, column):
    return dict(tuples(df.select("text_id", column)))


def assert_export_matches_saved(spark, folders, export_dir):
    _, train, val = datasets.load_datasets(spark, folders)
    saved_dfs = dict(SplitsFolder(spark, folders.clean_data).load().items())
    saved_dfs |= {"train_batches": train, "val_batches": val}
    assert {path.name for path in export_dir.iterdir()} == {*saved_dfs, "vocab.txt"}
    for name, df in saved_dfs.items():
        exported = pq.read_table(export_dir / name)
        assert (exported.column_names, tuples(exported)) == (df.columns, tuples(df))
        assert (export_dir / name / "_SUCCESS").exists()


def test_cleans_train_and_val_and_leaves_test_raw(spark, settings):
    train, val, test = prepare_splits(spark, settings)
    assert set(collect_texts_by_id(train, "clean_text").values()) == {
        "<bos> train <eos>"
    }
    assert set(collect_texts_by_id(val, "clean_text").values()) == {"<bos> val <eos>"}
    assert tuples(test) == [row for row in TEXTS if assign_split(row[0]) == "test"]
    assert train.count() + val.count() + test.count() == len(TEXTS)


def test_reads_input_once(spark, settings):
    corpus, n_read = with_read_counter(make_df(spark, TEXTS, "raw_texts"))
    prepare(corpus, settings)
    assert n_read.value == len(TEXTS)
    datasets.tokenize_pairs(
        corpus, replace(settings, columns=ColumnSettings(target="site"))
    )
    assert n_read.value == 2 * len(TEXTS)


def test_dedup_keeps_distinct_lines_on_hash_collision(spark, settings):
    lines = [(VAL_ID, None, None, None, text, None) for text in ("one", "one", "other")]
    text_settings = replace(
        settings, raw_data=replace(settings.raw_data, file_format="text")
    )
    assert prepare(make_df(spark, lines, "raw_texts"), text_settings).val.count() == 2


def test_export_is_readable_without_spark_and_overwrites_only_prior_exports(
    spark, settings, tmp_path
):
    export_dir = tmp_path / "export"
    for ratio in (0.2, 0):
        datasets.corpus_to_batches(
            spark, replace(settings, split=SplitSettings(val_ratio=ratio))
        )
        export_datasets(spark, settings.folders, str(export_dir))
    exported = {
        path.name: pq.read_table(path) for path in export_dir.iterdir() if path.is_dir()
    }
    n_train = sum(assign_split(row[0]) != "test" for row in TEXTS)
    assert {name: len(table) for name, table in exported.items()} == {
        "train": n_train,
        "val": 0,
        "test": len(TEXTS) - n_train,
        "train_batches": -(-n_train // 32),
        "val_batches": 0,
    }
    assert tuples(exported["test"]) == [
        row for row in TEXTS if assign_split(row[0]) == "test"
    ]
    assert sum(sorted(exported["train_batches"]["row_no"].to_pylist()), []) == list(
        range(n_train)
    )
    assert (export_dir / "vocab.txt").read_text().startswith("<pad>\n")

    (tmp_path / "theirs" / "val").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="did not make"):
        export_datasets(spark, settings.folders, str(tmp_path / "theirs"))
    assert [path.name for path in (tmp_path / "theirs").iterdir()] == ["val"]


def test_export_scans_only_vocabulary_and_updated_splits(spark, settings, tmp_path):
    edge_cases = [
        (n, None, None, [None, "a", ""][n % 3], [None, ""][n % 2], None)
        for n in range(90, 130)
    ]
    pq.write_table(
        make_arrow_table(TEXTS + edge_cases * 2, "raw_texts"), settings.raw_data.path
    )
    datasets.corpus_to_batches(spark, settings)
    export_dir = tmp_path / "100% export"

    def export_and_get_scanned_columns():
        with recording_scans(spark) as scans:
            export_datasets(spark, settings.folders, str(export_dir))
        assert_export_matches_saved(spark, settings.folders, export_dir)
        return set().union(*scans)

    assert export_and_get_scanned_columns() == {"token_id", "token"}
    test_table = SplitsFolder(spark, settings.folders.clean_data).table("test")
    test_table.upsert(
        make_df(spark, [(TEST_ID, "s", "en", "a", "Edited", None)], "raw_texts"),
        ["text_id"],
    )
    assert export_and_get_scanned_columns() == {
        "token_id",
        "token",
        "_deleted",
        *test_table.read().columns,
    }


def test_export_supports_hadoop_only_filesystems(
    spark, settings, tmp_path, monkeypatch
):
    datasets.corpus_to_batches(spark, settings)
    monkeypatch.setattr(
        "corpusmill.sources.files.qualified", lambda _, path: f"unknown://{path}"
    )
    export_datasets(spark, settings.folders, str(tmp_path / "export"))
    assert_export_matches_saved(spark, settings.folders, tmp_path / "export")


def test_refit_maps_from_original_ids_after_interruption(spark, settings):
    datasets.corpus_to_batches(spark, settings)
    updated_rows = [
        (*row[:3], "bc"[row[0] % 2], "new new new fresh fresh train", None)
        for row in TEXTS
    ]
    pq.write_table(make_arrow_table(updated_rows, "raw_texts"), settings.raw_data.path)
    with stop_at(Tokenizer, "fit"), pytest.raises(Stop):
        refit(spark, settings)
    assert [row for row in tuples(refit(spark, settings)) if row[4] != "same"] == [
        ("frequent", "new", None, 0, "added"),
        ("frequent", "often", 0, None, "removed"),
        ("label", "a", 0, None, "removed"),
        ("label", "b", 1, 0, "moved"),
        ("label", "c", None, 1, "added"),
        ("token", "fresh", None, 4, "added"),
        ("token", "train", 4, 5, "moved"),
    ]


def test_refit_avoids_redundant_scans_of_texts_and_frequent_words(spark, settings):
    datasets.corpus_to_batches(spark, settings)
    with recording_scans(spark) as scans:
        refit(spark, settings)
    # Train is scanned twice (fit and encode) and val once (encode). The old and new
    # frequent-word tables are each scanned once for ranking.
    assert [sum(name in scan for scan in scans) for name in ("clean_text", "word")] == [
        3,
        2,
    ]


@pytest.mark.parametrize(
    "steps",
    [
        {},
        {
            "frequent_words": 0,
            "normalize_whitespace": False,
            "add_special_tokens": False,
        },
    ],
    ids=["rejoined", "spacing kept"],
)
def test_batches_keep_empty_texts_and_drop_null_texts_and_labels(
    spark, settings, steps
):
    cases = [
        ("a", "x x y"),
        ("a", ""),
        ("b", " <p> "),
        ("b", None),
        ("c", None),
        (None, "z"),
    ]
    train_ids, val_ids = (
        [n for n in range(90) if assign_split(n) == name] for name in ("train", "val")
    )
    rows = [
        (n, "s", None, *case, None)
        for ids in (train_ids, val_ids)
        for n, case in zip(ids, cases)
    ]
    pq.write_table(make_arrow_table(rows * 2, "raw_texts"), settings.raw_data.path)
    custom_settings = replace(settings, cleaning=replace(settings.cleaning, **steps))
    examples = datasets.corpus_to_batches(spark, custom_settings).rows()
    assert tuples(examples.select("text_id", "class_weight")) == sorted(
        [*zip(train_ids, (0.75, 0.75, 1.5)), *zip(val_ids, [None] * 3)]
    )


def test_no_data_leakage_from_val_or_test(spark, settings):
    rows = [
        r if assign_split(r[0]) == "train" else (*r[:3], "leak", "leak " * 99, None)
        for r in TEXTS
    ]
    prepare(make_df(spark, rows, "raw_texts"), settings)
    cleaner = Cleaner.load(spark, settings.folders)
    assert tuples(cleaner.frequent_words.entries.select("word")) == [("often",)]
    assert tuples(cleaner.label_encoder.classes) == [("a", 0), ("b", 1)]
    assert tuples(cleaner.one_hot_encoder.classes) == [("a", 0), ("b", 1)]


def test_defaults_to_spark_stop_words_per_language(spark, settings):
    texts = [
        (TRAIN_ID, "s", lang, "a", "I'll die, the Hund", None)
        for lang in ("de", "en", "xx")
    ]
    custom_settings = replace(
        settings,
        raw_data=replace(settings.raw_data, drop_repeats=False),
        cleaning=CleaningSteps(frequent_words=0, add_special_tokens=False),
    )
    train = prepare(make_df(spark, texts, "raw_texts"), custom_settings).train
    assert tuples(train.select("lang", "clean_text")) == [
        ("de", "i ll the hund"),
        ("en", "die hund"),
        ("xx", "i ll die the hund"),
    ]


@pytest.mark.parametrize("stratify", [False, True], ids=["by key", "stratified"])
def test_null_key_fails_job(spark, settings, stratify):
    custom_settings = replace(settings, split=SplitSettings(stratify=stratify))
    with pytest.raises(SparkRuntimeException, match="null key"):
        prepare(make_df(spark, [(None, *TEXTS[0][1:])], "raw_texts"), custom_settings)


def test_stratified_splits_have_exact_proportions_and_reject_updates(spark, settings):
    stratified_settings = replace(settings, split=SplitSettings(stratify=True))
    class_counts = [
        tuples(df.groupBy("class_label").count())
        for df in prepare_splits(spark, stratified_settings)
    ]
    assert class_counts == [
        [("a", 39), ("b", 20)],
        [("a", 9), ("b", 4)],
        [("a", 12), ("b", 6)],
    ]
    with pytest.raises(ValueError, match="exact shares"):
        updates.merge_into_splits(
            make_df(spark, [edit(1, 0, None)], "text_updates"), stratified_settings
        )


def test_assigns_each_group_to_a_single_split(spark, settings):
    splits = prepare_splits(
        spark, replace(settings, columns=ColumnSettings(group="site"))
    )
    sites = [site for df in splits for (site,) in tuples(df.select("site").distinct())]
    assert len(sites) == len(set(sites)) == 7


def test_reuses_saved_splits_unless_forced_or_split_settings_change(
    spark, settings, folder
):
    def triggers_rebuild(*args):
        mtimes_before = get_file_mtimes(folder)
        assert sum(df.count() for df in get_or_prepare(spark, *args)) == len(TEXTS)
        return get_file_mtimes(folder) != mtimes_before

    assert triggers_rebuild(settings)
    assert not triggers_rebuild(settings)
    assert not triggers_rebuild(replace(settings, batching=BatchSettings(batch_size=8)))
    assert triggers_rebuild(settings, True)
    assert triggers_rebuild(replace(settings, split=SplitSettings(test_ratio=0.5)))


def test_rebuilds_splits_when_cleaner_is_missing(spark, settings):
    with stop_at(Cleaner, "save"), pytest.raises(Stop):
        get_or_prepare(spark, settings)
    get_or_prepare(spark, settings)
    assert Cleaner.load(spark, settings.folders).steps == settings.cleaning


def test_restart_between_stages_reuses_splits(spark, settings):
    with stop_at(Tokenizer, "fit"), pytest.raises(Stop):
        datasets.corpus_to_batches(spark, settings)
    mtimes_before = get_file_mtimes(settings.folders.clean_data)
    examples = datasets.corpus_to_batches(spark, settings).rows()
    assert get_file_mtimes(settings.folders.clean_data) == mtimes_before
    assert {
        (split, *ids[:4])
        for split, ids in tuples(examples.select("split", "input_ids"))
    } == {
        ("train", 2, 4, 3, 0),
        ("val", 2, 1, 3, 0),
    }
    assert Path(settings.folders.vocabulary, "vocab.txt").read_text().split()[4:] == [
        "train"
    ]
    assert Tokenizer.load(spark, settings.folders.vectorizer).vocabulary.count() == 5


def test_load_rejects_batches_and_tokenizer_from_different_fits(spark, settings):
    saved = datasets.corpus_to_batches(spark, settings)
    assert tuples(datasets.load_datasets(spark, settings.folders).rows()) == tuples(
        saved.rows()
    )
    with stop_at(
        StoredTable, "_commit", folder=settings.folders.vectorizer
    ), pytest.raises(Stop):
        datasets.corpus_to_batches(spark, settings)
    with pytest.raises(ValueError, match="different fits"):
        datasets.load_datasets(spark, settings.folders)


def test_only_train_is_rebalanced_and_shuffled(spark, settings):
    custom_settings = replace(
        settings,
        cleaning=replace(settings.cleaning, rebalance="over"),
        batching=BatchSettings(batch_size=8, shuffle="buffer", buffer_size=4),
    )
    examples = datasets.corpus_to_batches(spark, custom_settings).rows()
    rows = tuples(examples.select("split", "text_id", "copy_no", "label_id", "row_no"))
    train, val = (
        [row for row in rows if row[0] == split] for split in ("train", "val")
    )
    assert 2 * sum(row[3] for row in train) == len(train)
    assert min(row[4] - index for index, row in enumerate(train)) == -3
    assert [row[1] for row in val] == [
        row[0] for row in TEXTS if assign_split(row[0]) == "val"
    ]
    assert [row[4] for row in val] == list(range(len(val)))


def test_shard_files_preserve_shuffled_row_order(spark, folder):
    df = spark.range(3000)
    shuffled_df = datasets.write_shuffled_epochs(
        df, ["id"], f"{folder}/a", [1], n_shards=3
    )
    for shard in range(3):
        files = sorted(Path(folder, "a", "epoch=1", f"shard={shard}").glob("*.parquet"))
        row_numbers = [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["row_no"].to_pylist()
        ]
        assert row_numbers == list(range(len(row_numbers))) and len(row_numbers) > 900
    reseeded_df = datasets.write_shuffled_epochs(
        df, ["id"], f"{folder}/b", [1], n_shards=3, seed=7
    )
    assert tuples(shuffled_df) != tuples(reseeded_df)


def test_keeps_latest_update_across_merges(spark, folder):
    def merge(*update_rows):
        corpus = updates.merge_into_corpus(
            make_df(spark, list(update_rows), "text_updates"), folder
        )
        return tuples(corpus.read().select("text_id", "raw_text", "update_id"))

    updates.store_corpus(make_df(spark, TEXTS[:3] * 2, "raw_texts"), folder)
    newer_updates = [
        edit(10, 0, "new", 5),
        edit(11, 1, None, 5),
        edit(12, 2, "odd", kind="rename"),
    ]
    expected = [(0, "new", 10), (2, TEXTS[2][4], None)]
    assert merge(*newer_updates) == merge(*newer_updates) == expected
    late_updates = [
        edit(9, 0, "same instant", 5),
        edit(13, 1, "overtaken", 4),
        edit(14, 7, "added"),
    ]
    assert merge(*late_updates) == [*expected, (7, "added", 14)]
    assert tuples(StoredTable(spark, folder, updates.IGNORED_UPDATES_TABLE).read()) == [
        newer_updates[2]
    ]

    updates.store_corpus(make_df(spark, [], "raw_texts"), folder)
    assert merge(late_updates[0]) == [(0, "same instant", 9)]


def test_interrupted_merge_leaves_corpus_unchanged_and_succeeds_on_retry(spark, folder):
    corpus = updates.store_corpus(make_df(spark, TEXTS[:2], "raw_texts"), folder)
    rows_before = tuples(corpus.read())
    updates_df = make_df(spark, [edit(1, 0, "new"), edit(2, 1, None)], "text_updates")
    with stop_at(StoredTable, "_commit", folder=corpus.folder), pytest.raises(Stop):
        updates.merge_into_corpus(updates_df, folder)
    assert tuples(corpus.read()) == rows_before
    assert collect_texts_by_id(
        updates.merge_into_corpus(updates_df, folder).read(), "raw_text"
    ) == {0: "new"}


def test_retried_merge_updates_all_splits_without_refitting_cleaner(spark, settings):
    prepare_splits(spark, settings)
    folders = settings.folders
    mtimes_before = get_file_mtimes(folders.frequent_words), get_file_mtimes(
        folders.label_encoder
    )
    changes = [
        edit(1, TRAIN_ID, None),
        edit(2, VAL_ID, "Often fresh!"),
        edit(3, TEST_ID, "Raw!"),
    ]
    changes = make_df(spark, changes, "text_updates")
    with stop_at(
        StoredTable, "_commit", folder=f"{folders.clean_data}/val"
    ), pytest.raises(Stop):
        updates.merge_into_splits(changes, settings)
    train, val, test = merged = updates.merge_into_splits(changes, settings).load()
    assert TRAIN_ID not in collect_texts_by_id(train, "clean_text")
    assert collect_texts_by_id(val, "clean_text")[VAL_ID] == "<bos> fresh <eos>"
    assert collect_texts_by_id(val, "label_id")[VAL_ID] == -1
    assert collect_texts_by_id(test, "raw_text")[TEST_ID] == "Raw!"
    remerged = updates.merge_into_splits(changes, settings).load()
    assert list(map(tuples, remerged)) == list(map(tuples, merged))
    assert (
        get_file_mtimes(folders.frequent_words),
        get_file_mtimes(folders.label_encoder),
    ) == mtimes_before
    with pytest.raises(ValueError, match="other settings"):
        updates.merge_into_splits(
            changes, replace(settings, split=SplitSettings(seed=1))
        )


def test_cli_prepares_updates_and_batches_corpus(spark, settings, tmp_path):
    settings_file = str(tmp_path / "settings.json")
    updates_file = str(tmp_path / "edits.parquet")
    settings.save(spark, settings_file)
    pq.write_table(
        make_arrow_table([edit(1, TRAIN_ID, None)], "text_updates"), updates_file
    )
    cli.main(["prepare", settings_file])
    cli.main(["update", settings_file, updates_file])
    cli.main(["batch-corpus", settings_file])
    batches = (
        StoredTable(spark, settings.folders.datasets, "train").read().select("text_id")
    )
    train_ids = [
        row[0]
        for row in TEXTS
        if assign_split(row[0]) == "train" and row[0] != TRAIN_ID
    ]
    assert sorted(key for (keys,) in tuples(batches) for key in keys) == train_ids

    cli.main(["refit", settings_file])
    cli.main(["export", settings_file, str(tmp_path / "export")])
    assert len(pq.read_table(tmp_path / "export" / "train")) == len(train_ids) + 1


@pytest.mark.parametrize("job", ["batch-pairs", "tokenize-pairs"])
def test_cli_batches_pairs(spark, awkward_dir, tmp_path, folder, job):
    raw_data = {
        "path": f"{awkward_dir}/text_pairs.parquet",
        "schema": schemas.TABLES["text_pairs"],
    }
    sections = {
        "raw_data": raw_data,
        "folders": {"root": folder},
        "columns": {"key": "pair_id", "text": "input_text", "group": "thread_id"},
        "tokenizer": {"input_length": 7, "target_length": 3},
        "batching": {"batch_size": 4, "drop_remainder": True},
    }
    (tmp_path / "pairs.json").write_text(json.dumps(sections))
    cli.main([job, str(tmp_path / "pairs.json")])
    batches = StoredTable(spark, folder, "datasets", "train").read()
    shapes = {
        (len(x), len(x[0]), len(y[0]))
        for x, y in tuples(batches["input_ids", "target_ids"])
    }
    assert shapes == {(4, 7, 3)}

    cli.main(
        [
            "encode-pairs",
            str(tmp_path / "pairs.json"),
            f"{folder}/vocabulary",
            f"{folder}/x",
        ]
    )
    encoded = tuples(StoredTable(spark, folder, "x").read()["input_ids", "target_ids"])
    assert {(len(x), len(y)) for x, y in encoded} == {(7, 3)}
