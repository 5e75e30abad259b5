"""Tests for corpus formats, stored tables and saved splits."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from corpusmill.operators.splitting import Splits
from corpusmill.sources import stored_table
from corpusmill.sources.corpus import RECORD_FORMATS, read_corpus, write_corpus
from corpusmill.sources.splits import SplitsFolder
from corpusmill.sources.stored_table import DELETED_COLUMN, StoredTable
from corpusmill.sources.tables import read_table, repartition_if_few_row_groups
from tests.support import at, with_task_failure, make_df, plan_of, tuples

ROWS_SCHEMA = "key string, value int"
CHANGES_SCHEMA = f"{ROWS_SCHEMA}, {DELETED_COLUMN} boolean"


@pytest.mark.parametrize("file_format", RECORD_FORMATS)
def test_corpus_round_trip_preserves_values(spark, awkward_dir, folder, file_format):
    values = [
        None,
        "",
        "null",
        " a ",
        '""',
        "\\",
        '\\"',
        "#",
        ",",
        "\r",
        "\r\n",
        "\n\r",
        "a\0b",
    ]
    values += ['"\0', "\ufeff"]
    rows = [
        (text_id, value, value, value, value, at(-0.000001))
        for text_id, value in enumerate(values)
    ]
    corpus_df = read_table(spark, awkward_dir, "raw_texts").union(
        make_df(spark, rows, "raw_texts")
    )
    write_corpus(corpus_df, folder, file_format)
    assert tuples(read_corpus(spark, folder, file_format)) == tuples(corpus_df)


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,text\r\n1,plain\r\n2,"a,b"\r\n')
    corpus_df = read_corpus(spark, str(tmp_path), "csv", "id int, text string")
    assert tuples(corpus_df) == [(1, "plain"), (2, "a,b")]


def test_reads_plain_text_as_one_keyed_row_per_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\none\n")
    corpus_df = read_corpus(spark, str(tmp_path), "text")
    assert tuples(corpus_df.select("raw_text", "lang")) == [("one", None)] * 2 + [
        ("two", None)
    ]
    assert corpus_df.select("text_id").dropna().distinct().count() == 2


def test_read_corpus_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no raw corpus"):
        read_corpus(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="Unknown corpus format"):
        read_corpus(spark, str(tmp_path), "pickle")
    (tmp_path / "a.jsonl").write_text('{"text_id": "one"}\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_corpus(spark, str(tmp_path), "jsonl").collect()


def test_repartitions_only_single_file_with_few_row_groups(spark, folder):
    spark.range(400_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS id"
    ).write.parquet(folder)
    (file_path,) = map(str, Path(folder).glob("*.parquet"))
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_few_row_groups(
            spark.read.parquet(file_path), file_path
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in plan_of(
        repartition_if_few_row_groups(spark.read.parquet(folder), folder)
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, folder):
    table = StoredTable(spark, folder)
    table.replace(make_df(spark, [("a", 1)], ROWS_SCHEMA), {"note": 1})
    snapshot_df = table.read()
    table.replace(spark.range(2))
    assert (tuples(snapshot_df), tuples(table.read()), table.notes()) == (
        [("a", 1)],
        [(0,), (1,)],
        {},
    )
    assert tuples(spark.read.parquet(*table.superseded())) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(spark, folder)
    table.replace(make_df(spark, [("a", 1)], ROWS_SCHEMA))
    failing_df = with_task_failure(make_df(spark, [("a", 2), ("b", 2)], ROWS_SCHEMA))
    for write, argument in (
        (table.replace, {}),
        (table.append, "load"),
        (table.upsert, ["key"]),
    ):
        with pytest.raises(SparkRuntimeException):
            write(failing_df, argument)
        assert tuples(table.read()) == [("a", 1)]


def test_append_overwrites_load_with_same_id(spark, folder):
    table = StoredTable(spark, folder)
    for key, load_id in (("a", "first"), ("b", "second"), ("c", "second")):
        table.append(make_df(spark, [(key, 1)], ROWS_SCHEMA), load_id)
        table.compact()
    assert (tuples(table.read()), table.loads()) == (
        [("a", 1), ("c", 1)],
        ["first", "second"],
    )
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1), "third")


def test_upsert_inserts_updates_and_deletes_across_change_sets(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, folder)
    expected = {"a": 0, "b": 0, "kept": 0, None: 0}
    table.replace(make_df(spark, list(expected.items()), ROWS_SCHEMA))
    change_sets = [
        [("a", 1, False), ("b", None, True), ("absent", None, True)],
        [(None, 2, False), ("c", 2, False)],
        [("a", None, False), ("c", None, True)],
        [("c", 4, False), (None, None, True)],
    ]
    for changes in change_sets:
        table.upsert(make_df(spark, changes, CHANGES_SCHEMA), ["key"])
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        rows = tuples(table.read())
        assert (dict(rows), len(rows)) == (expected, len(expected))
    table.compact()
    assert dict(tuples(table.read())) == expected
    assert "Join" not in plan_of(table.read())


def test_repeated_upserts_keep_disk_usage_bounded(spark, folder, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, folder)
    for value in range(6):
        table.upsert(make_df(spark, [("a", value)], ROWS_SCHEMA), ["key"])
        assert len(table.superseded()) <= 2
    assert tuples(table.read()) == [("a", 5)]


def test_saving_splits_preserves_schemas_and_overwrites_previous_save(spark, folder):
    splits_folder = SplitsFolder(spark, f"{folder}/not/there/yet")
    splits = Splits(
        make_df(spark, [("a", 1)], ROWS_SCHEMA),
        make_df(spark, [], ROWS_SCHEMA),
        spark.range(2),
    )
    splits_folder.save(Splits(*reversed(splits)))
    splits_folder.save(splits)
    for loaded_df, original_df in zip(splits_folder.load(), splits):
        assert (loaded_df.dtypes, tuples(loaded_df)) == (
            original_df.dtypes,
            tuples(original_df),
        )


def test_save_deletes_own_stale_files_but_only_lists_those_of_other_runs(spark, folder):
    splits_folder = SplitsFolder(spark, folder)
    splits = Splits(*[spark.range(2)] * 3)
    other_run_dir = Path(folder, "train", "data-of-another-run")
    other_run_dir.mkdir(parents=True)
    splits_folder.save(splits)
    splits_folder.save(splits)
    assert [splits_folder.table(name).superseded() for name in Splits._fields] == [
        [str(other_run_dir)],
        [],
        [],
    ]


def test_loading_incomplete_splits_raises(spark, folder):
    splits_folder = SplitsFolder(spark, folder)
    df = spark.range(2)
    with pytest.raises(SparkRuntimeException):
        splits_folder.save(Splits(df, with_task_failure(df), df))
    with pytest.raises(FileNotFoundError, match="val missing"):
        splits_folder.load()
    splits_folder.save(Splits(df, df, df))
    with pytest.raises(SparkRuntimeException):
        splits_folder.save(Splits(spark.range(3), with_task_failure(df), df))
    with pytest.raises(FileNotFoundError, match="did not finish"):
        splits_folder.load()


def test_read_corpus_rejects_reordered_header_and_missing_text_column(spark, tmp_path):
    schema = "text_id bigint, lang string, raw_text string"
    (tmp_path / "a.csv").write_text("text_id,raw_text,lang\n1,hello world,en\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_corpus(spark, str(tmp_path / "a.csv"), "csv", schema).collect()
    make_df(spark, [(1, "en")], "text_id bigint, lang string").write.parquet(
        str(tmp_path / "b")
    )
    with pytest.raises(ValueError, match="raw_text"):
        read_corpus(spark, str(tmp_path / "b"), schema=schema)


def test_compaction_merges_old_loads_and_keeps_latest_replaceable(spark, folder):
    table = StoredTable(spark, folder)
    for number in range(4):
        table.append(make_df(spark, [("a", number)], ROWS_SCHEMA), f"load-{number}")
    table.compact(keep_loads=1)
    table.append(make_df(spark, [("b", 3)], ROWS_SCHEMA), "load-3")
    assert len(table.loads()) == 2
    assert tuples(table.read()) == [("a", 0), ("a", 1), ("a", 2), ("b", 3)]
