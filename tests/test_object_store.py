"""Tests for the object store, verified against the files it writes to disk."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusmill.plans import storage
from corpusmill.sources import object_store
from corpusmill.sources.object_store import ObjectStore
from corpusmill.sources.object_tasks import StoreConnection
from corpusmill.sources.scratch_store import ScratchStore
from corpusmill.sources.stored_table import StoredTable
from tests.support import Stop, make_arrow_table, at, make_df, stop_at, tuples

OBJECTS_SCHEMA = "bucket_name string, object_name string, payload binary"
OBJECT_NAMES_SCHEMA = "bucket_name string, object_name string"
SAMPLE_OBJECTS = [
    ("one", ".h", b"hidden"),
    ("one", "_u", b""),
    ("one", "config/n.txt", b"\x00\xff\r\n"),
    ("one", "sp ace/é%20:*.gz", b"not compressed"),
    ("two", "a/b/c/d", b"deep"),
]


def list_object_files(store):
    root = Path(store.root.removeprefix("file:"))
    files = [path for path in root.rglob("*") if path.is_file()]
    return {tuple(str(path.relative_to(root)).split("/", 1)): path for path in files}


def make_delete_calls(spark, *object_keys):
    calls = [(i, "delete", *key, at(0)) for i, key in enumerate(object_keys)]
    return make_df(spark, calls, "object_calls")


@pytest.fixture
def store(spark):
    scratch_store = ScratchStore(spark)
    scratch_store.upload(make_df(spark, SAMPLE_OBJECTS, OBJECTS_SCHEMA))
    return scratch_store


def test_upload_list_stat_and_download_round_trip(store):
    assert (
        sorted(
            (*key, path.read_bytes()) for key, path in list_object_files(store).items()
        )
        == SAMPLE_OBJECTS
    )
    sizes = [(bucket, name, len(payload)) for bucket, name, payload in SAMPLE_OBJECTS]
    listing_df = store.list_objects()
    assert tuples(listing_df) == tuples(store.stat(listing_df)) == sizes
    assert tuples(store.download(listing_df).drop("n_bytes")) == SAMPLE_OBJECTS


def test_missing_objects_return_no_rows(spark, store):
    missing = [
        "never",
        "config",
        "CONFIG/n.txt",
        ".h/below",
        "*",
        "a\0b",
        "x/" * 3000 + "x",
        None,
    ]
    names_df = make_df(
        spark,
        [("one", name) for name in missing] + [("unknown", ".h")],
        OBJECT_NAMES_SCHEMA,
    )
    assert store.stat(names_df).isEmpty() and store.download(names_df).isEmpty()


def test_prevents_path_traversal(spark, tmp_path):
    (tmp_path / "outside").write_bytes(b"untouched")
    store = ObjectStore(spark, str(tmp_path / "root"))
    unsafe_keys = [
        ("..", "outside"),
        ("one", "../../outside"),
        ("one", str(tmp_path / "outside")),
    ]
    objects_df = make_df(
        spark,
        [(*key, b"x") for key in [*unsafe_keys, ("one", "inside")]],
        OBJECTS_SCHEMA,
    )
    assert tuples(store.upload(objects_df)) == [("one", "inside", 1, "stored")]
    assert tuples(store.download(objects_df)) == [("one", "inside", 1, b"x")]
    assert (tmp_path / "outside").read_bytes() == b"untouched"


@pytest.mark.parametrize("step", [1, -1], ids=["file first", "folder first"])
def test_supports_object_names_that_are_invalid_file_paths(spark, step):
    names = ["a", "a\0b", "a/b", "a/c.jsonl", "/".join(["y" * 250] * 20)]
    objects = [("one", name, name.encode()) for name in names]
    store = ScratchStore(spark)
    sizes = [("one", name, len(name)) for name in names]
    store.upload(make_df(spark, objects[::step], OBJECTS_SCHEMA).coalesce(1))
    listing_df = store.list_objects()
    assert tuples(listing_df) == tuples(store.stat(listing_df)) == sizes
    assert tuples(store.download(listing_df).drop("n_bytes")) == objects
    assert tuples(store.list_objects("one/a")) == sizes[2:4]
    assert [row[1][:3] for row in tuples(store.list_top_level())] == [
        "a",
        "a\0b",
        "a/",
        "yyy",
    ]

    store.delete(make_df(spark, [("one", "a")], OBJECT_NAMES_SCHEMA))
    synced_df = store.sync(
        make_df(spark, [("one", name, b"new") for name in names], OBJECTS_SCHEMA)
    )
    assert [row[-1] for row in tuples(synced_df)] == ["added", *["updated"] * 4]
    assert tuples(store.list_objects()) == [("one", name, 3) for name in names]
    store.delete(listing_df)
    assert store.list_objects().isEmpty() and store.list_top_level().isEmpty()
    assert tuples(store.remove_empty_buckets()) == [("one", True)]


def test_download_lines_splits_on_line_boundaries_across_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(object_store, "BYTES_PER_RANGE", 16)
    lines = [b"%d%s\r\n" % (n, b"x" * (n % 50)) for n in range(200)] + [
        b"\n",
        b"unended",
    ]
    store.upload(
        make_df(
            spark,
            [("big", "_*.jsonl", b"".join(lines)), ("big", "e", b"")],
            OBJECTS_SCHEMA,
        )
    )
    chunks = store.download_lines(store.list_objects("big"))
    chunks = tuples(chunks.select(F.spark_partition_id(), "payload"))
    assert sorted(
        line for _, chunk in chunks for line in chunk.splitlines(True)
    ) == sorted(lines)
    assert len({partition_id for partition_id, _ in chunks}) > 4


def test_connection_fails_when_mounted_root_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="not shared"):
        StoreConnection((tmp_path / "elsewhere").as_uri(), must_exist=True)


def test_create_buckets_is_idempotent(spark, store):
    buckets_df = make_df(
        spark, [("one",), ("new",), ("new",), ("In valid",)], "bucket_name string"
    )
    store.create_buckets(buckets_df)
    assert len(list_object_files(store)) == len(SAMPLE_OBJECTS)
    assert tuples(store.list_buckets()) == [("new",), ("one",), ("two",)]


def test_listing_filters_by_bucket_or_folder(store):
    assert tuples(store.list_top_level("two")) == [("two", "a/", None)]
    assert tuples(store.list_objects("two")) == [("two", "a/b/c/d", 4)]
    assert tuples(store.list_objects("one/config/")) == [("one", "config/n.txt", 4)]
    for invalid_folder in ("one/conf", "one/.h", "unknown", "one/../two", ".."):
        assert store.list_objects(invalid_folder).isEmpty()


def test_fan_out_listing_returns_all_objects(store, monkeypatch):
    monkeypatch.setattr(object_store, "REQUESTS_PER_WALK", 1)
    assert [row[:2] for row in tuples(store.list_objects())] == [
        row[:2] for row in SAMPLE_OBJECTS
    ]


def test_hot_bucket_requests_are_balanced_across_partitions(spark, store):
    objects_df = make_df(
        spark, [("hot", str(n), b"") for n in range(400)], OBJECTS_SCHEMA
    )
    store.upload(objects_df)
    for result_df in (store.stat(objects_df), store.download(objects_df)):
        partition_sizes_df = (
            result_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert all(25 < count < 75 for _, count in tuples(partition_sizes_df))


def test_sync_writes_only_new_and_changed_objects(spark, store):
    def get_inodes():
        return {
            key: path.stat().st_ino for key, path in list_object_files(store).items()
        }

    source_df = make_df(
        spark,
        [("one", ".h", b"HIDDEN"), SAMPLE_OBJECTS[1], ("one", "new", b"1")],
        OBJECTS_SCHEMA,
    )
    before = get_inodes()
    assert [row[-1] for row in tuples(store.sync(source_df))] == [
        "updated",
        "unchanged",
        "added",
    ]
    after = get_inodes()
    assert {key[1] for key in after if after[key] != before.get(key)} == {".h", "new"}
    assert {row[-1] for row in tuples(store.sync(source_df))} == {"unchanged"}
    assert get_inodes() == after


def test_mirror_downloads_and_uploads_local_folder(spark, store, tmp_path):
    local_store = ObjectStore(spark, tmp_path.as_uri())
    storage.mirror(store, local_store)
    assert (tmp_path / "two/a/b/c/d").read_bytes() == b"deep"
    (tmp_path / "two/a/b/c/d").write_bytes(b"edited")
    changed_df = storage.mirror(local_store, store).filter("action <> 'unchanged'")
    assert tuples(changed_df) == [("two", "a/b/c/d", 6, "updated")]


def test_connection_supports_non_local_filesystem_uri():
    connection = StoreConnection("mock:///root")
    objects = make_arrow_table(
        [("one", f"{n}.bin", b"x" * n) for n in range(40)], OBJECTS_SCHEMA
    )
    names = objects.select(["bucket_name", "object_name"])
    for row in objects.to_pylist():
        connection.put(**row)
    fetched = connection.run(StoreConnection.get, names.to_batches(), objects.schema)
    assert pa.Table.from_batches(fetched) == objects
    assert list(connection.buckets()) == [{"bucket_name": "one"}]
    assert sorted(row["n_bytes"] for row in connection.walk("one", "", 1)) == list(
        range(40)
    )


def test_purge_matches_names_literally_and_is_idempotent(spark, store, folder):
    calls_df = make_delete_calls(
        spark, ("one", "*"), ("one", ".h"), ("one", "config"), ("one", "x/../_u")
    )
    with stop_at(ScratchStore, "delete", afterwards=True), pytest.raises(Stop):
        storage.purge(store, calls_df, StoredTable(spark, folder))
    statuses = tuples(storage.purge(store, calls_df, StoredTable(spark, folder)))
    assert sorted(list_object_files(store)) == [row[:2] for row in SAMPLE_OBJECTS[1:]]
    expected = [("absent", 0), ("deleted", 6), ("absent", 0), ("rejected", 0)]
    assert [row[3:] for row in statuses] == expected

    store.upload(make_df(spark, SAMPLE_OBJECTS[:1], OBJECTS_SCHEMA))
    assert (
        tuples(storage.purge(store, calls_df, StoredTable(spark, folder))) == statuses
    )
    assert len(list_object_files(store)) == len(SAMPLE_OBJECTS)


def test_delete_does_not_list_entire_store(spark, store):
    with stop_at(ObjectStore, "list_objects"), stop_at(ObjectStore, "list_buckets"):
        store.delete(make_df(spark, [("two", "a/b/c/d")], OBJECT_NAMES_SCHEMA))
    assert len(list_object_files(store)) == len(SAMPLE_OBJECTS) - 1


def test_removes_only_empty_buckets_and_folders(spark, store):
    store.delete(
        make_df(
            spark, [("two", "a/b/c/d"), ("one", "config/n.txt")], OBJECT_NAMES_SCHEMA
        )
    )
    assert [row[1] for row in tuples(store.list_top_level())] == [".h", "_u", "sp ace/"]
    assert tuples(store.remove_empty_buckets()) == [("one", False), ("two", True)]
    assert tuples(store.list_buckets()) == [("one",)]


def test_plan_purge_does_not_modify_store(spark, store):
    existing_store = ObjectStore(spark, store.root)
    plan_df = storage.plan_purge(
        existing_store, make_delete_calls(spark, ("one", ".h"), ("one", ".h"))
    )
    assert tuples(plan_df) == [("one", ".h", 2, "deleted", 6)]
    assert len(list_object_files(store)) == len(SAMPLE_OBJECTS)


def test_lifecycle_detects_corrupted_payload(spark, folder):
    class CorruptingStore(ScratchStore):
        def upload(self, objects):
            uploaded_df = super().upload(objects)
            list_object_files(self)["one", "x"].write_bytes(b"bad")
            return uploaded_df

    uploads_df = make_df(spark, [(1, "one", "x", None, b"abc", at(0))], "uploads")
    with pytest.raises(storage.StoreMismatchError, match="one/x"):
        storage.run_lifecycle(
            CorruptingStore(spark), uploads_df, make_delete_calls(spark), folder
        )
