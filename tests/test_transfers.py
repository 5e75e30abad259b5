"""Tests for manifest-driven file transfers to and from an object store."""

from random import Random

import pytest

from corpusmill import schemas
from corpusmill.sources.object_store import ObjectStore
from corpusmill.sources.object_tasks import BYTES_PER_CHUNK, StoreConnection
from corpusmill.sources.transfers import download_files, upload_files
from tests.support import get_file_mtimes, make_df, tuples


@pytest.fixture
def store(spark, tmp_path):
    return ObjectStore(spark, str(tmp_path / "store"))


@pytest.fixture
def outbox(tmp_path):
    source_dir = tmp_path / "outbox"
    (source_dir / "Sub Folder").mkdir(parents=True)
    (source_dir / "Sub Folder" / "é.gz").write_bytes(b"not compressed")
    (source_dir / "_empty").write_bytes(b"")
    return source_dir


def manifest(spark, *rows):
    return make_df(spark, list(rows), schemas.FILE_MANIFEST)


def test_upload_download_round_trip_preserves_bytes_under_new_names(
    spark, store, outbox, tmp_path
):
    upload_rows = [("one", "a/b", "Sub Folder/é.gz"), ("two", "nothing", "_empty")]
    assert tuples(
        upload_files(store, manifest(spark, *upload_rows, *upload_rows), str(outbox))
    ) == [
        (*upload_rows[0], 14, "added"),
        (*upload_rows[1], 0, "added"),
    ]
    download_manifest_df = manifest(
        spark, ("one", "a/b", "new/name"), ("two", "nothing", ".hidden")
    )
    download_files(store, download_manifest_df, str(tmp_path / "inbox"))
    assert (tmp_path / "inbox" / "new" / "name").read_bytes() == b"not compressed"
    assert (tmp_path / "inbox" / ".hidden").read_bytes() == b""


def test_reports_invalid_rows_and_blocks_path_traversal(spark, store, outbox, tmp_path):
    (tmp_path / "outside").write_bytes(b"untouched")
    expected = {
        ("one", "fine", "_empty"): "added",
        ("one", "absent", "absent"): "missing",
        ("one", "folder", "Sub Folder"): "missing",
        ("one", "escape", "../outside"): "refused",
        ("one", "absolute", str(tmp_path / "outside")): "refused",
        ("one", "../../outside", "_empty"): "refused",
        ("one", "a\0b", "_empty"): "added",
        (None, None, None): "refused",
    }
    upload_result_df = upload_files(store, manifest(spark, *expected), str(outbox))
    assert {row[:3]: row[4] for row in tuples(upload_result_df)} == expected
    assert tuples(store.list_objects()) == [("one", "a\0b", 0), ("one", "fine", 0)]

    traversal_row = ("one", "fine", "../outside")
    download_result_df = download_files(
        store, manifest(spark, traversal_row), str(outbox)
    )
    assert tuples(download_result_df) == [(*traversal_row, None, "refused")]
    assert (tmp_path / "outside").read_bytes() == b"untouched"


def test_large_file_is_reuploaded_only_when_content_changes(
    spark, store, outbox, tmp_path
):
    def upload(content):
        (outbox / "large").write_bytes(content)
        result_df = upload_files(
            store, manifest(spark, ("one", "large", "large")), str(outbox)
        )
        assert (tmp_path / "store" / "one" / "large").read_bytes() == content
        return result_df.first()["action"], get_file_mtimes(tmp_path / "store")

    prefix = Random(0).randbytes(2 * BYTES_PER_CHUNK)
    action, mtimes = upload(prefix + b"a")
    assert action == "added"
    assert upload(prefix + b"a") == ("unchanged", mtimes)
    assert upload(prefix + b"b")[0] == "updated"


@pytest.mark.parametrize("n_bytes", [2, 2 * BYTES_PER_CHUNK], ids=["small", "large"])
@pytest.mark.parametrize("is_mounted", [True, False], ids=["mounted", "remote"])
def test_interrupted_write_preserves_existing_object(tmp_path, is_mounted, n_bytes):
    def failing_source():
        yield b"x"
        raise ConnectionError

    connection = StoreConnection(tmp_path.as_uri() if is_mounted else "mock:///root")
    connection.put("one", "x", b"old")
    with pytest.raises(ConnectionError):
        connection.write("one/x", failing_source(), n_bytes)
    assert list(connection.read("one/x")) == [b"old"]
