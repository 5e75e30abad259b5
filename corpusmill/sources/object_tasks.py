"""Executor-side operations on a single object or directory, distributed by ``object_store``.

An object is stored as the file ``<bucket>/<name>`` under the root. A file system cannot represent
every valid name: it may be too long, contain NUL, or be both a file and a directory. Such objects
use the fallback path ``_aside/<bucket>/<digest>``, with the original name in a ``<digest>.name``
sidecar file.
"""

import errno
import os
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from hashlib import sha256
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

from corpusmill.functions.object_names import BUCKET_NAME_PATTERN

Action = Callable[..., Iterable[dict]]

BYTES_PER_CHUNK = 8 * 2**20

# Staging and fallback directories. Neither is a valid bucket name, so object paths cannot collide.
_DRAFTS, _ASIDE = "_drafts", "_aside"
ORIGINAL_NAME_SUFFIX = ".name"
# Maximum key length accepted by cloud object stores.
_MAX_KEY_BYTES = 1024
_SCAN_CHUNK_BYTES = 2**16
_MAX_CONCURRENT_REQUESTS = 16
_BYTES_PER_BATCH = 32 * 2**20
_ROWS_PER_BATCH = 10_000
# Errors that indicate an unsupported path rather than a file system failure.
_INVALID_PATH_ERRNOS = (errno.ENOTDIR, errno.EISDIR, errno.EEXIST, errno.ENAMETOOLONG)


class StoreConnection:
    """A per-task connection to a store. Actions take a row's columns and return result rows.

    A missing object is not an error. Any other problem, such as denied access, fails the task.
    Every action is idempotent, so Spark can safely retry it.
    """

    def __init__(self, root: str, must_exist: bool = False) -> None:
        self.is_mounted = root.startswith("file:")
        if self.is_mounted:
            self.system = LocalFileSystem()
            self.root = re.sub("^file:/*", "/", root)
        else:
            self.system, self.root = FileSystem.from_uri(re.sub("^s3a:", "s3:", root))
        self.has_folders = self.system.type_name in ("local", "hdfs")
        self._known_folders = set()
        if must_exist and self._plain_info("").type != FileType.Directory:
            raise FileNotFoundError(
                f"{root} is not shared: this executor cannot see it."
            )

    def run(
        self, action: Action, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Apply an action to each row, concurrently if the store is remote."""
        rows = (row for batch in batches for row in batch.to_pylist())
        results, n_bytes = [], 0
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            map_fn = map if self.is_mounted else pool.map
            for row_batch in batched(rows, _MAX_CONCURRENT_REQUESTS):
                for result in chain.from_iterable(
                    map_fn(lambda row: action(self, **row), row_batch)
                ):
                    results.append(result)
                    n_bytes += len(result.get("payload", b""))
                    if n_bytes >= _BYTES_PER_BATCH or len(results) >= _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(results, schema)
                        results, n_bytes = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, schema)

    def create_bucket(self, bucket_name: str) -> list[dict]:
        """Create a bucket if it does not exist."""
        self._ensure_folder(bucket_name)
        return []

    def stat(self, bucket_name: str, object_name: str) -> list[dict]:
        """Return an object's size without reading it, or no rows if it does not exist."""
        info = self.info(bucket_name, object_name)
        return [_row(bucket_name, object_name, info.size)] if info.is_file else []

    def get(self, bucket_name: str, object_name: str) -> list[dict]:
        """Return an object's content, or no rows if it does not exist."""
        stat_rows = self.stat(bucket_name, object_name)
        return [
            {**row, "payload": self._read(bucket_name, object_name)}
            for row in stat_rows
        ]

    def get_lines(
        self, bucket_name: str, object_name: str, start: int, stop: int
    ) -> list[dict]:
        """Return the complete lines that begin within a byte range, and their ``start`` offset."""
        info = self.info(bucket_name, object_name)
        if not info.is_file:
            return []
        with self.system.open_input_file(info.path) as file:
            offset = _find_next_line_start(file, start, stop)
            if offset >= min(stop, info.size):
                return []
            lines = file.read_at(
                _find_next_line_start(file, stop, info.size) - offset, offset
            )
        return [
            {
                **_row(bucket_name, object_name, len(lines)),
                "start": offset,
                "payload": lines,
            }
        ]

    def put(self, bucket_name: str, object_name: str, payload: bytes) -> list[dict]:
        """Create or overwrite an object, creating its bucket if needed."""
        self.write(f"{bucket_name}/{object_name}", [payload], len(payload))
        return [{**_row(bucket_name, object_name, len(payload)), "action": "stored"}]

    def compare(self, bucket_name: str, object_name: str, payload: bytes) -> list[dict]:
        """Classify an object as added, updated or unchanged, omitting the payload if unchanged."""
        row = _row(bucket_name, object_name, len(payload))
        stat_rows = self.stat(bucket_name, object_name)
        if stat_rows == [row] and self._read(bucket_name, object_name) == payload:
            return [{**row, "action": "unchanged"}]
        return [
            {**row, "action": "updated" if stat_rows else "added", "payload": payload}
        ]

    def buckets(self) -> Iterator[dict]:
        """Yield the name of every bucket."""
        for name, _ in self._entries():
            if re.fullmatch(f"{BUCKET_NAME_PATTERN}/", name):
                yield {"bucket_name": name.removesuffix("/")}

    def top_level(self, bucket_name: str) -> Iterator[dict]:
        """Yield a bucket's top-level objects and directories, unverified. Sizes may be null."""
        fallback_names = {
            "".join(name.partition("/")[:2]) for name in self._names_aside(bucket_name)
        }
        for name, size in self._entries(bucket_name):
            fallback_names.discard(name)
            yield _row(bucket_name, name, size)
        yield from (_row(bucket_name, name, None) for name in fallback_names)

    def files_in(self, bucket_name: str, object_name: str) -> Iterator[dict]:
        """Yield the objects directly in a directory, except fallback objects. Sizes may be null."""
        for entry, size in self._entries(bucket_name, object_name):
            if not entry.endswith("/"):
                yield _row(bucket_name, object_name + entry, size)

    def set_aside(self, bucket_name: str, object_name: str = "") -> Iterator[dict]:
        """Yield the objects under a prefix that are stored at fallback paths, with null sizes."""
        names = self._names_aside(bucket_name)
        return (
            _row(bucket_name, name, None)
            for name in names
            if name.startswith(object_name)
        )

    def confirm(
        self, bucket_name: str, object_name: str, n_bytes: int | None
    ) -> list[dict]:
        """Verify a listing entry: fill in an object's size, or drop a directory with no objects."""
        rows = [_row(bucket_name, object_name, n_bytes)]
        if object_name.endswith("/"):
            return rows if self.holds_object(bucket_name, object_name) else []
        return self.stat(bucket_name, object_name) if n_bytes is None else rows

    def walk(
        self, bucket_name: str, object_name: str, max_requests: int
    ) -> Iterator[dict]:
        """Yield the named object, or recursively list the files under a directory.

        Entries that cannot be visited within ``max_requests`` are yielded with a null size.
        """
        pending, n_requests = deque([object_name]), 1
        while pending:
            name = pending.popleft()
            if name and not name.endswith("/"):
                yield from self.stat(bucket_name, name)
                continue
            for entry, size in self._entries(bucket_name, name):
                if size is None and n_requests < max_requests:
                    pending.append(name + entry)
                    n_requests += 1
                else:
                    yield _row(bucket_name, name + entry, size)

    def holds_object(self, bucket_name: str, prefix: str = "") -> bool:
        """Check whether a directory contains an object at any depth."""
        pending = [prefix]
        while pending:
            directory = pending.pop()
            for entry, _ in self._entries(bucket_name, directory):
                if not entry.endswith("/"):
                    return True
                pending.append(directory + entry)
        return any(self.set_aside(bucket_name, prefix))

    def read(self, name: str) -> Iterator[bytes]:
        """Stream a file under the root in fixed-size chunks."""
        with self.system.open_input_file(self.info(name).path) as file:
            size = file.size()
            for start in range(0, size, BYTES_PER_CHUNK):
                yield file.read_at(min(BYTES_PER_CHUNK, size - start), start)

    def write(self, name: str, chunks: Iterable[bytes], n_bytes: int) -> None:
        """Atomically write a file under the root.

        On a store without directories, a file becomes visible only on close, and a move is a copy.
        Small files can skip staging there, provided that they are fully buffered first.
        """
        if self.has_folders or n_bytes > BYTES_PER_CHUNK:
            self._create_through_draft(name, chunks)
        else:
            buffered_chunks = list(chunks)
            self._place(name, lambda path: self._create(path, buffered_chunks))

    def info(self, *parts: str) -> FileInfo:
        """Return the ``FileInfo`` of a bucket or object, checking its fallback path if needed."""
        name = "/".join(parts)
        primary_info = self._plain_info(name)
        return (
            primary_info
            if primary_info.is_file
            else self._info_aside(name) or primary_info
        )

    def path(self, *parts: str) -> str:
        """Return the file system path of a bucket, directory or object."""
        return "/".join(part.removesuffix("/") for part in (self.root, *parts) if part)

    def _ensure_folder(self, directory: str) -> None:
        if directory not in self._known_folders:
            self.system.create_dir(self.path(directory))
            self._known_folders.add(directory)

    def _may_hold(self, name: str) -> bool:
        is_within_limit = (
            self.has_folders or len(self.path(name).encode()) <= _MAX_KEY_BYTES
        )
        return is_within_limit and "\0" not in name

    def _plain_info(self, name: str) -> FileInfo:
        if self._may_hold(name):
            with _suppress_invalid_path_errors():
                return self.system.get_file_info(self.path(name))
        return FileInfo(self.path(name), FileType.NotFound)

    def _info_aside(self, name: str) -> FileInfo | None:
        if not self.has_folders and self._may_hold(name):
            return None
        info = self._plain_info(_aside(name))
        return info if info.is_file else None

    def _names_aside(self, bucket_name: str) -> Iterator[str]:
        for entry, _ in self._entries(_ASIDE, bucket_name):
            if not entry.endswith(ORIGINAL_NAME_SUFFIX):
                original_name = self._read(
                    _ASIDE, f"{bucket_name}/{entry}{ORIGINAL_NAME_SUFFIX}"
                )
                yield original_name.decode().partition("/")[2]

    def _place(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write a file to its primary path if possible, otherwise to its fallback path.

        A file that already exists at its fallback path stays there.
        """
        parent = name.rpartition("/")[0]
        if self._may_hold(name) and not self._info_aside(name):
            with _suppress_invalid_path_errors():
                self._ensure_folder(
                    parent if self.has_folders else parent.partition("/")[0]
                )
                write_fn(self.path(name))
                return
        if re.fullmatch(BUCKET_NAME_PATTERN, bucket := parent.partition("/")[0]):
            with _suppress_invalid_path_errors():
                self._ensure_folder(bucket)
        self._ensure_folder(_aside(name).rpartition("/")[0])
        if not self._info_aside(name):
            self._create(
                self.path(_aside(name) + ORIGINAL_NAME_SUFFIX), [name.encode()]
            )
        write_fn(self.path(_aside(name)))

    def _create_through_draft(self, name: str, chunks: Iterable[bytes]) -> None:
        staging_path = self.path(_DRAFTS, uuid.uuid4().hex)
        self._ensure_folder(_DRAFTS)
        try:
            self._create(staging_path, chunks)
            self._place(name, lambda path: self.system.move(staging_path, path))
        except (OSError, pa.ArrowInvalid):
            with suppress(OSError):
                self.system.delete_file(staging_path)
            raise

    def _create(self, path: str, chunks: Iterable[bytes]) -> None:
        with self.system.open_output_stream(path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def _read(self, bucket_name: str, object_name: str) -> bytes:
        return b"".join(self.read(f"{bucket_name}/{object_name}"))

    def _entries(self, *parts: str) -> Iterator[tuple[str, int | None]]:
        """Yield the name and size of each directory entry. Subdirectory names end in ``/``.

        The size is None unless the listing provides it without an extra request.
        """
        directory = self.path(*parts)
        if not self.is_mounted:
            for info in self.system.get_file_info(
                FileSelector(directory, allow_not_found=True)
            ):
                yield (
                    (info.base_name, info.size)
                    if info.is_file
                    else (f"{info.base_name}/", None)
                )
        elif os.path.isdir(directory):
            with os.scandir(directory) as entries:
                for entry in entries:
                    yield entry.name + (
                        "/" if entry.is_dir(follow_symlinks=False) else ""
                    ), None


def _row(bucket_name: str, object_name: str, n_bytes: int | None) -> dict:
    return {"bucket_name": bucket_name, "object_name": object_name, "n_bytes": n_bytes}


def _aside(name: str) -> str:
    bucket = quote(name.partition("/")[0])[:63]
    return f"{_ASIDE}/{bucket}/{sha256(name.encode()).hexdigest()}"


@contextmanager
def _suppress_invalid_path_errors() -> Iterator[None]:
    """Suppress errors raised because the file system cannot represent a path."""
    try:
        yield
    except OSError as error:
        if error.errno not in _INVALID_PATH_ERRNOS:
            raise


def _find_next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after ``offset``, scanning up to roughly ``limit``."""
    if offset == 0:
        return 0
    for start in range(offset - 1, min(limit, file.size()), _SCAN_CHUNK_BYTES):
        if (line_end := file.read_at(_SCAN_CHUNK_BYTES, start).find(b"\n")) >= 0:
            return start + line_end + 1
    return file.size()
