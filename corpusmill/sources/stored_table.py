"""A Parquet table with atomic writes."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusmill.sources import files

DELETED_COLUMN = "_deleted"
MAX_CHANGE_SETS = 16

_MANIFEST_FILE = "manifest.json"
_DATA_PREFIX = "data"


@dataclass
class _Manifest:
    """The table's current data folders: base data by load name, then change sets, oldest first."""

    schema: dict
    loads: dict[str, str] = field(default_factory=dict)
    change_sets: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A table of immutable Parquet folders, with a manifest that lists the current ones.

    Every write creates a new folder and then swaps the manifest, so an interrupted job leaves the
    table unchanged and a reader keeps the snapshot it opened. Spark's overwrite mode guarantees
    neither, because it deletes first. ``superseded`` lists the folders that a retention job may
    delete. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, *names: str) -> None:
        self.spark = spark
        self.folder = files.join(folder, *names)

    def exists(self) -> bool:
        """Return whether any write to this table has been committed."""
        return files.exists(self.spark, files.join(self.folder, _MANIFEST_FILE))

    def notes(self) -> dict:
        """Return the metadata committed with the data, or an empty dict if there is no table."""
        return self._manifest().notes if self.exists() else {}

    def loads(self) -> list[str]:
        """Return the names of the table's loads, oldest first."""
        return list(self._manifest().loads) if self.exists() else []

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises ``FileNotFoundError`` if nothing is committed."""
        manifest = self._manifest()
        base_df = self._scan(
            StructType.fromJson(manifest.schema), *manifest.loads.values()
        )
        if not manifest.change_sets:
            return base_df
        changes_df = self._latest_changes(manifest)
        upserts_df = changes_df.filter(~F.col(DELETED_COLUMN)).select(base_df.columns)
        if not manifest.loads:
            return upserts_df
        key = F.struct(*manifest.key)
        unchanged_df = base_df.join(
            changes_df.select(key.alias("_key")), key == F.col("_key"), "left_anti"
        )
        return unchanged_df.unionByName(upserts_df)

    def read_loads(self, *loads: str) -> DataFrame:
        """Read the rows appended by the given loads."""
        manifest = self._manifest()
        return self._scan(
            StructType.fromJson(manifest.schema), *[manifest.loads[n] for n in loads]
        )

    def plain_folder(self) -> str | None:
        """Return the single Parquet folder that holds exactly the current snapshot, or None."""
        manifest = self._manifest()
        if manifest.change_sets or len(manifest.loads) != 1:
            return None
        return files.join(self.folder, *manifest.loads.values())

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the table's data and metadata, creating its folder if needed."""
        name = self._write(df)
        self._commit(
            _Manifest(df.schema.jsonValue(), {name: name}, notes=dict(notes or {}))
        )

    def note(self, notes: Mapping) -> None:
        """Merge ``notes`` into the metadata of an existing table."""
        manifest = self._manifest()
        manifest.notes.update(notes)
        self._commit(manifest)

    def append(self, df: DataFrame, load: str, notes: Mapping | None = None) -> None:
        """Append a named load, replacing any load of the same name so retries are idempotent."""
        manifest = self._manifest_for(df)
        if manifest.change_sets:
            raise ValueError(
                f"Compact the table in {self.folder} before appending to it."
            )
        manifest.loads[load] = self._write(df)
        manifest.notes.update(notes or {})
        self._commit(manifest)

    def upsert(
        self, changes_df: DataFrame, key: Sequence[str], notes: Mapping | None = None
    ) -> None:
        """Insert or replace rows by ``key``, and delete those flagged in ``DELETED_COLUMN``.

        ``changes_df`` must have at most one row per key; keys are compared null-safely. Only the
        changes are written, so the cost is independent of the table size. Change sets are merged
        once there are ``MAX_CHANGE_SETS`` of them. Each merge also deletes the folders superseded
        by the previous merge, if this run wrote them.
        """
        manifest = self._manifest_for(changes_df.drop(DELETED_COLUMN))
        if manifest.change_sets and manifest.key != list(key):
            raise ValueError(
                f"The table in {self.folder} is keyed by {manifest.key}, not {key}."
            )
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        manifest.key = list(key)
        manifest.notes.update(notes or {})
        if len(manifest.change_sets) >= MAX_CHANGE_SETS:
            self.discard_superseded()
            manifest.change_sets = [self._write(self._latest_changes(manifest))]
        manifest.change_sets.append(self._write(changes_df))
        self._commit(manifest)

    def compact(self, keep_loads: int | None = None) -> None:
        """Merge the change sets into the base data, so that reads are a plain scan again.

        If there are no change sets, merge all but the latest ``keep_loads`` loads into one. Merged
        loads lose the names that make retries idempotent, so all are kept by default. A stream
        needs its latest load to be kept.
        """
        manifest = self._manifest()
        if manifest.change_sets:
            self.replace(self.read(), manifest.notes)
        elif keep_loads is not None and len(manifest.loads) > keep_loads + 1:
            old_loads = list(manifest.loads)[: len(manifest.loads) - keep_loads]
            name = self._write(self.read_loads(*old_loads))
            manifest.loads = {
                name: name,
                **dict(list(manifest.loads.items())[len(old_loads) :]),
            }
            self._commit(manifest)

    def superseded(self) -> list[str]:
        """List the data folders the current snapshot does not use. Call only between writes."""
        manifest = self._manifest()
        in_use = {*manifest.loads.values(), *manifest.change_sets}
        return [
            files.join(self.folder, name)
            for name in files.list_folder(self.spark, self.folder)
            if name.startswith(f"{_DATA_PREFIX}-") and name not in in_use
        ]

    def discard_superseded(self) -> None:
        """Delete the ``superseded`` folders that were written by this run."""
        for folder in self.superseded():
            files.discard(self.spark, folder)

    def _latest_changes(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(DELETED_COLUMN, "boolean")
        change_sets = [self._scan(schema, name) for name in manifest.change_sets]
        if len(change_sets) == 1:
            return change_sets[0]
        versioned_dfs = (
            df.withColumn("_set_no", F.lit(i)) for i, df in enumerate(change_sets)
        )
        values = F.struct(*[name for name in schema.names if name not in manifest.key])
        return (
            reduce(DataFrame.union, versioned_dfs)
            .groupBy(*manifest.key)
            .agg(F.max_by(values, "_set_no").alias("_values"))
            .select(*manifest.key, "_values.*")
        )

    def _scan(self, schema: StructType, *names: str) -> DataFrame:
        if not names:
            columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(columns).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[files.join(self.folder, n) for n in names]
        )

    def _write(self, df: DataFrame) -> str:
        folder = files.generate_unique_path(self.folder, _DATA_PREFIX)
        df.write.parquet(folder)
        return folder.rpartition("/")[2]

    def _manifest(self) -> _Manifest:
        try:
            text = files.read_text(self.spark, files.join(self.folder, _MANIFEST_FILE))
        except FileNotFoundError:
            raise FileNotFoundError(
                f"No complete table is saved in {self.folder}."
            ) from None
        return _Manifest(**json.loads(text))

    def _manifest_for(self, df: DataFrame) -> _Manifest:
        if not self.exists():
            return _Manifest(df.schema.jsonValue())
        manifest = self._manifest()
        table_schema = StructType.fromJson(manifest.schema)
        if {
            column.name: column.dataType.simpleString() for column in table_schema
        } != dict(df.dtypes):
            raise ValueError(
                f"The table in {self.folder} holds {table_schema.simpleString()},"
                f" not {df.schema.simpleString()}."
            )
        return manifest

    def _commit(self, manifest: _Manifest) -> None:
        text = json.dumps(asdict(manifest), indent=2)
        files.write_text(self.spark, files.join(self.folder, _MANIFEST_FILE), text)
