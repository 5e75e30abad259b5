"""Storage for the train, val and test splits: three tables with separate schemas, saved as a unit."""

import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from corpusmill.operators.splitting import SPLIT_NAMES, Splits
from corpusmill.session import run_concurrently
from corpusmill.sources import files
from corpusmill.sources.stored_table import StoredTable


class SplitsFolder:
    """A folder with one table per split and a ``splits.json`` commit record for the last save.

    A save clears the commit record first and writes it last, so the partial output of an
    interrupted save is never loaded, either alone or mixed with an earlier save.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._record_path = files.join(folder, "splits.json")

    def table(self, split: str) -> StoredTable:
        """Return the stored table for a split."""
        return StoredTable(self.spark, self.folder, split)

    def save(
        self,
        splits: Splits,
        build_config: Mapping | None = None,
        extra_write: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite the saved splits, creating the folder if needed.

        ``build_config`` records how the splits were built. ``extra_write`` saves anything else
        that must exist before the commit. Files from an earlier save by this run are then deleted.
        """
        self.invalidate()
        writes = [partial(self.table(name).replace, df) for name, df in splits.items()]
        run_concurrently(self.spark, extra_write, *writes)
        self._write_record({"save_id": uuid.uuid4().hex, "recipe": build_config})
        for name in SPLIT_NAMES:
            self.table(name).discard_superseded()

    def invalidate(self) -> None:
        """Mark the splits as incomplete until the next save has finished."""
        self._write_record({})

    def load(self) -> Splits:
        """Load the splits. Raises ``FileNotFoundError`` with the reason if they are incomplete."""
        self.save_id()
        return Splits(*(self.table(name).read() for name in SPLIT_NAMES))

    def save_id(self) -> str:
        """Return the last save's id. Raises ``FileNotFoundError`` if the splits are incomplete."""
        reason = self._fault()
        if reason:
            raise FileNotFoundError(
                f"The splits in {self.folder} are incomplete: {reason}."
            )
        return self._record()["save_id"]

    def holds(self, build_config: Mapping) -> bool:
        """Return whether the saved splits are complete and were built with exactly this config."""
        return not self._fault() and self._record()["recipe"] == json.loads(
            json.dumps(build_config)
        )

    def _fault(self) -> str | None:
        missing = [name for name in SPLIT_NAMES if not self.table(name).exists()]
        if missing:
            return f"{' and '.join(missing)} missing"
        return None if self._record() else "the last save did not finish"

    def _record(self) -> dict:
        if not files.exists(self.spark, self._record_path):
            return {}
        return json.loads(files.read_text(self.spark, self._record_path))

    def _write_record(self, record: Mapping) -> None:
        files.write_text(self.spark, self._record_path, json.dumps(record, indent=2))
