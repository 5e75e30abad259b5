"""Ingest raw files, writing valid records to a table and invalid records to quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusmill import schemas
from corpusmill.functions.text import RESERVED_TOKENS
from corpusmill.operators.splitting import Splits
from corpusmill.plans.prepare import prepare
from corpusmill.session import run_concurrently
from corpusmill.settings import Settings
from corpusmill.sources.deliveries import (
    STATUS_OK,
    parse_csv,
    parse_documents,
    parse_json_lines,
)
from corpusmill.sources.object_store import ObjectStore
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.vocabulary_files import (
    VOCABULARY_FILE_NAME,
    validate_vocabularies,
    explode_vocabularies,
)
from corpusmill.workspace import materialize

CORPUS, QUARANTINE = "corpus", "quarantine"


def ingest(
    parsed_df: DataFrame, folder: str, load: str, evidence: str = "record"
) -> DataFrame:
    """Append the output of a ``sources.deliveries`` parser to the tables in ``folder``.

    Valid rows go to ``corpus``. Invalid rows go to ``quarantine`` with their raw input in the
    ``evidence`` column. Re-ingesting the same ``load`` replaces it. Returns all rows.
    """
    spark = parsed_df.sparkSession
    records_df, valid_df, invalid_df = _split_valid_invalid(parsed_df, evidence)
    run_concurrently(
        spark,
        lambda: StoredTable(spark, folder, CORPUS).append(valid_df, load),
        lambda: StoredTable(spark, folder, QUARANTINE).append(invalid_df, load),
    )
    return records_df


def parse_objects(
    store: ObjectStore,
    extension: str,
    schema: str = schemas.CORPUS_RECORD,
    prefix: str = "",
) -> tuple[DataFrame, str]:
    """Parse a store's ``.jsonl`` or ``.csv`` objects as records, or ``.txt`` objects as documents.

    ``prefix`` optionally limits the listing to a bucket or folder. Returns the rows for ``ingest``
    and the name of their raw input column. Record files are read in parallel byte ranges.
    """
    object_name = F.col("object_name")
    objects_df = store.list_objects(prefix).filter(
        object_name.endswith(extension) & ~object_name.endswith(VOCABULARY_FILE_NAME)
    )
    if extension == ".jsonl":
        return (
            parse_json_lines(store.download_lines(objects_df).drop("n_bytes"), schema),
            "record",
        )
    if extension == ".csv":
        chunks_df = (
            store.download_csv(objects_df)
            .drop("n_bytes")
            .withColumnRenamed("start", "_start")
        )
        return (
            parse_csv(chunks_df, schema, F.col("_start") == 0).drop("_start"),
            "record",
        )
    return parse_documents(store.download(objects_df).drop("n_bytes")), "payload"


def ingest_vocabularies(files_df: DataFrame, folder: str, load: str) -> DataFrame:
    """Return the entries of valid vocabulary files and record invalid files in ``quarantine``."""
    validated_df = materialize(validate_vocabularies(files_df), "vocabularies")
    invalid_df = validated_df.filter(F.col("reason").isNotNull()).drop("tokens")
    StoredTable(files_df.sparkSession, folder, QUARANTINE).append(invalid_df, load)
    return explode_vocabularies(validated_df)


def load_latest_valid_vocabulary(
    files_df: DataFrame, order_cols: Sequence[str], folder: str
) -> DataFrame:
    """Return the entries of the latest valid vocabulary file, ordered by ``order_cols``.

    A valid file must also start with the reserved tokens. The result is empty if no file is valid.
    Invalid files are recorded in ``quarantine`` with the rejection reason.
    """
    validated_df = materialize(
        validate_vocabularies(files_df, RESERVED_TOKENS), "vocabularies"
    )
    is_valid = F.col("reason").isNull()
    invalid_df = validated_df.filter(~is_valid).drop("tokens")
    StoredTable(files_df.sparkSession, folder, QUARANTINE).replace(invalid_df)
    latest_key = (
        validated_df.filter(is_valid).select(F.max(F.struct(*order_cols))).scalar()
    )
    return materialize(
        explode_vocabularies(validated_df.filter(F.struct(*order_cols) == latest_key)),
        "vocabulary",
    )


def prepare_from_store(store: ObjectStore, settings: Settings) -> Splits:
    """Prepare splits from all JSON Lines objects in a store, using the configured raw schema.

    Invalid lines go to ``quarantine`` under the root folder, with their source object's name. To
    publish the splits and the cleaner, set the root folder to a bucket in the store.
    """
    schema = settings.raw_data.schema
    _, valid_df, invalid_df = _split_valid_invalid(
        *parse_objects(store, ".jsonl", schema)
    )
    quarantine_table = StoredTable(store.spark, settings.folders.root, QUARANTINE)
    splits, _ = run_concurrently(
        store.spark,
        lambda: prepare(valid_df.select(StructType.fromDDL(schema).names), settings),
        lambda: quarantine_table.replace(invalid_df),
    )
    quarantine_table.discard_superseded()
    return splits


def _split_valid_invalid(
    parsed_df: DataFrame, evidence: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the rows so they are parsed only once, and return (all, valid, invalid)."""
    is_valid = F.col("status") == STATUS_OK
    records_df = materialize(
        parsed_df.withColumn(evidence, F.when(~is_valid, F.col(evidence))), "records"
    )
    return (
        records_df,
        records_df.filter(is_valid).drop("status", evidence),
        records_df.filter(~is_valid),
    )
