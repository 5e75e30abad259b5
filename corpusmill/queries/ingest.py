"""Queries that ingest uploaded files into corpus records, vocabularies and splits."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusmill import schemas
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.plans.ingest import (
    ingest,
    ingest_vocabularies,
    load_latest_valid_vocabulary,
    prepare_from_store,
)
from corpusmill.queries.corpus import union_saved_splits
from corpusmill.queries.inputs import create_populated_store, save
from corpusmill.settings import (
    OutputPaths,
    RawDataSettings,
    Settings,
    TokenizerSettings,
    WordTablePaths,
)
from corpusmill.sources import files, vocabulary_files
from corpusmill.sources.corpus import conform_to_schema
from corpusmill.sources.deliveries import parse_csv, parse_documents, parse_json_lines
from corpusmill.sources.tables import read_deduplicated, read_table, table_path
from corpusmill.workspace import new_work_folder

_LOAD_ID = "uploads"
_RECORD_COLUMNS = ("upload_id", "status", "text_id", "lang", "class_label", "raw_text")
_ENCODED_PAIRS_SCHEMA = "pair_id bigint, upload_id bigint, input_ids array<int>, target_ids array<int>, n_unknown int"


def raw_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded JSON Lines files and return each line as a stored or quarantined record."""
    parsed_df = parse_json_lines(
        _read_uploads(spark, data_dir, _has_extension(".jsonl"))
    )
    return ingest(parsed_df, new_work_folder(spark, "json-ingest"), _LOAD_ID).select(
        *_RECORD_COLUMNS
    )


def raw_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded CSV files and return each row as a stored or quarantined record."""
    parsed_df = parse_csv(_read_uploads(spark, data_dir, _has_extension(".csv")))
    return ingest(parsed_df, new_work_folder(spark, "csv-ingest"), _LOAD_ID).select(
        *_RECORD_COLUMNS
    )


def raw_ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each uploaded text file as a document, or quarantine it with its raw bytes."""
    is_document = _has_extension(".txt") & ~_has_extension(
        vocabulary_files.VOCABULARY_FILE_NAME
    )
    parsed_df = parse_documents(_read_uploads(spark, data_dir, is_document))
    ingested_df = ingest(
        parsed_df, new_work_folder(spark, "text-ingest"), _LOAD_ID, evidence="payload"
    )
    return ingested_df.select("upload_id", "status", "raw_text", "n_bytes")


def vocab_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tokens and ids of every valid uploaded ``vocab.txt`` and report malformed files."""
    is_vocabulary = (
        _has_extension(vocabulary_files.VOCABULARY_FILE_NAME)
        & F.col("payload").isNotNull()
    )
    uploads_df = _read_uploads(spark, data_dir, is_vocabulary)
    return ingest_vocabularies(
        uploads_df, new_work_folder(spark, "vocabularies"), _LOAD_ID
    )


def tokenize_with_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each pair as padded ids using the latest valid uploaded ``vocab.txt``, without fitting.

    ``n_unknown`` counts the out-of-vocabulary words in both texts before truncation. The result is
    empty if there is no valid vocabulary file.
    """
    is_vocabulary = (
        _has_extension(vocabulary_files.VOCABULARY_FILE_NAME)
        & F.col("payload").isNotNull()
    )
    uploads_df = _read_uploads(spark, data_dir, is_vocabulary, "uploaded_at")
    work_dir = new_work_folder(spark, "vocabularies")
    vocab_df = load_latest_valid_vocabulary(
        uploads_df, ["uploaded_at", "upload_id"], work_dir
    )
    pairs_df = read_deduplicated(spark, data_dir, "text_pairs")
    first_entry = vocab_df.first()
    if first_entry is None:
        return save(
            conform_to_schema(
                pairs_df.limit(0), StructType.fromDDL(_ENCODED_PAIRS_SCHEMA)
            ),
            "encoded-pairs",
        )
    tokenizer = Tokenizer.from_vocabulary(vocab_df, TokenizerSettings(plain_words=True))
    encoded_df = tokenizer.encode_pairs(pairs_df, "input_text", "target_text")
    encoded_df = encoded_df.withColumn("upload_id", F.lit(first_entry["upload_id"]))
    return save(
        conform_to_schema(encoded_df, StructType.fromDDL(_ENCODED_PAIRS_SCHEMA)),
        "encoded-pairs",
    )


def bucket_to_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare splits from a store's JSON Lines objects, publish them to the store and read them back."""
    store = create_populated_store(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "uploads")
    candidate_names = (f"published-splits-{i}" for i in count())
    output_bucket = next(
        name
        for name in candidate_names
        if uploads_df.filter(F.col("bucket_name") == name).isEmpty()
    )
    settings = Settings(
        raw_data=RawDataSettings(
            store.root, "jsonl", schemas.CORPUS_RECORD, drop_repeats=False
        ),
        folders=OutputPaths(files.join(store.root, output_bucket)),
        word_tables=WordTablePaths(stop_words=table_path(data_dir, "stop_words")),
    )
    return union_saved_splits(prepare_from_store(store, settings)).select(
        "text_id", "split", "saved_text"
    )


def _has_extension(suffix: str) -> Column:
    return F.col("object_name").endswith(suffix)


def _read_uploads(
    spark: SparkSession, data_dir: str, condition: Column, *extra_cols: str
) -> DataFrame:
    uploads_df = read_table(spark, data_dir, "uploads").filter(condition)
    return uploads_df.select("upload_id", *extra_cols, "payload").dropDuplicates(
        ["upload_id"]
    )
