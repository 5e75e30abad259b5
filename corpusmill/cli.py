"""Command-line interface: ``python -m corpusmill <job> <arguments>``.

Each job is a function in this module. Its docstring is used as the help text, and its parameters
define the command-line arguments.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from corpusmill import schemas
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.plans import datasets, monitoring, storage, training
from corpusmill.plans import ingest as ingesting
from corpusmill.plans import refit as refitting
from corpusmill.plans.export import export_datasets
from corpusmill.plans.prepare import (
    SPLIT_COLUMN,
    get_or_prepare,
    read_raw_data,
    assign_splits,
)
from corpusmill.plans.updates import merge_into_splits
from corpusmill.session import build_session
from corpusmill.settings import Settings
from corpusmill.sources.corpus import RECORD_FORMATS, read_corpus
from corpusmill.sources.object_store import ObjectStore
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.transfers import download_files, upload_files
from corpusmill.sources.vocabulary_files import load_vocabulary
from corpusmill.streaming.jobs import JOBS, start_job
from corpusmill.streaming.runner import StreamOutput

_ARGUMENTS = {
    "settings": {"help": "a JSON, TOML or YAML settings file"},
    "source": {"help": "the path of the input"},
    "out": {"help": "the folder for the results"},
    "store": {"help": "the root of an object store: a shared folder or a URI"},
    "target": {"help": "the root of the object store to copy to"},
    "manifest": {"help": "a table of bucket_name, object_name and file_path"},
    "folder": {"help": "the folder to which each file_path is relative"},
    "table": {"help": "the folder of a stored table"},
    "data_dir": {"help": "the folder of the standard tables, each in <name>.parquet"},
    "name": {"help": "a query as <module>.<function>, such as reports.vocab_coverage"},
    "job": {"choices": JOBS},
    "ending": {"choices": (".jsonl", ".csv", ".txt"), "help": "which objects to parse"},
    "load": {
        "help": "a name for this delivery; an earlier one of that name is replaced"
    },
    "force": {"action": "store_true", "help": "clean even if the splits are saved"},
    "epochs": {"type": int, "help": "how many passes over train there are in all"},
    "file_format": {"choices": RECORD_FORMATS, "help": "the file format of the input"},
    "schema": {"help": "the columns of the input, as Spark DDL"},
    "under": {"help": "only this bucket, or this bucket/folder"},
    "keep_loads": {
        "type": int,
        "help": "also fold appended loads, all but this many newest",
    },
    "vocabulary": {"help": "the folder that holds vocab.txt"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else catch up and end"
    },
}

_log = logging.getLogger(__name__)


def prepare(spark: SparkSession, settings: Settings, force: bool = False) -> None:
    """Split and clean the raw corpus, unless its splits are already saved."""
    get_or_prepare(spark, settings, force)


def update(
    spark: SparkSession,
    settings: Settings,
    source: str,
    file_format: str = "parquet",
    schema: str = schemas.TABLES["text_updates"],
) -> None:
    """Merge a table of inserted, updated and deleted texts into the saved splits."""
    merge_into_splits(read_corpus(spark, source, file_format, schema), settings)


def batch_corpus(spark: SparkSession, settings: Settings, force: bool = False) -> None:
    """Prepare the corpus, then write weighted batches for a classifier."""
    datasets.corpus_to_batches(spark, settings, force)


def batch_pairs(spark: SparkSession, settings: Settings, force: bool = False) -> None:
    """Split and clean text pairs, then write batches for a sequence model."""
    datasets.pairs_to_batches(spark, settings, force)


def tokenize_pairs(spark: SparkSession, settings: Settings) -> None:
    """Split text pairs and write them as batches, without any cleaning."""
    datasets.tokenize_pairs(read_raw_data(spark, settings), settings)


def encode_pairs(
    spark: SparkSession, settings: Settings, vocabulary: str, out: str
) -> None:
    """Encode and pad text pairs with an existing vocab.txt, without fitting a tokenizer."""
    tokenizer = Tokenizer.from_vocabulary(
        load_vocabulary(spark, vocabulary), settings.tokenizer
    )
    text_cols = settings.columns.text, settings.columns.target
    pairs_df = assign_splits(
        read_raw_data(spark, settings), settings
    ).withColumnRenamed(SPLIT_COLUMN, "split")
    _write_output(tokenizer.encode_pairs(pairs_df, *text_cols).drop(*text_cols), out)


def refit(spark: SparkSession, settings: Settings) -> None:
    """Rebuild splits and batches from the current corpus, and map the old ids to the new ones."""
    refitting.refit(spark, settings)


def export(spark: SparkSession, settings: Settings, out: str) -> None:
    """Export the saved splits and batches as plain Parquet directories, along with vocab.txt."""
    export_datasets(spark, settings.folders, out)


def shuffle(spark: SparkSession, settings: Settings, out: str, epochs: int = 1) -> None:
    """Prepare the corpus, then shard the train split into a new directory, reshuffled per epoch."""
    datasets.shuffle_train(spark, settings, out, epochs)


def train_classifier(
    spark: SparkSession, settings: Settings, force: bool = False
) -> None:
    """Prepare the corpus, then train a baseline classifier and report its validation accuracy."""
    training.train_classifier(spark, settings, force)


def score_classifier(spark: SparkSession, settings: Settings) -> None:
    """Report the accuracy of the saved cleaner and classifier on the raw test split."""
    training.evaluate_on_test(spark, settings)


def classify(spark: SparkSession, settings: Settings, source: str, out: str) -> None:
    """Predict labels for new raw texts with the same format and schema as the raw corpus."""
    raw_config = settings.raw_data
    texts_df = read_corpus(
        spark, source, raw_config.file_format, raw_config.schema, settings.columns
    )
    _write_output(training.classify(texts_df, settings.folders), out)


def train_sequence_model(
    spark: SparkSession, settings: Settings, epochs: int = 2
) -> None:
    """Train or resume a sequence model on the saved batches, then predict on the val split."""
    training.train_sequence_model(spark, settings.folders, epochs)


def upload(
    spark: SparkSession,
    store: str,
    manifest: str,
    folder: str,
    out: str,
    file_format: str = "parquet",
) -> None:
    """Upload the files listed in a manifest and report the status of each."""
    manifest_df = read_corpus(spark, manifest, file_format, schemas.FILE_MANIFEST)
    _write_output(upload_files(ObjectStore(spark, store), manifest_df, folder), out)


def download(
    spark: SparkSession,
    store: str,
    manifest: str,
    folder: str,
    out: str,
    file_format: str = "parquet",
) -> None:
    """Download the objects listed in a manifest and report the status of each."""
    manifest_df = read_corpus(spark, manifest, file_format, schemas.FILE_MANIFEST)
    _write_output(download_files(ObjectStore(spark, store), manifest_df, folder), out)


def mirror(spark: SparkSession, store: str, target: str, out: str) -> None:
    """Copy new and changed objects to another store and report the status of each object."""
    _write_output(
        storage.mirror(ObjectStore(spark, store), ObjectStore(spark, target)), out
    )


def list_objects(spark: SparkSession, store: str, out: str, under: str = "") -> None:
    """Write an inventory of the objects in a store."""
    _write_output(ObjectStore(spark, store).list_objects(under), out)


def ingest(
    spark: SparkSession,
    store: str,
    ending: str,
    load: str,
    out: str,
    under: str = "",
    schema: str = schemas.CORPUS_RECORD,
) -> None:
    """Parse a store's corpus files into a corpus table and quarantine corrupt records."""
    parsed_df, evidence = ingesting.parse_objects(
        ObjectStore(spark, store), ending, schema, under
    )
    ingesting.ingest(parsed_df, out, load, evidence)


def load_requests(
    spark: SparkSession, source: str, out: str, file_format: str = "parquet"
) -> None:
    """Incrementally merge new requests from a request log into the hourly counts."""
    requests_df = read_corpus(
        spark, source, file_format, schemas.TABLES["http_requests"]
    )
    monitoring.load_request_log(requests_df, out)


def load_scrapes(
    spark: SparkSession, source: str, out: str, file_format: str = "parquet"
) -> None:
    """Incrementally parse new metric scrapes into samples."""
    scrapes_df = read_corpus(
        spark, source, file_format, schemas.TABLES["metric_scrapes"]
    )
    monitoring.ingest_scrapes(scrapes_df, out)


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    out: str,
    every: str | None = None,
    settings: Settings | None = None,
) -> None:
    """Run a streaming job on new files in its source tables, resuming from its checkpoint."""
    output = StreamOutput(spark, out, every)
    start_job(job, data_dir, output, settings)
    output.wait()


def query(spark: SparkSession, name: str, data_dir: str, out: str) -> None:
    """Run a predefined query and save its result."""
    module_name, _, function_name = name.partition(".")
    query_func = getattr(
        importlib.import_module(f"corpusmill.queries.{module_name}"), function_name
    )
    _write_output(query_func(spark, data_dir), out)


def compact(spark: SparkSession, table: str, keep_loads: int | None = None) -> None:
    """Compact a stored table after many merges and print the superseded directories."""
    stored_table = StoredTable(spark, table)
    stored_table.compact(keep_loads)
    print(*stored_table.superseded(), sep="\n")


COMMANDS = (
    prepare,
    update,
    batch_corpus,
    batch_pairs,
    tokenize_pairs,
    encode_pairs,
    refit,
    export,
    shuffle,
    train_classifier,
    score_classifier,
    classify,
    train_sequence_model,
    upload,
    download,
    mirror,
    list_objects,
    ingest,
    load_requests,
    load_scrapes,
    stream,
    query,
    compact,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("corpusmill").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(options.pop("master"))
    if options.get("settings"):
        options["settings"] = Settings.load(spark, options["settings"])
    command(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "corpusmill", description="Turn raw text into datasets."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add each parameter after ``spark`` as a positional, or as an option if it has a default."""
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        arg_spec = _ARGUMENTS[parameter.name]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **arg_spec)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(option, default=parameter.default, **arg_spec)


def _write_output(df: DataFrame, folder: str) -> None:
    StoredTable(df.sparkSession, folder).replace(df)
    _log.info("The result is in %s", folder)
