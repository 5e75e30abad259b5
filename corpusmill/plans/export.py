"""Export prepared data for training loaders that do not depend on Spark or this library."""

from functools import partial

from pyspark.sql import SparkSession

from corpusmill.operators.splitting import SPLIT_NAMES, TRAIN, VAL
from corpusmill.plans.datasets import load_datasets
from corpusmill.session import run_concurrently
from corpusmill.settings import OutputPaths
from corpusmill.sources import files
from corpusmill.sources.folder_copy import copy_parquet_folder
from corpusmill.sources.splits import SplitsFolder
from corpusmill.sources.stored_table import StoredTable
from corpusmill.sources.vocabulary_files import save_vocabulary


def export_datasets(
    spark: SparkSession, output_paths: OutputPaths, export_dir: str
) -> dict[str, str]:
    """Export the saved splits and batches as plain Parquet folders, along with ``vocab.txt``.

    Returns the paths of ``train``, ``val``, ``test``, ``train_batches`` and ``val_batches``. Each
    batch is one record, with its texts in order. All five are staged before any is published.
    They overwrite a previous export of this run. Folders created by anything else are never
    deleted: the export fails before writing if it would overwrite one.

    The saved files are copied as is. Spark rewrites a table only if it has edits merged in or
    the executors cannot copy it.
    """
    datasets = load_datasets(spark, output_paths)
    splits_folder = SplitsFolder(spark, output_paths.clean_data)
    dfs = dict(splits_folder.load().items())
    dfs |= {"train_batches": datasets.train, "val_batches": datasets.val}
    stored_tables = {name: splits_folder.table(name) for name in SPLIT_NAMES}
    for name in (TRAIN, VAL):
        stored_tables[f"{name}_batches"] = StoredTable(
            spark, output_paths.datasets, name
        )
    export_paths = {name: files.join(export_dir, name) for name in dfs}
    if conflicting_paths := [
        path for path in export_paths.values() if not files.is_replaceable(spark, path)
    ]:
        raise FileExistsError(
            f"This run did not make {conflicting_paths}. Export to another folder."
        )

    staging_dir = files.generate_unique_path(export_dir, ".export")

    def stage_table(name: str) -> str:
        source_path = stored_tables[name].plain_folder()
        if source_path and (
            copied_path := copy_parquet_folder(spark, source_path, staging_dir)
        ):
            return copied_path
        rewritten_path = files.generate_unique_path(staging_dir, name)
        dfs[name].write.parquet(rewritten_path)
        return rewritten_path

    try:
        staged_paths = run_concurrently(
            spark, *(partial(stage_table, name) for name in dfs)
        )
        for name, staged_path in zip(dfs, staged_paths):
            files.publish(spark, staged_path, export_paths[name])
    finally:
        files.discard(spark, staging_dir)
    save_vocabulary(datasets.tokenizer.vocabulary, export_dir)
    return export_paths
