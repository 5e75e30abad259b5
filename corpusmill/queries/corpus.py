"""End-to-end queries on the labelled corpus: preparation, updates, batching and model training."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.batching import unbatch
from corpusmill.operators.splitting import Splits, union_splits
from corpusmill.plans import datasets, export, prepare, refit, training, updates
from corpusmill.queries.inputs import build_corpus_settings, fit_and_reload_cleaner
from corpusmill.settings import CleaningSteps, RawDataSettings, Settings
from corpusmill.sources import files
from corpusmill.sources.tables import read_table
from corpusmill.workspace import new_work_folder


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and save the splits using a settings file, and return all saved texts."""
    settings = build_corpus_settings(spark, data_dir)
    settings_file = files.join(settings.folders.root, "settings.json")
    settings.save(spark, settings_file)
    return union_saved_splits(
        prepare.prepare_splits(spark, Settings.load(spark, settings_file))
    )


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the splits with oversampling and count rows and distinct texts per split and label.

    Only train is rebalanced. Val and test keep the class distribution expected at inference time.
    """
    settings = replace(
        build_corpus_settings(spark, data_dir), cleaning=CleaningSteps(rebalance="over")
    )
    splits_df = union_splits(**prepare.prepare_splits(spark, settings)._asdict())
    return splits_df.groupBy("split", "class_label").agg(
        F.count("*").alias("n_rows"), F.count_distinct("text_id").alias("n_texts")
    )


def splits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the saved splits without refitting, and return all texts."""
    settings = build_corpus_settings(spark, data_dir)
    prepare.prepare_splits(spark, settings)
    merged = updates.merge_into_splits(
        read_table(spark, data_dir, "text_updates"), settings
    )
    return union_saved_splits(merged.load())


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the stored raw corpus and return all texts."""
    folder = new_work_folder(spark, "raw-corpus")
    updates.store_corpus(read_table(spark, data_dir, "raw_texts"), folder)
    corpus = updates.merge_into_corpus(
        read_table(spark, data_dir, "text_updates"), folder
    )
    return corpus.read().drop("created_at")


def corpus_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, tokenize and batch the labelled corpus, and return all saved examples."""
    examples = datasets.corpus_to_batches(
        spark, build_corpus_settings(spark, data_dir)
    ).rows()
    return examples.select(
        "text_id",
        "split",
        "input_ids",
        "label_id",
        "class_weight",
        "row_no",
        "batch_id",
    )


def dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the splits and batches twice to the same folder, and read back all exported texts."""
    settings = build_corpus_settings(spark, data_dir)
    folder = new_work_folder(spark, "export")
    datasets.corpus_to_batches(spark, settings)
    export.export_datasets(spark, settings.folders, folder)
    paths = export.export_datasets(spark, settings.folders, folder)
    exported = {name: spark.read.parquet(path) for name, path in paths.items()}
    unbatched = {
        name: unbatch(df) for name, df in exported.items() if "batch_id" in df.columns
    }
    return union_splits(**exported | unbatched).select(
        F.col("split").alias("dataset"),
        "text_id",
        F.coalesce("clean_text", "raw_text").alias("saved_text"),
        *("label_id", "one_hot", "input_ids", "class_weight", "batch_id"),
    )


def corpus_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the corpus, merge updates and refit, then return the old-to-new ID mapping."""
    folder = new_work_folder(spark, "raw-corpus")
    corpus = updates.store_corpus(read_table(spark, data_dir, "raw_texts"), folder)
    raw_settings = RawDataSettings(corpus.folder, drop_repeats=False)
    settings = replace(build_corpus_settings(spark, data_dir), raw_data=raw_settings)
    datasets.corpus_to_batches(spark, settings)
    updates.merge_into_corpus(read_table(spark, data_dir, "text_updates"), folder)
    return refit.refit(spark, settings)


def cleaner_state_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaner's word list and encoder entries after a save/load round trip."""
    cleaner = fit_and_reload_cleaner(spark, data_dir)

    def select_entries(
        kind: str, df: DataFrame, lang: Column, entry_col: str, value: Column
    ) -> DataFrame:
        columns = (F.lit(kind), lang.cast("string"), entry_col, value.cast("bigint"))
        return df.select(*columns).toDF("kind", "lang", "entry", "entry_value")

    null = F.lit(None)
    count = F.col("n_occurrences")
    label_id = F.col("label_id")
    return (
        select_entries("stop", cleaner.stop_words.entries, F.col("lang"), "word", null)
        .union(
            select_entries(
                "frequent", cleaner.frequent_words.entries, null, "word", count
            )
        )
        .union(
            select_entries(
                "label", cleaner.label_encoder.classes, null, "label", label_id
            )
        )
        .union(
            select_entries(
                "one_hot", cleaner.one_hot_encoder.classes, null, "label", label_id
            )
        )
    )


def label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the prepared train split; return actual and predicted val labels.

    The model and its validation accuracy, overall and per label, are saved alongside the cleaner.
    """
    return training.train_classifier(spark, build_corpus_settings(spark, data_dir))


def classify_raw_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted labels for raw test texts, using the saved cleaner and model."""
    settings = build_corpus_settings(spark, data_dir)
    training.train_classifier(spark, settings)
    return training.evaluate_on_test(spark, settings)


def union_saved_splits(splits: Splits) -> DataFrame:
    """Union the three prepared splits, with the cleaned or raw text as ``saved_text``."""
    texts = union_splits(**splits._asdict()).withColumn(
        "saved_text", F.coalesce("clean_text", "raw_text")
    )
    return texts.select("text_id", "split", "saved_text", "label_id", "one_hot")
