"""Pipeline that turns raw documents into packed training sequences.

Usage: ``spark-submit corpus_pipeline.py <tables directory> <new output directory>``. Every stage
except the last only filters rows. Each stage's output is written to shared storage and read back,
so losing an executor recomputes at most part of one stage. All stages accept an empty table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from corpusmill.llm.decontamination import drop_contaminated
from corpusmill.llm.exact_dedup import drop_exact_duplicates
from corpusmill.llm.near_dedup import drop_near_duplicates
from corpusmill.llm.packing import pack_sequences
from corpusmill.llm.queries import fit_quality_classifier, read_benchmark
from corpusmill.session import build_session
from corpusmill.sources import files
from corpusmill.sources.tables import repartition_if_few_row_groups, table_path
from corpusmill.workspace import tidying_up, new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows scoring below 0.5.

    Null and empty texts are scored as texts with no words. If there are no labels, all rows are
    kept.
    """
    return fit_quality_classifier(spark, docs, sf_dir).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Texts with no words never
    match, so they are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. A null or empty text becomes a single end-of-text token."""
    return pack_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    path = table_path(sf_dir, "documents")
    docs = repartition_if_few_row_groups(spark.read.parquet(path), path)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_work_folder(spark, name)
        with tidying_up(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(stage_dir)
        if previous_dir:
            files.discard(spark, previous_dir)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
