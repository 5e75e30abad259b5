"""Queries that run each operator with production settings over its full standard input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.decontamination import detect_contamination
from corpusmill.llm.exact_dedup import find_exact_duplicates
from corpusmill.llm.language_id import LanguageIdentifier
from corpusmill.llm.license_scan import scan_licenses
from corpusmill.llm.license_templates import COMMON_NAME_TEMPLATES
from corpusmill.llm.main_text import extract_main_text
from corpusmill.llm.near_dedup import find_near_duplicates
from corpusmill.llm.packing import pack_sequences
from corpusmill.llm.quality import QualityClassifier
from corpusmill.llm.shingles import JaccardSimilarity
from corpusmill.sources.tables import read_repartitioned, read_table, table_path


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that training data must not contain."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train on the quality labels of two thirds of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return QualityClassifier.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` give the count, first and last
    start positions, and labels of matches for the three most common licence names. ``labels`` also
    covers other names and licence notices, and ``score`` is the maximum over all ``spans``.
    """

    def join_labels(spans_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(spans_col)["label"])), ","
        )

    template_names = [template.name for template in COMMON_NAME_TEMPLATES]
    return (
        scan_licenses(read_repartitioned(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter("spans", lambda span: span["template"].isin(template_names)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            join_labels("base").alias("base_labels"),
            join_labels("spans").alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
            "spans",
        )
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line, with its character count."""
    text = F.array_join("blocks", " ")
    return extract_main_text(read_repartitioned(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        text.alias("text"),
        F.length(text).cast("bigint").alias("n_chars"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    similarity = JaccardSimilarity(shingle_words=3, min_percent=85)
    return find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"), similarity
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a digest of the matched item ids."""
    docs = read_repartitioned(spark, data_dir, "documents")
    report = detect_contamination(docs, read_benchmark(spark, data_dir))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    is_held_out = _in_fold(0, of=5)
    model = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = model.predict(read_repartitioned(spark, data_dir, "documents"))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with capacities of 512 to 8,192 tokens."""
    return pack_sequences(read_repartitioned(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One third of the documents are ``held_out`` from training."""
    model = fit_quality_classifier(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return model.score(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
