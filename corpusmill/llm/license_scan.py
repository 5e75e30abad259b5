"""Licence name and notice detection by diagonal voting, using only built-in Spark functions.

Document k-grams are joined to template k-grams on their hash. Each match votes for a diagonal: the
document position minus the template position. A verbatim notice puts all its votes on one diagonal.
Each inserted or deleted word shifts later votes to an adjacent diagonal, so nearby diagonals are
merged into bands. Each resulting span is verified by aligning its matches in order.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.llm.documents import row_key, text_or_empty
from corpusmill.llm.license_templates import TEMPLATES, LicenseTemplate
from corpusmill.workspace import materialize

# Broadcast templates up to this total character count. Above it, Spark picks the join strategy.
BROADCAST_CHARS = 2**21

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 4,
    max_drift: int = 12,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified ``spans``, in text order, for each row.

    Each span has zero-based ``first_word`` and ``last_word``, ``template``, ``label`` and
    ``score``: the aligned word count divided by the span or template length, whichever is greater.
    Spans from different templates may overlap. Templates shorter than ``2 * gram_words`` words are
    matched on bigrams. Diagonals at most ``max_drift`` apart are merged, provided the template's
    ``min_score`` tolerates that many unmatched words.

    Null or empty texts have no words and no spans. Spans at the same position are sorted by
    template. Texts are not truncated, duplicate rows get identical results, and other columns are
    ignored.
    """
    word_counts = [
        len(re.findall(_WORD_PATTERN, template.text)) for template in templates
    ]
    if not word_counts or not all(word_counts) or gram_words < 1:
        raise ValueError(
            "There must be templates, each with words, and gram_words of 1 or more."
        )
    lengths = [
        gram_words if n_words >= 2 * gram_words else min(n_words, 2)
        for n_words in word_counts
    ]
    catalog = _build_template_catalog(docs.sparkSession, templates, lengths)
    ngram_index = _hash_ngrams(catalog, sorted(set(lengths))).filter(
        "k = own_k AND place + k <= n_words"
    )
    ngram_index = ngram_index.select(
        *("hash", "template_no"),
        *(F.col(name).alias(f"template_{name}") for name in ("k", "place", "ahead")),
    )
    catalog = catalog.select("*", F.size(_words()).alias("size")).drop("text")
    if sum(len(template.text) for template in templates) <= BROADCAST_CHARS:
        ngram_index = F.broadcast(ngram_index)
        catalog = F.broadcast(catalog)

    doc_ngrams = _hash_ngrams(
        docs.select(row_key(), text_or_empty()), sorted(set(lengths))
    )
    is_match = F.slice("ahead", 1, F.col("k")) == F.slice(
        "template_ahead", 1, F.col("template_k")
    )
    # The position after the last word never matches, so it serves as a sentinel for each input row.
    is_sentinel = (F.col("place") == F.col("n_words")) & (F.col("k") == lengths[0])
    votes_and_sentinels = materialize(
        doc_ngrams.join(ngram_index, "hash", "left")
        .filter((F.col("template_no").isNotNull() & is_match) | is_sentinel)
        .select("row_key", "place", "template_no", "template_place"),
        "license-votes",
    )
    votes = votes_and_sentinels.filter(F.col("template_no").isNotNull())
    spans = materialize(
        _verify_bands(_group_diagonal_bands(votes, catalog, max_drift)), "license-spans"
    )
    return (
        votes_and_sentinels.filter(F.col("template_no").isNull())
        .join(spans, "row_key", "left")
        .select(
            "row_key.doc_id",
            F.col("place").cast("bigint").alias("n_words"),
            F.coalesce("spans", F.array()).alias("spans"),
        )
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], lengths: list[int]
) -> DataFrame:
    rows = [
        F.struct(
            *map(
                F.lit,
                (
                    i,
                    template.name,
                    template.label,
                    template.text,
                    float(template.min_score),
                    k,
                ),
            )
        )
        for i, (template, k) in enumerate(zip(templates, lengths))
    ]
    catalog = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    return catalog.toDF(
        "template_no", "template", "label", "text", "min_score", "own_k"
    )


def _words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _hash_ngrams(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the n-gram ``hash`` for each length ``k`` and each ``place`` from 0 to ``n_words``.

    ``ahead`` holds the words starting at that position, null-padded past the end of the text.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    n_words = F.size("words")
    shifted = [
        F.slice("words", offset + 1, n_words) for offset in range(1, max(lengths))
    ]
    windows = F.arrays_zip("words", *shifted, F.array_repeat(F.lit(False), n_words + 1))
    lookahead = [
        F.col("rolling")[name] for name in ["words", *map(str, range(1, max(lengths)))]
    ]
    hashes = [
        value for k in lengths for value in (F.lit(k), F.xxhash64(*lookahead[:k]))
    ]
    return (
        texts.select(*other_cols, _words().alias("words"))
        .select(*other_cols, n_words.alias("n_words"), windows.alias("all_rolling"))
        .select(
            *other_cols,
            "n_words",
            F.posexplode_outer("all_rolling").alias("place", "rolling"),
        )
        .select("*", F.stack(F.lit(len(lengths)), *hashes).alias("k", "hash"))
        .select(
            *other_cols,
            "n_words",
            "place",
            "k",
            "hash",
            F.array(*lookahead).alias("ahead"),
        )
    )


def _group_diagonal_bands(
    votes: DataFrame, catalog: DataFrame, max_drift: int
) -> DataFrame:
    """Group nearby diagonals into bands and collect each band's ``matches`` in text order."""
    max_unmatched = F.floor((1 - F.col("min_score")) * F.col("size"))
    diagonal_window = Window.partitionBy("row_key", "template_no").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    return (
        votes.groupBy("row_key", "template_no", diagonal)
        .agg(F.collect_set(F.struct("place", "template_place")).alias("matches"))
        .join(catalog, "template_no")
        .withColumn("is_apart", drift > F.least(max_unmatched, F.lit(max_drift)))
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy("row_key", *catalog.columns, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
        .filter(
            F.size("matches") * F.col("own_k") >= F.col("min_score") * F.col("size")
        )
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Return each document's spans: the bands whose in-order alignment reaches ``min_score``."""

    def make_chain(match: Column, n_aligned: Column) -> Column:
        return F.struct(match.alias("last"), n_aligned.alias("n_aligned"))

    def extend_chain(acc: Column, match: Column) -> Column:
        deltas = (
            match[field] - acc["last"][field] for field in ("place", "template_place")
        )
        n_added = F.least(F.col("own_k"), *deltas)
        return F.when(
            n_added > 0, make_chain(match, acc["n_aligned"] + n_added)
        ).otherwise(acc)

    first_match = F.col("matches")[0]
    first_word = first_match["place"].cast("bigint")
    last_word = F.col("chain.last.place").cast("bigint") + F.col("own_k") - 1
    score = F.col("chain.n_aligned") / F.greatest("size", last_word - first_word + 1)
    bounds = first_word.alias("first_word"), last_word.alias("last_word")
    span = F.struct(*bounds, "template", "label", score.alias("score"))
    return (
        bands.withColumn(
            "chain",
            F.aggregate(
                "matches", make_chain(first_match, F.col("own_k")), extend_chain
            ),
        )
        .filter(score >= F.col("min_score"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
