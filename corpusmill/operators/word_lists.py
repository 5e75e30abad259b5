"""Remove and replace words using lookup tables. Each operator transforms an array of words."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.stemming import stem
from corpusmill.operators.lookup import Lookup
from corpusmill.operators.word_counts import count_occurrences, get_top_words
from corpusmill.workspace import materialize_and_count, to_single_partition_df

# Languages with a built-in Spark stop word list, keyed by ISO 639-1 code.
BUILT_IN_LANGUAGES = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark's built-in stop word lists as a DataFrame of ``lang`` and ``word``."""
    entries = [
        {"lang": code, "word": word}
        for code, language in BUILT_IN_LANGUAGES.items()
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    return to_single_partition_df(spark, pa.Table.from_pylist(entries))


class StopWords:
    """Per-language stop words. ``entries`` holds distinct (lang, lowercase word) pairs."""

    def __init__(self, entries_df: DataFrame) -> None:
        self.entries = entries_df
        self._listed = Lookup(entries_df, ["word", "lang"], F.lit(True))

    @classmethod
    def from_list(cls, stop_words_df: DataFrame) -> "StopWords":
        """Build from a curated table of ``lang`` and ``word``, lowercasing and deduplicating it."""
        entries_df = stop_words_df.select("lang", F.lower("word").alias("word"))
        return cls(entries_df.filter(F.col("word") != "").distinct())

    def remove(
        self, df: DataFrame, words_col: str, lang: str, lowered: bool = False
    ) -> DataFrame:
        """Remove the stop words of each row's language. Set ``lowered`` if already lowercased."""
        return self._listed.drop_listed(
            df, words_col, lambda word: [_normalize_case(word, lowered), lang]
        )

    def flag(
        self, df: DataFrame, word_col: str, lang: str, output_col: str
    ) -> DataFrame:
        """Add a boolean stop word flag to a DataFrame with one word per row."""
        joined_df = self._listed.attach(df, [F.lower(word_col), lang], output_col)
        return joined_df.withColumn(output_col, F.col(output_col).isNotNull())


class FrequentWords:
    """The most frequent words in train. ``entries`` holds ``word`` and ``n_occurrences``."""

    def __init__(self, entries_df: DataFrame) -> None:
        self.entries = entries_df
        self._listed = Lookup(entries_df, ["word"], F.lit(True))

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        words: Column | str,
        top_n: int = 10,
        lowered: bool = False,
    ) -> "FrequentWords":
        """Find the ``top_n`` most frequent lowercased words across all languages."""
        counts_df = count_occurrences(
            train_df, words if lowered else F.transform(words, F.lower)
        )
        return cls(
            to_single_partition_df(
                train_df.sparkSession, get_top_words(counts_df, top_n).toArrow()
            )
        )

    def remove(self, df: DataFrame, words_col: str, lowered: bool = False) -> DataFrame:
        """Remove the frequent words, ignoring case."""
        return self._listed.drop_listed(
            df, words_col, lambda word: [_normalize_case(word, lowered)]
        )


class WordForms:
    """Normalizes lemmas and spellings. ``rules`` holds one ``replacement`` per (lang, word)."""

    def __init__(self, rules: DataFrame) -> None:
        self.rules = rules
        self._replacements = Lookup(rules, ["word", "lang"], "replacement")

    @classmethod
    def from_table(cls, word_forms_df: DataFrame) -> "WordForms":
        """Build from a curated table, lowercasing it and dropping empty or no-op replacements.

        If a word has conflicting replacements, the first in code point order is kept.
        """
        lowercased_df = word_forms_df.select(
            "lang",
            F.lower("word").alias("word"),
            F.lower("replacement").alias("replacement"),
        )
        replacement = F.col("replacement")
        valid_df = lowercased_df.filter(
            (replacement != "") & (replacement != F.col("word"))
        )
        return cls(
            valid_df.groupBy("lang", "word").agg(
                F.min(replacement).alias("replacement")
            )
        )

    def replace(
        self,
        df: DataFrame,
        words_col: str,
        lang: str,
        output_col: str,
        lowered: bool = False,
        stem_others: bool = False,
    ) -> DataFrame:
        """Add an array column with the replacement rules applied once, without following chains.

        Unmatched words are stemmed if ``stem_others`` is set. The array length is preserved.
        """

        def normalize_word(word: Column, replacement: Column) -> Column:
            return F.coalesce(replacement, stem(word, lang) if stem_others else word)

        return self._replacements.attach_each(
            df,
            words_col,
            lambda word: [_normalize_case(word, lowered), lang],
            output_col,
            normalize_word,
        )

    def resolve_chains(self) -> DataFrame:
        """Resolve rules transitively to ``final_form``, ``n_hops`` and the cycle flag ``loops``.

        Uses pointer jumping, so a chain of n rules takes about log2(n) joins. Each iteration
        resolves at least one word of every unresolved acyclic chain. Once an iteration resolves
        none, only cycles and the words leading into them remain.
        """
        paths_df = self.rules.select(
            "lang",
            "word",
            F.col("replacement").alias("target"),
            F.lit(1).cast("bigint").alias("n_hops"),
            F.lit(False).alias("finished"),
        )
        is_resolved = F.col("finished")
        prev_n_unresolved = None
        while True:
            paths_df, n_unresolved = materialize_and_count(
                _extend_paths(paths_df), ~is_resolved, "word-chains"
            )
            if n_unresolved in (0, prev_n_unresolved):
                break
            prev_n_unresolved = n_unresolved
        return paths_df.select(
            "lang",
            "word",
            F.when(is_resolved, F.col("target")).alias("final_form"),
            F.when(is_resolved, F.col("n_hops")).cast("int").alias("n_hops"),
            (~is_resolved).alias("loops"),
        )


def _normalize_case(word: Column, lowered: bool) -> Column:
    """Lowercase a word to match the lookup keys, unless it is already ``lowered``."""
    return word if lowered else F.lower(word)


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its target.

    Both join sides are plain scans, so Spark can split the skewed partition of a hot target key.
    """
    next_paths_df = paths_df.toDF(
        "lang", "target", "next_target", "next_hops", "next_finished"
    )
    extended_df = (
        paths_df.filter(~F.col("finished"))
        .join(next_paths_df, ["lang", "target"], "left")
        .select(
            "lang",
            "word",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("n_hops") + F.coalesce("next_hops", F.lit(0))).alias("n_hops"),
            F.coalesce("next_finished", F.lit(True)).alias("finished"),
        )
    )
    return extended_df.union(paths_df.filter("finished"))
