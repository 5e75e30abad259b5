"""Part-of-speech tagging using a lexicon and suffix rules."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.lookup import LookupKey, Lookup, attach_first_match

UNKNOWN_TAG = "X"


def deduplicate_tags(entries_df: DataFrame, entry_col: str = "word") -> DataFrame:
    """Keep one ``tag`` per language and lowercased entry, choosing the first in code point order."""
    return (
        entries_df.filter(F.col("tag").isNotNull())
        .groupBy("lang", F.lower(entry_col).alias(entry_col))
        .agg(F.min("tag").alias("tag"))
    )


class SuffixTable:
    """A lookup table keyed by ``suffix`` and ``lang`` that uses longest-suffix matching."""

    def __init__(self, rules: DataFrame, value: str) -> None:
        self._rules = rules
        self._lookup = Lookup(rules, ["suffix", "lang"], value)

    def attempts(self, word: Column, lang: str) -> list[tuple[Lookup, LookupKey]]:
        """Return a word's candidate lookups for ``attach_first_match``, longest suffix first."""
        return [
            (self._lookup, [F.right(word, F.lit(length)), lang])
            for length in self._lengths
        ]

    @cached_property
    def _lengths(self) -> list[int]:
        local_entries = self._lookup.small_entries
        if local_entries is None:
            lengths = self._rules.select(F.collect_set(F.length("suffix"))).first()[0]
        else:
            lengths = {len(suffix) for suffix in local_entries.column(0).to_pylist()}
        return sorted(lengths, reverse=True) or [1]


class Tagger:
    """Tags words by lexicon lookup, falling back to the longest suffix, then ``UNKNOWN_TAG``."""

    def __init__(self, lexicon: DataFrame, suffix_rules: DataFrame) -> None:
        """Build from curated (lang, word, tag) and (lang, suffix, tag) tables, ignoring case."""
        self.lexicon = deduplicate_tags(lexicon)
        self.suffix_rules = deduplicate_tags(
            suffix_rules.filter(F.col("suffix") != ""), "suffix"
        )
        self._words = Lookup(self.lexicon, ["word", "lang"], "tag")
        self._endings = SuffixTable(self.suffix_rules, "tag")

    def tag(
        self,
        df: DataFrame,
        words_col: str,
        lang: str,
        output_col: str,
        lowered: bool = False,
    ) -> DataFrame:
        """Add an array column with each word's tag. Set ``lowered`` if already lowercased."""
        return attach_first_match(
            df,
            words_col if lowered else F.transform(words_col, F.lower),
            lambda word: [
                (self._words, [word, lang]),
                *self._endings.attempts(word, lang),
            ],
            output_col,
            lambda word, tag: F.coalesce(tag, F.lit(UNKNOWN_TAG)),
        )


def attach_tags(words: Column | str, tags: Column | str) -> Column:
    """Format each word and its tag as ``word/tag``."""
    return F.zip_with(words, tags, lambda word, tag: F.concat(word, F.lit("/"), tag))


def filter_by_tags(
    words: Column | str, tags: Column | str, allowed_tags: Collection[str]
) -> Column:
    """Keep the words whose tag is in ``allowed_tags``, preserving their order."""
    masked_words = F.zip_with(
        words, tags, lambda word, tag: F.when(tag.isin(*allowed_tags), word)
    )
    return F.array_compact(masked_words)


def fit_suffix_rules(
    lexicon: DataFrame,
    suffix_lengths: Collection[int] = (1, 2, 3, 4),
    min_entries: int = 20,
) -> DataFrame:
    """Learn ``Tagger`` rules that map each suffix to its most frequent tag in the lexicon.

    Only suffixes with at least ``min_entries`` words are kept. ``n_entries`` and ``tag_share``
    give each rule's support and confidence. A suffix is always shorter than its word.
    """
    tag_counts_df = (
        deduplicate_tags(lexicon)
        .withColumn("length", F.explode(F.lit(list(suffix_lengths))))
        .filter(F.col("length") < F.length("word"))
        .groupBy("lang", F.right("word", "length").alias("suffix"), "tag")
        .count()
    )
    rules_df = tag_counts_df.groupBy("lang", "suffix").agg(
        F.min_by("tag", F.struct(-F.col("count"), "tag")).alias("tag"),
        F.sum("count").alias("n_entries"),
        (F.max("count") / F.sum("count")).alias("tag_share"),
    )
    return rules_df.filter(F.col("n_entries") >= min_entries)
