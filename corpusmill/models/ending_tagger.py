"""A tagger for out-of-vocabulary words, trained on the suffixes of the words in the lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators.lookup import attach_first_match
from corpusmill.operators.tagging import UNKNOWN_TAG, SuffixTable, fit_suffix_rules
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize

_ALWAYS_TRUSTED_SUFFIX_LENGTH = 2


class EndingTagger:
    """Assigns a word the most frequent tag of its longest suffix that has enough support.

    It backs off to shorter suffixes, then to the empty suffix, which covers the whole language,
    and finally to ``default_tag`` for languages not seen in training.
    """

    def __init__(self, rules: DataFrame, default_tag: str) -> None:
        self.rules = rules
        self.default_tag = default_tag
        self._endings = SuffixTable(rules, "tag")

    @classmethod
    def fit(
        cls, lexicon: DataFrame, max_length: int = 5, min_entries: int = 10
    ) -> "EndingTagger":
        """Fit a rule per suffix. Long suffixes need at least ``min_entries`` words to be kept."""
        candidate_rules = fit_suffix_rules(
            lexicon, range(max_length + 1), min_entries=1
        )
        is_trusted = (F.col("n_entries") >= min_entries) | (
            F.length("suffix") <= _ALWAYS_TRUSTED_SUFFIX_LENGTH
        )
        rules = materialize(candidate_rules.filter(is_trusted), "endings")
        top_rule = rules.orderBy(F.desc("n_entries"), "suffix", "lang").first()
        return cls(rules, top_rule["tag"] if top_rule else UNKNOWN_TAG)

    def predict(
        self, df: DataFrame, word_col: str, lang_col: str, output_col: str
    ) -> DataFrame:
        """Add the predicted tag to a DataFrame with one lowercase word per row."""
        matched = attach_first_match(
            df,
            F.array(word_col),
            lambda word: self._endings.attempts(word, lang_col),
            output_col,
        )
        return matched.withColumn(
            output_col, F.coalesce(F.col(output_col)[0], F.lit(self.default_tag))
        )

    def save(self, folder: str) -> None:
        """Save the model, overwriting any existing one."""
        metadata = {"default_tag": self.default_tag}
        StoredTable(self.rules.sparkSession, folder).replace(self.rules, metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EndingTagger":
        """Load a saved model."""
        table = StoredTable(spark, folder)
        return cls(table.read(), table.notes()["default_tag"])
