"""A baseline text classifier for checking that prepared data is suitable for modelling."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.operators.labels import LabelEncoder
from corpusmill.operators.word_counts import count_occurrences, get_top_words
from corpusmill.settings import TokenizerSettings
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import materialize

# Weights are fixed-point integers, so sums, and therefore ties, do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32


class TextClassifier:
    """Complement naive Bayes (Rennie et al., ICML 2003) over the distinct words of ``clean_text``.

    It trains in a single pass and is less sensitive to class imbalance than standard naive Bayes.

    A class's score is its ``base`` weight for each in-vocabulary word of a text, plus a ``gain``
    for each of those words seen with that class in training. Only observed (class, word) pairs are
    stored, and texts are scored with a join, so it scales to any number of classes.
    """

    def __init__(self, classes: DataFrame, gains: DataFrame) -> None:
        self._classes = classes
        self._gains = gains

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_encoder: LabelEncoder,
        vocab_size: int = TokenizerSettings.vocab_size,
    ) -> "TextClassifier":
        """Fit on the cleaned training rows that ``label_encoder`` was fitted on and has encoded."""
        labelled = train_df.filter(F.col("label_id") >= 0)
        n = F.col("n_occurrences")
        counts = materialize(
            count_occurrences(labelled, _words(), ["label_id"]), "class-words"
        )
        word_totals = counts.groupBy("word").agg(F.sum(n).alias("n_occurrences"))
        vocab = get_top_words(word_totals, vocab_size).select(
            "word", (n + 1).alias("n_smoothed")
        )
        vocab = materialize(vocab, "known-words")
        class_word_counts = counts.join(vocab, "word")

        total_count = F.coalesce(vocab.select(F.sum("n_smoothed")).scalar(), F.lit(1))
        class_totals = class_word_counts.groupBy("label_id").agg(
            F.sum(n).alias("n_own")
        )
        base = _fixed_point_log_odds(total_count - F.coalesce("n_own", F.lit(0))).alias(
            "base"
        )
        classes = label_encoder.classes.join(class_totals, "label_id", "left").select(
            "label", "label_id", base
        )
        gain = _fixed_point_log_odds(
            F.col("n_smoothed") / (F.col("n_smoothed") - n)
        ).alias("gain")
        gains = class_word_counts.select("word", "label_id", gain)
        return cls(materialize(classes, "classes"), materialize(gains, "gains"))

    def predict(self, df: DataFrame, output_col: str = "predicted_label") -> DataFrame:
        """Add a predicted label to each cleaned row; null only if the training set had no labels."""
        digest = F.unhex(F.md5(F.coalesce("clean_text", F.lit(""))))
        df = materialize(df.withColumn("_text", digest), "texts")
        # Partitioning by the digest alone lets each text's scores be summed within its partition.
        texts = df.select("_text", "clean_text").dropDuplicates(["_text"])
        predictions = materialize(self._best_classes(texts), "predictions")
        scored = df.join(predictions, "_text", "left").fillna({"_prediction": 0})
        decoded = LabelEncoder(self._classes).decode(scored, "_prediction", output_col)
        return decoded.drop("_text", "_prediction")

    def save(self, folder: str, cleaner_id: str | None = None) -> None:
        """Save the weights and classes, overwriting any existing model.

        ``cleaner_id`` identifies the fitted cleaner whose output the model was trained on.
        """
        spark = self._classes.sparkSession
        gains_table_name = f"gains-{uuid.uuid4().hex}"
        StoredTable(spark, folder, gains_table_name).replace(self._gains)
        StoredTable(spark, folder).replace(
            self._classes, {"gains": gains_table_name, "cleaner_id": cleaner_id}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, cleaner_id: str | None = None
    ) -> "TextClassifier":
        """Load a saved classifier. If given, ``cleaner_id`` must match the one saved with it."""
        table = StoredTable(spark, folder)
        classes, metadata = table.read(), table.notes()
        if cleaner_id and cleaner_id != metadata["cleaner_id"]:
            raise ValueError(
                f"The classifier in {folder} is older than the cleaner; retrain it."
            )
        return cls(classes, StoredTable(spark, folder, metadata["gains"]).read())

    def _best_classes(self, texts: DataFrame) -> DataFrame:
        """Return a ``_prediction`` per text with an in-vocabulary word; ties go to the lowest id.

        Among classes that share no word with a text, only the one with the highest base can be the
        argmax. Each vocabulary word therefore gets an extra zero-gain row for that fallback class,
        which also serves to count the text's in-vocabulary words.
        """
        fallback_label = self._classes.select(_argmax_label(F.col("base"))).scalar()
        fallback_rows = self._gains.select("word").distinct()
        fallback_rows = fallback_rows.select(
            "word", fallback_label.alias("label_id"), F.lit(0), F.lit(1)
        )
        weights = materialize(
            self._gains.withColumn("n_known", F.lit(0)).union(fallback_rows), "votes"
        )
        class_sums = (
            texts.select("_text", F.explode(_words()).alias("word"))
            .join(weights, "word")
            .groupBy("_text", "label_id")
            .agg(F.sum("gain").alias("gain"), F.sum("n_known").alias("n_known"))
            .join(self._classes.drop("label"), "label_id")
            .withColumn("n_known", F.max("n_known").over(Window.partitionBy("_text")))
        )
        score = F.col("gain") + F.col("n_known") * F.col("base")
        return class_sums.groupBy("_text").agg(
            _argmax_label(score).alias("_prediction")
        )


def _words() -> Column:
    return F.array_distinct(F.split(F.coalesce("clean_text", F.lit("")), " "))


def _fixed_point_log_odds(odds: Column) -> Column:
    return (F.log(odds) / _FIXED_POINT_UNIT).cast("bigint")


def _argmax_label(score: Column) -> Column:
    return F.max_by("label_id", F.struct(score, -F.col("label_id")))
