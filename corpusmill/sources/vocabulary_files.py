"""Read and write ``vocab.txt``: one token per line, with the zero-based line number as its id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.settings import MAX_VOCAB_SIZE
from corpusmill.sources import files
from corpusmill.sources.deliveries import decoded, is_utf8

VOCABULARY_FILE_NAME = "vocab.txt"


def save_vocabulary(vocabulary_df: DataFrame, folder: str) -> None:
    """Write ``(token_id, token)`` to the folder's ``vocab.txt``, overwriting any existing file."""
    sorted_df = vocabulary_df.select("token_id", "token").orderBy("token_id")
    ids, tokens = sorted_df.limit(MAX_VOCAB_SIZE + 1).toArrow().to_pydict().values()
    if ids != list(range(min(len(ids), MAX_VOCAB_SIZE))):
        raise ValueError(
            f"Token ids must count from 0, without gaps, to below {MAX_VOCAB_SIZE}."
        )
    if any(not token or "\n" in token or token.endswith("\r") for token in tokens):
        raise ValueError("A token must fill exactly one line.")
    text = "".join(f"{token}\n" for token in tokens)
    files.write_text(
        vocabulary_df.sparkSession, files.join(folder, VOCABULARY_FILE_NAME), text
    )


def load_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``vocab.txt`` as ``(token_id, token)``. Raises if missing or corrupt."""
    path = files.join(folder, VOCABULARY_FILE_NAME)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no file {path}.")
    file_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("content").alias("payload"))
    )
    validated_df = validate_vocabularies(file_df)
    result = validated_df.select("reason").first()
    reason = result["reason"] if result else "empty file"
    if reason:
        raise ValueError(f"{path} is damaged: {reason}.")
    return explode_vocabularies(validated_df)


def validate_vocabularies(
    files_df: DataFrame, reserved_tokens: Sequence[str] = ()
) -> DataFrame:
    """Replace each file's ``payload`` with its parsed ``tokens`` or a rejection ``reason``.

    Each file must start with ``reserved_tokens``, if any are given.
    """
    text = F.replace(decoded(), F.lit("\r\n"), F.lit("\n"))
    tokens = F.col("tokens")
    reason = (
        F.when(F.octet_length("payload") == 0, "empty file")
        .when(~is_utf8(), "not UTF-8")
        .when(F.array_contains(tokens, ""), "empty line")
        .when(F.size(F.array_distinct(tokens)) < F.size(tokens), "repeated token")
        .when(
            F.slice(tokens, 1, len(reserved_tokens)) != F.lit(list(reserved_tokens)),
            "wrong reserved tokens",
        )
    )
    return (
        files_df.withColumn(
            "tokens", F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
        )
        .withColumn("reason", reason)
        .withColumn("tokens", F.when(F.col("reason").isNull(), tokens))
        .drop("payload")
    )


def explode_vocabularies(validated_df: DataFrame) -> DataFrame:
    """Explode the files that passed ``validate_vocabularies`` into ``token_id``, ``token`` rows."""
    tokens_df = validated_df.select(
        "*", F.posexplode_outer("tokens").alias("token_id", "token")
    )
    return tokens_df.filter(F.col("token").isNotNull()).drop("tokens", "reason")
