"""A word-level tokenizer with a bounded vocabulary size."""

from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from corpusmill.functions.sequences import (
    BOS_ID,
    EOS_ID,
    PAD_ID,
    UNK_ID,
    count_unknown,
    truncate_and_add_bos_eos,
    pad,
    sparse_counts,
)
from corpusmill.functions.text import (
    RESERVED_TOKENS,
    UNK,
    count_words,
    join_words,
    plain_words,
    split_words,
)
from corpusmill.operators.lookup import Lookup
from corpusmill.operators.word_counts import count_occurrences, get_top_words
from corpusmill.settings import TokenizerSettings
from corpusmill.sources.stored_table import StoredTable
from corpusmill.workspace import to_single_partition_df


class Tokenizer:
    """Encodes and decodes text using a ``vocabulary`` table of ``token_id`` and ``token``.

    Methods that take a DataFrame and a text column name also accept a pre-tokenized array column.
    """

    def __init__(
        self, vocabulary: DataFrame, settings: TokenizerSettings = TokenizerSettings()
    ) -> None:
        self.vocabulary = vocabulary
        self.settings = settings
        self._ids = Lookup(vocabulary, ["token"], "token_id")
        self._tokens = Lookup(vocabulary, ["token_id"], "token")

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text_cols: Sequence[str],
        settings: TokenizerSettings = TokenizerSettings(),
    ) -> "Tokenizer":
        """Fit a shared vocabulary on the given text columns of the training data."""
        texts_df = train_df.select(F.explode(F.array(*text_cols)).alias("text"))
        counts_df = count_occurrences(
            texts_df, _resolve_words_column(texts_df, "text", settings)
        )
        return cls.from_counts(counts_df, settings)

    @classmethod
    def from_vocabulary(
        cls, vocabulary: DataFrame, settings: TokenizerSettings = TokenizerSettings()
    ) -> "Tokenizer":
        """Build from an existing vocabulary, which must start with the reserved tokens."""
        entries_df = vocabulary.select("token_id", "token")
        first_entries = entries_df.orderBy("token_id").take(len(RESERVED_TOKENS))
        if list(map(tuple, first_entries)) != list(enumerate(RESERVED_TOKENS)):
            raise ValueError(
                f"A vocabulary must start with {RESERVED_TOKENS}, from id 0."
            )
        return cls(entries_df, settings)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, settings: TokenizerSettings = TokenizerSettings()
    ) -> "Tokenizer":
        """Build from ``(word, n_occurrences)``: reserved tokens first, then words by frequency.

        Only the words included in the vocabulary are collected to the driver.
        """
        eligible_df = counts_df.filter(
            F.col("n_occurrences") >= settings.min_count
        ).filter(~F.col("word").isin(*RESERVED_TOKENS))
        top_words = get_top_words(
            eligible_df, settings.vocab_size - len(RESERVED_TOKENS)
        ).toArrow()
        tokens = [*RESERVED_TOKENS, *top_words["word"].to_pylist()]
        occurrences = [None] * len(RESERVED_TOKENS) + top_words[
            "n_occurrences"
        ].to_pylist()
        vocabulary = pa.table(
            {
                "token_id": pa.array(range(len(tokens)), pa.int32()),
                "token": tokens,
                "n_occurrences": pa.array(occurrences, pa.int64()),
            }
        )
        return cls(to_single_partition_df(counts_df.sparkSession, vocabulary), settings)

    def save(self, folder: str, **metadata: object) -> None:
        """Save the vocabulary, reserved tokens, settings and any extra metadata in one commit."""
        metadata |= {
            "reserved_tokens": RESERVED_TOKENS,
            "settings": asdict(self.settings),
        }
        StoredTable(self.vocabulary.sparkSession, folder).replace(
            self.vocabulary, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tokenizer":
        """Restore a saved tokenizer. Raises ``FileNotFoundError`` if the save did not finish."""
        table = StoredTable(spark, folder)
        vocabulary, metadata = table.read(), table.notes()
        if tuple(metadata.get("reserved_tokens", ())) != RESERVED_TOKENS:
            raise ValueError(
                f"{folder} holds no tokenizer with the tokens {RESERVED_TOKENS}."
            )
        return cls(vocabulary, TokenizerSettings(**metadata["settings"]))

    def words(self, text: Column | str) -> Column:
        """Split text into words using this tokenizer's settings."""
        return tokenize_words(text, self.settings)

    def encode(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the text's token ids, in order and without BOS or EOS. Null text yields null."""
        return self._encode_words(
            df, _resolve_words_column(df, text_col, self.settings), output_col
        )

    def encode_framed(
        self, df: DataFrame, text_col: str, output_col: str, max_length: int
    ) -> DataFrame:
        """Add token ids wrapped in BOS and EOS, truncated to ``max_length`` ids in total.

        Null text is treated as empty. Padding is deferred to keep it out of shuffles.
        """
        words = F.slice(
            _resolve_words_column(df, text_col, self.settings), 1, max_length - 2
        )
        return self._encode_words(df, words, output_col).withColumn(
            output_col, truncate_and_add_bos_eos(output_col, max_length)
        )

    def encode_input(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add padded ``input_ids`` with BOS and EOS, and the truncation flag ``was_cut``."""
        max_length = self.settings.input_length
        words = F.slice(
            _resolve_words_column(df, text_col, self.settings), 1, max_length - 1
        )
        return self._encode_words(df, words, "input_ids").withColumns(
            {
                "input_ids": pad(
                    truncate_and_add_bos_eos("input_ids", max_length), max_length
                ),
                "was_cut": count_words("input_ids") > max_length - 2,
            }
        )

    def encode_pairs(
        self, df: DataFrame, input_text: str, target_text: str
    ) -> DataFrame:
        """Add padded ``input_ids`` and ``target_ids``, and ``n_unknown`` before truncation."""
        df = self.encode(
            self.encode(df, input_text, "input_ids"), target_text, "target_ids"
        )
        settings = self.settings
        max_lengths = {
            "input_ids": settings.input_length,
            "target_ids": settings.target_length,
        }
        n_unknown = sum(
            F.coalesce(count_unknown(ids_col), F.lit(0)) for ids_col in max_lengths
        )
        padded_cols = {
            ids_col: pad(truncate_and_add_bos_eos(ids_col, length), length)
            for ids_col, length in max_lengths.items()
        }
        return df.withColumns({**padded_cols, "n_unknown": n_unknown})

    def vectorize(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the full text's sparse count vector: ascending ``token_ids`` and ``token_counts``."""
        encoded_df = self.encode(df, text_col, "_vector")
        vectorized_df = encoded_df.withColumn("_vector", sparse_counts("_vector"))
        return vectorized_df.select(*df.columns, "_vector.*")

    def decode(self, df: DataFrame, ids_col: str, output_col: str) -> DataFrame:
        """Add the text decoded from token ids, skipping padding, BOS, EOS and null ids."""
        decoded_df = self._tokens.attach_each(
            df,
            F.filter(ids_col, lambda token_id: ~token_id.isin(PAD_ID, BOS_ID, EOS_ID)),
            lambda token_id: [token_id],
            output_col,
            lambda token_id, token: F.coalesce(token, F.lit(UNK)),
        )
        return decoded_df.withColumn(output_col, join_words(output_col))

    def _encode_words(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        return self._ids.attach_each(
            df,
            words,
            lambda word: [word],
            output_col,
            lambda word, token_id: F.coalesce(token_id, F.lit(UNK_ID)),
        )


def tokenize_words(text: Column | str, settings: TokenizerSettings) -> Column:
    return plain_words(text) if settings.plain_words else split_words(text)


def _resolve_words_column(
    df: DataFrame, text_col: str, settings: TokenizerSettings
) -> Column:
    is_tokenized = isinstance(df.schema[text_col].dataType, ArrayType)
    return F.col(text_col) if is_tokenized else tokenize_words(text_col, settings)
