"""Streaming jobs that clean, encode and count words in the texts of put events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.text import plain_words
from corpusmill.operators.cleaner import Cleaner
from corpusmill.operators.edits import is_put
from corpusmill.operators.running_totals import AggregateTable
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.sources.stored_table import StoredTable
from corpusmill.streaming.runner import (
    StreamOutput,
    make_totals_writer,
    make_append_writer,
)

_DEDUP_COLUMNS = ("update_id", "received_at")


def clean_updates(
    updates: DataFrame, output: StreamOutput, cleaner: Cleaner
) -> StoredTable:
    """Append deduplicated puts to ``clean_texts``, cleaned and label-encoded like the val split."""
    table = output.table("clean_texts")
    puts_df = updates.filter(is_put())
    write_batch = make_append_writer(table, cleaner.transform)
    output.start_without_copies("clean_texts", puts_df, *_DEDUP_COLUMNS, write_batch)
    return table


def encode_updates(
    updates: DataFrame, output: StreamOutput, tokenizer: Tokenizer
) -> StoredTable:
    """Append every incoming put to ``encoded_texts`` as padded token ids. The job is stateless."""

    def encode(puts_df: DataFrame) -> DataFrame:
        return tokenizer.encode_input(puts_df, "raw_text").select(
            "update_id", "input_ids", "was_cut"
        )

    table = output.table("encoded_texts")
    puts_df = updates.filter(is_put()).select("update_id", "raw_text")
    output.start("encoded_texts", puts_df, make_append_writer(table, encode))
    return table


def keep_word_counts(updates: DataFrame, output: StreamOutput) -> StoredTable:
    """Maintain ``n_occurrences`` and ``first_seen_at`` per language and word in ``word_counts``."""

    def count_words(puts_df: DataFrame) -> DataFrame:
        return (
            puts_df.select(
                "lang", "changed_at", F.explode(plain_words("raw_text")).alias("word")
            )
            .groupBy("lang", "word")
            .agg(
                F.count("*").alias("n_occurrences"),
                F.min("changed_at").alias("first_seen_at"),
            )
        )

    merge_funcs = {"n_occurrences": F.sum, "first_seen_at": F.min}
    counts = AggregateTable(output.table("word_counts"), ["lang", "word"], merge_funcs)
    puts_df = updates.filter(is_put()).select(
        *_DEDUP_COLUMNS, "lang", "changed_at", "raw_text"
    )
    output.start_without_copies(
        "word_counts", puts_df, *_DEDUP_COLUMNS, make_totals_writer(counts, count_words)
    )
    return counts.table
