"""Functions for turning token id arrays into model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import once
from corpusmill.functions.text import RESERVED_TOKENS

PAD_ID, UNK_ID, BOS_ID, EOS_ID = range(len(RESERVED_TOKENS))


def truncate_and_add_bos_eos(ids: Column | str, length: int) -> Column:
    """Wrap ids in BOS and EOS tokens, truncating them so that the result fits in ``length``."""
    truncated = F.coalesce(F.slice(ids, 1, length - 2), F.array())
    return F.concat(F.array(F.lit(BOS_ID)), truncated, F.array(F.lit(EOS_ID)))


def pad(ids: Column | str, length: int) -> Column:
    """Right-pad or truncate ids to exactly ``length``."""
    return F.slice(F.concat(ids, F.array_repeat(F.lit(PAD_ID), length)), 1, length)


def padding_mask(ids: Column | str, length: int) -> Column:
    """Build the mask for unpadded ids: 1 for each token and 0 for each position ``pad`` fills."""
    ones = F.array_repeat(F.lit(1), F.array_size(ids))
    return F.slice(F.concat(ones, F.array_repeat(F.lit(0), length)), 1, length)


def count_unknown(ids: Column | str) -> Column:
    """Count the out-of-vocabulary tokens (``UNK_ID``) in ids."""
    return F.array_size(ids) - F.array_size(F.array_remove(ids, UNK_ID))


def sparse_counts(ids: Column | str) -> Column:
    """Return a struct of the distinct ``token_ids`` in ascending order and their ``token_counts``.

    Counts come from run-length encoding the sorted ids, so even a long text needs only one sort
    and no shuffle.
    """

    def find_run_ends(sorted_ids: Column) -> Column:
        def run_end_or_null(token_id: Column, index: Column) -> Column:
            is_last = ~token_id.eqNullSafe(F.get(sorted_ids, index + 1))
            return F.when(
                is_last, F.struct(token_id.alias("id"), (index + 1).alias("end"))
            )

        return F.array_compact(F.transform(sorted_ids, run_end_or_null))

    def to_counts(runs: Column) -> Column:
        def run_length(run: Column, index: Column) -> Column:
            return run["end"] - F.coalesce(F.get(runs, index - 1)["end"], F.lit(0))

        counts = F.transform(runs, run_length)
        return F.struct(runs["id"].alias("token_ids"), counts.alias("token_counts"))

    return once(
        once(F.sort_array(F.coalesce(ids, F.array())), find_run_ends), to_counts
    )
