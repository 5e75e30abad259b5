"""Subsequence matching: whether one string can be obtained from another by deleting characters."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import once

# Longer needles would exceed the size limit of a compiled regex.
_MAX_COMPILED_LENGTH = 1000


def is_subsequence(needle: Column | str, text: Column | str) -> Column:
    """Return whether the code points of ``needle`` occur in order in ``text``.

    Returns null if either is null. Both may vary per row. Runs in time linear in their lengths.
    """

    def count_matched(needle_chars: Column) -> Column:
        def advance(n_matched: Column, character: Column) -> Column:
            return F.when(
                F.get(needle_chars, n_matched) == character, n_matched + 1
            ).otherwise(n_matched)

        return F.aggregate(F.split(text, ""), F.lit(0), advance)

    all_matched = once(F.split(needle, ""), count_matched) >= F.length(needle)
    return F.when(F.length(needle) > F.length(text), False).otherwise(all_matched)


def find_matching_needles(text: Column | str, needles: Sequence[str]) -> Column:
    """Return the indices of the ``needles`` that are subsequences of the text; empty if it is null.

    Arrow matches a whole batch of texts with a finite automaton, which is several times faster
    than the JVM's backtracking regex engine.
    """

    @F.arrow_udf("array<int>")
    def match_needles(texts: pa.Array) -> pa.Array:
        matches = np.column_stack(
            [contains_subsequence(texts, needle) for needle in needles]
        )
        offsets = np.concatenate([[0], matches.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, matches.nonzero()[1].astype(np.int32))

    return match_needles(text)


def contains_subsequence(texts: pa.Array, needle: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain ``needle`` as a subsequence."""
    if len(needle) > _MAX_COMPILED_LENGTH:
        return np.array(
            [text is not None and _walk(text, needle) for text in texts.to_pylist()]
        )
    pattern = "(?s)" + ".*".join(rf"\x{{{ord(character):x}}}" for character in needle)
    return (
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _walk(text: str, needle: str) -> bool:
    remaining_chars = iter(text)
    return all(character in remaining_chars for character in needle)
