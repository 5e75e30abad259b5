"""Sets of word shingles, and the rule that says when two of them are alike."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from corpusmill.llm.word_arrays import Words, build_byte_class_table, iter_chunk_slices

_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0d]")


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are alike if they share ``min_percent`` of all the shingles that either has.

    Words lie between ASCII white space and have A to Z lower-cased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text. A text without words is like no other.
    """

    shingle_words: int = 5
    min_percent: float = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent in (0, 100]."
            )

    def holds(self, n_shared, n_either):
        """Whether sets that overlap like this are alike. Takes numbers, arrays or columns."""
        return 100 * n_shared >= self.min_percent * n_either

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's distinct shingles, as sorted 64-bit hashes."""
        for part in iter_chunk_slices(texts):
            words = Words.split(texts[part], _WORD_BYTES)
            grams = words.grams(words.hashes(), self.shingle_words)
            sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
            for first, size in zip(words.offsets.tolist(), sizes.tolist()):
                shingles = np.sort(grams[first : first + size])
                is_new = np.ones(size, bool)
                is_new[1:] = shingles[1:] != shingles[:-1]
                yield shingles[is_new]
