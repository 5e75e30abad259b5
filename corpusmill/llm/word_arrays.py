"""Vectorized word splitting and hashing with NumPy, over the bytes of an Arrow column."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_chunk_slices(texts: pa.Array, n_bytes: int = 2**19) -> Iterator[slice]:
    """Slice a column into chunks of about ``n_bytes`` to bound the size of intermediate arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = lengths_to_offsets(sizes)[:-1] // n_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a string or binary column as a contiguous byte buffer and its value offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data; the inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(pa.array(offsets, pa.int32()).to_numpy()),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes) -> "Words":
        """Split texts into runs of bytes of one nonzero class (see ``build_byte_class_table``)."""
        data, text_offsets = to_bytes_and_offsets(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word, computed in 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = 8 * ranges(0, n_blocks)
        bytes_left = np.repeat(lengths, n_blocks) - block_offsets
        sliding_windows = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=1
        )
        blocks = sliding_windows[np.repeat(self.starts, n_blocks) + block_offsets]
        blocks <<= (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(mix64(blocks) + bytes_left.view(np.uint64) * _GOLDEN_RATIO)
        )
        return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))

    def grams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(ngram_hashes)
