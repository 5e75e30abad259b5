"""Byte-pair encoding (BPE) of a text column with a public vocabulary."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from corpusmill.llm.word_arrays import (
    to_binary_array,
    build_byte_class_table,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

# Pre-tokenization pattern of the BPE rank files. Whitespace is matched at most 10,000 characters
# at a time because longer runs overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,10000}(?!\S)|\s"
)
# Bytes that cannot start a whitespace character. The pattern always splits before a space that is
# followed by one of these.
_NON_WHITESPACE_BYTES = build_byte_class_table(rb"[^\x00-\x20\xc2\xe1-\xe3]")


class BytePairEncoder:
    """Produces the same token ids as ``tiktoken``, but encodes each distinct word only once."""

    def __init__(self, vocab: list[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(vocab)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.piece_sizes = np.array([len(token) for token in vocab], np.int32)
        self.id_type = np.min_scalar_type(len(vocab))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        data, byte_offsets = to_bytes_and_offsets(texts)
        is_boundary = _find_word_starts(data)
        is_boundary[byte_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed_ids, packed_offsets = to_bytes_and_offsets(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        text_offsets = (
            packed_offsets[np.searchsorted(word_offsets, byte_offsets)]
            // self.id_type.itemsize
        )
        return np.frombuffer(packed_ids, self.id_type), text_offsets

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        data, word_offsets = to_bytes_and_offsets(words)
        # A text's first word has no leading space to separate it from the previous word, so it
        # starts a new segment, which is encoded in a separate call.
        segment_offsets = np.union1d(
            word_offsets[~_find_word_starts(data)[word_offsets]], [0]
        ).tolist()
        segments = [
            data[start:stop].decode() for start, stop in pairwise(segment_offsets)
        ] or [""]
        token_ids = np.concatenate(
            [
                self.encoding.encode_to_numpy(segment, disallowed_special=())
                for segment in segments
            ]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.piece_sizes[token_ids]), word_offsets
        )
        return to_binary_array(
            token_ids.astype(self.id_type), token_offsets * self.id_type.itemsize
        )


def _find_word_starts(data: bytes) -> np.ndarray:
    is_word_start = np.zeros(len(data) + 1, bool)
    is_non_whitespace = np.frombuffer(data.translate(_NON_WHITESPACE_BYTES), bool)
    is_word_start[:-2] = (
        np.frombuffer(data, np.uint8)[:-1] == ord(" ")
    ) & is_non_whitespace[1:]
    return is_word_start
