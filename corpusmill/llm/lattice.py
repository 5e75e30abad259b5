"""Subword segmentation lattices and the forward-backward algorithm over them."""

from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa

from corpusmill.llm.word_arrays import to_bytes_and_offsets


@dataclass(frozen=True)
class PieceTrie:
    """Array-backed trie of vocabulary pieces, with nodes numbered by prefix length, then bytes.

    ``arcs[i]`` is ``256 * parent + byte`` for node ``i + 1``; the numbering keeps ``arcs`` sorted.
    ``piece_at`` maps each node to its piece id, or -1 if the node is not a complete piece.
    """

    arcs: np.ndarray
    piece_at: np.ndarray
    n_pieces: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        """Build a trie from ``pieces``, using their list indices as piece ids."""
        prefixes = {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        arcs = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        piece_at = np.full(len(node_ids), -1, np.int32)
        piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(arcs.astype(np.int32), piece_at, len(pieces))

    def digest(self) -> str:
        """Return a SHA-256 fingerprint of the vocabulary."""
        return sha256(self.arcs.tobytes() + self.piece_at.tobytes()).hexdigest()


class Lattice:
    """Segmentation lattice for a batch of words, with one arc per occurrence of a piece.

    Arcs are sorted by their end offset within the word, so each vectorised step advances all words
    by one byte.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = to_bytes_and_offsets(words)
        data = np.frombuffer(data, np.uint8)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        word_ends = offsets[1:][word_indices]
        start = end = np.arange(len(data))
        node, matches = np.zeros(len(data), np.int32), []
        while len(start):
            arc = 256 * node + data[end]
            node = np.searchsorted(trie.arcs, arc, "right").astype(np.int32)
            end = end + 1
            in_trie = trie.arcs[node - 1] == arc
            piece = trie.piece_at[node]
            is_piece = in_trie & (piece >= 0)
            can_extend = in_trie & (end < word_ends[start])
            matches.append((start[is_piece], end[is_piece], piece[is_piece]))
            start = start[can_extend]
            end = end[can_extend]
            node = node[can_extend]

        start, end, piece = map(np.concatenate, zip(*matches))
        depth = end - offsets[word_indices[start]]
        order = np.argsort(depth * (len(data) + 1) + end, kind="stable")
        self.words = word_indices[start[order]]
        self.pieces = piece[order]
        # Offset by the word index so one word's end node differs from the next word's start node.
        self.starts, self.ends = start[order] + self.words, end[order] + self.words
        self.firsts, self.lasts = np.stack([offsets[:-1], offsets[1:]]) + np.arange(
            len(words)
        )
        self.steps = [*_find_run_starts(depth[order]).tolist(), len(order)]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per ``log_probs`` column."""
        return self._forward(log_probs)[self.lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one language's model, weighted by ``word_counts``."""
        log_alpha = self._forward(log_probs[:, None])[:, 0]
        log_beta = np.full(len(log_alpha), -np.inf)
        log_beta[self.lasts] = 0
        for stop, start in pairwise(reversed(self.steps)):
            outgoing = (
                log_probs[self.pieces[start:stop]] + log_beta[self.ends[start:stop]]
            )
            np.logaddexp.at(log_beta, self.starts[start:stop], outgoing)
        log_joint = (
            log_alpha[self.starts] + log_probs[self.pieces] + log_beta[self.ends]
        )
        posteriors = np.exp(log_joint - log_alpha[self.lasts][self.words])
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((self.lasts[-1] + 1, log_probs.shape[1]))
        for start, stop in pairwise(self.steps):
            ends = self.ends[start:stop]
            run_starts = _find_run_starts(ends)
            incoming = (
                log_alpha[self.starts[start:stop]] + log_probs[self.pieces[start:stop]]
            )
            log_alpha[ends[run_starts]] = np.logaddexp.reduceat(incoming, run_starts)
        return log_alpha


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
