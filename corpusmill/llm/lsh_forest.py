"""LSH forest over MinHash signatures (Bawa, Condie and Ganesan, WWW 2005), using Spark sorts.

A signature has one byte per hash function. Each tree derives its label from a different offset in
the signature, and sorting by label flattens the tree: a region (a bucket of sets sharing a prefix)
is a contiguous run of rows, and the set with the longest common prefix is in an adjacent row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.word_arrays import to_bytes_and_offsets, mix64, lengths_to_offsets

# The tree id must fit in the first byte of a label.
_MAX_TREES = 256


@dataclass(frozen=True)
class LshForest:
    """``n_trees`` prefix trees in which sets collide at depths ``min_depth`` to ``max_depth``."""

    n_trees: int
    min_depth: int = 6
    max_depth: int = 15
    fanout: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 1 <= self.n_trees <= _MAX_TREES
            or not 1 <= self.min_depth <= self.max_depth
        ):
            raise ValueError(
                f"A forest has 1 to {_MAX_TREES} trees, and depths from 1 upwards."
            )

    @classmethod
    def for_threshold(cls, min_percent: float, miss_rate: float = 1e-5) -> "LshForest":
        """Create a forest whose false negative rate at the threshold is at most ``miss_rate``."""
        for depth in range(cls.min_depth, 0, -1):
            tree_miss_rate = max(1 - (min_percent / 100) ** depth, miss_rate)
            n_trees = math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
            if n_trees <= _MAX_TREES // 4:
                break
        return cls(n_trees, depth)

    def signatures(self, shingle_sets: list[np.ndarray]) -> list[bytes | None]:
        """Return the MinHash signature of each set of shingle hashes, or None for an empty set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        hash_ids = np.arange(1, self.n_trees * self.min_depth + 1, dtype=np.uint64)
        multipliers = mix64(hash_ids + np.uint64(self.seed << 32)).astype(np.uint32) | 1
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ],
            1,
        )
        signature_rows = iter(mix64(minhashes.astype(np.uint64)).astype(np.uint8))
        return [next(signature_rows).tobytes() if size else None for size in sizes]

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return ``region``, ``node``, ``next_node`` and common prefix ``depth`` for each tree.

        ``signatures`` must have ``node`` and ``signature`` columns. ``region`` identifies a tree
        and a prefix of length ``min_depth``; nodes known to be alone in their region are dropped.
        The range partitioning key includes a node hash, so large regions are split across tasks.
        ``next_node`` is the next node in sort order, or null at the end of a region or a batch.
        """
        n_repeats = 1 + math.ceil(self.max_depth / (self.n_trees * self.min_depth))
        cyclic_signatures = signatures.select(
            "node", F.concat(*["signature"] * n_repeats).alias("ring")
        )
        tree = F.col("tree")
        path = F.substring("ring", tree * self.min_depth + 1, self.max_depth)
        sort_keys = ["label", F.xxhash64("label", "node")]
        return (
            cyclic_signatures.withColumn(
                "tree", F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1)))
            )
            .select(F.concat(F.unhex(F.hex(tree)), path).alias("label"), "node")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                self._walk, "region bigint, node bigint, next_node bigint, depth bigint"
            )
        )

    def candidates(self, neighbours: DataFrame) -> DataFrame:
        """Return candidate pairs ``(a, b)`` linking each node to its ``fanout`` deepest neighbours.

        Neighbours are ranked across all trees, longest common prefix first. The effective depth is
        therefore adaptive: high in dense regions and as low as ``min_depth`` in sparse ones.
        """
        endpoints = ("node", "next_node")
        directed_edges = (
            F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
            for a, b in (endpoints, endpoints[::-1])
        )
        rank_window = Window.partitionBy("a").orderBy(
            F.desc("depth"), F.desc("n_trees"), F.xxhash64("a", "b")
        )
        return (
            neighbours.filter(F.col("next_node").isNotNull())
            .select(F.inline(F.array(*directed_edges)), "depth")
            .groupBy("a", "b")
            .agg(F.max("depth").alias("depth"), F.count("*").alias("n_trees"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= self.fanout)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nodes = batch["node"].to_numpy()
            labels = np.frombuffer(
                to_bytes_and_offsets(batch["label"])[0], np.uint8
            ).reshape(len(batch), -1)
            prefix_matches = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            )
            depth = np.append(prefix_matches.sum(axis=1) - 1, 0)
            has_next = depth >= self.min_depth
            may_have_neighbour = has_next | np.roll(has_next, 1)
            may_have_neighbour[[0, -1]] = True
            indices = np.flatnonzero(may_have_neighbour)
            region = np.zeros(len(indices), np.uint64)
            for label_byte in labels[indices, : self.min_depth + 1].T:
                region = mix64(region + label_byte)
            yield pa.record_batch(
                {
                    "region": region.view(np.int64),
                    "node": nodes[indices],
                    "next_node": pa.array(
                        np.roll(nodes, -1)[indices], mask=~has_next[indices]
                    ),
                    "depth": depth[indices],
                }
            )
