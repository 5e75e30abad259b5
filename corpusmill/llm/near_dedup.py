"""Near-duplicate clustering with MinHash signatures and an LSH forest.

1. Texts with identical shingle sets collapse into one node, so exact duplicates generate no pairs.
2. The forest pairs each node with its deepest neighbours, and each candidate pair is verified on
   the full shingle sets. A few edges per node connect most of a cluster, regardless of its size.
3. Regions that still contain multiple components are resolved exactly in ``open_regions``.

Two similar texts therefore end up in the same cluster whenever they share a region in any tree. The
default forest misses 1 in 100,000 pairs at the similarity threshold, and far fewer above it.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.components import connected_components
from corpusmill.llm.documents import (
    ROW_KEY_SCHEMA,
    row_key,
    text_or_empty,
    exclude_row_keys,
)
from corpusmill.llm.lsh_forest import LshForest
from corpusmill.llm.open_regions import find_remaining_edges
from corpusmill.llm.shingles import JaccardSimilarity
from corpusmill.llm.word_arrays import iter_chunk_slices
from corpusmill.workspace import materialize


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    the row has that id. A text that is null or has no words forms a singleton cluster. Rows with a
    null id are clustered normally, but kept only if every id in their cluster is null. Texts are
    not truncated, duplicate rows get identical results, and other columns are ignored.
    """
    return _classes(docs, similarity, forest).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForest | None = None,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept: one document per cluster."""
    return exclude_row_keys(
        docs, _classes(docs, similarity, forest).filter(~F.col("kept"))
    )


def _classes(
    docs: DataFrame, similarity: JaccardSimilarity, forest: LshForest | None
) -> DataFrame:
    forest = forest or LshForest.for_threshold(similarity.min_percent)
    keyed_docs = docs.select(row_key(), text_or_empty())
    schema = f"{ROW_KEY_SCHEMA}, n_shingles bigint, set_digest binary, signature binary"
    sketches = keyed_docs.mapInArrow(
        partial(_compute_sketches, similarity, forest), schema
    )
    sketches = materialize(sketches, "sketches")
    nodes = materialize(_deduplicate_shingle_sets(sketches), "nodes")

    neighbours = materialize(forest.neighbours(nodes), "neighbours")
    candidate_nodes = nodes.join(neighbours, "node", "left_semi")
    texts = keyed_docs.join(candidate_nodes, "row_key").select(
        "node", "n_shingles", "text"
    )
    texts = materialize(texts.dropDuplicates(["node"]), "candidates")
    initial_components = connected_components(
        _verify_candidate_pairs(forest.candidates(neighbours), texts, similarity)
    )
    remaining_edges = find_remaining_edges(
        neighbours, initial_components, texts, similarity
    )
    components = connected_components(
        initial_components.toDF("a", "b").unionByName(remaining_edges)
    )

    doc_id = F.col("row_key.doc_id")
    component_id = F.coalesce("class_id", doc_id)
    return sketches.join(
        _assign_cluster_ids(nodes, components), "set_digest", "left"
    ).select(
        "row_key",
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set.

    ``node`` ids are non-deterministic, so materialize the result before using it.
    """
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(
            F.min("row_key").alias("row_key"),
            F.min("row_key.doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            texts.select("node", "text").toDF(side, f"text_{side}"), side
        )
    return pairs.mapInArrow(
        partial(_filter_similar_pairs, similarity), "a bigint, b bigint"
    )


def _assign_cluster_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set with an edge or multiple rows to the smallest id in its cluster."""
    clustered_nodes = (
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .select(
            "set_digest", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    cluster_ids = clustered_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    return clustered_nodes.join(
        materialize(cluster_ids, "classes"), "component"
    ).select("set_digest", "class_id")


def _compute_sketches(
    similarity: JaccardSimilarity, forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            shingle_sets = list(similarity.sets(batch["text"][chunk]))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"][chunk],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "signature": pa.array(forest.signatures(shingle_sets), pa.binary()),
                }
            )


def _filter_similar_pairs(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_similar(shingles_a: np.ndarray, shingles_b: np.ndarray) -> bool:
        n_shared = len(np.intersect1d(shingles_a, shingles_b, assume_unique=True))
        return similarity.holds(n_shared, len(shingles_a) + len(shingles_b) - n_shared)

    for batch in batches:
        mask = map(
            is_similar,
            similarity.sets(batch["text_a"]),
            similarity.sets(batch["text_b"]),
        )
        yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))
