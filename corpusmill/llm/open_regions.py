"""Exact comparison for the edges that the forest's nearest-neighbour pass leaves unresolved.

A region is open if its members span several connected components. Each open region is keyed by its
largest component, the anchor, so a near-duplicate cluster is resolved once rather than once per
tree. Members of the anchor are never compared with each other. Non-anchor members are compared with
all members, in tiles of bounded size, and each tile emits only the edges that merge two components.
The cost is proportional to the non-anchor count times the total count, so it is small unless a huge
cluster has many members just below the similarity threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.shingles import JaccardSimilarity
from corpusmill.llm.word_arrays import iter_chunk_slices, ranges
from corpusmill.session import get_parallelism
from corpusmill.workspace import materialize, materialize_and_count

# Approximate maximum and minimum number of shingles per tile side. Each member adds a fixed
# overhead of 64 to its shingle count.
TILE_SHINGLES = 2**20
_MIN_TILE_SHINGLES = 2**14
_MEMBER_OVERHEAD = 64


def find_remaining_edges(
    neighbours: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the edges (``a``, ``b``) still needed to connect all similar nodes that share a region.

    ``texts`` must contain ``node``, ``n_shingles`` and ``text`` for every node in ``neighbours``.
    """
    members = materialize(
        _get_open_region_members(neighbours, components).join(texts, "node"), "open"
    )
    is_oversized = F.col("load") > TILE_SHINGLES
    grids, n_oversized = materialize_and_count(
        _plan_tile_grids(members), is_oversized, "grids"
    )
    if n_oversized:
        members = _prune_isolated_members(
            members, grids.filter(is_oversized), similarity
        )
        grids = materialize(_plan_tile_grids(members), "grids")

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tiles = _assign_to_tiles(members.join(grids, "anchor")).groupBy(
        "anchor", "row", "column"
    )
    return tiles.applyInArrow(find_edges, "a bigint, b bigint")


def _get_open_region_members(neighbours: DataFrame, components: DataFrame) -> DataFrame:
    region_nodes = neighbours.join(components, "node", "left").select(
        "region", "node", F.coalesce("component", "node").alias("component")
    )
    largest_component = F.max_by("component", F.struct("count", "component"))
    anchors = (
        region_nodes.groupBy("region", "component")
        .count()
        .groupBy("region")
        .agg(largest_component.alias("anchor"), F.count("*").alias("n_components"))
        .filter(F.col("n_components") > 1)
    )
    with_anchor = region_nodes.join(materialize(anchors, "anchors"), "region")
    return with_anchor.select("anchor", "node", "component").distinct()


def _is_outside_anchor_component() -> Column:
    return F.col("component") != F.col("anchor")


def _plan_tile_grids(members: DataFrame) -> DataFrame:
    """Size each anchor's tile grid, with rows for non-anchor members and columns for all members.

    Tiles shrink to one task's share of the total work, so the largest group is distributed across
    the whole cluster even if it would fit in a single tile.
    """
    load = (F.col("n_shingles") + _MEMBER_OVERHEAD).cast("double")
    loads = (
        members.groupBy("anchor")
        .agg(
            F.sum(F.when(_is_outside_anchor_component(), load)).alias("outside"),
            F.sum(load).alias("load"),
        )
        .filter(F.col("outside") > 0)
    )
    total_work = loads.select(F.sum(F.col("outside") * F.col("load"))).scalar()
    balanced_side = F.sqrt(total_work / get_parallelism(members.sparkSession))
    tile_side = F.least(
        F.greatest(balanced_side, F.lit(_MIN_TILE_SHINGLES)), F.lit(TILE_SHINGLES)
    )
    n_rows, n_columns = (
        F.ceil(F.col(load_col) / tile_side) for load_col in ("outside", "load")
    )
    return loads.select(
        "anchor", "load", n_rows.alias("n_rows"), n_columns.alias("n_columns")
    )


def _prune_isolated_members(
    members: DataFrame, oversized: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop members of oversized groups that share too few shingles with all other components combined.

    Such members cannot have an edge. This removes texts that have only boilerplate in common, at a
    cost linear in their number.
    """
    oversized_members = members.join(oversized, "anchor", "left_semi")
    member_shingles = oversized_members.select(
        "anchor", "node", "component", "text"
    ).mapInArrow(
        partial(_explode_shingles, similarity),
        "anchor bigint, node bigint, component bigint, shingle bigint",
    )
    shared_shingles = (
        member_shingles.groupBy("shingle", "anchor")
        .agg((F.min("component") < F.max("component")).alias("is_shared"))
        .filter("is_shared")
    )
    shared_counts = (
        member_shingles.join(
            materialize(shared_shingles, "shared-shingles"),
            ["shingle", "anchor"],
            "left_semi",
        )
        .groupBy("anchor", "node")
        .count()
    )
    candidates = oversized_members.join(shared_counts, ["anchor", "node"]).filter(
        similarity.holds(F.col("count"), F.col("n_shingles"))
    )
    other_members = members.join(oversized, "anchor", "left_anti")
    return materialize(other_members.unionByName(candidates.drop("count")), "open")


def _explode_shingles(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            shingle_sets = list(similarity.sets(batch["text"][row_slice]))
            row_indices = np.repeat(
                np.arange(len(shingle_sets)),
                [len(shingles) for shingles in shingle_sets],
            )
            shingles = pa.array(np.concatenate(shingle_sets).view(np.int64))
            yield batch[row_slice].drop_columns("text").take(row_indices).append_column(
                "shingle", shingles
            )


def _assign_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member as a target across one grid column, and non-anchor members as probes across one row."""
    member_row, member_column = (
        F.pmod(F.xxhash64("node"), n) for n in ("n_rows", "n_columns")
    )

    def make_tile_key(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    target_tiles = F.transform(
        index_range("n_rows"), lambda row: make_tile_key(row, member_column)
    )
    probe_tiles = F.transform(
        index_range("n_columns"), lambda column: make_tile_key(member_row, column)
    )
    tiles = F.when(
        _is_outside_anchor_component(), F.array_union(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    return members.select("*", F.inline(tiles)).select(
        *("anchor", "row", "column", "component", "text"),
        (_is_outside_anchor_component() & (F.col("row") == member_row)).alias(
            "is_probe"
        ),
        (F.col("column") == member_column).alias("is_target"),
    )


def _find_tile_edges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Compare a tile's probes with its targets using an inverted index of delta-encoded shingle sets.

    The symmetric difference of two sets equals that of their deltas from any reference set. With
    the tile's majority shingles as the reference, near duplicates reduce to small deltas.
    """
    shingle_sets = list(similarity.sets(tile["text"].combine_chunks()))
    shingles, doc_freqs = np.unique(np.concatenate(shingle_sets), return_counts=True)
    majority = shingles[2 * doc_freqs > len(shingle_sets)]
    deltas = [
        np.setxor1d(shingle_set, majority, assume_unique=True)
        for shingle_set in shingle_sets
    ]
    set_sizes, delta_sizes = (
        np.array([len(array) for array in arrays]) for arrays in (shingle_sets, deltas)
    )
    index_keys = np.concatenate(deltas)
    order = np.argsort(index_keys)
    index_keys, postings = (
        index_keys[order],
        np.repeat(np.arange(len(shingle_sets)), delta_sizes)[order],
    )

    component = tile["component"].to_numpy().copy()
    is_target = tile["is_target"].to_numpy()
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        starts, stops = (
            np.searchsorted(index_keys, deltas[probe], side)
            for side in ("left", "right")
        )
        delta_overlap = np.bincount(
            postings[ranges(starts, stops - starts)], minlength=len(shingle_sets)
        )
        n_differing = delta_sizes[probe] + delta_sizes - 2 * delta_overlap
        n_shared = (set_sizes[probe] + set_sizes - n_differing) // 2
        is_similar = similarity.holds(n_shared, n_shared + n_differing)
        matched_components = np.unique(
            component[is_similar & is_target & (component != component[probe])]
        )
        if len(matched_components):
            edges += [(component[probe], other) for other in matched_components]
            component[np.isin(component, matched_components)] = component[probe]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
