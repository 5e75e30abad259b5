"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpusmill.llm import components, open_regions
from corpusmill.llm.lsh_forest import LshForest
from corpusmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from corpusmill.llm.shingles import JaccardSimilarity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    plain_words,
    prose,
    collect_kept_rows,
)
from tests.support import make_df, sort_rows, tuples


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    edited = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        edited[index] = f"edit{seed}x{index}"
    return edited


def corpus() -> list[tuple]:
    """Build a large cluster straddling the threshold, an edit chain, and texts sharing a prefix."""
    texts = [
        " ".join(apply_random_edits(generate_words(1, 150), n % 7, n))
        for n in range(250)
    ]
    chain_words = generate_words(2, 120)
    for step in range(25):
        chain_words = apply_random_edits(chain_words, 2, 1000 + step)
        texts.append(" ".join(chain_words))
    texts += [f"{prose(3, 80)} {prose(2000 + n, 5 + n % 30)}" for n in range(120)]
    # Boundary cases: 17 shared shingles out of 20 is exactly 85%; 17 out of 21 falls below it.
    texts += [prose(4, 19), prose(4, 22), prose(5, 19), prose(5, 23)]
    texts += ["two words", "TWO\t\nWords ", "two", "É a", "é a"]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


def reference_connected_components(nodes, edges) -> dict:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component.update(
                dict.fromkeys(merged := component[a] | component[b], merged)
            )
    return {node: min(members) for node, members in component.items()}


def reference_near_dedup(rows: list[tuple], similarity: JaccardSimilarity):
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for _, text in rows:
        words = plain_words(text, r"[^\x20\x09-\x0D]+")
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )

    def is_similar(left: set, right: set) -> bool:
        n_shared = len(left & right)
        n_union = len(left) + len(right) - n_shared
        return n_shared > 0 and 100 * n_shared >= similarity.min_percent * n_union

    pairs = combinations(range(len(rows)), 2)
    roots = reference_connected_components(
        range(len(rows)),
        (p for p in pairs if is_similar(shingle_sets[p[0]], shingle_sets[p[1]])),
    )
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [rows[other][0] for other in roots if roots[other] == roots[index]]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), min_id, doc_id == min_id


@pytest.mark.usefixtures("side_by_side")
def test_clusters_match_all_pairs_reference(spark):
    rows = corpus()
    similarity = JaccardSimilarity(3, 85)
    clusters_df = find_near_duplicates(documents(spark, rows), similarity)
    assert tuples(clusters_df) == sort_rows(reference_near_dedup(rows, similarity))


def test_result_is_unchanged_when_tile_and_task_limits_are_exceeded(spark, monkeypatch):
    monkeypatch.setattr(open_regions, "TILE_SHINGLES", 8_000)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    rows = corpus()
    expected = [
        row
        for row, reference in zip(rows, reference_near_dedup(rows, JaccardSimilarity()))
        if reference[3]
    ]
    assert sort_rows(
        collect_kept_rows(drop_near_duplicates(documents(spark, rows)))
    ) == sort_rows(expected)


@pytest.mark.usefixtures("side_by_side")
def test_handles_empty_input(spark):
    assert collect_kept_rows(drop_near_duplicates(documents(spark, []))) == []


@pytest.mark.usefixtures("side_by_side")
def test_large_cluster_stays_connected_with_bounded_candidate_pairs(spark):
    forest = LshForest.for_threshold(80)
    texts = pa.array(
        " ".join(apply_random_edits(generate_words(6, 300), 1, n)) for n in range(1_500)
    )
    signature_rows = list(
        enumerate(forest.signatures(list(JaccardSimilarity().sets(texts))))
    )
    pairs = tuples(
        forest.candidates(
            forest.neighbours(
                make_df(spark, signature_rows, "node bigint, signature binary")
            )
        )
    )
    assert len(pairs) <= forest.fanout * len(texts)
    roots = list(reference_connected_components(range(len(texts)), pairs).values())
    assert max(map(roots.count, set(roots))) > 0.95 * len(texts)


def test_tree_collision_rate_matches_theoretical_probability():
    forest = LshForest.for_threshold(80)
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(2**64, size=(2_000, 50), dtype=np.uint64)
    left, right = (
        np.frombuffer(b"".join(forest.signatures(list(subset))), np.uint8)
        for subset in (shingle_hashes[:, :45], shingle_hashes[:, 5:])
    )
    collisions = (
        (left == right)
        .reshape(len(shingle_hashes), forest.n_trees, forest.min_depth)
        .all(axis=2)
    )
    assert collisions.mean() == pytest.approx(0.8**forest.min_depth, abs=0.01)
    assert collisions.any(axis=1).all()


def test_contraction_handles_long_chain_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 30)
    edges = [(n, n + 1) for n in range(1_000)] + [
        (5_000, 2_000 + n) for n in range(1_000)
    ]
    edges += [(9_001, 9_000), (9_000, 9_001)]
    components_df = components.connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    )
    assert dict(tuples(components_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
