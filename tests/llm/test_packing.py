"""Test that sequence packing preserves every token and needs little padding."""

from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusmill.llm.byte_pair import BytePairEncoder
from corpusmill.llm.packing import (
    pack_best_fit,
    pack_sequences,
    estimate_transformer_costs,
)
from corpusmill.llm.vocabulary import read_pieces
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose
from tests.support import sort_rows

GPT2_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(None, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(pieces):
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "plain",
        pat_str=GPT2_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def encoder(pieces):
    return BytePairEncoder(pieces)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("ab's1. \n\t  \x85é“日", max_size=30), min_size=1, max_size=6))
def test_batch_encoding_matches_tiktoken(encoder, plain, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [plain.encode_ordinary(text) for text in texts]


def test_long_whitespace_run_round_trips(encoder, plain):
    text = "a" + " \n" * 1_000_000 + "b"
    assert plain.decode(encoder.encode(pa.array([text]))[0].tolist()) == text


def test_best_fit_picks_tightest_bin_and_shrinks_capacities():
    costs = {4: 6, 10: 10, 16: 20}
    assert pack_best_fit([13, 8, 7, 3, 2, 2], costs) == (
        [0, 1, 2, 0, 1, 2],
        [16, 10, 10],
    )
    assert pack_best_fit([10, 3], costs) == ([0, 1], [10, 4])
    assert pack_best_fit([6, 6], {6: 7, 10: 10}) == ([0, 1], [6, 6])
    assert pack_best_fit([4, 4, 4, 4], {4: 4, 16: 20}) == ([0, 1, 2, 3], [4] * 4)
    assert pack_best_fit([4, 4, 4, 4], {4: 6, 16: 20}) == ([0, 0, 0, 0], [16])


@given(st.lists(st.integers(1, 32)))
def test_each_bin_uses_cheapest_sufficient_capacity(sizes):
    costs = {8: 10, 16: 17, 32: 40}
    loads = defaultdict(int)
    sizes.sort(reverse=True)
    bin_ids, capacities = pack_best_fit(sizes, costs)
    for bin_id, size in zip(bin_ids, sizes, strict=True):
        loads[bin_id] += size
    assert capacities == [
        min(n for n in costs if n >= loads[i]) for i in range(len(loads))
    ]


def test_sequences_contain_every_token_exactly_once(spark, plain, pieces):
    rows = [(i, prose(i, i % 90)) for i in range(400)]
    rows += [(500, "not special: <|endoftext|>"), *EDGE_CASE_ROWS]
    costs = estimate_transformer_costs((64, 128, 256), width=128, overhead=16)
    sequences = pack_sequences(
        documents(spark, rows), costs, shard_bytes=200_000
    ).collect()
    chunks = []
    for seq in sequences:
        assert (
            len(seq.token_ids) == sum(seq.doc_lengths) == seq.n_tokens <= seq.capacity
        )
        token_ids = iter(seq.token_ids)
        for doc_id, start, size in zip(
            seq.doc_ids, seq.doc_starts, seq.doc_lengths, strict=True
        ):
            chunks.append((doc_id, start, [next(token_ids) for _ in range(size)]))
    encoded = [
        (doc_id, [*plain.encode_ordinary(text or ""), len(pieces)])
        for doc_id, text in rows
    ]
    assert sort_rows(chunks) == sort_rows(
        (doc_id, start, token_ids[start : start + 256])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), 256)
    )
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    assert {128, 256} <= {seq.capacity for seq in sequences} <= set(costs)
    assert sum(seq.n_tokens for seq in sequences) > 0.99 * sum(
        seq.capacity for seq in sequences
    )

    repartitioned_df = pack_sequences(
        documents(spark, rows[:400]).repartition(7), costs, shard_bytes=50_000
    )
    baseline_df = pack_sequences(
        documents(spark, rows[:400]), costs, shard_bytes=50_000
    )
    assert sorted(repartitioned_df.collect()) == sorted(baseline_df.collect())


def test_duplicate_rows_are_distributed_across_shards(spark):
    sequences_df = pack_sequences(
        documents(spark, [(1, prose(1, 20))] * 600), shard_bytes=20_000
    )
    assert len({row.sequence_id >> 32 for row in sequences_df.collect()}) > 4


def test_handles_empty_input(spark):
    assert pack_sequences(documents(spark, [])).count() == 0
