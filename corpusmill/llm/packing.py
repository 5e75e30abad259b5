"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). The chunks are hash-partitioned into shards of bounded size, which is the
only shuffle, and each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.byte_pair import BytePairEncoder
from corpusmill.llm.documents import doc_id, row_key, text_or_empty
from corpusmill.llm.vocabulary import read_pieces
from corpusmill.llm.word_arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    iter_chunk_slices,
    ranges,
)

_CHUNKS_SCHEMA = (
    "doc_id bigint, lot bigint, copy bigint, start bigint, size bigint, ids binary"
)
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, capacity bigint, n_tokens bigint, doc_ids array<bigint>,"
    " doc_starts array<bigint>, doc_lengths array<bigint>, token_ids array<int>"
)


def estimate_transformer_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    width: int = 4096,
    overhead: int = 256,
) -> dict[int, float]:
    """Estimate the cost of one sequence of each length, in token equivalents, for a model of ``width``.

    The cost is a fixed ``overhead``, plus one per token position, plus a quadratic attention term.
    """
    return {length: overhead + length + length**2 / (6 * width) for length in lengths}


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocab_path: str | None = None,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Pack documents into sequences, one per output row, with every input token appearing exactly once.

    ``costs`` maps each allowed length to its cost, and ``vocab_path`` points to a BPE rank file.
    Each text ends with an end-of-text token (the last vocabulary id plus one), so a null or empty
    text yields only that token. Duplicate rows are packed once per occurrence, and null ids stay
    null. Chunks of equal length are ordered by hash. Other columns are ignored, and empty input
    produces no sequences.

    ``token_ids`` has ``n_tokens`` ids, which a data loader pads to ``capacity``. Its i-th segment
    is ``doc_lengths[i]`` tokens of document ``doc_ids[i]``, from token offset ``doc_starts[i]``.
    """
    costs = estimate_transformer_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or shard_bytes < 1:
        raise ValueError(
            "Packing needs positive lengths, at least one, and a positive shard size."
        )
    pieces = read_pieces(vocab_path, "byte_bpe_50k.tiktoken")
    token_dtype = np.min_scalar_type(len(pieces))
    n_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 64)).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs, token_dtype)

    tokenize_and_split = partial(
        _cut, docs.sparkSession.sparkContext.broadcast(pieces), max(costs)
    )
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return (
        docs.select(doc_id(), F.xxhash64(row_key()).alias("lot"), text)
        .mapInArrow(tokenize_and_split, _CHUNKS_SCHEMA)
        .withColumn(
            "shard", F.pmod(F.xxhash64("lot", "copy", "start"), F.lit(n_shards))
        )
        .groupBy("shard")
        .applyInArrow(pack, _SEQUENCES_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return each item's bin index and each bin's capacity. ``sizes`` must be in descending order.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin
    is opened with the capacity that has the lowest cost per token, counting only the tokens that the
    remaining items can fill. Finally, each bin is resized to the cheapest capacity that fits its load.
    """
    remaining_tokens = sum(sizes)
    open_bins, assignments, loads = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size,))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(n, remaining_tokens), n)
                for n, cost in costs.items()
                if n >= size
            )
            bin_index = len(loads)
            loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        loads[bin_index] += size
        assignments.append(bin_index)
        remaining_tokens -= size
    return assignments, [
        min((cost, n) for n, cost in costs.items() if n >= load)[1] for load in loads
    ]


def _cut(
    pieces: Broadcast, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = BytePairEncoder(pieces.value)
    end_of_text_id = len(pieces.value)
    hash_counts = Counter()
    for batch in batches:
        copy_numbers = _number_duplicates(batch["lot"], hash_counts)
        keys = batch.select(["doc_id", "lot"]).append_column("copy", copy_numbers)
        for row_slice in iter_chunk_slices(batch["text"], 2**23):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, offsets[1:], end_of_text_id)
            n_tokens = np.diff(offsets) + 1
            n_chunks = -(-n_tokens // longest)
            row_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
            starts = longest * ranges(0, n_chunks)
            sizes = np.minimum(n_tokens[row_indices] - starts, longest)
            token_bytes = to_binary_array(
                token_ids, lengths_to_offsets(sizes) * token_ids.itemsize
            )
            columns = [
                *keys[row_slice].take(row_indices).columns,
                starts,
                sizes,
                token_bytes,
            ]
            yield pa.record_batch(columns, [*keys.schema.names, "start", "size", "ids"])


def _number_duplicates(row_hashes: pa.Array, hash_counts: Counter) -> pa.Array:
    """Number each row's occurrences, as a salt that spreads heavily duplicated rows across shards.

    The counts span the whole partition, so a retried task sends the same chunks to each shard
    regardless of input row order.
    """
    copy_numbers = []
    for row_hash in row_hashes.to_pylist():
        copy_numbers.append(hash_counts[row_hash])
        hash_counts[row_hash] += 1
    return pa.array(copy_numbers, pa.int64())


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], token_dtype: np.dtype
) -> pa.Table:
    shard = shard.sort_by(
        [("size", "descending"), ("lot", "ascending"), ("start", "ascending")]
    )
    assignments, capacities = pack_best_fit(shard["size"].to_pylist(), costs)
    (shard,) = (
        shard.take(np.argsort(assignments, kind="stable")).combine_chunks().to_batches()
    )
    chunk_offsets = lengths_to_offsets(np.bincount(assignments))
    token_offsets = lengths_to_offsets(shard["size"].to_numpy())[chunk_offsets]
    token_ids = np.frombuffer(
        to_bytes_and_offsets(shard["ids"])[0], token_dtype
    ).astype(np.int32)
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(capacities)),
            "capacity": capacities,
            "n_tokens": np.diff(token_offsets),
            "doc_ids": pa.ListArray.from_arrays(chunk_offsets, shard["doc_id"]),
            "doc_starts": pa.ListArray.from_arrays(chunk_offsets, shard["start"]),
            "doc_lengths": pa.ListArray.from_arrays(chunk_offsets, shard["size"]),
            "token_ids": pa.ListArray.from_arrays(token_offsets, token_ids),
        }
    )
