"""Pack documents into training sequences of several allowed lengths using variable-size best-fit bin packing."""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.tokenizer import Tokenizer

POOL_TOKENS = 4_000_000
POOL_PIECES = 100_000

_TEXT_BYTES_PER_TASK = 4 << 20
_TOKENS_PER_BATCH = 1 << 18
_SEQUENCE_SCHEMA = """
    capacity int, n_tokens int, doc_ids array<bigint>, starts array<bigint>, lengths array<int>, token_ids array<int>
"""


class _DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    tokens: np.ndarray


def training_cost(length: int) -> float:
    """Return the relative cost of one sequence: fixed overhead, a per-token term and a quadratic attention term."""
    return 96 + length + length * length / 32_768


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    lengths: Iterable[int],
    cost_fn: Callable[[int], float] = training_cost,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize every `text` and pack the documents into sequences of the allowed `lengths` with `pack_best_fit`.

    Returns one row per sequence: a unique `sequence_id`, its `capacity`, `n_tokens`, the unpadded `token_ids`,
    and the `doc_ids`, `starts` (offsets within the document) and `lengths` of its chunks, in order.

    Documents are repartitioned evenly regardless of source or id, and each task packs pools of about
    `pool_tokens` tokens to bound memory use. A pool fills thousands of sequences. Only the last few can be
    underfilled, and those are downsized. The output is deterministic for the same input files.

    * Only documents exceeding the maximum length are split, into full sequences and a remainder. No token is lost.
    * Every document ends with the end-of-text token; a null or empty document produces only that token.
    * Duplicate rows are each packed, and null ids are preserved. Equal-length chunks have a deterministic order.
    * Other columns are ignored. An empty table produces no rows.
    """
    costs = {length: cost_fn(length) for length in sorted(lengths)}
    if not costs or min(costs) < 1:
        raise ValueError("there must be at least one sequence length, and none below 1")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, num_tokens = [], 0
        for chunk in _tokenize_into_chunks(batches, tokenizer, max(costs)):
            pool.append(chunk)
            num_tokens += len(chunk.tokens)
            if num_tokens >= pool_tokens or len(pool) >= POOL_PIECES:
                yield from _pack_pool(pool, costs)
                pool, num_tokens = [], 0
        yield from _pack_pool(pool, costs)
        # The Python worker outlives the task, and Arrow's allocator would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Scale the partition count with the input size: extra partitions would only add underfilled sequences.
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    max_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = texts_df.repartition(
        min(math.ceil(total_bytes / _TEXT_BYTES_PER_TASK), max_partitions)
    )
    # A retried task must see its rows in the same order to build the same sequences.
    sorted_df = repartitioned_df.sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text"
    )
    return sorted_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins and return (capacity, item indices) pairs. `costs` maps each allowed capacity to its cost.

    Uses best-fit decreasing: items go, largest first, into the open bin of any capacity that leaves the least
    free space. If none fits, a new bin is opened with the lowest cost per unit of capacity that the remaining
    items could fill. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining = sum(sizes)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost / min(cap, remaining), cap)
                for cap, cost in costs.items()
                if cap >= size
            )
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(item)
        remaining -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))

    def find_cheapest_capacity(items: list[int]) -> int:
        load = sum(sizes[item] for item in items)
        return min(
            (cost, capacity) for capacity, cost in costs.items() if capacity >= load
        )[1]

    return [(find_cheapest_capacity(items), items) for items in bins]


def _tokenize_into_chunks(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, max_length: int
) -> Iterator[_DocumentChunk]:
    encode = tokenizer.document_encoder()
    for batch in batches:
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
        ):
            for start in range(0, len(tokens), max_length):
                yield _DocumentChunk(doc_id, start, tokens[start : start + max_length])


def _pack_pool(
    pool: list[_DocumentChunk], costs: Mapping[int, float]
) -> Iterator[pa.RecordBatch]:
    """Pack the whole pool at once, but yield small batches because each is copied when transferred to the JVM."""
    bins = pack_best_fit([len(chunk.tokens) for chunk in pool], costs)
    for bin_batch in batched(bins, math.ceil(_TOKENS_PER_BATCH / max(costs))):
        yield _build_sequence_batch(pool, bin_batch)


def _build_sequence_batch(
    pool: list[_DocumentChunk], bins: Sequence[tuple[int, list[int]]]
) -> pa.RecordBatch:
    capacities, contents = zip(*bins)
    doc_ids, starts, tokens = zip(*(pool[item] for items in contents for item in items))
    lengths = np.array([len(chunk_tokens) for chunk_tokens in tokens], np.int32)
    chunk_offsets = np.cumsum([0, *map(len, contents)])
    token_offsets = np.append(0, np.cumsum(lengths))[chunk_offsets]
    columns = {
        "capacity": pa.array(capacities, pa.int32()),
        "n_tokens": np.diff(token_offsets).astype(np.int32),
        "doc_ids": pa.ListArray.from_arrays(
            chunk_offsets, pa.array(doc_ids, pa.int64())
        ),
        "starts": pa.ListArray.from_arrays(chunk_offsets, pa.array(starts, pa.int64())),
        "lengths": pa.ListArray.from_arrays(chunk_offsets, lengths),
        "token_ids": pa.ListArray.from_arrays(token_offsets, np.concatenate(tokens)),
    }
    return pa.record_batch(columns)
