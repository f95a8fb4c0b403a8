"""Approximate nearest neighbours by Euclidean distance: a random-projection forest, then exact reranking."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.blocks import Blocks, split_into_blocks
from costloom.llm.projection_trees import Forest
from costloom.llm.tables import collect_sample
from costloom.llm.vectors import VectorBytes, as_matrix, clean_vectors
from costloom.sources.workspace import materialize

log = logging.getLogger(__name__)

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ELEMENTS_PER_BATCH = 1 << 21
_CANDIDATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of all valid vectors, stored in blocks per leaf, with the number of leaves to probe per query."""

    forest: Forest
    leaves: Blocks
    form: VectorBytes
    k: int
    leaves_per_query: int
    measured_recall: float
    block_rows: int


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    num_trees: int = 8,
    leaf_rows: int = 128,
    sample_numbers: int = 1 << 22,
    num_calibration_queries: int = 200,
    block_rows: int = 512,
    seed: int = 0,
) -> NeighbourIndex:
    """Index all `embedding` vectors by `vec_id`, calibrated to a target `recall` of the `k` nearest neighbours.

    Tree depth grows with the table so that the average leaf holds at most `leaf_rows` vectors. Splits are fitted
    on a sample of at most `sample_numbers` vector components. From that sample, `num_calibration_queries` vectors
    are searched by brute force against all rows to measure how many leaves a query must probe on this dataset.
    Leaves are never truncated and are stored in blocks of about `block_rows` rows.

    * Null, empty, zero and non-finite vectors are excluded, as are rows with a null id.
    * Rows are deduplicated by id, keeping the greatest valid vector. Shorter vectors are zero-padded.
    * Other columns are ignored. An empty table produces an index that returns no results.
    """
    if not (0 < recall <= 1 and k > 0 and num_trees > 0):
        raise ValueError("recall must lie between 0 and 1, and k and trees above 0")
    cleaned = clean_vectors(embeddings)
    vectors = cleaned.rows.filter("embedding IS NOT NULL")
    dim = cleaned.tallies["width"]
    sample = collect_sample(
        vectors, max(sample_numbers // dim, k + 1), ["vec_id"], "vec_id", "embedding"
    )
    points = as_matrix(sample["embedding"], dim)
    depth = math.ceil(math.log2(max(cleaned.tallies["usable"] / leaf_rows, 1)))
    forest = Forest.fit(points, num_trees, depth, seed)

    subset = slice(num_calibration_queries)
    visits = _count_visits_to_neighbours(
        forest, vectors, sample["vec_id"].to_numpy()[subset], points[subset], k
    )
    leaves_per_query = int(np.quantile(visits, recall, method="higher"))
    measured_recall = float(np.mean(visits <= leaves_per_query))
    log.info(
        "visiting %d of %d leaves gives a recall of %.3f",
        leaves_per_query,
        forest.leaf_count,
        measured_recall,
    )

    codec = VectorBytes.of(cleaned)
    leaves = _build_leaf_blocks(
        _with_leaves(vectors, codec, forest.leaves, num_trees), block_rows
    )
    return NeighbourIndex(
        forest, leaves, codec, k, leaves_per_query, measured_recall, block_rows
    )


def find_nearest_neighbours(index: NeighbourIndex, queries: DataFrame) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` has `vec_id` and `embedding`, is cleaned the same way as the indexed table, and may be just as large.
    A query never matches its own id. If there are fewer than `k` other vectors, all are returned. The score is the
    exact distance in double precision, and ties are broken by the smaller id.
    """
    cleaned = clean_vectors(queries)
    forest = index.forest
    k = index.k
    num_probes = index.leaves_per_query
    query_codec = VectorBytes.of(cleaned)
    index_codec = index.form
    dim = max(query_codec.width, index_codec.width)

    def select_leaves(points: np.ndarray) -> list[list[int]]:
        return [forest.search(point, num_probes, k + 1) for point in points]

    def score_block_pair(
        query_block: pa.ListScalar, index_block: pa.ListScalar
    ) -> pa.RecordBatch:
        return _score_block_candidates(
            *_unpack_block(query_block, query_codec, dim),
            *_unpack_block(index_block, index_codec, dim),
            k
        )

    def rerank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_pairs = (
            pair
            for batch in batches
            for pair in zip(batch["visitors"], batch["members"])
        )
        return _top_k_per_partition(starmap(score_block_pair, block_pairs), k)

    valid_df = cleaned.rows.filter("embedding IS NOT NULL")
    # Queries are compute-heavy relative to their size in bytes, so repartition even a small input.
    valid_df = valid_df.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "vec_id"
    )
    # Materialize to avoid traversing the forest twice: once to size the blocks and once to fill them.
    assigned_df = materialize(
        _with_leaves(valid_df, query_codec, select_leaves, num_probes)
    ).rows
    probes = _build_leaf_blocks(assigned_df, index.block_rows)
    return _rank_candidates(
        index.leaves.visited_by(probes).mapInArrow(rerank, _SCORED_SCHEMA), k
    )


def _with_leaves(
    vectors: DataFrame,
    codec: VectorBytes,
    select_leaves: Callable[[np.ndarray], Iterable],
    leaves_per_vector: int,
) -> DataFrame:
    """Return each vector's `id`, `packed` bytes and assigned `leaves` (about `leaves_per_vector` of them)."""
    chunk_size = max(_ELEMENTS_PER_BATCH // (leaves_per_vector + codec.width), 1)

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                points = as_matrix(chunk["embedding"], codec.width)
                leaves = pa.array(list(select_leaves(points)), pa.list_(pa.int64()))
                yield pa.record_batch(
                    {
                        "id": chunk["vec_id"],
                        "packed": codec.pack(points),
                        "leaves": leaves,
                    }
                )

    return vectors.mapInArrow(
        assign_leaves, "id bigint, packed binary, leaves array<bigint>"
    )


def _build_leaf_blocks(assigned_df: DataFrame, block_rows: int) -> Blocks:
    return split_into_blocks(
        assigned_df.select(F.explode("leaves").alias("key"), "id", "packed"), block_rows
    )


def _count_visits_to_neighbours(
    forest: Forest,
    vectors: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> np.ndarray:
    """Count the leaves a search visits to reach each true neighbour of the calibration queries."""
    dim = queries.shape[1]

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            (batch["vec_id"].to_numpy(), as_matrix(batch["embedding"], dim))
            for batch in batches
        )
        return _top_k_per_partition(
            (
                _score_block_candidates(query_ids, queries, *block, k)
                for block in blocks
            ),
            k,
        )

    def count_visits(neighbours: pa.Table) -> pa.Table:
        query = queries[query_ids == neighbours["query_id"][0].as_py()][0]
        return pa.table(
            {
                "visits": forest.visits_until(
                    query, as_matrix(neighbours["embedding"], dim)
                )
            }
        )

    # Small enough to broadcast: at most k rows per calibration query.
    ground_truth_df = F.broadcast(
        _rank_candidates(vectors.mapInArrow(brute_force_search, _SCORED_SCHEMA), k)
    )
    visits_df = (
        vectors.join(ground_truth_df, "vec_id")
        .groupBy("query_id")
        .applyInArrow(count_visits, "visits bigint")
    )
    return np.array([row.visits for row in visits_df.collect()] or [1])


def _unpack_block(
    block: pa.ListScalar, codec: VectorBytes, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    return block.values.field("id").to_numpy(), codec.unpack(
        block.values.field("packed"), dim
    )


def _score_block_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Compute the exact distance to every point that may be among a query's `k` nearest in this block.

    A matrix product approximates all distances within a known error bound. A point is pruned only if it is
    outside the top `k` even after allowing for that error.
    """
    sq_norms = np.vecdot(queries, queries)[:, None] + np.vecdot(points, points)
    approx = sq_norms - 2 * queries @ points.T
    error = sq_norms * (4 * (points.shape[1] + 2) * np.finfo(float).eps)
    not_self = query_ids[:, None] != ids
    kth = min(k, len(ids)) - 1
    upper_bound = np.partition(np.where(not_self, approx + error, np.inf), kth, axis=1)[
        :, kth, None
    ]
    query_idx, point_idx = np.nonzero(not_self & ~(approx - error > upper_bound))
    scores = np.empty(len(query_idx))
    chunk_size = max(_ELEMENTS_PER_BATCH // points.shape[1], 1)
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.linalg.norm(
            queries[query_idx[chunk]] - points[point_idx[chunk]], axis=1
        )
    return pa.record_batch(
        [query_ids[query_idx], ids[point_idx], scores], ["query_id", "vec_id", "score"]
    )


def _top_k_per_partition(
    candidates: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` candidates for each query within a partition."""
    buffer, num_new_rows = [], 0
    for batch in candidates:
        buffer.append(batch)
        num_new_rows += batch.num_rows
        if num_new_rows >= _CANDIDATES_PER_BATCH:
            buffer = [_take_top_k(pa.concat_batches(buffer), k)]
            num_new_rows = 0
    if buffer:
        yield _take_top_k(pa.concat_batches(buffer), k)


def _take_top_k(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids, ids, scores = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((ids, scores, query_ids))
    is_duplicate = (query_ids[order[1:]] == query_ids[order[:-1]]) & (
        ids[order[1:]] == ids[order[:-1]]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return candidates.take(order[rank < k])


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
