"""Near-duplicate embedding detection using random-projection LSH and multi-pass sorted-neighbourhood search."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.blocks import split_into_blocks
from costloom.llm.components import (
    EDGE_COLUMNS,
    connected_components,
    find_component_roots,
)
from costloom.llm.link_counts import count_neighbours
from costloom.llm.vectors import (
    as_unit_vectors,
    clean_vectors,
    dequantize_unit_vectors,
    quantize_vectors,
    cosine,
)
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.ranking import number_rows
from costloom.sources.workspace import materialize

HASH_BITS = 64
PASSES_PER_JOB = 16
_WINDOWS_PER_SEGMENT = 8
# Real embeddings are clustered, so a run needs more prefix bits to fit a window than with uniformly spread vectors.
_RUN_OCCUPANCY_BITS = 2
_CANDIDATE_EDGE_SCHEMA = "a bigint, b bigint, doubtful boolean"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    recall: float = 0.999,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors by linking those with the same `label` and a cosine similarity of at least `threshold`.

    Each pass sorts a label's vectors by the concatenated signs of 64 random projections and compares every
    vector with the next `window`. If a run of vectors with the same hash prefix is longer than that, the window
    expands to the whole run. A pair that shares a prefix in any pass is therefore never missed, and the chance of
    that depends only on its angle, not on the data distribution. Enough passes are run to find a pair exactly at
    the threshold with probability `recall`; closer pairs are more likely to be found. The connected components of
    the verified pairs form the clusters, within which all links are then counted exactly.

    Returns one row per `vec_id`: `n_links`, `component_id` (the cluster's smallest id) and `kept` (true for that id).

    * Rows with a null label, or a vector that is null, empty, zero or has non-finite values, have no links.
    * Identical vectors with different ids are searched once, and count as links of each other.
    * Rows with a null id are dropped; duplicate ids are resolved by keeping the greatest valid vector.
    * Shorter vectors are padded with zeros. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and window above 0"
        )
    vectors = clean_vectors(embeddings, "label")
    dim = vectors.tallies["width"]
    valid_condition = "label IS NOT NULL AND embedding IS NOT NULL"
    valid_df = vectors.rows.filter(valid_condition)
    distinct_df = materialize(
        valid_df.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    ).rows

    max_label_size = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    passes = range(estimate_required_passes(max_label_size, threshold, window, recall))
    hashed_dfs = [
        _compute_lsh_hashes(distinct_df, seed, pass_batch, dim)
        for pass_batch in batched(passes, PASSES_PER_JOB)
    ]
    quantized_df = _quantize_embeddings(distinct_df, dim)
    window_edges = union_by_name(
        materialize(_find_window_edges(df, quantized_df, threshold, window)).rows
        for df in hashed_dfs
    )
    components = connected_components(
        _verify_edges(window_edges, distinct_df, dim, threshold)
    )
    runs = materialize(
        _find_long_runs(
            union_by_name(hashed_dfs),
            math.floor(_max_prefix_bits(max_label_size, window)),
            window,
        )
    )
    if (
        runs.count
        and (
            run_edges := materialize(
                _find_run_edges(
                    runs.rows, components, quantized_df, threshold, block_rows
                )
            )
        ).count
    ):
        cross_component_edges = _verify_edges(
            run_edges.rows, distinct_df, dim, threshold
        )
        components = connected_components(
            union_by_name([components.toDF(*EDGE_COLUMNS), cross_component_edges])
        )
    members = distinct_df.drop("label").join(components.toDF("id", "key"), "id")
    neighbour_counts = count_neighbours(members, dim, threshold, block_rows)

    duplicates = join_lookup(
        valid_df, distinct_df.filter("copies > 1"), ["label", "embedding"], "inner"
    )
    expanded_df = union_by_name(
        [duplicates, distinct_df.filter("copies = 1").withColumn("vec_id", F.col("id"))]
    )
    clustered_df = join_lookup(expanded_df, neighbour_counts, ["id"]).selectExpr(
        "vec_id",
        "coalesce(reached, copies) - 1 AS n_links",
        "coalesce(key, id) AS component_id",
    )
    invalid_df = vectors.rows.filter(f"NOT ({valid_condition})").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered_df.unionByName(invalid_df).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def estimate_required_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed for a pair at the threshold to share a run with probability `recall`."""
    if n_vectors <= window + 1 or threshold == 1:
        return 1
    bit_collision_prob = 1 - math.acos(threshold) / math.pi
    prefix_collision_prob = bit_collision_prob ** _max_prefix_bits(n_vectors, window)
    return math.ceil(math.log1p(-recall) / math.log1p(-prefix_collision_prob))


def _max_prefix_bits(n_vectors: int, window: int) -> float:
    """Return the maximum hash prefix length that defines a run. More bits give shorter runs but need more passes."""
    return math.log2(max(n_vectors / window, 1)) + _RUN_OCCUPANCY_BITS


def _generate_hyperplanes(seed: int, passes: Iterable[int], dim: int) -> np.ndarray:
    return np.stack(
        [
            np.random.default_rng([seed, pass_no]).standard_normal((dim, HASH_BITS))
            for pass_no in passes
        ]
    )


def _compute_lsh_hashes(
    distinct_df: DataFrame, seed: int, passes: tuple[int, ...], dim: int
) -> DataFrame:
    """Compute each vector's `hash` for each of the given consecutive passes."""
    hyperplanes = _generate_hyperplanes(seed, passes, dim)

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = as_unit_vectors(vectors, dim)
        signatures = np.hstack(
            [
                np.packbits(unit_vectors @ planes > 0, axis=1).view(">i8")
                for planes in hyperplanes
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(passes),
            signatures.astype(np.int64).ravel(),
        )

    hashed_df = distinct_df.select(
        "id", "label", F.posexplode(hash_vectors("embedding")).alias("pass_no", "hash")
    )
    return materialize(
        hashed_df.withColumn("pass_no", F.col("pass_no") + passes[0])
    ).rows


def _quantize_embeddings(distinct_df: DataFrame, dim: int) -> DataFrame:
    """Quantize to one byte per dimension for shuffling, with an error bound that resolves all but borderline pairs."""

    @F.arrow_udf("struct<steps: binary, blur: float>")
    def quantize(vectors: pa.Array) -> pa.Array:
        return quantize_vectors(vectors, dim)

    return distinct_df.select("id", quantize("embedding").alias("coarse"))


def _find_window_edges(
    hashed_df: DataFrame, quantized_df: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges connecting all pairs verified in the given passes, plus `doubtful` pairs that could connect more.

    Only ids and hashes are sorted. The sorted rows are split into equal-length segments regardless of label
    and hash. Each segment overlaps the next by one window, so that no pair is lost at a boundary.
    """

    def verify_segment(segment: pa.Table) -> pa.Table:
        return _find_segment_edges(
            segment.sort_by("place"), math.acos(threshold), window
        )

    ranked_df = number_rows(
        hashed_df, ["pass_no", "label", "hash", "id"], "place"
    ).drop("hash")
    segment_size = _WINDOWS_PER_SEGMENT * window
    segment_expr = f"explode(sequence(greatest(place - {window}, 0) div {segment_size}, place div {segment_size})) AS segment"
    return (
        ranked_df.join(quantized_df, "id")
        .selectExpr(*ranked_df.columns, "coarse.*", segment_expr)
        .groupBy("pass_no", "label", "segment")
        .applyInArrow(verify_segment, _CANDIDATE_EDGE_SCHEMA)
    )


def _find_long_runs(hashed_df: DataFrame, prefix_bits: int, window: int) -> DataFrame:
    """Return the `id` and run `key` for each member of a hash-prefix run that is too long for one window."""
    runs = hashed_df.selectExpr(
        "id",
        f"struct(pass_no, label, shiftright(hash, {HASH_BITS - prefix_bits}) AS prefix) AS key",
    )
    return join_lookup(
        runs,
        runs.groupBy("key").count().filter(F.col("count") > window + 1),
        ["key"],
        "semi",
    )


def _find_run_edges(
    runs: DataFrame,
    components: DataFrame,
    quantized_df: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Find edges and `doubtful` pairs between existing `components` by comparing whole runs block by block.

    An edge between two components has an endpoint outside its run's largest component, so only those vectors
    probe the run. This avoids comparing a dense cluster with itself once the windows have connected it.
    """

    def verify_block_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe_block, base_block in zip(batch["visitors"], batch["members"]):
                yield from _find_block_pair_edges(
                    probe_block.values, base_block.values, math.acos(threshold)
                ).to_batches()

    assigned_df = quantized_df.join(components.toDF("id", "component"), "id", "left")
    assigned_df = assigned_df.selectExpr(
        "id", "coalesce(component, id) AS component", "coarse.*"
    )
    members = materialize(runs.join(assigned_df, "id")).rows
    component_sizes = members.groupBy("key", "component").count()
    largest_components = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    probe_df = materialize(
        join_lookup(members, largest_components, ["key", "component"], "anti")
    ).rows
    return (
        split_into_blocks(members, block_rows)
        .visited_by(split_into_blocks(probe_df, block_rows))
        .mapInArrow(verify_block_pairs, _CANDIDATE_EDGE_SCHEMA)
    )


def _find_segment_edges(
    sorted_segment: pa.Table, max_angle: float, window: int
) -> pa.Table:
    unit_vectors = dequantize_unit_vectors(sorted_segment["steps"])
    min_cosine = _min_candidate_cosine(sorted_segment, max_angle)
    candidates, candidate_cosines = [], []
    for start in range(0, len(sorted_segment), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        pairs = np.argwhere(cosines >= min_cosine)
        pairs = pairs[
            (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 1] <= pairs[:, 0] + window)
        ]
        candidates.append(start + pairs)
        candidate_cosines.append(cosines[*pairs.T])
    return _classify_candidate_pairs(
        sorted_segment,
        np.concatenate(candidates),
        np.concatenate(candidate_cosines),
        max_angle,
    )


def _find_block_pair_edges(
    probe_block: pa.StructArray, base_block: pa.StructArray, max_angle: float
) -> pa.Table:
    table = pa.Table.from_struct_array(pa.concat_arrays([probe_block, base_block]))
    n_probes = len(probe_block)
    unit_vectors = dequantize_unit_vectors(table["steps"])
    component_ids = table["component"].to_numpy()
    cosines = unit_vectors[:n_probes] @ unit_vectors[n_probes:].T
    candidates = np.argwhere(
        (cosines >= _min_candidate_cosine(table, max_angle))
        & (component_ids[:n_probes, None] != component_ids[n_probes:])
    )
    return _classify_candidate_pairs(
        table, candidates + [0, n_probes], cosines[*candidates.T], max_angle
    )


def _min_candidate_cosine(table: pa.Table, max_angle: float) -> float:
    """Return a lower bound on the quantized cosine of any pair in `table` whose true angle is within `max_angle`."""
    return math.cos(min(max_angle + 2 * float(table["blur"].to_numpy().max()), math.pi))


def _classify_candidate_pairs(
    table: pa.Table, candidates: np.ndarray, cosines: np.ndarray, max_angle: float
) -> pa.Table:
    """Reduce candidates to confirmed edges and `doubtful` pairs that need an exact check.

    By the triangle inequality, a pair's true and quantized angles differ by at most the sum of the two
    quantization errors (`blur`).
    """
    quantization_error = table["blur"].to_numpy().astype(np.float64)
    margin = max_angle - np.arccos(cosines.clip(-1, 1))
    error_bound = quantization_error[candidates].sum(axis=1)
    roots = find_component_roots(len(table), *candidates[margin > error_bound].T)
    borderline_pairs = candidates[np.abs(margin) <= error_bound]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    pairs = np.concatenate(
        [
            np.c_[non_roots, roots[non_roots]],
            borderline_pairs[np.not_equal(*roots[borderline_pairs].T)],
        ]
    )
    endpoints = table["id"].to_numpy()[pairs].T
    return pa.table(
        [*endpoints, np.arange(len(pairs)) >= len(non_roots)],
        [*EDGE_COLUMNS, "doubtful"],
    )


def _verify_edges(
    candidate_edges: DataFrame, distinct_df: DataFrame, dim: int, threshold: float
) -> DataFrame:
    """Return the confirmed edges, plus the `doubtful` pairs whose original vectors meet the threshold."""
    borderline_pairs = candidate_edges.filter("doubtful").distinct()
    endpoints = join_lookup(
        borderline_pairs.select(
            *EDGE_COLUMNS, F.explode(F.array(*EDGE_COLUMNS)).alias("id")
        ),
        distinct_df,
        ["id"],
        "inner",
    )
    embedding_pairs = endpoints.groupBy(*EDGE_COLUMNS).agg(
        F.min("embedding").alias("one"), F.max("embedding").alias("other")
    )
    verified_edges = embedding_pairs.filter(cosine("one", "other", dim) >= threshold)
    return union_by_name(
        edges.select(*EDGE_COLUMNS)
        for edges in (candidate_edges.filter("NOT doubtful"), verified_edges)
    )
