"""Exact neighbour counts within near-duplicate groups, avoiding pairwise comparisons inside dense clusters."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.blocks import Blocks, split_into_blocks
from costloom.llm.vectors import as_unit_vectors, cosine, normalize_rows
from costloom.operators.joins import join_lookup, union_by_name
from costloom.sources.workspace import materialize

# Sample size per group when choosing a centre, and the fraction of the sample that its core must exceed to be used.
_SCOUTS, _CROWD_SHARE = 128, 1 / 16
# Tolerance well above the floating-point error of a computed cosine.
_MARGIN = 1e-9


def count_neighbours(
    members: DataFrame, dim: int, threshold: float, block_rows: int
) -> DataFrame:
    """Count the direct neighbours of each `id` in its group `key`, including itself, as `reached`.

    `members` also has each vector's `embedding` and the number of `copies` it represents.

    Dense clusters are removed iteratively from groups with more than `block_rows` members. A cluster's core lies
    within half the threshold angle of its centre, so by the triangle inequality it is fully connected and only
    needs counting, and only members within 1.5 times the threshold angle of the centre need comparing with it.
    Members outside every core are compared block by block, and those tasks emit only counts. The choice of
    centres affects the number of comparisons, never the result.
    """
    max_angle = math.acos(threshold)
    core_cosine = math.cos(max_angle / 2) + _MARGIN
    border_cosine = math.cos(1.5 * max_angle) - _MARGIN
    remaining_df = materialize(members).rows
    partial_counts = [remaining_df.selectExpr("id", "key", "0L AS reached")]
    while (
        centres := materialize(
            _find_dense_cluster_centres(
                remaining_df, dim, threshold, core_cosine, block_rows
            )
        )
    ).count:
        dense_groups = join_lookup(remaining_df, centres.rows, ["key"], "inner")
        scored_df = materialize(
            dense_groups.select(
                *remaining_df.columns,
                cosine("embedding", "centre", dim).alias("cosine"),
            )
        ).rows
        core_df = scored_df.filter(F.col("cosine") >= core_cosine)
        non_core_df = scored_df.filter(F.col("cosine") < core_cosine)
        border_df = non_core_df.filter(F.col("cosine") >= border_cosine)
        core_sizes = core_df.groupBy("key").agg(F.sum("copies").alias("reached"))
        partial_counts.append(
            join_lookup(core_df.select("id", "key"), core_sizes, ["key"])
        )
        partial_counts.append(
            _count_block_matches(
                split_into_blocks(core_df, block_rows),
                split_into_blocks(border_df, block_rows),
                dim,
                threshold,
            )
        )
        remaining_df = union_by_name(
            [
                join_lookup(remaining_df, centres.rows, ["key"], "anti"),
                non_core_df.drop("cosine"),
            ]
        )
    remaining_blocks = split_into_blocks(remaining_df, block_rows)
    partial_counts.append(
        _count_block_matches(remaining_blocks, remaining_blocks, dim, threshold)
    )
    return (
        union_by_name(partial_counts)
        .groupBy("id")
        .agg(F.max("key").alias("key"), F.sum("reached").alias("reached"))
    )


def _find_dense_cluster_centres(
    members: DataFrame, dim: int, threshold: float, core_cosine: float, block_rows: int
) -> DataFrame:
    """Return the `key` and `centre` of the largest dense cluster, if any, in each group larger than a block."""

    def select_best_centre(sample: np.ndarray) -> np.ndarray | None:
        candidates = normalize_rows((sample @ sample.T >= threshold - _MARGIN) @ sample)
        coverage = (candidates @ sample.T >= core_cosine + _MARGIN).mean(axis=1)
        return (
            candidates[coverage.argmax()]
            if coverage.max() > max(_CROWD_SHARE, 2 / len(sample))
            else None
        )

    @F.arrow_udf("array<double>")
    def compute_centres(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                select_best_centre(as_unit_vectors(group.values, dim))
                for group in groups
            ],
            pa.list_(pa.float64()),
        )

    oversized_keys = members.groupBy("key").count().filter(F.col("count") > block_rows)
    sample_rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64("id"), "id")
    )
    sample_df = (
        join_lookup(members, oversized_keys, ["key"], "semi")
        .withColumn("lot", sample_rank)
        .filter(F.col("lot") <= _SCOUTS)
    )
    return (
        sample_df.groupBy("key")
        .agg(compute_centres(F.sort_array(F.collect_list("embedding"))).alias("centre"))
        .dropna()
    )


def _count_block_matches(
    base_blocks: Blocks, probe_blocks: Blocks, dim: int, threshold: float
) -> DataFrame:
    """Return partial counts (`reached`) of each `id`'s matches on the other side. Supports self-joins."""
    count_both_sides = base_blocks is not probe_blocks

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe_block, base_block in zip(batch["visitors"], batch["members"]):
                probe_ids, probe_copies, probe_vectors = _unpack_block(
                    probe_block.values, dim
                )
                base_ids, base_copies, base_vectors = _unpack_block(
                    base_block.values, dim
                )
                is_match = (probe_vectors @ base_vectors.T >= threshold) | (
                    probe_ids[:, None] == base_ids
                )
                yield pa.record_batch(
                    [probe_ids, is_match @ base_copies], ["id", "reached"]
                )
                if count_both_sides:
                    yield pa.record_batch(
                        [base_ids, probe_copies @ is_match], ["id", "reached"]
                    )

    return base_blocks.visited_by(probe_blocks).mapInArrow(
        count_matches, "id bigint, reached bigint"
    )


def _unpack_block(
    block: pa.StructArray, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies = (block.field(name).to_numpy() for name in ("id", "copies"))
    return ids, copies, as_unit_vectors(block.field("embedding"), dim)
