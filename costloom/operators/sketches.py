"""Approximate aggregations using mergeable sketches. Data is scanned once and only the sketches are shuffled."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame

from costloom.functions.money import to_total
from costloom.functions.rules import ASSEMBLY_KEY, MATERIAL_COLUMN
from costloom.functions.sql import (
    all_not_null,
    comma_separated,
    aliased_columns,
    only_if,
    quoted,
)
from costloom.operators.joins import union_by_name

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketch sizes: about 0.6% standard error on distinct counts, and 0.1% rank error on quantiles.
_DISTINCT_BITS = 15
_QUANTILE_SIZE = 4096
# A frequent-items sketch that tracks n items overcounts by at most _FREQUENCY_ERROR * total_rows / n.
_FREQUENCY_ERROR = 3.5
_MERGE_TASKS = 256


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return the values that account for at least `min_share` of a string column's non-null rows.

    `approx_rows` never undercounts and overcounts by at most `max_error * total_rows`, so every heavy hitter is
    found and no value below `min_share - max_error` is reported.
    """
    max_items_tracked = ceil(_FREQUENCY_ERROR / max_error)
    # Merge sketches in two stages so that no task receives one from every input partition.
    partial_sketches = (
        df.filter(f"{column} IS NOT NULL")
        .selectExpr(column, f"spark_partition_id() % {_MERGE_TASKS} AS merger")
        .groupBy("merger")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate({column}, {max_items_tracked})",
                size="count(*)",
            )
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {ceil(1 / (min_share - max_error))})"
    return (
        partial_sketches.groupBy(*aliased_columns(filled="size > 0"))
        .agg(*aliased_columns(top=top_k_expr, total_rows="sum(size)"))
        .selectExpr("inline(top) AS (value, approx_rows)", "total_rows")
        .filter(f"approx_rows >= total_rows * {min_share}BD")
    )


def profile_snapshots(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Return the line count and approximate distinct key and name counts per snapshot and costing mode."""

    def approx_count_distinct(*columns: str) -> str:
        key_hash = only_if(
            all_not_null(columns), f"xxhash64({comma_separated(columns)})"
        )
        return f"hll_sketch_estimate(hll_sketch_agg({key_hash}, {_DISTINCT_BITS}))"

    lines = union_by_name(
        df.selectExpr(f"{quoted(name)} AS snapshot_name", "*")
        for name, df in snapshots.items()
    )
    return lines.groupBy("snapshot_name", "pri_newcostchk").agg(
        *aliased_columns(
            line_count="count(*)",
            approx_materials=approx_count_distinct(MATERIAL_COLUMN),
            approx_assemblies=approx_count_distinct(*ASSEMBLY_KEY),
            approx_names=approx_count_distinct("pri_part"),
        )
    )


def estimate_quantiles(
    df: DataFrame, group_keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Estimate the `QUANTILES` of a `bigint` expression per group, with the exact `size` and `largest` value.

    Each estimate is an actual value from the group. `percentile_approx` can't guarantee that, because it
    operates on doubles.
    """
    sketch = f"kll_sketch_agg_bigint({value_expr}, {_QUANTILE_SIZE})"
    estimates = {
        name: f"kll_sketch_get_quantile_bigint(sketch, {rank}D)"
        for name, rank in QUANTILES.items()
    }
    return (
        df.filter(f"{value_expr} IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                size="count(*)", largest=f"max({value_expr})", sketch=sketch
            )
        )
        .select(*group_keys, "size", "largest", *aliased_columns(**estimates))
    )


def estimate_gap_quantiles(gaps: DataFrame) -> DataFrame:
    """Estimate quantiles of the gaps from `compute_price_gaps` per master and costing mode."""
    group_keys = ["target_table", "pri_newcostchk"]
    quantiles_micros = estimate_quantiles(
        gaps, group_keys, "cast(gap * 1000000 AS bigint)"
    )
    source_columns = {"max_gap": "largest", **{name: name for name in QUANTILES}}
    amounts = {
        name: to_total(f"{micros_column} * 0.000001")
        for name, micros_column in source_columns.items()
    }
    return quantiles_micros.select(
        *group_keys, *aliased_columns(gaps="size", **amounts)
    )
