"""Running totals over a whole table or within groups of any size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.sources.workspace import materialize


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **sum_exprs: str,
) -> tuple[DataFrame, dict]:
    """Add a per-group exclusive prefix sum column for each of `sum_exprs`. Also return the grand totals.

    Rows are range-partitioned and materialized to fix the partition boundaries. A row's prefix sum is the sum
    within its partition plus the group's totals from preceding partitions, so a large group can span many tasks.
    Null keys form their own group. The order of rows that tie on `order_by` is nondeterministic.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(
        partitioned_df,
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in sum_exprs.items()},
    )
    keyed_df = materialized.rows.withColumn("_cell", F.struct(*group_by, "_range"))

    group_cols = [f"_cell.{column}" for column in group_by]
    prior_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_cell._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that crosses a partition boundary needs an offset, so there is at most one row per partition.
    offsets_df = (
        keyed_df.groupBy("_cell")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()))
        .select(
            "_cell",
            F.count("*").over(prior_ranges).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(prior_ranges).alias(name) for name in sum_exprs)
            ).alias("_carried"),
        )
        .filter("_earlier > 0")
    )

    prior_rows = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_cols = (
        (
            F.zeroifnull(F.sum(F.expr(expr)).over(prior_rows))
            + F.zeroifnull(f"_carried.{name}")
        ).alias(name)
        for name, expr in sum_exprs.items()
    )
    return (
        keyed_df.join(F.broadcast(offsets_df), "_cell", "left").select(
            *df.columns, *sum_cols
        ),
        materialized.tallies,
    )
