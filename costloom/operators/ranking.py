"""Ranking, row numbering and medians that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.sql import all_not_null, comma_separated, aliased_columns
from costloom.operators.crowds import flag_skewed_groups
from costloom.operators.joins import join_lookup, union_by_name
from costloom.sources.workspace import materialize

Order = Sequence[Column | str]

_DIGIT_BITS = 16


def top_k(df: DataFrame, k: int, order_by: Order) -> DataFrame:
    """Return the top `k` rows, ranked in `rank_no`. Each task emits only its local top `k`."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).withColumn("rank_no", rank)


def number_rows(df: DataFrame, order_by: Order, output_column: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1. `order_by` must not produce ties.

    The rows are sorted into range partitions and materialized, which fixes the partition boundaries. A row's
    number is then its position within its partition plus the row counts of all preceding partitions.
    """
    indexed = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _place"
    )
    indexed = materialize(indexed, last_range="max(_range)")
    if not indexed.tallies["last_range"]:
        return indexed.rows.selectExpr(*df.columns, f"_place + 1 AS {output_column}")
    # One row per partition, regardless of data volume.
    offsets = (
        indexed.rows.groupBy("_range")
        .agg(*aliased_columns(size="count(*)", first_place="min(_place)"))
        .selectExpr(
            "_range",
            "sum(size) OVER (ORDER BY _range) - size - first_place + 1 AS _offset",
        )
    )
    joined_df = indexed.rows.join(F.broadcast(offsets), "_range")
    return joined_df.selectExpr(*df.columns, f"_place + _offset AS {output_column}")


def rank_within(df: DataFrame, group_keys: Sequence[str], order_by: Order) -> DataFrame:
    """Number each group's rows from 1 in `rank_no`. Keys must be non-null and `order_by` must not produce ties.

    Small groups use a window function. Skewed groups are numbered in one global sort, which distributes their
    rows across range partitions, and each group's starting offset is then subtracted.
    """
    flagged_df, has_skew = flag_skewed_groups(materialize(df).rows, group_keys)
    rank = (
        F.row_number()
        .over(Window.partitionBy(*group_keys).orderBy(*order_by))
        .cast("bigint")
    )
    non_skewed_df = (
        flagged_df.filter("NOT crowded")
        .drop("crowded")
        .withColumn("rank_no", F.when(F.expr(all_not_null(group_keys)), rank))
    )
    if not has_skew:
        return non_skewed_df
    skewed_df = number_rows(
        flagged_df.filter("crowded"), [*group_keys, *order_by], "_number"
    )
    group_offsets = skewed_df.groupBy(*group_keys).agg(
        *aliased_columns(_first="min(_number)")
    )
    return union_by_name(
        [
            non_skewed_df,
            join_lookup(skewed_df, group_offsets, group_keys).selectExpr(
                *df.columns, "_number - _first + 1 AS rank_no"
            ),
        ]
    )


def lower_median(
    df: DataFrame, group_keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact lower median of a `bigint` column per group, ignoring rows with a null key or value.

    Uses radix selection: each pass resolves one 16-bit digit from a histogram of the values that share the
    prefix found so far. No window processes more than 65,536 rows per group.
    """
    value_counts = (
        df.select(*group_keys, value_column)
        .dropna()
        .groupBy(*group_keys, value_column)
        .count()
    )
    partition_clause = f"PARTITION BY {comma_separated(group_keys)}"
    median_prefixes = None
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        bins = value_counts.groupBy(
            *group_keys, *aliased_columns(digits=f"shiftright({value_column}, {shift})")
        ).agg(*aliased_columns(size="sum(count)"))
        if median_prefixes is None:
            bins = bins.selectExpr(
                "*", f"(sum(size) OVER ({partition_clause}) + 1) div 2 AS wanted"
            )
        else:
            bins = bins.selectExpr("*", f"shiftright(digits, {_DIGIT_BITS}) AS known")
            bins = bins.join(median_prefixes, [*group_keys, "known"])
        median_prefixes = (
            bins.selectExpr(
                "*",
                f"wanted + size - sum(size) OVER ({partition_clause} ORDER BY digits) AS place",
            )
            .filter("place BETWEEN 1 AND size")
            .selectExpr(*group_keys, "digits AS known", "place AS wanted")
        )
    return median_prefixes.selectExpr(*group_keys, f"known AS {output_column}")
