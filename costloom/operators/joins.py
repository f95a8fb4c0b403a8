"""Join helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import comma_separated, aliased_columns

# The sum of `pairs` from `count_unequal_pairs`, as an exact decimal and as a bigint that is null on overflow.
EXACT_PAIRS = "cast(coalesce(sum(pairs), 0) AS decimal(38,0))"
TOTAL_PAIRS = f"try_cast({EXACT_PAIRS} AS bigint)"


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    also: str = "true",
) -> DataFrame:
    """Join `lookup_df`, usually a per-key aggregate, to `df` on `join_keys` and the extra condition `also`.

    Null keys never match. The columns of `df` come first, in their original order.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle. An aggregate on the join keys doesn't: Spark reuses its partitioning, so one task processes the
    hot key. Also joining on a hash of the keys forces a separate shuffle of the lookup side, and lets the
    sorts compare one number instead of several strings. Spark still broadcasts a side that is small enough.
    """
    mismatched_keys = [
        key
        for key in join_keys
        if df.schema[key].simpleString() != lookup_df.schema[key].simpleString()
    ]
    if mismatched_keys:
        raise TypeError(
            f"join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )
    # Hashes don't compress, so keep only three bytes per row to limit shuffle size.
    key_hash = f"xxhash64({comma_separated(join_keys)}) & {2**24 - 1}"
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    lookup_df = lookup_df.selectExpr(
        "*", f"{key_hash} AS _their_hash"
    ).withColumnsRenamed(key_aliases)
    conditions = [
        "_our_hash = _their_hash",
        *(f"{key} = {alias}" for key, alias in key_aliases.items()),
        f"({also})",
    ]
    # The hash is a temporary column, so a subsequent lookup can't reuse this partitioning.
    joined_df = df.selectExpr("*", f"{key_hash} AS _our_hash").join(
        lookup_df, F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop("_our_hash", "_their_hash", *key_aliases.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_unequal_pairs(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the cardinality of a join on equal `join_keys` and unequal `value_column` without running it.

    The join output can exceed its input by many orders of magnitude, so pairs are counted as all pairs minus
    the equal ones, using each side's row count per value. Returns, for each key with at least one pair:

    * `pairs`: the number of rows the join would produce, as a decimal since it may overflow 64 bits;
    * `left_rows`: the number of left rows with at least one match;
    * `right_values`: the number of distinct values on the right;
    * `sole_left_value`: the value shared by all left rows, or null if they differ.
    """
    tagged_sides = [
        left.selectExpr(*join_keys, value_column, "true AS is_left"),
        right.selectExpr(*join_keys, value_column, "false AS is_left"),
    ]
    value_counts = (
        union_by_name(tagged_sides)
        .dropna()
        .groupBy(*join_keys, value_column)
        .agg(
            *aliased_columns(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
        )
    )
    # A left row is unmatched only if its value equals the right side's only distinct value.
    unmatched_count = "if(count_if(rights > 0) = 1, sum(if(rights > 0, lefts, 0)), 0)"
    return (
        value_counts.groupBy(*join_keys)
        .agg(
            *aliased_columns(
                pairs="sum(lefts) * 1BD * sum(rights) - sum(lefts * 1BD * rights)",
                left_rows=f"sum(lefts) - {unmatched_count}",
                right_values="count_if(rights > 0)",
                sole_left_value=f"if(count_if(lefts > 0) = 1, max(if(lefts > 0, {value_column}, NULL)), NULL)",
            )
        )
        .filter("pairs > 0")
    )
