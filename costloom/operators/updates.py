"""UPDATE, DELETE and MERGE for immutable tables. Each operation returns a new DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.money import differs
from costloom.functions.sql import (
    column_map,
    holds,
    explode_labelled_rows,
    aliased_columns,
)
from costloom.operators.joins import join_lookup


def update_where(
    df: DataFrame, condition: str, assignments: Mapping[str, str], flag: str = "changed"
) -> DataFrame:
    """Apply `assignments` to the rows matching `condition`, and mark them in the boolean column `flag`.

    All expressions are evaluated against the pre-update values.
    """
    update_exprs = {
        column: f"if({flag}, {value_expr}, {column})"
        for column, value_expr in assignments.items()
    }
    return df.withColumn(flag, F.expr(holds(condition))).withColumns(
        column_map(**update_exprs)
    )


def update_if_changed(
    df: DataFrame,
    column: str,
    value_expr: str,
    extra_assignments: Mapping[str, str] | None = None,
    flag: str = "changed",
) -> DataFrame:
    """Set `column` to `value_expr` where both are non-null and differ, applying `extra_assignments` to those rows.

    Every costing step updates this way: a stored null is never filled in, and a null never overwrites an amount.
    """
    staged = df.selectExpr("*", f"{value_expr} AS _revised")
    assignments = {column: "_revised", **(extra_assignments or {})}
    return update_where(staged, differs(column, "_revised"), assignments, flag).drop(
        "_revised"
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    condition: str,
    assignments: Mapping[str, str],
    flag: str = "changed",
) -> DataFrame:
    """Apply `update_where` with values from a source that has at most one row per key. No rows are inserted.

    The result keeps the source columns and adds `matched`, which is true for rows with a source match.
    """
    joined = join_lookup(target, source.selectExpr("*", "true AS matched"), keys)
    joined = joined.withColumn("matched", F.expr(holds("matched")))
    return update_where(joined, f"matched AND ({condition})", assignments, flag)


def union_out_of_scope_rows(
    updated: DataFrame, original: DataFrame, scope: str
) -> DataFrame:
    """Union the in-scope `updated` rows with the `original` rows outside `scope`, whose update flags are set to false.

    This lets an update exclude out-of-scope rows from its joins. `scope` must never evaluate to null.
    """
    default_flags = [
        f"false AS {name}" for name in updated.columns if name not in original.columns
    ]
    return updated.unionByName(
        original.filter(f"NOT ({scope})").selectExpr("*", *default_flags)
    )


def delete_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], equal: Sequence[str] = ()
) -> DataFrame:
    """Drop the target rows that match a source row on both `keys` and the `equal` columns.

    Null keys never match; the `equal` columns use null-safe equality.
    """
    join_conditions = [f"{key} = _other_{key}" for key in keys] + [
        f"{name} <=> _other_{name}" for name in equal
    ]
    aliased_source = source.selectExpr(
        *(f"{name} AS _other_{name}" for name in (*keys, *equal))
    )
    return target.join(aliased_source, F.expr(" AND ".join(join_conditions)), "anti")


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], deleted: str = "false"
) -> DataFrame:
    """Replace or insert one row per key in `changes`, or delete the key where the `deleted` condition is true."""
    unchanged = delete_matched(target, changes, keys)
    return unchanged.unionByName(
        changes.filter(f"NOT ({deleted})").selectExpr(*target.columns)
    )


def affected_rows(
    df: DataFrame,
    conditions: Mapping[str, str],
    label_column: str = "item",
    count_column: str = "rows_count",
) -> DataFrame:
    """Count the rows matching each condition, returning one row per label.

    To dry-run an update, apply this to its flags without writing the result.
    """
    counts = df.agg(
        *aliased_columns(
            **{name: f"count_if({condition})" for name, condition in conditions.items()}
        )
    )
    return counts.selectExpr(
        explode_labelled_rows(
            label_column, {name: {count_column: f"`{name}`"} for name in conditions}
        )
    )
