"""Skew detection: find the groups that are too large for a window partition and must be split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions.sql import comma_separated
from costloom.operators.joins import join_lookup
from costloom.sources.workspace import materialize

WINDOW_ROWS = 4096


def flag_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Flag rows in groups larger than `WINDOW_ROWS` as `crowded`. Return all rows and whether any were flagged.

    Groups are counted by key hash, so null keys are included. At worst, a hash collision flags a small group.
    """
    hashed = rows.selectExpr("*", f"xxhash64({comma_separated(group_cols)}) AS _group")
    skewed = materialize(
        hashed.groupBy("_group")
        .count()
        .filter(f"count > {WINDOW_ROWS}")
        .toDF("_group", "_size")
    )
    if not skewed.count:
        return rows.selectExpr("*", "false AS crowded"), False
    joined = join_lookup(hashed, skewed.rows, ["_group"])
    return (
        joined.selectExpr("* EXCEPT (_group, _size)", "_size IS NOT NULL AS crowded"),
        True,
    )
