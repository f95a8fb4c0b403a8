"""Single-table profiling: change activity, key validation and costing mode distribution."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import InvalidKeysError, SchemaError
from costloom.functions import times
from costloom.functions.rules import ASSEMBLY_KEY, IS_WEIGHTED
from costloom.functions.sql import (
    all_not_null,
    explode_labelled_rows,
    comma_separated,
    aliased_columns,
    only_if,
    quoted,
)
from costloom.operators.joins import union_by_name
from costloom.operators.ranking import number_rows, top_k
from costloom.sources.schemas import KEYS

# Column name substrings that suggest an audit column, recording when a change was made or by whom.
AUDIT_KEYWORDS = ("date", "time", "create", "modify", "update", "user")
AUDIT_TIMES = ("newdate", "confirmdate", "verifydate")


def mode_histogram(pri: DataFrame) -> DataFrame:
    """Count lines per raw costing mode value, ranked by descending frequency."""
    mode_counts = pri.groupBy("pri_newcostchk").agg(
        *aliased_columns(rows_count="count(*)")
    )
    return number_rows(mode_counts, [F.desc("rows_count"), "pri_newcostchk"], "rank_no")


def rows_since(pri: DataFrame, since: date) -> DataFrame:
    """Count the weighted lines and assemblies dated after `since`, and the weighted lines with no date."""
    is_recent = f"day > {times.date_literal(since)}"
    return _get_dated_lines(pri).agg(
        *aliased_columns(
            rows_since=f"count_if({is_recent})",
            groups_since=f"count(DISTINCT {', '.join(only_if(is_recent, key) for key in ASSEMBLY_KEY)})",
            undated_rows="count_if(day IS NULL)",
        )
    )


def groups_since(pri: DataFrame, since: date, k: int = 100) -> DataFrame:
    """Return the `k` weighted assemblies with the most lines dated after `since`."""
    aggregations = aliased_columns(
        rows_count="count(*)",
        min_pri_date="min(day)",
        max_pri_date="max(day)",
        distinct_part_count="count(DISTINCT pri_part)",
    )
    recent_lines = _get_dated_lines(pri).filter(f"day > {times.date_literal(since)}")
    return top_k(
        recent_lines.groupBy(*ASSEMBLY_KEY).agg(*aggregations),
        k,
        [F.desc("rows_count"), *ASSEMBLY_KEY],
    )


def groups_touched_on(pri: DataFrame, day: date, k: int = 100) -> DataFrame:
    """Return the `k` assemblies with the most lines created, confirmed or verified on `day`."""
    start = times.day_start(day)
    end = times.day_start(day + timedelta(days=1))
    has_activity = " OR ".join(
        f"(pri_{column} >= {start} AND pri_{column} < {end})" for column in AUDIT_TIMES
    )
    time_bounds = {
        f"{bound}_{column}": f"{bound}(pri_{column})"
        for column in AUDIT_TIMES
        for bound in ("min", "max")
    }
    aggregations = aliased_columns(
        pri_rows="count(*)", **time_bounds, part_count="count(DISTINCT pri_part)"
    )
    return top_k(
        pri.filter(has_activity).groupBy(*ASSEMBLY_KEY).agg(*aggregations),
        k,
        [F.desc("pri_rows"), *ASSEMBLY_KEY],
    )


def audit_column_profile(
    tables: Mapping[str, DataFrame], keywords: Sequence[str] = AUDIT_KEYWORDS
) -> DataFrame:
    """Compute the null count, min and max of each column whose name contains a keyword, in one scan per table."""
    profiles = []
    for table, df in tables.items():
        column_types = {
            name: dtype
            for name, dtype in df.dtypes
            if any(keyword.lower() in name.lower() for keyword in keywords)
        }
        if column_types:
            profiles.append(
                _profile_columns(df, column_types).selectExpr(
                    f"{quoted(table)} AS table_name", "*"
                )
            )
    if not profiles:
        raise SchemaError(f"no column name contains any of: {', '.join(keywords)}")
    return union_by_name(profiles)


def find_invalid_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each null or duplicate key as JSON with its row count. Tables with no declared key are skipped."""
    return union_by_name(
        df.groupBy(*KEYS[table])
        .count()
        .filter(f"count > 1 OR NOT {all_not_null(KEYS[table])}")
        .selectExpr(
            f"'{table}' AS table_name",
            f"to_json(struct({comma_separated(KEYS[table])})) AS key",
            "count AS rows_count",
        )
        for table, df in tables.items()
        if table in KEYS
    )


def require_valid_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `InvalidKeysError` with the result of `find_invalid_keys` if any key is null or duplicated."""
    InvalidKeysError.unless_empty(
        find_invalid_keys(tables), "some keys are null or repeated"
    )


def _get_dated_lines(pri: DataFrame) -> DataFrame:
    return pri.filter(IS_WEIGHTED).selectExpr(
        "*", f"{times.parse_date('pri_date')} AS day"
    )


def _profile_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    aggregations, profiles = {"total": "count(*)"}, {}
    for index, (name, dtype) in enumerate(column_types.items()):
        aggregations[f"filled_{index}"] = f"count(`{name}`)"
        profiles[name] = {
            "data_type": quoted(dtype),
            "total_rows": "total",
            "null_rows": f"total - filled_{index}",
        }
        for bound in ("min", "max"):
            alias = f"{bound}_{index}"
            aggregations[alias] = f"{bound}(`{name}`)"
            formatted_value = (
                times.format_timestamp_millis(alias)
                if dtype.startswith("timestamp")
                else f"string({alias})"
            )
            profiles[name][f"{bound}_value"] = formatted_value
    return df.agg(*aliased_columns(**aggregations)).selectExpr(
        explode_labelled_rows("column_name", profiles)
    )
