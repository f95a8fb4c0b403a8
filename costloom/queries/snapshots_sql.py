"""DuckDB SQL equivalents of the queries in `costloom.queries.snapshots`."""

from costloom.queries.shared_sql import ASSEMBLY, HAS_ASSEMBLY_KEY, Y1, rank_rows
from costloom.queries.weighted_sql import drift_sql
from costloom.sources.schemas import get_column_names

_COMPARED_COLUMNS = f"""pri_nbr, {ASSEMBLY}, pri_part, pri_um, pri_newcostchk, pri_tbprice, pri_perqty, pri_cost,
    pri_clcost, pri_date"""
_BY_ASSEMBLY = "pri_customerid NULLS FIRST, pri_assy NULLS FIRST"
_AUDIT_TIMES = ("newdate", "confirmdate", "verifydate")

LINES_WITH_PARSED_DATE = rf"""
SELECT *, split_part(pri_date, ' ', 1) AS word,
       CASE WHEN word LIKE '0000%' THEN NULL
            WHEN regexp_full_match(word, '\d{{4}}(-\d\d?-\d\d?|/\d\d?/\d\d?|\d{{4}})')
            THEN try_strptime(word, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d'])::DATE END AS day
FROM pri
"""


def _find_new_or_changed_lines(table: str, other_table: str) -> str:
    return f"SELECT {_COMPARED_COLUMNS} FROM {table} WHERE {Y1} EXCEPT SELECT {_COMPARED_COLUMNS} FROM {other_table}"


def _profile_snapshot(name: str, table: str, other_table: str) -> str:
    group_sizes = f"SELECT count(*) AS lines FROM {table} WHERE {Y1} AND {HAS_ASSEMBLY_KEY} GROUP BY {ASSEMBLY}"
    return f"""
    SELECT '{name}' AS snapshot_name, (SELECT count(*) FROM {table} WHERE {Y1}) AS y1_rows,
           count(*) AS y1_groups, coalesce(max(lines), 0) AS largest_group,
           (SELECT count(*) FROM ({_find_new_or_changed_lines(table, other_table)})) AS rows_only_here
    FROM ({group_sizes})"""


def _profile_column(table: str, column: str, data_type: str) -> str:
    value_template = (
        "{}" if data_type == "string" else "strftime({}, '%Y-%m-%d %H:%M:%S.%g')"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS total_rows, count(*) - count({column}) AS null_rows,
           {value_template.format(f"min({column})")} AS min_value, {value_template.format(f"max({column})")} AS max_value
    FROM {table}"""


def _sum_cost_change(condition: str) -> str:
    return f"coalesce(sum(new_cost - old_cost) FILTER ({condition}), 0)::DECIMAL(28,6)"


_DIFFERENCES = _find_new_or_changed_lines("pri", "pri_baseline")
_CHANGED_LINES = f"(FROM pri SEMI JOIN ({_DIFFERENCES}) USING ({ASSEMBLY}) WHERE {Y1})"

SNAPSHOT_DIFF = f"""
SELECT 'TEST_ONLY_Y1_ROW' AS diff_type, * FROM ({_DIFFERENCES}) ORDER BY {_BY_ASSEMBLY}, pri_nbr LIMIT 200
"""

CHANGED_GROUPS = (
    f"SELECT {ASSEMBLY}, count(*) AS diff_rows FROM ({_DIFFERENCES}) GROUP BY ALL"
)

CHANGED_GROUP_PROFILE = rank_rows(
    f"""SELECT {ASSEMBLY}, count(*) AS y1_rows, count(DISTINCT pri_part) AS distinct_part_count,
               min(pri_date) AS min_pri_date, max(pri_date) AS max_pri_date
        FROM {_CHANGED_LINES} GROUP BY ALL""",
    f"y1_rows DESC, {_BY_ASSEMBLY}",
    100,
)

INCREMENTAL_MATERIAL_DRIFT = drift_sql(_CHANGED_LINES)

COMPARE_SNAPSHOT_PROFILES = f"""
{_profile_snapshot("current", "pri", "pri_baseline")} UNION ALL {_profile_snapshot("baseline", "pri_baseline", "pri")}
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in get_column_names("pri")
)

MERGE_SNAPSHOT_CHANGES = f"""
SELECT pri_nbr,
       CASE WHEN earlier.pri_nbr IS NULL THEN 'insert' WHEN later.pri_nbr IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',', {_DIFFERING_COLUMNS}) END AS changed_columns,
       if(change_type = 'delete', earlier.pri_customerid, later.pri_customerid) AS pri_customerid,
       if(change_type = 'delete', earlier.pri_assy, later.pri_assy) AS pri_assy
FROM pri later FULL JOIN pri_baseline earlier USING (pri_nbr)
WHERE changed_columns IS DISTINCT FROM ''
"""

COST_CHANGE_ATTRIBUTION = f"""
SELECT {ASSEMBLY}, {_sum_cost_change("added")} AS added_cost, -{_sum_cost_change("removed")} AS removed_cost,
       {_sum_cost_change("paired AND repriced")} AS price_change,
       {_sum_cost_change("paired AND NOT repriced AND resized")} AS quantity_change,
       {_sum_cost_change("paired AND NOT repriced AND NOT resized")} AS other_change,
       {_sum_cost_change("true")} AS total_change
FROM (SELECT {ASSEMBLY}, earlier.pri_nbr IS NULL AS added, later.pri_nbr IS NULL AS removed,
             NOT added AND NOT removed AS paired,
             later.pri_tbprice IS DISTINCT FROM earlier.pri_tbprice AS repriced,
             later.pri_perqty IS DISTINCT FROM earlier.pri_perqty AS resized,
             coalesce(later.pri_cost, 0)::DECIMAL(28,6) AS new_cost, coalesce(earlier.pri_cost, 0) AS old_cost
      FROM pri later FULL JOIN pri_baseline earlier USING (pri_nbr, {ASSEMBLY}))
WHERE {HAS_ASSEMBLY_KEY}
GROUP BY ALL
HAVING [added_cost, removed_cost, price_change, quantity_change, other_change] <> [0, 0, 0, 0, 0]
"""

ROWS_SINCE = f"""
SELECT count(*) FILTER (day > '2026-06-01') AS rows_since,
       count(DISTINCT ({ASSEMBLY})) FILTER (day > '2026-06-01' AND {HAS_ASSEMBLY_KEY}) AS groups_since,
       count(*) - count(day) AS undated_rows
FROM ({LINES_WITH_PARSED_DATE}) WHERE {Y1}
"""

GROUPS_SINCE = rank_rows(
    f"""SELECT {ASSEMBLY}, count(*) AS rows_count, min(day) AS min_pri_date, max(day) AS max_pri_date,
               count(DISTINCT pri_part) AS distinct_part_count
        FROM ({LINES_WITH_PARSED_DATE}) WHERE {Y1} AND day > '2026-06-01' GROUP BY ALL""",
    f"rows_count DESC, {_BY_ASSEMBLY}",
    100,
)

GROUPS_TOUCHED_ON = rank_rows(
    f"""SELECT {ASSEMBLY}, count(*) AS pri_rows,
               {", ".join(f"min(pri_{suffix}) AS min_{suffix}, max(pri_{suffix}) AS max_{suffix}" for suffix in _AUDIT_TIMES)},
               count(DISTINCT pri_part) AS part_count
        FROM pri WHERE DATE '2026-06-30' IN ({", ".join(f"pri_{suffix}::DATE" for suffix in _AUDIT_TIMES)})
        GROUP BY ALL""",
    f"pri_rows DESC, {_BY_ASSEMBLY}",
    100,
)

SNAPSHOT_DIAGNOSIS = f"""
SELECT *, (SELECT count(*) FROM ({_DIFFERENCES})) AS diff_rows,
       (SELECT count(*) FROM ({CHANGED_GROUPS})) AS changed_groups,
       (SELECT count(*) FROM ({INCREMENTAL_MATERIAL_DRIFT})) AS drift_pairs
FROM ({ROWS_SINCE})
"""

MODE_HISTOGRAM = rank_rows(
    "SELECT pri_newcostchk, count(*) AS rows_count FROM pri GROUP BY ALL",
    "rows_count DESC, pri_newcostchk NULLS FIRST",
)

AUDIT_COLUMN_PROFILE = " UNION ALL ".join(
    [
        _profile_column("pri", "pri_date", "string"),
        *(
            _profile_column("pri", f"pri_{suffix}", "timestamp_ntz")
            for suffix in _AUDIT_TIMES
        ),
        _profile_column("asp", "asp_user", "string"),
    ]
)
