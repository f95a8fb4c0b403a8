"""DuckDB SQL reference implementations of `costloom.queries.additive`."""

from costloom.queries import shared_sql as shared
from costloom.queries.shared_sql import (
    HAS_SHEET_KEY,
    ON_ASPNUM,
    SHEET,
    Y2,
    to_micros,
    update_if_changed,
    divide_and_round,
)


def _defect_step(lines: str, flag_column: str = "changed") -> str:
    is_base_line = f"{Y2} AND NOT regexp_matches(pri_part, '^[包裝運不調]') AND pri_part NOT LIKE '%才'"
    query = f"""
    SELECT *, CASE WHEN {Y2} AND pri_part LIKE '不良率%'
                   THEN {shared.share("base_cost", "pri_tbprice", "pri_perqty")} END AS wanted
    FROM (SELECT *, sum(pri_cost) FILTER ({is_base_line} AND {HAS_SHEET_KEY}) OVER (PARTITION BY {SHEET}) AS base_cost
          FROM {lines})"""
    return update_if_changed(query, "pri_cost", "'Y'", flag_column)


def _divided_step(lines: str, flag_column: str = "changed") -> str:
    cost = divide_and_round(
        f"{to_micros('pri_tbprice')} * 1000000", to_micros("pri_perqty")
    )
    query = f"SELECT *, CASE WHEN {Y2} AND pri_part LIKE '%才' THEN {cost} END AS wanted FROM {lines}"
    return update_if_changed(query, "pri_cost", "pri_costflag", flag_column)


def _total_step(lines: str, flag_column: str = "changed") -> str:
    total = divide_and_round(
        f"{to_micros('sheet_total')} * 100000", "if(pri_um = 'Feet', 328084, 100000)"
    )
    query = f"""
    SELECT *, CASE WHEN {Y2} THEN {total} END AS wanted
    FROM (SELECT *, sum(pri_cost) FILTER ({HAS_SHEET_KEY}) OVER (PARTITION BY {SHEET}) AS sheet_total
          FROM {lines})"""
    return update_if_changed(query, "pri_clcost", "'N'", flag_column)


def run_additive_steps(lines: str = "pri") -> str:
    """Build a query that applies the four additive cost steps to `lines` in sequence."""
    return f"""
    WITH after_1 AS ({shared.line_step(lines, Y2, "step1")}),
         after_2 AS ({_defect_step("after_1", "step2")}),
         after_3 AS ({_divided_step("after_2", "step3")})
    {_total_step("after_3", "step4")}"""


def _count_remaining_work(lines: str, aspnum: str) -> str:
    return f"""
    SELECT 'remaining_pri_cost' AS item, count(*) AS remaining FROM ({shared.line_step(lines, Y2)}) WHERE changed
    UNION ALL SELECT 'remaining_bad_rate', count(*) FROM ({_defect_step(lines)}) WHERE changed
    UNION ALL SELECT 'remaining_cai', count(*) FROM ({_divided_step(lines)}) WHERE changed
    UNION ALL SELECT 'remaining_aspnum', count(*)
    FROM ({shared.get_candidate_prices(lines)}) ANTI JOIN {aspnum} {ON_ASPNUM} AND offer IS NOT DISTINCT FROM aspnum_price"""


LOAD_COST_TABLES = f"""
SELECT pri_nbr, 'null_sheet_key' AS problem FROM pri WHERE NOT ({HAS_SHEET_KEY})
UNION ALL SELECT pri_nbr, 'unknown_mode' FROM pri WHERE (pri_newcostchk IN ('Y1', 'Y2', 'N')) IS NOT TRUE
UNION ALL SELECT pri_nbr, 'null_name' FROM pri WHERE pri_part IS NULL OR pri_firstname IS NULL
UNION ALL SELECT pri_nbr, 'null_input' FROM pri WHERE pri_tbprice IS NULL OR pri_perqty IS NULL
UNION ALL SELECT pri_nbr, 'null_stored_cost' FROM pri WHERE pri_cost IS NULL OR pri_clcost IS NULL
UNION ALL SELECT pri_nbr, 'zero_divisor' FROM pri WHERE {Y2} AND pri_part LIKE '%才' AND pri_perqty = 0
"""

CLASSIFY_LINES = """
SELECT pri_nbr,
       pri_part LIKE '不良率%' AS is_defect_rate,
       pri_part LIKE '不良%' AS is_defect,
       pri_part LIKE '加工%' AS is_process,
       pri_part LIKE '編織%' AS is_braid,
       pri_part LIKE '佣金%' AS is_commission,
       pri_part LIKE '%才' AS is_divided,
       regexp_matches(pri_part, '^[包裝運不調]') AS is_overhead,
       pri_firstname LIKE '其%' AS is_other,
       pri_um = 'Feet' AS is_feet
FROM pri
"""

LINE_COST = f"""
SELECT pri_nbr, pri_cost, pri_costflag, changed
FROM ({shared.line_step("pri", "true")}) WHERE pri_newcostchk IN ('Y1', 'Y2')
"""

DEFECT_COST_ADDITIVE = f"""
SELECT pri_nbr, base_cost::DECIMAL(28,6) AS base_cost, pri_cost, pri_costflag, changed
FROM ({_defect_step("pri")}) WHERE {Y2} AND pri_part LIKE '不良率%'
"""

DIVIDED_COST = f"""
SELECT pri_nbr, pri_cost, pri_costflag, changed FROM ({_divided_step("pri")}) WHERE {Y2} AND pri_part LIKE '%才'
"""

ROLLUP_ADDITIVE = f"""
SELECT pri_nbr, sheet_total::DECIMAL(28,6) AS sheet_total, pri_clcost, pri_costflag, changed
FROM ({_total_step("pri")}) WHERE {Y2}
"""

RECALCULATE_ADDITIVE = f"""
WITH costed AS ({run_additive_steps()})
SELECT pri_nbr, pri_cost, pri_clcost, pri_costflag, aspnum_price
FROM costed LEFT JOIN ({shared.sync_aspnum("costed")}) {ON_ASPNUM}
"""

ADDITIVE_UPDATE_WITH_ASP = f"""
WITH costed AS ({run_additive_steps()})
SELECT 'step1_pri_cost' AS step_name, count(*) AS affected_rows FROM costed WHERE step1
UNION ALL SELECT 'step2_bad_rate', count(*) FROM costed WHERE step2
UNION ALL SELECT 'step3_cai', count(*) FROM costed WHERE step3
UNION ALL SELECT 'step4_pri_clcost', count(*) FROM costed WHERE step4
UNION ALL SELECT 'step5_asp', count(*) FROM ({shared.sync_asp("costed")}) WHERE outcome = 'updated'
UNION ALL SELECT 'step6_aspnum', count(*) FROM ({shared.sync_aspnum("costed")}) WHERE outcome = 'updated'
"""

RESIDUAL_CHECKS = f"""
WITH costed AS (SELECT * EXCLUDE (base_cost, sheet_total) FROM ({run_additive_steps()})),
     synced AS ({shared.sync_aspnum("costed")})
SELECT item, earlier.remaining AS rows_before, later.remaining AS rows_after
FROM ({_count_remaining_work("pri", "aspnum")}) earlier JOIN ({_count_remaining_work("costed", "synced")}) later USING (item)
"""

INCREMENTAL_ADDITIVE_UPDATE = f"""
WITH touched AS ((FROM pri EXCEPT FROM pri_baseline) UNION ALL (FROM pri_baseline EXCEPT FROM pri)),
     costed AS (FROM ({run_additive_steps()}) SEMI JOIN touched USING ({SHEET}) WHERE {Y2})
SELECT pri_nbr, costed.pri_cost, costed.pri_clcost, costed.pri_costflag,
       costed.pri_cost IS DISTINCT FROM pri.pri_cost OR costed.pri_clcost IS DISTINCT FROM pri.pri_clcost
           OR costed.pri_costflag IS DISTINCT FROM pri.pri_costflag AS changed
FROM costed JOIN pri USING (pri_nbr)
"""
