"""DuckDB SQL equivalents of the queries in `costloom.queries.lookups`."""

from costloom.queries.additive_sql import run_additive_steps
from costloom.queries.prices_sql import find_ambiguous_prices
from costloom.queries.shared_sql import (
    ASSEMBLY,
    HAS_SHEET_KEY,
    ON_ASP,
    IS_ORDINARY_LINE,
    SHEET,
    Y1,
    Y2,
    to_micros,
    divide_and_round,
)
from costloom.queries.weighted_sql import IS_MATERIAL, RECALCULATED_LINES
from costloom.queries.workload_sql import SESSION_SAMPLE_KEY, REQUESTS

_MASTER_JOIN_CONDITION = "ON asp_id = aspnum_id AND asp_vendormaterialno = aspnum_num"


def _count_step_changes(lines_query: str, step_flags: dict[str, str]) -> str:
    count_queries = (
        f"SELECT '{step}' AS step_name, count(*) AS affected_rows FROM costed WHERE {flag}"
        for step, flag in step_flags.items()
    )
    return f"WITH costed AS ({lines_query}) {' UNION ALL '.join(count_queries)}"


COST_VIEW_ROWS = "SELECT * FROM pri_aspupdate1"

COSTS_IN_BOTH_SNAPSHOTS = """
SELECT pri_nbr, pri_baseline.pri_cost AS baseline_cost, pri.pri_cost AS current_cost
FROM pri JOIN pri_baseline USING (pri_nbr)
"""

STAGED_UNITS = f"SELECT pri_nbr, {ASSEMBLY}, pri_um FROM pri WHERE {Y1}"

CLEARED_FLAGS = f"""
SELECT pri_nbr, if(changed, 'N', pri_costflag) AS pri_costflag, changed
FROM (SELECT *, ({Y1} AND pri_costflag = 'Y') IS TRUE AS changed FROM pri)
"""

INNER_PRICES_FROM_HEADER = f"""
SELECT aspnum_id, aspnum_num, if(changed, asp_purprice, aspnum_price) AS aspnum_price,
       if(changed, asp_purprice::VARCHAR, aspnum_pricecal) AS aspnum_pricecal,
       if(changed, '臺幣', aspnum_currency) AS aspnum_currency, changed
FROM (SELECT *, asp_id IS NOT NULL AND asp_purprice IS DISTINCT FROM aspnum_price AS changed
      FROM aspnum LEFT JOIN asp {_MASTER_JOIN_CONDITION})
"""

UNAPPLIED_OVERRIDES = """
SELECT DISTINCT * FROM price_overrides entered
WHERE NOT EXISTS (FROM asp WHERE asp_id = entered.asp_id AND asp_vendormaterialno = entered.asp_vendormaterialno
                             AND asp_purprice IS NOT DISTINCT FROM new_price)
"""

ADDITIVE_STEP_COUNTS = _count_step_changes(
    run_additive_steps(),
    {
        "step1_pri_cost": "step1",
        "step2_bad_rate": "step2",
        "step3_cai": "step3",
        "step4_pri_clcost": "step4",
    },
)

WEIGHTED_STEP_COUNTS = _count_step_changes(
    RECALCULATED_LINES,
    {
        "step1_pri_cost": "repriced",
        "step2_bad_rate": "changed",
        "step3_pri_clcost": "updated",
    },
)

STRICT_GATE_OFFENDERS = find_ambiguous_prices(Y1)

LABELLED_WEIGHTED_COSTS = f"""
SELECT 'weighted' AS method, pri_nbr, pri_cost AS line_cost, pri_clcost AS assembly_cost FROM pri WHERE {Y1}
"""

IMPLAUSIBLE_LINES = """
SELECT pri_nbr, pri_tbprice, pri_perqty, pri_cost FROM pri WHERE pri_tbprice < 0
UNION SELECT pri_nbr, pri_tbprice, pri_perqty, pri_cost FROM pri WHERE pri_perqty = 0 AND pri_cost <> 0
"""

STRAY_MODE_LINES = "SELECT pri_nbr, pri_newcostchk FROM pri WHERE pri_newcostchk NOT IN ('Y1', 'Y2', 'N')"

LOCK_AND_DISK_WAITS = f"""
SELECT {SESSION_SAMPLE_KEY}, wait_type FROM {REQUESTS} WHERE wait_type LIKE 'LCK_M_%' OR wait_type LIKE 'PAGEIOLATCH_%'
"""

TEXTS_WITHOUT_PRICE = """
SELECT asp_id, asp_vendormaterialno, asp_pricecal FROM asp WHERE asp_purprice IS NULL AND asp_pricecal IS NOT NULL
"""

MASTERS_SIDE_BY_SIDE = f"""
SELECT asp_id AS pri_customerid, asp_vendormaterialno AS pri_assy, asp_purprice AS asp_price, aspnum_price
FROM asp JOIN aspnum {_MASTER_JOIN_CONDITION}
"""

CONFLICTING_MASTERS = f"{MASTERS_SIDE_BY_SIDE} WHERE asp_purprice <> aspnum_price"

DISAGREEING_MASTERS = (
    f"{CONFLICTING_MASTERS} OR (asp_purprice IS NULL) <> (aspnum_price IS NULL)"
)

LINE_FORMULAS = f"""
SELECT pri_nbr, CASE WHEN {IS_ORDINARY_LINE} THEN 'product' WHEN pri_part LIKE '%才' THEN 'quotient'
                     WHEN pri_part LIKE '不良率%' THEN 'share' ELSE 'kept' END AS formula
FROM pri WHERE {Y2}
"""

LISTED_LINE_COSTS = (
    f"SELECT pri_nbr, pri_clcost, asp_purprice AS asp_price FROM pri JOIN asp {ON_ASP}"
)

BASELINE_SHEET_TOTALS = f"""
SELECT pri_nbr, sheet_total
FROM pri LEFT JOIN (SELECT {SHEET}, sum(pri_cost)::DECIMAL(28,6) AS sheet_total FROM pri_baseline GROUP BY ALL)
    USING ({SHEET})
"""

QUOTES_OFF_MASTER = f"""
SELECT {ASSEMBLY}, pri_customer, pri_pricost, asp_purprice AS asp_price
FROM pri_aspupdate1 JOIN asp {ON_ASP} AND pri_pricost <> asp_purprice
"""

ADDITIVE_HEADER_PRICES = f"""
SELECT pri_nbr, CASE WHEN {Y2} THEN asp_purprice END AS asp_price FROM pri LEFT JOIN asp {ON_ASP}
"""

LINE_SHARES = f"""
SELECT pri_nbr, sheet_total, {divide_and_round(to_micros("pri_cost") + " * 1000000", to_micros("sheet_total"))} AS share
FROM (SELECT *, (sum(pri_cost) FILTER ({HAS_SHEET_KEY}) OVER (PARTITION BY {SHEET}))::DECIMAL(28,6) AS sheet_total
      FROM pri)
"""

WEIGHTED_TERM_SUMS = f"""
SELECT {ASSEMBLY},
       (sum(pri_cost) FILTER (pri_part NOT LIKE '不良%'))::DECIMAL(28,6) AS defect_base,
       (sum(pri_cost) FILTER ({IS_MATERIAL}))::DECIMAL(28,6) AS material_sum,
       (sum(pri_cost) FILTER (pri_part LIKE '加工%'))::DECIMAL(28,6) AS process_sum,
       (sum(pri_cost) FILTER (pri_part LIKE '編織%'))::DECIMAL(28,6) AS braid_sum
FROM pri WHERE {Y1} GROUP BY ALL
"""

ITEMS_WITHOUT_COSTS = (
    "SELECT * FROM odi ANTI JOIN pri_aspupdate1 ON pri_customerid = odi_customerid"
)

OVERRIDDEN_LINES = f"SELECT pri_nbr, {ASSEMBLY}, pri_clcost FROM pri SEMI JOIN price_overrides {ON_ASP}"

REQUEST_BATCH_LENGTHS = f"""
SELECT {SESSION_SAMPLE_KEY}, sql_handle, batch_length
FROM {REQUESTS} running,
     LATERAL (SELECT length(batch_text) AS batch_length FROM sql_text WHERE sql_handle = running.sql_handle)
"""

SESSION_LAST_COMMANDS = f"SELECT DISTINCT {SESSION_SAMPLE_KEY}, event_info FROM sessions LEFT JOIN input_buffers USING ({SESSION_SAMPLE_KEY})"
