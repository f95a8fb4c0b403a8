"""DuckDB SQL equivalents of the queries in `costloom.queries.summaries`."""

from costloom.queries import shared_sql as shared
from costloom.queries.shared_sql import (
    ASSEMBLY,
    HAS_ASSEMBLY_KEY,
    HAS_SHEET_KEY,
    SHEET,
    Y1,
    Y2,
    to_micros,
    divide_and_round,
)
from costloom.queries.weighted_sql import IS_MATERIAL, COMPONENT_ROWS

_MEAN_PRICE = divide_and_round(
    f"{to_micros('sum(pri_cost)')} * 1000000", to_micros("sum(pri_perqty)")
)

LINE_COUNTS = """
SELECT count(*) AS lines, count(pri_cost) AS with_line_cost, count(pri_clcost) AS with_assembly_cost FROM pri
"""

PENDING_REPAIRS_PER_CURRENCY = f"""
SELECT asp_currency, count(*) AS repairs, (sum(count(*)) OVER ())::BIGINT AS all_repairs
FROM ({shared.find_repair_candidates()}) JOIN asp {shared.ON_ASP} GROUP BY asp_currency
"""

SHEET_TOTALS = f"""
SELECT {SHEET}, sum(pri_cost)::DECIMAL(28,6) AS sheet_total FROM pri WHERE {HAS_SHEET_KEY} GROUP BY ALL
"""

MATERIAL_RANGES = """
SELECT pri_customerid, min(pri_clcost) AS min_cost, max(pri_clcost) AS max_cost,
       min(pri_newdate) AS first_created, max(pri_newdate) AS last_created
FROM pri GROUP BY ALL
"""

MATERIAL_DISTINCT_COUNTS = """
SELECT pri_customerid, count(DISTINCT pri_assy) AS assemblies, count(DISTINCT pri_customer) AS customers,
       count(DISTINCT round(pri_pricost::DECIMAL(28,6), 2)) AS quotes
FROM pri_aspupdate1 GROUP BY ALL
"""

ASSEMBLIES_PER_MODE = f"""
SELECT pri_newcostchk, count(DISTINCT ({ASSEMBLY})) FILTER ({HAS_ASSEMBLY_KEY}) AS assemblies FROM pri GROUP BY ALL
"""

INCOMPLETE_LINES_PER_ASSEMBLY = f"""
SELECT {ASSEMBLY}, count(*) - count(pri_clcost) AS uncosted_lines,
       count(*) FILTER (pri_costflag = 'Y') AS flagged_lines
FROM pri WHERE {Y2} GROUP BY ALL
"""

CATEGORY_MEAN_PRICES = (
    f"SELECT pri_firstname, {_MEAN_PRICE} AS mean_price FROM pri GROUP BY pri_firstname"
)

ADDITIVE_PRICES = f"SELECT DISTINCT {ASSEMBLY}, pri_clcost AS price FROM pri WHERE {Y2}"

DUPLICATE_LINES = f"""
SELECT {SHEET}, pri_part, pri_tbprice, pri_perqty, count(*) AS copies, min(pri_nbr) AS first_nbr
FROM pri WHERE {HAS_SHEET_KEY} GROUP BY ALL HAVING copies > 1
"""

LINES_PER_DAY = (
    "SELECT pri_newdate::DATE AS day, count(*) AS lines FROM pri GROUP BY ALL"
)

# Equivalent to `lines_created_by_now` with a fixed `now`.
LINES_CREATED_BY_NEW_YEAR = """
SELECT pri_newcostchk, count(*) FILTER (pri_newdate <= checked_at) AS past_lines,
       count(*) FILTER (pri_newdate > checked_at) AS future_lines, checked_at
FROM (SELECT *, TIMESTAMP '2026-01-01' AS checked_at FROM pri) GROUP BY ALL
"""

PRICE_LIST = """
SELECT asp_currency, asp_purprice, asp_id, asp_vendormaterialno FROM asp
ORDER BY asp_currency NULLS FIRST, asp_purprice DESC NULLS LAST, asp_id, asp_vendormaterialno
"""

COSTLIEST_LINES = shared.rank_rows(
    "SELECT pri_nbr, pri_part, pri_cost FROM pri",
    "pri_cost DESC NULLS LAST, pri_nbr",
    100,
)

ALL_MASTER_PRICES = (
    f"SELECT target_table, {ASSEMBLY}, price FROM ({shared.union_masters()})"
)

NEW_SHEETS = f"SELECT {SHEET} FROM pri EXCEPT SELECT {SHEET} FROM pri_baseline"

DEFECT_COMPONENT = f"""
SELECT {ASSEMBLY}, rate_price, rate_qty, coalesce(n, 0) AS rate_lines,
       {shared.share("base", "rate_price", "rate_qty", "n")} AS defect_cost
{COMPONENT_ROWS["c1"]}
"""

MATERIAL_COMPONENT = f"""
SELECT {ASSEMBLY}, {_MEAN_PRICE} AS material_mean FROM pri WHERE {Y1} AND {IS_MATERIAL} GROUP BY {ASSEMBLY}
"""

PROCESS_COMPONENT = f"""
SELECT {ASSEMBLY}, sum(pri_cost)::DECIMAL(28,6) AS process_sum
FROM pri WHERE {Y1} AND pri_part LIKE '加工%' GROUP BY ALL
"""

BRAID_COMPONENT = f"""
SELECT {ASSEMBLY}, sum(pri_cost)::DECIMAL(28,6) AS braid_sum
FROM pri WHERE {Y1} AND pri_part LIKE '編織%' GROUP BY ALL
"""
