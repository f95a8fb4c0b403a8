"""DuckDB SQL equivalents of the queries in `costloom.queries.weighted`."""

from costloom.queries import shared_sql as shared
from costloom.queries.shared_sql import (
    ASSEMBLY,
    HAS_ASSEMBLY_KEY,
    ON_ASP,
    ON_ASPNUM,
    Y1,
    to_micros,
    rank_rows,
    divide_and_round,
)

IS_MATERIAL = "NOT regexp_matches(pri_part, '^(不良|加工|編織)')"
_Y1_LINES = f"(FROM pri WHERE {Y1})"


def _rates_sql(lines: str, prefix: str) -> str:
    return f"""
    SELECT {ASSEMBLY}, pri_tbprice AS rate_price, pri_perqty AS rate_qty, count(*) AS n
    FROM {lines} WHERE {Y1} AND pri_part LIKE '{prefix}%' GROUP BY ALL"""


def _components_sql(lines: str) -> str:
    """Build SQL for each assembly's component totals, with one row per defect rate. Null keys are included."""
    return f"""
    FROM (SELECT {ASSEMBLY},
                 count(pri_part) AS named_lines,
                 count(*) FILTER (pri_part NOT LIKE '不良%') AS base_lines,
                 sum(pri_cost) FILTER (pri_part NOT LIKE '不良%') AS base,
                 sum(pri_cost) FILTER ({IS_MATERIAL}) AS material,
                 sum(pri_perqty) FILTER ({IS_MATERIAL}) AS quantity,
                 sum(pri_cost) FILTER (pri_part LIKE '加工%') AS process,
                 sum(pri_cost) FILTER (pri_part LIKE '編織%') AS braid
          FROM {lines} WHERE {Y1} GROUP BY ALL)
    LEFT JOIN ({_rates_sql(lines, "不良")}) USING ({ASSEMBLY})"""


def _floor_div_sql(numerator: str, denominator: str) -> str:
    return f"(({numerator}) // ({denominator}) - (({numerator}) % ({denominator}) < 0)::INTEGER)"


def costs(lines: str, condition: str = HAS_ASSEMBLY_KEY) -> str:
    """Build SQL for candidate material costs, each as integer micros plus a fraction over the material quantity."""
    round_half_ceiling = f"surcharges // millionth + {_floor_div_sql('below + 2 * above', 'nullif(2 * below, 0)')}"
    round_half_floor = f"surcharges // millionth - {_floor_div_sql('below - 2 * above', 'nullif(2 * below, 0)')}"
    return f"""
    SELECT DISTINCT {ASSEMBLY}, {shared.micros_to_money(f"if({round_half_ceiling} > 0, {round_half_ceiling}, {round_half_floor})")} AS material_cost
    FROM (SELECT {ASSEMBLY},
                 n * {to_micros("base")} * {to_micros("rate_price")} * {to_micros("rate_qty")}
                     + ({to_micros("process")} + {to_micros("braid")}) * 1000000000000 AS surcharges,
                 if(pri_um = 'Feet', 3280840000000, 1000000000000) AS millionth,
                 sign(quantity) * (surcharges % millionth * {to_micros("quantity")}
                                   + {to_micros("material")} * 1000000000000000000) AS above,
                 abs({to_micros("quantity")}) * millionth AS below
          FROM ({_components_sql(lines)}) LEFT JOIN (SELECT DISTINCT {ASSEMBLY}, pri_um FROM {lines}) USING ({ASSEMBLY})
          WHERE {condition})"""


def drift_sql(lines: str) -> str:
    return f"""
    SELECT pri_nbr, material_cost, {ASSEMBLY}, pri_clcost
    FROM {lines} JOIN ({costs(lines)}) USING ({ASSEMBLY})
    WHERE {Y1} AND pri_clcost <> material_cost"""


def _allowance_step_sql(lines: str) -> str:
    query = f"""
    SELECT * EXCLUDE (allowances),
           coalesce(len(list_filter(allowances, lambda a: a <> pri_cost)), 0) AS drift_pairs,
           coalesce(list_unique(allowances) > 1, false) AS ambiguous,
           CASE WHEN {Y1} AND pri_part LIKE '不良率%' AND NOT ambiguous THEN list_max(allowances) END AS wanted
    FROM {lines} LEFT JOIN (
        SELECT {ASSEMBLY}, list({shared.share("base", "rate_price", "rate_qty", "n")}) AS allowances
        FROM (SELECT {ASSEMBLY}, sum(pri_cost) AS base
              FROM {lines} WHERE {Y1} AND pri_part NOT LIKE '不良率%' GROUP BY ALL)
        JOIN ({_rates_sql(lines, "不良率")}) USING ({ASSEMBLY})
        GROUP BY ALL) USING ({ASSEMBLY})"""
    return shared.update_if_changed(query, "pri_cost", "pri_costflag", "changed")


def _rollup_step_sql(lines: str) -> str:
    query = f"""
    SELECT *, CASE WHEN {Y1} AND rivals = 1 THEN only_cost END AS wanted
    FROM {lines} LEFT JOIN (
        SELECT {ASSEMBLY}, count(material_cost) AS rivals, max(material_cost) AS only_cost
        FROM ({costs(lines)}) GROUP BY ALL) USING ({ASSEMBLY})"""
    return shared.update_if_changed(query, "pri_clcost", "'N'", "updated")


def _size(item: str, query: str) -> str:
    return f"""
    SELECT '{item}' AS item, count(*) AS rows_count, count(DISTINCT ({ASSEMBLY})) FILTER ({HAS_ASSEMBLY_KEY}) AS group_count
    FROM ({query})"""


def _matching_assemblies_sql(condition: str) -> str:
    return f"SELECT DISTINCT {ASSEMBLY} FROM pri WHERE {Y1} AND {condition}"


COMPONENT_ROWS = {
    "c1": f"{_components_sql('pri')} WHERE base_lines > 0",
    "c2": _matching_assemblies_sql(IS_MATERIAL),
    "c3": _matching_assemblies_sql("pri_part LIKE '加工%'"),
    "c4": _matching_assemblies_sql("pri_part LIKE '編織%'"),
}

RECALCULATED_LINES = f"""
WITH priced AS ({shared.line_step("pri", Y1, "repriced")}), allowed AS ({_allowance_step_sql("priced")})
{_rollup_step_sql("allowed")}
"""

DEFECT_COST_WEIGHTED = f"""
SELECT pri_nbr, drift_pairs, ambiguous, pri_cost, changed
FROM ({_allowance_step_sql("pri")}) WHERE {Y1} AND pri_part LIKE '不良率%'
"""

WEIGHTED_COMPONENTS = f"""
SELECT {ASSEMBLY}, rate_price, rate_qty, coalesce(n, 0) AS rate_lines,
       {shared.share("base", "rate_price", "rate_qty", "n")} AS defect_cost,
       {divide_and_round(to_micros("material") + " * 1000000", to_micros("quantity"))} AS material_mean,
       {divide_and_round(to_micros("process"))} AS process_cost,
       {divide_and_round(to_micros("braid"))} AS braid_cost
{_components_sql("pri")}
WHERE {HAS_ASSEMBLY_KEY} AND named_lines > 0
"""

MATERIAL_COST = costs("pri")

MATERIAL_COST_DRIFT = f"""
SELECT *, (material_cost::DECIMAL(27,6) - pri_clcost)::DECIMAL(28,6) AS diff FROM ({drift_sql("pri")})
"""

ROLLUP_WEIGHTED = f"""
SELECT pri_nbr, pri_clcost, pri_costflag,
       CASE WHEN coalesce(rivals, 0) = 0 THEN 'no_cost' WHEN rivals > 1 THEN 'ambiguous'
            WHEN updated THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({_rollup_step_sql("pri")}) WHERE {Y1}
"""

RECALCULATE_WEIGHTED = f"""
WITH costed AS ({RECALCULATED_LINES})
SELECT pri_nbr, pri_cost, pri_clcost, asp_purprice, aspnum_price
FROM costed
LEFT JOIN ({shared.sync_asp("costed", Y1)}) {ON_ASP}
LEFT JOIN ({shared.sync_aspnum("costed", Y1)}) {ON_ASPNUM}
WHERE {Y1}
"""

SYNC_WEIGHTED_MASTERS = f"""
SELECT target_table, {ASSEMBLY}, price AS old_price,
       if(count(*) > 1, price, min(offer)) AS new_price, count(*) > 1 AS ambiguous
FROM ({shared.union_masters()}) JOIN ({shared.get_candidate_prices("pri", Y1)}) USING ({ASSEMBLY})
GROUP BY target_table, {ASSEMBLY}, price
HAVING bool_or(offer <> price)
"""

_AFFECTED_ROWS_BY_STEP = {
    "step1_rows": f"FROM ({shared.line_step('pri', Y1)}) WHERE changed",
    "step2_rows": f"SELECT unnest(range(drift_pairs)) FROM ({DEFECT_COST_WEIGHTED})",
    "step3_rows": drift_sql("pri"),
    **{
        f"step3_{component}_groups": query
        for component, query in COMPONENT_ROWS.items()
    },
    "step4_rows": f"FROM ({shared.get_candidate_prices('pri', Y1)}) JOIN asp {ON_ASP} WHERE offer <> asp_purprice",
    "step5_rows": f"FROM ({shared.get_candidate_prices('pri', Y1)}) JOIN aspnum {ON_ASPNUM} WHERE offer <> aspnum_price",
}

WEIGHTED_DRIFT_REPORT = " UNION ALL ".join(
    f"SELECT '{item}' AS item, count(*) AS rows_count FROM ({query})"
    for item, query in _AFFECTED_ROWS_BY_STEP.items()
)

SYNC_DRIFT_WEIGHTED = f"""
SELECT 'asp' AS target_table, count(*) AS rows_count FROM ({_AFFECTED_ROWS_BY_STEP["step4_rows"]})
UNION ALL SELECT 'aspnum', count(*) FROM ({_AFFECTED_ROWS_BY_STEP["step5_rows"]})
"""

WEIGHTED_ROLLUP_DRY_RUN = f"""
SELECT count(*) AS affected_rows, count(DISTINCT ({ASSEMBLY})) AS affected_assemblies,
       count(*) FILTER (rivals > 1) AS ambiguous_rows
FROM ({_rollup_step_sql("pri")}) SEMI JOIN ({drift_sql("pri")}) USING (pri_nbr)
"""

_STAGES = {
    "c": f"FROM {_Y1_LINES}",
    **COMPONENT_ROWS,
    "ab": costs(_Y1_LINES, "true"),
    "final_join": drift_sql(_Y1_LINES),
}

STAGE_CARDINALITY = " UNION ALL ".join(
    _size(f"{stage}_rows", query) for stage, query in _STAGES.items()
)

MIXED_UNIT_GROUPS = rank_rows(
    f"""SELECT {ASSEMBLY}, count(*) AS c_rows, count(DISTINCT pri_um) AS distinct_um
        FROM {_Y1_LINES} GROUP BY ALL HAVING distinct_um > 1""",
    "c_rows DESC, pri_customerid NULLS FIRST, pri_assy NULLS FIRST",
    50,
)

MULTI_RATE_GROUPS = rank_rows(
    f"""SELECT {ASSEMBLY}, count(*) AS c1_rows,
               count(DISTINCT {shared.share("base", "rate_price", "rate_qty", "n")}) AS distinct_clsum
        {COMPONENT_ROWS["c1"]} GROUP BY ALL HAVING c1_rows > 1""",
    f"c1_rows DESC, {ASSEMBLY}",
    50,
)

AMBIGUOUS_MATERIAL_COSTS = rank_rows(
    f"""SELECT {ASSEMBLY}, count(*) AS ab_rows, count(material_cost) AS distinct_material_cost,
               min(material_cost) AS min_material_cost, max(material_cost) AS max_material_cost
        FROM ({costs(_Y1_LINES)}) GROUP BY ALL HAVING ab_rows > 1""",
    f"ab_rows DESC, {ASSEMBLY}",
    50,
)

SKIPPED_WEIGHTED_GROUPS = f"""
SELECT {ASSEMBLY}, count(*) AS y1_rows,
       count(pri_tbprice) FILTER (pri_part LIKE '不良%' AND pri_perqty IS NOT NULL) = 0 AS no_rate,
       count(pri_cost) FILTER ({IS_MATERIAL}) = 0
           OR coalesce(sum(pri_perqty) FILTER ({IS_MATERIAL}), 0) = 0 AS no_material,
       count(pri_cost) FILTER (pri_part LIKE '加工%') = 0 AS no_process,
       count(pri_cost) FILTER (pri_part LIKE '編織%') = 0 AS no_braid
FROM pri WHERE {Y1} AND {HAS_ASSEMBLY_KEY}
GROUP BY ALL HAVING no_rate OR no_material OR no_process OR no_braid
"""
