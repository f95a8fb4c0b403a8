"""DuckDB SQL reference implementations of `costloom.queries.items`. Fan-out is measured by running the actual join."""

from costloom.queries.shared_sql import rank_rows

# Maps each route to its filter on the joined rows and its source cost column.
_ROUTES = {
    "odi_4": ("pri_customer = '4'", "pri_convcost"),
    "odi_4_dash": ("pri_customer LIKE '4-%'", "pri_convcost"),
    "odi_other": ("NOT (odi_customer = '4' OR odi_customer LIKE '4-%')", "pri_pricost"),
}

_CANDIDATE_COSTS = " UNION ALL ".join(
    f"""SELECT '{route}' AS step_name, {cost_column} AS cost, *
        FROM odi JOIN pri_aspupdate1 ON odi_customerid = pri_customerid WHERE {predicate}"""
    for route, (predicate, cost_column) in _ROUTES.items()
)


def _apply_route(items: str, route: str) -> str:
    return f"""
    SELECT odi_nbr, if(costs = 1 AND cost <> odi_price, cost, odi_price) AS odi_price,
           if(costs = 1 AND cost <> odi_price, '{route}', last_route) AS last_route,
           ambiguous OR (costs > 1) IS TRUE AS ambiguous
    FROM {items} LEFT JOIN (FROM offered WHERE step_name = '{route}') USING (odi_nbr)"""


REPRICE_ODI = f"""
WITH offered AS (
         SELECT step_name, odi_nbr, count(DISTINCT cost) AS costs, min(cost) AS cost
         FROM ({_CANDIDATE_COSTS}) GROUP BY ALL),
     items AS (SELECT *, NULL::VARCHAR AS last_route, false AS ambiguous FROM odi),
     after_1 AS ({_apply_route("items", "odi_4")}),
     after_2 AS ({_apply_route("after_1", "odi_4_dash")})
{_apply_route("after_2", "odi_other")}
"""

FANOUT_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{route}' AS step_name, count(*) AS join_rows, count(DISTINCT odi_nbr) AS distinct_odi_rows,
               count(DISTINCT pri_customerid) AS distinct_customerid
        FROM ({_CANDIDATE_COSTS}) pairs WHERE pairs.step_name = '{route}' AND cost <> odi_price"""
    for route in _ROUTES
)

FANOUT_HOTSPOTS = rank_rows(
    f"""SELECT step_name, pri_customerid, count(*) AS join_rows, count(DISTINCT odi_nbr) AS odi_rows,
               count(DISTINCT pri_assy) AS pri_assy_count, count(DISTINCT cost) AS distinct_costs,
               min(cost) AS min_cost, max(cost) AS max_cost
        FROM ({_CANDIDATE_COSTS}) WHERE cost <> odi_price GROUP BY ALL""",
    "join_rows DESC, pri_customerid",
    50,
    within="step_name",
)

_COSTS = ("convcost", "pricost")

FANOUT_SOURCE_CONFLICTS = rank_rows(
    f"""SELECT pri_customerid, count(*) AS view_rows, count(DISTINCT pri_assy) AS assy_count,
               {", ".join(f"count(DISTINCT pri_{cost}) AS distinct_{cost}" for cost in _COSTS)},
               {", ".join(f"{agg}(pri_{cost}) AS {agg}_{cost}" for cost in _COSTS for agg in ("min", "max"))}
        FROM pri_aspupdate1 GROUP BY ALL HAVING view_rows > 1""",
    "view_rows DESC, distinct_convcost DESC, distinct_pricost DESC, pri_customerid NULLS FIRST",
    100,
)
