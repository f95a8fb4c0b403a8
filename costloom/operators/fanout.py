"""The three updates that propagate costs to downstream items, and metrics on their join fan-out.

Items (`odi`) join to the cost view (`pri_aspupdate1`) on the material number alone, so the join is
many-to-many. No operator here materializes that join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.rules import MATERIAL_COLUMN
from costloom.functions.sql import (
    column_map,
    holds,
    explode_labelled_rows,
    aliased_columns,
    only_if,
)
from costloom.operators.joins import join_lookup, count_unequal_pairs
from costloom.operators.ranking import top_k
from costloom.operators.updates import update_if_changed


@dataclass(frozen=True)
class UpdateRoute:
    """An update's source cost column, with predicates selecting its cost view rows and target items."""

    name: str
    cost: str
    sources: str = "true"
    items: str = "true"


# Listed in execution order. Customer 4 and its branches are priced in a converted currency. The routes
# are not mutually exclusive: two filter on the view's customer and one on the item's.
ROUTES = (
    UpdateRoute("odi_4", "pri_convcost", sources="pri_customer = '4'"),
    UpdateRoute("odi_4_dash", "pri_convcost", sources="startswith(pri_customer, '4-')"),
    UpdateRoute(
        "odi_other",
        "pri_pricost",
        items="odi_customer <> '4' AND NOT startswith(odi_customer, '4-')",
    ),
)

_ROUTED = ["step_name", MATERIAL_COLUMN]


def fanout_by_material(odi: DataFrame, costs: DataFrame) -> DataFrame:
    """Count item and view row pairs with different costs per route and material, using `count_unequal_pairs`."""
    prices_by_route = {
        route.name: {"amount": only_if(route.items, "odi_price")} for route in ROUTES
    }
    items = odi.selectExpr(
        f"odi_customerid AS {MATERIAL_COLUMN}",
        explode_labelled_rows("step_name", prices_by_route),
    )
    return count_unequal_pairs(items, _route_costs(costs), _ROUTED, "amount")


def fanout_summary(fanout: DataFrame) -> DataFrame:
    """Aggregate `fanout_by_material` into one row per route, including routes with no pairs.

    Beyond 2 ** 63 pairs, `join_rows` overflows to null and only the decimal `exact_join_rows` holds the count.
    """
    measures = {
        "join_rows": "pairs",
        "distinct_odi_rows": "left_rows",
        "distinct_customerid": "1",
    }
    aggregations = {
        f"{route.name}_{measure}": f"sum({expression}) FILTER (WHERE step_name = '{route.name}')"
        for route in ROUTES
        for measure, expression in measures.items()
    }
    totals_by_route = {
        route.name: {
            measure: f"coalesce({route.name}_{measure}, 0)" for measure in measures
        }
        for route in ROUTES
    }
    return _with_exact_count(
        fanout.agg(*aliased_columns(**aggregations)).selectExpr(
            explode_labelled_rows("step_name", totals_by_route)
        )
    )


def fanout_hotspots(fanout: DataFrame, costs: DataFrame, k: int = 50) -> DataFrame:
    """Return each route's top `k` materials by pair count in `fanout_by_material`, with cost view statistics."""
    # Spark applies the rank limit within each task before the shuffle.
    rank = f"row_number() OVER (PARTITION BY step_name ORDER BY pairs DESC, {MATERIAL_COLUMN}) AS place"
    top_materials = fanout.selectExpr(
        "*", rank, "pairs AS join_rows", "left_rows AS odi_rows"
    ).filter(f"place <= {k}")
    aggregations = aliased_columns(
        pri_assy_count="count(DISTINCT pri_assy)",
        distinct_costs="count(DISTINCT amount)",
        min_cost="min(amount)",
        max_cost="max(amount)",
        rank_no="cast(min(place) AS bigint)",
    )
    # At most k rows per route are broadcast. A view row produces no pairs if every item's price equals its cost.
    return _with_exact_count(
        _route_costs(costs)
        .join(F.broadcast(top_materials), _ROUTED)
        .filter("amount IS DISTINCT FROM sole_left_value")
        .groupBy(*_ROUTED, "join_rows", "odi_rows")
        .agg(*aggregations)
    )


def source_conflicts(costs: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` materials with multiple cost view rows, ranked by row count."""
    aggregations = aliased_columns(
        view_rows="count(*)",
        assy_count="count(DISTINCT pri_assy)",
        distinct_convcost="count(DISTINCT pri_convcost)",
        distinct_pricost="count(DISTINCT pri_pricost)",
        min_convcost="min(pri_convcost)",
        max_convcost="max(pri_convcost)",
        min_pricost="min(pri_pricost)",
        max_pricost="max(pri_pricost)",
    )
    conflicts = (
        costs.groupBy(MATERIAL_COLUMN).agg(*aggregations).filter("view_rows > 1")
    )
    return top_k(
        conflicts,
        k,
        [
            *map(F.desc, ("view_rows", "distinct_convcost", "distinct_pricost")),
            MATERIAL_COLUMN,
        ],
    )


def reprice_items(odi: DataFrame, costs: DataFrame) -> DataFrame:
    """Apply the routes in order. A route skips any item for which it has conflicting costs.

    Adds a flag column per route, `last_route` (the last route to change the price) and `ambiguous`.
    """
    cost_bounds = {
        f"{bound}_{route.name}": f"{bound}({only_if(route.sources, route.cost)})"
        for route in ROUTES
        for bound in ("min", "max")
    }
    material_costs = costs.groupBy(
        *aliased_columns(odi_customerid=MATERIAL_COLUMN)
    ).agg(*aliased_columns(**cost_bounds))
    has_conflict = " OR ".join(
        f"({route.items} AND min_{route.name} < max_{route.name})" for route in ROUTES
    )
    items = join_lookup(odi, material_costs, ["odi_customerid"]).selectExpr(
        "*", "cast(NULL AS string) AS last_route", f"{holds(has_conflict)} AS ambiguous"
    )
    for route in ROUTES:
        cost = only_if(
            f"{route.items} AND min_{route.name} = max_{route.name}",
            f"min_{route.name}",
        )
        items = update_if_changed(
            items, "odi_price", cost, {"last_route": f"'{route.name}'"}, route.name
        )
    return items.drop(*cost_bounds)


def _with_exact_count(report: DataFrame) -> DataFrame:
    count_columns = column_map(
        join_rows="try_cast(join_rows AS bigint)",
        exact_join_rows="cast(join_rows AS decimal(38,0))",
    )
    return report.withColumns(count_columns)


def _route_costs(costs: DataFrame) -> DataFrame:
    amounts_by_route = {
        route.name: {"amount": only_if(route.sources, route.cost)} for route in ROUTES
    }
    route_costs = costs.selectExpr(
        MATERIAL_COLUMN,
        "pri_assy",
        explode_labelled_rows("step_name", amounts_by_route),
    )
    return route_costs.filter("amount IS NOT NULL")
