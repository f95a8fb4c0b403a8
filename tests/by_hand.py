"""Row-by-row Python reference implementations of the costing rules and graph searches, using exact fractions."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor, prod

from costloom.functions.rules import ASSEMBLY_KEY, SHEET_KEY

FEET_PER_METER = Fraction("3.28084")


def round_money(value: Fraction | None) -> Decimal | None:
    if value is None:
        return None
    micros = floor(abs(value) * 10**6 + Fraction(1, 2))
    return (
        None
        if micros >= 10**18
        else Decimal(micros if value >= 0 else -micros).scaleb(-6)
    )


def multiply(*factors) -> Fraction | None:
    return None if None in factors else prod(map(Fraction, factors))


def over(dividend, divisor) -> Fraction | None:
    return (
        Fraction(dividend) / Fraction(divisor)
        if dividend is not None and divisor
        else None
    )


def recalculate_additive(lines: list[dict]) -> None:
    """Apply the four additive costing steps to `lines` in place."""

    def update_if_changed(row, column, value, flag=None):
        value = round_money(value)
        if None not in (row[column], value) and row[column] != value:
            row.update({column: value, "pri_costflag": flag or row["pri_costflag"]})

    def sum_by_sheet(rows):
        totals = defaultdict(lambda: None)
        for row in rows:
            if None not in (*key(row, SHEET_KEY), row["pri_cost"]):
                totals[key(row, SHEET_KEY)] = (
                    totals[key(row, SHEET_KEY)] or 0
                ) + Fraction(row["pri_cost"])
        return totals

    additive_lines = [row for row in lines if row["pri_newcostchk"] == "Y2"]
    named_lines = [
        (row["pri_part"], row) for row in additive_lines if row["pri_part"] is not None
    ]
    for name, row in named_lines:
        has_special_rule = name.startswith(("不良率", "佣金")) or name.endswith("才")
        if (
            not has_special_rule
            and row["pri_firstname"] is not None
            and not row["pri_firstname"].startswith("其")
        ):
            update_if_changed(
                row, "pri_cost", multiply(row["pri_tbprice"], row["pri_perqty"]), "Y"
            )
    base_costs = sum_by_sheet(
        row
        for name, row in named_lines
        if not name.startswith(tuple("包裝運不調")) and not name.endswith("才")
    )
    for name, row in named_lines:
        if name.startswith("不良率"):
            update_if_changed(
                row,
                "pri_cost",
                multiply(
                    base_costs[key(row, SHEET_KEY)],
                    row["pri_tbprice"],
                    row["pri_perqty"],
                ),
                "Y",
            )
        if name.endswith("才"):
            update_if_changed(
                row, "pri_cost", over(row["pri_tbprice"], row["pri_perqty"])
            )
    totals = sum_by_sheet(lines)
    for row in additive_lines:
        update_if_changed(
            row,
            "pri_clcost",
            over(
                totals[key(row, SHEET_KEY)],
                FEET_PER_METER if row["pri_um"] == "Feet" else 1,
            ),
            "N",
        )


def converge(lines: list[dict], asp: list[dict]) -> int:
    """Recalculate, sync and propagate prices in place until they converge. Return the number of iterations."""
    levels = compute_levels(build_dependency_graph(lines))
    asp_by_material = defaultdict(list)
    for row in asp:
        asp_by_material[row["asp_id"]].append(row)
    additive_lines = [row for row in lines if row["pri_newcostchk"] == "Y2"]
    iterations, changed = 0, True
    while changed:
        iterations, changed = iterations + 1, False
        recalculate_additive(lines)
        prices_by_assembly = defaultdict(set)
        for row in additive_lines:
            prices_by_assembly[key(row, ASSEMBLY_KEY)].add(row["pri_clcost"])
        for row in asp:
            candidate_prices = prices_by_assembly[
                row["asp_id"], row["asp_vendormaterialno"]
            ]
            if len(candidate_prices) == 1 and None not in (
                *candidate_prices,
                row["asp_purprice"],
            ):
                (row["asp_purprice"],) = candidate_prices
        for row in additive_lines:
            prices = [
                asp_row["asp_purprice"] for asp_row in asp_by_material[row["pri_part"]]
            ]
            if (
                len(prices) == 1
                and prices[0] is not None
                and levels.get(row["pri_customerid"], 0) is not None
            ):
                changed |= row["pri_tbprice"] != prices[0]
                row["pri_tbprice"] = prices[0]
    return iterations


def build_dependency_graph(lines: list[dict]) -> dict[str, set[str]]:
    graph = {
        row["pri_customerid"]: set()
        for row in lines
        if row["pri_customerid"] is not None
    }
    for row in lines:
        if row["pri_customerid"] in graph and row["pri_part"] in graph:
            graph[row["pri_customerid"]].add(row["pri_part"])
    return graph


def compute_levels(graph: dict[str, set[str]]) -> dict[str, int | None]:
    levels: dict[str, int] = {}
    while ready := [
        material
        for material in graph.keys() - levels.keys()
        if graph[material] <= levels.keys()
    ]:
        levels |= {
            material: max(
                (levels[dependency] + 1 for dependency in graph[material]), default=0
            )
            for material in ready
        }
    return {material: levels.get(material) for material in graph}


def find_reachable(
    graph: dict[str, set[str]], origins: set[str]
) -> dict[str, tuple[int, str]]:
    visited = {origin: (0, origin) for origin in origins}
    while frontier := {
        material: min(
            visited[dependency] for dependency in graph[material] & visited.keys()
        )
        for material in graph.keys() - visited.keys()
        if graph[material] & visited.keys()
    }:
        visited |= {
            material: (hops + 1, origin)
            for material, (hops, origin) in frontier.items()
        }
    return visited


def key(row: dict, columns: tuple[str, ...]) -> tuple:
    return tuple(row[column] for column in columns)
