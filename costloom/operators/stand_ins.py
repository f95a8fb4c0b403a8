"""Collapse each sheet into a few narrow representative lines for repeated recalculation.

After the first recalculation, only defect allowances and lines whose price may still change can change cost.
All other lines are costed once, and those that the costing steps treat identically are replaced by one
representative with their summed cost and no price. Recalculating the representatives gives the same totals.
"""

from pyspark.sql import DataFrame

from costloom.functions.money import to_money
from costloom.functions.rules import IS_ADDITIVE, RULES, SHEET_KEY, CostRules
from costloom.functions.sql import (
    column_map,
    holds,
    comma_separated,
    aliased_columns,
    only_if,
)
from costloom.operators.additive import DIVIDED_STEP, LINE_STEP, update_divided_costs
from costloom.operators.joins import join_lookup
from costloom.operators.lines import line_cost
from costloom.operators.updates import union_out_of_scope_rows

# True for a representative that is an individual additive line rather than an aggregate.
IS_OWN_REPRESENTATIVE = "pri_nbr IS NOT NULL"

_PER_LINE_COLUMNS = (
    "pri_nbr",
    "pri_firstname",
    "pri_tbprice",
    "pri_perqty",
    "pri_costflag",
)
# Maps the mutable fields of a representative's key to the columns that preserve their initial values.
_FIRST_VALUES = {
    name: f"first_{name}" for name in ("pri_tbprice", "pri_clcost", "pri_costflag")
}


def assign_representatives(
    pri: DataFrame, price_may_change: str, rules: CostRules = RULES
) -> DataFrame:
    """Cost the static lines once, flagging updates in `recosted`, and add each line's representative key as `stand_in`."""
    is_dynamic = holds(
        f"{IS_ADDITIVE} AND ({price_may_change} OR {rules.is_defect_rate})"
    )
    is_static = f"{IS_ADDITIVE} AND NOT {is_dynamic}"
    key_fields = {
        **{name: only_if(is_dynamic, name) for name in _PER_LINE_COLUMNS},
        # An empty part name counts towards the defect base; a null one doesn't.
        "pri_part": f"CASE WHEN {is_dynamic} THEN pri_part WHEN {IS_ADDITIVE} AND {rules.in_defect_base} THEN '' END",
        "pri_newcostchk": only_if(IS_ADDITIVE, "pri_newcostchk"),
        "pri_um": only_if(f"{IS_ADDITIVE} AND {rules.is_feet}", "pri_um"),
        "pri_clcost": only_if(IS_ADDITIVE, "pri_clcost"),
    }
    key_exprs = ", ".join(f"{value} AS {name}" for name, value in key_fields.items())
    costed = update_divided_costs(
        line_cost(pri, is_static, rules, LINE_STEP), rules, DIVIDED_STEP, is_static
    )
    recosted_expr = f"{LINE_STEP} OR {DIVIDED_STEP} AS recosted"
    return costed.selectExpr(
        *pri.columns,
        recosted_expr,
        f"struct({comma_separated(SHEET_KEY)}, {key_exprs}) AS stand_in",
    )


def collapse_to_representatives(lines: DataFrame) -> DataFrame:
    """Aggregate to one cost line per representative, with counts of its `lines` and of those `recosted`."""
    agg_exprs = aliased_columns(
        lines="count(*)", recosted="count_if(recosted)", pri_cost="try_sum(pri_cost)"
    )
    representatives = (
        lines.groupBy("stand_in")
        .agg(*agg_exprs)
        .selectExpr("* EXCEPT (stand_in)", "stand_in.*")
    )
    return representatives.selectExpr(
        "*", *(f"{name} AS {alias}" for name, alias in _FIRST_VALUES.items())
    )


def expand_representatives(lines: DataFrame, representatives: DataFrame) -> DataFrame:
    """Propagate updates from the representatives back to the lines returned by `assign_representatives`."""
    key_exprs = ", ".join(
        f"{_FIRST_VALUES.get(name, name)} AS {name}"
        for name in lines.select("stand_in.*").columns
    )
    updates = representatives.filter(IS_ADDITIVE).selectExpr(
        f"struct({key_exprs}) AS stand_in",
        "struct(pri_tbprice, pri_cost, pri_clcost, pri_costflag) AS outcome",
    )
    assignments = column_map(
        pri_tbprice="coalesce(outcome.pri_tbprice, pri_tbprice)",
        pri_cost=f"if(stand_in.{IS_OWN_REPRESENTATIVE}, {to_money('outcome.pri_cost')}, pri_cost)",
        pri_clcost="coalesce(outcome.pri_clcost, pri_clcost)",
        pri_costflag="coalesce(outcome.pri_costflag, pri_costflag)",
    )
    # An additive line's `stand_in` struct already contains these columns, so avoid shuffling them twice.
    redundant_columns = {
        name: f"stand_in.{name}"
        for name in (*SHEET_KEY, "pri_newcostchk", "pri_clcost")
    }
    additive_lines = join_lookup(
        lines.filter(IS_ADDITIVE).drop(*redundant_columns), updates, ["stand_in"]
    ).withColumns(column_map(**redundant_columns))
    additive_lines = additive_lines.withColumns(assignments).select(*lines.columns)
    return union_out_of_scope_rows(additive_lines, lines, IS_ADDITIVE).drop(
        "recosted", "stand_in"
    )
