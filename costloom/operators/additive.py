"""Additive (Y2) costing: an assembly's cost is the sum of the lines on its sheet.

The four steps, in order: ordinary line costs, defect allowances, lines priced per volume unit, and the
sheet total. Each operator returns every line and flags those it changed.

Sheet sums use an aggregate and a join instead of a window, so a sheet of any size is distributed
across tasks. A window is used only when the caller knows that all sheets are small.
"""

from pyspark.sql import DataFrame

from costloom.functions import money
from costloom.functions.rules import (
    IS_ADDITIVE,
    LINE_CHANGED_FLAGS,
    RULES,
    SHEET_KEY,
    TOTAL_UPDATED_FLAGS,
    CostRules,
)
from costloom.functions.sql import (
    all_not_null,
    explode_labelled_rows,
    comma_separated,
    aliased_columns,
    only_if,
)
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.lines import line_cost
from costloom.operators.updates import update_if_changed, union_out_of_scope_rows

# The flag columns added by `recalculate`, also used as step names in reports.
STEPS = LINE_STEP, DEFECT_STEP, DIVIDED_STEP, TOTAL_STEP = (
    "step1_pri_cost",
    "step2_bad_rate",
    "step3_cai",
    "step4_pri_clcost",
)

# Counts the cost lines represented by rows from `aggregate_sheets` or `aggregate_stored_costs`.
LINE_COUNT_AGG = "sum(lines)"

_DIVIDED_COST_EXPR = money.quotient("pri_tbprice", "pri_perqty")


def defect_cost(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Set each defect allowance to its share of `base_cost`, the sheet's cost excluding overheads."""
    base_costs = _compute_defect_bases(
        pri.filter(f"{IS_ADDITIVE} AND {rules.in_defect_base}"), "pri_cost"
    )
    return _update_allowances(join_lookup(pri, base_costs, SHEET_KEY), rules, "changed")


def update_divided_costs(
    pri: DataFrame,
    rules: CostRules = RULES,
    flag_col: str = "changed",
    scope: str = IS_ADDITIVE,
) -> DataFrame:
    """Set the cost of lines priced per volume unit to price / quantity, leaving `pri_costflag` unchanged."""
    cost = only_if(f"({scope}) AND {rules.is_divided}", _DIVIDED_COST_EXPR)
    return update_if_changed(pri, "pri_cost", cost, flag=flag_col)


def sheet_totals(pri: DataFrame) -> DataFrame:
    """Compute `sheet_total` over lines of every mode, for each sheet with no nulls in its key."""
    return (
        pri.filter(all_not_null(SHEET_KEY))
        .groupBy(*SHEET_KEY)
        .agg(*aliased_columns(sheet_total="try_sum(pri_cost)"))
    )


def roll_up_sheet_totals(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Write `sheet_total` to the sheet's additive lines, converted to each line's unit."""
    return _update_totals(
        join_lookup(pri, sheet_totals(pri), SHEET_KEY), rules, "changed"
    )


def recalculate(
    pri: DataFrame,
    rules: CostRules = RULES,
    tallies: DataFrame | None = None,
    small_sheets: bool = False,
) -> DataFrame:
    """Run all four steps, adding one flag column per name in `STEPS`.

    Equivalent to chaining the individual operators, but joins only the additive lines, and only once: both sheet
    sums are precomputed from `aggregate_sheets`. If that output is already materialized, pass it as `tallies`.

    With `small_sheets`, all steps share a single shuffle instead. This requires each sheet to fit in one task.
    """
    if small_sheets:
        return _recalculate_by_window(pri, rules)
    is_materialized = tallies is not None
    sheets = _recalculate_sheets(
        tallies if is_materialized else aggregate_sheets(pri, rules), is_materialized
    )
    lines = join_lookup(
        line_cost(pri.filter(IS_ADDITIVE), IS_ADDITIVE, rules, LINE_STEP),
        sheets,
        SHEET_KEY,
    )
    lines = _update_allowances(lines, rules, DEFECT_STEP)
    lines = update_divided_costs(lines, rules, DIVIDED_STEP)
    lines = _update_totals(lines, rules, TOTAL_STEP)
    return union_out_of_scope_rows(
        lines.drop("base_cost", "sheet_total"), pri, IS_ADDITIVE
    )


def aggregate_sheets(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Pre-aggregate each sheet into a few narrow rows for recalculation, in one pass over the lines.

    Lines whose final cost depends on the defect base are grouped by rate; all others are summed together.
    Mode and stored assembly cost are also grouping keys, so the result can be used for price checks too.
    """
    # The next step overwrites an allowance that is priced per volume unit, unless the division fails.
    depends_on_base = f"{IS_ADDITIVE} AND {rules.is_defect_rate} AND (NOT {rules.is_divided} OR {_DIVIDED_COST_EXPR} IS NULL)"
    return _aggregate_lines(
        update_divided_costs(line_cost(pri, IS_ADDITIVE, rules), rules),
        depends_on_base,
        {"rate": "pri_tbprice", "quantity": "pri_perqty"},
        base_part=f"try_sum({only_if(f'{IS_ADDITIVE} AND {rules.in_defect_base}', 'pri_cost')})",
        costed_lines="count(pri_cost)",
        cost="try_sum(pri_cost)",
    )


def aggregate_stored_costs(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Aggregate the additive lines' stored costs in one pass, for `count_pending_line_updates` and the syncs."""
    additive_lines = pri.filter(IS_ADDITIVE).selectExpr("*", "pri_cost AS stored_cost")
    # These two steps never update the same line, so each compares against the stored cost.
    return _aggregate_lines(
        update_divided_costs(
            line_cost(additive_lines, IS_ADDITIVE, rules, LINE_STEP),
            rules,
            DIVIDED_STEP,
        ),
        rules.is_defect_rate,
        {"rate": "pri_tbprice", "quantity": "pri_perqty", "allowance": "stored_cost"},
        base_part=f"try_sum({only_if(rules.in_defect_base, 'stored_cost')})",
        stale_ordinary=f"count_if({LINE_STEP})",
        stale_divided=f"count_if({DIVIDED_STEP})",
    )


def count_pending_line_updates(tallies: DataFrame) -> DataFrame:
    """Count the lines each of the three line steps would change if run alone, from `aggregate_stored_costs` output."""
    is_stale = money.differs("allowance", money.share("base_cost", "rate", "quantity"))
    stale_exprs = {
        "remaining_pri_cost": "stale_ordinary",
        "remaining_bad_rate": only_if(is_stale, "lines"),
        "remaining_cai": "stale_divided",
    }
    counts = _with_defect_bases(tallies).agg(
        *aliased_columns(
            **{item: f"coalesce(sum({expr}), 0)" for item, expr in stale_exprs.items()}
        )
    )
    return counts.selectExpr(
        explode_labelled_rows(
            "item", {item: {"rows_count": item} for item in stale_exprs}
        )
    )


def _recalculate_by_window(pri: DataFrame, rules: CostRules) -> DataFrame:
    def sum_over_sheet(cost_expr: str) -> str:
        return only_if(
            all_not_null(SHEET_KEY),
            f"try_sum({cost_expr}) OVER (PARTITION BY {comma_separated(SHEET_KEY)})",
        )

    base_cost = sum_over_sheet(
        only_if(f"{IS_ADDITIVE} AND {rules.in_defect_base}", "pri_cost")
    )
    lines = line_cost(pri, IS_ADDITIVE, rules, LINE_STEP)
    lines = lines.selectExpr(
        "*", f"try_cast({base_cost} AS {money.TOTAL_TYPE}) AS base_cost"
    )
    lines = update_divided_costs(
        _update_allowances(lines, rules, DEFECT_STEP), rules, DIVIDED_STEP
    )
    lines = lines.selectExpr("*", f"{sum_over_sheet('pri_cost')} AS sheet_total")
    return _update_totals(lines, rules, TOTAL_STEP).drop("base_cost", "sheet_total")


def _aggregate_lines(
    lines: DataFrame, is_allowance: str, allowance_keys: dict[str, str], **aggs: str
) -> DataFrame:
    keys = aliased_columns(
        **{name: only_if(is_allowance, expr) for name, expr in allowance_keys.items()}
    )
    return lines.groupBy(*SHEET_KEY, "pri_newcostchk", "pri_clcost", *keys).agg(
        *aliased_columns(lines="count(*)", **aggs)
    )


def _compute_defect_bases(df: DataFrame, cost_col: str) -> DataFrame:
    valid_rows = df.filter(all_not_null([*SHEET_KEY, cost_col]))
    return valid_rows.groupBy(*SHEET_KEY).agg(
        *aliased_columns(
            base_cost=f"try_cast(try_sum({cost_col}) AS {money.TOTAL_TYPE})"
        )
    )


def _with_defect_bases(tallies: DataFrame, is_materialized: bool = True) -> DataFrame:
    """Add `base_cost` to rows with a rate. If `is_materialized`, the rest are read separately and skip the join."""
    base_costs = _compute_defect_bases(tallies, "base_part")
    if not is_materialized:
        return join_lookup(tallies, base_costs, SHEET_KEY)
    return union_by_name(
        [
            join_lookup(tallies.filter("rate IS NOT NULL"), base_costs, SHEET_KEY),
            tallies.filter("rate IS NULL"),
        ]
    )


def _recalculate_sheets(tallies: DataFrame, is_materialized: bool) -> DataFrame:
    """Compute each additive sheet's defect base and the total it will have after its allowances are updated."""
    allowances = money.to_total(
        f"costed_lines * {money.share('base_cost', 'rate', 'quantity')}"
    )
    final_cost = f"coalesce({only_if('rate IS NOT NULL AND costed_lines > 0', allowances)}, cost)"
    # Sum over all rows: an allowance priced per volume unit also needs the base, but is aggregated without a rate.
    base_cost = f"try_cast(try_sum(base_part) AS {money.TOTAL_TYPE})"
    return (
        _with_defect_bases(tallies.filter(all_not_null(SHEET_KEY)), is_materialized)
        .selectExpr(
            *SHEET_KEY,
            f"{IS_ADDITIVE} AS additive",
            "base_part",
            f"{final_cost} AS cost",
        )
        .groupBy(*SHEET_KEY)
        .agg(
            *aliased_columns(
                base_cost=base_cost,
                sheet_total="sum(cost)",
                additive="bool_or(additive)",
            )
        )
        .filter("additive")
        .drop("additive")
    )


def _update_allowances(lines: DataFrame, rules: CostRules, flag_col: str) -> DataFrame:
    allowance = money.share("base_cost", "pri_tbprice", "pri_perqty")
    cost = only_if(f"{IS_ADDITIVE} AND {rules.is_defect_rate}", allowance)
    return update_if_changed(lines, "pri_cost", cost, LINE_CHANGED_FLAGS, flag_col)


def _update_totals(lines: DataFrame, rules: CostRules, flag_col: str) -> DataFrame:
    total = only_if(IS_ADDITIVE, rules.in_line_unit("sheet_total"))
    return update_if_changed(lines, "pri_clcost", total, TOTAL_UPDATED_FLAGS, flag_col)
