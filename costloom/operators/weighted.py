"""Weighted (Y1) costing: an assembly's cost is the weighted average of its materials, plus surcharges.

    material cost = defect share + material costs / material quantities + processing + braiding

An assembly whose lines have conflicting defect rates or units has several candidate costs, and no operator
here picks one of them. A missing component makes the cost null instead of being treated as zero.

Units are derived from all input lines. Filter the input to weighted lines to consider only their units.
"""

from pyspark.sql import DataFrame

from costloom.functions import money
from costloom.functions.rules import (
    ASSEMBLY_KEY,
    RULES,
    TOTAL_UPDATED_FLAGS,
    IS_WEIGHTED,
    CostRules,
)
from costloom.functions.sql import (
    all_not_null,
    holds,
    matching_labels,
    aliased_columns,
    only_if,
)
from costloom.operators.joins import join_lookup, count_unequal_pairs
from costloom.operators.lines import line_cost
from costloom.operators.updates import update_if_changed, union_out_of_scope_rows

# Flag columns added by `recalculate`, also used as step names in reports.
STEPS = LINE_STEP, DEFECT_STEP, TOTAL_STEP = (
    "step1_pri_cost",
    "step2_bad_rate",
    "step3_pri_clcost",
)

_HAS_ASSEMBLY_KEY = all_not_null(ASSEMBLY_KEY)
_HAS_CONFLICTING_ALLOWANCES = holds("min_allowance < max_allowance")
_HAS_CONFLICTING_COSTS = holds("min_cost < max_cost")
_ALLOWANCE = only_if(
    "allowance_lines > 0",
    money.share("allowance_base", "rate_price", "rate_qty", "allowance_lines"),
)


def aggregate_by_assembly(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Compute the cost formula inputs for each assembly with weighted lines in a single aggregation.

    Null keys are grouped together. Spark prunes any aggregates the caller doesn't use.
    """

    def sum_where(column: str, condition: str) -> str:
        return f"try_sum({only_if(f'{IS_WEIGHTED} AND {condition}', column)})"

    def count_where(condition: str) -> str:
        return f"count_if({IS_WEIGHTED} AND {condition})"

    agg_exprs = aliased_columns(
        y1_rows=f"count_if({IS_WEIGHTED})",
        defect_lines=count_where(rules.is_defect),
        usable_rates=count_where(
            f"{rules.is_defect} AND {all_not_null(['pri_tbprice', 'pri_perqty'])}"
        ),
        base_lines=count_where(f"NOT {rules.is_defect}"),
        material_lines=count_where(rules.is_material),
        process_lines=count_where(rules.is_process),
        braid_lines=count_where(rules.is_braid),
        allowance_base=sum_where("pri_cost", f"NOT {rules.is_defect_rate}"),
        defect_base=sum_where("pri_cost", f"NOT {rules.is_defect}"),
        material_sum=sum_where("pri_cost", rules.is_material),
        material_qty=sum_where("pri_perqty", rules.is_material),
        process_sum=sum_where("pri_cost", rules.is_process),
        braid_sum=sum_where("pri_cost", rules.is_braid),
        in_feet=f"bool_or({holds(rules.is_feet)})",
        in_other_unit=f"bool_or(NOT {holds(rules.is_feet)})",
    )
    return pri.groupBy(*ASSEMBLY_KEY).agg(*agg_exprs).filter("y1_rows > 0")


def aggregate_by_defect_rate(
    pri: DataFrame, rules: CostRules = RULES, assembly_aggs: DataFrame | None = None
) -> DataFrame:
    """Return the assembly aggregates once per distinct defect rate, excluding assemblies with a null key.

    `rate_lines` counts the defect lines at that rate, and `allowance_lines` counts the defect rate lines among
    them. An assembly without defect lines gets one row with a null rate.

    Pass `assembly_aggs` to reuse an existing `aggregate_by_assembly` result.
    """
    rate_cols = aliased_columns(
        rate_price=only_if(rules.is_defect, "pri_tbprice"),
        rate_qty=only_if(rules.is_defect, "pri_perqty"),
    )
    count_exprs = aliased_columns(
        rate_lines=f"count_if({rules.is_defect})",
        allowance_lines=f"count_if({rules.is_defect_rate})",
    )
    rates = (
        pri.filter(f"{IS_WEIGHTED} AND {_HAS_ASSEMBLY_KEY}")
        .groupBy(*ASSEMBLY_KEY, *rate_cols)
        .agg(*count_exprs)
    )
    assembly_aggs = (
        aggregate_by_assembly(pri, rules) if assembly_aggs is None else assembly_aggs
    )
    return join_lookup(rates, assembly_aggs, ASSEMBLY_KEY, "inner").filter(
        "rate_lines > 0 OR defect_lines = 0"
    )


def compute_cost_components(rate_aggs: DataFrame) -> DataFrame:
    """Compute the four rounded material cost components for `aggregate_by_defect_rate` rows with named lines."""
    return rate_aggs.filter("defect_lines + base_lines > 0").selectExpr(
        "*",
        f"{money.share('defect_base', 'rate_price', 'rate_qty', 'rate_lines')} AS defect_cost",
        f"{money.quotient('material_sum', 'material_qty')} AS material_mean",
        f"{money.to_money('process_sum')} AS process_cost",
        f"{money.to_money('braid_sum')} AS braid_cost",
    )


def compute_candidate_costs(
    rate_aggs: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Return the distinct candidate `material_cost` values, including null, for each assembly in `rate_aggs`."""
    candidates_expr = """CASE WHEN NOT in_feet THEN array(undivided)
                      WHEN NOT in_other_unit THEN array(per_foot)
                      ELSE array(undivided, per_foot) END"""
    return (
        _with_costs(rate_aggs, rules)
        .selectExpr(*ASSEMBLY_KEY, f"explode({candidates_expr}) AS material_cost")
        .distinct()
    )


def material_cost(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Compute all candidate material costs for each weighted assembly from its stored line costs."""
    return compute_candidate_costs(aggregate_by_defect_rate(pri, rules), rules)


def find_material_cost_drift(pri: DataFrame, candidate_costs: DataFrame) -> DataFrame:
    """Return one row per weighted line and candidate cost that differs from the line's stored assembly cost."""
    lines = pri.filter(IS_WEIGHTED).select("pri_nbr", *ASSEMBLY_KEY, "pri_clcost")
    mismatches = join_lookup(lines, candidate_costs, ASSEMBLY_KEY, "inner").filter(
        money.differs("pri_clcost", "material_cost")
    )
    diff_expr = money.to_total("material_cost - pri_clcost")
    return mismatches.selectExpr(
        "pri_nbr", "material_cost", *ASSEMBLY_KEY, "pri_clcost", f"{diff_expr} AS diff"
    )


def count_material_drift(pri: DataFrame, candidate_costs: DataFrame) -> DataFrame:
    """Count the `find_material_cost_drift` rows per assembly. See `count_unequal_pairs` for the output schema."""
    lines = pri.filter(IS_WEIGHTED).selectExpr(
        *ASSEMBLY_KEY, "pri_clcost AS material_cost"
    )
    return count_unequal_pairs(lines, candidate_costs, ASSEMBLY_KEY, "material_cost")


def count_allowance_drift(
    pri: DataFrame, rate_aggs: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Count the mismatched (defect rate line, candidate allowance) pairs per assembly."""
    lines = pri.filter(f"{IS_WEIGHTED} AND {rules.is_defect_rate}")
    return count_unequal_pairs(
        lines, _compute_allowances(rate_aggs), ASSEMBLY_KEY, "pri_cost"
    )


def compute_cost_ranges(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Compute the min and max candidate defect allowance and material cost per assembly."""
    range_exprs = aliased_columns(
        allowances="count(allowance)",
        min_allowance="min(allowance)",
        max_allowance="max(allowance)",
        min_cost="min(least(undivided, per_foot))",
        max_cost="max(greatest(undivided, per_foot))",
    )
    costs_by_rate = _with_costs(aggregate_by_defect_rate(pri, rules), rules).selectExpr(
        "*", f"{_ALLOWANCE} AS allowance"
    )
    return costs_by_rate.groupBy(*ASSEMBLY_KEY).agg(*range_exprs)


def defect_cost(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Recalculate each defect allowance as a share of the cost of the assembly's other lines.

    Adds `changed`, `ambiguous` (the assembly's rates produce conflicting allowances) and `drift_pairs` (the
    number of candidates that differ from a defect rate line's stored cost).
    """
    allowance_counts = (
        _compute_allowances(aggregate_by_defect_rate(pri, rules))
        .groupBy(*ASSEMBLY_KEY, "pri_cost")
        .count()
    )
    lines = join_lookup(
        join_lookup(pri, compute_cost_ranges(pri, rules), ASSEMBLY_KEY),
        allowance_counts,
        [*ASSEMBLY_KEY, "pri_cost"],
    )
    is_comparable = f"{IS_WEIGHTED} AND {rules.is_defect_rate} AND pri_cost IS NOT NULL AND allowances > 0"
    return _update_allowances(lines, rules, "changed").selectExpr(
        *pri.columns,
        f"if({is_comparable}, allowances - coalesce(count, 0), 0) AS drift_pairs",
        f"{_HAS_CONFLICTING_ALLOWANCES} AS ambiguous",
        "changed",
    )


def rollup(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Apply the material cost to the weighted lines and record each line's update status in `outcome`."""
    outcome_expr = f"""CASE WHEN min_cost IS NULL THEN 'no_cost'
                       WHEN {_HAS_CONFLICTING_COSTS} THEN 'ambiguous'
                       WHEN changed THEN 'updated'
                       ELSE 'unchanged' END"""
    lines = _update_totals(
        join_lookup(pri, compute_cost_ranges(pri, rules), ASSEMBLY_KEY), "changed"
    )
    return lines.selectExpr(
        *pri.columns, f"{only_if(IS_WEIGHTED, outcome_expr)} AS outcome"
    )


def recalculate_cost_ranges(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Recalculate the ordinary line costs, then apply `compute_cost_ranges`.

    Both later steps can reuse the result, since no material cost component depends on a defect line's cost.
    """
    return compute_cost_ranges(line_cost(pri, IS_WEIGHTED, rules), rules)


def recalculate(
    pri: DataFrame, rules: CostRules = RULES, cost_ranges: DataFrame | None = None
) -> DataFrame:
    """Recalculate line costs, defect allowances and material costs, adding one flag column per name in `STEPS`.

    Pass `cost_ranges` to reuse an existing `recalculate_cost_ranges` result.
    """
    cost_ranges = (
        recalculate_cost_ranges(pri, rules) if cost_ranges is None else cost_ranges
    )
    lines = join_lookup(
        line_cost(pri.filter(IS_WEIGHTED), IS_WEIGHTED, rules, LINE_STEP),
        cost_ranges,
        ASSEMBLY_KEY,
    )
    lines = _update_totals(_update_allowances(lines, rules, DEFECT_STEP), TOTAL_STEP)
    return union_out_of_scope_rows(
        lines.selectExpr(*pri.columns, *STEPS), pri, IS_WEIGHTED
    )


def find_skipped_assemblies(cost_ranges: DataFrame) -> DataFrame:
    """Return one row per (assembly, step) skipped because of conflicting candidates in `cost_ranges`."""
    skipped_steps = matching_labels(
        {DEFECT_STEP: _HAS_CONFLICTING_ALLOWANCES, TOTAL_STEP: _HAS_CONFLICTING_COSTS}
    )
    return cost_ranges.selectExpr(
        *ASSEMBLY_KEY, f"explode({skipped_steps}) AS step_name"
    )


def _compute_allowances(rate_aggs: DataFrame) -> DataFrame:
    return rate_aggs.filter("allowance_lines > 0").selectExpr(
        *ASSEMBLY_KEY, f"{_ALLOWANCE} AS pri_cost"
    )


def _with_costs(rate_aggs: DataFrame, rules: CostRules) -> DataFrame:
    """Add `undivided` and `per_foot` costs per rate. Each is null unless the assembly has a line in a matching unit."""
    defect_expr = money.share_attos(
        "defect_base", "rate_price", "rate_qty", "rate_lines"
    )
    surcharges_expr = f"try_add({defect_expr}, try_add({money.to_attos('process_sum')}, {money.to_attos('braid_sum')}))"
    mean_expr = money.quotient_attos("material_sum", "material_qty")
    return rate_aggs.selectExpr(
        "*", f"{surcharges_expr} AS surcharges", f"{mean_expr} AS mean"
    ).selectExpr(
        "*",
        f"{only_if('in_other_unit', money.rounded_sum('surcharges', 'mean'))} AS undivided",
        f"{only_if('in_feet', money.rounded_sum('surcharges', 'mean', rules.feet_per_metre))} AS per_foot",
    )


def _update_allowances(lines: DataFrame, rules: CostRules, flag_col: str) -> DataFrame:
    can_update = f"{IS_WEIGHTED} AND {rules.is_defect_rate} AND NOT {_HAS_CONFLICTING_ALLOWANCES}"
    return update_if_changed(
        lines, "pri_cost", only_if(can_update, "min_allowance"), flag=flag_col
    )


def _update_totals(lines: DataFrame, flag_col: str) -> DataFrame:
    cost_expr = only_if(f"{IS_WEIGHTED} AND NOT {_HAS_CONFLICTING_COSTS}", "min_cost")
    return update_if_changed(
        lines, "pri_clcost", cost_expr, TOTAL_UPDATED_FLAGS, flag_col
    )
