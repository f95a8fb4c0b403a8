"""Row-level transformations on cost lines, shared by both costing methods."""

from pyspark.sql import DataFrame

from costloom.functions import money
from costloom.functions.rules import (
    IS_ADDITIVE,
    IS_COSTED,
    IS_KNOWN_MODE,
    LINE_CHANGED_FLAGS,
    RULES,
    SHEET_KEY,
    CostRules,
)
from costloom.functions.sql import (
    all_not_null,
    column_map,
    holds,
    matching_labels,
    only_if,
)
from costloom.operators.updates import update_if_changed


def line_class_predicates(rules: CostRules = RULES) -> dict[str, str]:
    """Return independent predicates on a line's name, category and unit, keyed by output column name."""
    return {
        "is_defect_rate": rules.is_defect_rate,
        "is_defect": rules.is_defect,
        "is_process": rules.is_process,
        "is_braid": rules.is_braid,
        "is_commission": rules.is_commission,
        "is_divided": rules.is_divided,
        "is_overhead": rules.is_overhead,
        "is_other": rules.is_other,
        "is_feet": rules.is_feet,
    }


def classify_lines(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Add one boolean column per predicate in `line_class_predicates`."""
    return pri.withColumns(column_map(**line_class_predicates(rules)))


def line_cost(
    pri: DataFrame,
    scope: str = IS_COSTED,
    rules: CostRules = RULES,
    flag_column: str = "changed",
) -> DataFrame:
    """Set the cost of ordinary lines matching `scope` to price times quantity."""
    cost = only_if(
        f"({scope}) AND {rules.is_ordinary}", money.product("pri_tbprice", "pri_perqty")
    )
    return update_if_changed(pri, "pri_cost", cost, LINE_CHANGED_FLAGS, flag_column)


def zero_divisor(rules: CostRules = RULES) -> str:
    """True on additive lines whose price would have to be divided by a quantity of zero."""
    return f"({IS_ADDITIVE} AND {rules.is_divided} AND pri_perqty = 0)"


def line_problems(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Return the lines that a cost update would skip, with one row per line and reason."""
    problem_predicates = {
        "null_sheet_key": f"NOT {all_not_null(SHEET_KEY)}",
        "unknown_mode": f"NOT {holds(IS_KNOWN_MODE)}",
        "null_name": "pri_part IS NULL OR pri_firstname IS NULL",
        "null_input": "pri_tbprice IS NULL OR pri_perqty IS NULL",
        "null_stored_cost": "pri_cost IS NULL OR pri_clcost IS NULL",
        "zero_divisor": zero_divisor(rules),
    }
    invalid_lines = pri.filter(" OR ".join(problem_predicates.values()))
    return invalid_lines.selectExpr(
        "pri_nbr", f"explode({matching_labels(problem_predicates)}) AS problem"
    )
