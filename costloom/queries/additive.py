"""Queries for cost lines and additive (Y2) costing."""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.rules import IS_ADDITIVE, IS_COSTED, RULES
from costloom.operators import additive, lines, reconcile
from costloom.operators.masters import with_master_prices
from costloom.plans import cost_update, diagnosis, loading
from costloom.queries._trial import trial
from costloom.sources.tables import read_all_declared, read_declared


def load_cost_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load and validate the cost tables, and return the lines a cost update would skip, with the reason."""
    return trial(spark, location, loading.load_cost_tables).table("line_problems")


def classify_lines(spark: SparkSession, location: str) -> DataFrame:
    """Flag the costing rules that apply to each line."""
    return lines.classify_lines(read_declared(spark, location, "pri")).selectExpr(
        "pri_nbr", *lines.line_class_predicates()
    )


def line_cost(spark: SparkSession, location: str) -> DataFrame:
    """Return all costed lines after recomputing ordinary costs as price times quantity."""
    costed = lines.line_cost(read_declared(spark, location, "pri")).filter(IS_COSTED)
    return costed.select("pri_nbr", "pri_cost", "pri_costflag", "changed")


def defect_cost_additive(spark: SparkSession, location: str) -> DataFrame:
    """Recompute each additive defect allowance as a proportion of its sheet's base cost."""
    costed = additive.defect_cost(read_declared(spark, location, "pri"))
    allowances = costed.filter(f"{IS_ADDITIVE} AND {RULES.is_defect_rate}")
    return allowances.select(
        "pri_nbr", "base_cost", "pri_cost", "pri_costflag", "changed"
    )


def divided_cost(spark: SparkSession, location: str) -> DataFrame:
    """Recompute the cost of additive lines priced per volume unit as price divided by quantity."""
    trial(spark, location, diagnosis.report_zero_quantities)
    costed = additive.update_divided_costs(read_declared(spark, location, "pri"))
    return costed.filter(f"{IS_ADDITIVE} AND {RULES.is_divided}").select(
        "pri_nbr", "pri_cost", "pri_costflag", "changed"
    )


def rollup_additive(spark: SparkSession, location: str) -> DataFrame:
    """Return each additive line with its assembly cost set from its sheet total."""
    rolled_up = additive.roll_up_sheet_totals(
        read_declared(spark, location, "pri")
    ).filter(IS_ADDITIVE)
    return rolled_up.select(
        "pri_nbr", "sheet_total", "pri_clcost", "pri_costflag", "changed"
    )


def recalculate_additive(spark: SparkSession, location: str) -> DataFrame:
    """Return all lines after the additive recovery run, joined to their assembly's `aspnum` price."""
    version = trial(spark, location, cost_update.additive_recovery)
    priced = with_master_prices(version.table("pri"), aspnum=version.table("aspnum"))
    return priced.select(
        "pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "aspnum_price"
    )


def additive_update_with_asp(spark: SparkSession, location: str) -> DataFrame:
    """Return the affected row count for each of the six steps of the full additive update."""
    run_log = trial(spark, location, cost_update.additive_update).table(
        "additive_run_log"
    )
    return run_log.select("step_name", "affected_rows")


def residual_checks(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows that need updating before and after the additive recovery run."""
    pri, aspnum = read_all_declared(spark, location, "pri", "aspnum")
    return reconcile.preview_recovery(pri, aspnum)


def incremental_additive_update(spark: SparkSession, location: str) -> DataFrame:
    """Recalculate only the sheets changed since the baseline and return their additive lines."""
    recalculated = trial(
        spark, location, cost_update.incremental_additive_update
    ).table("recalculated_lines")
    return recalculated.select(
        "pri_nbr", "pri_cost", "pri_clcost", "pri_costflag", "changed"
    )
