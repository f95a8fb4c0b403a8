"""Queries for material dependencies and price propagation."""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.rules import IS_ADDITIVE, MATERIAL_COLUMN
from costloom.functions.sql import holds
from costloom.operators import materials
from costloom.operators.joins import join_lookup
from costloom.operators.repair import find_repair_candidates
from costloom.plans import feedback
from costloom.queries._trial import trial
from costloom.sources.tables import read_all_declared, read_declared


def material_levels(spark: SparkSession, location: str) -> DataFrame:
    """Return each material's topological level for costing, or null if it is in or depends on a cycle."""
    return materials.material_levels(read_declared(spark, location, "pri"))


def price_change_reach(spark: SparkSession, location: str) -> DataFrame:
    """Return materials whose cost may be affected, directly or transitively, by pending repairs."""
    pri, asp = read_all_declared(spark, location, "pri", "asp")
    return materials.dependent_materials(pri, find_repair_candidates(pri, asp))


def converge_cost_feedback(spark: SparkSession, location: str) -> DataFrame:
    """Each additive line once costs and master prices have stopped feeding changes to each other."""
    version = trial(spark, location, feedback.converge_cost_feedback)
    frozen_materials = version.table("frozen_materials").selectExpr(
        MATERIAL_COLUMN, "true AS frozen"
    )
    lines = join_lookup(
        version.table("pri").filter(IS_ADDITIVE), frozen_materials, [MATERIAL_COLUMN]
    )
    return lines.selectExpr(
        "pri_nbr",
        "pri_tbprice",
        "pri_cost",
        "pri_clcost",
        f"{holds('frozen')} AS frozen",
    )


def propagate_master_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the list lines, cost lines and items repriced by header price changes since the last propagation."""
    return trial(spark, location, feedback.propagate_master_prices).table(
        "propagated_prices"
    )


def rebuild_bill_of_materials(spark: SparkSession, location: str) -> DataFrame:
    """Each sheet's components with their quantity, sourcing, level and cost at today's master prices."""
    return trial(spark, location, feedback.rebuild_bill_of_materials).table(
        "bill_of_materials"
    )


def explode_bill_of_materials(spark: SparkSession, location: str) -> DataFrame:
    """Return the total quantity of each leaf component per sheet, expanding in-house parts recursively."""
    return trial(spark, location, feedback.explode_bill_of_materials).table(
        "exploded_bills"
    )
