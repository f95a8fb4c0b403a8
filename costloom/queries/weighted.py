"""Queries for weighted (Y1) costing and its diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.rules import ASSEMBLY_KEY, RULES, IS_WEIGHTED
from costloom.operators import weighted, weighted_checks
from costloom.operators.masters import with_master_prices
from costloom.plans import cost_update, diagnosis
from costloom.queries._trial import trial
from costloom.sources.tables import read_all_declared, read_declared


def defect_cost_weighted(spark: SparkSession, location: str) -> DataFrame:
    """Recompute each weighted defect allowance from the assembly's other lines and check it for drift."""
    defect_lines = weighted.defect_cost(_read_weighted_lines(spark, location)).filter(
        RULES.is_defect_rate
    )
    return defect_lines.select(
        "pri_nbr", "drift_pairs", "ambiguous", "pri_cost", "changed"
    )


def weighted_components(spark: SparkSession, location: str) -> DataFrame:
    """Return the defect, material, processing and braiding costs per assembly and defect rate."""
    return weighted.compute_cost_components(
        weighted.aggregate_by_defect_rate(_read_weighted_lines(spark, location))
    ).selectExpr(
        *ASSEMBLY_KEY,
        "rate_price",
        "rate_qty",
        "rate_lines",
        "defect_cost",
        "material_mean",
        "process_cost",
        "braid_cost"
    )


def material_cost(spark: SparkSession, location: str) -> DataFrame:
    """Return all candidate material costs for each weighted assembly."""
    return weighted.material_cost(read_declared(spark, location, "pri"))


def material_cost_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find weighted lines whose stored assembly cost differs from a candidate cost, with one row per mismatch."""
    pri = read_declared(spark, location, "pri")
    return weighted.find_material_cost_drift(pri, weighted.material_cost(pri))


def rollup_weighted(spark: SparkSession, location: str) -> DataFrame:
    """Return the weighted lines, updating the assembly cost where there is exactly one candidate."""
    rolled_up_lines = weighted.rollup(read_declared(spark, location, "pri")).filter(
        IS_WEIGHTED
    )
    return rolled_up_lines.select("pri_nbr", "pri_clcost", "pri_costflag", "outcome")


def recalculate_weighted(spark: SparkSession, location: str) -> DataFrame:
    """Return each weighted line after the full weighted update, with its assembly's price from both master tables."""
    version = trial(spark, location, cost_update.weighted_update)
    lines = version.table("pri").filter(IS_WEIGHTED)
    lines_with_prices = with_master_prices(
        lines, asp=version.table("asp"), aspnum=version.table("aspnum")
    )
    return lines_with_prices.selectExpr(
        "pri_nbr", "pri_cost", "pri_clcost", "asp_price AS asp_purprice", "aspnum_price"
    )


def sync_weighted_masters(spark: SparkSession, location: str) -> DataFrame:
    """The master prices that had drifted from the stored weighted costs, and what a sync makes of them."""
    return trial(spark, location, cost_update.sync_weighted_masters).table(
        "master_drift"
    )


def sync_drift_weighted(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored weighted costs that differ from the master price, per master table."""
    return weighted_checks.master_drift(
        *read_all_declared(spark, location, "pri", "asp", "aspnum")
    )


def weighted_drift_report(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows that each step of the weighted update would affect."""
    return weighted_checks.build_drift_report(
        *read_all_declared(spark, location, "pri", "asp", "aspnum")
    )


def weighted_rollup_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the impact of the material cost update without applying it."""
    return weighted_checks.rollup_dry_run(read_declared(spark, location, "pri"))


def stage_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows and assemblies at each stage of the material cost calculation."""
    return (
        trial(spark, location, diagnosis.diagnose_material_cost)
        .table("stage_cardinality")
        .drop("exact_rows_count")
    )


def mixed_unit_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return the 50 largest weighted assemblies with inconsistent units of measure."""
    return weighted_checks.mixed_unit_groups(read_declared(spark, location, "pri"))


def multi_rate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return the 50 weighted assemblies with the most conflicting defect rates."""
    return weighted_checks.multi_rate_groups(
        weighted.aggregate_by_defect_rate(_read_weighted_lines(spark, location))
    )


def ambiguous_material_costs(spark: SparkSession, location: str) -> DataFrame:
    """Return the 50 assemblies with the most conflicting material costs, using units from weighted lines only."""
    return weighted_checks.ambiguous_material_costs(
        weighted.material_cost(_read_weighted_lines(spark, location))
    )


def skipped_weighted_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find weighted assemblies that cannot be costed because of missing components, and flag which are missing."""
    return weighted_checks.find_incomplete_assemblies(
        read_declared(spark, location, "pri")
    )


def _read_weighted_lines(spark: SparkSession, location: str) -> DataFrame:
    return read_declared(spark, location, "pri").filter(IS_WEIGHTED)
