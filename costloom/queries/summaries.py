"""Summary queries for the cost tables: counts, totals, ranges and weighted formula components."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import money
from costloom.functions.rules import (
    IS_ADDITIVE,
    ASSEMBLY_KEY,
    MATERIAL_COLUMN,
    SHEET_KEY,
    IS_WEIGHTED,
)
from costloom.functions.sql import all_not_null, comma_separated, aliased_columns
from costloom.functions.times import timestamp_literal
from costloom.operators import additive, reconcile, weighted, weighted_checks
from costloom.operators.joins import union_by_name
from costloom.operators.masters import ASP, MASTERS
from costloom.operators.ranking import top_k
from costloom.operators.repair import find_repair_candidates
from costloom.sources.tables import read_all_declared, read_declared


def line_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count all lines, lines with a line cost and lines with an assembly cost."""
    counts = aliased_columns(
        lines="count(*)",
        with_line_cost="count(pri_cost)",
        with_assembly_cost="count(pri_clcost)",
    )
    return read_declared(spark, location, "pri").agg(*counts)


def pending_repairs_per_currency(spark: SparkSession, location: str) -> DataFrame:
    """Count pending repairs by the currency they will overwrite, with the overall total on each row."""
    pri, asp = read_all_declared(spark, location, "pri", "asp")
    candidates = find_repair_candidates(pri, asp)
    currency_counts = (
        asp.join(ASP.keyed(candidates), list(ASP.key))
        .groupBy("asp_currency")
        .agg(*aliased_columns(repairs="count(*)"))
    )
    return currency_counts.withColumn(
        "all_repairs", candidates.selectExpr("count(*)").scalar()
    )


def sheet_totals(spark: SparkSession, location: str) -> DataFrame:
    """Sum the stored line costs of each sheet with a complete key."""
    return additive.sheet_totals(read_declared(spark, location, "pri"))


def material_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Return the minimum and maximum stored assembly cost and line creation time per material."""
    ranges = aliased_columns(
        min_cost="min(pri_clcost)",
        max_cost="max(pri_clcost)",
        first_created="min(pri_newdate)",
        last_created="max(pri_newdate)",
    )
    return read_declared(spark, location, "pri").groupBy(MATERIAL_COLUMN).agg(*ranges)


def material_variety(spark: SparkSession, location: str) -> DataFrame:
    """Count distinct assemblies, customers and quotes (rounded to the cent) per material in the cost view."""
    distinct_counts = aliased_columns(
        assemblies="count(DISTINCT pri_assy)",
        customers="count(DISTINCT pri_customer)",
        quotes="count(DISTINCT round(pri_pricost, 2))",
    )
    return (
        read_declared(spark, location, "pri_aspupdate1")
        .groupBy(MATERIAL_COLUMN)
        .agg(*distinct_counts)
    )


def assemblies_per_mode(spark: SparkSession, location: str) -> DataFrame:
    """Return the exact distinct count of assemblies per costing mode, excluding those with a null key column."""
    lines_by_mode = read_declared(spark, location, "pri").groupBy("pri_newcostchk")
    return lines_by_mode.agg(
        *aliased_columns(assemblies=f"count(DISTINCT {comma_separated(ASSEMBLY_KEY)})")
    )


def unfinished_lines_per_assembly(spark: SparkSession, location: str) -> DataFrame:
    """Count lines with no assembly cost and lines still flagged as changed, per additive assembly."""
    counts = aliased_columns(
        uncosted_lines="count_if(pri_clcost IS NULL)",
        flagged_lines="count_if(pri_costflag = 'Y')",
    )
    return (
        read_declared(spark, location, "pri")
        .filter(IS_ADDITIVE)
        .groupBy(*ASSEMBLY_KEY)
        .agg(*counts)
    )


def category_mean_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's mean unit price: total cost divided by total quantity."""
    mean_price = money.quotient("sum(pri_cost)", "sum(pri_perqty)")
    return (
        read_declared(spark, location, "pri")
        .groupBy("pri_firstname")
        .agg(*aliased_columns(mean_price=mean_price))
    )


def additive_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct candidate master prices for each additive assembly, including null."""
    return reconcile.get_candidate_prices(read_declared(spark, location, "pri")).drop(
        "pri_rows"
    )


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate lines within a sheet, which are counted more than once in its total."""
    sheet_lines = read_declared(spark, location, "pri").filter(all_not_null(SHEET_KEY))
    grouped_lines = sheet_lines.groupBy(
        *SHEET_KEY, "pri_part", "pri_tbprice", "pri_perqty"
    )
    return grouped_lines.agg(
        *aliased_columns(copies="count(*)", first_nbr="min(pri_nbr)")
    ).filter("copies > 1")


def lines_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Count lines by creation date."""
    return (
        read_declared(spark, location, "pri")
        .groupBy(*aliased_columns(day="date(pri_newdate)"))
        .agg(*aliased_columns(lines="count(*)"))
    )


def lines_created_by_now(
    spark: SparkSession, location: str, now: datetime | None = None
) -> DataFrame:
    """Count lines created at or before `now` and lines future-dated by clock errors, per costing mode.

    `now` defaults to the current time in the session time zone and is included in every row as `checked_at`.
    """
    cutoff = timestamp_literal(now) if now else "localtimestamp()"
    counts = aliased_columns(
        past_lines=f"count_if(pri_newdate <= {cutoff})",
        future_lines=f"count_if(pri_newdate > {cutoff})",
    )
    return (
        read_declared(spark, location, "pri")
        .groupBy("pri_newcostchk")
        .agg(*counts, *aliased_columns(checked_at=cutoff))
    )


def price_list(spark: SparkSession, location: str) -> DataFrame:
    """Return header master prices sorted by currency (nulls first), then by price descending."""
    prices = read_declared(spark, location, "asp").select(
        "asp_currency", "asp_purprice", *ASP.key
    )
    return prices.orderBy("asp_currency", F.desc("asp_purprice"), *ASP.key)


def costliest_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the 100 highest-cost lines to help spot mistyped prices."""
    lines = read_declared(spark, location, "pri").select(
        "pri_nbr", "pri_part", "pri_cost"
    )
    return top_k(lines, 100, [F.desc("pri_cost"), "pri_nbr"])


def all_master_prices(spark: SparkSession, location: str) -> DataFrame:
    """Union the prices from both master tables."""
    return union_by_name(
        df.selectExpr(
            f"'{master.table}' AS target_table",
            *master.key_as_assembly,
            f"{master.price} AS price",
        )
        for master, df in zip(
            MASTERS.values(), read_all_declared(spark, location, *MASTERS)
        )
    )


def new_sheets(spark: SparkSession, location: str) -> DataFrame:
    """Return the sheets that are not in the baseline, using null-safe key comparison."""
    snapshots = read_all_declared(spark, location, "pri", "pri_baseline")
    current, baseline = (df.select(*SHEET_KEY).distinct() for df in snapshots)
    return current.subtract(baseline)


def defect_component(spark: SparkSession, location: str) -> DataFrame:
    """Return the defect cost of each weighted assembly, with one row per distinct rate."""
    return _get_formula_stage(spark, location, "c1")


def material_component(spark: SparkSession, location: str) -> DataFrame:
    """Return the quantity-weighted average material cost of each weighted assembly."""
    return _get_formula_stage(spark, location, "c2")


def process_component(spark: SparkSession, location: str) -> DataFrame:
    """Return the total processing cost of each weighted assembly with processing lines."""
    return _get_formula_stage(spark, location, "c3")


def braid_component(spark: SparkSession, location: str) -> DataFrame:
    """Return the total braiding cost of each weighted assembly with braiding lines."""
    return _get_formula_stage(spark, location, "c4")


def _get_formula_stage(spark: SparkSession, location: str, stage: str) -> DataFrame:
    lines = read_declared(spark, location, "pri").filter(IS_WEIGHTED)
    return weighted_checks.build_formula_stages(
        weighted.aggregate_by_assembly(lines), weighted.aggregate_by_defect_rate(lines)
    )[stage]
