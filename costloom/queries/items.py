"""Queries for downstream item updates and their join fan-out."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import fanout
from costloom.plans import cost_update, diagnosis
from costloom.queries._trial import trial
from costloom.sources.tables import read_all_declared, read_declared


def reprice_odi(spark: SparkSession, location: str) -> DataFrame:
    """Return each item's price after the three updates, each of which skips items with conflicting costs."""
    outcomes = trial(spark, location, cost_update.reprice_items).table("item_outcomes")
    return outcomes.select("odi_nbr", "odi_price", "last_route", "ambiguous")


def fanout_summary(spark: SparkSession, location: str) -> DataFrame:
    """Compare each update's join row count with its number of distinct target items."""
    return (
        trial(spark, location, diagnosis.diagnose_fanout)
        .table("fanout_summary")
        .drop("exact_join_rows")
    )


def fanout_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 50 materials by join fan-out for each update."""
    odi, costs = read_all_declared(spark, location, "odi", "pri_aspupdate1")
    return fanout.fanout_hotspots(fanout.fanout_by_material(odi, costs), costs).drop(
        "exact_join_rows"
    )


def fanout_source_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return the 100 materials with the most duplicate-key rows in the cost view."""
    return fanout.source_conflicts(read_declared(spark, location, "pri_aspupdate1"))
