"""Approximate and model-based queries, which have no exact SQL equivalent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import executions, reconcile, sketches
from costloom.operators.joins import union_by_name
from costloom.plans import training
from costloom.queries._trial import trial
from costloom.queries.snapshots import BASELINE_DAY
from costloom.sources.tables import read_all_declared, read_declared

WORKLOAD_CUTOFF = date(2026, 6, 22)


def approx_heavy_materials(spark: SparkSession, location: str) -> DataFrame:
    """Find materials with at least 0.5% of a table's rows, enough to cause skew or join fan-out in an update."""
    key_columns = {
        "pri": "pri_customerid",
        "odi": "odi_customerid",
        "pri_aspupdate1": "pri_customerid",
    }
    heavy_hitters = (
        sketches.find_heavy_hitters(df, key_columns[table]).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, df in zip(
            key_columns, read_all_declared(spark, location, *key_columns)
        )
    )
    return union_by_name(heavy_hitters).withColumnRenamed("value", "material")


def approx_snapshot_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return row counts and approximate distinct counts per costing mode for both snapshots."""
    current, baseline = read_all_declared(spark, location, "pri", "pri_baseline")
    return sketches.profile_snapshots({"current": current, "baseline": baseline})


def price_gap_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """How far off the unsynchronized master prices are, to tell rounding noise from damage."""
    pri, asp, aspnum = read_all_declared(spark, location, "pri", "asp", "aspnum")
    return sketches.estimate_gap_quantiles(
        reconcile.compute_price_gaps(pri, asp=asp, aspnum=aspnum)
    )


def wait_time_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily wait time percentiles per wait type, as a baseline for incident analysis."""
    return executions.wait_time_percentiles(read_declared(spark, location, "requests"))


def learn_line_category(
    spark: SparkSession, location: str, cutoff: date = BASELINE_DAY
) -> DataFrame:
    """Predict a category for each new or uncategorized cost line."""
    return trial(spark, location, training.learn_line_category, cutoff=cutoff).table(
        "category_predictions"
    )


def learn_unit_price(
    spark: SparkSession, location: str, cutoff: date = BASELINE_DAY
) -> DataFrame:
    """Predict the unit price of each new or unpriced cost line and flag likely data entry errors."""
    return trial(spark, location, training.learn_unit_price, cutoff=cutoff).table(
        "unit_price_predictions"
    )


def learn_long_runner_risk(
    spark: SparkSession, location: str, cutoff: date = WORKLOAD_CUTOFF
) -> DataFrame:
    """Return each recent request sample's probability of running five more minutes, with the actual outcome."""
    return trial(spark, location, training.learn_long_runner_risk, cutoff=cutoff).table(
        "long_runner_predictions"
    )
