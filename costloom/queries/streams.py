"""Queries that stream the input files at a location into live tables and return the final results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costloom.queries._trial import create_scratch_store
from costloom.sources.schemas import get_column_names
from costloom.streaming import prices, workload
from costloom.streaming.feed import Feed
from costloom.streaming.live import LiveTable


def stream_sync_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Stream cost lines and return the assemblies that are out of sync with a price master."""
    return _run_stream_to_completion(
        spark, location, prices.start_sync_alerts, prices.SYNC_ALERTS
    )


def stream_sheet_totals(spark: SparkSession, location: str) -> DataFrame:
    """Stream line upserts on top of the baseline and return each sheet's total."""
    return _run_stream_to_completion(
        spark, location, prices.start_sheet_totals, prices.SHEET_TOTALS
    ).drop("costed_lines")


def stream_price_overrides(spark: SparkSession, location: str) -> DataFrame:
    """Stream manual price overrides and return the updated header master."""
    asp = _run_stream_to_completion(
        spark, location, prices.start_price_overrides, prices.PRICES
    )
    return asp.select(*get_column_names("asp"), "override_id")


def stream_wait_windows(spark: SparkSession, location: str) -> DataFrame:
    """Stream samples and return each server's lock, log and disk waits per ten-minute window."""
    return _run_stream_to_completion(
        spark, location, workload.start_wait_windows, workload.WAIT_WINDOWS
    )


def stream_bad_plan_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Stream samples and return the requests with sustained CPU and read activity but no waits."""
    return _run_stream_to_completion(
        spark, location, workload.start_bad_plan_alerts, workload.BAD_PLAN_ALERTS
    )


def stream_idle_blockers(spark: SparkSession, location: str) -> DataFrame:
    """Stream requests and sessions and return the sleeping sessions that block other requests."""
    return _run_stream_to_completion(
        spark, location, workload.start_idle_blockers, workload.IDLE_BLOCKERS
    )


def _run_stream_to_completion(
    spark: SparkSession,
    location: str,
    start: Callable[[Feed], StreamingQuery],
    table: LiveTable,
) -> DataFrame:
    feed = Feed(location, create_scratch_store(spark))
    start(feed).awaitTermination()
    return table.read(feed.store.latest())
