"""Queries for database server workload samples: activity, waits and blocking."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import activity, blocking, executions
from costloom.plans import diagnosis
from costloom.queries._trial import trial
from costloom.sources.tables import read_all_declared, read_declared
from costloom.sources.workspace import materialize


def live_update_diagnosis(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the cost database's active requests, blocked requests and open transactions per sample."""
    return trial(spark, location, diagnosis.diagnose_workload).table("sample_health")


def slow_update_triage(spark: SparkSession, location: str) -> DataFrame:
    """Check the oldest UPDATE in each sample for lock contention, slow storage or a potentially stale plan."""
    return activity.slow_update_triage(
        *read_all_declared(spark, location, "requests", "table_stats")
    )


def active_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return each request in the cost database with its client, counters and running statement."""
    return activity.active_requests(
        *read_all_declared(spark, location, "requests", "sessions", "sql_text")
    )


def blocked_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return each blocked request in the cost database with its blocking session and that session's last command."""
    return blocking.blocked_requests(
        *read_all_declared(spark, location, "requests", "sessions", "input_buffers")
    )


def session_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Rank the cost database's sessions by open transaction count."""
    return activity.session_transactions(
        *read_all_declared(spark, location, "sessions", "requests", "input_buffers")
    )


def stale_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Rank the cost table's statistics by the number of modifications since their last refresh."""
    return activity.stale_statistics(read_declared(spark, location, "table_stats"))


def classify_waits(spark: SparkSession, location: str) -> DataFrame:
    """Classify each request sample by its likely cause of delay."""
    return executions.classify_waits(read_declared(spark, location, "requests"))


def head_blockers(spark: SparkSession, location: str) -> DataFrame:
    """Find sessions that block others without being blocked, and report whether they are still making progress."""
    return blocking.head_blockers(read_declared(spark, location, "requests"))


def statement_read_hotspots(spark: SparkSession, location: str) -> DataFrame:
    """Find the UPDATE target tables that account for the most reads on each server."""
    return executions.statement_read_hotspots(
        *read_all_declared(spark, location, "requests", "sql_text")
    )


def request_runs(spark: SparkSession, location: str) -> DataFrame:
    """Group request samples into executions, with their duration, reads and time spent blocked."""
    return executions.request_runs(read_declared(spark, location, "requests"))


def runtime_regressions(spark: SparkSession, location: str) -> DataFrame:
    """Find executions that took at least ten minutes and at least ten times their batch's typical runtime."""
    return executions.runtime_regressions(
        materialize(request_runs(spark, location)).rows
    )


def blocking_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return each server's blocking episodes, with their size and main blocker."""
    return blocking.blocking_episodes(read_declared(spark, location, "requests"))


def blocking_chains(spark: SparkSession, location: str) -> DataFrame:
    """Return each waiting request with the head blocker of its blocking chain."""
    return blocking.blocking_chains(
        blocking.trace_waits(read_declared(spark, location, "requests"))
    )


def deadlock_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Return the deadlock cycles detected in the samples."""
    return blocking.deadlock_cycles(
        blocking.trace_waits(read_declared(spark, location, "requests"))
    )
