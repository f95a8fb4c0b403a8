"""Queries for cost line changes, by baseline comparison and by date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import profiling, snapshots, weighted
from costloom.plans import diagnosis, loading
from costloom.queries._trial import trial
from costloom.sources.tables import read_all_declared, read_declared, read_tables
from costloom.sources.workspace import materialize

BASELINE_DAY = date(2026, 6, 1)
INCIDENT_EVE = date(2026, 6, 30)


def snapshot_diagnosis(
    spark: SparkSession, location: str, since: date = BASELINE_DAY
) -> DataFrame:
    """Return a one-row summary of weighted data: lines dated after `since`, baseline differences and cost drift."""
    version = trial(spark, location, diagnosis.diagnose_snapshots, since=since)
    return version.table("snapshot_diagnosis").drop("exact_drift_pairs")


def snapshot_diff(spark: SparkSession, location: str) -> DataFrame:
    """Return the first 200 weighted lines that are new or changed since the baseline."""
    return snapshots.get_first_differences(
        snapshots.find_new_or_changed_lines(*_read_snapshots(spark, location))
    )


def changed_groups(spark: SparkSession, location: str) -> DataFrame:
    """Count new or changed weighted lines per assembly."""
    return snapshots.changed_assemblies(
        snapshots.find_new_or_changed_lines(*_read_snapshots(spark, location))
    )


def changed_group_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the 100 largest weighted assemblies that changed since the baseline."""
    return snapshots.profile_assemblies(_read_changed_assembly_lines(spark, location))


def incremental_material_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find lines with material cost drift, checking only weighted assemblies that changed since the baseline."""
    lines = materialize(_read_changed_assembly_lines(spark, location)).rows
    return weighted.find_material_cost_drift(lines, weighted.material_cost(lines)).drop(
        "diff"
    )


def compare_snapshot_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Compare the current and baseline profiles of the weighted lines to rule out data growth as a cause."""
    return snapshots.compare_profiles(*_read_snapshots(spark, location))


def merge_snapshot_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the inserts, updates and deletes that bring the baseline up to date."""
    return (
        trial(spark, location, loading.merge_snapshot_changes)
        .table("line_changes")
        .drop("old", "new")
    )


def cost_change_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Break down the change in each assembly's total line cost since the baseline by cause."""
    return snapshots.attribute_cost_changes(*_read_snapshots(spark, location))


def rows_since(
    spark: SparkSession, location: str, since: date = BASELINE_DAY
) -> DataFrame:
    """Count the weighted lines and assemblies dated after `since`."""
    return profiling.rows_since(read_declared(spark, location, "pri"), since)


def groups_since(
    spark: SparkSession, location: str, since: date = BASELINE_DAY
) -> DataFrame:
    """Return the 100 weighted assemblies with the most lines dated after `since`."""
    return profiling.groups_since(read_declared(spark, location, "pri"), since)


def groups_touched_on(
    spark: SparkSession, location: str, day: date = INCIDENT_EVE
) -> DataFrame:
    """Return the 100 assemblies with the most lines created, confirmed or verified on `day`."""
    return profiling.groups_touched_on(read_declared(spark, location, "pri"), day)


def mode_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Count lines per costing mode."""
    return profiling.mode_histogram(read_declared(spark, location, "pri"))


def audit_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the completeness of audit columns that could show when a change was made or by whom."""
    table_names = ("pri", "asp", "aspnum")
    return profiling.audit_column_profile(
        dict(zip(table_names, read_tables(spark, location, *table_names)))
    )


def _read_snapshots(spark: SparkSession, location: str) -> list[DataFrame]:
    return read_all_declared(spark, location, "pri", "pri_baseline")


def _read_changed_assembly_lines(spark: SparkSession, location: str) -> DataFrame:
    pri, baseline = _read_snapshots(spark, location)
    return snapshots.get_weighted_lines(
        pri,
        snapshots.changed_assemblies(
            snapshots.find_new_or_changed_lines(pri, baseline)
        ),
    )
