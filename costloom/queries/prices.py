"""Queries for syncing the price masters and reconciling them with the cost lines."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import reconcile
from costloom.plans import cost_update, nightly
from costloom.plans.verification import check_sync
from costloom.queries._trial import trial, create_scratch_store
from costloom.sources.schemas import get_extras_column_name
from costloom.sources.tables import open_source, read_all_declared, read_declared


def scheduled_cost_update(spark: SparkSession, location: str) -> DataFrame:
    """The master prices that the nightly update changes."""
    result = nightly.scheduled_cost_update(
        open_source(spark, location), create_scratch_store(spark), "trial"
    )
    return result.version.table("price_changes")


def sync_asp(spark: SparkSession, location: str) -> DataFrame:
    """Return the header master after syncing the stored additive costs, with each row's outcome."""
    return _get_sync_outcomes(spark, location, "asp")


def sync_aspnum(spark: SparkSession, location: str) -> DataFrame:
    """Return the inner master after syncing the stored additive costs, with each row's outcome."""
    return _get_sync_outcomes(spark, location, "aspnum")


def ambiguous_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return additive assemblies whose lines have conflicting prices. Any conflict aborts a strict update."""
    return reconcile.find_ambiguous_prices(read_declared(spark, location, "pri"))


def sync_status(spark: SparkSession, location: str) -> DataFrame:
    """Count out-of-sync additive prices per master and log an alert if any are found."""
    return check_sync(open_source(spark, location)).rows


def price_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Return all mismatches between the stored additive costs and the header master."""
    return reconcile.price_mismatches(*read_all_declared(spark, location, "pri", "asp"))


def mismatches_after_recalculation(spark: SparkSession, location: str) -> DataFrame:
    """Return header prices that differ from the recalculated additive costs, flagging new mismatches."""
    return reconcile.find_mismatches_after_recalculation(
        *read_all_declared(spark, location, "pri", "asp")
    )


def missing_master_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return master rows that need to be created, each with a count of near matches that may be mistyped keys."""
    pri, asp, aspnum = read_all_declared(spark, location, "pri", "asp", "aspnum")
    return reconcile.missing_master_rows(pri, asp=asp, aspnum=aspnum)


def price_text_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return master rows whose price text does not match their numeric price."""
    asp, aspnum = read_all_declared(spark, location, "asp", "aspnum")
    return reconcile.audit_price_text(asp=asp, aspnum=aspnum)


def three_way_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the cost lines and both masters for every key present in any of them."""
    return reconcile.reconcile_three_way(
        *read_all_declared(spark, location, "pri", "asp", "aspnum")
    )


def price_trace(spark: SparkSession, location: str) -> DataFrame:
    """Return the prices in `pri`, `asp` and `aspnum` for every key with a manual override."""
    overrides, pri, asp, aspnum = read_all_declared(
        spark, location, "price_overrides", "pri", "asp", "aspnum"
    )
    return reconcile.trace_prices(overrides, pri, asp=asp, aspnum=aspnum)


def _get_sync_outcomes(spark: SparkSession, location: str, table: str) -> DataFrame:
    version = trial(spark, location, cost_update.sync_additive_master, table=table)
    return version.table(f"{table}_outcomes").drop(get_extras_column_name(table))
