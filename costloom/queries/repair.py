"""Queries for planning and applying repairs to the header price master."""

from pyspark.sql import DataFrame, SparkSession

from costloom.operators import repair
from costloom.operators.joins import join_lookup
from costloom.operators.masters import ASP
from costloom.plans import recovery, runbook
from costloom.plans import repair as jobs
from costloom.queries._trial import trial, create_scratch_store
from costloom.sources.schemas import get_column_names
from costloom.sources.store import Version
from costloom.sources.tables import open_source, read_all_declared


def repair_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the queue of header prices that need repair, with the number of source lines for each."""
    return (
        trial(spark, location, jobs.queue_repairs)
        .table("repair_queue")
        .drop("queue_no")
    )


def top_repair_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the 200 pending repairs that affect the most cost lines."""
    candidates = repair.find_repair_candidates(
        *read_all_declared(spark, location, "pri", "asp")
    )
    return repair.get_top_candidates(candidates.drop("current_price"))


def plan_repair_batches(spark: SparkSession, location: str) -> DataFrame:
    """Assign each pending repair a queue position by ascending impact and a batch, with 50 repairs per batch."""
    candidates = repair.find_repair_candidates(
        *read_all_declared(spark, location, "pri", "asp")
    )
    return repair.plan_batches(candidates.drop("current_price"))


def repair_batch_impact(spark: SparkSession, location: str) -> DataFrame:
    """Count the items and cost lines that depend on each planned batch."""
    pri, asp, odi = read_all_declared(spark, location, "pri", "asp", "odi")
    return repair.compute_batch_impact(
        repair.plan_batches(repair.find_repair_candidates(pri, asp)), pri, odi
    )


def apply_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return the header master after applying all batches, with each repaired row's batch number."""
    return _with_batches(trial(spark, location, jobs.apply_repair))


def repair_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of rows repaired by each batch of 50 and the number of candidates remaining."""
    return (
        trial(spark, location, jobs.apply_repair)
        .table("repair_progress")
        .drop("run_no", "applied_at")
    )


def resume_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return repair progress over three runs: half the queue in batches of 50, then batches of 20, then of 1.

    Each run resumes using only the state published by the previous run.
    """
    version = trial(spark, location, jobs.queue_repairs)
    for batch_size, queue_divisor in ((50, 2), (20, 1), (1, 1)):
        full_batches = (
            version.tables["repair_queue"].count // queue_divisor // batch_size
        )
        version = version.store.run(
            jobs.repair_batches, batch_size=batch_size, max_batches=full_batches
        )
    return version.table("repair_progress").drop("applied_at")


def recover_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the header master after the full recovery runbook, with repaired rows flagged."""
    result = recovery.recover_prices(
        open_source(spark, location), create_scratch_store(spark), "trial"
    )
    return _with_batches(result.version).selectExpr(
        "* EXCEPT (batch_no)", "batch_no IS NOT NULL AS repaired"
    )


def gated_cost_update(spark: SparkSession, location: str) -> DataFrame:
    """Return the status and the counts of changed and out-of-sync prices for each runbook stage and master."""
    result = runbook.gated_cost_update(
        open_source(spark, location), create_scratch_store(spark), "trial"
    )
    return result.version.table("runbook_stages")


def override_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the outcome of each key's latest manual override, which commits only if all three tables then agree."""
    return trial(spark, location, jobs.override_prices).table("override_outcomes")


def _with_batches(version: Version) -> DataFrame:
    batches = ASP.keyed(version.table("repaired_prices")).select(*ASP.key, "batch_no")
    return join_lookup(
        version.table("asp").select(*get_column_names("asp")), batches, ASP.key
    )
