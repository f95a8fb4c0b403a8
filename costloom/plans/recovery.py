"""Recovery after an interrupted update: recalculate without `asp`, repair `asp` in batches, then verify."""

import logging

from costloom.errors import VerificationError
from costloom.functions.rules import RULES, CostRules
from costloom.operators.masters import MASTERS
from costloom.operators.reconcile import missing_master_rows, sync_status
from costloom.operators.repair import BATCH_SIZE
from costloom.plans import cost_update, repair
from costloom.plans.runs import RunResult, ResumableRun, count_flags
from costloom.plans.verification import check_sync
from costloom.sources.store import Draft, Source, TableStore

log = logging.getLogger(__name__)

ALREADY_IN_SYNC_WARNING = (
    "both masters are in sync already, and recovering can only create new differences"
)


def recover_prices(
    source: Source,
    store: TableStore,
    run_id: str,
    batch_size: int = BATCH_SIZE,
    strict: bool = False,
    rules: CostRules = RULES,
) -> RunResult:
    """Resynchronize the additive costs and both price masters after an interrupted update.

    The scheduled update may run again only if the result is in sync. Blocking issues are listed in
    `missing_master_rows` and `repair_ambiguous`; both require manual resolution. An interrupted run resumes
    at its first unfinished stage.
    """
    run = ResumableRun(store, source, "recovery", run_id)
    run.stage("precheck", _warn_if_in_sync)
    run.stage("recalculate", cost_update.additive_recovery, strict=strict, rules=rules)
    run.stage("queue", repair.queue_repairs)
    run.stage("repair", repair.repair_batches, batch_size=batch_size)
    run.stage("verify", _record_recovery_status)
    version = run.publish()
    in_sync = version.notes["recovery"]["cleared"]
    if not in_sync:
        log.warning(
            "ALERT: the masters are still out of sync; the scheduled update is not cleared to run"
        )
    return RunResult(version, in_sync)


def _warn_if_in_sync(draft: Draft) -> None:
    if not check_sync(draft).tallies["alerts"]:
        log.warning(ALREADY_IN_SYNC_WARNING)


def _record_recovery_status(draft: Draft) -> None:
    pending_count = draft.written["repair_queue"].count
    if pending_count:
        raise VerificationError(f"{pending_count} repairs are still queued")
    pri = draft.table("pri")
    masters = {table: draft.table(table) for table in MASTERS}
    with draft.side_by_side() as write:
        write("sync_status", sync_status(pri, **masters), **count_flags("alert"))
        write("missing_master_rows", missing_master_rows(pri, **masters))
    draft.notes["recovery"] = {
        "cleared": not draft.written["sync_status"].tallies["alert"]
    }
