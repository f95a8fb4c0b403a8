"""Scheduled cost update: run both costing methods, reprice the items and publish the results atomically."""

from costloom.errors import OutOfSyncError
from costloom.functions.rules import RULES, CostRules
from costloom.operators.joins import union_by_name
from costloom.operators.masters import MASTERS, price_changes
from costloom.plans import cost_update
from costloom.plans.loading import validate_cost_tables
from costloom.plans.runs import RunResult, ResumableRun
from costloom.plans.verification import check_sync
from costloom.sources.store import Draft, Source, TableStore


def scheduled_cost_update(
    source: Source,
    store: TableStore,
    run_id: str,
    strict: bool = False,
    gated: bool = False,
    rules: CostRules = RULES,
) -> RunResult:
    """Update `pri`, `asp`, `aspnum` and `odi`, publish them as one version and verify that version.

    An interrupted run resumes at its first incomplete stage; rerunning a completed `run_id` makes no changes.
    With `gated`, the update fails unless both masters are already in sync with the stored costs.
    """
    run = ResumableRun(store, source, "nightly", run_id)
    run.stage("validate", validate_cost_tables)
    if gated:
        run.stage("gate", _require_in_sync)
    run.stage(
        "weighted",
        cost_update.weighted_update,
        strict=strict,
        rules=rules,
        hand_over=True,
    )
    run.stage("additive", cost_update.additive_update, strict=strict, rules=rules)
    run.stage("items", cost_update.reprice_items)
    run.stage("report", _report_price_changes)
    version = run.publish()
    return RunResult(version, not check_sync(version).tallies["alerts"])


def _require_in_sync(draft: Draft) -> None:
    if check_sync(draft.source).tallies["alerts"]:
        raise OutOfSyncError(
            "the price masters are out of sync; recover them before the update"
        )


def _report_price_changes(draft: Draft) -> None:
    changes = (
        price_changes(master, draft.source.table(name), draft.table(name))
        for name, master in MASTERS.items()
    )
    draft.write("price_changes", union_by_name(changes))
