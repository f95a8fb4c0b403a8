"""The end-to-end runbook: recover if needed, then run the scheduled update only if the masters are in sync."""

import logging
from typing import NamedTuple

from costloom.functions.rules import RULES, CostRules
from costloom.functions.sql import aliased_columns
from costloom.operators.joins import union_by_name
from costloom.operators.masters import MASTERS, price_changes
from costloom.operators.reconcile import sync_obstacles
from costloom.operators.repair import BATCH_SIZE
from costloom.plans import loading, nightly, recovery
from costloom.plans.runs import RunResult, ResumableRun
from costloom.plans.verification import check_sync
from costloom.sources.store import Draft, Source, TableStore, Version
from costloom.sources.workspace import WrittenTable, short_lived_tables

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    """A stage's status, its output version, and the sync check result for that version."""

    status: str
    version: Version
    sync: WrittenTable

    @classmethod
    def done(cls, version: Version) -> "_Stage":
        return cls("done", version, check_sync(version))

    @property
    def in_sync(self) -> bool:
        return not self.sync.tallies["alerts"]


def gated_cost_update(
    source: Source,
    store: TableStore,
    run_id: str,
    batch_size: int = BATCH_SIZE,
    strict: bool = False,
    rules: CostRules = RULES,
) -> RunResult:
    """Recover if the masters are out of sync, run the scheduled update only if they are in sync, then verify.

    Each stage publishes its own version, which determines whether the next stage runs, so a recovery persists
    even if the update is then blocked. `runbook_stages` reports each stage per master, and `sync_obstacles` lists
    the assemblies that remain out of sync. An interrupted run resumes at its first unfinished stage, provided the
    input has not changed.
    """
    load_run = ResumableRun(store, source, "runbook", run_id)
    load_run.require_same_input()
    if store.holds(source):
        load_run.stage("load", loading.validate_cost_tables)
    else:
        load_run.stage("load", loading.load_cost_tables, rules=rules)
    options = {
        "store": store,
        "run_id": f"runbook.{run_id}",
        "strict": strict,
        "rules": rules,
    }

    with short_lived_tables(store.spark):
        checked = _Stage.done(load_run.publish())
        if checked.in_sync:
            log.warning("the recovery is skipped: %s", recovery.ALREADY_IN_SYNC_WARNING)
            recovered = checked._replace(status="skipped")
        else:
            recovered = _Stage.done(
                recovery.recover_prices(
                    checked.version, batch_size=batch_size, **options
                ).version
            )
        if recovered.in_sync:
            updated = _Stage.done(
                nightly.scheduled_cost_update(recovered.version, **options).version
            )
        else:
            log.warning(
                "ALERT: the scheduled update is blocked; sync_obstacles says by what"
            )
            updated = recovered._replace(status="blocked")

        report_run = ResumableRun(store, updated.version, "runbook-report", run_id)
        report_run.stage(
            "report",
            _write_report,
            precheck=checked,
            recovery=recovered,
            official_update=updated,
        )
    return RunResult(report_run.publish(), updated.in_sync)


def _write_report(draft: Draft, **stages: _Stage) -> None:
    metric_dfs, previous = [], None
    for name, (status, version, sync) in stages.items():
        labels = (f"'{name}' AS stage", "target_table", f"'{status}' AS status")
        metric_dfs.append(
            sync.rows.selectExpr(
                *labels, "not_synced_rows", "missing_rows", "false AS changed"
            )
        )
        if previous and status == "done":
            changes = (
                price_changes(master, previous.table(t), version.table(t))
                for t, master in MASTERS.items()
            )
            metric_dfs.append(
                union_by_name(changes).selectExpr(*labels, "true AS changed")
            )
        previous = version
    counts = aliased_columns(
        changed_rows="count_if(changed)",
        not_synced_rows="max(not_synced_rows)",
        missing_rows="max(missing_rows)",
    )
    with draft.side_by_side() as write:
        write(
            "runbook_stages",
            union_by_name(metric_dfs)
            .groupBy("stage", "target_table", "status")
            .agg(*counts),
        )
        write(
            "sync_obstacles",
            sync_obstacles(
                draft.table("pri"), **{table: draft.table(table) for table in MASTERS}
            ),
        )
