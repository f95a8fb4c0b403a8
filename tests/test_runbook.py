"""Tests for the sync check that gates the scheduled update after recovery."""

from datetime import UTC, datetime

import pytest

from costloom.errors import CostloomError, OutOfSyncError
from costloom.plans import cost_update, loading, nightly, recovery, runbook
from costloom.sources.tables import open_source
from tests.support import (
    to_multiset,
    column,
    header,
    inner,
    line,
    run_sql,
    make_source,
    get_reference_sql,
    write_tables,
)


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


def get_stage_metrics(outcome, target_table="asp"):
    stages_df = (
        outcome.version.table("runbook_stages")
        .filter(f"target_table = '{target_table}'")
        .drop("target_table")
    )
    return {stage: tuple(metrics) for stage, *metrics in stages_df.collect()}


def test_recovery_is_skipped_when_masters_are_in_sync(spark, store, tmp_path, caplog):
    export_dir = write_tables(
        tmp_path / "export",
        pri=[line(price=2, total=9)],
        asp=[header(9)],
        aspnum=[inner(9)],
    )
    outcome = runbook.gated_cost_update(open_source(spark, export_dir), store, "run-1")
    assert outcome.in_sync and recovery.ALREADY_IN_SYNC_WARNING in caplog.text
    assert get_stage_metrics(outcome) == {
        "precheck": ("done", 0, 0, 0),
        "recovery": ("skipped", 0, 0, 0),
        "official_update": ("done", 1, 0, 0),
    }
    assert (
        to_multiset(outcome.version.table("runbook_stages"))
        == run_sql(export_dir, get_reference_sql("gated_cost_update"))[1]
    )


def test_recovery_unblocks_update_and_is_not_rerun_on_resume(spark, store, monkeypatch):
    lines = [line(price=2, total=9), line(mode="Y1", assembly="A2", total=4)]
    started_at = datetime.now(UTC)
    tables = {"asp": [header(1), header(1, assembly="A2")], "aspnum": [inner(9)]}
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(cost_update, "reprice_items", stop)
        runbook.gated_cost_update(
            make_source(spark, pri=lines, **tables), store, "run-1"
        )
    with pytest.raises(CostloomError, match="input has changed"):
        runbook.gated_cost_update(
            make_source(spark, pri=lines[:1], **tables), store, "run-1"
        )

    monkeypatch.setattr(loading, "load_cost_tables", stop)
    for completed_stage in ("additive_recovery", "weighted_update", "additive_update"):
        monkeypatch.setattr(cost_update, completed_stage, stop)
    outcome = runbook.gated_cost_update(
        make_source(spark, pri=lines, **tables), store, "run-1"
    )
    assert outcome.in_sync and outcome.version.table("sync_obstacles").isEmpty()
    assert get_stage_metrics(outcome) == {
        "precheck": ("done", 0, 1, 0),
        "recovery": ("done", 1, 0, 0),
        "official_update": ("done", 1, 0, 0),
    }
    (batch,) = outcome.version.table("repair_progress").collect()
    assert (batch.updated_rows, batch.remaining_candidates) == (1, 0)
    assert started_at < batch.applied_at.replace(tzinfo=UTC) < datetime.now(UTC)
    rerun_outcome = runbook.gated_cost_update(
        make_source(spark, pri=lines, **tables), store, "run-1"
    )
    assert (
        rerun_outcome.version.number == outcome.version.number == store.latest().number
    )


def test_unrecoverable_mismatches_block_update(spark, store):
    lines = [
        line(price=2),
        line(assembly="LOST"),
        line(assembly=None),
        line(price=5, mode="Y1", assembly="A3"),
    ]
    lines += [line(assembly="TWO"), line(assembly="TWO", um="Feet")]
    asp, aspnum = (
        [make_row(1), make_row(1, assembly="TWO")] for make_row in (header, inner)
    )
    store.run(
        loading.load_cost_tables, make_source(spark, pri=lines, asp=asp, aspnum=aspnum)
    )
    outcome = runbook.gated_cost_update(store.latest(), store, "run-1")
    assert not outcome.in_sync
    # Two assemblies have no master row, and the ambiguous one has two prices, neither matching the master.
    assert get_stage_metrics(outcome, "aspnum")["official_update"] == (
        "blocked",
        0,
        4,
        2,
    )
    blockers = to_multiset(
        outcome.version.table("sync_obstacles"), "pri_assy", "reason"
    )
    assert blockers == {
        ("LOST", "missing"): 2,
        (None, "null_key"): 2,
        ("TWO", "ambiguous"): 2,
    }
    assert column(outcome.version.table("pri"), "pri_cost") == [2, 1, 1, 0, 1, 1]


def test_gated_nightly_run_rejects_out_of_sync_masters(spark, store):
    source = make_source(spark, pri=[line(total=9)], asp=[header(1)], aspnum=[inner(9)])
    with pytest.raises(OutOfSyncError):
        nightly.scheduled_cost_update(source, store, "night-1", gated=True)
    assert store.latest().number == 0


@pytest.mark.parametrize(("price", "warned"), [(9, True), (1, False)])
def test_recovery_warns_before_recalculating_if_already_in_sync(
    spark, store, monkeypatch, caplog, price, warned
):
    monkeypatch.setattr(cost_update, "additive_recovery", stop)
    source = make_source(
        spark, pri=[line(total=9)], asp=[header(price)], aspnum=[inner(9)]
    )
    with pytest.raises(SimulatedFailure):
        recovery.recover_prices(source, store, "incident-1")
    assert (recovery.ALREADY_IN_SYNC_WARNING in caplog.text) == warned
