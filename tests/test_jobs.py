"""Tests for job outputs, input validation and resuming interrupted runs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom.errors import (
    AmbiguousPricesError,
    CostloomError,
    InvalidKeysError,
    PublishConflictError,
    SchemaError,
)
from costloom.operators import fanout
from costloom.plans import (
    cost_update,
    diagnosis,
    feedback,
    loading,
    nightly,
    recovery,
    repair,
)
from costloom.plans.runs import ResumableRun
from costloom.queries.additive_sql import run_additive_steps
from costloom.queries.snapshots import BASELINE_DAY, audit_column_profile
from costloom.queries.weighted_sql import RECALCULATED_LINES
from costloom.sources.schemas import COST_TABLES, get_column_names
from costloom.sources.store import TableStore
from costloom.sources.tables import open_source
from tests.support import (
    to_multiset,
    column,
    make_df,
    header,
    inner,
    line,
    run_sql,
    make_source,
    get_reference_sql,
    write_tables,
)

UPDATED_TABLES = ("pri", "asp", "aspnum", "odi")


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


def list_store_files(store):
    return sorted(Path(store.folder.root).rglob("*"))


def collect_tables(version, table_names=UPDATED_TABLES):
    return {name: to_multiset(version.table(name)) for name in table_names}


def add_extra_columns(data_dir, tables, **extra_columns):
    """Append constant columns that no schema declares to the given tables in a directory."""
    for name in tables:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for column_name, value in extra_columns.items():
            table = table.append_column(
                column_name, pa.array([value] * table.num_rows, pa.string())
            )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return data_dir


def make_stale_database(spark, **tables):
    """Build a source with six valid assemblies whose costs and prices are all stale."""
    assemblies = "ABCDEF"
    default_tables = {
        "pri": [
            line(price=n + 1, assembly=name, total=9)
            for n, name in enumerate(assemblies)
            for _ in range(n + 1)
        ],
        "asp": [header(0.5, assembly=name) for name in assemblies],
        "aspnum": [inner(0.5, assembly=name) for name in assemblies],
    }
    return make_source(spark, **{**default_tables, **tables})


@pytest.fixture(scope="module")
def unbroken(spark, small_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("unbroken")))
    return nightly.scheduled_cost_update(
        open_source(spark, small_dir), store, "night-1"
    )


def test_reload_overwrites_snapshot(spark, small_dir, store):
    source = open_source(spark, small_dir)
    store.run(loading.load_cost_tables, source)
    assert collect_tables(
        store.run(loading.load_cost_tables, source), COST_TABLES
    ) == collect_tables(source, COST_TABLES)


@pytest.mark.parametrize(
    "tables",
    [
        {"pri": [line(nbr=1), line(nbr=1)]},
        {"asp": [header(1, None)]},
        {"aspnum": [inner(1), inner(2)]},
        {"odi": [{}]},
    ],
    ids=lambda tables: next(iter(tables)),
)
def test_invalid_keys_are_rejected_before_any_write(spark, store, tables):
    with pytest.raises(InvalidKeysError) as exc_info:
        store.run(loading.load_cost_tables, make_source(spark, **tables))
    assert exc_info.value.rows.first().table_name in tables
    with pytest.raises(InvalidKeysError):
        nightly.scheduled_cost_update(make_source(spark, **tables), store, "night-1")
    assert not list_store_files(store)


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        pytest.param(
            cost_update.additive_recovery,
            [line(total=1), line(total=2)],
            id="stored prices",
        ),
        pytest.param(
            cost_update.additive_update,
            [line(), line(um="Feet")],
            id="prices made by the rollup",
        ),
        pytest.param(
            repair.apply_repair, [line(total=1), line(total=None)], id="repair"
        ),
        pytest.param(
            cost_update.weighted_update,
            [line(mode="Y1", total=n) for n in (1, 2)],
            id="weighted prices",
        ),
        pytest.param(
            cost_update.weighted_update,
            [
                line(mode="Y1"),
                line("不良率", 0.1, mode="Y1"),
                line("不良率", 0.2, mode="Y1"),
            ],
            id="weighted rates",
        ),
    ],
)
def test_strict_job_fails_on_ambiguous_prices_without_writing(spark, store, job, lines):
    with pytest.raises(AmbiguousPricesError) as exc_info:
        store.run(
            job,
            make_source(spark, pri=lines, asp=[header(5)], aspnum=[inner(5)]),
            strict=True,
        )
    assert exc_info.value.rows.first().pri_customerid == "M1"
    assert not list_store_files(store)


def test_additive_recovery_converges_without_modifying_asp(spark, store):
    version = store.run(
        cost_update.additive_recovery, make_stale_database(spark), strict=True
    )
    assert "asp" not in version.tables
    assert column(version.table("remaining_work"), "rows_count", order="item") == [
        0,
        0,
        0,
        0,
    ]
    assert ("M1", "B", 4, "4.000000", "臺幣") in to_multiset(version.table("aspnum"))
    steps = version.table("additive_run_log").orderBy("step_name").collect()
    assert [step.affected_rows for step in steps] == [21, 0, 0, 18, 6]
    assert [step.timed_with for step in steps] == ["step1_pri_cost"] * 4 + [
        "step6_aspnum"
    ]
    assert [step.elapsed_sec > 0 for step in steps] == [True, False, False, False, True]
    assert (
        sum(step.elapsed_sec for step in steps)
        < (steps[0].ended_at - steps[0].started_at).total_seconds()
    )


def test_ambiguous_assemblies_are_reported_and_not_synced(spark, store):
    lines = [
        line(total=1),
        line(total=2),
        line(assembly="A2"),
        line(assembly="A2", um="Feet"),
    ]
    asp = [header(5), header(5, assembly="A2")]
    version = store.run(
        cost_update.additive_update, make_source(spark, pri=lines, asp=asp)
    )
    assert to_multiset(version.table("ambiguous_before"), "pri_assy") == {("A1",): 1}
    assert to_multiset(version.table("ambiguous_after"), "pri_assy") == {("A2",): 1}
    assert column(
        version.table("asp"), "asp_purprice", order="asp_vendormaterialno"
    ) == [2, 5]


def test_nightly_run_resumed_at_each_stage_matches_uninterrupted_run(
    spark, small_dir, store, unbroken, monkeypatch
):
    stages = [
        (nightly, "validate_cost_tables"),
        (cost_update, "weighted_update"),
        (cost_update, "additive_update"),
        (cost_update, "reprice_items"),
        (ResumableRun, "publish"),
    ]
    for completed_stage, failing_stage in zip(stages, stages[1:]):
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(*failing_stage, stop)
            nightly.scheduled_cost_update(
                open_source(spark, small_dir), store, "night-1"
            )
        assert store.latest().number == 0
        monkeypatch.setattr(
            *completed_stage, lambda *_, **__: pytest.fail("a finished stage ran again")
        )
    outcome = nightly.scheduled_cost_update(
        open_source(spark, small_dir), store, "night-1"
    )
    table_names = (*UPDATED_TABLES, "price_changes")
    assert collect_tables(outcome.version, table_names) == collect_tables(
        unbroken.version, table_names
    )


def test_rerunning_completed_run_id_is_noop_but_alerts_again(
    spark, small_dir, unbroken, caplog
):
    store = unbroken.version.store
    store.run(repair.queue_repairs)
    files_before = list_store_files(store)
    outcome = nightly.scheduled_cost_update(
        open_source(spark, small_dir), store, "night-1"
    )
    assert (outcome.version.number, outcome.in_sync, list_store_files(store)) == (
        1,
        False,
        files_before,
    )
    assert "ALERT: asp" in caplog.text


def test_nightly_run_publishes_recalculated_lines_and_repriced_items(
    small_dir, unbroken
):
    lines_sql = f"WITH weighted AS ({RECALCULATED_LINES}) SELECT {', '.join(get_column_names('pri'))} FROM ({run_additive_steps('weighted')})"
    assert (
        to_multiset(unbroken.version.table("pri")) == run_sql(small_dir, lines_sql)[1]
    )
    _, expected = run_sql(
        small_dir,
        f"SELECT odi_nbr, odi_price FROM ({get_reference_sql('reprice_odi')})",
    )
    assert (
        to_multiset(unbroken.version.table("odi"), "odi_nbr", "odi_price") == expected
    )


def test_resumed_run_does_not_overwrite_concurrent_publish(spark, store):
    store.run(loading.load_cost_tables, make_stale_database(spark))
    ResumableRun(store, store.latest(), "nightly", "night-1").stage(
        "validate", loading.validate_cost_tables
    )
    store.run(repair.apply_repair)
    with pytest.raises(PublishConflictError):
        ResumableRun(store, store.latest(), "nightly", "night-1").publish()


def test_resume_rejects_newer_export(spark, store, tmp_path):
    def make_run(*lines):
        return ResumableRun(
            store,
            open_source(spark, write_tables(tmp_path, pri=lines)),
            "nightly",
            "night-1",
        )

    make_run(line()).stage("validate", loading.validate_cost_tables)
    with pytest.raises(CostloomError, match="input has changed"):
        make_run(line(), line()).stage("weighted", cost_update.weighted_update)


def test_resume_rejects_input_rewritten_with_same_size(spark, store, tmp_path):
    export_dir = tmp_path / "export"
    parquet_path = tmp_path / "export" / "pri.parquet" / "lines.parquet"
    parquet_path.parent.mkdir(parents=True)

    def write_input(price):
        pq.write_table(
            make_df(spark, "pri", [line(price=price, nbr=1)]).toArrow(),
            parquet_path,
            compression="none",
        )
        return parquet_path.stat().st_size

    def run_stage(name):
        ResumableRun(store, open_source(spark, export_dir), "nightly", "night-1").stage(
            name, lambda draft: None
        )

    original_size = write_input(1)
    run_stage("first")
    run_stage("second")
    assert write_input(2) == original_size
    with pytest.raises(CostloomError, match="input has changed"):
        run_stage("third")


def test_resume_rejects_changed_catalog_table(spark, store):
    def run_stage(name, lines_df):
        lines_df.createOrReplaceGlobalTempView("pri")
        run = ResumableRun(
            store, open_source(spark, "catalog:global_temp"), "nightly", "night-1"
        )
        run.stage(name, lambda draft: None)

    pri = make_df(spark, "pri", [line(), line()])
    run_stage("first", pri)
    run_stage("second", pri.repartition(3))
    for changed_df in (pri.union(pri), pri.withColumn("pri_cost", pri.pri_tbprice)):
        with pytest.raises(CostloomError, match="input has changed"):
            run_stage("third", changed_df)


def test_all_jobs_preserve_undeclared_columns(spark, store, tmp_path):
    # Two of these names collide with intermediate columns, and one needs quoting.
    extra_columns = {
        "pri_modifyuser": "lin",
        "changed": "yes",
        "price": "ask",
        "a `b`.c": "odd",
    }
    tables = {
        "asp": [header(5)],
        "aspnum": [inner(5)],
        "odi": [{"odi_nbr": 1}],
        "pld": [{"pld_nbr": 1}],
    }
    lines = [
        line(price=2),
        line(price=3, mode="Y1", assembly="A2"),
        line(mode="N", assembly="A3"),
    ]
    export_dir = add_extra_columns(
        write_tables(tmp_path / "export", pri=lines, pri_baseline=lines, **tables),
        tables,
        **extra_columns,
    )
    add_extra_columns(export_dir, ["pri"], **extra_columns)
    add_extra_columns(
        export_dir, ["pri_baseline"], **{**extra_columns, "a `b`.c": "older"}
    )

    store.run(loading.load_cost_tables, open_source(spark, export_dir))
    changes_df = store.run(
        loading.merge_snapshot_changes, open_source(spark, export_dir)
    ).table("line_changes")
    assert column(changes_df, "changed_columns") == ["a `b`.c"] * 3
    store.run(repair.apply_repair)
    nightly.scheduled_cost_update(store.latest(), store, "night-1")
    store.run(cost_update.incremental_additive_update)
    store.run(cost_update.sync_additive_master, table="aspnum")
    store.run(feedback.propagate_master_prices)
    version = store.run(feedback.converge_cost_feedback)
    for name in ("pri", "pri_baseline", *tables):
        df = version.table(name)
        assert df.columns == [*get_column_names(name), *extra_columns]
        assert {row[-len(extra_columns) :] for row in df.collect()} == {
            tuple(extra_columns.values())
        }
    profile_rows = to_multiset(
        audit_column_profile(spark, store.folder.root),
        "table_name",
        "column_name",
        "min_value",
    )
    assert ("pri", "pri_modifyuser", "lin") in profile_rows


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (loading.merge_snapshot_changes, {}),
        (diagnosis.diagnose_snapshots, {"since": BASELINE_DAY}),
    ],
)
def test_snapshot_schema_mismatch_is_rejected(spark, store, tmp_path, job, options):
    export_dir = add_extra_columns(
        write_tables(tmp_path / "export", pri=[line()]), ["pri"], pri_modifyuser="lin"
    )
    with pytest.raises(SchemaError, match="pri_modifyuser"):
        store.run(job, open_source(spark, export_dir), **options)


def test_reports_lines_with_zero_quantity_divisor(spark, store, caplog):
    lines = [
        line("箱才", quantity=0, nbr=1),
        line("箱才", nbr=2),
        line("箱才", quantity=0, mode="Y1"),
        line(quantity=0),
    ]
    version = store.run(diagnosis.report_zero_quantities, make_source(spark, pri=lines))
    assert column(version.table("zero_quantity_lines"), "pri_nbr") == [1]
    assert "quantity of zero" in caplog.text


def test_fanout_reports_exact_count_on_bigint_overflow(
    spark, store, monkeypatch, caplog
):
    def inflate_fanout(odi, costs, original_fanout=fanout.fanout_by_material):
        return original_fanout(odi, costs).selectExpr(
            "* EXCEPT (pairs)", f"pairs * {10**20 + 1}BD AS pairs"
        )

    monkeypatch.setattr(fanout, "fanout_by_material", inflate_fanout)
    odi = [{"odi_nbr": 1, "odi_customerid": "M1", "odi_customer": "C1", "odi_price": 1}]
    costs = [{"pri_customerid": "M1", "pri_pricost": 2}]
    version = store.run(
        diagnosis.diagnose_fanout, make_source(spark, odi=odi, pri_aspupdate1=costs)
    )
    for report in ("fanout_summary", "fanout_hotspots"):
        assert (None, 10**20 + 1) in to_multiset(
            version.table(report), "join_rows", "exact_join_rows"
        )
    assert "read exact_join_rows" in caplog.text


def test_run_id_with_path_traversal_is_rejected(spark, store):
    with pytest.raises(CostloomError, match="run id"):
        nightly.scheduled_cost_update(make_stale_database(spark), store, "../elsewhere")


def test_resumed_recovery_skips_recalculation_and_ends_in_sync(
    spark, store, monkeypatch
):
    source = make_stale_database(spark)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(repair, "repair_batches", stop)
        recovery.recover_prices(source, store, "incident-1")
    monkeypatch.setattr(cost_update, "additive_recovery", stop)
    outcome = recovery.recover_prices(source, store, "incident-1", batch_size=4)
    assert outcome.in_sync
    assert column(
        outcome.version.table("asp"), "asp_purprice", order="asp_vendormaterialno"
    ) == [1, 4, 9, 16, 25, 36]


def test_recovery_ends_out_of_sync_when_master_row_is_missing(spark, store):
    outcome = recovery.recover_prices(
        make_stale_database(spark, pri=[line(assembly="Z")]), store, "incident-1"
    )
    assert not outcome.in_sync
    assert set(
        to_multiset(outcome.version.table("missing_master_rows"), "target_table")
    ) == {("asp",), ("aspnum",)}


def test_repair_result_is_independent_of_batch_size_and_restarts(
    spark, small_dir, store, tmp_path
):
    unbatched_version = TableStore(spark, str(tmp_path / "at_once")).run(
        repair.apply_repair, open_source(spark, small_dir)
    )
    store.run(loading.load_cost_tables, open_source(spark, small_dir))
    queued_count = store.run(repair.queue_repairs).tables["repair_queue"].count
    for batch_size, max_batches in ((4, 2), (20, 0), (1, None)):
        reopened_store = TableStore(spark, store.folder.root)
        version = reopened_store.run(
            repair.repair_batches, batch_size=batch_size, max_batches=max_batches
        )
    assert to_multiset(version.table("asp")) == to_multiset(
        unbatched_version.table("asp")
    )
    assert version.table("repair_queue").isEmpty()
    assert column(
        version.table("repair_progress"), "updated_rows", order="batch_no"
    ) == [4, 4] + [1] * (queued_count - 8)
    assert store.run(repair.apply_repair).tables["asp"].tallies["changed"] == 0


def test_stale_repair_queue_is_rejected(spark, store):
    store.run(repair.queue_repairs, make_stale_database(spark))
    store.run(cost_update.additive_update, make_stale_database(spark))
    with pytest.raises(CostloomError, match="queue them again"):
        store.run(repair.repair_batches)


def test_manually_corrected_price_is_removed_from_queue(spark, store):
    store.run(repair.queue_repairs, make_stale_database(spark))
    corrected_rows = [
        header(9 if name == "D" else 0.5, assembly=name) for name in "ABCDEF"
    ]
    store.run(lambda draft: draft.write("asp", make_df(spark, "asp", corrected_rows)))
    queue_df = store.run(repair.repair_batches, batch_size=2, max_batches=1).table(
        "repair_queue"
    )
    assert column(queue_df, "pri_assy", order="queue_no") == ["C", "E", "F"]
    progress_df = store.run(repair.repair_batches, batch_size=2).table(
        "repair_progress"
    )
    assert column(progress_df, "updated_rows", order="batch_no") == [2, 2, 1]


def test_incremental_update_skips_unchanged_sheets(spark, store):
    current_lines = [line(price=2), line(price=3, assembly="A2")]
    source = make_source(
        spark, pri=current_lines, pri_baseline=[*current_lines, line()]
    )
    version = store.run(cost_update.incremental_additive_update, source)
    assert column(version.table("pri"), "pri_clcost") == [2, 0]
    assert version.tables["touched_sheets"].count == 1


def test_baseline_merge_is_idempotent(spark, awkward_dir, store):
    source = open_source(spark, awkward_dir)
    store.run(loading.load_cost_tables, source)
    assert to_multiset(
        store.run(loading.merge_snapshot_changes, source).table("pri_baseline")
    ) == to_multiset(source.table("pri"))
    assert store.run(loading.merge_snapshot_changes).table("line_changes").isEmpty()


@pytest.mark.parametrize(
    ("job", "options", "sections"),
    [
        (
            diagnosis.diagnose_material_cost,
            {},
            "mixed_unit_groups multi_rate_groups ambiguous_material_costs",
        ),
        (
            diagnosis.diagnose_snapshots,
            {"since": BASELINE_DAY},
            "groups_since snapshot_diff changed_group_profile",
        ),
        (diagnosis.diagnose_fanout, {}, "fanout_hotspots fanout_source_conflicts"),
        (
            diagnosis.diagnose_workload,
            {},
            "active_requests blocked_requests session_transactions stale_statistics",
        ),
    ],
)
def test_diagnosis_writes_report_sections_without_modifying_cost_tables(
    spark, awkward_dir, store, job, options, sections
):
    version = store.run(job, open_source(spark, awkward_dir), **options)
    assert not version.tables.keys() & set(COST_TABLES)
    for section in sections.split():
        assert (
            to_multiset(version.table(section).drop("exact_join_rows"))
            == run_sql(awkward_dir, get_reference_sql(section))[1]
        )
