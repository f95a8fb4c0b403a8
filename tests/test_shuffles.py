"""Tests for shuffle volume when no table is small enough to broadcast. All test data is synthetic."""

import pytest

from costloom.queries.catalog import QUERIES
from tests import support
from tests.event_log import logged_tasks
from tests.support import to_multiset, header, line, settings, write_tables

NUM_ROWS = 10_000


@pytest.fixture
def measured(spark, tmp_path):
    """Run a query on the given tables. Return its rows and the shuffled row count as a multiple of `NUM_ROWS`."""

    def run_query(query_name, *columns, **tables):
        export_dir = write_tables(tmp_path / "export", **tables)
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), logged_tasks(spark, tmp_path) as tasks:
            rows = to_multiset(QUERIES[query_name](spark, export_dir), *columns)
        return rows, sum(task.received for task in tasks) / NUM_ROWS

    return run_query


def test_cost_feedback_does_not_shuffle_lines_of_other_modes(measured):
    lines = [*(line(cost=1, mode="N") for _ in range(NUM_ROWS)), line("bought", 0, 2)]
    rows, shuffle_ratio = measured(
        "converge_cost_feedback", "pri_clcost", pri=lines, asp=[header(3, "bought")]
    )
    assert rows == {(NUM_ROWS + 6,): 1}
    assert shuffle_ratio < 0.1


def test_large_micro_batch_shuffles_stored_lines_once(spark, tmp_path):
    baseline = [line(cost=1, nbr=n) for n in range(NUM_ROWS)]
    export_dir = write_tables(
        tmp_path / "export", pri_baseline=baseline, pri=[*baseline, line(cost=5, nbr=0)]
    )
    # The threshold is too low to broadcast the micro-batch's ids, but high enough for the few blocks they fall in.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}), logged_tasks(
        spark, tmp_path
    ) as tasks:
        rows = to_multiset(
            QUERIES["stream_sheet_totals"](spark, export_dir),
            "line_count",
            "sheet_total",
        )
    assert rows == {(NUM_ROWS, NUM_ROWS + 4): 1}
    # Expect four shuffles: one to partition the baseline, one to count duplicate ids, and one per side of the join.
    assert sum(task.received for task in tasks) / NUM_ROWS < 4.1


def test_bom_explosion_shuffles_purchased_parts_once(measured):
    lines = [line(f"bought {n}") for n in range(NUM_ROWS)]
    lines += [line("low", 1, 2, material="top"), line("wire", 1, 3, material="low")]
    rows, shuffle_ratio = measured(
        "explode_bill_of_materials", "total_quantity", "depth", pri=lines
    )
    assert rows == {(1, 1): NUM_ROWS, (3, 1): 1, (6, 2): 1}
    assert shuffle_ratio < 1.1


def test_snapshot_merge_shuffles_unchanged_lines_only_for_comparison(measured):
    baseline = [line(nbr=n) for n in range(NUM_ROWS)]
    lines = [line(nbr=-1), line(price=2, nbr=1), *baseline[2:]]
    rows, shuffle_ratio = measured(
        "merge_snapshot_changes",
        "pri_nbr",
        "change_type",
        pri=lines,
        pri_baseline=baseline,
    )
    assert rows == {(-1, "insert"): 1, (0, "delete"): 1, (1, "update"): 1}
    assert shuffle_ratio < 2.1


def test_diagnosis_shuffles_idle_sessions_only_for_the_two_sections_that_join_them(
    measured,
):
    request = support.make_request_sample(session=1, blocking_session_id=2)
    sessions = [
        {"server_id": 1, "sample_ts": support.START, "session_id": n}
        for n in range(NUM_ROWS)
    ]
    tables = {
        "requests": [request],
        "sessions": sessions,
        "sql_text": [{"sql_handle": "batch"}],
    }
    rows, shuffle_ratio = measured(
        "live_update_diagnosis", "active_requests", "blocked_requests", **tables
    )
    assert rows == {(1, 1): 1}
    assert shuffle_ratio < 2.1


def test_near_match_join_shuffles_only_candidate_master_rows(measured):
    asp = [header(1, "m1"), *(header(1, f"other {n}") for n in range(NUM_ROWS))]
    rows, shuffle_ratio = measured(
        "missing_master_rows", "target_table", "near_matches", pri=[line()], asp=asp
    )
    assert rows == {("asp", 1): 1, ("aspnum", 0): 1}
    assert shuffle_ratio < 1.1
