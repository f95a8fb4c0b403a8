"""Tests for live tables with incremental input, out-of-order data, restarts and replayed micro-batches."""

import os
import shutil
import time
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from costloom.sources.store import TableStore
from costloom.streaming import prices, workload
from costloom.streaming.feed import Feed
from costloom.streaming.live import LiveTable
from tests.event_log import logged_tasks
from tests.support import (
    make_arrow_table,
    to_multiset,
    line,
    run_sql,
    make_request_sample,
    settings,
    get_reference_sql,
    read_stored_rows,
    write_tables,
)

MONITORS = {
    "stream_sync_alerts": (prices.start_sync_alerts, prices.SYNC_ALERTS, ["pri"]),
    "stream_sheet_totals": (prices.start_sheet_totals, prices.SHEET_TOTALS, ["pri"]),
    "stream_price_overrides": (
        prices.start_price_overrides,
        prices.PRICES,
        ["price_overrides"],
    ),
    "stream_wait_windows": (
        workload.start_wait_windows,
        workload.WAIT_WINDOWS,
        ["requests"],
    ),
    "stream_bad_plan_alerts": (
        workload.start_bad_plan_alerts,
        workload.BAD_PLAN_ALERTS,
        ["requests"],
    ),
    "stream_idle_blockers": (
        workload.start_idle_blockers,
        workload.IDLE_BLOCKERS,
        ["requests", "sessions"],
    ),
}


def open_feed(tmp_path, store, tables, static_location=None) -> Feed:
    for table in tables:
        (tmp_path / "inbox" / f"{table}.parquet").mkdir(parents=True)
    return Feed(
        str(tmp_path / "inbox"),
        store,
        files_per_delivery=1,
        static_location=static_location,
    )


def write_input_batch(feed: Feed, table: str, rows: list[dict]) -> None:
    input_dir = Path(feed.location) / f"{table}.parquet"
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(make_arrow_table(table, rows), input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)


@pytest.mark.parametrize("name", MONITORS)
def test_result_matches_reference_after_out_of_order_and_replayed_batches(
    awkward_dir, store, tmp_path, monkeypatch, name
):
    start_stream, live_table, tables = MONITORS[name]
    feed = open_feed(tmp_path, store, tables, awkward_dir)
    rows_by_table = {table: read_stored_rows(awkward_dir, table) for table in tables}
    for table in tables:
        Random(11).shuffle(rows_by_table[table])
        write_input_batch(feed, table, rows_by_table[table][0::3])
    start_stream(feed).awaitTermination()

    def publish_then_fail(*args, original_run=TableStore.run):
        original_run(*args)
        raise RuntimeError("stopped before the stream could record its progress")

    for table in tables:
        write_input_batch(feed, table, rows_by_table[table][1::3])
        write_input_batch(feed, table, rows_by_table[table][2::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "run", publish_then_fail)
        start_stream(feed).awaitTermination()
    start_stream(feed).awaitTermination()

    columns, expected = run_sql(awkward_dir, get_reference_sql(name))
    assert expected
    assert to_multiset(live_table.read(store.latest()), *columns) == expected
    assert (
        live_table.read(store.latest()).dtypes
        == live_table.read(store.version(0)).dtypes
    )


@pytest.mark.parametrize("name", MONITORS)
def test_single_row_batch_processes_small_fraction_of_store(
    spark, data_dir, store, tmp_path, name
):
    start_stream, _, tables = MONITORS[name]
    source_dir = data_dir / "sf0.1"
    feed = replace(
        open_feed(tmp_path, store, tables, str(source_dir)), files_per_delivery=10
    )
    for table in tables:
        shutil.copy(
            source_dir / f"{table}.parquet", Path(feed.location) / f"{table}.parquet"
        )
    start_stream(feed).awaitTermination()
    previous_version = store.latest()

    (key,) = pq.read_table(
        source_dir / "asp.parquet", columns=["asp_id", "asp_vendormaterialno"]
    )[:1].to_pylist()
    (sample,) = pq.read_table(
        source_dir / "requests.parquet", columns=["server_id", "sample_ts"]
    )[:1].to_pylist()
    late_rows = {
        "pri": line(
            material=key["asp_id"], assembly=key["asp_vendormaterialno"], nbr=-1
        ),
        "price_overrides": {
            **key,
            "override_id": -1,
            "new_price": 1,
            "entered_at": sample["sample_ts"],
        },
        "requests": make_request_sample(**sample, session=9999, blocking_session_id=51),
    }
    write_input_batch(feed, tables[0], [late_rows[tables[0]]])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}
    ), logged_tasks(spark, tmp_path) as tasks:
        start_stream(feed).awaitTermination()
    rows_read, rows_shuffled, rows_written = map(sum, zip(*tasks))
    rows_stored = sum(table.count for table in previous_version.tables.values())
    assert store.latest().number == previous_version.number + 1
    assert (
        rows_read < rows_stored / 4
        and rows_shuffled < rows_stored / 20
        and rows_written < rows_stored / 100
    )


def test_late_samples_merge_extend_and_split_streaks(store, tmp_path):
    feed = open_feed(tmp_path, store, ["requests"])

    def ingest_and_get_streak_lengths(minutes, **overrides):
        write_input_batch(
            feed,
            "requests",
            [make_request_sample(minute * 60, **overrides) for minute in minutes],
        )
        workload.start_bad_plan_alerts(feed).awaitTermination()
        return [
            row.samples
            for row in workload.BAD_PLAN_ALERTS.read(store.latest())
            .orderBy("first_ts")
            .collect()
        ]

    # Samples are two minutes apart and span midnight; the one at minute 1000 arrives late.
    assert ingest_and_get_streak_lengths(
        [*range(0, 1000, 2), *range(1002, 1012, 2)]
    ) == [499]
    assert ingest_and_get_streak_lengths([1000]) == [505]
    assert ingest_and_get_streak_lengths([1012]) == [506]
    assert ingest_and_get_streak_lengths([501], wait_type="WRITELOG") == [250, 256]
    assert ingest_and_get_streak_lengths([5], wait_type="WRITELOG") == [248, 256]


@pytest.mark.parametrize("files_per_delivery", [1, 10])
def test_moved_line_is_removed_from_previous_sheet_total(
    store, tmp_path, files_per_delivery
):
    baseline = [
        line(cost=2, nbr=1),
        line(cost=3, nbr=2, assembly="A2"),
        line(cost=None, nbr=3, assembly="A2"),
    ]
    feed = open_feed(
        tmp_path,
        store,
        ["pri"],
        write_tables(tmp_path / "static", pri_baseline=baseline),
    )
    write_input_batch(
        feed,
        "pri",
        [line(cost=5, nbr=1, assembly="A3"), line(cost=1, nbr=2, assembly="A4")],
    )
    write_input_batch(feed, "pri", [line(cost=7, nbr=1, assembly="A4")])
    prices.start_sheet_totals(
        replace(feed, files_per_delivery=files_per_delivery)
    ).awaitTermination()
    totals_df = prices.SHEET_TOTALS.read(store.latest())
    assert set(to_multiset(totals_df, "pri_assy", "line_count", "sheet_total")) == {
        ("A2", 1, None),
        ("A4", 2, 8),
    }


def test_stream_reads_files_from_partition_directories(store, tmp_path):
    feed = open_feed(tmp_path, store, ["pri"], write_tables(tmp_path / "static"))
    partition_dir = Path(feed.location) / "pri.parquet" / "export=7"
    partition_dir.mkdir()
    pq.write_table(
        make_arrow_table("pri", [line(cost=5)]), partition_dir / "lines.parquet"
    )
    prices.start_sheet_totals(feed).awaitTermination()
    assert list(
        to_multiset(prices.SHEET_TOTALS.read(store.latest()), "sheet_total")
    ) == [(5,)]


def test_unmatched_overrides_are_quarantined(awkward_dir, store):
    prices.start_price_overrides(Feed(awkward_dir, store)).awaitTermination()
    unmatched_sql = "SELECT DISTINCT * FROM price_overrides ANTI JOIN asp USING (asp_id, asp_vendormaterialno)"
    assert (
        to_multiset(prices.UNMATCHED_OVERRIDES.read(store.latest()))
        == run_sql(awkward_dir, unmatched_sql)[1]
    )


def test_running_stream_ingests_files_regardless_of_age(store, tmp_path):
    feed = replace(
        open_feed(tmp_path, store, ["requests"]), interval="100 milliseconds"
    )
    query = workload.start_wait_windows(feed)
    try:
        write_input_batch(feed, "requests", [make_request_sample(0)])
        query.processAllAvailable()
        pq.write_table(
            make_arrow_table("requests", [make_request_sample(60)]),
            tmp_path / "old.parquet",
        )
        os.utime(tmp_path / "old.parquet", (time.time() - 30 * 86400,) * 2)
        (Path(feed.location) / "requests.parquet" / "old.parquet").hardlink_to(
            tmp_path / "old.parquet"
        )
        time.sleep(0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    assert workload.WAIT_WINDOWS.read(store.latest()).first().samples == 2


def test_concurrent_streams_can_share_a_store(awkward_dir, store):
    names = ["stream_wait_windows", "stream_idle_blockers"]
    for query in [MONITORS[name][0](Feed(awkward_dir, store)) for name in names]:
        query.awaitTermination()
    for name in names:
        assert (
            to_multiset(MONITORS[name][1].read(store.latest()))
            == run_sql(awkward_dir, get_reference_sql(name))[1]
        )


def test_live_table_defers_compaction_until_changes_accumulate(spark, store):
    table = LiveTable("counters", ("id",), "id bigint, value bigint", found_by=("id",))
    initial_version = store.run(
        table.merge, changes=spark.range(20).selectExpr("id", "0L AS value")
    )
    expected, compacted = dict.fromkeys(range(20), 0), []
    for step in range(1, 6):
        changes_df = spark.range(step * 3, step * 3 + 4).selectExpr(
            "id", f"{step}L AS value"
        )
        version = store.run(table.merge, changes=changes_df, deleted="id % 5 = 0")
        expected = {
            key: step if step * 3 <= key < step * 3 + 4 else value
            for key, value in expected.items()
        }
        expected = {
            key: value for key, value in expected.items() if key % 5 or not value
        }
        assert sorted(to_multiset(table.read(version)).elements()) == sorted(
            expected.items()
        )
        matched_df = table.find(version, spark.range(0, 30, 5).union(spark.range(7)))
        assert dict(matched_df.collect()) == {
            key: value for key, value in expected.items() if key % 5 == 0 or key < 7
        }
        compacted.append(
            version.tables["counters"].path != initial_version.tables["counters"].path
        )
    assert compacted == [False, False, True, True, True]
