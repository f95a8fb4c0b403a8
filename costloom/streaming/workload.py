"""Live monitors over the workload samples: waits, bad plans and idle blockers.

Samples are accepted however late they arrive, so Spark-managed state could never be evicted. The monitors
instead store their samples in a live table clustered by hour, and rerun the batch operator on only the
ten-minute slots and servers affected by each micro-batch.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.functions.times import time_bucket_index
from costloom.functions.workload import (
    COST_DATABASE,
    MAX_GAP_SECONDS,
    SAMPLE_KEY,
    SESSION_SAMPLE_KEY,
    SESSION_KEY,
)
from costloom.operators import activity, blocking, executions
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.updates import delete_matched
from costloom.session import run_concurrently
from costloom.sources.store import Draft
from costloom.sources.workspace import WrittenTable, materialize
from costloom.streaming.feed import Feed
from costloom.streaming.live import LiveTable

WAIT_WINDOWS = LiveTable(
    "wait_windows",
    ("server_id", "window_start"),
    """server_id bigint, window_start timestamp_ntz, samples bigint, locked bigint, slow_log bigint,
       slow_disk bigint, max_wait_ms bigint""",
)
BAD_PLAN_ALERTS = LiveTable(
    "bad_plan_alerts",
    (*SESSION_KEY, "first_ts"),
    """server_id bigint, session_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, sql_handle string,
       samples bigint, logical_reads bigint""",
    found_by=SESSION_KEY,
)
IDLE_BLOCKERS = LiveTable(
    "idle_blockers",
    SESSION_SAMPLE_KEY,
    """server_id bigint, sample_ts timestamp_ntz, session_id bigint, login_name string,
       open_transaction_count bigint, blocked_requests bigint, max_wait_ms bigint""",
)
LIVE_TABLES = (WAIT_WINDOWS, BAD_PLAN_ALERTS, IDLE_BLOCKERS)

_SERVER_SLOT_KEY = ("server_id", "slot")
_SESSION_SLOT_KEY = (*SESSION_KEY, "slot")
_HOUR_EXPR = f"slot div {3600 // activity.WINDOW_SECONDS}"

# Takes rows with a server and a slot, and returns all samples in those slots, including the current micro-batch.
_HistoryLookup = Callable[[DataFrame], DataFrame]


def start_wait_windows(feed: Feed) -> StreamingQuery:
    """Start a query that updates `WAIT_WINDOWS` with lock, log and disk waits per server and ten-minute window."""

    def update_monitor(
        draft: Draft, batch_df: DataFrame, lookup_history: _HistoryLookup
    ) -> None:
        WAIT_WINDOWS.merge(draft, activity.wait_windows(lookup_history(batch_df)))

    requests = feed.stream("requests").select(
        *SESSION_SAMPLE_KEY, "wait_type", "blocking_session_id", "wait_time"
    )
    return _start_monitor(feed, WAIT_WINDOWS, requests, update_monitor)


def start_idle_blockers(feed: Feed, database: str = COST_DATABASE) -> StreamingQuery:
    """Start a query that updates `IDLE_BLOCKERS` from requests and sessions, which may arrive in either order."""

    def update_monitor(
        draft: Draft, batch_df: DataFrame, lookup_history: _HistoryLookup
    ) -> None:
        samples = join_lookup(
            lookup_history(batch_df),
            batch_df.select(*SAMPLE_KEY).distinct(),
            SAMPLE_KEY,
            "semi",
        )
        # Each row populates only one stream's columns, so the filter for the other stream excludes it.
        IDLE_BLOCKERS.merge(draft, blocking.idle_blockers(samples, samples, database))

    blocked = blocking.get_blocked_requests(feed.stream("requests"), database)
    idle = blocking.idle_in_transaction(feed.stream("sessions"))
    streams = [
        blocked.selectExpr(
            *SESSION_SAMPLE_KEY,
            "true AS is_request",
            "dbname",
            "blocking_session_id",
            "wait_time",
        ),
        idle.selectExpr(
            *SESSION_SAMPLE_KEY,
            "false AS is_request",
            "login_name",
            "status",
            "open_transaction_count",
        ),
    ]
    return _start_monitor(
        feed,
        IDLE_BLOCKERS,
        union_by_name(streams),
        update_monitor,
        key=(*SESSION_SAMPLE_KEY, "is_request"),
    )


def start_bad_plan_alerts(
    feed: Feed, min_samples: int = executions.MIN_STREAK
) -> StreamingQuery:
    """Start a query that updates `BAD_PLAN_ALERTS`. A late sample may extend, merge or split adjacent streaks."""

    def update_monitor(
        draft: Draft, batch_df: DataFrame, lookup_history: _HistoryLookup
    ) -> None:
        # A new sample and its successor both need evaluating, which can affect the streaks adjacent to either.
        affected_slots = materialize(
            _explode_session_slots(
                batch_df, _slot_expr("sample_ts", -1), _slot_expr("sample_ts", 2)
            )
        ).rows
        stale_alerts = materialize(
            _filter_overlapping_streaks(
                BAD_PLAN_ALERTS.find(draft.base, batch_df), affected_slots
            )
        ).rows
        # A streak extending beyond the affected slots is either one of these alerts or too short to trigger one.
        extended_slots = union_by_name(
            [
                affected_slots,
                _explode_session_slots(
                    stale_alerts, _slot_expr("first_ts"), _slot_expr("last_ts")
                ),
            ]
        )
        margin = math.ceil(min_samples * MAX_GAP_SECONDS / activity.WINDOW_SECONDS)
        required_slots = _explode_session_slots(
            extended_slots, f"slot - {margin}", f"slot + {margin}"
        )
        samples = join_lookup(
            lookup_history(required_slots), required_slots, _SESSION_SLOT_KEY, "semi"
        )
        streaks = materialize(
            _filter_overlapping_streaks(
                executions.bad_plan_streaks(samples, min_samples), affected_slots
            )
        ).rows
        deleted_keys = delete_matched(
            stale_alerts, streaks, BAD_PLAN_ALERTS.key
        ).select(*BAD_PLAN_ALERTS.key)
        BAD_PLAN_ALERTS.merge(
            draft, union_by_name([streaks, deleted_keys]), deleted="samples IS NULL"
        )

    progress_columns = (
        "sql_handle",
        "total_elapsed_time",
        "wait_type",
        "cpu_time",
        "logical_reads",
    )
    return _start_monitor(
        feed,
        BAD_PLAN_ALERTS,
        feed.stream("requests").select(*SESSION_SAMPLE_KEY, *progress_columns),
        update_monitor,
    )


def _start_monitor(
    feed: Feed,
    monitor: LiveTable,
    samples: DataFrame,
    update_monitor: Callable[[Draft, DataFrame, _HistoryLookup], None],
    key: tuple[str, ...] = SESSION_SAMPLE_KEY,
) -> StreamingQuery:
    """Start a query that updates a monitor and its history per micro-batch. Duplicate samples count once in both."""
    samples = samples.selectExpr("*", f"{_slot_expr('sample_ts')} AS slot")
    history = LiveTable(
        f"{monitor.name}_samples",
        key,
        samples.schema.toDDL(),
        _SERVER_SLOT_KEY,
        _HOUR_EXPR,
    )

    def merge_batch(draft: Draft, batch: WrittenTable) -> None:
        def lookup_history(slots: DataFrame) -> DataFrame:
            return union_by_name([batch.rows, history.find(draft.base, slots)])

        upsert_history = partial(history.merge, draft, batch.rows.distinct())
        run_concurrently(
            draft.spark,
            [
                partial(update_monitor, draft, batch.rows, lookup_history),
                upsert_history,
            ],
        )

    return feed.start(monitor.name, samples, merge_batch)


def _slot_expr(timestamp: str, offset_gaps: int = 0) -> str:
    return time_bucket_index(
        timestamp, activity.WINDOW_SECONDS, offset_gaps * MAX_GAP_SECONDS
    )


def _explode_session_slots(df: DataFrame, first_slot: str, last_slot: str) -> DataFrame:
    """Explode each row's inclusive slot range into distinct slots per session. Gaps between ranges are not filled."""
    return df.selectExpr(
        *SESSION_KEY, f"explode(sequence({first_slot}, {last_slot})) AS slot"
    ).distinct()


def _filter_overlapping_streaks(streaks: DataFrame, slots: DataFrame) -> DataFrame:
    by_slot = streaks.selectExpr(
        "*",
        f"explode(sequence({_slot_expr('first_ts')}, {_slot_expr('last_ts')})) AS slot",
    )
    return (
        join_lookup(by_slot, slots, _SESSION_SLOT_KEY, "semi").drop("slot").distinct()
    )
