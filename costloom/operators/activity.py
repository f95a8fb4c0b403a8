"""Per-sample activity reports: running requests, open transactions and optimizer statistics staleness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import comma_separated, aliased_columns, quoted
from costloom.functions.text import statement_at, trimmed_length
from costloom.functions.times import time_bucket_start, to_whole_seconds
from costloom.functions.workload import (
    COST_DATABASE,
    COST_TABLE,
    IS_BLOCKED,
    SAMPLE_KEY,
    SESSION_SAMPLE_KEY,
    WAIT_CAUSES,
)
from costloom.operators.executions import (
    classify_waits,
    deduplicate_samples,
    deduplicate_samples_for_join,
)
from costloom.operators.joins import join_lookup
from costloom.operators.ranking import rank_within
from costloom.operators.timelines import join_as_of

WINDOW_SECONDS = 600

_KEY = list(SESSION_SAMPLE_KEY)
_CLIENT_COLUMNS = ("login_name", "host_name", "program_name")
_ACTIVITY_COLUMNS = (
    "command",
    "wait_type",
    "blocking_session_id",
    "total_elapsed_time",
)
_COUNTER_COLUMNS = (
    "wait_time",
    "cpu_time",
    "disk_reads",
    "disk_writes",
    "logical_reads",
)
_STATEMENT_COLUMNS = ("sql_handle", "statement_start_offset", "statement_end_offset")


def active_requests(
    requests: DataFrame,
    sessions: DataFrame,
    sql_text: DataFrame,
    database: str = COST_DATABASE,
) -> DataFrame:
    """Return the database's requests with their client and running statement, ranked per sample by elapsed time."""
    requests = requests.filter(f"dbname = {quoted(database)}")
    matched = join_lookup(
        requests, sql_text.select("sql_handle"), ["sql_handle"], "semi"
    )
    running = deduplicate_samples_for_join(
        matched, "status", *_ACTIVITY_COLUMNS, *_COUNTER_COLUMNS, *_STATEMENT_COLUMNS
    )
    running = running.join(
        deduplicate_samples_for_join(sessions, *_CLIENT_COLUMNS), _KEY
    )
    ranked = rank_within(
        running, SAMPLE_KEY, [F.desc("total_elapsed_time"), "session_id"]
    )
    batch_texts = sql_text.selectExpr(
        "*", f"{trimmed_length('batch_text')} AS batch_length"
    )
    statement = statement_at(
        "batch_text", "statement_start_offset", "statement_end_offset", "batch_length"
    )
    # Join the SQL text last to avoid shuffling it with the requests.
    return join_lookup(ranked, batch_texts, ["sql_handle"]).selectExpr(
        *_KEY,
        *_CLIENT_COLUMNS,
        "status",
        "command",
        "wait_type",
        f"{to_whole_seconds('wait_time')} AS wait_sec",
        "blocking_session_id",
        f"{to_whole_seconds('cpu_time')} AS cpu_sec",
        f"{to_whole_seconds('total_elapsed_time')} AS elapsed_sec",
        "disk_reads",
        "disk_writes",
        "logical_reads",
        f"{statement} AS running_statement",
        "rank_no",
    )


def session_transactions(
    sessions: DataFrame,
    requests: DataFrame,
    input_buffers: DataFrame,
    database: str = COST_DATABASE,
) -> DataFrame:
    """Return the sessions using the database, ranked per sample by open transaction count, then elapsed time."""
    db_sessions = _get_database_sessions(sessions, requests, database).selectExpr(
        *_KEY,
        *_CLIENT_COLUMNS,
        "status",
        "open_transaction_count",
        "command",
        "wait_type",
        "blocking_session_id",
        f"{to_whole_seconds('total_elapsed_time')} AS elapsed_sec",
    )
    order_by = [F.desc("open_transaction_count"), F.desc("elapsed_sec"), "session_id"]
    ranked = rank_within(db_sessions, SAMPLE_KEY, order_by)
    # Deduplicating on the join key lets the join reuse that shuffle, so the long command text is shuffled only once.
    with_command = ranked.join(
        input_buffers.select(*_KEY, "event_info").dropDuplicates(_KEY), _KEY, "left"
    )
    return with_command.selectExpr(
        *db_sessions.columns, "event_info AS last_command", "rank_no"
    )


def stale_statistics(
    table_stats: DataFrame, database: str = COST_DATABASE, table: str = COST_TABLE
) -> DataFrame:
    """Return a table's optimizer statistics, ranked per sample by rows modified since their last refresh."""
    stats = _filter_table_stats(table_stats, database, table).select(
        *SAMPLE_KEY,
        "stats_name",
        "last_updated",
        "table_rows",
        "rows_sampled",
        "modification_counter",
    )
    return rank_within(
        stats.distinct(), SAMPLE_KEY, [F.desc("modification_counter"), "stats_name"]
    )


def sample_health(
    requests: DataFrame, sessions: DataFrame, database: str = COST_DATABASE
) -> DataFrame:
    """Summarize active requests, blocking and open transactions for each sample with a request in the database."""
    running = requests.filter(f"dbname = {quoted(database)}")
    running = deduplicate_samples(
        running, "blocking_session_id", "total_elapsed_time", "wait_type"
    )
    request_stats = running.groupBy(*SAMPLE_KEY).agg(
        *aliased_columns(
            active_requests="count(*)",
            blocked_requests=f"count_if({IS_BLOCKED})",
            longest=_oldest_request_agg("wait_type"),
        )
    )
    open_txn_sessions = _get_database_sessions(
        sessions.filter("open_transaction_count > 0"), requests, database
    )
    return request_stats.join(
        open_txn_sessions.groupBy(*SAMPLE_KEY).count(), list(SAMPLE_KEY), "left"
    ).selectExpr(
        *SAMPLE_KEY,
        "active_requests",
        "blocked_requests",
        "longest.session_id AS longest_session_id",
        f"{to_whole_seconds('longest.total_elapsed_time')} AS longest_elapsed_sec",
        "longest.wait_type AS longest_wait_type",
        "coalesce(count, 0) AS open_transaction_sessions",
    )


def slow_update_triage(
    requests: DataFrame,
    table_stats: DataFrame,
    database: str = COST_DATABASE,
    table: str = COST_TABLE,
) -> DataFrame:
    """Return the wait class of each sample's longest-running UPDATE, with statistics staleness as of that sample."""
    is_update = f"dbname = {quoted(database)} AND command = 'UPDATE'"
    updates = classify_waits(
        requests, keep=("dbname", "command", "total_elapsed_time")
    ).filter(is_update)
    longest_updates = updates.groupBy(*SAMPLE_KEY).agg(
        *aliased_columns(longest=_oldest_request_agg("wait_class"))
    )
    stats = _filter_table_stats(table_stats, database, table)
    modifications = stats.groupBy(*SAMPLE_KEY).agg(
        *aliased_columns(changes="max(modification_counter)")
    )
    staleness = join_as_of(
        requests.filter(is_update).select(*SAMPLE_KEY).distinct(),
        modifications,
        ["server_id"],
    )
    return longest_updates.join(staleness, list(SAMPLE_KEY)).selectExpr(
        *SAMPLE_KEY,
        "longest.session_id",
        f"{to_whole_seconds('longest.total_elapsed_time')} AS elapsed_sec",
        "longest.wait_class",
        "latest.sample_ts AS stats_ts",
        "latest.changes AS max_modifications",
        "longest.wait_class = 'suspect_plan' AS refresh_advised",
    )


def wait_windows(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return sample counts by wait cause and the longest wait, per server and time window."""
    cause_counts = {
        cause: f"count_if({condition})" for cause, condition in WAIT_CAUSES.items()
    }
    return (
        deduplicate_samples(requests, "wait_type", "blocking_session_id", "wait_time")
        .groupBy(
            "server_id",
            *aliased_columns(
                window_start=time_bucket_start("sample_ts", window_seconds)
            ),
        )
        .agg(
            *aliased_columns(
                samples="count(*)", **cause_counts, max_wait_ms="max(wait_time)"
            )
        )
    )


def _get_database_sessions(
    sessions: DataFrame, requests: DataFrame, database: str
) -> DataFrame:
    """Return the sessions connected to the database or running a request in it, joined to their current request."""
    unique_sessions = deduplicate_samples_for_join(
        sessions, *_CLIENT_COLUMNS, "dbname", "status", "open_transaction_count"
    )
    unique_requests = deduplicate_samples_for_join(
        requests, "dbname AS request_dbname", *_ACTIVITY_COLUMNS
    )
    return unique_sessions.join(unique_requests, _KEY, "left").filter(
        f"{quoted(database)} IN (dbname, request_dbname)"
    )


def _filter_table_stats(table_stats: DataFrame, database: str, table: str) -> DataFrame:
    return table_stats.filter(
        f"dbname = {quoted(database)} AND table_name = {quoted(table)}"
    )


def _oldest_request_agg(*columns: str) -> str:
    """Build an aggregate selecting the longest-running request. Nulls rank last; ties go to the lowest session id."""
    return f"max(struct(total_elapsed_time, ~session_id AS reversed_id, session_id, {comma_separated(columns)}))"
