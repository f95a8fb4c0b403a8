"""DuckDB SQL batch equivalents of `costloom.queries.streams`, computing the final results from the full input."""

from costloom.queries import shared_sql as shared
from costloom.queries.prices_sql import join_masters
from costloom.queries.repair_sql import LATEST_OVERRIDES
from costloom.queries.shared_sql import ASSEMBLY, HAS_ASSEMBLY_KEY, HAS_SHEET_KEY, SHEET
from costloom.queries.workload_sql import (
    SESSION_WINDOW,
    REQUEST_PROGRESS,
    REQUESTS,
    SAMPLE_KEY,
    SESSIONS,
)

STREAM_SYNC_ALERTS = f"""
SELECT target_table, {ASSEMBLY},
       CASE WHEN listed IS NULL THEN 'missing' WHEN offers > 1 THEN 'ambiguous'
            WHEN offer IS DISTINCT FROM price THEN 'different' END AS reason,
       lines AS pri_rows
FROM {join_masters(shared.summarize_candidate_prices("pri"))}
WHERE {HAS_ASSEMBLY_KEY} AND reason IS NOT NULL
"""

STREAM_SHEET_TOTALS = f"""
SELECT {SHEET}, count(*) AS line_count, sum(pri_cost)::DECIMAL(28,6) AS sheet_total
FROM (FROM pri UNION ALL FROM pri_baseline ANTI JOIN pri USING (pri_nbr))
WHERE {HAS_SHEET_KEY} GROUP BY ALL
"""

_OVERRIDDEN = "override_id IS NOT NULL AND new_price IS DISTINCT FROM asp.asp_purprice"

STREAM_PRICE_OVERRIDES = f"""
SELECT {shared.update_asp_columns(_OVERRIDDEN, "new_price", "成本恢復")}, override_id
FROM asp LEFT JOIN ({LATEST_OVERRIDES}) USING (asp_id, asp_vendormaterialno)
"""

STREAM_WAIT_WINDOWS = f"""
SELECT server_id, time_bucket(INTERVAL 10 MINUTES, sample_ts) AS window_start, count(*) AS samples,
       count(*) FILTER (wait_class = 'locked') AS locked,
       count(*) FILTER (wait_class = 'slow_log') AS slow_log,
       count(*) FILTER (wait_class = 'slow_disk') AS slow_disk,
       max(wait_time) AS max_wait_ms
FROM {REQUEST_PROGRESS} GROUP BY ALL
"""

STREAM_BAD_PLAN_ALERTS = f"""
SELECT server_id, session_id, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts, min(sql_handle) AS sql_handle,
       count(*) AS samples, arg_max(logical_reads, sample_ts) AS logical_reads
FROM (SELECT *, count(*) FILTER (wait_class <> 'suspect_plan') OVER ({SESSION_WINDOW}) AS streak FROM {REQUEST_PROGRESS})
WHERE wait_class = 'suspect_plan'
GROUP BY server_id, session_id, streak HAVING samples >= 5
"""

STREAM_IDLE_BLOCKERS = f"""
SELECT {SAMPLE_KEY}, idle.session_id, login_name, open_transaction_count,
       count(*) AS blocked_requests, max(wait_time) AS max_wait_ms
FROM {SESSIONS} idle JOIN {REQUESTS} waiting USING ({SAMPLE_KEY})
WHERE idle.session_id = blocking_session_id AND blocking_session_id <> 0 AND waiting.dbname = 'Price'
  AND idle.status = 'sleeping' AND open_transaction_count > 0
GROUP BY ALL
"""
