"""DuckDB SQL equivalents of the queries in `costloom.queries.workload`."""

from costloom.queries.shared_sql import rank_rows

SAMPLE_KEY = "server_id, sample_ts"
SESSION_SAMPLE_KEY = "server_id, sample_ts, session_id"
REQUESTS = "(SELECT DISTINCT * FROM requests)"
SESSIONS = "(SELECT DISTINCT * FROM sessions)"
SESSION_WINDOW = "PARTITION BY server_id, session_id ORDER BY sample_ts"

_BUFFERS = "(SELECT DISTINCT * FROM input_buffers)"
_STATISTICS = (
    "(SELECT DISTINCT * FROM table_stats WHERE dbname = 'Price' AND table_name = 'pri')"
)
_OLDEST_FIRST = "total_elapsed_time DESC NULLS LAST, session_id"

REQUEST_PROGRESS = f"""(
SELECT *,
       (sample_ts - lag(sample_ts) OVER w <= INTERVAL 120 SECONDS AND sql_handle = lag(sql_handle) OVER w
        AND total_elapsed_time > lag(total_elapsed_time) OVER w) IS TRUE AS continues,
       CASE WHEN continues THEN cpu_time - lag(cpu_time) OVER w END AS cpu_delta,
       CASE WHEN continues THEN logical_reads - lag(logical_reads) OVER w END AS reads_delta,
       CASE WHEN starts_with(wait_type, 'LCK_M_') AND blocking_session_id <> 0 THEN 'locked'
            WHEN wait_type = 'WRITELOG' THEN 'slow_log'
            WHEN starts_with(wait_type, 'PAGEIOLATCH_') THEN 'slow_disk'
            WHEN wait_type IS NULL AND cpu_delta > 0 AND reads_delta > 0 THEN 'suspect_plan'
            ELSE 'other' END AS wait_class
FROM {REQUESTS} WINDOW w AS ({SESSION_WINDOW}))"""

REQUESTS_WITH_STATEMENT = f"""(
SELECT *, least(statement_start_offset // 2, length(batch_text)) AS skipped,
       if(statement_end_offset = -1, length(rtrim(batch_text, ' ')),
          (statement_end_offset - statement_start_offset) // 2 + 1) AS wanted,
       CASE WHEN statement_start_offset >= 0 AND wanted >= 0
            THEN batch_text[skipped + 1:skipped + least(wanted, length(batch_text))] END AS running_statement
FROM {REQUESTS} JOIN sql_text USING (sql_handle))"""

# Follow each blocked request's blocking chain until it reaches a head blocker or detects a cycle.
_BLOCKING_PATHS = f"""(
WITH RECURSIVE
waits AS (SELECT {SESSION_SAMPLE_KEY}, blocking_session_id AS blocker FROM {REQUESTS} WHERE blocker > 0 AND blocker <> session_id),
walks AS (
    SELECT {SESSION_SAMPLE_KEY}, [session_id] AS walk, blocker AS ahead FROM waits
    UNION ALL
    SELECT {SAMPLE_KEY}, walks.session_id, list_append(walk, ahead), blocker
    FROM walks JOIN waits USING ({SAMPLE_KEY}) WHERE waits.session_id = ahead AND NOT list_contains(walk, ahead))
SELECT *, list_contains(walk, ahead) AS deadlocked
FROM walks QUALIFY len(walk) = max(len(walk)) OVER (PARTITION BY {SESSION_SAMPLE_KEY}))"""

LIVE_UPDATE_DIAGNOSIS = f"""
SELECT * EXCLUDE (holders), coalesce(holders, 0) AS open_transaction_sessions
FROM (SELECT {SAMPLE_KEY}, count(*) AS active_requests, count(*) FILTER (blocking_session_id <> 0) AS blocked_requests,
             first(session_id ORDER BY {_OLDEST_FIRST}) AS longest_session_id,
             max(total_elapsed_time) // 1000 AS longest_elapsed_sec,
             first(wait_type ORDER BY {_OLDEST_FIRST}) AS longest_wait_type
      FROM {REQUESTS} WHERE dbname = 'Price' GROUP BY ALL)
LEFT JOIN (SELECT {SAMPLE_KEY}, count(*) AS holders FROM {SESSIONS} own LEFT JOIN {REQUESTS} running USING ({SESSION_SAMPLE_KEY})
           WHERE open_transaction_count > 0 AND 'Price' IN (own.dbname, running.dbname)
           GROUP BY ALL) USING ({SAMPLE_KEY})
"""

SLOW_UPDATE_TRIAGE = f"""
SELECT oldest.server_id, sample_ts, session_id, total_elapsed_time // 1000 AS elapsed_sec, wait_class,
       stats_ts, max_modifications, wait_class = 'suspect_plan' AS refresh_advised
FROM (FROM {REQUEST_PROGRESS} WHERE dbname = 'Price' AND command = 'UPDATE'
      QUALIFY row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY {_OLDEST_FIRST}) = 1) oldest
ASOF LEFT JOIN (SELECT server_id, sample_ts AS stats_ts, max(modification_counter) AS max_modifications
                FROM {_STATISTICS} GROUP BY ALL) readings
    ON readings.server_id = oldest.server_id AND sample_ts >= stats_ts
"""

ACTIVE_REQUESTS = f"""
SELECT {SESSION_SAMPLE_KEY}, login_name, host_name, program_name, status, command, wait_type, wait_time // 1000 AS wait_sec,
       blocking_session_id, cpu_time // 1000 AS cpu_sec, total_elapsed_time // 1000 AS elapsed_sec,
       disk_reads, disk_writes, logical_reads, running_statement,
       row_number() OVER (PARTITION BY {SAMPLE_KEY} ORDER BY {_OLDEST_FIRST}) AS rank_no
FROM {REQUESTS_WITH_STATEMENT}
JOIN (SELECT * EXCLUDE (dbname, status) FROM {SESSIONS}) USING ({SESSION_SAMPLE_KEY})
WHERE dbname = 'Price'
"""

BLOCKED_REQUESTS = f"""
SELECT {SAMPLE_KEY}, victim AS blocked_session_id, session_id AS blocking_session_id,
       login_name AS blocker_login, host_name AS blocker_host, program_name AS blocker_program,
       status AS blocker_status, open_transaction_count AS blocker_open_tran_count,
       event_info AS blocker_last_command
FROM (SELECT {SAMPLE_KEY}, session_id AS victim, blocking_session_id AS session_id
      FROM {REQUESTS} WHERE dbname = 'Price' AND blocking_session_id <> 0)
LEFT JOIN {SESSIONS} USING ({SESSION_SAMPLE_KEY})
LEFT JOIN {_BUFFERS} USING ({SESSION_SAMPLE_KEY})
"""

SESSION_TRANSACTIONS = rank_rows(
    f"""SELECT {SESSION_SAMPLE_KEY}, login_name, host_name, program_name, own.status, open_transaction_count, command, wait_type,
               blocking_session_id, total_elapsed_time // 1000 AS elapsed_sec, event_info AS last_command
        FROM {SESSIONS} own LEFT JOIN {REQUESTS} running USING ({SESSION_SAMPLE_KEY}) LEFT JOIN {_BUFFERS} USING ({SESSION_SAMPLE_KEY})
        WHERE 'Price' IN (own.dbname, running.dbname)""",
    "open_transaction_count DESC NULLS LAST, elapsed_sec DESC NULLS LAST, session_id",
    within=SAMPLE_KEY,
)

STALE_STATISTICS = rank_rows(
    f"SELECT * EXCLUDE (dbname, table_name) FROM {_STATISTICS}",
    "modification_counter DESC NULLS LAST, stats_name",
    within=SAMPLE_KEY,
)

CLASSIFY_WAITS = f"SELECT {SESSION_SAMPLE_KEY}, cpu_delta, reads_delta, wait_class FROM {REQUEST_PROGRESS}"

HEAD_BLOCKERS = f"""
SELECT {SESSION_SAMPLE_KEY}, directly_blocked,
       CASE WHEN own.session_id IS NULL THEN 'idle' WHEN status = 'runnable' AND reads_delta > 0 THEN 'working'
            ELSE 'unclear' END AS activity
FROM (SELECT {SAMPLE_KEY}, blocking_session_id, count(*) AS directly_blocked FROM {REQUESTS}
      WHERE blocking_session_id > 0 AND blocking_session_id <> session_id GROUP BY ALL) named ({SESSION_SAMPLE_KEY})
LEFT JOIN {REQUEST_PROGRESS} own USING ({SESSION_SAMPLE_KEY})
WHERE coalesce(own.blocking_session_id, 0) = 0
"""

STATEMENT_READ_HOTSPOTS = rf"""
SELECT server_id, updated_table, count(*) AS samples,
       coalesce(sum(reads_delta) FILTER (reads_delta > 0), 0)::BIGINT AS added_reads,
       max(logical_reads) AS peak_reads
FROM (SELECT *, lower(regexp_extract(
                 batch_text[least(statement_start_offset // 2, length(batch_text)) + 1:],
                 '^[Uu][Pp][Dd][Aa][Tt][Ee][ \t-\r]+(?:[Dd][Bb][Oo]\.)?([A-Za-z0-9_]+)', 1)) AS updated_table
      FROM {REQUEST_PROGRESS} JOIN sql_text USING (sql_handle) WHERE dbname = 'Price' AND statement_start_offset >= 0)
WHERE updated_table <> '' GROUP BY ALL
"""

REQUEST_RUNS = f"""
SELECT server_id, session_id, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts, min(sql_handle) AS sql_handle,
       count(*) AS samples, count(*) FILTER (blocking_session_id <> 0) AS blocked_samples,
       max(total_elapsed_time) AS elapsed_ms, max(logical_reads) AS logical_reads
FROM (SELECT *, count(*) FILTER (NOT continues) OVER ({SESSION_WINDOW}) AS run FROM {REQUEST_PROGRESS})
GROUP BY server_id, session_id, run
"""

RUNTIME_REGRESSIONS = f"""
WITH runs AS (FROM ({REQUEST_RUNS}) WHERE elapsed_ms IS NOT NULL)
SELECT server_id, session_id, first_ts, sql_handle, elapsed_ms, usual_ms, blocked_samples > 0 AS ever_blocked
FROM runs JOIN (SELECT sql_handle, list_sort(list(elapsed_ms))[(count(*) + 1) // 2] AS usual_ms
                FROM runs GROUP BY ALL) USING (sql_handle)
WHERE elapsed_ms >= 600000 AND elapsed_ms >= 10 * usual_ms::HUGEINT
"""

BLOCKING_EPISODES = f"""
WITH marked AS (
    SELECT *, sample_ts - lag(sample_ts) OVER (PARTITION BY server_id ORDER BY sample_ts) AS pause
    FROM {REQUESTS} WHERE dbname = 'Price' AND blocking_session_id <> 0),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 120 SECONDS)
                  OVER (PARTITION BY server_id ORDER BY sample_ts) AS episode
    FROM marked),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY {SAMPLE_KEY}) AS at_once,
           count(*) OVER (PARTITION BY server_id, episode, blocking_session_id) AS victims
    FROM numbered)
SELECT server_id, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts, count(*) AS blocked_samples,
       count(DISTINCT session_id) AS blocked_sessions, max(at_once) AS peak_blocked, max(wait_time) AS max_wait_ms,
       first(blocking_session_id ORDER BY victims DESC, blocking_session_id) AS main_blocker
FROM sized GROUP BY server_id, episode
"""

BLOCKING_CHAINS = f"""
SELECT {SESSION_SAMPLE_KEY}, CASE WHEN NOT deadlocked THEN ahead END AS root_session_id,
       CASE WHEN NOT deadlocked THEN len(walk) END AS depth, deadlocked
FROM {_BLOCKING_PATHS}
"""

DEADLOCK_CYCLES = f"""
SELECT {SAMPLE_KEY}, first_session_id, len(any_value(ring)) AS cycle_size,
       array_to_string(any_value(ring) FILTER (session_id = first_session_id), '>') AS members,
       count(*) FILTER (session_id <> ahead) AS waiting_behind
FROM (SELECT *, walk[list_position(walk, ahead):] AS ring, list_min(ring) AS first_session_id
      FROM {_BLOCKING_PATHS} WHERE deadlocked)
GROUP BY ALL
"""
