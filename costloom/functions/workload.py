"""Keys, constants and predicates for workload samples collected from the database servers."""

# A sample is a point-in-time snapshot of one server. Session ids are reused across servers and over time.
SAMPLE_KEY = ("server_id", "sample_ts")
SESSION_SAMPLE_KEY = (*SAMPLE_KEY, "session_id")
SESSION_KEY = ("server_id", "session_id")

COST_DATABASE = "Price"
COST_TABLE = "pri"

# Servers are sampled once a minute, so this tolerates one missing sample.
MAX_GAP_SECONDS = 120

# A blocking id of 0 means not blocked. Negative ids are not sessions, and a session may list itself as blocker.
IS_BLOCKED = "blocking_session_id <> 0"
WAITS_ON_SESSION = "blocking_session_id > 0 AND blocking_session_id <> session_id"

# Predicates that classify a slow request's wait by root cause.
WAIT_CAUSES = {
    "locked": f"startswith(wait_type, 'LCK_M_') AND {IS_BLOCKED}",
    "slow_log": "wait_type = 'WRITELOG'",
    "slow_disk": "startswith(wait_type, 'PAGEIOLATCH_')",
}
