"""Session blocking analysis: direct blockers, wait chains, deadlocks and blocking episodes."""

from pyspark.sql import DataFrame

from costloom.functions.sql import (
    holds,
    comma_separated,
    aliased_columns,
    only_if,
    quoted,
)
from costloom.functions.workload import (
    COST_DATABASE,
    IS_BLOCKED,
    MAX_GAP_SECONDS,
    SAMPLE_KEY,
    SESSION_SAMPLE_KEY,
    WAITS_ON_SESSION,
)
from costloom.operators.executions import deduplicate_samples, with_predecessor
from costloom.operators.joins import join_lookup
from costloom.operators.sieves import BloomFilter
from costloom.operators.timelines import with_episode
from costloom.sources.workspace import materialize

_BLOCKER_KEY = [*SAMPLE_KEY, "blocking_session_id"]


def blocked_requests(
    requests: DataFrame,
    sessions: DataFrame,
    input_buffers: DataFrame,
    database: str = COST_DATABASE,
) -> DataFrame:
    """Return each blocked request in the database, with any available details of its blocker."""
    blocker_key_exprs = (*SAMPLE_KEY, "session_id AS blocking_session_id")
    blockers = sessions.selectExpr(
        *blocker_key_exprs,
        "login_name AS blocker_login",
        "host_name AS blocker_host",
        "program_name AS blocker_program",
        "status AS blocker_status",
        "open_transaction_count AS blocker_open_tran_count",
    )
    commands = input_buffers.selectExpr(
        *blocker_key_exprs, "event_info AS blocker_last_command"
    )
    blocked = get_blocked_requests(requests, database)
    # Few sessions are blockers, so build a lookup of their details first, then join it to the blocked requests.
    details = materialize(blocked.select(*_BLOCKER_KEY).distinct()).rows
    bloom = BloomFilter(details)
    for lookup in (blockers, commands):
        details = details.join(
            bloom.passing(lookup, _BLOCKER_KEY).dropDuplicates(_BLOCKER_KEY),
            _BLOCKER_KEY,
            "left",
        )
    return join_lookup(
        deduplicate_samples(blocked, "blocking_session_id"), details, _BLOCKER_KEY
    ).withColumnRenamed("session_id", "blocked_session_id")


def get_blocked_requests(
    requests: DataFrame, database: str = COST_DATABASE
) -> DataFrame:
    """Return the database's requests that have a blocker."""
    return requests.filter(f"dbname = {quoted(database)} AND {IS_BLOCKED}")


def idle_in_transaction(sessions: DataFrame) -> DataFrame:
    """Return sleeping sessions that have an open transaction."""
    return sessions.filter("status = 'sleeping' AND open_transaction_count > 0")


def idle_blockers(
    requests: DataFrame, sessions: DataFrame, database: str = COST_DATABASE
) -> DataFrame:
    """Return sleeping sessions that have an open transaction and are blocking requests in the database."""
    blocker_stats = (
        deduplicate_samples(
            get_blocked_requests(requests, database), "blocking_session_id", "wait_time"
        )
        .groupBy(*_BLOCKER_KEY)
        .agg(
            *aliased_columns(blocked_requests="count(*)", max_wait_ms="max(wait_time)")
        )
        .withColumnRenamed("blocking_session_id", "session_id")
    )
    idle_sessions = deduplicate_samples(
        idle_in_transaction(sessions), "login_name", "open_transaction_count"
    )
    return idle_sessions.join(blocker_stats, list(SESSION_SAMPLE_KEY))


def head_blockers(requests: DataFrame) -> DataFrame:
    """Return the sessions that block others without being blocked, and whether they are making progress."""
    blockers = (
        deduplicate_samples(requests.filter(WAITS_ON_SESSION), "blocking_session_id")
        .groupBy(*_BLOCKER_KEY)
        .agg(*aliased_columns(directly_blocked="count(*)"))
        .withColumnRenamed("blocking_session_id", "session_id")
    )
    request_states = with_predecessor(
        requests, ("logical_reads",), ("status", "blocking_session_id")
    )
    activity = """CASE WHEN has_request IS NULL THEN 'idle'
                       WHEN status = 'runnable' AND logical_reads > predecessor.logical_reads THEN 'working'
                       ELSE 'unclear' END"""
    return (
        blockers.join(
            request_states.selectExpr("*", "true AS has_request"),
            list(SESSION_SAMPLE_KEY),
            "left",
        )
        .filter(f"NOT {holds(IS_BLOCKED)}")
        .selectExpr(*SESSION_SAMPLE_KEY, "directly_blocked", f"{activity} AS activity")
    )


def blocking_episodes(
    requests: DataFrame,
    database: str = COST_DATABASE,
    gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Summarize each continuous period of blocking per server: its time range, size and most frequent blocker."""
    blocked = deduplicate_samples(
        get_blocked_requests(requests, database), "blocking_session_id", "wait_time"
    )
    episode_key = ["server_id", "episode_start"]
    dimensions = ["sample_ts", "session_id", "blocking_session_id"]
    # Grouping sets aggregate each episode by timestamp, by blocked session and by blocker in one pass.
    counts = (
        with_episode(blocked, ["server_id"], gap_seconds)
        .groupingSets(
            [[*episode_key, dimension] for dimension in dimensions],
            *episode_key,
            *dimensions,
        )
        .agg(*aliased_columns(size="count(*)", longest="max(wait_time)"))
    )
    blocked_per_sample = only_if("sample_ts IS NOT NULL", "size")
    blocker_sort_key = only_if(
        "blocking_session_id IS NOT NULL", "struct(-size, blocking_session_id)"
    )
    episode_aggs = aliased_columns(
        last_ts="max(sample_ts)",
        blocked_samples=f"sum({blocked_per_sample})",
        blocked_sessions="count(session_id)",
        peak_blocked=f"max({blocked_per_sample})",
        max_wait_ms="max(longest)",
        main_blocker=f"min({blocker_sort_key}).blocking_session_id",
    )
    return (
        counts.groupBy(*episode_key)
        .agg(*episode_aggs)
        .withColumnRenamed("episode_start", "first_ts")
    )


def trace_waits(requests: DataFrame) -> DataFrame:
    """Follow each request's wait chain until it reaches a head blocker or a cycle.

    Uses pointer jumping: each request points to a `target` `depth` hops ahead, and doubles that distance by taking
    its target's pointer. A chain of n waits takes log2(n) joins, and no sample has to fit in a single partition.

    Each request also tracks the `lowest` session id on its path, `lowest_depth` hops ahead. Seeing that id
    again proves a cycle. On return, each request is either `ended`, with the head of its chain as target, or
    `looped`, with a target on the cycle.
    """
    pointers = deduplicate_samples(
        requests.filter(WAITS_ON_SESSION), "blocking_session_id AS target"
    ).selectExpr(
        "*",
        "1L AS depth",
        "session_id AS lowest",
        "0L AS lowest_depth",
        "false AS ended",
        "false AS looped",
    )
    while True:
        checkpoint = materialize(
            _jump_pointers(_jump_pointers(pointers)),
            open="count_if(NOT ended AND NOT looped)",
        )
        pointers = checkpoint.rows
        if not checkpoint.tallies["open"]:
            return pointers


def blocking_chains(traced_waits: DataFrame) -> DataFrame:
    """Return the head blocker and chain depth of each request from `trace_waits`. Both are null if deadlocked."""
    return traced_waits.selectExpr(
        *SESSION_SAMPLE_KEY,
        f"{only_if('ended', 'target')} AS root_session_id",
        f"{only_if('ended', 'depth')} AS depth",
        "looped AS deadlocked",
    )


def deadlock_cycles(traced_waits: DataFrame) -> DataFrame:
    """Return one row per cycle from `trace_waits`: its ordered members and the number of other requests it blocks."""
    deadlocked = traced_waits.filter("looped")
    # All deadlocked requests have advanced the same number of hops, so their targets are exactly the cycle members.
    target_counts = (
        deadlocked.groupBy(*SAMPLE_KEY, "target")
        .count()
        .withColumnRenamed("target", "session_id")
    )
    # Start at the lowest id, then order the members by descending distance back to it.
    ordered_members = "sort_array(collect_list(struct(lowest_depth > 0, -lowest_depth, session_id))).session_id"
    cycle_aggs = aliased_columns(
        cycle_size="count(*)",
        members=f"array_join(cast({ordered_members} AS array<string>), '>')",
        waiting_behind="sum(count) - count(*)",
    )
    members = deadlocked.join(target_counts, list(SESSION_SAMPLE_KEY))
    return members.groupBy(
        *SAMPLE_KEY, *aliased_columns(first_session_id="lowest")
    ).agg(*cycle_aggs)


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    state_cols = [name for name in pointers.columns if name not in SESSION_SAMPLE_KEY]
    targets = pointers.selectExpr(
        *SAMPLE_KEY,
        "session_id AS target",
        f"struct({comma_separated(state_cols)}) AS onward",
    )
    return join_lookup(pointers, targets, [*SAMPLE_KEY, "target"]).selectExpr(
        *SESSION_SAMPLE_KEY,
        "coalesce(onward.target, target) AS target",
        "depth + coalesce(onward.depth, 0) AS depth",
        "least(lowest, onward.lowest) AS lowest",
        "if(onward.lowest < lowest, depth + onward.lowest_depth, lowest_depth) AS lowest_depth",
        "coalesce(onward.ended, true) AS ended",
        f"{holds('looped OR onward.looped OR onward.lowest = lowest')} AS looped",
    )
