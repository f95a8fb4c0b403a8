"""Track requests across samples to derive counter deltas, executions and runtimes.

Samples may be delivered more than once. Duplicates are identical, and every operator deduplicates them.
"""

from pyspark.sql import DataFrame

from costloom.functions.sql import holds, aliased_columns, only_if, quoted
from costloom.functions.text import updated_table_at
from costloom.functions.workload import (
    COST_DATABASE,
    IS_BLOCKED,
    MAX_GAP_SECONDS,
    SESSION_SAMPLE_KEY,
    SESSION_KEY,
    WAIT_CAUSES,
)
from costloom.operators import sketches
from costloom.operators.joins import join_lookup
from costloom.operators.ranking import lower_median
from costloom.operators.timelines import aggregate_chains, with_previous

STARTS_EXECUTION = "predecessor IS NULL"
MIN_STREAK = 5

_PROGRESS_COLUMNS = ("sql_handle", "total_elapsed_time")
_IS_SUSPECTED_BAD_PLAN = holds(
    "wait_type IS NULL AND cpu_time > predecessor.cpu_time AND logical_reads > predecessor.logical_reads"
)


def deduplicate_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """Select the session sample key and the given columns, dropping duplicate rows."""
    return samples.selectExpr(
        *dict.fromkeys([*SESSION_SAMPLE_KEY, *columns])
    ).distinct()


def deduplicate_samples_for_join(samples: DataFrame, *columns: str) -> DataFrame:
    """Repartition by the sample key and deduplicate, so a subsequent join on that key reuses the shuffle."""
    return deduplicate_samples(samples.repartition(*SESSION_SAMPLE_KEY), *columns)


def with_predecessor(
    requests: DataFrame, counters: tuple[str, ...] = (), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Add a `predecessor` struct with the `counters` from the previous sample of the same execution, or null.

    A session's previous sample belongs to the same execution if it is within `MAX_GAP_SECONDS`, has the same
    `sql_handle` and has a lower `total_elapsed_time`. Only those two columns, the key, the `counters` and the
    `keep` columns are retained from the input.
    """
    samples = with_previous(
        deduplicate_samples(requests, *_PROGRESS_COLUMNS, *counters, *keep),
        SESSION_KEY,
        _PROGRESS_COLUMNS + counters,
        MAX_GAP_SECONDS,
    )
    is_same_execution = "sql_handle = previous.sql_handle AND total_elapsed_time > previous.total_elapsed_time"
    return samples.selectExpr(
        "* EXCEPT (previous)",
        f"{only_if(is_same_execution, 'previous')} AS predecessor",
    )


def classify_waits(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify each request's likely cause of delay and compute CPU and read deltas since the previous sample.

    A request with no wait type whose CPU time and logical reads both increase is a suspected bad plan.
    """
    predicates = {**WAIT_CAUSES, "suspect_plan": _IS_SUSPECTED_BAD_PLAN}
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{cause}'" for cause, predicate in predicates.items()
    )
    samples = with_predecessor(
        requests,
        ("cpu_time", "logical_reads"),
        ("wait_type", "blocking_session_id", *keep),
    )
    return samples.selectExpr(
        *SESSION_SAMPLE_KEY,
        "try_subtract(cpu_time, predecessor.cpu_time) AS cpu_delta",
        "try_subtract(logical_reads, predecessor.logical_reads) AS reads_delta",
        f"CASE {when_clauses} ELSE 'other' END AS wait_class",
        *keep,
    )


def request_runs(requests: DataFrame) -> DataFrame:
    """Aggregate request samples into one row per execution."""
    aggregations = {
        "last_ts": ("max", "sample_ts"),
        "samples": ("sum", "1"),
        "blocked_samples": ("sum", f"if({IS_BLOCKED}, 1, 0)"),
        "elapsed_ms": ("max", "total_elapsed_time"),
        "logical_reads": ("max", "logical_reads"),
    }
    samples = with_predecessor(requests, keep=("blocking_session_id", "logical_reads"))
    return aggregate_chains(
        samples, SESSION_KEY, STARTS_EXECUTION, aggregations, ["sql_handle"]
    ).selectExpr(
        *SESSION_KEY,
        "chain_start AS first_ts",
        "last_ts",
        "sql_handle",
        "samples",
        "blocked_samples",
        "elapsed_ms",
        "logical_reads",
    )


def runtime_regressions(
    runs: DataFrame, min_elapsed_ms: int = 600_000, median_multiplier: int = 10
) -> DataFrame:
    """Return the `request_runs` rows that are slow both in absolute terms and relative to their batch's median."""
    median_runtimes = lower_median(runs, ["sql_handle"], "elapsed_ms", "usual_ms")
    return (
        join_lookup(
            runs.filter(f"elapsed_ms >= {min_elapsed_ms}"),
            median_runtimes,
            ["sql_handle"],
            "inner",
        )
        .filter(f"elapsed_ms div {median_multiplier} >= usual_ms")
        .selectExpr(
            *SESSION_KEY,
            "first_ts",
            "sql_handle",
            "elapsed_ms",
            "usual_ms",
            "blocked_samples > 0 AS ever_blocked",
        )
    )


def bad_plan_streaks(requests: DataFrame, min_samples: int = MIN_STREAK) -> DataFrame:
    """Find streaks of at least `min_samples` consecutive samples of one execution with a suspected bad plan."""
    # Each chain is a streak plus the preceding non-suspect row. Logical reads only increase within a streak.
    aggregations = {
        "first_ts": ("min", only_if("suspect", "sample_ts")),
        "last_ts": ("max", "sample_ts"),
        "samples": ("sum", "int(suspect)"),
        "logical_reads": ("max", "logical_reads"),
    }
    samples = with_predecessor(requests, ("cpu_time", "logical_reads"), ("wait_type",))
    return (
        aggregate_chains(
            samples.selectExpr("*", f"{_IS_SUSPECTED_BAD_PLAN} AS suspect"),
            SESSION_KEY,
            "NOT suspect",
            aggregations,
            ["sql_handle"],
        )
        .filter(f"samples >= {min_samples}")
        .selectExpr(
            *SESSION_KEY,
            "first_ts",
            "last_ts",
            "sql_handle",
            "samples",
            "logical_reads",
        )
    )


def statement_read_hotspots(
    requests: DataFrame, sql_text: DataFrame, database: str = COST_DATABASE
) -> DataFrame:
    """Aggregate sample counts and logical reads of UPDATE statements per server and target table."""
    statement_key = ["sql_handle", "statement_start_offset"]
    aggregations = aliased_columns(
        samples="count(*)",
        added_reads="sum(greatest(logical_reads * 1BD - predecessor.logical_reads, 0))",
        peak_reads="max(logical_reads)",
    )
    samples = with_predecessor(
        requests, ("logical_reads",), ("dbname", "statement_start_offset")
    )
    # Aggregate before the join so each statement's text is parsed once per server, not once per sample.
    statements = (
        samples.filter(f"dbname = {quoted(database)}")
        .groupBy("server_id", *statement_key)
        .agg(*aggregations)
    )
    updated_table = updated_table_at("batch_text", "statement_start_offset")
    total_added_reads = "try_cast(sum(added_reads) AS bigint)"
    return (
        join_lookup(statements, sql_text, ["sql_handle"], "inner")
        .groupBy("server_id", *aliased_columns(updated_table=updated_table))
        .agg(
            *aliased_columns(
                samples="sum(samples)",
                added_reads=total_added_reads,
                peak_reads="max(peak_reads)",
            )
        )
        .filter("updated_table IS NOT NULL")
    )


def wait_time_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate wait time percentiles per day and wait type."""
    waits = deduplicate_samples(
        requests.filter("wait_type IS NOT NULL"), "wait_type", "wait_time"
    )
    group_keys = ["sample_day", "wait_type"]
    quantiles = sketches.estimate_quantiles(
        waits.selectExpr("*", "date(sample_ts) AS sample_day"), group_keys, "wait_time"
    )
    quantile_columns = [f"{name} AS {name}_ms" for name in sketches.QUANTILES]
    return quantiles.selectExpr(
        *group_keys, "size AS samples", "largest AS max_ms", *quantile_columns
    )
