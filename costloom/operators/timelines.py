"""Skew-resistant time series operators over each key's rows.

Partitioning a window by key alone would put a busy server's entire history in one task, so every row-level
window here is partitioned by key and time slot. Windows across slots read at most two summary rows per key
and slot, so their size is bounded by the time range rather than the data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from costloom.functions.sql import comma_separated, aliased_columns, only_if
from costloom.functions.times import time_bucket_index
from costloom.operators.joins import join_lookup, union_by_name

TIME_COLUMN = "sample_ts"
SLOT_SECONDS = 3600

_SLOT = time_bucket_index(TIME_COLUMN, SLOT_SECONDS)


def with_previous(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], lookback_seconds: int
) -> DataFrame:
    """Add `previous`, a struct of the time and `columns` of the key's preceding row, if within `lookback_seconds`.

    Each key must have at most one row per timestamp. The result also includes `time_slot` and is
    partitioned by it; the chain operators below reuse that partitioning.
    """
    # Replicate rows near the end of a slot into the next one so that lag() can see them, then drop the copies.
    slots_expr = f"explode(sequence({_SLOT}, {time_bucket_index(TIME_COLUMN, SLOT_SECONDS, lookback_seconds)})) AS time_slot"
    lag_expr = f"lag(struct({TIME_COLUMN}, {comma_separated(columns)})) OVER ({_partition_by_slot(keys)} ORDER BY {TIME_COLUMN})"
    is_within_lookback = (
        f"{TIME_COLUMN} - earlier.{TIME_COLUMN} <= INTERVAL {lookback_seconds} SECONDS"
    )
    return (
        df.selectExpr("*", slots_expr)
        .selectExpr("*", f"{lag_expr} AS earlier")
        .filter(f"time_slot = {_SLOT}")
        .selectExpr(
            "* EXCEPT (earlier)",
            f"{only_if(is_within_lookback, 'earlier')} AS previous",
        )
    )


def aggregate_chains(
    df: DataFrame,
    keys: Sequence[str],
    start_condition: str,
    aggregations: Mapping[str, tuple[str, str]],
    constant_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `with_previous` output by chain: a run of rows from one `start_condition` match until the next.

    `aggregations` maps each output column to a function (`sum`, `min` or `max`) and its input expression.
    `constant_columns` must not vary within a chain. `chain_start` is the timestamp of the chain's first row.
    """
    segments = _link_segments(
        _with_segment(df, keys, start_condition), keys, aggregations, constant_columns
    )
    final_aggs = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in aggregations.items()
    }
    return (
        segments.groupBy(*keys, "lane", "chain_start", *constant_columns)
        .agg(*aliased_columns(**final_aggs))
        .drop("lane")
    )


def with_chain_end(
    df: DataFrame, keys: Sequence[str], start_condition: str
) -> DataFrame:
    """Add `chain_end`, the last timestamp in each row's chain, as defined by `aggregate_chains`."""
    df = _with_segment(df, keys, start_condition)
    segment_keys = [*keys, "time_slot", "piece"]
    chain_ends = _link_segments(
        df, keys, {"piece_end": ("max", TIME_COLUMN)}
    ).selectExpr(
        *segment_keys,
        f"max(piece_end) OVER (PARTITION BY {comma_separated(keys)}, lane, chain_start) AS chain_end",
    )
    return join_lookup(df, chain_ends, segment_keys).drop("piece")


def join_as_of(df: DataFrame, readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `latest`, the key's last reading at or before each row's timestamp, using an unbounded as-of join.

    Each key must have at most one reading per timestamp. `latest` is a struct of its time and value columns.
    """
    value_columns = [
        name for name in readings.columns if name not in (*keys, TIME_COLUMN)
    ]
    probes = df.selectExpr("*", f"{_SLOT} AS time_slot")
    reading_struct = (
        f"struct({comma_separated([TIME_COLUMN, *value_columns])}) AS reading"
    )
    readings = readings.selectExpr(
        *keys, TIME_COLUMN, f"{_SLOT} AS time_slot", reading_struct
    )
    prior_slots_window = f"PARTITION BY {comma_separated(keys)} ORDER BY time_slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    events = union_by_name([probes, readings])
    prior_readings = (
        events.groupBy(*keys, "time_slot")
        .agg(*aliased_columns(reading="max(reading)"))
        .selectExpr(
            *keys, "time_slot", f"max(reading) OVER ({prior_slots_window}) AS carried"
        )
    )
    forward_filled = events.selectExpr(
        "*",
        f"max(reading) OVER ({_partition_by_slot(keys)} ORDER BY {TIME_COLUMN}) AS in_slot",
    )
    joined = join_lookup(
        forward_filled.filter("reading IS NULL"), prior_readings, [*keys, "time_slot"]
    )
    return joined.selectExpr(*df.columns, "coalesce(in_slot, carried) AS latest")


def with_episode(df: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Sessionize each key's rows and add `episode_start`; a gap longer than `gap_seconds` starts a new episode.

    Slots are `gap_seconds` wide, so such a gap can't occur within one and only slot summaries need comparing.
    """
    df = df.selectExpr(
        "*", f"{time_bucket_index(TIME_COLUMN, gap_seconds)} AS time_slot"
    )
    key_window = f"PARTITION BY {comma_separated(keys)} ORDER BY time_slot"
    is_same_episode = (
        f"opens - lag(closes) OVER ({key_window}) <= INTERVAL {gap_seconds} SECONDS"
    )
    episodes = (
        df.groupBy(*keys, "time_slot")
        .agg(
            *aliased_columns(opens=f"min({TIME_COLUMN})", closes=f"max({TIME_COLUMN})")
        )
        .selectExpr("*", f"if({is_same_episode}, NULL, opens) AS begins")
        .selectExpr(
            *keys, "time_slot", f"max(begins) OVER ({key_window}) AS episode_start"
        )
    )
    return join_lookup(df, episodes, [*keys, "time_slot"]).drop("time_slot")


def _partition_by_slot(keys: Sequence[str]) -> str:
    return f"PARTITION BY {comma_separated(keys)}, time_slot"


def _with_segment(
    df: DataFrame, keys: Sequence[str], start_condition: str
) -> DataFrame:
    """Number the chain segments within each slot in `piece`. Segment 0 continues a chain from an earlier slot."""
    return df.selectExpr(
        "*",
        f"count_if({start_condition}) OVER ({_partition_by_slot(keys)} ORDER BY {TIME_COLUMN}) AS piece",
    )


def _link_segments(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[str, str]],
    constant_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per segment, with its partial aggregates and the start time of its chain.

    Only segment 0 and the last segment of a slot can link to other slots, so they share one window partition
    per key, where `lane` is null. All other segments are complete chains and use their own slot as `lane`.
    """
    partial_aggs = {
        name: f"{agg_func}({value_expr})"
        for name, (agg_func, value_expr) in aggregations.items()
    }
    is_boundary_segment = f"piece IN (0, max(piece) OVER ({_partition_by_slot(keys)}))"
    link_window = f"PARTITION BY {comma_separated(keys)}, lane ORDER BY piece_start"
    return (
        df.groupBy(*keys, "time_slot", "piece", *constant_columns)
        .agg(*aliased_columns(piece_start=f"min({TIME_COLUMN})", **partial_aggs))
        .selectExpr("*", f"if({is_boundary_segment}, NULL, time_slot) AS lane")
        .selectExpr(
            "*",
            f"max({only_if('piece > 0', 'piece_start')}) OVER ({link_window}) AS chain_start",
        )
    )
