"""Helpers for reading corpus tables and collecting bounded samples for model training."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SAMPLING_BUCKETS = 2**62


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(location).rstrip('/')}/{name}.parquet")


def collect_sample(
    df: DataFrame,
    max_rows: int,
    keys: Sequence[str],
    *columns: Column | str,
    apart: bool = False,
) -> pa.Table:
    """Collect `columns` for a uniform sample of at most `max_rows` rows.

    Rows are sampled by a hash of `keys`, so the result is independent of partitioning. They are prefiltered so
    that the tasks emit about twice `max_rows` in total, regardless of the task count. If `apart` is set, the
    prefiltered rows are shuffled so that `columns` are computed in a separate stage from `df`.
    """
    bucket = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(_SAMPLING_BUCKETS))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    filtered_df = df.filter(bucket < int(fraction * _SAMPLING_BUCKETS))
    sampled_df = (filtered_df.hint("rebalance") if apart else filtered_df).select(
        bucket.alias("_lot"), *columns
    )
    return sampled_df.orderBy("_lot").limit(max_rows).toArrow().drop_columns("_lot")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
