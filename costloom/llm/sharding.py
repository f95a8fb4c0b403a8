"""Split rows into contiguous shards balanced by byte size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.llm.prefix_sums import prefix_sums


def stored_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for the terminator."""
    return F.zeroifnull(F.octet_length(text_col)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Assign rows, in ascending `order`, to `num_shards` contiguous shards with equal target byte sizes.

    Adds `shard` (0-based), `slot` (consecutive and 0-based within the shard) and `byte_offset` (the total size
    of all preceding rows). `size` defaults to the `stored_size` of `text`. Each row is assigned to the shard
    containing its midpoint, so a shard deviates from its target by at most the size of the largest row. Offsets
    are derived from per-partition totals, so no single task has to process the whole table or a whole shard.

    * Texts are never split, so a text larger than a shard can leave adjacent shards empty.
    * Null keys sort first, and a null or negative size counts as 0.
    * Ties are broken by size, then by row hash. Duplicate rows each get their own slot.
    * Existing columns are preserved unless one of the three added columns replaces them. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(
        (stored_size() if size is None else size).cast("bigint"), F.lit(0)
    )
    sort_keys = {
        f"key_{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order)
    }
    sort_keys |= {"size": size, "content": F.xxhash64(F.struct("*").cast("string"))}
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    offsets_df, totals = prefix_sums(
        keyed_df, list(sort_keys), byte_offset="size", row_no="1"
    )

    doubled_midpoint = "(2BD * byte_offset + size)"
    shard_expr = f"int(least({doubled_midpoint} * {num_shards} div {2 * max(totals['byte_offset'], 1)}BD, {num_shards - 1}))"
    sharded_df = offsets_df.withColumn("shard", F.expr(shard_expr))
    # Small enough to broadcast: one row per shard.
    shard_starts = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("row_no").alias("first_row"))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("row_no") - F.col("first_row"))
        .withField("byte_offset", F.col("byte_offset"))
    )
    return (
        sharded_df.join(shard_starts, "shard").select(row.alias("row")).select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet to a new directory, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
