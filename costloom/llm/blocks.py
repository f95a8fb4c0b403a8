"""Split arbitrarily large groups into task-sized blocks, and pair probe blocks with every block of the same key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.operators.joins import join_lookup, union_by_name
from costloom.sources.workspace import materialize

BLOCK_KEY = ["key", "part"]

_EXPLODE_PARTS = "explode(sequence(0L, parts - 1))"


@dataclass(frozen=True)
class Blocks:
    """Block assignments: `entries` maps each `member` to a `key` and `part`; `split_keys` lists multi-part keys."""

    entries: DataFrame
    split_keys: DataFrame

    @property
    def rows(self) -> DataFrame:
        """One row per block, with its sorted `members`."""
        return self.entries.groupBy(*BLOCK_KEY).agg(_collect_sorted("member"))

    def addressed(self, probe_df: DataFrame) -> DataFrame:
        """Replicate each probe block for every block of its key, as `key`, `part`, `visiting_part` and `visitors`."""
        return _with_part_counts(probe_df, self.split_keys).selectExpr(
            "key",
            f"{_EXPLODE_PARTS} AS part",
            "part AS visiting_part",
            "members AS visitors",
        )

    def visited_by(self, probe_blocks: "Blocks") -> DataFrame:
        """Return `visitors` (the probe side) and `members` (this side) for each pair of blocks that share a key.

        Both sides are replicated and grouped by block pair in a single shuffle. Each pair is its own bounded group,
        so a key that is skewed on either side spreads over many tasks, and neither side is ever broadcast.
        """
        base_df = _with_part_counts(self.entries, probe_blocks.split_keys).selectExpr(
            *BLOCK_KEY, f"{_EXPLODE_PARTS} AS visiting_part", "member"
        )
        probe_df = _with_part_counts(probe_blocks.entries, self.split_keys).selectExpr(
            "key",
            f"{_EXPLODE_PARTS} AS part",
            "part AS visiting_part",
            "member AS visitor",
        )
        block_pairs = (
            union_by_name([base_df, probe_df])
            .groupBy(*BLOCK_KEY, "visiting_part")
            .agg(_collect_sorted("visitor"), _collect_sorted("member"))
        )
        return block_pairs.filter("size(visitors) > 0 AND size(members) > 0").select(
            "visitors", "members"
        )


def split_into_blocks(df: DataFrame, block_rows: int) -> Blocks:
    """Partition each `key` by a hash of `id` into blocks of up to about `block_rows` members.

    No rows are dropped. Each member is a struct of all columns except the key; `id` is unique within a key.
    """
    oversized_keys = df.groupBy("key").count().filter(F.col("count") > block_rows)
    split_keys = materialize(
        oversized_keys.select("key", F.ceil(F.col("count") / block_rows).alias("parts"))
    ).rows
    member = F.struct(
        "id", *(column for column in df.columns if column not in ("key", "id"))
    )
    part = F.pmod(F.xxhash64("id"), "parts")
    return Blocks(
        _with_part_counts(df, split_keys).select(
            "key", part.alias("part"), member.alias("member")
        ),
        split_keys,
    )


def _collect_sorted(column: str) -> Column:
    return F.sort_array(F.collect_list(column)).alias(f"{column}s")


def _with_part_counts(df: DataFrame, split_keys: DataFrame) -> DataFrame:
    return join_lookup(df, split_keys, ["key"]).fillna({"parts": 1})
