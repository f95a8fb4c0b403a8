"""Keyed tables that support frequent small upserts, deletes and lookups without full scans or rewrites."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from costloom.functions.sql import column_map, comma_separated
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.updates import delete_matched
from costloom.sources.files import Folder
from costloom.sources.store import Draft, Version
from costloom.sources.workspace import materialize

# A layer is compacted with newer changes when it has at most this many times their row count.
_MERGE_RATIO = 2
# A layer of n rows has sqrt(n) / 16 buckets (one folder each), so both bucket count and bucket size grow slowly.
_FOLDER_DIVISOR = 16


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table stored as LSM-style Parquet layers, each a delta over the larger one before it.

    A micro-batch is compacted only with layers of similar size, so each row is rewritten about log2(n) times.
    If `found_by` lists lookup columns, each layer is hash-partitioned by those columns or by `clustered_by`, an
    expression over them that co-locates rows that arrive together.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    found_by: tuple[str, ...] = ()
    clustered_by: str | None = None

    def exists(self, version: Version) -> bool:
        return self.name in version.notes

    def read(self, version: Version) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame before the first micro-batch."""
        levels = range(len(version.notes.get(self.name, [])))
        return self._overlaid(
            version, [version.tables[self._layer(level)].rows for level in levels]
        )

    def find(self, version: Version, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match `lookup_df` on `found_by`, reading only the relevant partitions."""
        return self._matching(version, lookup_df, self.found_by, self._cluster)

    def around(self, version: Version, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match `lookup_df` on `clustered_by`.

        There are far fewer clusters than keys, so they can still be broadcast when `find` would need a shuffle.
        """
        return self._matching(
            version, lookup_df, ("_cluster",), "_cluster", _cluster=self.clustered_by
        )

    def replace(self, draft: Draft, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have one row per key."""
        self._write(draft, [], df.selectExpr("*", "false AS deleted"), df.count())

    def merge(
        self, draft: Draft, changes_df: DataFrame, deleted: str = "false"
    ) -> None:
        """Upsert `changes_df` (one row per key), deleting the keys for which the `deleted` predicate is true."""
        changes = materialize(changes_df.selectExpr("*", f"{deleted} AS deleted"))
        layers = [changes.rows]
        row_count = changes.count
        bucket_counts = list(draft.notes.get(self.name, []))
        if not row_count:
            return
        while (
            bucket_counts
            and (older := draft.stored(self._layer(len(bucket_counts) - 1))).count
            <= _MERGE_RATIO * row_count
        ):
            layers = [older.rows, *layers]
            row_count = row_count + older.count
            bucket_counts.pop()
        compacted_df = self._newest(layers)
        self._write(
            draft,
            bucket_counts,
            compacted_df if bucket_counts else compacted_df.filter("NOT deleted"),
            row_count,
        )

    def _matching(
        self,
        version: Version,
        lookup_df: DataFrame,
        join_keys: tuple[str, ...],
        cluster_expr: str,
        **derived: str,
    ) -> DataFrame:
        """Semi-join to `lookup_df` on `join_keys` (stored or `derived`), pruning partitions with `cluster_expr`."""
        buckets_by_layer = {
            self._layer(level): count
            for level, count in enumerate(version.notes.get(self.name, []))
        }
        if not buckets_by_layer:
            return self.read(version)
        # The collected sets stay small: each holds at most one ID per bucket.
        bucket_aggs = {
            name: f"collect_set({_bucket_expr(cluster_expr, count)})"
            for name, count in buckets_by_layer.items()
        }
        keys = materialize(
            lookup_df.withColumns(column_map(**derived)).select(*join_keys).distinct(),
            **bucket_aggs,
        )
        matched_dfs = []
        for name in buckets_by_layer:
            layer = version.tables[name]
            folder, partitions = Folder(layer.spark, layer.path), (
                f"bucket={bucket}" for bucket in keys.tallies[name]
            )
            if paths := [
                folder.path(partition)
                for partition in partitions
                if folder.exists(partition)
            ]:
                layer_df = (
                    layer.spark.read.schema(layer.schema)
                    .parquet(*paths)
                    .withColumns(column_map(**derived))
                )
                matched_dfs.append(
                    join_lookup(layer_df, keys.rows, join_keys, "semi").drop(*derived)
                )
        return self._overlaid(version, matched_dfs)

    def _write(
        self,
        draft: Draft,
        older_bucket_counts: list[int],
        df: DataFrame,
        row_count: int,
    ) -> None:
        """Write the newest layer and record each layer's bucket count in the draft's metadata."""
        num_buckets = (
            max(math.ceil(math.sqrt(row_count) / _FOLDER_DIVISOR), 1)
            if self.found_by
            else 0
        )
        if num_buckets:
            df = df.selectExpr(
                "*", f"{_bucket_expr(self._cluster, num_buckets)} AS bucket"
            ).hint("rebalance", "bucket")
        draft.write(
            self._layer(len(older_bucket_counts)),
            df,
            partition_by="bucket" if num_buckets else None,
        )
        draft.notes[self.name] = [*older_bucket_counts, num_buckets]

    def _overlaid(self, version: Version, layers: list[DataFrame]) -> DataFrame:
        if not layers:
            return version.store.spark.createDataFrame([], self.schema).filter("false")
        return self._newest(layers).filter("NOT deleted").drop("deleted")

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key across `layers`, which are ordered oldest to newest."""
        older_dfs = (
            delete_matched(df, union_by_name(layers[next_level:]), self.key)
            for next_level, df in enumerate(layers[:-1], 1)
        )
        return union_by_name([*older_dfs, layers[-1]]).drop("bucket")

    def _layer(self, level: int) -> str:
        return f"{self.name}_changes_{level}" if level else self.name

    @property
    def _cluster(self) -> str:
        return self.clustered_by or comma_separated(self.found_by)


def _bucket_expr(cluster_expr: str, num_buckets: int) -> str:
    return f"pmod(xxhash64({cluster_expr}), {num_buckets})"
