"""Near-duplicate document detection using SimHash fingerprints and BK-tree search."""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from costloom.llm.bk_trees import BITS, build_trees, search_trees
from costloom.llm.blocks import BLOCK_KEY, split_into_blocks
from costloom.llm.components import EDGE_COLUMNS, connected_components, local_roots
from costloom.llm.tables import unique_column_name
from costloom.operators.joins import join_lookup
from costloom.sources.workspace import materialize

HASH_SEED = 42
TREE_NODES = 2048
BROADCAST_BYTES = 10 << 20

_TARGET_SHARD_SIZE = 512
_MAX_MASKS = 200
_NODE_BYTES, _TREE_BYTES = 12, 100
_HASHES_PER_BATCH = 65_535


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tree_nodes: int = TREE_NODES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per row of `docs`: `doc_id`, `text_hash`, `fingerprint` (a signed long), `group` (the group's
    smallest fingerprint) and `component_id` (its smallest `doc_id`). The search is exact at any input size.

    * Null, empty and blank texts have fingerprint zero and are matched as usual. Long texts are not truncated.
    * Duplicate rows and rows with a null ID are preserved. A group with only null IDs has a null `component_id`.
    * Only `doc_id` and `text` are read. Empty input returns no rows.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    ).rows
    # Deduplicate identical fingerprints before searching.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _find_edges(
        distinct.rows,
        build_shard_masks(distinct.count, max_distance),
        max_distance,
        tree_nodes,
        broadcast_bytes,
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    groups = join_lookup(distinct.rows, components, ["fingerprint"]).withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    groups = materialize(groups).rows
    component_ids = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return join_lookup(
        fingerprints,
        join_lookup(groups.drop("first_id"), component_ids, ["group"]),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group, choosing the smallest ID (nulls last). Preserves all columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    row_counts = groups.groupBy(
        "group", F.struct("doc_id", "text_hash").alias(key_col)
    ).count()
    first_row = F.min(
        F.struct(F.isnull(F.col(key_col).doc_id), key_col, "count")
    ).alias("first")
    retained_keys = (
        row_counts.groupBy("group")
        .agg(first_row)
        .select(f"first.{key_col}", "first.count")
    )
    retained_keys = materialize(retained_keys, repeated="count_if(count > 1)")
    keyed_df = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    deduped_df = keyed_df.join(
        retained_keys.rows.filter("count = 1"), key_col, "left_semi"
    )
    if retained_keys.tallies["repeated"]:
        # No key distinguishes exact duplicate rows. Spark prunes them within each task before the shuffle.
        duplicates = keyed_df.join(
            retained_keys.rows.filter("count > 1"), key_col, "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy(f"{key_col}.doc_id", f"{key_col}.text_hash").orderBy(
                "doc_id"
            )
        )
        deduped_df = deduped_df.union(
            duplicates.withColumn(rank_col, row_number)
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped_df.drop(key_col)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: a bitwise strict majority of the word shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text.cast("binary"))


def build_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one mask.

    When split into `max_distance + k` bands of bits, such fingerprints match in at least k bands. Larger inputs
    use a larger k (more and wider masks) to keep the typical shard small. No matches are missed for any k.
    """
    for k in range(1, BITS - max_distance + 1):
        num_bands = max_distance + k
        fits_target_size = num_fingerprints <= _TARGET_SHARD_SIZE * 2 ** (
            BITS * k / num_bands
        )
        if fits_target_size or math.comb(num_bands + 1, k + 1) > _MAX_MASKS:
            break
    band_masks = [
        (1 << BITS * (n + 1) // num_bands) - (1 << BITS * n // num_bands)
        for n in range(num_bands)
    ]
    return (
        np.array([sum(subset) for subset in combinations(band_masks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_edges(
    distinct_df: DataFrame,
    masks: list[int],
    radius: int,
    tree_nodes: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return enough edges to connect all fingerprints within Hamming distance `radius` of each other.

    A shard contains the fingerprints that match under one mask; large shards are split into several trees.
    The trees are built once and materialized, which gives their exact size. If they fit in `broadcast_bytes`,
    they are broadcast to the probing tasks. Otherwise, a sort-merge join pairs each tree with its shard's probes.
    """
    shard_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    blocks = split_into_blocks(
        distinct_df.select(
            F.explode(shard_keys).alias("key"), F.col("fingerprint").alias("id")
        ),
        tree_nodes,
    )
    forest_df = blocks.rows.selectExpr(*BLOCK_KEY, "members.id AS members").mapInArrow(
        _with_parents,
        "key bigint, part bigint, members array<bigint>, parents array<int>",
    )
    forest = materialize(
        forest_df,
        size=f"coalesce(sum({_TREE_BYTES} + {_NODE_BYTES} * size(members)), 0)",
    )
    trees = (
        F.broadcast(forest.rows)
        if forest.tallies["size"] <= broadcast_bytes
        else forest.rows.hint("merge")
    )
    block_pairs = (
        blocks.addressed(forest.rows)
        .filter("part <= visiting_part")
        .join(trees, BLOCK_KEY)
    )
    return block_pairs.select("visitors", "members", "parents").mapInArrow(
        lambda batches: local_roots(_search_tree_batches(batches, radius)),
        "a bigint, b bigint",
    )


def _with_parents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes, roots = _flatten_fingerprints(batch["members"])
        parents = build_trees(values, sizes) - np.repeat(roots, sizes)
        offsets = np.append(roots, len(values))
        yield batch.append_column(
            "parents", pa.ListArray.from_arrays(offsets, parents.astype(np.int32))
        )


def _search_tree_batches(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, sizes, roots = _flatten_fingerprints(batch["members"])
        probes, probes_per_tree, _ = _flatten_fingerprints(batch["visitors"])
        parents = batch["parents"].flatten().to_numpy() + np.repeat(roots, sizes)
        for queries, matches in search_trees(
            values, parents, probes, np.repeat(roots, probes_per_tree), radius
        ):
            is_distinct = queries != matches
            yield pa.record_batch(
                [
                    queries[is_distinct].view(np.int64),
                    matches[is_distinct].view(np.int64),
                ],
                EDGE_COLUMNS,
            )


def _flatten_fingerprints(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints as a flat uint64 array, along with each list's size and start offset."""
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy().view(np.uint64), sizes, np.cumsum(sizes) - sizes
