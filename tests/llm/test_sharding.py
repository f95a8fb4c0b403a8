import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from costloom.llm import queries
from costloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_records,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings, read_stored_rows


def validate_and_sort_shards(rows: list[dict], num_shards: int, size_fn) -> list[dict]:
    """Validate slots, byte offsets and shard balance, and return the rows sorted by shard and slot."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    sizes = [size_fn(row) for row in rows]
    sizes_by_shard = defaultdict(list)
    assert [row["byte_offset"] for row in rows] == [0, *accumulate(sizes)][:-1]
    for row in rows:
        assert row["slot"] == len(sizes_by_shard[row["shard"]])
        sizes_by_shard[row["shard"]].append(size_fn(row))
    assert set(sizes_by_shard) <= set(range(num_shards))
    assert all(
        abs(sum(sizes_by_shard[shard]) - sum(sizes) / num_shards) <= max(sizes)
        for shard in range(num_shards)
    )
    return rows


def test_shards_are_contiguous_and_balanced_after_round_trip(spark, tmp_path):
    rng = Random(7)
    docs = [
        (doc_id, "é" * rng.randrange(200), None)
        for doc_id in rng.sample(range(5000), 800)
    ]
    docs += [(77, "the same", "a")] * 400 + [
        (None, None, None),
        (77, "", "a"),
        (-1, None, "a"),
    ]
    input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, docs)
    ).withColumn("shard", F.create_map(F.lit(1), F.lit(2)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(input_df, 5)
        assert not uses_python_udf(sharded_df)
        write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = validate_and_sort_shards(
        collect_records(stored_df), 5, lambda row: len((row["text"] or "").encode()) + 1
    )
    assert [row["doc_id"] for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _, _ in docs if doc_id is not None),
    ]
    preserved_columns = ("doc_id", "text", "source", "size", "row", "`odd.name`")
    assert to_multiset(stored_df, *preserved_columns) == to_multiset(
        input_df, *preserved_columns
    )


def test_text_larger_than_shard_is_not_split(spark):
    sharded_df = assign_shards(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a"), (2, "b" * 2_000_000), (3, "c")]), 9
    )
    assert sorted(to_multiset(sharded_df, "doc_id", "shard", "length(text)")) == [
        (1, 0, 1),
        (2, 4, 2_000_000),
        (3, 8, 1),
    ]


def test_balanced_shards_query_on_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_stored_rows(sample_dir, "documents")
    }
    rows = validate_and_sort_shards(
        collect_records(queries.balanced_shards(spark, sample_dir)),
        16,
        lambda row: row["size"],
    )
    expected = sorted(
        (zlib.crc32(text), len(text) + 1, doc_id) for doc_id, text in texts.items()
    )
    assert [(row["text_crc32"], row["size"], row["doc_id"]) for row in rows] == expected
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(table(spark, DOCUMENTS_SCHEMA, []), 4).collect() == []
