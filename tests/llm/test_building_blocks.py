from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from costloom.llm.blocks import split_into_blocks
from costloom.llm.components import connected_components
from costloom.llm.prefix_sums import prefix_sums
from costloom.llm.tables import collect_sample
from tests.llm.support import collect_records, reference_connected_components, table
from tests.support import settings


def test_prefix_sums_handle_skewed_and_null_groups_across_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randrange(100))
        for position in range(600)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sums_df, totals = prefix_sums(
            table(spark, "g string, place int, n int", rows),
            ["place"],
            ["g"],
            before="n",
        )
        actual = collect_records(sums_df.withColumn("task", F.spark_partition_id()))
    expected = {
        position: sum(n for row_group, _, n in rows[:position] if row_group == group)
        for group, position, _ in rows
    }
    assert {row["place"]: row["before"] for row in actual} == expected
    assert totals["before"] == sum(n for _, _, n in rows)
    assert len({row["task"] for row in actual if row["g"] == "hot"}) > 1


@pytest.mark.parametrize(
    "kind, name, links_per_task",
    [("bigint", int, 150), ("string", "n{}é".format, 10_000)],
)
def test_connected_components_on_chain_star_and_sparse_graphs(
    spark, kind, name, links_per_task
):
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    int_edges = [
        *zip(chain, chain[1:]),
        *((1150, leaf) for leaf in range(1000, 1300) if leaf != 1150),
        *(rng.sample(range(2000, 2300), 2) for _ in range(200)),
    ]
    edges = [(name(src), name(dst)) for src, dst in int_edges]
    ignored_edges = [(name(5000), name(5000)), (None, name(1)), edges[0]]
    actual = connected_components(
        table(spark, f"x {kind}, y {kind}", edges + ignored_edges), links_per_task
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected.items())


def test_skewed_key_is_split_into_blocks_covering_each_pair_once(spark):
    blocks = split_into_blocks(
        spark.range(900).selectExpr("if(id < 300, 0, id div 3) AS key", "id"), 50
    )
    block_pairs = collect_records(
        blocks.visited_by(blocks).selectExpr(
            "visitors.id AS visitors", "members.id AS members"
        )
    )
    assert max(len(row["members"]) for row in block_pairs) < 80
    pair_counts = Counter(
        (left, right)
        for row in block_pairs
        for left in row["visitors"]
        for right in row["members"]
    )
    assert len(pair_counts) == pair_counts.total() == 300 * 300 + 200 * 9


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        collect_sample(spark.range(0, 5000, 1, num_partitions), 100, ["id"], "id")[
            "id"
        ].to_pylist()
        for num_partitions in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids
    assert len(set(single_partition_ids)) == 100
    assert 1500 < sum(single_partition_ids) / 100 < 3500


def test_computing_sample_columns_separately_returns_same_rows(spark):
    df = spark.range(0, 5000, 1, 7)
    doubled = (F.col("id") * 2).alias("doubled")
    assert collect_sample(df, 100, ["id"], doubled, apart=True) == collect_sample(
        df, 100, ["id"], doubled
    )
