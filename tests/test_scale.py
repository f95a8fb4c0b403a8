"""Scalability tests: data skew handling, avoiding join explosion, predicate pushdown and column pruning."""

import re
from operator import itemgetter
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costloom.operators import (
    activity,
    additive,
    blocking,
    executions,
    fanout,
    ranking,
    weighted,
)
from costloom.operators.joins import join_lookup
from costloom.operators.masters import with_master_prices
from costloom.plans import cost_update, feedback
from costloom.queries.catalog import QUERIES
from costloom.sources.schemas import SCHEMAS
from costloom.sources.tables import open_source
from tests.event_log import logged_tasks
from tests.support import to_multiset, column, header, line, settings, write_tables

NUM_ROWS = 120_000

# Simulate large tables with a few megabytes of data by disabling broadcast joins and lowering the skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
}


def generate_skewed_table(spark, table, rows=NUM_ROWS, **column_exprs):
    """Generate a table in which every third row is `hot`. Columns without an expression are null."""
    dtypes = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    columns = (
        f"cast({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
    )
    return (
        spark.range(rows, numPartitions=16)
        .selectExpr("id", "id % 3 = 0 AS hot")
        .selectExpr(*columns)
    )


def generate_skewed_lines(spark, mode):
    """Generate cost lines with a third of the rows on one sheet and a distinct rate for each defect line."""
    return generate_skewed_table(
        spark,
        "pri",
        pri_nbr="id",
        pri_customerid="if(hot, -1, id div 15)",
        pri_assy="'A'",
        pri_customer="'4'",
        pri_date="'2026-06-03'",
        pri_length="1",
        pri_part="array('銅線', '膠料', '加工', '編織', '不良率')[int(id % 5)]",
        pri_firstname="'線材'",
        pri_newcostchk=f"'{mode}'",
        pri_tbprice="id / 1000",
        pri_perqty="1",
        pri_cost="1",
        pri_clcost="0",
    )


def generate_skewed_items(spark):
    odi = generate_skewed_table(
        spark,
        "odi",
        odi_nbr="id",
        odi_customerid="if(hot, -1, id)",
        odi_customer="'C1'",
        odi_price="id",
    )
    return odi, generate_skewed_table(
        spark, "pri_aspupdate1", pri_customerid="if(hot, -1, id)", pri_pricost="id"
    )


def generate_skewed_requests(spark, **column_exprs):
    base_exprs = {
        "server_id": "1",
        "dbname": "'Price'",
        "sql_handle": "'batch'",
        "total_elapsed_time": "id",
    }
    return generate_skewed_table(spark, "requests", **base_exprs, **column_exprs)


def generate_hot_session(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2026-06-01' + make_dt_interval(0, 0, 0, id * 20)"
    return generate_skewed_requests(
        spark, session_id="if(hot, -1, id)", sample_ts=timestamp_expr
    )


def generate_hot_blocker(spark):
    key_exprs = {"server_id": "1", "sample_ts": "'2026-06-01'", "session_id": "id"}
    requests = generate_skewed_requests(
        spark,
        sample_ts="'2026-06-01'",
        session_id="id",
        blocking_session_id="if(hot, 1, id + 1)",
    )
    return (
        requests,
        generate_skewed_table(spark, "sessions", **key_exprs),
        generate_skewed_table(spark, "input_buffers", **key_exprs),
    )


SKEW_CASES = {
    "additive recalculation": lambda spark: additive.recalculate(
        generate_skewed_lines(spark, "Y2")
    ),
    "additive rollup": lambda spark: additive.roll_up_sheet_totals(
        generate_skewed_lines(spark, "Y2")
    ),
    "weighted recalculation": lambda spark: weighted.recalculate(
        generate_skewed_lines(spark, "Y1")
    ),
    "weighted rates": lambda spark: weighted.aggregate_by_defect_rate(
        generate_skewed_lines(spark, "Y1")
    ),
    "master prices": lambda spark: with_master_prices(
        generate_skewed_lines(spark, "Y2"),
        asp=generate_skewed_table(
            spark, "asp", asp_id="id - 1", asp_vendormaterialno="'A'"
        ),
        aspnum=generate_skewed_table(
            spark, "aspnum", aspnum_id="id - 1", aspnum_num="'A'"
        ),
    ),
    "item repricing": lambda spark: fanout.reprice_items(*generate_skewed_items(spark)),
    "wait classes": lambda spark: executions.classify_waits(
        generate_hot_session(spark)
    ),
    "blockers": lambda spark: blocking.blocked_requests(*generate_hot_blocker(spark)),
    "ranks in one sample": lambda spark: activity.session_transactions(
        *itemgetter(1, 0, 2)(generate_hot_blocker(spark))
    ),
}


def measure_max_task_share(spark, log_dir, build_df) -> float:
    """Return the largest shuffle read of any task in any stage, as a fraction of `NUM_ROWS`."""
    with logged_tasks(spark, log_dir) as tasks:
        build_df(spark).write.format("noop").mode("append").save()
    return max(task.received for task in tasks) / NUM_ROWS


@pytest.mark.parametrize("case", SKEW_CASES)
def test_hot_key_is_distributed_across_tasks_in_every_stage(spark, tmp_path, case):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_share(spark, tmp_path, SKEW_CASES[case]) < 0.15


def test_join_lookup_avoids_skew_of_plain_join_to_aggregate(spark, tmp_path):
    df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 15) AS key"
    )
    counts_df = df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            measure_max_task_share(
                spark,
                tmp_path,
                lambda _: df.join(counts_df, "key", "left").repartition(32),
            )
            > 1 / 3
        )
        assert (
            measure_max_task_share(
                spark, tmp_path, lambda _: join_lookup(df, counts_df, ["key"])
            )
            < 0.15
        )


@pytest.mark.parametrize(
    "job", [cost_update.additive_recovery, feedback.converge_cost_feedback]
)
def test_job_reads_lines_at_most_four_times_and_writes_them_once(
    spark, store, tmp_path, job
):
    # Use few sheets so their aggregates barely affect the row counts. The price propagates through all four materials.
    lines = [line(price=n % 7, material=f"M{n % 4}") for n in range(20_000)]
    lines += [line(f"M{n}", material=f"M{n + 1}") for n in range(3)]
    export_dir = write_tables(
        tmp_path / "export", pri=lines, asp=[header(1, f"M{n}") for n in range(4)]
    )
    with logged_tasks(spark, tmp_path) as tasks:
        store.run(job, open_source(spark, export_dir))
    read_ratio, _, write_ratio = (
        sum(row_counts) / len(lines) for row_counts in zip(*tasks)
    )
    assert read_ratio < 4.1 and write_ratio < 1.1


def test_join_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        join_lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_pairs_are_counted_without_join_explosion(spark):
    hot_rows = NUM_ROWS // 3
    summary_df = fanout.fanout_summary(
        fanout.fanout_by_material(*generate_skewed_items(spark))
    )
    assert (
        "odi_other",
        hot_rows * hot_rows - hot_rows,
        hot_rows,
        1,
        hot_rows * hot_rows - hot_rows,
    ) in to_multiset(summary_df)
    lines_df = generate_skewed_lines(spark, "Y1")
    drift_df = weighted.count_material_drift(lines_df, weighted.material_cost(lines_df))
    assert drift_df.filter("pri_customerid = '-1'").first().pairs == hot_rows * (
        hot_rows // 5
    )


def test_month_long_execution_is_merged_across_hourly_buckets(spark):
    longest_run_df = executions.request_runs(generate_hot_session(spark)).filter(
        "session_id = -1"
    )
    assert list(to_multiset(longest_run_df, "samples", "elapsed_ms")) == [
        (NUM_ROWS // 3, NUM_ROWS - 3)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr("id * 7919 % 5000 AS shuffled")
    with settings(spark, LARGE_SCALE_SETTINGS):
        numbered_df = ranking.number_rows(df, [F.desc("shuffled")], "place")
        assert column(numbered_df, "place", order="shuffled") == list(
            range(5000, 0, -1)
        )
        assert len(numbered_df.inputFiles()) == 32


def test_rank_within_matches_window_row_number_for_groups_spanning_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 50) AS sample", "nullif(id % 7, 0) AS age"
    )
    order_by = [F.desc("age"), "id"]
    with settings(spark, LARGE_SCALE_SETTINGS):
        expected_df = df.withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy("sample").orderBy(*order_by)),
        )
        assert to_multiset(
            ranking.rank_within(df, ["sample"], order_by)
        ) == to_multiset(expected_df)


def test_lower_median_is_exact_over_full_bigint_range(spark):
    rng = Random(2)
    groups = {
        f"{size} of {bits} bits": [
            rng.randint(-(2**bits), 2**bits - 1) for _ in range(size)
        ]
        for size in (1, 2, 9, 400)
        for bits in (1, 16, 17, 33, 63)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value long")
    medians_df = ranking.lower_median(df, ["name"], "value", "median")
    assert dict(medians_df.collect()) == {
        name: median_low(values) for name, values in groups.items()
    }


@pytest.mark.parametrize(
    ("name", "scans", "pushed", "unread"),
    [
        ("defect_cost_additive", 2, "StringStartsWith(pri_part,不良率)", "pri_clcost"),
        ("material_cost", 2, "EqualNullSafe(pri_newcostchk,Y1)", "pri_date"),
        ("additive_step_counts", 3, "EqualNullSafe(pri_newcostchk,Y2)", "pri_newdate"),
        ("price_mismatches", 2, "EqualNullSafe(pri_newcostchk,Y2)", "pri_part"),
        (
            "groups_touched_on",
            1,
            "GreaterThanOrEqual(pri_newdate,2026-06-30",
            "pri_cost",
        ),
        ("request_runs", 1, "", "wait_type"),
    ],
)
def test_scan_count_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys, name, scans, pushed, unread
):
    QUERIES[name](spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == scans
    assert pushed in " ".join(re.findall(r"PushedFilters: (.*)", plan))
    assert not [schema for schema in read_schemas if f"{unread}:" in schema]
