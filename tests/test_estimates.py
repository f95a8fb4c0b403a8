"""Test sketches against exact counts and evaluate models on held-out rows."""

from collections import Counter
from datetime import datetime, timedelta
from math import log
from statistics import median

import numpy as np
import pytest

from costloom.learning import long_runners, unit_prices
from costloom.operators import sketches
from costloom.plans import training
from costloom.queries import estimates
from costloom.queries.shared_sql import union_masters
from costloom.queries.snapshots import BASELINE_DAY
from costloom.queries.workload_sql import REQUEST_RUNS
from costloom.sources.tables import open_source
from tests.support import (
    to_multiset,
    column,
    make_df,
    line,
    run_sql,
    make_source,
    read_stored_rows,
    write_tables,
)

DATABASE_FIXTURES = ["sample_dir", "awkward_dir"]
LINE_CUTOFF = datetime(2026, 6, 1)


def assert_quantiles(values, row_count, max_value, *approx_quantiles):
    assert (row_count, max_value) == (len(values), max(values))
    assert list(approx_quantiles) == sorted(approx_quantiles)
    for rank, estimate in zip(
        sketches.QUANTILES.values(), approx_quantiles, strict=True
    ):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (rank + 0.005) * row_count
        assert sum(value <= estimate for value in values) >= (rank - 0.005) * row_count


def assert_group_quantiles(result_df, folder, values_sql):
    """Check each group's quantiles against the values from `values_sql`. The first two columns are the group key."""
    values_by_group = {}
    for *group_key, value in run_sql(folder, values_sql)[1].elements():
        values_by_group.setdefault(tuple(group_key), []).append(value)
    rows = list(to_multiset(result_df).elements())
    assert Counter(row[:2] for row in rows) == Counter(values_by_group.keys())
    for row in rows:
        assert_quantiles(values_by_group[row[:2]], *row[2:])


def test_heavy_hitter_materials_are_within_error_bounds(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    heavy_hitters = estimates.approx_heavy_materials(spark, folder).collect()
    for table_name, column_name in (
        ("pri", "pri_customerid"),
        ("odi", "odi_customerid"),
        ("pri_aspupdate1", "pri_customerid"),
    ):
        _, values = run_sql(
            folder,
            f"SELECT {column_name} FROM {table_name} WHERE {column_name} IS NOT NULL",
        )
        counts = {value: n for (value,), n in values.items()}
        total = sum(counts.values())
        rows = [row for row in heavy_hitters if row.table_name == table_name]
        assert {value for value, n in counts.items() if n >= 0.005 * total} <= {
            row.material for row in rows
        }
        for row in rows:
            assert row.total_rows == total
            assert counts[row.material] >= 0.004 * total
            assert abs(row.approx_rows - counts[row.material]) <= 0.001 * total


def test_finds_heavy_hitter_at_exact_threshold_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END AS value"
    heavy_hitters = sketches.find_heavy_hitters(
        spark.range(400_000, numPartitions=16).selectExpr(value_expr), "value"
    ).collect()
    assert [row.value for row in heavy_hitters] == ["heavy"]
    assert 2000 <= heavy_hitters[0].approx_rows <= 2400


@pytest.mark.parametrize("folder", DATABASE_FIXTURES)
def test_snapshot_profile(spark, folder, request):
    folder = request.getfixturevalue(folder)
    _, exact_counts = run_sql(
        folder,
        """SELECT name, pri_newcostchk, count(*), count(DISTINCT pri_customerid),
                  count(DISTINCT pri_customerid || '|' || pri_assy), count(DISTINCT pri_part)
           FROM (SELECT 'current' AS name, * FROM pri UNION ALL SELECT 'baseline', * FROM pri_baseline)
           GROUP BY ALL""",
    )
    approx_counts = {
        row[:3]: row[3:]
        for row in to_multiset(estimates.approx_snapshot_profile(spark, folder))
    }
    assert approx_counts == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_counts
    }


@pytest.mark.parametrize("folder", DATABASE_FIXTURES)
def test_price_gap_quantiles(spark, folder, request):
    folder = request.getfixturevalue(folder)
    gaps_sql = f"""SELECT target_table, pri_newcostchk, abs(pri_clcost - price)
               FROM (SELECT DISTINCT pri_newcostchk, pri_customerid, pri_assy, pri_clcost FROM pri)
               JOIN ({union_masters()}) USING (pri_customerid, pri_assy)
               WHERE pri_newcostchk IN ('Y1', 'Y2') AND pri_clcost <> price"""
    assert_group_quantiles(
        estimates.price_gap_quantiles(spark, folder), folder, gaps_sql
    )


@pytest.mark.parametrize("folder", DATABASE_FIXTURES)
def test_wait_time_percentiles(spark, folder, request):
    folder = request.getfixturevalue(folder)
    waits_sql = """SELECT sample_ts::DATE, wait_type, wait_time FROM (SELECT DISTINCT * FROM requests)
               WHERE wait_type IS NOT NULL AND wait_time IS NOT NULL"""
    assert_group_quantiles(
        estimates.wait_time_percentiles(spark, folder), folder, waits_sql
    )


def test_quantiles_for_group_much_larger_than_sketch(spark):
    df = spark.range(300_000, numPartitions=12).selectExpr(
        "0 AS everyone", f"id * id + {2**60} AS value"
    )
    values = {n * n + 2**60 for n in range(300_000)}
    assert_quantiles(
        values, *sketches.estimate_quantiles(df, ["everyone"], "value").first()[1:]
    )


def is_before_cutoff(row):
    return row["pri_newdate"] is not None and row["pri_newdate"] < LINE_CUTOFF


def test_category_model_outperforms_majority_class_baseline(spark, sample_dir, store):
    version = store.run(
        training.learn_line_category,
        open_source(spark, sample_dir),
        cutoff=BASELINE_DAY,
    )
    lines = read_stored_rows(sample_dir, "pri")
    train_labels = {
        row["pri_nbr"]: row["pri_firstname"]
        for row in lines
        if is_before_cutoff(row) and row["pri_firstname"] is not None
    }
    predictions = version.table("category_predictions").collect()
    assert sorted([*train_labels, *(row.pri_nbr for row in predictions)]) == sorted(
        row["pri_nbr"] for row in lines
    )
    assert {row.suggested_category for row in predictions} <= set(train_labels.values())
    assert all(0 < row.confidence < 1 for row in predictions)

    labelled_rows = [row for row in predictions if row.pri_firstname is not None]
    majority_class = Counter(train_labels.values()).most_common(1)[0][0]
    error_count = sum(
        row.pri_firstname != row.suggested_category for row in labelled_rows
    )
    assert (
        error_count
        <= sum(row.pri_firstname != majority_class for row in labelled_rows) / 4
    )
    assert version.table("category_quality").first().accuracy == pytest.approx(
        1 - error_count / len(labelled_rows)
    )

    unseen_source = make_source(
        spark, pri=[line("M99Z-999999"), line("加工-雷射 Z999")]
    )
    next_version = store.run(
        training.learn_line_category,
        unseen_source,
        cutoff=BASELINE_DAY,
        reuse_model=True,
    )
    assert column(next_version.table("category_predictions"), "suggested_category") == [
        "半成品",
        "工資",
    ]


def test_unit_price_model_outperforms_median_baseline(spark, sample_dir, store):
    version = store.run(
        training.learn_unit_price, open_source(spark, sample_dir), cutoff=BASELINE_DAY
    )
    train_prices = [
        row["pri_tbprice"]
        for row in read_stored_rows(sample_dir, "pri")
        if is_before_cutoff(row)
    ]
    median_price = median(
        price for price in train_prices if price is not None and price > 0
    )
    predictions = version.table("unit_price_predictions").collect()
    assert all(row.expected_price > 0 for row in predictions)
    priced_rows = [row for row in predictions if row.pri_tbprice is not None]
    median_log_error = median(
        abs(log(row.expected_price) - log(row.pri_tbprice)) for row in priced_rows
    )
    assert (
        median_log_error
        <= median(abs(log(median_price / row.pri_tbprice)) for row in priced_rows) / 2
    )
    assert version.table(
        "unit_price_quality"
    ).first().median_log_error == pytest.approx(median_log_error, abs=1e-3)


def test_price_outliers_are_flagged_and_do_not_bias_model(spark):
    train_lines = [line("銅線 1mm", price) for price in (2, 2, 2.1, 2000)] + [
        line("外箱", 60)
    ] * 5
    test_lines = [
        line("銅線 1mm", 2.2),
        line("銅線 1mm", 22),
        line("銅線 1mm", 0.22),
        line("銅線 1mm", None),
        line(None, 60),
    ]
    predictions_df = unit_prices.predict(
        make_df(spark, "pri", test_lines),
        unit_prices.train(make_df(spark, "pri", train_lines)),
    )
    assert column(predictions_df, "expected_price") == [2, 2, 2, 2, 60]
    assert column(predictions_df, "suspicious") == [False, True, True, False, False]


def test_predicted_price_of_unused_material_falls_back_to_its_total_cost(spark):
    model = unit_prices.train(
        make_df(
            spark, "pri", [line(material="M7", total=80), line(material="M8", total=3)]
        )
    )
    prediction = unit_prices.predict(
        make_df(spark, "pri", [line("M7", 82)]), model
    ).first()
    assert (prediction.expected_price, prediction.suspicious) == (80, False)


@pytest.mark.parametrize(
    ("query", "answers", "advice"),
    [
        (
            estimates.learn_line_category,
            {"pri_firstname": "別的"},
            "suggested_category",
        ),
        (
            estimates.learn_unit_price,
            {"pri_tbprice": 777, "pri_cost": 777, "pri_clcost": 777},
            "expected_price",
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, small_dir, tmp_path, query, answers, advice
):
    lines = [
        row
        for row in read_stored_rows(small_dir, "pri")
        if (row["pri_tbprice"] or 0) > 0
    ]
    masked_lines = [
        row if is_before_cutoff(row) else {**row, **answers} for row in reversed(lines)
    ]
    folders = write_tables(tmp_path / "true", pri=lines), write_tables(
        tmp_path / "masked", pri=masked_lines
    )
    results = [query(spark, folder) for folder in folders]
    assert to_multiset(results[0], "pri_nbr", advice) == to_multiset(
        results[1], "pri_nbr", advice
    )


def test_risk_model_separates_long_and_short_running_requests(
    spark, sample_dir, store, tmp_path
):
    source = open_source(spark, sample_dir)
    version = store.run(
        training.learn_long_runner_risk, source, cutoff=estimates.WORKLOAD_CUTOFF
    )
    predictions_df = version.table("long_runner_predictions")
    labels_sql = f"""SELECT DISTINCT server_id, sample_ts, session_id, last_ts - sample_ts >= INTERVAL 300 SECONDS
                 FROM requests JOIN ({REQUEST_RUNS}) USING (server_id, session_id)
                 WHERE sample_ts BETWEEN first_ts AND last_ts AND sample_ts >= '2026-06-22'"""
    assert (
        to_multiset(predictions_df.drop("risk")) == run_sql(sample_dir, labels_sql)[1]
    )

    positive_scores, negative_scores = (
        np.array(column(predictions_df.filter(condition), "risk", "risk"))
        for condition in ("lasts", "NOT lasts")
    )
    roc_auc = (
        np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
    ) / 2
    assert roc_auc >= 0.7
    assert version.table("long_runner_quality").first().roc_area == pytest.approx(
        roc_auc, abs=1e-3
    )

    # Check for look-ahead bias: dropping later samples must not change earlier risk scores, with or without retraining.
    as_of_ts = min(
        row[0] for row in to_multiset(predictions_df.filter("lasts"), "sample_ts")
    ) + timedelta(minutes=2)
    past_samples = [
        row
        for row in reversed(read_stored_rows(sample_dir, "requests"))
        if row["sample_ts"] <= as_of_ts
    ]
    expected = to_multiset(
        predictions_df.filter(f"sample_ts <= '{as_of_ts}'").drop("lasts")
    )
    retrained_df = estimates.learn_long_runner_risk(
        spark, write_tables(tmp_path / "so_far", requests=past_samples)
    )
    assert to_multiset(retrained_df.drop("lasts")) == expected
    observations_df = long_runners.build_observations(
        make_df(spark, "requests", past_samples)
    ).filter("sample_ts >= '2026-06-22'")
    assert (
        to_multiset(
            long_runners.predict(
                observations_df, version.table("long_runner_model")
            ).drop("lasts")
        )
        == expected
    )
