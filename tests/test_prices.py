"""Tests for price sync, reconciliation and repair, using hand-calculated expected values."""

from datetime import datetime

import pytest

from costloom.errors import AmbiguousPricesError
from costloom.operators import fanout, masters, reconcile, repair, snapshots
from costloom.operators.masters import ASP, ASPNUM, assembly_prices
from costloom.operators.updates import update_where
from tests.support import to_multiset, column, make_df, header, inner, line


@pytest.mark.parametrize(
    ("cost", "price", "unsynced", "header_syncs"),
    [
        (1.5, 1.5, False, False),
        (1.5, 2, True, True),
        (1.5, None, True, False),
        (None, 2, True, False),
        (None, None, False, False),
    ],
)
def test_change_detection_is_null_safe_except_for_asp_sync(
    spark, cost, price, unsynced, header_syncs
):
    pri = make_df(spark, "pri", [line(total=cost)])
    asp = make_df(spark, "asp", [header(price)])
    aspnum = make_df(spark, "aspnum", [inner(price)])
    assert reconcile.sync_status(pri, asp=asp).first().alert == unsynced
    assert repair.find_repair_candidates(pri, asp).count() == unsynced
    assert (
        masters.sync_additive(ASPNUM, aspnum, assembly_prices(pri)).first().changed
        == unsynced
    )
    assert (
        masters.sync_additive(ASP, asp, assembly_prices(pri)).first().changed
        == header_syncs
    )


def test_missing_master_row_is_unsynced_but_not_repairable(spark):
    pri = make_df(spark, "pri", [line(total=1)])
    asp = make_df(spark, "asp", [header(1, "m1 ", "a1"), header(1, " M1")])
    assert tuple(reconcile.sync_status(pri, asp=asp).first()) == ("asp", 1, 1, True)
    assert repair.find_repair_candidates(pri, asp).isEmpty()
    assert reconcile.missing_master_rows(pri, asp=asp).first().near_matches == 1


@pytest.mark.parametrize("prices", [(1, 1), (None, None)])
def test_require_unambiguous_accepts_matching_prices(spark, prices):
    reconcile.require_unambiguous(
        make_df(
            spark, "pri", [*(line(total=price) for price in prices), line(mode="Y1")]
        )
    )


@pytest.mark.parametrize("prices", [(1, 2), (1, None)])
def test_require_unambiguous_raises_with_conflicting_rows(spark, prices):
    with pytest.raises(AmbiguousPricesError) as exc_info:
        reconcile.require_unambiguous(
            make_df(spark, "pri", [line(total=price) for price in prices])
        )
    assert to_multiset(exc_info.value.rows, "pri_customerid", "pri_rows") == {
        ("M1", 2): 1
    }


def test_batches_are_ordered_by_ascending_impact(spark):
    line_counts = {"A": 5, "B": 1, "C": 3, "D": 1, "E": 9}
    pri = make_df(
        spark,
        "pri",
        [
            line(assembly=name)
            for name, count in line_counts.items()
            for _ in range(count)
        ],
    )
    asp = make_df(spark, "asp", [header(1, assembly=name) for name in line_counts])
    plan_df = repair.plan_batches(repair.find_repair_candidates(pri, asp), batch_size=2)
    assert column(plan_df, "concat(pri_assy, batch_no)", order="queue_no") == [
        "B1",
        "D1",
        "C2",
        "A2",
        "E3",
    ]
    assert column(
        repair.compute_batch_progress(plan_df, asp, 5),
        "remaining_candidates",
        order="batch_no",
    ) == [3, 1, 0]


def test_override_commits_only_if_all_three_tables_end_in_sync(spark):
    new_prices = {
        "agreed": 5,
        "erased": None,
        "same": 1,
        "no_inner": 5,
        "rival": 5,
        "unlisted": 5,
    }
    earlier = datetime(2026, 7, 1)
    later = datetime(2026, 7, 2)
    overrides = [
        {
            "override_id": override_id,
            "asp_id": "M1",
            "asp_vendormaterialno": name,
            "new_price": price,
            "entered_at": later,
        }
        for override_id, (name, price) in enumerate(new_prices.items())
    ]
    overrides.append(
        {**overrides[0], "override_id": 99, "new_price": 7, "entered_at": earlier}
    )
    lines = [line(assembly=name, total=price) for name, price in new_prices.items()] + [
        line(assembly="rival", total=6)
    ]
    asp = make_df(
        spark,
        "asp",
        [header(1, assembly=name) for name in new_prices if name != "unlisted"],
    )
    aspnum_rows = [
        inner(price, assembly=name)
        for name, price in new_prices.items()
        if name != "no_inner"
    ]
    aspnum = make_df(spark, "aspnum", aspnum_rows)
    validated_df = repair.validate_overrides(
        make_df(spark, "price_overrides", overrides),
        make_df(spark, "pri", lines),
        asp,
        aspnum,
    )
    expected_outcomes = [
        "committed",
        "committed",
        "unchanged",
        "rolled_back",
        "rolled_back",
        "missing",
    ]
    assert column(validated_df, "outcome", order="override_id") == expected_outcomes
    assert set(
        to_multiset(
            repair.apply_overrides(asp, validated_df).filter("changed"), *asp.columns
        )
    ) == {
        ("M1", "agreed", 5, "5.000000", "臺幣", "S", "成本恢復"),
        ("M1", "erased", None, None, "臺幣", "S", "成本恢復"),
    }


def test_fanout_counts_pair_in_each_matching_route(spark):
    items = [
        {"odi_nbr": n, "odi_customerid": "M1", "odi_customer": "C1", "odi_price": n}
        for n in range(3)
    ]
    costs = [
        {
            "pri_customerid": "M1",
            "pri_customer": "4",
            "pri_convcost": n,
            "pri_pricost": n,
        }
        for n in (8, 9)
    ]
    fanout_df = fanout.fanout_by_material(
        make_df(spark, "odi", items), make_df(spark, "pri_aspupdate1", costs)
    )
    summary_df = fanout.fanout_summary(fanout_df)
    assert set(to_multiset(summary_df)) == {
        ("odi_4", 6, 3, 1, 6),
        ("odi_4_dash", 0, 0, 0, 0),
        ("odi_other", 6, 3, 1, 6),
    }


def test_snapshot_diff_ignores_deletions_and_non_costing_columns(spark):
    unchanged, repriced, resized, deleted, inserted = (
        line(mode="Y1", nbr=nbr) for nbr in range(5)
    )
    baseline_df = make_df(spark, "pri", [unchanged, repriced, resized, deleted])
    current_df = make_df(
        spark,
        "pri",
        [
            unchanged,
            {**repriced, "pri_tbprice": None},
            {**resized, "pri_length": 2},
            inserted,
        ],
    )
    assert column(
        snapshots.find_new_or_changed_lines(current_df, baseline_df), "pri_nbr"
    ) == [1, 4]
    assert snapshots.find_new_or_changed_lines(current_df, current_df).isEmpty()
    changes_df = snapshots.line_changes(current_df, baseline_df)
    change_labels = column(changes_df, "coalesce(changed_columns, change_type)")
    assert change_labels == ["pri_tbprice", "pri_length", "delete", "insert"]
    merged_df = snapshots.apply_changes(baseline_df, changes_df)
    assert (
        to_multiset(merged_df)
        == to_multiset(snapshots.apply_changes(merged_df, changes_df))
        == to_multiset(current_df)
    )


def test_have_same_rows_distinguishes_null_positions(spark):
    left_df = make_df(spark, "pri", [line(price=1, quantity=None, nbr=1)])
    right_df = make_df(spark, "pri", [line(price=None, quantity=1, nbr=1)])
    assert snapshots.have_same_rows(left_df, left_df)
    assert not snapshots.have_same_rows(left_df, right_df)


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 2), (4, 3), (NULL, 5) AS pairs (a, b)")
    swapped_df = update_where(df, "a < b", {"a": "b", "b": "a"})
    assert set(to_multiset(swapped_df)) == {
        (2, 1, True),
        (4, 3, False),
        (None, 5, False),
    }


@pytest.mark.parametrize(("deletions", "how"), [(True, "full"), (False, "left")])
def test_null_and_duplicate_keys_follow_join_semantics(spark, deletions, how):
    current_df = make_df(
        spark,
        "pri",
        [line(cost=n, nbr=nbr) for n, nbr in enumerate([None, 1, 1, 2, 2, -5000])],
    )
    baseline_df = make_df(
        spark,
        "pri",
        [line(cost=n, nbr=nbr) for n, nbr in enumerate([None, 1, 1, 3, 3, -5000], 10)],
    )
    joined_df = current_df.select("pri_nbr", "pri_cost").join(
        baseline_df.selectExpr("pri_nbr", "pri_cost old"), "pri_nbr", how
    )
    changes_df = snapshots.line_changes(current_df, baseline_df, deletions)
    assert to_multiset(
        changes_df, "pri_nbr", "new.pri_cost AS now", "old.pri_cost AS before"
    ) == to_multiset(joined_df)
