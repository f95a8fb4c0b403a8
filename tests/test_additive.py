"""Test additive costing against hand-calculated cost sheets and a row-by-row reference implementation."""

from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from costloom.functions.rules import IS_ADDITIVE, CostRules
from costloom.operators import additive
from costloom.operators.lines import line_cost
from costloom.operators.updates import affected_rows
from tests import by_hand
from tests.support import amount, make_arrow_table, to_multiset, column, make_df, line


def make_sheet(unit="M"):
    return [
        line("線材", 2.5, 4, um=unit),
        line("加工", 1.2, 2, um=unit),
        line("包裝", 0.5, 1, um=unit),
        line("佣金", 9, 9, 0.7, um=unit),
        line("雜項", 9, 9, 0.3, um=unit, firstname="其他"),
        line("紙箱才", 9, 4, um=unit),
        line("不良率", 0.03, 1, um=unit),
        line("線材", 9, 9, 1, um=unit, mode="N"),
    ]


def run_recalculation(spark, lines, **options):
    return additive.recalculate(make_df(spark, "pri", lines), **options)


@pytest.mark.parametrize(
    ("unit", "total"),
    [("M", 17.552), ("Feet", 5.349849), ("feet", 17.552), (None, 17.552)],
)
def test_recalculates_line_costs_and_sheet_total(spark, unit, total):
    result_df = run_recalculation(spark, make_sheet(unit))
    assert column(result_df, "pri_cost") == [
        amount(cost) for cost in (10, 2.4, 0.5, 0.7, 0.3, 2.25, 0.402, 1)
    ]
    assert column(result_df, "pri_clcost") == [amount(total)] * 7 + [0]


def test_counts_affected_rows_per_step(spark):
    counts_df = affected_rows(
        run_recalculation(spark, make_sheet()), {step: step for step in additive.STEPS}
    )
    assert column(counts_df, "rows_count", order="item") == [3, 1, 1, 7]


def test_recalculation_is_idempotent(spark):
    first_run_rows = (
        run_recalculation(spark, make_sheet())
        .drop(*additive.STEPS)
        .toArrow()
        .to_pylist()
    )
    assert (
        run_recalculation(spark, first_run_rows)
        .filter(" OR ".join(additive.STEPS))
        .isEmpty()
    )
    pending_df = additive.count_pending_line_updates(
        additive.aggregate_stored_costs(make_df(spark, "pri", first_run_rows))
    )
    assert column(pending_df, "rows_count", order="item") == [0, 0, 0]


def test_skips_update_when_stored_or_computed_value_is_null(spark):
    lines = [
        line(price=2, cost=None),
        line(price=None, cost=5),
        line(None, 2, 2, 1),
        line(cost=3, firstname=None, total=None),
    ]
    result_df = run_recalculation(spark, lines)
    assert column(result_df, "pri_cost") == [None, 5, 1, 3]
    assert column(result_df, "pri_clcost") == [9, 9, 9, None]


def test_sheet_with_null_key_is_not_aggregated(spark):
    result_df = run_recalculation(
        spark, [line(price=2, length=None), line("不良率", 0.5, cost=7, length=None)]
    )
    assert column(result_df, "pri_cost") == [2, 7]
    assert column(result_df, "pri_clcost") == [0, 0]


def test_cost_flag_stays_set_when_total_is_unchanged(spark):
    result_df = run_recalculation(
        spark, [line(price=2, total=2), line(price=2, assembly="A2")]
    )
    assert column(result_df, "pri_costflag") == ["Y", "N"]


def test_stainless_steel_is_classified_as_overhead(spark):
    result_df = run_recalculation(
        spark, [line("不鏽鋼", 100), line("銅線", 10), line("不良率", 0.1)]
    )
    assert column(result_df, "pri_cost") == [100, 10, 1]


def test_zero_quantity_preserves_stored_cost(spark):
    assert column(run_recalculation(spark, [line("紙箱才", 9, 0, 4)]), "pri_cost") == [
        4
    ]


def test_volume_priced_defect_rate_never_converges(spark):
    result_df = run_recalculation(
        spark, [line(price=10), line("不良率才", 0.5, 2)]
    ).drop(*additive.STEPS)
    assert column(result_df, "pri_cost") == [10, amount(0.25)]
    assert (
        dict(
            additive.count_pending_line_updates(
                additive.aggregate_stored_costs(result_df)
            ).collect()
        )["remaining_bad_rate"]
        == 1
    )


def test_total_uses_defect_allowance_when_volume_divisor_is_zero(spark):
    result_df = run_recalculation(spark, [line(price=10), line("不良率才", 0.5, 0, 7)])
    assert column(result_df, "pri_cost") == [10, 0]
    assert column(result_df, "pri_clcost") == [10, 10]


def test_supports_custom_cost_rules(spark):
    rules = CostRules(
        defect_rate_prefix="scrap rate",
        defect_prefix="scrap",
        overhead_prefixes=("scrap", "carrier's"),
        feet_unit="ft",
        feet_per_metre=Decimal(4),
    )
    lines = [
        line("wire", 10, um="ft"),
        line("carrier's fee", 5),
        line("scrap rate", 0.1),
    ]
    assert column(run_recalculation(spark, lines, rules=rules), "pri_clcost") == [
        4,
        16,
        16,
    ]


def test_rejects_rules_with_self_referential_defect_allowance():
    with pytest.raises(ValueError, match="defect rate"):
        CostRules(defect_rate_prefix="scrap")


AMOUNTS = st.sampled_from(
    [None, 0, 1, -1, 0.5, 0.000001, 3.333333, "999999999999.999999"]
)
LINES = st.builds(
    line,
    st.sampled_from(
        ["銅線", "不良率", "不良率", "不良率才", "紙箱才", "佣金", "包裝", None]
    ),
    AMOUNTS,
    AMOUNTS,
    AMOUNTS,
    total=AMOUNTS,
    assembly=st.sampled_from(["A", "B", "C", "D", None]),
    mode=st.sampled_from(["Y2", "Y2", "Y2", "Y1", None]),
    um=st.sampled_from(["M", "Feet"]),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(LINES, min_size=30, max_size=60))
def test_fused_and_chained_steps_match_reference_implementation(spark, lines):
    pri_df = make_df(spark, "pri", lines)
    expected = make_arrow_table("pri", lines).to_pylist()
    by_hand.recalculate_additive(expected)
    expected = to_multiset(make_df(spark, "pri", expected))
    chained_df = additive.roll_up_sheet_totals(
        additive.update_divided_costs(
            additive.defect_cost(line_cost(pri_df, IS_ADDITIVE))
        )
    )
    assert to_multiset(additive.recalculate(pri_df), *pri_df.columns) == expected
    assert to_multiset(chained_df, *pri_df.columns) == expected
