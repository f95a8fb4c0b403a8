"""Tests for weighted costing against hand-calculated assembly costs."""

import pytest

from costloom.functions.rules import IS_WEIGHTED
from costloom.operators import weighted, weighted_checks
from tests.support import amount, to_multiset, column, make_df, line


def make_weighted_line(*args, **overrides):
    return line(*args, **{"mode": "Y1", **overrides})


def assembly(*extra_lines, without=None, **overrides):
    components = [
        ("銅線", 2, 3, 6),
        ("膠料", 5, 1, 5),
        ("加工", 1.5, 1, 1.5),
        ("編織", 0.8, 1, 0.8),
        ("不良率", 0.02),
    ]
    return [
        make_weighted_line(*component, **overrides)
        for component in components
        if component[0] != without
    ] + list(extra_lines)


def test_computes_all_four_cost_components(spark):
    components_df = weighted.compute_cost_components(
        weighted.aggregate_by_defect_rate(make_df(spark, "pri", assembly()))
    )
    assert list(
        to_multiset(
            components_df, "defect_cost", "material_mean", "process_cost", "braid_cost"
        )
    ) == [tuple(map(amount, (0.266, 2.75, 1.5, 0.8)))]


@pytest.mark.parametrize(
    ("lines", "costs"),
    [
        pytest.param(assembly(), [5.316], id="plain"),
        pytest.param(assembly(um="Feet"), [1.620317], id="per foot"),
        pytest.param(assembly(without="編織"), [None], id="no braiding"),
        pytest.param(assembly(without="不良率"), [None], id="no rate"),
        pytest.param(
            assembly(make_weighted_line("銅線", 0, -4, 0)),
            [None],
            id="quantities sum to zero",
        ),
        pytest.param(
            assembly(line(mode="N", um="Feet")),
            [1.620317, 5.316],
            id="unit from another mode",
        ),
        pytest.param(
            assembly(make_weighted_line("不良率", 0.02, 1)),
            [5.582],
            id="a repeated rate counts twice",
        ),
        pytest.param(
            assembly(make_weighted_line("不良品", 0.05, 1)),
            [5.316, 5.715],
            id="rival rates",
        ),
        pytest.param(
            assembly(make_weighted_line("不良率", None, 1)),
            [None, 5.316],
            id="a null rate",
        ),
        pytest.param(
            assembly(make_weighted_line("加工", 1, 1, "999999999999")),
            [None],
            id="overflow",
        ),
        pytest.param(assembly(material=None), [], id="null key"),
    ],
)
def test_candidate_costs(spark, lines, costs):
    result_df = weighted.material_cost(make_df(spark, "pri", lines))
    assert column(result_df, "material_cost", order="material_cost") == [
        amount(cost) for cost in costs
    ]


def test_units_are_derived_only_from_input_lines(spark):
    pri = make_df(spark, "pri", assembly(line(mode="N", um="Feet")))
    assert list(
        to_multiset(weighted.material_cost(pri.filter(IS_WEIGHTED)), "material_cost")
    ) == [(amount(5.316),)]


def test_rollup_does_not_apply_ambiguous_costs(spark):
    lines = [
        *assembly(make_weighted_line("佣金", 0, 0, 0, total=None)),
        *assembly(make_weighted_line("不良率", 0.05, 1, material="M2"), material="M2"),
        *assembly(without="加工", material="M3"),
    ]
    pri = make_df(spark, "pri", lines)
    assert to_multiset(
        weighted.rollup(pri), "pri_customerid", "outcome", "pri_clcost"
    ) == {
        ("M1", "updated", amount(5.316)): 5,
        ("M1", "unchanged", None): 1,
        ("M2", "ambiguous", 0): 6,
        ("M3", "no_cost", 0): 4,
    }
    assert tuple(weighted_checks.rollup_dry_run(pri).first()) == (11, 2, 6)


def test_different_rates_with_same_allowance_are_not_ambiguous(spark):
    pri = make_df(spark, "pri", assembly(make_weighted_line("不良率", 0.01, 2)))
    allowances_df = weighted.defect_cost(pri).filter("pri_part = '不良率'")
    assert to_multiset(allowances_df, "drift_pairs", "ambiguous", "pri_cost") == {
        (2, False, amount(0.266)): 2
    }


def test_non_rate_defect_line_is_included_in_allowance_base(spark):
    result_df = weighted.recalculate(
        make_df(spark, "pri", assembly(make_weighted_line("不良品", 6.7, 1)))
    )
    assert column(result_df.filter("pri_part = '不良率'"), "pri_cost") == [amount(0.4)]


def test_downstream_steps_use_recomputed_line_costs(spark):
    stale_lines = [{**row, "pri_cost": 99} for row in assembly()]
    result_df = weighted.recalculate(
        make_df(spark, "pri", [*stale_lines, line(price=3)])
    )
    assert column(result_df, "pri_cost") == [
        amount(cost) for cost in (6, 5, 1.5, 0.8, 0.266, 0)
    ]
    assert column(result_df, "pri_clcost") == [amount(5.316)] * 5 + [0]
