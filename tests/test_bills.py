"""Test bills of materials (BOMs) against hand-written cases and brute-force path enumeration."""

from collections import defaultdict

import pytest

from costloom.plans import feedback
from costloom.queries.materials import explode_bill_of_materials
from tests.support import (
    to_multiset,
    column,
    header,
    line,
    run_sql,
    make_source,
    get_reference_sql,
)


def test_every_line_is_included_in_bom_or_excluded_with_reason(spark, store):
    lines = [
        line("part", 1, 2, firstname=None),
        line("part", 1, 3, firstname="其他", mode="N"),
        line("銅線", 2, 4, material="part", firstname=None),
        *(line(name) for name in ("不良率", "佣金", "箱才", None)),
        line("part", date=None),
    ]
    version = store.run(
        feedback.rebuild_bill_of_materials,
        make_source(spark, pri=lines, asp=[header(7, "part")]),
    )
    bom_rows = to_multiset(
        version.table("bill_of_materials"),
        "component",
        "sourcing",
        "cost_level",
        "quantity",
        "refreshed_cost",
    )
    assert bom_rows == {
        ("part", "made", 0, 5, 35): 1,
        ("銅線", "bought", None, 4, 8): 1,
    }
    expected_reasons = [
        "defect_allowance",
        "commission",
        "volume_charge",
        "null_name",
        "null_sheet_key",
    ]
    assert column(version.table("lines_set_aside"), "reason") == expected_reasons


def test_bom_explosion_sums_all_paths_and_stops_at_unexpandable_materials(spark, store):
    components_by_material = {
        "top": [
            ("left", 2),
            ("right", 3),
            ("ring", 1),
            ("twice", 4),
            ("undated", 5),
            ("wire", 1),
        ],
        "left": [("core", 10), ("glue", None)],
        "right": [("core", 100), ("wire", None)],
        "core": [("wire", 0.5)],
        "ring": [("ring", 1)],
        "twice": [("wire", 1)],
    }
    lines = [
        line(part, 1, quantity, material=name)
        for name, parts in components_by_material.items()
        for part, quantity in parts
    ]
    lines += [line(material="twice", length=2), line(material="undated", date=None)]
    version = store.run(
        feedback.explode_bill_of_materials, make_source(spark, pri=lines)
    )
    top_bom_df = version.table("exploded_bills").filter("pri_customerid = 'top'")
    assert sorted(
        to_multiset(
            top_bom_df, "component", "kind", "total_quantity", "depth"
        ).elements()
    ) == [
        ("glue", "bought", None, 2),
        ("ring", "loop", 1, 1),
        ("twice", "ambiguous", 4, 1),
        ("undated", "no_bill", 5, 1),
        ("wire", "bought", 1 + 2 * 10 * 0.5 + 3 * 100 * 0.5, 3),
    ]
    expected_unexpanded = {
        ("ring", "loop"): 1,
        ("twice", "ambiguous"): 1,
        ("undated", "no_bill"): 1,
    }
    assert to_multiset(version.table("unexpanded_materials")) == expected_unexpanded


def test_bom_explosion_handles_a_trillion_paths_without_enumerating_them(spark, store):
    lines = [
        line(f"{child}{n + 1}", material=f"{parent}{n}")
        for n in range(41)
        for parent in "ab"
        for child in "ab"
    ]
    exploded_df = store.run(
        feedback.explode_bill_of_materials, make_source(spark, pri=lines)
    ).table("exploded_bills")
    leaves = to_multiset(
        exploded_df.filter("pri_customerid = 'a0'"),
        "component",
        "total_quantity",
        "depth",
    )
    assert leaves == {("a41", 2**40, 41): 1, ("b41", 2**40, 41): 1}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_bom_explosion_matches_brute_force_path_enumeration(spark, folder, request):
    folder = request.getfixturevalue(folder)
    bom_by_sheet = defaultdict(list)
    sheets_by_material = defaultdict(set)
    for row in run_sql(folder, get_reference_sql("rebuild_bill_of_materials"))[1]:
        bom_by_sheet[row[:5]].append(row[5:10])
        sheets_by_material[row[0]].add(row[:5])

    def enumerate_paths(sheet_key):
        for component, sourcing, level, _, quantity in bom_by_sheet[sheet_key]:
            stop_reason = (
                "loop"
                if level is None
                else {0: "no_bill", 1: None}.get(
                    len(sheets_by_material[component]), "ambiguous"
                )
            )
            kind = "bought" if sourcing == "bought" else stop_reason
            for leaf, path_quantity, depth in (
                [((component, kind), 1, 0)]
                if kind
                else enumerate_paths(*sheets_by_material[component])
            ):
                yield leaf, (
                    None
                    if None in (quantity, path_quantity)
                    else quantity * path_quantity
                ), depth + 1

    totals, depths = {}, defaultdict(int)
    for sheet_key in bom_by_sheet:
        for leaf, path_quantity, depth in enumerate_paths(sheet_key):
            key = sheet_key + leaf
            totals[key] = (
                totals.get(key)
                if path_quantity is None
                else (totals.get(key) or 0) + float(path_quantity)
            )
            depths[key] = max(depths[key], depth)
    actual = explode_bill_of_materials(spark, folder).collect()
    assert (
        len(actual) == len(depths) and {row[:7]: row.depth for row in actual} == depths
    )
    assert {row[:7]: row.total_quantity for row in actual} == pytest.approx(totals)
