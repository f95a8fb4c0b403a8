"""Test material and wait-for graph traversals and the cost feedback loop against pure Python implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest

from costloom.functions.money import to_money
from costloom.functions.rules import IS_ADDITIVE
from costloom.operators import additive, blocking, crowds, materials, stand_ins
from costloom.operators.updates import update_where
from costloom.plans import feedback
from costloom.queries.materials import converge_cost_feedback
from costloom.sources.tables import open_source
from costloom.sources.workspace import materialize
from tests import by_hand
from tests.support import (
    to_multiset,
    column,
    make_df,
    header,
    line,
    make_request_sample,
    read_stored_rows,
    write_tables,
)


def make_lines_from_edges(edges):
    return [line(f"M{component}", material=f"M{parent}") for parent, component in edges]


def make_complex_graph():
    """Build cost lines forming a 300-edge chain, a ladder, cycles of different lengths with tails, and a random sparse graph."""
    rng = Random(3)
    chain = [(n, n + 1) for n in range(300)]
    ladder = [(n, n + step) for n in range(400, 410) for step in (1, 2)]
    cycles = [
        (500, 500),
        (501, 500),
        *((510 + n, 510 + (n + 1) % 7) for n in range(7)),
        (520, 512),
        (513, 290),
    ]
    sparse = [(rng.randrange(600, 750), rng.randrange(600, 750)) for _ in range(190)]
    null_key_lines = [line("M1", material=None), line(None, material="M1")]
    return (
        make_lines_from_edges(chain + ladder + cycles + sparse + chain[:5])
        + null_key_lines
    )


def test_material_levels(spark):
    lines = make_complex_graph()
    graph = by_hand.build_dependency_graph(lines)
    expected = {
        (material, len(graph[material]), level): 1
        for material, level in by_hand.compute_levels(graph).items()
    }
    assert (
        to_multiset(materials.material_levels(make_df(spark, "pri", lines))) == expected
    )


def test_finds_materials_affected_by_price_changes(spark):
    lines = make_complex_graph()
    graph = by_hand.build_dependency_graph(lines)
    origins = {"M299", "M408", "M409", *sorted(graph)[-12:]}
    pri_df = make_df(spark, "pri", lines)
    dependents_df = materials.dependent_materials(
        pri_df, pri_df.filter(pri_df.pri_customerid.isin(*origins))
    )
    assert to_multiset(dependents_df) == {
        (material, *nearest): 1
        for material, nearest in by_hand.find_reachable(graph, origins).items()
    }


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materializations = []
    original_materialize = materials.materialize

    def record_materialization(df, **metrics):
        materializations.append(original_materialize(df, **metrics))
        return materializations[-1]

    monkeypatch.setattr(materials, "materialize", record_materialization)
    levels_df = materials.material_levels(
        make_df(spark, "pri", make_lines_from_edges((n, n + 1) for n in range(1000)))
    )
    assert levels_df.groupBy().max("cost_level").first()[0] == 999
    assert len(materializations) <= 12


def test_detects_blocking_chains_and_deadlock_cycles(spark):
    rng = Random(5)
    long_chain = {n: n + 1 for n in range(1, 200)}
    cycle_with_tail = {n: n + 1 for n in range(1, 54)} | {54: 10}
    samples = [long_chain, cycle_with_tail]
    for size in (2, 3, 5, 8, 13, 21, 34, 55, 89):
        samples.append({n: rng.randint(-1, size) for n in range(size)})
        samples.append(dict(enumerate(rng.sample(range(1, size + 1), size), 1)))
    rows = [
        make_request_sample(0, session, server_id=server, blocking_session_id=blocker)
        for server, waits in enumerate(samples)
        for session, blocker in waits.items()
    ]

    expected_chains = Counter()
    cycles = {}
    blocked_counts = defaultdict(int)
    for server, sample in enumerate(samples):
        waits = {
            session: blocker
            for session, blocker in sample.items()
            if 0 < blocker != session
        }
        for session in waits:
            path = [session]
            while (
                next_blocker := waits[path[-1]]
            ) in waits and next_blocker not in path:
                path.append(next_blocker)
            expected_chains[
                (
                    server,
                    session,
                    *(
                        (None, None, True)
                        if next_blocker in path
                        else (next_blocker, len(path), False)
                    ),
                )
            ] += 1
            if next_blocker in path:
                cycle = path[path.index(next_blocker) :]
                blocked_counts[server, min(cycle)] += session not in cycle
                if session == min(cycle):
                    cycles[server, session] = (len(cycle), ">".join(map(str, cycle)))

    traced_waits = blocking.trace_waits(make_df(spark, "requests", rows + rows[::7]))
    assert (
        to_multiset(blocking.blocking_chains(traced_waits).drop("sample_ts"))
        == expected_chains
    )
    expected_cycles = {
        (*cycle_key, *cycle, blocked_counts[cycle_key]): 1
        for cycle_key, cycle in cycles.items()
    }
    assert (
        to_multiset(blocking.deadlock_cycles(traced_waits).drop("sample_ts"))
        == expected_cycles
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_feedback_loop_matches_repeated_full_recalculation(
    spark, store, folder, request
):
    folder = request.getfixturevalue(folder)
    lines = read_stored_rows(folder, "pri")
    asp = read_stored_rows(folder, "asp")
    iterations = by_hand.converge(lines, asp)
    version = store.run(feedback.converge_cost_feedback, open_source(spark, folder))
    cost_columns = ("pri_nbr", "pri_tbprice", "pri_cost", "pri_clcost")
    price_columns = ("asp_id", "asp_vendormaterialno", "asp_purprice")
    assert to_multiset(version.table("pri"), *cost_columns) == Counter(
        by_hand.key(row, cost_columns) for row in lines
    )
    assert to_multiset(version.table("asp"), *price_columns) == Counter(
        by_hand.key(row, price_columns) for row in asp
    )
    assert version.tables["feedback_log"].count == iterations > 1


def test_prices_propagate_through_chains_but_not_cycles(spark, tmp_path):
    lines = [
        line("bought", 0, 2, material="low"),
        line("low", 0, 2, material="middle"),
        line("middle", None, 2, material="top"),
        line("top", 1, 2, material="looping"),
        line("looping", 1, 2, material="looping"),
        line("top", 0, 2, material=None),
        line("top", 0, 2, material="unnumbered", assembly=None),
    ]
    asp = [
        header(1, material)
        for material in ("bought", "low", "middle", "top", "looping")
    ]
    result_df = converge_cost_feedback(
        spark, write_tables(tmp_path, pri=lines, asp=asp)
    )
    assert column(result_df, "pri_cost") == [2, 4, 8, 2, 2, 16, 16]
    assert column(result_df, "frozen") == [
        False,
        False,
        False,
        True,
        True,
        False,
        False,
    ]


def test_recalculating_representatives_matches_recalculating_all_lines(
    spark, awkward_dir
):
    def recalculate_before_and_after_repricing(lines_df):
        lines_df = materialize(
            additive.recalculate(lines_df).drop(*additive.STEPS)
        ).rows
        repriced_df = update_where(
            lines_df,
            f"{IS_ADDITIVE} AND pri_part = '銅線'",
            {"pri_tbprice": to_money("7")},
        )
        return additive.recalculate(repriced_df)

    pri_df = open_source(spark, awkward_dir).table("pri")
    assigned_df = stand_ins.assign_representatives(pri_df, "pri_part = '銅線'")
    collapsed_df = stand_ins.collapse_to_representatives(assigned_df)
    assert collapsed_df.count() < 0.7 * pri_df.count()
    assert to_multiset(
        stand_ins.expand_representatives(
            assigned_df, recalculate_before_and_after_repricing(collapsed_df)
        )
    ) == to_multiset(recalculate_before_and_after_repricing(pri_df), *pri_df.columns)


def test_small_sheets_option_matches_default_recalculation(spark, awkward_dir):
    pri_df = open_source(spark, awkward_dir).table("pri")
    assert to_multiset(additive.recalculate(pri_df, small_sheets=True)) == to_multiset(
        additive.recalculate(pri_df)
    )


def test_prices_propagate_through_skewed_and_small_sheets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(crowds, "WINDOW_ROWS", 2)
    lines = [
        line("bought", 0, 2, material="low"),
        *(line("low", 0, n, material="crowded") for n in (1, 2, 3)),
    ]
    lines.append(line("crowded", 0, 2, material="top"))
    asp = [header(1, material) for material in ("bought", "low", "crowded")]
    result_df = converge_cost_feedback(
        spark, write_tables(tmp_path, pri=lines, asp=asp)
    )
    assert column(result_df, "pri_clcost") == [2, 12, 12, 12, 24]
