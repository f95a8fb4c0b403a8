"""Carrying changed master prices on, against values worked out by hand."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from costloom.plans import feedback, loading, nightly, repair
from costloom.sources.schemas import COST_TABLES
from costloom.sources.tables import open_source
from tests.support import (
    amount,
    make_arrow_table,
    to_multiset,
    column,
    header,
    inner,
    line,
    make_source,
)

CHANGES = {
    "repair": lambda store: store.run(repair.apply_repair),
    "override": lambda store: store.run(
        repair.override_price, material="M1", assembly="A1", price=Decimal(12)
    ),
    "nightly": lambda store: nightly.scheduled_cost_update(
        store.latest(), store, "night-1"
    ),
}


def item(number, material, price):
    return {"odi_nbr": number, "odi_customerid": material, "odi_price": price}


def quote(number, material, price, assembly="A1"):
    return {
        "pld_nbr": number,
        "pld_id": material,
        "pld_vendormaterialno": assembly,
        "pld_price": price,
    }


def export_without_metadata(spark, export_dir: Path, **tables):
    for name in {*COST_TABLES, *tables}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), export_dir / f"{name}.parquet"
        )
    return open_source(spark, export_dir)


@pytest.mark.parametrize("change", CHANGES)
def test_price_change_from_any_job_propagates_exactly_once(
    spark, store, tmp_path, change
):
    tables = {
        "pri": [
            line(price=12, cost=12, total=12, nbr=1),
            line("M1", 10, 2, 20, material="M2", total=20, nbr=2),
            line("M1", 10, mode="N", material="M3", nbr=3),
        ],
        "asp": [header(10), header(20, "M2")],
        "aspnum": [inner(12), inner(20, "M2")],
        "odi": [item(1, "M1", 11.5), item(2, "M2", 23)],
        "pld": [quote(1, "M1", 10), quote(2, "M2", 19), quote(3, "M1", 10, "a1")],
    }
    store.run(
        loading.load_cost_tables, export_without_metadata(spark, tmp_path, **tables)
    )
    CHANGES[change](store)
    propagated_df = store.run(feedback.propagate_master_prices).table(
        "propagated_prices"
    )
    expected = [
        ("odi", 1, "M1", amount(11.5), amount(13.8)),
        ("pld", 1, "M1", 10, 12),
        ("pri", 2, "M1", 10, 12),
    ]
    assert sorted(to_multiset(propagated_df).elements()) == expected

    version = store.run(feedback.propagate_master_prices)
    assert (
        version.table("propagated_prices").isEmpty()
        and version.table("uncarried_prices").isEmpty()
    )
    assert column(version.table("pri"), "pri_cost") == [12, 24, 0]
    assert column(version.table("odi"), "odi_price", order="odi_nbr") == [
        amount(13.8),
        23,
    ]
    assert column(version.table("pld"), "pld_price", order="pld_nbr") == [12, 19, 10]


def test_reports_prices_that_cannot_be_propagated(spark, store):
    price_changes = {
        "erased": [(4, None)],
        "rival": [(4, 5), (4, 4)],
        "agreed": [(4, 6), (4, 6)],
        "was free": [(0, 7)],
    }
    asp_before, asp_after = (
        [
            header(price_pair[index], name, f"A{n}")
            for name, price_pairs in price_changes.items()
            for n, price_pair in enumerate(price_pairs, 1)
        ]
        for index in (0, 1)
    )
    odi, pld = (
        [make_row(n, name, 4) for n, name in enumerate(price_changes)]
        for make_row in (item, quote)
    )
    pri = [line(name, 4) for name in price_changes]
    source = make_source(
        spark, pri=pri, odi=odi, pld=pld, asp=asp_after, asp_propagated=asp_before
    )
    version = store.run(feedback.propagate_master_prices, source)
    assert column(version.table("pld"), "pld_price", order="pld_nbr") == [4, 5, 6, 7]
    assert column(version.table("pri"), "pri_tbprice") == [4, 4, 6, 7]
    assert column(version.table("odi"), "odi_price", order="odi_nbr") == [4, 4, 6, 4]
    assert set(
        to_multiset(
            version.table("uncarried_prices"), "asp_id", "target_table", "reason"
        )
    ) == {
        *(("erased", table, "no_price") for table in ("pld", "pri", "odi")),
        *(("rival", table, "rival_prices") for table in ("pri", "odi")),
        ("was free", "odi", "no_proportion"),
    }
    assert ("erased", "A1", 4) in to_multiset(version.table("asp_propagated"))


def test_all_prices_are_treated_as_new_without_propagation_state(
    spark, store, tmp_path
):
    source = export_without_metadata(
        spark, tmp_path, pri=[line("bought", 4)], asp=[header(5, "bought")]
    )
    assert column(
        store.run(feedback.propagate_master_prices, source).table("pri"), "pri_cost"
    ) == [5]
