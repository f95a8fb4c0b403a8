"""The loop from costs to master prices and back into the lines that use those materials."""

import logging
import sys
from itertools import count

from pyspark.sql import DataFrame

from costloom.functions.rules import (
    IS_ADDITIVE,
    MATERIAL_COLUMN,
    RULES,
    SHEET_KEY,
    CostRules,
)
from costloom.functions.sql import column_map
from costloom.operators import additive, bills, masters, propagation, stand_ins
from costloom.operators.crowds import flag_skewed_groups
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.masters import ASP, assembly_prices
from costloom.operators.materials import material_levels
from costloom.operators.sieves import BloomFilter
from costloom.operators.updates import union_out_of_scope_rows
from costloom.plans.runs import count_flags
from costloom.sources.store import Draft
from costloom.sources.workspace import WrittenTable, materialize

log = logging.getLogger(__name__)

_REPORT_COLUMNS = ("target_table", "row_id", "material", "old_price", "new_price")
_REPORT_COLUMNS_BY_TABLE = {
    "pld": ("pld_nbr", "pld_id", "old_price", "pld_price"),
    "pri": ("pri_nbr", "pri_part", "old_price", "pri_tbprice"),
    "odi": ("odi_nbr", "odi_customerid", "old_price", "odi_price"),
}


def propagate_master_prices(draft: Draft, rules: CostRules = RULES) -> None:
    """Propagate each `asp` price that changed since the last propagation one step downstream, exactly once.

    Changes are detected regardless of their origin. `asp_propagated` stores the last propagated prices; if it is
    missing, every price is treated as new. Writes that table along with `pri`, `odi` and, if present, `pld`.
    Repriced rows are listed in `propagated_prices`, and prices that can't be applied to a table in
    `uncarried_prices`. Tables are read from the store when available.
    """
    draft.prefer_store()
    pri, asp, odi = draft.tables("pri", "asp", "odi")
    last_propagated = draft.table_if_any("asp_propagated")
    pld = draft.table_if_any("pld")
    prices = materialize(
        propagation.detect_price_changes(
            asp, asp.limit(0) if last_propagated is None else last_propagated
        )
    ).rows
    material_changes = materialize(propagation.get_material_price_changes(prices)).rows
    repriced = {
        "pri": propagation.propagate_to_lines(
            pri.selectExpr("*", "pri_tbprice AS old_price"), material_changes, rules
        ),
        "odi": propagation.propagate_to_items(
            odi.selectExpr("*", "odi_price AS old_price"), material_changes
        ),
    }
    if pld is not None:
        repriced["pld"] = propagation.propagate_to_lists(
            pld.selectExpr("*", "pld_price AS old_price"), prices
        )
    change_reports = (
        df.filter("repriced").selectExpr(f"'{name}'", *_REPORT_COLUMNS_BY_TABLE[name])
        for name, df in repriced.items()
    )
    with draft.side_by_side() as write:
        for name, df in repriced.items():
            write(name, df, **count_flags("repriced"))
        write(
            "propagated_prices",
            union_by_name(df.toDF(*_REPORT_COLUMNS) for df in change_reports),
        )
        write(
            "uncarried_prices", propagation.uncarried_prices(prices, material_changes)
        )
        # Null prices are not propagated, so keep the last propagated price as the baseline for the next change.
        write(
            "asp_propagated",
            prices.selectExpr(
                *ASP.key, f"coalesce(new_price, old_price) AS {ASP.price}"
            ),
        )
        if not draft.stored("asp"):
            write("asp", asp)


def rebuild_bill_of_materials(draft: Draft, rules: CostRules = RULES) -> None:
    """Rebuild `material_levels` and `bill_of_materials` from the cost lines and today's master prices.

    Every line that is on no bill is listed with the reason in `lines_set_aside`.
    """
    pri, asp = draft.tables("pri", "asp")
    lines = bills.classify_bom_lines(
        pri, draft.write("material_levels", material_levels(pri)).rows, rules
    )
    with draft.side_by_side() as write:
        write("bill_of_materials", bills.priced(bills.aggregate_components(lines), asp))
        write(
            "lines_set_aside",
            lines.selectExpr("pri_nbr", "set_aside AS reason").filter(
                "reason IS NOT NULL"
            ),
        )


def explode_bill_of_materials(draft: Draft, rules: CostRules = RULES) -> None:
    """Explode every sheet through all levels of in-house parts into `exploded_bills`.

    In-house materials that could not be expanded are listed in `unexpanded_materials`.
    """
    pri = draft.table("pri")
    direct_components = bills.aggregate_components(
        bills.classify_bom_lines(pri, materialize(material_levels(pri)).rows, rules)
    )
    direct_components = materialize(
        direct_components.select(
            *SHEET_KEY, "component", "sourcing", "cost_level", "quantity"
        )
    ).rows
    in_house_components = materialize(
        bills.find_in_house_components(direct_components)
    ).rows
    with draft.side_by_side() as write:
        write(
            "exploded_bills", bills.explode_bom(direct_components, in_house_components)
        )
        write("unexpanded_materials", in_house_components.filter("kind IS NOT NULL"))


def converge_cost_feedback(draft: Draft, rules: CostRules = RULES) -> None:
    """Recalculate costs, sync `asp` and propagate its prices to the additive lines until prices converge.

    Materials that depend on a BOM cycle would never converge. They receive no propagated prices and are listed
    in `frozen_materials`. Writes `pri`, `asp` and the change counts per pass in `feedback_log`.

    Each pass processes a few narrow representative rows per unconverged sheet. The full lines are written once,
    and only the additive ones go through a single shuffle.
    """
    pri, asp = draft.tables("pri", "asp")
    price_sources = (
        propagation.get_material_prices(asp)
        .filter("listings = 1")
        .selectExpr("pri_part", "true AS feeds")
    )
    price_sources = materialize(price_sources).rows
    # False positives are harmless: the line becomes its own representative and matches no price.
    bloom_filter = BloomFilter(price_sources.select("pri_part"))
    may_be_repriced = f"may_be_fed AND {stand_ins.IS_OWN_REPRESENTATIVE}"
    full_lines = stand_ins.assign_representatives(
        bloom_filter.marked(pri, ["pri_part"], "may_be_fed"), may_be_repriced, rules
    )
    lines, has_skew = flag_skewed_groups(
        materialize(stand_ins.collapse_to_representatives(full_lines)).rows, SHEET_KEY
    )
    # With purchased materials as the lowest level, a material's level bounds the passes a price needs to reach it.
    materials = union_by_name(
        [
            lines.select(MATERIAL_COLUMN),
            price_sources.selectExpr(f"pri_part AS {MATERIAL_COLUMN}"),
        ]
    )
    levels = materialize(material_levels(pri, materials)).rows
    roles = materialize(_classify_material_roles(lines, price_sources, levels)).rows
    # Lines with a null material number have no level, so they can be repriced in every pass.
    last_pass_expr = (
        f"coalesce(last_pass, if({MATERIAL_COLUMN} IS NULL, {sys.maxsize}, 1))"
    )
    recalculated = join_lookup(
        _recalculate_representatives(lines, has_skew, rules),
        roles.drop("feeds"),
        [MATERIAL_COLUMN],
    )
    recalculated = recalculated.withColumns(column_map(last_pass=last_pass_expr))
    prices = join_lookup(
        asp, roles.withColumnRenamed(MATERIAL_COLUMN, "asp_id"), ["asp_id"]
    ).fillna(1, "last_pass")

    converged_lines = []
    converged_prices = []
    pass_metrics = []
    current_pass = _write_pass_lines(
        recalculated, 1, changed=_count_recosted_lines(otherwise="recosted")
    )
    for pass_number in count(1):
        synced = masters.sync_additive(ASP, prices, assembly_prices(current_pass.rows))
        synced = _write_pass(
            synced.selectExpr(*prices.columns, "changed"),
            pass_number,
            **count_flags("changed"),
        )
        converged_lines.append(current_pass.rows.filter("settled = 1"))
        converged_prices.append(synced.rows.filter("settled = 1"))
        lines = current_pass.rows.filter("settled = 0").drop(
            "repriced", *additive.STEPS
        )
        prices = synced.rows.filter("settled = 0").drop("changed")

        master_prices = synced.rows.filter("feeds").selectExpr(
            "asp_id AS pri_part", "asp_purprice AS master_price"
        )
        flagged_lines = bloom_filter.marked(lines, ["pri_part"], "may_be_fed")
        repriced = propagation.apply_master_prices(
            flagged_lines.filter(may_be_repriced),
            master_prices,
            stand_ins.IS_OWN_REPRESENTATIVE,
        )
        recalculated = _recalculate_representatives(
            union_out_of_scope_rows(repriced, flagged_lines, may_be_repriced).drop(
                "may_be_fed"
            ),
            has_skew,
            rules,
        )
        next_pass = _write_pass_lines(
            recalculated,
            pass_number + 1,
            changed=_count_recosted_lines(),
            **count_flags("repriced"),
        )

        pass_metrics.append(
            (
                pass_number,
                current_pass.tallies["changed"],
                synced.tallies["changed"],
                next_pass.tallies["repriced"],
            )
        )
        log.info(
            "pass %d recosted %d lines, changed %d prices and repriced %d lines",
            *pass_metrics[-1],
        )
        if not next_pass.tallies["repriced"]:
            break
        current_pass = next_pass

    history = draft.spark.sql(f"VALUES {', '.join(map(str, pass_metrics))}")
    with draft.side_by_side() as write:
        write(
            "pri",
            stand_ins.expand_representatives(
                full_lines, union_by_name([*converged_lines, lines])
            ),
        )
        write("asp", union_by_name([*converged_prices, prices]))
        write(
            "frozen_materials",
            levels.filter("cost_level IS NULL").select(MATERIAL_COLUMN),
        )
        write(
            "feedback_log",
            history.toDF(
                "pass_no", "recosted_lines", "changed_prices", "repriced_lines"
            ),
        )


def _recalculate_representatives(
    lines: DataFrame, has_skew: bool, rules: CostRules
) -> DataFrame:
    """Recalculate representative rows in one shuffle, except skewed (`crowded`) sheets, which are spread across tasks."""
    non_skewed = additive.recalculate(
        lines.filter("NOT crowded"), rules, small_sheets=True
    )
    return (
        union_by_name(
            [non_skewed, additive.recalculate(lines.filter("crowded"), rules)]
        )
        if has_skew
        else non_skewed
    )


def _write_pass(rows: DataFrame, pass_number: int, **tallies: str) -> WrittenTable:
    """Materialize a pass's rows, partitioned by `settled` so later passes can skip converged rows."""
    return materialize(
        rows.withColumns(column_map(settled=f"int(last_pass = {pass_number})")),
        "settled",
        **tallies,
    )


def _write_pass_lines(
    lines: DataFrame, pass_number: int, **tallies: str
) -> WrittenTable:
    """Write representatives with `_write_pass`. Non-additive rows never change and are kept only for later sheet totals."""
    return _write_pass(
        lines.filter(f"{IS_ADDITIVE} OR last_pass > {pass_number}"),
        pass_number,
        **tallies,
    )


def _count_recosted_lines(otherwise: str = "0") -> str:
    return f"coalesce(sum(if({' OR '.join(additive.STEPS)}, lines, {otherwise})), 0)"


def _classify_material_roles(
    lines: DataFrame, price_sources: DataFrame, levels: DataFrame
) -> DataFrame:
    """Flag the materials that supply prices (`feeds`) and compute `last_pass` for those that consume them.

    Level 0 prices are final after the first pass, and each higher level needs one more. Materials that
    consume no prices are also final after the first pass, so later passes process progressively fewer lines.
    """
    consumers = (
        join_lookup(
            lines.filter(stand_ins.IS_OWN_REPRESENTATIVE),
            price_sources,
            ["pri_part"],
            "semi",
        )
        .select(MATERIAL_COLUMN)
        .distinct()
    )
    consumer_last_pass = consumers.join(levels, MATERIAL_COLUMN).selectExpr(
        MATERIAL_COLUMN, "cost_level + 1 AS last_pass"
    )
    return consumer_last_pass.join(
        price_sources.withColumnRenamed("pri_part", MATERIAL_COLUMN),
        MATERIAL_COLUMN,
        "full",
    )
