"""Cost update jobs: recalculate the lines, then sync the results to the price masters and the items."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from costloom.errors import AmbiguousPricesError
from costloom.functions.money import differs_null_safe
from costloom.functions.rules import (
    IS_ADDITIVE,
    ASSEMBLY_KEY,
    RULES,
    SHEET_KEY,
    IS_WEIGHTED,
    CostRules,
)
from costloom.functions.sql import all_not_null, quoted
from costloom.operators import additive, fanout, masters, snapshots, weighted
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.masters import MASTERS, assembly_prices
from costloom.operators.reconcile import remaining_work, require_unambiguous
from costloom.operators.updates import union_out_of_scope_rows
from costloom.plans.runs import RunLog, count_flags
from costloom.sources.store import Draft
from costloom.sources.workspace import materialize

ADDITIVE_SYNC_STEPS = {"asp": "step5_asp", "aspnum": "step6_aspnum"}
WEIGHTED_SYNC_STEPS = {"asp": "step4_asp", "aspnum": "step5_aspnum"}

_HANDED_OVER = "weighted_lines"


def additive_update(
    draft: Draft, strict: bool = False, rules: CostRules = RULES
) -> None:
    """Recalculate the additive costs and sync them to both price masters.

    Writes `pri`, `asp`, `aspnum` and `additive_run_log`. Assemblies with conflicting prices are listed in
    `ambiguous_before`, and those excluded from the sync in `ambiguous_after`. With `strict`, any such
    assembly fails the job before it writes.
    """
    run_log = RunLog(draft, "additive_run_log")
    _recalculate_additive(draft, MASTERS, strict, rules)
    _sync_additive(
        draft, MASTERS, materialize(assembly_prices(draft.table("pri"))).rows
    )
    run_log.write("pri", *MASTERS)


def additive_recovery(
    draft: Draft, strict: bool = False, rules: CostRules = RULES
) -> None:
    """Recalculate the additive costs and sync `aspnum`, leaving `asp` for a batched repair.

    Writes the same tables as `additive_update` except `asp`, plus the four counts in `remaining_work`.
    """
    run_log = RunLog(draft, "additive_run_log")
    _recalculate_additive(draft, ["aspnum"], strict, rules)
    cost_aggs = materialize(
        additive.aggregate_stored_costs(draft.table("pri"), rules)
    ).rows
    _sync_additive(
        draft, ["aspnum"], assembly_prices(cost_aggs, pri_rows=additive.LINE_COUNT_AGG)
    )
    run_log.write("pri", "aspnum")
    draft.write("remaining_work", remaining_work(cost_aggs, draft.table("aspnum")))


def weighted_update(
    draft: Draft,
    strict: bool = False,
    rules: CostRules = RULES,
    hand_over: bool = False,
) -> None:
    """Recalculate the weighted costs and sync them to both price masters.

    Writes `pri`, `asp`, `aspnum` and `weighted_run_log`. Each (assembly, step) with conflicting values is
    listed in `weighted_skipped`. With `strict`, any such assembly fails the job before it writes.

    If an additive update follows in the same draft, set `hand_over` to avoid copying the other lines twice:
    only the weighted lines are written, and the additive update merges them into `pri`.
    """
    run_log = RunLog(draft, "weighted_run_log")
    pri, *master_dfs = draft.tables("pri", *MASTERS)
    cost_ranges = materialize(weighted.recalculate_cost_ranges(pri, rules)).rows
    recalculated = weighted.recalculate(pri, rules, cost_ranges)
    skipped = weighted.find_skipped_assemblies(cost_ranges)
    if strict:
        AmbiguousPricesError.unless_empty(
            skipped, "some assemblies have rival defect rates or units"
        )
        require_unambiguous(recalculated, IS_WEIGHTED)
    output_table, lines = (
        (_HANDED_OVER, recalculated.filter(IS_WEIGHTED))
        if hand_over
        else ("pri", recalculated)
    )
    lines = draft.write(output_table, lines, **count_flags(*weighted.STEPS)).rows
    prices = materialize(
        assembly_prices(lines, f"{IS_WEIGHTED} AND {all_not_null(ASSEMBLY_KEY)}")
    ).rows
    sync_steps = ", ".join(map(quoted, WEIGHTED_SYNC_STEPS.values()))
    unsynced = prices.filter("ambiguous").selectExpr(
        *ASSEMBLY_KEY, f"explode(array({sync_steps})) AS step_name"
    )
    with draft.side_by_side() as write:
        write("weighted_skipped", union_by_name([skipped, unsynced]))
        for table, master_df in zip(MASTERS, master_dfs):
            synced = masters.sync(MASTERS[table], master_df, prices)
            write(table, synced, **{WEIGHTED_SYNC_STEPS[table]: "count_if(changed)"})
    run_log.write(output_table, *MASTERS)


def incremental_additive_update(draft: Draft, rules: CostRules = RULES) -> None:
    """Recalculate only the additive sheets that changed since the baseline, including those with deleted lines.

    Writes `pri`, the changed sheets as `touched_sheets` and their additive lines as `recalculated_lines`.
    """
    pri, baseline = draft.tables("pri", "pri_baseline")
    changed_sheets = draft.write(
        "touched_sheets",
        snapshots.touched_sheets(snapshots.line_changes(pri, baseline)),
    )
    flagged_lines = join_lookup(
        pri, changed_sheets.rows.selectExpr("*", "1 AS touched"), SHEET_KEY
    ).fillna({"touched": 0})
    # Partition by `touched` so the affected lines can be recalculated without rescanning the rest.
    flagged_lines = materialize(flagged_lines, partition_by="touched").rows
    affected_lines = flagged_lines.filter("touched = 1")
    unaffected_lines = flagged_lines.filter("touched = 0")
    cost_struct = "struct(pri_cost, pri_clcost, pri_costflag)"
    recalculated = (
        additive.recalculate(
            affected_lines.selectExpr("*", f"{cost_struct} AS stored"), rules
        )
        .filter(IS_ADDITIVE)
        .selectExpr(
            *pri.columns, f"{differs_null_safe('stored', cost_struct)} AS changed"
        )
    )
    lines = draft.write("recalculated_lines", recalculated, **count_flags("changed"))
    draft.write(
        "pri",
        union_by_name(
            [unaffected_lines, affected_lines.filter(f"NOT {IS_ADDITIVE}"), lines.rows]
        ),
    )


def sync_additive_master(draft: Draft, table: str) -> None:
    """Sync the stored additive costs to one price master, recording each row's outcome in `<table>_outcomes`."""
    pri, master_df = draft.tables("pri", table)
    synced = masters.sync_additive(MASTERS[table], master_df, assembly_prices(pri))
    outcomes = draft.write(
        f"{table}_outcomes", synced.select(*master_df.columns, "outcome")
    ).rows
    draft.write(table, outcomes, changed="count_if(outcome = 'updated')")


def sync_weighted_masters(draft: Draft) -> None:
    """Sync the stored weighted costs to both price masters and record price drift in `master_drift`."""
    pri, *master_dfs = draft.tables("pri", *MASTERS)
    prices = materialize(assembly_prices(pri, IS_WEIGHTED)).rows
    synced = {
        table: masters.sync(MASTERS[table], df, prices)
        for table, df in zip(MASTERS, master_dfs)
    }
    with draft.side_by_side() as write:
        write(
            "master_drift",
            union_by_name(
                masters.find_price_drift(MASTERS[table], df)
                for table, df in synced.items()
            ),
        )
        for table, df in synced.items():
            write(table, df, **count_flags("changed"))


def reprice_items(draft: Draft) -> None:
    """Apply the cost view's prices to the items. Writes `odi` and each item's outcome in `item_outcomes`."""
    repriced = fanout.reprice_items(*draft.tables("odi", "pri_aspupdate1"))
    outcomes = draft.write("item_outcomes", repriced).rows
    draft.write(
        "odi", outcomes, **count_flags(*(route.name for route in fanout.ROUTES))
    )


def _recalculate_additive(
    draft: Draft, target_tables: Iterable[str], strict: bool, rules: CostRules
) -> None:
    # Load the masters up front so that a schema mismatch fails the job before anything is written.
    pri, *_ = draft.tables("pri", *target_tables)
    if weighted_lines := draft.written.pop(_HANDED_OVER, None):
        pri = union_out_of_scope_rows(
            weighted_lines.rows.selectExpr(*pri.columns).filter(IS_WEIGHTED),
            pri,
            IS_WEIGHTED,
        )
    sheet_aggs = materialize(additive.aggregate_sheets(pri, rules)).rows
    recalculated = additive.recalculate(pri, rules, sheet_aggs)
    if strict:
        require_unambiguous(pri)
        require_unambiguous(recalculated)
    with draft.side_by_side() as write:
        write("pri", recalculated, **count_flags(*additive.STEPS))
        write(
            "ambiguous_before",
            masters.get_rejected_prices(
                assembly_prices(sheet_aggs, pri_rows=additive.LINE_COUNT_AGG)
            ),
        )


def _sync_additive(
    draft: Draft, target_tables: Iterable[str], prices: DataFrame
) -> None:
    with draft.side_by_side() as write:
        write("ambiguous_after", masters.get_rejected_prices(prices))
        for table in target_tables:
            synced = masters.sync_additive(MASTERS[table], draft.table(table), prices)
            write(table, synced, **{ADDITIVE_SYNC_STEPS[table]: "count_if(changed)"})
