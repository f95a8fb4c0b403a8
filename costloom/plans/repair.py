"""Repair `asp` from a persisted queue, across as many runs as downstream systems require."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame

from costloom.errors import CostloomError
from costloom.functions.money import MONEY_TYPE
from costloom.functions.rules import ASSEMBLY_KEY
from costloom.functions.sql import all_not_null
from costloom.operators import repair
from costloom.operators.joins import union_by_name
from costloom.operators.masters import ASP
from costloom.operators.reconcile import find_ambiguous_prices, require_unambiguous
from costloom.plans.runs import count_flags, now
from costloom.sources.store import Draft

log = logging.getLogger(__name__)

_QUEUE_BOUNDS = {
    "first": "coalesce(min(queue_no), 1)",
    "last": "coalesce(max(queue_no), 0)",
}


def queue_repairs(draft: Draft, strict: bool = False) -> None:
    """Write the prices that need repair to `repair_queue`, overwriting any existing queue.

    Assemblies with conflicting prices are excluded and listed in `repair_ambiguous`. With `strict`, they
    fail the job before anything is written.
    """
    pri, asp = draft.tables("pri", "asp")
    if strict:
        require_unambiguous(pri)
    with draft.side_by_side() as write:
        write("repair_ambiguous", find_ambiguous_prices(pri))
        write(
            "repair_queue",
            repair.order_queue(repair.find_repair_candidates(pri, asp)),
            **_QUEUE_BOUNDS,
        )
        if not draft.store.holds(draft.source):
            write("asp", asp)
    draft.notes["repair"] = {
        "runs": 0,
        "batches": 0,
        "lines": _get_lines_version(draft),
    }
    log.info("%d prices need repair", draft.written["repair_queue"].count)


def repair_batches(
    draft: Draft, batch_size: int = repair.BATCH_SIZE, max_batches: int | None = None
) -> None:
    """Apply up to `max_batches` batches from the persisted queue, or all of them by default.

    Writes `asp`, the remaining `repair_queue`, this run's `repaired_prices` and the cumulative
    `repair_progress`, with each batch's timestamp in `applied_at`. The tables are published atomically, and
    every run reads `asp` from the same store as the queue, regardless of its source, so no candidate is lost
    or applied twice.
    """
    draft.prefer_store()
    queue = draft.stored("repair_queue")
    if queue is None:
        raise CostloomError("there is no repair queue yet; queue the repairs first")
    state = draft.notes["repair"]
    if state["lines"] != _get_lines_version(draft):
        raise CostloomError(
            "the cost lines have changed since the repairs were queued; queue them again"
        )
    pending = queue.rows
    start = queue.tallies["first"]
    if queue.tallies["last"] - start + 1 != queue.count:
        # Renumber the queue to close the gaps left by manual price corrections.
        pending, start = repair.order_queue(pending), 1
    limit = (
        queue.count
        if max_batches is None
        else min(queue.count, max_batches * batch_size)
    )
    plan = repair.assign_batches(
        pending.filter(f"queue_no < {start + limit}"),
        batch_size,
        start,
        state["batches"] + 1,
    )

    asp = draft.table("asp")
    progress = repair.compute_batch_progress(plan, asp, start + queue.count - 1)
    progress = progress.selectExpr(
        "batch_no",
        f"{state['runs'] + 1}L AS run_no",
        "* EXCEPT (batch_no)",
        f"{now()} AS applied_at",
    )
    previous_progress = [draft.stored("repair_progress").rows] if state["runs"] else []
    repaired = repair.apply_batches(asp, plan)
    with draft.side_by_side() as write:
        write("asp", repaired, **count_flags("changed"))
        write("repair_queue", repair.filter_pending(pending, repaired), **_QUEUE_BOUNDS)
        write(
            "repaired_prices",
            plan.select(*ASSEMBLY_KEY, "current_price", "new_price", "batch_no"),
        )
        write("repair_progress", union_by_name([*previous_progress, progress]))
    draft.notes["repair"] = {
        **state,
        "runs": state["runs"] + 1,
        "batches": draft.written["repair_progress"].count,
    }


def apply_repair(
    draft: Draft, batch_size: int = repair.BATCH_SIZE, strict: bool = False
) -> None:
    """Queue and apply all repairs without recalculating costs."""
    queue_repairs(draft, strict)
    repair_batches(draft, batch_size)


def override_prices(draft: Draft) -> None:
    """Apply the manual price overrides that match both `pri` and `aspnum`.

    Writes `asp` and records each key's outcome in `override_outcomes`. Overrides that were rolled back, match
    no `asp` row or have a null key go to `overrides_set_aside`. Cost tables are read from the store if present.
    """
    _apply_overrides(draft, draft.table("price_overrides"))


def override_price(
    draft: Draft, material: str, assembly: str, price: Decimal | None
) -> None:
    """Override a single price, or clear it if `price` is None, using the same rules as `override_prices`."""
    price_expr = f"cast({'NULL' if price is None else f'{price:f}BD'} AS {MONEY_TYPE}) AS new_price"
    key_df = ASP.single_key(draft.spark, material, assembly)
    _apply_overrides(
        draft,
        key_df.selectExpr(
            "*", "1L AS override_id", price_expr, f"{now()} AS entered_at"
        ),
    )


def _apply_overrides(draft: Draft, overrides: DataFrame) -> None:
    draft.prefer_store()
    pri, asp, aspnum = draft.tables("pri", "asp", "aspnum")
    counts = {
        name: f"count_if(outcome = '{name}')"
        for name in ("committed", "unchanged", "rolled_back", "missing")
    }
    outcomes = draft.write(
        "override_outcomes",
        repair.validate_overrides(overrides, pri, asp, aspnum),
        **counts,
    ).rows
    columns = (*ASP.key, "override_id", "new_price")
    rejected_dfs = [
        outcomes.filter("outcome IN ('missing', 'rolled_back')").select(
            *columns, "outcome"
        ),
        overrides.filter(f"NOT {all_not_null(ASP.key)}")
        .selectExpr(*columns, "'no_key' AS outcome")
        .distinct(),
    ]
    with draft.side_by_side() as write:
        write("asp", repair.apply_overrides(asp, outcomes), **count_flags("changed"))
        write("overrides_set_aside", union_by_name(rejected_dfs))


def _get_lines_version(draft: Draft) -> str | None:
    """Return the folder name of the stored cost lines, which serves as a version ID as it changes on every write."""
    lines = draft.stored("pri")
    return lines and lines.folder_name
