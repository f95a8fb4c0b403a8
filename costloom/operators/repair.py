"""Repair the header price master from a queue in small batches, or from manual price overrides.

Batching limits the load on downstream systems, which must process every price change. A batch is only a label
on the queue, so any number of batches can be applied in a single join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.money import differs_null_safe
from costloom.functions.rules import ASSEMBLY_KEY, MATERIAL_COLUMN
from costloom.functions.sql import all_not_null, aliased_columns
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.masters import (
    ASP,
    ASPNUM,
    RECOVERY_ASSIGNMENTS,
    assembly_prices,
)
from costloom.operators.ranking import number_rows, top_k
from costloom.operators.updates import delete_matched, update_from

BATCH_SIZE = 50
IS_OUTDATED = differs_null_safe("asp_purprice", "new_price")


def find_repair_candidates(pri: DataFrame, asp: DataFrame) -> DataFrame:
    """Return assemblies with an unambiguous additive price that differs from their existing `asp` row."""
    return (
        assembly_prices(pri)
        .filter("NOT ambiguous")
        .join(ASP.prices(asp), list(ASSEMBLY_KEY))
        .filter(differs_null_safe("price", "asp_price"))
        .selectExpr(
            *ASSEMBLY_KEY,
            "price AS new_price",
            "asp_price AS current_price",
            "pri_rows AS impact_pri_rows",
        )
    )


def get_top_candidates(candidates: DataFrame, k: int = 200) -> DataFrame:
    """Return the `k` candidates that affect the most cost lines."""
    return top_k(candidates, k, [F.desc("impact_pri_rows"), *ASSEMBLY_KEY])


def order_queue(candidates: DataFrame) -> DataFrame:
    """Number the candidates in `queue_no`, smallest impact first."""
    return number_rows(
        candidates.drop("queue_no"), ["impact_pri_rows", *ASSEMBLY_KEY], "queue_no"
    )


def assign_batches(
    queue: DataFrame,
    batch_size: int = BATCH_SIZE,
    first_queue_no: int = 1,
    first_batch_no: int = 1,
) -> DataFrame:
    """Add `batch_no` to a queue that is numbered consecutively from `first_queue_no`."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    return queue.selectExpr(
        "*",
        f"(queue_no - {first_queue_no}) div {batch_size} + {first_batch_no} AS batch_no",
    )


def plan_batches(candidates: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Order the candidates and assign each to a batch."""
    return assign_batches(order_queue(candidates), batch_size)


def apply_batches(asp: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned prices to `asp`, adding each row's `batch_no`, if any, and a `changed` flag."""
    prices = ASP.keyed(plan.select(*ASSEMBLY_KEY, "new_price", "batch_no"))
    return update_from(asp, prices, ASP.key, IS_OUTDATED, RECOVERY_ASSIGNMENTS).drop(
        "new_price", "matched"
    )


def filter_pending(queue: DataFrame, asp: DataFrame) -> DataFrame:
    """Drop queued candidates whose new price is already in `asp`."""
    prices = asp.selectExpr(*ASP.key_as_assembly, "asp_purprice AS new_price")
    return delete_matched(queue, prices, ASSEMBLY_KEY, equal=["new_price"])


def compute_batch_progress(
    plan: DataFrame, asp: DataFrame, last_queue_no: int
) -> DataFrame:
    """Count the updated `asp` rows, affected cost lines and remaining candidates for each planned batch."""
    progress_metrics = aliased_columns(
        updated_rows=f"count_if(in_asp AND {differs_null_safe('asp_price', 'new_price')})",
        impact_pri_rows="sum(impact_pri_rows)",
        remaining_candidates=f"{last_queue_no} - max(queue_no)",
    )
    return (
        plan.join(ASP.prices(asp), list(ASSEMBLY_KEY), "left")
        .groupBy("batch_no")
        .agg(*progress_metrics)
    )


def compute_batch_impact(plan: DataFrame, pri: DataFrame, odi: DataFrame) -> DataFrame:
    """Count the downstream items and cost lines that depend on the materials each batch reprices."""
    dependents = union_by_name(
        [
            odi.selectExpr(f"odi_customerid AS {MATERIAL_COLUMN}", "true AS is_item"),
            pri.selectExpr(f"pri_part AS {MATERIAL_COLUMN}", "false AS is_item"),
        ]
    )
    dependents = dependents.groupBy(MATERIAL_COLUMN).agg(
        *aliased_columns(items="count_if(is_item)", lines="count_if(NOT is_item)")
    )
    materials = plan.groupBy("batch_no", MATERIAL_COLUMN).agg(
        *aliased_columns(size="count(*)", impact="sum(impact_pri_rows)")
    )
    impact_metrics = aliased_columns(
        candidates="sum(size)",
        impact_pri_rows="sum(impact)",
        materials="count(*)",
        odi_rows="coalesce(sum(items), 0)",
        using_lines="coalesce(sum(lines), 0)",
    )
    return (
        join_lookup(materials, dependents, [MATERIAL_COLUMN])
        .groupBy("batch_no")
        .agg(*impact_metrics)
    )


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return the latest override for each fully non-null key, breaking ties by highest id."""
    return (
        overrides.filter(all_not_null(ASP.key))
        .groupBy(*ASP.key)
        .agg(*aliased_columns(latest="max(struct(entered_at, override_id, new_price))"))
        .select(*ASP.key, "latest.*")
    )


def validate_overrides(
    overrides: DataFrame, pri: DataFrame, asp: DataFrame, aspnum: DataFrame
) -> DataFrame:
    """Validate each key's latest override, marking it committed only if all three tables would then agree."""
    outcome = """CASE WHEN in_asp IS NULL THEN 'missing'
                      WHEN new_price <=> asp_price THEN 'unchanged'
                      WHEN NOT ambiguous AND new_price <=> price
                       AND in_aspnum AND new_price <=> aspnum_price THEN 'committed'
                      ELSE 'rolled_back' END"""
    joined = get_latest_overrides(overrides)
    for reference_prices in (
        ASP.prices(asp),
        ASPNUM.prices(aspnum),
        assembly_prices(pri),
    ):
        joined = joined.join(ASP.keyed(reference_prices), list(ASP.key), "left")
    return joined.selectExpr("*", f"{outcome} AS outcome").selectExpr(
        *ASP.key,
        "override_id",
        "new_price",
        "outcome",
        "if(outcome = 'committed', new_price, asp_price) AS asp_purprice",
    )


def apply_overrides(asp: DataFrame, validated_overrides: DataFrame) -> DataFrame:
    """Apply the committed overrides from `validate_overrides` to `asp`."""
    committed = validated_overrides.filter("outcome = 'committed'").select(
        *ASP.key, "new_price"
    )
    return update_from(asp, committed, ASP.key, IS_OUTDATED, RECOVERY_ASSIGNMENTS).drop(
        "new_price", "matched"
    )
