"""Carrying master prices back into what depends on them: price lists, cost lines and items."""

from pyspark.sql import DataFrame

from costloom.functions import money
from costloom.functions.rules import IS_COSTED, RULES, CostRules
from costloom.functions.sql import (
    holds,
    explode_labelled_rows,
    aliased_columns,
    only_if,
)
from costloom.operators.joins import join_lookup
from costloom.operators.lines import line_cost
from costloom.operators.masters import ASP
from costloom.operators.updates import update_if_changed, update_from

_HAS_POSITIVE_PRICES = "former_price > 0 AND master_price > 0"


def get_material_prices(asp: DataFrame) -> DataFrame:
    """Aggregate `asp` by material (`pri_part`) into a `listings` count, with `master_price` set if that count is 1."""
    aggregations = aliased_columns(
        listings="count(*)", master_price=only_if("count(*) = 1", "min(asp_purprice)")
    )
    return asp.groupBy(*aliased_columns(pri_part="asp_id")).agg(*aggregations)


def apply_master_prices(
    pri: DataFrame, prices: DataFrame, scope: str, flag_column: str = "repriced"
) -> DataFrame:
    """Update each line matching `scope` with the non-null `master_price` of the material it references."""
    non_null_prices = prices.filter("master_price IS NOT NULL").select(
        "pri_part", "master_price"
    )
    is_stale = f"({scope}) AND {money.differs_null_safe('pri_tbprice', 'master_price')}"
    updated_lines = update_from(
        pri,
        non_null_prices,
        ["pri_part"],
        is_stale,
        {"pri_tbprice": "master_price"},
        flag_column,
    )
    return updated_lines.drop("master_price", "matched")


def detect_price_changes(asp: DataFrame, last_propagated: DataFrame) -> DataFrame:
    """Return every `asp` key with its `new_price`, last propagated `old_price` (if any) and change flag `moved`."""
    new_prices = asp.selectExpr(*ASP.key, f"{ASP.price} AS new_price")
    old_prices = last_propagated.select(*ASP.key, ASP.price)
    joined_df = new_prices.join(
        old_prices.withColumnRenamed(ASP.price, "old_price"), list(ASP.key), "left"
    )
    return joined_df.selectExpr(
        "*", f"{money.differs_null_safe('old_price', 'new_price')} AS moved"
    )


def get_material_price_changes(prices: DataFrame) -> DataFrame:
    """Return `former_price` and `master_price` for each material (`pri_part`) flagged by `detect_price_changes`.

    Lines and items reference a material without an assembly, so its price is null unless all its rows agree.
    """

    def common_price(column: str) -> str:
        return only_if(
            f"count({column}) = count(*) AND min({column}) = max({column})",
            f"min({column})",
        )

    aggregations = aliased_columns(
        former_price=common_price("old_price"),
        master_price=common_price("new_price"),
        moved="bool_or(moved)",
    )
    return (
        prices.groupBy(*aliased_columns(pri_part="asp_id"))
        .agg(*aggregations)
        .filter("moved")
        .drop("moved")
    )


def uncarried_prices(prices: DataFrame, material_changes: DataFrame) -> DataFrame:
    """Return the changes from `detect_price_changes` that can't be propagated, with a `reason` per target table."""
    null_price_clause = "WHEN new_price IS NULL THEN 'no_price'"
    invalid_price_clauses = (
        f"{null_price_clause} WHEN master_price IS NULL THEN 'rival_prices'"
    )
    clauses_by_table = {
        "pld": null_price_clause,
        "pri": invalid_price_clauses,
        "odi": f"{invalid_price_clauses} WHEN NOT {holds(_HAS_POSITIVE_PRICES)} THEN 'no_proportion'",
    }
    reasons = explode_labelled_rows(
        "target_table",
        {
            table: {"reason": f"CASE {clauses} END"}
            for table, clauses in clauses_by_table.items()
        },
    )
    joined_df = join_lookup(
        prices.filter("moved"),
        material_changes.withColumnRenamed("pri_part", "asp_id"),
        ["asp_id"],
    )
    return joined_df.selectExpr(*ASP.key, "old_price", "new_price", reasons).filter(
        "reason IS NOT NULL"
    )


def propagate_to_lists(pld: DataFrame, prices: DataFrame) -> DataFrame:
    """Copy changed, non-null prices from `detect_price_changes` to matching price list lines. Adds `repriced`."""
    join_keys = ("pld_id", "pld_vendormaterialno")
    changed_prices = (
        prices.filter("moved AND new_price IS NOT NULL")
        .select(*ASP.key, "new_price")
        .toDF(*join_keys, "new_price")
    )
    is_stale = money.differs_null_safe("pld_price", "new_price")
    return update_from(
        pld, changed_prices, join_keys, is_stale, {"pld_price": "new_price"}, "repriced"
    ).drop("new_price", "matched")


def propagate_to_lines(
    pri: DataFrame, material_changes: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Update the price and cost of costed lines whose material price changed. Adds the `repriced` flag.

    Sheet totals are deferred to the next cost update, which detects the changed lines through `pri_costflag`.
    """
    return line_cost(
        apply_master_prices(pri, material_changes, IS_COSTED), "repriced", rules
    ).drop("changed")


def propagate_to_items(odi: DataFrame, material_changes: DataFrame) -> DataFrame:
    """Scale each item's price by its material's new-to-old price ratio. Adds the `repriced` flag.

    An item's price includes a margin and may be in another currency; scaling preserves both. Items are
    skipped unless the material's old and new prices are both positive.
    """
    valid_changes = material_changes.filter(_HAS_POSITIVE_PRICES).withColumnRenamed(
        "pri_part", "odi_customerid"
    )
    scaled_price = money.scaled("odi_price", "master_price", "former_price")
    items = update_if_changed(
        join_lookup(odi, valid_changes, ["odi_customerid"]),
        "odi_price",
        scaled_price,
        flag="repriced",
    )
    return items.drop("former_price", "master_price")
