"""Read-only reconciliation of cost lines against the price master tables."""

from pyspark.sql import DataFrame

from costloom.errors import AmbiguousPricesError
from costloom.functions import money, text
from costloom.functions.rules import (
    IS_ADDITIVE,
    ASSEMBLY_KEY,
    IS_COSTED,
    RULES,
    CostRules,
)
from costloom.functions.sql import (
    all_not_null,
    holds,
    explode_labelled_rows,
    aliased_columns,
    only_if,
)
from costloom.operators import additive
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.masters import (
    ASP,
    ASPNUM,
    MASTERS,
    assembly_prices,
    sync_additive,
    with_master_prices,
)
from costloom.operators.sieves import BloomFilter
from costloom.operators.updates import affected_rows
from costloom.sources.workspace import materialize

_HAS_ASSEMBLY_KEY = all_not_null(ASSEMBLY_KEY)


def get_candidate_prices(pri: DataFrame, scope: str = IS_ADDITIVE) -> DataFrame:
    """Return each assembly's distinct stored costs as `price`, including nulls, with their line counts."""
    return (
        pri.filter(scope)
        .groupBy(*ASSEMBLY_KEY, *aliased_columns(price="pri_clcost"))
        .agg(*aliased_columns(pri_rows="count(*)"))
    )


def find_ambiguous_prices(pri: DataFrame, scope: str = IS_ADDITIVE) -> DataFrame:
    """Return assemblies with more than one distinct price. Null counts as a value, so all-null lines agree."""
    price_stats = aliased_columns(
        pri_rows="sum(pri_rows)",
        distinct_nonnull_prices="count(price)",
        null_price_rows="sum(if(price IS NULL, pri_rows, 0))",
        min_price="min(price)",
        max_price="max(price)",
    )
    prices = get_candidate_prices(pri, scope).groupBy(*ASSEMBLY_KEY).agg(*price_stats)
    return prices.filter("distinct_nonnull_prices + if(null_price_rows > 0, 1, 0) > 1")


def require_unambiguous(pri: DataFrame, scope: str = IS_ADDITIVE) -> None:
    """Validate prices before an update, raising `AmbiguousPricesError` with all conflicts if any exist."""
    AmbiguousPricesError.unless_empty(
        find_ambiguous_prices(pri, scope),
        "some assemblies' lines disagree on the price",
    )


def sync_status(pri: DataFrame, **masters: DataFrame) -> DataFrame:
    """Count the out-of-sync additive prices per master, and how many of them have no master row."""
    count_exprs, status_by_table = {}, {}
    for table in masters:
        count_exprs[f"{table}_unsynced"] = f"count_if({_unsynced(table)})"
        count_exprs[f"{table}_missing"] = f"count_if(in_{table} IS NULL)"
        status_by_table[table] = {
            "not_synced_rows": f"{table}_unsynced",
            "missing_rows": f"{table}_missing",
            "alert": f"{table}_unsynced > 0",
        }
    joined = with_master_prices(get_candidate_prices(pri), **masters)
    return joined.agg(*aliased_columns(**count_exprs)).selectExpr(
        explode_labelled_rows("target_table", status_by_table)
    )


def remaining_work(stored_costs: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Count pending updates from `aggregate_stored_costs` output. All four counts are zero once recovery converges."""
    joined = with_master_prices(get_candidate_prices(stored_costs), aspnum=aspnum)
    unsynced = affected_rows(joined, {"remaining_aspnum": _unsynced("aspnum")})
    return union_by_name([additive.count_pending_line_updates(stored_costs), unsynced])


def preview_recovery(
    pri: DataFrame, aspnum: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Dry-run an additive recovery and return the `remaining_work` counts as `rows_before` and `rows_after`."""
    stored, recalculated = (
        materialize(additive.aggregate_stored_costs(lines, rules)).rows
        for lines in (pri, additive.recalculate(pri, rules))
    )
    synced = sync_additive(ASPNUM, aspnum, assembly_prices(recalculated))
    counts_before = remaining_work(stored, aspnum).toDF("item", "rows_before")
    return counts_before.join(
        remaining_work(recalculated, synced).toDF("item", "rows_after"), "item"
    )


def price_mismatches(pri: DataFrame, asp: DataFrame) -> DataFrame:
    """Return the individual price mismatches that `sync_status` counts for `asp`."""
    return (
        with_master_prices(get_candidate_prices(pri), asp=asp)
        .filter(_unsynced("asp"))
        .selectExpr(
            *ASSEMBLY_KEY,
            "price AS expected_price",
            "asp_price AS current_price",
            f"{money.to_total('price - asp_price')} AS diff",
            "in_asp IS NULL AS target_missing",
        )
    )


def find_mismatches_after_recalculation(
    pri: DataFrame, asp: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Return `price_mismatches` after recalculating costs; `newly_wrong` flags assemblies previously in sync."""
    mismatches = price_mismatches(additive.recalculate(pri, rules), asp)
    was_in_sync = holds(
        "NOT target_missing AND NOT ambiguous AND price <=> current_price"
    )
    return join_lookup(mismatches, assembly_prices(pri), ASSEMBLY_KEY).selectExpr(
        *ASSEMBLY_KEY,
        "expected_price",
        "current_price",
        "diff",
        f"{was_in_sync} AS newly_wrong",
    )


def sync_alerts(prices: DataFrame, **masters: DataFrame) -> DataFrame:
    """Return the out-of-sync `reason` for each `assembly_prices` row and master, or null if they are in sync."""
    reasons = {
        table: {"reason": f"""CASE WHEN in_{table} IS NULL THEN 'missing'
                               WHEN ambiguous THEN 'ambiguous'
                               WHEN {_unsynced(table)} THEN 'different' END"""}
        for table in masters
    }
    # One row per assembly means no key skew, so plain joins can reuse the shuffle from the price aggregation.
    joined = prices.filter(_HAS_ASSEMBLY_KEY)
    for table, master_df in masters.items():
        joined = joined.join(
            MASTERS[table].prices(master_df), list(ASSEMBLY_KEY), "left"
        )
    alerts = joined.selectExpr(
        *ASSEMBLY_KEY, "pri_rows", explode_labelled_rows("target_table", reasons)
    )
    return alerts.select("target_table", *ASSEMBLY_KEY, "reason", "pri_rows")


def sync_obstacles(pri: DataFrame, **masters: DataFrame) -> DataFrame:
    """Return the assemblies that `sync_status` counts as out of sync for each master, with the `reason`."""
    prices = assembly_prices(pri)
    null_key_reasons = explode_labelled_rows(
        "target_table", {table: {"reason": "'null_key'"} for table in masters}
    )
    return union_by_name(
        [
            sync_alerts(prices, **masters).filter("reason IS NOT NULL"),
            prices.filter(f"NOT {_HAS_ASSEMBLY_KEY}").selectExpr(
                *ASSEMBLY_KEY, "pri_rows", null_key_reasons
            ),
        ]
    )


def missing_master_rows(pri: DataFrame, **masters: DataFrame) -> DataFrame:
    """Return the keys missing from each master, counting normalized-key matches as possible misspellings."""
    normalized_keys = {f"loose_{key}": text.normalize_key(key) for key in ASSEMBLY_KEY}
    master_keys = union_by_name(
        MASTERS[table]
        .prices(master_df)
        .select(*aliased_columns(target_table=f"'{table}'", **normalized_keys))
        for table, master_df in masters.items()
    )
    join_keys = ["target_table", *normalized_keys]
    missing = sync_alerts(assembly_prices(pri), **masters).filter("reason = 'missing'")
    missing = materialize(missing.select("*", *aliased_columns(**normalized_keys))).rows
    candidate_matches = BloomFilter(missing.select(*join_keys)).passing(
        master_keys, join_keys
    )
    return join_lookup(
        missing, candidate_matches.groupBy(*join_keys).count(), join_keys
    ).selectExpr(
        "target_table", *ASSEMBLY_KEY, "pri_rows", "coalesce(count, 0) AS near_matches"
    )


def audit_price_text(**masters: DataFrame) -> DataFrame:
    """Return master rows whose price text differs from what a sync would write, classified by `problem`."""
    prices = union_by_name(
        master_df.selectExpr(
            f"'{table}' AS target_table",
            *MASTERS[table].key_as_assembly,
            f"{MASTERS[table].price} AS price",
            f"{MASTERS[table].text} AS price_text",
        )
        for table, master_df in masters.items()
    )
    problem = f"""CASE WHEN price_text IS NULL THEN 'missing'
                       WHEN NOT {text.is_number("price_text")} THEN 'not_a_number'
                       WHEN {text.parse_exact_amount("price_text")} = price THEN 'format_only'
                       ELSE 'wrong_value' END"""
    return (
        prices.selectExpr("*", f"{money.price_text('price')} AS expected_text")
        .filter("price_text IS DISTINCT FROM expected_text")
        .selectExpr("*", f"{problem} AS problem")
    )


def reconcile_three_way(pri: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Return the reconciliation state of every key in the costed lines or either master."""
    price_sources = [
        get_candidate_prices(pri, f"{IS_COSTED} AND {_HAS_ASSEMBLY_KEY}").selectExpr(
            *ASSEMBLY_KEY, "price", "true AS offered"
        ),
        MASTERS["asp"].prices(asp),
        MASTERS["aspnum"].prices(aspnum),
    ]
    # Each master has at most one row per key, so max() just selects that row's value.
    agg_exprs = {
        name: f"max({name})"
        for name in ("price", "asp_price", "in_asp", "aspnum_price", "in_aspnum")
    }
    prices_by_key = (
        union_by_name(price_sources)
        .groupBy(*ASSEMBLY_KEY)
        .agg(*aliased_columns(source_prices="count(offered)", **agg_exprs))
    )
    state_exprs = [f"""CASE WHEN in_{table} IS NULL THEN 'absent'
                 WHEN source_prices = 0 THEN 'unbacked'
                 WHEN source_prices > 1 THEN 'ambiguous'
                 WHEN price <=> {table}_price THEN 'equal'
                 ELSE 'different' END AS {table}_state""" for table in MASTERS]
    masters_agree = only_if("in_asp AND in_aspnum", "asp_price <=> aspnum_price")
    return prices_by_key.selectExpr(
        *ASSEMBLY_KEY,
        "source_prices",
        *state_exprs,
        f"{masters_agree} AS masters_agree",
    )


def trace_prices(keys_df: DataFrame, pri: DataFrame, **masters: DataFrame) -> DataFrame:
    """Return the prices stored in the additive lines and in each master for the `asp` keys in `keys_df`."""
    price_sources = [
        get_candidate_prices(pri).selectExpr(
            *ASSEMBLY_KEY, "'pri' AS src", "price", "pri_rows AS rows_count"
        )
    ]
    for table, master_df in masters.items():
        price_columns = aliased_columns(
            src=f"'{table}'", price=f"{table}_price", rows_count="1L"
        )
        price_sources.append(
            MASTERS[table].prices(master_df).select(*ASSEMBLY_KEY, *price_columns)
        )
    return join_lookup(
        ASP.keyed(union_by_name(price_sources)),
        keys_df.select(*ASP.key).distinct(),
        ASP.key,
        "semi",
    )


def compute_price_gaps(pri: DataFrame, **masters: DataFrame) -> DataFrame:
    """Return the nonzero absolute differences between master prices and distinct stored costs as `gap`."""
    stored_costs = (
        pri.filter(IS_COSTED)
        .select("pri_newcostchk", *ASSEMBLY_KEY, "pri_clcost")
        .dropna()
        .distinct()
    )
    gap_exprs = {
        table: {"gap": money.to_total(f"abs(pri_clcost - {table}_price)")}
        for table in masters
    }
    joined = with_master_prices(stored_costs, **masters)
    return joined.selectExpr(
        "pri_newcostchk", explode_labelled_rows("target_table", gap_exprs)
    ).filter("gap > 0")


def _unsynced(table: str) -> str:
    return (
        f"(in_{table} IS NULL OR {money.differs_null_safe('price', f'{table}_price')})"
    )
