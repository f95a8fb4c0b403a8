"""Live tables over the cost data: sync alerts, sheet totals and manual price overrides."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costloom.functions.money import MONEY_TYPE, TOTAL_TYPE, to_total
from costloom.functions.rules import IS_ADDITIVE, ASSEMBLY_KEY, SHEET_KEY
from costloom.functions.sql import all_not_null, aliased_columns, only_if
from costloom.operators import repair
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.masters import (
    ASP,
    MASTERS,
    RECOVERY_ASSIGNMENTS,
    assembly_prices,
)
from costloom.operators.reconcile import sync_alerts
from costloom.operators.sieves import BloomFilter
from costloom.operators.snapshots import ID_BLOCK, line_changes, touched_sheets
from costloom.operators.updates import update_where
from costloom.session import run_concurrently
from costloom.sources.schemas import get_column_names, get_schema_ddl
from costloom.sources.store import Draft
from costloom.sources.tables import get_source_fingerprint
from costloom.sources.workspace import WrittenTable, materialize
from costloom.streaming.feed import Feed
from costloom.streaming.live import LiveTable

SYNC_ALERTS = LiveTable(
    "sync_alerts",
    ("target_table", *ASSEMBLY_KEY),
    "target_table string, pri_customerid string, pri_assy string, reason string, pri_rows bigint",
)
# IDs increase with entry time, so the lines in a micro-batch mostly have adjacent IDs.
LINES = LiveTable(
    "live_lines",
    ("pri_nbr",),
    get_schema_ddl("pri"),
    found_by=("pri_nbr",),
    clustered_by=ID_BLOCK,
)
SHEET_TOTALS = LiveTable(
    "sheet_totals",
    SHEET_KEY,
    f"""pri_customerid string, pri_assy string, pri_customer string, pri_date string, pri_length {MONEY_TYPE},
        line_count bigint, sheet_total {TOTAL_TYPE}, costed_lines bigint""",
    found_by=SHEET_KEY,
)
PRICES = LiveTable(
    "live_asp",
    ASP.key,
    f"{get_schema_ddl('asp')}, entered_at timestamp_ntz, override_id bigint, new_price {MONEY_TYPE}",
    found_by=ASP.key,
)
UNMATCHED_OVERRIDES = LiveTable(
    "stray_overrides", ("override_id",), get_schema_ddl("price_overrides")
)
LIVE_TABLES = (SYNC_ALERTS, LINES, SHEET_TOTALS, PRICES, UNMATCHED_OVERRIDES)

_ORIGINAL_PRICES = LiveTable(
    "original_asp", ASP.key, get_schema_ddl("asp"), found_by=ASP.key
)
_WATCHED_MASTERS = {
    name: LiveTable(
        f"watched_{name}", master.key, get_schema_ddl(name), found_by=master.key
    )
    for name, master in MASTERS.items()
}


def start_sync_alerts(feed: Feed) -> StreamingQuery:
    """Start a query that updates `SYNC_ALERTS` by checking incoming cost lines against the static price masters.

    The streaming state is one fixed-size row per assembly. The masters are copied into the store in a
    lookup-optimized layout, unless the stored copies already match the source fingerprint.
    """
    source = feed.static_tables()
    state = {
        name: fingerprint
        for name, fingerprint in get_source_fingerprint(source, MASTERS).items()
        if name in MASTERS
    }
    if feed.store.latest().notes.get("watched_masters") != state:
        feed.store.run(_copy_masters, source, state=state)

    def merge_batch(draft: Draft, batch: WrittenTable) -> None:
        masters = {
            name: table.find(draft.base, MASTERS[name].keyed(batch.rows))
            for name, table in _WATCHED_MASTERS.items()
        }
        SYNC_ALERTS.merge(
            draft, sync_alerts(batch.rows, **masters), deleted="reason IS NULL"
        )

    prices = assembly_prices(
        feed.stream("pri"), f"{IS_ADDITIVE} AND {all_not_null(ASSEMBLY_KEY)}"
    )
    return feed.start(SYNC_ALERTS.name, prices, merge_batch, "update")


def start_sheet_totals(feed: Feed) -> StreamingQuery:
    """Start a query that upserts incoming lines onto the baseline in `LINES` and updates `SHEET_TOTALS`.

    Each micro-batch subtracts replaced lines from their old sheet totals and adds the new versions to their
    current sheet totals. If a line has multiple versions, the one in the latest file is used.
    """
    if not LINES.exists(feed.store.latest()):
        feed.store.run(_seed_sheet_totals, feed.static_tables())
    arrival_expr = "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.row_index) AS arrival"
    lines = feed.stream("pri").selectExpr("*", arrival_expr)
    return feed.start(SHEET_TOTALS.name, lines, _merge_lines)


def start_price_overrides(feed: Feed) -> StreamingQuery:
    """Start a query that applies manual price overrides to `PRICES`, a copy of `asp`.

    The most recently entered override applies, regardless of arrival order. Overrides with no matching row
    are written to `UNMATCHED_OVERRIDES`.
    """
    if not PRICES.exists(feed.store.latest()):
        feed.store.run(_seed_prices, feed.static_tables())
    return feed.start(PRICES.name, feed.stream("price_overrides"), _merge_overrides)


def _copy_masters(draft: Draft, state: dict) -> None:
    run_concurrently(
        draft.spark,
        [
            partial(table.replace, draft, draft.table(name))
            for name, table in _WATCHED_MASTERS.items()
        ],
    )
    draft.notes["watched_masters"] = state


def _seed_sheet_totals(draft: Draft) -> None:
    baseline = draft.table("pri_baseline").select(*get_column_names("pri"))
    totals = _sum_contributions(_get_sheet_contributions(baseline, 1))
    run_concurrently(
        draft.spark,
        [
            partial(LINES.replace, draft, baseline),
            partial(SHEET_TOTALS.merge, draft, totals),
        ],
    )


def _merge_lines(draft: Draft, delivery: WrittenTable) -> None:
    candidate_lines = LINES.around(draft.base, delivery.rows)
    changes = materialize(
        line_changes(
            _get_latest_versions(delivery.rows), candidate_lines, deletions=False
        )
    )
    if not changes.count:
        return
    new, old = (changes.rows.select("pri_nbr", f"{side}.*") for side in ("new", "old"))
    stored_totals = SHEET_TOTALS.find(draft.base, touched_sheets(changes.rows))
    totals = _sum_contributions(
        union_by_name(
            [
                stored_totals,
                _get_sheet_contributions(new, 1),
                _get_sheet_contributions(old, -1),
            ]
        )
    )
    merges = [
        partial(LINES.merge, draft, new),
        partial(SHEET_TOTALS.merge, draft, totals, deleted="line_count = 0"),
    ]
    run_concurrently(draft.spark, merges)


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping the latest arrival. Only potential duplicates are shuffled for ranking."""
    duplicate_keys = materialize(
        lines.groupBy("pri_nbr").count().filter("count > 1").select("pri_nbr")
    )
    if not duplicate_keys.count:
        return lines.drop("arrival")
    candidates, unique_lines = BloomFilter(duplicate_keys.rows).split(
        lines, ["pri_nbr"]
    )
    rank_expr = "row_number() OVER (PARTITION BY pri_nbr ORDER BY arrival DESC) AS age"
    return union_by_name(
        [unique_lines, candidates.selectExpr("*", rank_expr).filter("age = 1")]
    ).drop("arrival", "age")


def _get_sheet_contributions(lines: DataFrame, sign: int) -> DataFrame:
    return lines.filter(all_not_null(SHEET_KEY)).selectExpr(
        *SHEET_KEY,
        f"{sign} AS line_count",
        f"{sign} * pri_cost AS sheet_total",
        f"if(pri_cost IS NULL, 0, {sign}) AS costed_lines",
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    total_expr = only_if("sum(costed_lines) > 0", to_total("sum(sheet_total)"))
    aggregates = aliased_columns(
        line_count="sum(line_count)",
        sheet_total=total_expr,
        costed_lines="sum(costed_lines)",
    )
    return contributions.groupBy(*SHEET_KEY).agg(*aggregates)


def _seed_prices(draft: Draft) -> None:
    asp = draft.table("asp")
    live_prices = union_by_name([PRICES.read(draft.base), asp])
    run_concurrently(
        draft.spark,
        [
            partial(_ORIGINAL_PRICES.replace, draft, asp),
            partial(PRICES.replace, draft, live_prices),
        ],
    )


def _merge_overrides(draft: Draft, delivery: WrittenTable) -> None:
    # Apply the latest override to the original row, so reverting the price also restores the audit columns.
    original = _ORIGINAL_PRICES.find(draft.base, delivery.rows)
    active_overrides = PRICES.find(draft.base, delivery.rows).filter(
        "override_id IS NOT NULL"
    )
    latest_overrides = repair.get_latest_overrides(
        union_by_name([delivery.rows, active_overrides.select(*delivery.rows.columns)])
    )
    prices = update_where(
        original.join(latest_overrides, list(ASP.key)),
        repair.IS_OUTDATED,
        RECOVERY_ASSIGNMENTS,
    ).drop("changed")
    unmatched = join_lookup(delivery.rows, original, ASP.key, "anti").distinct()
    run_concurrently(
        draft.spark,
        [
            partial(PRICES.merge, draft, prices),
            partial(UNMATCHED_OVERRIDES.merge, draft, unmatched),
        ],
    )
