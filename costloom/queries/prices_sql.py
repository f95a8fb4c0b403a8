"""DuckDB SQL equivalents of the queries in `costloom.queries.prices`."""

from costloom.queries import shared_sql as shared
from costloom.queries.additive_sql import run_additive_steps
from costloom.queries.shared_sql import (
    ASSEMBLY,
    HAS_ASSEMBLY_KEY,
    ON_ASP,
    ON_ASPNUM,
    Y1,
    Y2,
)
from costloom.queries.weighted_sql import RECALCULATED_LINES

_MASTERS = shared.union_masters()


def join_masters(query: str) -> str:
    """Build a FROM clause that repeats each row of `query` per master and left joins it on the assembly key."""
    return f"""
    (SELECT unnest(['asp', 'aspnum']) AS target_table, * FROM ({query})) offered
    LEFT JOIN ({_MASTERS}) USING (target_table, {ASSEMBLY})"""


def find_ambiguous_prices(scope: str) -> str:
    return f"""
    SELECT {ASSEMBLY}, len(prices) AS pri_rows, list_unique(prices)::BIGINT AS distinct_nonnull_prices,
           len(prices) - list_count(prices) AS null_price_rows,
           list_min(prices) AS min_price, list_max(prices) AS max_price
    FROM (SELECT {ASSEMBLY}, list(pri_clcost) AS prices FROM pri WHERE {scope} GROUP BY ALL)
    WHERE len(list_filter(prices, lambda price: price IS DISTINCT FROM prices[1])) > 0"""


def _find_mismatches(lines_table: str) -> str:
    return f"""
    SELECT {ASSEMBLY}, offer AS expected_price, asp_purprice AS current_price,
           (offer::DECIMAL(27,6) - asp_purprice)::DECIMAL(28,6) AS diff, asp_id IS NULL AS target_missing
    FROM ({shared.get_candidate_prices(lines_table)}) LEFT JOIN asp {ON_ASP}
    WHERE target_missing OR offer IS DISTINCT FROM asp_purprice"""


def _loosely_equal(column: str) -> str:
    normalize_template = "translate(rtrim({}.{}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"{normalize_template.format('near', column)} = {normalize_template.format('offered', column)}"


def _state(key_column: str, price_column: str) -> str:
    return f"""CASE WHEN {key_column} IS NULL THEN 'absent' WHEN offers IS NULL THEN 'unbacked'
                    WHEN offers > 1 THEN 'ambiguous' WHEN offer IS DISTINCT FROM {price_column} THEN 'different'
                    ELSE 'equal' END"""


SCHEDULED_COST_UPDATE = f"""
WITH weighted AS ({RECALCULATED_LINES}),
     weighted_asp AS ({shared.sync_asp("weighted", Y1)}),
     weighted_aspnum AS ({shared.sync_aspnum("weighted", Y1)}),
     additive AS ({run_additive_steps("weighted")}),
     final_asp AS ({shared.sync_asp("additive", Y2, "weighted_asp")}),
     final_aspnum AS ({shared.sync_aspnum("additive", Y2, "weighted_aspnum")})
SELECT target_table, {ASSEMBLY}, earlier.price AS old_price, later.price AS new_price
FROM ({_MASTERS}) earlier
JOIN ({shared.union_masters("final_asp", "final_aspnum")}) later USING (target_table, {ASSEMBLY})
WHERE old_price IS DISTINCT FROM new_price
"""

SYNC_ASP = shared.sync_asp("pri")

SYNC_ASPNUM = shared.sync_aspnum("pri")

AMBIGUOUS_PRICES = find_ambiguous_prices(Y2)

SYNC_STATUS = " UNION ALL ".join(
    f"""SELECT '{table}' AS target_table, count(*) AS not_synced_rows,
               count(*) FILTER (listed IS NULL) AS missing_rows, count(*) > 0 AS alert
        FROM {join_masters(shared.get_candidate_prices("pri"))}
        WHERE offered.target_table = '{table}' AND (listed IS NULL OR offer IS DISTINCT FROM price)"""
    for table in ("asp", "aspnum")
)

PRICE_MISMATCHES = _find_mismatches("pri")

MISMATCHES_AFTER_RECALCULATION = f"""
WITH costed AS ({run_additive_steps()})
SELECT * EXCLUDE (target_missing),
       NOT target_missing AND NOT EXISTS (
           FROM pri WHERE {Y2} AND pri_customerid = wrong.pri_customerid AND pri_assy = wrong.pri_assy
                      AND pri_clcost IS DISTINCT FROM current_price) AS newly_wrong
FROM ({_find_mismatches("costed")}) wrong
"""

MISSING_MASTER_ROWS = f"""
SELECT target_table, {ASSEMBLY}, lines AS pri_rows,
       (SELECT count(*) FROM ({_MASTERS}) near
        WHERE near.target_table = offered.target_table
          AND {_loosely_equal("pri_customerid")} AND {_loosely_equal("pri_assy")}) AS near_matches
FROM {join_masters(shared.summarize_candidate_prices("pri"))}
WHERE {HAS_ASSEMBLY_KEY} AND listed IS NULL
"""

PRICE_TEXT_AUDIT = rf"""
SELECT target_table, {ASSEMBLY}, price, price_text, price::VARCHAR AS expected_text,
       CASE WHEN price_text IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(price_text, ' *-?[0-9]+(\.[0-9]+)? *') THEN 'not_a_number'
            WHEN try_cast(price_text AS DECIMAL(38,6)) = price
             AND NOT regexp_matches(price_text, '\.[0-9]{{6}}0*[1-9]') THEN 'format_only'
            ELSE 'wrong_value' END AS problem
FROM ({_MASTERS}) WHERE price_text IS DISTINCT FROM expected_text
"""

THREE_WAY_RECONCILIATION = f"""
WITH costed AS ({shared.summarize_candidate_prices("pri", f"({Y1} OR {Y2}) AND {HAS_ASSEMBLY_KEY}")})
SELECT {ASSEMBLY}, coalesce(offers, 0) AS source_prices,
       {_state("asp_id", "asp_purprice")} AS asp_state,
       {_state("aspnum_id", "aspnum_price")} AS aspnum_state,
       CASE WHEN asp_id = aspnum_id THEN asp_purprice IS NOT DISTINCT FROM aspnum_price END AS masters_agree
FROM (SELECT {ASSEMBLY} FROM costed UNION SELECT {ASSEMBLY} FROM ({_MASTERS}))
LEFT JOIN costed USING ({ASSEMBLY})
LEFT JOIN asp {ON_ASP}
LEFT JOIN aspnum {ON_ASPNUM}
"""

PRICE_TRACE = f"""
SELECT asp_id, asp_vendormaterialno, src, price, rows_count
FROM (SELECT DISTINCT asp_id, asp_vendormaterialno FROM price_overrides)
JOIN (SELECT {ASSEMBLY}, target_table AS src, price, 1 AS rows_count FROM ({_MASTERS})
      UNION ALL SELECT {ASSEMBLY}, 'pri', offer, lines FROM ({shared.get_candidate_prices("pri")})) {ON_ASP}
"""
