"""Shared DuckDB SQL fragments and query builders.

DuckDB divides decimals as doubles, so amounts are computed as ratios of 128-bit integers in micros (millionths).
Functions that take a table name return a query over that table.
"""

ASSEMBLY = "pri_customerid, pri_assy"
SHEET = "pri_customerid, pri_assy, pri_customer, pri_date, pri_length"
HAS_ASSEMBLY_KEY = "pri_customerid IS NOT NULL AND pri_assy IS NOT NULL"
HAS_SHEET_KEY = f"{HAS_ASSEMBLY_KEY} AND pri_customer IS NOT NULL AND pri_date IS NOT NULL AND pri_length IS NOT NULL"
Y1 = "pri_newcostchk = 'Y1'"
Y2 = "pri_newcostchk = 'Y2'"
IS_ORDINARY_LINE = """pri_part NOT LIKE '不良率%' AND pri_part NOT LIKE '佣金%' AND pri_part NOT LIKE '%才'
    AND pri_firstname NOT LIKE '其%'"""
ON_ASP = "ON asp_id = pri_customerid AND asp_vendormaterialno = pri_assy"
ON_ASPNUM = "ON aspnum_id = pri_customerid AND aspnum_num = pri_assy"


def to_micros(amount: str) -> str:
    return f"(({amount})::DECIMAL(31,6) * 1000000)::HUGEINT"


def micros_to_money(micros: str) -> str:
    return f"(try_cast({micros} AS DECIMAL(18,0))::DECIMAL(24,0) * 0.000001)::DECIMAL(18,6)"


def divide_and_round(numerator: str, denominator: str = "1") -> str:
    """Convert a quotient in micros to money, rounding half away from zero; null on overflow or division by zero."""
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return micros_to_money(f"sign({numerator}) * sign({denominator}) * ({magnitude})")


def share(base: str, rate: str, quantity: str, multiplier: str = "1") -> str:
    return divide_and_round(
        f"{multiplier} * {to_micros(base)} * {to_micros(rate)} * {to_micros(quantity)}",
        "1000000000000",
    )


PRICE_TIMES_QUANTITY = divide_and_round(
    f"{to_micros('pri_tbprice')} * {to_micros('pri_perqty')}", "1000000"
)


def rank_rows(
    query: str, order_by: str, limit: int | None = None, within: str = "NULL"
) -> str:
    """Build a query that adds `rank_no`, partitioned by `within` and optionally limited to the top `limit` rows."""
    qualify_clause = f"QUALIFY rank_no <= {limit}" if limit else ""
    return f"SELECT *, row_number() OVER (PARTITION BY {within} ORDER BY {order_by}) AS rank_no FROM ({query}) {qualify_clause}"


def update_if_changed(query: str, column: str, flag: str, step: str) -> str:
    """Build a query that sets `column` to the `wanted` column where both are non-null and differ."""
    return f"""
    SELECT * EXCLUDE (wanted) REPLACE (
               CASE WHEN {column} <> wanted THEN wanted ELSE {column} END AS {column},
               CASE WHEN {column} <> wanted THEN {flag} ELSE pri_costflag END AS pri_costflag),
           ({column} <> wanted) IS TRUE AS {step}
    FROM ({query})"""


def line_step(lines_table: str, scope: str, step: str = "changed") -> str:
    new_cost = (
        f"CASE WHEN {scope} AND {IS_ORDINARY_LINE} THEN {PRICE_TIMES_QUANTITY} END"
    )
    return update_if_changed(
        f"SELECT *, {new_cost} AS wanted FROM {lines_table}", "pri_cost", "'Y'", step
    )


def get_candidate_prices(lines_table: str, scope: str = Y2) -> str:
    """Build a query for each assembly's distinct stored costs and their line counts."""
    return f"SELECT {ASSEMBLY}, pri_clcost AS offer, count(*) AS lines FROM {lines_table} WHERE {scope} GROUP BY ALL"


def summarize_candidate_prices(lines_table: str, scope: str = Y2) -> str:
    """Build a query for each assembly's distinct cost count, minimum cost and line count."""
    return f"""
    SELECT {ASSEMBLY}, count(*) AS offers, min(offer) AS offer, sum(lines)::BIGINT AS lines
    FROM ({get_candidate_prices(lines_table, scope)}) GROUP BY ALL"""


def union_masters(asp_table: str = "asp", aspnum_table: str = "aspnum") -> str:
    return f"""
    SELECT 'asp' AS target_table, asp_id AS pri_customerid, asp_vendormaterialno AS pri_assy,
           asp_purprice AS price, asp_pricecal AS price_text, true AS listed
    FROM {asp_table}
    UNION ALL
    SELECT 'aspnum', aspnum_id, aspnum_num, aspnum_price, aspnum_pricecal, true FROM {aspnum_table}"""


def update_asp_columns(condition: str, price: str, user: str) -> str:
    """Build the `asp` select list, updating the price and related columns where `condition` is true."""
    return f"""asp_id, asp_vendormaterialno,
        if({condition}, {price}, asp_purprice) AS asp_purprice,
        if({condition}, {price}::VARCHAR, asp_pricecal) AS asp_pricecal,
        if({condition}, '臺幣', asp_currency) AS asp_currency,
        if({condition}, 'S', asp_location) AS asp_location,
        if({condition}, '{user}', asp_user) AS asp_user"""


def sync_asp(lines_table: str, scope: str = Y2, asp_table: str = "asp") -> str:
    return f"""
    SELECT {update_asp_columns("result = 'updated'", "offer", "系統更新")}, result AS outcome
    FROM (SELECT *, {_classify_sync_outcome("offer <> asp_purprice")} AS result
          FROM {asp_table} LEFT JOIN ({summarize_candidate_prices(lines_table, scope)}) {ON_ASP})"""


def sync_aspnum(lines_table: str, scope: str = Y2, aspnum_table: str = "aspnum") -> str:
    price_differs = (
        "offer IS DISTINCT FROM aspnum_price"
        if scope == Y2
        else "offer <> aspnum_price"
    )
    return f"""
    SELECT aspnum_id, aspnum_num,
           if(result = 'updated', offer, aspnum_price) AS aspnum_price,
           if(result = 'updated', offer::VARCHAR, aspnum_pricecal) AS aspnum_pricecal,
           if(result = 'updated', '臺幣', aspnum_currency) AS aspnum_currency,
           result AS outcome
    FROM (SELECT *, {_classify_sync_outcome(price_differs)} AS result
          FROM {aspnum_table} LEFT JOIN ({summarize_candidate_prices(lines_table, scope)}) {ON_ASPNUM})"""


def find_repair_candidates(lines_table: str = "pri") -> str:
    """Build a query for additive assemblies with one distinct cost that differs from the header price."""
    return f"""
    SELECT {ASSEMBLY}, offer AS new_price, asp_purprice AS current_price, lines AS impact_pri_rows
    FROM ({summarize_candidate_prices(lines_table)}) JOIN asp {ON_ASP}
    WHERE offers = 1 AND offer IS DISTINCT FROM asp_purprice"""


def _classify_sync_outcome(price_differs: str) -> str:
    return f"""CASE WHEN offers IS NULL THEN 'no_source' WHEN offers > 1 THEN 'ambiguous'
                    WHEN {price_differs} THEN 'updated' ELSE 'unchanged' END"""
