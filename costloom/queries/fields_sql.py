"""DuckDB SQL reference implementations of `costloom.queries.fields`."""

from costloom.queries.shared_sql import (
    PRICE_TIMES_QUANTITY,
    to_micros,
    divide_and_round,
)
from costloom.queries.snapshots_sql import LINES_WITH_PARSED_DATE
from costloom.queries.workload_sql import (
    SESSION_SAMPLE_KEY,
    REQUESTS,
    REQUESTS_WITH_STATEMENT,
)

NAME_ENDS = "SELECT pri_nbr, pri_part, pri_part[:3] AS opening, right(pri_part, 1) AS closing FROM pri"

SAMPLED_STATEMENTS = f"""
SELECT DISTINCT sql_handle, statement_start_offset, statement_end_offset, running_statement AS statement
FROM {REQUESTS_WITH_STATEMENT}
"""

NAME_LENGTHS = """
SELECT pri_nbr, length(pri_part) AS full_length, length(rtrim(pri_part, ' ')) AS trimmed_length FROM pri
"""

ASSEMBLY_LABELS = (
    "SELECT pri_nbr, pri_customerid || '|' || pri_assy AS assembly FROM pri"
)

PRICE_TEXTS = (
    "SELECT asp_id, asp_vendormaterialno, asp_purprice::VARCHAR AS price_text FROM asp"
)

EXTENDED_PRICES = f"SELECT pri_nbr, {PRICE_TIMES_QUANTITY} AS extended_price FROM pri"

LINE_COST_GAPS = f"""
SELECT pri_nbr, (pri_cost::DECIMAL(27,6) - {PRICE_TIMES_QUANTITY})::DECIMAL(28,6) AS gap,
       {divide_and_round(to_micros("pri_cost") + " * 1000000", to_micros("pri_perqty"))} AS implied_price
FROM pri
"""

REQUEST_SECONDS = f"""
SELECT {SESSION_SAMPLE_KEY}, wait_time // 1000 AS wait_sec, cpu_time // 1000 AS cpu_sec,
       total_elapsed_time // 1000 AS elapsed_sec
FROM {REQUESTS}
"""

COSTS_IN_LINE_UNIT = f"""
SELECT pri_nbr, pri_um,
       if(pri_um = 'Feet', {divide_and_round(to_micros("pri_cost") + " * 100000", "328084")}, pri_cost) AS unit_cost
FROM pri
"""

SHEET_DATES = (
    f"SELECT pri_nbr, pri_date, day AS sheet_day FROM ({LINES_WITH_PARSED_DATE})"
)

LINE_LABELS = "SELECT pri_nbr, pri_nbr::VARCHAR AS line_label, pri_newdate::DATE AS created_on FROM pri"

CREATION_STAMPS = """
SELECT pri_nbr, year(pri_newdate) || strftime(pri_newdate, '/%-m/%-d %-H:%-M:%-S') AS stamp FROM pri
"""

SAMPLE_TIMES = """
SELECT DISTINCT server_id, sample_ts, strftime(sample_ts, '%Y-%m-%d %H:%M:%S.%g') AS sampled_at FROM requests
"""

CONFIRMATION_DELAYS = """
SELECT pri_nbr, (date_diff('milliseconds', pri_newdate, pri_confirmdate) * 0.001)::DECIMAL(20,3) AS delay_sec
FROM pri
"""
