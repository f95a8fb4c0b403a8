"""DuckDB SQL equivalents of the queries in `costloom.queries.repair`."""

from costloom.queries import shared_sql as shared
from costloom.queries.additive_sql import run_additive_steps
from costloom.queries.prices_sql import SYNC_STATUS
from costloom.queries.shared_sql import ASSEMBLY, ON_ASP, Y1, Y2
from costloom.queries.weighted_sql import RECALCULATED_LINES
from costloom.sources.schemas import get_column_names

LATEST_OVERRIDES = """
FROM price_overrides WHERE asp_id IS NOT NULL AND asp_vendormaterialno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asp_id, asp_vendormaterialno
                           ORDER BY entered_at DESC, override_id DESC) = 1
"""

REPAIR_CANDIDATES = shared.find_repair_candidates()

TOP_REPAIR_CANDIDATES = shared.rank_rows(
    f"SELECT * EXCLUDE (current_price) FROM ({REPAIR_CANDIDATES})",
    f"impact_pri_rows DESC, {ASSEMBLY}",
    200,
)

PLAN_REPAIR_BATCHES = f"""
SELECT * EXCLUDE (current_price), row_number() OVER (ORDER BY impact_pri_rows, {ASSEMBLY}) AS queue_no,
       (queue_no + 49) // 50 AS batch_no
FROM ({REPAIR_CANDIDATES})
"""

REPAIR_BATCH_IMPACT = f"""
WITH plan AS ({PLAN_REPAIR_BATCHES}), held AS (SELECT DISTINCT batch_no, pri_customerid AS material FROM plan)
SELECT batch_no, count(*) AS candidates, sum(impact_pri_rows)::BIGINT AS impact_pri_rows,
       count(DISTINCT pri_customerid) AS materials,
       (SELECT count(*) FROM held JOIN odi ON odi_customerid = material
        WHERE held.batch_no = plan.batch_no) AS odi_rows,
       (SELECT count(*) FROM held JOIN pri ON pri_part = material
        WHERE held.batch_no = plan.batch_no) AS using_lines
FROM plan GROUP BY batch_no
"""

REPAIR_PROGRESS = f"""
SELECT batch_no, count(*) AS updated_rows, sum(impact_pri_rows)::BIGINT AS impact_pri_rows,
       (sum(count(*)) OVER (ORDER BY batch_no DESC) - count(*))::BIGINT AS remaining_candidates
FROM ({PLAN_REPAIR_BATCHES}) GROUP BY batch_no
"""

APPLY_REPAIR = f"""
SELECT {shared.update_asp_columns("batch_no > 0", "new_price", "成本恢復")}, batch_no
FROM asp LEFT JOIN ({PLAN_REPAIR_BATCHES}) {ON_ASP}
"""

RESUME_REPAIR = f"""
WITH queue AS (
    SELECT queue_no, impact_pri_rows, count(*) OVER () AS total,
           total // 100 * 50 AS first_stop,
           first_stop + (total - first_stop) // 20 * 20 AS second_stop,
           CASE WHEN queue_no <= first_stop THEN 1 WHEN queue_no <= second_stop THEN 2 ELSE 3 END AS run,
           [(queue_no - 1) // 50, (queue_no - first_stop - 1) // 20, queue_no][run] AS batch
    FROM ({PLAN_REPAIR_BATCHES}))
SELECT row_number() OVER (ORDER BY run, batch) AS batch_no, run::BIGINT AS run_no, count(*) AS updated_rows,
       sum(impact_pri_rows)::BIGINT AS impact_pri_rows, min(total - queue_no) AS remaining_candidates
FROM queue GROUP BY run, batch
"""

RECOVER_PRICES = f"""
WITH costed AS ({run_additive_steps()})
SELECT {shared.update_asp_columns("impact_pri_rows > 0", "new_price", "成本恢復")},
       impact_pri_rows IS NOT NULL AS repaired
FROM asp LEFT JOIN ({shared.find_repair_candidates("costed")}) {ON_ASP}
"""

OVERRIDE_PRICES = f"""
SELECT asp_id, asp_vendormaterialno, override_id, new_price,
       CASE WHEN asp.asp_id IS NULL THEN 'missing'
            WHEN asp.asp_purprice IS NOT DISTINCT FROM new_price THEN 'unchanged'
            WHEN offers = 1 AND offer IS NOT DISTINCT FROM new_price
             AND aspnum_id IS NOT NULL AND aspnum_price IS NOT DISTINCT FROM new_price THEN 'committed'
            ELSE 'rolled_back' END AS outcome,
       if(outcome = 'committed', new_price, asp.asp_purprice) AS asp_purprice
FROM ({LATEST_OVERRIDES})
LEFT JOIN asp USING (asp_id, asp_vendormaterialno)
LEFT JOIN ({shared.summarize_candidate_prices("pri")}) {ON_ASP}
LEFT JOIN aspnum ON aspnum_id = asp_id AND aspnum_num = asp_vendormaterialno
"""


def _query_after_stage(stage: str, query: str) -> str:
    """Wrap `query` in CTEs so that it reads the output tables of `stage`."""
    table_ctes = ", ".join(
        f"{table} AS (FROM {stage}_{table})" for table in ("pri", "asp", "aspnum")
    )
    return f"WITH {table_ctes} FROM ({query})"


def _build_stage(
    name: str,
    previous_stage: str,
    run_condition: str,
    skip_status: str,
    **table_queries: str,
) -> str:
    """Build a stage's output and status CTEs. The stage runs if the previous sync check meets `run_condition`."""
    should_run = f"(SELECT {run_condition} FROM {previous_stage})"
    table_ctes = "".join(
        f"""{name}_{table} AS MATERIALIZED (
                SELECT {", ".join(get_column_names(table))} FROM ({_query_after_stage(previous_stage, query)}) WHERE {should_run}
                UNION ALL FROM {previous_stage}_{table} WHERE NOT {should_run}),"""
        for table, query in table_queries.items()
    )
    masters_before, masters_after = (
        shared.union_masters(f"{stage}_asp", f"{stage}_aspnum")
        for stage in (previous_stage, name)
    )
    return f"""{table_ctes}
    {name} AS MATERIALIZED (
        SELECT '{name}' AS stage, if({should_run}, 'done', '{skip_status}') AS status,
               (SELECT count(*) FROM ({masters_before}) earlier JOIN ({masters_after}) later USING (target_table, {ASSEMBLY})
                WHERE earlier.target_table = checked.target_table
                  AND earlier.price IS DISTINCT FROM later.price) AS changed_rows, *
        FROM ({_query_after_stage(name, SYNC_STATUS)}) checked)"""


_RECOVERY = _build_stage(
    "recovery",
    "precheck",
    "bool_or(alert)",
    "skipped",
    pri=run_additive_steps(),
    asp=RECOVER_PRICES,
    aspnum=f"WITH costed AS ({run_additive_steps()}) FROM ({shared.sync_aspnum('costed')})",
)
_BOTH_METHODS = f"""
WITH weighted AS ({RECALCULATED_LINES}), additive AS ({run_additive_steps("weighted")}),
     weighted_asp AS ({shared.sync_asp("weighted", Y1)}), weighted_aspnum AS ({shared.sync_aspnum("weighted", Y1)})
"""
_OFFICIAL_UPDATE = _build_stage(
    "official_update",
    "recovery",
    "NOT bool_or(alert)",
    "blocked",
    pri=f"{_BOTH_METHODS} FROM additive",
    asp=f"{_BOTH_METHODS} FROM ({shared.sync_asp('additive', Y2, 'weighted_asp')})",
    aspnum=f"{_BOTH_METHODS} FROM ({shared.sync_aspnum('additive', Y2, 'weighted_aspnum')})",
)

GATED_COST_UPDATE = f"""
WITH precheck_pri AS (FROM pri), precheck_asp AS (FROM asp), precheck_aspnum AS (FROM aspnum),
     precheck AS (SELECT 'precheck' AS stage, 'done' AS status, 0 AS changed_rows, * FROM ({SYNC_STATUS})),
     {_RECOVERY}, {_OFFICIAL_UPDATE}
SELECT stage, target_table, status, changed_rows, not_synced_rows, missing_rows
FROM (FROM precheck UNION ALL FROM recovery UNION ALL FROM official_update)
"""
