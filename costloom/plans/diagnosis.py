"""Multi-section diagnostic reports. These jobs only write report tables and never modify their inputs."""

import logging
from datetime import date

from costloom.functions.rules import ASSEMBLY_KEY, RULES, IS_WEIGHTED, CostRules
from costloom.functions.sql import comma_separated, aliased_columns, quoted
from costloom.functions.workload import COST_DATABASE
from costloom.operators import (
    activity,
    blocking,
    fanout,
    profiling,
    snapshots,
    weighted,
    weighted_checks,
)
from costloom.operators.joins import EXACT_PAIRS, TOTAL_PAIRS, union_by_name
from costloom.operators.lines import zero_divisor
from costloom.sources.store import Draft
from costloom.sources.workspace import materialize

log = logging.getLogger(__name__)


def report_zero_quantities(draft: Draft, rules: CostRules = RULES) -> None:
    """Write `zero_quantity_lines`, the lines whose cost is left unchanged to avoid division by zero."""
    zero_qty_lines = (
        draft.table("pri")
        .filter(zero_divisor(rules))
        .select("pri_nbr", *ASSEMBLY_KEY, "pri_part", "pri_tbprice")
    )
    report = draft.write("zero_quantity_lines", zero_qty_lines)
    if report.count:
        log.warning(
            "%d lines priced per volume unit have a quantity of zero: %s",
            report.count,
            report.path,
        )


def diagnose_material_cost(draft: Draft, rules: CostRules = RULES) -> None:
    """Split the weighted material cost calculation into stages to find where rows fan out or are dropped.

    Writes each stage as `stage_<name>`, their row counts as `stage_cardinality`, and the top offenders as
    `mixed_unit_groups`, `multi_rate_groups` and `ambiguous_material_costs`.
    """
    lines = draft.table("pri").filter(IS_WEIGHTED)
    assembly_aggs = materialize(weighted.aggregate_by_assembly(lines, rules)).rows
    rate_aggs = materialize(
        weighted.aggregate_by_defect_rate(lines, rules, assembly_aggs)
    ).rows
    stages = {
        "c": lines.select("pri_nbr", *ASSEMBLY_KEY, "pri_um"),
        **weighted_checks.build_formula_stages(assembly_aggs, rate_aggs, rules),
    }
    stages["final_join"] = weighted.count_material_drift(lines, stages["ab"])
    with draft.side_by_side() as write:
        for name, df in stages.items():
            write(f"stage_{name}", df)
        write("mixed_unit_groups", weighted_checks.mixed_unit_groups(lines))
        write("multi_rate_groups", weighted_checks.multi_rate_groups(rate_aggs))
        write(
            "ambiguous_material_costs",
            weighted_checks.ambiguous_material_costs(stages["ab"]),
        )
    # The last stage stores pair counts per assembly, since there may be too many pairs to materialize.
    stage_counts = (
        draft.table(f"stage_{name}").agg(
            *aliased_columns(
                item=quoted(f"{name}_rows"),
                rows_count=TOTAL_PAIRS if name == "final_join" else "count(*)",
                group_count=f"count(DISTINCT {comma_separated(ASSEMBLY_KEY)})",
                exact_rows_count=EXACT_PAIRS if name == "final_join" else "count(*)",
            )
        )
        for name in stages
    )
    draft.write("stage_cardinality", union_by_name(stage_counts))


def diagnose_snapshots(draft: Draft, since: date, rules: CostRules = RULES) -> None:
    """Report whether data changes since a given date, or since the baseline, could explain a slow update.

    Writes the one-row `snapshot_diagnosis`, all `changed_assemblies`, and the detail tables `groups_since`,
    `snapshot_diff` and `changed_group_profile`.
    """
    pri, baseline = draft.tables("pri", "pri_baseline")
    snapshots.require_same_schema(pri, baseline)
    differences = materialize(snapshots.find_new_or_changed_lines(pri, baseline)).rows
    changed_assemblies = snapshots.changed_assemblies(differences)
    lines = materialize(snapshots.get_weighted_lines(pri, changed_assemblies)).rows
    drift = weighted.count_material_drift(lines, weighted.material_cost(lines, rules))
    metrics = union_by_name(
        [
            profiling.rows_since(pri, since),
            changed_assemblies.agg(
                *aliased_columns(
                    diff_rows="coalesce(sum(diff_rows), 0)", changed_groups="count(*)"
                )
            ),
            drift.agg(
                *aliased_columns(drift_pairs=TOTAL_PAIRS, exact_drift_pairs=EXACT_PAIRS)
            ),
        ]
    )
    summary = metrics.agg(
        *aliased_columns(**{name: f"max({name})" for name in metrics.columns})
    )
    with draft.side_by_side() as write:
        write("snapshot_diagnosis", summary)
        write("changed_assemblies", changed_assemblies)
        write("groups_since", profiling.groups_since(pri, since))
        write("snapshot_diff", snapshots.get_first_differences(differences))
        write("changed_group_profile", snapshots.profile_assemblies(lines))


def diagnose_fanout(draft: Draft) -> None:
    """Measure the fan-out in item updates caused by using only the material number as the join key.

    Writes `fanout_summary`, `fanout_hotspots` and `fanout_source_conflicts`. The first two report each pair
    count as both `join_rows` (null on overflow at 2 ** 63) and the decimal `exact_join_rows`.
    """
    odi, costs = draft.tables("odi", "pri_aspupdate1")
    material_fanout = materialize(fanout.fanout_by_material(odi, costs)).rows
    with draft.side_by_side() as write:
        write(
            "fanout_summary",
            fanout.fanout_summary(material_fanout),
            overflows="count_if(join_rows IS NULL)",
        )
        write("fanout_hotspots", fanout.fanout_hotspots(material_fanout, costs))
        write("fanout_source_conflicts", fanout.source_conflicts(costs))
    if overflow_count := draft.written["fanout_summary"].tallies["overflows"]:
        log.warning(
            "%d routes form more pairs than join_rows can hold; read exact_join_rows",
            overflow_count,
        )


def diagnose_workload(draft: Draft, database: str = COST_DATABASE) -> None:
    """Report active requests, blocked requests and sessions with open transactions for each collected sample.

    Writes `sample_health` and the detail tables `active_requests`, `blocked_requests`, `session_transactions`
    and `stale_statistics`.
    """
    requests, sessions, input_buffers, sql_texts, table_stats = draft.tables(
        "requests", "sessions", "input_buffers", "sql_text", "table_stats"
    )
    with draft.side_by_side() as write:
        write("sample_health", activity.sample_health(requests, sessions, database))
        write(
            "active_requests",
            activity.active_requests(requests, sessions, sql_texts, database),
        )
        write(
            "blocked_requests",
            blocking.blocked_requests(requests, sessions, input_buffers, database),
        )
        write(
            "session_transactions",
            activity.session_transactions(sessions, requests, input_buffers, database),
        )
        write("stale_statistics", activity.stale_statistics(table_stats, database))
