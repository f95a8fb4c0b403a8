"""Weighted costing diagnostics: join fan-out, dropped rows and the rows an update would affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions import money
from costloom.functions.rules import ASSEMBLY_KEY, RULES, IS_WEIGHTED, CostRules
from costloom.functions.sql import all_not_null, aliased_columns, quoted
from costloom.operators import weighted
from costloom.operators.joins import TOTAL_PAIRS, union_by_name
from costloom.operators.lines import line_cost
from costloom.operators.masters import MASTERS, with_master_prices
from costloom.operators.ranking import top_k
from costloom.operators.reconcile import get_candidate_prices
from costloom.operators.updates import affected_rows
from costloom.sources.workspace import materialize

_HAS_ASSEMBLY_KEY = all_not_null(ASSEMBLY_KEY)


def build_formula_stages(
    assembly_aggs: DataFrame, rate_aggs: DataFrame, rules: CostRules = RULES
) -> dict[str, DataFrame]:
    """Split the material cost into its four components (`c1` to `c4`) and their combination (`ab`).

    Assemblies with a null key match no defect rate, so they have one defect component and one cost, both null.
    """
    null_key_aggs = assembly_aggs.filter(f"NOT {_HAS_ASSEMBLY_KEY}")
    defect_costs = weighted.compute_cost_components(rate_aggs).filter("base_lines > 0")
    mean_expr = money.quotient("material_sum", "material_qty")
    return {
        "c1": union_by_name(
            [
                defect_costs.select(
                    *ASSEMBLY_KEY, "rate_price", "rate_qty", "rate_lines", "defect_cost"
                ),
                null_key_aggs.filter("base_lines > 0").selectExpr(
                    *ASSEMBLY_KEY, "0L AS rate_lines"
                ),
            ]
        ),
        "c2": assembly_aggs.filter("material_lines > 0").selectExpr(
            *ASSEMBLY_KEY, f"{mean_expr} AS material_mean"
        ),
        "c3": assembly_aggs.filter("process_lines > 0").select(
            *ASSEMBLY_KEY, "process_sum"
        ),
        "c4": assembly_aggs.filter("braid_lines > 0").select(
            *ASSEMBLY_KEY, "braid_sum"
        ),
        "ab": union_by_name(
            [
                weighted.compute_candidate_costs(rate_aggs, rules),
                null_key_aggs.select(*ASSEMBLY_KEY),
            ]
        ),
    }


def master_drift(pri: DataFrame, asp: DataFrame, aspnum: DataFrame) -> DataFrame:
    """Count the distinct stored weighted costs that differ from each master's price. Nulls never count as drift."""
    joined_prices = with_master_prices(
        get_candidate_prices(pri, IS_WEIGHTED), asp=asp, aspnum=aspnum
    )
    drift_conditions = {
        table: money.differs("price", f"{table}_price") for table in MASTERS
    }
    return affected_rows(joined_prices, drift_conditions, "target_table")


def build_drift_report(
    pri: DataFrame, asp: DataFrame, aspnum: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Count the rows each weighted update step would affect and the groups in each cost component.

    All counts are based on the stored tables, not on the previous step's output.
    """
    lines = pri.filter(IS_WEIGHTED)
    assembly_aggs = materialize(weighted.aggregate_by_assembly(pri, rules)).rows
    rate_aggs = materialize(
        weighted.aggregate_by_defect_rate(lines, rules, assembly_aggs)
    ).rows
    component_conditions = {
        "step3_c1_groups": f"base_lines > 0 AND NOT {_HAS_ASSEMBLY_KEY}",
        "step3_c2_groups": "material_lines > 0",
        "step3_c3_groups": "process_lines > 0",
        "step3_c4_groups": "braid_lines > 0",
    }
    sync_step_expr = "if(target_table = 'asp', 'step4_rows', 'step5_rows')"
    counts = [
        affected_rows(line_cost(lines, IS_WEIGHTED, rules), {"step1_rows": "changed"}),
        _sum_pair_counts(
            weighted.count_allowance_drift(lines, rate_aggs, rules), "step2_rows"
        ),
        _sum_pair_counts(
            weighted.count_material_drift(
                lines, weighted.compute_candidate_costs(rate_aggs, rules)
            ),
            "step3_rows",
        ),
        affected_rows(rate_aggs, {"step3_c1_groups": "base_lines > 0"}),
        affected_rows(assembly_aggs, component_conditions),
        master_drift(pri, asp, aspnum).selectExpr(
            f"{sync_step_expr} AS item", "rows_count"
        ),
    ]
    return (
        union_by_name(counts)
        .groupBy("item")
        .agg(*aliased_columns(rows_count="sum(rows_count)"))
    )


def rollup_dry_run(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Count the lines and assemblies the material cost update would affect, and the ambiguous lines among them."""
    drift = weighted.count_material_drift(pri, weighted.material_cost(pri, rules))
    return drift.agg(
        *aliased_columns(
            affected_rows="coalesce(sum(left_rows), 0)",
            affected_assemblies="count(*)",
            ambiguous_rows="coalesce(sum(if(right_values > 1, left_rows, 0)), 0)",
        )
    )


def find_incomplete_assemblies(pri: DataFrame, rules: CostRules = RULES) -> DataFrame:
    """Return assemblies that have no material cost due to missing components, with a flag per component."""
    missing_conditions = {
        "no_rate": "usable_rates = 0",
        "no_material": "material_sum IS NULL OR coalesce(material_qty, 0) = 0",
        "no_process": "process_sum IS NULL",
        "no_braid": "braid_sum IS NULL",
    }
    assembly_aggs = weighted.aggregate_by_assembly(
        pri.filter(f"{IS_WEIGHTED} AND {_HAS_ASSEMBLY_KEY}"), rules
    )
    return assembly_aggs.select(
        *ASSEMBLY_KEY, "y1_rows", *aliased_columns(**missing_conditions)
    ).filter(" OR ".join(missing_conditions))


def mixed_unit_groups(pri: DataFrame, k: int = 50) -> DataFrame:
    """Return the top `k` weighted assemblies with more than one unit of measure, ranked by line count."""
    agg_exprs = aliased_columns(c_rows="count(*)", distinct_um="count(DISTINCT pri_um)")
    mixed_assemblies = (
        pri.filter(IS_WEIGHTED)
        .groupBy(*ASSEMBLY_KEY)
        .agg(*agg_exprs)
        .filter("distinct_um > 1")
    )
    return top_k(mixed_assemblies, k, [F.desc("c_rows"), *ASSEMBLY_KEY])


def multi_rate_groups(rate_aggs: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` assemblies in an `aggregate_by_defect_rate` result with the most conflicting defect rates."""
    components = weighted.compute_cost_components(rate_aggs).filter("base_lines > 0")
    rate_counts = components.groupBy(*ASSEMBLY_KEY).agg(
        *aliased_columns(
            c1_rows="count(*)", distinct_clsum="count(DISTINCT defect_cost)"
        )
    )
    return top_k(
        rate_counts.filter("c1_rows > 1"), k, [F.desc("c1_rows"), *ASSEMBLY_KEY]
    )


def ambiguous_material_costs(candidate_costs: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` assemblies with the most conflicting candidate costs, with their min and max cost."""
    agg_exprs = aliased_columns(
        ab_rows="count(*)",
        distinct_material_cost="count(material_cost)",
        min_material_cost="min(material_cost)",
        max_material_cost="max(material_cost)",
    )
    conflicts = (
        candidate_costs.groupBy(*ASSEMBLY_KEY).agg(*agg_exprs).filter("ab_rows > 1")
    )
    return top_k(conflicts, k, [F.desc("ab_rows"), *ASSEMBLY_KEY])


def _sum_pair_counts(pair_counts: DataFrame, label: str) -> DataFrame:
    return pair_counts.agg(*aliased_columns(item=quoted(label), rows_count=TOTAL_PAIRS))
