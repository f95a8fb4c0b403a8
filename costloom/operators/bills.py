"""Bills of materials (BOMs): each sheet's direct components and the multi-level explosion of in-house parts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.functions import money
from costloom.functions.rules import MATERIAL_COLUMN, RULES, SHEET_KEY, CostRules
from costloom.functions.sql import all_not_null, aliased_columns
from costloom.operators.joins import join_lookup, union_by_name
from costloom.operators.propagation import get_material_prices
from costloom.operators.sieves import BloomFilter
from costloom.sources.workspace import materialize


def classify_bom_lines(
    pri: DataFrame, levels: DataFrame, rules: CostRules = RULES
) -> DataFrame:
    """Add `made` and `cost_level` from `material_levels`, and an exclusion reason (`set_aside`) for non-components.

    The quantity on a defect allowance, commission or volume charge doesn't represent material usage. A line that
    references an in-house material is a component regardless of its name pattern. Mode and category are ignored.
    """
    in_house = levels.selectExpr(
        f"{MATERIAL_COLUMN} AS pri_part", "cost_level", "true AS made"
    )
    reason = f"""CASE WHEN NOT {all_not_null(SHEET_KEY)} THEN 'null_sheet_key'
                      WHEN pri_part IS NULL THEN 'null_name'
                      WHEN made THEN NULL
                      WHEN {rules.is_defect_rate} THEN 'defect_allowance'
                      WHEN {rules.is_commission} THEN 'commission'
                      WHEN {rules.is_divided} THEN 'volume_charge' END"""
    candidates, purchased = BloomFilter(in_house.select("pri_part")).split(
        pri, ["pri_part"]
    )
    return union_by_name(
        [join_lookup(candidates, in_house, ["pri_part"]), purchased]
    ).selectExpr("*", f"{reason} AS set_aside")


def aggregate_components(lines: DataFrame) -> DataFrame:
    """Aggregate the output of `classify_bom_lines` to one row per sheet and `component` name.

    `sourcing` is `made` for a material with its own cost lines, and `bought` otherwise.
    """
    aggs = aliased_columns(
        line_count="count(*)",
        quantity="sum(pri_perqty)",
        stored_cost="sum(pri_cost)",
        own_cost=f"sum({money.product('pri_tbprice', 'pri_perqty')})",
    )
    component_cols = aliased_columns(
        component="pri_part", sourcing="if(made, 'made', 'bought')"
    )
    return (
        lines.filter("set_aside IS NULL")
        .groupBy(*SHEET_KEY, *component_cols, "cost_level")
        .agg(*aggs)
    )


def priced(bom: DataFrame, asp: DataFrame) -> DataFrame:
    """Add `refreshed_cost` to `aggregate_components` output: quantity at `master_price`, or at line prices if null."""
    prices = get_material_prices(asp).selectExpr(
        "pri_part AS component", "master_price"
    )
    master_cost = money.to_total(money.share("quantity", "master_price", "1"))
    return join_lookup(bom, prices, ["component"]).selectExpr(
        "* EXCEPT (own_cost)",
        f"if(master_price IS NULL, own_cost, {master_cost}) AS refreshed_cost",
    )


def find_in_house_components(bom: DataFrame) -> DataFrame:
    """Return each in-house `component` in use, with the reason it can't be expanded (`kind`), or null if it can.

    A material is expandable only if it reaches no cycle and has exactly one sheet; multiple sheets are ambiguous.
    """
    in_house = materialize(
        bom.filter("sourcing = 'made'").select("component", "cost_level").distinct()
    ).rows
    candidates = BloomFilter(in_house.select("component")).passing(
        bom.select(*SHEET_KEY), [MATERIAL_COLUMN]
    )
    sheet_counts = (
        candidates.distinct()
        .groupBy(*aliased_columns(component=MATERIAL_COLUMN))
        .count()
    )
    kind = """CASE WHEN cost_level IS NULL THEN 'loop'
                   WHEN count IS NULL THEN 'no_bill'
                   WHEN count > 1 THEN 'ambiguous' END"""
    return in_house.join(sheet_counts, "component", "left").selectExpr(
        "component", f"{kind} AS kind"
    )


def explode_bom(bom: DataFrame, in_house_parts: DataFrame) -> DataFrame:
    """Return each sheet's leaf components with their `kind`, `total_quantity` over all paths and maximum `depth`.

    `in_house_parts` is the output of `find_in_house_components`. Paths with a null quantity don't add to the total.

    The parts' BOMs are first expanded by repeated self-joins, doubling the depth covered in each iteration.
    Parallel paths are aggregated at each step, so they are never enumerated. The sheets are then joined only once.
    """
    direct = bom.selectExpr(
        *SHEET_KEY,
        "component",
        "sourcing AS kind",
        "double(quantity) AS total_quantity",
        "1L AS depth",
    )
    in_house = materialize(
        join_lookup(
            direct.filter("kind = 'made'").drop("kind"), in_house_parts, ["component"]
        )
    ).rows
    direct = union_by_name([direct.filter("kind <> 'made'"), in_house])
    expandable = in_house_parts.filter("kind IS NULL").selectExpr(
        f"component AS {MATERIAL_COLUMN}"
    )
    candidates = BloomFilter(expandable).passing(
        direct.drop(*SHEET_KEY[1:]), [MATERIAL_COLUMN]
    )
    unexpanded_metric = {"open": "count_if(kind IS NULL)"}
    parts = materialize(
        join_lookup(candidates, expandable, [MATERIAL_COLUMN], "semi"),
        **unexpanded_metric,
    )
    while parts.tallies["open"]:
        child_boms = BloomFilter(
            parts.rows.filter("kind IS NULL").select("component")
        ).passing(parts.rows, [MATERIAL_COLUMN])
        parts = materialize(
            _expand_components(parts.rows, [MATERIAL_COLUMN], child_boms),
            **unexpanded_metric,
        )
    return _expand_components(direct, SHEET_KEY, parts.rows)


def _expand_components(
    bom: DataFrame, parent_key: Sequence[str], parts: DataFrame
) -> DataFrame:
    """Replace each component whose `kind` is null with its BOM from `parts`. Fully expanded BOMs skip the shuffle."""
    unexpanded = bom.filter("kind IS NULL")
    children = parts.selectExpr(
        "struct(component, kind, total_quantity, depth) AS below",
        f"{MATERIAL_COLUMN} AS component",
    )
    expanded = join_lookup(unexpanded, children, ["component"], "inner").selectExpr(
        *parent_key,
        "below.component",
        "below.kind",
        "total_quantity * below.total_quantity AS total_quantity",
        "depth + below.depth AS depth",
    )
    siblings, completed = BloomFilter(unexpanded.select(*parent_key)).split(
        bom.filter("kind IS NOT NULL"), parent_key
    )
    aggs = aliased_columns(total_quantity="sum(total_quantity)", depth="max(depth)")
    return union_by_name(
        [
            union_by_name([expanded, siblings])
            .groupBy(*parent_key, "component", "kind")
            .agg(*aggs),
            completed,
        ]
    )
