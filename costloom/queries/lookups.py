"""Ad hoc queries for incident investigation: row filters, table comparisons and dry-run updates."""

from pyspark.sql import DataFrame, SparkSession

from costloom.errors import AmbiguousPricesError
from costloom.functions import money
from costloom.functions.rules import (
    IS_ADDITIVE,
    ASSEMBLY_KEY,
    IS_KNOWN_MODE,
    RULES,
    SHEET_KEY,
    TOTAL_UPDATED_FLAGS,
    IS_WEIGHTED,
)
from costloom.functions.sql import only_if
from costloom.functions.workload import SESSION_SAMPLE_KEY
from costloom.operators import additive, reconcile, updates, weighted
from costloom.operators.executions import deduplicate_samples
from costloom.operators.joins import join_lookup
from costloom.operators.masters import ASP, ASPNUM
from costloom.sources.tables import read_all_declared, read_declared
from costloom.sources.workspace import materialize


def cost_view_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported cost view using its declared schema."""
    return read_declared(spark, location, "pri_aspupdate1")


def costs_in_both_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return the baseline and current cost of each line present in both snapshots."""
    current, baseline = read_all_declared(spark, location, "pri", "pri_baseline")
    baseline_costs = baseline.selectExpr("pri_nbr", "pri_cost AS baseline_cost")
    return baseline_costs.join(
        current.selectExpr("pri_nbr", "pri_cost AS current_cost"), "pri_nbr"
    )


def staged_units(spark: SparkSession, location: str) -> DataFrame:
    """Return each weighted line's assembly and unit, materialized in the shared directory for reuse."""
    lines = read_declared(spark, location, "pri").filter(IS_WEIGHTED)
    return materialize(lines.select("pri_nbr", *ASSEMBLY_KEY, "pri_um")).rows


def cleared_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's cost flag after resetting the flags an interrupted update left on weighted lines."""
    pri = read_declared(spark, location, "pri")
    cleared = updates.update_where(
        pri, f"{IS_WEIGHTED} AND pri_costflag = 'Y'", TOTAL_UPDATED_FLAGS
    )
    return cleared.select("pri_nbr", "pri_costflag", "changed")


def inner_prices_from_header(spark: SparkSession, location: str) -> DataFrame:
    """Preview the inner master after updating its prices from the header master."""
    asp, aspnum = read_all_declared(spark, location, "asp", "aspnum")
    price_differs = money.differs_null_safe("aspnum_price", "asp_price")
    header_prices = ASPNUM.keyed(ASP.prices(asp))
    updated = updates.update_from(
        aspnum,
        header_prices,
        ASPNUM.key,
        price_differs,
        ASPNUM.assignments("asp_price"),
    )
    return updated.select(*aspnum.columns, "changed")


def unapplied_overrides(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct manual price overrides, excluding those that already match `asp`."""
    overrides, asp = read_all_declared(spark, location, "price_overrides", "asp")
    current_prices = asp.withColumnRenamed("asp_purprice", "new_price")
    return updates.delete_matched(
        overrides.distinct(), current_prices, ASP.key, equal=["new_price"]
    )


def additive_step_counts(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the additive cost steps in order and count the lines each step changes."""
    recalculated = additive.recalculate(read_declared(spark, location, "pri")).filter(
        IS_ADDITIVE
    )
    return updates.affected_rows(
        recalculated,
        {step: step for step in additive.STEPS},
        "step_name",
        "affected_rows",
    )


def weighted_step_counts(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the weighted cost steps in order and count the lines each step changes."""
    recalculated = weighted.recalculate(read_declared(spark, location, "pri")).filter(
        IS_WEIGHTED
    )
    return updates.affected_rows(
        recalculated,
        {step: step for step in weighted.STEPS},
        "step_name",
        "affected_rows",
    )


def strict_gate_offenders(spark: SparkSession, location: str) -> DataFrame:
    """Return the weighted-line price conflicts that fail strict validation, or an empty DataFrame if it passes."""
    pri = read_declared(spark, location, "pri")
    try:
        reconcile.require_unambiguous(pri, IS_WEIGHTED)
    except AmbiguousPricesError as error:
        return error.rows
    return reconcile.find_ambiguous_prices(pri, "false")


def labelled_weighted_costs(spark: SparkSession, location: str) -> DataFrame:
    """Return weighted line costs for export, with readable column aliases and a costing method label."""
    lines = read_declared(spark, location, "pri").filter(IS_WEIGHTED)
    return lines.selectExpr(
        "'weighted' AS method",
        "pri_nbr",
        "pri_cost AS line_cost",
        "pri_clcost AS assembly_cost",
    )


def implausible_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines with a negative price, or with zero quantity and a nonzero cost."""
    lines = read_declared(spark, location, "pri").filter(
        "pri_tbprice < 0 OR (pri_perqty = 0 AND pri_cost <> 0)"
    )
    return lines.select("pri_nbr", "pri_tbprice", "pri_perqty", "pri_cost")


def stray_mode_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines with a non-null, unrecognized costing mode."""
    return (
        read_declared(spark, location, "pri")
        .filter(f"NOT {IS_KNOWN_MODE}")
        .select("pri_nbr", "pri_newcostchk")
    )


def lock_and_disk_waits(spark: SparkSession, location: str) -> DataFrame:
    """Return request samples with a lock or page I/O wait type."""
    waits = read_declared(spark, location, "requests").filter(
        "wait_type LIKE ANY ('LCK_M_%', 'PAGEIOLATCH_%')"
    )
    return deduplicate_samples(waits, "wait_type")


def texts_without_price(spark: SparkSession, location: str) -> DataFrame:
    """Return header rows that have price text but a null price."""
    asp = read_declared(spark, location, "asp")
    return asp.filter("asp_purprice IS NULL AND asp_pricecal IS NOT NULL").select(
        *ASP.key, "asp_pricecal"
    )


def masters_side_by_side(spark: SparkSession, location: str) -> DataFrame:
    """Return both prices for each key present in both masters. Keys are unique, so use a hash join to avoid sorting."""
    asp, aspnum = read_all_declared(spark, location, "asp", "aspnum")
    joined = ASP.prices(asp).join(
        ASPNUM.prices(aspnum).hint("shuffle_hash"), list(ASSEMBLY_KEY)
    )
    return joined.select(*ASSEMBLY_KEY, "asp_price", "aspnum_price")


def conflicting_masters(spark: SparkSession, location: str) -> DataFrame:
    """Return keys whose master prices are both non-null and differ."""
    return masters_side_by_side(spark, location).filter(
        money.differs("asp_price", "aspnum_price")
    )


def disagreeing_masters(spark: SparkSession, location: str) -> DataFrame:
    """Return keys whose master prices differ, including those where only one price is null."""
    return masters_side_by_side(spark, location).filter(
        money.differs_null_safe("asp_price", "aspnum_price")
    )


def line_formulas(spark: SparkSession, location: str) -> DataFrame:
    """Return the formula that determines each additive line's final cost, or `kept` if none applies."""
    formula = f"""CASE WHEN {RULES.is_divided} THEN 'quotient'
                       WHEN {RULES.is_defect_rate} THEN 'share'
                       WHEN {RULES.is_ordinary} THEN 'product'
                       ELSE 'kept' END"""
    return (
        read_declared(spark, location, "pri")
        .filter(IS_ADDITIVE)
        .selectExpr("pri_nbr", f"{formula} AS formula")
    )


def listed_line_costs(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored assembly cost and header price for each line whose assembly exists in `asp`."""
    pri, asp = read_all_declared(spark, location, "pri", "asp")
    return pri.join(ASP.prices(asp), list(ASSEMBLY_KEY)).select(
        "pri_nbr", "pri_clcost", "asp_price"
    )


def baseline_sheet_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's baseline sheet total, or null for new and incomplete sheets."""
    pri, baseline = read_all_declared(spark, location, "pri", "pri_baseline")
    return join_lookup(pri, additive.sheet_totals(baseline), SHEET_KEY).select(
        "pri_nbr", "sheet_total"
    )


def quotes_off_master(spark: SparkSession, location: str) -> DataFrame:
    """Return cost view rows whose quoted cost differs from the assembly's header price."""
    costs, asp = read_all_declared(spark, location, "pri_aspupdate1", "asp")
    mismatches = costs.join(ASP.prices(asp), list(ASSEMBLY_KEY)).filter(
        money.differs("pri_pricost", "asp_price")
    )
    return mismatches.select(*ASSEMBLY_KEY, "pri_customer", "pri_pricost", "asp_price")


def additive_header_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return every line, with the assembly's header price populated only for additive lines."""
    pri, asp = read_all_declared(spark, location, "pri", "asp")
    lines = pri.selectExpr(
        "pri_nbr", *ASSEMBLY_KEY, f"{only_if(IS_ADDITIVE, 'true')} AS in_asp"
    )
    return lines.join(ASP.prices(asp), [*ASSEMBLY_KEY, "in_asp"], "left").select(
        "pri_nbr", "asp_price"
    )


def line_shares(spark: SparkSession, location: str) -> DataFrame:
    """Compute each line's cost as a fraction of its sheet total."""
    pri = read_declared(spark, location, "pri")
    share = money.quotient("pri_cost", "sheet_total")
    return join_lookup(pri, additive.sheet_totals(pri), SHEET_KEY).selectExpr(
        "pri_nbr", "sheet_total", f"{share} AS share"
    )


def weighted_term_sums(spark: SparkSession, location: str) -> DataFrame:
    """Return the four subtotals used to compute each weighted assembly's cost."""
    sums = weighted.aggregate_by_assembly(
        read_declared(spark, location, "pri").filter(IS_WEIGHTED)
    )
    return sums.select(
        *ASSEMBLY_KEY, "defect_base", "material_sum", "process_sum", "braid_sum"
    )


def items_without_costs(spark: SparkSession, location: str) -> DataFrame:
    """Return items that are never updated because their material is missing from the cost view."""
    odi, costs = read_all_declared(spark, location, "odi", "pri_aspupdate1")
    return join_lookup(
        odi,
        costs.selectExpr("pri_customerid AS odi_customerid").distinct(),
        ["odi_customerid"],
        "anti",
    )


def overridden_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines whose assembly has a manual price override."""
    pri, overrides = read_all_declared(spark, location, "pri", "price_overrides")
    override_keys = overrides.selectExpr(*ASP.key_as_assembly).distinct()
    return join_lookup(pri, override_keys, ASSEMBLY_KEY, "semi").select(
        "pri_nbr", *ASSEMBLY_KEY, "pri_clcost"
    )


def request_batch_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Return the SQL batch length for each request whose batch text was collected."""
    requests, sql_texts = read_all_declared(spark, location, "requests", "sql_text")
    lengths = sql_texts.selectExpr(
        "sql_handle", "bigint(length(batch_text)) AS batch_length"
    )
    return join_lookup(
        deduplicate_samples(requests, "sql_handle"), lengths, ["sql_handle"], "inner"
    )


def session_last_commands(spark: SparkSession, location: str) -> DataFrame:
    """Return every sampled session with its last command, or null if none was collected."""
    sessions, buffers = read_all_declared(spark, location, "sessions", "input_buffers")
    return deduplicate_samples(sessions).join(
        deduplicate_samples(buffers, "event_info"), list(SESSION_SAMPLE_KEY), "left"
    )
