"""Row-level queries showing how fields are parsed, converted and formatted, for debugging a line or sample."""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions import money, text, times
from costloom.functions.rules import RULES
from costloom.functions.sql import aliased_columns
from costloom.operators.executions import deduplicate_samples
from costloom.operators.joins import join_lookup
from costloom.operators.masters import ASP
from costloom.sources.tables import read_all_declared, read_declared


def name_ends(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's name with the three-character prefix and one-character suffix used by the costing rules."""
    return _select_per_line(
        spark,
        location,
        pri_part="pri_part",
        opening="left(pri_part, 3)",
        closing="right(pri_part, 1)",
    )


def sampled_statements(spark: SparkSession, location: str) -> DataFrame:
    """Extract each distinct sampled statement from its batch text."""
    requests, sql_texts = read_all_declared(spark, location, "requests", "sql_text")
    key_columns = ("sql_handle", "statement_start_offset", "statement_end_offset")
    statements = join_lookup(
        requests.select(*key_columns).distinct(), sql_texts, ["sql_handle"], "inner"
    )
    return statements.select(
        *key_columns,
        *aliased_columns(statement=text.statement_at("batch_text", *key_columns[1:])),
    )


def name_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's name length with and without trailing spaces, which break matching on the 才 suffix."""
    trimmed = text.trimmed_length("pri_part")
    return _select_per_line(
        spark,
        location,
        full_length="bigint(length(pri_part))",
        trimmed_length=f"bigint({trimmed})",
    )


def assembly_labels(spark: SparkSession, location: str) -> DataFrame:
    """Concatenate each line's assembly key into a label, which is null if either key column is null."""
    return _select_per_line(
        spark, location, assembly="concat(pri_customerid, '|', pri_assy)"
    )


def price_texts(spark: SparkSession, location: str) -> DataFrame:
    """Format each `asp` price as the string a sync would write."""
    return read_declared(spark, location, "asp").select(
        *ASP.key, *aliased_columns(price_text=money.price_text(ASP.price))
    )


def extended_prices(spark: SparkSession, location: str) -> DataFrame:
    """Compute price times quantity, rounded to six decimal places, for every line regardless of costing rules."""
    return _select_per_line(
        spark, location, extended_price=money.product("pri_tbprice", "pri_perqty")
    )


def line_cost_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored cost's difference from price times quantity, and its implied unit price."""
    gap = money.to_total(f"pri_cost - {money.product('pri_tbprice', 'pri_perqty')}")
    return _select_per_line(
        spark, location, gap=gap, implied_price=money.quotient("pri_cost", "pri_perqty")
    )


def request_seconds(spark: SparkSession, location: str) -> DataFrame:
    """Return each request sample's wait, CPU and elapsed time in whole seconds."""
    duration_columns = {
        "wait_sec": "wait_time",
        "cpu_sec": "cpu_time",
        "elapsed_sec": "total_elapsed_time",
    }
    seconds_exprs = (
        f"{times.to_whole_seconds(column)} AS {alias}"
        for alias, column in duration_columns.items()
    )
    return deduplicate_samples(
        read_declared(spark, location, "requests"), *seconds_exprs
    )


def costs_in_line_unit(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's contribution to its assembly cost, in the line's unit of measure."""
    return _select_per_line(
        spark, location, pri_um="pri_um", unit_cost=RULES.in_line_unit("pri_cost")
    )


def sheet_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's raw and parsed sheet date."""
    return _select_per_line(
        spark, location, pri_date="pri_date", sheet_day=times.parse_date("pri_date")
    )


def line_labels(spark: SparkSession, location: str) -> DataFrame:
    """Cast each line's ID to a string and its creation timestamp to a date."""
    return _select_per_line(
        spark, location, line_label="string(pri_nbr)", created_on="date(pri_newdate)"
    )


def creation_stamps(spark: SparkSession, location: str) -> DataFrame:
    """Format each line's creation timestamp without zero padding, matching the sheet date format."""
    return _select_per_line(
        spark, location, stamp=times.format_timestamp_unpadded("pri_newdate")
    )


def sample_times(spark: SparkSession, location: str) -> DataFrame:
    """Format each server's distinct sample timestamps with millisecond precision."""
    samples = (
        read_declared(spark, location, "requests")
        .select("server_id", "sample_ts")
        .distinct()
    )
    return samples.select(
        "*", *aliased_columns(sampled_at=times.format_timestamp_millis("sample_ts"))
    )


def confirmation_delays(spark: SparkSession, location: str) -> DataFrame:
    """Return the seconds between each line's creation and confirmation."""
    return _select_per_line(
        spark,
        location,
        delay_sec=times.seconds_between("pri_newdate", "pri_confirmdate"),
    )


def _select_per_line(spark: SparkSession, location: str, **values: str) -> DataFrame:
    return read_declared(spark, location, "pri").select(
        "pri_nbr", *aliased_columns(**values)
    )
