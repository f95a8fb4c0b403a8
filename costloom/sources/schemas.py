"""Declared schemas and primary keys of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from costloom.errors import SchemaError
from costloom.functions.sql import identifier, comma_separated

LONG = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 6)
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_sample_schema(**columns: DataType) -> StructType:
    return _build_schema(server_id=LONG, sample_ts=TIME, **columns)


_COST_LINE_SCHEMA = _build_schema(
    pri_nbr=LONG,
    pri_customerid=TEXT,
    pri_assy=TEXT,
    pri_customer=TEXT,
    pri_date=TEXT,
    pri_length=MONEY,
    pri_part=TEXT,
    pri_firstname=TEXT,
    pri_um=TEXT,
    pri_newcostchk=TEXT,
    pri_tbprice=MONEY,
    pri_perqty=MONEY,
    pri_cost=MONEY,
    pri_clcost=MONEY,
    pri_costflag=TEXT,
    pri_newdate=TIME,
    pri_confirmdate=TIME,
    pri_verifydate=TIME,
)

SCHEMAS = {
    "pri": _COST_LINE_SCHEMA,
    "pri_baseline": _COST_LINE_SCHEMA,
    "asp": _build_schema(
        asp_id=TEXT,
        asp_vendormaterialno=TEXT,
        asp_purprice=MONEY,
        asp_pricecal=TEXT,
        asp_currency=TEXT,
        asp_location=TEXT,
        asp_user=TEXT,
    ),
    "aspnum": _build_schema(
        aspnum_id=TEXT,
        aspnum_num=TEXT,
        aspnum_price=MONEY,
        aspnum_pricecal=TEXT,
        aspnum_currency=TEXT,
    ),
    "asp_propagated": _build_schema(
        asp_id=TEXT, asp_vendormaterialno=TEXT, asp_purprice=MONEY
    ),
    "pld": _build_schema(
        pld_nbr=LONG,
        pld_list=TEXT,
        pld_id=TEXT,
        pld_vendormaterialno=TEXT,
        pld_price=MONEY,
    ),
    "odi": _build_schema(
        odi_nbr=LONG, odi_customerid=TEXT, odi_customer=TEXT, odi_price=MONEY
    ),
    "pri_aspupdate1": _build_schema(
        pri_customerid=TEXT,
        pri_customer=TEXT,
        pri_assy=TEXT,
        pri_convcost=MONEY,
        pri_pricost=MONEY,
    ),
    "price_overrides": _build_schema(
        override_id=LONG,
        asp_id=TEXT,
        asp_vendormaterialno=TEXT,
        new_price=MONEY,
        entered_at=TIME,
    ),
    "requests": _build_sample_schema(
        session_id=LONG,
        dbname=TEXT,
        status=TEXT,
        command=TEXT,
        wait_type=TEXT,
        blocking_session_id=LONG,
        wait_time=LONG,
        cpu_time=LONG,
        total_elapsed_time=LONG,
        disk_reads=LONG,
        disk_writes=LONG,
        logical_reads=LONG,
        sql_handle=TEXT,
        statement_start_offset=LONG,
        statement_end_offset=LONG,
    ),
    "sessions": _build_sample_schema(
        session_id=LONG,
        dbname=TEXT,
        login_name=TEXT,
        host_name=TEXT,
        program_name=TEXT,
        status=TEXT,
        open_transaction_count=LONG,
    ),
    "input_buffers": _build_sample_schema(session_id=LONG, event_info=TEXT),
    "sql_text": _build_schema(sql_handle=TEXT, batch_text=TEXT),
    "table_stats": _build_sample_schema(
        dbname=TEXT,
        table_name=TEXT,
        stats_name=TEXT,
        last_updated=TIME,
        table_rows=LONG,
        rows_sampled=LONG,
        modification_counter=LONG,
    ),
}

# Primary keys, which must be non-null and unique. The other tables may contain duplicate rows.
KEYS = {
    "pri": ("pri_nbr",),
    "pri_baseline": ("pri_nbr",),
    "asp": ("asp_id", "asp_vendormaterialno"),
    "aspnum": ("aspnum_id", "aspnum_num"),
    "asp_propagated": ("asp_id", "asp_vendormaterialno"),
    "pld": ("pld_nbr",),
    "odi": ("odi_nbr",),
    "sql_text": ("sql_handle",),
}

COST_TABLES = ("pri", "asp", "aspnum", "odi", "pri_aspupdate1")


def get_column_names(name: str) -> list[str]:
    return SCHEMAS[name].fieldNames()


def get_schema_ddl(name: str) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[name]
    )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in order, then any extras. Raise on missing or mistyped columns; never cast."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            declared = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))
    ordered_columns = [*get_column_names(name), *_get_extra_columns(df, name)]
    return (
        df
        if df.columns == ordered_columns
        else df.selectExpr(*map(identifier, ordered_columns))
    )


def get_extras_column_name(name: str) -> str:
    """Return the name of the struct column that holds a table's undeclared columns during a job."""
    return f"undeclared_{name.removesuffix('_baseline')}"


def pack_extra_columns(df: DataFrame, name: str) -> DataFrame:
    """Pack any undeclared columns into one struct to avoid name collisions with intermediate columns."""
    extras = _get_extra_columns(df, name) if name in SCHEMAS else []
    return (
        df.selectExpr(
            *get_column_names(name),
            f"struct({comma_separated(extras)}) AS {get_extras_column_name(name)}",
        )
        if extras
        else df
    )


def get_unpacked_columns(df: DataFrame, name: str) -> list[str]:
    """Return the select expressions that reverse `pack_extra_columns` and drop intermediate columns."""
    return get_column_names(name) + (
        [f"{get_extras_column_name(name)}.*"]
        if get_extras_column_name(name) in df.columns
        else []
    )


def _get_extra_columns(df: DataFrame, name: str) -> list[str]:
    return [column for column in df.columns if column not in get_column_names(name)]
