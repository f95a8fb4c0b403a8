"""Helpers for building small test tables and comparing results. All rows built here are synthetic."""

import importlib
import importlib.util
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from costloom.queries.catalog import QUERIES
from costloom.sources.schemas import MONEY, SCHEMAS
from costloom.sources.tables import ValidatedSource

START = datetime(2026, 6, 10, 8, 0)

_line_ids = count(1)


def amount(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.000001"))


def line(
    part="銅線",
    price=1,
    quantity=1,
    cost=0,
    *,
    material="M1",
    assembly="A1",
    mode="Y2",
    total=0,
    **others,
):
    """Build a cost line row. Extra keyword arguments are column names without the `pri_` prefix."""
    values = {
        "nbr": next(_line_ids),
        "customerid": material,
        "assy": assembly,
        "customer": "C1",
        "date": "2026-06-03",
        "length": 1,
        "part": part,
        "firstname": "線材",
        "um": "M",
        "newcostchk": mode,
        "tbprice": price,
        "perqty": quantity,
        "cost": cost,
        "clcost": total,
        "costflag": "N",
        **others,
    }
    return {f"pri_{name}": value for name, value in values.items()}


def header(price, material="M1", assembly="A1", **others):
    return {
        "asp_id": material,
        "asp_vendormaterialno": assembly,
        "asp_purprice": price,
        "asp_user": "buyer",
        **others,
    }


def inner(price, material="M1", assembly="A1", **others):
    return {
        "aspnum_id": material,
        "aspnum_num": assembly,
        "aspnum_price": price,
        **others,
    }


def make_request_sample(elapsed_seconds=0, session=51, **others):
    """Build a sample taken `elapsed_seconds` after `START` of an unblocked request running since then."""
    return {
        "server_id": 1,
        "sample_ts": START + timedelta(seconds=elapsed_seconds),
        "session_id": session,
        "dbname": "Price",
        "status": "running",
        "command": "UPDATE",
        "blocking_session_id": 0,
        "sql_handle": "batch",
        "total_elapsed_time": int(elapsed_seconds * 1000) + 1,
        "cpu_time": int(elapsed_seconds * 500),
        "logical_reads": int(elapsed_seconds * 10),
        **others,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    money_columns = {
        field.name for field in SCHEMAS[table_name] if field.dataType == MONEY
    }
    typed_rows = [
        {
            key: amount(value) if key in money_columns else value
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_source(spark, **tables: list[dict]) -> ValidatedSource:
    """Build a source from the given rows. Unspecified tables are empty."""
    return ValidatedSource(
        lambda table_name: make_df(spark, table_name, tables.get(table_name, []))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as one Parquet file per table. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_stored_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def column(df: DataFrame, column_name: str, order: str = "pri_nbr") -> list:
    return df.orderBy(order).selectExpr(column_name).toArrow().column(0).to_pylist()


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference DuckDB SQL for a catalog query, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(folder: str, statement: str) -> tuple[list[str], Counter]:
    """Run a DuckDB statement over the Parquet tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(statement)
        return [field[0] for field in result.description], Counter(result.fetchall())


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
