"""Batch and streaming readers for the tables at a location.

A location is one of:

* a folder containing `<table>.parquet` files or folders;
* the root of a `TableStore`, where only the latest published version is visible;
* `catalog:<namespace>`, the tables or views of a Spark catalog namespace.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from costloom.errors import MissingTableError, SchemaError
from costloom.session import run_concurrently
from costloom.sources.files import ABSENT, Folder, compute_row_digest
from costloom.sources.schemas import SCHEMAS, get_column_names, enforce_schema
from costloom.sources.store import Source, TableStore, Version

CATALOG_PREFIX = "catalog:"
FILES_PER_BATCH = 1000

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


class ValidatedSource:
    """A source of external tables, each validated against its declared schema on first read.

    `stamp` fingerprints a table for change detection. The default hashes every row, which requires a full scan.
    """

    def __init__(
        self,
        read_fn: Callable[[str], DataFrame],
        stamp: Callable[[str], str] | None = None,
    ):
        self.stamp = stamp or self._content_stamp
        self._read = read_fn
        self._checked: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._checked:
            try:
                df = self._read(name)
            except AnalysisException as error:
                error_class = (
                    MissingTableError
                    if error.getCondition() in _NOT_FOUND_ERRORS
                    else SchemaError
                )
                raise error_class(
                    f"table {name} can't be read: {error.getMessage()}"
                ) from error
            self._checked[name] = enforce_schema(df, name)
        return self._checked[name]

    def _content_stamp(self, name: str) -> str:
        try:
            return compute_row_digest(self.table(name))
        except MissingTableError:
            return ABSENT


def open_source(spark: SparkSession, location: str) -> Source:
    """Return a `Source` for the tables at `location`."""
    location = str(location)
    if location.startswith(CATALOG_PREFIX):
        namespace = location.removeprefix(CATALOG_PREFIX)
        return ValidatedSource(lambda name: spark.table(f"{namespace}.{name}"))
    latest_version = TableStore(spark, location).latest()
    if latest_version.number:
        return latest_version
    folder = latest_version.store.folder
    return ValidatedSource(
        lambda name: spark.read.parquet(folder.path(f"{name}.parquet")),
        lambda name: folder.stamp(f"{name}.parquet"),
    )


def get_source_fingerprint(
    source: Source, names: Iterable[str]
) -> dict[str, str | int]:
    """Return a fingerprint that matches between two sources only if the named tables are in the same state."""
    if isinstance(source, Version):
        folders = {
            name: source.tables[name].folder_name
            for name in names
            if name in source.tables
        }
        return {"version": source.number, **folders}
    validated_source = (
        source if isinstance(source, ValidatedSource) else ValidatedSource(source.table)
    )
    return {name: validated_source.stamp(name) for name in names}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return open_source(spark, location).table(name)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read multiple tables. If the location is a store, they all come from the same version."""
    source = open_source(spark, location)
    return run_concurrently(spark, [partial(source.table, name) for name in names])


def read_declared(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read only a table's declared columns, for reports with a fixed output schema."""
    return _select_declared_columns(read_table(spark, location, name), name)


def read_all_declared(
    spark: SparkSession, location: str, *names: str
) -> list[DataFrame]:
    return list(
        map(_select_declared_columns, read_tables(spark, location, *names), names)
    )


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_delivery: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's declared columns from its existing and newly arriving Parquet files."""
    folder = Folder(spark, location)
    entry = f"{name}.parquet"
    if spark.read.schema(SCHEMAS[name]).parquet(folder.path(entry)).inputFiles():
        enforce_schema(spark.read.parquet(folder.path(entry)), name)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    path = folder.path(f"{{{entry}}}" if folder.is_file(entry) else entry)
    # With the default maxFileAge, Spark would ignore files more than a week older than the newest one seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_delivery, maxFileAge="36500d"
    )
    return _select_declared_columns(reader.parquet(path), name)


def _select_declared_columns(rows: DataFrame, name: str) -> DataFrame:
    return (
        rows
        if rows.columns == get_column_names(name)
        else rows.select(*get_column_names(name))
    )
