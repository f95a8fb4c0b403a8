"""Parquet table writes and shared scratch storage for a job's intermediate tables."""

import atexit
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from costloom.errors import CostloomError
from costloom.functions.sql import aliased_columns
from costloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


@dataclass
class WrittenTable:
    """An immutable Parquet table and the metrics collected while writing it."""

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    tallies: dict[str, int | None]
    seconds: float

    @cached_property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    @property
    def count(self) -> int:
        return self.tallies["rows"]

    @property
    def folder_name(self) -> str:
        """An identifier for this table snapshot that stays the same if the store is copied elsewhere."""
        return self.path.rpartition("/")[2]


def write_table(
    rows: DataFrame,
    path: str,
    tallies: Mapping[str, str],
    columns: Sequence[str] | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> WrittenTable:
    """Write to a new path and evaluate the aggregate expressions in `tallies` in the same pass.

    These metrics may reference helper columns that `columns` excludes from the output.
    """
    start_time = time.monotonic()
    observation = Observation()
    observed_df = rows.observe(
        observation, *aliased_columns(rows="count(*)", **tallies)
    )
    output_df = observed_df.selectExpr(*columns) if columns else observed_df
    output_df.write.parquet(path, partitionBy=partition_by, compression=compression)
    elapsed_seconds = time.monotonic() - start_time
    return WrittenTable(
        rows.sparkSession,
        path,
        output_df.schema,
        dict(observation.get),
        elapsed_seconds,
    )


def materialize(
    rows: DataFrame, partition_by: str | None = None, **tallies: str
) -> WrittenTable:
    """Materialize `rows` as a Parquet table in the shared folder.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    job_folder = _job_folder.get()
    path = (
        f"{job_folder}/{uuid.uuid4().hex}"
        if job_folder
        else make_scratch_path(rows.sparkSession, "step")
    )
    return write_table(rows, path, tallies, partition_by=partition_by)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Scope a job's materialized tables to a temporary folder that is deleted if the job succeeds.

    The tables are kept on failure because a DataFrame attached to the exception may still read from them.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/costloom/{prefix}-{uuid.uuid4().hex}"
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder for intermediate data. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise CostloomError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    """Return the fallback folder for local sessions, created once and deleted at process exit."""
    temp_folder = tempfile.TemporaryDirectory(
        prefix="costloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_folder.cleanup)
    return temp_folder.name
