"""Helpers for running jobs against a scratch store to obtain their results."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from costloom.sources.store import TableStore, Version
from costloom.sources.tables import open_source
from costloom.sources.workspace import make_scratch_path


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in the shared folder."""
    return TableStore(spark, make_scratch_path(spark, "store"))


def trial(
    spark: SparkSession, location: str, job: Callable[..., None], **options: Any
) -> Version:
    """Run a job on the tables at `location` and publish its output to a new scratch store."""
    return create_scratch_store(spark).run(job, open_source(spark, location), **options)
