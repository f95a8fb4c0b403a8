"""Atomic publishing of multiple Parquet tables as a single version.

    <root>/tables/<name>-<id>/         immutable table data
    <root>/_versions/00000007/         manifest listing the tables in version 7
    <root>/_runs/<run id>/             checkpoints of a resumable run, in the same format

A job stages its tables in a `Draft`. They become visible when the draft's manifest is committed, so a
job that fails partway leaves the previous version intact. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import ChainMap
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom.errors import CostloomError, MissingTableError, PublishConflictError
from costloom.session import run_concurrently
from costloom.sources.files import Folder
from costloom.sources.schemas import (
    SCHEMAS,
    pack_extra_columns,
    enforce_schema,
    get_unpacked_columns,
)
from costloom.sources.workspace import WrittenTable, short_lived_tables, write_table

log = logging.getLogger(__name__)

VERSIONS_DIR = "_versions"
# A store retains every table snapshot, so compression ratio matters more than write speed.
_COMPRESSION = "zstd"


class Source(Protocol):
    """Interface for reading tables by name."""

    def table(self, name: str) -> DataFrame: ...


@dataclass
class Version:
    """A consistent snapshot of a store's tables, with job metadata in `notes`. Version 0 is empty."""

    store: TableStore = field(repr=False)
    number: int = 0
    tables: dict[str, WrittenTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTableError(
                f"version {self.number} of {self.store.folder.root} has no table {name}"
            )
        df = self.tables[name].rows
        return enforce_schema(df, name) if name in SCHEMAS else df


class TableStore:
    """A versioned store of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, manifests: str = VERSIONS_DIR):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._manifests = manifests

    def latest(self) -> Version:
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        if number == 0:
            return Version(self)
        if not self.folder.exists(self._manifest(number)):
            raise CostloomError(f"{self.folder.root} has no version {number}")
        manifest = json.loads(self.folder.read_text(self._manifest(number)))
        tables = {
            name: WrittenTable(
                self.spark,
                self.folder.path(entry["path"]),
                StructType.fromJson(entry["schema"]),
                entry["tallies"],
                entry["seconds"],
            )
            for name, entry in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["notes"])

    def draft(self, source: Source | None = None) -> Draft:
        """Create a draft of the next version that reads from `source` (default: the latest version)."""
        base = source if self.holds(source) else self.latest()
        return Draft(self, base, source or base)

    def run(
        self, job: Callable[..., Any], source: Source | None = None, **options: Any
    ) -> Version:
        """Run `job(draft, **options)` and publish its output if it succeeds."""
        draft = self.draft(source)
        draft.run(job, **options)
        return draft.publish()

    def holds(self, source: Source | None) -> bool:
        """Return whether `source` is a version of this store."""
        return isinstance(source, Version) and source.store.folder.same_as(self.folder)

    def commit(
        self, number: int, tables: dict[str, WrittenTable], metadata: dict[str, Any]
    ) -> Version:
        """Commit tables already written under this store's folder as version `number`."""
        entries = {
            name: {
                "path": "/".join(table.path.split("/")[-2:]),
                "schema": table.schema.jsonValue(),
                "tallies": table.tallies,
                "seconds": table.seconds,
            }
            for name, table in tables.items()
        }
        manifest = json.dumps(
            {"tables": entries, "notes": metadata}, ensure_ascii=False
        )
        if not self.folder.claim(self._manifest(number), manifest):
            raise PublishConflictError(
                f"{self.folder.path(self._manifest(number))} already exists"
            )
        return Version(self, number, tables, metadata)

    def _manifest(self, number: int) -> str:
        return f"{self._manifests}/{number:08d}/manifest.json"

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search. Numbers are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.folder.exists(self._manifest(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


class Draft:
    """An uncommitted version. Reads see the job's own writes first, then fall back to the source."""

    def __init__(self, store: TableStore, base: Version, source: Source):
        self.spark = store.spark
        self.store = store
        self.base = base
        self.source = source
        self.written: dict[str, WrittenTable] = {}
        self.notes: ChainMap[str, Any] = ChainMap({}, base.notes)
        self._store_first = False

    def prefer_store(self) -> None:
        """Use the source only for tables missing from the store, so a follow-up job doesn't revert earlier writes."""
        self._store_first = True

    def table(self, name: str) -> DataFrame:
        """Read a table with its undeclared columns packed into a struct; `write` unpacks them."""
        stored_table = (
            self.stored(name) if self._store_first else self.written.get(name)
        )
        return pack_extra_columns(
            stored_table.rows if stored_table else self.source.table(name), name
        )

    def table_if_any(self, name: str) -> DataFrame | None:
        try:
            return self.table(name)
        except MissingTableError:
            return None

    def tables(self, *names: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )

    def run(self, job: Callable[..., Any], **options: Any) -> None:
        """Run a job on this draft, keeping its writes and deleting its intermediate tables on success."""
        with short_lived_tables(self.spark):
            job(self, **options)

    def stored(self, name: str) -> WrittenTable | None:
        """Return the table staged in this draft, falling back to the base version, or None if neither has it."""
        return self.written.get(name) or self.base.tables.get(name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **tallies: str,
    ) -> WrittenTable:
        """Write a new snapshot of a table, dropping intermediate columns if it has a declared schema."""
        path = self.store.folder.path(f"tables/{name}-{uuid.uuid4().hex}")
        columns = get_unpacked_columns(rows, name) if name in SCHEMAS else None
        table = self.written[name] = write_table(
            rows, path, tallies, columns, partition_by, _COMPRESSION
        )
        log.info("wrote %s in %.1f s: %s", name, table.seconds, table.tallies)
        return table

    @contextmanager
    def side_by_side(self) -> Iterator[Callable[..., None]]:
        """Queue independent `write` calls and run them concurrently when the block exits."""
        pending_writes = []
        yield lambda name, rows, **tallies: pending_writes.append(
            partial(self.write, name, rows, **tallies)
        )
        run_concurrently(self.spark, pending_writes)

    def publish(self) -> Version:
        """Atomically publish the staged tables. All other tables carry over from the base version."""
        return self.store.commit(
            self.base.number + 1, {**self.base.tables, **self.written}, dict(self.notes)
        )
