"""Job run tracking: run logs, and checkpoints for resuming interrupted runs."""

import logging
import re
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, NamedTuple

from costloom.errors import CostloomError
from costloom.functions.sql import explode_labelled_rows, quoted
from costloom.functions.times import timestamp_literal
from costloom.sources.schemas import COST_TABLES
from costloom.sources.store import Draft, Source, TableStore, Version
from costloom.sources.tables import get_source_fingerprint

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """The version a run published, and whether both price masters are in sync in that version."""

    version: Version
    in_sync: bool


def count_flags(*flags: str) -> dict[str, str]:
    """Return aggregate expressions that count the rows where each flag column is true."""
    return {flag: f"count_if({flag})" for flag in flags}


class RunLog:
    """Records a job's start and end times, and each step's affected row count and duration."""

    def __init__(self, draft: Draft, table: str):
        self._draft = draft
        self._table = table
        self._started = now()

    def write(self, *tables: str) -> None:
        """Log one step for each metric collected on the given tables.

        Steps that update the same table run as one Spark job. Its duration is logged only on the first step,
        which they all reference in `timed_with`; the others report zero.
        """
        steps = {}
        for name in tables:
            written = self._draft.written[name]
            step_names = sorted(written.tallies.keys() - {"rows"})
            for step in step_names:
                steps[step] = {
                    "table_name": quoted(name),
                    "affected_rows": f"{written.tallies[step]}L",
                    "elapsed_sec": f"{written.seconds if step == step_names[0] else 0:.3f}D",
                    "timed_with": quoted(step_names[0]),
                }
        entries = self._draft.spark.range(1, numPartitions=1).selectExpr(
            explode_labelled_rows("step_name", steps),
            f"{self._started} AS started_at",
            f"{now()} AS ended_at",
        )
        self._draft.write(self._table, entries)


class ResumableRun:
    """A multi-stage job that skips completed stages when restarted with the same run ID.

    Each completed stage writes a checkpoint that is not visible to readers of the store. All stages must use
    the same input: a store is pinned to the version the run started with, and any other source is rejected
    if its cost tables have changed since. A folder is fingerprinted by its files, and a catalog by all its rows.
    """

    def __init__(self, store: TableStore, source: Source, job: str, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
            raise CostloomError(
                f"a run id may hold only letters, digits, '.', '_' and '-': {run_id!r}"
            )
        self._store = store
        self._name = f"{job}/{run_id}"
        self._points = TableStore(
            store.spark, store.folder.root, manifests=f"_runs/{self._name}"
        )
        checkpoint = self._points.latest()
        state = checkpoint.notes.get("run")
        if state and isinstance(source, Version):
            source = source.store.version(state["input"].get("version", source.number))
        self._input = get_source_fingerprint(source, COST_TABLES)
        self._draft = store.draft(source)
        self._draft.written.update(checkpoint.tables)
        self._draft.notes.update(checkpoint.notes)
        self._state = self._draft.notes["run"] = state or {
            "name": self._name,
            "began_after": self._draft.base.number,
            "input": self._input,
            "finished": [],
        }

    def stage(self, name: str, job: Callable[..., Any], **options: Any) -> None:
        """Run `job` on the run's draft and write a checkpoint, unless the stage has already completed."""
        completed_stages = self._state["finished"]
        if name in completed_stages:
            log.info("%s: stage %s had finished", self._name, name)
            return
        self.require_same_input()
        self._draft.run(job, **options)
        completed_stages.append(name)
        self._points.commit(
            len(completed_stages), self._draft.written, self._draft.notes.maps[0]
        )
        log.info("%s: finished stage %s", self._name, name)

    def require_same_input(self) -> None:
        if self._input != self._state["input"]:
            raise CostloomError(
                f"the input has changed since {self._name} began; start a run under a new id"
            )

    def publish(self) -> Version:
        """Publish the tables of all stages as one version, or return the version this run already published."""
        for number in range(
            self._state["began_after"] + 1, self._store.latest().number + 1
        ):
            version = self._store.version(number)
            if version.notes.get("run", {}).get("name") == self._name:
                return version
        return self._draft.publish()


def now() -> str:
    """Return the current UTC time as a SQL timestamp literal."""
    return timestamp_literal(datetime.now(UTC))
