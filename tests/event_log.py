"""Capture per-task input, shuffle and output metrics for a block of code from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Input, shuffle read and output record counts for one task."""

    read: int
    received: int
    written: int


@contextmanager
def logged_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Record an event log while the context is active. The yielded list is populated with task metrics on exit."""
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    tasks = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(folder.as_uri()),
        log_conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(120_000)
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as log:
        for metrics in filter(
            None, (json.loads(event).get("Task Metrics") for event in log)
        ):
            read, written = (
                metrics["Input Metrics"]["Records Read"],
                metrics["Output Metrics"]["Records Written"],
            )
            tasks.append(
                Task(
                    read, metrics["Shuffle Read Metrics"]["Total Records Read"], written
                )
            )
