"""Capture execution plans and task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """Root nodes of the executed plans, shuffle write totals and the highest peak execution memory of any task."""

    plans: list[dict] = field(default_factory=list)
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0

    def scans(self, location: str) -> list[dict]:
        """Return the metadata of every file scan whose location contains the given substring."""
        stack, matching_scans = list(self.plans), []
        while stack:
            node = stack.pop()
            stack += node["children"]
            if location in node["metadata"].get("Location", ""):
                matching_scans.append(node["metadata"])
        return matching_scans


@contextmanager
def observed(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log the block's Spark events to a new directory. The yielded metrics are populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "observed",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "observed").read_text().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["sparkPlanInfo"])
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics.shuffled_rows += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.shuffled_bytes += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.task_memory = max(
                metrics.task_memory, event["Task Metrics"]["Peak Execution Memory"]
            )
