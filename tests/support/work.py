"""Collect shuffle metrics from a Spark event log scoped to the jobs under test."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle records written, and the maximum read by a single task."""

    shuffled: int = 0
    most_in_a_task: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run in a ``with`` block. They are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ShuffleMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with (Path(log_dir) / "work").open(encoding="utf-8") as events:
            task_end_events = (
                line
                for line in events
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            )
            for task_metrics in filter(
                None, (json.loads(line).get("Task Metrics") for line in task_end_events)
            ):
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_in_a_task = max(metrics.most_in_a_task, records_read)
