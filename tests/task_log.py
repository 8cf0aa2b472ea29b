"""Collect Spark task metrics from an event log recorded during a ``with`` block."""

import json
import tempfile
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path


class TaskMetricsLog:
    """Shuffle records read per task, grouped by stage, and total records scanned from files.

    ``moved_bytes`` is the sum of shuffle write, disk spill and output bytes across all tasks.
    """

    def __init__(self):
        self.shuffled = defaultdict(list)
        self.scanned = 0
        self.moved_bytes = 0

    def total_shuffled(self):
        return sum(map(sum, self.shuffled.values()))

    def largest_task(self):
        return max(map(max, self.shuffled.values()))


@contextmanager
def logged_tasks(spark, tmp_path):
    log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
    log = TaskMetricsLog()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield log
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            log.shuffled[event["Stage ID"]].append(shuffle_records_read)
            log.scanned += metrics["Input Metrics"]["Records Read"]
            log.moved_bytes += (
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                + metrics["Disk Bytes Spilled"]
                + metrics["Output Metrics"]["Bytes Written"]
            )
