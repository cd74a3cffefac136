"""Count shuffle records using a temporary Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_shuffle_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written by its tasks."""
    scala_context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        scala_context.listenerBus().waitUntilEmpty(60_000)
        scala_context.addSparkListener(listener)
        try:
            action()
        finally:
            scala_context.listenerBus().waitUntilEmpty(60_000)
            scala_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_bytes().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
