"""Collect input and shuffle metrics for a block of code from a dedicated Spark event log."""

import json
from collections import Counter
from contextlib import contextmanager


@contextmanager
def measured(spark, folder):
    """Yield a counter that is populated on exit with `tasks`, `rows_read`, `rows_shuffled` and `bytes_shuffled`."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    folder.mkdir(parents=True)
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_args = "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *log_args, log_conf, context.hadoopConfiguration()
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as events:
        for task_metrics in (
            json.loads(line).get("Task Metrics")
            for line in events
            if "SparkListenerTaskEnd" in line[:40]
        ):
            if task_metrics:
                metrics["tasks"] += 1
                metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
