"""Capture Spark execution metrics for a block of code using a dedicated event log."""

import json
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace


@contextmanager
def measured(spark, folder: Path):
    """Yield an object populated with ``shuffled_rows``, ``task_memory`` and ``plans`` on exit.

    ``rows_per_read`` lists the average number of rows per input batch for each scan task.
    ``task_heap`` includes the sort inside a partitioned write, which query plans do not show.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        sc.applicationAttemptId(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (folder / "events").read_bytes().splitlines()))
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    shuffle_writes = [task["Shuffle Write Metrics"] for task in task_metrics]
    metrics.shuffled_rows = sum(
        write["Shuffle Records Written"] for write in shuffle_writes
    )
    metrics.task_memory = max(
        (task["Peak Execution Memory"] for task in task_metrics), default=0
    )
    metrics.task_heap = max(
        (task["Peak On Heap Execution Memory"] for task in task_metrics), default=0
    )
    metrics.plans = [
        plan for event in events if (plan := event.get("physicalPlanDescription"))
    ]
    metrics.rows_per_read = [
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        / int(accumulator["Update"])
        for event in events
        if "Task Metrics" in event
        for accumulator in event["Task Info"]["Accumulables"]
        if accumulator.get("Name") == "number of input batches"
        and int(accumulator["Update"])
    ]
