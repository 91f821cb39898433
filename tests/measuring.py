"""Helpers for collecting Spark task metrics and inspecting executed plans."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle and file output metrics for the block's tasks from a dedicated event log.

    On exit, the counter holds row counts ("shuffled", "written") and sizes ("shuffled_bytes", "written_bytes").
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield totals
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                totals["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["written"] += metrics["Output Metrics"]["Records Written"]
                totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["written_bytes"] += metrics["Output Metrics"]["Bytes Written"]


def get_executed_nodes(df: DataFrame) -> list[tuple]:
    """Execute a DataFrame and return (node, ancestor names) for each node in its final physical plan."""

    def walk(node, ancestors: tuple) -> Iterator[tuple]:
        yield node, ancestors
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        else:
            children = (
                [node.plan()]
                if name.endswith("QueryStage")
                else _seq_to_list(node.children())
            )
        for child in children:
            yield from walk(child, (*ancestors, name))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), ()))


def get_executed_scan(df: DataFrame, path: str) -> tuple:
    """Return the `get_executed_nodes` entry for the single Parquet scan of `path`."""
    scans = (
        (node, ancestors)
        for node, ancestors in get_executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    (scan,) = (
        (node, ancestors)
        for node, ancestors in scans
        if path in node.relation().location().rootPaths().toString()
    )
    return scan


def count_partitions_read(df: DataFrame, path: str) -> int:
    return get_executed_scan(df, path)[0].metrics().apply("numPartitions").value()
