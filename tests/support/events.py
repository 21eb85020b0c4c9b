"""Read executed query plans from the Spark event log. Unlike `explain`, this includes steps before a checkpoint."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list populated on exit with each query's final plan. Each node's `rows` is its output row count."""
    jvm, sc, plans = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield plans
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )

    plans += {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }.values()
    totals = Counter()
    for task in (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ):
        totals.update(
            {
                metric["ID"]: int(metric["Update"])
                for metric in task["Accumulables"]
                if "Metadata" in metric
            }
        )
    for node in find_plan_nodes(plans):
        node["rows"] = sum(
            totals[m["accumulatorId"]]
            for m in node["metrics"]
            if m["name"] == "number of output rows"
        )


def find_plan_nodes(plans: Iterable[dict], prefix: str = "") -> Iterator[dict]:
    """Traverse the plans in pre-order and yield nodes whose name starts with `prefix`."""
    for plan in plans:
        if plan["nodeName"].startswith(prefix):
            yield plan
        yield from find_plan_nodes(plan["children"], prefix)
