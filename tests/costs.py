"""Helpers for collecting job metrics from the Spark event log and generating data for performance tests."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import raw_user


@dataclass
class ExecutionMetrics:
    stages: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured(spark, tmp_path):
    """Yield execution metrics for the jobs run in a ``with`` block. The values are populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = ExecutionMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "costs").read_bytes().splitlines()):
        metrics.stages += event["Event"] == "SparkListenerStageCompleted"
        if task_metrics := event.get("Task Metrics"):
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.read_rows += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.most_rows_in_a_task = max(
                metrics.most_rows_in_a_task, shuffle_rows_read
            )


def generate_raw_records(spark, n_records, **expressions):
    """Generate synthetic ``raw_users`` rows, setting the given columns from SQL expressions over ``record_id``."""
    columns = {
        name: F.lit(value) for name, value in raw_user(0).items() if name != "record_id"
    }
    columns |= {
        name: F.expr(sql) for name, sql in ({"id": "record_id"} | expressions).items()
    }
    return spark.range(n_records).toDF("record_id").withColumns(columns)


def generate_accounts_with_duplicates(spark, n_people, n_duplicates):
    """Generate one record per account, where account ``n_people + i`` is a duplicate account of person ``i``."""
    person_id_expr = f"string(record_id % {n_people})"
    return generate_raw_records(
        spark,
        n_people + n_duplicates,
        nome=f"concat(repeat(left(md5({person_id_expr}), 1), 4), ' ', repeat(right(md5({person_id_expr}), 1), 7))",
        email=f"concat('user', {person_id_expr}, '@mail.example')",
        cidade=f"concat('City ', {person_id_expr})",
    )
