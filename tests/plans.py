"""Helpers for inspecting Spark physical plans."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id


def get_explain_output(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def count_scanned_rows(df) -> int:
    """Execute ``df`` and count the rows output by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_listed_files(spark) -> int:
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def compute_max_task_share(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count(F.hash(*df.columns) % 2))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
