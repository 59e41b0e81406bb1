"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="alertctl-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory, for jobs with no configured output path."""
    return f"{get_scratch_dir(spark)}/output-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that downstream consumers do not recompute it."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet, for column or partition pruning and for iterative joins.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies. After a dozen iterations the
    estimate has millions of digits and planning stalls. Writing a table resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path, compression=codec)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df
