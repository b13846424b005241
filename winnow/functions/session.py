"""Session helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names in ``spark.checkpoint.dir``.

    When the setting is absent, a fresh local folder is used on a local master only; on a
    cluster the job refuses to run, since checkpoints must live in shared storage.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder to run iterative jobs")
        configured = tempfile.mkdtemp(prefix="winnow-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation. The result
    carries no partitioning or order, which leaves adaptive execution free to split skewed
    partitions in later joins.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored, narrow table for a broadcast join when it has at most ``max_rows`` rows.

    A larger table is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
