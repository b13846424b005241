"""Structured Streaming jobs over snapshot files as they land in a folder.

All jobs keep their progress in a checkpoint folder: a restarted query resumes from the
last committed file offsets (and, for counts, the saved aggregation state), so no file is
read twice and no row is lost or counted twice. ``availableNow`` processes everything that
has landed and stops, which suits scheduled runs; the same queries run continuously with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winnow.functions.columns import all_present
from winnow.operators import logistic, prep
from winnow.sources.tables import DEFAULT_NAMESPACE, ensure_namespace, overwrite_table, qualified, table_path

# Files read per micro-batch; bounds batch size when a backlog has built up.
MAX_FILES_PER_TRIGGER = 64


def _source(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .parquet(landing)
    )


def ingest_snapshots(
    spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
    namespace: str = DEFAULT_NAMESPACE, table: str = "swarm_snapshots_bronze_stream",
) -> DataFrame:
    """Append every landed snapshot row, columns unchanged, to a bronze table; returns it.

    Runs until every file present has been read, then stops.
    """
    ensure_namespace(spark, namespace)
    query = (
        _source(spark, landing, schema)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path(spark, namespace, table))
        .outputMode("append")
        .trigger(availableNow=True)
        .toTable(qualified(namespace, table))
    )
    query.awaitTermination()
    spark.catalog.refreshTable(qualified(namespace, table))
    return spark.table(qualified(namespace, table))


def score_snapshots(
    spark: SparkSession, landing: str, schema: StructType, checkpoint: str, scorer: Sequence[float],
    namespace: str = DEFAULT_NAMESPACE, table: str = "swarm_snapshot_scores_stream",
) -> DataFrame:
    """Predict flocking for every landed snapshot; returns (snapshot_id, margin, prediction).

    ``scorer`` is an intercept and one weight per feature, fitted beforehand. Snapshots with a
    missing feature pass through the same stream without a margin, so that files are read once;
    their ids are listed in the table of that name with ``_quarantine`` added.
    """
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    points = prep.swarm_points(_source(spark, landing, schema))
    margin = F.when(all_present("features"), F.lit(float(scorer[0])) + logistic.dot(F.col("features"), scorer[1:]))
    query = (
        points.select(F.col("id").alias(prep.SWARM_ID), margin.alias("margin"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path(spark, namespace, table))
        .outputMode("append")
        .trigger(availableNow=True)
        .toTable(name)
    )
    query.awaitTermination()
    spark.catalog.refreshTable(name)
    rows = spark.table(name)
    unscored = rows.where("margin is null").select(prep.SWARM_ID, F.lit("missing_feature").alias("reason"))
    overwrite_table(unscored, namespace, f"{table}_quarantine")
    return rows.where("margin is not null").withColumn("prediction", (F.col("margin") > 0).cast("int"))


def _label(df: DataFrame) -> DataFrame:
    flock = F.col(prep.SWARM_LABEL)
    return df.select(F.when(flock.isNotNull() & ~F.isnan(flock), flock.cast("int")).alias("label"))


def running_class_counts(
    spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
    namespace: str = DEFAULT_NAMESPACE, table: str = "swarm_label_counts_stream",
) -> DataFrame:
    """Keep (label, n) counts of landed snapshots in a table; returns (label, n, share).

    The count is a streaming aggregation whose state lives in the checkpoint; each batch
    replaces the counts table with the complete current counts (one row per label, so the
    table stays tiny). Null labels are counted as a row of their own and get a null share.
    """
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    counts = _label(_source(spark, landing, schema)).groupBy("label").agg(F.count(F.lit(1)).alias("n"))

    path = table_path(spark, namespace, table)

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshTable(name)
    return shares(spark.table(name))


def shares(counts: DataFrame) -> DataFrame:
    """(label, n, share): share of n over rows with a label; null for the null-label row."""
    # One row per label value, so a window over the whole (tiny) table is cheap.
    total = F.sum(F.when(F.col("label").isNotNull(), F.col("n"))).over(Window.partitionBy())
    return counts.select(
        "label", "n",
        F.when(F.col("label").isNotNull() & (total > 0), F.col("n") / total).alias("share"),
    )
