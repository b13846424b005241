"""Table profiling: shape, summary statistics, class counts and missing cells.

Statistics over many columns are computed by exploding a feature array into
(pos, value) pairs and grouping by position: one scan, partial aggregation per task,
and a shuffle of at most one aggregation buffer per position per task. Missing cells
(null, or NaN in floating columns) are exploded only where they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnow.functions.columns import is_missing


def table_shape(df: DataFrame, table: str) -> DataFrame:
    """(table, n_rows, n_columns, column_names) of one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table"),
        F.col("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def _missing_positions(df: DataFrame) -> Column:
    """Array of the 0-based positions of the row's missing cells."""
    fields = df.schema.fields
    return F.array_compact(
        F.array(
            *[
                F.when(is_missing(F.col(f"`{f.name}`"), f.dataType), F.lit(i))
                for i, f in enumerate(fields)
            ]
        )
    )


def missing_by_column(df: DataFrame, include_zero: bool = True) -> DataFrame:
    """(column, missing) per column; only missing cells are exploded and counted."""
    spark = df.sparkSession
    counts = (
        df.select(F.explode(_missing_positions(df)).alias("pos"))
        .groupBy("pos")
        .agg(F.count(F.lit(1)).alias("missing"))
    )
    names = spark.createDataFrame(
        [(i, f.name) for i, f in enumerate(df.schema.fields)], "pos int, column string"
    )
    how = "left" if include_zero else "inner"
    return (
        F.broadcast(names)
        .join(counts, "pos", how)
        .select("column", F.coalesce("missing", F.lit(0)).cast("long").alias("missing"))
    )


def missing_cells(df: DataFrame, table: str) -> DataFrame:
    """(table, missing): all missing cells of a table."""
    return df.select(F.size(_missing_positions(df)).alias("k")).agg(
        F.lit(table).alias("table"), F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("missing")
    )


def exploded(points: DataFrame, features: str = "features") -> DataFrame:
    """(pos, value) per non-missing feature cell, NaN treated as missing."""
    return (
        points.select(F.posexplode(features).alias("pos", "value"))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def _describe_aggs(exact: bool) -> list[Column]:
    v = F.col("value")
    if exact:
        quart = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    else:
        quart = F.percentile_approx(v, [0.25, 0.5, 0.75], 400)  # ranks are off by at most 1/400 of the rows
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        quart.alias("_q"),
        F.max(v).alias("max"),
    ]


def describe_features(
    points: DataFrame, names: list[str], exact: bool = True, features: str = "features"
) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per feature over non-missing values.

    Exact quartiles interpolate at (count - 1) * p; Spark keeps a value -> count map per
    position, small when values repeat (descriptor shares have one decimal). ``exact=False``
    uses a quantile sketch for continuous columns.
    """
    spark = points.sparkSession
    stats = exploded(points, features).groupBy("pos").agg(*_describe_aggs(exact))
    catalog = spark.createDataFrame(list(enumerate(names)), "pos int, feature string")
    return (
        F.broadcast(catalog)
        .join(stats, "pos", "left")
        .select(
            "pos",
            "feature",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            "max",
        )
    )


def feature_variance(points: DataFrame, names: list[str], features: str = "features") -> DataFrame:
    """(pos, feature, variance): sample variance of the non-missing values, null under two."""
    spark = points.sparkSession
    stats = exploded(points, features).groupBy("pos").agg(F.var_samp("value").alias("variance"))
    catalog = spark.createDataFrame(list(enumerate(names)), "pos int, feature string")
    return F.broadcast(catalog).join(stats, "pos", "left").select("pos", "feature", "variance")


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """(band, n, rank) per distinct non-null value, largest first, ties by code point order."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("band")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Binary collation orders strings by UTF-8 bytes, which is code point order.
    w = Window.orderBy(F.desc("n"), F.col("band"))
    return counts.withColumn("rank", F.row_number().over(w))


def class_shares(labels: DataFrame, table: str, label: str = "label") -> DataFrame:
    """(table, label, n, share) over rows with a non-null label."""
    counts = labels.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.lit(table).alias("table"),
        F.col(label).cast("int").alias("label"),
        "n",
        (F.col("n") / total).alias("share"),
    )


__all__ = [
    "class_counts",
    "class_shares",
    "describe_features",
    "exploded",
    "feature_variance",
    "missing_by_column",
    "missing_cells",
    "table_shape",
]
