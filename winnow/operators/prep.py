"""Row preparation: clean names, drop columns, labels and feature arrays.

Every function here is a narrow transformation (no shuffle). Feature sets are carried as
one ``array<double>`` column so that downstream operators see a fixed positional layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnow.functions.columns import all_present, binarize_band, count_missing
from winnow.functions.names import clean_names

# The 24 skill descriptor columns of the assessment export, in table order.
DESCRIPTORS = [f"d{i:02d}" for i in range(1, 25)]

# Columns of the assessment export that are neither features nor the raw band.
SCHOOL_ID = "record_id"
SCHOOL_BAND = "performance_band"
SCHOOL_NON_FEATURES = ["municipality", "school_name", SCHOOL_BAND, "assessed_at", "loaded_at"]

# Columns of the snapshot table that are not features.
SWARM_ID = "snapshot_id"
SWARM_LABEL = "flocking"
SWARM_NON_FEATURES = [SWARM_ID, "run_id", "step", "captured_at", SWARM_LABEL]


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to its storage-safe form in one projection (fails on clashes)."""
    return df.toDF(*clean_names(df.columns))


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns by exact name, failing when any of them is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*names)


def swarm_feature_columns(df: DataFrame) -> list[str]:
    """The snapshot feature columns in table order: everything but ids, time and label."""
    return [c for c in df.columns if c not in SWARM_NON_FEATURES]


def with_target(df: DataFrame, band: str = SCHOOL_BAND) -> DataFrame:
    """Add the binary ``target`` (0 for an exact critical band, else 1)."""
    return df.withColumn("target", binarize_band(band))


def school_silver(raw: DataFrame) -> DataFrame:
    """Silver assessment rows: record_id, the 24 descriptors as given and the binary target."""
    return drop_columns(with_target(raw), SCHOOL_NON_FEATURES)


def school_points(df: DataFrame, *more: Column) -> DataFrame:
    """(id, label, features, and ``more``) of assessment rows; accepts raw rows or silver rows."""
    label = F.col("target") if "target" in df.columns else binarize_band(SCHOOL_BAND)
    return df.select(
        F.col(SCHOOL_ID).alias("id"),
        label.cast("int").alias("label"),
        packed(DESCRIPTORS).alias("features"),
        *more,
    )


def packed(columns: list[str]) -> Column:
    """The columns as one array of doubles. One parsed expression is far quicker to build than one per column."""
    return F.expr("array(" + ", ".join(f"cast(`{c.replace('`', '``')}` as double)" for c in columns) + ")")


def swarm_points(df: DataFrame, feature_cols: list[str] | None = None, *more: Column) -> DataFrame:
    """(id, label, features, and ``more``) of snapshots; label is the truncated flocking value, null when missing."""
    cols = feature_cols or swarm_feature_columns(df)
    flock = F.col(SWARM_LABEL)
    label = F.when(flock.isNotNull() & ~F.isnan(flock), flock.cast("int"))
    return df.select(
        F.col(SWARM_ID).alias("id"),
        label.alias("label"),
        packed(cols).alias("features"),
        *more,
    )


def usable(points: DataFrame) -> DataFrame:
    """Rows every fit may use: a label and no null or NaN feature."""
    return points.where(F.col("label").isNotNull() & all_present("features"))


def set_aside(points: DataFrame, table: str) -> DataFrame:
    """Rows that fits leave out, with the reason and the number of missing feature cells."""
    reason = F.when(F.col("label").isNull(), F.lit("missing_label")).otherwise(
        F.lit("missing_feature")
    )
    return points.where(F.col("label").isNull() | ~all_present("features")).select(
        F.lit(table).alias("table"),
        F.col("id").cast("long").alias("id"),
        reason.alias("reason"),
        count_missing("features").alias("n_missing"),
    )


def cast_label(raw: DataFrame) -> DataFrame:
    """(snapshot_id, label) for snapshots with a label; flocking truncated toward zero."""
    flock = F.col(SWARM_LABEL)
    return raw.where(flock.isNotNull() & ~F.isnan(flock)).select(
        F.col(SWARM_ID), flock.cast("int").alias("label")
    )


def missing_labels(raw: DataFrame) -> DataFrame:
    """Snapshots whose flocking label is null or NaN, for the quarantine table."""
    flock = F.col(SWARM_LABEL)
    return raw.where(flock.isNull() | F.isnan(flock)).select(
        F.col(SWARM_ID), F.lit("missing_label").alias("reason")
    )


def select_positions(features: str, positions: list[int]) -> F.Column:
    """An array of the given 0-based positions of an array column, in the given order."""
    arr = F.col(features)
    return F.array(*[arr.getItem(int(p)) for p in positions])
