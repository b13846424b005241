"""Profiles of the raw tables: shape, summary statistics, label shares and missing cells.

Every job reads the whole raw table, repeated rows included, and treats a cell as missing
when it is null or, in a floating column, NaN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.functions.columns import binarize_band
from winnow.operators import prep, profile
from winnow.sources.raw import read_table
from winnow.sources.tables import DEFAULT_NAMESPACE, overwrite_table

SCHOOL = "school_scores"
SWARM = "swarm_snapshots"

_STATS = ["feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """(table, n_rows, n_columns, column_names) of both raw tables."""
    return _union([profile.table_shape(read_table(spark, root, t), t) for t in (SCHOOL, SWARM)])


def missing_cells(spark: SparkSession, root: str) -> DataFrame:
    """(table, missing) of both raw tables."""
    return _union([profile.missing_cells(read_table(spark, root, t), t) for t in (SCHOOL, SWARM)])


def missing_by_column(spark: SparkSession, root: str) -> DataFrame:
    """(column, missing) for every column of the assessment table, zeros included."""
    return profile.missing_by_column(read_table(spark, root, SCHOOL))


def _school_all_points(spark: SparkSession, root: str) -> DataFrame:
    return prep.school_points(read_table(spark, root, SCHOOL))


def _swarm_all(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    raw = read_table(spark, root, SWARM)
    cols = prep.swarm_feature_columns(raw)
    return prep.swarm_points(raw, cols), cols


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary statistics of d01 to d24 over every row."""
    stats = profile.describe_features(_school_all_points(spark, root), prep.DESCRIPTORS, exact=True)
    return stats.select(*_STATS)


def describe_numeric_approx(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the 2,400 snapshot features, quartiles from a quantile sketch."""
    pts, cols = _swarm_all(spark, root)
    return profile.describe_features(pts, cols, exact=False).select(*_STATS)


def feature_variance(spark: SparkSession, root: str) -> DataFrame:
    """(pos, feature, variance) of d01 to d24 over every row."""
    return profile.feature_variance(_school_all_points(spark, root), prep.DESCRIPTORS)


def feature_variance_wide(spark: SparkSession, root: str) -> DataFrame:
    """(pos, feature, variance) of the 2,400 snapshot features over every row."""
    pts, cols = _swarm_all(spark, root)
    return profile.feature_variance(pts, cols)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """(band, n, rank) per exact raw band value."""
    return profile.class_counts(read_table(spark, root, SCHOOL), prep.SCHOOL_BAND)


def _school_target_shares(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, SCHOOL)
    return profile.class_shares(raw.select(binarize_band(prep.SCHOOL_BAND).alias("label")), SCHOOL)


def _swarm_label_shares(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_shares(prep.cast_label(read_table(spark, root, SWARM)), SWARM)


def class_shares(spark: SparkSession, root: str) -> DataFrame:
    """(table, label, n, share) for the binary target and the flocking label."""
    return _school_target_shares(spark, root).unionByName(_swarm_label_shares(spark, root))


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    """(record_id, band, target) for every assessment row."""
    raw = read_table(spark, root, SCHOOL)
    return raw.select(
        prep.SCHOOL_ID, F.col(prep.SCHOOL_BAND).alias("band"), binarize_band(prep.SCHOOL_BAND).alias("target")
    )


def eda_profile_school_scores(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Per-descriptor statistics with missing counts; shape, band counts, target shares and
    the missing-cell total are stored beside it as profile tables."""
    raw = read_table(spark, root, SCHOOL)
    overwrite_table(profile.table_shape(raw, SCHOOL), namespace, "profile_school_shape")
    overwrite_table(profile.class_counts(raw, prep.SCHOOL_BAND), namespace, "profile_school_bands")
    overwrite_table(_school_target_shares(spark, root), namespace, "profile_school_target_shares")
    overwrite_table(profile.missing_cells(raw, SCHOOL), namespace, "profile_school_missing")
    stats = describe_numeric(spark, root)
    missing = profile.missing_by_column(raw.select(*prep.DESCRIPTORS)).withColumnRenamed(
        "column", "feature"
    )
    return stats.join(missing, "feature", "left").select(
        *_STATS, F.coalesce("missing", F.lit(0)).cast("long").alias("missing")
    )


def eda_profile_swarm(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """(column, missing) for snapshot columns with a missing cell; shape, label shares and the
    missing-cell total are stored beside it as profile tables."""
    raw = read_table(spark, root, SWARM)
    overwrite_table(profile.table_shape(raw, SWARM), namespace, "profile_swarm_shape")
    overwrite_table(_swarm_label_shares(spark, root), namespace, "profile_swarm_label_shares")
    overwrite_table(profile.missing_cells(raw, SWARM), namespace, "profile_swarm_missing")
    return profile.missing_by_column(raw, include_zero=False)


def clean_column_names(spark: SparkSession, root: str) -> DataFrame:
    """(table, pos, original, clean) for every column of both raw tables; fails on clashes."""
    from winnow.functions.names import clean_names

    rows = []
    for t in (SCHOOL, SWARM):
        names = read_table(spark, root, t).columns
        rows += [(t, i, o, c) for i, (o, c) in enumerate(zip(names, clean_names(names)))]
    return spark.createDataFrame(rows, "table string, pos int, original string, clean string")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Assessment rows without municipality, school name, band and the two timestamps."""
    return prep.drop_columns(read_table(spark, root, SCHOOL), prep.SCHOOL_NON_FEATURES)


def cast_label(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """(snapshot_id, label) of labelled snapshots; the unlabelled ones go to a quarantine table."""
    raw = read_table(spark, root, SWARM)
    overwrite_table(prep.missing_labels(raw), namespace, "quarantine_swarm_labels")
    return prep.cast_label(raw)


def quarantine_incomplete_rows(
    spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Rows set aside by the fits, with reason and missing-cell count, stored and read back."""
    school = prep.set_aside(_school_all_points(spark, root), SCHOOL)
    swarm = prep.set_aside(_swarm_all(spark, root)[0], SWARM)
    return overwrite_table(school.unionByName(swarm), namespace, "quarantine_incomplete_rows")
