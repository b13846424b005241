"""Column expressions: missing-cell tests, labels and seeded hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Proficiency bands that count as the negative class (0); anything else is 1.
CRITICAL_BANDS = ["Crítico", "Muito Crítico"]


def is_missing(col: Column | str, dtype: DataType) -> Column:
    """True where a cell is null or, for floating columns, NaN."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into null so that aggregates skip it like a missing cell."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def binarize_band(band: Column | str) -> Column:
    """0 for an exact critical band, else 1 (null, empty and unknown values included)."""
    b = F.col(band) if isinstance(band, str) else band
    return F.when(b.isin(*CRITICAL_BANDS), F.lit(0)).otherwise(F.lit(1)).cast("int")


def seeded_hash(seed: int, value: Column | str) -> Column:
    """Lower-case hex MD5 of '<seed>:<value>', a repeatable pseudo-random sort key."""
    v = F.col(value) if isinstance(value, str) else value
    return F.md5(F.concat(F.lit(f"{seed}:"), v.cast("string")))


def all_present(features: Column | str) -> Column:
    """True when no element of a numeric array is null or NaN."""
    f = F.col(features) if isinstance(features, str) else features
    return F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x))


def count_missing(features: Column | str) -> Column:
    """Number of null or NaN elements of a numeric array."""
    f = F.col(features) if isinstance(features, str) else features
    return F.size(F.filter(f, lambda x: x.isNull() | F.isnan(x))).cast("int")


def double_array(values: Iterable[float]) -> Column:
    """Finite numbers as one array literal, parsed at once rather than built column by column."""
    return F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")")
