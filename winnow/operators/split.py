"""Repeatable exact splits and samples by seeded hash rank.

A row's place is decided by ``md5('<seed>:<id>')``, so the result is a fixed function of the
seed and the ids, whatever the partitioning or the row order. Quotas are exact: the chosen
rows of a stratum are those up to a cut-off (hash, id). To find it, rows are counted per
hash prefix, and only the ids of the prefix that holds the quota's last row are ranked. Each
row is then compared with its cut-off where it lies, so wide rows are never shuffled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Aim for about this many rows per hash prefix; the ids of one are ranked together.
_ROWS_PER_BUCKET = 100_000


def _prefix_len(n: int) -> int:
    """Hex characters of the hash used as bucket key, so buckets hold about 100,000 rows."""
    if n <= _ROWS_PER_BUCKET:
        return 1
    return min(6, max(1, math.ceil(math.log(n / _ROWS_PER_BUCKET, 16))))


def _hash(seed_text: str, id_col: str = "id") -> Column:
    return F.md5(F.concat(F.lit(seed_text), F.col(id_col).cast("string")))


def assert_unique_ids(df: DataFrame, id_col: str = "id") -> None:
    """Fail when an id occurs twice (one aggregation over the id column only)."""
    dup = df.groupBy(id_col).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"repeated id {dup[0][id_col]!r}")


def class_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Exact test rows per class: floor shares, leftovers by largest remainder, ties to smaller label."""
    n = sum(counts.values())
    frac = Fraction(str(test_fraction))
    n_test = math.ceil(frac * n)
    quotas: dict[int, int] = {}
    remainders = []
    for label, n_c in counts.items():
        share = Fraction(n_c * n_test, n)
        quotas[label] = math.floor(share)
        remainders.append((-(share - quotas[label]), label))
    for _, label in sorted(remainders)[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _below_cut_off(rows: DataFrame, seed_text: str, quotas: dict, strata: str | None = None) -> Column:
    """True for each stratum's first rows in hash order, exactly as many as its quota."""
    key = F.col(strata) if strata else F.lit(0)
    hashed = rows.select(key.alias("stratum"), _hash(seed_text).alias("h"), "id")
    n = rows.count()
    prefix = F.substring("h", 1, _prefix_len(n))
    buckets = hashed.groupBy("stratum", prefix.alias("bucket")).count().orderBy("stratum", "bucket").collect()
    hash_, below = _hash(seed_text), F.lit(False)
    for stratum, quota in quotas.items():
        left = quota
        for _, bucket, count in (b for b in buckets if b["stratum"] == stratum and quota > 0):
            if left <= count:
                inside = hashed.where((F.col("stratum") == stratum) & (prefix == bucket)).select("h", "id")
                last = inside.orderBy("h", "id").offset(left - 1).limit(1).first()
                first = (hash_ < last["h"]) | ((hash_ == last["h"]) & (F.col("id") <= last["id"]))
                below = below | ((key == stratum) & first)
                break
            left -= count
    return below


def stratified_split(
    points: DataFrame, test_fraction: float = 0.25, seed: int = 42, check_ids: bool = True
) -> DataFrame:
    """Split (id, label, ...) rows into train and test with exact class proportions.

    Adds ``is_test``; all other columns pass through. Fails on a repeated id or a class
    with a single row.
    """
    if check_ids:
        assert_unique_ids(points)
    counts = {r["label"]: r["count"] for r in points.groupBy("label").count().collect()}
    if not counts:
        raise ValueError("no usable rows to split")
    small = {k: v for k, v in counts.items() if v < 2}
    if small:
        raise ValueError(f"classes with fewer than two rows: {sorted(small)}")
    quotas = class_quotas(counts, test_fraction)
    return points.withColumn("is_test", _below_cut_off(points, f"{seed}:", quotas, "label"))


def numbered(rows: DataFrame, seed_text: str, strata: str = "label") -> DataFrame:
    """Add ``place``: each row's place from 0 within its stratum, in hash order.

    Rows are ranked within hash prefixes, and the rows of earlier prefixes are added from
    their counts, so no task ranks a whole stratum.
    """
    bucket = F.substring(_hash(seed_text), 1, _prefix_len(rows.count()))
    dealt = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(strata, "_bucket").agg(F.count("*").alias("_n"))
    earlier = counts.select(strata, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    inside = F.row_number().over(Window.partitionBy(strata, "_bucket").orderBy(_hash(seed_text), "id"))
    return (
        dealt.join(earlier, [strata, "_bucket"])
        .withColumn("place", F.col("_earlier") + inside - 1)
        .select(*rows.columns, "place")
    )


def exact_sample(rows: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows (half to even), unstratified, by seeded hash rank.

    The hash text differs from the split's so the sample is independent of the split order.
    """
    size = round(Fraction(str(fraction)) * rows.count())
    return rows.where(_below_cut_off(rows, f"{seed}:sample:", {0: size}))


def first_by_hash(rows: DataFrame, size: int, seed_text: str) -> DataFrame:
    """The ``size`` rows that come first in the order of a seeded hash, or all if there are fewer."""
    return rows.where(_below_cut_off(rows, seed_text, {0: min(size, rows.count())}))
