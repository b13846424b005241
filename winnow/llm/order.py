"""Places of rows in a global order, found without ever sorting all rows in one task.

A bounded sample of the sort keys gives cut points that divide the rows into cells of about
equal size. Every row finds its cell by binary search among the cut points, so later windows
run per cell and cells follow one another in key order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_CELLS = 65_536
SAMPLES_PER_CELL = 4


def cell_of(rows: DataFrame, key: str, rows_per_cell: int) -> Column:
    """Number of the cell that a row's key falls in, ascending with the key; null keys are in cell 0.

    At most ``SAMPLES_PER_CELL * MAX_CELLS`` keys, chosen by hash, reach the driver.
    """
    n = rows.count()
    cells = min(MAX_CELLS, n // rows_per_cell + 1)
    share = min(1.0, SAMPLES_PER_CELL * cells / max(n, 1))
    chosen = rows.select(key).where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    keys = sorted(r[0] for r in chosen.collect() if r[0] is not None)
    cuts = [keys[len(keys) * i // cells] for i in range(1, cells)] if keys else []
    cuts = sorted(set(cuts))
    if not cuts:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    listed = F.lit(np.array(cuts)) if isinstance(cuts[0], int) else F.lit(cuts)
    # At each step the search moves past ``step`` more cut points if the last of them is not above the key.
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= F.col(key), at + step).otherwise(at)
    )


def numbered(rows: DataFrame, group: str, key: str, then: str, rows_per_cell: int = 10_000) -> DataFrame:
    """Add ``place``: each row's place from 0 within its group, ascending by ``key`` and ``then``.

    Rows of one group are ranked per cell, and the rows in earlier cells are added from their
    counts, so a group that holds most rows is still spread over many tasks. Null is a group
    and a key like others (the lowest key).
    """
    dealt = rows.withColumn("_cell", cell_of(rows, key, rows_per_cell))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
    earlier = counts.select(
        F.col(group).alias("_group"), F.col("_cell").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(F.col(key).asc_nulls_first(), then))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at"))
    return (
        dealt.withColumn("_inside", inside)
        .join(earlier, same)
        .withColumn("place", F.col("_earlier") + F.col("_inside") - 1)
        .select(*rows.columns, "place")
    )
