"""Adding up large numeric arrays from many tasks with bounded fan-in.

Each task emits its partial sums as rows of (``block``, ``part``, ``values``), where ``part``
is the task's number. Blocks are added over at most ``FAN_IN`` parts at a time until one part
is left, so no task ever holds more than that many copies of one block. Once all that is left
is small, it is added where it is collected, which saves short jobs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "block int, part int, values array<double>"
FAN_IN = 16
BLOCK_VALUES = 1 << 17
# Numbers of all parts together that are added without a shuffle.
FEW_VALUES = 1 << 19


def partial_rows(totals: np.ndarray) -> Iterable[pa.RecordBatch]:
    """A task's flat array of sums, cut into blocks."""
    part = TaskContext.get().partitionId()
    for block, start in enumerate(range(0, len(totals), BLOCK_VALUES)):
        values = pa.array([totals[start : start + BLOCK_VALUES]], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([part], pa.int32()), values], names=["block", "part", "values"]
        )


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(len(rows["values"].iloc[0]))
    for values in rows["values"]:
        total += values
    return pd.DataFrame({"block": rows["block"].iloc[:1], "part": rows["part"].iloc[:1] // FAN_IN, "values": [total]})


def summed(partials: DataFrame, parts: int, length: int) -> np.ndarray:
    """The total of all tasks' arrays of ``length`` numbers; empty when no task emitted one."""
    while parts > 1 and parts * length > FEW_VALUES:
        partials = partials.groupBy("block", F.floor(F.col("part") / FAN_IN)).applyInPandas(_add, PARTIAL_SCHEMA)
        parts = -(-parts // FAN_IN)
    total: dict[int, np.ndarray] = {}
    for batch in partials.toArrow().sort_by([("block", "ascending"), ("part", "ascending")]).to_batches():
        for block, values in zip(batch["block"].to_pylist(), batch["values"]):
            values = values.values.to_numpy()
            total[block] = total[block] + values if block in total else values
    return np.concatenate(list(total.values())) if total else np.zeros(0)
