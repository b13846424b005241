"""Row- and table-level jobs compared with their DuckDB reference SQL on the smallest tables."""

from __future__ import annotations

import os

import pytest

from winnow.plans import reference_sql, swarm
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

# The wide table's smallest scale holds a class with a single row, which a stratified split
# rightly refuses; the wide split is checked one scale up.
WIDE_JOBS = {
    "split_balance": swarm.split_balance,
    "stratified_split_wide": swarm.stratified_split_wide,
}


@pytest.mark.parametrize("name", sorted(WIDE_JOBS))
def test_wide_job_matches_reference_sql(spark, sf001, name):
    df = WIDE_JOBS[name](spark, sf001)
    columns = df.columns
    want = duck_rows(duck(sf001), reference_sql.QUERIES[name], columns)
    assert_same_rows(spark_rows(df, columns), want)
