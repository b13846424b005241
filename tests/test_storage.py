"""Stored tables, CSV exports and streams, across sessions that do not know each other."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from winnow.operators.prep import DESCRIPTORS
from winnow.plans import school
from winnow.sources.tables import overwrite_table, read_csv

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_a_new_session_replaces_what_an_earlier_one_left(scratch_dir):
    job = textwrap.dedent(f"""
        import sys
        from pyspark.sql import SparkSession
        from winnow.sources.tables import overwrite_table
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.warehouse.dir", {scratch_dir + "/warehouse"!r}).getOrCreate())
        table = overwrite_table(spark.range(int(sys.argv[1])).toDF("some id"), "shelf", "numbers")
        print("rows", table.count(), table.columns)
    """)
    for n in (7, 3):
        done = subprocess.run(
            [sys.executable, "-c", job, str(n)], cwd=scratch_dir, env=os.environ | {"PYTHONPATH": REPOSITORY},
            capture_output=True, text=True, timeout=300,
        )
        assert f"rows {n} ['some_id']" in done.stdout, done.stderr[-2000:]


def test_a_failed_write_leaves_the_old_table_readable(spark):
    table = overwrite_table(spark.range(3).toDF("n"), "shelf", "kept")
    broken = spark.range(3).select(F.raise_error(F.lit("stopped halfway")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped halfway"):
        overwrite_table(broken, "shelf", "kept")
    assert spark.table("shelf.kept").count() == 3
    # A table can be replaced by rows read from itself.
    assert overwrite_table(table.where("n > 0"), "shelf", "kept").count() == 2


def test_csv_columns_get_wide_types_and_keep_their_values(spark, scratch_dir):
    path = f"{scratch_dir}/export.csv"
    with open(path, "w") as f:
        f.write('record_id,d01,name,assessed_at\n1,2.5,"a, ""b""",2024-03-01T10:00:00.123456\n2,NaN,,2024-03-02T10:00:00.000001\n')
    rows = read_csv(spark, path)
    assert [t for _, t in rows.dtypes] == ["bigint", "double", "string", "timestamp"]
    first, second = rows.orderBy("record_id").collect()
    assert first.name == 'a, "b"' and first.assessed_at.microsecond == 123456
    assert second.d01 != second.d01 and second.name is None
    with open(path, "w") as f:
        f.write('id,note\n1,"two\nlines"\n')
    assert read_csv(spark, path, multi_line=True).first().note == "two\nlines"


def test_random_order_covers_the_tables_descriptors(spark, sf0001):
    order = school.rank_random(spark, sf0001).orderBy("rank").collect()
    assert [r.rank for r in order] == list(range(1, 25)) and {r.feature for r in order} == set(DESCRIPTORS)
