"""Named tables in the session catalog, and the CSV export reader.

A table is replaced by writing its rows to a fresh folder below its namespace's location and
then pointing the catalog there. A write that fails or stops leaves the old table readable, and
a rerun ends with exactly the new rows. Older folders stay until they are cleared by hand.

A table can carry a mark of the input files it was made from, so that later jobs read it
again while those files are the same instead of repeating the work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from winnow.functions.names import clean_names
from winnow.functions.session import stored

DEFAULT_NAMESPACE = "winnow"
TABLE_FORMAT = "parquet"
_MARK = "winnow.input"


_CSV = {
    "header": True, "escape": '"', "nanValue": "NaN", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    """`namespace`.`table` with both parts quoted."""
    return f"{_quote(namespace)}.{_quote(table)}"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the single-part namespace when it does not exist yet."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")


def table_path(spark: SparkSession, namespace: str, table: str) -> str:
    """The folder of a table, below the location of its namespace."""
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table}"


def input_mark(source: DataFrame) -> str:
    """A mark of the files behind ``source``: it changes with their paths, sizes and times of change."""
    files = source.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    number, mixed = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{number}:{mixed}"


def overwrite_table(
    df: DataFrame, namespace: str, table: str, clean: bool = True, made_from: DataFrame | None = None
) -> DataFrame:
    """Replace ``namespace.table`` with the rows of ``df`` and return the table read back.

    Column names are cleaned first (failing on names that clash or vanish once cleaned). With
    ``made_from``, the table carries the mark of that frame's input files.
    """
    spark = df.sparkSession
    if clean:
        df = df.toDF(*clean_names(df.columns))
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    mark = input_mark(made_from) if made_from is not None else None
    path = f"{table_path(spark, namespace, table)}/{uuid.uuid4().hex}"
    df.write.format(TABLE_FORMAT).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=TABLE_FORMAT, schema=df.schema)
    if mark:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_MARK}' = '{mark}')")
    return spark.table(name)


def table_for(source: DataFrame, namespace: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table if it was made from the files behind ``source`` as they are now, else what ``build`` returns."""
    spark, name = source.sparkSession, qualified(namespace, table)
    if spark.catalog.tableExists(name):
        marks = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if marks.get(_MARK) == input_mark(source):
            return spark.table(name)
    return build()


def scan_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """All rows and columns of a stored table."""
    return spark.table(qualified(namespace, table))


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headered CSV export with column types inferred from the values.

    Fields are comma separated and double-quoted where needed; empty fields read as null,
    the text NaN as a floating NaN, and ISO timestamps as timestamps. Whole numbers are read
    as 64-bit. ``multi_line`` allows line breaks inside quoted fields, at the price that a
    file is then read by a single task.
    """
    rows = spark.read.options(**_CSV, inferSchema=True, multiLine=multi_line).csv(path)
    return rows.withColumns({name: F.col(_quote(name)).cast("long") for name, kind in rows.dtypes if kind == "int"})


def read_damaged_csv(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The good records of a headered CSV export by a given schema, and the damaged ones.

    A record is damaged when it has too few or too many fields, or a value that its column's
    type cannot hold. Damaged ones come as (first field, ``problem``, ``line``) with their full
    text. Quoted fields may hold commas, quotes and line breaks, so each file is read by one task.
    """
    read = spark.read.schema(StructType([*schema.fields, StructField("_line", StringType())]))
    rows = stored(read.options(**_CSV, multiLine=True, columnNameOfCorruptRecord="_line").csv(path), "csv-records")
    line = F.rtrim(F.col("_line"), F.lit("\r\n"))
    fields = F.regexp_count(F.regexp_replace(line, '"([^"]|"")*"', F.lit("")), F.lit(",")) + 1
    problem = (
        F.when(fields < len(schema), "too few fields").when(fields > len(schema), "too many fields").otherwise("wrong type")
    )
    first = F.regexp_extract(line, '^"?([^",]*)', 1).try_cast(schema[0].dataType)
    damaged = rows.where("_line is not null").select(first.alias(schema[0].name), problem.alias("problem"), line.alias("line"))
    return rows.where("_line is null").drop("_line"), damaged
