"""Removing lines that repeat across documents, such as menus, notices and licence text.

Lines are reduced to 128-bit hashes of their normalised form beside their position. The
hashes are counted over distinct documents, and only the positions of lines to drop travel
back to the texts, where the other lines are put together again in order.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnow.functions.session import broadcast_if_small, stored

WHITE = b" \t\n\x0b\f\r"
MAX_BROADCAST_ROWS = 500_000


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    keys = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip(WHITE).lower()
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def line_keys(text: Column, min_chars: int) -> Column:
    """Hash of each line stripped of ASCII white space with A-Z in lower case; null if short."""

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([_keys(t, min_chars) for t in texts], dtype=object)

    return keys(text)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines of ``min_chars`` characters or more that ``min_docs`` documents share.

    The document with the largest id among those that hold a line keeps it, each time it has
    it. Shorter and rarer lines stay, and kept lines are joined by line feeds in their order.
    All columns come back, with ``n_lines`` (before) and ``n_dropped`` added or replaced. A
    null or empty text is one empty line; a null comes back as an empty text. Rows with one
    id count as one document; rows without an id are no document of their own, so they count
    nowhere and lose every shared line.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    row_key = F.xxhash64(text_col)
    hashed = stored(
        docs.select(
            F.col(id_col).alias("id"), row_key.alias("text_key"), line_keys(F.col(text_col), min_chars).alias("keys")
        ).where(F.exists("keys", lambda k: k.isNotNull())),
        "line-hashes",
    )
    once = hashed.select("id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null").distinct()
    shared = stored(
        once.groupBy("key").agg(F.count("id").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)
        .select("key", "keeper"),
        "shared-lines",
    )
    lines = hashed.select("id", "text_key", F.posexplode("keys").alias("position", "key")).where("key is not null")
    dropped = (
        lines.join(broadcast_if_small(shared, MAX_BROADCAST_ROWS), "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    match = F.col(f"d.`{id_col}`").eqNullSafe(F.col("x.id")) & (F.xxhash64(f"d.`{text_col}`") == F.col("x.text_key"))
    text = F.coalesce(F.col(f"d.`{text_col}`"), F.lit(""))
    joined = docs.alias("d").join(dropped.alias("x"), match, "left").select(
        F.struct(*[F.col(f"d.`{c}`") for c in names]).alias("row"),
        text.alias("text"),
        F.split(text, "\n").alias("lines"),
        F.coalesce("x.dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(places, lambda i: F.col("lines")[i]), "\n")
    kept = F.when(F.size("dropped") == 0, F.col("text")).otherwise(rest)
    return joined.select(
        *[kept.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in names],
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
