"""Fingerprints of documents whose agreement measures how much weighted vocabulary they share.

A document is a set of words weighted by their counts. For each of ``samples`` draws, every
word gets two gamma variables and a uniform one from its hash, which together with its weight
give it a value; the word with the smallest value is sampled, together with the rounded
weight. Two documents sample the same word and weight with a probability equal to their
generalised Jaccard similarity, the sum of smaller counts over the sum of larger ones
(consistent weighted sampling; Ioffe 2010). All work stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnow.llm.order import cell_of

SAMPLES = 64
# Spark compiles an aggregation of this many draws, but interprets much larger ones.
_DRAWS_AT_ONCE = 32
# Words are runs of anything but ASCII white space, marks and control characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ROWS_PER_CELL = 500
_BITS = 21


def draw(term: Column, log_weight: Column, k: Column) -> Column:
    """The value of a term in draw ``k`` in the upper half of a long, and its identity in the lower.

    The value's logarithm is ``ln c - r * (t - b + 1)`` with ``t = floor(ln(weight) / r + b)``,
    where r and c follow a gamma distribution of shape 2 and b is uniform. It differs between
    rounded weights, so two draws agree in all bits only for one term and one ``t``.
    """
    first = F.xxhash64(term, k)
    second = F.xxhash64(first)

    def uniform(bits: Column, shift: int) -> Column:
        part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << _BITS) - 1))
        return (part.cast("double") + 0.5) * (0.5**_BITS)

    r = -F.ln(uniform(first, 0) * uniform(first, _BITS))
    log_c = F.ln(-F.ln(uniform(second, 0) * uniform(second, _BITS)))
    b = uniform(first, 2 * _BITS)
    value = log_c - r * (F.floor(log_weight / r + b) - b + 1)
    return F.shiftleft((value * (1 << 20)).cast("long"), 32).bitwiseOR(second.bitwiseAND(F.lit((1 << 32) - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of draws in which two fingerprints agree, from 0 to 1."""
    same = F.zip_with(a, b, lambda x, y: F.when(x.eqNullSafe(y), 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each draw."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(F.coalesce(x, F.lit(0))), 16, "0")), "")


def fingerprint_pairs(texts: DataFrame, keys: list[str], first: str, second: str, samples: int = SAMPLES) -> DataFrame:
    """(keys..., a, b): fingerprints of two text columns for every value of ``keys``.

    Rows partitioned by one of the keys are not shuffled again. A word that both texts hold
    is drawn once for both. Null and empty texts hold no words; their fingerprints are all null.
    """
    split = texts.select(*keys, *[F.split(F.lower(F.coalesce(c, F.lit(""))), BETWEEN_WORDS).alias(n) for c, n in ((first, "_a"), (second, "_b"))])
    joined = split.select(*keys, F.size("_a").alias("_n"), F.concat("_a", "_b").alias("_words"))
    words = joined.select(*keys, "_n", F.posexplode("_words").alias("_at", "_word"))
    real, in_first = F.col("_word") != "", F.col("_at") < F.col("_n")
    counts = words.groupBy(*keys, F.xxhash64("_word").alias("_term")).agg(
        F.count_if(real & in_first).alias("_a"), F.count_if(real & ~in_first).alias("_b")
    )
    weighted = counts.select(*keys, "_term", *[F.when(F.col(c) > 0, F.ln(c)).alias(c) for c in ("_a", "_b")])
    at_once = min(samples, _DRAWS_AT_ONCE)
    starts = F.explode(F.array(*[F.lit(k) for k in range(0, samples, at_once)])).alias("_start")
    drawn = weighted.select("*", starts).groupBy(*keys, "_start").agg(
        *[F.min(draw(F.col("_term"), F.col(c), F.col("_start") + k)).alias(f"{c}{k}") for k in range(at_once) for c in ("_a", "_b")]
    )
    runs = drawn.select(*keys, "_start", *[F.array(*[f"_{c}{k}" for k in range(at_once)]).alias(c) for c in ("a", "b")])
    whole = runs.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_start", "a", "b"))).alias("_runs"))
    return whole.select(*keys, *[F.slice(F.flatten(F.col("_runs")[c]), 1, samples).alias(c) for c in ("a", "b")])


def compare_with_edits(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES
) -> DataFrame:
    """Fingerprint every document, an edited copy of it and the document after it.

    Documents follow one another by descending id, the first after the last. The edited copy
    has its last third (rounded down) replaced by as much of the next document's beginning.
    Returns the id, ``n_chars``, the ``edited`` text's SHA-256, both fingerprints as arrays,
    and their ``near_edited`` and ``near_next`` likeness. A null text counts as empty; two
    texts without words are alike. Rows without an id come last and equal ids in the order of
    their texts; a single document follows itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    dealt = rows.withColumn("cell", cell_of(rows, "id", _ROWS_PER_CELL))
    # The cell below needs the largest id of each cell; the number of cells is bounded.
    tops = sorted(tuple(r) for r in dealt.groupBy("cell").agg(F.max("id")).collect())
    guests = docs.sparkSession.createDataFrame(
        [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)],
        f"guest {rows.schema['id'].dataType.simpleString()}, cell int",
    )
    visiting = rows.join(F.broadcast(guests), F.col("id").eqNullSafe(F.col("guest"))).select("id", "text", "cell", F.lit(True).alias("visits"))
    placed = dealt.withColumn("visits", F.lit(False)).unionByName(visiting)
    order = Window.partitionBy("cell").orderBy("visits", F.col("id").desc_nulls_last(), "text")
    n = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 3)"), F.expr("left(next, cast(length(text) div 3 as int))"))
    texts = placed.select("*", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("next")).select(
        "cell", "row", "visits", "id", "text", edited.alias("edited")
    )
    marks = fingerprint_pairs(texts, ["cell", "row"], "text", "edited", samples)
    facts = texts.select("cell", "row", "visits", "id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    after = F.lead("a").over(Window.partitionBy("cell").orderBy("row"))
    return (
        facts.join(marks, ["cell", "row"])
        .select("*", after.alias("following"))
        .where(~F.col("visits"))
        .select(
            F.col("id").alias(id_col), "n_chars", "edited_sha256",
            F.col("a").alias("fingerprint"), F.col("b").alias("edited_fingerprint"),
            likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("following")).alias("near_next"),
        )
    )
