"""Scanning texts for secrets, with weak candidates linked to their complementary parts.

Some patterns are evidence enough by themselves: an assignment to a password or token, an
access key with its fixed prefix, a long hexadecimal string. Account names, random-looking
strings and endpoints are not. They are reported only where an identifier and a secret stand
close together, by the distance between the two, wherever in the text they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnow.functions.session import stored

SCOPE_CHARS = 400

# Kind, pattern, and the shortest text that counts: of the group given, or of the whole match.
BASE = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WEAK = [
    ("identifier", r"""(?i:(?:client|account|user|access_?key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+)""", 0, 8),
    ("random", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}+={0,2}", 0, 32),
    ("endpoint", r"""(?i:(?:https?|s3|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+)""", 0, 10),
]
KINDS = [kind for kind, *_ in BASE + WEAK]

_SPAN = "struct<start:int,place:int,end:int>"
_RUN = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, place: int) -> Column:
    """Where the pattern of one kind matches, as (start, place of the kind, end) in code points.

    Matches are taken leftmost first and without overlap; those too short are dropped after.
    """
    kind, pattern, group, shortest = (BASE + WEAK)[place]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(
        F.transform(F.slice(gaps, 1, F.size(gaps) - 1), F.length).alias("gap"),
        F.transform(found, F.length).alias("length"),
        F.transform(counted, F.length).alias("counted"),
    )
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["length"]
        span = F.array(F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end")))
        more = F.when(step["counted"] >= shortest, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    def in_runs(steps: Column) -> Column:
        number = F.floor((F.size(steps) - 1) / _RUN)
        return F.transform(F.sequence(F.lit(0), number), lambda i: F.slice(steps, i * _RUN + 1, F.lit(_RUN)))

    def placed(runs: Column) -> Column:
        lengths = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, step: n + step["gap"] + step["length"]))
        begins = F.aggregate(lengths, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
        found = F.zip_with(
            runs, F.slice(begins, F.lit(1), F.size(runs)),
            lambda run, begin: F.aggregate(run, F.struct(begin.alias("at"), none.alias("spans")), add, lambda state: state["spans"]),
        )
        return F.flatten(found)

    # Each addition copies the list so far, so matches are added up in runs of bounded length.
    every = _with(_with(steps, in_runs), placed)
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _linked(parts: DataFrame, scope_chars: int) -> DataFrame:
    """Weak spans of each text within ``scope_chars`` of an identifier and a secret that are as near each other.

    Going through a text by start, each identifier or secret is paired with the counterpart
    before it that reaches furthest. A pair spans the gap from ``left``, where the first of the
    two ends, to ``right``, where the later one starts. The pairs nearest to a weak span on
    either side decide, so the work grows with the number of spans and not of pairs.
    """
    part = parts.select("id", "text_key", F.explode(F.concat("base", "weak")).alias("span"))
    start, end, kind = (F.col(f"span.{name}") for name in ("start", "end", "place"))
    named = kind.isin([KINDS.index(k) for k in ("access", "identifier")])
    secret = kind.isin([KINDS.index(k) for k in ("assign", "hex", "random")])
    # Parts with the same start see each other, since frames by range include equals.
    text = Window.partitionBy("id", "text_key")
    forward, backward = text.orderBy(start), text.orderBy(start.desc())
    counterpart = F.when(named, F.max(F.when(secret, end)).over(forward)).when(
        secret, F.max(F.when(named, end)).over(forward)
    )
    left = F.when(counterpart.isNotNull(), F.least(counterpart, end))
    paired = part.withColumn("left", left).withColumn("left", F.when(start - F.col("left") <= scope_chars, F.col("left")))
    near = paired.select(
        "id",
        "text_key",
        "span",
        F.max("left").over(forward).alias("before"),
        F.min(F.when(F.col("left").isNotNull(), start)).over(backward).alias("after"),
    ).where((kind >= len(BASE)) & ((start - F.col("before") <= scope_chars) | (F.col("after") - end <= scope_chars)))
    return near.groupBy("id", "text_key").agg(F.collect_set("span").alias("linked"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope_chars: int = SCOPE_CHARS
) -> DataFrame:
    """One row per document: its id, ``base`` and ``linked`` spans, both in order.

    ``base`` holds what is a secret by itself and ``linked`` the weak candidates whose
    complementary parts are near. A span has ``start``, ``end`` (exclusive, in code points)
    and ``place``, its kind's place in ``KINDS``. A null text has no spans. Repeated rows are
    all returned, each with the same spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(*[spans(text, i) for i in range(len(BASE))]))
    weak = F.array_sort(F.concat(*[spans(text, i) for i in range(len(BASE), len(KINDS))]))
    found = stored(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), base.alias("base"), weak.alias("weak")),
        "secret-candidates",
    )
    linked = _linked(found.where(F.size("weak") > 0).dropDuplicates(["id", "text_key"]), scope_chars)
    same = F.col("f.id").eqNullSafe(F.col("l.id")) & (F.col("f.text_key") == F.col("l.text_key"))
    return found.alias("f").join(linked.alias("l"), same, "left").select(
        F.col("f.id").alias(id_col),
        F.col("f.base").alias("base"),
        F.array_sort(F.coalesce("l.linked", F.array().cast(f"array<{_SPAN}>"))).alias("linked"),
    )


def listing(found: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["place"]], s["start"], s["end"])), ",")
