"""Finding and removing benchmark passages in training documents.

Benchmark texts are cut into windows of ``WINDOW`` normalised words. Their rolling hashes
form a set that is broadcast, every document's windows are looked up in it, and hits are
compared word by word. A benchmark whose index would take more than ``MAX_INDEX_BYTES`` is
handled in slices of whole items, each scanned over all documents.
"""

from __future__ import annotations

import itertools
import string
import sys
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnow.functions.session import stored

WINDOW = 13
MAX_INDEX_BYTES = 256 << 20
# Memory of the index for each word of the items, and for each different one beside its letters.
WINDOW_BYTES = 32
WORD_BYTES = 224

# A-Z become lower case; other ASCII characters than letters and digits separate words.
_FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word numbers."""
    n = len(ids) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        total = total * _BASE + ids[i : i + n]
    return total


@dataclass(frozen=True)
class Windows:
    """The different windows of one size, sorted by hash, and the items that hold each.

    Window i starts at word ``at[i]`` and is held by ``owners[first[i] : first[i + 1]]``.
    """

    hashes: np.ndarray
    at: np.ndarray
    first: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, size: int, hashes: np.ndarray, at: np.ndarray, owners: np.ndarray) -> Windows:
        order = np.argsort(hashes, kind="stable")
        hashes, at, owners = hashes[order], at[order], owners[order]
        same = hashes[1:] == hashes[:-1]
        for i in range(size):
            same &= words[at[1:] + i] == words[at[:-1] + i]
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        return cls(hashes[first], at[first], np.append(first, len(owners)), owners)


@dataclass(frozen=True)
class PassageIndex:
    """Hashed windows of a set of items, with the words to verify hits against."""

    items: list[str | None]
    vocabulary: dict[bytes, int]
    words: np.ndarray
    windows: dict[int, Windows]

    @classmethod
    def build(cls, items: list[tuple[str | None, str | None]]) -> PassageIndex:
        vocabulary: dict[bytes, int] = {}
        texts = [
            np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], np.uint32) for _, text in items
        ]
        words, start = np.concatenate([np.zeros(0, np.uint32), *texts]), 0
        found: dict[int, list[tuple]] = defaultdict(list)
        for item, ids in enumerate(texts):
            size = min(WINDOW, len(ids))
            if size:
                rolled = _rolling(ids.astype(np.uint64), size)
                found[size].append((rolled, start + np.arange(len(rolled)), np.full(len(rolled), item, np.int32)))
            start += len(ids)
        windows = {size: Windows.of(words, size, *map(np.concatenate, zip(*parts))) for size, parts in found.items()}
        return cls([item_id for item_id, _ in items], vocabulary, words, windows)

    @property
    def n_bytes(self) -> int:
        """Memory that the windows and the vocabulary take."""
        arrays = [self.words, *(a for w in self.windows.values() for a in (w.hashes, w.at, w.first, w.owners))]
        entries = sum(sys.getsizeof(word) + sys.getsizeof(number) for word, number in self.vocabulary.items())
        return sum(a.nbytes for a in arrays) + sys.getsizeof(self.vocabulary) + entries

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, covered ranges of words (end exclusive), and items found."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, itertools.repeat(0)), np.uint64, len(words))
        covered, items = np.zeros(len(words) + 1, np.int64), set()
        for size, known in self.windows.items():
            rolled = _rolling(ids, size)
            entry = np.minimum(np.searchsorted(known.hashes, rolled), len(known.hashes) - 1)
            hits = np.flatnonzero(known.hashes[entry] == rolled)
            entry = entry[hits]
            # Different windows may share a hash; they are neighbours and compared in turn.
            while len(hits):
                same = np.ones(len(hits), bool)
                for i in range(size):
                    same &= ids[hits + i] == self.words[known.at[entry] + i]
                np.add.at(covered, hits[same], 1)
                np.add.at(covered, hits[same] + size, -1)
                for e in np.unique(entry[same]):
                    items.update(known.owners[known.first[e] : known.first[e + 1]].tolist())
                entry = entry + 1
                more = entry < len(known.hashes)
                more[more] = known.hashes[entry[more]] == rolled[hits[more]]
                hits, entry = hits[more], entry[more]
        inside = np.concatenate([[0], (np.cumsum(covered[:-1]) > 0).astype(np.int8), [0]])
        edges = np.flatnonzero(np.diff(inside)).tolist()
        return len(words), list(zip(edges[::2], edges[1::2])), sorted({self.items[i] for i in items} - {None})


def index_slices(benchmark: DataFrame, item_text: str, max_index_bytes: int) -> int:
    """Into how many slices items must be dealt so that each slice's index stays below the bound."""
    folded = F.translate(item_text, string.ascii_uppercase, string.ascii_lowercase)
    words = benchmark.select(F.explode(F.regexp_extract_all(folded, F.lit(_WORD), F.lit(0))).alias("word"))
    each = F.octet_length("word") + WORD_BYTES
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    windows, vocabulary, apart = counts.agg(F.sum("n") * WINDOW_BYTES, F.sum(each), F.sum(each * F.col("n"))).first()
    if not windows:
        return 1
    # Slices may share all of their words, or none.
    slices = [-(-(windows + apart) // max_index_bytes)]
    if vocabulary < max_index_bytes:
        slices.append(-(-windows // (max_index_bytes - vocabulary)))
    return min(slices)


_SCAN = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


def _scanner(spark, items: list[tuple]):
    shared = spark.sparkContext.broadcast(PassageIndex.build(items))

    @F.pandas_udf(_SCAN)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.scan(t) for t in texts]
        return pd.DataFrame(
            {"n_words": [r[0] for r in rows],
             "spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows],
             "items": [r[2] for r in rows]}
        )

    return scan


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda a, s: F.struct(
            (a["words"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["reach"]))).alias("words"),
            F.greatest(a["reach"], s["end"]).alias("reach"),
        ),
        lambda a: a["words"],
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add column ``passages`` to every document: what it holds of the benchmark's texts.

    It is a struct of ``n_words``, ``n_hit`` (words inside any window found), ``spans`` (word
    ranges, end exclusive), ``items`` (ids of items found, sorted as strings) and
    ``contaminated`` (hits are a twentieth of the words or more). An item with fewer words
    than a window is a window of its own; one without words is never found, and one without
    an id counts as a hit but is not listed. A null text has no words. An existing column of
    that name is replaced.
    """
    spark = docs.sparkSession
    slices = index_slices(benchmark, item_text, max_index_bytes)
    part = F.pmod(F.xxhash64(item_text), F.lit(slices))
    docs = docs.drop("passages")
    found = F.array().cast(f"array<{_SCAN}>")
    scanned = docs.withColumn("passages", found)
    for i in range(slices):
        items = benchmark.where(part == i).select(F.col(item_id).cast("string"), item_text).distinct().collect()
        scan = _scanner(spark, [tuple(r) for r in items])
        more = F.array_append("passages", scan(F.col(text_col))) if i else F.array(scan(F.col(text_col)))
        scanned = scanned.withColumn("passages", more)
        if slices > 1:
            scanned = stored(scanned, "scanned-documents")
    spans = F.flatten(F.transform("passages", lambda p: p["spans"]))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("passages", lambda p: p["items"]))))
    n_words, n_hit = F.col("passages")[0]["n_words"], _covered(spans)
    return scanned.withColumn(
        "passages", F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), spans.alias("spans"), items.alias("items"))
    ).withColumn(
        "passages",
        F.col("passages").withField(
            "contaminated", (F.col("passages.n_hit") > 0) & (20 * F.col("passages.n_hit") >= F.col("passages.n_words"))
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep the documents that are not contaminated, unchanged and with their own columns."""
    marked = find_passages(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text")), benchmark, "_text")
    return marked.where(~F.col("passages.contaminated")).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut every benchmark passage out of the texts and leave all else as it is.

    A passage goes from its first word to the end of its last; other characters stay.
    """
    marked = find_passages(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text")), benchmark, "_text")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)], dtype=object)

    kept = F.when(F.size("passages.spans") > 0, cut("_text", "passages.spans")).otherwise(F.col("_text"))
    return marked.select(F.col("row").withField(f"`{text_col}`", kept).alias("row")).select("row.*")


def _without(text: str | None, spans) -> str | None:
    if text is None or not len(spans):
        return text
    raw = text.encode()
    inside = np.frombuffer(raw.translate(_FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    starts, ends, at, kept = edges[::2], edges[1::2], 0, []
    for span in spans:
        kept.append(raw[at : starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*kept, raw[at:]]).decode()
