"""Phrases whose words occur together far more often than apart, counted over all texts.

Rolling fingerprints (Rabin and Karp) stand for words and word sequences: prefix sums of a
polynomial give the fingerprint of any sequence by one subtraction, for a whole block of text
at once. A phrase can only be frequent if its parts are, so fingerprints are counted first for
words, then for pairs of words that may be frequent, and so on up to the longest phrases. Last,
the texts of what may be frequent are cut out and counted. Within a task every occurrence is
compared with the text at the fingerprint's first one, so colliding sequences part here.

What may be frequent is known from a bitmap of fingerprints of fixed size. It lets some rare
ones through on very large corpora, which costs time and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnow.functions.session import stored

FILTER_BITS = 27
BLOCK_BYTES = 1 << 20
_MOST_KEPT = 2_000_000
_MOST_TEXTS = 1_200_000
# Fingerprints are dealt out by their first bits.
_BUCKET_BITS = 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# 0: part of a word, 1: gap between words, 2: end of a piece that phrases do not cross.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 2
_BREAK = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


_POWERS: dict[tuple[int, int], list[np.ndarray]] = {}


def _powers(base: int, n: int) -> list[np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64; kept for the next block."""
    if (base, n) in _POWERS:
        return _POWERS[base, n]
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, b, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    if n <= 4 * BLOCK_BYTES:
        _POWERS[base, n] = both
    return both


def _spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of fingerprints, whose lower ones depend on few letters."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xCA5A826395121157)


def _rolling(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial fingerprints of the stretches from ``starts`` to ``ends`` of a sequence."""
    size = 1 << max(20, int(len(values)).bit_length())
    up, down = _powers(base, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return _spread((sums[ends] - sums[starts]) * down[starts])


class Block:
    """Words of some texts, with fingerprints of them and of sequences of them."""

    def __init__(self, parts: list[tuple[int, bytes]], salts: np.ndarray):
        """``parts`` are texts with their row's number; ``salts`` has a number for each row's language."""
        joined = b"\n" + b"\n".join(text for _, text in parts) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        kind, low = _KIND[data], _LOWER[data]
        inside = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        firsts = np.cumsum([1] + [len(text) + 1 for _, text in parts[:-1]])
        self.row = np.array([row for row, _ in parts])[np.searchsorted(firsts, starts, "right") - 1] if len(starts) else starts
        self.piece = np.cumsum(kind == 2)[starts]
        self.salt = salts[self.row] if len(starts) else np.zeros(0, np.uint64)
        self.words = _rolling(low.astype(np.uint64) + np.uint64(1), _BASE, starts, ends)
        # Words with one space after each, so that a phrase is a stretch of this text.
        kept = inside.copy()
        kept[ends] = True
        low[ends] = 0x20
        self.text = low[kept]
        at = np.cumsum(kept) - 1
        self.start, self.end = at[starts], at[ends]

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all sequences of n words within a piece, and their fingerprints."""
        first = np.arange(max(0, len(self.words) - n + 1))
        first = first[self.piece[first] == self.piece[first + n - 1]]
        return first, _spread(_rolling(self.words, _WORD_BASE, first, first + n) + self.salt[first] + np.uint64(n))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, list[str]]]:
    """Blocks of about ``BLOCK_BYTES`` of a batch's texts; longer texts are cut between pieces."""
    langs = batch.column("lang").to_pylist()
    seen = {lang: np.frombuffer((lang.encode() + bytes(16))[:16], np.uint64) for lang in set(langs)}
    salts = {k: int(v[0]) * 3 + int(v[1]) * 5 + len(k) * 7 for k, v in seen.items()}
    row_salts = _spread(np.array([salts[lang] & (2**64 - 1) for lang in langs], np.uint64))
    parts, size = [], 0
    for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
        at = 0
        while at < len(text):
            cut = _BREAK.search(text, at + BLOCK_BYTES) if len(text) - at > BLOCK_BYTES else None
            end = cut.end() if cut else len(text)
            parts.append((row, text[at:end]))
            size, at = size + end - at, end
            if size >= BLOCK_BYTES:
                yield Block(parts, row_salts), langs
                parts, size = [], 0
    if parts:
        yield Block(parts, row_salts), langs


def _may_be_frequent(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = marks >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _possible(block: Block, n: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of n words of which both parts of n - 1 words may be frequent, as ``Block.sequences`` gives them."""
    first, marks = block.sequences(n)
    if shorter is None:
        return first, marks
    at, parts = block.sequences(n - 1)
    known = np.zeros(len(block.words) + 1, bool)
    known[at[_may_be_frequent(shorter, parts)]] = True
    keep = known[first] & known[first + 1]
    return first[keep], marks[keep]


def _combined(marks: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(marks)
    marks, counts = marks[order], counts[order]
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])) if len(marks) else order
    return marks[first], np.add.reduceat(counts, first) if len(marks) else counts


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers begin, and the end of the last one."""
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]])) if len(groups) else np.zeros(1, np.int64)


def _by_byte(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compresses well when they are sorted."""
    return values.astype(">u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(">u4").ravel().astype(np.uint64)


def _frequent(docs: DataFrame, n: int, shorter: np.ndarray | None, min_count: int) -> np.ndarray:
    """Bitmap of the sequences of n words that may occur ``min_count`` times; their parts may be frequent by ``shorter``.

    Only the first ``_BUCKET_BITS`` + 32 bits of fingerprints are counted. Tasks send them sorted
    and packed, one row to a bucket, and each bucket gives its stretch of the bitmap.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shorter)
    most = min(min_count, 2**32 - 1)

    def rows(marks: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        buckets = marks >> np.uint64(32)
        at = _starts(buckets)
        low, counts = marks & np.uint64(2**32 - 1), np.minimum(counts, most)
        packed = [pa.array([_by_byte(x[i:j]) for i, j in zip(at[:-1], at[1:])], pa.binary()) for x in (low, counts)]
        return pa.RecordBatch.from_arrays([pa.array(buckets[at[:-1]].astype(np.int32)), *packed], ["bucket", "marks", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting = [], 0
        for batch in batches:
            for block, _ in _blocks(batch):
                marks = _possible(block, n, shared.value)[1] >> np.uint64(32 - _BUCKET_BITS)
                kept.append(_combined(marks, np.ones(len(marks), np.int64)))
                waiting += len(kept[-1][0])
                if waiting > _MOST_KEPT:
                    merged = _combined(*map(np.concatenate, zip(*kept)))
                    kept, waiting = [merged], len(merged[0])
                    if waiting > _MOST_KEPT // 2:
                        yield rows(*merged)
                        kept, waiting = [], 0
        if kept:
            yield rows(*_combined(*map(np.concatenate, zip(*kept))))

    def mark(parts: pa.Table) -> pa.Table:
        marks, counts = (np.concatenate([_from_bytes(x) for x in parts[c].to_pylist()]) for c in ("marks", "counts"))
        marks, counts = _combined(marks, counts)
        bits = np.zeros(1 << (FILTER_BITS - _BUCKET_BITS), bool)
        bits[marks[counts >= min_count] >> np.uint64(32 + _BUCKET_BITS - FILTER_BITS)] = True
        found = [np.packbits(bits, bitorder="little").tobytes()] if bits.any() else []
        return pa.table({"bucket": parts["bucket"].combine_chunks()[: len(found)], "bits": pa.array(found, pa.binary())})

    packed = docs.mapInArrow(count, "bucket int, marks binary, counts binary")
    found = packed.groupBy("bucket").applyInArrow(mark, "bucket int, bits binary").toArrow()
    bitmap = np.zeros((1 << _BUCKET_BITS, 1 << (FILTER_BITS - 6 - _BUCKET_BITS)), np.uint64)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"]):
        bitmap[bucket] = np.frombuffer(bits.as_buffer(), "<u8")
    return bitmap.ravel()


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the stretches of ``length`` bytes at ``a`` and at ``b`` are the same."""
    if not len(a):
        return np.zeros(0, bool)
    first = np.cumsum(length) - length
    step = np.arange(length.sum()) - np.repeat(first, length)
    differ = text[np.repeat(a, length) + step] != text[np.repeat(b, length) + step]
    return ~np.logical_or.reduceat(differ, first)


def grouped(text: np.ndarray, marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of equal stretches of text: one order of their numbers, and where groups begin in it.

    Stretches with equal fingerprints are compared with the first of them. Those that differ
    from it have collided with it and are grouped again by themselves.
    """
    left = np.arange(len(marks))
    while len(left):
        order = left[np.argsort(marks[left], kind="stable")]
        new = np.append(True, marks[order[1:]] != marks[order[:-1]])
        lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        same = (end - start)[order] == (end - start)[lead]
        check = np.flatnonzero(same & ~new)
        same[check] = _equal(text, start[order[check]], start[lead[check]], (end - start)[order[check]])
        yield order[same], np.flatnonzero(new[same])
        left = order[~same]


def _cut_out(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = text[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _added(tables: list[pa.Table]) -> pa.Table:
    """One row for each language and phrase, with the sum of its counts and its smallest document id."""
    table = pa.concat_tables(tables)
    how = [(c, "sum" if c == "count" else "min") for c in table.column_names if c not in ("lang", "phrase")]
    sums = table.group_by(["lang", "phrase"], use_threads=False).aggregate(how)
    return sums.select(["lang", "phrase", *map("_".join, how)]).rename_columns(["lang", "phrase", *(c for c, _ in how)])


def count_texts(batches: Iterable[pa.RecordBatch], bitmaps: list[np.ndarray]) -> Iterator[pa.Table]:
    """(lang, phrase, bucket, count, doc) of all that may be frequent, and per language the empty phrase with all words' number.

    A phrase comes once, unless there are more than three quarters of ``_MOST_TEXTS``.
    """
    kept, waiting = [], 0
    for batch in batches:
        ids, names = batch.column("id"), batch.column("lang")
        rank = pc.rank(ids, null_placement="at_end", tiebreaker="first").to_numpy().astype(np.int64) - 1
        by_rank = np.argsort(rank)

        def table(phrases, rows, marks, counts, docs):
            columns = [names.take(pa.array(rows)), phrases, pa.array((marks >> np.uint64(64 - _BUCKET_BITS)).astype(np.int16)), pa.array(counts, pa.int64()), docs]
            return pa.table(columns, ["lang", "phrase", "bucket", "count", "doc"])

        for block, _ in _blocks(batch):
            if not len(block.words):
                continue
            new = _starts(block.row)
            none = np.zeros(len(new) - 1, np.uint64)
            kept.append(table(pa.array([b""] * len(none), pa.binary()), block.row[new[:-1]], none, np.diff(new), pa.nulls(len(none), ids.type)))
            found = []
            for n, bitmap in enumerate(bitmaps, 1):
                first, mark = block.sequences(n)
                keep = _may_be_frequent(bitmap, mark)
                first = first[keep]
                found.append((mark[keep], block.start[first], block.end[first + n - 1], block.row[first]))
            marks, start, end, rows = map(np.concatenate, zip(*found))
            for order, begins in grouped(block.text, marks, start, end):
                if len(order):
                    lead = order[begins]
                    lowest = by_rank[np.minimum.reduceat(rank[rows[order]], begins)]
                    counts = np.diff(np.append(begins, len(order)))
                    kept.append(table(_cut_out(block.text, start[lead], end[lead]), rows[lead], marks[lead], counts, ids.take(pa.array(lowest))))
                    waiting += len(lead)
            if waiting > _MOST_TEXTS:
                kept = [_added(kept)]
                waiting = len(kept[0])
                if waiting > _MOST_TEXTS * 3 // 4:
                    yield kept[0]
                    kept, waiting = [], 0
    if kept:
        yield _added(kept)


def _count_texts(docs: DataFrame, bitmaps: list[np.ndarray], min_count: int) -> DataFrame:
    """(lang, phrase, count, doc) of all that occurs ``min_count`` times, and per language the empty phrase with all words' number.

    Tasks send phrases sorted and packed, one row to a bucket of fingerprints.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)
    id_type = docs.schema["id"].dataType.simpleString()

    def pack(part: pa.Table) -> bytes:
        part = part.set_column(0, "lang", part["lang"].dictionary_encode())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(part)
        return sink.getvalue().to_pybytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in count_texts(batches, shared.value):
            found = found.sort_by([(c, "ascending") for c in ("bucket", "lang", "phrase")])
            buckets = found["bucket"].to_numpy()
            at, found = _starts(buckets), found.drop_columns("bucket").combine_chunks()
            parts = [pack(found.slice(i, j - i)) for i, j in zip(at[:-1].tolist(), at[1:].tolist())]
            del found
            # The process lives on for other tasks.
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_arrays([pa.array(buckets[at[:-1]].astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "phrases"])

    def unpack(data: pa.Buffer) -> pa.Table:
        part = pa.ipc.open_stream(data).read_all()
        return part.set_column(0, "lang", part["lang"].cast(pa.string()))

    def add(parts: pa.Table) -> pa.Table:
        total = _added([unpack(part.as_buffer()) for part in parts["phrases"]])
        kept = total.filter((pc.field("count") >= min_count) | (pc.field("phrase") == b""))
        return kept.set_column(1, "phrase", kept["phrase"].cast(pa.string()))

    packed = docs.mapInArrow(count, "bucket int, phrases binary")
    return packed.groupBy("bucket").applyInArrow(add, f"lang string, phrase string, count long, doc {id_type}")


def _phrase(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def find_collocations(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how strongly they hold together.

    A phrase that occurs a times, cut into two parts that occur l and r times, scores
    ``floor(1,000,000 * a * a / (l * r))``; its weakest cut counts, the first one on ties.
    Phrases rarer than ``min_count`` are left out, as are those inside a longer phrase that
    occurs at least ``absorbed_percent`` as often. Letters A-Z are lowered, and phrases cross
    neither punctuation nor line ends.

    Returns ``lang`` (``und`` where it is null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, the
    language's number of words ``n``, ``score``, and ``example``, the smallest id of a document
    with the phrase. A null text is empty, repeated rows count as often as they occur, and an
    empty table gives no rows.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    bitmaps: list[np.ndarray] = []
    for n in range(1, longest + 1):
        bitmaps.append(_frequent(texts, n, bitmaps[-1] if bitmaps else None, min_count))
    known = stored(_count_texts(texts, bitmaps, min_count).withColumn("words", F.split("phrase", " ")), "frequent-phrases")

    candidates = known.where("size(words) > 1")
    cut = F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")
    parts = candidates.select("lang", "phrase", "words", F.col("count").alias("a"), F.col("doc").alias("example"), cut)
    parts = parts.withColumns({"left": _phrase(F.col("words"), F.lit(1), F.col("k")), "right": _phrase(F.col("words"), F.col("k") + 1, F.size("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        part = known.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("count").alias(name))
        parts = parts.join(part, (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_part"))).drop("_lang", "_part")
    exact = "cast({} as decimal(15, 0))"
    score = F.expr(f"(1000000 * {exact.format('a')} * {exact.format('a')}) div ({exact.format('l')} * {exact.format('r')})")
    scored = parts.withColumn("score", score).groupBy("lang", "phrase", "a", "example").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(
        F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    )
    longer = candidates.where("size(words) > 2").select(F.col("lang").alias("_lang"), inner.alias("_part"), F.col("count").alias("_longer"))
    absorbing = longer.groupBy("_lang", "_part").agg(F.max("_longer").alias("_longer"))
    inside = (F.col("lang") == F.col("_lang")) & (F.col("phrase") == F.col("_part")) & (F.col("_longer") * 100 >= F.col("a") * absorbed_percent)
    free = scored.join(absorbing, inside, "left_anti")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = known.where("phrase = ''").select(F.col("lang").alias("_lang"), F.col("count").alias("n"))
    return first.join(totals, F.col("lang") == F.col("_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "example"
    )
