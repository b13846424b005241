"""Packing tokenised documents into training windows by multiway number partitioning.

Documents are tokenised where they lie and gathered into batches of at least
``batch_windows`` windows. A batch's documents are cut into pieces, and the
Karmarkar-Karp method divides those among as few windows as can hold them: it keeps partial
partitions, always takes the two with the largest imbalance, and merges them so that the
fullest set of one meets the emptiest of the other. The windows come out nearly equal. When
one would exceed its capacity, the batch gets another window and is divided anew.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# The vocabulary's published split pattern.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern's lookahead exhausts its stack on about a million white-space characters in a row.
_LONG_SPACE = 100_000
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]++")


class Tokenizer:
    """Token ids of texts by a byte-pair rank file and the added tokens of the tokenizer file beside it."""

    def __init__(self, ranks_path: str):
        description = os.path.splitext(ranks_path)[0] + ".json"
        self._added = {}
        if os.path.exists(description):
            with open(description, encoding="utf-8") as f:
                self._added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cuts = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._texts = tiktoken.Encoding("texts", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a text. Added tokens are cut out first, and the texts between them are encoded each by itself."""
        parts = self._cuts.split(text) if self._cuts else [text]
        if len(parts) == 1:
            return self._encode(text)
        return [i for part in parts for i in ([self._added[part]] if part in self._added else self._encode(part))]

    def _encode(self, text: str) -> list[int]:
        """Ids of a text without added tokens.

        The split pattern takes a run of white space but for its last character as one piece.
        Very long runs are cut out here at those places and encoded whole.
        """
        ids, at = [], 0
        for run in _SPACES.finditer(text) if len(text) >= _LONG_SPACE else ():
            if run.end() - run.start() >= _LONG_SPACE:
                end = run.end() - (run.end() < len(text))
                ids += self._texts.encode_ordinary(text[at : run.start()]) + self._whole.encode_ordinary(text[run.start() : end])
                at = end
        return ids + self._texts.encode_ordinary(text[at:])


def partition(sizes: list[int], k: int) -> list[list[int]]:
    """Divide item numbers among k sets of nearly equal total size (multiway differencing).

    A partial partition is a row of set sums less the smallest, in descending order, with
    the sets' members beside it. Members are kept as trees and read out once at the end.
    """
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(k, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [i] + [None] * (k - 1)))
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sets = [x if y is None else y if x is None else (x, y) for x, y in zip(in_a, reversed(in_b))]
        sums = sums[order] - sums.min()
        heapq.heappush(heap, (-int(sums[0]), turn, sums, [sets[j] for j in order]))
        turn += 1
    return [_members(tree) for tree in heap[0][3]] if heap else [[] for _ in range(k)]


def _members(tree) -> list[int]:
    found, todo = [], [tree]
    while todo:
        x = todo.pop()
        if isinstance(x, tuple):
            todo += x
        elif x is not None:
            found.append(x)
    return sorted(found)


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Divide items of at most ``capacity`` among windows, adding windows until all fit."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        sets = partition(sizes, k)
        excess = max(sum(sizes[i] for i in s) for s in sets) - capacity
        if excess <= 0:
            return [s for s in sets if s]
        k += 1


class _Packer:
    """Turns a stream of tokenised documents into packed pieces, one batch at a time."""

    def __init__(self, capacity: int, piece_tokens: int, batch_windows: int, first_sequence: int):
        self.capacity, self.piece_tokens = capacity, piece_tokens
        self.batch_tokens = capacity * batch_windows
        self.sequence = first_sequence
        self.pieces: list[tuple] = []
        self.waiting = 0

    def add(self, doc_id, ids: np.ndarray) -> list[tuple]:
        """Queue a document; returns the rows of windows that are complete."""
        full = len(ids) // self.capacity * self.capacity
        done = [self._row(doc_id, ids, i, i + self.capacity, self._next(), 0) for i in range(0, full, self.capacity)]
        for i in range(full, len(ids), self.piece_tokens):
            self.pieces.append((doc_id, ids, i, min(i + self.piece_tokens, len(ids))))
        self.waiting += len(ids) - full
        if self.waiting >= 2 * self.batch_tokens:
            cut, taken = 0, 0
            while taken < self.batch_tokens:
                taken += self.pieces[cut][3] - self.pieces[cut][2]
                cut += 1
            done += self._pack(self.pieces[:cut])
            self.pieces = self.pieces[cut:]
            self.waiting -= taken
        return done

    def finish(self) -> list[tuple]:
        return self._pack(self.pieces)

    def _pack(self, pieces: list[tuple]) -> list[tuple]:
        done = []
        for members in windows([end - start for _, _, start, end in pieces], self.capacity) if pieces else []:
            sequence, offset = self._next(), 0
            for i in members:
                done.append(self._row(*pieces[i], sequence, offset))
                offset += done[-1][2]
        return done

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    @staticmethod
    def _row(doc_id, ids: np.ndarray, start: int, end: int, sequence: int, offset: int) -> tuple:
        return doc_id, start, end - start, ids[start:end].tobytes(), len(ids), sequence, offset


def pack_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    piece_tokens: int = 512,
    batch_windows: int = 128,
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` and ``length`` within its tokens,
    the piece's ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    the ``offset`` in that sequence. Each document ends with ``end_id``; a null or empty text
    is that id alone. Repeated rows are packed as often as they occur, and no rows give no
    sequences. Documents of at least a window fill whole windows first; only their rest is
    mixed with others. ``ranks_path`` is a byte-pair rank file that every executor can open,
    by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. If a tokenizer
    file of the same name but ending in ``.json`` lies beside it, its added tokens count.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        tokenizer = Tokenizer(ranks_path)
        packer = _Packer(capacity, piece_tokens, batch_windows, TaskContext.get().partitionId() << 33)
        columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                rows += packer.add(doc_id, np.array([*tokenizer.encode(text or ""), end_id], "<u4"))
                if len(rows) >= 4096:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows + packer.finish(), columns=columns)

    # Ids travel as text, since pandas would turn a column of whole numbers and nulls into floats.
    named = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    pieces = named.mapInPandas(pack, f"id string, {PIECE_SCHEMA}")
    return pieces.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_col)
