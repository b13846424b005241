"""Near-duplicate documents by SimHash, with links searched through pivot distance tables.

Every document gets a 64-bit fingerprint: a bit is set when over half of the hashes of its
word shingles have it. Documents are linked when their fingerprints differ in at most
``max_bits`` bits, and a group is everything that links reach.

The search works on distinct fingerprints, so exact copies cost one row however many there
are. Two fingerprints within ``max_bits`` bits agree on at least ``BANDS - max_bits`` of
``BANDS`` bit ranges, so each is filed under every such choice of ranges and compared only
within its bucket. Each bucket is ordered by the distance to a first reference fingerprint.
By the triangle inequality, the distances of two fingerprints to any reference differ by no
more than their own distance: a pair whose largest difference over all references exceeds
``max_bits`` is discarded, and only survivors are compared bit by bit. Buckets beyond
``BLOCK`` members are compared block against block in separate groups, and a task passes on
a spanning set of links, never all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnow.functions.session import stored
from winnow.llm.components import connected_components

BANDS = 7
BLOCK = 4096
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(32)], np.uint64)

_HASHES_AT_ONCE = 65_536


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    line = b" ".join(words)
    tails = ends[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(line[a : b - 1], 42) for a, b in zip(starts, tails)), np.uint64, len(tails)
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[i : i + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of a text column, as a signed long.

    A-Z are lower-cased and words are runs without ASCII white space. A text shorter than a
    shingle counts as one shingle; a null text or one without words has fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of every choice of bit ranges on which close fingerprints agree."""
    edges = [64 * i // BANDS for i in range(BANDS + 1)]
    ranges = [((1 << (b - a)) - 1) << a for a, b in itertools.pairwise(edges)]
    masks = [sum(c) for c in itertools.combinations(ranges, BANDS - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of n rows over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _links(filed: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Spanning links within whole buckets, each ordered by the distance to the first pivot."""
    keys = filed["bucket"].to_numpy(np.int64)
    prints = np.ascontiguousarray(filed["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, right = [], []
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[rows + step < len(keys)]):
        other = rows + step
        near = (keys[rows] == keys[other]) & (table[other, 0] - table[rows, 0] <= max_bits)
        rows, other = rows[near], other[near]
        kept = np.abs(table[rows] - table[other]).max(axis=1, initial=0) <= max_bits
        a, b = rows[kept], other[kept]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        left.append(a[close])
        right.append(b[close])
        step += 1
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    root = _roots(len(keys), a, b)
    moved = np.flatnonzero(root != np.arange(len(keys)))
    return pd.DataFrame({"a": prints[moved].view(np.int64), "b": prints[root[moved]].view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``).

    The links connect exactly the fingerprints that chains of pairs within ``max_bits`` bits
    connect; of a dense group only a spanning set is returned.
    """
    if not 0 < max_bits < BANDS:
        raise ValueError(f"max_bits must be from 1 to {BANDS - 1}")
    masks = F.array(*[F.lit(m) for m in _masks(max_bits)])
    filed = prints.select("fingerprint", F.posexplode(masks).alias("band", "mask")).select(
        "fingerprint", "band", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    )
    sizes = filed.groupBy("band", "bits").agg(F.count("*").alias("members"))
    crowded = stored(sizes.where(F.col("members") > BLOCK), "crowded-buckets")
    blocks = F.coalesce(F.ceil(F.col("members") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least(j, own), F.greatest(j, own)))
    dealt = (
        filed.join(crowded, ["band", "bits"], "left")
        .select("fingerprint", "band", "bits", F.explode(pairs).alias("pair"))
        .select("fingerprint", F.xxhash64("band", "bits", "pair").alias("bucket"))
    )
    first = int(PIVOTS[:1].view(np.int64)[0])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"bucket": [], "fingerprint": []}, dtype="int64")
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            whole = int(np.searchsorted(rows["bucket"], rows["bucket"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[whole:]
            yield _links(rows.iloc[:whole], max_bits)
        yield _links(rest, max_bits)

    ordered = dealt.repartition("bucket").sortWithinPartitions(
        "bucket", F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(first)))
    )
    return ordered.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, ``text_key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own included.
    Documents without words all have fingerprint 0 and so form one group. Repeated rows stay
    and share a group. A row without an id gets its group's smallest id, null when the group
    has none. ``text_key`` is a 64-bit hash of the text that tells rows with the same id apart.
    """
    marked = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(F.col(text_col)).alias("text_key"),
            fingerprint(F.col(text_col), shingle).alias("fingerprint"),
        ),
        "fingerprints",
    )
    prints = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    linked = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(linked.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "text_key", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one document of each group: the row with the smallest id, whole and unchanged.

    Ties between rows with that id go to the smaller text hash, and of fully equal rows one
    stays. Rows without an id are kept only when their group has no id at all.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    group = F.coalesce(F.concat(F.lit("id "), F.col("component_id")), F.concat(F.lit("print "), F.col("fingerprint")))
    rank = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "text_key", "copies")
    kept = stored(
        found.groupBy(group.alias("group"), id_col, "text_key")
        .agg(F.count("*").alias("copies"))
        .groupBy("group")
        .agg(F.min(rank).alias("row"))
        .select("row.id", "row.text_key", "row.copies"),
        "kept-documents",
    )
    match = F.col(f"d.`{id_col}`").eqNullSafe(F.col("k.id")) & (F.xxhash64(f"d.`{text_col}`") == F.col("k.text_key"))
    rows = docs.alias("d").join(kept.alias("k"), match)
    if kept.where("copies > 1").isEmpty():
        return rows.select("d.*")
    repeated = rows.where("k.copies > 1").select("d.*").dropDuplicates([id_col, text_col])
    return rows.where("k.copies = 1").select("d.*").union(repeated)
