"""Approximate nearest neighbours by inner product over balanced posting lists.

Clusters are fitted on a bounded sample and oversized ones are split, so the lists come out
balanced. Every vector is filed under its nearest centroid and, near a boundary, under others
about as close. A graph that links each centroid to its neighbours is searched in memory to
find the lists of a vector or query; a query reads those whose distance is within a ratio of
the nearest one's. Lists are compared block by block with the queries that chose them.

How many lists a query must read depends on the vectors and grows with their number. It is
measured: some queries are compared with all vectors, and their true neighbours show it.

Vectors get one more component that makes all of them equally long, so that the nearest by
distance is the one with the largest inner product. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnow.functions.session import stored

MAX_SAMPLE = 20_000
LIST_ROWS = 200
MAX_LISTS = 4096
BLOCK_ROWS = 16_384
TEST_QUERIES = 128


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor zero and have only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2 * (x @ c.T), 0)


def _cluster(x: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        sizes = np.bincount(nearest, minlength=k)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids, _distances(x, centroids).argmin(1)


def balanced_centroids(x: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """About k centroids; clusters of over twice the mean size are split in two until none is left."""
    rng = np.random.default_rng(seed)
    centroids, nearest = _cluster(x, min(k, len(x)), 8, rng)
    todo, done = [x[nearest == i] for i in range(len(centroids))], []
    most = max(2 * len(x) // max(k, 1), 2)
    while todo:
        part = todo.pop()
        if len(part) > most:
            _, side = _cluster(part, 2, 4, rng)
            if 0 < side.sum() < len(part):
                todo += [part[side == 0], part[side == 1]]
                continue
        if len(part):
            done.append(part.mean(0))
    return np.array(done)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to its nearest ones, and where searches start."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 16, entries: int = 16) -> CentroidGraph:
        n = len(centroids)
        near = np.concatenate(
            [np.argsort(_distances(centroids[i : i + 512], centroids), axis=1)[:, 1 : degree + 1] for i in range(0, n, 512)]
        )
        ring = (np.arange(n)[:, None] + 1) % n
        return cls(centroids, np.hstack([near, ring]), np.linspace(0, n - 1, min(entries, n)).astype(int))

    def search(self, x: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``beam`` centroids nearest to each row, in order.

        The best centroids not yet visited are replaced by themselves and their neighbours
        until a whole beam has been visited. Unused places have infinite distance. For a beam
        that holds much of the centroids, comparing all of them is exact and takes less work.
        """
        if beam > len(self.centroids) // 16:
            far = _distances(x, self.centroids)
            ids = np.argsort(far, axis=1)[:, :beam]
            return ids, np.sqrt(np.take_along_axis(far, ids, 1))
        rows = np.arange(len(x))[:, None]
        ids = np.tile(self.entries, (len(x), 1))
        far = self._to(x, ids)
        seen = np.zeros(ids.shape, bool)
        while True:
            open_ = np.where(seen | np.isinf(far), np.inf, far)
            best = np.argsort(open_, axis=1)[:, :width]
            going = np.isfinite(open_[rows, best])
            if not going.any():
                order = np.argsort(far, axis=1)
                return ids[rows, order], np.sqrt(far[rows, order])
            seen[rows, best] = True
            more = self.links[ids[rows, best]].reshape(len(x), -1)
            reach = np.where(np.repeat(going, self.links.shape[1], axis=1), self._to(x, more), np.inf)
            ids, far = np.hstack([ids, more]), np.hstack([far, reach])
            seen = np.hstack([seen, np.zeros(more.shape, bool)])
            order = np.lexsort((~seen, ids), axis=1)
            ids, far, seen = ids[rows, order], far[rows, order], seen[rows, order]
            far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
            order = np.argsort(far, axis=1)[:, :beam]
            ids, far, seen = ids[rows, order], far[rows, order], seen[rows, order]

    def _to(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        chosen = self.centroids[ids]
        return np.maximum(
            (x * x).sum(1)[:, None] + (self.centroids**2).sum(1)[ids] - 2 * np.einsum("ij,ikj->ik", x, chosen), 0
        )


def _lengthened(x: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Rows with the component that makes all vectors equally long; it is zero for queries."""
    rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0))
    return np.hstack([x, rest[:, None]])


def _within(far: np.ndarray, nearest: np.ndarray, ratio: float) -> np.ndarray:
    return np.isfinite(far) & (far <= ratio * np.maximum(nearest, 1e-12))


def _chosen(graph: CentroidGraph, x: np.ndarray, beam: int, ratio: float, most: int) -> list[np.ndarray]:
    """Lists of each row: those within ``ratio`` of the nearest centroid's distance, at most ``most``."""
    ids, far = graph.search(x, beam)
    near = _within(far, far[:, :1], ratio)
    near[:, most:] = False
    return [row[keep] for row, keep in zip(ids.astype(np.int32), near)]


def _lists(vector: Column, graph, longest: float, beam: int, ratio: float, most: int, query: bool) -> Column:

    @F.pandas_udf("array<int>")
    def lists(vectors: pd.Series) -> pd.Series:
        found = []
        for i in range(0, len(vectors), 1024):
            x = np.stack(vectors.iloc[i : i + 1024].to_numpy()).astype(np.float64)
            found += _chosen(graph.value, _lengthened(x, longest, query), beam, ratio, most)
        return pd.Series(found, dtype=object)

    return lists(vector)


def _true_neighbors(vectors: DataFrame, queries: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of a few queries and the ``top`` other vectors nearest to each, from a comparison with all."""

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores, found = np.empty((len(queries), 0)), np.empty((len(queries), 0, queries.shape[1]))
        for frame in frames:
            if not len(frame):
                continue
            v = np.stack(frame["vector"].to_numpy()).astype(np.float64)
            new = queries @ v.T
            order = np.argsort(-new, axis=1)[:, : top + 1]
            scores = np.hstack([scores, np.take_along_axis(new, order, 1)])
            found = np.hstack([found, v[order]])
            order = np.argsort(-scores, axis=1)[:, : top + 1]
            scores, found = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order[:, :, None], 1)
        if not scores.size:
            return
        rows = np.repeat(np.arange(len(queries)), scores.shape[1])
        yield pd.DataFrame({"row": rows, "score": scores.ravel(), "vector": list(found.reshape(len(rows), -1))})

    place = F.row_number().over(Window.partitionBy("row").orderBy(F.col("score").desc()))
    all_best = vectors.select("vector").mapInPandas(best, "row int, score double, vector array<double>")
    pairs = all_best.withColumn("place", place).where(F.col("place") <= top + 1).select("row", "vector").collect()
    pairs = [(i, v) for i, v in pairs if not np.array_equal(queries[i], v)]
    return np.array([i for i, _ in pairs], int), np.array([v for _, v in pairs], np.float64)


def lists_to_read(
    graph: CentroidGraph, queries: np.ndarray, rows: np.ndarray, filed: list[np.ndarray], recall: float, ratio: float
) -> tuple[int, float]:
    """How many lists, and within which ratio, queries must read to find the share ``recall`` of their neighbours.

    Neighbour i belongs to the query in row ``rows[i]`` and is filed under the lists
    ``filed[i]``. Where lists within ``ratio`` do not hold enough of them, the ratio is lifted.
    """
    ids, far = graph.search(queries, len(graph.centroids))
    places = np.argsort(ids, axis=1)
    first = np.array([places[i, lists].min() for i, lists in zip(rows, filed)])
    enough = int(np.ceil(recall * len(first))) - 1
    read = np.sort(first[_within(far[rows, first], far[rows, 0], ratio)])
    if len(read) > enough:
        return int(read[enough]) + 1, ratio
    return int(np.sort(first)[enough]) + 1, np.inf


def _compare(top: int):
    """Best ``top`` of a block's vectors for each query that reads its list; ties go to the smallest id."""

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "found": [], "score": []})
        vectors = vectors.sort_values(["least", "name"])
        v = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
        names, parts = vectors["name"].to_numpy(), []
        for i in range(0, len(queries), 256):
            block = queries.iloc[i : i + 256]
            scores = np.stack(block["vector"].to_numpy()).astype(np.float64) @ v.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            parts.append(
                pd.DataFrame(
                    {"query": np.repeat(block["name"].to_numpy(), best.shape[1]), "found": names[best].ravel(),
                     "score": np.take_along_axis(scores, best, 1).ravel()}
                )
            )
        return pd.concat(parts)

    return compare


def _search(queries: DataFrame, filed: DataFrame, top: int) -> DataFrame:
    """Scores of the best vectors in every list that a query reads, by blocks of bounded size."""
    blocks = filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    shares = queries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("shares"))
    plan = F.broadcast(stored(blocks.join(shares, "list"), "list-blocks"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("name"), F.col(own)).cast("int").alias(own)
        return rows.join(plan, "list").select(
            *rows.columns, mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        )

    keys = ["list", "blocks", "shares"]
    left = dealt(queries, "shares", "blocks").groupBy(*keys)
    right = dealt(filed, "blocks", "shares").groupBy(*keys)
    found = left.cogroup(right).applyInPandas(_compare(top), "query string, found string, score double")
    return found.groupBy("query", "found").agg(F.max("score").alias("score"))


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    top: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_sample: int = MAX_SAMPLE,
    list_rows: int = LIST_ROWS,
    replicas: int = 4,
    replica_ratio: float = 1.15,
    probes: int = 48,
    probe_ratio: float = 1.6,
    recall: float = 0.95,
) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each query, other than itself.

    Returns ``query_id``, ``rank`` from 1, the vector's id and ``score``, the inner product of
    the original vectors in double precision; ties go to the smaller id. With fewer
    candidates all are returned, and without candidates the query has no rows. Rows without
    an id or a usable vector take no part. Where an id has several vectors, its best score
    counts. Clusters are fitted on about ``max_sample`` distinct vectors chosen by hash, and
    every vector is filed under up to ``replicas`` lists. A query reads up to ``probes`` lists,
    or more where test queries need more to find the share ``recall`` of their true neighbours.
    """
    spark = vectors.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector"))
        )

    # Of equal vectors only the ids that can appear in a result are kept.
    first = Window.partitionBy("vector").orderBy("id")
    distinct = stored(
        clean(vectors)
        .distinct()
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= top + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("name", F.concat_ws(":", F.col("ids")[0], F.xxhash64("vector"))),
        "distinct-vectors",
    )
    asked = stored(
        clean(queries).distinct().withColumn("name", F.xxhash64("vector").cast("string")), "queries"
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    n, longest = distinct.agg(F.count("*"), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    share = min(1.0, max_sample / n)
    picked = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = np.array([r[0] for r in picked.select("vector").orderBy("vector").collect()], np.float64)
    sample = sample if len(sample) else np.array([distinct.first()["vector"]], np.float64)
    centroids = balanced_centroids(_lengthened(sample, longest, False), int(np.clip(n // list_rows, 1, MAX_LISTS)))
    graph = spark.sparkContext.broadcast(CentroidGraph.build(centroids))

    places = _lists(F.col("vector"), graph, longest, 16, replica_ratio, replicas, False)
    least = F.col("ids")[0].alias("least")
    filed = stored(distinct.select("name", "vector", least, F.explode(places).alias("list")), "posting-lists")
    once = asked.select("name", "vector").dropDuplicates(["name"])
    if len(centroids) > probes:
        tests = np.array([r[0] for r in once.orderBy("name").limit(TEST_QUERIES).select("vector").collect()], np.float64)
        rows, near = _true_neighbors(distinct, tests, top) if len(tests) else ([], [])
        if len(rows):
            homes = _chosen(graph.value, _lengthened(near, longest, False), 16, replica_ratio, replicas)
            asking = _lengthened(tests, longest, True)
            needed, probe_ratio = lists_to_read(graph.value, asking, rows, homes, recall, probe_ratio)
            probes = max(probes, needed)
    reads = _lists(F.col("vector"), graph, longest, 2 * probes, probe_ratio, probes, True)
    found = stored(_search(once.select("name", "vector", F.explode(reads).alias("list")), filed, top + 1), "found")

    # Queries whose lists hold too few vectors read all lists.
    enough = found.groupBy("query").count().where(F.col("count") >= min(top + 1, n))
    short = stored(once.join(enough, once["name"] == enough["query"], "left_anti"), "short-queries")
    if not short.isEmpty():
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(len(centroids) - 1))).alias("list")
        again = _search(short.select("name", "vector", everywhere), filed, top + 1)
        found = found.join(short, found["query"] == short["name"], "left_anti").unionByName(again)

    order = [F.col("score").desc(), F.col("id")]
    best = Window.partitionBy("query").orderBy(*order)
    ranked = (
        found.join(distinct.select(F.col("name").alias("found"), "ids"), "found")
        .select("query", "score", F.explode("ids").alias("id"))
        .groupBy("query", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= top + 1)
    )
    own = Window.partitionBy("query_id").orderBy(*order)
    return (
        asked.select(F.col("id").alias("query_id"), F.col("name").alias("query"))
        .join(ranked, "query")
        .where("id <> query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
