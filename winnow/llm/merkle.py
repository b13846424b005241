"""A hash tree over a table's rows, and proofs that rows as they are now belong to it.

Each group of rows has a tree of its own, whose roots are the leaves of one more tree. Every
level is built from the one below and stored; a node's row names its parent and holds the
digests that stand before and after it in its run of siblings. A recursive query then climbs
from the leaves: at each node it appends the siblings to the proof and folds the digests with
them into the parent's. Leaves of one run climb together, since their paths are the same, but
every leaf's own digest is folded.

Digests are stored as bytes and hashed as the hexadecimal text that stands for them.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnow.functions.session import stored
from winnow.llm.order import numbered

FAN_OUT = 8
TOP = -1  # the tree above the groups' trees

_CLIMB = """
WITH RECURSIVE climb(run, node, folded, path) AS (
    SELECT run, run, folded, CAST('' AS BINARY) FROM {starts}
    UNION ALL
    SELECT climb.run, n.parent,
           CASE WHEN n.is_link THEN climb.folded
                ELSE transform(climb.folded, h -> unhex(sha2(lower(hex(concat(n.before, h, n.after))), 256))) END,
           concat(climb.path, n.before, n.after)
    FROM climb JOIN {nodes} n ON climb.node = n.node
)
SELECT run, folded, path FROM climb WHERE node.tree = -1 AND node.level = {top} LIMIT ALL
"""


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's length in UTF-8, a colon and the value."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(digest: Column) -> Column:
    """Digests in lower-case hexadecimal digits."""
    return F.lower(F.hex(digest))


def _hashed(digests: Column) -> Column:
    return F.unhex(F.sha2(as_text(digests), 256))


def _joined(members: Column) -> Column:
    """The digests of consecutive nodes as one byte string."""
    return F.aggregate(members, F.lit(b""), lambda joined, m: F.concat(joined, m["digest"]))


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.cast("int").alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _levels(nodes: DataFrame, fan_out: int, *more: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Store the runs of siblings of every level above (tree, n, place, digest) rows, n being the tree's nodes.

    Returns the levels' runs, each with its parent node and that one's digest, and the frames
    of the trees' roots. ``more`` columns stay with the lowest nodes.
    """
    levels, roots = [], []
    while True:
        height = len(levels)
        roots.append(nodes.where("n = 1").select("tree", _node(F.col("tree"), height, F.col("place")).alias("node"), "digest"))
        up = F.floor(F.col("place") / fan_out)
        members = F.sort_array(F.collect_list(F.struct("place", "digest", *more)))
        gathered = nodes.where("n > 1").groupBy("tree", "n", up.alias("up")).agg(members.alias("members"))
        runs = stored(
            gathered.select(
                "tree", "n", "up", "members",
                _node(F.col("tree"), height + 1, F.col("up")).alias("parent"), _hashed(_joined(F.col("members"))).alias("digest"),
            ),
            "tree-level",
        )
        if runs.isEmpty():
            return levels, roots
        levels.append(runs)
        nodes, more = runs.select("tree", F.ceil(F.col("n") / fan_out).alias("n"), F.col("up").alias("place"), "digest"), ()


def _with_siblings(runs: DataFrame, fan_out: int) -> DataFrame:
    """One row per member of each run, with the digests ``before`` and ``after`` it."""
    at = F.col("at")
    return runs.select("*", F.posexplode("members").alias("at", "member")).select(
        "*",
        _joined(F.slice("members", F.lit(1), at)).alias("before"),
        _joined(F.slice("members", at + 2, F.lit(fan_out))).alias("after"),
    )


def _linked(levels: list[DataFrame], fan_out: int) -> list[DataFrame]:
    """Rows that name each node's parent and hold its siblings."""
    return [
        _with_siblings(runs, fan_out).select(
            F.struct("parent.tree", (F.col("parent.level") - 1).alias("level"), F.col("member.place").alias("place")).alias("node"),
            "parent", "before", "after", F.lit(False).alias("is_link"),
        )
        for runs in levels
    ]


def prove_rows(
    rows: DataFrame,
    columns: list[str],
    key: str,
    group: str,
    now: dict[str, Column] | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Build the tree over ``rows`` and prove every row in it as it is now.

    A leaf is the digest of ``columns``. Leaves of one ``group`` stand in the order of ``key``;
    every ``fan_out`` consecutive nodes are hashed to their parent until one node, the subroot,
    is left. Subroots, ordered by group with null first, are joined to the root likewise.
    ``now`` gives expressions for columns that may have changed since; the digest of the row
    with those values is folded with the siblings of the original leaf.

    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof`` (all siblings on the way up),
    ``folded_root`` and ``verified``, digests as bytes. Nulls are values like others, the
    smallest among groups and keys; rows with equal keys stand in the order of their digests,
    and each has its own leaf. An empty table gives no rows.
    """
    now = now or {}
    changed = functools.reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(x) for c, x in now.items()], F.lit(False))
    original = row_digest([F.col(c) for c in columns])
    current = F.when(changed, row_digest([now.get(c, F.col(c)) for c in columns]))
    leaves = stored(
        rows.select(F.col(group).alias("group"), F.col(key).alias("key"), original.alias("digest"), current.alias("changed")),
        "leaves",
    )
    # One row for each group, so one task may number them.
    trees = leaves.groupBy("group").agg(F.count("*").alias("n")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1
    )
    placed = numbered(leaves, "group", "key", "digest").alias("p").join(stored(trees, "trees").alias("t"), F.expr("p.group <=> t.group"))
    lowest = stored(placed.select("tree", "n", "place", "digest", F.coalesce("changed", "digest").alias("current"), "key"), "placed-leaves")

    levels, roots = _levels(lowest, fan_out, "current", "key")
    subroots = stored(functools.reduce(DataFrame.unionByName, roots), "subroots")
    tops = subroots.select(F.lit(TOP).alias("tree"), F.lit(subroots.count()).alias("n"), F.col("tree").alias("place"), "digest")
    top_levels, top_roots = _levels(tops, fan_out)
    root = functools.reduce(DataFrame.unionByName, top_roots).first()

    none = F.lit(b"")
    links = subroots.select("node", _node(F.lit(TOP), 0, F.col("tree")).alias("parent"), none.alias("before"), none.alias("after"), F.lit(True).alias("is_link"))
    nodes = functools.reduce(DataFrame.unionByName, [links, *_linked(levels[1:] + top_levels, fan_out)])
    # A leaf that is alone in its tree is a subroot, and its own digest needs no folding yet.
    alone = lowest.where("n = 1").select(
        _node(F.col("tree"), 0, F.col("place")).alias("run"), "tree", F.lit(0).alias("at"), "key", "digest",
        none.alias("before"), none.alias("after"), F.col("current").alias("folded"),
    )
    members = [alone] + [
        _with_siblings(runs, fan_out).select(
            F.col("parent").alias("run"), "tree", "at", "member.key", "member.digest", "before", "after",
            _hashed(F.concat("before", "member.current", "after")).alias("folded"),
        )
        for runs in levels[:1]
    ]
    first = stored(functools.reduce(DataFrame.unionByName, members), "climbing-leaves")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "folded"))), lambda m: m["folded"])
    climbed = rows.sparkSession.sql(
        _CLIMB, starts=first.groupBy("run").agg(in_order.alias("folded")), nodes=nodes, top=root["node"]["level"] if root else 0
    )
    arrived = stored(climbed, "proofs")
    folded = F.get("a.folded", F.col("f.at"))
    root_digest = F.lit(bytes(root["digest"]) if root else None).cast("binary")
    return (
        first.alias("f").join(arrived.alias("a"), "run").join(subroots.alias("s"), F.col("f.tree") == F.col("s.tree"))
        .select(
            F.col("f.key").alias(key), F.col("f.digest").alias("leaf"), F.col("s.digest").alias("subroot"), root_digest.alias("root"),
            F.concat("f.before", "f.after", "a.path").alias("proof"), folded.alias("folded_root"), (folded == root_digest).alias("verified"),
        )
    )
