"""Operators on pages, vectors and conversations, with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from winnow.llm import chat, neighbors, urls, warc

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]


def test_rules_decide_before_the_list_and_variants_match(spark, monkeypatch):
    monkeypatch.setattr(urls, "BLOCKS", 2)  # many false positives
    listed = [("http://www.bad.net/a/?utm_source=x#top",), ("https://bad.net/q?b=2&a=1",), (None,), ("nothing",)]
    listed += [(f"http://filler{i}.net/",) for i in range(200)]
    pages = [
        (1, "https://BAD.net/a", "bad.net", "/a", None, "block"),
        (2, "http://bad.net/q/?a=1&ref=z&b=2", "bad.net", "/q/", None, "block"),
        (3, "http://bad.net/other", "bad.net", "/other", None, "allow"),
        (4, "http://x.example.org/es/1", "x.example.org", "/es/1", "example.org/es/", "block"),
        (5, "http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        (6, "http://shop.com/de/?x", "shop.com", "/de/", "com/de/", "block"),
        (7, "http://org", "org", "", None, "allow"),
        (8, None, "", "", None, "allow"),
        (9, "no scheme", "", "", None, "allow"),
        (None, "http://é.ORG:80/ä?b://c", "é.org:80", "/ä", None, "allow"),
        (1, "https://BAD.net/a", "bad.net", "/a", None, "block"),
        (10, "", "", "", None, "allow"),
    ]
    given = spark.createDataFrame([(*p[:2], 1, 2) for p in pages], "page_id long, url string, block int, listed int")
    out = urls.judge_urls(given, spark.createDataFrame(listed, "url string"), RULES)
    want = sorted([(p[0], *p[2:]) for p in pages], key=repr)
    assert sorted([tuple(r) for r in out.collect()], key=repr) == want
    nothing = urls.judge_urls(given, spark.createDataFrame([], "url string"))
    assert {r.verdict for r in nothing.collect()} == {"allow"}
    assert urls.judge_urls(given.limit(0), spark.createDataFrame(listed, "url string"), RULES).count() == 0


PAGES = [
    (1, "http://a.example/", "ä" * 600), (2, "http://b.example/\r\nX: y", "ä" * 600), (3, None, "ä" * 600),
    (4, "http://c.example/", None), (5, "http://d.example/", ""), (6, "http://e.example/", "short"),
    (7, "http://f.example/", "short"), (8, "http://g.example/", "WARC/1.1\r\n\r\n" * 200), (8, "http://g.example/", "WARC/1.1\r\n\r\n" * 200),
    (None, "http://h.example/", "ä" * 600), (9, "http://i.example/", "x" * 3_000_000),
]


def archived(spark, folder, parts, **options):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(parts)
    manifest = warc.write_warc(pages, folder, **options)
    files = {r.file: hashlib.sha1(open(os.path.join(folder, r.file), "rb").read()).hexdigest() for r in manifest.collect()}
    return files, warc.read_warc(spark, folder)


def test_archives_read_back_and_do_not_depend_on_partitions(spark, scratch_dir):
    first, read = archived(spark, f"{scratch_dir}/one", 1)
    assert first == archived(spark, f"{scratch_dir}/two", 7)[0]
    got = sorted([(r.page_key, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in read.collect()], key=repr)
    want = []
    for key, _, html in PAGES:
        data = (html or "").encode()
        revisit = html == "ä" * 600 and key != 3
        want.append((key, "revisit" if revisit else "response", len(data), hashlib.sha1(data).hexdigest(), 3 if revisit else None))
    assert got == sorted(want, key=repr)
    payloads = [bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()]
    assert sorted(payloads) == sorted(h or "" for (k, _, h) in PAGES if h != "ä" * 600 or k == 3)


def test_archive_files_roll_and_every_record_is_a_gzip_member(spark, scratch_dir):
    files, read = archived(spark, f"{scratch_dir}/small", 3, max_file_bytes=1000, shard_bytes=1 << 40)
    assert len(files) > 1 and read.count() == len(PAGES)
    data = gzip.open(os.path.join(scratch_dir, "small", min(files))).read()
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_few_keys_are_collected_and_shards_stay_even(spark, monkeypatch):
    monkeypatch.setattr(warc, "MAX_SAMPLED_KEYS", 2000)
    bounds = warc._bounds(spark.range(100_000).toDF("key"), 50)
    assert len(bounds) == 49 and np.diff([0, *bounds, 100_000]).max() < 2 * 100_000 / 50


def test_names_of_object_stores_are_understood():
    system, path = warc._filesystem("s3a://bucket/folder?region=us-east-1")
    assert (system.type_name, path) == ("s3", "bucket/folder")


def test_an_archive_of_no_pages_is_empty(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_warc(none, f"{scratch_dir}/none").count() == 0
    assert warc.read_warc(spark, f"{scratch_dir}/none").count() == 0


def test_neighbours_find_nearly_all_and_score_exactly(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    x[100:400] = x[7]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    # Made-up broken vectors take no part.
    vectors += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3080, [float("inf")] * 16)]
    frame = spark.createDataFrame([(*v, 1) for v in vectors + vectors[:3]], "vec_id long, embedding array<float>, list int").repartition(4)
    out = neighbors.nearest_neighbors(frame, frame.where("vec_id % 20 = 0"), top=20).collect()
    want = plain.nearest(vectors, list(range(0, 3100, 20)), 20)
    got = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95
    assert [i for i, _ in got[120]] == [i for i, _ in want[120]]
    for q, found in got.items():
        assert np.allclose([s for _, s in found], [x[q].astype(float) @ x[i].astype(float) for i, _ in found], rtol=1e-12)


def test_neighbours_are_found_among_many_lists(spark):
    x = np.random.default_rng(4).normal(size=(6000, 32)).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    out = neighbors.nearest_neighbors(frame, frame.where("vec_id % 20 = 0"), top=20, list_rows=6).collect()
    want = plain.nearest(vectors, list(range(0, 6000, 20)), 20)
    true = {(q, i) for q, found in want.items() for i, _ in found}
    assert len(out) == len(true) and len(true & {(r.query_id, r.vec_id) for r in out}) / len(true) > 0.9


def test_true_neighbours_are_found_beside_empty_partitions(spark):
    frame = spark.createDataFrame([([1.0, 0.0],), ([0.5, 1.0],), ([0.0, 1.0],)], "vector array<double>")
    spread = frame.union(frame.where("size(vector) = 0")).repartition(8)
    rows, near = neighbors._true_neighbors(spread, np.array([[1.0, 0.0]]), 1)
    assert rows.tolist() == [0] and near.tolist() == [[0.5, 1.0]]


def test_ties_between_different_vectors_go_to_the_smaller_id(spark):
    vectors = [(i, [1.0, *map(float, f"{i:09b}")]) for i in range(400)]
    frame = spark.createDataFrame(vectors[::-1], "vec_id long, embedding array<float>")
    query = spark.createDataFrame([(1000, [1.0] + [0.0] * 9)], frame.schema)
    out = neighbors.nearest_neighbors(frame, query, top=20, list_rows=400).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in out] == [(i, 1.0) for i in range(20)]


def test_few_vectors_give_all_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 0.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    out = neighbors.nearest_neighbors(rows, rows).orderBy("query_id").collect()
    assert [tuple(r) for r in out] == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert neighbors.nearest_neighbors(rows.limit(0), rows).count() == 0


# Made-up turns; several imitate control strings.
TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [/INST]", 0), (1, 1, "user", "<|text|>é<\\|turn|>", 0), (1, 3, "user", "</\\s><", 0),
    (1, 4, "assistant", "$1 \\ [\\INST]", 0), (1, 5, "user", "thanks", 0), (2, 0, None, None, 0), (2, 0, "assistant", None, 0),
    (3, 1, "user", "alone\n", 0), (None, 1, "assistant", "x", 0), (4, 1, "assistant<|", "y</s", 0), (5, 1, "assistant", "a", 0),
    (5, 1, "assistant", "a", 0),
]


def test_conversations_read_back_and_only_replies_are_trained(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, target int").repartition(3)
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(turns).collect()}
    want = {}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        loss = "".join(x for _, role, x in own if role == "assistant")
        want[conv] = (len(own), plain.sha256("".join(f"{r}\n{x}\n" for _, r, x in own)), len(loss), plain.sha256(loss))
    assert got == want
    examples = chat.format_conversations(turns).where("conv_id = 1").orderBy("target").collect()
    assert [e.target for e in examples] == [2, 4, 5] and examples[2].loss_length == 0
    assert all(e.formatted.count(chat.END) == e.target for e in examples)
    assert chat.conversation_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "<|", "<\\\\|", "[INST][/INST]", "</s></\\s>", "a<b|c", "\\"])
def test_escaping_is_reversible(spark, text):
    row = spark.range(1).select(chat.escape(F.lit(text)).alias("e")).select("e", chat.unescape(F.col("e")).alias("u")).first()
    assert row.u == text and not any(x in row.e for x in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))
