"""Operators over a corpus as a whole: its hash tree, fingerprints and phrases, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from winnow.llm import fingerprints, merkle, order, phrases

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, a string, cell int, words string, tree int"
NO_MORE = (1, "x", 2, "y", 3)  # columns whose names the operators use themselves


def rows() -> list[tuple]:
    rng = random.Random(8)
    words = "lorem ipsum dolor sit amet elit sed do Éte été".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", ",", "\n"]) for _ in range(rng.choice([3, 40, 200]))) for _ in range(90)]
    texts += [None, "", " \t ", ".,;", "a b  c\ta b c. A B C", "x" * 30_000, "New York City " * 15, "the New York City hall! " * 12]
    langs = ["en"] * 70 + ["de"] * 9 + [None] * 8 + ["fr"]
    out = [(i * 7 % 1000, t, langs[i % len(langs)], "s", len(t or ""), *NO_MORE) for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[1], "en", None, None, *NO_MORE), (21, "another text under a used id", "en", "s", 1, *NO_MORE)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_places_count_up_within_each_group_over_many_cells(docs):
    placed = order.numbered(docs.select("lang", "doc_id", "text"), "lang", "doc_id", "text", rows_per_cell=10).collect()
    groups = defaultdict(list)
    for r in placed:
        groups[r.lang].append((r.place, r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert sum(map(len, groups.values())) == len(rows())
    for members in groups.values():
        assert [m[0] for m in sorted(members)] == list(range(len(members)))
        assert [m[1:] for m in sorted(members)] == sorted(m[1:] for m in members)


def levels(nodes: list[str], fan_out: int) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([plain.sha256("".join(out[-1][i : i + fan_out])) for i in range(0, len(out[-1]), fan_out)])
    return out


def climb(tree: list[list[str]], place: int, digest: str, fan_out: int) -> tuple[str, str]:
    proof = ""
    for level in tree[:-1]:
        start = place // fan_out * fan_out
        run = level[start : start + fan_out]
        proof += "".join(run[: place - start] + run[place - start + 1 :])
        run[place - start] = digest
        digest, place = plain.sha256("".join(run)), place // fan_out
    return proof, digest


@pytest.mark.parametrize("fan_out", [8, 2])
def test_proofs_match_a_tree_built_in_memory(docs, fan_out):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]

    def leaf(r, text):
        values = [r[0], r[3], r[2], r[4], text]
        return plain.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def altered(r):
        return plain.ascii_lower(r[1]) if r[1] is not None and (r[0] or 1) % 2 == 0 else r[1]

    groups = defaultdict(list)
    for r in rows():
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf(r, r[1]), leaf(r, altered(r))))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: levels([m[2] for m in sorted(groups[g])], fan_out) for g in names}
    top = levels([trees[g][-1][0] for g in names], fan_out)
    want = []
    for i, g in enumerate(names):
        for place, (has_id, key, digest, now) in enumerate(sorted(groups[g])):
            proof, folded = climb(trees[g], place, now, fan_out)
            more, folded = climb(top, i, folded, fan_out)
            want.append((key if has_id else None, digest, trees[g][-1][0], top[-1][0], proof + more, folded, folded == top[-1][0]))
    text = F.when(F.coalesce("doc_id", F.lit(1)) % 2 == 0, F.translate("text", "LNYCAB", "lnycab")).otherwise(F.col("text"))
    got = merkle.prove_rows(docs, columns, "doc_id", "lang", {"text": text}, fan_out).collect()
    plain_rows = [(r[0], *[bytes(d).hex() for d in r[1:6]], r[6]) for r in got]
    assert sorted(plain_rows, key=repr) == sorted(want, key=repr)
    assert {r.verified for r in got} == {True, False}


def test_a_single_row_is_its_own_root_and_no_rows_have_no_proof(spark, docs, empty):
    one = merkle.prove_rows(docs.where("doc_id = 7"), ["text"], "doc_id", "lang").first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == b"" and one.verified
    assert merkle.prove_rows(empty, ["text"], "doc_id", "lang").count() == 0


def likeness(a: str, b: str) -> float:
    a, b = (Counter(w for w in re.split(fingerprints.BETWEEN_WORDS, t.lower()) if w) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_fingerprints_agree_as_often_as_weighted_vocabularies_overlap(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "_ROWS_PER_CELL", 10)
    found = fingerprints.compare_with_edits(docs, samples=128).collect()
    ordered = sorted(rows(), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want, errors = [], []
    texts = [r[1] or "" for r in ordered]
    got = defaultdict(list)
    for r in found:
        got[r.doc_id, r.edited_sha256].append(r)
    for i, text in enumerate(texts):
        after, third = texts[(i + 1) % len(texts)], len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        r = got[ordered[i][0], hashlib.sha256(edited.encode()).hexdigest()].pop()
        want.append(r.n_chars == len(text))
        errors += [r.near_edited - likeness(text, edited), r.near_next - likeness(text, after)]
        assert (r.near_next == 1) >= (text == after)
    assert all(want) and not any(got.values())
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_equal_texts_have_equal_fingerprints(docs, empty):
    found = fingerprints.compare_with_edits(docs).join(docs.select("doc_id", "text", F.length("text").alias("n_chars")), ["doc_id", "n_chars"])
    per_text = found.groupBy("text").agg(F.count_distinct(fingerprints.as_text(F.col("fingerprint"))).alias("marks"))
    assert per_text.where("marks > 1").count() == 0
    assert fingerprints.compare_with_edits(empty).count() == 0


def collocations(longest: int, min_count: int, top: int) -> list[tuple]:
    f, total, example = Counter(), Counter(), {}
    for doc_id, text, lang, *_ in rows():
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", plain.ascii_lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    key = lang, tuple(words[i : i + n])
                    f[key] += 1
                    example[key] = min(example.get(key, 10**9), 10**9 if doc_id is None else doc_id)
    candidates = {k: n for k, n in f.items() if len(k[1]) > 1 and n >= min_count}
    inside = {
        (lang, words[i : i + m])
        for (lang, words), n in candidates.items() for m in range(2, len(words)) for i in range(len(words) - m + 1)
        if 100 * n >= 50 * f[lang, words[i : i + m]]
    }
    by_lang = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in inside:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            by_lang[lang].append((-score, -a, " ".join(words).encode(), *cuts[k], example[lang, words]))
    return [
        (lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score, doc)
        for lang, found in by_lang.items() for i, (score, a, phrase, left, right, doc) in enumerate(sorted(found)[:top])
    ]


@pytest.mark.parametrize("longest, min_count, top", [(3, 10, 2000), (4, 3, 20)])
def test_phrases_match_counts_in_memory(docs, longest, min_count, top):
    found = phrases.find_collocations(docs, longest=longest, min_count=min_count, top=top)
    want = collocations(longest, min_count, top)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 20


def test_colliding_fingerprints_part_by_their_texts():
    text = np.frombuffer(b"ab cd ab xyz cd ab ", np.uint8)
    start = np.array([0, 3, 6, 9, 13, 16])
    end = start + np.array([2, 2, 2, 3, 2, 2])
    found = {}
    for members, begins in phrases.grouped(text, np.zeros(6, np.uint64), start, end):
        for group in np.split(members, begins[1:]):
            found[text[start[group[0]] : end[group[0]]].tobytes()] = sorted(group.tolist())
    assert found == {b"ab": [0, 2, 5], b"cd": [1, 4], b"xyz": [3]}


def test_a_task_counts_each_phrase_once():
    words = np.random.default_rng(3).integers(0, 60_000, 140_000)
    text = " ".join(map("w{}".format, words))
    batch = pa.record_batch({"id": [5, 4], "lang": ["en", "en"], "text": [text, text]})
    everything = np.full(1 << (phrases.FILTER_BITS - 6), 2**64 - 1, np.uint64)
    found = pa.concat_tables(phrases.count_texts([batch, batch], [everything] * 3)).to_pylist()
    sequences = [len(set(zip(*[words[i:] for i in range(n)]))) for n in (1, 2, 3)]
    assert len(found) == 1 + sum(sequences) > 300_000
    assert sum(r["count"] for r in found if r["phrase"].count(b" ") == 2) == 4 * (len(words) - 2)
    assert {r["doc"] for r in found if r["phrase"]} == {4}


def test_no_rows_have_no_phrases(empty):
    assert phrases.find_collocations(empty).count() == 0
