"""Plain single-machine versions of the text operators, written for clarity, to test against."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def fingerprint(text: str | None, size: int = 4) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def components(rows: list[tuple], max_bits: int = 4) -> dict[str, int | None]:
    """Smallest document id reachable from each fingerprint."""
    ids = defaultdict(list)
    for doc_id, mark in rows:
        ids[mark].append(doc_id)
    marks = sorted(ids)
    values = np.array([int(m, 16) for m in marks], np.uint64)
    group = list(range(len(marks)))
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ v) <= max_bits) + i + 1:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group] if old != new else group
    least = defaultdict(list)
    for m, g in zip(marks, group):
        least[g] += [d for d in ids[m] if d is not None]
    return {m: min(least[g], default=None) for m, g in zip(marks, group)}


def secret_spans(text: str | None) -> list[tuple[int, str, int]]:
    kinds = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    found = [
        (m.start(), i, m.end(), kind)
        for i, (kind, pattern, group, least) in enumerate(kinds)
        for m in re.finditer(pattern, text or "", re.ASCII)
        if len(m[group]) >= least
    ]
    return [(start, kind, end) for start, _, end, kind in sorted(found)]


def bench_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """(doc_id, words, hit words, sorted item ids, contaminated) of every document."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = bench_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item_id)
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words, hit, found = bench_words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(x) for x in windows[w] if x is not None}
        out.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def kept_lines(docs: list[tuple], min_chars: int = 40, min_docs: int = 5) -> list[tuple]:
    """(doc_id, lines before, lines dropped, text after) of every document."""
    key = lambda line: ascii_lower(line.strip("\x20\t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc_id is not None:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or doc_id == max(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def nearest(vectors: list[tuple], queries: list[int], top: int) -> dict[int, list[tuple[int, float]]]:
    """Ids and scores of the best inner products of each query."""
    fit = [(i, v) for i, v in vectors if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    if not fit:
        return {}
    ids, x = np.array([i for i, _ in fit]), np.array([v for _, v in fit], np.float64)
    out = {}
    for q in queries:
        if q in ids:
            scores = x @ x[np.flatnonzero(ids == q)[0]]
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:top]
            out[q] = [(int(ids[j]), float(scores[j])) for j in order]
    return out
