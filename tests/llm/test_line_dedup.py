"""Repeated lines against a plain count in Python, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from repotrend.llm import line_dedup
from repotrend.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, lost string, high int"


def key(line: str) -> str:
    bare = line.strip(" \t\n\v\f\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in bare)


def plain(rows: list[tuple]) -> dict[int, tuple[str, int, int]]:
    held = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                held[key(line)].add(doc)
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc is None or len(key(line)) < 10 or min(held[key(line)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def found(rows) -> dict:
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in rows.collect()}


def made_up(size: int, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    lines = [f"Shared line number {k}" for k in range(40)] + ["short", "", "ÉÉÉÉÉÉÉÉÉ", "ÉÉÉÉÉÉÉÉÉÉ", "ten  chars", " \t Padded text line \r"]
    vary = [str, str.upper, lambda line: f" {line}\t", lambda line: line + " x"]
    return [(k, "\n".join(rng.choice(vary)(rng.choice(lines)) for _ in range(rng.randrange(9))) + f"\nonly in document {k}", "x", 1) for k in range(size)]


def test_shared_lines_stay_in_the_first_document_only(spark):
    rows = made_up(300) + [(900, None, "x", 1), (901, "", "x", 1), (902, "\n\n", "x", 1), (903, "same same same\n" * 3, "x", 1), (None, "same same same", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(line_dedup.without_repeated_lines(docs)) == plain(rows)


def test_one_line_in_very_many_documents_and_a_very_long_text(spark):
    rows = [(k, f"A banner on every page\nonly in {k} and nowhere else", "x", 1) for k in range(3000)]
    rows.append((5000, "\n".join(f"line {k} of a long text" for k in range(50_000)) + "\nA BANNER ON EVERY PAGE", "x", 1))
    assert found(line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA))) == plain(rows)


def test_additions_and_removals_can_be_undone(spark):
    old, new = made_up(80), [(k + 100, text, *rest) for k, text, *rest in made_up(80, seed=4)]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (old, new, old + new)]
    first = line_dedup.add_documents(frames[0])
    both = line_dedup.add_documents(frames[1], first)
    assert found(line_dedup.without_repeated_lines(frames[2], both)) == plain(old + new)
    back = line_dedup.remove_documents(frames[1], both)
    assert found(line_dedup.without_repeated_lines(frames[0], back)) == plain(old)
    assert sorted(line_dedup.shared_lines(back).collect()) == sorted(line_dedup.shared_lines(first).collect())
    again = line_dedup.add_documents(frames[1], line_dedup.remove_documents(frames[0], both))
    assert found(line_dedup.without_repeated_lines(frames[1], again)) == plain(new)
    gone = line_dedup.remove_documents(frames[2], both)
    assert gone.references.count() == 0
    assert all(not any(r["filter"]) for r in gone.filters.collect())


def test_filter_misses_nothing_and_forgets_what_is_removed():
    rng = np.random.default_rng(5)
    marks, hashes = rng.integers(1, 1 << 16, 5000), rng.integers(-(1 << 62), 1 << 62, 5000)
    held = CuckooFilter(buckets=256)
    assert held.add(marks[:4000], hashes[:4000]).mean() < 0.01
    held = CuckooFilter(held.to_bytes(), buckets=256)
    assert len(held.tables) > 3
    assert held.contains(marks[:4000], hashes[:4000]).all()
    assert held.contains(marks[4000:], hashes[4000:]).mean() < 0.01
    held.remove(marks[:3000], hashes[:3000], (marks[3000:4000], hashes[3000:4000]))
    assert held.contains(marks[3000:4000], hashes[3000:4000]).all()
    assert held.contains(marks[:3000], hashes[:3000]).mean() < 0.01
    assert held.add(np.array([7, 7]), np.array([1, 1])).all()


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    assert Counter(line_dedup.dedup_digests(spark.createDataFrame([], SCHEMA)).columns) == Counter(["doc_id", "n_lines", "n_dropped", "kept_sha256"])
