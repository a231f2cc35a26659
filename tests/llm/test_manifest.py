"""The manifest against a plain Merkle tree in Python, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from repotrend.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, tree int"


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's steps up to it."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for path, k in zip(paths, place, strict=True):
            run = runs[k // 8]
            path.append(("".join(run[: k % 8]), "".join(run[k % 8 + 1 :])))
        place, nodes = [k // 8 for k in place], [h(*run) for run in runs]
    return nodes[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {name: tree([leaf(r[:5]) for r in groups[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return [
        (row[0], leaf(row[:5]), trees[name][0], root, path + above[k])
        for k, name in enumerate(names) for row, path in zip(groups[name], trees[name][1], strict=True)
    ]


def made_up(langs: list, size: int) -> list[tuple]:
    return [(k * 7 % (size * 3), f"s{k % 3}" if k % 5 else None, langs[k % len(langs)], k, f"Text É {k}" if k % 4 else None, "x", 1) for k in range(size)]


@pytest.mark.parametrize(("langs", "size"), [
    ([None, "de", "en", "é", "Zz", "a", "b", "c", "d", "e"], 150), (["en", "en", "en", "de"], 100), (["en"], 9), (["en"], 1), (["en", None], 2),
])
def test_manifest_equals_a_plain_tree(spark, langs, size):
    rows = made_up(langs, size)
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["proof"]]) for r in found]
    assert sorted(got) == sorted(plain(rows))


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(None, None, None, None, None, "x", 1)] * 2 + [(4, "s", "en", 3, "abc", "x", 1)] * 9 + [(4, "s", "en", 3, "abd", "x", 1), (None, "s", "en", 0, "", "x", 1)]
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    got = [(r["doc_id"] or -1, r["leaf"], r["subroot"], r["root"], [tuple(step) for step in r["proof"]]) for r in found]
    assert sorted(got) == sorted((a or -1, *rest) for a, *rest in plain(rows))


def test_only_changed_copies_fail(spark):
    docs = spark.createDataFrame(made_up(["en", "de", None], 80), SCHEMA)
    received = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.check_copies(docs.withColumn("received", received), "received")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in found.collect():
        assert row["verified"] == (row["doc_id"] % 2 == 1 or texts[row["doc_id"]] is None)
        assert row["verified"] == (row["folded_root"] == row["root"])
    steps = {doc: path for doc, *_, path in plain(made_up(["en", "de", None], 80))}
    assert {r["doc_id"]: r["proof_sha256"] for r in found.collect()} == {doc: h(*[a + b for a, b in path]) for doc, path in steps.items()}


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
