"""Near words and their forms against a full comparison, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from repotrend.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def varied(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word + letter])


def made_up(size: int) -> list[str]:
    rng = random.Random(11)
    words = {"".join(rng.choices("abcé", k=rng.randrange(6, 12))) for _ in range(size)} | {"a" * k for k in range(6, 16)}
    for word in sorted(words)[:size]:
        words |= {varied(rng, word), varied(rng, varied(rng, word))}
    return sorted(word for word in words if len(word) >= 6)


def test_near_words_equal_a_full_comparison(spark):
    words = made_up(150)
    found = [tuple(row) for row in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), 6).collect()]
    exact = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(set(found)) and set(found) == exact


def plain(texts: list[str | None]) -> set[tuple]:
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, rows = {}, set()
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit(w, v))
        form[w] = (near[0][1], -near[0][0]) if near and -near[0][0] >= 5 * n else (None, None)
        rows.add((w, *form[w], n, len(near)))
    def root(w):
        return root(form[w][0]) if form[w][0] else w
    return {(w, f, root(w), n, near, f_n) for w, f, f_n, n, near in rows}


def test_variants_equal_a_full_comparison(spark):
    rng = random.Random(12)
    words = [w if k % 9 else w.upper() for k, w in enumerate(rng.sample(made_up(60), 120))]
    words += ["running", "runing", "runnings", "runningss", "ÉCOLES", "école", "écoles", "x" * 500, "x" * 501]
    weights = [rng.choice([1, 1, 6, 40, 300]) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=400)) + ", 3x" for _ in range(60)] + [None, "", "ab 12"]
    texts += [" ".join(["running"] * 3000 + ["runnings"] * 500 + ["runningss"] * 90), ("x" * 40 + " ") * 2 + "\n"]
    found = spelling.spelling_variants(spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, form int").repartition(4))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(texts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",), ("12 ab",)], "text string")).count() == 0
