"""Language, quality and toxicity: known rules exactly, learned ones on documents they have not seen."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from repotrend.llm import language, quality, toxicity
from repotrend.llm.examples import labelled_examples

DOCUMENTS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "ba be bi lo lu ma".split(), "bb": "xa xe zi zo qu ku".split()}


def made_up_text(lang: str, rng: random.Random, words: int = 60) -> str:
    """Words of random syllables, made up for these tests."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(k, made_up_text(lang, rng), lang, "x") for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(None, "lone", None, None), (7, rows[7][1], "bb", "x"), (900, None, "aa", "x")], DOCUMENTS)
    model = language.fit_languages(docs)
    unseen = [(1, made_up_text("aa", rng), "aa"), (2, made_up_text("bb", rng), "bb"), (3, None, "und"), (4, "", "und"),
              (5, "12 + 3 = !", "und"), (None, made_up_text("bb", rng, 30_000), "bb"), (2, made_up_text("bb", rng), "bb")]
    asked = spark.createDataFrame([(doc, text, None, lang) for doc, text, lang in unseen], DOCUMENTS)
    found = language.predict_languages(asked, model).collect()
    assert Counter((r["doc_id"], r["lang_pred"]) for r in found) == Counter((doc, lang) for doc, _, lang in unseen)
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = language.with_known_language(asked, model)
    assert kept.columns == asked.columns and kept.count() == 4
    assert language.predict_languages(docs.limit(0), model).count() == 0
    nothing = language.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict_languages(asked, nothing).collect()} == {"und"}


def test_every_one_of_many_languages_is_known(spark):
    rng = random.Random(7)

    def text(lang: int) -> str:
        """Made-up words in letters of their own for each language."""
        letters = [chr(0x4E00 + 10 * lang + k) for k in range(10)]
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(300))

    docs = spark.createDataFrame([(k, text(k % 130), f"l{k % 130:03}", "x") for k in range(390)], DOCUMENTS)
    model = language.fit_languages(docs)
    found, scores = language.identify([text(lang) for lang in range(130)], model)
    assert found == [f"l{lang:03}" for lang in range(130)] and scores.min() >= language.MIN_SCORE


def plain_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    runs = list(zip(*(words[k:] for k in range(5))))
    often = Counter(runs)
    repeated = {place for k, run in enumerate(runs) if often[run] > 1 for place in range(k, k + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(repeated)


def test_quality_statistics_equal_a_plain_count():
    rng = random.Random(2)
    texts = ["", " ", "\n\n", "a", "é a b # |\n\n", "one two\none two\n one two\n", "a b c d e a b c d e", "x " * 5000, None]
    texts += ["".join(rng.choices("ab é\n#\t", k=rng.randint(0, 200))) for _ in range(300)]
    made = quality.Scan(pa.array(texts)).statistics()
    found = list(zip(*(made[name].tolist() for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))))
    assert found == [plain_statistics(text or "") for text in texts]


def test_quality_model_rejects_unseen_junk(spark):
    rng = random.Random(3)

    def text(good: int) -> str:
        words = made_up_text("aa", rng)
        return words if good else words.upper().replace(" ", "!! ")

    docs = spark.createDataFrame([(k, text(k % 2), None, None) for k in range(200)], DOCUMENTS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)] + [(3, None), (None, 1)], "doc_id long, quality int")
    found = quality.apply_rules(docs, quality.fit_quality(docs, labels)).collect()
    assert all(r["kept"] == bool(r["doc_id"] % 2) for r in found) and len(found) == 200
    untrained = quality.apply_rules(docs, quality.fit_quality(docs, labels.limit(0))).collect()
    assert all(r["kept"] for r in untrained)


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(4)

    def vector() -> dict[int, float]:
        terms = rng.choice(12, rng.integers(1, 6), replace=False)
        weights = rng.integers(1, 4, len(terms)).astype(float)
        return dict(zip(terms.tolist(), (weights / np.linalg.norm(weights)).tolist()))

    examples = [vector() for _ in range(500)]
    index = toxicity.ExampleIndex(examples, 12)
    for _ in range(50):
        asked = vector()
        exact = sorted((round(-sum(w * e.get(t, 0) for t, w in asked.items()), 9), k) for k, e in enumerate(examples))
        found, cosines = index.nearest(asked, 10)
        assert np.allclose(-cosines, [cosine for cosine, _ in exact[:10]])
        assert index.nearest(asked, 10, without=int(found[0]))[0][0] != found[0]


def test_many_texts_searched_at_once_equal_a_full_comparison():
    rng = np.random.default_rng(6)
    vectors = rng.integers(0, 3, (300, 9)) * 1.0
    vectors[:, 0] = 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = toxicity.ExampleIndex([{int(t): row[t] for t in np.flatnonzero(row)} for row in vectors], 9)
    found = index.nearest_to_each(vectors, 20, np.arange(300))
    for k, (near, _) in enumerate(found):
        cosines = np.round(vectors @ vectors[k], 10)
        assert near.tolist() == [e for e in np.lexsort((np.arange(300), -cosines)).tolist() if e != k][:20]


def test_scoring_many_texts_takes_no_lasting_memory():
    words = [chr(97 + k // 20) + chr(97 + k % 20) for k in range(200)]
    rows = [(k, k % 2, {words[k]: 1, words[k + 100]: 2}) for k in range(100)]
    model = toxicity.ToxicityModel(dict.fromkeys(words, 1.0), rows, {0: 1.0, 1: 1.0})
    rng = random.Random(3)
    model.score(" ".join(words))
    tracemalloc.start()
    for _ in range(1000):
        model.score(" ".join(rng.sample(words, 60)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 500_000


def test_toxicity_of_unseen_and_odd_texts(spark):
    rng = random.Random(5)

    def text(toxic: int) -> str:
        """Toxic texts hold two forms of a made-up insult."""
        words = made_up_text("aa", rng).split()
        for form in ("grumblo", "grumbla") * toxic:
            words.insert(rng.randrange(len(words)), form)
        return " ".join(words)

    docs = spark.createDataFrame([(k, text(int(k % 4 == 0)), None, "x") for k in range(300)] + [(None, None, None, None), (1000, "", None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 302
    assert all(r["predicted"] == int(r["doc_id"] is not None and r["doc_id"] < 1000 and r["doc_id"] % 4 == 0) for r in found)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 302 - 75
    untrained = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, untrained).collect()} == {0}


def test_insults_of_a_language_with_few_toxic_examples(spark):
    rng = random.Random(9)

    def row(doc: int, lang: str, toxic: bool) -> tuple:
        """Toxic texts hold a made-up insult of their language."""
        insult = {"aa": " grumblo", "bb": " snarfik"}[lang] * toxic
        return doc, made_up_text(lang, rng) + insult, lang, "x"

    kinds = [("aa", True), ("aa", False)] * 400 + [("bb", True), ("bb", False)] * 20
    docs = spark.createDataFrame([row(k, *kind) for k, kind in enumerate(kinds)], DOCUMENTS)
    labels = spark.createDataFrame([(k, int(toxic)) for k, (_, toxic) in enumerate(kinds)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    for lang, toxic in set(kinds):
        assert (model.score(row(0, lang, toxic)[1])[0] >= toxicity.TOXIC_FROM) == toxic


def test_scores_depend_on_texts_and_labels_only(spark):
    rng = random.Random(10)
    rows = [(k, made_up_text("aa", rng) + " grumblo" * (k % 3 == 0), ["aa", "bb", None][k % 2], "x") for k in range(150)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(150)], "doc_id long, toxic int")
    models = [toxicity.fit_toxicity(spark.createDataFrame(docs, DOCUMENTS), labels) for docs in (rows, [(k, text, "cc", "y") for k, text, *_ in rows])]
    assert all(models[0].score(text) == models[1].score(text) for _, text, *_ in rows)


def test_examples_of_a_common_label_are_ranked_in_slices(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "'t' as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 90 = 0) as label")
    found = labelled_examples(docs, labels, 20)
    first = labels.selectExpr("label", "doc_id", "row_number() over (partition by label order by xxhash64(doc_id), doc_id) as place")
    assert {(r["label"], r["doc_id"]) for r in found.collect()} == {(r["label"], r["doc_id"]) for r in first.where("place <= 20").collect()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"row_number\(\).*\[label#\d+, slice#\d+L?\]", plan)
