"""Toxicity by the nearest labelled examples, found exactly with a block-max inverted index.

Texts are vectors over the words, and word stems, that set toxic examples
apart from others, weighted by TF-IDF. Examples are indexed in blocks that
know their largest weight for each term. A search compares the block that could
hold the best cosine, then only those that could still beat the neighbours
found there, so its result equals a full comparison. Many texts are searched
for at once, block by block. Neighbours vote with their cosine; a logistic curve, fitted on examples that vote without
themselves, turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.llm.arrow_text import filter_texts, map_texts, slices, strings
from repotrend.llm.examples import labelled_examples
from repotrend.llm.quality import calibrated
from repotrend.llm.scratch import written

#: Lengths of the word beginnings that are terms of their own, so that inflected and compound words are known.
STEMS = (3, 4, 5, 6, 7)
#: Weight of a term that every text has. It keeps texts with one weak sign apart from those full of signs.
EVERY_TEXT = 8.0
BLOCK = 64
NEIGHBOURS = 15
#: Words that one Python worker remembers.
REMEMBERED = 200_000
#: Texts compared with the examples at once.
TOGETHER = 256
TOXIC_FROM = 0.7
_words = re.compile(r"[^\W\d_]+").findall


def terms_of(word: str) -> tuple[str, ...]:
    """A word and its stems."""
    return (word, *(word[:size] + "-" for size in STEMS if size < len(word)))


class ExampleIndex:
    """Example vectors (term to weight, of length one) in blocks, searched by cosine."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size, self.terms = len(vectors), terms
        # Examples with the same main terms share blocks, so that few blocks can hold a near one.
        main = [sorted(vector, key=lambda term: (-vector[term], term))[:4] for vector in vectors]
        self._places = np.array(sorted(range(len(vectors)), key=main.__getitem__), np.int64)
        self._example_at = np.argsort(self._places)
        self.limits = np.zeros((terms, -(-len(vectors) // BLOCK)), np.float64)
        self._blocks: list[tuple[np.ndarray, np.ndarray]] = []
        for block in range(self.limits.shape[1]):
            held = [vectors[place] for place in self._places[block * BLOCK : (block + 1) * BLOCK].tolist()]
            used = np.array(sorted(set(chain.from_iterable(held))), np.int64)
            row = {term: k for k, term in enumerate(used.tolist())}
            weights = np.zeros((len(used), len(held)))
            for example, vector in enumerate(held):
                weights[[row[term] for term in vector], example] = list(vector.values())
            self._blocks.append((used, weights))
            self.limits[used, block] = weights.max(axis=1, initial=0)

    def nearest(self, vector: dict[int, float], number: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``number`` examples of highest cosine, all above zero, and their cosines; ties go to the first example."""
        asked = np.zeros((1, self.terms))
        asked[0, list(vector)] = list(vector.values())
        return self.nearest_to_each(asked, number, np.array([without]))[0]

    def nearest_to_each(
        self, asked: np.ndarray, number: int, without: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """As ``nearest``, for every row of ``asked`` (one column per term).

        The block that could hold the best cosine is compared first. What it
        gives is a limit for the other blocks, of which each is compared only
        with the rows that may find a nearer example there.
        """
        if not self.size:
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(asked)
        cosines = np.zeros((len(asked), self.size))
        best_possible = asked @ self.limits
        first, least = best_possible.argmax(axis=1), np.zeros(len(asked))

        def compare(rows: np.ndarray, block: int) -> np.ndarray:
            used, weights = self._blocks[block]
            start = block * BLOCK
            # Rounded, so that equal examples tie in whatever order their terms were added up.
            cosines[rows, start : start + weights.shape[1]] = np.round(asked[np.ix_(rows, used)] @ weights, 12)
            if without is not None:
                left_out = rows[without[rows] >= 0]
                at = self._example_at[without[left_out]]
                here = at // BLOCK == block
                cosines[left_out[here], at[here]] = 0
            return cosines[rows, start : start + weights.shape[1]]

        for block in np.unique(first).tolist():
            rows = np.flatnonzero(first == block)
            found = compare(rows, block)
            if found.shape[1] >= number:
                least[rows] = np.partition(found, -number, axis=1)[:, -number]
        for block in range(len(self._blocks)):
            bound = best_possible[:, block]
            rows = np.flatnonzero((first != block) & (bound > 0) & (bound >= least - 1e-11))
            if len(rows):
                compare(rows, block)
        if self.size > number:
            least = np.partition(cosines, -number, axis=1)[:, -number]
        rows, at = np.nonzero((cosines > 0) & (cosines >= least[:, None]))
        examples, held = self._places[at], cosines[rows, at]
        order = np.lexsort((examples, -held, rows))
        starts = np.searchsorted(rows, np.arange(len(asked) + 1)).tolist()
        nearest = [order[a : min(b, a + number)] for a, b in zip(starts, starts[1:])]
        return [(examples[chosen], held[chosen]) for chosen in nearest]


class _KnownWords(dict):
    """The numbers of the model's terms in each word, looked up once for every different word."""

    def __init__(self, numbers: dict[str, int]):
        self._numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = tuple(self._numbers[term] for term in terms_of(word) if term in self._numbers)
        return found

    def __reduce__(self) -> tuple:
        return _KnownWords, (self._numbers,)


class ToxicityModel:
    """Terms, labelled examples and the curve from votes to probabilities."""

    def __init__(self, weights: dict[str, float], rows: list[tuple[int, int, dict[str, int]]], share: dict[int, float]):
        """``rows``: id, label and term counts of each example; ``share``: how many documents an example of a label stands for."""
        number = {term: k for k, term in enumerate(weights)}
        self._idf = np.array(list(weights.values()), np.float64)
        self._known = _KnownWords(number)
        self.ids = np.array([doc for doc, _, _ in rows], np.int64)
        self._toxic = np.array([label for _, label, _ in rows], np.float64)
        held = [{number[term]: n for term, n in counts.items() if term in number} for _, _, counts in rows]
        parts = [np.arange(a, min(a + TOGETHER, len(rows))) for a in range(0, len(rows), TOGETHER)]
        vectors = []
        for part in parts:
            for vector in self._vectors([held[k] for k in part]):
                used = np.flatnonzero(vector)
                vectors.append(dict(zip(used.tolist(), vector[used].tolist(), strict=True)))
        self._index = ExampleIndex(vectors, len(weights) + 1)
        votes = [vote for part in parts for vote, _ in self._votes(self._vectors([held[k] for k in part]), part)]
        stands_for = np.array([share[label] for _, label, _ in rows])
        self._curve = calibrated(np.array(votes), self._toxic, stands_for) if rows else (0.0, -30.0)

    def _vectors(self, counts: list[dict[int, int]]) -> np.ndarray:
        """One row of length one for each text's counts by term number; the last column is the term that every text has."""
        vectors = np.zeros((len(counts), len(self._idf) + 1))
        rows = np.repeat(np.arange(len(counts)), [len(held) for held in counts])
        terms = np.fromiter(chain.from_iterable(counts), np.int64, len(rows))
        number = np.fromiter(chain.from_iterable(held.values() for held in counts), np.float64, len(rows))
        vectors[rows, terms] = (1 + np.log(number)) * self._idf[terms]
        vectors[:, -1] = EVERY_TEXT
        return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))

    def _votes(self, vectors: np.ndarray, without: np.ndarray | None = None) -> list[tuple[float, np.ndarray]]:
        found = self._index.nearest_to_each(vectors, NEIGHBOURS, without)
        return [(float(cosines @ (2 * self._toxic[near] - 1)) / NEIGHBOURS, near) for near, cosines in found]

    def scores(self, texts: list[str]) -> list[tuple[float, list[int]]]:
        """For every text the probability that it is toxic, and the ids of the examples that voted, nearest first."""
        slope, offset = self._curve
        scored = []
        for start in range(0, len(texts), TOGETHER):
            part = texts[start : start + TOGETHER]
            counts = [Counter(chain.from_iterable(map(self._known.__getitem__, _words(text.lower())))) for text in part]
            votes, near = zip(*self._votes(self._vectors(counts)), strict=True)
            chances = 1 / (1 + np.exp(-np.clip(slope * np.array(votes) + offset, -30, 30)))
            scored += zip(chances.tolist(), [self.ids[examples].tolist() for examples in near], strict=True)
        return scored

    def score(self, text: str) -> tuple[float, list[int]]:
        """The probability that a text is toxic, and the ids of the examples that voted, nearest first."""
        return self.scores([text])[0]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000, min_difference: float = 3.0) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of each ``toxic`` (0 or 1) in ``labels``.

    A term is used if at least three examples have it and its share among toxic
    examples differs from that among others by ``min_difference`` standard
    errors. Only the texts and their labels are looked at.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    examples = written(labelled_examples(docs, known, per_label), "toxicity-examples")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for doc, label, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "label", "text")), strict=True):
                counts = Counter(term for word in _words(text.lower()) for term in terms_of(word))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(counts), pa.int64()), pa.array([label] * len(counts), pa.int32()),
                     pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int32())],
                    ["doc_id", "label", "term", "number"],
                )

    sizes = {r["label"]: r["docs"] for r in examples.groupBy("label").agg(F.count("*").alias("docs")).collect()}
    whole = {r["label"]: r["docs"] for r in known.where("label is not null").groupBy("label").agg(F.count("*").alias("docs")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel({}, [], {})
    found = written(examples.select("doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        split, "doc_id long, label int, term string, number int"
    ), "toxicity-terms")
    pooled = F.col("docs") / (toxic + other)
    error = F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / other))
    apart = F.abs(F.col("bad") / toxic - (F.col("docs") - F.col("bad")) / other) / error
    counts = found.groupBy("term").agg(F.count("*").alias("docs"), F.sum("label").alias("bad"))
    chosen = (
        counts.where(F.col("docs").between(3, toxic + other - 1)).where(apart >= min_difference)
        .select("term", "docs").orderBy("term").collect()
    )
    weights = {r["term"]: log((1 + toxic + other) / (1 + r["docs"])) + 1 for r in chosen}
    vocabulary = docs.sparkSession.createDataFrame([(term,) for term in weights], "term string")
    used = found.join(F.broadcast(vocabulary), "term").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "number"))).alias("counts")
    )
    rows = examples.select("doc_id", "label").join(used, "doc_id", "left").orderBy("doc_id").collect()
    share = {label: whole[label] / size for label, size in sizes.items()}
    return ToxicityModel(weights, [(r["doc_id"], r["label"], r["counts"] or {}) for r in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from ``TOXIC_FROM`` on) and ``evidence`` of every document's whole text.

    ``evidence`` holds the ids of the nearest examples. A null text counts as
    empty; without examples of both labels every score is 0; every row gives
    one row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def begin() -> Callable[[pa.Array], dict]:
        def compute(texts: pa.Array) -> dict:
            scores, evidence = zip(*held.value.scores(strings(texts)), strict=True)
            return {"score": scores, "predicted": [int(s >= TOXIC_FROM) for s in scores], "evidence": evidence}

        return compute

    return map_texts(docs, "score double, predicted int, evidence array<long>", begin)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``TOXIC_FROM``."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: lambda texts: [score < TOXIC_FROM for score, _ in held.value.scores(strings(texts))])
