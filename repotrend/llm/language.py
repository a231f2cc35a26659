"""Language identification with a bit-sliced Bloom filter of typical letter n-grams.

Each slot of the filter holds one bit for every language. Looking up an n-gram
combines its slots with a bitwise "and" and so tells all languages that have it
at once. A text's language is the one that has most of its n-grams, after the
share that a filter as full as that language's would report by chance is taken
off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrend.llm.arrow_text import filter_texts, map_texts, mixed, slices, strings, totals
from repotrend.llm.examples import labelled_examples

UNKNOWN = "und"
SIZE = 3
SLOTS = 1 << 18
HASHES = 3
#: Languages that share one word of a slot.
WORD = 64
MIN_SCORE = 0.3


class LanguageFilter(NamedTuple):
    """``slots[l // WORD]`` has bit ``l % WORD`` set for the n-grams of ``languages[l]``; ``chance`` is each one's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all n-grams of the lower-cased words, a space on either side included, and each text's first n-gram."""
    lowered = [f" {text.lower()} " for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[points]
    points = np.where(letter, points, 32).astype(np.uint64)
    count = max(len(points) - SIZE + 1, 0)
    keys, inner = np.zeros(count, np.uint64), np.ones(count, bool)
    for k in range(SIZE):
        keys = keys * np.uint64(0x110000) + points[k : k + count]
        if 0 < k < SIZE - 1:
            inner &= letter[k : k + count]
    at = np.flatnonzero(inner)
    return keys[at], np.searchsorted(at, np.concatenate(([0], np.cumsum([len(text) for text in lowered]))))


def _places(keys: np.ndarray) -> list[np.ndarray]:
    spread = mixed(keys)
    return [(spread >> np.uint64(20 * k) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


def fit_languages(docs: DataFrame, per_language: int = 1000, min_share: float = 5e-5) -> LanguageFilter:
    """Learn the n-grams of each ``lang`` from at most ``per_language`` of its documents.

    An n-gram belongs to a language if it makes up ``min_share`` of its text,
    so a language has at most ``1 / min_share`` of them, and if no other
    language uses it ten times as much. Slots grow with the number of languages.
    """
    examples = labelled_examples(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, firsts = letter_ngrams(strings(batch.column("text")))
            labels = batch.column("label").to_pylist()
            for label in set(labels):
                own = [keys[firsts[k] : firsts[k + 1]] for k, other in enumerate(labels) if other == label]
                ngrams, number = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(ngrams), pa.string()), pa.array(ngrams.view(np.int64)), pa.array(number)],
                    ["label", "ngram", "number"],
                )

    counts = (
        examples.select("label", "text").mapInArrow(count, "label string, ngram long, number long")
        .groupBy("label", "ngram").agg(F.sum("number").alias("number"))
    )
    share = F.col("number") / F.sum("number").over(Window.partitionBy("label"))
    most = F.max("share").over(Window.partitionBy("ngram"))
    typical = (
        counts.withColumn("share", share).where(F.col("share") >= min_share)
        .withColumn("most", most).where("share * 10 >= most").select("label", "ngram").toPandas()
    )
    languages = sorted(typical["label"].unique())
    slots = np.zeros((-(-len(languages) // WORD), SLOTS), np.uint8 if len(languages) <= 8 else np.uint64)
    one = slots.dtype.type(1)
    ngrams = dict(iter(typical.groupby("label")["ngram"]))
    full = []
    for k, language in enumerate(languages):
        word, bit = slots[k // WORD], slots.dtype.type(k % WORD)
        for places in _places(ngrams[language].to_numpy(np.int64).view(np.uint64)):
            word[np.unique(places)] |= one << bit
        full.append(np.mean(word >> bit & one))
    return LanguageFilter(languages, slots, np.array(full) ** HASHES)


def identify(texts: list[str], model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """The language of every text and the share of its n-grams that the language has."""
    keys, firsts = letter_ngrams(texts)
    number = np.diff(firsts)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    first, *others = _places(keys)
    hits = []
    for start, word in zip(range(0, len(model.languages), WORD), model.slots, strict=True):
        masks = word[first]
        for places in others:
            masks &= word[places]
        one = masks.dtype.type(1)
        for bit in range(min(len(model.languages) - start, WORD)):
            hits.append(totals(masks >> masks.dtype.type(bit) & one, firsts))
    hits = np.stack(hits, axis=1)
    shares = (hits / np.maximum(number, 1)[:, None] - model.chance) / (1 - model.chance)
    best = shares.argmax(axis=1)
    found = [model.languages[k] if n else UNKNOWN for k, n in zip(best, number)]
    return found, np.where(number > 0, np.clip(shares.max(axis=1), 0, 1), 0.0)


def predict_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    Texts that are null or without a letter get ``und`` and score 0, and so do
    all if no language was learned. Every row gives one row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def begin() -> Callable[[pa.Array], dict]:
        def compute(texts: pa.Array) -> dict:
            found, score = identify(strings(texts), held.value)
            return {"lang_pred": found, "score": score}

        return compute

    return map_texts(docs, "lang_pred string, score double", begin)


def with_known_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language: at least ``MIN_SCORE`` of its n-grams are typical of it."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: lambda texts: identify(strings(texts), held.value)[1] >= MIN_SCORE)
