"""Quality rules: text statistics, fixed limits, and a logistic regression over hashed n-grams.

The regression sees how often each hashed word and each hashed run of three
characters occurs in a text. It is trained on labelled documents, its scores
are turned into probabilities on examples it was not trained on, and documents
below a fixed probability are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.llm.arrow_text import SpanHash, map_texts, mixed, totals, view, words
from repotrend.llm.examples import labelled_examples

BUCKETS = 1 << 16
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.15
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5


class QualityModel(NamedTuple):
    """A weight for each hashed word, then for each hashed run of characters; a slope and an offset for the probability."""

    weights: np.ndarray
    slope: float
    offset: float


class Scan:
    """The words of a slice of texts, and what the statistics and the regression need of them."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = view(texts)
        self.starts, self.ends, self.firsts = words(self.data, self.offsets)
        self._hash = SpanHash(self.data)
        self.words = self._hash(self.starts, self.ends)
        self.text_of_word = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

    def statistics(self) -> dict:
        data, offsets = self.data, self.offsets
        characters = (data & 0xC0) != 0x80
        white = np.isin(data, [9, 10, 11, 12, 13, 32])
        return {
            "n_words": np.diff(self.firsts),
            "word_chars": totals(characters & ~white, offsets),
            "n_symbols": totals(SYMBOLS[data], offsets),
            "n_dup_lines": self._repeated_lines(),
            "n_repeat_words": self._repeated_words(),
        }

    def _repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        texts = len(self.offsets) - 1
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate((self.offsets[:-1], breaks + 1)))
        ends = np.sort(np.concatenate((breaks, self.offsets[1:])))
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[worded], ends[worded]
        of = np.searchsorted(self.offsets, starts, "right") - 1
        _, first = np.unique(mixed(self._hash(starts, ends) + mixed(of.astype(np.uint64))), return_index=True)
        return np.bincount(of, minlength=texts) - np.bincount(of[first], minlength=texts)

    def _repeated_words(self) -> np.ndarray:
        """Words in runs of five that occur again in their text."""
        texts, count = len(self.offsets) - 1, max(len(self.words) - REPEAT_WINDOW + 1, 0)
        runs = np.zeros(count, np.uint64)
        for k in range(REPEAT_WINDOW):
            runs = mixed(runs + self.words[k : k + count])
        of = self.text_of_word
        inside = np.flatnonzero(of[:count] == of[REPEAT_WINDOW - 1 :]) if count else np.zeros(0, np.int64)
        keys = mixed(runs[inside] + mixed(of[inside].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = inside[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(keys) else inside
        change = np.zeros(len(self.words) + 1, np.int64)
        change[again] += 1
        np.subtract.at(change, again + REPEAT_WINDOW, 1)
        return np.bincount(of[np.cumsum(change)[:-1] > 0], minlength=texts)

    def features(self) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Buckets of all words and of all runs of three characters, with each text's first one."""
        data, offsets = self.data.astype(np.uint64), self.offsets
        begins = np.flatnonzero((self.data & 0xC0) != 0x80)
        stops = np.concatenate((begins[3:], [len(data)])) if len(begins) > 2 else begins[:0]
        begins_of_runs = begins[: len(stops)]
        limit = offsets[np.searchsorted(offsets, begins_of_runs, "right")] if len(stops) else stops
        whole = stops <= limit
        runs = self._hash(begins_of_runs[whole], stops[whole])
        size = np.uint64(BUCKETS - 1)
        return (
            ((self.words & size).astype(np.int64), self.firsts),
            ((runs & size).astype(np.int64) + BUCKETS, np.searchsorted(begins_of_runs[whole], offsets)),
        )


def _margins(scan: Scan, weights: np.ndarray) -> np.ndarray:
    """The mean weight of a text's words plus that of its runs of characters."""
    total = np.zeros(len(scan.offsets) - 1)
    for buckets, firsts in scan.features():
        running = np.concatenate(([0.0], np.cumsum(weights[buckets])))
        total += (running[firsts[1:]] - running[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)
    return total


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Train on at most ``per_label`` documents of each ``quality`` (0 or 1) in ``labels``.

    Without examples of both kinds every document gets probability 1.
    """
    examples = labelled_examples(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label)

    def begin() -> Callable[[pa.Array], dict]:
        def compute(texts: pa.Array) -> dict:
            held: list[dict[int, float]] = [{} for _ in range(len(texts))]
            for buckets, firsts in Scan(texts).features():
                for k, own in enumerate(held):
                    found, number = np.unique(buckets[firsts[k] : firsts[k + 1]], return_counts=True)
                    own |= zip(found.tolist(), (number / max(number.sum(), 1)).tolist(), strict=True)
            return {"buckets": [list(own) for own in held], "shares": [list(own.values()) for own in held]}

        return compute

    made = map_texts(examples, "buckets array<int>, shares array<float>", begin, keep=("doc_id", "label"))
    rows = made.toPandas().sort_values("doc_id")
    if rows["label"].nunique() < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 0.0, 50.0)
    good = rows["label"].to_numpy(float)
    held_out = np.arange(len(rows)) % 5 == 0
    sizes = rows["buckets"].map(len).to_numpy()
    of = np.repeat(np.arange(len(rows)), sizes)
    buckets = np.concatenate(rows["buckets"].to_list()).astype(np.int64)
    shares = np.concatenate(rows["shares"].to_list()).astype(float)
    weights = _train(of, buckets, shares, good, ~held_out)
    margins = np.bincount(of, shares * weights[buckets], len(rows))
    slope, offset = calibrated(margins[held_out], good[held_out])
    return QualityModel(weights, slope, offset)


def _train(of: np.ndarray, buckets: np.ndarray, shares: np.ndarray, good: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Logistic regression by gradient steps that are scaled for each weight (AdaGrad), both labels counting alike."""
    weight = np.where(good == 1, 0.5 / max((good * used).sum(), 1), 0.5 / max(((1 - good) * used).sum(), 1)) * used
    weights, squares = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-12)
    for _ in range(60):
        margins = np.bincount(of, shares * weights[buckets], len(good))
        error = weight * (1 / (1 + np.exp(-margins)) - good)
        slope = np.bincount(buckets, shares * error[of], 2 * BUCKETS)
        squares += slope**2
        weights -= slope / np.sqrt(squares)
    return weights


def calibrated(
    margins: np.ndarray, positive: np.ndarray, weight: np.ndarray | None = None, steps: int = 50
) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities, by Newton's method.

    A slight pull towards zero keeps them finite where margins separate the labels.
    """
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    weight = np.ones_like(margins) if weight is None else weight
    found = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weight * (chance - positive)) + 1e-3 * found
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found -= step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return float(found[0]), float(found[1])


def apply_rules(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Statistics of every document's whole text, and whether it is ``kept``.

    ``base_failed`` marks texts with fewer than ten words, or with over a fifth
    of their words in repeated runs of five. Others are kept if the model gives
    them a ``probability`` of at least ``MIN_PROBABILITY``. A null text has no
    words; every row gives one row.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def begin() -> Callable[[pa.Array], dict]:
        weights, slope, offset = held.value

        def compute(texts: pa.Array) -> dict:
            scan = Scan(texts)
            made = scan.statistics()
            chance = 1 / (1 + np.exp(-np.clip(slope * _margins(scan, weights) + offset, -30, 30)))
            failed = (made["n_words"] < MIN_WORDS) | (100 * made["n_repeat_words"] > MAX_REPEATED_PERCENT * made["n_words"])
            return made | {"base_failed": failed, "kept": ~failed & (chance >= MIN_PROBABILITY), "probability": chance}

        return compute

    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, columns + ", base_failed boolean, kept boolean, probability double", begin)
