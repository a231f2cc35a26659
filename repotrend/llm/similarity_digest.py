"""Document fingerprints from improbable features, comparable for partial likeness.

Every run of 64 bytes is ranked by how unusual its entropy is for text. The
runs that are the most unusual one in many neighbourhoods become features.
Features go into a chain of Bloom filters of bounded filling, in text order.
Two fingerprints are compared by the bits their filters share, between what
chance gives and what is possible.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from repotrend.llm.arrow_text import SpanHash, map_texts, slices, strings, view

RUN = 64
NEIGHBOURHOOD = 64
#: Neighbourhoods of which a run has to be the most unusual one.
MIN_POPULARITY = 16
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
#: Short texts have few unusual runs. Runs of ``SHORT_RUN`` bytes are features too: all of them in texts up to this
#: size, and a share that falls with the square of the size in longer ones.
SHORT_TEXT = 256
SHORT_RUN = 8
FEATURES_PER_FILTER = 160
#: Bits of entropy that 64 bytes of running text usually have; runs below the least are mere repetition.
USUAL_ENTROPY = 4.1
LEAST_ENTROPY = 1.0
_SCALE = 1 << 10
_COUNT_TERMS = np.array([0, *(round(c * np.log2(c) * _SCALE) for c in range(1, RUN + 1))], np.int64)
_STEPS = np.diff(_COUNT_TERMS, prepend=0)


def _entropy(data: np.ndarray) -> np.ndarray:
    """Entropy of every run of ``RUN`` bytes, updated for the byte that leaves and the one that enters."""
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for shift in range(1, RUN):
        same = data[shift:] == data[:-shift]
        ahead[:-shift] += same
        behind[shift:] += same
    first = _COUNT_TERMS[np.bincount(data[:RUN], minlength=256)].sum()
    changes = _STEPS[behind[RUN:]] - _STEPS[ahead[:-RUN]]
    total = np.concatenate(([first], first + np.cumsum(changes)))
    return np.log2(RUN) - total / (_SCALE * RUN)


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the runs that are features; none reaches over the end of its text."""
    if len(data) < RUN:
        return np.zeros(0, np.int64)
    entropy = _entropy(data)
    unusual = np.minimum(np.abs(entropy - USUAL_ENTROPY) * 64, 511).astype(np.uint64)
    keys = (np.uint64(511) - unusual) << np.uint64(40) | np.arange(len(entropy), dtype=np.uint64)
    inside = np.ones(len(data) + 1, bool)
    for end in offsets[1:]:
        inside[max(end - RUN + 1, 0) : end] = False
    inside = inside[: len(keys)]
    keys[~inside | (entropy < LEAST_ENTROPY)] = np.uint64(1) << np.uint64(62)
    least = np.concatenate((keys, np.full(NEIGHBOURHOOD - 1, np.uint64(1) << np.uint64(62))))
    width = 1
    while width < NEIGHBOURHOOD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = least[inside & (least < np.uint64(1) << np.uint64(62))]
    popularity = np.bincount((least & np.uint64((1 << 40) - 1)).astype(np.int64), minlength=1)
    return np.flatnonzero(popularity >= MIN_POPULARITY)


def _repetitive(starts: np.ndarray, offsets: np.ndarray, hashed: SpanHash) -> np.ndarray:
    """Starts of the distinct short runs in stretches without a feature, which repeat one short unit."""
    borders = np.unique(np.concatenate((starts, offsets)))
    found = [np.zeros(0, np.int64)]
    for k in np.flatnonzero(np.diff(borders) >= SHORT_TEXT):
        runs = np.arange(borders[k], borders[k + 1] - SHORT_RUN + 1)
        found.append(runs[np.unique(hashed(runs, runs + SHORT_RUN), return_index=True)[1]])
    return np.concatenate(found)


def _short_runs(offsets: np.ndarray, hashed: SpanHash) -> np.ndarray:
    """Starts of the short runs whose hash is below a bound that falls as texts grow, so a longer text loses few of them."""
    sizes = np.diff(offsets)
    starts = np.arange(offsets[-1])
    inside = starts + SHORT_RUN <= np.repeat(offsets[1:], sizes)
    bounds = np.minimum((SHORT_TEXT / np.maximum(sizes, 1)) ** 2, 1) * (1 << 24)
    starts = starts[inside]
    mixed = hashed(starts, starts + SHORT_RUN) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return starts[mixed < np.repeat(bounds, sizes)[inside]]


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The chained filters of every text. A text without features of its own is one feature; an empty one has no filter."""
    data, offsets = view(texts)
    hashed = SpanHash(data)
    starts = _features(data, offsets)
    short = np.concatenate((_repetitive(starts, offsets, hashed), _short_runs(offsets, hashed)))
    runs = np.repeat([RUN, SHORT_RUN], [len(starts), len(short)])
    starts = np.concatenate((starts, short))
    order = np.argsort(starts, kind="stable")
    starts, runs = starts[order], runs[order]
    of = np.searchsorted(offsets, starts, "right") - 1
    bare = np.setdiff1d(np.flatnonzero(np.diff(offsets)), of)
    keys = np.concatenate((hashed(starts, starts + runs), hashed(offsets[bare], offsets[bare + 1])))
    of = np.concatenate((of, bare))
    order = np.argsort(of, kind="stable")
    keys, of = keys[order], of[order]
    number = np.bincount(of, minlength=len(texts))
    filters = -(-number // FEATURES_PER_FILTER)
    first_filter, first_feature = np.cumsum(filters) - filters, np.cumsum(number) - number
    place = first_filter[of] + (np.arange(len(of)) - first_feature[of]) // FEATURES_PER_FILTER
    bits = np.zeros(filters.sum() * FILTER_BITS, bool)
    for k in range(BITS_PER_FEATURE):
        bits[place * FILTER_BITS + (keys >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    held, size = np.packbits(bits).tobytes(), FILTER_BITS // 8
    return [held[a * size : (a + n) * size] for a, n in zip(first_filter.tolist(), filters.tolist(), strict=True)]


def likeness(one: bytes, other: bytes) -> float:
    """How much two fingerprints share, from 0 (no more than chance) to 1 (equal)."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(held, np.uint64).reshape(-1, FILTER_BITS // 64) for held in (one, other))
    set_a, set_b = (np.bitwise_count(held).sum(axis=1, dtype=np.int64) for held in (a, b))
    shared = np.stack([np.bitwise_count(b & row).sum(axis=1, dtype=np.int64) for row in a])
    chance = set_a[:, None] * set_b / FILTER_BITS
    most = np.minimum(set_a[:, None], set_b)
    scores = np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1)
    each_way = (scores.max(axis=1) @ set_a / set_a.sum(), scores.max(axis=0) @ set_b / set_b.sum())
    return float(min(sum(each_way) / 2, 1.0))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (base64 text) of every document's whole text; null counts as empty."""

    def begin() -> Callable[[pa.Array], dict]:
        return lambda texts: {"fingerprint": [b64encode(held).decode() for held in fingerprints(texts)]}

    return map_texts(docs, "fingerprint string", begin)


def compare_versions(rows: DataFrame, text: str, others: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """Fingerprint the column ``text`` and compare it with the texts in ``others`` of the same row.

    Returns ``keep``, ``fingerprint``, and for each other column its
    ``<name>_fingerprint`` and ``near_<name>`` (0 to 1). A text that recurs
    nearby, such as a neighbouring row's, is fingerprinted once. Null texts
    count as empty; every row gives one row.
    """
    fields = [rows.schema[name] for name in keep] + [T.StructField("fingerprint", T.StringType())]
    for name in others:
        fields += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"near_{name}", T.DoubleType())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 19):
            texts = {name: strings(batch.column(name)) for name in (text, *others)}
            different = list(dict.fromkeys(value for held in texts.values() for value in held))
            known = dict(zip(different, fingerprints(pa.array(different, pa.string())), strict=True))
            encoded = {value: b64encode(held).decode() for value, held in known.items()}
            columns = [batch.column(name) for name in keep] + [pa.array([encoded[value] for value in texts[text]], pa.string())]
            for name in others:
                pairs = zip(texts[text], texts[name], strict=True)
                columns.append(pa.array([encoded[value] for value in texts[name]], pa.string()))
                columns.append(pa.array([likeness(known[a], known[b]) for a, b in pairs], pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, [field.name for field in fields])

    return rows.select(*keep, text, *others).mapInArrow(compare, T.StructType(fields))


def likeness_of(one: str, other: str) -> float:
    """:func:`likeness` of two fingerprints in base64."""
    return likeness(b64decode(one), b64decode(other))
