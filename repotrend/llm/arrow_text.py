"""Byte-level views of Arrow text columns, for scans that are vectorised over many documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Text bytes handled at once: small enough for the processor's caches and for bounded memory.
SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def map_texts(
    docs: DataFrame,
    schema: str,
    begin: Callable[[], Callable[[pa.Array], dict]],
    column: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """``keep`` and new columns (DDL ``schema``) computed from ``column``, a slice of about ``limit`` bytes at a time.

    ``begin`` runs once in each task and returns the function that turns a
    slice of texts into its new columns by name.
    """
    added = T.StructType.fromDDL(schema)
    fields = [docs.schema[name] for name in keep] + list(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = begin()
        for batch in slices(batches, column, limit):
            made = compute(batch.column(column))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + [pa.array(made[f.name], to_arrow_type(f.dataType)) for f in added],
                [f.name for f in fields],
            )

    return docs.select(*dict.fromkeys((*keep, column))).mapInArrow(run, T.StructType(fields))


def filter_texts(docs: DataFrame, begin: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, for whose ``text`` a function gives True.

    ``begin`` runs once in each task and returns that function, which judges a
    slice of texts at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = begin()
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(judge(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def strings(column: pa.Array) -> list[str]:
    """The texts, null as empty."""
    return _strings(column).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _strings(column: pa.Array) -> pa.Array:
    return column.fill_null("") if column.null_count else column


def lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of every text; null counts as empty."""
    return np.diff(view(column)[1])


def view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offset of each text in it; null counts as empty."""
    column = _strings(column)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each text."""
    running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return running[offsets[1:]] - running[offsets[:-1]]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (bytes other than space and 9 to 13), and each text's first word."""
    white = WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([True], white))[:-1] | cut[:-1] if len(data) else white
    after = np.concatenate((white[1:], [True])) | cut[1:] if len(data) else white
    starts = np.flatnonzero(~white & before)
    ends = np.flatnonzero(~white & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class SpanHash:
    """64-bit hashes of any spans of a byte array, from one running sum of powers."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(SpanHash._powers) < size:
            grown = max(size, SLICE_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                factors = np.full(grown, base, np.uint64)
                factors[0] = 1
                setattr(SpanHash, name, np.cumprod(factors, dtype=np.uint64))
        scaled = (data.astype(np.uint64) + np.uint64(1)) * SpanHash._powers[: len(data)]
        self._running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scaled, dtype=np.uint64)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._running[ends] - self._running[starts]) * SpanHash._inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
