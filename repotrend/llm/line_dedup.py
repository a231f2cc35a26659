"""Lines that several documents share, kept once: an index that documents can be added to and removed from.

The index holds three tables. ``references`` has a row for every long line of
every document, by the 128-bit hash of its key. ``filters`` are cuckoo filters,
one for each shard of the keys, of all lines some document holds: a line that
goes into its filter for the first time is new, so most lines never need a
look-up. ``repeats`` are the lines that were in their filter already; only for
these are the documents that hold them counted exactly. Filters find all
repeated lines and a few others, which the counts sort out.

When documents are removed, lines that no document holds any more leave the
filters, and the counts fall; so a removal undoes an addition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.llm.arrow_text import slices, strings
from repotrend.llm.cuckoo import CuckooFilter
from repotrend.llm.scratch import written

MIN_CHARS = 10
#: Lines in one filter when the index is begun.
SHARD_LINES = 40_000
_SPACE = " \t\n\v\f\r"
_KEY = "high long, low long"
#: What a row on its way to a filter is; rows of a shard come in this order.
_FILTER, _STAYS, _GOES, _COMES, _COMES_AGAIN = range(5)


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    filters: DataFrame
    repeats: DataFrame
    shards: int


def _digests(text: str) -> list[bytes]:
    """The hash of every line's key, empty for lines that are too short to count.

    A key is the line without white space at its ends, with A to Z in lower case.
    """
    from xxhash import xxh3_128_digest

    keys = [line.strip(_SPACE) for line in text.split("\n")]
    return [xxh3_128_digest(key.encode("utf-8", "replace").lower()) if len(key) >= MIN_CHARS else b"" for key in keys]


def line_references(docs: DataFrame) -> DataFrame:
    """``doc_id, high, low``: one row for each distinct long line of each document that has an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [set(_digests(text)) - {b""} for text in strings(batch.column("text"))]
            keys = np.frombuffer(b"".join(b"".join(lines) for lines in found), np.int64).reshape(-1, 2)
            owner = np.repeat(np.arange(len(found)), [len(lines) for lines in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc_id", "high", "low"]
            )

    held = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return held.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_KEY}")


def add_documents(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index with ``docs`` (``doc_id``, ``text``) added; begins a new one without ``index``.

    Documents without an id or a text add nothing. Rows that share an id are one document.
    """
    added = written(line_references(docs), "line-references")
    shards = index.shards if index else 1 + added.count() // SHARD_LINES
    comes = _routed(added.mapInArrow(_combined, f"{_KEY}, again boolean"), shards, _COMES)
    found = _through_filters(comes, index)
    repeats = found.where("filter is null").select("high", "low")
    return LineIndex(
        added if index is None else index.references.unionByName(added),
        found.where("filter is not null").select("shard", "filter"),
        repeats if index is None else index.repeats.unionByName(repeats),
        shards,
    )


def remove_documents(ids: DataFrame, index: LineIndex) -> LineIndex:
    """The index without the documents whose ids are in ``ids.doc_id``; unknown ids change nothing."""
    ids = ids.select("doc_id").distinct()
    staying = written(index.references.join(ids, "doc_id", "left_anti"), "line-references")
    gone = _routed(index.references.join(ids, "doc_id", "left_semi").select("high", "low").distinct(), index.shards, _GOES)
    alike = _routed(staying.select("high", "low"), index.shards, _STAYS).join(gone.select("shard", "mark").distinct(), ["shard", "mark"], "left_semi")
    found = _through_filters(gone.unionByName(alike.distinct()), index)
    return LineIndex(staying, found.select("shard", "filter"), index.repeats, index.shards)


def shared_lines(index: LineIndex) -> DataFrame:
    """``high, low, documents, first_id`` of every line that at least two documents hold, counted exactly."""
    return _shared(_candidates(index))


def without_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``doc_id``, ``text`` without lines that a document with a smaller id holds, ``n_lines`` before and ``n_dropped``.

    Lines of fewer than ``MIN_CHARS`` characters stay. A null text counts as
    empty, which is one line. A document without an id keeps all its lines.
    ``index`` holds other documents too if it is given, else ``docs`` alone.
    """
    candidates = written(_candidates(index or add_documents(docs)), "line-candidates")
    # Written first, so that the join is free to split a line that very many documents hold.
    lost = candidates.join(written(_shared(candidates), "lines-shared"), ["high", "low"]).where("doc_id > first_id")
    keys = lost.select("doc_id", F.struct("high", "low").alias("key")).groupBy("doc_id").agg(F.collect_set("key").alias("lost"))
    rows = docs.select("doc_id", "text").join(keys, "doc_id", "left")
    return rows.mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_lines long, n_dropped long")


def dedup_digests(docs: DataFrame) -> DataFrame:
    """Line counts of every document and a checksum of the text that is left of it."""
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _candidates(index: LineIndex) -> DataFrame:
    return index.references.join(index.repeats, ["high", "low"], "left_semi")


def _shared(references: DataFrame) -> DataFrame:
    counts = references.groupBy("high", "low").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return counts.where("first_id < last_id").drop("last_id")


def _combined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct lines, so that a line of very many documents travels rarely."""
    for batch in batches:
        rows = batch.select(["high", "low"])
        found = pa.Table.from_batches([rows]).group_by(["high", "low"]).aggregate([([], "count_all")])
        again = pa.compute.greater(found.column("count_all"), 1)
        yield from found.select(["high", "low"]).append_column("again", again).to_batches()


def _routed(lines: DataFrame, shards: int, kind: int) -> DataFrame:
    """Lines with their filter's shard and their mark in it; a line found twice already is passed on as such."""
    kinds = F.lit(kind) if "again" not in lines.columns else F.when(F.col("again"), _COMES_AGAIN).otherwise(kind)
    return lines.select(
        F.pmod(F.shiftright("low", 16), F.lit(shards)).alias("shard"), kinds.alias("kind"),
        (F.pmod("low", F.lit(65535)) + 1).cast("int").alias("mark"), "high", "low", F.lit(None).cast("binary").alias("filter"),
    )


def _through_filters(lines: DataFrame, index: LineIndex | None) -> DataFrame:
    """Lines put into or taken out of the filters of their shards: the new filters, and the lines that were there already."""
    if index is not None:
        none = [F.lit(0).cast(kind).alias(name) for name, kind in (("mark", "int"), ("high", "long"), ("low", "long"))]
        lines = lines.unionByName(index.filters.select("shard", F.lit(_FILTER).alias("kind"), *none, "filter"))
    ordered = lines.repartition("shard").sortWithinPartitions("shard", "kind")
    return written(ordered.mapInArrow(_filtered, f"shard long, {_KEY}, filter binary"), "line-filters")


def _filtered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the rows of each shard, which follow each other, through its filter."""
    shard, current, staying = None, CuckooFilter(), []
    for batch in batches:
        shards, kinds, marks, high, low = (batch.column(k).to_numpy() for k in range(5))
        for part in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1):
            if len(part) and shards[part[0]] != shard:
                if shard is not None:
                    yield _filter_row(shard, current)
                shard, current, staying = int(shards[part[0]]), CuckooFilter(), []
            kind = kinds[part]
            stays, goes, comes = part[kind == _STAYS], part[kind == _GOES], part[kind >= _COMES]
            for k in part[kind == _FILTER].tolist():
                current = CuckooFilter(batch.column(5)[k].as_py())
            staying.append((marks[stays], high[stays]))
            if len(goes):
                current.remove(marks[goes], high[goes], tuple(map(np.concatenate, zip(*staying, strict=True))))
            if len(comes):
                seen = comes[current.add(marks[comes], high[comes]) | (kinds[comes] == _COMES_AGAIN)]
                yield _rows(shards[seen], high[seen], low[seen], [None] * len(seen))
    if shard is not None:
        yield _filter_row(shard, current)


def _filter_row(shard: int, current: CuckooFilter) -> pa.RecordBatch:
    return _rows([shard], [0], [0], [current.to_bytes()])


def _rows(shard, high, low, held) -> pa.RecordBatch:
    arrays = [pa.array(column, pa.int64()) for column in (shard, high, low)]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(held, pa.binary())], ["shard", "high", "low", "filter"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, sizes, dropped = strings(batch.column("text")), [], []
        lost = batch.column("lost")
        for k, text in enumerate(texts):
            sizes.append(text.count("\n") + 1)
            dropped.append(0)
            if lost[k].is_valid:
                keys = {np.array([key["high"], key["low"]], np.int64).tobytes() for key in lost[k].as_py()}
                kept = [line for line, digest in zip(text.split("\n"), _digests(text), strict=True) if digest not in keys]
                texts[k], dropped[k] = "\n".join(kept), sizes[k] - len(kept)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )
