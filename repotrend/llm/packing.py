"""Best-fit packing of tokenised documents into sequences of a fixed window.

Best-fit needs only how many pieces there are of each length. The plan is made
from that histogram, which has at most one row per length, and says which
ranks within a length go to which places. Pieces then take their places by
joining on their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrend.llm.arrow_text import slices as text_slices
from repotrend.llm.arrow_text import strings
from repotrend.llm.scratch import written
from repotrend.llm.word_tokens import shared_tokenizer

WINDOW = 4096
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of at most ``window``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. Only documents
    longer than the window are cut. ``ids`` are packed little-endian 32-bit
    ids. A null text counts as empty and gives the end id alone; other columns
    are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(definition.value)
        end, step = end_id.to_bytes(4, "little"), 4 * window
        for batch in text_slices(batches, "text", 4 << 20):
            rows: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), strings(batch.column("text")), strict=True):
                ids = encoder.encode(text) + end
                rows += ((doc, at // step, at // 4, len(part := ids[at : at + step]) // 4, part) for at in range(0, len(ids), step))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def plan_best_fit(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (length to number of pieces).

    Returns runs ``(length, first_rank, last_rank, first_sequence, each,
    offset)``: the ranks from first to last of that length fill sequences from
    ``first_sequence`` on, ``each`` in one, from ``offset`` on.
    """
    plan, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens to runs of sequences
    spaces: list[int] = []

    def keep(space: int, first: int, number: int) -> None:
        if space and number:
            if not room[space]:
                insort(spaces, space)
            room[space].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, number = room[space].pop()
                if not room[space]:
                    spaces.pop(at)
            else:
                space, first = window, opened
                number = -(-left // (window // length))
                opened += number
            each = space // length
            full = min(number, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, first, each, window - space))
                keep(space - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number and left:  # the last pieces of this length share one sequence
                plan.append((length, rank, rank + left - 1, first + full, left, window - space))
                keep(space - left * length, first + full, 1)
                full, left = full + 1, 0
            keep(space, first + full, number - full)
    return plan


def place_pieces(pieces: DataFrame, window: int = WINDOW, slices: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with ``doc_id``, ``piece`` and ``length``.

    ``slices`` is the number of tasks that rank the pieces of one length, so a
    very common length doesn't end up in a single task. The two tables that
    are broadcast have a size that depends on ``window`` and ``slices`` only.
    """
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64(*pieces.columns), F.lit(slices)))
    held = sliced.groupBy("length", "slice").agg(F.count("*").alias("pieces"))
    order = Window.partitionBy("length").orderBy("slice")
    before = held.select("length", "slice", (F.sum("pieces").over(order) - F.col("pieces")).alias("before"))
    counts = {r["length"]: r["pieces"] for r in held.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_best_fit(counts, window),
        "length long, first_rank long, last_rank long, first_sequence long, each long, first_offset long",
    )
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    ranked = (
        sliced.withColumn("within", within)
        .join(F.broadcast(before), ["length", "slice"])
        .withColumn("rank", F.col("before") + F.col("within") - 1)
    )
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "planned")),
        (F.col("length") == F.col("planned")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(place / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + place % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` in token sequences of at most ``window``; one row per piece.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``,
    and with ``with_ids`` the piece's ``ids`` before ``ids_crc32``. Every row is
    packed, repeated and null ids included; an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer, window).withColumn("ids_crc32", F.crc32("ids"))
    return place_pieces(written(pieces if with_ids else pieces.drop("ids"), "packing-pieces"), window)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves: ``sequence_id``, its ``ids`` and the ``doc_ids`` of its pieces, in order.

    ``packed`` comes from :func:`pack_documents` with ids. No sequence has more
    pieces than the window has tokens, so each is put together in one place.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    return packed.groupBy("sequence_id").agg(parts).select(
        "sequence_id", F.array_join(F.transform("parts.ids", F.hex), "").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    ).withColumn("ids", F.unhex("ids"))
