"""Size-balanced shards of a corpus: a minimax contiguous partition over ordered, atomic groups of texts.

Equal texts always share a shard. Texts are ordered by a hash and gathered into
at most ``CELLS`` cells; the cells are the atomic groups that are never cut, so
the plan is made from a table whose size doesn't depend on the corpus. The
smallest shard capacity that fits all cells in the wanted number of shards is
found by binary search, with a greedy pass as the check.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrend.llm.scratch import written

CELL_BITS = 16
CELLS = 1 << CELL_BITS


def _shards_needed(ends: list[int], start: int, capacity: int) -> int:
    """Shards that a greedy fill needs for the groups from ``start`` on; ``ends`` are running totals."""
    needed = 0
    while start < len(ends) - 1:
        start = bisect_right(ends, ends[start] + capacity) - 1
        needed += 1
    return needed


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which the ordered groups fit in ``shards`` contiguous shards."""
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _shards_needed(ends, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of every shard after the first one.

    No shard exceeds the smallest feasible capacity. Within it, each shard
    closes near an even share of what is left, as long as the rest still fits,
    so one oversized group doesn't leave the last shards empty.
    """
    ends, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        fullest = bisect_right(ends, ends[start] + capacity) - 1
        share = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        even = bisect_right(ends, share) - 1
        if even < fullest and ends[even + 1] - share < share - ends[even]:
            even += 1
        even = min(max(even, min(start + 1, fullest)), fullest)
        start = even if _shards_needed(ends, even, capacity) <= left else fullest
        cuts.append(start)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int = 16, slices: int = 64) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot``, the row's gapless place in its shard. A null text
    counts as empty; null and repeated ids keep one row each; an empty table
    gives an empty result. Other columns are ignored. ``slices`` is the number
    of tasks that number one shard's rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
        ),
        "shard-rows",
    )
    cells = sorted((r["cell"], r["size"]) for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect())
    cuts = minimax_cuts([size for _, size in cells], shards)
    firsts = [cells[cut][0] if cut < len(cells) else CELLS for cut in cuts]
    placed = rows.withColumn("shard", _count_reached(F.col("cell"), firsts)).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices))
    )
    order = Window.partitionBy("shard").orderBy("slice")
    before = (
        placed.groupBy("shard", "slice").agg(F.count("*").alias("rows"))
        .select("shard", "slice", (F.sum("rows").over(order) - F.col("rows")).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("within", within).join(F.broadcast(before), ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")
    )


def _count_reached(value: Column, limits: list[int]) -> Column:
    """How many of the ascending ``limits`` are at most ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<int>"), lambda limit: limit <= value))
