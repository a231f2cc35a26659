"""Gap-free positions (``row_number``) that scale past one partition.

``row_number().over(Window.orderBy(...))`` with no partition moves every row to
a single task.  ``ordered_position`` gives the same numbers with the work spread
over many tasks:

1. range-partition the rows on the whole sort key (group columns first) and sort
   inside each partition, so partition ``p`` holds a contiguous slice of the order;
2. number the rows inside each partition (``monotonically_increasing_id`` carries
   the partition index in its upper bits and the row index in the lower 33);
3. count rows per (partition, group) -- a table of at most ``buckets x groups``
   rows -- and turn the counts into running offsets;
4. broadcast those offsets back and add them.

The sort key must be a total order (end it with a unique key such as ``repo_id``).
The numbered rows are written once with a reliable ``checkpoint()`` to the
session's shared checkpoint folder while the plan is being built: both the
counting pass and the final join read that copy, so the numbering cannot change
if an executor is lost and a partition recomputed.  Range partitioning first
samples the sort keys, which runs the input plan once more; pass ids and sort
keys only, and join wide columns afterwards.  The explicit partition count
keeps adaptive execution from merging range partitions.  Group columns are
meant for a few groups (categories); the broadcast table grows with
``buckets x groups``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrend.sources.tables import ensure_checkpoint_dir

_ROW_BITS = 33


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_position(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``group_cols`` in ``order``.

    Equal to ``row_number().over(Window.partitionBy(*group_cols).orderBy(*order))``
    when ``order`` is total, but never routes a whole group through one task.
    """
    groups = [F.col(g) for g in group_cols]
    key = [g.asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(_buckets(df, buckets), *key).sortWithinPartitions(*key)
    rid = F.monotonically_increasing_id()
    ensure_checkpoint_dir(df.sparkSession)
    tagged = ranged.withColumns({
        "_part": F.shiftright(rid, _ROW_BITS),
        "_seq": rid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    }).checkpoint(eager=True)
    counts = tagged.groupBy("_part", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior")
    )
    # Group values may be NULL, so they match null-safely.
    joined = tagged.alias("t").join(
        F.broadcast(offsets).alias("o"),
        on=[F.col("t._part") == F.col("o._part")]
        + [F.col(f"t.{g}").eqNullSafe(F.col(f"o.{g}")) for g in group_cols],
        how="inner",
    ).select("t.*", "o._first", "o._prior")
    position = (F.col("_prior") + F.col("_seq") - F.col("_first") + 1).cast("long")
    return joined.withColumn(out, position).drop("_part", "_seq", "_first", "_prior")


def rank_in_category(metrics: DataFrame, buckets: int | None = None) -> DataFrame:
    """Position within ``ai_category`` by stars descending (NULLs last), ties by ``repo_id``."""
    return ordered_position(
        metrics,
        [F.col("stars_count").desc_nulls_last(), F.col("repo_id").asc()],
        "rank_in_category",
        group_cols=("ai_category",),
        buckets=buckets,
    )


def rank_by_velocity(trending: DataFrame, buckets: int | None = None) -> DataFrame:
    """Global position by one-day gain descending (NULLs last), ties by ``repo_id``."""
    return ordered_position(
        trending,
        [F.col("stars_gained_1d").desc_nulls_last(), F.col("repo_id").asc()],
        "rank_by_velocity",
        buckets=buckets,
    )


def rank_by_weekly_growth(trending: DataFrame, buckets: int | None = None) -> DataFrame:
    """Global position by seven-day gain descending (NULLs last), ties by ``repo_id``."""
    return ordered_position(
        trending,
        [F.col("stars_gained_7d").desc_nulls_last(), F.col("repo_id").asc()],
        "rank_by_weekly_growth",
        buckets=buckets,
    )
