"""Keyed merges: the raw repository upsert and the star-history snapshot merge.

Parquet has no ``MERGE INTO``; both merges are expressed as joins and a keyed
pick over the parts of the table that the batch touches, and the table layer (``sources.tables``) writes the result so that a
half-finished run never replaces live data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit
from repotrend.sources.tables import BUCKET, BUCKETS, read_buckets, with_bucket, write_parts

HISTORY_KEY = ("repo_id", "snapshot_date")


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("extracted_at", "search_query"),
) -> DataFrame:
    """Whole-row merge of ``updates`` into ``target``: one row per key survives.

    Among the target row and all update rows of a key, the greatest ``order``
    wins and an update beats the target on an exact tie, so replays and batches
    arriving out of order converge on the same table.  The winner is copied
    whole.  Target rows whose key the batch does not touch pass through a
    left-anti join; when the batch's keys are small, adaptive execution
    broadcasts them and the target is never shuffled.
    """
    keys = list(keys)
    cols = target.columns
    updates = updates.select(*cols)
    touched = updates.select(*keys).distinct()
    untouched = target.join(touched, keys, "left_anti")
    contenders = (
        target.join(touched, keys, "left_semi")
        .withColumn("_from_batch", F.lit(0))
        .unionByName(updates.withColumn("_from_batch", F.lit(1)))
    )
    others = [c for c in cols if c not in keys]
    picked = contenders.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order, "_from_batch")).alias("_w")
    )
    merged = picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others]).select(*cols)
    return untouched.unionByName(merged)


def upsert_into(root: str, updates: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``updates`` by ``id`` into the bucketed table at ``root`` as ``upsert_by_key`` does; returns the new table.

    Only buckets that hold an id of ``updates`` are read and written anew. Their
    numbers reach the driver, so that no other bucket's files are opened.
    """
    spark = updates.sparkSession
    touched = [r[0] for r in with_bucket(updates.select("id"), "id", buckets).select(BUCKET).distinct().collect()]
    current = read_buckets(spark, root, buckets=buckets)
    if current is None:
        raise FileNotFoundError(f"no table under {root}")
    if touched:
        held = current.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        write_parts(with_bucket(upsert_by_key(held, updates), "id", buckets), root, BUCKET)
        current = read_buckets(spark, root, buckets=buckets)
    return current.drop(BUCKET)


def merge_snapshots(
    history: DataFrame,
    batch: DataFrame,
    as_of: dt.date,
    keep: Sequence[str] = ("full_name",),
    keys: Sequence[str] = HISTORY_KEY,
) -> DataFrame:
    """Merge one day's snapshot batch (all rows dated ``as_of``) into the history.

    Rows of other days pass through untouched.  On ``as_of``, history rows that
    match a batch key take the batch's values except the ``keep`` columns (the
    day's first name survives a rename), and unmatched batch rows are inserted;
    nothing is deleted.  Merging the same batch again gives the same rows.
    """
    keys = list(keys)
    cols = history.columns
    same_day = F.col("snapshot_date").eqNullSafe(date_lit(as_of))
    other_days = history.filter(~same_day)
    return other_days.unionByName(merge_day(history.filter(same_day), batch, keep, keys).select(*cols))


def merge_day(
    day_rows: DataFrame, batch: DataFrame, keep: Sequence[str] = ("full_name",), keys: Sequence[str] = HISTORY_KEY,
) -> DataFrame:
    """The merged rows of one day: updated history rows plus inserted batch rows."""
    keys = list(keys)
    cols = day_rows.columns
    batch = batch.select(*cols)
    batch_keys = batch.select(*keys).distinct()
    unmatched = day_rows.join(batch_keys, keys, "left_anti")
    updated = day_rows.alias("h").join(batch.alias("b"), keys, "inner").select(
        *[F.col(k) for k in keys],
        *[F.col(f"h.{c}" if c in keep else f"b.{c}").alias(c) for c in cols if c not in keys],
    ).select(*cols)
    inserted = batch.join(day_rows.select(*keys).distinct(), keys, "left_anti")
    return unmatched.unionByName(updated).unionByName(inserted)
