"""Daily star history and the as-of lookups that turn it into growth.

Two as-of rules drive the growth numbers:

* backward: the latest snapshot in ``[as_of - 3, as_of - 1]`` gives the one-day
  gain (``previous_snapshot``, ``daily_snapshot``);
* nearest: the snapshot closest to ``as_of - h`` within two days either way, the
  later one on a tie, gives the ``h``-day gain (``nearest_snapshot``).

Neither needs a join.  Each lookup is a conditional ``max_by`` in one
``groupBy(repo_id)`` over a date-bounded scan: Spark pushes the date range into
the Parquet reader (and prunes partitions of a date-partitioned history), runs
the aggregate partially before the shuffle, and moves one small row per
repository.  A repository with a third of all rows costs no more than others.

When several snapshots share a (repository, day) the one with the latest
``extracted_at``, then the larger ``stars_count``, stands for that day; the
ordering structs below put those fields right after the date so one ``max_by``
finds the right day and the right row within it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit, ntz, ratio_rounded
from repotrend.functions.schemas import HISTORY_COLUMNS

LOOKBACK_DAYS = 3
HORIZONS = (7, 30)
TOLERANCE_DAYS = 2

BACKFILL_COLUMNS = (
    "repo_id", "full_name", "stars_count", "snapshot_date", "extracted_at", "previous_stars",
    "previous_date", "days_since_last_snapshot", "stars_gained_1d",
)


def _days(days: int, as_of: dt.date) -> Column:
    return date_lit(as_of - dt.timedelta(days=days))


def _counted(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshots with a star count inside ``[first, last]``; the bounds reach the scan."""
    return history.filter(
        F.col("stars_count").isNotNull()
        & (F.col("snapshot_date") >= date_lit(first))
        & (F.col("snapshot_date") <= date_lit(last))
    )


def _within_day() -> list[Column]:
    """Tie-break inside one day: latest extraction, then the larger count, then the name."""
    return [F.col("extracted_at"), F.col("stars_count"), F.col("full_name")]


def _latest_between(first: Column, last: Column) -> Column:
    """The day's row with the latest date in ``[first, last]`` as ``struct(stars, date)``."""
    d = F.col("snapshot_date")
    order = F.when((d >= first) & (d <= last), F.struct(d, *_within_day()))
    return F.max_by(F.struct(F.col("stars_count").alias("stars"), d.alias("date")), order)


def _nearest_to(target: dt.date, tolerance: int) -> Column:
    """The row nearest to ``target`` within ``tolerance`` days, later date on a tie."""
    d = F.col("snapshot_date")
    distance = F.abs(F.datediff(d, date_lit(target)))
    order = F.when(distance <= tolerance, F.struct(-distance, d, *_within_day()))
    return F.max_by(F.struct(F.col("stars_count").alias("stars"), d.alias("date")), order)


def previous_snapshot(history: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each repository's latest snapshot in ``[as_of - lookback_days, as_of - 1]``."""
    rows = _counted(history, as_of - dt.timedelta(days=lookback_days), as_of - dt.timedelta(days=1))
    picked = rows.groupBy("repo_id").agg(
        _latest_between(_days(lookback_days, as_of), _days(1, as_of)).alias("p")
    )
    return picked.select(
        "repo_id",
        F.col("p.stars").alias("previous_stars"),
        F.col("p.date").alias("previous_date"),
    )


def daily_snapshot(
    metrics: DataFrame, history: DataFrame, as_of: dt.date, now: dt.datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Today's snapshot of every current repository, with the gap and the one-day gain.

    The baseline is strictly before ``as_of``, so rerunning the same day compares
    against the same snapshot.  The gain is a plain difference, not per day.
    """
    prev = previous_snapshot(history, as_of, lookback_days)
    today = metrics.select("repo_id", "full_name", "stars_count", "extracted_at")
    joined = today.join(prev, "repo_id", "left")
    return joined.select(
        "repo_id",
        "full_name",
        "stars_count",
        date_lit(as_of).alias("snapshot_date"),
        ntz(now).alias("snapshot_time"),
        "extracted_at",
        "previous_stars",
        "previous_date",
        F.datediff(date_lit(as_of), F.col("previous_date")).cast("long").alias("days_since_last_snapshot"),
        (F.col("stars_count") - F.col("previous_stars")).alias("stars_gained_1d"),
    )


def nearest_snapshot(
    history: DataFrame, as_of: dt.date, horizons=HORIZONS, tolerance_days: int = TOLERANCE_DAYS,
) -> DataFrame:
    """Per repository and horizon, the snapshot nearest to ``as_of - h`` (long form)."""
    first = as_of - dt.timedelta(days=max(horizons) + tolerance_days)
    last = as_of - dt.timedelta(days=min(horizons) - tolerance_days)
    rows = _counted(history, first, last)
    picked = rows.groupBy("repo_id").agg(
        *[_nearest_to(as_of - dt.timedelta(days=h), tolerance_days).alias(f"h{h}") for h in horizons]
    )
    long_form = picked.select(
        "repo_id",
        F.explode(F.array(*[
            F.struct(F.lit(h).cast("long").alias("horizon_days"), F.col(f"h{h}").alias("b")) for h in horizons
        ])).alias("x"),
    )
    return long_form.filter(F.col("x.b").isNotNull()).select(
        "repo_id",
        F.col("x.horizon_days").alias("horizon_days"),
        F.col("x.b.date").alias("baseline_date"),
        F.col("x.b.stars").alias("baseline_stars"),
    )


def _lookup_days(as_of: dt.date, horizons, tolerance_days: int, lookback_days: int) -> list[dt.date]:
    """Every day a growth lookup can use: today, the backward window and each horizon's window."""
    back = set(range(0, lookback_days + 1))
    for h in horizons:
        back |= set(range(h - tolerance_days, h + tolerance_days + 1))
    return sorted(as_of - dt.timedelta(days=b) for b in back)


def star_growth(
    history: DataFrame, as_of: dt.date, horizons=HORIZONS, tolerance_days: int = TOLERANCE_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """One-day, about-a-week and about-a-month gains of each repository snapshotted on ``as_of``.

    All lookups (today's row, the backward baseline and one nearest baseline per
    horizon) are picked in a single aggregate, so the history is scanned once,
    only on the fourteen days the lookups can reach (an IN list the scan prunes
    partitions and row groups with), and shuffled once.
    """
    days = _lookup_days(as_of, horizons, tolerance_days, lookback_days)
    rows = history.filter(
        F.col("stars_count").isNotNull() & F.col("snapshot_date").isin([date_lit(d) for d in days])
    )
    d = F.col("snapshot_date")
    today = F.max_by(
        F.struct(F.col("stars_count").alias("stars"), F.col("full_name").alias("name")),
        F.when(d == date_lit(as_of), F.struct(*_within_day())),
    )
    picked = rows.groupBy("repo_id").agg(
        today.alias("cur"),
        _latest_between(_days(lookback_days, as_of), _days(1, as_of)).alias("prev"),
        *[_nearest_to(as_of - dt.timedelta(days=h), tolerance_days).alias(f"h{h}") for h in horizons],
    ).filter(F.col("cur").isNotNull())

    cur = F.col("cur.stars")
    out = [
        "repo_id",
        F.col("cur.name").alias("full_name"),
        cur.alias("current_stars"),
        (cur - F.col("prev.stars")).alias("stars_gained_1d"),
        F.datediff(date_lit(as_of), F.col("prev.date")).cast("long").alias("days_since_last_snapshot"),
        date_lit(as_of).alias("snapshot_date"),
    ]
    for h in horizons:
        out += [
            F.col(f"h{h}.stars").alias(f"stars_{h}d_ago"),
            (cur - F.col(f"h{h}.stars")).alias(f"stars_gained_{h}d"),
        ]
    for h in horizons:
        elapsed = F.datediff(date_lit(as_of), F.col(f"h{h}.date"))
        out.append(ratio_rounded(cur - F.col(f"h{h}.stars"), elapsed, 1).alias(f"avg_daily_stars_{h}d"))
    return picked.select(*out)


def daily_star_counts(observations: DataFrame) -> DataFrame:
    """One row per (repository, day) of the observation log, the day's last observation winning.

    ``full_name`` is the day's earliest non-NULL name, as a same-day rerun that
    never rewrites the name leaves it.  The aggregate is partial before the
    shuffle, so a repository observed many times a day is combined map-side.
    """
    counted = observations.filter(F.col("stars_count").isNotNull())
    named = F.col("full_name").isNotNull()
    return (
        counted.groupBy("repo_id", F.to_date("extracted_at").alias("snapshot_date"))
        .agg(
            F.max_by(
                F.struct(F.col("stars_count").alias("stars"), F.col("extracted_at").alias("at")),
                F.struct("extracted_at", "stars_count"),
            ).alias("last"),
            F.min_by(F.col("full_name"), F.when(named, F.struct("extracted_at", "full_name"))).alias("full_name"),
            F.count(F.lit(1)).alias("observations"),
        )
        .select(
            "repo_id",
            "snapshot_date",
            F.col("last.stars").alias("stars_count"),
            F.col("last.at").alias("extracted_at"),
            "full_name",
            "observations",
        )
    )


def eligible_ids(raw: DataFrame) -> DataFrame:
    """Ids of raw repositories that are neither forks nor archived (NULL flags drop)."""
    return raw.filter((F.col("fork") == F.lit(False)) & (F.col("archived") == F.lit(False))).select(
        F.col("id").alias("repo_id")
    )


def eligible_days(observations: DataFrame, raw: DataFrame) -> DataFrame:
    """``daily_star_counts`` of the repositories the history tracks.

    The log is reduced to one row per (repository, day) first -- partially,
    before any shuffle -- and only then matched with the eligible ids, so a
    repository holding a large share of all observations is never shuffled
    row by row to one task by the join.
    """
    days = daily_star_counts(observations).drop("observations")
    return days.join(eligible_ids(raw), "repo_id", "left_semi")


def with_previous(days: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Attach the previous row of each repository when it is at most ``lookback_days`` back."""
    w = Window.partitionBy("repo_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_stars = F.lag("stars_count").over(w)
    gap = F.datediff(F.col("snapshot_date"), prev_date).cast("long")
    near = gap <= lookback_days
    return days.select(
        "repo_id",
        "full_name",
        "stars_count",
        "snapshot_date",
        "extracted_at",
        F.when(near, prev_stars).alias("previous_stars"),
        F.when(near, prev_date).alias("previous_date"),
        F.when(near, gap).alias("days_since_last_snapshot"),
        F.when(near, F.col("stars_count") - prev_stars).alias("stars_gained_1d"),
    )


def backfill_star_history(observations: DataFrame, raw: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The whole daily history, with gaps and one-day gains, from the observation log in one job.

    Two shuffles: the per-day reduction (partial before the exchange) and the
    ``lag`` window, which runs on one reduced row per repository-day.
    """
    return with_previous(eligible_days(observations, raw), lookback_days)


def backfill_carry_forward(
    observations: DataFrame, raw: DataFrame, run_dates: DataFrame, until: dt.date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The history as scheduled runs on ``run_dates`` would have written it.

    Every tracked repository gets a row on each run date from its first observed
    day to ``until``, holding its latest observed day's values on or before that
    date; the gain is 0 when nothing new was seen.  One pass: each observed day
    is repeated on the run dates (one row per calendar day at most) before the
    repository's next observed day.
    """
    dates = run_dates.select(F.col("snapshot_date").alias("run_date")).distinct()
    next_day = F.lead("snapshot_date").over(Window.partitionBy("repo_id").orderBy("snapshot_date"))
    days = eligible_days(observations, raw).withColumn("next_day", next_day)
    last_day = F.least(F.date_sub("next_day", 1), date_lit(until))
    carried = (
        days.where(F.col("snapshot_date") <= date_lit(until))
        .withColumn("run_date", F.explode(F.sequence("snapshot_date", last_day)))
        .join(F.broadcast(dates), "run_date")
        .select("repo_id", "full_name", "stars_count", F.col("run_date").alias("snapshot_date"), "extracted_at")
    )
    return with_previous(carried, lookback_days)


def evolve_history(history: DataFrame) -> DataFrame:
    """Widen a history written under the first schema to the current ten columns.

    Columns the input lacks are added as typed NULLs; rows are not touched.
    """
    present = set(history.columns)
    return history.select(*[
        F.col(name).cast(kind) if name in present else F.lit(None).cast(kind).alias(name)
        for name, kind in HISTORY_COLUMNS
    ])


__all__ = [
    "BACKFILL_COLUMNS", "backfill_carry_forward", "backfill_star_history",
    "daily_snapshot", "daily_star_counts", "eligible_days", "eligible_ids", "evolve_history",
    "nearest_snapshot", "previous_snapshot", "star_growth", "with_previous",
]
