"""A week's forecast of every repository's star count, tested on weeks already past.

A repository goes on at the pace of its last six weeks. Its fastest and its
slowest step in that time don't count: a single surge, or a purge of bought
stars, says little about the week to come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit
from repotrend.operators.timelines import daily_counts

AHEAD_DAYS = 7
#: Steps between snapshots that end within so many days up to the origin, and are no longer, set the pace.
PACE_DAYS = 42
#: A repository needs a snapshot on the origin or up to so many days before.
FRESH_DAYS = 3
#: How much older than a week the snapshot behind the naive forecast may be.
NAIVE_SLACK = 3


def star_forecast(history: DataFrame, as_of: dt.date, past_weeks: int = 4) -> DataFrame:
    """Forecasts made on ``as_of`` and on the same weekday of ``past_weeks`` weeks before it, for a week later each.

    ``forecast_stars`` is never below 0, and is the last count where fewer than
    three steps are known. ``naive_stars`` repeats the last week's gain.
    ``actual_stars`` is the count a week after the origin, where one exists.
    Forecasts read no row after their origin.

    Steps are found once for each repository; every row then counts for the
    origins near it, and is summed up before anything moves again.
    """
    origins = [as_of - dt.timedelta(days=AHEAD_DAYS * week) for week in range(past_weeks + 1)]
    day, stars = F.col("snapshot_date"), F.col("stars_count")
    along = Window.partitionBy("repo_id").orderBy("snapshot_date")
    first, last_day = origins[-1] - dt.timedelta(days=2 * PACE_DAYS), as_of + dt.timedelta(days=AHEAD_DAYS)
    seen = history.where(day.between(date_lit(first), date_lit(last_day)))
    steps = (
        daily_counts(seen)
        .withColumn("gain", stars - F.lag("stars_count").over(along))
        .withColumn("days", F.datediff(day, F.lag("snapshot_date").over(along)))
        .withColumn("gain", F.when(F.col("days") <= PACE_DAYS, F.col("gain")))
    )
    near = F.filter(
        F.array(*map(date_lit, origins)),
        lambda origin: day.between(F.date_sub(origin, PACE_DAYS - 1), F.date_add(origin, AHEAD_DAYS)),
    )
    rows = steps.withColumn("origin_date", F.explode(near)).withColumn("age", F.datediff("origin_date", day))
    known, step = F.col("age") >= 0, F.struct("gain", "days")
    stepped = known & F.col("gain").isNotNull()
    order = F.when(stepped, F.struct(F.col("gain") / F.col("days"), -F.col("days")))
    found = rows.groupBy("origin_date", "repo_id").agg(
        F.max_by(F.struct("stars_count", "age"), F.when(known, day)).alias("last"),
        F.max_by("stars_count", F.when(F.col("age").between(AHEAD_DAYS, AHEAD_DAYS + NAIVE_SLACK), day)).alias("week_ago"),
        F.max(F.when(F.col("age") == -AHEAD_DAYS, stars)).alias("actual_stars"),
        F.count(F.when(stepped, 1)).alias("steps"),
        F.sum(F.when(stepped, F.col("gain"))).alias("gain"), F.sum(F.when(stepped, F.col("days"))).alias("days"),
        F.max_by(step, order).alias("fastest"), F.min_by(step, order).alias("slowest"),
    ).where(F.col("last.age") <= FRESH_DAYS)
    pace = (F.col("gain") - F.col("fastest.gain") - F.col("slowest.gain")) / (F.col("days") - F.col("fastest.days") - F.col("slowest.days"))
    last = F.col("last.stars_count")
    expected = last + F.when(F.col("steps") >= 3, pace).otherwise(0) * (AHEAD_DAYS + F.col("last.age"))
    return found.select(
        "origin_date", "repo_id", last.alias("last_stars"), F.greatest(expected, F.lit(0.0)).alias("forecast_stars"),
        F.coalesce(2 * last - F.col("week_ago"), last).alias("naive_stars"), "actual_stars",
    )
