"""How star counts moved over the whole history: sudden surges, and gains week by week.

Both work on one row per repository and day or week. Neither joins the history
with itself, and neither makes rows for repositories on which nothing changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit

WEEK_DAYS = 7


def nearest_before(days: int, tolerance: int, value: Column, key: str = "repo_id") -> Column:
    """For each row, ``value`` of the row nearest to ``days`` earlier, at most ``tolerance`` days off that; later on a tie.

    Rows are looked up among those of the same ``key``, by two frames over day
    numbers: one from the day sought on, one before it.
    """
    by_day = Window.partitionBy(key).orderBy(F.unix_date("snapshot_date"))
    found = F.struct(F.col("snapshot_date").alias("date"), value.alias("value"))
    later = F.first(found).over(by_day.rangeBetween(-days, tolerance - days))
    earlier = F.last(found).over(by_day.rangeBetween(-days - tolerance, -days - 1))
    sought = F.date_sub("snapshot_date", days)
    is_later = earlier.isNull() | (F.datediff(later["date"], sought) <= F.datediff(sought, earlier["date"]))
    return F.when(is_later, later["value"]).otherwise(earlier["value"])


def star_surges(history: DataFrame, days: int = WEEK_DAYS, tolerance: int = 2) -> DataFrame:
    """Days on which a repository gained more stars than in the whole week before the previous snapshot.

    ``history`` has one row per repository and day with its one-day gain. The
    week's gain is measured at the previous row: its count minus that of the row
    nearest to a week before it. A week of losses counts as no gain in
    ``excess``. Rows without a previous row or such a baseline never surge.
    """
    by_day = Window.partitionBy("repo_id").orderBy("snapshot_date")
    own = nearest_before(days, tolerance, F.col("stars_count"))
    rows = history.withColumn("week_ago", own).withColumn("baseline", F.lag("week_ago").over(by_day))
    gained = F.col("stars_gained_1d")
    return (
        rows.withColumn("week_gain", F.col("previous_stars") - F.col("baseline"))
        .where((gained > 0) & (gained > F.col("week_gain")))
        .select(
            "repo_id", "snapshot_date", "full_name", "stars_count", "days_since_last_snapshot", "stars_gained_1d", "week_gain",
            (gained - F.greatest("week_gain", F.lit(0))).alias("excess"),
        )
    )


def growth_timeline(history: DataFrame, metrics: DataFrame, as_of: dt.date) -> DataFrame:
    """Stars gained in each week up to that of ``as_of``, per language and per category of the repositories in ``metrics``.

    A repository's count in a week is its latest one up to the week's end; it
    takes part from the week after its first. Only weeks with a new count make
    rows: they are changes, summed per group first and then added up along the
    weeks, so a week without news repeats its group's totals.
    """
    last_week = as_of - dt.timedelta(days=as_of.weekday())
    latest = F.max_by("stars_count", F.struct("snapshot_date", "extracted_at", "stars_count"))
    weekly = (
        history.where(F.col("stars_count").isNotNull() & (F.col("snapshot_date") <= date_lit(as_of)))
        .groupBy("repo_id", F.trunc("snapshot_date", "week").alias("week_start")).agg(latest.alias("stars"))
    )
    before = F.lag("stars").over(Window.partitionBy("repo_id").orderBy("week_start"))
    changes = weekly.withColumn("before", before).select(
        "repo_id",
        F.when(F.col("before").isNull(), F.date_add("week_start", WEEK_DAYS)).otherwise(F.col("week_start")).alias("week_start"),
        F.col("before").isNull().cast("long").alias("joined"),
        F.coalesce(F.col("stars") - F.col("before"), F.lit(0)).alias("gained"),
        (F.col("stars") - F.coalesce("before", F.lit(0))).alias("change"),
    ).where(F.col("week_start") <= date_lit(last_week))

    sums = [F.sum(name).alias(name) for name in ("joined", "gained", "change")]
    kinds = metrics.select("repo_id", "primary_language", "ai_category")
    both = changes.join(kinds, "repo_id").groupBy("week_start", "primary_language", "ai_category").agg(*sums)
    group = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("group_type"), F.col(name).alias("group_name"))
        for kind, name in (("language", "primary_language"), ("category", "ai_category"))
    ]))
    grouped = (
        both.select("week_start", "joined", "gained", "change", group.alias("group")).select("*", "group.*")
        .where("group_name is not null").groupBy("group_type", "group_name", "week_start").agg(*sums)
    )
    along = Window.partitionBy("group_type", "group_name").orderBy("week_start")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(along), WEEK_DAYS), date_lit(last_week))
    running = grouped.select(
        "group_type", "group_name", F.col("week_start").alias("changed"), "gained",
        F.sum("joined").over(along).alias("repositories"), F.sum("change").over(along).alias("total_stars"), until.alias("until"),
    )
    week = F.explode(F.sequence("changed", "until", F.expr(f"interval {WEEK_DAYS} days")))
    return running.withColumn("week_start", week).select(
        "week_start", "group_type", "group_name", "repositories",
        F.when(F.col("week_start") == F.col("changed"), F.col("gained")).otherwise(0).alias("stars_gained"), "total_stars",
    )
