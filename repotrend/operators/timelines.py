"""What happened to each repository over time: its names, the tiers it rose into, and its runs on the trending page.

All work on rows grouped by repository or by day, and none joins a history with
itself. :func:`reconcile_history` compares two whole histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit
from repotrend.operators.history import LOOKBACK_DAYS, eligible_ids
from repotrend.operators.metrics import TIERS, tier_of
from repotrend.operators.search import ascii_lower


def daily_counts(history: DataFrame) -> DataFrame:
    """One star count per repository and day: the latest extraction's, then the larger one."""
    last = F.max(F.struct("extracted_at", "stars_count"))
    counted = history.where(F.col("stars_count").isNotNull())
    return counted.groupBy("repo_id", "snapshot_date").agg(last.alias("last")).select("repo_id", "snapshot_date", "last.stars_count")


def name_history(observations: DataFrame) -> DataFrame:
    """Every name a repository carried, from when to when, and whether a new one came by renaming or by transfer.

    Of several observations at the same time the last landed counts. Names that
    differ only in the case of ASCII letters are the same. Each day of a
    repository is first cut down to the ends of its runs of equal names, so a
    repository with very many observations is spread over its days.
    """
    own = ascii_lower(F.col("full_name"))
    in_day = Window.partitionBy("repo_id", "day").orderBy("extracted_at", "landed_at", "full_name")
    by_time = Window.partitionBy("repo_id").orderBy("extracted_at")
    # The day is a column of its own, so that all steps within days share one shuffle.
    named = observations.where(F.col("full_name").isNotNull()).select(
        "repo_id", "extracted_at", "landed_at", "full_name", F.to_date("extracted_at").alias("day")
    )
    next_at = F.lead("extracted_at").over(in_day)
    last_landed = named.withColumn("next_at", next_at).where("next_at is null or next_at > extracted_at")
    ends = (
        last_landed.withColumn("before", F.lag(own).over(in_day)).withColumn("after", F.lead(own).over(in_day))
        .where(F.col("before").isNull() | F.col("after").isNull() | (F.col("before") != own) | (F.col("after") != own))
        .select("repo_id", "extracted_at", "full_name")
    )
    begins = F.coalesce(F.lag(own).over(by_time) != own, F.lit(True))
    periods = (
        ends.withColumn("begins", begins.cast("long")).withColumn("period", F.sum("begins").over(by_time))
        .groupBy("repo_id", "period")
        .agg(F.max_by("full_name", "extracted_at").alias("full_name"), F.min("extracted_at").alias("valid_from"))
    )
    by_period = Window.partitionBy("repo_id").orderBy("period")
    owner = F.substring_index(ascii_lower(F.col("full_name")), "/", 1)
    owner_before = F.lag(owner).over(by_period)
    return periods.select(
        "repo_id", "period", "full_name", "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"),
        F.when(owner_before != owner, "transferred").when(owner_before == owner, "renamed").alias("change"),
    )


def star_milestones(history: DataFrame, raw: DataFrame) -> DataFrame:
    """The day on which each original repository first rose into each popularity tier, and its age by then.

    A tier that a repository had reached on its first day in the history gives no row.
    """
    by_day = Window.partitionBy("repo_id").orderBy("snapshot_date")
    days = daily_counts(history.join(eligible_ids(raw), "repo_id", "left_semi")).select(
        "*",
        F.max("stars_count").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("most_before"),
        F.lag("snapshot_date").over(by_day).alias("last_below"),
    )
    thresholds = F.array(*[F.lit(minimum).cast("long") for minimum, _ in TIERS])
    reached = days.withColumn(
        "threshold", F.explode(F.filter(thresholds, lambda t: (F.col("most_before") < t) & (F.col("stars_count") >= t)))
    )
    repos = raw.select(F.col("id").alias("repo_id"), "full_name", F.to_date("created_at").alias("created_on"))
    return reached.join(repos, "repo_id").select(
        "repo_id", "full_name", "threshold", tier_of(F.col("threshold")).alias("popularity_tier"),
        F.col("snapshot_date").alias("reached_on"), "last_below", "stars_count",
        F.datediff("snapshot_date", "created_on").cast("long").alias("repo_age_days"),
    )


def replay_trending(history: DataFrame, raw: DataFrame, size: int = 15, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The first page of the trending feed on every day of the history, by stars gained since the previous snapshot.

    ``runs_in_a_row`` counts the successive days with snapshots on which the
    repository was on the page. Each day is cut to its page before the shuffle;
    days are numbered among themselves, and only pages are compared.
    """
    by_day = Window.partitionBy("repo_id").orderBy("snapshot_date")
    near = F.datediff("snapshot_date", F.lag("snapshot_date").over(by_day)) <= lookback_days
    gain = F.when(near, F.col("stars_count") - F.lag("stars_count").over(by_day))
    days = daily_counts(history.join(eligible_ids(raw), "repo_id", "left_semi"))
    ranked = Window.partitionBy("snapshot_date").orderBy(F.col("stars_gained_1d").desc(), "repo_id")
    pages = (
        days.withColumn("stars_gained_1d", gain).where("stars_gained_1d is not null")
        .withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= size)
    )
    runs = days.select("snapshot_date").distinct().withColumn("run", F.row_number().over(Window.orderBy("snapshot_date")))
    by_run = Window.partitionBy("repo_id").orderBy("run")
    streak = Window.partitionBy("repo_id", "streak").orderBy("run")
    return (
        pages.join(runs, "snapshot_date").withColumn("streak", F.col("run") - F.row_number().over(by_run))
        .withColumn("runs_in_a_row", F.row_number().over(streak).cast("long"))
        .join(raw.select(F.col("id").alias("repo_id"), "full_name"), "repo_id")
        .select(
            "snapshot_date", F.col("position").cast("long").alias("position"), "repo_id", "full_name", "stars_count",
            "stars_gained_1d", "runs_in_a_row",
        )
    )


def reconcile_history(deployed: DataFrame, rebuilt: DataFrame, raw: DataFrame, until: dt.date) -> DataFrame:
    """Repository-days up to ``until`` on which a deployed history and a rebuilt one disagree, and why.

    ``rebuilt`` has one row per repository and day. Both sides are grouped by
    repository and day, so the comparison needs one join of the two.
    """
    old = daily_counts(deployed.where(F.col("snapshot_date") <= date_lit(until))).withColumnRenamed("stars_count", "deployed_stars")
    new = rebuilt.select("repo_id", "snapshot_date", F.col("stars_count").alias("rebuilt_stars"))
    tracked = eligible_ids(raw).withColumn("tracked", F.lit(True))
    differing = old.join(new, ["repo_id", "snapshot_date"], "full").where(~F.col("deployed_stars").eqNullSafe(F.col("rebuilt_stars")))
    finding = (
        F.when(F.col("deployed_stars").isNull(), "not deployed").when(F.col("rebuilt_stars").isNotNull(), "different count")
        .when(F.col("tracked").isNull(), "not eligible").otherwise("not observed")
    )
    return differing.join(tracked, "repo_id", "left").select(
        "repo_id", "snapshot_date", "deployed_stars", "rebuilt_stars", finding.alias("finding")
    )
