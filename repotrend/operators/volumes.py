"""How much data lands day by day, and the days that fall out of line with the two weeks before.

Each log is read once and reduced to one row per day. Everything after that
works on days, whatever the size of the logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAILING_DAYS = 14
#: Deviations from the mean beyond which a day is out of line.
DEVIATIONS = 3
GOOD_STATUSES = (200, 204)
RATE_LIMITED = 403


def response_volumes(responses: DataFrame) -> DataFrame:
    """``day``, and per day of extraction the responses, the rate-limited ones and other errors."""
    status = F.col("status")
    return responses.groupBy(F.to_date("extracted_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(status == RATE_LIMITED).alias("rate_limited"),
        F.count_if(~status.isin(*GOOD_STATUSES, RATE_LIMITED)).alias("errors"),
    )


def observation_volumes(observations: DataFrame) -> DataFrame:
    """``day``, and per day of landing the rows, different repositories, rows without a usable count, and late rows.

    Rows are summed per day and repository first, so that a repository with a
    third of all rows is one row when days are summed.
    """
    day = F.to_date("landed_at")
    counts = observations.groupBy(day.alias("day"), "repo_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("stars_count").isNull() | (F.col("stars_count") < 0)).alias("missing_counts"),
        F.count_if(F.to_date("extracted_at") < day).alias("late_rows"),
    )
    return counts.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.count("repo_id").alias("repositories"),
        F.sum("missing_counts").alias("missing_counts"), F.sum("late_rows").alias("late_rows"),
    )


def unusual_days(volumes: DataFrame, trailing: int = TRAILING_DAYS, deviations: int = DEVIATIONS) -> DataFrame:
    """``day, measure, value, expected, deviation, is_anomaly`` for every calendar day and every other column of ``volumes``.

    Days without a row count 0. ``expected`` and ``deviation`` are mean and
    population standard deviation of the ``trailing`` days before; a day is an
    anomaly if it lies more than ``deviations`` of them off. All three are null
    until so many days have passed. The verdict compares whole numbers (both
    sides times ``trailing``, squared), so rounding never decides it.
    """
    measures = [name for name in volumes.columns if name != "day"]
    dated = volumes.where("day is not null")
    span = dated.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(dated, "day", "left").fillna(0, measures)
    values = days.unpivot("day", measures, "measure", "value")

    along = Window.partitionBy("measure").orderBy("day")
    before = along.rowsBetween(-trailing, -1)
    exact = F.col("value").cast("decimal(18,0)")
    total, squares = F.sum(exact).over(before), F.sum((exact * exact).cast("decimal(28,0)")).over(before)
    sums = values.select(
        "*", F.count("*").over(before).alias("known"), total.cast("decimal(18,0)").alias("total"), squares.cast("decimal(28,0)").alias("squares"),
    )
    full = F.col("known") == trailing
    off = (exact * trailing - F.col("total")).cast("decimal(19,0)")
    spread = F.col("squares") * trailing - (F.col("total") * F.col("total")).cast("decimal(34,0)")
    return sums.select(
        "day", "measure", "value",
        F.when(full, F.col("total").cast("double") / trailing).alias("expected"),
        F.when(full, F.sqrt(spread.cast("double")) / trailing).alias("deviation"),
        F.when(full, off * off > spread * (deviations * deviations)).alias("is_anomaly"),
    )


def observability_report(responses: DataFrame, observations: DataFrame) -> DataFrame:
    """``unusual_days`` of both landed logs, told apart by ``source``."""
    found = {"api_responses": response_volumes(responses), "star_observations": observation_volumes(observations)}
    parts = [unusual_days(volumes).select(F.lit(source).alias("source"), "*") for source, volumes in found.items()]
    return reduce(DataFrame.unionByName, parts)
