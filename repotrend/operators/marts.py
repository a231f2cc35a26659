"""Marts: language trends, the trending table and growth roll-ups.

Aggregations here run partially before their shuffle (count, sum, max,
``percentile_approx``, ``approx_count_distinct`` all merge map-side), so a
language holding 40% of repositories never arrives whole at one task.  Windows
with no partition run only on aggregated rows, at most one per language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import ratio_rounded, round_half_away
from repotrend.operators.ranking import rank_by_velocity, rank_in_category
from repotrend.sources.tables import new_run_folder

LANGUAGE_STATS_COLUMNS = (
    "language", "repo_count", "unique_owners", "total_stars", "avg_stars", "max_stars",
    "total_forks", "avg_forks", "avg_stars_per_day", "avg_repo_age_days", "extracted_at",
)

LANGUAGE_TRENDS_COLUMNS = (
    "language", "repo_count", "unique_owners", "total_stars", "avg_stars", "max_stars",
    "median_stars", "total_forks", "avg_forks", "avg_stars_per_day", "avg_repo_age_days",
    "top_5_repos", "extracted_at", "language_rank_by_stars", "language_rank_by_repos",
    "pct_of_total_stars",
)

TRENDING_COLUMNS = (
    "repo_id", "full_name", "repo_name", "owner", "description", "html_url", "primary_language",
    "license_name", "ai_category", "search_query", "stars_count", "popularity_tier",
    "stars_per_day", "stars_gained_1d", "stars_gained_7d", "stars_gained_30d",
    "avg_daily_stars_7d", "avg_daily_stars_30d", "activity_status", "days_since_last_push",
    "repo_age_days", "created_at", "pushed_at", "extracted_at", "rank_in_category",
    "rank_by_velocity",
)

# Relative rank error of the approximate median: 1 / accuracy of the row count.
MEDIAN_ACCURACY = 10_000


def _known_language(metrics: DataFrame) -> DataFrame:
    return metrics.filter(F.col("primary_language").isNotNull()).withColumnRenamed("primary_language", "language")


def _stats_aggregates(with_median: bool = False) -> list:
    aggs = [
        F.count(F.lit(1)).alias("repo_count"),
        F.count_distinct("owner").alias("unique_owners"),
        F.sum("stars_count").alias("total_stars"),
        F.count("stars_count").alias("_n_stars"),
        F.max("stars_count").alias("max_stars"),
        F.sum("forks_count").alias("total_forks"),
        F.count("forks_count").alias("_n_forks"),
        F.avg("stars_per_day").alias("_avg_spd"),
        F.sum("repo_age_days").alias("_sum_age"),
        F.count("repo_age_days").alias("_n_age"),
        F.max("extracted_at").alias("extracted_at"),
    ]
    if with_median:
        aggs.append(F.percentile_approx("stars_count", 0.5, MEDIAN_ACCURACY).alias("median_stars"))
    return aggs


def _finish_stats(grouped: DataFrame, extra=()) -> DataFrame:
    derived = {
        "avg_stars": ratio_rounded(F.col("total_stars"), F.col("_n_stars"), 0),
        "avg_forks": ratio_rounded(F.col("total_forks"), F.col("_n_forks"), 0),
        "avg_stars_per_day": round_half_away(F.col("_avg_spd"), 2),
        "avg_repo_age_days": ratio_rounded(F.col("_sum_age"), F.col("_n_age"), 0),
    }
    cols = list(LANGUAGE_STATS_COLUMNS) + list(extra)
    return grouped.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in cols])


def language_stats(metrics: DataFrame) -> DataFrame:
    """Per known language: counts, distinct owners, star and fork totals and rounded means."""
    grouped = _known_language(metrics).groupBy("language").agg(*_stats_aggregates())
    return _finish_stats(grouped)


def median_stars_approx(metrics: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median stars per known language; the value is always one of the inputs."""
    return _known_language(metrics).groupBy("language").agg(
        F.percentile_approx("stars_count", 0.5, accuracy).alias("median_stars")
    )


def median_stars_exact(metrics: DataFrame) -> DataFrame:
    """Exact lower median per known language: the smallest count with at least half at or below.

    Rows are first counted per (language, value), so the cumulative window runs
    over distinct star counts, not over every repository of a large language.
    """
    counts = (
        _known_language(metrics)
        .filter(F.col("stars_count").isNotNull())
        .groupBy("language", "stars_count")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    upto = Window.partitionBy("language").orderBy("stars_count").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("language")
    cum = counts.select(
        "language", "stars_count", "n",
        F.sum("n").over(upto).alias("cum"),
        F.sum("n").over(whole).alias("total"),
    )
    first_half = (F.col("cum") * 2 >= F.col("total")) & ((F.col("cum") - F.col("n")) * 2 < F.col("total"))
    return cum.filter(first_half).select("language", F.col("stars_count").alias("median_stars"))


def top_repos_per_language(metrics: DataFrame, n: int = 5) -> DataFrame:
    """Names of each known language's ``n`` most-starred repositories, in order.

    ``row_number() <= n`` becomes a window group limit that keeps only ``n`` rows
    per language on each side of the shuffle.
    """
    w = Window.partitionBy("language").orderBy(F.col("stars_count").desc_nulls_last(), F.col("repo_id").asc())
    top = (
        _known_language(metrics)
        .select("language", "full_name", "stars_count", "repo_id", F.row_number().over(w).alias("rn"))
        .filter(F.col("rn") <= n)
    )
    return top.groupBy("language").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rn", "full_name"))), lambda x: x["full_name"]).alias(
            "top_5_repos"
        )
    )


def _ranked_languages(stats: DataFrame) -> DataFrame:
    """Rank languages and add each one's share of all stars.

    Runs on one row per language; the unpartitioned windows see a few hundred rows.
    """
    by_stars = Window.orderBy(F.col("total_stars").desc_nulls_last(), F.col("language").asc())
    by_repos = Window.orderBy(F.col("repo_count").desc_nulls_last(), F.col("language").asc())
    everything = Window.partitionBy()
    return stats.withColumns({
        "language_rank_by_stars": F.row_number().over(by_stars).cast("long"),
        "language_rank_by_repos": F.row_number().over(by_repos).cast("long"),
        "pct_of_total_stars": ratio_rounded(
            F.col("total_stars") * 100, F.sum("total_stars").over(everything), 2
        ),
    })


def language_ranks(metrics: DataFrame) -> DataFrame:
    grouped = _known_language(metrics).groupBy("language").agg(
        F.sum("stars_count").alias("total_stars"), F.count(F.lit(1)).alias("repo_count")
    )
    return _ranked_languages(grouped).select(
        "language", "total_stars", "repo_count", "language_rank_by_stars", "language_rank_by_repos"
    )


def star_share(metrics: DataFrame) -> DataFrame:
    grouped = _known_language(metrics).groupBy("language").agg(F.sum("stars_count").alias("total_stars"))
    everything = Window.partitionBy()
    return grouped.select(
        "language",
        "total_stars",
        ratio_rounded(F.col("total_stars") * 100, F.sum("total_stars").over(everything), 2).alias(
            "pct_of_total_stars"
        ),
    )


def language_trends(metrics: DataFrame) -> DataFrame:
    """The language mart: statistics, approximate median, top five, ranks and star share.

    Statistics and the median come from one aggregate; the top five from a
    second, per-language-limited pass; both are aggregated before they meet.
    """
    grouped = _known_language(metrics).groupBy("language").agg(*_stats_aggregates(with_median=True))
    stats = _finish_stats(grouped, extra=("median_stars",))
    top = top_repos_per_language(metrics)
    joined = stats.join(top, "language", "left")
    return _ranked_languages(joined).select(*LANGUAGE_TRENDS_COLUMNS)


def trending_base(metrics: DataFrame, growth: DataFrame) -> DataFrame:
    """The trending table without its two ranks: every original repository with lifetime metrics and gains."""
    gains = growth.select(
        "repo_id", "stars_gained_1d", "stars_gained_7d", "stars_gained_30d",
        "avg_daily_stars_7d", "avg_daily_stars_30d",
    )
    return metrics.join(gains, "repo_id", "left").select(*TRENDING_COLUMNS[:-2])


def with_ranks(base: DataFrame, *rankings: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the columns of ``rankings`` to the unranked trending table, whose ids are unique.

    The unranked table is written once while the plan is built. Ids and sort
    keys are ranked from that copy, and the positions are joined back by id.
    """
    path = new_run_folder(base.sparkSession, "trending")
    base.write.parquet(path)
    copy = base.sparkSession.read.schema(base.schema).parquet(path)
    narrow = ranked = copy.select("repo_id", "ai_category", "stars_count", "stars_gained_1d", "stars_gained_7d")
    for ranking in rankings:
        ranked = ranking(ranked)
    added = [c for c in ranked.columns if c not in narrow.columns]
    positions = ranked.select(F.col("repo_id").alias("_id"), *added)
    return copy.join(positions, F.col("repo_id").eqNullSafe(F.col("_id"))).drop("_id")


def trending_repos(metrics: DataFrame, growth: DataFrame) -> DataFrame:
    """The flagship table: every original repository with lifetime metrics, gains and two ranks."""
    return with_ranks(trending_base(metrics, growth), rank_in_category, rank_by_velocity)


def growth_by(trending: DataFrame, key: str, alias: str) -> DataFrame:
    """Stars gained over one day, a week and a month, summed per ``key``."""
    rows = trending.filter(F.col(key).isNotNull()) if key == "primary_language" else trending
    return rows.groupBy(F.col(key).alias(alias)).agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.count("stars_gained_1d").alias("repos_with_1d"),
        F.sum("stars_gained_1d").alias("total_gained_1d"),
        F.sum("stars_gained_7d").alias("total_gained_7d"),
        F.sum("stars_gained_30d").alias("total_gained_30d"),
        F.sum("stars_count").alias("total_stars"),
    )


def growth_by_language(trending: DataFrame) -> DataFrame:
    return growth_by(trending, "primary_language", "language")


def growth_by_category(trending: DataFrame) -> DataFrame:
    return growth_by(trending, "ai_category", "ai_category")


def approx_unique_owners(metrics: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Distinct owners per known language from a mergeable HyperLogLog sketch, which counts small sets exactly."""
    return _known_language(metrics).groupBy("language").agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("owner", log_buckets)), F.lit(0)).alias("approx_unique_owners"),
    )


def momentum_shift(trending: DataFrame) -> DataFrame:
    """Recent against lifetime pace: the seven-day average gain per day over lifetime stars per day.

    Above 1 a repository is gaining stars faster now than over its life so far.
    NULL when either rate is missing or the lifetime rate is 0.  A projection of
    the trending table; no shuffle.
    """
    return trending.select(
        "repo_id", "full_name", "ai_category", "stars_count", "avg_daily_stars_7d", "stars_per_day",
        F.try_divide(F.col("avg_daily_stars_7d"), F.col("stars_per_day")).alias("momentum_ratio"),
    )
