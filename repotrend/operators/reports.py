"""Report tables: the feeds, pages, totals and filters the dashboards show.

Every report filters, sorts and limits inside Spark; only a page, an aggregate
or a top-k ever reaches a caller.  Where a report needs one scalar (a total for
paging, the bounds of a histogram) it computes that single value first and uses
it as a literal, instead of joining a one-row table onto every row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import (
    compact_count,
    html_escaped,
    ratio_rounded,
    shortened,
    signed_whole,
    thousands,
)
from repotrend.operators.ranking import ordered_position

DEFAULT_STATUSES = ("Very Active", "Active", "Moderate")


def effective_velocity(trending: DataFrame) -> DataFrame:
    """Today's gain when it is neither NULL nor zero, else the lifetime stars-per-day rate."""
    today = F.col("stars_gained_1d")
    use_today = today.isNotNull() & (today != 0)
    return trending.select(
        "repo_id",
        F.when(use_today, today.cast("double")).otherwise(F.col("stars_per_day")).alias("velocity"),
        F.when(use_today, F.lit("new stars today")).otherwise(F.lit("avg/day (lifetime)")).alias("velocity_label"),
    )


def trending_cards(trending: DataFrame) -> DataFrame:
    """The trending feed as escaped, display-ready text per repository."""
    today = F.col("stars_gained_1d")
    use_today = today.isNotNull() & (today != 0)
    velocity = F.when(use_today, today.cast("double")).otherwise(F.col("stars_per_day"))
    return trending.select(
        "repo_id",
        "rank_by_velocity",
        html_escaped(F.col("full_name")).alias("full_name_text"),
        html_escaped(F.col("html_url")).alias("html_url_text"),
        html_escaped(shortened(F.col("description"))).alias("description_text"),
        html_escaped(F.coalesce(F.col("primary_language"), F.lit("Unknown"))).alias("language_text"),
        html_escaped(F.col("activity_status")).alias("activity_text"),
        compact_count(F.col("stars_count")).alias("stars_text"),
        signed_whole(velocity).alias("velocity_text"),
        F.when(use_today, F.lit("new stars today")).otherwise(F.lit("avg/day (lifetime)")).alias("velocity_label"),
    )


def trending_page(trending: DataFrame, page: int = 0, page_size: int = 15) -> DataFrame:
    """One page of the feed in velocity order; a page past the end shows the last one."""
    total_items = trending.count()
    total_pages = math.ceil(total_items / page_size)
    shown = max(min(page, total_pages - 1), 0)
    first = shown * page_size + 1
    rows = trending.filter(F.col("rank_by_velocity").between(first, first + page_size - 1))
    return rows.select(
        "repo_id", "full_name", "stars_count", "stars_gained_1d", "rank_by_velocity",
        F.lit(shown).cast("long").alias("shown_page"),
        F.lit(total_items).cast("long").alias("total_items"),
        F.lit(total_pages).cast("long").alias("total_pages"),
    ).orderBy("rank_by_velocity")


def _top_n(df: DataFrame, order, n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position; a partial top-k per task."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("long").alias("position"), *columns)


def top_lifetime_velocity(trending: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("stars_per_day").desc_nulls_last(), F.col("repo_id").asc()]
    return _top_n(trending, order, n, ["repo_id", "full_name", "primary_language", "stars_count", "stars_per_day"])


def category_leaderboard(trending: DataFrame, n: int = 5) -> DataFrame:
    """Each category's ``n`` most-starred repositories; a group limit trims categories before the shuffle."""
    w = Window.partitionBy("ai_category").orderBy(F.col("stars_count").desc_nulls_last(), F.col("repo_id").asc())
    return trending.select(
        "ai_category", F.row_number().over(w).cast("long").alias("rank_in_category"), "repo_id", "full_name",
        "stars_count", "stars_gained_7d",
    ).filter(F.col("rank_in_category") <= n)


def top_languages(trends: DataFrame, n: int = 10) -> DataFrame:
    return trends.filter(F.col("language_rank_by_stars") <= n).select(
        "language_rank_by_stars", "language", "total_stars", "repo_count", "pct_of_total_stars"
    )


def language_breakdown(dim: DataFrame) -> DataFrame:
    """Count, mean and total stars per language, repositories without one as their own group."""
    return dim.groupBy(F.col("primary_language").alias("language")).agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.avg("stars_count").alias("avg_stars"),
        F.sum("stars_count").alias("total_stars"),
    )


def filter_facets(dim: DataFrame) -> DataFrame:
    """The browse filters' choices: sorted known languages and the largest star count."""
    return dim.agg(
        F.sort_array(F.collect_set("primary_language")).alias("languages"),
        F.max("stars_count").alias("max_stars"),
    )


def raw_totals(raw: DataFrame) -> DataFrame:
    """Headline totals over every raw row, forks and archived included."""
    return raw.agg(
        F.count_distinct("id").alias("total_repos"),
        F.coalesce(F.sum("stargazers_count"), F.lit(0)).cast("long").alias("total_stars"),
        F.coalesce(F.sum("forks_count"), F.lit(0)).cast("long").alias("total_forks"),
        F.count_distinct("language").alias("total_languages"),
    )


def curated_totals(dim: DataFrame) -> DataFrame:
    """Headline totals over the dimension, which excludes forks and archived repositories."""
    return dim.agg(
        F.count(F.lit(1)).alias("repo_count"),
        F.coalesce(F.sum("stars_count"), F.lit(0)).cast("long").alias("total_stars"),
        F.coalesce(F.sum("forks_count"), F.lit(0)).cast("long").alias("total_forks"),
        F.count_distinct("primary_language").alias("languages"),
    )


def run_summary(staged: DataFrame) -> DataFrame:
    """The end-of-run summary over staged rows."""
    return staged.agg(
        F.count(F.lit(1)).alias("total_repos"),
        F.sum("stars_count").alias("total_stars"),
        F.count_distinct("primary_language").alias("unique_languages"),
        F.max("extracted_at").alias("last_extracted"),
    )


def activity_distribution(dim: DataFrame) -> DataFrame:
    """Repositories per activity status and their percentage (four rows at most)."""
    counts = dim.groupBy("activity_status").agg(F.count(F.lit(1)).alias("repo_count"))
    everything = Window.partitionBy()
    return counts.select(
        "activity_status",
        "repo_count",
        ratio_rounded(F.col("repo_count") * 100, F.sum("repo_count").over(everything), 2).alias("pct"),
    )


def stars_histogram(dim: DataFrame, bins: int = 15) -> DataFrame:
    """Star counts in ``bins`` equal-width bins from the smallest to the largest count.

    The bounds are one small aggregate; the counting is a map-side partial
    aggregate over at most ``bins`` keys.  Empty bins are listed with 0.
    """
    spark = dim.sparkSession
    bounds = dim.agg(F.min("stars_count").alias("lo"), F.max("stars_count").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    skeleton = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    if lo is None:
        return skeleton.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("long").alias("repo_count"),
        )
    width = (hi - lo) / bins
    stars = F.col("stars_count")
    if width == 0:
        bin_of = F.lit(1).cast("long")
    else:
        bin_of = F.least(F.floor((stars - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("long")
    counts = dim.filter(stars.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("repo_count"))
    return skeleton.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(float(width))).alias("lower"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(float(width))).alias("upper"),
        F.coalesce(F.col("repo_count"), F.lit(0)).cast("long").alias("repo_count"),
    ).orderBy("bin")


def browse(
    dim: DataFrame,
    languages: Sequence[str] = (),
    statuses: Sequence[str] = DEFAULT_STATUSES,
    min_stars: int = 0,
) -> DataFrame:
    """Filter the dimension as the browse view does; an empty list means no filter."""
    rows = dim
    if languages:
        rows = rows.filter(F.col("primary_language").isin(list(languages)))
    if statuses:
        rows = rows.filter(F.col("activity_status").isin(list(statuses)))
    rows = rows.filter(F.col("stars_count") >= min_stars)
    return rows.select(
        "repo_id", "full_name", "primary_language", "stars_count", "forks_count",
        "open_issues_count", "activity_status",
    ).orderBy(F.col("stars_count").desc_nulls_last(), F.col("repo_id").asc())


def browse_table(browsed: DataFrame) -> DataFrame:
    """The browse export: display text with thousands separators and placeholders."""
    language = F.col("primary_language")
    return browsed.select(
        F.col("full_name").alias("Repository"),
        F.when(language.isNull() | (language == ""), F.lit("—")).otherwise(language).alias("Language"),
        thousands(F.col("stars_count")).alias("Stars"),
        thousands(F.col("forks_count")).alias("Forks"),
        thousands(F.col("open_issues_count")).alias("Issues"),
        F.col("activity_status").alias("Status"),
    )


def recently_pushed(dim: DataFrame, days: int = 7) -> DataFrame:
    """Repositories pushed to fewer than ``days`` days ago, newest first."""
    return (
        dim.filter(F.col("days_since_last_push") < days)
        .select("repo_id", "full_name", "pushed_at", "days_since_last_push")
        .orderBy(F.col("pushed_at").desc_nulls_last(), F.col("repo_id").asc())
    )


def top_by_term(dim: DataFrame, pattern: str, n: int = 10) -> DataFrame:
    """The ``n`` most-starred rows whose search term contains ``pattern`` (case-sensitive)."""
    rows = dim.filter(F.col("search_query").contains(F.lit(pattern)))
    order = [F.col("stars_count").desc_nulls_last(), F.col("repo_id").asc()]
    return _top_n(rows, order, n, ["repo_id", "full_name", "search_query", "stars_count"])


def most_starred(dim: DataFrame, buckets: int | None = None) -> DataFrame:
    """The whole dimension numbered by stars (NULLs last), ties by ``repo_id``."""
    ranked = ordered_position(
        dim.select("repo_id", "full_name", "primary_language", "stars_count"),
        [F.col("stars_count").desc_nulls_last(), F.col("repo_id").asc()],
        "position",
        buckets=buckets,
    )
    return ranked.select("position", "repo_id", "full_name", "primary_language", "stars_count")


def topic_popularity(originals: DataFrame) -> DataFrame:
    """Per topic: repositories carrying it (once each) and their total stars."""
    tagged = originals.select(
        F.col("id").alias("repo_id"), "stargazers_count", F.explode(F.array_distinct("topics")).alias("topic")
    ).filter(F.col("topic").isNotNull())
    return tagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("repo_count"), F.sum("stargazers_count").alias("total_stars")
    )


def contributor_counts(contributors: DataFrame) -> DataFrame:
    """Per repository: contributors, bots among them, and total contributions."""
    return contributors.groupBy("owner", "repo").agg(
        F.count(F.lit(1)).alias("contributors"),
        F.count_if(F.col("type") == F.lit("Bot")).alias("bots"),
        F.sum("contributions").alias("total_contributions"),
    )


def repo_language_shares(languages: DataFrame) -> DataFrame:
    """Each language's share of its repository's code bytes (NULL when the total is 0)."""
    per_repo = Window.partitionBy("owner", "repo")
    return languages.select(
        "owner", "repo", "language", "bytes",
        F.try_divide(F.col("bytes").cast("double"), F.sum("bytes").over(per_repo).cast("double")).alias("share"),
    )


def repo_profiles(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every raw repository with its side data, matched by exact name; counts and sums are 0 where there is none."""
    numbers = [
        "language_count", "code_bytes", "topic_count", "contributors", "bots", "total_contributions", "release_count",
    ]
    return raw.select("id", "full_name").join(profiles, "full_name", "left").fillna(0, numbers).select(
        "id", "full_name", "language_count", "code_bytes", "main_language", "topic_count", "contributors", "bots",
        "total_contributions", "release_count", "latest_tag", "latest_published_at",
    )
