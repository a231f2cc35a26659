"""Repository staging and per-repository metrics.

These are narrow transformations: every function here is a projection or a
filter over the raw repository table, so the whole chain from the Parquet scan to
the growth metrics runs in one stage with no shuffle, and Catalyst prunes the
scan to the columns a caller finally uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit, ntz, ratio_rounded
from repotrend.functions.taxonomy import (
    COARSE_DEFAULT,
    COARSE_TAXONOMY,
    FULL_DEFAULT,
    FULL_TAXONOMY,
    category_of,
)

# Raw name -> staged name; columns not listed keep their names, topics is dropped.
STAGED_NAMES = (
    ("id", "repo_id"), ("full_name", "full_name"), ("name", "repo_name"), ("owner__login", "owner"),
    ("owner__type", "owner_type"), ("description", "description"), ("html_url", "html_url"),
    ("homepage", "homepage"), ("stargazers_count", "stars_count"), ("watchers_count", "watchers_count"),
    ("forks_count", "forks_count"), ("open_issues_count", "open_issues_count"),
    ("language", "primary_language"), ("private", "is_private"), ("fork", "is_fork"),
    ("archived", "is_archived"), ("disabled", "is_disabled"), ("size", "repo_size_kb"),
    ("license__name", "license_name"), ("license__spdx_id", "license_spdx_id"),
    ("created_at", "created_at"), ("updated_at", "updated_at"), ("pushed_at", "pushed_at"),
    ("search_query", "search_query"), ("load_id", "load_id"), ("extracted_at", "extracted_at"),
)

GROWTH_COLUMNS = (
    "repo_id", "full_name", "repo_name", "owner", "owner_type", "description", "html_url",
    "primary_language", "license_name", "stars_count", "stars_per_day", "popularity_tier",
    "forks_count", "open_issues_count", "star_to_fork_ratio", "repo_age_days",
    "days_since_last_push", "activity_status", "is_fork", "is_archived", "search_query",
    "ai_category", "created_at", "updated_at", "pushed_at", "extracted_at",
)

DIMENSION_COLUMNS = tuple(
    c for c in GROWTH_COLUMNS if c not in ("stars_per_day", "is_fork", "is_archived", "ai_category")
) + ("loaded_at",)

# Star-count tiers, highest first: (minimum stars, label).
TIERS = (
    (10000, "⭐⭐⭐⭐⭐ Mega"),
    (5000, "⭐⭐⭐⭐ Very Popular"),
    (1000, "⭐⭐⭐ Popular"),
    (500, "⭐⭐ Growing"),
)
TIER_DEFAULT = "⭐ New"

# Push recency classes: (maximum days since the last push, label).
ACTIVITY = ((7, "Very Active"), (30, "Active"), (90, "Moderate"))
ACTIVITY_DEFAULT = "Stale"


def days_between(earlier: Column, as_of: dt.date) -> Column:
    """Calendar days from the date of ``earlier`` to ``as_of`` (midnights crossed), as a long."""
    return F.datediff(date_lit(as_of), F.to_date(earlier)).cast("long")


def age_and_velocity(stars: Column, created_at: Column, as_of: dt.date) -> tuple[Column, Column]:
    """Lifetime age in days and unrounded stars per day; the rate is NULL at age 0."""
    age = days_between(created_at, as_of)
    return age, F.try_divide(stars.cast("double"), age.cast("double"))


def stage_repositories(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Rename and type the raw columns and add ``repo_age_days`` and ``stars_per_day``."""
    age, rate = age_and_velocity(F.col("stargazers_count"), F.col("created_at"), as_of)
    return raw.select(
        *[F.col(src).alias(dst) for src, dst in STAGED_NAMES],
        age.alias("repo_age_days"),
        rate.alias("stars_per_day"),
    )


def lifetime_velocity(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Age in days and lifetime stars per day of every raw repository."""
    age, rate = age_and_velocity(F.col("stargazers_count"), F.col("created_at"), as_of)
    return raw.select(
        F.col("id").alias("repo_id"),
        F.col("stargazers_count").alias("stars_count"),
        age.alias("repo_age_days"),
        rate.alias("stars_per_day"),
    )


def original_repos(staged: DataFrame) -> DataFrame:
    """Keep rows that are neither forks nor archived; a NULL flag drops the row."""
    return staged.filter((F.col("is_fork") == F.lit(False)) & (F.col("is_archived") == F.lit(False)))


def tier_of(stars: Column) -> Column:
    expr = None
    for minimum, label in TIERS:
        cond = stars >= minimum
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TIER_DEFAULT)


def activity_of(days_since_push: Column) -> Column:
    expr = None
    for maximum, label in ACTIVITY:
        cond = days_since_push <= maximum
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(ACTIVITY_DEFAULT)


def star_fork_ratio(stars: Column, forks: Column) -> Column:
    """Stars per fork to two places, exactly rounded; NULL without forks."""
    return ratio_rounded(stars, forks, 2)


def popularity_tier(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("repo_id"),
        F.col("stargazers_count").alias("stars_count"),
        tier_of(F.col("stargazers_count")).alias("popularity_tier"),
    )


def star_to_fork_ratio(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("repo_id"),
        F.col("stargazers_count").alias("stars_count"),
        "forks_count",
        star_fork_ratio(F.col("stargazers_count"), F.col("forks_count")).alias("star_to_fork_ratio"),
    )


def activity_status(raw: DataFrame, as_of: dt.date) -> DataFrame:
    days = days_between(F.col("pushed_at"), as_of)
    return raw.select(
        F.col("id").alias("repo_id"),
        "pushed_at",
        days.alias("days_since_last_push"),
        activity_of(days).alias("activity_status"),
    )


def categorize(raw: DataFrame, taxonomy=None, default: str | None = None) -> DataFrame:
    """Category of each repository's search term under the full (or a given) taxonomy."""
    taxonomy = FULL_TAXONOMY if taxonomy is None else taxonomy
    default = FULL_DEFAULT if default is None else default
    return raw.select(
        F.col("id").alias("repo_id"),
        "search_query",
        category_of(F.col("search_query"), taxonomy, default).alias("ai_category"),
    )


def categorize_coarse(raw: DataFrame) -> DataFrame:
    """Category under the five-category coarse taxonomy, else ``Other AI``."""
    return raw.select(
        F.col("id").alias("repo_id"),
        "search_query",
        category_of(F.col("search_query"), COARSE_TAXONOMY, COARSE_DEFAULT).alias("coarse_category"),
    )


def growth_metrics(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Tier, fork ratio, push activity and category of every original repository.

    The shared input of all marts; a projection over ``original_repos``.
    """
    days = days_between(F.col("pushed_at"), as_of)
    derived = {
        "popularity_tier": tier_of(F.col("stars_count")),
        "star_to_fork_ratio": star_fork_ratio(F.col("stars_count"), F.col("forks_count")),
        "days_since_last_push": days,
        "activity_status": activity_of(days),
        "ai_category": category_of(F.col("search_query"), FULL_TAXONOMY, FULL_DEFAULT),
    }
    originals = original_repos(staged)
    return originals.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in GROWTH_COLUMNS])


def dim_repositories(metrics: DataFrame, now: dt.datetime) -> DataFrame:
    """The repository dimension: growth metrics less internal columns, stamped ``loaded_at``."""
    return metrics.select(
        *[F.col(c) for c in DIMENSION_COLUMNS if c != "loaded_at"], ntz(now).alias("loaded_at")
    )
