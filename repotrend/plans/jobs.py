"""Jobs over a folder of landed tables, one per published result.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from the
folder (``repositories``, ``repo_hits``, ``api_responses``,
``star_observations``, ``star_snapshots``, ``search_terms``), and returns a
DataFrame.  The marts (``dim_repositories``, ``trending_repos``,
``language_trends``) are published under one lasting root per folder, where each
run replaces the last; other jobs that write use a fresh folder in the session's
shared scratch space.  Global ranks are numbered while a job is being built.

The run clock: ``as_of`` is the run date ``AS_OF`` and ``now`` is noon of that
day.  Operators take both as arguments; only these jobs pick them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrend.operators import forecast, marts, metrics, quality, ranking, reports, search, timelines, trends, volumes
from repotrend.operators import history as hist
from repotrend.operators.merge import upsert_into
from repotrend.plans import models
from repotrend.plans import refresh as runs
from repotrend.sources import expiry
from repotrend.sources import responses as resp
from repotrend.sources.tables import (
    lasting_root,
    new_run_folder,
    publish,
    read_days,
    read_table,
    register_parts,
    table_path,
    write_days,
    write_version,
)

# Parameters of the published report views.
TRENDING_PAGE = 3
PAGE_SIZE = 15
BROWSE_LANGUAGES = ("Python", "Rust")
BROWSE_STATUSES = ("Very Active", "Active", "Moderate")
BROWSE_MIN_STARS = 1000
TERM_PATTERN = "llm"
SEARCH_MIN_STARS = 100
SEARCH_LANGUAGE = "python"
SEARCH_CREATED_AFTER = dt.date(2024, 1, 1)
SEARCH_PUSHED_AFTER = dt.date(2026, 6, 1)
AS_OF = dt.date(2026, 7, 31)
RUN_HOUR = 12


@dataclass(frozen=True)
class Clock:
    as_of: dt.date
    now: dt.datetime


def run_clock(spark: SparkSession, folder: str) -> Clock:
    """The run date ``AS_OF``, and ``now`` at noon of that day."""
    return Clock(AS_OF, dt.datetime.combine(AS_OF, dt.time(RUN_HOUR)))


def _raw(spark, folder):
    return read_table(spark, folder, "repositories")


def _snapshots(spark, folder):
    return read_table(spark, folder, "star_snapshots")


def _responses(spark, folder):
    return read_table(spark, folder, "api_responses")


def _staged(spark, folder, clock=None):
    clock = clock or run_clock(spark, folder)
    return metrics.stage_repositories(_raw(spark, folder), clock.as_of)


def _metrics(spark, folder, clock=None):
    clock = clock or run_clock(spark, folder)
    return metrics.growth_metrics(_staged(spark, folder, clock), clock.as_of)


def _dim(spark, folder):
    clock = run_clock(spark, folder)
    return metrics.dim_repositories(_metrics(spark, folder, clock), clock.now)


def _trending_base(spark, folder):
    clock = run_clock(spark, folder)
    growth = hist.star_growth(_snapshots(spark, folder), clock.as_of)
    return marts.trending_base(_metrics(spark, folder, clock), growth)


def _by_velocity(spark, folder):
    return marts.with_ranks(_trending_base(spark, folder), ranking.rank_by_velocity)


def _published(df, folder, name):
    """``df`` written over the lasting table ``name`` and read back."""
    spark = df.sparkSession
    return spark.read.parquet(write_version(df, lasting_root(spark, folder, name)))


# --- sources and merges -------------------------------------------------------

def valid_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages a paging client reads; loads that failed are written to a report with their error statuses."""
    responses = _responses(spark, folder)
    write_version(resp.failed_loads(responses), new_run_folder(spark, "pages") + "/failed_loads")
    return resp.valid_pages(responses)


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return resp.search_hits(_responses(spark, folder))


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    return resp.flatten_records(_responses(spark, folder))


def repo_details(spark: SparkSession, folder: str) -> DataFrame:
    return resp.repo_details(_responses(spark, folder))


def repo_languages(spark: SparkSession, folder: str) -> DataFrame:
    return resp.repo_languages(_responses(spark, folder))


def repo_topics(spark: SparkSession, folder: str) -> DataFrame:
    return resp.repo_topics(_responses(spark, folder))


def repo_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return resp.repo_contributors(_responses(spark, folder))


def repo_releases(spark: SparkSession, folder: str) -> DataFrame:
    return resp.repo_releases(_responses(spark, folder))


def failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Search loads that failed (any status other than success or rate limit), with their error statuses."""
    return resp.failed_loads(_responses(spark, folder))


def ingest_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every valid search page into the raw table; the merged table is written and read back."""
    responses = _responses(spark, folder)
    root = new_run_folder(spark, "ingest")
    hits = spark.read.parquet(write_version(resp.ingestible_records(responses), f"{root}/hits"))
    write_version(resp.failed_loads(responses), f"{root}/failed_loads")
    register_parts(spark, f"{root}/repositories", table_path(folder, "repositories"))
    return upsert_into(f"{root}/repositories", hits)


def upsert_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest hit batch into the raw table; buckets that it touches are written anew and switched over."""
    root = new_run_folder(spark, "upsert") + "/repositories"
    register_parts(spark, root, table_path(folder, "repositories"))
    return upsert_into(root, read_table(spark, folder, "repo_hits"))


# --- history ------------------------------------------------------------------

def previous_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return hist.previous_snapshot(_snapshots(spark, folder), run_clock(spark, folder).as_of)


def daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    clock = run_clock(spark, folder)
    return hist.daily_snapshot(_metrics(spark, folder, clock), _snapshots(spark, folder), clock.as_of, clock.now)


def nearest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return hist.nearest_snapshot(_snapshots(spark, folder), run_clock(spark, folder).as_of)


def star_growth(spark: SparkSession, folder: str) -> DataFrame:
    return hist.star_growth(_snapshots(spark, folder), run_clock(spark, folder).as_of)


def evolve_history(spark: SparkSession, folder: str) -> DataFrame:
    """Widen the first-schema history and persist it, partitioned by day, for later merges."""
    warehouse = runs.Warehouse(new_run_folder(spark, "history"))
    widened = hist.evolve_history(_snapshots(spark, folder))
    write_days(widened, warehouse.history)
    written = read_days(spark, warehouse.history)
    return widened.limit(0) if written is None else written.select(*runs.HISTORY_ORDER)


def merge_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge today's snapshot batch into the history, replacing one day."""
    clock = run_clock(spark, folder)
    warehouse = runs.Warehouse(new_run_folder(spark, "merge"))
    runs.initialise(spark, warehouse, table_path(folder, "repositories"), table_path(folder, "star_snapshots"))
    runs.snapshot_day(spark, warehouse, _metrics(spark, folder, clock), clock.as_of, clock.now)
    return runs.read_history(spark, warehouse)


def backfill_star_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.backfill_star_history(read_table(spark, folder, "star_observations"), _raw(spark, folder))


def backfill_history_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    clock = run_clock(spark, folder)
    return hist.backfill_carry_forward(
        read_table(spark, folder, "star_observations"), _raw(spark, folder), _snapshots(spark, folder), clock.as_of
    )


def daily_star_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hist.daily_star_counts(read_table(spark, folder, "star_observations"))


def star_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days with more new stars than the week before; negative counts are reading errors and left out."""
    observed = read_table(spark, folder, "star_observations").where("stars_count >= 0")
    return trends.star_surges(hist.backfill_star_history(observed, _raw(spark, folder)))


def growth_timeline(spark: SparkSession, folder: str) -> DataFrame:
    clock = run_clock(spark, folder)
    return trends.growth_timeline(_snapshots(spark, folder), _metrics(spark, folder, clock), clock.as_of)


def name_history(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.name_history(read_table(spark, folder, "star_observations"))


def star_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.star_milestones(_snapshots(spark, folder), _raw(spark, folder))


def star_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.star_forecast(_snapshots(spark, folder), run_clock(spark, folder).as_of)


def replay_trending(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.replay_trending(_snapshots(spark, folder), _raw(spark, folder))


def reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where the deployed history differs from the one rebuilt from the observation log."""
    rebuilt = backfill_history_carry_forward(spark, folder)
    return timelines.reconcile_history(_snapshots(spark, folder), rebuilt, _raw(spark, folder), run_clock(spark, folder).as_of)


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged view, the growth metrics table and an incremental history; read back the table."""
    clock = run_clock(spark, folder)
    warehouse = new_run_folder(spark, "publish")
    staged = publish(_staged(spark, folder, clock), warehouse, "staging", "repositories", kind="view")
    growth = publish(metrics.growth_metrics(staged, clock.as_of), warehouse, "intermediate", "growth_metrics")
    publish(
        hist.evolve_history(_snapshots(spark, folder)), warehouse, "marts", "star_history",
        kind="incremental", partition_by="snapshot_date",
    )
    return growth


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the seven models under the folder's lasting root, and list them."""
    clock = run_clock(spark, folder)
    return models.build_models(
        spark, lasting_root(spark, folder, "models"), table_path(folder, "repositories"), table_path(folder, "star_snapshots"),
        clock.as_of, clock.now,
    )


# --- metrics ------------------------------------------------------------------

def stage_repositories(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def lifetime_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.lifetime_velocity(_raw(spark, folder), run_clock(spark, folder).as_of)


def original_repos(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.original_repos(_staged(spark, folder))


def popularity_tier(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.popularity_tier(_raw(spark, folder))


def star_to_fork_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.star_to_fork_ratio(_raw(spark, folder))


def activity_status(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.activity_status(_raw(spark, folder), run_clock(spark, folder).as_of)


def categorize(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.categorize(_raw(spark, folder))


def categorize_coarse(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.categorize_coarse(_raw(spark, folder))


def growth_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics(spark, folder)


def dim_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimension over the previous one and read it back."""
    return _published(_dim(spark, folder), folder, "dim_repositories")


# --- marts and rankings -------------------------------------------------------

def trending_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trending table over the previous one and read it back."""
    return _published(trending_plan(spark, folder), folder, "trending_repos")


def trending_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The trending table without publishing it."""
    return marts.with_ranks(_trending_base(spark, folder), ranking.rank_in_category, ranking.rank_by_velocity)


def rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_in_category(_metrics(spark, folder).select("repo_id", "ai_category", "stars_count"))


def rank_by_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_by_velocity(_trending_base(spark, folder).select("repo_id", "stars_gained_1d"))


def weekly_growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Trending repositories ranked by stars gained over about a week rather than one day."""
    return marts.with_ranks(_trending_base(spark, folder), ranking.rank_by_weekly_growth).select(
        "repo_id", "full_name", "ai_category", "stars_count", "stars_gained_7d", "avg_daily_stars_7d",
        "rank_by_weekly_growth",
    )


def momentum_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Trending repositories with their recent (seven-day) pace against their lifetime pace."""
    return marts.momentum_shift(_trending_base(spark, folder))


def effective_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.effective_velocity(_trending_base(spark, folder))


def trending_cards(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trending_cards(_by_velocity(spark, folder))


def trending_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trending_page(_by_velocity(spark, folder), TRENDING_PAGE, PAGE_SIZE)


def top_lifetime_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_lifetime_velocity(_trending_base(spark, folder))


def category_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_leaderboard(_trending_base(spark, folder))


def growth_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return marts.growth_by_language(_trending_base(spark, folder))


def growth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return marts.growth_by_category(_trending_base(spark, folder))


def language_stats(spark: SparkSession, folder: str) -> DataFrame:
    return marts.language_stats(_metrics(spark, folder))


def median_stars_approx(spark: SparkSession, folder: str) -> DataFrame:
    return marts.median_stars_approx(_metrics(spark, folder))


def median_stars_exact(spark: SparkSession, folder: str) -> DataFrame:
    return marts.median_stars_exact(_metrics(spark, folder))


def top_repos_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_repos_per_language(_metrics(spark, folder))


def language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Write the language mart over the previous one and read it back."""
    return _published(marts.language_trends(_metrics(spark, folder)), folder, "language_trends")


def language_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return marts.language_ranks(_metrics(spark, folder))


def star_share(spark: SparkSession, folder: str) -> DataFrame:
    return marts.star_share(_metrics(spark, folder))


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_languages(marts.language_trends(_metrics(spark, folder)))


def approx_unique_owners(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_unique_owners(_metrics(spark, folder))


# --- reports over the dimension and the raw table -----------------------------

def language_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.language_breakdown(_dim(spark, folder))


def filter_facets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_facets(_dim(spark, folder))


def raw_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_totals(_raw(spark, folder))


def curated_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.curated_totals(_dim(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.run_summary(_staged(spark, folder))


def activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.activity_distribution(_dim(spark, folder))


def stars_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stars_histogram(_dim(spark, folder))


def browse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.browse(_dim(spark, folder), BROWSE_LANGUAGES, BROWSE_STATUSES, BROWSE_MIN_STARS)


def browse_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.browse_table(browse(spark, folder))


def recently_pushed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recently_pushed(_dim(spark, folder))


def top_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_by_term(_dim(spark, folder), TERM_PATTERN)


def most_starred(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_starred(_dim(spark, folder))


def topic_popularity(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.topic_popularity(raw.filter((F.col("fork") == F.lit(False)) & (F.col("archived") == F.lit(False))))


def contributor_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contributor_counts(resp.repo_contributors(_responses(spark, folder)))


def repo_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every repository with its languages, topics, contributors and releases.

    The responses are scanned once and dealt out by endpoint; each kind of side data reads its own part.
    """
    side = _responses(spark, folder).where(F.col("endpoint").isin(list(resp.SIDE_ENDPOINTS)))
    path = new_run_folder(spark, "side")
    side.write.partitionBy("endpoint").parquet(path)
    profiles = resp.side_profiles(spark.read.schema(side.schema).parquet(path))
    return reports.repo_profiles(_raw(spark, folder), profiles)


def repo_language_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repo_language_shares(resp.repo_languages(_responses(spark, folder)))


# --- search -------------------------------------------------------------------

def search_filter(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_filter(
        _raw(spark, folder), SEARCH_MIN_STARS, SEARCH_LANGUAGE, SEARCH_CREATED_AFTER, SEARCH_PUSHED_AFTER
    )


def match_terms(spark: SparkSession, folder: str) -> DataFrame:
    return search.match_terms(_raw(spark, folder), read_table(spark, folder, "search_terms"))


def top_per_query(spark: SparkSession, folder: str) -> DataFrame:
    return search.top_per_query(read_table(spark, folder, "repo_hits"))


def harvest(spark: SparkSession, folder: str) -> DataFrame:
    return search.harvest(_raw(spark, folder), read_table(spark, folder, "search_terms"))


def qualified_search(spark: SparkSession, folder: str) -> DataFrame:
    return search.qualified_search(
        _raw(spark, folder), read_table(spark, folder, "search_terms"), min_stars=SEARCH_MIN_STARS,
        language=SEARCH_LANGUAGE, created_after=SEARCH_CREATED_AFTER, pushed_after=SEARCH_PUSHED_AFTER,
    )


def search_term_review(spark: SparkSession, folder: str) -> DataFrame:
    terms, hits = (read_table(spark, folder, name) for name in ("search_terms", "repo_hits"))
    return search.search_term_review(terms, hits, _raw(spark, folder))


# --- checks -------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(
        _snapshots(spark, folder), ["repo_id", "full_name", "stars_count", "snapshot_date"],
        ["repo_id", "snapshot_date", "extracted_at"],
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_snapshots(spark, folder), ["repo_id", "snapshot_date"])


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_range(_raw(spark, folder), "id", ["stargazers_count", "forks_count"], min_value=0)


def check_recency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_recency(_raw(spark, folder), "extracted_at", run_clock(spark, folder).now)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every declared check, write the report and read it back."""
    clock = run_clock(spark, folder)
    staged = _staged(spark, folder, clock)
    growth = hist.star_growth(_snapshots(spark, folder), clock.as_of)
    report = quality.quality_report(_raw(spark, folder), staged, _snapshots(spark, folder), growth, clock.now)
    root = new_run_folder(spark, "checks") + "/quality_report"
    return spark.read.parquet(write_version(report, root))


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    clock = run_clock(spark, folder)
    growth_input = _metrics(spark, folder, clock)
    dim = metrics.dim_repositories(growth_input, clock.now)
    growth = hist.star_growth(_snapshots(spark, folder), clock.as_of)
    return quality.health_report(
        _raw(spark, folder), dim, marts.trending_base(growth_input, growth),
        marts.language_trends(growth_input), clock.now,
    )


def observability_report(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.observability_report(_responses(spark, folder), read_table(spark, folder, "star_observations"))


# --- refresh runs -------------------------------------------------------------

def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One daily run against a fresh warehouse seeded from the folder's raw table and history."""
    clock = run_clock(spark, folder)
    warehouse = runs.Warehouse(new_run_folder(spark, "daily"))
    runs.initialise(spark, warehouse, table_path(folder, "repositories"), table_path(folder, "star_snapshots"))
    return runs.refresh(spark, _responses(spark, folder), warehouse, clock.as_of, clock.now)


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly run: every listed term with its own cap, marts rebuilt, history kept."""
    clock = run_clock(spark, folder)
    warehouse = runs.Warehouse(new_run_folder(spark, "weekly"))
    runs.initialise(spark, warehouse, table_path(folder, "repositories"), table_path(folder, "star_snapshots"))
    terms = read_table(spark, folder, "search_terms")
    return runs.refresh(spark, _responses(spark, folder), warehouse, clock.as_of, clock.now, terms=terms)


def refresh_terms(spark: SparkSession, folder: str) -> DataFrame:
    """One run for the terms of the daily list, each request capped at its term's limit; reported term by term."""
    clock = run_clock(spark, folder)
    warehouse = runs.Warehouse(new_run_folder(spark, "terms"))
    runs.initialise(spark, warehouse, table_path(folder, "repositories"), table_path(folder, "star_snapshots"))
    terms = read_table(spark, folder, "search_terms").where("in_daily_run").select("term", "max_repos")
    return runs.refresh_terms(spark, _responses(spark, folder), terms, warehouse, clock.as_of, clock.now)


def expired_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh twice into one warehouse, and list what the second run left behind there."""
    clock = run_clock(spark, folder)
    warehouse = runs.Warehouse(new_run_folder(spark, "expiry"))
    runs.initialise(spark, warehouse, table_path(folder, "repositories"), table_path(folder, "star_snapshots"))
    for _ in range(2):
        runs.refresh(spark, _responses(spark, folder), warehouse, clock.as_of, clock.now)
    return expiry.expired_files(spark, warehouse.root, dt.datetime.now(dt.timezone.utc), in_use=[warehouse.root])
