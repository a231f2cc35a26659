"""Each job against an independently written DuckDB query over the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from repotrend.operators import history_sql, marts_sql, metrics_sql, monitoring_sql, reports_sql, search_sql, timelines_sql, trends_sql
from repotrend.plans import jobs
from repotrend.sources import responses_sql

CASES = {
    "stage_repositories": (jobs.stage_repositories, metrics_sql.STAGE_REPOSITORIES_SQL),
    "growth_metrics": (jobs.growth_metrics, metrics_sql.GROWTH_METRICS_SQL),
    "categorize_coarse": (jobs.categorize_coarse, metrics_sql.CATEGORIZE_COARSE_SQL),
    "star_to_fork_ratio": (jobs.star_to_fork_ratio, metrics_sql.STAR_TO_FORK_RATIO_SQL),
    "previous_snapshot": (jobs.previous_snapshot, history_sql.PREVIOUS_SNAPSHOT_SQL),
    "nearest_snapshot": (jobs.nearest_snapshot, history_sql.NEAREST_SNAPSHOT_SQL),
    "star_growth": (jobs.star_growth, history_sql.STAR_GROWTH_SQL),
    "trending_repos": (jobs.trending_repos, history_sql.TRENDING_REPOS_SQL),
    "daily_star_counts": (jobs.daily_star_counts, history_sql.DAILY_STAR_COUNTS_SQL),
    "backfill_star_history": (jobs.backfill_star_history, history_sql.BACKFILL_STAR_HISTORY_SQL),
    "backfill_history_carry_forward": (jobs.backfill_history_carry_forward, history_sql.BACKFILL_CARRY_FORWARD_SQL),
    "language_stats": (jobs.language_stats, marts_sql.LANGUAGE_STATS_SQL),
    "median_stars_exact": (jobs.median_stars_exact, marts_sql.MEDIAN_STARS_EXACT_SQL),
    "top_repos_per_language": (jobs.top_repos_per_language, marts_sql.TOP_REPOS_PER_LANGUAGE_SQL),
    "language_ranks": (jobs.language_ranks, marts_sql.LANGUAGE_RANKS_SQL),
    "star_share": (jobs.star_share, marts_sql.STAR_SHARE_SQL),
    "language_breakdown": (jobs.language_breakdown, marts_sql.LANGUAGE_BREAKDOWN_SQL),
    "raw_totals": (jobs.raw_totals, marts_sql.RAW_TOTALS_SQL),
    "curated_totals": (jobs.curated_totals, marts_sql.CURATED_TOTALS_SQL),
    "activity_distribution": (jobs.activity_distribution, marts_sql.ACTIVITY_DISTRIBUTION_SQL),
    "growth_by_category": (jobs.growth_by_category, marts_sql.GROWTH_BY_CATEGORY_SQL),
    "most_starred": (jobs.most_starred, marts_sql.MOST_STARRED_SQL),
    "topic_popularity": (jobs.topic_popularity, marts_sql.TOPIC_POPULARITY_SQL),
    "upsert_repositories": (jobs.upsert_repositories, search_sql.UPSERT_REPOSITORIES_SQL),
    "top_per_query": (jobs.top_per_query, search_sql.TOP_PER_QUERY_SQL),
    "match_terms": (jobs.match_terms, search_sql.MATCH_TERMS_SQL),
    "search_filter": (jobs.search_filter, search_sql.SEARCH_FILTER_SQL),
    "check_unique": (jobs.check_unique, search_sql.CHECK_UNIQUE_SQL),
    "check_range": (jobs.check_range, search_sql.CHECK_RANGE_SQL),
    "check_not_null": (jobs.check_not_null, search_sql.CHECK_NOT_NULL_SQL),
    "valid_pages": (jobs.valid_pages, responses_sql.VALID_PAGES_SQL),
    "search_hits": (jobs.search_hits, responses_sql.SEARCH_HITS_SQL),
    "flatten_records": (jobs.flatten_records, responses_sql.FLATTEN_RECORDS_SQL),
    "repo_details": (jobs.repo_details, responses_sql.REPO_DETAILS_SQL),
    "repo_languages": (jobs.repo_languages, responses_sql.REPO_LANGUAGES_SQL),
    "repo_topics": (jobs.repo_topics, responses_sql.REPO_TOPICS_SQL),
    "repo_contributors": (jobs.repo_contributors, responses_sql.REPO_CONTRIBUTORS_SQL),
    "repo_releases": (jobs.repo_releases, responses_sql.REPO_RELEASES_SQL),
    "effective_velocity": (jobs.effective_velocity, reports_sql.EFFECTIVE_VELOCITY_SQL),
    "top_lifetime_velocity": (jobs.top_lifetime_velocity, reports_sql.TOP_LIFETIME_VELOCITY_SQL),
    "category_leaderboard": (jobs.category_leaderboard, reports_sql.CATEGORY_LEADERBOARD_SQL),
    "trending_page": (jobs.trending_page, reports_sql.TRENDING_PAGE_SQL),
    "growth_by_language": (jobs.growth_by_language, reports_sql.GROWTH_BY_LANGUAGE_SQL),
    "browse": (jobs.browse, reports_sql.BROWSE_SQL),
    "browse_table": (jobs.browse_table, reports_sql.BROWSE_TABLE_SQL),
    "recently_pushed": (jobs.recently_pushed, reports_sql.RECENTLY_PUSHED_SQL),
    "top_by_term": (jobs.top_by_term, reports_sql.TOP_BY_TERM_SQL),
    "filter_facets": (jobs.filter_facets, reports_sql.FILTER_FACETS_SQL),
    "run_summary": (jobs.run_summary, reports_sql.RUN_SUMMARY_SQL),
    "lifetime_velocity": (jobs.lifetime_velocity, reports_sql.LIFETIME_VELOCITY_SQL),
    "original_repos": (jobs.original_repos, reports_sql.ORIGINAL_REPOS_SQL),
    "dim_repositories": (jobs.dim_repositories, reports_sql.DIM_REPOSITORIES_SQL),
    "popularity_tier": (jobs.popularity_tier, reports_sql.POPULARITY_TIER_SQL),
    "activity_status": (jobs.activity_status, reports_sql.ACTIVITY_STATUS_SQL),
    "stars_histogram": (jobs.stars_histogram, reports_sql.STARS_HISTOGRAM_SQL),
    "check_recency": (jobs.check_recency, reports_sql.CHECK_RECENCY_SQL),
    "daily_snapshot": (jobs.daily_snapshot, reports_sql.DAILY_SNAPSHOT_SQL),
    "evolve_history": (jobs.evolve_history, reports_sql.EVOLVE_HISTORY_SQL),
    "merge_snapshots": (jobs.merge_snapshots, reports_sql.MERGE_SNAPSHOTS_SQL),
    "ingest_search_responses": (jobs.ingest_search_responses, reports_sql.INGEST_SEARCH_RESPONSES_SQL),
    "harvest": (jobs.harvest, reports_sql.HARVEST_SQL),
    "contributor_counts": (jobs.contributor_counts, reports_sql.CONTRIBUTOR_COUNTS_SQL),
    "repo_language_shares": (jobs.repo_language_shares, reports_sql.REPO_LANGUAGE_SHARES_SQL),
    "quality_report": (jobs.quality_report, reports_sql.QUALITY_REPORT_SQL),
    "top_languages": (jobs.top_languages, reports_sql.TOP_LANGUAGES_SQL),
    "trending_cards": (jobs.trending_cards, reports_sql.TRENDING_CARDS_SQL),
    "daily_refresh": (jobs.daily_refresh, reports_sql.DAILY_REFRESH_SQL),
    "weekly_growth_ranking": (jobs.weekly_growth_ranking, reports_sql.WEEKLY_GROWTH_RANKING_SQL),
    "rank_in_category": (jobs.rank_in_category, reports_sql.RANK_IN_CATEGORY_SQL),
    "rank_by_velocity": (jobs.rank_by_velocity, reports_sql.RANK_BY_VELOCITY_SQL),
    "categorize": (jobs.categorize, metrics_sql.CATEGORIZE_SQL),
    "health_report": (jobs.health_report, reports_sql.HEALTH_REPORT_SQL),
    "failed_loads": (jobs.failed_loads, reports_sql.FAILED_LOADS_SQL),
    "weekly_refresh": (jobs.weekly_refresh, reports_sql.WEEKLY_REFRESH_SQL),
    "star_surges": (jobs.star_surges, trends_sql.STAR_SURGES_SQL),
    "growth_timeline": (jobs.growth_timeline, trends_sql.GROWTH_TIMELINE_SQL),
    "search_term_review": (jobs.search_term_review, search_sql.SEARCH_TERM_REVIEW_SQL),
    "repo_profiles": (jobs.repo_profiles, reports_sql.REPO_PROFILES_SQL),
    "refresh_terms": (jobs.refresh_terms, reports_sql.REFRESH_TERMS_SQL),
    "build_models": (jobs.build_models, reports_sql.BUILD_MODELS_SQL),
    "name_history": (jobs.name_history, timelines_sql.NAME_HISTORY_SQL),
    "star_milestones": (jobs.star_milestones, timelines_sql.STAR_MILESTONES_SQL),
    "replay_trending": (jobs.replay_trending, timelines_sql.REPLAY_TRENDING_SQL),
    "reconcile_history": (jobs.reconcile_history, timelines_sql.RECONCILE_HISTORY_SQL),
    "qualified_search": (jobs.qualified_search, search_sql.QUALIFIED_SEARCH_SQL),
    "star_forecast": (jobs.star_forecast, monitoring_sql.STAR_FORECAST_SQL),
    "observability_report": (jobs.observability_report, monitoring_sql.OBSERVABILITY_REPORT_SQL),
    "momentum_shift": (jobs.momentum_shift, reports_sql.MOMENTUM_SHIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
