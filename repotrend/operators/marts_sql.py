"""Expected-result SQL (DuckDB dialect) for the language marts, report totals and roll-ups."""

from repotrend.operators.history_sql import TRENDING_REPOS_SQL
from repotrend.operators.metrics_sql import GROWTH_METRICS_SQL, exact_round

LANGUAGE_STATS_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL})
SELECT primary_language AS language, count(*) AS repo_count, count(DISTINCT owner) AS unique_owners,
       CAST(sum(stars_count) AS BIGINT) AS total_stars,
       {exact_round("sum(stars_count)", "count(stars_count)", 0)} AS avg_stars,
       max(stars_count) AS max_stars, CAST(sum(forks_count) AS BIGINT) AS total_forks,
       {exact_round("sum(forks_count)", "count(forks_count)", 0)} AS avg_forks,
       round(avg(stars_per_day), 2) AS avg_stars_per_day,
       {exact_round("sum(repo_age_days)", "count(repo_age_days)", 0)} AS avg_repo_age_days,
       max(extracted_at) AS extracted_at
FROM gm WHERE primary_language IS NOT NULL GROUP BY primary_language
"""

MEDIAN_STARS_EXACT_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL})
SELECT primary_language AS language, CAST(quantile_disc(stars_count, 0.5) AS BIGINT) AS median_stars
FROM gm WHERE primary_language IS NOT NULL GROUP BY primary_language
"""

TOP_REPOS_PER_LANGUAGE_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL}),
ranked AS (SELECT primary_language, full_name, row_number() OVER (
             PARTITION BY primary_language ORDER BY stars_count DESC NULLS LAST, repo_id) AS rn
           FROM gm WHERE primary_language IS NOT NULL)
SELECT primary_language AS language, list(full_name ORDER BY rn) AS top_5_repos
FROM ranked WHERE rn <= 5 GROUP BY primary_language
"""

LANGUAGE_RANKS_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL}),
agg AS (SELECT primary_language AS language, CAST(sum(stars_count) AS BIGINT) AS total_stars,
               count(*) AS repo_count FROM gm WHERE primary_language IS NOT NULL GROUP BY 1)
SELECT language, total_stars, repo_count,
       row_number() OVER (ORDER BY total_stars DESC NULLS LAST, language) AS language_rank_by_stars,
       row_number() OVER (ORDER BY repo_count DESC, language) AS language_rank_by_repos
FROM agg
"""

STAR_SHARE_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL}),
agg AS (SELECT primary_language AS language, CAST(sum(stars_count) AS BIGINT) AS total_stars
        FROM gm WHERE primary_language IS NOT NULL GROUP BY 1),
tot AS (SELECT CAST(sum(total_stars) AS BIGINT) AS grand FROM agg)
SELECT language, total_stars, {exact_round("total_stars * 100", "grand", 2)} AS pct_of_total_stars
FROM agg, tot
"""

LANGUAGE_BREAKDOWN_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL})
SELECT primary_language AS language, count(*) AS repo_count, avg(stars_count) AS avg_stars,
       CAST(sum(stars_count) AS BIGINT) AS total_stars
FROM gm GROUP BY primary_language
"""

RAW_TOTALS_SQL = """
SELECT count(DISTINCT id) AS total_repos, CAST(coalesce(sum(stargazers_count), 0) AS BIGINT) AS total_stars,
       CAST(coalesce(sum(forks_count), 0) AS BIGINT) AS total_forks, count(DISTINCT language) AS total_languages
FROM repositories
"""

CURATED_TOTALS_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL})
SELECT count(*) AS repo_count, CAST(coalesce(sum(stars_count), 0) AS BIGINT) AS total_stars,
       CAST(coalesce(sum(forks_count), 0) AS BIGINT) AS total_forks,
       count(DISTINCT primary_language) AS languages
FROM gm
"""

ACTIVITY_DISTRIBUTION_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL}),
c AS (SELECT activity_status, count(*) AS repo_count FROM gm GROUP BY 1)
SELECT activity_status, repo_count,
       {exact_round("repo_count * 100", "(SELECT count(*) FROM gm)", 2)} AS pct
FROM c
"""

GROWTH_BY_CATEGORY_SQL = f"""
WITH t AS ({TRENDING_REPOS_SQL})
SELECT ai_category, count(*) AS repo_count, count(stars_gained_1d) AS repos_with_1d,
       CAST(sum(stars_gained_1d) AS BIGINT) AS total_gained_1d, CAST(sum(stars_gained_7d) AS BIGINT) AS total_gained_7d,
       CAST(sum(stars_gained_30d) AS BIGINT) AS total_gained_30d, CAST(sum(stars_count) AS BIGINT) AS total_stars
FROM t GROUP BY ai_category
"""

MOST_STARRED_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL})
SELECT row_number() OVER (ORDER BY stars_count DESC NULLS LAST, repo_id) AS position,
       repo_id, full_name, primary_language, stars_count
FROM gm
"""

TOPIC_POPULARITY_SQL = """
WITH tagged AS (SELECT DISTINCT id, stargazers_count, unnest(topics) AS topic
                FROM repositories WHERE fork = false AND archived = false)
SELECT topic, count(*) AS repo_count, CAST(sum(stargazers_count) AS BIGINT) AS total_stars
FROM tagged WHERE topic IS NOT NULL GROUP BY topic
"""
