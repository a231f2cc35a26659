"""Expected-result SQL (DuckDB dialect) for the report operators, the harvest and the merges."""

from repotrend.operators.history_sql import _PREVIOUS_BODY, _REDUCED, STAR_GROWTH_SQL, TRENDING_REPOS_SQL
from repotrend.operators.metrics_sql import CLOCK_SQL, GROWTH_METRICS_SQL, STAGE_REPOSITORIES_SQL, exact_round
from repotrend.sources.responses_sql import (
    _SEARCH_PAGES,
    REPO_CONTRIBUTORS_SQL,
    REPO_LANGUAGES_SQL,
    REPO_RELEASES_SQL,
    REPO_TOPICS_SQL,
    VALID_PAGES_SQL,
)

_T = f"WITH t AS ({TRENDING_REPOS_SQL})"
_GM = f"WITH gm AS ({GROWTH_METRICS_SQL})"

EFFECTIVE_VELOCITY_SQL = f"""
{_T}
SELECT repo_id,
       CASE WHEN stars_gained_1d IS NOT NULL AND stars_gained_1d <> 0 THEN CAST(stars_gained_1d AS DOUBLE)
            ELSE stars_per_day END AS velocity,
       CASE WHEN stars_gained_1d IS NOT NULL AND stars_gained_1d <> 0 THEN 'new stars today'
            ELSE 'avg/day (lifetime)' END AS velocity_label
FROM t
"""

TOP_LIFETIME_VELOCITY_SQL = f"""
{_T}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY stars_per_day DESC NULLS LAST, repo_id) AS position,
         repo_id, full_name, primary_language, stars_count, stars_per_day FROM t)
WHERE position <= 15
"""

CATEGORY_LEADERBOARD_SQL = f"""
{_T}
SELECT ai_category, rank_in_category, repo_id, full_name, stars_count, stars_gained_7d
FROM t WHERE rank_in_category <= 5
"""

TRENDING_PAGE_SQL = f"""
{_T},
n AS (SELECT count(*) AS total_items, CAST(ceil(count(*) / 15.0) AS BIGINT) AS total_pages FROM t),
p AS (SELECT *, greatest(least(3, total_pages - 1), 0) AS shown_page FROM n)
SELECT repo_id, full_name, stars_count, stars_gained_1d, rank_by_velocity,
       CAST(shown_page AS BIGINT) AS shown_page, CAST(total_items AS BIGINT) AS total_items,
       CAST(total_pages AS BIGINT) AS total_pages
FROM t, p
WHERE rank_by_velocity BETWEEN shown_page * 15 + 1 AND shown_page * 15 + 15
"""

GROWTH_BY_LANGUAGE_SQL = f"""
{_T}
SELECT primary_language AS language, count(*) AS repo_count, count(stars_gained_1d) AS repos_with_1d,
       CAST(sum(stars_gained_1d) AS BIGINT) AS total_gained_1d, CAST(sum(stars_gained_7d) AS BIGINT) AS total_gained_7d,
       CAST(sum(stars_gained_30d) AS BIGINT) AS total_gained_30d, CAST(sum(stars_count) AS BIGINT) AS total_stars
FROM t WHERE primary_language IS NOT NULL GROUP BY primary_language
"""

BROWSE_SQL = f"""
{_GM}
SELECT repo_id, full_name, primary_language, stars_count, forks_count, open_issues_count, activity_status
FROM gm
WHERE primary_language IN ('Python', 'Rust')
  AND activity_status IN ('Very Active', 'Active', 'Moderate')
  AND stars_count >= 1000
"""

BROWSE_TABLE_SQL = f"""
WITH b AS ({BROWSE_SQL})
SELECT full_name AS "Repository",
       CASE WHEN primary_language IS NULL OR primary_language = '' THEN '—' ELSE primary_language END AS "Language",
       format('{{:,}}', coalesce(stars_count, 0)) AS "Stars",
       format('{{:,}}', coalesce(forks_count, 0)) AS "Forks",
       format('{{:,}}', coalesce(open_issues_count, 0)) AS "Issues",
       activity_status AS "Status"
FROM b
"""

RECENTLY_PUSHED_SQL = f"""
{_GM}
SELECT repo_id, full_name, pushed_at, days_since_last_push FROM gm WHERE days_since_last_push < 7
"""

TOP_BY_TERM_SQL = f"""
{_GM}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY stars_count DESC NULLS LAST, repo_id) AS position,
         repo_id, full_name, search_query, stars_count
  FROM gm WHERE contains(search_query, 'llm'))
WHERE position <= 10
"""

FILTER_FACETS_SQL = f"""
{_GM}
SELECT coalesce(list_sort(list(DISTINCT primary_language) FILTER (WHERE primary_language IS NOT NULL)), [])
         AS languages,
       max(stars_count) AS max_stars
FROM gm
"""

RUN_SUMMARY_SQL = f"""
WITH s AS ({STAGE_REPOSITORIES_SQL})
SELECT count(*) AS total_repos, CAST(sum(stars_count) AS BIGINT) AS total_stars,
       count(DISTINCT primary_language) AS unique_languages, max(extracted_at) AS last_extracted
FROM s
"""

LIFETIME_VELOCITY_SQL = f"""
WITH s AS ({STAGE_REPOSITORIES_SQL})
SELECT repo_id, stars_count, repo_age_days, stars_per_day FROM s
"""

ORIGINAL_REPOS_SQL = f"""
WITH s AS ({STAGE_REPOSITORIES_SQL})
SELECT * FROM s WHERE is_fork = false AND is_archived = false
"""

DIM_REPOSITORIES_SQL = f"""
{_GM}, clock AS ({CLOCK_SQL})
SELECT gm.* EXCLUDE (stars_per_day, is_fork, is_archived, ai_category),
       CAST(clock.as_of AS TIMESTAMP) + INTERVAL 12 HOUR AS loaded_at
FROM gm, clock
"""

POPULARITY_TIER_SQL = """
SELECT id AS repo_id, stargazers_count AS stars_count,
       CASE WHEN stargazers_count >= 10000 THEN '⭐⭐⭐⭐⭐ Mega'
            WHEN stargazers_count >= 5000 THEN '⭐⭐⭐⭐ Very Popular'
            WHEN stargazers_count >= 1000 THEN '⭐⭐⭐ Popular'
            WHEN stargazers_count >= 500 THEN '⭐⭐ Growing'
            ELSE '⭐ New' END AS popularity_tier
FROM repositories
"""

ACTIVITY_STATUS_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT id AS repo_id, pushed_at, CAST(clock.as_of - CAST(pushed_at AS DATE) AS BIGINT) AS days_since_last_push,
       CASE WHEN clock.as_of - CAST(pushed_at AS DATE) <= 7 THEN 'Very Active'
            WHEN clock.as_of - CAST(pushed_at AS DATE) <= 30 THEN 'Active'
            WHEN clock.as_of - CAST(pushed_at AS DATE) <= 90 THEN 'Moderate'
            ELSE 'Stale' END AS activity_status
FROM repositories, clock
"""

STARS_HISTOGRAM_SQL = f"""
{_GM},
b AS (SELECT min(stars_count) AS lo, max(stars_count) AS hi, (max(stars_count) - min(stars_count)) / 15.0 AS width FROM gm),
binned AS (
  SELECT CASE WHEN b.width = 0 THEN 1 ELSE least(CAST(floor((stars_count - b.lo) / b.width) AS BIGINT) + 1, 15) END AS bin
  FROM gm, b WHERE stars_count IS NOT NULL),
counts AS (SELECT bin, count(*) AS repo_count FROM binned GROUP BY bin),
bins AS (SELECT range AS bin FROM range(1, 16))
SELECT bins.bin, b.lo + (bins.bin - 1) * b.width AS lower, b.lo + bins.bin * b.width AS upper,
       coalesce(counts.repo_count, 0) AS repo_count
FROM bins CROSS JOIN b LEFT JOIN counts ON counts.bin = bins.bin
"""

CHECK_RECENCY_SQL = f"""
WITH clock AS ({CLOCK_SQL})
SELECT max(extracted_at) AS newest_extracted_at,
       coalesce(max(extracted_at) >= (SELECT CAST(as_of AS TIMESTAMP) + INTERVAL 12 HOUR - INTERVAL 7 DAY FROM clock),
                false) AS passed
FROM repositories
"""

DAILY_SNAPSHOT_SQL = f"""
WITH clock AS ({CLOCK_SQL}), {_REDUCED},
gm AS ({GROWTH_METRICS_SQL}),
prev AS ({_PREVIOUS_BODY})
SELECT gm.repo_id, gm.full_name, gm.stars_count, clock.as_of AS snapshot_date,
       CAST(clock.as_of AS TIMESTAMP) + INTERVAL 12 HOUR AS snapshot_time, gm.extracted_at,
       prev.previous_stars, prev.previous_date,
       CAST(clock.as_of - prev.previous_date AS BIGINT) AS days_since_last_snapshot,
       gm.stars_count - prev.previous_stars AS stars_gained_1d
FROM gm CROSS JOIN clock LEFT JOIN prev ON prev.repo_id = gm.repo_id
"""

EVOLVE_HISTORY_SQL = """
SELECT repo_id, full_name, stars_count, snapshot_date, CAST(NULL AS TIMESTAMP) AS snapshot_time, extracted_at,
       CAST(NULL AS BIGINT) AS previous_stars, CAST(NULL AS DATE) AS previous_date,
       CAST(NULL AS BIGINT) AS days_since_last_snapshot, CAST(NULL AS BIGINT) AS stars_gained_1d
FROM star_snapshots
"""

MERGE_SNAPSHOTS_SQL = f"""
WITH hist AS ({EVOLVE_HISTORY_SQL}),
batch AS ({DAILY_SNAPSHOT_SQL})
SELECT h.* FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.repo_id = h.repo_id AND b.snapshot_date = h.snapshot_date)
UNION ALL
SELECT h.repo_id, h.full_name, b.stars_count, h.snapshot_date, b.snapshot_time, b.extracted_at, b.previous_stars,
       b.previous_date, b.days_since_last_snapshot, b.stars_gained_1d
FROM hist h JOIN batch b ON b.repo_id = h.repo_id AND b.snapshot_date = h.snapshot_date
UNION ALL
SELECT b.* FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE b.repo_id = h.repo_id AND b.snapshot_date = h.snapshot_date)
"""

_FLAT_COLUMNS = """
CAST(j->>'id' AS BIGINT) AS id, j->>'name' AS name, j->>'full_name' AS full_name,
j->'owner'->>'login' AS owner__login, j->'owner'->>'type' AS owner__type, j->>'html_url' AS html_url,
j->>'description' AS description, j->>'homepage' AS homepage, j->>'language' AS language,
CAST(j->>'stargazers_count' AS BIGINT) AS stargazers_count,
CAST(j->>'watchers_count' AS BIGINT) AS watchers_count, CAST(j->>'forks_count' AS BIGINT) AS forks_count,
CAST(j->>'open_issues_count' AS BIGINT) AS open_issues_count, CAST(j->>'size' AS BIGINT) AS size,
CAST(j->>'private' AS BOOLEAN) AS private, CAST(j->>'fork' AS BOOLEAN) AS fork,
CAST(j->>'archived' AS BOOLEAN) AS archived, CAST(j->>'disabled' AS BOOLEAN) AS disabled,
j->'license'->>'name' AS license__name, j->'license'->>'spdx_id' AS license__spdx_id,
CAST(j->'topics' AS VARCHAR[]) AS topics,
CAST(strptime(j->>'created_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS created_at,
CAST(strptime(j->>'updated_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS updated_at,
CAST(strptime(j->>'pushed_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS pushed_at,
search_query, load_id, extracted_at
"""

INGEST_SEARCH_RESPONSES_SQL = f"""
WITH kept AS ({VALID_PAGES_SQL}),
flat AS (WITH {_SEARCH_PAGES} SELECT {_FLAT_COLUMNS}, page FROM item),
hits AS (SELECT f.* EXCLUDE (page) FROM flat f
         WHERE EXISTS (SELECT 1 FROM kept k WHERE k.load_id = f.load_id AND k.search_query = f.search_query
                                               AND k.page = f.page)),
contenders AS (SELECT *, 0 AS from_batch FROM repositories UNION ALL BY NAME SELECT *, 1 AS from_batch FROM hits)
SELECT * EXCLUDE (rn, from_batch) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, search_query DESC, from_batch DESC) AS rn
  FROM contenders)
WHERE rn = 1
"""

HARVEST_SQL = """
WITH eligible AS (SELECT * FROM repositories WHERE stargazers_count > 100),
pairs AS (
  SELECT DISTINCT t.term, r.id, r.stargazers_count
  FROM search_terms t, eligible r
  WHERE contains(lower(r.name), lower(t.term))
     OR contains(lower(r.description), lower(t.term))
     OR coalesce(len(list_filter(r.topics, lambda x: contains(lower(x), lower(t.term)))) > 0, false)),
capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY stargazers_count DESC NULLS LAST, id) AS rn
                 FROM pairs) WHERE rn <= 100),
winner AS (SELECT id, max(term) AS term FROM capped GROUP BY id)
SELECT e.* REPLACE (w.term AS search_query) FROM eligible e JOIN winner w ON w.id = e.id
"""

CONTRIBUTOR_COUNTS_SQL_TEMPLATE = """
WITH c AS ({contributors})
SELECT owner, repo, count(*) AS contributors, count(*) FILTER (WHERE type = 'Bot') AS bots,
       CAST(sum(contributions) AS BIGINT) AS total_contributions
FROM c GROUP BY owner, repo
"""

REPO_LANGUAGE_SHARES_SQL_TEMPLATE = """
WITH l AS ({languages})
SELECT owner, repo, language, bytes,
       CASE WHEN sum(bytes) OVER (PARTITION BY owner, repo) = 0 THEN NULL
            ELSE bytes / sum(bytes) OVER (PARTITION BY owner, repo) END AS share
FROM l
"""

QUALITY_REPORT_SQL = f"""
WITH clock AS ({CLOCK_SQL}),
staged AS ({STAGE_REPOSITORIES_SQL}),
growth AS ({STAR_GROWTH_SQL}),
checks AS (
  SELECT 'raw' AS table_name, 'not_null' AS check_name, 'id' AS column_name,
         count(*) FILTER (WHERE id IS NULL) AS failures FROM repositories
  UNION ALL SELECT 'staging', 'not_null', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM staged
  UNION ALL SELECT 'staging', 'not_null', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM staged
  UNION ALL SELECT 'staging', 'range', 'stars_count', count(*) FILTER (WHERE stars_count < 0) FROM staged
  UNION ALL SELECT 'staging', 'range', 'forks_count', count(*) FILTER (WHERE forks_count < 0) FROM staged
  UNION ALL SELECT 'staging', 'recency', 'extracted_at',
         CASE WHEN max(extracted_at) >= (SELECT CAST(as_of AS TIMESTAMP) + INTERVAL 12 HOUR - INTERVAL 7 DAY FROM clock)
              THEN 0 ELSE 1 END FROM staged
  UNION ALL SELECT 'history', 'not_null', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM star_snapshots
  UNION ALL SELECT 'history', 'not_null', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM star_snapshots
  UNION ALL SELECT 'history', 'not_null', 'stars_count', count(*) FILTER (WHERE stars_count IS NULL) FROM star_snapshots
  UNION ALL SELECT 'history', 'not_null', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL)
         FROM star_snapshots
  UNION ALL SELECT 'growth', 'not_null', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM growth
  UNION ALL SELECT 'growth', 'not_null', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM growth
  UNION ALL SELECT 'growth', 'not_null', 'current_stars', count(*) FILTER (WHERE current_stars IS NULL) FROM growth
  UNION ALL SELECT 'raw', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM repositories WHERE id IS NOT NULL
                                                               GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'staging', 'unique', 'repo_id', (SELECT count(*) FROM (SELECT repo_id FROM staged
                                                   WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1))
  UNION ALL SELECT 'growth', 'unique', 'repo_id', (SELECT count(*) FROM (SELECT repo_id FROM growth
                                                  WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1)))
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM checks
"""

TOP_LANGUAGES_SQL = f"""
{_GM},
agg AS (SELECT primary_language AS language, CAST(sum(stars_count) AS BIGINT) AS total_stars, count(*) AS repo_count
        FROM gm WHERE primary_language IS NOT NULL GROUP BY 1),
tot AS (SELECT CAST(sum(total_stars) AS BIGINT) AS grand FROM agg),
ranked AS (SELECT row_number() OVER (ORDER BY total_stars DESC NULLS LAST, language) AS language_rank_by_stars,
                  language, total_stars, repo_count,
                  {exact_round("total_stars * 100", "grand", 2)} AS pct_of_total_stars
           FROM agg, tot)
SELECT * FROM ranked WHERE language_rank_by_stars <= 10
"""

CONTRIBUTOR_COUNTS_SQL = CONTRIBUTOR_COUNTS_SQL_TEMPLATE.format(contributors=REPO_CONTRIBUTORS_SQL)
REPO_LANGUAGE_SHARES_SQL = REPO_LANGUAGE_SHARES_SQL_TEMPLATE.format(languages=REPO_LANGUAGES_SQL)


def _escaped(expr: str) -> str:
    """SQL escaping ``& < > " '`` for HTML, ampersand first."""
    out = f"replace({expr}, '&', '&amp;')"
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("''", "&#x27;")):
        out = f"replace({out}, '{raw}', '{entity}')"
    return out


TRENDING_CARDS_SQL = f"""
{_T},
v AS (SELECT *,
        CASE WHEN stars_gained_1d IS NOT NULL AND stars_gained_1d <> 0 THEN CAST(stars_gained_1d AS DOUBLE)
             ELSE stars_per_day END AS velocity,
        CASE WHEN stars_gained_1d IS NOT NULL AND stars_gained_1d <> 0 THEN 'new stars today'
             ELSE 'avg/day (lifetime)' END AS velocity_label
      FROM t)
SELECT repo_id, rank_by_velocity,
       {_escaped("full_name")} AS full_name_text,
       {_escaped("html_url")} AS html_url_text,
       {_escaped('''CASE WHEN description IS NULL OR description = '' THEN 'No description available'
                         WHEN length(description) > 120 THEN substr(description, 1, 117) || '...'
                         ELSE description END''')} AS description_text,
       {_escaped("coalesce(primary_language, 'Unknown')")} AS language_text,
       {_escaped("activity_status")} AS activity_text,
       CASE WHEN stars_count >= 1000000 THEN format('{{:.2f}}M', stars_count / 1000000.0)
            WHEN stars_count >= 10000 THEN format('{{:.1f}}K', stars_count / 1000.0)
            WHEN stars_count >= 1000 THEN format('{{:,}}', stars_count)
            ELSE CAST(stars_count AS VARCHAR) END AS stars_text,
       CASE WHEN velocity IS NULL THEN NULL
            WHEN velocity < 0 THEN format('{{:.0f}}', velocity)
            ELSE '+' || format('{{:.0f}}', velocity) END AS velocity_text,
       velocity_label
FROM v
"""

DAILY_REFRESH_SQL = f"""
WITH raw AS ({INGEST_SEARCH_RESPONSES_SQL})
SELECT count(*) AS total_repos, CAST(sum(stargazers_count) AS BIGINT) AS total_stars,
       count(DISTINCT language) AS unique_languages, max(extracted_at) AS last_extracted
FROM raw
"""

WEEKLY_GROWTH_RANKING_SQL = f"""
{_T}
SELECT repo_id, full_name, ai_category, stars_count, stars_gained_7d, avg_daily_stars_7d,
       row_number() OVER (ORDER BY stars_gained_7d DESC NULLS LAST, repo_id) AS rank_by_weekly_growth
FROM t
"""

RANK_IN_CATEGORY_SQL = f"""
{_GM}
SELECT repo_id, ai_category, stars_count,
       row_number() OVER (PARTITION BY ai_category ORDER BY stars_count DESC NULLS LAST, repo_id) AS rank_in_category
FROM gm
"""

RANK_BY_VELOCITY_SQL = f"""
{_T}
SELECT repo_id, stars_gained_1d, rank_by_velocity FROM t
"""

HEALTH_REPORT_SQL = f"""
{_GM}, clock AS ({CLOCK_SQL}),
newest AS (SELECT max(extracted_at) AS t FROM repositories),
sample AS (SELECT full_name FROM gm ORDER BY stars_count DESC NULLS LAST, repo_id LIMIT 1)
SELECT 'Raw repositories' AS name, count(*) > 0 AS passed, CAST(count(*) AS VARCHAR) AS value FROM repositories
UNION ALL SELECT 'Dim repositories', count(*) > 0, CAST(count(*) AS VARCHAR) FROM gm
UNION ALL SELECT 'Trending repos', count(*) > 0, CAST(count(*) AS VARCHAR) FROM gm
UNION ALL SELECT 'Language trends', count(DISTINCT primary_language) > 0, CAST(count(DISTINCT primary_language) AS VARCHAR)
          FROM gm
UNION ALL SELECT 'Data freshness (< 24h)',
          coalesce(t > (SELECT CAST(as_of AS TIMESTAMP) + INTERVAL 12 HOUR - INTERVAL 24 HOUR FROM clock), false),
          CASE WHEN t IS NULL THEN NULL
               WHEN microsecond(t) % 1000000 = 0 THEN strftime(t, '%Y-%m-%d %H:%M:%S')
               ELSE strftime(t, '%Y-%m-%d %H:%M:%S.%f') END
          FROM newest
UNION ALL SELECT 'Sample repo structure', (SELECT count(*) FROM sample) > 0, (SELECT full_name FROM sample)
"""

FAILED_LOADS_SQL = """
SELECT load_id, list_sort(list(DISTINCT status)) AS error_statuses, count(*) AS responses
FROM api_responses WHERE endpoint = 'search' AND status NOT IN (200, 403)
GROUP BY load_id
"""

WEEKLY_REFRESH_SQL = f"""
WITH kept AS ({VALID_PAGES_SQL}),
flat AS (WITH {_SEARCH_PAGES} SELECT {_FLAT_COLUMNS}, page FROM item),
hits AS (SELECT f.* EXCLUDE (page) FROM flat f
         WHERE EXISTS (SELECT 1 FROM kept k WHERE k.load_id = f.load_id AND k.search_query = f.search_query
                                               AND k.page = f.page)),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY search_query, id ORDER BY extracted_at DESC, load_id DESC) AS rn
  FROM hits) WHERE rn = 1),
capped AS (SELECT l.* FROM (
  SELECT latest.*, t.max_repos,
         row_number() OVER (PARTITION BY latest.search_query
                            ORDER BY stargazers_count DESC NULLS LAST, id) AS rn
  FROM latest JOIN search_terms t ON t.term = latest.search_query) l
  WHERE l.rn <= l.max_repos),
contenders AS (SELECT *, 0 AS from_batch FROM repositories
               UNION ALL BY NAME SELECT * EXCLUDE (rn, max_repos), 1 AS from_batch FROM capped),
raw AS (SELECT * EXCLUDE (rn, from_batch) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, search_query DESC, from_batch DESC) AS rn
  FROM contenders) WHERE rn = 1)
SELECT count(*) AS total_repos, CAST(sum(stargazers_count) AS BIGINT) AS total_stars,
       count(DISTINCT language) AS unique_languages, max(extracted_at) AS last_extracted
FROM raw
"""

MOMENTUM_SHIFT_SQL = f"""
{_T}
SELECT repo_id, full_name, ai_category, stars_count, avg_daily_stars_7d, stars_per_day,
       CASE WHEN stars_per_day = 0 THEN NULL ELSE avg_daily_stars_7d / stars_per_day END AS momentum_ratio
FROM t
"""

REPO_PROFILES_SQL = f"""
WITH l AS (SELECT concat(owner, '/', repo) AS full_name, count(*) AS language_count, sum(bytes) AS code_bytes,
                  first(language ORDER BY bytes DESC, language) AS main_language FROM ({REPO_LANGUAGES_SQL}) GROUP BY 1),
t AS (SELECT concat(owner, '/', repo) AS full_name, count(*) AS topic_count FROM ({REPO_TOPICS_SQL}) GROUP BY 1),
c AS (SELECT concat(owner, '/', repo) AS full_name, count(*) AS contributors, count(*) FILTER (type = 'Bot') AS bots,
             sum(contributions) AS total_contributions FROM ({REPO_CONTRIBUTORS_SQL}) GROUP BY 1),
r AS (SELECT concat(owner, '/', repo) AS full_name, count(*) AS release_count,
             first(tag_name ORDER BY published_at DESC NULLS LAST, release_id DESC) AS latest_tag,
             first(published_at ORDER BY published_at DESC NULLS LAST, release_id DESC) AS latest_published_at
      FROM ({REPO_RELEASES_SQL}) GROUP BY 1)
SELECT id, full_name, coalesce(language_count, 0) AS language_count, CAST(coalesce(code_bytes, 0) AS BIGINT) AS code_bytes,
       main_language, coalesce(topic_count, 0) AS topic_count, coalesce(contributors, 0) AS contributors,
       coalesce(bots, 0) AS bots, CAST(coalesce(total_contributions, 0) AS BIGINT) AS total_contributions,
       coalesce(release_count, 0) AS release_count, latest_tag, latest_published_at
FROM repositories LEFT JOIN l USING (full_name) LEFT JOIN t USING (full_name) LEFT JOIN c USING (full_name)
LEFT JOIN r USING (full_name)
"""

# Unnests every valid page, numbers the items of each request, and only then applies the cap.
REFRESH_TERMS_SQL = f"""
WITH v AS ({VALID_PAGES_SQL}),
bodies AS (SELECT DISTINCT load_id, search_query, page, extracted_at, body FROM api_responses
           WHERE endpoint = 'search' AND status = 200),
items AS (SELECT v.load_id, v.search_query, v.page, unnest(range(v.item_count)) AS place, b.body
          FROM v JOIN bodies b USING (load_id, search_query, page, extracted_at)),
placed AS (SELECT i.*, t.max_repos, CAST(json_extract(body, '$.items[' || place || '].id') AS BIGINT) AS id,
                  row_number() OVER (PARTITION BY load_id, search_query ORDER BY page, place) AS nth
           FROM items i JOIN search_terms t ON t.term = i.search_query AND t.in_daily_run),
counted AS (SELECT * FROM placed WHERE nth <= max_repos)
SELECT t.term, count(DISTINCT c.load_id) AS requests, count(c.load_id) AS hits, count(DISTINCT c.id) AS repositories,
       count(DISTINCT c.id) FILTER (c.id NOT IN (SELECT id FROM repositories)) AS new_repositories
FROM search_terms t LEFT JOIN counted c ON c.search_query = t.term WHERE t.in_daily_run GROUP BY t.term
"""

# Merging the day into the history leaves its rows of other days and adds those the day lacked.
BUILD_MODELS_SQL = f"""
WITH s AS ({STAGE_REPOSITORIES_SQL}), gm AS ({GROWTH_METRICS_SQL}), h AS ({MERGE_SNAPSHOTS_SQL}), t AS ({TRENDING_REPOS_SQL}),
today AS (SELECT repo_id, max_by(stars_count, (extracted_at, stars_count)) AS stars FROM h, ({CLOCK_SQL}) c
          WHERE snapshot_date = c.as_of AND stars_count IS NOT NULL GROUP BY repo_id)
SELECT layer, model, kind, row_count, CAST(total_stars AS BIGINT) AS total_stars FROM (
  SELECT 'staging' AS layer, 'stage_repositories' AS model, 'view' AS kind, count(*) AS row_count, sum(stars_count) AS total_stars FROM s
  UNION ALL SELECT 'intermediate', 'growth_metrics', 'view', count(*), sum(stars_count) FROM gm
  UNION ALL SELECT 'marts', 'dim_repositories', 'table', count(*), sum(stars_count) FROM gm
  UNION ALL SELECT 'marts', 'language_trends', 'table', count(DISTINCT primary_language), sum(stars_count) FROM gm
            WHERE primary_language IS NOT NULL
  UNION ALL SELECT 'marts', 'star_history', 'incremental', count(*), sum(stars_count) FROM h
  UNION ALL SELECT 'marts', 'star_growth', 'view', count(*), sum(stars) FROM today
  UNION ALL SELECT 'marts', 'trending_repos', 'table', count(*), sum(stars_count) FROM t)
"""
