"""Expected-result SQL (DuckDB dialect) for the star-history operators and the trending table.

Written as window queries (``row_number``, ``lag``) rather than the operators'
grouped picks, so the two formulations check each other.
"""

from repotrend.operators.metrics_sql import CLOCK_SQL, GROWTH_METRICS_SQL, exact_round

# One row per (repository, day) of the snapshot history: NULL counts ignored, the
# latest extraction then the larger count stands for the day.
_REDUCED = """
reduced AS (
  SELECT repo_id, snapshot_date, stars_count, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, snapshot_date
                                 ORDER BY extracted_at DESC, stars_count DESC, full_name DESC NULLS LAST) AS rn
    FROM star_snapshots WHERE stars_count IS NOT NULL)
  WHERE rn = 1)
"""

# The latest reduced row in [as_of - 3, as_of - 1], over the CTEs clock and reduced.
_PREVIOUS_BODY = """
SELECT repo_id, stars_count AS previous_stars, snapshot_date AS previous_date FROM (
  SELECT r.*, row_number() OVER (PARTITION BY repo_id ORDER BY snapshot_date DESC) AS rn
  FROM reduced r, clock
  WHERE snapshot_date BETWEEN clock.as_of - 3 AND clock.as_of - 1)
WHERE rn = 1
"""

# The reduced row nearest to as_of - h within two days, later date on a tie.
_NEAREST_BODY = """
SELECT repo_id, CAST(h AS BIGINT) AS horizon_days, snapshot_date AS baseline_date, stars_count AS baseline_stars FROM (
  SELECT r.*, horizons.h,
         row_number() OVER (PARTITION BY r.repo_id, horizons.h
                            ORDER BY abs(r.snapshot_date - (clock.as_of - horizons.h)), r.snapshot_date DESC) AS rn
  FROM reduced r, clock, (SELECT 7 AS h UNION ALL SELECT 30) AS horizons
  WHERE r.snapshot_date BETWEEN clock.as_of - horizons.h - 2 AND clock.as_of - horizons.h + 2)
WHERE rn = 1
"""

PREVIOUS_SNAPSHOT_SQL = f"WITH clock AS ({CLOCK_SQL}), {_REDUCED} {_PREVIOUS_BODY}"

NEAREST_SNAPSHOT_SQL = f"WITH clock AS ({CLOCK_SQL}), {_REDUCED} {_NEAREST_BODY}"

STAR_GROWTH_SQL = f"""
WITH clock AS ({CLOCK_SQL}), {_REDUCED},
cur AS (SELECT r.* FROM reduced r, clock WHERE r.snapshot_date = clock.as_of),
prev AS ({_PREVIOUS_BODY}),
base AS ({_NEAREST_BODY}),
b7 AS (SELECT * FROM base WHERE horizon_days = 7),
b30 AS (SELECT * FROM base WHERE horizon_days = 30)
SELECT cur.repo_id, cur.full_name, cur.stars_count AS current_stars,
       cur.stars_count - prev.previous_stars AS stars_gained_1d,
       CAST(clock.as_of - prev.previous_date AS BIGINT) AS days_since_last_snapshot,
       cur.snapshot_date,
       b7.baseline_stars AS stars_7d_ago, cur.stars_count - b7.baseline_stars AS stars_gained_7d,
       b30.baseline_stars AS stars_30d_ago, cur.stars_count - b30.baseline_stars AS stars_gained_30d,
       {exact_round("cur.stars_count - b7.baseline_stars", "clock.as_of - b7.baseline_date", 1)} AS avg_daily_stars_7d,
       {exact_round("cur.stars_count - b30.baseline_stars", "clock.as_of - b30.baseline_date", 1)} AS avg_daily_stars_30d
FROM cur CROSS JOIN clock
LEFT JOIN prev ON prev.repo_id = cur.repo_id
LEFT JOIN b7 ON b7.repo_id = cur.repo_id
LEFT JOIN b30 ON b30.repo_id = cur.repo_id
"""

TRENDING_REPOS_SQL = f"""
WITH gm AS ({GROWTH_METRICS_SQL}),
growth AS ({STAR_GROWTH_SQL}),
joined AS (
  SELECT gm.*, g.stars_gained_1d, g.stars_gained_7d, g.stars_gained_30d,
         g.avg_daily_stars_7d, g.avg_daily_stars_30d
  FROM gm LEFT JOIN growth g ON g.repo_id = gm.repo_id)
SELECT repo_id, full_name, repo_name, owner, description, html_url, primary_language, license_name,
       ai_category, search_query, stars_count, popularity_tier, stars_per_day, stars_gained_1d,
       stars_gained_7d, stars_gained_30d, avg_daily_stars_7d, avg_daily_stars_30d, activity_status,
       days_since_last_push, repo_age_days, created_at, pushed_at, extracted_at,
       row_number() OVER (PARTITION BY ai_category ORDER BY stars_count DESC NULLS LAST, repo_id) AS rank_in_category,
       row_number() OVER (ORDER BY stars_gained_1d DESC NULLS LAST, repo_id) AS rank_by_velocity
FROM joined
"""

# Per (repository, day) of the observation log: the latest observation's count and
# time, the earliest non-NULL name.
_OBSERVED_DAYS = """
obs AS (SELECT *, CAST(extracted_at AS DATE) AS d FROM star_observations WHERE stars_count IS NOT NULL {filter}),
last_obs AS (SELECT repo_id, d, stars_count, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id, d ORDER BY extracted_at DESC, stars_count DESC) AS rn FROM obs)
  WHERE rn = 1),
first_name AS (SELECT repo_id, d, full_name FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id, d ORDER BY extracted_at, full_name) AS rn
  FROM obs WHERE full_name IS NOT NULL) WHERE rn = 1),
days AS (SELECT l.repo_id, n.full_name, l.stars_count, l.d AS snapshot_date, l.extracted_at
         FROM last_obs l LEFT JOIN first_name n ON n.repo_id = l.repo_id AND n.d = l.d)
"""

DAILY_STAR_COUNTS_SQL = f"""
WITH {_OBSERVED_DAYS.format(filter="")},
counts AS (SELECT repo_id, d, count(*) AS observations FROM obs GROUP BY ALL)
SELECT days.repo_id, days.snapshot_date, days.stars_count, days.extracted_at, days.full_name,
       CAST(counts.observations AS BIGINT) AS observations
FROM days JOIN counts ON counts.repo_id = days.repo_id AND counts.d = days.snapshot_date
"""

_ELIGIBLE = "AND repo_id IN (SELECT id FROM repositories WHERE fork = false AND archived = false)"

_WITH_PREVIOUS = """
SELECT repo_id, full_name, stars_count, snapshot_date, extracted_at,
       CASE WHEN snapshot_date - pd <= 3 THEN ps END AS previous_stars,
       CASE WHEN snapshot_date - pd <= 3 THEN pd END AS previous_date,
       CASE WHEN snapshot_date - pd <= 3 THEN CAST(snapshot_date - pd AS BIGINT) END AS days_since_last_snapshot,
       CASE WHEN snapshot_date - pd <= 3 THEN stars_count - ps END AS stars_gained_1d
FROM (SELECT *, lag(snapshot_date) OVER w AS pd, lag(stars_count) OVER w AS ps
      FROM {source} WINDOW w AS (PARTITION BY repo_id ORDER BY snapshot_date))
"""

BACKFILL_STAR_HISTORY_SQL = f"""
WITH {_OBSERVED_DAYS.format(filter=_ELIGIBLE)}
{_WITH_PREVIOUS.format(source="days")}
"""

BACKFILL_CARRY_FORWARD_SQL = f"""
WITH clock AS ({CLOCK_SQL}), {_OBSERVED_DAYS.format(filter=_ELIGIBLE)},
run_dates AS (SELECT DISTINCT snapshot_date AS run_date FROM star_snapshots),
spans AS (SELECT repo_id, min(snapshot_date) AS first_day FROM days GROUP BY repo_id),
grid AS (SELECT s.repo_id, r.run_date FROM spans s, run_dates r, clock
         WHERE r.run_date >= s.first_day AND r.run_date <= clock.as_of),
carried AS (
  SELECT repo_id, full_name, stars_count, run_date AS snapshot_date, extracted_at FROM (
    SELECT g.repo_id, g.run_date, d.full_name, d.stars_count, d.extracted_at,
           row_number() OVER (PARTITION BY g.repo_id, g.run_date ORDER BY d.snapshot_date DESC) AS rn
    FROM grid g JOIN days d ON d.repo_id = g.repo_id AND d.snapshot_date <= g.run_date)
  WHERE rn = 1)
{_WITH_PREVIOUS.format(source="carried")}
"""
