"""Expected-result SQL (DuckDB dialect) for the surges and the weekly timeline."""

from repotrend.operators.history_sql import _ELIGIBLE, _OBSERVED_DAYS, _REDUCED, _WITH_PREVIOUS
from repotrend.operators.metrics_sql import CLOCK_SQL, GROWTH_METRICS_SQL

# Compares every row with all of its repository's rows.
STAR_SURGES_SQL = f"""
WITH {_OBSERVED_DAYS.format(filter=_ELIGIBLE + " AND stars_count >= 0")},
h AS ({_WITH_PREVIOUS.format(source="days")}),
b AS (SELECT h.repo_id, h.snapshot_date,
             arg_min(o.stars_count, abs(o.snapshot_date - (h.previous_date - 7)) * 2
                     - CAST(o.snapshot_date > h.previous_date - 7 AS INT)) AS baseline
      FROM h JOIN h o ON o.repo_id = h.repo_id AND abs(o.snapshot_date - (h.previous_date - 7)) <= 2
      GROUP BY ALL),
g AS (SELECT h.*, h.previous_stars - b.baseline AS week_gain FROM h JOIN b USING (repo_id, snapshot_date))
SELECT repo_id, snapshot_date, full_name, stars_count, days_since_last_snapshot, stars_gained_1d, week_gain,
       stars_gained_1d - greatest(week_gain, 0) AS excess
FROM g WHERE stars_gained_1d > 0 AND stars_gained_1d > week_gain
"""

# Looks every repository up in every week.
GROWTH_TIMELINE_SQL = f"""
WITH clock AS ({CLOCK_SQL}), gm AS ({GROWTH_METRICS_SQL}), {_REDUCED},
seen AS (SELECT r.* FROM reduced r, clock WHERE r.snapshot_date <= clock.as_of),
weeks AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(snapshot_date)), date_trunc('week', max(clock.as_of)),
                                            INTERVAL 7 DAY)) AS DATE) AS week_start FROM seen, clock),
counts AS (SELECT w.week_start, s.repo_id, arg_max(s.stars_count, s.snapshot_date) AS stars
           FROM weeks w JOIN seen s ON s.snapshot_date < w.week_start + 7 GROUP BY ALL),
gains AS (SELECT c.week_start, c.repo_id, c.stars, c.stars - p.stars AS gained
          FROM counts c JOIN counts p ON p.repo_id = c.repo_id AND p.week_start = c.week_start - 7),
grouped AS (
  SELECT g.*, 'language' AS group_type, gm.primary_language AS group_name FROM gains g JOIN gm USING (repo_id)
  UNION ALL
  SELECT g.*, 'category', gm.ai_category FROM gains g JOIN gm USING (repo_id))
SELECT week_start, group_type, group_name, count(*) AS repositories,
       CAST(sum(gained) AS BIGINT) AS stars_gained, CAST(sum(stars) AS BIGINT) AS total_stars
FROM grouped WHERE group_name IS NOT NULL GROUP BY ALL
"""
