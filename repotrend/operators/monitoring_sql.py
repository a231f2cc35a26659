"""Expected-result SQL (DuckDB dialect) for the star forecast and the daily volumes of landed data."""

from repotrend.operators.history_sql import _REDUCED
from repotrend.operators.metrics_sql import CLOCK_SQL

# Looks every figure up on its own, and takes the pace from steps numbered by speed.
STAR_FORECAST_SQL = f"""
WITH clock AS ({CLOCK_SQL}), {_REDUCED},
origins AS (SELECT CAST(as_of - 7 * week AS DATE) AS origin_date FROM clock, (VALUES (0), (1), (2), (3), (4)) AS weeks(week)),
steps AS (SELECT *, stars_count - lag(stars_count) OVER w AS gain, snapshot_date - lag(snapshot_date) OVER w AS days
          FROM reduced WINDOW w AS (PARTITION BY repo_id ORDER BY snapshot_date)),
ranked AS (SELECT o.origin_date, s.repo_id, s.gain, s.days,
                  row_number() OVER (PARTITION BY o.origin_date, s.repo_id ORDER BY s.gain / s.days, s.days DESC) AS up,
                  row_number() OVER (PARTITION BY o.origin_date, s.repo_id ORDER BY s.gain / s.days DESC, s.days) AS down,
                  count(*) OVER (PARTITION BY o.origin_date, s.repo_id) AS n
           FROM steps s JOIN origins o ON s.snapshot_date BETWEEN o.origin_date - 41 AND o.origin_date WHERE s.days <= 42),
paces AS (SELECT origin_date, repo_id, sum(gain) / sum(days) AS pace FROM ranked WHERE n > 2 AND up > 1 AND down > 1 GROUP BY ALL),
lasts AS (SELECT o.origin_date, r.repo_id, arg_max(r.stars_count, r.snapshot_date) AS last_stars, max(r.snapshot_date) AS last_day
          FROM reduced r JOIN origins o ON r.snapshot_date BETWEEN o.origin_date - 3 AND o.origin_date GROUP BY ALL),
weeks_ago AS (SELECT o.origin_date, r.repo_id, arg_max(r.stars_count, r.snapshot_date) AS stars
              FROM reduced r JOIN origins o ON r.snapshot_date BETWEEN o.origin_date - 10 AND o.origin_date - 7 GROUP BY ALL)
SELECT l.origin_date, l.repo_id, l.last_stars, greatest(l.last_stars + coalesce(p.pace, 0) * (7 + l.origin_date - l.last_day), 0) AS forecast_stars,
       l.last_stars + coalesce(l.last_stars - w.stars, 0) AS naive_stars, a.stars_count AS actual_stars
FROM lasts l LEFT JOIN paces p USING (origin_date, repo_id) LEFT JOIN weeks_ago w USING (origin_date, repo_id)
     LEFT JOIN reduced a ON a.repo_id = l.repo_id AND a.snapshot_date = l.origin_date + 7
"""

OBSERVABILITY_REPORT_SQL = """
WITH r AS (SELECT CAST(extracted_at AS DATE) AS day, status FROM api_responses),
o AS (SELECT CAST(landed_at AS DATE) AS day, repo_id, stars_count, CAST(extracted_at AS DATE) AS seen FROM star_observations),
days AS (SELECT 'api_responses' AS source, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r
         UNION ALL
         SELECT 'star_observations', CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) FROM o),
measures(source, measure) AS (VALUES ('api_responses', 'rows'), ('api_responses', 'rate_limited'), ('api_responses', 'errors'),
  ('star_observations', 'rows'), ('star_observations', 'repositories'), ('star_observations', 'missing_counts'), ('star_observations', 'late_rows')),
counted AS (
  SELECT 'api_responses' AS source, 'rows' AS measure, day, count(*) AS n FROM r GROUP BY ALL
  UNION ALL SELECT 'api_responses', 'rate_limited', day, count(*) FROM r WHERE status = 403 GROUP BY ALL
  UNION ALL SELECT 'api_responses', 'errors', day, count(*) FROM r WHERE status NOT IN (200, 204, 403) GROUP BY ALL
  UNION ALL SELECT 'star_observations', 'rows', day, count(*) FROM o GROUP BY ALL
  UNION ALL SELECT 'star_observations', 'repositories', day, count(DISTINCT repo_id) FROM o GROUP BY ALL
  UNION ALL SELECT 'star_observations', 'missing_counts', day, count(*) FROM o WHERE stars_count IS NULL OR stars_count < 0 GROUP BY ALL
  UNION ALL SELECT 'star_observations', 'late_rows', day, count(*) FROM o WHERE seen < day GROUP BY ALL),
filled AS (SELECT source, day, measure, coalesce(n, 0) AS value
           FROM days JOIN measures USING (source) LEFT JOIN counted USING (source, measure, day)),
compared AS (SELECT a.source, a.day, a.measure, a.value, count(*) AS known, avg(b.value) AS expected, stddev_pop(b.value) AS deviation
             FROM filled a LEFT JOIN filled b ON b.source = a.source AND b.measure = a.measure AND b.day BETWEEN a.day - 14 AND a.day - 1
             GROUP BY ALL)
SELECT source, day, measure, value, CASE WHEN known = 14 THEN expected END AS expected, CASE WHEN known = 14 THEN deviation END AS deviation,
       CASE WHEN known = 14 THEN abs(value - expected) > 3 * deviation END AS is_anomaly
FROM compared
"""
