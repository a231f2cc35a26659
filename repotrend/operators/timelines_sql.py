"""Expected-result SQL (DuckDB dialect) for names, milestones, past trending pages and the comparison of histories."""

from repotrend.operators.history_sql import _REDUCED, BACKFILL_CARRY_FORWARD_SQL
from repotrend.operators.metrics_sql import CLOCK_SQL

_TRACKED = "SELECT id FROM repositories WHERE fork = false AND archived = false"

NAME_HISTORY_SQL = """
WITH o AS (SELECT *, translate(full_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id, extracted_at ORDER BY landed_at DESC, full_name DESC) AS rn
  FROM star_observations WHERE full_name IS NOT NULL) WHERE rn = 1),
m AS (SELECT *, lag(same) OVER (PARTITION BY repo_id ORDER BY extracted_at) IS DISTINCT FROM same AS begins FROM o),
p AS (SELECT *, sum(begins::INT) OVER (PARTITION BY repo_id ORDER BY extracted_at) AS period FROM m),
g AS (SELECT repo_id, CAST(period AS BIGINT) AS period, arg_max(full_name, extracted_at) AS full_name,
             min(extracted_at) AS valid_from, split_part(min(same), '/', 1) AS owner FROM p GROUP BY ALL)
SELECT a.repo_id, a.period, a.full_name, a.valid_from, n.valid_from AS valid_to,
       CASE WHEN b.owner <> a.owner THEN 'transferred' WHEN b.owner = a.owner THEN 'renamed' END AS change
FROM g a LEFT JOIN g n ON n.repo_id = a.repo_id AND n.period = a.period + 1
         LEFT JOIN g b ON b.repo_id = a.repo_id AND b.period = a.period - 1
"""

STAR_MILESTONES_SQL = f"""
WITH {_REDUCED}, h AS (SELECT * FROM reduced WHERE repo_id IN ({_TRACKED})),
tiers(threshold, popularity_tier) AS (VALUES (10000, '⭐⭐⭐⭐⭐ Mega'), (5000, '⭐⭐⭐⭐ Very Popular'), (1000, '⭐⭐⭐ Popular'), (500, '⭐⭐ Growing')),
first_up AS (SELECT repo_id, threshold, popularity_tier, min(snapshot_date) AS reached_on
             FROM h, tiers WHERE stars_count >= threshold GROUP BY ALL),
below AS (SELECT f.repo_id, f.threshold, max(h.snapshot_date) AS last_below
          FROM first_up f JOIN h ON h.repo_id = f.repo_id AND h.snapshot_date < f.reached_on GROUP BY ALL)
SELECT f.repo_id, r.full_name, f.threshold, f.popularity_tier, f.reached_on, b.last_below, h.stars_count,
       f.reached_on - CAST(r.created_at AS DATE) AS repo_age_days
FROM first_up f JOIN below b USING (repo_id, threshold) JOIN repositories r ON r.id = f.repo_id
     JOIN h ON h.repo_id = f.repo_id AND h.snapshot_date = f.reached_on
"""

# Counts back from each place to the last run whose page lacks the repository.
REPLAY_TRENDING_SQL = f"""
WITH {_REDUCED}, h AS (SELECT * FROM reduced WHERE repo_id IN ({_TRACKED})),
runs AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS run FROM (SELECT DISTINCT snapshot_date FROM h)),
earlier AS (SELECT a.repo_id, a.snapshot_date, arg_max(b.stars_count, b.snapshot_date) AS stars
            FROM h a JOIN h b ON b.repo_id = a.repo_id AND b.snapshot_date BETWEEN a.snapshot_date - 3 AND a.snapshot_date - 1
            GROUP BY ALL),
gains AS (SELECT h.*, h.stars_count - e.stars AS gained FROM h JOIN earlier e USING (repo_id, snapshot_date)),
pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY gained DESC, repo_id) AS position FROM gains)
          JOIN runs USING (snapshot_date) WHERE position <= 15),
gaps AS (SELECT p.repo_id, p.run, max(r.run) AS absent FROM pages p JOIN runs r ON r.run < p.run
         WHERE NOT EXISTS (SELECT 1 FROM pages q WHERE q.repo_id = p.repo_id AND q.run = r.run) GROUP BY ALL)
SELECT p.snapshot_date, p.position, p.repo_id, r.full_name, p.stars_count, p.gained AS stars_gained_1d,
       p.run - coalesce(g.absent, 0) AS runs_in_a_row
FROM pages p JOIN repositories r ON r.id = p.repo_id LEFT JOIN gaps g ON g.repo_id = p.repo_id AND g.run = p.run
"""

RECONCILE_HISTORY_SQL = f"""
WITH rebuilt AS ({BACKFILL_CARRY_FORWARD_SQL}), {_REDUCED}, clock AS ({CLOCK_SQL}),
days AS (SELECT repo_id, snapshot_date FROM rebuilt UNION SELECT repo_id, snapshot_date FROM reduced, clock WHERE snapshot_date <= as_of)
SELECT d.repo_id, d.snapshot_date, o.stars_count AS deployed_stars, n.stars_count AS rebuilt_stars,
       CASE WHEN o.repo_id IS NULL THEN 'not deployed' WHEN n.repo_id IS NOT NULL THEN 'different count'
            WHEN d.repo_id IN ({_TRACKED}) THEN 'not observed' ELSE 'not eligible' END AS finding
FROM days d LEFT JOIN reduced o ON o.repo_id = d.repo_id AND o.snapshot_date = d.snapshot_date
            LEFT JOIN rebuilt n ON n.repo_id = d.repo_id AND n.snapshot_date = d.snapshot_date
WHERE o.stars_count IS DISTINCT FROM n.stars_count
"""
