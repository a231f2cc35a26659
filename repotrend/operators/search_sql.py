"""Expected-result SQL (DuckDB dialect) for the merge, search and check operators."""

UPSERT_REPOSITORIES_SQL = """
WITH contenders AS (
  SELECT *, 0 AS from_batch FROM repositories
  UNION ALL BY NAME
  SELECT *, 1 AS from_batch FROM repo_hits)
SELECT * EXCLUDE (rn, from_batch) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, search_query DESC, from_batch DESC) AS rn
  FROM contenders)
WHERE rn = 1
"""

TOP_PER_QUERY_SQL = """
WITH latest AS (
  SELECT search_query, id, stargazers_count FROM (
    SELECT *, row_number() OVER (PARTITION BY search_query, id ORDER BY extracted_at DESC) AS rn FROM repo_hits)
  WHERE rn = 1)
SELECT * FROM (
  SELECT search_query,
         row_number() OVER (PARTITION BY search_query ORDER BY stargazers_count DESC NULLS LAST, id) AS position,
         id, stargazers_count
  FROM latest)
WHERE position <= 100
"""

MATCH_TERMS_SQL = """
SELECT DISTINCT t.term, r.id
FROM search_terms t, repositories r
WHERE contains(lower(r.name), lower(t.term))
   OR contains(lower(r.description), lower(t.term))
   OR coalesce(len(list_filter(r.topics, lambda x: contains(lower(x), lower(t.term)))) > 0, false)
"""

SEARCH_FILTER_SQL = """
SELECT * FROM repositories
WHERE stargazers_count > 100
  AND lower(language) = 'python'
  AND CAST(created_at AS DATE) > DATE '2024-01-01'
  AND CAST(pushed_at AS DATE) > DATE '2026-06-01'
"""

QUALIFIED_SEARCH_SQL = f"""
WITH c AS (SELECT m.term, r.* FROM ({SEARCH_FILTER_SQL}) r JOIN ({MATCH_TERMS_SQL}) m ON m.id = r.id),
ranked AS (
  {" UNION ALL ".join(
    f"SELECT term, '{by}' AS sort_by, '{order}' AS sort_order, id, "
    f"row_number() OVER (PARTITION BY term ORDER BY {column} {order} NULLS LAST, id) AS position FROM c"
    for by, column in (("stars", "stargazers_count"), ("forks", "forks_count"), ("updated", "updated_at")) for order in ("desc", "asc")
  )})
SELECT * FROM ranked WHERE position <= 1000
"""

CHECK_UNIQUE_SQL = """
SELECT repo_id, snapshot_date, count(*) AS row_count FROM star_snapshots
WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_RANGE_SQL = """
SELECT id, 'stargazers_count' AS column_name, stargazers_count AS value FROM repositories WHERE stargazers_count < 0
UNION ALL
SELECT id, 'forks_count', forks_count FROM repositories WHERE forks_count < 0
"""

CHECK_NOT_NULL_SQL = """
SELECT c.column_name, s.repo_id, s.snapshot_date, s.extracted_at
FROM star_snapshots s,
     (SELECT 'repo_id' AS column_name UNION ALL SELECT 'full_name' UNION ALL
      SELECT 'stars_count' UNION ALL SELECT 'snapshot_date') c
WHERE (c.column_name = 'repo_id' AND s.repo_id IS NULL)
   OR (c.column_name = 'full_name' AND s.full_name IS NULL)
   OR (c.column_name = 'stars_count' AND s.stars_count IS NULL)
   OR (c.column_name = 'snapshot_date' AND s.snapshot_date IS NULL)
"""

# Compares every pair of terms over the sets of ids themselves.
SEARCH_TERM_REVIEW_SQL = """
WITH f AS (SELECT DISTINCT search_query AS term, id FROM repo_hits),
own AS (SELECT t.term, t.list_position, f.id FROM search_terms t LEFT JOIN f ON f.term = t.term),
n AS (SELECT term, list_position, count(id) AS found,
             count(id) FILTER (id IN (SELECT id FROM f GROUP BY id HAVING count(*) = 1)) AS only_here,
             count(id) FILTER (id NOT IN (SELECT id FROM repositories)) AS new_repositories
      FROM own GROUP BY ALL),
pairs AS (SELECT a.term, b.term AS other, count(*) AS both_find FROM own a JOIN own b ON a.id = b.id AND a.term <> b.term GROUP BY ALL),
best AS (SELECT p.term, p.other, p.both_find / (a.found + b.found - p.both_find) AS overlap,
                row_number() OVER (PARTITION BY p.term ORDER BY p.both_find / (a.found + b.found - p.both_find) DESC,
                                   b.list_position, p.other) AS rn
         FROM pairs p JOIN n a ON a.term = p.term JOIN n b ON b.term = p.other)
SELECT n.term, n.found, n.only_here, n.new_repositories, best.other AS closest_term, coalesce(best.overlap, 0) AS overlap
FROM n LEFT JOIN best ON best.term = n.term AND best.rn = 1
"""
