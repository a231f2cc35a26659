"""Expected-result SQL (DuckDB dialect) for the landed-response sources.

Paging is written as a recursive walk (page 1, then page n + 1 while the client
would go on), an independent formulation of the window rules the Spark code
uses.  Bodies that are not valid JSON are parsed only after ``json_valid``.
"""

# One row per search page kept by a paging client, failed loads excluded.
VALID_PAGES_SQL = """
WITH RECURSIVE s AS (SELECT * FROM api_responses WHERE endpoint = 'search'),
failed AS (SELECT DISTINCT load_id FROM s WHERE status NOT IN (200, 403)),
pages AS (
  SELECT DISTINCT ON (load_id, search_query, page) load_id, search_query, page, extracted_at, body
  FROM s WHERE status = 200 AND load_id NOT IN (SELECT load_id FROM failed)
  ORDER BY load_id, search_query, page, extracted_at DESC, body DESC),
parsed AS (
  SELECT load_id, search_query, page, extracted_at,
         CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT) AS item_count,
         CAST(json_extract(body, '$.total_count') AS BIGINT) AS total_count
  FROM pages WHERE json_valid(body)),
counted AS (
  SELECT * FROM parsed
  UNION ALL
  SELECT load_id, search_query, page, extracted_at, 0, NULL FROM pages WHERE NOT json_valid(body)),
walk AS (
  SELECT * FROM counted WHERE page = 1 AND item_count > 0
  UNION ALL
  SELECT c.* FROM counted c JOIN walk w
    ON c.load_id = w.load_id AND c.search_query = w.search_query AND c.page = w.page + 1
  WHERE w.item_count >= 100 AND c.item_count > 0 AND c.page <= 10)
SELECT load_id, search_query, CAST(page AS INTEGER) AS page, extracted_at, item_count, total_count,
       item_count < 100 AS is_short
FROM walk
"""

_SEARCH_PAGES = """
pages AS (
  SELECT DISTINCT * FROM api_responses WHERE endpoint = 'search' AND status = 200),
items AS (
  SELECT load_id, search_query, page, extracted_at,
         unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS position, body
  FROM pages WHERE json_valid(body) AND json_array_length(body, '$.items') > 0),
item AS (
  SELECT load_id, search_query, page, extracted_at, position,
         json_extract(body, '$.items[' || position || ']') AS j
  FROM items)
"""

SEARCH_HITS_SQL = f"""
WITH {_SEARCH_PAGES}
SELECT load_id, search_query, CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position, extracted_at,
       CAST(j->>'id' AS BIGINT) AS id, j->>'full_name' AS full_name, j->'owner'->>'login' AS owner_login,
       CAST(j->>'stargazers_count' AS BIGINT) AS stargazers_count, j->>'language' AS language,
       CAST(j->'topics' AS VARCHAR[]) AS topics
FROM item
"""

FLATTEN_RECORDS_SQL = f"""
WITH {_SEARCH_PAGES}
SELECT CAST(j->>'id' AS BIGINT) AS id, j->>'name' AS name, j->>'full_name' AS full_name,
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
FROM item
"""

# Latest valid object body per (owner, repo) of an endpoint.
_LATEST_OBJECT = """
latest AS (
  SELECT DISTINCT ON (owner, repo) owner, repo, extracted_at, body FROM api_responses
  WHERE endpoint = '{endpoint}' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  ORDER BY owner, repo, extracted_at DESC, body DESC)
"""

REPO_DETAILS_SQL = f"""
WITH {_LATEST_OBJECT.format(endpoint="details")}
SELECT owner, repo, CAST(body->>'id' AS BIGINT) AS id, body->>'full_name' AS full_name,
       CAST(body->>'stargazers_count' AS BIGINT) AS stargazers_count,
       CAST(body->>'forks_count' AS BIGINT) AS forks_count, body->>'language' AS language,
       body->'license'->>'spdx_id' AS license__spdx_id,
       CAST(body->>'fork' AS BOOLEAN) AS fork, CAST(body->>'archived' AS BOOLEAN) AS archived,
       CAST(strptime(body->>'created_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS created_at,
       CAST(strptime(body->>'pushed_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS pushed_at,
       extracted_at
FROM latest
"""

REPO_LANGUAGES_SQL = f"""
WITH {_LATEST_OBJECT.format(endpoint="languages")},
keys AS (SELECT owner, repo, extracted_at, body, unnest(json_keys(body)) AS language FROM latest)
SELECT owner, repo, language, CAST(json_extract(body, '$."' || language || '"') AS BIGINT) AS bytes, extracted_at
FROM keys
"""

REPO_TOPICS_SQL = """
WITH t AS (
  SELECT owner, repo, extracted_at, unnest(CAST(body->'names' AS VARCHAR[])) AS topic FROM api_responses
  WHERE endpoint = 'topics' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT owner, repo, topic, max(extracted_at) AS extracted_at FROM t WHERE topic IS NOT NULL GROUP BY ALL
"""

# Pages of an array endpoint a client reads: from page 1 up to the cap, stopping at an
# empty array or an end status; requests with any other status give nothing.
_PAGED = """
rows AS (SELECT DISTINCT * FROM api_responses WHERE endpoint = '{endpoint}'),
bad AS (SELECT DISTINCT load_id, owner, repo FROM rows WHERE status NOT IN ({ok})),
pages AS (
  SELECT DISTINCT ON (load_id, owner, repo, page) load_id, owner, repo, page, status, extracted_at, body,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END AS n
  FROM rows r
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.load_id = r.load_id AND b.owner = r.owner AND b.repo = r.repo)
  ORDER BY load_id, owner, repo, page, status, extracted_at DESC, body DESC),
walk AS (
  SELECT * FROM pages WHERE page = 1 AND n > 0
  UNION ALL
  SELECT p.* FROM pages p JOIN walk w
    ON p.load_id = w.load_id AND p.owner = w.owner AND p.repo = w.repo AND p.page = w.page + 1
  WHERE p.n > 0 AND p.page <= {cap}),
elements AS (
  SELECT owner, repo, extracted_at, json_extract(body, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(n)) AS i FROM walk))
"""

REPO_CONTRIBUTORS_SQL = f"""
WITH RECURSIVE {_PAGED.format(endpoint="contributors", ok="200, 204", cap=3)}
SELECT owner, repo, login, contributor_id, contributions, type, extracted_at FROM (
  SELECT owner, repo, e->>'login' AS login, CAST(e->>'id' AS BIGINT) AS contributor_id,
         CAST(e->>'contributions' AS BIGINT) AS contributions, e->>'type' AS type, extracted_at,
         row_number() OVER (PARTITION BY owner, repo, e->>'login'
                            ORDER BY extracted_at DESC, CAST(e->>'contributions' AS BIGINT) DESC) AS rn
  FROM elements WHERE e->>'login' IS NOT NULL)
WHERE rn = 1
"""

REPO_RELEASES_SQL = f"""
WITH RECURSIVE {_PAGED.format(endpoint="releases", ok="200", cap=5)}
SELECT owner, repo, release_id, tag_name, name, prerelease, published_at, extracted_at FROM (
  SELECT owner, repo, CAST(e->>'id' AS BIGINT) AS release_id, e->>'tag_name' AS tag_name, e->>'name' AS name,
         CAST(e->>'prerelease' AS BOOLEAN) AS prerelease,
         CAST(strptime(e->>'published_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS published_at, extracted_at,
         row_number() OVER (PARTITION BY owner, repo, CAST(e->>'id' AS BIGINT)
                            ORDER BY extracted_at DESC, e->>'published_at' DESC, e->>'tag_name' DESC) AS rn
  FROM elements WHERE e->>'id' IS NOT NULL)
WHERE rn = 1
"""
