"""Reference SQL (DuckDB dialect) for the collector and crawl jobs, used by
the tests. Text extraction has no SQL form; it is checked against an
independent parser-based extractor instead."""

TOP_STORY_IDS = """
SELECT "rank", item_id FROM feed_snapshots
WHERE feed = 'top' AND "rank" <= 1000
  AND snapshot_at = (SELECT max(snapshot_at) FROM feed_snapshots WHERE feed = 'top')
ORDER BY "rank", item_id"""

_RESOLVED = """
ids AS (
  SELECT "rank", item_id FROM feed_snapshots
  WHERE feed = 'top' AND "rank" <= 1000
    AND snapshot_at = (SELECT max(snapshot_at) FROM feed_snapshots WHERE feed = 'top')
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST, descendants DESC NULLS LAST,
        (type IS NOT NULL)::INT + ("by" IS NOT NULL)::INT + ("time" IS NOT NULL)::INT + (title IS NOT NULL)::INT
        + (url IS NOT NULL)::INT + (score IS NOT NULL)::INT + (descendants IS NOT NULL)::INT
        + (kids IS NOT NULL)::INT + (text IS NOT NULL)::INT DESC) AS rn
    FROM story_items WHERE id IN (SELECT item_id FROM ids)) WHERE rn = 1
)"""

FETCH_ITEMS = "WITH " + _RESOLVED + """
SELECT i."rank", b.id, b.type, b."by", b."time", b.title, b.url, b.score, b.descendants, b.kids, b.text
FROM ids i JOIN best b ON i.item_id = b.id ORDER BY i."rank\""""

LINK_STORIES = "SELECT * FROM story_items WHERE type = 'story' AND url IS NOT NULL AND url <> ''"

_PAGES = """
latest AS (
  SELECT url, http_status, html FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, http_status DESC, html DESC) AS rn
    FROM web_pages) WHERE rn = 1
), fetched AS (
  SELECT s.id, s.url, CASE WHEN p.http_status BETWEEN 200 AND 299 AND p.html IS NOT NULL THEN p.html END AS html,
         (p.http_status BETWEEN 200 AND 299 AND p.html IS NOT NULL) IS NOT true AS failed
  FROM story_items s LEFT JOIN latest p ON s.url = p.url
  WHERE s.type = 'story' AND s.url IS NOT NULL AND s.url <> ''
)"""

FETCH_PAGES_SUCCESS = "WITH " + _PAGES + " SELECT id, url, html, failed FROM fetched"

FEED_RANK_HISTORY = """
SELECT feed, item_id, count(DISTINCT snapshot_at) AS snapshots, min("rank") AS best_rank,
       min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen
FROM feed_snapshots GROUP BY feed, item_id"""

LATEST_ITEM_COUNTS = """
SELECT id, count(*) AS fetches, max(score) AS max_score, max(descendants) AS max_descendants
FROM story_items GROUP BY id"""

FETCH_FAILURES_BY_HOST = """
WITH h AS (
  SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host, url,
         http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 AS failed
  FROM web_pages WHERE contains(url, '://')
)
SELECT host, count(*) AS fetches, count(*) FILTER (WHERE failed) AS failed, count(DISTINCT url) AS distinct_urls
FROM h WHERE host <> '' GROUP BY host"""

APPROX_TOP_HOSTS = """
WITH h AS (
  SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host
  FROM story_items WHERE type = 'story' AND url IS NOT NULL AND url <> '' AND contains(url, '://')
), c AS (SELECT host, count(*) AS stories_estimate FROM h WHERE host <> '' GROUP BY host)
SELECT * FROM c WHERE stories_estimate >= 0.01 * (SELECT count(*) FROM h WHERE host <> '')"""

DUPLICATE_STORY_URLS = r"""
WITH s AS (
  SELECT id, regexp_replace(url, '[?#].*$', '') AS u
  FROM story_items WHERE type = 'story' AND url IS NOT NULL AND url <> ''
), c AS (
  SELECT id,
    regexp_replace(
      CASE WHEN regexp_matches(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/]*)(.*)$')
           THEN (CASE WHEN lower(regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) = 'http' THEN 'https'
                      ELSE lower(regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) END)
                || '://' || lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)', 1))
                || regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*(.*)$', 1)
           ELSE u END, '/$', '') AS canonical_url
  FROM s
)
SELECT canonical_url, count(DISTINCT id) AS stories, min(id) AS first_id
FROM c GROUP BY canonical_url HAVING count(DISTINCT id) >= 2"""

COMMENT_TREE_SIZES = """
WITH RECURSIVE links AS (
  SELECT DISTINCT id, parent FROM story_items WHERE parent IS NOT NULL
), stories AS (
  SELECT DISTINCT id FROM story_items WHERE type = 'story'
), walk(item, node, depth) AS (
  SELECT id, parent, 1 FROM links
  UNION
  SELECT w.item, l.parent, w.depth + 1
  FROM walk w JOIN links l ON l.id = w.node
  WHERE w.depth < 200  -- ends the walk in loops of links
), member AS (
  SELECT item, node AS story, min(depth) AS depth FROM walk WHERE node IN (SELECT id FROM stories) AND item <> node GROUP BY ALL
), sizes AS (
  SELECT story, count(DISTINCT item) AS replies, max(depth) AS max_depth FROM member GROUP BY story
)
SELECT s.id AS story_id, coalesce(z.replies, 0) AS replies, CAST(coalesce(z.max_depth, 0) AS INTEGER) AS max_depth,
       (SELECT max(descendants) FROM story_items i WHERE i.id = s.id AND i.type = 'story') AS stated_descendants
FROM stories s LEFT JOIN sizes z ON z.story = s.id"""

FEED_CHURN = """
WITH listed AS (SELECT DISTINCT feed, snapshot_at, item_id FROM feed_snapshots),
times AS (SELECT DISTINCT feed, snapshot_at FROM listed),
ordered AS (SELECT feed, snapshot_at, lag(snapshot_at) OVER (PARTITION BY feed ORDER BY snapshot_at) AS prev_at FROM times)
SELECT o.feed, o.snapshot_at,
  (SELECT count(*) FROM listed l WHERE l.feed = o.feed AND l.snapshot_at = o.snapshot_at) AS listed,
  (SELECT count(*) FROM listed l WHERE l.feed = o.feed AND l.snapshot_at = o.snapshot_at
     AND NOT EXISTS (SELECT 1 FROM listed p WHERE p.feed = o.feed AND p.snapshot_at = o.prev_at AND p.item_id = l.item_id)) AS entered,
  (SELECT count(*) FROM listed p WHERE p.feed = o.feed AND p.snapshot_at = o.prev_at
     AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.feed = o.feed AND l.snapshot_at = o.snapshot_at AND l.item_id = p.item_id)) AS "left"
FROM ordered o"""
