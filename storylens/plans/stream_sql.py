"""Reference SQL (DuckDB dialect) for the streaming jobs, used by the tests.

A streaming job's final result does not depend on how the messages were
batched, so each constant states it over the whole stored topic dump.
"""

from storylens.plans.batch_sql import CELLS_TO_ARTICLES, CELLS_TO_ROWS, COMPACT_LANDING, PUBLISH_ARTICLES, PUBLISH_DAILY_METRICS, STORY_LABELS

_INT = r"""CASE
  WHEN json_type(j, '$.{m}') IS NULL THEN 0::BIGINT
  WHEN json_type(j, '$.{m}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.{m}') AS BIGINT)
  WHEN json_type(j, '$.{m}') = 'DOUBLE' THEN
       CASE WHEN abs(CAST(json_extract_string(j, '$.{m}') AS DOUBLE)) < 9.2e18
            THEN CAST(trunc(CAST(json_extract_string(j, '$.{m}') AS DOUBLE)) AS BIGINT) END
  WHEN json_type(j, '$.{m}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{m}'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.{m}') AS BIGINT)
END"""

PARSED_CTES = r"""
m AS (
  SELECT topic, "partition", "offset", "timestamp", "key", value, try(decode(value)) AS txt FROM event_messages
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM m
), f AS (
  SELECT *,
    json_type(j, '$.day') AS day_kind,
    CASE WHEN json_type(j, '$.day') = 'VARCHAR' THEN json_extract_string(j, '$.day') END AS d,
    """ + _INT.format(m="upvotes") + """ AS up,
    """ + _INT.format(m="comments") + """ AS com
  FROM j
), r AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'no_value'
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN j IS NULL THEN 'bad_json'
    WHEN day_kind IS NULL OR day_kind = 'NULL' OR d = '' THEN 'no_day'
    WHEN d IS NULL OR NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(d, '%Y-%m-%d') IS NULL THEN 'bad_day'
    WHEN up IS NULL THEN 'bad_upvotes'
    WHEN com IS NULL THEN 'bad_comments'
  END AS reject_reason FROM f
), parsed AS (
  SELECT topic, "partition", "offset", "key", "timestamp",
         CASE WHEN reject_reason IS NULL THEN d END AS day,
         CASE WHEN reject_reason IS NULL THEN up END AS upvotes,
         CASE WHEN reject_reason IS NULL THEN com END AS comments,
         reject_reason
  FROM r
), running AS (
  SELECT day, count(*) AS event_count, CAST(sum(upvotes) AS BIGINT) AS upvotes_sum,
         CAST(sum(comments) AS BIGINT) AS comments_sum,
         sum(upvotes) / count(*) AS avg_upvotes, sum(comments) / count(*) AS avg_comments
  FROM parsed WHERE reject_reason IS NULL GROUP BY day
)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_CTES + body


READ_EVENT_STREAM = "SELECT topic, \"partition\", \"offset\", \"timestamp\", \"key\", value FROM event_messages"

PARSE_EVENTS = _with("SELECT topic, \"partition\", \"offset\", day, upvotes, comments, reject_reason FROM parsed")

EVENT_REJECTS = _with("SELECT reject_reason, count(*) AS messages FROM parsed WHERE reject_reason IS NOT NULL GROUP BY 1")

RUNNING_DAILY_METRICS = _with("SELECT * FROM running")

WRITE_DAILY_STREAM = RUNNING_DAILY_METRICS

MERGE_DAILY_METRICS = _with("""
, batch AS (SELECT strftime(day, '%Y-%m-%d') AS day, article_count, avg_upvotes, avg_comments FROM (""" + CELLS_TO_ROWS + """))
SELECT coalesce(b.day, s.day) AS day,
  CASE WHEN s.day IS NULL THEN b.article_count ELSE coalesce(b.article_count, 0) + s.event_count END AS article_count,
  CASE WHEN s.day IS NULL THEN b.avg_upvotes
       ELSE (coalesce(b.avg_upvotes, 0) * coalesce(b.article_count, 0) + s.upvotes_sum) / (coalesce(b.article_count, 0) + s.event_count) END AS avg_upvotes,
  CASE WHEN s.day IS NULL THEN b.avg_comments
       ELSE (coalesce(b.avg_comments, 0) * coalesce(b.article_count, 0) + s.comments_sum) / (coalesce(b.article_count, 0) + s.event_count) END AS avg_comments
FROM batch b FULL JOIN running s ON b.day = s.day""")

SPEED_LAYER_UPDATE = MERGE_DAILY_METRICS

STREAM_STORY_ACTIVITY = _with("""
SELECT CAST(try(decode("key")) AS BIGINT) AS story_id, count(*) AS messages,
       CAST(sum(upvotes) AS BIGINT) AS upvotes_sum, max("timestamp") AS last_seen
FROM parsed WHERE reject_reason IS NULL AND regexp_full_match(try(decode("key")), '[0-9]{1,18}')
GROUP BY 1""")

ARTICLE_SPEED_LAYER = _with("""
, links AS (SELECT DISTINCT id, url FROM story_items WHERE type = 'story' AND url <> ''),
concerned AS (
  SELECT l.url, p.*, count(*) OVER (PARTITION BY l.url) AS updates,
         row_number() OVER (PARTITION BY l.url ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM parsed p JOIN links l
    ON l.id = CASE WHEN regexp_full_match(try(decode(p."key")), '[0-9]{1,18}') THEN CAST(try(decode(p."key")) AS BIGINT) END
  WHERE reject_reason IS NULL
)
SELECT a.row_key, a.day, a.title, a.sentiment_label, coalesce(c.upvotes, a.upvotes) AS upvotes, c.comments,
       coalesce(c.updates, 0) AS updates, c."timestamp" AS updated_at
FROM (""" + CELLS_TO_ARTICLES + """) a LEFT JOIN concerned c ON c.url = a.row_key AND c.rn = 1""")

LIVE_STORY_METRICS = _with("""
, news AS (
  SELECT CAST(try(decode("key")) AS BIGINT) AS id, "timestamp"::TIMESTAMP AS known, topic, "partition", "offset", day::DATE AS day, upvotes, comments
  FROM parsed WHERE reject_reason IS NULL AND regexp_full_match(try(decode("key")), '[0-9]{1,18}')
  UNION ALL
  SELECT id, CASE WHEN regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
                  THEN TRY_CAST(scraped_at AS TIMESTAMP) END, '', -1, -1, day, score, descendants
  FROM (""" + COMPACT_LANDING + """) WHERE type = 'story'
), newest AS (
  SELECT * FROM news
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY known DESC NULLS LAST, topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT day, count(*) AS stories, avg(upvotes) AS avg_upvotes, avg(comments) AS avg_comments
FROM newest WHERE day IS NOT NULL GROUP BY day""")

RETRY_INFLATION = _with("""
, marked AS (
  SELECT *, coalesce(lag("timestamp") OVER (PARTITION BY p.topic, p."key", value ORDER BY "timestamp", "partition", "offset")
                     >= "timestamp" - INTERVAL 10 MINUTE, false) AS repeat
  FROM parsed p JOIN (SELECT topic, "partition", "offset", value FROM event_messages) USING (topic, "partition", "offset")
  WHERE reject_reason IS NULL
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE repeat) AS repeats,
       coalesce(sum(upvotes) FILTER (WHERE repeat), 0)::DECIMAL(38, 0) AS repeated_upvotes,
       coalesce(sum(comments) FILTER (WHERE repeat), 0)::DECIMAL(38, 0) AS repeated_comments
FROM marked GROUP BY day""")

INCREMENTAL_REFRESH = """
SELECT coalesce(m.day, a.day) AS day, article_count, avg_upvotes, avg_comments, coalesce(served, 0) AS served_articles
FROM (""" + PUBLISH_DAILY_METRICS + """) m
FULL JOIN (SELECT day, count(*) AS served FROM (""" + PUBLISH_ARTICLES + """) WHERE day IS NOT NULL GROUP BY day) a ON m.day = a.day"""

STANCE_ATTENTION = _with("""
, updates AS (
  SELECT date_trunc('hour', "timestamp") AS hour, CAST(try(decode("key")) AS BIGINT) AS story_id
  FROM parsed WHERE reject_reason IS NULL AND regexp_full_match(try(decode("key")), '[0-9]{1,18}')
)
SELECT hour, coalesce(sentiment_label, 'none') AS sentiment_label, count(*) AS updates, count(DISTINCT story_id) AS stories
FROM updates LEFT JOIN (""" + STORY_LABELS + """) ON id = story_id GROUP BY ALL""")
