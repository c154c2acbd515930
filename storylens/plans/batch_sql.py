"""Reference SQL (DuckDB dialect) for the batch jobs, used by the tests.

Each constant states, over the stored tables registered as views under
their own names, what one job of ``storylens.plans.batch`` returns. They
are written independently of the Spark code (JSON typing through
``json_type``, latest replies through a window) so that agreement is a
real check.
"""

# Typed items of every landed line, the classifiable stories, the latest
# reply of each item and the classified stories.
CLASSIFIED_CTES = r"""
items AS (
  SELECT file_name, line_number, line,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS valid
  FROM landed_articles
),
typed AS (
  SELECT file_name, line_number, valid,
    CASE WHEN valid AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) END AS id,
    CASE WHEN valid AND json_type(line, '$.type') = 'VARCHAR' THEN json_extract_string(line, '$.type') END AS type,
    CASE WHEN valid AND json_type(line, '$.by') = 'VARCHAR' THEN json_extract_string(line, '$.by') END AS "by",
    CASE WHEN valid AND json_type(line, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) END AS "time",
    CASE WHEN valid AND json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
    CASE WHEN valid AND json_type(line, '$.url') = 'VARCHAR' THEN json_extract_string(line, '$.url') END AS url,
    CASE WHEN valid AND json_type(line, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.score') AS BIGINT) END AS score,
    CASE WHEN valid AND json_type(line, '$.descendants') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.descendants') AS BIGINT) END AS descendants,
    CASE WHEN valid AND json_type(line, '$.kids') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(line, '$.kids[*]'),
                lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$') AS BIGINT) IS NOT NULL)), true)
         THEN list_transform(json_extract(line, '$.kids[*]'), lambda x: TRY_CAST(json_extract_string(x, '$') AS BIGINT)) END AS kids,
    CASE WHEN valid AND json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END AS text,
    CASE WHEN valid AND json_type(line, '$.text_length') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.text_length') AS BIGINT) END AS text_length,
    CASE WHEN valid AND json_type(line, '$.scraped_at') = 'VARCHAR' THEN json_extract_string(line, '$.scraped_at') END AS scraped_at,
    CASE WHEN valid AND json_type(line, '$.scrape_error') = 'VARCHAR' THEN json_extract_string(line, '$.scrape_error') END AS scrape_error
  FROM items
),
classifiable AS (
  SELECT * FROM typed WHERE type = 'story' AND length(text) > 100
),
stories AS (
  SELECT id, "by" AS author, make_timestamp("time" * 1000000) AS date_published, title, url, text,
         score, descendants, coalesce(kids, []::BIGINT[]) AS kids
  FROM classifiable
),
latest AS (
  SELECT item_id, http_status, body FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY requested_at DESC, http_status DESC, body DESC) AS rn
    FROM scorer_replies) WHERE rn = 1
),
checked AS (
  SELECT item_id, http_status, body,
    coalesce(http_status BETWEEN 200 AND 299, false)
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj
  FROM latest
),
replies AS (
  SELECT item_id, http_status,
    CASE WHEN obj AND json_type(body, '$.labels') = 'ARRAY' AND json_type(body, '$.scores') = 'ARRAY'
          AND json_array_length(body, '$.labels') > 0
          AND json_array_length(body, '$.labels') = json_array_length(body, '$.scores')
          AND list_bool_and(list_transform(json_extract(body, '$.labels[*]'), lambda x: json_type(x) = 'VARCHAR'))
          AND list_bool_and(list_transform(json_extract(body, '$.scores[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
         THEN true ELSE false END AS good,
    body
  FROM checked
),
parsed AS (
  SELECT item_id, http_status, good,
    CASE WHEN good THEN list_transform(json_extract(body, '$.labels[*]'), lambda x: json_extract_string(x, '$')) END AS labels,
    CASE WHEN good THEN list_transform(json_extract(body, '$.scores[*]'), lambda x: CAST(json_extract_string(x, '$') AS DOUBLE)) END AS scores
  FROM replies
),
classified AS (
  SELECT s.*,
    CASE WHEN regexp_full_match(s.text, '[\x00-\x20]*') THEN 'unknown'
         WHEN p.good IS NOT true THEN 'error'
         WHEN contains(p.labels[list_position(p.scores, list_max(p.scores))], 'optimism') THEN 'optimistic'
         ELSE 'pessimistic' END AS sentiment_label,
    CASE WHEN regexp_full_match(s.text, '[\x00-\x20]*') OR p.good IS NOT true THEN 0.0
         ELSE list_max(p.scores) END AS sentiment_score
  FROM stories s LEFT JOIN parsed p ON s.id = p.item_id
)
"""


def _with(body: str) -> str:
    return "WITH " + CLASSIFIED_CTES + body


READ_ITEMS = _with("SELECT * FROM typed")

CLASSIFIABLE_STORIES = _with(
    "SELECT id, type, \"by\", \"time\", title, url, score, descendants, kids, text, text_length, "
    "scraped_at, scrape_error FROM classifiable")

NORMALIZE_STORIES = _with("SELECT * FROM stories")

CLASSIFY_SENTIMENT = _with("SELECT * FROM classified")

SENTIMENT_REPORT = _with("""
SELECT sentiment_label, count(*) AS article_count, avg(sentiment_score) AS avg_confidence,
       avg(score) AS avg_hn_score, avg(descendants) AS avg_comments, CAST(sum(score) AS BIGINT) AS total_hn_score
FROM classified WHERE sentiment_label IN ('optimistic', 'pessimistic')
GROUP BY sentiment_label""")

SENTIMENT_DISTRIBUTION = _with("""
SELECT sentiment_label, count(*) AS "count", avg(sentiment_score) AS avg_confidence, avg(score) AS avg_hn_score
FROM classified GROUP BY sentiment_label""")

DECIDED_ARTICLES = _with("SELECT * FROM classified WHERE sentiment_label IN ('optimistic', 'pessimistic')")

RUN_COUNTS = _with("""
SELECT (SELECT count(*) FROM typed) AS lines,
       (SELECT count(*) FROM typed WHERE NOT valid) AS malformed,
       (SELECT count(*) FROM classifiable) AS eligible,
       (SELECT count(*) FROM classified) AS classified,
       (SELECT count(*) FROM classified WHERE sentiment_label IN ('optimistic', 'pessimistic')) AS decided""")

DAILY_METRICS = _with("""
SELECT CAST(date_published AS DATE) AS day, count(*) AS article_count,
       avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
FROM classified WHERE date_published IS NOT NULL GROUP BY 1 ORDER BY 1 DESC""")

DAILY_LABEL_METRICS = _with("""
SELECT CAST(date_published AS DATE) AS day, sentiment_label, count(*) AS article_count,
       avg(sentiment_score) AS avg_confidence, avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
FROM classified WHERE date_published IS NOT NULL GROUP BY 1, 2""")

DAILY_ARTICLES = _with("""
SELECT CAST(date_published AS DATE) AS day, author, title, score AS upvotes, sentiment_label,
       sentiment_score AS classification_confidence, url
FROM classified WHERE date_published IS NOT NULL ORDER BY 1 DESC""")

UNIQUE_BY_URL = _with("""
, arts AS (
  SELECT CAST(date_published AS DATE) AS day, author, title, score AS upvotes, sentiment_label,
         sentiment_score AS classification_confidence, url
  FROM classified WHERE date_published IS NOT NULL AND url IS NOT NULL AND url <> ''
)
SELECT day, author, title, upvotes, sentiment_label, classification_confidence, url FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY day DESC NULLS LAST, upvotes DESC NULLS LAST,
         author ASC NULLS LAST, title ASC NULLS LAST, sentiment_label ASC NULLS LAST,
         classification_confidence ASC NULLS LAST) AS rn
  FROM arts) WHERE rn = 1""")

HOST_ENGAGEMENT = _with("""
, h AS (
  SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host, sentiment_label, score, descendants
  FROM classified WHERE contains(url, '://')
)
SELECT host, count(*) AS articles, count(*) FILTER (WHERE sentiment_label = 'optimistic') AS optimistic,
       count(*) FILTER (WHERE sentiment_label = 'pessimistic') AS pessimistic,
       avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
FROM h WHERE host <> '' GROUP BY host""")

AUTHOR_SUMMARY = _with("""
SELECT author, count(*) AS articles, count(*) FILTER (WHERE sentiment_label = 'optimistic') AS optimistic,
       count(*) FILTER (WHERE sentiment_label = 'pessimistic') AS pessimistic,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_upvotes
FROM classified WHERE author IS NOT NULL GROUP BY author""")

LANDING_QUALITY_REPORT = _with("""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS malformed,
       count(*) FILTER (WHERE scrape_error IS NOT NULL) AS scrape_errors,
       count(*) FILTER (WHERE valid AND (text IS NULL OR regexp_full_match(text, '[\x00-\x20]*'))) AS blank_text,
       count(*) FILTER (WHERE type = 'story' AND length(text) > 100) AS eligible
FROM typed GROUP BY file_name""")

UNSCORED_ARTICLES = _with("""
, ids AS (SELECT DISTINCT id FROM stories WHERE NOT regexp_full_match(text, '[\x00-\x20]*'))
SELECT i.id, CASE WHEN r.item_id IS NULL THEN 'no_reply'
                  WHEN r.http_status IS NULL OR r.http_status NOT BETWEEN 200 AND 299 THEN 'failed'
                  ELSE 'bad_body' END AS reason
FROM ids i LEFT JOIN replies r ON i.id = r.item_id
WHERE r.good IS NOT true""")

TOP_LABEL = _with("""
, all_replies AS (
  SELECT item_id, requested_at, http_status, body,
    coalesce(http_status BETWEEN 200 AND 299, false)
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj
  FROM scorer_replies
), good AS (
  SELECT item_id, requested_at,
    list_transform(json_extract(body, '$.labels[*]'), lambda x: json_extract_string(x, '$')) AS labels,
    list_transform(json_extract(body, '$.scores[*]'), lambda x: CAST(json_extract_string(x, '$') AS DOUBLE)) AS scores
  FROM all_replies
  WHERE obj AND json_type(body, '$.labels') = 'ARRAY' AND json_type(body, '$.scores') = 'ARRAY'
    AND json_array_length(body, '$.labels') > 0
    AND json_array_length(body, '$.labels') = json_array_length(body, '$.scores')
    AND list_bool_and(list_transform(json_extract(body, '$.labels[*]'), lambda x: json_type(x) = 'VARCHAR'))
    AND list_bool_and(list_transform(json_extract(body, '$.scores[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
)
SELECT item_id, requested_at, labels[list_position(scores, list_max(scores))] AS top_label,
       list_max(scores) AS top_score
FROM good""")

# Decoding helpers for exported cells, as SQL fragments over a BLOB ``v``.
_COUNT = r"""CASE WHEN regexp_full_match(try(decode({v})), '[0-9]+') THEN TRY_CAST(try(decode({v})) AS BIGINT)
     WHEN octet_length({v}) = 8 THEN CAST(CAST(TRY_CAST('0x' || hex({v}) AS UBIGINT) AS HUGEINT)
          - CASE WHEN TRY_CAST('0x' || hex({v}) AS UBIGINT) >= 9223372036854775808 THEN 18446744073709551616::HUGEINT ELSE 0 END AS BIGINT)
END"""
_DOUBLE = r"""CASE WHEN regexp_full_match(try(decode({v})), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
     THEN CAST(try(decode({v})) AS DOUBLE) END"""
_DAY = r"""CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"""

CELLS_TO_ROWS = r"""
WITH c AS (
  SELECT row_key, "column" AS col, version, value FROM metric_cells
  WHERE row_key IS NOT NULL AND row_key <> '' AND "column" IS NOT NULL AND value IS NOT NULL AND octet_length(value) > 0
), named AS (
  SELECT row_key, version, value,
         regexp_extract(col, '^(?:metrics:|stats:|daily:)?(article_count|avg_upvotes|avg_comments)$', 1) AS name,
         CASE WHEN col NOT LIKE '%:%' THEN 4 WHEN col LIKE 'metrics:%' THEN 3 WHEN col LIKE 'stats:%' THEN 2 ELSE 1 END AS pref
  FROM c
), best AS (
  SELECT row_key, name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, name ORDER BY pref DESC, version DESC) AS rn
    FROM named WHERE name <> '') WHERE rn = 1
), wide AS (
  SELECT row_key,
         max(value) FILTER (WHERE name = 'article_count') AS article_count,
         max(value) FILTER (WHERE name = 'avg_upvotes') AS avg_upvotes,
         max(value) FILTER (WHERE name = 'avg_comments') AS avg_comments
  FROM best GROUP BY row_key
)
SELECT """ + _DAY.format(t="row_key") + """ AS day,
       """ + _COUNT.format(v="article_count") + """ AS article_count,
       """ + _DOUBLE.format(v="avg_upvotes") + """ AS avg_upvotes,
       """ + _DOUBLE.format(v="avg_comments") + """ AS avg_comments
FROM wide WHERE """ + _DAY.format(t="row_key") + " IS NOT NULL"

_ARTICLE_ROWS = r"""
WITH c AS (
  SELECT row_key, "column" AS col, version, value FROM article_cells
  WHERE row_key <> '' AND octet_length(value) > 0
), named AS (
  SELECT row_key, version, value,
         regexp_extract(col, '^(?:metrics:)?(day|author|title|upvotes|sentiment_label|classification_confidence|url)$', 1) AS name,
         CASE WHEN col LIKE 'metrics:%' THEN 1 ELSE 2 END AS pref
  FROM c
), best AS (
  SELECT row_key, name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, name ORDER BY pref DESC, version DESC) AS rn
    FROM named WHERE name <> '') WHERE rn = 1
), wide AS (
  SELECT row_key,
         max(value) FILTER (WHERE name = 'day') AS day,
         max(value) FILTER (WHERE name = 'author') AS author,
         max(value) FILTER (WHERE name = 'title') AS title,
         max(value) FILTER (WHERE name = 'upvotes') AS upvotes,
         max(value) FILTER (WHERE name = 'sentiment_label') AS sentiment_label,
         max(value) FILTER (WHERE name = 'classification_confidence') AS classification_confidence,
         max(value) FILTER (WHERE name = 'url') AS url
  FROM best GROUP BY row_key
), articles AS (
SELECT row_key, coalesce(nullif(try(decode(url)), ''), row_key) AS url,
       """ + _DAY.format(t="try(decode(day))") + """ AS day,
       try(decode(author)) AS author, try(decode(title)) AS title,
       """ + _COUNT.format(v="upvotes") + """ AS upvotes,
       try(decode(sentiment_label)) AS sentiment_label,
       """ + _DOUBLE.format(v="classification_confidence") + """ AS classification_confidence
FROM wide
)
"""

CELLS_TO_ARTICLES = _ARTICLE_ROWS + "SELECT * FROM articles"

ARTICLES_FOR_DAY = _ARTICLE_ROWS + "SELECT * FROM articles WHERE day = DATE '2025-11-20' ORDER BY url"

STATS_FOR_DAY = "SELECT * FROM (" + CELLS_TO_ROWS + ") WHERE day = DATE '2025-11-20'"

SCORE_LABELS = _with(r"""
, hits AS (
  SELECT id,
    len(list_filter(regexp_extract_all(lower(text), '[a-z]+'), lambda t: t IN ('and', 'to', 'la'))) AS o,
    len(list_filter(regexp_extract_all(lower(text), '[a-z]+'), lambda t: t IN ('of', 'in', 'de'))) AS p
  FROM stories
)
SELECT id, ['the author shows optimism about artificial intelligence',
            'the author shows pessimism about artificial intelligence'] AS labels,
       [(o + 1) / (o + p + 2), (p + 1) / (o + p + 2)]::DOUBLE[] AS scores
FROM hits""")

PREVIEW = _with("""
SELECT CAST(date_published AS DATE) AS day, count(*) AS article_count,
       avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
FROM classified WHERE date_published IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 20""")

PUBLISH_DAILY_METRICS = _with("""
, new AS (
  SELECT strftime(CAST(date_published AS DATE), '%Y-%m-%d') AS day, count(*) AS article_count,
         avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
  FROM classified WHERE date_published IS NOT NULL GROUP BY 1
), old AS (
  SELECT strftime(day, '%Y-%m-%d') AS day, article_count, avg_upvotes, avg_comments FROM (""" + CELLS_TO_ROWS + """)
)
SELECT * FROM new UNION ALL SELECT * FROM old WHERE day NOT IN (SELECT day FROM new)""")

HOST_DAILY_STANCE = _with("""
, h AS (
  SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host, CAST(date_published AS DATE) AS day,
         sentiment_label, sentiment_score
  FROM classified WHERE contains(url, '://') AND date_published IS NOT NULL
)
SELECT host, day, count(*) AS articles, count(*) FILTER (WHERE sentiment_label = 'optimistic') AS optimistic,
       count(*) FILTER (WHERE sentiment_label = 'pessimistic') AS pessimistic,
       avg(sentiment_score) FILTER (WHERE sentiment_label IN ('optimistic', 'pessimistic')) AS avg_decided_confidence
FROM h WHERE host <> '' GROUP BY host, day""")

PUBLISH_ARTICLES = _with("""
, arts AS (
  SELECT CAST(date_published AS DATE) AS day, author, title, score AS upvotes, sentiment_label,
         sentiment_score AS classification_confidence, url
  FROM classified WHERE date_published IS NOT NULL AND url IS NOT NULL AND url <> ''
), new AS (
  SELECT url, strftime(day, '%Y-%m-%d') AS day, author, title, upvotes, sentiment_label, classification_confidence
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY day DESC NULLS LAST, upvotes DESC NULLS LAST,
               author ASC NULLS LAST, title ASC NULLS LAST, sentiment_label ASC NULLS LAST,
               classification_confidence ASC NULLS LAST) AS rn FROM arts) WHERE rn = 1
), old AS (
  SELECT url, strftime(day, '%Y-%m-%d') AS day, author, title, upvotes, sentiment_label, classification_confidence
  FROM (""" + _ARTICLE_ROWS + """ SELECT * FROM articles)
)
SELECT * FROM new UNION ALL SELECT * FROM old WHERE url NOT IN (SELECT url FROM new)""")

_CONSENSUS = r"""
ann AS (
  SELECT item_id, annotator, annotated_at, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS l
  FROM stance_annotations
), votes AS (
  SELECT item_id, annotator, l FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, annotator ORDER BY annotated_at DESC, l DESC) AS rn
    FROM ann WHERE l IN ('optimistic', 'pessimistic', 'neutral')) WHERE rn = 1
), tally AS (
  SELECT item_id, l, count(*) AS n FROM votes GROUP BY item_id, l
), ranked AS (
  SELECT *, max(n) OVER (PARTITION BY item_id) AS mx, sum(n) OVER (PARTITION BY item_id) AS tot FROM tally
), consensus AS (
  SELECT item_id,
         CASE WHEN count(*) FILTER (WHERE n = mx) > 1 THEN 'tie' ELSE max(l) FILTER (WHERE n = mx) END AS consensus_label,
         CAST(tot AS BIGINT) AS annotators, mx / tot AS agreement
  FROM ranked GROUP BY item_id, tot, mx
)"""

ANNOTATION_CONSENSUS = "WITH " + _CONSENSUS + " SELECT * FROM consensus"

SCORER_ANNOTATION_AGREEMENT = "WITH " + CLASSIFIED_CTES + ", " + _CONSENSUS + """
SELECT c.consensus_label, s.sentiment_label, count(*) AS stories
FROM classified s JOIN consensus c ON s.id = c.item_id
GROUP BY c.consensus_label, s.sentiment_label"""

STANCE_TERMS = _with(r"""
, used AS (
  SELECT sentiment_label, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word
  FROM classified WHERE sentiment_label IN ('optimistic', 'pessimistic')
), total AS (
  SELECT count(*) FILTER (WHERE sentiment_label = 'optimistic') AS o,
         count(*) FILTER (WHERE sentiment_label = 'pessimistic') AS p FROM classified
), counted AS (
  SELECT word, count(*) FILTER (WHERE sentiment_label = 'optimistic') AS optimistic,
         count(*) FILTER (WHERE sentiment_label = 'pessimistic') AS pessimistic
  FROM used GROUP BY word
)
SELECT word, optimistic, pessimistic,
       ((optimistic + 0.5::DOUBLE) * (total.p - pessimistic + 0.5::DOUBLE))
       / ((pessimistic + 0.5::DOUBLE) * (total.o - optimistic + 0.5::DOUBLE)) AS odds_ratio
FROM counted, total""")

COMPACT_LANDING = _with(r"""
, aged AS (
  SELECT *, CASE WHEN regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                 THEN TRY_CAST(scraped_at AS TIMESTAMP) END AS scraped
  FROM typed WHERE valid AND id IS NOT NULL
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS landings,
         row_number() OVER (PARTITION BY id ORDER BY scraped DESC NULLS LAST, score DESC NULLS LAST,
                            descendants DESC NULLS LAST, file_name DESC, line_number DESC) AS rn
  FROM aged
)
SELECT id, type, "by", "time", title, url, score, descendants, kids, text, text_length, scraped_at, scrape_error,
       CAST(make_timestamp("time" * 1000000) AS DATE) AS day, landings
FROM ranked WHERE rn = 1""")

_AUDIT = """SELECT '{store}' AS store, coalesce(e.row_key, p.row_key) AS row_key,
  CASE WHEN p.row_key IS NULL THEN 'missing' WHEN e.row_key IS NULL THEN 'orphan' ELSE 'differs' END AS finding,
  CASE WHEN p.row_key IS NULL OR e.row_key IS NULL THEN []::VARCHAR[] ELSE {names} END AS differing
FROM ({expected}) e FULL JOIN ({published}) p ON e.row_key = p.row_key
WHERE p.row_key IS NULL OR e.row_key IS NULL OR len({names}) > 0"""


def _unequal(exact: list[str], doubles: list[str]) -> str:
    tests = {c: f"e.{c} IS DISTINCT FROM p.{c}" for c in exact}
    tests |= {c: f"coalesce(abs(e.{c} - p.{c}) > 0.000001, e.{c} IS DISTINCT FROM p.{c})" for c in doubles}
    return "list_filter([" + ", ".join(f"CASE WHEN {tests[c]} THEN '{c}' END" for c in sorted(tests)) + "], lambda x: x IS NOT NULL)"


SERVING_AUDIT = _AUDIT.format(
    store="metrics", names=_unequal(["article_count"], ["avg_comments", "avg_upvotes"]),
    expected=f"SELECT strftime(day, '%Y-%m-%d') AS row_key, * FROM ({DAILY_METRICS})",
    published=f"SELECT strftime(day, '%Y-%m-%d') AS row_key, * FROM ({CELLS_TO_ROWS})",
) + " UNION ALL " + _AUDIT.format(
    store="articles",
    names=_unequal(["author", "day", "sentiment_label", "title", "upvotes", "url"], ["classification_confidence"]),
    expected=f"SELECT url AS row_key, * FROM ({UNIQUE_BY_URL})", published=CELLS_TO_ARTICLES)

STANCE_CUBE = _with("""
, dims AS (
  SELECT CAST(date_published AS DATE) AS day,
         CASE WHEN contains(url, '://') THEN nullif(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '') END AS host,
         sentiment_label, sentiment_score, score, descendants
  FROM classified
)
SELECT CASE grouping(day, host, sentiment_label)
         WHEN 0 THEN 'day+host+sentiment_label' WHEN 1 THEN 'day+host' WHEN 2 THEN 'day+sentiment_label' WHEN 3 THEN 'day'
         WHEN 4 THEN 'host+sentiment_label' WHEN 5 THEN 'host' WHEN 6 THEN 'sentiment_label' ELSE 'total' END AS level,
       day, host, sentiment_label, count(*) AS article_count, avg(sentiment_score) AS avg_confidence,
       avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
FROM dims GROUP BY CUBE (day, host, sentiment_label)""")

STANCE_ADVANTAGE = _with("""
, m AS (
  SELECT unnest(['upvotes', 'comments']) AS measure, unnest([score, descendants]) AS value,
         sentiment_label, CAST(date_published AS DATE) AS day
  FROM classified WHERE sentiment_label IN ('optimistic', 'pessimistic')
), pairs AS (
  SELECT o.measure, o.value AS v, p.value AS w, o.day = p.day AS same
  FROM m o JOIN m p ON o.measure = p.measure AND o.sentiment_label = 'optimistic' AND p.sentiment_label = 'pessimistic'
  WHERE o.value IS NOT NULL AND p.value IS NOT NULL
), scoped AS (SELECT 'all' AS scope, * FROM pairs UNION ALL SELECT 'same_day', * FROM pairs WHERE same)
SELECT measure, scope, count(*) AS pairs, count(*) FILTER (WHERE v > w) AS optimistic_wins, count(*) FILTER (WHERE v = w) AS ties,
       (count(*) FILTER (WHERE v > w) + count(*) FILTER (WHERE v = w) / 2) / count(*) AS advantage
FROM scoped GROUP BY measure, scope""")

CONFIDENCE_CURVE = _with("""
, matched AS (
  SELECT sentiment_score, sentiment_label = consensus_label AS same
  FROM classified JOIN (""" + ANNOTATION_CONSENSUS + """) ON id = item_id
  WHERE sentiment_label IN ('optimistic', 'pessimistic') AND consensus_label <> 'tie'
)
SELECT l.sentiment_score AS min_confidence, count(*) AS kept, count(*) FILTER (WHERE same) AS agreeing,
       count(*) / (SELECT count(*) FROM matched) AS coverage, count(*) FILTER (WHERE same) / count(*) AS agreement
FROM (SELECT DISTINCT sentiment_score FROM matched) l JOIN matched m ON m.sentiment_score >= l.sentiment_score
GROUP BY 1""")

STORY_LABELS = _with("""
SELECT id, coalesce(min(sentiment_label) FILTER (WHERE sentiment_label <> 'unknown'), 'unknown') AS sentiment_label FROM classified GROUP BY id""")
