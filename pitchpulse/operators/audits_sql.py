"""Reference SQL (DuckDB dialect) for the source audits, series and reach queries.

Invalid JSON is turned into NULL before any JSON function sees it, because
DuckDB's JSON functions raise on malformed input.
"""

VALIDATION_FAILURES_SQL = """
SELECT 'vw_tweets', id, 'null_tweet_date' FROM vw_tweets WHERE tweet_date IS NULL
UNION
SELECT 'tweet_about_entities', id, 'missing_tweet' FROM tweet_about_entities l
WHERE NOT EXISTS (SELECT 1 FROM vw_tweets t WHERE t.id = l.tweet_id)
UNION
SELECT 'tweet_about_entities', id, 'missing_entity' FROM tweet_about_entities l
WHERE NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = l.entity_id)
UNION
SELECT 'twitter_sentiments', id, 'missing_link' FROM twitter_sentiments s
WHERE NOT EXISTS (SELECT 1 FROM tweet_about_entities l WHERE l.id = s.tweet_about_entity_id)
"""

MENTION_FACTS_SQL = """
SELECT ts.id, tae.id, vt.id, tae.entity_id, ts.sentiment, ts.confidence, vt.tweet_date,
       vt.retweet_count, vt.like_count, vt.reply_count, vt.ingested_at, vt.tweet_date::DATE
FROM twitter_sentiments ts
JOIN tweet_about_entities tae ON tae.id = ts.tweet_about_entity_id
JOIN vw_tweets vt ON vt.id = tae.tweet_id
"""

DANGLING_SQL = """
SELECT 'link_missing_tweet', count(*), count(DISTINCT tweet_id) FROM tweet_about_entities l
WHERE NOT EXISTS (SELECT 1 FROM vw_tweets t WHERE t.id = l.tweet_id)
UNION ALL
SELECT 'link_missing_entity', count(*), count(DISTINCT entity_id) FROM tweet_about_entities l
WHERE NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = l.entity_id)
UNION ALL
SELECT 'label_missing_link', count(*), count(DISTINCT tweet_about_entity_id) FROM twitter_sentiments s
WHERE NOT EXISTS (SELECT 1 FROM tweet_about_entities l WHERE l.id = s.tweet_about_entity_id)
UNION ALL
SELECT 'link_without_label', count(*), count(DISTINCT id) FROM tweet_about_entities l
WHERE NOT EXISTS (SELECT 1 FROM twitter_sentiments s WHERE s.tweet_about_entity_id = l.id)
"""

LINK_DUPLICATES_SQL = """
SELECT tweet_id, entity_id, count(*), list(id ORDER BY id)
FROM tweet_about_entities GROUP BY tweet_id, entity_id HAVING count(*) >= 2
"""

LATEST_TWEETS_SQL = """
SELECT DISTINCT ON (id) id, tweet_date, retweet_count, like_count, reply_count, author_id, lang, ingested_at
FROM vw_tweets ORDER BY id, ingested_at DESC
"""

LATEST_LABELS_SQL = """
SELECT DISTINCT ON (tweet_about_entity_id) tweet_about_entity_id, id, sentiment, confidence, model_version, scored_at
FROM twitter_sentiments ORDER BY tweet_about_entity_id, scored_at DESC, id DESC
"""

SENTIMENT_PROFILE_SQL = """
SELECT sentiment, count(*), COALESCE(sentiment IN ('positive', 'negative', 'neutral'), false),
       count(*) / sum(count(*)) OVER ()
FROM twitter_sentiments GROUP BY sentiment
"""

REPEATED_TWEETS_SQL = """
WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n,
           COALESCE(retweet_count < max(retweet_count) OVER w, false)
           OR COALESCE(like_count < max(like_count) OVER w, false)
           OR COALESCE(reply_count < max(reply_count) OVER w, false) AS down
    FROM vw_tweets
    WINDOW w AS (PARTITION BY id ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, count(*), count(DISTINCT ingested_at),
       count(*) - count(DISTINCT (id, tweet_date, retweet_count, like_count, reply_count, author_id, lang, ingested_at)),
       bool_or(down)
FROM r WHERE n >= 2 GROUP BY id
"""

TAG_PARSE_SQL = """
WITH x AS (SELECT id, CASE WHEN json_valid(tags) THEN tags END AS tj FROM entities)
SELECT id, COALESCE(json_type(tj) = 'ARRAY', false),
       CASE WHEN json_type(tj) = 'ARRAY' THEN json_extract_string(tj, '$[0]') END,
       CASE WHEN json_type(tj) = 'ARRAY'
            THEN [json_extract_string(v, '$') FOR v IN json_extract(tj, '$[*]')[2:] IF json_type(v) = 'VARCHAR'] END
FROM x
"""

SEGMENT_MEMBERSHIP_SQL = """
WITH x AS (SELECT *, CASE WHEN json_valid(tags) THEN tags END AS tj FROM entities)
SELECT g.league, x.id, x.name, x.entity_type,
       CASE WHEN x.entity_type = 'team' THEN x.name
            WHEN json_type(x.tj) = 'ARRAY' THEN json_extract_string(x.tj, '$[0]') END
FROM x JOIN leagues g ON list_bool_or([x.tags LIKE p FOR p IN g.patterns])
WHERE x.ingestion_active = true AND (x.entity_type = 'team' OR x.tags IS NOT NULL)
"""

UNATTRIBUTED_SQL = """
WITH x AS (
    SELECT *, CASE WHEN json_valid(tags) THEN tags END AS tj FROM entities
    WHERE ingestion_active = true AND entity_type IS DISTINCT FROM 'team'
),
r AS (
    SELECT id, name, entity_type,
           CASE WHEN tags IS NULL THEN 'null_tags'
                WHEN COALESCE(json_type(tj), '') <> 'ARRAY' THEN 'unparsable'
                WHEN json_type(tj, '$[0]') IS NULL OR json_type(tj, '$[0]') = 'NULL' THEN 'no_first_tag' END AS reason
    FROM x
)
SELECT r.id, r.name, r.entity_type, r.reason, count(*)
FROM r JOIN tweet_about_entities l ON l.entity_id = r.id
WHERE r.reason IS NOT NULL
GROUP BY r.id, r.name, r.entity_type, r.reason
"""

DUPLICATE_NAMES_SQL = """
WITH k AS (
    SELECT id, entity_type, lower(regexp_replace(nfc_normalize(name), '$strip', '', 'g')) AS name_key
    FROM entities WHERE name IS NOT NULL
)
SELECT name_key, list(id ORDER BY id), count(*), list_sort(list_distinct(list(entity_type)))
FROM k GROUP BY name_key HAVING count(*) >= 2
"""

_FACTS = """
facts AS (
    SELECT tae.entity_id, ts.id AS label_id, ts.sentiment, vt.id AS tweet_id, vt.tweet_date,
           COALESCE(vt.retweet_count, 0) + COALESCE(vt.like_count, 0) + COALESCE(vt.reply_count, 0) AS eng
    FROM tweet_about_entities tae
    JOIN twitter_sentiments ts ON ts.tweet_about_entity_id = tae.id
    JOIN vw_tweets vt ON vt.id = tae.tweet_id
    WHERE vt.tweet_date IS NOT NULL
),
members AS (
    SELECT g.league, x.id AS entity_id
    FROM entities x JOIN leagues g ON list_bool_or([x.tags LIKE p FOR p IN g.patterns])
    WHERE x.ingestion_active = true AND (x.entity_type = 'team' OR x.tags IS NOT NULL)
)
"""

ENTITY_DAILY_SQL = "WITH " + _FACTS + """
SELECT entity_id, tweet_date::DATE, count(DISTINCT label_id),
       count(DISTINCT CASE WHEN sentiment = 'positive' THEN label_id END),
       count(DISTINCT CASE WHEN sentiment = 'negative' THEN label_id END),
       count(DISTINCT CASE WHEN sentiment = 'neutral' THEN label_id END),
       count(DISTINCT tweet_id), sum(eng)::BIGINT
FROM facts WHERE entity_id IN (SELECT id FROM entities)
GROUP BY entity_id, tweet_date::DATE
"""

LEAGUE_DAILY_SQL = "WITH " + _FACTS + """,
d AS (
    SELECT m.league, f.tweet_date::DATE AS day, count(DISTINCT f.label_id) AS n,
           count(DISTINCT CASE WHEN f.sentiment = 'positive' THEN f.label_id END) AS pos,
           count(DISTINCT CASE WHEN f.sentiment = 'negative' THEN f.label_id END) AS neg,
           count(DISTINCT CASE WHEN f.sentiment = 'neutral' THEN f.label_id END) AS neu
    FROM facts f JOIN members m ON m.entity_id = f.entity_id
    GROUP BY m.league, f.tweet_date::DATE
)
SELECT league, day, n, pos, neg, neu, printf('%.3f', (pos - neg)::DOUBLE / n)::DOUBLE FROM d
"""

HOUR_OF_WEEK_SQL = "WITH " + _FACTS + """,
lf AS (SELECT m.league, f.label_id, f.tweet_date FROM facts f JOIN members m ON m.entity_id = f.entity_id),
tot AS (SELECT league, count(DISTINCT label_id) AS n FROM lf GROUP BY league)
SELECT lf.league, isodow(tweet_date)::INTEGER, hour(tweet_date)::INTEGER, count(DISTINCT label_id),
       count(DISTINCT label_id) / any_value(tot.n)
FROM lf JOIN tot USING (league)
GROUP BY lf.league, isodow(tweet_date), hour(tweet_date)
"""

AUTHOR_CONCENTRATION_SQL = """
WITH t AS (SELECT id, any_value(author_id) AS author_id FROM vw_tweets GROUP BY id),
et AS (SELECT DISTINCT l.entity_id, l.tweet_id, t.author_id FROM tweet_about_entities l JOIN t ON t.id = l.tweet_id),
pa AS (SELECT entity_id, author_id, count(*) AS n FROM et GROUP BY entity_id, author_id)
SELECT entity_id, sum(n)::BIGINT, first(author_id ORDER BY n DESC, author_id),
       max(n)::BIGINT, max(n) / sum(n)
FROM pa GROUP BY entity_id
"""

COMENTION_PAIRS_SQL = """
WITH te AS (
    SELECT DISTINCT tweet_id, entity_id FROM tweet_about_entities WHERE entity_id IN (SELECT id FROM entities)
)
SELECT a.entity_id, b.entity_id, count(*)
FROM te a JOIN te b ON a.tweet_id = b.tweet_id AND a.entity_id < b.entity_id
GROUP BY a.entity_id, b.entity_id
"""

HEAVY_HITTERS_SQL = """
SELECT entity_id, count(*) FROM tweet_about_entities GROUP BY entity_id
HAVING count(*) >= $phi * (SELECT count(*) FROM tweet_about_entities)
"""

COMENTION_COMPONENTS_SQL = """
WITH RECURSIVE
te AS (SELECT DISTINCT tweet_id, entity_id FROM tweet_about_entities WHERE entity_id IN (SELECT id FROM entities)),
pairs AS (
    SELECT a.entity_id AS a, b.entity_id AS b FROM te a JOIN te b ON a.tweet_id = b.tweet_id AND a.entity_id < b.entity_id
    GROUP BY a.entity_id, b.entity_id HAVING count(*) >= $min_tweets
),
e AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
r(node, root) AS (SELECT a, a FROM e UNION SELECT e.b, r.root FROM r JOIN e ON e.a = r.node),
c AS (SELECT node, min(root) AS comp FROM r GROUP BY node)
SELECT node, comp, count(*) OVER (PARTITION BY comp) FROM c
"""

HOURLY_COUNTS_SQL = "WITH " + _FACTS + """
SELECT entity_id, date_trunc('hour', tweet_date), count(DISTINCT label_id),
       count(DISTINCT CASE WHEN sentiment = 'positive' THEN label_id END),
       count(DISTINCT CASE WHEN sentiment = 'negative' THEN label_id END),
       count(DISTINCT CASE WHEN sentiment = 'neutral' THEN label_id END),
       count(DISTINCT tweet_id)
FROM facts WHERE entity_id IN (SELECT id FROM entities)
GROUP BY entity_id, date_trunc('hour', tweet_date)
"""

TRAILING_24H_SQL = "WITH " + _FACTS + """,
ends AS (SELECT unnest(generate_series(1, 24)) AS k),
lm AS (SELECT DISTINCT entity_id FROM members WHERE league = '$league')
SELECT date_trunc('hour', f.tweet_date) + to_hours(e.k) AS window_end_utc, f.entity_id,
       count(DISTINCT f.label_id), count(DISTINCT CASE WHEN f.sentiment = 'positive' THEN f.label_id END),
       count(DISTINCT CASE WHEN f.sentiment = 'negative' THEN f.label_id END),
       count(DISTINCT f.tweet_id), sum(f.eng)::BIGINT
FROM facts f JOIN lm ON lm.entity_id = f.entity_id CROSS JOIN ends e
GROUP BY 1, 2
"""

SPIKE_ALERTS_SQL = "WITH " + _FACTS + """,
c AS (
    SELECT entity_id, date_trunc('hour', tweet_date) AS hour, count(DISTINCT label_id) AS m
    FROM facts WHERE entity_id IN (SELECT id FROM entities) GROUP BY 1, 2
),
b AS (
    SELECT h.entity_id, h.hour, h.m,
           COALESCE((SELECT sum(p.m) FROM c p WHERE p.entity_id = h.entity_id
                     AND p.hour >= h.hour - INTERVAL 24 HOUR AND p.hour < h.hour), 0) / 24.0 AS baseline
    FROM c h WHERE h.m >= 20
)
SELECT entity_id, hour, m, baseline FROM b WHERE m >= 3 * baseline
"""
