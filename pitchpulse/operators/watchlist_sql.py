"""Reference SQL (DuckDB dialect) for the watchlist snapshots; ``$``-placeholders via string.Template."""

PREGAME_SNAPSHOT_SQL = """
SELECT e.id, e.name, e.entity_type, e.entity_sport, e.geo_country, e.geo_state, e.geo_city, e.tag,
       TIMESTAMPTZ '$as_of' AS demo_generated_at
FROM watchlist w JOIN entities e ON e.id = w.entity_id
WHERE w.list_name = '$list_name'
"""

LIVE_POST_SNAPSHOT_SQL = """
SELECT e.id, e.name, e.entity_type, e.entity_sport, e.geo_country, e.tag,
       0::INTEGER, 0::INTEGER, 0::BIGINT, 0.0::DOUBLE, TIMESTAMPTZ '$as_of' AS demo_generated_at
FROM watchlist w JOIN entities e ON e.id = w.entity_id
WHERE w.list_name = '$list_name'
"""

LIVE_WATCHLIST_METRICS_SQL = """
WITH labels AS (  -- one row per label: its sentiment, tweet and the engagement of all the tweet's snapshots
    SELECT entity_id, label.id, any_value(sentiment) AS sentiment, any_value(tweet_id) AS tweet_id,
           sum(coalesce(retweet_count, 0) + coalesce(like_count, 0) + coalesce(reply_count, 0)) AS engagement
    FROM twitter_sentiments label
    JOIN tweet_about_entities link ON tweet_about_entity_id = link.id
    JOIN vw_tweets snapshot ON tweet_id = snapshot.id
    WHERE tweet_date >= TIMESTAMPTZ '$as_of' - INTERVAL 24 HOUR AND tweet_date < TIMESTAMPTZ '$as_of'
    GROUP BY ALL
),
activity AS (
    SELECT entity_id AS id, count(*) AS mentions, count(DISTINCT tweet_id) AS posts, sum(engagement) AS engagement,
           (count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')) / count(*) AS balance
    FROM labels GROUP BY entity_id
)
SELECT id, name, entity_type, entity_sport, geo_country, tag, coalesce(mentions, 0)::INT, coalesce(posts, 0)::INT,
       coalesce(engagement, 0)::BIGINT, coalesce(balance, 0.0), TIMESTAMPTZ '$as_of'
FROM entities JOIN watchlist ON entity_id = id AND list_name = '$list_name' LEFT JOIN activity USING (id)
"""

HOURLY_SNAPSHOTS_SQL = """
WITH ticks AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '$day', TIMESTAMPTZ '$day' + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS tick
)
SELECT 'pregame', t.tick, e.id, e.name, e.entity_type, e.entity_sport, e.geo_country, e.geo_state, e.geo_city,
       e.tag, NULL::INTEGER, NULL::INTEGER, NULL::BIGINT, NULL::DOUBLE, t.tick
FROM watchlist w JOIN entities e ON e.id = w.entity_id CROSS JOIN ticks t
WHERE w.list_name = 'pregame'
UNION ALL
SELECT 'live_post', t.tick, e.id, e.name, e.entity_type, e.entity_sport, e.geo_country, NULL, NULL,
       e.tag, 0, 0, 0::BIGINT, 0.0::DOUBLE, t.tick
FROM watchlist w JOIN entities e ON e.id = w.entity_id CROSS JOIN ticks t
WHERE w.list_name = 'live_post'
"""
