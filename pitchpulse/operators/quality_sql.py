"""Reference SQL (DuckDB dialect) for the run-ledger audits."""

RUN_HEALTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM run_steps)
SELECT run_id, max(run_ts),
       CASE WHEN NOT bool_and(db_connected) THEN 'FAILED'
            WHEN count(*) FILTER (WHERE NOT ok) > 0 THEN 'FAILED'
            WHEN count(*) FILTER (WHERE ok AND rows = 0) > 0 THEN 'WARNING'
            ELSE 'OK' END,
       COALESCE(list(name ORDER BY step_order) FILTER (WHERE NOT ok), []::VARCHAR[]),
       COALESCE(list(name ORDER BY step_order) FILTER (WHERE ok AND rows = 0), []::VARCHAR[]),
       count(DISTINCT step_order)::INTEGER,
       sum(rows)::BIGINT
FROM s GROUP BY run_id
"""

STEP_DURATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM run_steps),
ok AS (
    SELECT name, seconds,
           count(*) OVER (PARTITION BY name ORDER BY seconds RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY name) AS n
    FROM s WHERE ok
),
p AS (SELECT name, min(seconds) FILTER (WHERE cum * 100 >= 95 * n) AS p95, max(seconds) AS mx FROM ok GROUP BY name)
SELECT s.name, count(*), count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok AND rows = 0),
       avg(seconds) FILTER (WHERE ok), any_value(p.p95), any_value(p.mx)
FROM s LEFT JOIN p ON p.name = s.name
GROUP BY s.name
"""
