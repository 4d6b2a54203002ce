"""DuckDB reference SQL for the only query in `models` that can be expressed in SQL."""

from cardloom.queries.serving_sql import POINT_IN_TIME_FEATURES

FRAUD_RATE_THRESHOLD_CURVE = f"""
WITH scored AS (
    SELECT fraud_rate, is_fraud FROM raw_transactions JOIN ({POINT_IN_TIME_FEATURES}) USING (id)
    WHERE is_fraud IN (0, 1) AND fraud_rate IS NOT NULL)
SELECT DISTINCT fraud_rate AS threshold, count(*) OVER above AS flagged,
    (sum(is_fraud) OVER above)::BIGINT AS caught, caught / flagged AS alert_precision,
    caught / nullif(sum(is_fraud) OVER (), 0) AS alert_recall
FROM scored WINDOW above AS (ORDER BY fraud_rate DESC)"""
