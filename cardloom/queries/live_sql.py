"""DuckDB reference SQL for the final results of the streaming queries in `live`."""

from cardloom.queries.ingest_sql import INITIAL_TOPIC_LOAD
from cardloom.queries.serving_sql import IS_LATEST
from cardloom.queries.shared_sql import GROUP_MEASURES, group_join_condition
from cardloom.schemas import HAS_CARD_AND_TIME

STREAM_CUMULATIVE_FEATURES = f"""
SELECT category, state, {GROUP_MEASURES} FROM raw_transactions GROUP BY category, state"""

STREAM_VELOCITY_ALERTS = f"""
WITH windowed AS (
    SELECT cc_num, amt, time_bucket(INTERVAL 15 MINUTE, trans_date_trans_time)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM raw_transactions WHERE {HAS_CARD_AND_TIME})
SELECT cc_num, window_start, count(*) AS txn_count, sum(amt) AS total_amt
FROM windowed GROUP BY ALL HAVING count(*) >= 5"""

STREAM_CARD_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(trans_date_trans_time > INTERVAL 30 MINUTE + lag(trans_date_trans_time)
        OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time), true) AS opens
    FROM raw_transactions WHERE {HAS_CARD_AND_TIME}),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time) AS burst
    FROM marked)
SELECT cc_num,
    min(trans_date_trans_time) AS session_start, max(trans_date_trans_time) AS session_end,
    count(*) AS txn_count, sum(amt) AS total_amt, sum(is_fraud)::BIGINT AS fraud_count
FROM numbered GROUP BY cc_num, burst"""

STREAM_HOURLY_FEATURES = f"""{INITIAL_TOPIC_LOAD}
SELECT date_trunc('hour', trans_date_trans_time) AS window_start, category,
    count(*) AS total_transactions, sum(amt) AS total_amt, sum(is_fraud)::BIGINT AS fraud_count
FROM inserted WHERE trans_date_trans_time IS NOT NULL GROUP BY ALL"""

STREAM_FEATURE_ENRICHMENT = f"""{INITIAL_TOPIC_LOAD},
latest AS (
    FROM feature_history WHERE {IS_LATEST}
    QUALIFY row_number() OVER (PARTITION BY category, state ORDER BY id DESC) = 1)
SELECT msg_partition, msg_offset, trans_num, amt, batch_run_ts, avg_amt, fraud_rate,
    if(avg_amt > 0, amt / avg_amt, NULL) AS amt_ratio
FROM checked LEFT JOIN latest ON {group_join_condition("checked", "latest")}
WHERE reasons = ''"""
