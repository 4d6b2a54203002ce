"""DuckDB reference SQL for the queries in `serving`."""

from cardloom.queries.shared_sql import (
    GROUP_ORDER,
    NEWEST_FIRST,
    SERVED_COLUMN_LIST,
    ranked_snapshot_sql,
    group_join_condition,
)

IS_LATEST = "batch_run_ts = (SELECT max(batch_run_ts) FROM feature_history)"

FEATURE_HISTORY_LOOKUP = ranked_snapshot_sql(
    "quarter_label = '2024-Q1' AND state = 'CA'", NEWEST_FIRST, 500
)

LATEST_FEATURES = ranked_snapshot_sql(IS_LATEST, GROUP_ORDER)

BATCH_FEATURE_LOOKUPS = f"""
WITH requests AS (
    SELECT DISTINCT *, coalesce(limit_arg, 500) AS wanted, wanted BETWEEN 0 AND 5000 AS accepted
    FROM feature_requests),
answers AS (
    SELECT request_id, batch_run_ts, total_transactions
    FROM requests JOIN feature_history ON batch_run_ts <= requested_at
    WHERE accepted
        AND (coalesce(quarter_arg, '') = '' OR quarter_label = quarter_arg)
        AND (coalesce(state_arg, '') = '' OR state = upper(state_arg))
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_FIRST}) <= wanted)
SELECT request_id, if(accepted, 'ok', 'refused') AS status,
    if(accepted, count(batch_run_ts), NULL) AS row_count,
    max(batch_run_ts) AS newest_run_ts, min(batch_run_ts) AS oldest_run_ts,
    sum(total_transactions)::BIGINT AS total_transactions
FROM requests LEFT JOIN answers USING (request_id) GROUP BY request_id, accepted"""

SNAPSHOT_CATALOG = f"""
WITH versions AS (
    SELECT quarter_label, batch_run_ts, count(*) AS row_count,
        list(DISTINCT to_json([category, state])::VARCHAR) AS members
    FROM feature_history GROUP BY ALL),
paired AS (
    SELECT *, lag(members) OVER (ORDER BY batch_run_ts, quarter_label) AS earlier FROM versions)
SELECT quarter_label, batch_run_ts,
    (row_number() OVER (PARTITION BY quarter_label ORDER BY batch_run_ts))::INTEGER AS version_no,
    batch_run_ts = max(batch_run_ts) OVER (PARTITION BY quarter_label) AS is_current,
    {IS_LATEST} AS is_latest, row_count, len(members) AS group_count,
    coalesce(len(earlier) - len(list_intersect(earlier, members)), 0) AS missing_groups
FROM paired"""

SNAPSHOT_DRIFT = f"""
WITH kept AS (
    FROM feature_history
    QUALIFY row_number() OVER (PARTITION BY batch_run_ts, category, state ORDER BY id DESC) = 1),
pairs AS (
    SELECT batch_run_ts AS run, lag(batch_run_ts) OVER (ORDER BY batch_run_ts) AS earlier
    FROM (SELECT DISTINCT batch_run_ts FROM kept) QUALIFY earlier IS NOT NULL),
n AS (FROM pairs JOIN kept ON batch_run_ts = run),
w AS (FROM pairs JOIN kept ON batch_run_ts = earlier)
SELECT coalesce(n.run, w.run) AS batch_run_ts, coalesce(n.category, w.category) AS category,
    coalesce(n.state, w.state) AS state, coalesce(n.earlier, w.earlier) AS previous_run_ts,
    CASE WHEN w.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'dropped' ELSE 'kept' END AS status,
    n.total_transactions::BIGINT - w.total_transactions AS transactions_change,
    n.avg_amt - w.avg_amt AS avg_amt_change, n.fraud_rate - w.fraud_rate AS fraud_rate_change
FROM n FULL JOIN w ON n.run = w.run AND {group_join_condition("n", "w")}"""

CATEGORY_QUARTER_TREND = """
WITH newest AS (
    FROM quarter_feature_history
    QUALIFY run_timestamp = max(run_timestamp) OVER (PARTITION BY batch_quarter)),
kept AS (
    SELECT *, CASE WHEN regexp_full_match(batch_quarter, '[0-9]{4}-Q[1-4]')
        THEN batch_quarter[1:4]::INTEGER * 4 + batch_quarter[7]::INTEGER END AS place
    FROM newest
    QUALIFY row_number() OVER (PARTITION BY batch_quarter, category ORDER BY id DESC) = 1)
SELECT n.batch_quarter, n.category, n.run_timestamp, n.total_transactions, n.fraud_rate,
    n.total_transactions::BIGINT - w.total_transactions AS transactions_change,
    n.fraud_rate - w.fraud_rate AS fraud_rate_change
FROM kept n
LEFT JOIN kept w ON w.place = n.place - 1 AND w.category IS NOT DISTINCT FROM n.category"""

SERVING_TABLE_UPSERT = f"""
SELECT {SERVED_COLUMN_LIST} FROM feature_history
QUALIFY row_number() OVER (PARTITION BY category, state ORDER BY batch_run_ts DESC, id DESC) = 1"""

POINT_IN_TIME_FEATURES = f"""
SELECT t.id, h.batch_run_ts, h.quarter_label, h.avg_amt, h.fraud_rate, h.avg_velocity_per_card
FROM raw_transactions t
LEFT JOIN feature_history h
    ON {group_join_condition("t", "h")} AND h.batch_run_ts <= t.trans_date_trans_time
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY h.batch_run_ts DESC, h.id DESC) = 1"""
