"""DuckDB reference SQL for the queries in `features`."""

from cardloom.queries.ingest_sql import TOPIC_LOAD_B
from cardloom.queries.shared_sql import (
    EVENT_QUARTER,
    FIELD_LIST,
    GROUP_MEASURES,
    QUARTER_MEASURES,
    RATE_OVERALL,
    RECORDS_CTES,
    VELOCITY,
    checked,
    cumulative_snapshot_sql,
    build_load_ctes,
    quarter_snapshot_sql,
    rounded_ratio_sql,
)

CUMULATIVE_FEATURES = cumulative_snapshot_sql("raw_transactions")

CUMULATIVE_FEATURE_RUN = CUMULATIVE_FEATURES

DATABASE_FEATURE_RUN = CUMULATIVE_FEATURES

QUARTER_FEATURE_RUN = quarter_snapshot_sql("raw_transactions")

FEATURE_RUN_RETRY = f"""
WITH snapshot AS ({CUMULATIVE_FEATURES}),
history AS (
    FROM feature_history
    UNION ALL BY NAME FROM snapshot
    UNION ALL BY NAME SELECT * REPLACE (TIMESTAMP '2025-01-01 06:00' AS batch_run_ts) FROM snapshot)
SELECT quarter_label, batch_run_ts, count(*) AS row_count,
    sum(total_transactions)::BIGINT AS total_transactions, sum(fraud_count)::BIGINT AS fraud_count
FROM history GROUP BY ALL"""

RUN_GATES = """
WITH moments(as_of) AS (VALUES (TIMESTAMP '2024-12-21'), (TIMESTAMP '2025-01-01')),
checks AS (
    SELECT 'features_fresh' AS check_name, as_of,
        (SELECT count(*) FROM feature_history WHERE batch_run_ts >= as_of - INTERVAL 24 HOUR)
            AS row_count,
        (SELECT max(batch_run_ts) FROM feature_history) AS latest_run_ts
    FROM moments
    UNION ALL
    SELECT 'raw_not_empty', as_of, (SELECT count(*) FROM raw_transactions), NULL FROM moments)
SELECT *, row_count > 0 AS passed FROM checks"""

QUARTER_FEATURES_BACKFILL = f"""
SELECT {EVENT_QUARTER} AS batch_quarter, TIMESTAMP '2025-01-01' AS run_timestamp, category,
    {QUARTER_MEASURES}
FROM raw_transactions
WHERE trans_date_trans_time
    <= date_trunc('quarter', trans_date_trans_time) + INTERVAL 3 MONTH - INTERVAL 1 SECOND
GROUP BY batch_quarter, category"""

CUMULATIVE_FEATURES_BACKFILL = f"""
WITH runs(batch_run_ts) AS (
    FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH)),
seen AS (FROM runs JOIN raw_transactions ON ingested_at < batch_run_ts),
velocities AS (SELECT batch_run_ts, {VELOCITY} AS velocity FROM seen GROUP BY batch_run_ts)
SELECT strftime(batch_run_ts, '%Y-Q') || quarter(batch_run_ts) AS quarter_label, batch_run_ts,
    category, state, {GROUP_MEASURES}, velocity AS avg_velocity_per_card
FROM seen JOIN velocities USING (batch_run_ts)
GROUP BY batch_run_ts, category, state, velocity"""

INCREMENTAL_FEATURE_MERGE = f"""
SELECT category, state,
    CASE count(*) FILTER (ingested_at >= '2024-10-01')
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action,
    count(*) FILTER (ingested_at >= '2024-10-01') AS added_rows,
    {GROUP_MEASURES}, (SELECT {VELOCITY} FROM raw_transactions) AS avg_velocity_per_card
FROM raw_transactions GROUP BY category, state"""

LATE_ROW_RESTATEMENT = f"""
WITH marked AS (
    SELECT *, date_trunc('quarter', trans_date_trans_time) + INTERVAL 3 MONTH AS closed_at,
        coalesce(ingested_at >= closed_at, false) AS late
    FROM raw_transactions)
SELECT {EVENT_QUARTER} AS batch_quarter, category, count(*) FILTER (late) AS late_rows,
    count(*) FILTER (NOT late) AS closed_transactions, count(*) AS restated_transactions,
    {rounded_ratio_sql("sum(if(late, NULL, is_fraud))", "count(if(late, NULL, 1))", 6)} AS closed_fraud_rate,
    {RATE_OVERALL} AS restated_fraud_rate
FROM marked GROUP BY batch_quarter, category HAVING late_rows > 0"""

FILES_TO_SERVED_FEATURES = f"""
WITH {RECORDS_CTES}, {checked("records")}, {build_load_ctes(None)}
SELECT (row_number() OVER (ORDER BY category NULLS LAST, state NULLS LAST))::INTEGER AS row_no, *
FROM ({cumulative_snapshot_sql("inserted")})"""

TOPIC_TO_QUARTER_FEATURES = f"""{TOPIC_LOAD_B},
store AS (SELECT {FIELD_LIST} FROM raw_transactions_b UNION ALL SELECT {FIELD_LIST} FROM inserted)
{quarter_snapshot_sql("store")}"""
