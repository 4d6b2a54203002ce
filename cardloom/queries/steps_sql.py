"""DuckDB SQL equivalents of the queries in `steps`."""

from cardloom.queries.ingest_sql import FILE_LOAD, INITIAL_TOPIC_LOAD, TOPIC_LOAD
from cardloom.queries.serving_sql import IS_LATEST
from cardloom.queries.shared_sql import (
    AVG_AMT,
    AVG_CITY_POP,
    GROUP_ORDER,
    EVENT_QUARTER,
    FIELD_LIST,
    GROUP_MEASURES,
    IN_LAST_QUARTER,
    NEWEST_FIRST,
    QUARTER_MEASURES,
    RATE_LABELLED,
    RATE_OVERALL,
    SERVED_COLUMN_LIST,
    VELOCITY,
    ranked_snapshot_sql,
    quarter_snapshot_sql,
    rounded_ratio_sql,
)
from cardloom.schemas import FIELDS


def _group_by_sql(agg_exprs: str) -> str:
    return f"SELECT category, state, {agg_exprs} FROM raw_transactions GROUP BY category, state"


_TEXT_FIELDS = ", ".join(f'"{name}"::VARCHAR AS "{name}"' for name in FIELDS)
_JSON_MEMBERS = ", ".join(f"'{name}', \"{name}\"" for name in FIELDS)

PROJECT_FIELDS = f"SELECT id, {_TEXT_FIELDS} FROM raw_transactions"

ENCODE_MESSAGES = f"""
SELECT id, json_object({_JSON_MEMBERS})::VARCHAR AS payload FROM ({PROJECT_FIELDS})"""

PUBLISH_MESSAGES = f"SELECT payload FROM ({ENCODE_MESSAGES})"

READ_MESSAGES = "FROM topic_messages"

CAST_FIELDS = f"""{FILE_LOAD}
SELECT file_name, record_no, {FIELD_LIST} FROM checked WHERE reasons = ''"""

SPLIT_REJECTS = f"""{FILE_LOAD}
SELECT file_name, record_no, record_text AS payload, reasons FROM checked WHERE reasons <> ''"""

FIRST_PER_TRANSACTION = f"""{INITIAL_TOPIC_LOAD}
SELECT msg_partition, msg_offset, trans_num FROM inserted"""

NEW_TRANSACTIONS = (
    f"{TOPIC_LOAD} SELECT msg_partition, msg_offset, trans_num FROM inserted"
)

APPEND_RAW = f"SELECT {FIELD_LIST} FROM ({CAST_FIELDS})"

STREAM_DEDUP = f"{INITIAL_TOPIC_LOAD} SELECT {FIELD_LIST} FROM inserted"

ENSURE_TABLES = """
SELECT 'transactions' AS table_name, count(*) AS row_count FROM raw_transactions
UNION ALL SELECT unnest(['quarantine', 'features', 'quarter_features', 'topic']), 0"""

SCAN_RAW = "FROM raw_transactions"

CHECK_NOT_EMPTY = (
    "SELECT count(*) AS row_count, count(*) > 0 AS passed FROM raw_transactions"
)

QUARTER_LABEL = f"SELECT id, {EVENT_QUARTER} AS event_quarter FROM raw_transactions"

QUARTER_BOUNDS = f"""
SELECT id, {EVENT_QUARTER} AS event_quarter,
    date_trunc('quarter', trans_date_trans_time)::TIMESTAMP AS quarter_start,
    quarter_start + INTERVAL 3 MONTH - INTERVAL 1 SECOND AS quarter_end
FROM raw_transactions"""

FILTER_QUARTER = f"FROM raw_transactions WHERE {IN_LAST_QUARTER}"

TOTAL_TRANSACTIONS = _group_by_sql("count(*) AS total_transactions")

AVG_AMOUNT = _group_by_sql(f"{AVG_AMT} AS avg_amt")

FRAUD_COUNT = _group_by_sql("sum(is_fraud)::BIGINT AS fraud_count")

FRAUD_RATE_LABELLED = _group_by_sql(f"{RATE_LABELLED} AS fraud_rate")

FRAUD_RATE_OVERALL = _group_by_sql(f"{RATE_OVERALL} AS fraud_rate")

AVG_CITY_POPULATION = _group_by_sql(f"{AVG_CITY_POP} AS avg_city_pop")

ROUND_MEASURES = _group_by_sql(
    ", ".join(
        f"{rounded_ratio_sql('sum(amt)', 'count(amt)', n)} AS mean_{n}"
        for n in (2, 4, 6)
    )
)

CATEGORY_STATE_FEATURES = _group_by_sql(GROUP_MEASURES)

AVG_CARD_VELOCITY = f"SELECT {VELOCITY} AS avg_velocity_per_card FROM raw_transactions"

ATTACH_VELOCITY = _group_by_sql(
    f"{GROUP_MEASURES}, ({AVG_CARD_VELOCITY}) AS avg_velocity_per_card"
)

CATEGORY_QUARTER_FEATURES = f"""
SELECT category, {QUARTER_MEASURES} {FILTER_QUARTER} GROUP BY category"""

CONFORM_SNAPSHOT = quarter_snapshot_sql("raw_transactions")

STAMP_RUN = f"""
SELECT * EXCLUDE (batch_quarter, run_timestamp), batch_quarter, run_timestamp
FROM ({CONFORM_SNAPSHOT})"""

PREVIEW_FEATURES = f"{CONFORM_SNAPSHOT} ORDER BY category NULLS LAST LIMIT 20"

APPEND_SNAPSHOT = f"""
SELECT * EXCLUDE (id, created_at) FROM quarter_feature_history UNION ALL {CONFORM_SNAPSHOT}"""

RUN_ROW_COUNTS = f"""
SELECT count(*) AS stored_rows, count(*) FILTER ({IN_LAST_QUARTER}) AS quarter_rows,
    count(DISTINCT [category]) FILTER ({IN_LAST_QUARTER}) AS written_rows
FROM raw_transactions"""

CHECK_FRESHNESS = """
SELECT TIMESTAMP '2024-12-21' AS as_of, count(*) FILTER (batch_run_ts >= '2024-12-20') AS row_count,
    max(batch_run_ts) AS latest_run_ts, row_count > 0 AS passed
FROM feature_history"""

SCAN_SNAPSHOTS = f"SELECT {SERVED_COLUMN_LIST} FROM feature_history"

MATCH_STATE = f"{SCAN_SNAPSHOTS} WHERE state = 'CA'"

FILTER_FEATURES = f"{SCAN_SNAPSHOTS} WHERE quarter_label = '2024-Q2'"

RECENT_FEATURES = ranked_snapshot_sql("true", NEWEST_FIRST, 500)

QUERY_FEATURES = ranked_snapshot_sql("state = 'TX'", NEWEST_FIRST, 5000)

LATEST_RUN_TIME = "SELECT max(batch_run_ts) AS latest_run_ts FROM feature_history"

LATEST_SNAPSHOT = f"{SCAN_SNAPSHOTS} WHERE {IS_LATEST}"

SORT_SNAPSHOT = f"""
SELECT (row_number() OVER (PARTITION BY batch_run_ts ORDER BY {GROUP_ORDER}))::INTEGER AS row_no,
    {SERVED_COLUMN_LIST}
FROM feature_history"""
