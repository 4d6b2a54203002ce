"""DuckDB SQL equivalents of the queries in `store`."""

from cardloom.queries.ingest_sql import FILE_LOAD, TOPIC_LOAD
from cardloom.queries.shared_sql import (
    EVENT_QUARTER,
    FIELD_LIST,
    MESSAGES_CTES,
    RECORDS_CTES,
)
from cardloom.schemas import PROFILE_A

QUARTER_PARTITIONED_STORE = f"""
SELECT {EVENT_QUARTER} AS event_quarter,
    date_trunc('quarter', min(trans_date_trans_time))::TIMESTAMP AS quarter_start,
    quarter_start + INTERVAL 3 MONTH - INTERVAL 1 SECOND AS quarter_end,
    count(*) AS row_count, sum(amt) AS total_amt,
    min(trans_date_trans_time) AS first_event, max(trans_date_trans_time) AS last_event
FROM raw_transactions GROUP BY event_quarter"""

KEYLESS_DUPLICATE_CLEANUP = f"""
SELECT id, min(id) OVER alike AS kept_id, count(*) OVER alike AS copies
FROM raw_transactions WHERE trans_num IS NULL
WINDOW alike AS (PARTITION BY {FIELD_LIST})
QUALIFY id > kept_id"""

SOURCE_RECONCILIATION = f"""
WITH {RECORDS_CTES}, {MESSAGES_CTES},
occurrences AS (
    SELECT trans_num, 1 AS f, 0 AS m, 0 AS s FROM records
    UNION ALL SELECT trans_num, 0, 1, 0 FROM messages
    UNION ALL SELECT trans_num, 0, 0, 1 FROM raw_transactions),
numbers AS (
    SELECT trans_num, sum(f) AS f, sum(m) AS m, sum(s) AS s
    FROM occurrences WHERE trans_num IS NOT NULL GROUP BY trans_num)
SELECT f > 0 AS in_files, m > 0 AS in_topic, s > 0 AS in_store, count(*) AS key_count,
    sum(f)::BIGINT AS file_records, sum(m)::BIGINT AS messages, sum(s)::BIGINT AS stored_rows,
    min(trans_num) AS first_key
FROM numbers GROUP BY ALL"""


def _column_profile_sql(name: str, data_type: str) -> str:
    string_stats = (
        "count(*) FILTER (v = '') AS empty_count, max(length(v))::INTEGER AS max_length"
    )
    return f"""(
WITH column_values AS (SELECT "{name}" AS v FROM raw_transactions)
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(v) AS n FROM column_values GROUP BY v))
        AS top_count,
    {string_stats if data_type == "string" else "NULL AS empty_count, NULL AS max_length"}
FROM column_values)"""


RAW_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(*c) for c in PROFILE_A.types.items()
)

RAW_QUALITY_VIOLATIONS = """
WITH judged AS (
    SELECT id, unnest([
        if(trans_num IS NULL OR trans_num = '', 'missing_key', NULL),
        if(trans_date_trans_time IS NULL, 'missing_time', NULL),
        if(is_fraud <> 0 AND is_fraud <> 1, 'label_range', NULL),
        if(NOT regexp_full_match(state, '[A-Z][A-Z]'), 'state_form', NULL),
        if(city_pop <= 0, 'population', NULL),
        if(abs(lat) > 90 OR abs(merch_lat) > 90 OR abs("long") > 180 OR abs(merch_long) > 180,
            'coordinates', NULL),
        if(abs(unix_time - epoch(date_trunc('second', trans_date_trans_time))) >= 60,
            'clock_mismatch', NULL)]) AS rule_name
    FROM raw_transactions)
FROM judged WHERE rule_name IS NOT NULL"""

INGEST_LAG_REPORT = """
WITH lags AS (
    SELECT strftime(trans_date_trans_time, '%Y-%m') AS event_month,
        date_trunc('month', ingested_at) > trans_date_trans_time AS after_month,
        (epoch(date_trunc('second', ingested_at))
            - epoch(date_trunc('second', trans_date_trans_time)))::BIGINT AS delay
    FROM raw_transactions WHERE delay IS NOT NULL)
SELECT event_month, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (after_month) AS after_month_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_lag,
    max(delay) AS max_lag
FROM lags GROUP BY event_month"""

_INGESTED_RECORDS_CTE = f"""
arrivals AS (
    ({FILE_LOAD} SELECT file_name AS source, record_no AS position, trans_num, reasons FROM checked)
    UNION ALL
    ({TOPIC_LOAD} SELECT msg_partition::VARCHAR, msg_offset, trans_num, reasons FROM checked))"""

REJECTION_SUMMARY = f"""
WITH {_INGESTED_RECORDS_CTE}
SELECT source, reason, count(*) AS rejected_rows,
    count(*) FILTER (NOT contains(reasons, ',')) AS sole_fault_rows, min(position) AS first_position
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM arrivals WHERE reasons <> '')
GROUP BY source, reason"""

NEVER_LOADED_TRANSACTIONS = f"""
WITH {_INGESTED_RECORDS_CTE}
SELECT trans_num, count(*) OVER copies AS attempts, source, position, reasons
FROM arrivals ANTI JOIN raw_transactions USING (trans_num) WHERE trans_num IS NOT NULL
WINDOW copies AS (PARTITION BY trans_num)
QUALIFY min(reasons) OVER copies <> '' AND row_number() OVER (copies ORDER BY source, position) = 1
"""

ROUNDED_CARD_RECOVERY = """
WITH cards AS (
    SELECT *, round(cc_num::HUGEINT, 6 - length(cc_num::VARCHAR)::INTEGER) AS shortened
    FROM raw_transactions WHERE cc_num >= 1000000000000)
SELECT s.id, s.cc_num, count(DISTINCT w.cc_num) AS candidates,
    if(candidates = 1, min(w.cc_num), NULL) AS recovered_cc_num
FROM cards s
LEFT JOIN cards w ON w.shortened = s.cc_num AND w.cc_num <> s.cc_num
    AND w."first" = s."first" AND w."last" = s."last" AND w.dob = s.dob
WHERE s.cc_num = s.shortened GROUP BY s.id, s.cc_num"""
