"""DuckDB reference SQL for the queries in `ingest`."""

from cardloom.queries.shared_sql import (
    FIELD_LIST,
    GROUP_MEASURES,
    MESSAGES_CTES,
    RECORDS_CTES,
    checked,
    build_load_ctes,
    repaired_double_sql,
)
from cardloom.schemas import FIELDS, PROFILE_B

FILE_LOAD = (
    f"WITH {RECORDS_CTES}, {checked('records')}, {build_load_ctes('raw_transactions')}"
)
TOPIC_LOAD = f"WITH {MESSAGES_CTES}, {checked('messages')}, {build_load_ctes('raw_transactions')}"
INITIAL_TOPIC_LOAD = (
    f"WITH {MESSAGES_CTES}, {checked('messages')}, {build_load_ctes(None)}"
)
TOPIC_LOAD_B = f"WITH {MESSAGES_CTES}, {checked('messages', PROFILE_B)}, {build_load_ctes('raw_transactions_b')}"

SCAN_CSV_FILES = f"WITH {RECORDS_CTES} SELECT file_name, {FIELD_LIST} FROM records"

DECODE_MESSAGES = f"""
WITH {MESSAGES_CTES} SELECT msg_partition, msg_offset, is_object, {FIELD_LIST} FROM messages"""

VALIDATE_MESSAGES = f"""{TOPIC_LOAD}
SELECT c.msg_partition, c.msg_offset, c.reasons = '' AS valid, c.reasons,
    v.trans_date_trans_time, v.amt, v.lat, v.dob, v.state, v.is_fraud
FROM checked c LEFT JOIN checked v ON v.arrival = c.arrival AND v.reasons = ''"""


def _repair_integer_sql(field: str) -> str:
    bigint_expr = f"TRY_CAST({repaired_double_sql(field)} AS BIGINT)"
    return f"""{bigint_expr} AS {field}, CASE WHEN {repaired_double_sql(field)} IS NULL THEN 'missing'
        WHEN {bigint_expr} IS NULL THEN 'rejected' WHEN {bigint_expr}::VARCHAR = trim({field}, ' ') THEN 'exact'
        ELSE 'changed' END AS {field}_status"""


REPAIR_INTEGERS = f"""
WITH {MESSAGES_CTES}
SELECT msg_partition, msg_offset, {_repair_integer_sql("cc_num")}, {_repair_integer_sql("unix_time")}
FROM messages WHERE is_object"""

MONTHLY_FILE_LOAD = f"{FILE_LOAD} SELECT {FIELD_LIST} FROM inserted"

MONTHLY_FILE_RELOAD = f"""{FILE_LOAD},
loads AS (
    SELECT 1 AS load_no, file_name, outcome FROM outcomes
    UNION ALL SELECT 2, file_name, if(outcome = 'new', 'stored', outcome) FROM outcomes)
SELECT load_no, file_name, count(*) AS received,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome IN ('stored', 'duplicate')) AS duplicate,
    count(*) FILTER (outcome IN ('new', 'keyless')) AS inserted
FROM loads GROUP BY ALL"""

STREAM_INGEST = f"{TOPIC_LOAD} SELECT {FIELD_LIST} FROM inserted"

STREAM_INGEST_PROFILE_B = f"{TOPIC_LOAD_B} SELECT {FIELD_LIST} FROM inserted"

STREAM_PROGRESS = f"""{TOPIC_LOAD}
SELECT msg_partition, count(*) AS received,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome IN ('stored', 'duplicate')) AS duplicate,
    count(*) FILTER (outcome IN ('new', 'keyless')) AS inserted,
    count(*) FILTER (outcome <> 'rejected') AS handled,
    max(msg_offset) + 1 AS next_offset
FROM outcomes GROUP BY ALL"""

STREAM_INGEST_RESTART = f"""{INITIAL_TOPIC_LOAD}
SELECT 'stopped' AS phase,
    (SELECT count(*) FROM messages WHERE published_at < '2024-12-28') AS received,
    count(*) AS stored_rows, count(*) - count(trans_num) AS keyless_rows, sum(amt) AS stored_amt
FROM inserted WHERE published_at < '2024-12-28'
UNION ALL
SELECT 'resumed', (SELECT count(*) FROM messages WHERE published_at >= '2024-12-28'),
    count(*), count(*) - count(trans_num), sum(amt)
FROM inserted
UNION ALL
SELECT 'replayed', (SELECT count(*) FROM messages), count(*), count(*) - count(trans_num), sum(amt)
FROM (FROM inserted UNION ALL FROM inserted WHERE trans_num IS NULL)"""

STREAM_BACKLOG_CATCHUP = f"""{TOPIC_LOAD},
batches AS (
    SELECT (arrival - 1) // (SELECT (count(*) + 3) // 4 FROM messages) + 1 AS batch_no,
        arg_max(msg_partition, arrival) AS last_partition,
        arg_max(msg_offset, arrival) AS last_offset, count(*) AS received,
        count(*) FILTER (outcome = 'rejected') AS rejected,
        count(*) FILTER (outcome IN ('new', 'keyless')) AS inserted,
        sum(amt) FILTER (outcome IN ('new', 'keyless')) AS inserted_amt
    FROM outcomes GROUP BY 1)
SELECT *, (sum(inserted) OVER (ORDER BY batch_no))::BIGINT + (SELECT count(*) FROM raw_transactions)
    AS stored_rows
FROM batches"""

# IDs assigned to newly inserted rows are arbitrary, so this query leaves them null.
REGISTERED_NUMBERS = f"""
WITH {RECORDS_CTES}, {MESSAGES_CTES},
sent AS (
    SELECT *, if(file_name < 'transactions_2024-10', 1, 2) AS load_no FROM records
    UNION ALL BY NAME SELECT *, 3 AS load_no FROM messages),
{checked('sent')},
seen AS (
    SELECT trans_num, 0 AS load_no, id AS arrival, amt FROM raw_transactions
    UNION ALL SELECT trans_num, load_no, arrival, amt FROM checked WHERE reasons = '')
SELECT trans_num, min(load_no) AS load_no, min(arrival) FILTER (load_no = 0) AS id,
    first(amt ORDER BY load_no, arrival) AS amt,
    count(*) FILTER (load_no > 0) - sign(min(load_no)) AS ignored
FROM seen WHERE trans_num IS NOT NULL GROUP BY trans_num"""

CORRECTION_MERGE = f"""{TOPIC_LOAD},
resent AS (
    SELECT trans_num, arg_max(amt, arrival) AS new_amt, arg_max(is_fraud, arrival) AS new_label
    FROM checked WHERE reasons = '' GROUP BY trans_num),
corrected AS (
    SELECT category, state, amt AS old_amt, is_fraud AS old_label, coalesce(new_amt, amt) AS amt,
        coalesce(new_label, is_fraud) AS is_fraud
    FROM raw_transactions LEFT JOIN resent USING (trans_num))
SELECT category, state, count(*) FILTER (amt IS DISTINCT FROM old_amt) AS changed_amounts,
    count(*) FILTER (is_fraud IS DISTINCT FROM old_label) AS changed_labels, {GROUP_MEASURES}
FROM corrected GROUP BY category, state"""

MESSAGE_OUTCOMES = f"""{TOPIC_LOAD}
SELECT o.msg_partition, o.msg_offset, o.trans_num, o.outcome,
    f.msg_partition AS first_partition, f.msg_offset AS first_offset
FROM outcomes o
LEFT JOIN messages f ON f.arrival = if(o.outcome = 'duplicate', o.first_arrival, NULL)"""

_CHANGED_FIELDS = ", ".join(
    f"""if(s."{name}" IS DISTINCT FROM k."{name}", '{name}', NULL)"""
    for name in sorted(FIELDS)
)

CONFLICTING_REDELIVERIES = f"""{TOPIC_LOAD},
copies AS (
    SELECT 'store' AS kept_in, id AS place, {FIELD_LIST} FROM raw_transactions
    UNION ALL SELECT 'topic', arrival, {FIELD_LIST} FROM checked WHERE reasons = ''),
kept AS (
    FROM copies QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY kept_in, place) = 1)
SELECT s.msg_partition, s.msg_offset, s.trans_num, k.kept_in,
    concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields, k.amt AS kept_amt, s.amt AS sent_amt
FROM checked s JOIN kept k ON k.trans_num = s.trans_num
WHERE s.reasons = '' AND changed_fields <> ''"""

PROFILE_B_MIGRATION = f"""
WITH checked AS (
    SELECT id, id AS arrival, trans_num, concat_ws(',',
        if(abs(amt) >= 100000000, 'amt', NULL),
        if(cc_num IS NOT NULL AND NOT (regexp_full_match(cc_num, '[+-]?[0-9]+')
            AND TRY_CAST(cc_num AS BIGINT) IS NOT NULL), 'cc_num', NULL),
        if(length(rtrim(gender, ' ')) > 1, 'gender', NULL),
        if(isnan(lat) OR abs(lat) >= 999.9999995, 'lat', NULL),
        if(isnan("long") OR abs("long") >= 999.9999995, 'long', NULL),
        if(isnan(merch_lat) OR abs(merch_lat) >= 999.9999995, 'merch_lat', NULL),
        if(isnan(merch_long) OR abs(merch_long) >= 999.9999995, 'merch_long', NULL),
        if(length(rtrim(state, ' ')) > 2, 'state', NULL)) AS reasons
    FROM raw_transactions_b),
{build_load_ctes("raw_transactions")}
SELECT id, trans_num, CASE WHEN outcome = 'rejected' THEN outcome
    WHEN outcome IN ('stored', 'duplicate') THEN 'duplicate' ELSE 'inserted' END AS outcome, reasons
FROM outcomes"""
