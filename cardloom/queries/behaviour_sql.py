"""DuckDB reference SQL for the exact queries in `behaviour`."""

from cardloom.queries.shared_sql import (
    DISTINCT_CARD_COUNT,
    EVENT_QUARTER,
    RATE_LABELLED,
    VELOCITY,
)
from cardloom.schemas import HAS_CARD_AND_TIME

CARD_TRANSACTION_COUNTS = f"""
SELECT cc_num, count(*) AS card_txn_count,
    (SELECT {VELOCITY} FROM raw_transactions) AS avg_velocity_per_card
FROM raw_transactions GROUP BY cc_num"""

CARD_PROFILES = f"""
WITH placed AS (
    SELECT *, {EVENT_QUARTER} AS event_quarter,
        count(category) OVER (PARTITION BY cc_num, {EVENT_QUARTER}, category) AS category_rows
    FROM raw_transactions WHERE {HAS_CARD_AND_TIME})
SELECT cc_num, event_quarter, count(*) AS total_transactions, sum(amt) AS total_amt,
    max(amt) AS max_amt, sum(is_fraud)::BIGINT AS fraud_count,
    count(DISTINCT trans_date_trans_time::DATE) AS active_days,
    count(DISTINCT merchant) AS merchant_count,
    first(category ORDER BY category_rows DESC, category) AS top_category
FROM placed GROUP BY cc_num, event_quarter"""


def _trailing_hours_window(hours: int) -> str:
    return f"""(PARTITION BY cc_num ORDER BY epoch_us(trans_date_trans_time)
        RANGE BETWEEN {hours * 3_600_000_000 - 1} PRECEDING AND CURRENT ROW)"""


CARD_VELOCITY_WINDOWS = f"""
WITH windows AS (
    SELECT id,
        count(*) OVER h AS count_1h, count(*) OVER d AS count_24h, count(*) OVER w AS count_7d,
        sum(amt) OVER h AS amt_1h, sum(amt) OVER d AS amt_24h, sum(amt) OVER w AS amt_7d
    FROM raw_transactions WHERE {HAS_CARD_AND_TIME}
    WINDOW h AS {_trailing_hours_window(1)}, d AS {_trailing_hours_window(24)}, w AS {_trailing_hours_window(168)})
FROM (SELECT id FROM raw_transactions) LEFT JOIN windows USING (id)"""

CARD_HISTORY_FEATURES = f"""
WITH placed AS (
    SELECT *, epoch_us(trans_date_trans_time) AS instant
    FROM raw_transactions WHERE {HAS_CARD_AND_TIME})
SELECT id, count(*) OVER past AS prior_count, avg(amt) OVER past AS prior_avg_amt,
    if(prior_avg_amt > 0, amt / prior_avg_amt, NULL) AS amt_ratio,
    (instant - max(instant) OVER past) / 1e6 AS seconds_since_previous,
    if(merchant IS NULL, NULL, rank() OVER (PARTITION BY cc_num, merchant ORDER BY instant) = 1)
        AS new_merchant
FROM placed
WINDOW past AS (
    PARTITION BY cc_num ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

CARDHOLDER_ADDRESS_HISTORY = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time, id) AS place,
        place - row_number() OVER (
            PARTITION BY cc_num, street, city, state, zip
            ORDER BY trans_date_trans_time, id) AS stay
    FROM raw_transactions
    WHERE {HAS_CARD_AND_TIME} AND street || city || state || zip IS NOT NULL)
SELECT cc_num, row_number() OVER stays AS period_no, street, city, state, zip,
    min(trans_date_trans_time) AS valid_from,
    lead(min(trans_date_trans_time)) OVER stays AS valid_to, count(*) AS row_count
FROM placed GROUP BY cc_num, street, city, state, zip, stay
WINDOW stays AS (PARTITION BY cc_num ORDER BY min(place))"""

IMPOSSIBLE_TRAVEL = f"""
WITH placed AS (
    SELECT id, cc_num, epoch_us(trans_date_trans_time) AS instant,
        radians(merch_lat) AS north, radians(merch_long) AS east
    FROM raw_transactions
    WHERE {HAS_CARD_AND_TIME} AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180),
legs AS (
    SELECT id, lag(id) OVER card AS previous_id, cc_num,
        2 * 6371 * asin(least(1, sqrt(sin((north - lag(north) OVER card) / 2) ^ 2
            + cos(north) * cos(lag(north) OVER card) * sin((east - lag(east) OVER card) / 2) ^ 2)))
            AS distance_km,
        (instant - lag(instant) OVER card) / 1e6 AS gap_seconds
    FROM placed WINDOW card AS (PARTITION BY cc_num ORDER BY instant, id))
FROM legs WHERE distance_km > 100 AND distance_km > gap_seconds / 4"""

DOUBLE_CHARGES = f"""
SELECT id, lag(id) OVER alike AS previous_id, cc_num, amt,
    epoch_us(trans_date_trans_time - lag(trans_date_trans_time) OVER alike) / 1e6 AS gap_seconds
FROM raw_transactions
WHERE {HAS_CARD_AND_TIME} AND merchant IS NOT NULL AND trans_num IS NOT NULL AND amt > 0
WINDOW alike AS (PARTITION BY cc_num, merchant, amt ORDER BY trans_date_trans_time, id)
QUALIFY gap_seconds <= 300 AND trans_num <> lag(trans_num) OVER alike"""

MERCHANT_RISK_RANKING = f"""
WITH rated AS (
    SELECT category, merchant, count(*) AS total_transactions, count(is_fraud) AS labelled_rows,
        sum(is_fraud)::BIGINT AS fraud_count, {RATE_LABELLED} AS fraud_rate
    FROM raw_transactions WHERE merchant IS NOT NULL
    GROUP BY category, merchant HAVING labelled_rows >= 10)
SELECT category, (row_number() OVER riskiest)::INTEGER AS risk_rank, * EXCLUDE (category)
FROM rated
WINDOW riskiest AS (PARTITION BY category ORDER BY fraud_rate DESC, labelled_rows DESC, merchant)
QUALIFY risk_rank <= 10"""

COMMON_POINTS_OF_COMPROMISE = f"""
WITH placed AS (
    SELECT cc_num, merchant, trans_date_trans_time AS visited,
        min(if(is_fraud = 1, trans_date_trans_time, NULL)) OVER (PARTITION BY cc_num) AS defrauded
    FROM raw_transactions WHERE {HAS_CARD_AND_TIME})
SELECT merchant,
    count(DISTINCT cc_num) FILTER (visited < defrauded AND visited >= defrauded - INTERVAL 336 HOUR)
        AS exposed_cards,
    count(DISTINCT cc_num) AS all_cards, exposed_cards / all_cards AS exposed_share
FROM placed WHERE merchant <> '' GROUP BY merchant HAVING exposed_cards > 0"""

FEATURE_ROLLUP = f"""
SELECT ['qcs', 'qc', 'qs', 'q', 'cs', 'c', 's', 'all'][grouping(event_quarter, category, state) + 1]
        AS grain,
    event_quarter, category, state, count(*) AS total_transactions, {DISTINCT_CARD_COUNT} AS card_count,
    avg(amt) AS avg_amt, sum(is_fraud)::BIGINT AS fraud_count, avg(is_fraud) AS fraud_rate_labelled,
    sum(is_fraud) / count(*) AS fraud_rate_overall
FROM (SELECT *, {EVENT_QUARTER} AS event_quarter FROM raw_transactions)
GROUP BY CUBE (event_quarter, category, state) HAVING count(*) > 0"""

SEGMENT_FRAUD_RATES = """
WITH aged AS (
    SELECT *, year(trans_date_trans_time) - year(dob)
        - (strftime(trans_date_trans_time, '%m%d') < strftime(dob, '%m%d'))::INTEGER AS age
    FROM raw_transactions),
segmented AS (
    SELECT amt, is_fraud, unnest(['hour', 'gender', 'job', 'age', 'city_size']) AS dimension,
        unnest([hour(trans_date_trans_time)::VARCHAR, gender, job,
            if(age >= 0, age // 10 * 10, NULL)::VARCHAR,
            if(city_pop >= 1, length(city_pop::VARCHAR), NULL)::VARCHAR]) AS segment
    FROM aged)
SELECT dimension, segment, count(*) AS total_transactions, avg(amt) AS avg_amt,
    sum(is_fraud)::BIGINT AS fraud_count, avg(is_fraud) AS fraud_rate
FROM segmented GROUP BY ALL"""

AMOUNT_DRIFT = """
WITH banded AS (
    SELECT category, date_trunc('quarter', trans_date_trans_time) AS began,
        len(list_filter([10, 25, 50, 100, 250, 1000], lambda cut: amt >= cut)) AS own_band
    FROM raw_transactions WHERE amt IS NOT NULL AND trans_date_trans_time IS NOT NULL),
shares AS (
    SELECT category, began, band, count(*) AS n,
        (count(*) FILTER (own_band = band) + 0.5) / (count(*) + 3.5) AS share
    FROM (SELECT *, unnest(range(7)) AS band FROM banded) GROUP BY category, began, band)
SELECT p.category, strftime(p.began, '%Y-Q') || quarter(p.began) AS event_quarter,
    p.n AS row_count, q.n AS previous_row_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares p JOIN shares q ON q.category IS NOT DISTINCT FROM p.category
    AND q.band = p.band AND q.began + INTERVAL 3 MONTH = p.began
GROUP BY ALL"""

# Given `ties(cc_num, shared)`, `least_linked` maps each card to its component's minimum cc_num.
_CONNECTED_COMPONENTS_CTES = """
anchored AS (SELECT cc_num, min(cc_num) OVER (PARTITION BY shared) AS anchor FROM ties),
links(a, b) AS (FROM anchored UNION SELECT anchor, cc_num FROM anchored),
reached(cc_num, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) >= a
    UNION SELECT b, origin FROM reached JOIN links ON a = cc_num WHERE origin < b),
least_linked AS (SELECT cc_num, min(origin) AS least_card FROM reached GROUP BY cc_num)"""

FRAUD_RINGS = f"""
WITH RECURSIVE ties AS (
    SELECT cc_num, merchant AS shared, amt FROM raw_transactions
    WHERE is_fraud = 1 AND cc_num IS NOT NULL AND merchant <> ''),
{_CONNECTED_COMPONENTS_CTES},
rings AS (
    SELECT least_card AS ring_id, count(DISTINCT cc_num) AS ring_cards,
        count(DISTINCT shared) AS ring_merchants, sum(amt) AS ring_amt
    FROM ties JOIN least_linked USING (cc_num) GROUP BY least_card)
SELECT cc_num, rings.* FROM least_linked JOIN rings ON ring_id = least_card"""


def _normalize_text(column: str) -> str:
    case_mapping = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"nullif(translate(trim(\"{column}\", ' '), {case_mapping}), '')"


LINKED_CARDS = f"""
WITH RECURSIVE marks AS (
    SELECT DISTINCT cc_num, unnest([
        [cc_num::VARCHAR],
        [{_normalize_text("street")}, {_normalize_text("zip")}],
        [{_normalize_text("first")}, {_normalize_text("last")}, dob::VARCHAR]]) AS shared
    FROM raw_transactions WHERE cc_num IS NOT NULL),
ties AS (FROM marks WHERE list_count(shared) = len(shared)),
{_CONNECTED_COMPONENTS_CTES},
households AS (
    SELECT least_card AS household_id, count(DISTINCT cc_num) AS household_cards,
        count(*) AS household_transactions, sum(is_fraud)::BIGINT AS household_fraud_count
    FROM raw_transactions JOIN least_linked USING (cc_num) GROUP BY least_card)
SELECT cc_num, households.* FROM least_linked JOIN households ON household_id = least_card"""
