"""Report edge cases with hand-computed expected values. Card numbers and names are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from cardloom.analytics import breakdowns, cards, losses, merchants, quality
from cardloom.schemas import EVENT_TIME, FIELDS
from tests.support import NOON, collect_column, transactions, collect_tuples


def at(seconds, **fields):
    return {"cc_num": 1, EVENT_TIME: NOON + timedelta(seconds=seconds), **fields}


def test_velocity_window_includes_ties_and_excludes_lower_bound(spark):
    rows = [
        at(0, amt=5),
        at(3599.999999, amt=-5),
        at(3600),
        at(3600),
        at(7200),
        {"amt": 1},
    ]
    velocity_df = cards.compute_velocity_features(transactions(spark, rows)).orderBy(
        "id"
    )
    assert collect_tuples(velocity_df.select("count_1h", "amt_1h", "count_24h")) == [
        (1, 5, 1),
        (2, 0, 2),
        (3, -5, 4),
        (3, -5, 4),
        (1, None, 5),
        (None, None, None),
    ]


def test_history_features_exclude_rows_with_same_timestamp(spark):
    rows = [
        at(0, amt=2, merchant="a"),
        at(0, amt=4, merchant="a"),
        at(1.5, amt=6, merchant="a"),
    ]
    assert collect_tuples(
        cards.compute_history_features(transactions(spark, rows)), "id"
    ) == [
        (1, 0, None, None, None, True),
        (2, 0, None, None, None, True),
        (3, 2, 3.0, 2.0, 1.5, False),
    ]


def test_returning_to_previous_address_starts_new_period(spark):
    location = {"city": "Wick", "state": "CA", "zip": "1"}
    rows = [
        at(n, street=street, **location)
        for n, street in enumerate(["a", None, "a", "b", "a"])
    ]
    periods_df = cards.build_address_history(transactions(spark, rows))
    assert collect_tuples(
        periods_df.select("period_no", "street", "valid_to", "row_count"), "period_no"
    ) == [
        (1, "a", NOON + timedelta(seconds=3), 2),
        (2, "b", NOON + timedelta(seconds=4), 1),
        (3, "a", None, 1),
    ]


def test_travel_distance_handles_antimeridian_and_antipodes(spark):
    coordinates = [(0, 179.9), (0, -179.9), (91, 0), (0, 0.1)]
    rows = [at(0, merch_lat=lat, merch_long=lon) for lat, lon in coordinates]
    flagged = collect_tuples(cards.detect_impossible_travel(transactions(spark, rows)))
    assert flagged == [(4, 2, 1, pytest.approx(20015.087, abs=0.001), 0.0)]


def test_duplicate_detection_compares_consecutive_charges(spark):
    charges = [(0, "a"), (300, "b"), (301, "b"), (302, "c"), (602.5, "d")]
    rows = [at(seconds, trans_num=key, merchant="m", amt=9) for seconds, key in charges]
    duplicates_df = cards.detect_duplicate_charges(transactions(spark, rows)).select(
        "id", "previous_id"
    )
    assert collect_tuples(duplicates_df, "id") == [(2, 1), (4, 3)]


def test_exposure_window_starts_exactly_two_weeks_before_first_fraud(spark):
    two_weeks = timedelta(days=14).total_seconds()
    visits = {"too early": -two_weeks - 1, "exposed": -two_weeks, "too late": 0}
    rows = [
        at(0, is_fraud=1),
        *[at(seconds, merchant=name) for name, seconds in visits.items()],
    ]
    compromise_points_df = merchants.find_points_of_compromise(
        transactions(spark, rows)
    )
    assert collect_tuples(compromise_points_df) == [("exposed", 1, 1, 1.0)]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [datetime(2004, 2, 28), datetime(2014, 2, 28, 23), datetime(2014, 3, 1)]
    rows = [
        {EVENT_TIME: day, "dob": date(2004, 2, 29), "amt": n}
        for n, day in enumerate(days)
    ]
    age_segments_df = breakdowns.compute_segment_fraud_rates(
        transactions(spark, rows)
    ).filter("dimension = 'age'")
    assert collect_column(age_segments_df, "segment", "avg_amt") == [None, "0", "10"]


def test_column_profile_includes_all_fields_for_empty_input(spark):
    profile_df = quality.profile_columns(transactions(spark, [])).select(
        "column_name", "top_count"
    )
    assert dict(collect_tuples(profile_df)) == dict.fromkeys(FIELDS, 0)


def test_truncated_card_recovery_requires_unique_match_for_cardholder(spark):
    cards_by_holder = {
        "Ada": [7123460000000000, 7123455000000001, 7123455000000001, 7999999999999999],
        "Ben": [7123460000000000, 7123460000000001, 7123460000000002],
        "Cy": [7123460000000000],
        "Di": [10**16, 9999995000000000, 2**63 - 1],
    }
    rows = [
        {"cc_num": card_number, "first": name, "last": "Test", "dob": date(1990, 1, 1)}
        for name, card_numbers in cards_by_holder.items()
        for card_number in card_numbers
    ]
    recovered_df = losses.recover_truncated_card_numbers(
        transactions(spark, rows)
    ).drop("cc_num")
    assert collect_tuples(recovered_df, "id") == [
        (1, 1, 7123455000000001),
        (5, 2, None),
        (8, 0, None),
        (9, 1, 9999995000000000),
    ]
