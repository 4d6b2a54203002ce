"""Tests that evaluate models on held-out data and against NumPy reference implementations."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardloom.functions.times import Quarter, timestamp_literal
from cardloom.models import anomalies, forecast, risk_factors, segments, training
from cardloom.models.classifier import (
    TRANSACTION_FEATURES,
    FraudModel,
    build_logistic_regression,
)
from cardloom.models.evaluation import roc_auc, compute_threshold_curve
from cardloom.queries import ingest_sql, live, models, serving_sql
from cardloom.queries.models import TRAINING_CUTOFF
from cardloom.schemas import EVENT_TIME
from cardloom.sources.dataset import read_table
from tests.support import (
    NOON,
    collect_column,
    collect_dicts,
    run_sql,
    stored_rows,
    transactions,
    collect_tuples,
)


@pytest.fixture
def stored(spark, data_dir):
    return read_table(spark, data_dir, "raw_transactions")


@pytest.fixture
def history(spark, data_dir):
    return read_table(spark, data_dir, "feature_history")


def compute_auc(rows, score_col="score"):
    """Compute ROC AUC from the rank sum of the fraud rows among all labelled rows."""
    labelled = [row for row in rows if row["is_fraud"] in (0, 1)]
    is_fraud = np.array([row["is_fraud"] == 1 for row in labelled])
    ranks = pd.Series([row[score_col] for row in labelled]).rank()
    n_fraud = is_fraud.sum()
    return (ranks[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * (~is_fraud).sum()
    )


def test_roc_auc_gives_ties_half_weight_and_requires_both_classes(spark):
    scored_df = spark.sql("""
        SELECT * FROM VALUES ('a', 1, 0.9d), ('a', 1, 0.5d), ('a', 0, 0.5d), ('a', 0, 0.1d),
            ('a', 2, 0.0d), ('b', 0, 0.3d) AS scored(part, is_fraud, score)""")
    assert collect_tuples(roc_auc(scored_df, ["part"]), "part") == [
        ("a", 0.875),
        ("b", None),
    ]


def test_curves_over_many_distinct_scores_are_exact(spark):
    scored_df = spark.range(12_000).selectExpr(
        "'model' AS part",
        "id div 2 AS score",
        "int(pmod(hash(id), 24000) < id) AS is_fraud",
    )
    rows = collect_dicts(scored_df, "score")
    assert collect_column(roc_auc(scored_df, ["part"]), "roc_auc") == [
        pytest.approx(compute_auc(rows))
    ]
    true_positives = np.cumsum([row["is_fraud"] for row in reversed(rows)])[1::2]
    curve_df = compute_threshold_curve(scored_df, ["part"]).select("flagged", "caught")
    assert collect_tuples(curve_df, "flagged") == list(
        zip(range(2, 12_001, 2), true_positives)
    )


def test_scores_rank_holdout_fraud_without_label_leakage(
    spark, data_dir, stored, history, tmp_path
):
    rows = [row for row in stored_rows(data_dir, "raw_transactions") if row[EVENT_TIME]]
    train_rows = [row for row in rows if row[EVENT_TIME] < TRAINING_CUTOFF]
    holdout_rows = [row for row in rows if row[EVENT_TIME] >= TRAINING_CUTOFF]
    train_labels = [row["is_fraud"] for row in train_rows if row["is_fraud"] in (0, 1)]
    scores = collect_dicts(models.fraud_model_scores(spark, data_dir), "id")
    expected = sorted((row["id"], row["is_fraud"]) for row in holdout_rows)
    assert [(row["id"], row["is_fraud"]) for row in scores] == expected
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert compute_auc(scores) >= 0.8
    assert 0.5 <= np.mean([row["score"] for row in scores]) / np.mean(train_labels) <= 2

    is_holdout = F.col(EVENT_TIME) >= timestamp_literal(TRAINING_CUTOFF)
    relabelled_df = stored.withColumn(
        "is_fraud", F.when(is_holdout, 1).otherwise(F.col("is_fraud"))
    )
    paths = str(tmp_path / "model"), str(tmp_path / "scores")
    rescored_df = training.train_and_score(
        relabelled_df, history, TRAINING_CUTOFF, *paths
    )
    assert collect_column(rescored_df, "score", "id") == pytest.approx(
        [row["score"] for row in scores]
    )


def test_edge_case_rows_get_valid_scores(spark, awkward_dir):
    assert all(
        0 <= s <= 1
        for s in collect_column(models.fraud_model_scores(spark, awkward_dir), "score")
    )


def test_backtest_metrics_match_saved_scores(spark, data_dir, stored, tmp_path):
    quarters = [Quarter.parse(label) for label in ("2023-Q1", "2024-Q3", "2030-Q1")]
    report_df = training.backtest(stored, quarters, str(tmp_path))
    untrained, tested, empty = collect_dicts(report_df, "test_quarter")
    assert (untrained["train_rows"], untrained["roc_auc"]) == (0, None)
    assert (empty["test_rows"], empty["roc_auc"]) == (0, None)
    saved_scores = collect_dicts(spark.read.parquet(str(tmp_path)))
    assert (tested["test_rows"], tested["roc_auc"]) == (
        len(saved_scores),
        pytest.approx(compute_auc(saved_scores)),
    )


def test_backtest_splits_by_quarter_and_meets_auc_threshold(spark, data_dir):
    labels = [
        (Quarter.containing(row[EVENT_TIME]).label, row["is_fraud"])
        for row in stored_rows(data_dir, "raw_transactions")
        if row[EVENT_TIME] and row["is_fraud"] in (0, 1)
    ]
    results = collect_tuples(
        models.fraud_model_backtest(spark, data_dir), "test_quarter"
    )
    assert [row[0] for row in results] == ["2024-Q1", "2024-Q2", "2024-Q3", "2024-Q4"]
    for quarter, *counts, auc in results:
        train = [label for row_quarter, label in labels if row_quarter < quarter]
        test = [label for row_quarter, label in labels if row_quarter == quarter]
        assert counts == [len(train), sum(train), len(test), sum(test)]
        assert auc >= 0.75


def test_model_selection_saves_best_candidate(spark, stored, history, tmp_path):
    candidates = [
        training.ModelCandidate(
            "logistic", "", name, build_logistic_regression(), features
        )
        for name, features in (
            ("useless", {"north": "lat"}),
            ("own", TRANSACTION_FEATURES),
        )
    ]
    validation_quarter = Quarter.parse("2024-Q3")
    path = str(tmp_path / "model")
    report_df = training.select_model(
        stored, history, validation_quarter, path, candidates
    )
    [best] = collect_dicts(report_df.where("is_best"))
    assert best["feature_set"] == "own"
    validation_df = stored.where(
        f"{EVENT_TIME} >= '2024-07-01' AND {EVENT_TIME} < '2024-10-01'"
    )
    rescored = collect_dicts(FraudModel.load(path).score(validation_df))
    assert compute_auc(rescored) == pytest.approx(best["validation_auc"])


def test_default_selection_compares_families_and_feature_sets(spark, data_dir):
    rows = collect_dicts(
        models.fraud_model_selection(spark, data_dir), F.desc("validation_auc")
    )
    assert (
        len({row["family"] for row in rows})
        == len({row["feature_set"] for row in rows})
        == 2
    )
    assert [row["is_best"] for row in rows] == [True] + [False] * (len(rows) - 1)
    assert rows[0]["test_auc"] >= 0.8


def test_stream_scores_each_valid_message_once(spark, data_dir):
    rows = collect_dicts(
        live.stream_fraud_scoring(spark, data_dir), "msg_partition", "msg_offset"
    )
    _, validated = run_sql(data_dir, ingest_sql.VALIDATE_MESSAGES)
    valid_offsets = sorted(
        (partition, offset) for partition, offset, is_valid, *_ in validated if is_valid
    )
    assert [(row["msg_partition"], row["msg_offset"]) for row in rows] == valid_offsets
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert compute_auc(rows) >= 0.7


def test_risk_factor_coefficients_match_newtons_method(spark, any_dir):
    _, rows = run_sql(
        any_dir,
        f"""SELECT 10 * fraud_rate, ln(1 + abs(amt)), hour({EVENT_TIME}) NOT BETWEEN 4 AND 21,
                abs(lat - merch_lat) + abs("long" - merch_long) > 2, 1, is_fraud
            FROM raw_transactions JOIN ({serving_sql.POINT_IN_TIME_FEATURES}) USING (id)
            WHERE is_fraud IN (0, 1)""",
    )
    data = np.array([row for row in rows if None not in row], dtype=float)
    features, labels = data[:, :-1], data[:, -1]
    weights = np.zeros(5)
    penalty = np.diag([0.001] * 4 + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    fitted = collect_tuples(models.fraud_risk_factors(spark, any_dir))
    expected = dict(
        zip(("served_rate", "log_amt", "night", "far", "intercept"), weights)
    )
    assert {term: weight for term, weight, _ in fitted} == pytest.approx(
        expected, abs=1e-4
    )
    assert {count for *_, count in fitted} == {len(labels)}


def test_risk_factors_are_empty_for_single_class_input(stored, history):
    assert risk_factors.fit_risk_factors(
        stored.where("is_fraud = 0"), history
    ).isEmpty()


def test_five_segments_explain_at_least_half_of_variance(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""SELECT cc_num, ln(count(*)), avg(ln(1 + amt)),
                avg((hour({EVENT_TIME}) NOT BETWEEN 4 AND 21)::INTEGER)
            FROM raw_transactions WHERE cc_num IS NOT NULL AND {EVENT_TIME} IS NOT NULL AND amt > 0
            GROUP BY cc_num ORDER BY cc_num""",
    )
    result = np.array(collect_tuples(models.card_segments(spark, data_dir), "cc_num"))
    assert result[:, :4] == pytest.approx(np.array(expected))
    features, segment = result[:, 1:4], result[:, 4]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    inertia = sum(
        scaled[segment == s].var(axis=0).sum() * (segment == s).sum() for s in range(5)
    )
    assert inertia <= 0.5 * (scaled**2).sum()


def test_segmentation_handles_few_or_identical_cards(spark):
    def get_segments(*amounts):
        rows = [
            {"cc_num": n, "amt": amount, EVENT_TIME: NOON}
            for n, amount in enumerate(amounts)
        ]
        return collect_column(
            segments.segment_cards(transactions(spark, rows)), "segment", "cc_num"
        )

    assert (get_segments(), get_segments(5, 5)) == ([], [0, 0])
    low_spend_a, low_spend_b, high_spend = get_segments(5, 5, 900)
    assert low_spend_a == low_spend_b != high_spend
    similar_amounts = [f"100.{cents:02d}" for cents in range(18)]
    assert set(get_segments(*similar_amounts, "0.01", 9_999_999)) == set(range(5))


@pytest.mark.parametrize(
    ("folder", "allowed"), [("data_dir", 1.1), ("large_data_dir", 0.8)]
)
def test_forecast_error_is_bounded_relative_to_prior_year_mean(
    spark, request, folder, allowed
):
    folder = request.getfixturevalue(folder)
    rows = [row for row in stored_rows(folder, "raw_transactions") if row[EVENT_TIME]]
    daily_counts = Counter((row["category"], row[EVENT_TIME].date()) for row in rows)
    start = date(2024, 10, 1)
    prior_year_counts = Counter(
        c for c, day in daily_counts.elements() if date(2023, 10, 1) <= day < start
    )
    result = collect_tuples(models.category_volume_forecast(spark, folder))
    assert len(result) == 92 * len(
        {category for category, day in daily_counts if day < start}
    )
    assert all(
        actual == daily_counts[c, day] and 0 <= predicted < 1e9
        for c, day, actual, predicted in result
    )
    squared_error = sum((predicted - actual) ** 2 for *_, actual, predicted in result)
    assert squared_error <= allowed * sum(
        (prior_year_counts[c] / 366 - actual) ** 2 for c, _, actual, _ in result
    )


def test_forecast_is_robust_to_outlier_dates(spark, large_data_dir):
    df = read_table(spark, large_data_dir, "raw_transactions")
    quarter = Quarter.parse("2024-Q4")
    outliers_df = transactions(
        spark, [{EVENT_TIME: datetime(y, 1, 1)} for y in (1970, 2021, 2022)]
    )
    sort_cols = ("category", "forecast_date")
    baseline, with_outliers = (
        collect_column(
            forecast.forecast_volume(input_df, quarter), "forecast_count", *sort_cols
        )
        for input_df in (df, df.unionByName(outliers_df))
    )
    assert with_outliers == pytest.approx(baseline, rel=0.01)


def test_forecast_uses_seasonality_from_earlier_years(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2020-10-01', DATE '2024-09-30')) AS day"
    )
    daily_count_expr = "if(trunc(day, 'month') = '2021-12-01', 300, 100)"
    df = days_df.selectExpr(
        f"CAST(day AS timestamp_ntz) AS {EVENT_TIME}",
        f"explode(array_repeat('fuel', {daily_count_expr})) AS category",
    )
    forecast_df = forecast.forecast_volume(df, Quarter.parse("2024-Q4"))
    october, *_, december = collect_column(
        forecast_df, "forecast_count", "forecast_date"
    )
    assert october == pytest.approx(100, rel=0.02) and 120 < december < 135


def test_forecast_has_no_leakage_from_target_quarter(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "raw_transactions")
    quarter = Quarter.parse("2024-Q4")
    sort_cols = ("category", "forecast_date")
    with_actuals, without_actuals = (
        collect_column(
            forecast.forecast_volume(input_df, quarter), "forecast_count", *sort_cols
        )
        for input_df in (
            df,
            df.where(F.col(EVENT_TIME) < timestamp_literal(quarter.start)),
        )
    )
    assert with_actuals == pytest.approx(without_actuals)


def test_forecast_handles_sparse_or_empty_history(spark):
    quarter = Quarter.parse("2024-Q4")
    sparse_df = transactions(spark, [{EVENT_TIME: datetime(1900, 1, 1)}])
    assert set(
        collect_column(forecast.forecast_volume(sparse_df, quarter), "forecast_count")
    ) == {0.0}
    assert forecast.forecast_volume(sparse_df.limit(0), quarter).isEmpty()


def test_anomaly_scores_detect_fraud_without_labels(spark, data_dir, stored):
    rows = collect_dicts(models.transaction_anomaly_scores(spark, data_dir), "id")
    assert [row["id"] for row in rows] == collect_column(stored, "id", "id")
    assert compute_auc(rows, "anomaly_score") >= 0.8
    rescored_df = anomalies.compute_anomaly_scores(
        stored.withColumn("is_fraud", F.lit(0))
    )
    assert collect_column(rescored_df, "anomaly_score", "id") == [
        row["anomaly_score"] for row in rows
    ]
