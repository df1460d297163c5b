"""Test the ML jobs for holdout accuracy, data leakage and handling of degenerate input."""

import hashlib
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from fundlake.analytics.returns import compute_total_returns
from fundlake.jobs import JOBS
from fundlake.learning import anomalies, clusters, comovement, payments, segments
from fundlake.models import bronze
from fundlake.operators.frames import from_rows, run_in_parallel
from fundlake.plans import runs
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import Warehouse, open_models
from fundlake.sources.raw import RawTables
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    make_raw_frame,
    collect_rows,
    collect_values,
)

CUTOFF = payments.DEFAULT_CUTOFF


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    positives, negatives = (
        predictions.cut_probability[predictions.was_cut == label]
        for label in (True, False)
    )
    return (
        np.sign(np.subtract.outer(positives.values, negatives.values)).mean() + 1
    ) / 2


@pytest.fixture(scope="module")
def market_dir(spark, large_sample_dir):
    warehouse = Warehouse(spark)
    runs.refresh(RawTables(spark, large_sample_dir), warehouse)
    return warehouse.location


@pytest.fixture(scope="module")
def growth(spark, market_dir):
    returns = to_pandas(compute_total_returns(open_models(spark, market_dir)))
    regular_returns = returns[
        returns.is_regular & (pd.to_datetime(returns.month_start).dt.year == 2024)
    ]
    return regular_returns.pivot(
        index="cnpj", columns="month_start", values="total_growth"
    ).dropna()


def test_forecast_outperforms_last_payment_baseline(spark, market_dir):
    result = to_pandas(payments.distribution_forecast(spark, market_dir))
    model_error, baseline_error = (
        np.log(result[column] / result.actual_amount).abs().median()
        for column in ("predicted_amount", "previous_amount")
    )
    assert result.quarter_start.min() == CUTOFF and len(result) > 1000
    assert model_error < 0.7 * baseline_error


def test_cut_risk_meets_auc_threshold_and_is_calibrated(spark, market_dir):
    result = to_pandas(payments.distribution_cut_risk(spark, market_dir))
    assert compute_roc_auc(result) > 0.78
    assert abs(result.cut_probability.mean() - result.was_cut.mean()) < 0.04


def test_cut_risk_is_robust_to_key_skew(spark, market_dir):
    stored_models = open_models(spark, market_dir)
    hot_key = stored_models["current_funds"].selectExpr("max(cnpj)").first()[0]

    def add_skew(df):
        sample_condition = f"pmod(xxhash64({', '.join(df.columns)}), 3) = 0"
        return df.selectExpr(
            "* EXCEPT (cnpj)", f"if({sample_condition}, '{hot_key}', cnpj) AS cnpj"
        )

    staging_tables = ("stage_distributions", "stage_splits", "stage_quarterly_reports")
    models = Models(
        {}, **{name: add_skew(stored_models[name]) for name in staging_tables}
    )
    models["listings"] = stored_models["listings"]
    examples_df = payments.payment_examples(
        models["adjusted_distributions"], models["quarterly_reports"]
    )
    assert (
        compute_roc_auc(
            to_pandas(payments.predict_cut_probabilities(examples_df, CUTOFF))
        )
        >= 0.7
    )


def test_examples_pair_median_payments_of_consecutive_quarters(spark, messy_dir):
    models = open_models(spark, messy_dir)
    examples_df = payments.payment_examples(
        models["adjusted_distributions"], models["quarterly_reports"]
    )
    assert_same_rows(
        examples_df.drop(*payments.SIGNALS),
        query_reference_rows(messy_dir, "payment_examples"),
    )


def test_predictions_have_no_leakage_from_target_or_later_quarters(spark, market_dir):
    models = open_models(spark, market_dir)

    def predict(scale_factor):
        def scale_from_cutoff(value_col, date_col):
            return f"double({value_col}) * if({date_col} >= DATE '{CUTOFF}', {scale_factor}, 1) AS {value_col}"

        examples_df = payments.payment_examples(
            models["adjusted_distributions"].selectExpr(
                "cnpj", "base_date", scale_from_cutoff("adjusted_amount", "base_date")
            ),
            models["quarterly_reports"].selectExpr(
                "cnpj",
                "quarter_start",
                scale_from_cutoff("ffo", "quarter_start"),
                scale_from_cutoff("net_income", "quarter_start"),
            ),
        )
        forecast_df = payments.forecast_payments(examples_df, CUTOFF).drop(
            "actual_amount"
        )
        risk_df = payments.predict_cut_probabilities(examples_df, CUTOFF).drop(
            "was_cut"
        )
        return forecast_df.join(risk_df, ["cnpj", "quarter_start"]).where(
            f"quarter_start = '{CUTOFF}'"
        )

    assert_same_rows(predict(1), predict(0.7))


@pytest.mark.parametrize(
    ("past_quarters", "risk"), [([], 0.5), ([date(2024, 1, 1)] * 2, 0)]
)
def test_payment_models_fall_back_on_empty_or_constant_training_data(
    spark, past_quarters, risk
):
    columns = ["previous_amount", "actual_amount", *payments.SIGNALS]
    schema = "cnpj string, quarter_start date, " + ", ".join(
        f"{name} double" for name in columns
    )
    rows = [
        ("1", quarter, *[2.0] * len(columns)) for quarter in [*past_quarters, CUTOFF]
    ]
    examples_df = from_rows(spark, rows, schema)
    assert collect_values(
        payments.forecast_payments(examples_df, CUTOFF), "predicted_amount"
    ) == [(2,)]
    assert collect_values(
        payments.predict_cut_probabilities(examples_df, CUTOFF), "cut_probability"
    ) == [(risk,)]


def test_segment_holdout_accuracy_exceeds_majority_class_baseline(spark, market_dir):
    result = to_pandas(segments.segment_imputation(spark, market_dir))
    holdout = result.dropna(subset="known_segment")
    baseline_accuracy = holdout.known_segment.value_counts(normalize=True).iloc[0]
    assert result.predicted_segment.notna().all() and len(result) > len(holdout) > 100
    assert (
        holdout.predicted_segment == holdout.known_segment
    ).mean() > baseline_accuracy + 0.3


def test_holdout_labels_are_excluded_from_training(spark):
    def is_holdout(cnpj):
        return hashlib.md5(cnpj.encode()).hexdigest()[0] in "0123"

    columns = ["cnpj", "fund_name", "fund_type", "administrator", "manager", "segment"]
    schema = ", ".join(f"{name} string" for name in columns)
    cnpjs = [str(number) for number in range(30)]
    rows = [
        (
            (cnpj, "Hotéis", "FII", None, None, "Hidden")
            if is_holdout(cnpj)
            else (cnpj, None, None, None, None, " Seen ")
        )
        for cnpj in cnpjs
    ]
    funds_df = from_rows(spark, [*rows, ("blank", None, None, None, None, " ")], schema)
    expected_holdout = [
        (cnpj, "hidden", "seen") for cnpj in sorted(filter(is_holdout, cnpjs))
    ]
    assert collect_values(segments.predict_segments(funds_df)) == [
        *expected_holdout,
        ("blank", None, "seen"),
    ]
    untrained_df = segments.predict_segments(funds_df.where("cnpj = 'blank'"))
    assert collect_values(untrained_df) == [("blank", None, None)]


def test_similar_funds_have_highest_correlations(spark, market_dir, growth):
    result = to_pandas(comovement.approx_similar_funds(spark, market_dir))
    correlations = growth.T.corr()
    assert len(result) == 5 * len(growth)
    for cnpj, peers in result.sort_values("place").groupby("cnpj"):
        fund_correlations = correlations[cnpj].drop(cnpj)
        assert np.allclose(peers.correlation, fund_correlations[peers.peer_cnpj])
        assert np.allclose(peers.correlation, fund_correlations.nlargest(5))


def test_return_factors_match_principal_components(spark, market_dir, growth):
    result = to_pandas(comovement.return_factors(spark, market_dir))
    left_vectors, singular_values, _ = np.linalg.svd(
        growth - growth.mean(), full_matrices=False
    )
    assert set(result.component) == {1, 2, 3}
    for component, rows in result.sort_values("cnpj").groupby("component"):
        scores = left_vectors[:, component - 1] * singular_values[component - 1]
        assert np.allclose(rows.score, scores) or np.allclose(rows.score, -scores)
        assert np.allclose(
            rows.variance_share,
            singular_values[component - 1] ** 2 / (singular_values**2).sum(),
        )


@pytest.mark.parametrize(
    ("levels", "components"), [([1.1, 1.1, 1.1], []), ([1.0, 1.2], [1, 1])]
)
def test_pca_omits_zero_variance_components(spark, levels, components):
    rows = [(str(index), [level] * 12) for index, level in enumerate(levels)]
    profiles_df = from_rows(spark, rows, "cnpj string, growth array<double>")
    scores_df = comovement.compute_pca_scores(profiles_df)
    assert collect_values(scores_df, "component") == list(zip(components))


def test_peer_clusters_are_compact_and_report_distance_to_centroid(spark, market_dir):
    indicators = to_pandas(open_models(spark, market_dir)["fund_indicators"]).set_index(
        "ticker"
    )
    features = indicators[list(clusters.FEATURES)].astype(float)
    log_features = np.log(features[(features > 0).all(axis=1)]).sort_index()
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    clusters_df = clusters.fund_peer_clusters(spark, market_dir)

    result = to_pandas(clusters_df).set_index("ticker").sort_index()
    centroids = points.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert list(result.index) == list(points.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert np.allclose(
        result.distance, distances[np.arange(len(points)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.6 * (points.values**2).sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_up_to_k_distinct_feature_vectors_get_separate_clusters(spark, different):
    feature_schema = ", ".join(f"{name} double" for name in clusters.FEATURES)
    schema = f"ticker string, cnpj string, {feature_schema}"
    rows = [
        (str(index), "1", 1.0 + index % different, 7.0, 7.0, 7.0) for index in range(20)
    ]
    assignments = to_pandas(clusters.cluster_funds(from_rows(spark, rows, schema)))
    assert assignments.cluster_id.nunique() == different
    assert np.allclose(assignments.distance, 0)


def test_anomaly_scoring_flags_injected_errors_but_not_splits(spark):
    rng = np.random.default_rng(1)
    quotes = {}
    for ticker, base_price, base_trades in [("AAAA11", 100, 5000), ("BBBB11", 8, 200)]:
        for day in range(300):
            close = base_price * np.exp(rng.normal(0, 0.01)) / (10 if day >= 200 else 1)
            trades = base_trades * np.exp(rng.normal(0, 0.5))
            quotes[ticker, day] = {
                "ticker": ticker,
                "date": str(date(2024, 1, 1) + timedelta(day)),
                "open": close * np.exp(rng.normal(0, 0.005)),
                "high": close * rng.uniform(1, 1.02),
                "close": close,
                "trades": round(trades),
                "volume": trades * 900 * np.exp(rng.normal(0, 0.1)),
            }
    # Inject synthetic errors. In the third, volume and trades are anomalous only in combination.
    quotes["AAAA11", 50]["close"] *= 100
    quotes["BBBB11", 60]["close"] = -8
    quotes["AAAA11", 70].update(trades=2000, volume=12000 * 900)
    quotes["BBBB11", 80] = {"ticker": "BBBB11", "date": quotes["BBBB11", 80]["date"]}

    scores_df = anomalies.compute_anomaly_scores(
        bronze.stage_quotes(make_raw_frame(spark, *quotes.values()))
    )

    flagged = collect_values(
        scores_df.where("is_suspicious"), "ticker", "dayofyear(date) - 1"
    )
    assert flagged == [("AAAA11", 50), ("AAAA11", 70), ("BBBB11", 60)]
    assert scores_df.where("anomaly_score >= 0").count() == len(quotes)


def test_ml_jobs_return_no_rows_for_empty_tables(spark, empty_dir):
    ml_jobs = [
        job for job in JOBS.values() if job.__module__.startswith("fundlake.learning")
    ]
    assert not any(
        run_in_parallel(spark, lambda job: collect_rows(job(spark, empty_dir)), ml_jobs)
    )
