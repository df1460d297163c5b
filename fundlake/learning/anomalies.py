"""Multivariate anomaly detection for quotes, relative to the whole market.

Each quote is described by a few scale-invariant features. A Gaussian baseline is fitted to them
with extreme outliers excluded, and a quote's score is its Mahalanobis distance from that baseline:
the distance in standard deviations, accounting for correlation between features. A volume that is
normal on its own therefore scores high when it is inconsistent with the trade count.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.frames import from_rows
from fundlake.operators.moments import mean_and_covariance
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

FEATURES = ("price_spike", "day_range", "intraday_move", "volume", "trades")
_DISPLAY_COLUMNS = ("ticker", "date", "close_price", "financial_volume", "trade_count")

# In standard deviations. Quotes beyond it are excluded from fitting and flagged during scoring.
ANOMALY_THRESHOLD = 6

# Floor on the standard deviation, so that deviations from a constant feature can still be scored.
_MIN_SPREAD = 1e-4
_SIGMAS_FROM_P10_TO_P90 = 2.563

# Replaces non-positive prices, which have no logarithm but must still score as extreme.
_MIN_PRICE = 1e-10


class GaussianBaseline(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray


def compute_quote_features(quotes: DataFrame) -> DataFrame:
    """Compute each quote's features as log differences, null where an input is missing.

    ``price_spike`` is the smaller in magnitude of the changes against the previous and next close,
    so a split, after which the price stays at its new level, is not a spike. Volatility scales with
    the square root of time, so each change is divided by that to avoid flagging thin trading.
    """
    log_quotes = quotes.selectExpr(
        *_DISPLAY_COLUMNS,
        *(
            f"ln(if({name}_price <= 0, {_MIN_PRICE}, {name}_price)) AS {name}"
            for name in ("open", "high", "low", "close")
        ),
        "signum(financial_volume) * log1p(abs(financial_volume)) AS volume",
        "signum(trade_count) * log1p(abs(trade_count)) AS trades",
    )

    def build_change_expr(offset_fn: str) -> str:
        by_date = "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY date)"
        days = f"abs(datediff(date, {offset_fn}(nvl2(close, date, NULL)) {by_date}))"
        return f"(close - {offset_fn}(close) {by_date}) / sqrt({days})"

    changes = log_quotes.selectExpr(
        "*",
        f"{build_change_expr('lag')} AS step_in",
        f"{build_change_expr('lead')} AS step_out",
    )
    return changes.selectExpr(
        *_DISPLAY_COLUMNS,
        "if(abs(step_out) < abs(step_in), step_out, coalesce(step_in, step_out)) AS price_spike",
        "high - low AS day_range",
        "close - open AS intraday_move",
        "volume - median(volume) OVER (PARTITION BY ticker) AS volume",
        "trades - median(trades) OVER (PARTITION BY ticker) AS trades",
    )


def fit_baseline(features: DataFrame) -> GaussianBaseline:
    """Estimate the mean and covariance, excluding quotes with any feature far from its median."""
    percentiles = features.selectExpr(
        *(
            f"percentile_approx({feature}, array(0.1D, 0.5D, 0.9D), 1000)"
            for feature in FEATURES
        )
    ).first()
    inliers = features
    for feature, values in zip(FEATURES, percentiles, strict=True):
        p10, median, p90 = values or (0.0, 0.0, 0.0)
        max_deviation = ANOMALY_THRESHOLD * max(
            (p90 - p10) / _SIGMAS_FROM_P10_TO_P90, _MIN_SPREAD
        )
        inliers = inliers.where(
            f"(abs({feature} - {median}D) > {max_deviation}D) IS NOT TRUE"
        )
    mean, covariance = mean_and_covariance(inliers, FEATURES)
    eigvals, eigvecs = np.linalg.eigh(covariance)
    return GaussianBaseline(
        mean, eigvecs * np.maximum(eigvals, _MIN_SPREAD**2) @ eigvecs.T
    )


def score_quotes(features: DataFrame, baseline: GaussianBaseline) -> DataFrame:
    """Compute each quote's ``anomaly_score`` from its non-null features; name the most extreme."""
    n_features = len(FEATURES)
    deviations = [
        f"coalesce({feature} - {mean}D, 0) AS d{index}"
        for index, (feature, mean) in enumerate(
            zip(FEATURES, baseline.mean, strict=True)
        )
    ]
    non_null_mask = " + ".join(
        f"nvl2({feature}, {2**i}, 0)" for i, feature in enumerate(FEATURES)
    )
    squared_distance = " + ".join(
        f"d{row} * d{column} * precision[{row * n_features + column}]"
        for row, column in product(range(n_features), repeat=2)
    )
    z_score_structs = ", ".join(
        f"struct(abs(d{index}) / {stddev}D AS sigmas, '{FEATURES[index]}' AS name)"
        for index, stddev in enumerate(np.sqrt(baseline.covariance.diagonal()))
    )
    precisions = _build_precision_matrices(features.sparkSession, baseline.covariance)
    return (
        features.selectExpr(
            *_DISPLAY_COLUMNS, *deviations, f"{non_null_mask} AS present"
        )
        .join(F.broadcast(precisions), "present")
        .selectExpr("*", f"sqrt({squared_distance}) AS anomaly_score")
        .selectExpr(
            *_DISPLAY_COLUMNS,
            "anomaly_score",
            f"anomaly_score >= {ANOMALY_THRESHOLD} AS is_suspicious",
            f"if(anomaly_score > 0, greatest({z_score_structs}).name, NULL) AS main_signal",
        )
    )


def compute_anomaly_scores(quotes: DataFrame) -> DataFrame:
    """Fit a baseline to the quotes and score each quote against it."""
    features = materialize(compute_quote_features(quotes))
    return score_quotes(features, fit_baseline(features))


def quote_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an anomaly score for each quote, to detect errors that pass validation."""
    return compute_anomaly_scores(open_models(spark, source_dir)["stage_quotes"])


def _build_precision_matrices(spark: SparkSession, covariance: np.ndarray) -> DataFrame:
    """Return the inverse covariance of each of the 32 feature subsets, keyed by bit mask."""
    n_features = len(covariance)
    rows = []
    for mask in range(2**n_features):
        indices = [index for index in range(n_features) if mask >> index & 1]
        block = np.ix_(indices, indices)
        precision = np.zeros_like(covariance)
        precision[block] = np.linalg.inv(covariance[block])
        rows.append((mask, precision.ravel().tolist()))
    return from_rows(spark, rows, "present int, precision array<double>")
