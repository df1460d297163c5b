"""Models that forecast next quarter's payment and the probability of a cut.

Funds pay out a fairly stable share of the previous quarter's funds from operations (FFO), so the
features measure the change in payment implied by the latest results at that payout ratio. Without a
filing, the models rely on mean reversion: an unusually high payment tends to decline. All features
come from quarters before the target quarter.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.analytics.payouts import is_cut
from fundlake.functions.dates import month_number
from fundlake.models.reports import QUARTER_KEY
from fundlake.operators.order_statistics import compute_medians
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

DEFAULT_CUTOFF = date(2024, 7, 1)

SIGNALS = (
    "ffo_change",
    "ffo_headroom",
    "income_headroom",
    "payment_change",
    "late_change",
    "jump",
    "above_usual",
    "unreported_change",
    "lacks_ffo",
)

# A log change beyond this (roughly a doubling or halving) suggests a unit or split error. The
# feature is treated as missing, but the example is kept.
_MAX_PLAUSIBLE_CHANGE = 0.7

# Light L2 regularisation keeps the fit stable when a feature is constant or there are few examples.
_RIDGE_PENALTY = 1e-3


def payment_examples(distributions: DataFrame, filings: DataFrame) -> DataFrame:
    """Build one example per fund and quarter with a payment in both that and the prior quarter.

    A quarter's payment is its median positive amount. ``filings`` holds the latest quarterly
    filings.
    """
    amounts = distributions.where("adjusted_amount > 0").selectExpr(
        "cnpj",
        "trunc(base_date, 'quarter') AS quarter_start",
        "base_date",
        "adjusted_amount",
    )
    amounts = materialize(amounts)
    last_amount = F.expr(
        "max(struct(base_date, adjusted_amount)).adjusted_amount AS last_amount"
    )
    payments = compute_medians(amounts, QUARTER_KEY, "adjusted_amount").join(
        amounts.groupBy(*QUARTER_KEY).agg(last_amount), QUARTER_KEY
    )
    history = payments.join(
        filings.where("cnpj IS NOT NULL"), QUARTER_KEY, "full"
    ).selectExpr(
        *QUARTER_KEY,
        f"{month_number('quarter_start')} AS month",
        "median AS amount",
        "ln(median) AS paid",
        "ln(last_amount) - ln(median) AS late_change",
        "ln(ffo) AS ffo",
        "ln(net_income) AS income",
    )
    window_spec = "PARTITION BY cnpj ORDER BY month"
    prev_quarter = f"OVER ({window_spec} RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING)"
    next_quarter = f"OVER ({window_spec} RANGE BETWEEN 3 FOLLOWING AND 3 FOLLOWING)"
    expanding_window = f"OVER ({window_spec})"

    def build_headroom_expr(metric: str) -> str:
        median_coverage = f"percentile(earlier_{metric} - paid, 0.5) {expanding_window}"
        return _null_if_implausible(f"{metric} - paid - {median_coverage}")

    # Each row is the last observed quarter. To avoid leakage, only the target comes from the next.
    features = history.selectExpr(
        "*",
        f"max(amount) {next_quarter} AS actual_amount",
        *(
            f"max({name}) {prev_quarter} AS earlier_{name}"
            for name in ("paid", "ffo", "income")
        ),
    ).selectExpr(
        "*",
        f"{_null_if_implausible('ffo - earlier_ffo')} AS ffo_change",
        f"{_null_if_implausible('paid - earlier_paid')} AS payment_change",
        f"{_null_if_implausible(f'paid - percentile(paid, 0.5) {expanding_window}')} AS above_usual",
        f"{build_headroom_expr('ffo')} AS ffo_headroom",
        f"{build_headroom_expr('income')} AS income_headroom",
    )
    ffo_missing = "ffo_change IS NULL AND ffo_headroom IS NULL"
    return features.where(
        "amount IS NOT NULL AND actual_amount IS NOT NULL"
    ).selectExpr(
        "cnpj",
        "add_months(quarter_start, 3) AS quarter_start",
        "amount AS previous_amount",
        "actual_amount",
        "coalesce(ffo_change, ffo_headroom, 0) AS ffo_change",
        "coalesce(ffo_headroom, ffo_change, 0) AS ffo_headroom",
        f"if({ffo_missing}, coalesce(income_headroom, 0), 0) AS income_headroom",
        "coalesce(payment_change, 0) AS payment_change",
        f"signum(late_change) * least(abs(late_change), {_MAX_PLAUSIBLE_CHANGE}) AS late_change",
        "nvl2(payment_change, 0, coalesce(signum(paid - earlier_paid), 0)) AS jump",
        f"if({ffo_missing}, coalesce(above_usual, 0), 0) AS above_usual",
        f"if({ffo_missing}, coalesce(payment_change, 0), 0) AS unreported_change",
        f"double({ffo_missing}) AS lacks_ffo",
    )


def forecast_payments(examples: DataFrame, cutoff: date) -> DataFrame:
    """Fit the log change in payment on all examples before ``cutoff``, and predict the rest.

    Uses Huber loss, so amounts in the wrong unit have no more influence than other large residuals.
    """
    train_df, test_df = _train_test_split(
        examples, "ln(actual_amount) - ln(previous_amount)", cutoff
    )
    if _has_distinct_labels(train_df):
        model = LinearRegression(loss="huber", regParam=_RIDGE_PENALTY, tol=1e-4).fit(
            train_df
        )
        scored = model.transform(test_df)
    else:
        scored = test_df.withColumn("prediction", _mean_label(train_df, default=0.0))
    return scored.selectExpr(
        *QUARTER_KEY,
        "previous_amount",
        "actual_amount",
        "previous_amount * exp(prediction) AS predicted_amount",
    )


def predict_cut_probabilities(examples: DataFrame, cutoff: date) -> DataFrame:
    """Train a payment cut classifier on the quarters before ``cutoff``, and score the rest."""
    was_cut = is_cut("actual_amount", "previous_amount")
    train_df, test_df = _train_test_split(examples, f"double({was_cut})", cutoff)
    if _has_distinct_labels(train_df):
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn("risk", _mean_label(train_df, default=0.5))
    return scored.selectExpr(
        *QUARTER_KEY, f"{was_cut} AS was_cut", "risk AS cut_probability"
    )


def distribution_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each fund's median payment one quarter ahead, alongside the actual amount.

    The model is trained on the quarters before ``cutoff`` and predicts the rest.
    """
    return forecast_payments(_load_examples(spark, source_dir), cutoff)


def distribution_cut_risk(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the probability that a fund's median payment falls by over a tenth next quarter.

    The model is trained on the quarters before ``cutoff`` and scores the rest.
    """
    return predict_cut_probabilities(_load_examples(spark, source_dir), cutoff)


def _load_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    models = open_models(spark, source_dir)
    return payment_examples(
        models["adjusted_distributions"], models["quarterly_reports"]
    )


def _null_if_implausible(change: str) -> str:
    return f"if(abs({change}) < {_MAX_PLAUSIBLE_CHANGE}, {change}, NULL)"


def _train_test_split(
    examples: DataFrame, label: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    assembler = VectorAssembler(inputCols=list(SIGNALS), outputCol="features")
    labelled = assembler.transform(materialize(examples)).selectExpr(
        "*", f"{label} AS label"
    )
    is_before_cutoff = f"quarter_start < DATE '{cutoff}'"
    return labelled.where(is_before_cutoff), labelled.where(f"NOT {is_before_cutoff}")


def _has_distinct_labels(train_df: DataFrame) -> bool:
    """Return whether there are at least two distinct labels, the minimum needed to fit a model."""
    return bool(train_df.selectExpr("min(label) < max(label)").first()[0])


def _mean_label(train_df: DataFrame, default: float) -> Column:
    return train_df.selectExpr(f"coalesce(avg(label), {default}D)").scalar()
