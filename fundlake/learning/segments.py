"""Classification of funds into segments by name and other attributes.

The model is a decision list (Yarowsky, ACL 1994): each feature, such as a word in the name, maps to
its most frequent segment, and a fund is classified by its most reliable feature. The list is a
table with one row per feature, so neither the vocabulary nor the segments have to fit in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import literal
from fundlake.operators.joins import salted_join
from fundlake.operators.ranking import first_per_key
from fundlake.plans.warehouse import open_models

# Hold out a deterministic 25% of the labelled funds for evaluation.
_HOLDOUT_CONDITION = "left(md5(cnpj), 1) IN ('0', '1', '2', '3')"

# Smoothing pseudo-count of negative examples, to avoid overconfidence in rarely seen features.
_UNCERTAINTY_PENALTY = 1.5

_WORD_PATTERN = literal(r"[\p{L}\p{M}\p{N}]+")


def extract_features(funds: DataFrame) -> DataFrame:
    """Return one row per fund and feature (``clue``), including an empty fallback feature."""
    words = f"regexp_extract_all(lower(coalesce(fund_name, '')), {_WORD_PATTERN}, 0)"
    features = """concat(
        array('', 'type:' || fund_type, 'administrator:' || administrator, 'manager:' || manager),
        transform(words, word -> 'word:' || word),
        transform(words, word -> 'type:' || fund_type || ' word:' || word))"""
    return funds.selectExpr("*", f"{words} AS words").selectExpr(
        "cnpj",
        "known_segment",
        f"explode(array_distinct(array_compact({features}))) AS clue",
    )


def fit_rules(train_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent segment and its smoothed precision (``reliability``)."""
    return (
        extract_features(train_df)
        .groupBy("clue", "known_segment")
        .count()
        .groupBy("clue")
        .agg(
            F.expr(
                "min_by(known_segment, struct(-count, known_segment)) AS predicted_segment"
            ),
            F.expr(
                f"max(count) / (sum(count) + {_UNCERTAINTY_PENALTY}D) AS reliability"
            ),
        )
    )


def predict_segments(funds: DataFrame) -> DataFrame:
    """Return the predicted and known segment of each held-out or unlabelled fund."""
    labelled = funds.selectExpr(
        "*", "nullif(lower(trim(segment)), '') AS known_segment"
    )
    to_predict = f"known_segment IS NULL OR {_HOLDOUT_CONDITION}"
    rules = fit_rules(labelled.where(f"NOT ({to_predict})"))
    candidates = salted_join(
        extract_features(labelled.where(to_predict)), rules, ["clue"], "cnpj", "left"
    )
    return first_per_key(
        candidates, ["cnpj"], ["reliability DESC NULLS LAST", "predicted_segment"]
    ).select("cnpj", "known_segment", "predicted_segment")


def segment_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing segments, and predict those of a holdout set for evaluation."""
    models = open_models(spark, source_dir)
    models.share("current_funds")
    return predict_segments(models["current_funds"])
