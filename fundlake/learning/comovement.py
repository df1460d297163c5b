"""Correlation and principal component analysis of funds' monthly returns."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.analytics.returns import compute_total_returns
from fundlake.functions.numbers import TOLERANCE
from fundlake.operators.moments import dot_product, mean_and_covariance
from fundlake.operators.neighbours import find_nearest_neighbours
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

DEFAULT_YEAR = 2024
NUM_PEERS = 5
NUM_COMPONENTS = 3

_MONTHLY_GROWTH_EXPRS = [f"growth[{month}]" for month in range(12)]


def build_return_profiles(returns: DataFrame, year: int) -> DataFrame:
    """Build a chronological ``growth`` array for each fund with 12 regular months in ``year``."""
    return (
        returns.where(f"is_regular AND year(month_start) = {year}")
        .groupBy("cnpj")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month_start, total_growth))) AS months"
            )
        )
        .where(f"size(months) = {len(_MONTHLY_GROWTH_EXPRS)}")
        .selectExpr("cnpj", "months.total_growth AS growth")
    )


def find_correlated_peers(profiles: DataFrame, n_peers: int = NUM_PEERS) -> DataFrame:
    """Return each fund's approximate nearest neighbours, with their exact correlation.

    The dot product of two centred, L2-normalised profiles is their Pearson correlation.
    """
    mean = "aggregate(growth, 0D, (total, month) -> total + month) / size(growth)"
    norm = "sqrt(aggregate(centred, 0D, (total, month) -> total + month * month))"
    unit_vectors = (
        profiles.selectExpr("*", f"{mean} AS mean")
        .selectExpr("cnpj", "transform(growth, month -> month - mean) AS centred")
        .selectExpr("*", f"{norm} AS length")
        .where(f"length / sqrt(size(centred) - 1) > {TOLERANCE}")
        .selectExpr(
            "cnpj AS id", "transform(centred, month -> month / length) AS vector"
        )
    )
    return find_nearest_neighbours(unit_vectors, n_peers).selectExpr(
        "id AS cnpj", "place", "neighbour AS peer_cnpj", "similarity AS correlation"
    )


def compute_pca_scores(
    profiles: DataFrame, n_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Return each fund's scores on the leading principal components of the profiles.

    Spark aggregates the covariance; only that 12 by 12 matrix is decomposed on the driver.
    """
    profiles = materialize(profiles)
    mean, covariance = mean_and_covariance(profiles, _MONTHLY_GROWTH_EXPRS)
    eigvals, eigvecs = np.linalg.eigh(covariance)
    has_variance = eigvals.sum() > TOLERANCE**2
    centred = [
        f"({expr} - {value}D)"
        for expr, value in zip(_MONTHLY_GROWTH_EXPRS, mean, strict=True)
    ]
    components = []
    for rank in range(1, n_components + 1):
        loadings = eigvecs[:, -rank]
        # A component's sign is arbitrary; make its largest loading positive so runs are comparable.
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        explained_variance_ratio = (
            eigvals[-rank] / eigvals.sum() if has_variance else 0.0
        )
        components.append(
            f"struct({rank} AS component, {dot_product(centred, loadings)} AS score, "
            f"{explained_variance_ratio}D AS variance_share)"
        )
    return profiles.selectExpr("cnpj", f"inline(array({', '.join(components)}))").where(
        f"variance_share >= {TOLERANCE}"
    )


def approx_similar_funds(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find five similar funds for each fund, by the correlation of a year's monthly returns."""
    return find_correlated_peers(
        build_return_profiles(
            compute_total_returns(open_models(spark, source_dir)), year
        )
    )


def return_factors(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Score each fund on the top three principal components of a year's monthly returns."""
    returns = compute_total_returns(open_models(spark, source_dir))
    return compute_pca_scores(build_return_profiles(returns, year))
