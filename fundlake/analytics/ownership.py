"""Ticker ownership history, ownership conflicts and groups of funds linked by shared tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import matches_fully
from fundlake.operators.components import find_component_roots
from fundlake.operators.joins import adaptive_join, as_of_join, tiled_join
from fundlake.operators.periods import (
    OPEN_END,
    OPEN_START,
    explode_day_blocks,
    to_day_number,
    from_day_number,
    merge_periods,
    explode_period_blocks,
)
from fundlake.plans.warehouse import open_models
from fundlake.quality.declared import IDENTIFIER_FORMATS
from fundlake.storage.scratch import materialize


def get_ticker_claims(ticker_history: DataFrame) -> DataFrame:
    """Return the distinct periods in which a fund claims a ticker, dropping inverted ranges."""
    return (
        ticker_history.selectExpr(
            "ticker",
            "cnpj",
            f"coalesce({to_day_number('valid_from')}, {OPEN_START}) AS first_day",
            f"coalesce({to_day_number('valid_to')}, {OPEN_END}) AS last_day",
        )
        .where("cnpj != '' AND first_day <= last_day")
        .distinct()
    )


def find_overlapping_claims(claims: DataFrame) -> DataFrame:
    """Find periods in which a fund (``cnpj``) and an earlier ``holder`` claim the same ticker.

    Two periods overlap if and only if one starts within the other, and the join matches only those
    pairs. Cost therefore scales with the number of conflicts, not quadratically in funds per ticker.
    """
    claims = materialize(claims.where("ticker != ''"))
    shared_tickers = (
        claims.groupBy("ticker")
        .agg(F.expr("min(cnpj) < max(cnpj) AS shared"))
        .where("shared")
    )
    candidate_claims = adaptive_join(claims, shared_tickers, ["ticker"], "semi")
    merged_claims = materialize(merge_periods(candidate_claims, ["ticker", "cnpj"]))
    holder_blocks = explode_period_blocks(merged_claims).selectExpr(
        "ticker",
        "block",
        "cnpj AS holder",
        "first_day AS held_from",
        "last_day AS held_until",
    )
    # Periods with the same start match in both directions, so deduplicate the pair by cnpj order.
    return tiled_join(
        explode_day_blocks(merged_claims, "first_day"),
        holder_blocks,
        ["ticker", "block"],
    ).where("first_day > held_from OR cnpj > holder")


def find_ticker_conflicts(claims: DataFrame) -> DataFrame:
    """Find fund pairs with overlapping ticker claims, with the first and last day of overlap."""
    overlaps = find_overlapping_claims(claims)
    pair_cols = F.expr("least(cnpj, holder) AS cnpj_a"), F.expr(
        "greatest(cnpj, holder) AS cnpj_b"
    )
    return overlaps.groupBy("ticker", *pair_cols).agg(
        F.expr(f"{from_day_number('min(first_day)')} AS overlap_from"),
        F.expr(f"{from_day_number('max(least(last_day, held_until))')} AS overlap_to"),
    )


def build_ownership_timeline(claims: DataFrame) -> DataFrame:
    """Return each ticker's owner and claimant count, effective from each ``day`` its claims change.

    The claim with the latest start takes precedence, with ties broken by the lowest cnpj. Claims are
    pre-aggregated per calendar block before the join, so it scales to any number of claims per ticker.
    """
    # A fund's own overlapping claims are counted once, but each is ranked by its own start date.
    merged_claims = merge_periods(claims, ["ticker", "cnpj"]).selectExpr(
        "*", "1 AS claimants"
    )
    prioritized_claims = claims.selectExpr(
        "*", "struct(-first_day AS age, cnpj) AS claim"
    )
    blocks = (
        explode_period_blocks(
            merged_claims.unionByName(prioritized_claims, allowMissingColumns=True)
        )
        .groupBy("ticker", "block")
        .agg(F.expr("count(claimants) AS claimants"), F.expr("min(claim) AS claim"))
    )
    change_days = claims.selectExpr(
        "ticker", "explode(array(first_day, last_day + 1)) AS day"
    )
    return (
        explode_day_blocks(change_days.distinct(), "day")
        .join(blocks, ["ticker", "block"], "left")
        .groupBy("ticker", "day")
        .agg(F.expr("min(claim).cnpj AS cnpj"), F.expr("sum(claimants) AS claimants"))
    )


def assign_quotes_to_funds(quotes: DataFrame, claims: DataFrame) -> DataFrame:
    """Join each quote to its ticker's owner and claimant count as of the quote date."""
    quotes_with_day = quotes.selectExpr(
        "ticker", "date", "close_price", f"{to_day_number('date')} AS day"
    )
    return as_of_join(
        quotes_with_day, build_ownership_timeline(claims), ["ticker"], "day"
    ).selectExpr(
        "ticker", "date", "close_price", "cnpj", "zeroifnull(claimants) AS claimants"
    )


def find_identity_groups(
    fund_records: DataFrame, ticker_history: DataFrame
) -> DataFrame:
    """Assign each fund to its connected component in the graph of shared tickers.

    Funds that share a ticker are linked to the one with the lowest cnpj rather than pairwise. Rows
    with malformed identifiers are ignored.
    """
    has_valid_ids = " AND ".join(
        matches_fully(name, regex) for name, regex in IDENTIFIER_FORMATS.items()
    )
    fund_tickers = (
        fund_records.select("cnpj", "ticker")
        .unionByName(ticker_history.select("cnpj", "ticker"))
        .where(has_valid_ids)
        .distinct()
    )
    min_cnpj_by_ticker = fund_tickers.groupBy("ticker").agg(
        F.expr("min(cnpj) AS other")
    )
    edges = materialize(
        adaptive_join(fund_tickers, min_cnpj_by_ticker, ["ticker"]).selectExpr(
            "cnpj AS node", "other"
        )
    )
    # Count tickers via self-loops: each ticker has exactly one, on its lowest cnpj.
    members = (
        edges.groupBy("node")
        .agg(F.expr("count_if(node = other) AS tickers"))
        .join(find_component_roots(edges), "node", "left")
        .selectExpr("node AS cnpj", "coalesce(root, node) AS group_id", "tickers")
    )
    group_sizes = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_funds"), F.expr("sum(tickers) AS group_tickers")
    )
    return adaptive_join(members.drop("tickers"), group_sizes, ["group_id"])


def ticker_ownership_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report periods in which the ticker history maps one ticker to two funds.

    Quotes in those periods cannot be assigned to a fund unambiguously.
    """
    return find_ticker_conflicts(
        get_ticker_claims(open_models(spark, source_dir)["stage_ticker_history"])
    )


def quote_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each quote with the fund that owned its ticker on that date."""
    models = open_models(spark, source_dir)
    return assign_quotes_to_funds(
        models["closing_quotes"], get_ticker_claims(models["stage_ticker_history"])
    )


def fund_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group funds connected by shared tickers, since their price series may be conflated."""
    models = open_models(spark, source_dir)
    return find_identity_groups(models["stage_funds"], models["stage_ticker_history"])
