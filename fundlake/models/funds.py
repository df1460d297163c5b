"""Fund dimension and fund-to-ticker mappings.

The registry number, ``cnpj``, identifies a fund. Its ticker can change, be reassigned to another
fund or be claimed by two funds at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import adaptive_join
from fundlake.operators.ranking import first_per_key, desc_nulls_last

_NEWEST_FIRST = desc_nulls_last("updated_at", "created_at")

# Sort order for deduplicating master records. Covering every column makes it deterministic.
RECORD_ORDER = (
    *_NEWEST_FIRST,
    "ticker",
    *desc_nulls_last(
        "fund_id", "fund_name", "fund_type", "administrator", "manager", "segment"
    ),
)

CURRENT_TICKER = 1
FORMER_TICKER = 2


def current_funds(records: DataFrame) -> DataFrame:
    """Return each fund's latest active master record, even if a newer inactive one exists."""
    return first_per_key(records.where("is_active"), ["cnpj"], RECORD_ORDER)


def dim_funds(funds: DataFrame) -> DataFrame:
    """Build the fund dimension, keeping the most recently updated current fund per ticker."""
    return first_per_key(funds.drop("fund_id"), ["ticker"], (*_NEWEST_FIRST, "cnpj"))


def fund_tickers(funds: DataFrame, ticker_history: DataFrame) -> DataFrame:
    """Return each fund's current and former tickers; the current one has the lower priority value.

    Validity dates are ignored, so a former ticker applies to all dates.
    """
    current = funds.selectExpr("cnpj", "ticker", f"{CURRENT_TICKER} AS ticker_priority")
    former = ticker_history.selectExpr(
        "cnpj", "ticker", f"{FORMER_TICKER} AS ticker_priority"
    )
    return (
        current.unionByName(former)
        .groupBy("cnpj", "ticker")
        .agg(F.expr("min(ticker_priority) AS ticker_priority"))
    )


def current_listings(funds: DataFrame, ticker_history: DataFrame) -> DataFrame:
    """Return ``fund_tickers`` for current funds only, with each fund's current ticker and type."""
    fund_lookup = funds.selectExpr("cnpj", "ticker AS current_ticker", "fund_type")
    return adaptive_join(fund_tickers(funds, ticker_history), fund_lookup, ["cnpj"])
