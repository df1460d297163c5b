"""Bronze layer: typed, standardised rows. This is the only layer that parses JSON."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import exact_difference, quotient
from fundlake.functions.payload import Field, read_fields
from fundlake.operators.ranking import latest_per_key
from fundlake.sources import fields


@dataclass(frozen=True)
class Feed:
    """Parsing and validation rules for staging one payload type.

    ``derived`` adds or replaces columns, and ``rejects`` maps each reject reason to its SQL
    condition. Staging and the quarantine tables share this definition, so they stay consistent.
    """

    fields: Mapping[str, Field]
    rejects: Mapping[str, str]
    columns: Sequence[str]
    derived: Mapping[str, str] = field(default_factory=dict)
    skipped: Sequence[Field] = ()

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Parse every raw row and add ``reject_reason``: the first failed rule, or null."""
        rules = {"unreadable": "NOT readable", **self.rejects}
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
        )
        return (
            read_fields(raw_df, self.fields, keep=raw_df.columns, skipped=self.skipped)
            .withColumns({name: F.expr(sql) for name, sql in self.derived.items()})
            .selectExpr("*", f"CASE {when_clauses} END AS reject_reason")
        )

    def accepted(self, validated_df: DataFrame, *extra: str) -> DataFrame:
        """Return the rows that passed validation, with the staged and ``extra`` columns."""
        return validated_df.where("reject_reason IS NULL").selectExpr(
            *self.columns, *extra
        )

    def stage(self, raw_df: DataFrame, *extra: str) -> DataFrame:
        """Validate raw rows and return the valid ones, including duplicates and old versions."""
        return self.accepted(self.screen(raw_df), *extra)

    def only(self, *names: str) -> "Feed":
        """Return a feed limited to the given fields, which must cover its reject rules."""
        selected_fields = {name: self.fields[name] for name in names}
        skipped_fields = [
            self.fields[name] for name in self.fields if name not in names
        ]
        return Feed(
            selected_fields,
            self.rejects,
            names,
            skipped=(*self.skipped, *skipped_fields),
        )


_SOURCE_TIMESTAMPS = ("created_at", "updated_at")
_STATUS_OR_ACTIVE = {"document_status": "coalesce(document_status, 'A')"}
_FILING_REJECTS = {
    "document_status": "document_status != 'A'",
    "extraction_error": "extraction_error IS NOT NULL",
    "missing_ticker": "ticker IS NULL",
    "missing_date": "period IS NULL",
}

FUNDS = Feed(
    fields.FUNDS,
    rejects={"missing_cnpj": "cnpj IS NULL", "missing_ticker": "ticker IS NULL"},
    columns=(
        "fund_id",
        "cnpj",
        "ticker",
        "fund_name",
        "if(contains(upper(type_text), 'AGRO'), 'FIAGRO', 'FII') AS fund_type",
        "administrator",
        "manager",
        "segment",
        "is_active",
        *_SOURCE_TIMESTAMPS,
    ),
)

# The daily high-low range must include the open and close prices.
REPAIRED_HIGH = "greatest(high_price, open_price, close_price)"
REPAIRED_LOW = "least(low_price, open_price, close_price)"

QUOTES = Feed(
    fields.QUOTES,
    rejects={"missing_ticker": "ticker IS NULL", "missing_date": "date IS NULL"},
    columns=(
        "ticker",
        "date",
        "open_price",
        f"{REPAIRED_HIGH} AS high_price",
        f"{REPAIRED_LOW} AS low_price",
        "close_price",
        "financial_volume",
        "trade_count",
        *_SOURCE_TIMESTAMPS,
    ),
)

QUOTE_KEY = ("ticker", "date")

# Sort order for deduplicating quotes. It covers every column, so the result is deterministic.
CLOSE_VERSION = (
    "updated_at",
    "created_at",
    "financial_volume",
    "trade_count",
    "close_price",
)
QUOTE_VERSION = (*CLOSE_VERSION, "open_price", "high_price", "low_price")

CLOSES = QUOTES.only(*QUOTE_KEY, *CLOSE_VERSION)

DISTRIBUTIONS = Feed(
    fields.DISTRIBUTIONS,
    derived=_STATUS_OR_ACTIVE,
    rejects={
        "document_status": "document_status != 'A'",
        "inactive": "NOT is_active",
        "missing_ticker": "ticker IS NULL",
        "missing_date": "base_date IS NULL",
        "missing_value": "amount IS NULL",
        "bad_value": "amount < 0",
        "paid_before_base": "payment_date < base_date",
    },
    columns=tuple(fields.DISTRIBUTIONS),
)

_SPLIT_RATIO = quotient("nullif(new_quantity, 0)", "old_quantity")

SPLITS = Feed(
    fields.SPLITS,
    derived={"split_factor": f"coalesce(double(stated_factor), {_SPLIT_RATIO})"},
    rejects={
        "missing_cnpj": "cnpj IS NULL",
        "missing_date": "split_date IS NULL",
        "missing_value": "split_factor IS NULL",
        "bad_value": "split_factor <= 0",
    },
    columns=("split_id", "cnpj", "split_date", "split_factor", *_SOURCE_TIMESTAMPS),
)

TICKER_HISTORY = Feed(
    fields.TICKER_HISTORY,
    rejects={"missing_cnpj": "cnpj IS NULL", "missing_ticker": "ticker IS NULL"},
    columns=tuple(fields.TICKER_HISTORY),
)

_NET_WORTH_PER_SHARE = quotient("net_worth", "share_count")

MONTHLY_REPORTS = Feed(
    fields.MONTHLY_REPORTS,
    derived=_STATUS_OR_ACTIVE,
    rejects=_FILING_REJECTS,
    columns=(
        "report_id",
        "fund_type",
        "cnpj",
        "ticker",
        "trunc(period, 'month') AS month_start",
        "net_worth",
        "shareholder_count",
        "share_count",
        f"coalesce(double(stated_book_value), {_NET_WORTH_PER_SHARE}) AS book_value_per_share",
        *_SOURCE_TIMESTAMPS,
    ),
)

_RECURRING_RESULT = exact_difference(
    "net_result", *(f"coalesce({item}, 0)" for item in fields.ONE_OFF_ITEMS)
)

QUARTERLY_REPORTS = Feed(
    fields.QUARTERLY_REPORTS,
    derived=_STATUS_OR_ACTIVE,
    rejects=_FILING_REJECTS,
    columns=(
        "report_id",
        "cnpj",
        "ticker",
        "trunc(period, 'quarter') AS quarter_start",
        f"coalesce(stated_ffo, {_RECURRING_RESULT}) AS ffo",
        "coalesce(stated_net_income, net_result) AS net_income",
        "net_worth",
        *_SOURCE_TIMESTAMPS,
    ),
)


def deduplicate_quotes(
    quotes: DataFrame, order_by: Sequence[str] = QUOTE_VERSION
) -> DataFrame:
    """Return the latest quote for each ticker and date."""
    # Joins would push this filter down for only some consumers. Applying it here keeps their plans
    # identical, so they reuse one shuffle instead of each parsing the feed.
    valid_quotes = quotes.where("ticker IS NOT NULL AND date IS NOT NULL")
    return latest_per_key(valid_quotes, QUOTE_KEY, order_by)


def stage_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return typed quotes with corrected highs and lows, deduplicated by ticker and date."""
    return deduplicate_quotes(QUOTES.stage(raw_quotes))


def closing_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Stage quotes without open, high and low prices, which saves a quarter of the work."""
    return deduplicate_quotes(CLOSES.stage(raw_quotes), CLOSE_VERSION)


def quoted_days(raw_quotes: DataFrame) -> DataFrame:
    """Return the distinct ticker and date pairs in the staged quotes."""
    return QUOTES.only(*QUOTE_KEY).stage(raw_quotes).distinct()


def stage_monthly_reports(
    raw_fii: DataFrame, raw_fiagro: DataFrame, *extra: str
) -> DataFrame:
    """Union and stage the FII and FIAGRO monthly filings; ``fund_type`` identifies the source."""
    filings = raw_fii.selectExpr("*", "'FII' AS fund_type").unionByName(
        raw_fiagro.selectExpr("*", "'FIAGRO' AS fund_type")
    )
    return MONTHLY_REPORTS.stage(filings, *extra)


def monthly_arrivals(raw_fii: DataFrame, raw_fiagro: DataFrame) -> DataFrame:
    """Return the staged monthly filings with their ``loaded_at`` timestamp."""
    return stage_monthly_reports(raw_fii, raw_fiagro, "loaded_at")
