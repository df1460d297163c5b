"""The model registry and its dependency graph."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fundlake.models import bronze, distributions, funds, indicators, prices, reports
from fundlake.sources.raw import RAW_TABLES, RawInput
from fundlake.storage.scratch import materialize_all

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Model:
    """A build function and the raw tables or models it depends on, in argument order.

    ``shortcuts`` maps a parent to a cheaper step that provides everything this model needs from it.
    The step is used unless the parent is already available.
    """

    layer: str | None
    build: Callable[..., DataFrame]
    parents: tuple[str, ...]
    shortcuts: Mapping[str, str] = field(default_factory=dict)


_CLOSING_QUOTE_SHORTCUTS = {"stage_quotes": "closing_quotes"}

# The published models, in topological order.
MODELS = {
    "stage_funds": Model(BRONZE, bronze.FUNDS.stage, ("raw_funds",)),
    "stage_quotes": Model(BRONZE, bronze.stage_quotes, ("raw_quotes",)),
    "stage_distributions": Model(
        BRONZE, bronze.DISTRIBUTIONS.stage, ("raw_distributions",)
    ),
    "stage_splits": Model(BRONZE, bronze.SPLITS.stage, ("raw_splits",)),
    "stage_ticker_history": Model(
        BRONZE, bronze.TICKER_HISTORY.stage, ("raw_ticker_history",)
    ),
    "stage_monthly_reports": Model(
        BRONZE,
        bronze.stage_monthly_reports,
        ("raw_fii_monthly_reports", "raw_fiagro_monthly_reports"),
    ),
    "stage_quarterly_reports": Model(
        BRONZE, bronze.QUARTERLY_REPORTS.stage, ("raw_fii_quarterly_reports",)
    ),
    "current_funds": Model(SILVER, funds.current_funds, ("stage_funds",)),
    "distribution_yields": Model(
        SILVER,
        distributions.distribution_yields,
        (
            "current_funds",
            "stage_distributions",
            "stage_splits",
            "stage_quotes",
            "stage_ticker_history",
        ),
        _CLOSING_QUOTE_SHORTCUTS,
    ),
    "monthly_metrics": Model(
        SILVER,
        reports.monthly_metrics,
        (
            "current_funds",
            "stage_monthly_reports",
            "stage_quotes",
            "stage_ticker_history",
        ),
        _CLOSING_QUOTE_SHORTCUTS,
    ),
    "quarterly_ffo": Model(
        SILVER,
        reports.quarterly_ffo,
        ("stage_quarterly_reports", "distribution_yields", "monthly_metrics"),
        {
            "distribution_yields": "adjusted_distributions",
            "monthly_metrics": "monthly_reports",
        },
    ),
    "dim_funds": Model(GOLD, funds.dim_funds, ("current_funds",)),
    "fact_daily_quotes": Model(GOLD, prices.fact_daily_quotes, ("stage_quotes",)),
    "fact_distributions": Model(
        GOLD, distributions.fact_distributions, ("distribution_yields",)
    ),
    "fund_monthly_history": Model(
        GOLD, reports.fund_monthly_history, ("monthly_metrics",)
    ),
    "fund_quarterly_history": Model(
        GOLD, reports.fund_quarterly_history, ("quarterly_ffo",)
    ),
    "fund_indicators": Model(
        GOLD,
        indicators.fund_indicators,
        ("dim_funds", "fact_daily_quotes", "fact_distributions", "monthly_metrics"),
        {
            "fact_daily_quotes": "closing_quotes",
            "fact_distributions": "adjusted_distributions",
            "monthly_metrics": "monthly_reports",
        },
    ),
}

# Models that only add keys to or rename columns of one parent: cheaper to recompute than to store.
PROJECTIONS = (
    "fact_daily_quotes",
    "fact_distributions",
    "fund_monthly_history",
    "fund_quarterly_history",
)

# Intermediate steps that analyses share but the warehouse doesn't publish. They let a job that
# needs amounts or filings, but no prices, avoid reading the quotes.
STEPS = {
    "quoted_days": Model(None, bronze.quoted_days, ("raw_quotes",)),
    "closing_quotes": Model(None, bronze.closing_quotes, ("raw_quotes",)),
    "fund_tickers": Model(
        None, funds.fund_tickers, ("current_funds", "stage_ticker_history")
    ),
    "listings": Model(
        None, funds.current_listings, ("current_funds", "stage_ticker_history")
    ),
    "resolved_distributions": Model(
        None, distributions.resolved_distributions, ("stage_distributions", "listings")
    ),
    "adjusted_distributions": Model(
        None,
        distributions.with_adjusted_amount,
        ("resolved_distributions", "stage_splits"),
    ),
    "monthly_arrivals": Model(
        None, bronze.monthly_arrivals, MODELS["stage_monthly_reports"].parents
    ),
    "monthly_reports": Model(
        None, reports.latest_monthly_reports, ("stage_monthly_reports",)
    ),
    "quarterly_reports": Model(
        None, reports.latest_quarterly_reports, ("stage_quarterly_reports",)
    ),
    "daily_prices": Model(
        None, prices.daily_prices, ("listings", "closing_quotes", "stage_splits")
    ),
}

# Steps that can be replaced by a published model with the same rows and all of their values.
_STEP_SUBSTITUTES = {
    "quoted_days": "stage_quotes",
    "closing_quotes": "stage_quotes",
    "adjusted_distributions": "distribution_yields",
    "monthly_reports": "monthly_metrics",
}


class Models(dict[str, DataFrame]):
    """Raw tables, models and steps by name, each built lazily from its parents on first access.

    An explicitly set entry, such as a stored table, is used instead of building the model.
    """

    def __init__(self, raw: RawInput, /, **overrides: DataFrame):
        super().__init__(overrides)
        self.raw = raw

    def __missing__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            self[name] = self.raw[name]
        elif _STEP_SUBSTITUTES.get(name) in self:
            self[name] = self[_STEP_SUBSTITUTES[name]]
        else:
            model = MODELS.get(name) or STEPS[name]
            inputs = [
                parent if parent in self else model.shortcuts.get(parent, parent)
                for parent in model.parents
            ]
            self[name] = model.build(*(self[source] for source in inputs))
        return self[name]

    def share(self, *names: str) -> None:
        """Materialize models for reuse by several consumers, skipping any already available."""
        missing = [
            name
            for name in names
            if name not in self and _STEP_SUBSTITUTES.get(name) not in self
        ]
        self.update(
            zip(missing, materialize_all([self[name] for name in missing]), strict=True)
        )


def get_layer_models(layer: str) -> list[str]:
    return [name for name, model in MODELS.items() if model.layer == layer]


def ancestors(name: str) -> set[str]:
    """Return the models that ``name`` depends on, directly or transitively."""
    parents = {parent for parent in MODELS[name].parents if parent in MODELS}
    return parents.union(*map(ancestors, parents))


def get_raw_sources(name: str) -> set[str]:
    """Return the raw tables that ``name`` depends on, directly or transitively."""
    parents = {
        parent for model in (name, *ancestors(name)) for parent in MODELS[model].parents
    }
    return parents - MODELS.keys()


def get_descendants(name: str) -> set[str]:
    """Return the models that depend on ``name``, directly or transitively."""
    return {model for model in MODELS if name in ancestors(model)}


def select(
    names: Iterable[str], upstream: bool = False, downstream: bool = False
) -> list[str]:
    """Return the named models in topological order, optionally with ancestors or descendants."""
    selected = set()
    for name in names:
        if name not in MODELS:
            raise ValueError(f"unknown model {name!r}; choose from {', '.join(MODELS)}")
        selected.add(name)
        if upstream:
            selected |= ancestors(name)
        if downstream:
            selected |= get_descendants(name)
    return [name for name in MODELS if name in selected]
