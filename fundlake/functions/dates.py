"""Date and time arithmetic that does not depend on the session time zone."""


def month_number(date: str) -> str:
    """Return a month index that increases by one with each calendar month."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def start_of_day(date: str) -> str:
    """Return midnight at the start of ``date`` as a ``timestamp_ntz``."""
    return f"cast({date} AS timestamp_ntz)"


def start_of_hour(timestamp: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would use the session time zone."""
    return f"({start_of_day(f'date({timestamp})')} + make_dt_interval(0, hour({timestamp})))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds between two ``timestamp_ntz`` values, rounded down."""
    return f"bigint(floor(cast({end} - {start} AS decimal(20,6))))"


def in_trailing_months(date: str, end_date: str, months: int) -> str:
    """Check whether ``date`` is in ``(end_date - months, end_date]``, using calendar months."""
    return f"({date} > add_months({end_date}, {-months}) AND {date} <= {end_date})"
