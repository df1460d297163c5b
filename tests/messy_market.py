"""A small synthetic market dataset that exercises data conflicts and dirty input.

Values are sampled from very small pools, so that ties in every sort order, shared tickers,
duplicate splits, leap days and malformed payloads all occur many times.
"""

import json
import random
from datetime import date, datetime, timedelta

from fundlake.sources import fields

_FUNDS = [f"{number:014d}" for number in range(1, 10)]
_TICKERS = [f"{letter * 4}11" for letter in "ABCDEFGHIJKLMN"]

# The first funds have regular quotes and distributions, so the data also contains long time series.
_NUM_CLEAN_FUNDS = 4

_DIRTY_CNPJS = [None, "n/d", "123", "00.000.000/0000-05", "99999999999999"]
_DIRTY_TICKERS = [None, "", "eeee11", "FFFF11 ", "GGGG11\n", "AÇÃO11", "ZZZZ11"]
_DIRTY_NUMBERS = [None, 0, -1, "", "NaN", "1.234,56", "2,5", " 7 ", "1e1", True, [1]]
_DIRTY_DATES = [
    None,
    "",
    "15/01/2024",
    "2024-05",
    "2023-02-29",
    "2024-02-29T23:00:00-03:00",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "[]",
    "timeout",
    '{"ticker": "AAAA11"',
    '{"a": 1, "a": 2}',
]

# Some timestamps fall in the daylight saving time gap of the test session's time zone.
_TIMES = [
    None,
    "yesterday",
    "2023-01-01",
    "2023-06-01T00:00:00Z",
    "2023-06-01T00:00:00.000001Z",
    "2024-03-10 02:10:00",
    "2024-03-10T02:30:00+05:00",
    "2024-03-10T02:50:00",
    "2024-03-10T03:10:00",
]

_DAYS = sorted(
    {date(2023, 1, 2) + timedelta(days=6 * step) for step in range(122)}
    | {
        date(year, 3, 1) - timedelta(days=offset)
        for year in (2023, 2024, 2025)
        for offset in range(3)
    }
)


def generate_messy_market(seed: int) -> dict[str, list]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _MarketGenerator(random.Random(seed))
    records_by_table = {
        "raw_funds": generator.funds(),
        "raw_quotes": generator.quotes(),
        "raw_distributions": generator.distributions(),
        "raw_splits": generator.splits(),
        "raw_ticker_history": generator.ticker_history(),
        "raw_fii_monthly_reports": generator.monthly_reports(500),
        "raw_fiagro_monthly_reports": generator.monthly_reports(100),
        "raw_fii_quarterly_reports": generator.quarterly_reports(),
    }
    return {
        table: generator.deliver(table, records)
        for table, records in records_by_table.items()
    }


class _MarketGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def mostly(self, default, alternatives: list, share: float = 0.12):
        return self.pick(alternatives) if self.chance.random() < share else default

    def day(self) -> str | None:
        day = self.pick(_DAYS) + timedelta(days=self.pick([0, 0, 1]))
        return self.mostly(day.isoformat(), _DIRTY_DATES)

    def number(self, *typical_values):
        return self.mostly(self.pick(typical_values), _DIRTY_NUMBERS)

    def identity(self) -> dict:
        fund_index = self.chance.randrange(len(_FUNDS))
        if fund_index < _NUM_CLEAN_FUNDS:
            return {"cnpj": _FUNDS[fund_index], "ticker": _TICKERS[fund_index]}
        ticker = self.mostly(
            _TICKERS[fund_index], _TICKERS[_NUM_CLEAN_FUNDS:], share=0.5
        )
        return {
            "cnpj": self.mostly(_FUNDS[fund_index], _DIRTY_CNPJS, share=0.25),
            "ticker": self.mostly(ticker, _DIRTY_TICKERS),
        }

    def funds(self) -> list[dict]:
        return [
            {
                **self.identity(),
                "fund_id": self.pick([None, 9, "10"]),
                "fund_name": self.mostly("Galpões 🏠", [None, "galpões", "Ｚ"]),
                "type_text": self.pick([None, "fii", "Fiagro", "FIP"]),
                "administrator": self.mostly("Alfa", [None, "alfa", "Beta"], share=0.4),
                "manager": self.mostly("Gama", [None, ""]),
                "segment": self.mostly("Logística", [None, "", " Papel "], share=0.4),
                "is_active": self.mostly(
                    True, [False, "N", 0, "off", None, "maybe"], share=0.3
                ),
            }
            for _ in range(70)
        ]

    def quotes(self) -> list[dict]:
        clean_quotes = [
            {
                "ticker": ticker,
                "date": day.isoformat(),
                "close_price": self.chance.randint(90, 110),
            }
            for ticker in _TICKERS[:_NUM_CLEAN_FUNDS]
            for day in _DAYS
        ]
        dirty_quotes = [
            {
                "ticker": self.mostly(
                    self.pick(_TICKERS[_NUM_CLEAN_FUNDS:]), _DIRTY_TICKERS
                ),
                "date": self.day(),
                "close_price": self.number(10, 10, 18, 5.5, 100),
            }
            for _ in range(700)
        ]
        return [
            {
                **quote,
                **{
                    f"{name}_price": self.number(9, 10, 120)
                    for name in ("open", "high", "low")
                },
                "financial_volume": self.number(1000, 1000, 2000.5),
                "trade_count": self.number(3, 3, 4),
            }
            for quote in clean_quotes + dirty_quotes + dirty_quotes[:200]
        ]

    def distributions(self) -> list[dict]:
        notices = [
            {
                **self.identity(),
                "doc_id": self.pick([None, "", 7]),
                "trading_code": self.mostly(None, _TICKERS),
                "base_date": self.day(),
                "distribution_type": self.pick([None, "", "Income", "INCOME"]),
            }
            for _ in range(400)
        ]
        return [
            {
                **notice,
                "distribution_id": self.pick([None, 7, 10]),
                "payment_date": self.mostly(
                    self.pick([None, "2025-03-20"]), [self.day()]
                ),
                "amount": self.mostly(
                    self.number(1, 0.9, 0.8), [10, 40, 1000], share=0.06
                ),
                "document_status": self.mostly(self.pick([None, "A"]), ["a", "C"]),
                "is_active": self.mostly(None, ["F", False, "yes"]),
            }
            for notice in notices + notices[:150] * 2
        ]

    def splits(self) -> list[dict]:
        return [
            {
                "split_id": self.pick([None, 1]),
                "cnpj": self.mostly(
                    self.pick(_FUNDS[_NUM_CLEAN_FUNDS - 1 :]), _DIRTY_CNPJS
                ),
                "split_date": self.day(),
                "stated_factor": self.number(None, 0.5, 0.25, 2),
                "new_quantity": self.number(1, 2),
                "old_quantity": self.number(1, 4),
            }
            for _ in range(20)
        ]

    def ticker_history(self) -> list[dict]:
        date_bounds = [
            None,
            None,
            "2023-03-01",
            "2023-07-07",
            "2024-02-28",
            "2024-02-29",
            "2024-09-05",
        ]
        return [
            {
                **self.identity(),
                "valid_from": self.pick(date_bounds),
                "valid_to": self.pick(date_bounds),
            }
            for _ in range(60)
        ]

    def filing(self) -> dict:
        return {
            **self.identity(),
            "report_id": self.pick([None, 9, 10]),
            "period": self.day(),
            "document_status": self.mostly(self.pick([None, "A"]), ["a", "C"]),
            "extraction_error": self.mostly(None, ["", "unreadable"]),
        }

    def monthly_reports(self, count: int) -> list[dict]:
        return [
            {
                **self.filing(),
                "net_worth": self.number(1000, "1000,00", 2000, None),
                "shareholder_count": self.number(10, 20),
                "share_count": self.number(3, 100),
                "stated_book_value": self.number(None, 95.5),
            }
            for _ in range(count)
        ]

    def quarterly_reports(self) -> list[dict]:
        return [
            {
                **self.filing(),
                "net_worth": self.number(None, None, 1500),
                "stated_ffo": self.number(None, 1, 300),
                "stated_net_income": self.number(None, 310),
                "net_result": self.number("320,0000000001", 280),
                **{
                    item: self.number(None, "0.0000000003", -5)
                    for item in fields.ONE_OFF_ITEMS
                },
            }
            for _ in range(300)
        ]

    def deliver(
        self, table: str, records: list[dict]
    ) -> list[tuple[str | None, datetime]]:
        """Serialize records with random key aliases, add malformed and duplicate rows, and shuffle."""
        payloads = [self.spell(table, record) for record in records]
        payloads += _MALFORMED_PAYLOADS + payloads[::10]
        self.chance.shuffle(payloads)
        load_times = [
            datetime(2023, 5, 1),
            datetime(2024, 3, 10, 2, 30, 0, 500),
            datetime(2025, 3, 5),
        ]
        load_times += [datetime(2024, month, 1) for month in (1, 3, 7, 8, 10)]
        return [(payload, self.pick(load_times)) for payload in payloads]

    def spell(self, table: str, record: dict) -> str:
        timestamps = {
            "created_at": self.pick(_TIMES[:3]),
            "updated_at": self.pick(_TIMES if table == "raw_funds" else _TIMES[::3]),
        }
        payload: dict = {}
        for name, value in {**record, **timestamps}.items():
            keys = fields.FIELDS_BY_TABLE[table][name].keys
            entries = [] if value is None else [(self.pick(keys), value)]
            if self.chance.random() < 0.02:
                entries.append((self.pick(keys), None))
            for key, entry_value in entries:
                *parents, leaf = key.split(".")
                node = payload
                for parent in parents:
                    node = node.setdefault(parent, {})
                node[leaf] = entry_value
        return json.dumps(payload, ensure_ascii=self.pick([True, False]))
