"""A few synthetic funds with hand-calculated expected results. All rows pass the quality checks."""

ALPHA, BETA, CLOSED, UNKNOWN = (f"{number:014d}" for number in (1, 2, 3, 9))


def make_fund(cnpj, ticker, updated_at=None, **extra_fields):
    return {"cnpj": cnpj, "ticker": ticker, "updated_at": updated_at, **extra_fields}


def make_quote(ticker, trade_date, close, **extra_fields):
    return {"ticker": ticker, "date": trade_date, "close": close, **extra_fields}


def make_notice(
    notice_id, record_date, amount, ticker="AAAA11", cnpj=ALPHA, **extra_fields
):
    fund_keys = {"cnpj": cnpj, "ticker": ticker}
    return {
        "doc_id": notice_id,
        **fund_keys,
        "data_base": record_date,
        "valor": amount,
        **extra_fields,
    }


def filing(period, cnpj=ALPHA, **metrics):
    return {"cnpj": cnpj, "ticker": "AAAA11", "competencia": period, **metrics}


SMALL_MARKET = {
    "raw_funds": [
        make_fund(ALPHA, "AAAA11", "2024-01-02"),
        make_fund(ALPHA, "OLDA11", "2023-01-01"),
        make_fund(BETA, "BBBB11"),
        make_fund(BETA, "BBBC11", "2022-01-01", tipo_fundo="Fiagro-FII"),
        make_fund(CLOSED, "CCCC11", "2024-01-01", is_active=False),
    ],
    "raw_ticker_history": [make_fund(ALPHA, "OLDA11")],
    "raw_quotes": [
        make_quote("AAAA11", "2024-03-10", 100),
        make_quote("OLDA11", "2024-03-14", 50),
        make_quote("AAAA11", "2024-04-10", None),
        make_quote("aaaa11", "2024-06-28", "110,0"),
    ],
    "raw_splits": [
        {"cnpj": ALPHA, "split_date": "2024-04-01", "factor": 0.5},
        {
            "cnpj": ALPHA,
            "split_date": "2024-05-01",
            "new_quantity": 1,
            "old_quantity": 5,
        },
    ],
    "raw_distributions": [
        make_notice("fresher old ticker", "2024-03-15", 2, updated_at="2024-03-16"),
        make_notice("fresher old ticker", "2024-03-15", 9, updated_at="2024-03-15"),
        make_notice("on the split day", "2024-04-01", 1, ticker="OLDA11"),
        make_notice("foreign ticker", "2024-04-02", 1, ticker="ZZZZ11"),
        make_notice("before any quote", "2024-03-05", 1),
        make_notice("above the price", "2024-05-02", 150),
        make_notice("a year before", "2023-06-28", 1),
        make_notice("unknown fund", "2024-03-15", 1, cnpj=UNKNOWN),
    ],
    "raw_fii_monthly_reports": [
        filing("2024-03-31", pl=1000, numero_cotas=10),
        filing("2024-04-01", vp_cota=100),
        filing("2024-06-15", vp_cota=55),
    ],
    "raw_fii_quarterly_reports": [
        filing("2024-03-31", ffo=10),
        filing("2024-04-01", ffo=-5, pl=900),
        filing("2024-08-01", ffo=4),
    ],
}
