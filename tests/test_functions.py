from datetime import datetime
from decimal import Decimal
from hashlib import md5

import pytest

from fundlake.functions import dates, numbers, text
from fundlake.models.splits import adjust_for_splits

MAX_DECIMAL = "9999999999999999999999999999.9999999999"


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (numbers.exact_difference("1", *["0.0000000001"] * 8), Decimal("0.9999999992")),
        (
            numbers.exact_difference(MAX_DECIMAL, "0.0000000009"),
            Decimal(MAX_DECIMAL[:-1] + "0"),
        ),
        (numbers.exact_difference("-0.5", "0.25"), Decimal("-0.75")),
        (numbers.exact_difference(MAX_DECIMAL, "-1"), None),
        (numbers.exact_difference("1", "NULL"), None),
        (numbers.to_decimal("'1,256'", precision=4, scale=2), Decimal("1.26")),
        (numbers.quotient("1", "0"), None),
        (numbers.ratio("-1", "4"), -0.25),
        (numbers.ratio("1", "-4"), None),
        (numbers.ratio_if_both_positive("-1", "4"), None),
        (numbers.snap_to_zero("-1e-12"), 0),
        (adjust_for_splits("3", "NULL"), 3),
        (
            text.hash_key("'Ã'", "DATE '2024-04-01'"),
            md5("Ã|2024-04-01".encode()).hexdigest(),
        ),
        (text.hash_key("NULL", "'x'"), None),
        (text.literal("it's a \\ here"), "it's a \\ here"),
        (text.matches_fully("'ABCD\\n'", "[A-Z]+"), False),
        (text.matches_fully("'ab'", "a|b"), False),
        (
            dates.start_of_hour("TIMESTAMP_NTZ '2024-03-10 02:59:59.9'"),
            datetime(2024, 3, 10, 2),
        ),
        (
            dates.seconds_between(
                "TIMESTAMP_NTZ '2024-03-10 03:00:00.1'",
                "TIMESTAMP_NTZ '2024-03-10 01:00:00'",
            ),
            -7201,
        ),
        (dates.in_trailing_months("DATE '2023-02-28'", "DATE '2024-02-29'", 12), False),
        (dates.in_trailing_months("DATE '2024-02-29'", "DATE '2025-02-28'", 12), True),
    ],
    ids=lambda value: str(value)[:24],
)
def test_expression(spark, expression, expected):
    assert spark.sql(f"SELECT {expression}").first()[0] == expected
