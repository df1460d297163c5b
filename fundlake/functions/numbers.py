"""Lenient numeric parsing and arithmetic that avoids exceptions and loss of decimal scale."""

from fundlake.functions.text import literal

PRECISION = 38
SCALE = 10
DECIMAL = f"decimal({PRECISION},{SCALE})"

# Differences between doubles below this threshold are treated as floating-point error.
TOLERANCE = 1e-9

_MANTISSA = r"^ *+[+-]?(?:\d++[.,]?\d*+|[.,]\d++)"
_PLAIN_NUMERAL = literal(rf"{_MANTISSA} *\z")
_WITH_EXPONENT = literal(rf"{_MANTISSA}[eE]([+-]?\d++) *\z")
_WITH_SHORT_EXPONENT = literal(rf"{_MANTISSA}[eE][+-]?(?=\d)0*+\d{{0,9}} *\z")
_ZERO_WITH_EXPONENT = literal(r"^ *+[+-]?(?:0++[.,]?0*+|[.,]0++)[eE][+-]?\d++ *\z")


def to_decimal(value: str, precision: int = PRECISION, scale: int = SCALE) -> str:
    """Parse a string with a decimal point or comma, rounding half up; null if it is not numeric.

    A comma is always the decimal separator: ``1,234`` is 1.234 and ``1.234,56`` is null. Overflow
    returns null and underflow returns 0.
    """
    exponent = f"try_cast(regexp_extract({value}, {_WITH_EXPONENT}) AS double)"
    # The cast would also return 0 on underflow, but would stall a task on 1e-999999999.
    underflows = f"{exponent} < -{precision} - length({value})"
    numeral = f"""CASE WHEN {value} RLIKE {_PLAIN_NUMERAL} THEN {value}
                       WHEN {value} RLIKE {_ZERO_WITH_EXPONENT} OR {underflows} THEN '0'
                       WHEN {value} RLIKE {_WITH_SHORT_EXPONENT} THEN {value} END"""
    return numeral_to_decimal(numeral, precision, scale)


def numeral_to_decimal(
    numeral: str, precision: int = PRECISION, scale: int = SCALE
) -> str:
    """Cast like ``to_decimal``, assuming a valid numeric string with no extreme exponent."""
    return f"try_cast(replace({numeral}, ',', '.') AS decimal({precision},{scale}))"


def quotient(numerator: str, denominator: str) -> str:
    """Divide as doubles; null on division by zero. Wide decimals would keep a scale of only 6."""
    return f"try_divide(double({numerator}), double({denominator}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN {quotient(numerator, denominator)} END"


def ratio_if_both_positive(numerator: str, denominator: str) -> str:
    """Divide, returning null unless both operands are positive."""
    return f"CASE WHEN {numerator} > 0 THEN {ratio(numerator, denominator)} END"


def snap_to_zero(value: str) -> str:
    """Replace a double with exactly 0 if its absolute value is below ``TOLERANCE``."""
    return f"if(abs({value}) < {TOLERANCE}, 0D, {value})"


def exact_difference(minuend: str, *subtrahends: str) -> str:
    """Subtract ``DECIMAL`` values without rounding; null on overflow.

    At maximum precision Spark reduces the scale by one per subtraction, so the values are
    subtracted as unscaled integers.
    """
    difference = _to_unscaled_value(minuend)
    for subtrahend in subtrahends:
        difference = f"try_subtract({difference}, {_to_unscaled_value(subtrahend)})"
    return f"try_cast(concat(cast({difference} AS string), 'e-{SCALE}') AS {DECIMAL})"


def _to_unscaled_value(value: str) -> str:
    decimal_string = f"try_cast(cast({value} AS {DECIMAL}) AS string)"
    return f"cast(replace({decimal_string}, '.', '') AS decimal({PRECISION},0))"
