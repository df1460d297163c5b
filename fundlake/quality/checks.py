"""Declarative data quality checks for any DataFrame. Nulls fail only ``not_null``."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fundlake.functions.text import literal, matches_fully
from fundlake.operators.frames import union_all
from fundlake.operators.repeats import find_duplicate_candidates


@dataclass(frozen=True)
class Check:
    """A validation rule on one or more columns, applied to the rows matching ``scope``.

    ``violation`` is a SQL predicate that is true for failing rows. It is None for uniqueness
    checks, which cannot be evaluated on a single row.
    """

    name: str
    columns: tuple[str, ...]
    violation: str | None = None
    scope: str = "true"
    by_hash: bool = False

    @property
    def subject(self) -> str:
        return ",".join(self.columns)

    @property
    def fails(self) -> str:
        return f"({self.scope}) AND ({self.violation})"

    @property
    def labels(self) -> tuple[str, str]:
        return (
            f"{literal(self.name)} AS check_name",
            f"{literal(self.subject)} AS subject",
        )

    def where(self, condition: str) -> "Check":
        """Return a copy of this check restricted to the rows matching a SQL condition."""
        return replace(self, scope=f"({self.scope}) AND ({condition})")


def not_null(column: str) -> Check:
    return Check("not_null", (column,), f"{column} IS NULL")


def unique(*columns: str, by_hash: bool = False) -> Check:
    """Require unique keys. Nulls are ignored in single-column keys and equal in composite keys.

    ``by_hash`` gives the same result with a much smaller shuffle when there are many long keys.
    """
    check = Check("unique", columns, by_hash=by_hash)
    return check.where(f"{columns[0]} IS NOT NULL") if len(columns) == 1 else check


def accepted(column: str, *values: str) -> Check:
    return Check(
        "accepted", (column,), f"{column} NOT IN ({', '.join(map(literal, values))})"
    )


def matches_pattern(column: str, regex: str) -> Check:
    """Require the entire value to match ``regex``."""
    return Check("pattern", (column,), f"NOT {matches_fully(column, regex)}")


def length(column: str, expected_length: int) -> Check:
    return Check("length", (column,), f"length({column}) != {expected_length}")


def non_negative(column: str) -> Check:
    return Check("non_negative", (column,), f"{column} < 0")


def in_range(
    column: str, low: float, high: float | None = None, strictly: bool = False
) -> Check:
    """Require values between ``low`` and an optional ``high``, inclusive unless ``strictly``."""
    below_op, above_op = ("<=", ">=") if strictly else ("<", ">")
    upper_violation = "false" if high is None else f"{column} {above_op} {high}"
    return Check("range", (column,), f"{column} {below_op} {low} OR {upper_violation}")


def ordered(greater: str, lesser: str, strictly: bool = False) -> Check:
    """Require ``greater >= lesser``, or ``greater > lesser`` if ``strictly`` is set."""
    return Check(
        "ordered", (greater, lesser), f"{greater} {'<=' if strictly else '<'} {lesser}"
    )


def get_failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the failing rows or, for a uniqueness check, the duplicate keys with their ``count``."""
    if check.violation:
        return df.where(check.fails)
    keys_df = df.where(check.scope).select(*check.columns)
    candidates_df = find_duplicate_candidates(keys_df) if check.by_hash else keys_df
    return candidates_df.groupBy(*check.columns).count().where("count > 1")


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``subject`` and ``failures``.

    All row-level checks share one scan. Only uniqueness checks need a shuffle, on their key columns.
    """
    result_dfs = [
        get_failing_rows(df, check).selectExpr(*check.labels, "count(*) AS failures")
        for check in checks
        if not check.violation
    ]
    count_exprs = [
        f"struct({', '.join(check.labels)}, count_if({check.fails}) AS failures)"
        for check in checks
        if check.violation
    ]
    if count_exprs:
        totals_df = df.selectExpr(f"array({', '.join(count_exprs)}) AS results")
        result_dfs.append(totals_df.selectExpr("inline_outer(results)"))
    return union_all(result_dfs)


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_checks``: the name and subject of each row-level check that the row fails."""
    failure_exprs = ", ".join(
        f"CASE WHEN {check.fails} THEN struct({', '.join(check.labels)}) END"
        for check in checks
        if check.violation
    )
    array_expr = f"cast(array({failure_exprs}) AS array<struct<check_name: string, subject: string>>)"
    return df.selectExpr("*", f"array_compact({array_expr}) AS failed_checks")


def get_failure_records(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failure's ``check_name``, ``subject``, and row or duplicate key as JSON."""
    _, invalid_df = split_by_checks(df, checks)
    to_json_expr = (
        "to_json(struct({}), map('ignoreNullFields', 'false')) AS record".format
    )
    record_expr = to_json_expr(", ".join(df.columns))
    duplicate_dfs = (
        get_failing_rows(df, check).selectExpr(*check.labels, to_json_expr("*"))
        for check in checks
        if not check.violation
    )
    return union_all(
        [invalid_df.selectExpr("inline(failed_checks)", record_expr), *duplicate_dfs]
    )


def fails_any(checks: Sequence[Check]) -> str:
    """Build a SQL predicate, never null, that is true for rows failing any row-level check."""
    violations = ["false", *(f"({check.fails})" for check in checks if check.violation)]
    return f"({' OR '.join(violations)}) IS TRUE"


def split_by_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Apply row-level checks and return valid rows and invalid rows with their ``failed_checks``."""
    is_invalid = fails_any(checks)
    return df.where(f"NOT ({is_invalid})"), with_failed_checks(
        df.where(is_invalid), checks
    )
