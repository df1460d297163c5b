"""Test payload parsing for each field type. The malformed payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fundlake.functions import payload
from tests.support import make_raw_frame, collect_rows


def read(spark, field, cases, column="value"):
    parsed_df = payload.read_fields(
        make_raw_frame(spark, *cases), {"value": field}, keep=["payload"]
    )
    return {row["payload"]: row[column] for row in collect_rows(parsed_df)}


def test_valid_payload_is_single_json_object_without_duplicate_keys(spark):
    valid_payloads = [
        "{}",
        ' \n{"a": 1}\t',
        '{"a": 1, "A": 2}',
        '{"a": {"x": 1}, "b": {"x": 1}}',
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1} trailing',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]',
        '{"a": 1},{"end_of_payload":true}] junk',
        '{"a": 1, "a": 2}',
        '{"a": 1, "b": [{"x": 1, "x": 2}]}',
    ]
    expected = {
        **dict.fromkeys(valid_payloads, True),
        **dict.fromkeys(invalid_payloads, False),
    }
    assert read(spark, payload.text("a"), expected, "readable") == expected
    assert set(read(spark, payload.text("a"), invalid_payloads).values()) == {None}


def test_text_skips_json_null_but_not_an_empty_string(spark):
    cases = {
        '{"a": null, "b": "7,5"}': "7,5",
        '{"b": "second", "a": ""}': "",
        '{"a": " A\\u00e7\\u00e3o 🏠 "}': " Ação 🏠 ",
        '{"a": 15346559000177}': "15346559000177",
        '{"a": [1, {"x": true}]}': '[1,{"x":true}]',
        '{"A": "other case"}': None,
    }
    assert read(spark, payload.text("a", "b"), cases) == cases


def test_identifiers_are_standardised_but_not_trimmed(spark):
    ticker_cases = {'{"a": " abcd11"}': " ABCD11"}
    cnpj_cases = {
        '{"a": "12.345.678/0001-90"}': "12345678000190",
        '{"a": "n/d"}': "",
        "{}": None,
    }
    assert read(spark, payload.upper_text("a"), ticker_cases) == ticker_cases
    assert read(spark, payload.digits("a"), cnpj_cases) == cnpj_cases


def test_number_uses_first_present_key(spark):
    cases = {
        '{"data": {"b": "1,25"}}': Decimal("1.25"),
        '{"a": null, "data": {"b": 3}}': None,
        '{"a": "n/d", "data": {"b": 3}}': None,
        '{"data": "flat"}': None,
        '{"data.b": 3}': None,
    }
    assert read(spark, payload.number("a", "data.b"), cases) == cases


def test_numeric_literal_parsing(spark):
    literals = {
        '"1,234"': Decimal("1.234"),
        '" -.5 "': Decimal("-0.5"),
        '"+2E3"': Decimal(2000),
        "1.246e+04": Decimal(12460),
        "0.12345678905": Decimal("0.1234567891"),
        "1234567890123456789012345678.0123456789": Decimal(
            "1234567890123456789012345678.0123456789"
        ),
        '"1e-40"': Decimal(0),
        "1e28": None,
        '"1e-10000"': Decimal(0),
        '"1e-999999999"': Decimal(0),
        f"1e-{'9' * 400}": Decimal(0),
        '"0,0e99999"': Decimal(0),
        '"1e99999"': None,
        f'"0.{"0" * 12_000}5e12001"': Decimal(5),
        "1.2345678901234567891e9": Decimal("1234567890.1234567891"),
        f"-1234567890.1234567891{'1' * 30} ": Decimal("-1234567890.1234567891"),
        '2e0, "b": "\\":1e1,", "c": [{"d": -1E+2}]': Decimal(2),
        "01e2": None,
        '"e5"': None,
        '"1e"': None,
        '"1.234,56"': None,
        '"NaN"': None,
        '"١٢"': None,
        '""': None,
        "true": None,
        "[1]": None,
    }
    cases = {f'{{"a": {literal}}}': value for literal, value in literals.items()}
    assert read(spark, payload.number("a"), cases) == cases


def test_first_number_skips_non_numeric_values(spark):
    cases = {'{"a": null, "b": 3}': 3, '{"a": "x", "b": 3}': 3, '{"a": 0, "b": 3}': 0}
    assert read(spark, payload.first_number("a", "b"), cases) == cases


def test_number_outcomes(spark):
    cases = {
        "{}": "absent",
        '{"a": null}': "json_null",
        '{"a": ""}': "invalid",
        '{"a": 0}': "parsed",
    }
    assert read(spark, payload.number_outcome("a"), cases) == cases


def test_date_skips_invalid_iso_dates(spark):
    invalid_dates = [
        "15/01/2024",
        "2024-05",
        "2024-02-30",
        "2024-5-1",
        " 2024-05-01",
        "2024-05-01Z",
    ]
    invalid_dates += ["2024-05-01\\n", "0000-01-01", ""]
    cases = {
        f'{{"a": "{text}", "b": "2020-01-01"}}': date(2020, 1, 1)
        for text in invalid_dates
    }
    cases['{"a": "2024-02-29T23:30:00-03:00"}'] = date(2024, 2, 29)
    cases['{"a": "2024-05-01 whenever"}'] = date(2024, 5, 1)
    assert read(spark, payload.date("a", "b"), cases) == cases


def test_time_drops_timezone_and_does_not_fall_back_on_invalid_value(spark):
    cases = {
        '{"a": "2024-03-10T02:30:00-03:00"}': datetime(2024, 3, 10, 2, 30),
        '{"a": "2024-05-01 10:00:00.1234567Z"}': datetime(2024, 5, 1, 10, 0, 0, 123456),
        '{"a": "2024-05-01T10:15+0530"}': datetime(2024, 5, 1, 10, 15),
        '{"a": null, "b": "2024-05-01"}': datetime(2024, 5, 1),
        '{"a": "yesterday", "b": "2024-05-01"}': None,
        '{"a": "2024-05"}': None,
        '{"a": "2024-05-01T25:00:00"}': None,
    }
    assert read(spark, payload.time("a", "b"), cases) == cases


def test_flag_is_true_unless_explicitly_false(spark):
    false_values = ["false", "0", '"F"', '"No"', '"n"', '"OFF"']
    true_values = ["true", "null", '"sim"', '""', '" no"']
    cases = {
        f'{{"a": {value}}}': value in true_values
        for value in false_values + true_values
    }
    assert read(spark, payload.flag("a"), cases) == cases


def test_reading_key_as_both_text_and_number_raises(spark):
    with pytest.raises(ValueError, match="two incompatible ways"):
        payload.read_fields(
            make_raw_frame(spark), {"x": payload.text("a"), "y": payload.number("a")}
        )


def test_fast_path_matches_json_parser(spark):
    values = [
        "1",
        "-0",
        "01",
        "1.50",
        "1.",
        "1e2",
        "9" * 40,
        "true",
        "null",
        '""',
        '"1,5"',
    ]
    values += [
        '"2024-05-01"',
        '"a\\"b"',
        '"a\tb"',
        '"$1 ação"',
        '"x","c":2',
        "1,",
        '1}{"b":2',
    ]
    members = [f'"{key}":{value}' for key in "abcx" for value in values]
    cases = [
        f"{{{member}{suffix}}}"
        for member in members
        for suffix in ("", ',"a":7', ', "c": "8"')
    ]
    # A leading space bypasses the fast path without changing the JSON parser's result.
    raw_df = make_raw_frame(spark, *cases, *(f" {case}" for case in cases))
    for field_type in (
        payload.text,
        payload.date,
        payload.first_number,
        payload.number_outcome,
    ):
        parsed_df = payload.read_fields(
            raw_df, {"v": field_type("a", "b")}, ["payload"], [payload.number("c")]
        )
        results = {row.pop("payload"): row for row in collect_rows(parsed_df)}
        assert [case for case in cases if results[case] != results[f" {case}"]] == []


def test_fast_path_matches_json_parser_for_nulls_timestamps_and_shared_keys(spark):
    time_suffixes = [
        "",
        "Z",
        " ",
        "T10",
        " 10:15Z",
        "T10:15:30.1234567 -03:00",
        "T25:00",
        "T10:1",
        "+01",
    ]
    values = [f'"2024-05-01{suffix}"' for suffix in time_suffixes] + [
        '"2024-02-30"',
        '"0000-01-01"',
        '"no"',
    ]
    values += [
        "null",
        "0",
        "-1.5",
        '"-007,50"',
        '"1,"',
        '"1,2,3"',
        f'"{"9" * 29}"',
        "nul",
    ]
    members = [f'"{key}":{value}' for key in "abc" for value in values]
    extra_members = ("", ',"a":"7"', ',"b":null', ', "c": "2020-01-01"')
    cases = [
        "{",
        '{"',
        *(f"{{{member}{suffix}}}" for member in members for suffix in extra_members),
    ]
    raw_df = make_raw_frame(spark, *cases, *(f" {case}" for case in cases))
    field_types = (payload.time, payload.date, payload.number, payload.number_outcome)
    for fields in (
        *(
            {"v": field_type("a", "b"), "w": payload.flag("c")}
            for field_type in field_types
        ),
        {"v": payload.text("a", "b"), "w": payload.upper_text("c", "b", "a")},
        {"v": payload.text("a", "b"), "w": payload.date("b", "c")},
    ):
        parsed_df = payload.read_fields(raw_df, fields, ["payload"])
        results = {row.pop("payload"): row for row in collect_rows(parsed_df)}
        assert [case for case in cases if results[case] != results[f" {case}"]] == []
