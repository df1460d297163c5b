import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from fundlake.sources.extracts import load_extracts
from fundlake.sources.raw import RawTables
from fundlake.storage.table import Table
from tests.support import collect_values

VALID_JSON_LINES = [
    '{"ticker": "AÇÃO🏠", "unknown": {"kept": null}}',
    ' {"close": 1.50} ',
    "{}",
    "{}",
]

# Synthetic examples of corrupt records.
MALFORMED_JSON_LINES = [
    '{"ticker": "AAAA11"',
    "[{}]",
    "{} {}",
    '{"a": 1, "a": 2}',
    "\t",
]

LANDED_AT = datetime(2024, 7, 1)


@pytest.fixture
def load(spark, tmp_path):
    quotes_dir = tmp_path / "extracts" / "raw_quotes"
    (quotes_dir / "june").mkdir(parents=True)
    (quotes_dir / "a.jsonl").write_bytes(
        "\r\n".join([*VALID_JSON_LINES[:2], "", *MALFORMED_JSON_LINES]).encode()
    )
    (quotes_dir / "june" / "b.jsonl.gz").write_bytes(gzip.compress(b"{}\n   \n{}\n"))
    return lambda *sources: load_extracts(
        spark, str(quotes_dir.parent), str(tmp_path), sources, LANDED_AT
    )


def test_load_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path, load):
    for _ in range(2):
        assert collect_values(load("raw_quotes")) == [
            ("raw_quotes", 2, len(MALFORMED_JSON_LINES), len(VALID_JSON_LINES))
        ]
    raw_tables = RawTables(spark, str(tmp_path))
    quarantined_df = Table(spark, f"{tmp_path}/quarantine/raw_quotes").read()
    assert collect_values(raw_tables["raw_quotes"]) == [
        (line, LANDED_AT) for line in sorted(VALID_JSON_LINES)
    ]
    assert collect_values(quarantined_df) == [
        ("raw_quotes", line, LANDED_AT) for line in sorted(MALFORMED_JSON_LINES)
    ]
    assert raw_tables.loaded(before=date(2024, 7, 1))["raw_quotes"].isEmpty()
    assert raw_tables.loaded(since=date(2024, 7, 1))["raw_quotes"].count() == len(
        VALID_JSON_LINES
    )


def test_missing_source_directory_raises_error(load):
    with pytest.raises(AnalysisException):
        load("raw_funds")
