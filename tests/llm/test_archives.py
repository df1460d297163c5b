import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fundlake.llm import archives
from fundlake.llm.archive_records import (
    CorruptRecord,
    read_arc,
    read_warc,
    build_warc_record,
)
from tests.llm.corpora import sort_rows

# The test archives are synthetic, and some are deliberately corrupt.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: Test\r\n\r\n"


def record(url, content, version=1, date="19990203040506", kind="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_records(version, *records):
    description = f"{version} 0 Test\nURL IP-address Archive-date ...\n".encode()
    return [
        record("filedesc://old.arc", description, version, kind="text/plain"),
        *records,
    ]


def parse_arc_content(tmp_path, content):
    (tmp_path / "old.arc").write_bytes(content)
    return list(read_arc(f"{tmp_path}/old.arc"))


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_splits_records_by_declared_length(tmp_path, version, pack):
    nested_content = (
        HTTP_HEADER + b"\n" + record("http://inner.org/", b"\xff\x00", version)
    )
    records = make_arc_records(
        version,
        record(
            "http://a.org/with blank/é",
            nested_content,
            version,
            kind="text/html; charset=x",
        ),
        record("dns:a.org", b"", version, date="199902030405"),
    )
    description, page, dns_record = parse_arc_content(
        tmp_path, b"".join(map(pack, records))
    )
    assert description.record_type == "warcinfo"
    assert (page.url, page.content) == (
        "http://a.org/with%20blank/%C3%A9",
        nested_content,
    )
    assert (page.date, page.fields["type"]) == (
        "1999-02-03T04:05:06Z",
        b"text/html; charset=x",
    )
    assert (dns_record.record_type, dns_record.date) == (
        "resource",
        "1999-02-03T04:05:00Z",
    )


def test_reader_resumes_after_corruption_and_stops_at_truncation(tmp_path):
    valid = record("http://a.org/", HTTP_HEADER)
    invalid_date = record("http://b.org/", b"two\nlines", date="19990231000000")
    invalid_length = (
        b"http://c.org/ 0.0.0.0 19990101000000 text/html 999999999999999\nshort"
    )
    parsed = parse_arc_content(
        tmp_path, b"".join(make_arc_records(1, invalid_date, valid, invalid_length))
    )
    assert [isinstance(item, CorruptRecord) for item in parsed] == [
        False,
        True,
        False,
        True,
    ]
    parsed = parse_arc_content(
        tmp_path, gzip.compress(valid) + gzip.compress(valid)[:30]
    )
    assert [isinstance(item, CorruptRecord) for item in parsed] == [False, True]
    assert parse_arc_content(tmp_path, b"") == []


def test_warc_record_preserves_arc_metadata_and_content(tmp_path):
    def compute_digest(content):
        return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"

    first, second = parse_arc_content(
        tmp_path, record("http://a.org/", HTTP_HEADER + b"body") * 2
    )
    (tmp_path / "new.warc").write_bytes(build_warc_record(first))
    ((headers, block),) = read_warc(f"{tmp_path}/new.warc")
    assert re.fullmatch(r"<urn:uuid:[\da-f-]{36}>", headers.pop("warc-record-id"))
    assert first.record_id != second.record_id
    assert block == HTTP_HEADER + b"body"
    assert headers == {
        "warc-type": "response",
        "warc-date": "1999-02-03T04:05:06Z",
        "warc-target-uri": "http://a.org/",
        "warc-ip-address": "192.0.2.1",
        "warc-payload-digest": compute_digest(b"body"),
        "warc-block-digest": compute_digest(block),
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(block)),
    }


@pytest.fixture
def crawl(tmp_path):
    large = b"L" * 1000
    small = b"s" * 999
    huge = bytes(range(256)) * 20_000
    files = {
        "one/old.arc": (
            1,
            [("late", large, 2003), ("small", small, 2001), ("huge", huge, 2001)],
        ),
        "a b/old.arc": (
            2,
            [("early", large, 2001), ("small", small, 2002), ("no", b"", 2001)],
        ),
        "more.arc.gz": (2, [("twice", large, 2002)] * 2),
    }
    for name, (version, captures) in files.items():
        records = [
            record(
                f"http://a.org/{page}",
                HTTP_HEADER + payload,
                version,
                f"{year}0101000000",
            )
            for page, payload, year in captures
        ]
        pack = gzip.compress if name.endswith(".gz") else bytes
        file = tmp_path / "crawl" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            b"".join(map(pack, [*make_arc_records(version, *records), b"junk\n"]))
        )
    return str(tmp_path / "crawl"), [
        page for _, pages in files.values() for page in pages
    ]


@pytest.mark.parametrize(
    ("order", "original"), [(None, "early"), ("length(url)", "late")]
)
def test_deduplicates_payloads_losslessly_as_revisit_records(
    spark, crawl, order, original
):
    source, captures = crawl
    folder = archives.convert(
        spark, source, original_first=F.expr(order) if order else None
    )
    rows = archives.read(spark, folder).where("record_type != 'warcinfo'").collect()
    by_id = {row.record_id: row for row in rows}
    restored = [(row, by_id[row.refers_to or row.record_id].payload) for row in rows]
    pages = [
        (row.url.split("/")[-1], payload, int(row.date[:4]))
        for row, payload in restored
    ]
    assert sorted(pages) == sorted(captures)
    assert all(
        row.payload_digest == hashlib.sha1(payload).hexdigest()
        for row, payload in restored
    )
    revisits = [row for row in rows if row.record_type == "revisit"]
    assert [
        (by_id[row.refers_to].url, row.payload, row.http_headers) for row in revisits
    ] == [(f"http://a.org/{original}", b"", {"server": "Test"})] * 3
    counts = (
        archives.read_manifest(spark, folder)
        .groupBy()
        .sum("n_records", "n_revisits", "n_damaged")
    )
    assert sort_rows(counts.collect()) == [(11, 3, 3)]


def test_conversion_is_deterministic_and_does_not_overwrite(spark, crawl, tmp_path):
    def convert_and_read(name):
        archives.convert(spark, crawl[0], f"{tmp_path}/{name}")
        return {
            file.name: file.read_bytes() for file in (tmp_path / name).glob("*.warc.gz")
        }

    assert convert_and_read("first") == convert_and_read("second") != {}
    with pytest.raises(FileExistsError):
        convert_and_read("first")


def test_empty_source_folder_produces_no_records(spark, tmp_path):
    assert archives.read(spark, archives.convert(spark, str(tmp_path))).collect() == []
