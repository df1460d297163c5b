"""Conversion of legacy ARC web archives to WARC, with payload deduplication.

The first pass streams every ARC file and extracts record metadata without the payloads. Spark
groups the metadata by payload digest to select the originals. The second pass streams each file
again, together with its list of revisits, and writes one WARC file for it. Payloads are never
shuffled, and a task holds only one record and one file's revisits in memory at a time.
"""

import gzip
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import archive_records, task_files
from fundlake.llm.archive_records import Capture, parse_headers
from fundlake.llm.workers import SLICE_SIZE, map_batches
from fundlake.operators.joins import adaptive_join
from fundlake.storage.scratch import Scratch

_RESPONSE_SCHEMA = """file string, position long, record_id string, url string, date string,
    http_headers map<string, string>, payload_bytes long, payload_digest binary"""
_RECORD_SCHEMA = """file string, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_headers map<string, string>, payload binary"""
_MANIFEST_SCHEMA = """source string, file string, n_records long, n_revisits long, n_damaged long,
    first_damage string"""


def convert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_revisit_bytes: int = 1000,
    original_first: Column | None = None,
    compression_level: int = 6,
) -> str:
    """Convert the ``*.arc`` and ``*.arc.gz`` files under ``source`` to WARC.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one
    is stored and the rest become revisit records that refer to it. The stored response has the
    lowest value of ``original_first``, an expression over ``url``, ``date`` and ``http_headers``
    that defaults to ``date``. Nulls sort last, and ties are broken by the lowest record ID.

    Corrupt sections are skipped and counted in the manifest, which is written last and has one row
    per file. Returns the output directory: ``target``, which must be new, or a scratch directory.
    """
    target = task_files.resolve_output_dir(spark, target)
    sort_key = F.col("date") if original_first is None else original_first
    with Scratch(spark) as scratch:
        sources = scratch.materialize(_list_files(spark, source, "*.{arc,arc.gz}"))
        responses = scratch.materialize(
            _read_files(sources, _iter_response_rows, _RESPONSE_SCHEMA)
        )
        eligible = responses.where(F.col("payload_bytes") >= min_revisit_bytes)
        file_revisits = _repartition_by_file(
            sources.join(_find_revisits(eligible, sort_key), "file", "left")
        )
        write = partial(_write_warc_files, target, compression_level)
        manifest = map_batches(
            file_revisits.sortWithinPartitions("file"), write, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{target}/manifest")
    return target


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest written by ``convert``, with one row per source file."""
    return spark.read.parquet(f"{directory}/manifest")


def read(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files under ``directory``, one row per record.

    ``payload_digest`` is hexadecimal, and the keys of ``http_headers`` are lower case. A revisit
    has an empty ``payload``, and its ``refers_to`` is the ``record_id`` of the original record.
    """
    return _read_files(
        _list_files(spark, directory, "*.{warc,warc.gz}"),
        _iter_record_rows,
        _RECORD_SCHEMA,
    )


def _list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """List each matching ``file`` with a ``number`` used to balance files across partitions."""
    reader = spark.read.format("binaryFile")
    listing = reader.load(directory, pathGlobFilter=pattern, recursiveFileLookup=True)
    return listing.selectExpr(
        "path AS file", "row_number() OVER (ORDER BY length, path) AS number"
    )


def _repartition_by_file(df: DataFrame) -> DataFrame:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, "number")


def _read_files(
    files: DataFrame, read_rows: Callable[[str], Iterable], schema: str
) -> DataFrame:
    """Read each file with ``read_rows``, which yields (row, size) pairs for size-based batching."""

    def iter_batches(file_batches):
        rows, buffered_bytes = [], 0
        for file in (
            file for batch in file_batches for file in batch["file"].to_pylist()
        ):
            for row, size in read_rows(file):
                rows.append((file, *row))
                buffered_bytes += size
                if buffered_bytes >= SLICE_SIZE or len(rows) >= 10_000:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    return map_batches(_repartition_by_file(files), iter_batches, schema)


def _iter_response_rows(file: str) -> Iterator[tuple[tuple, int]]:
    for capture in archive_records.read_arc(file):
        if isinstance(capture, Capture) and capture.record_type == "response":
            head = capture.http_head
            metadata = capture.position, capture.record_id, capture.url, capture.date
            payload_info = len(capture.content) - len(head), capture.payload_digest
            yield (*metadata, parse_headers(head), *payload_info), len(head) + len(
                capture.url
            )


def _find_revisits(responses: DataFrame, sort_key: Column) -> DataFrame:
    """Return the file, position and ``original`` of each response with a duplicate payload."""
    candidate = F.struct(
        sort_key.isNull(), sort_key.alias("rank"), "record_id", "file", "url", "date"
    )
    originals = (
        responses.groupBy("payload_digest")
        .agg(F.min(candidate).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        adaptive_join(responses, originals, ["payload_digest"])
        .where("record_id != first.record_id OR file != first.file")
        .selectExpr(
            "file", "position", "(first.record_id, first.url, first.date) AS original"
        )
    )


def _write_warc_files(
    target: str, level: int, work: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    rows = (row for batch in work for row in batch.to_pylist())
    for source, revisits in groupby(rows, itemgetter("file")):
        originals = {
            row["position"]: row["original"] for row in revisits if row["original"]
        }
        # Append a hash of the path, since files in different directories may share a name.
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        file = (
            f"{target}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        )
        n_records, errors = 0, []
        with task_files.created(file) as stream:
            for capture in archive_records.read_arc(source):
                if isinstance(capture, Capture):
                    record = archive_records.build_warc_record(
                        capture, originals.get(capture.position)
                    )
                    stream.write(gzip.compress(record, level, mtime=0))
                    n_records += 1
                else:
                    errors.append(capture.reason)
        yield [
            [source],
            [file],
            [n_records],
            [len(originals)],
            [len(errors)],
            errors[:1] or [None],
        ]


def _iter_record_rows(file: str) -> Iterator[tuple[tuple, int]]:
    for headers, block in archive_records.read_warc(file):
        is_http = headers.get("content-type", "").startswith("application/http")
        head = archive_records.http_head(block) if is_http else b""
        header_names = ("record-id", "type", "target-uri", "date", "refers-to")
        metadata = (headers.get(f"warc-{name}") for name in header_names)
        digest = archive_records.hex_digest(headers.get("warc-payload-digest"))
        yield (*metadata, digest, parse_headers(head), block[len(head) :]), len(block)
