import re

import pytest

from fundlake.llm import queries
from fundlake.llm.decontamination import mark_contamination
from fundlake.llm.definitions import BENCHMARK_OVERLAP_SQL
from fundlake.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    run_duckdb_query,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return from_rows(spark, rows, "item_id long, text string")


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, passage in items:
        item_words = words(passage)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        BENCHMARK_OVERLAP_SQL, sample_dir, "documents", "benchmark"
    )
    assert sort_rows(queries.benchmark_overlap(spark, sample_dir).collect()) == expected
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize("max_states", [10**6, 700])
def test_overlapping_matches_equal_brute_force_regardless_of_scan_count(
    spark, max_states
):
    items = [(seed, generate_text(seed, seed + 2, "a B")) for seed in range(16)]
    items += [
        (3, "one id"),
        (None, "without an"),
        (20, None),
        (21, "?!"),
        (22, "ÀÉÎ"),
        (23, "àéî"),
    ]
    rows = [
        *((seed, generate_text(seed, 300, "A b")) for seed in range(100, 130)),
        *EDGE_CASE_ROWS,
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "item_ids", "item_id"
    )
    marked_df = mark_contamination(
        df, make_benchmark_df(spark, items * 2), window=3, max_states=max_states
    )
    assert marked_df.count() == len(rows)
    for row in marked_df.collect():
        hit_positions = [
            span.first_word + offset
            for span in row.spans
            for offset in range(span.n_words)
        ]
        actual = row.n_words, hit_positions, row.n_hit, row.item_ids, row.contaminated
        assert actual == brute_force_contamination(row.text, items, 3)


def test_span_offsets_refer_to_original_text(spark):
    rows = [("q1", "What is 2+2?", "it is four")]
    items = from_rows(spark, rows, "id string, q string, a string")
    text = "😀 Été: WHAT...is\n2 + 2 — well, (It is  four). It is fourteen; 2 it is."
    (row,) = mark_contamination(
        make_documents_df(spark, [(1, text)]), items, item_id="id", fields=["q", "a"]
    ).collect()
    matched_texts = [text[span.start : span.end] for span in row.spans]
    assert matched_texts == ["WHAT...is\n2 + 2", "It is  four"]
    assert (row.item_ids, row.n_hit) == (["q1"], 7)


def test_matches_at_end_of_long_document_but_not_across_documents(spark):
    rows = [(1, f"{LONG_TEXT} left right"), (2, "left"), (3, "right")]
    df = make_documents_df(spark, rows).repartition(1).sortWithinPartitions("doc_id")
    marked_df = mark_contamination(df, make_benchmark_df(spark, [(1, "left right")]))
    assert [row.n_hit for row in marked_df.collect()] == [2, 0, 0]


def test_empty_tables(spark):
    (row,) = mark_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.spans, row.contaminated) == (2, [], False)
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
