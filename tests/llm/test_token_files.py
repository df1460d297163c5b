import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundlake.llm import queries, token_files
from fundlake.llm.token_files import Encoder
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    generate_text,
    setting,
    with_conflicting_columns,
)


def make_reference_encoder(tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/{queries.WORD_TOKENIZER}"
    return Encoder(tokenizer_path, 2, by_word=True), make_reference_encoder(
        tokenizer_path, 2
    )


@settings(deadline=None)
@given(st.text() | st.text("aΣ's \n\x1c\x85\u00a0\u0301.1"))
@example("a<|endoftext|>b <|startoftext|>")
def test_per_word_encoding_matches_reference_encoder(encoders, text):
    encoder, reference_encoder = encoders
    ids, _ = encoder.encode(pa.array([text, None, text]))
    assert ids.tolist() == reference_encoder(text) + [2] + reference_encoder(text)


def test_sample_corpus_round_trips_through_token_files(
    spark, sample_dir, sample_documents, encoders
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in sample_documents
    ):
        ids = np.array(encoders[1](text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sort_rows(
        queries.token_file_index(spark, sample_dir).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "dtype"),
    [
        ("word_bpe_49k.json", True, 2, "<u2"),
        ("byte_bpe_50k.json", False, 2**32 - 1, "<u4"),
    ],
)
def test_shards_with_edge_case_rows_concatenate_into_flat_token_array(
    spark, tmp_path, tokenizer_dir, name, by_word, end_id, dtype
):
    tokenizer_path = f"{tokenizer_dir}/{name}"
    output_dir = tmp_path / "tokens"
    rows = [
        *EDGE_CASE_ROWS,
        (9, LONG_TEXT),
        *((seed, generate_text(seed, seed)) for seed in range(10, 60)),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "start", "ids", "shard"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        token_files.write(
            df, Encoder(tokenizer_path, end_id, by_word=by_word), str(output_dir)
        )
    stored_rows = token_files.read(spark, str(output_dir)).sort("start").collect()

    reference_encoder = make_reference_encoder(tokenizer_path, end_id)
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        (doc_id, reference_encoder(text)) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    shards = [
        np.memmap(shard_path, dtype, "r")
        for shard_path in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(shards) == 8
    assert np.concatenate(shards).tolist() == [
        token for row in stored_rows for token in row.ids
    ]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, encoders):
    output_dir = token_files.write(make_documents_df(spark, []), encoders[0])
    assert token_files.read(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write(make_documents_df(spark, []), encoders[0], output_dir)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="words apart"):
        Encoder(f"{tokenizer_dir}/byte_bpe_50k.json", 2, by_word=True)
