import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fundlake.llm import pieces, queries
from fundlake.llm.arrays import mix64
from fundlake.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    with_conflicting_columns,
)

TEXTS = st.text() | st.text("the rain  ▁é\n", max_size=200)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return queries.load_piece_model(tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=f"{tokenizer_dir}/{queries.PIECE_MODEL}")


def encode_texts(model, texts, dropout):
    return model.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)


def reference_bpe_encode(processor, text, seed, dropout):
    """Encode with naive BPE-dropout, repeatedly merging the top-scoring adjacent pair that is not dropped."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        merge_candidates = []
        for i, ((_, left), (right_offset, right)) in enumerate(
            zip(symbols, symbols[1:])
        ):
            piece_id = processor.piece_to_id(left + right)
            random_value = mix64(
                mix64(mix64(np.array([seed])) + right_offset) + piece_id
            )[0]
            if piece_id != processor.unk_id() and random_value >= dropout * 2**64:
                merge_candidates.append((-processor.get_score(piece_id), i))
        if not merge_candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, i = min(merge_candidates)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


def test_ids_match_sentencepiece_without_dropout(model, library, sample_documents):
    texts = [row["text"] for row in sample_documents] + [
        "",
        " " * 333,
        "ab" * 500,
        "😀\0\t ﬁ",
    ]
    assert encode_texts(model, texts, 0.0).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_bpe_dropout_matches_reference_implementation(model, library, dropout):
    texts = [
        "Internationalization   of the unbelievable",
        "ther" * 20,
        " " * 70,
        "a" * 63,
    ]
    expected = [
        reference_bpe_encode(library, text, seed, dropout)
        for seed, text in enumerate(texts)
    ]
    assert encode_texts(model, texts, dropout).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=5), st.floats(0, 1))
@example(["▁ ▁▁", " ", ""], 0.0)
def test_encode_decode_round_trip(model, texts, dropout):
    assert model.decode(encode_texts(model, texts, dropout)) == texts


def test_merge_skip_rate_matches_dropout_probability(model):
    lengths = encode_texts(model, ["a"] * 20_000, 0.1).value_lengths().to_numpy()
    assert (lengths == 2).mean() == pytest.approx(0.1, abs=0.01)


def test_segmentation_depends_on_seed_but_not_partitioning(spark, model, library):
    df = make_documents_df(
        spark, [(doc_id, "unbelievable tokenization " * 5) for doc_id in range(50)]
    )

    def collect_encoded_rows(df, seed):
        return sort_rows(pieces.encode(df, model, seed=seed).collect())

    baseline = collect_encoded_rows(df, 1)
    assert (
        baseline
        == collect_encoded_rows(df.repartition(7), 1)
        != collect_encoded_rows(df, 2)
    )
    assert len({tuple(ids) for *_, ids in baseline}) > 45
    assert all(library.decode(ids) == text for _, text, ids in baseline)


def test_edge_case_rows_round_trip(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, LONG_TEXT)]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "piece_ids", "decoded"
    )
    decoded_df = pieces.decode(pieces.encode(df, model), model)
    assert sort_rows(decoded_df.select("doc_id", "decoded").collect()) == sort_rows(
        rows
    )
    assert (
        pieces.decode(
            pieces.encode(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_decode_skips_control_tokens_and_replaces_invalid_tokens(spark, model, library):
    rows = [
        ([1, *library.encode("a"), 2],),
        ([None, -1, 10**6, library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = pieces.decode(from_rows(spark, rows, "piece_ids array<int>"), model)
    assert [row.decoded for row in decoded_df.collect()] == ["a", "\ufffd" * 4]


def test_sample_corpus_encoding_is_lossless(spark, sample_dir, sample_documents):
    lossless_df = queries.dropout_pieces(spark, sample_dir).where(
        "lossless AND n_pieces > 0"
    )
    assert lossless_df.count() == len(sample_documents)
