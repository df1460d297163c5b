import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import perplexity, queries
from fundlake.llm.perplexity import WordModel
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_kneser_ney import ReferenceKneserNey


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def make_reference_scorer(training_texts, order):
    sequences = [tokenize(text) for text in training_texts]
    model = ReferenceKneserNey(sequences, order)
    counts = Counter(token for tokens in sequences for token in tokens)
    smoothed_total = counts.total() + len(counts) + 1

    def score_text(text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected = (
            len(token_counts),
            sum(map(bool, token_counts)),
            base_score,
            model.log10(tokenize(text)),
        )
        return pytest.approx(expected, rel=1e-9)

    return score_text


def figures(row):
    return row.n_tokens, row.n_known, row.base_score, row.score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_sharded_model_scores_match_reference_kneser_ney(spark, order):
    training_rows = [
        *((seed, generate_text(seed, 150, "a b c")) for seed in range(20)),
        *EDGE_CASE_ROWS,
    ]
    model = perplexity.train(
        make_documents_df(spark, training_rows), order=order, tokens_per_shard=300
    )
    assert model.grams.shards > 10 and model.vocabulary.shards > 1
    rows = [*training_rows, (50, generate_text(50, 200, "a b c d"))]
    scored_rows = perplexity.score(
        with_conflicting_columns(make_documents_df(spark, rows), "score"), model
    ).collect()
    reference_scorer = make_reference_scorer([text for _, text in training_rows], order)
    assert len(scored_rows) == len(rows)
    assert [figures(row) for row in scored_rows] == [
        reference_scorer(row.text) for row in scored_rows
    ]


def test_sample_corpus_is_scored_with_model_fit_on_training_split(
    spark, sample_dir, sample_documents
):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    reference_scorer = make_reference_scorer(training_texts.values(), 3)
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    assert {
        row.doc_id for row in scored_rows if not row.held_out
    } == training_texts.keys()
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(text)) for text in training_texts.values())
    }
    assert [figures(row) for row in scored_rows] == [
        reference_scorer(texts[row.doc_id]) for row in scored_rows
    ]


def test_persisted_model_probabilities_sum_to_one(spark, tmp_path):
    text = generate_text(1, 3000, "a b c")
    model_dir = f"{tmp_path}/model"
    perplexity.train(make_documents_df(spark, [(1, text)]), model_dir)
    model = WordModel.load(spark, model_dir)
    symbols, _, _ = model.vocabulary.lookup(pa.array([f"{text} unseen"]))
    for context in ([0, 0], symbols[:2], symbols[-3:-1]):
        ngrams = np.array([[*context, next_symbol] for next_symbol in set(symbols)])
        assert (10 ** model.grams.log10(ngrams.ravel())[::3]).sum() == pytest.approx(1)
    with pytest.raises(FileExistsError):
        perplexity.train(make_documents_df(spark, []), model_dir)


def test_training_and_scoring_do_not_truncate_long_text(spark):
    df = make_documents_df(spark, [(1, LONG_TEXT)])
    row = perplexity.score(df, perplexity.train(df)).first()
    assert figures(row) == make_reference_scorer([LONG_TEXT], 3)(LONG_TEXT)
    assert row.perplexity == pytest.approx(10 ** (-row.score / 400_001))


def test_empty_tables(spark):
    model = perplexity.train(make_documents_df(spark, []))
    assert figures(
        perplexity.score(make_documents_df(spark, [(1, "a b")]), model).first()
    ) == (3, 0, 0, 0)
    assert perplexity.score(make_documents_df(spark, []), model).collect() == []
