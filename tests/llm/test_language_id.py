import math
import zlib

import pytest
import regex

from fundlake.llm import language_id, queries
from fundlake.operators.frames import from_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_kneser_ney import ReferenceKneserNey

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo mi ne ré ço",
    "cc": "да нет ско ви ру",
}
TRAINING_ROWS = [
    (generate_text(seed, 20 + seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(100)
]


def make_labelled_df(spark, rows):
    return from_rows(spark, rows, "text string, lang string").repartition(3)


def normalize_text(text):
    return "".join(f"{word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()))


def identify_languages(spark, models, texts):
    return (
        language_id.identify(make_documents_df(spark, enumerate(texts)), models)
        .sort("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def models(spark):
    ignored_rows = [(None, "aa"), ("12 ...", "digits"), ("without a label", None)]
    return language_id.train(
        with_conflicting_columns(
            make_labelled_df(spark, TRAINING_ROWS + ignored_rows), "rejected"
        )
    )


def test_cross_entropies_match_reference_kneser_ney(spark, models):
    reference_models = {
        lang: ReferenceKneserNey(
            [normalize_text(text) for text, label in TRAINING_ROWS if label == lang], 4
        )
        for lang in SYLLABLES
    }
    texts = [
        "Kalo, 7 MINE!",
        "ka",
        "xyz",
        *(generate_text(500, 30, syllables) for syllables in SYLLABLES.values()),
    ]
    for text, row in zip(texts, identify_languages(spark, models, texts), strict=True):
        log_probs = {
            lang: model.log10(normalize_text(text))
            for lang, model in reference_models.items()
        }
        max_log_prob = max(log_probs.values())
        assert log_probs[row.lang_pred] == max_log_prob
        assert row.cross_entropy == pytest.approx(
            -max_log_prob * math.log2(10) / len(normalize_text(text))
        )
        assert row.score == pytest.approx(
            1 / sum(10 ** (log_prob - max_log_prob) for log_prob in log_probs.values())
        )


def test_identifies_known_languages_and_rejects_unknown_languages(spark, models):
    known_language_rows = [
        (generate_text(seed, seed % 90 + 10, syllables), lang)
        for seed in range(200, 300)
        for lang, syllables in SYLLABLES.items()
    ]
    rows = identify_languages(spark, models, [text for text, _ in known_language_rows])
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (lang, False) for _, lang in known_language_rows
    ]
    unknown_language_texts = [
        generate_text(1, 40, "qu zy wh fj ob"),
        "汉字没有空格",
        "The quick brown fox jumps over it.",
    ]
    assert all(
        row.rejected
        for row in identify_languages(spark, models, unknown_language_texts)
    )


def test_long_text_is_scored_without_truncation(spark, models):
    text = generate_text(1, 100_000, SYLLABLES["aa"]) + generate_text(
        2, 300_000, SYLLABLES["cc"]
    )
    assert identify_languages(spark, models, [text])[0].lang_pred == "cc"


def test_texts_without_letters_are_undetermined(spark, models):
    df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "score", "lang", "lang_pred"
    )
    rows = language_id.identify(df, models).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if normalize_text(row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identify_languages(spark, models, []) == []


def test_language_ties_are_broken_alphabetically(spark):
    tied_models = language_id.train(
        make_labelled_df(spark, [("same text", "y"), ("same text", "x")])
    )
    (row,) = identify_languages(spark, tied_models, ["same"])
    assert (row.lang_pred, row.score, row.rejected) == ("x", 0.5, False)


def test_empty_training_set_yields_undetermined_language(spark):
    (row,) = identify_languages(
        spark, language_id.train(make_labelled_df(spark, [])), ["kalo"]
    )
    assert (row.lang_pred, row.rejected) == ("und", True)


def test_identifies_languages_of_held_out_documents(
    spark, sample_dir, sample_documents
):
    ground_truth = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in ground_truth if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(row.lang_pred == ground_truth[row.doc_id] for row in rows) >= 0.98 * len(
        rows
    )
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
