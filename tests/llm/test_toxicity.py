import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundlake.llm import queries, toxicity
from fundlake.llm.string_kernel import Landmarks, SubsequenceKernel
from fundlake.llm.toxicity import Sentences
from fundlake.operators.frames import from_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# The insults, their obfuscated variants and the surrounding sentences are synthetic test data.
INSULTS = ("blockhead", "nitwit", "dunderpate")


def make_sentence(seed, word):
    words = generate_text(seed, 9).split()
    words.insert(random.Random(seed).randrange(10), word)
    return " ".join(words)


def labels(spark, rows):
    return from_rows(spark, rows, "doc_id long, toxic int")


def predict_labels(spark, model, texts):
    scored_df = toxicity.score(make_documents_df(spark, enumerate(texts)), model).sort(
        "doc_id"
    )
    return [row.predicted for row in scored_df.collect()]


@pytest.fixture(scope="module")
def training(spark):
    words = [*INSULTS, "headland", "knitting", "underrate", "block", "with", "update"]
    rows = [(seed, make_sentence(seed, words[seed % 9])) for seed in range(100, 1000)]
    label_rows = [(seed, int(seed % 9 < 3)) for seed, _ in rows] + [
        (None, 1),
        (1, 1),
        (4, None),
        (5, 0),
    ]
    return make_documents_df(spark, rows + EDGE_CASE_ROWS), labels(
        spark, label_rows * 2
    )


@pytest.fixture(scope="module")
def model(training):
    docs_df, labels_df = training
    return toxicity.train(
        with_conflicting_columns(docs_df, "toxic", "size"),
        with_conflicting_columns(labels_df, "text"),
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 15, 0.5, 1)]
)
def test_subsequence_kernel_matches_brute_force(kernel):
    def extract_features(word):
        padded_word, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded_word)), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights[tuple(padded_word[position] for position in positions)] += (
                    kernel.decay**gaps
                )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    words = ["nitwit", "nixtwit", "banana", "aaaaaaa", "éß汉", "a", "witnit"]
    vectors = [extract_features(word) for word in words]
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors
    ]
    expected = np.array(expected) ** kernel.degree
    landmarks = Landmarks(kernel, words)
    assert landmarks.similarities(words) == pytest.approx(expected)
    projected = landmarks.project(words, landmarks.whitening())
    assert projected @ projected.T == pytest.approx(expected, abs=1e-9)


def test_splits_texts_into_sentences_of_alphabetic_tokens():
    sentences = Sentences.of(
        pa.array(["A n i t w i t, I say! 42\nN.i.t b", None, "z" * 41])
    )
    assert sentences.texts.tolist() == [0, 2, 2, 3]
    assert sentences.spelled(range(3)) == [
        ["anitwit", "i", "say"],
        ["nit", "b"],
        ["z" * 40, "z"],
    ]


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated = [
        *INSULTS,
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block_head",
        "nit7wit",
    ]
    obfuscated += ["blockxhead", "dunnderpate", "nitqwit", "blockheads"]
    benign = ["headland", "block", "knitting", "wither", "thunder", "pirate"]
    texts = [make_sentence(seed, word) for seed, word in enumerate(obfuscated + benign)]
    assert predict_labels(spark, model, texts) == [1] * len(obfuscated) + [0] * len(
        benign
    )


def test_flags_single_insult_at_end_of_long_text(spark, model):
    clean_text = f"{LONG_TEXT} {generate_text(1, 50_000)}"
    assert predict_labels(spark, model, [clean_text, f"{clean_text} nitwit"]) == [0, 1]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    rows = toxicity.score(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "score"),
        model,
    ).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_ROWS)
    assert all(0 < row.score < 0.5 for row in rows)
    assert predict_labels(spark, model, []) == []


def test_predicts_non_toxic_unless_trained_on_both_classes(spark, training):
    docs_df, labels_df = training
    for label_subset_df in (labels_df.where("toxic = 1"), labels(spark, [])):
        assert predict_labels(
            spark, toxicity.train(docs_df, label_subset_df), ["nitwit", None]
        ) == [0, 0]
    assert predict_labels(
        spark, toxicity.train(docs_df, labels_df, max_bytes=2), ["nitwit"]
    ) == [0]


def test_capped_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first_model, second_model = (
        toxicity.train(docs_df.repartition(n), labels_df, max_texts=20) for n in (1, 5)
    )
    assert len(first_model.landmarks.words) <= 20 * 10
    assert first_model.coefficients == pytest.approx(second_model.coefficients)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, large_sample_dir
):
    label_rows = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    rows = queries.toxicity_scores(spark, large_sample_dir).where("held_out").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in rows)
    predictions = {row.doc_id: row.predicted for row in rows}
    confusion_matrix = Counter(
        (label["toxic"], predictions.get(label["doc_id"])) for label in label_rows
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.03
    )
