import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundlake.llm import queries
from fundlake.llm.jaccard import (
    JaccardSimilarity,
    drop_near_duplicates,
    cluster_similar_texts,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    min_component_ids,
    generate_text,
    setting,
    with_conflicting_columns,
)


def brute_force_clusters(rows):
    def extract_shingles(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        zip(ids, min_component_ids(ids, edges), (degrees[i] for i in range(len(ids))))
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


def compute_signatures(measure, texts):
    sketches, _ = measure.sketch(pa.array(texts))
    return np.array([list(sketch) for sketch in sketches.to_pylist()], np.uint8)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert (
        sort_rows(queries.near_duplicate_classes(spark, sample_dir).collect())
        == expected
    )
    assert sum(degree > 0 for *_, degree in expected) > 100


@pytest.mark.parametrize(
    "measure",
    [JaccardSimilarity(), JaccardSimilarity(block_texts=16, block_shingles=1000)],
)
def test_clusters_near_threshold_match_brute_force_across_block_sizes(spark, measure):
    texts = [
        apply_random_edits(generate_text(seed % 3, 120), seed, seed % 4)
        for seed in range(300)
    ]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert sort_rows(
            cluster_similar_texts(make_documents_df(spark, rows), measure).collect()
        ) == brute_force_clusters(rows)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    # A 94-word text has 90 shingles. Jaccard similarity is 80/100 at a shift of 10 and 79/101 at 11.
    rows = [
        (3, make_numbered_text(0, 94)),
        (2, make_numbered_text(10, 104)),
        (1, make_numbered_text(20, 114)),
    ]
    rows.append((0, make_numbered_text(31, 125)))
    actual = cluster_similar_texts(make_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == [(0, 0, 0), (1, 1, 1), (2, 1, 2), (3, 1, 1)]


def test_long_texts_are_compared_without_truncation(spark):
    midpoint = len(LONG_TEXT) // 2
    rows = [
        (1, LONG_TEXT),
        (2, LONG_TEXT.upper() + " end"),
        (3, LONG_TEXT[:midpoint] + generate_text(1, 5000)),
    ]
    assert sort_rows(
        cluster_similar_texts(make_documents_df(spark, rows)).collect()
    ) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]


def test_pruning_drops_most_dissimilar_pairs_and_keeps_all_similar_pairs():
    measure = JaccardSimilarity()
    base, similar, dissimilar = (
        compute_signatures(
            measure,
            [
                make_numbered_text(i + shift, i + shift + 94)
                for i in range(0, 60_000, 200)
            ],
        )
        for shift in (0, 10, 33)
    )

    def count_passing_bands(measure, signatures):
        return sum(
            measure.screen(band, base, signatures).diagonal()
            for band in range(measure.bands)
        )

    assert (count_passing_bands(measure, similar) == 1).all()
    assert count_passing_bands(JaccardSimilarity(tolerance=0.0), dissimilar).sum() > 100
    assert count_passing_bands(measure, dissimilar).sum() < 3


@pytest.mark.parametrize("bitmap_words", [1 << 21, 1])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr("fundlake.llm.similarity._BITMAP_WORDS", bitmap_words)
    text = generate_text(1, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        (21, text),
        (20, apply_random_edits(text, 1, 1)),
        (20, apply_random_edits(text, 2, 1)),
    ]
    rows += [(doc_id, text) for doc_id in range(100, 600)]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "n_links", "place", "leads"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 6, 6, None, None, -7, 2**62, 8, 20]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_texts(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
