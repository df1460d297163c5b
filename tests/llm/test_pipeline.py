from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundlake.llm import pieces, queries
from fundlake.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def survivors(spark, sample_dir, tmp_path_factory):
    output_dir = f"{tmp_path_factory.mktemp('pipeline')}/encoded"
    with patch.object(corpus_pipeline, "build_session", return_value=spark):
        corpus_pipeline.main([sample_dir, output_dir])
    encoded_df = spark.read.parquet(output_dir)
    decoded_rows = (
        pieces.decode(encoded_df, queries.load_piece_model()).sort("doc_id").collect()
    )
    return {row.doc_id: row.decoded for row in decoded_rows}


def test_pipeline_retains_most_documents_unchanged_without_duplicates(
    survivors, sample_documents, sample_dir
):
    assert survivors.items() <= {
        (row["doc_id"], row["text"]) for row in sample_documents
    }
    assert len(set(survivors.values())) == len(survivors) > 0.7 * len(sample_documents)
    toxic_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["toxic"]
    }
    assert len(toxic_ids & survivors.keys()) < 0.2 * len(toxic_ids)


def test_each_filter_stage_drops_expected_rows_and_preserves_columns(
    spark, sample_dir, survivors
):
    clean_texts = [text for text in survivors.values() if len(text) > 3000][:5]
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    # Inject synthetic defects into texts that otherwise pass every filter.
    bad_rows_by_stage = {
        "language_id": [(10, None), (11, "1 2 3"), (12, "Совсем другой язык. " * 9)],
        "toxicity": [(20, f"{clean_texts[2]}\nYou stupid worthless idiot.")],
        "near_duplicates": [
            (0, clean_texts[0]),
            (30, clean_texts[0]),
            (31, f"{clean_texts[1]} the"),
        ],
        "decontamination": [(40, f"{clean_texts[3]}\n{benchmark_text}")],
    }
    remaining_rows = [
        (0, clean_texts[0]),
        (1, clean_texts[1]),
        (None, clean_texts[4] * 300),
        *sum(bad_rows_by_stage.values(), []),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, remaining_rows),
        "score",
        "rejected",
        "predicted",
        "n_hit",
    )
    passthrough_row = docs_df.drop("doc_id", "text").first()
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        for row in bad_rows_by_stage[stage_name]:
            remaining_rows.remove(row)
        assert sorted(docs_df.collect(), key=str) == sorted(
            ((*r, *passthrough_row) for r in remaining_rows), key=str
        )
        assert docs_df.columns == ["doc_id", "text", *passthrough_row.asDict()]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, stage):
    output_rows = stage(
        spark,
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "piece_ids"),
        sample_dir,
    ).collect()
    assert {row.doc_id for row in output_rows} <= {
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    }
    assert stage(spark, make_documents_df(spark, []), sample_dir).collect() == []
