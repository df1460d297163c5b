"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose tables
provide its training data or the benchmark. Every stage except the last only filters rows and
preserves the input schema, regardless of column names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    decontamination,
    jaccard,
    language_id,
    pieces,
    queries,
    toxicity,
)
from fundlake.session import build_session
from fundlake.storage.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the corpus languages."""
    models = queries.train_language_models(spark, sf_dir)
    return _filter_by_text(
        docs, lambda texts: language_id.identify(texts, models).where("NOT rejected")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic sentence. Null and empty documents are kept."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return _filter_by_text(
        docs, lambda texts: toxicity.score(texts, model).where("predicted = 0")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping the lowest ID per group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty documents are kept."""
    benchmark = queries.table(spark, sf_dir, "benchmark")
    mark = decontamination.mark_contamination
    return _filter_by_text(
        docs, lambda texts: mark(texts, benchmark).where("NOT contaminated")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``piece_ids``, keyed by ``doc_id``. Null text encodes to null."""
    encoded = pieces.encode(docs, queries.load_piece_model())
    return encoded.selectExpr(
        "doc_id", "piece_ids", "array_size(piece_ids) AS n_pieces"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args(argv)
    run(build_session(), args.source).write.parquet(args.target)


def _filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text filter, nesting each row in a struct to avoid column name collisions."""
    return filter_fn(docs.select("text", F.struct("*").alias("row"))).select("row.*")


if __name__ == "__main__":
    main()
