"""Queries that apply the operators, with production settings, to the tables of a corpus directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Training jobs hold out one fold of the documents and flag it as ``held_out``,
so their output can also be used to evaluate the model. Tokenizer files are read from the given
directory, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    decontamination,
    embeddings,
    jaccard,
    language_id,
    perplexity,
    pieces,
    token_files,
    toxicity,
    url_filter,
)
from fundlake.operators.frames import from_rows

# The crawl policy: host, path and action.
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents similar to it."""
    return jaccard.cluster_similar_texts(table(spark, source, "documents"))


def dropout_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document with BPE dropout and check that it round-trips losslessly."""
    model = load_piece_model(tokenizers)
    encoded_df = pieces.encode(table(spark, source, "documents"), model)
    return pieces.decode(encoded_df, model).selectExpr(
        "doc_id",
        "piece_ids",
        "array_size(piece_ids) AS n_pieces",
        "decoded <=> text AS lossless",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    documents_df = table(spark, source, "documents")
    is_holdout = _in_fold(2, of=7)
    model = perplexity.train(documents_df.where(~is_holdout))
    return perplexity.score(documents_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.9 and keep one per cluster."""
    return embeddings.near_duplicates(table(spark, source, "embeddings"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page based on the crawl policy and the aliases that the pages declare."""
    pages_df = table(spark, source, "pages")
    rules_df = from_rows(spark, URL_RULES, "host string, path string, action string")
    classified_df = url_filter.classify_urls(
        pages_df.select("page_id", "url"),
        rules_df,
        url_filter.extract_page_links(pages_df),
    )
    return classified_df.drop("url")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the words in each document that overlap with a benchmark passage."""
    documents_df, benchmark_df = (
        table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(documents_df, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(array_size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_file_index(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    tokenizer_path = _resolve_tokenizer_path(tokenizers, WORD_TOKENIZER)
    encoder = token_files.Encoder(tokenizer_path, END_OF_DOCUMENT, by_word=True)
    output_dir = token_files.write(table(spark, source, "documents"), encoder, target)
    tokens_df = token_files.read(spark, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language and flag documents that match no trained language."""
    documents_df = table(spark, source, "documents")
    return language_id.identify(
        documents_df, train_language_models(spark, source)
    ).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity."""
    scored_df = toxicity.score(
        table(spark, source, "documents"), train_toxicity_model(spark, source)
    )
    is_holdout = _is_toxicity_holdout().alias("held_out")
    return scored_df.select("doc_id", is_holdout, "score", "predicted")


def train_language_models(
    spark: SparkSession, source: str
) -> language_id.LanguageModels:
    """Train character n-gram models on two thirds of the corpus."""
    documents_df = table(spark, source, "documents")
    return language_id.train(documents_df.where(~_is_language_holdout()))


def train_toxicity_model(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on four fifths of the corpus's labels."""
    labels_df = table(spark, source, "labels").where(~_is_toxicity_holdout())
    return toxicity.train(table(spark, source, "documents"), labels_df)


def load_piece_model(tokenizers: str | None = None) -> pieces.PieceModel:
    """Load the SentencePiece model used to encode the corpus."""
    return pieces.PieceModel(_resolve_tokenizer_path(tokenizers, PIECE_MODEL))


def _is_language_holdout() -> Column:
    return _in_fold(1, of=3)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, *, of: int) -> Column:
    """Check whether the CRC32 of a document's id assigns it to this fold. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
