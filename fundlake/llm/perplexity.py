"""Perplexity scoring with a word n-gram model, to separate fluent prose from low-quality text.

The model is interpolated modified Kneser-Ney, counted in Spark over all training texts, stored as
sorted hash arrays and memory-mapped by the scoring workers. Scoring needs no shuffle.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
A null text is treated as empty, so it has only the end token. Duplicate rows are all counted.
"""

import json
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import kneser_ney, tallies, task_files
from fundlake.llm.arrays import reduce_segments, hash_tuples
from fundlake.llm.hash_arrays import HashTable
from fundlake.llm.kneser_ney import KneserNey
from fundlake.llm.words import Words
from fundlake.llm.workers import quoted_column, iter_slices, with_arrow_columns
from fundlake.storage import files

_END_HASH = 0
_UNKNOWN_SYMBOL = kneser_ney.START_SYMBOL + 1
_SLICE_SIZE = 1 << 21
# A low estimate, used to choose the shard count before the vocabulary size is known.
_BYTES_PER_NEW_WORD = 32
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class Vocabulary:
    """A persisted mapping from each training token to its symbol and count."""

    folder: str
    shards: int
    n_tokens: int
    n_distinct: int

    def lookup(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's symbol and training count, and the text offsets."""
        tokens, offsets = _tokenize(texts)
        symbols, counts = self._table.lookup(hash_tuples([tokens]), repeats=True)
        return np.maximum(symbols, _UNKNOWN_SYMBOL), counts, offsets

    @cached_property
    def _table(self) -> HashTable:
        return HashTable(self.folder, self.shards, 2)


@dataclass(frozen=True)
class WordModel:
    """A lightweight handle to a model's files."""

    vocabulary: Vocabulary
    grams: KneserNey

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WordModel":
        """Load a model that ``train`` has finished writing to ``model_dir``."""
        metadata = json.loads(files.read_text(spark, f"{model_dir}/model.json"))
        return cls(Vocabulary(**metadata["vocabulary"]), KneserNey(**metadata["grams"]))


def train(
    documents_df: DataFrame,
    output_dir: str | None = None,
    *,
    text: str = "text",
    order: int = 3,
    tokens_per_shard: int = 1_000_000,
) -> WordModel:
    """Train a model on all texts and write it to a new ``output_dir``, or to scratch space.

    One shard is created per ``tokens_per_shard`` tokens, which bounds task memory. A model trained
    on no texts has only the unknown token and gives every text a score of 0.
    """
    spark = documents_df.sparkSession
    output_dir = task_files.resolve_output_dir(spark, output_dir)
    texts = documents_df.select(quoted_column(text).cast("string").alias("text"))
    vocabulary = _build_vocabulary(texts, f"{output_dir}/vocabulary", tokens_per_shard)

    def iter_sequences(batch):
        for row_slice in iter_slices(batch["text"], _SLICE_SIZE):
            symbols, _, offsets = vocabulary.lookup(batch["text"][row_slice])
            yield kneser_ney.pad_sequences(symbols, offsets, order)[0]

    n_shards = vocabulary.n_tokens // tokens_per_shard + 1
    model = WordModel(
        vocabulary,
        kneser_ney.estimate(texts, iter_sequences, output_dir, order, n_shards),
    )
    files.create_text(spark, f"{output_dir}/model.json", json.dumps(asdict(model)))
    return model


def score(
    documents_df: DataFrame, model: WordModel, *, text: str = "text"
) -> DataFrame:
    """Add language model scores for each row's full text.

    ``score`` is the log10 probability and ``perplexity`` is the inverse probability per token.
    ``n_known`` of the ``n_tokens`` occurred in training. ``base_score`` is the score under an
    add-one smoothed unigram model, which distinguishes rare words from unusual word order.
    """
    input_columns = [quoted_column(text).cast("string")]
    return with_arrow_columns(
        documents_df,
        input_columns,
        partial(_score_texts, model),
        _SCORE_SCHEMA,
        _SLICE_SIZE,
    )


def _score_texts(model: WordModel, texts: pa.Array) -> list[np.ndarray]:
    vocabulary = model.vocabulary
    symbols, counts, offsets = vocabulary.lookup(texts)
    sequence, positions = kneser_ney.pad_sequences(symbols, offsets, model.grams.order)
    log_probs = reduce_segments(model.grams.log10(sequence)[positions], offsets)
    unigram_log_probs = np.log10(
        (counts + 1) / (vocabulary.n_tokens + vocabulary.n_distinct + 1)
    )
    n_tokens = np.diff(offsets)
    n_known = reduce_segments(counts > 0, offsets)
    return [
        n_tokens,
        n_known,
        reduce_segments(unigram_log_probs, offsets),
        log_probs,
        10 ** (-log_probs / n_tokens),
    ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_HASH)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _build_vocabulary(
    texts: DataFrame, output_dir: str, tokens_per_shard: int
) -> Vocabulary:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    table = HashTable(
        output_dir, total_bytes // (_BYTES_PER_NEW_WORD * tokens_per_shard) + 1, 2
    )

    def count_tokens(batch):
        for row_slice in iter_slices(batch["text"], _SLICE_SIZE):
            tokens, _ = _tokenize(batch["text"][row_slice])
            yield tallies.sum_by_key([tokens], [np.ones(len(tokens))])

    def write_shard(shard, token_counts):
        tokens, counts = token_counts[
            :, np.lexsort((token_counts[0], -token_counts[1]))
        ]
        # Assign small symbols to frequent tokens so that the n-grams compress well.
        symbols = np.arange(len(tokens)) * table.shards + shard + _UNKNOWN_SYMBOL + 1
        table.write(
            shard, hash_tuples([tokens]), np.stack([symbols, counts]), np.uint64
        )
        return [int(counts.sum()), len(tokens)], ()

    partial_counts_df = tallies.scatter(texts, count_tokens, 1, table.shards)
    totals = tallies.collect_counts(
        tallies.gather(partial_counts_df, write_shard, 1, 2, table.shards)
    )
    return Vocabulary(output_dir, table.shards, *totals.tolist())
