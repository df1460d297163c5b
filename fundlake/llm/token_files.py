"""Read and write token ids as flat binary files that a trainer can memory-map.

Documents are range-partitioned by id, and each task tokenises and writes one shard::

    000007.tokens    the concatenated token ids of its documents, as little-endian uint16 or uint32
    000007.offsets   little-endian uint64: each document's start offset in the shard, then the end offset
    000007.ids       Parquet: the id of each document
    manifest/        Parquet: each shard's dtype, counts and ``base``

A shard's base is the prefix sum of the token counts before it, so ``base + offset`` is a position
in the whole corpus and tasks can write independently. The manifest is written last.
"""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlake.llm import task_files
from fundlake.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
)
from fundlake.llm.workers import quoted_column, map_batches, iter_slices
from fundlake.storage import files

_SLICE_SIZE = 1 << 23
_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_LENGTH = 32
_PROBE_TEXT = "It's 12  o'clock,\tisn't it?\n\n Ünïcode (too). "


class Encoder:
    """Encode texts with a ``tokenizers`` tokenizer file, appending ``end_id`` to each document.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently.
    Each distinct word is then encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, *, by_word: bool = False):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoding, *word_encodings = tokenizer.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        if by_word and text_encoding.ids != [
            token for encoding in word_encodings for token in encoding.ids
        ]:
            raise ValueError(
                f"{tokenizer_file} does not encode words apart from each other"
            )
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._definition = tokenizer.to_str()
        self._end_id = end_id
        self._by_word = by_word
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        texts = texts.fill_null("")
        if self._by_word:
            words, word_offsets = flatten_list_array(pc.ascii_split_whitespace(texts))
            data, offsets = flatten_binary_array(
                self._encode_words(words.dictionary_encode())
            )
            offsets = offsets[word_offsets]
        else:
            data, offsets = flatten_binary_array(
                pa.array(self._packed(texts.to_pylist()), pa.large_binary())
            )
        offsets = offsets // self.dtype.itemsize
        token_ids = np.insert(data.view(self.dtype), offsets[1:], self._end_id)
        return token_ids, offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.DictionaryArray) -> pa.Array:
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, unique_words))
        cache_misses = [i for i, token_ids in enumerate(packed) if token_ids is None]
        for i, token_ids in zip(
            cache_misses,
            self._packed([unique_words[i] for i in cache_misses]),
            strict=True,
        ):
            packed[i] = token_ids
            # No eviction is needed: word frequencies are so skewed that common words are cached early.
            if (
                len(self._known) < _REMEMBERED_WORDS
                and len(unique_words[i]) <= _REMEMBERED_LENGTH
            ):
                self._known[unique_words[i]] = token_ids
        return pa.array(packed, pa.large_binary()).take(words.indices)

    def _packed(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 256):
            batch = texts[start : start + 256]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.dtype).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


def write(
    documents: DataFrame,
    encoder: Encoder,
    folder: str | None = None,
    *,
    id: str = "doc_id",
    text: str = "text",
) -> str:
    """Tokenise all rows and write them, sorted by integer id, to a new ``folder`` or to scratch.

    Null texts are treated as empty and produce only the end token. Null ids sort last, and ties on
    id are broken by a hash of the text. Returns the output directory.
    """
    spark = documents.sparkSession
    folder = task_files.resolve_output_dir(spark, folder)
    texts_df = documents.select(
        quoted_column(id).cast("long").alias("doc_id"),
        quoted_column(text).cast("string").alias("text"),
    )
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    shards_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(_write_shard, folder, spark.sparkContext.broadcast(encoder)),
        "shard int, dtype string, n_documents long, n_tokens long",
    )
    base_offset = F.expr("sum(n_tokens) OVER (ORDER BY shard) - n_tokens")
    shards_df.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")
    return folder


def read(spark: SparkSession, folder: str, *, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    Token ids are returned as an array or, if ``packed``, as little-endian uint32 bytes.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        spark.read.parquet(f"{folder}/manifest").repartitionById(
            num_partitions, "shard"
        ),
        partial(_read_shards, files.to_absolute_uri(spark, folder), packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}",
    )


def open_shard(folder: str, shard_id: int, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's tokens and document offsets, memory-mapped where possible."""
    tokens, offsets = (
        task_files.read_buffer(f"{folder}/{shard_id:06d}.{extension}")
        for extension in ("tokens", "offsets")
    )
    return np.frombuffer(tokens, dtype), np.frombuffer(offsets, "<u8")


def _write_shard(
    folder: str, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = shared.value
    shard_id = TaskContext.get().partitionId()
    n_documents = n_tokens = 0
    with (
        task_files.created(f"{folder}/{shard_id:06d}.tokens") as tokens_file,
        task_files.created(f"{folder}/{shard_id:06d}.offsets") as offsets_file,
        task_files.created(f"{folder}/{shard_id:06d}.ids") as doc_ids_file,
        pq.ParquetWriter(
            doc_ids_file, first_batch.select(["doc_id"]).schema
        ) as doc_id_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_id_writer.write(batch.select(["doc_id"]))
            n_documents += len(batch)
            for row_slice in iter_slices(batch["text"], _SLICE_SIZE):
                token_ids, offsets = encoder.encode(batch["text"][row_slice])
                tokens_file.write(token_ids)
                offsets_file.write((offsets[1:] + n_tokens).astype("<u8"))
                n_tokens += len(token_ids)
    yield [shard_id], [encoder.dtype.str], [n_documents], [n_tokens]


def _read_shards(
    folder: str, packed: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        tokens, offsets = open_shard(folder, entry["shard"], entry["dtype"])
        offsets = offsets.view(np.int64)
        with task_files.open_input_file(f"{folder}/{entry['shard']:06d}.ids") as source:
            doc_ids = (
                pq.ParquetFile(source)
                .read(use_threads=False)["doc_id"]
                .combine_chunks()
            )
        documents = pa.LargeListArray.from_arrays(offsets, tokens)
        for row_slice in iter_slices(documents):
            values, slice_offsets = flatten_list_array(documents[row_slice])
            if packed:
                token_ids = to_binary_array(
                    values.to_numpy().astype("<u4"), slice_offsets * 4
                )
            else:
                token_ids = pa.ListArray.from_arrays(slice_offsets, values)
            yield doc_ids[row_slice], offsets[row_slice] + entry["base"], np.diff(
                slice_offsets
            ), token_ids
