from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm import tallies, task_files
from fundlake.llm.arrays import mix64
from fundlake.llm.hash_arrays import HashCache, HashIndex, HashTable, group_by_shard
from fundlake.llm.words import Words
from fundlake.llm.workers import quoted_column, iter_slices, with_arrow_columns
from tests.llm.corpora import make_documents_df, with_conflicting_columns


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \n\0é", max_size=40), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [(text or "").encode().lower().split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    flat_words = [word for tokens in expected for word in tokens]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_index_finds_only_indexed_hashes(key_type, size):
    hashes = mix64(np.arange(1, 10_001))
    index, order = HashIndex.build(hashes[:size], 6, key_type)
    positions = index.find(hashes)
    assert order[positions[:size]].tolist() == list(range(size))
    assert (positions[size:] == -1).all()


def test_persisted_hash_table_returns_counts_per_key(tmp_path):
    table = HashTable(f"file:{tmp_path}/with blank", 5, 2)
    hashes = mix64(np.arange(1, 9001))
    counts = np.stack([np.arange(9000) % 3, np.arange(9000) % 700 << 40])
    order, bounds = group_by_shard(hashes[:8000], 5)
    for shard in range(5):
        shard_indices = order[bounds[shard] : bounds[shard + 1]]
        table.write(shard, hashes[shard_indices], counts[:, shard_indices], np.uint32)
    counts[:, 8000:] = 0
    assert (table.lookup(hashes) == counts).all()


def test_task_file_writes_are_atomic(tmp_path):
    with pytest.raises(ZeroDivisionError), task_files.created(
        f"{tmp_path}/file"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not (tmp_path / "file").exists()
    for _ in range(2):
        with task_files.created(f"{tmp_path}/file") as stream:
            stream.write(b"whole")
    assert task_files.read_buffer(f"{tmp_path}/file") == b"whole"


def test_counts_are_aggregated_across_tasks_with_skewed_keys(spark):
    keys_df = spark.range(0, 30_000, 1, 7).selectExpr(
        "if(id % 3 = 0, -1, xxhash64(id % 500)) AS key"
    )
    expected = Counter(row.key for row in keys_df.collect())

    def count_keys(batch):
        yield tallies.sum_by_key([batch["key"].to_numpy()], [np.ones(len(batch))])

    def compare_counts(shard, key_counts):
        return [
            key_counts.shape[1],
            sum(expected[key] == total for key, total in key_counts.T),
            1,
        ], ()

    messages = tallies.gather(
        tallies.scatter(keys_df, count_keys, 1, 4), compare_counts, 1, 2, 4
    )
    assert tallies.collect_counts(messages).tolist() == [
        len(expected),
        len(expected),
        4,
    ]


def test_slices_cover_all_rows_and_split_at_large_rows():
    texts = pa.array(["a", None, "b" * 50, "c" * 50, "d", "e"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 20)
    ] == [(0, 2), (2, 3), (3, 6)]
    assert list(iter_slices(texts[:0])) == []


def test_hash_cache_returns_correct_values_despite_slot_collisions():
    cache = HashCache(2, size=24 * 100)
    hashes = mix64(np.arange(1, 301))
    miss_counts = []
    rows = np.arange(600.0).reshape(300, 2)

    def compute_missing(missing):
        miss_counts.append(len(missing))
        return rows[missing]

    assert all((cache.get(hashes, compute_missing) == rows).all() for _ in range(3))
    assert miss_counts[0] == 300 and 199 <= miss_counts[1] < 220


def test_arrow_columns_replace_existing_columns_and_are_evaluated_once(spark, capsys):
    df = with_conflicting_columns(
        make_documents_df(spark, [(1, "abc"), (2, "")]), "SIZE"
    )
    result_df = with_arrow_columns(
        df,
        [quoted_column("text")],
        lambda texts: [list(map(len, texts.to_pylist()))],
        "size int",
    ).where("size > 0")
    assert result_df.columns == [
        *(name for name in df.columns if name != "SIZE"),
        "size",
    ]
    assert [(row["a.b"], row["size"]) for row in result_df.collect()] == [("a.b", 3)]
    result_df.select("size").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
