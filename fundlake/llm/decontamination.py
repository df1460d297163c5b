"""Detect benchmark contamination in documents to keep test sets out of the training data.

Texts are normalised by lowercasing A-Z and collapsing each run of non-alphanumeric ASCII characters
into a single space. All word n-grams from the benchmark's questions and answers are added to an
Aho-Corasick automaton. It scans each document once, without a shuffle, and matches are mapped back
to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.arrays import lengths_to_offsets
from fundlake.llm.words import SPACE_BYTE, Words, make_translation_table
from fundlake.llm.workers import quoted_column, with_arrow_columns
from fundlake.storage.scratch import materialize

_NORMALISATION_TABLE = make_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, contaminated boolean"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_states: int = 8_000_000,
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with a benchmark item.

    N-grams are extracted separately from each of an item's ``fields`` (e.g. question and answer).
    A field with at least one but fewer than ``window`` words yields a single pattern. Null texts
    have no words. Adds the following columns:

    - ``n_words``: number of words in the document.
    - ``n_hit``: number of words covered by a match.
    - ``item_ids``: matched item ids as sorted strings. Items with a null id match but aren't listed.
    - ``spans``: maximal runs of matched words, each covering ``text[start:end]`` in code points.
    - ``contaminated``: whether the document has any match.

    Each automaton is limited to ``max_states`` states, at about 50 bytes per state on every worker.
    Larger benchmarks are sharded, which costs one scan per shard and gives the same result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    match_cols = [F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)]
    items_df = benchmark.select(
        quoted_column(item_id).cast("string"),
        F.explode(F.array(*(quoted_column(field).cast("string") for field in fields))),
    )
    for shard_idx, shard in enumerate(
        _build_pattern_shards(items_df, window, max_states)
    ):
        broadcast_shard = documents.sparkSession.sparkContext.broadcast(shard)
        documents = with_arrow_columns(
            materialize(documents) if shard_idx else documents,
            [quoted_column(text).cast("string"), *match_cols],
            lambda *columns, broadcast_shard=broadcast_shard: broadcast_shard.value.mark(
                *columns
            ),
            _RESULT_SCHEMA,
        )
        match_cols = [F.col("item_ids"), F.col("spans")]
    return documents


class _PatternShard:
    """Normalised, space-padded n-gram patterns (one character per byte) and their item ids."""

    def __init__(self, ids_by_pattern: dict[str, set[str | None]]):
        self._windows = list(ids_by_pattern)
        self._items = [ids - {None} for ids in ids_by_pattern.values()]
        self._sizes = np.array(
            [pattern.count(" ") - 1 for pattern in ids_by_pattern], np.int64
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(self._windows):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        return automaton

    def mark(self, texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> list:
        """Return the result columns, merging new matches with those from previous shards."""
        words = Words.of(texts, _NORMALISATION_TABLE)
        item_ids, spans = item_ids.to_pylist(), spans.to_pylist()
        for row, normalised in enumerate(
            _normalise_texts(words) if self._windows else ()
        ):
            matches = np.fromiter(
                self._automaton.iter(normalised), np.dtype((np.int64, 2))
            )
            if len(matches):
                matched_ids = (
                    self._items[pattern_id] for pattern_id in np.unique(matches[:, 1])
                )
                item_ids[row] = sorted(set(item_ids[row]).union(*matched_ids))
                spans[row] = self._spans(words, row, matches, spans[row])
        n_hit = np.array(
            [sum(span["n_words"] for span in row) for row in spans], np.int64
        )
        return [words.counts, n_hit, item_ids, spans, n_hit > 0]

    def _spans(
        self, words: Words, row: int, matches: np.ndarray, previous_spans: list[dict]
    ) -> list:
        word_slice = slice(*words.bounds[row : row + 2])
        text_offset = words.origins[row]
        starts = words.starts[word_slice] - text_offset
        ends = words.ends[word_slice] - text_offset
        # A match ends on the space after its last word.
        match_ends = np.searchsorted(
            lengths_to_offsets(ends - starts + 1), matches[:, 0]
        )
        start_counts = np.bincount(
            match_ends - self._sizes[matches[:, 1]], minlength=len(starts) + 1
        )
        is_hit = (
            np.cumsum(
                start_counts - np.bincount(match_ends, minlength=len(start_counts))
            )
            > 0
        )
        for span in previous_spans:
            is_hit[span["first_word"] :][: span["n_words"]] = True
        char_offsets = lengths_to_offsets(
            words.data[text_offset : words.origins[row + 1]] >> 6 != 0b10
        )
        return [
            {
                "start": char_offsets[starts[start_word]],
                "end": char_offsets[ends[end_word - 1]],
                "first_word": start_word,
                "n_words": end_word - start_word,
            }
            for start_word, end_word in np.flatnonzero(
                np.diff(is_hit, prepend=False)
            ).reshape(-1, 2)
        ]


def _normalise_texts(words: Words) -> Iterator[str]:
    """Return each text's words joined and padded with single spaces, one character per byte."""
    keep_mask = words.data != SPACE_BYTE
    keep_mask[words.ends] = keep_mask[0] = True
    joined = words.data[keep_mask].tobytes().decode("latin-1")
    offsets = lengths_to_offsets(words.ends - words.starts + 1)[words.bounds].tolist()
    return (joined[first : last + 1] for first, last in zip(offsets, offsets[1:]))


def _build_pattern_shards(
    items_df: DataFrame, window: int, max_states: int
) -> Iterator[_PatternShard]:
    """Pack patterns into as few shards as ``max_states`` allows. Yields at least one, even if empty."""
    ids_by_pattern, num_states = defaultdict(set), 0
    for item_id, pattern in _windows(items_df, window):
        if pattern not in ids_by_pattern:
            if ids_by_pattern and num_states + len(pattern) > max_states:
                yield _PatternShard(ids_by_pattern)
                ids_by_pattern, num_states = defaultdict(set), 0
            num_states += len(pattern)
        ids_by_pattern[pattern].add(item_id)
    yield _PatternShard(ids_by_pattern)


def _windows(items_df: DataFrame, window: int) -> Iterator[tuple[str | None, str]]:
    for rows in batched(items_df.toLocalIterator(), 1000):
        ids, texts = zip(*rows, strict=True)
        normalised = _normalise_texts(
            Words.of(pa.array(texts, pa.string()), _NORMALISATION_TABLE)
        )
        for item_id, text in zip(ids, normalised, strict=True):
            words = text.split(" ")[1:-1]
            for start in range(max(len(words) - window + 1, bool(words))):
                yield item_id, f" {' '.join(words[start : start + window])} "
