"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

A BPE model starts from characters and keeps a priority queue of adjacent pairs that form a piece.
It merges the highest-scoring candidate, the leftmost in a tie, until none is left. With dropout
some candidates are skipped, so occurrences of the same word are segmented differently; see
Provilkov et al., "BPE-Dropout" (ACL 2020). Each skip is decided by a hash of the seed, the row's
key, the position and the piece. The result therefore doesn't depend on partitioning or retries,
and changing the seed gives a new segmentation for another epoch.
"""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_array,
    flatten_list_array,
    mix64,
    concat_ranges,
)
from fundlake.llm.hash_arrays import HashIndex
from fundlake.llm.workers import quoted_column, with_arrow_columns

_SPACE_MARK = "\u2581"
_SLICE_SIZE = 1 << 18
_PROBE_TEXT = "  The quick\tﬁx, Ünïcode  and 1234 unbelievable tokenizations\n"

# A queue entry packs three fields into one integer: score rank, position in the word, piece id.
_RANK_SHIFT, _PLACE_SHIFT = 32, 24
_PIECE_MASK = (1 << _PLACE_SHIFT) - 1
_NO_MERGE = np.iinfo(np.int64).max
# Words are bucketed by these maximum lengths for vectorized merging; longer words use a heap.
_WIDTHS = (4, 8, 12, 20, 64)
_PAIR_FILTER_BITS = 20


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalization.

    Other models cannot be decoded losslessly and raise ``ValueError``. Without dropout the ids
    match those of the ``sentencepiece`` library, except that a literal U+2581 is encoded as bytes,
    whereas the library would turn it into a space.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        special_predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_predicates)
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._unknown = model.unk_id()
        # Sentinel symbol for out-of-vocabulary characters and for the end of a text.
        self._other = len(model)
        self._index_pieces(piece_to_id)
        self._index_merges(piece_to_id, model)
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)[
            0
        ].as_py()
        if self._unknown in self._byte_ids or probe_ids != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_file} is not a lossless BPE model with byte fallback"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids, with dropout seeded by its 64-bit key."""
        delimited_texts = [f" {text}\0" if text else "\0" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in delimited_texts])
        text_ends = np.cumsum(lengths) - 1
        code_points = np.frombuffer(
            "".join(delimited_texts).encode("utf-32-le"), np.uint32
        )
        symbols = self._of_character.take(code_points, mode="clip")
        symbols[text_ends] = self._other
        salts = mix64(concat_ranges(mix64(keys).view(np.int64), lengths))
        piece_starts = np.flatnonzero(
            _BpeMergeState(self, symbols, salts, dropout).run()
        )

        symbols = symbols[piece_starts]
        id_counts = np.ones(len(piece_starts), np.int64)
        text_ends = np.searchsorted(piece_starts, text_ends)
        id_counts[text_ends] = 0
        fallback_indices = np.flatnonzero((symbols == self._other) & (id_counts > 0))
        code_points = code_points[piece_starts[fallback_indices]]
        id_counts[fallback_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, id_counts)
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._other] = self._byte_ids[fallback_bytes]
        offsets = np.concatenate([[0], np.cumsum(id_counts)[text_ends]])
        return pa.ListArray.from_arrays(
            offsets, ids.astype(np.int32), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of piece ids to text."""
        ids, offsets = flatten_list_array(id_lists)
        ids = ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._other), ids, self._unknown)
        data, byte_offsets = flatten_binary_array(self._surfaces.take(ids))
        return [
            (
                str(data[start:end], "utf-8", "replace").removeprefix(" ")
                if is_valid
                else None
            )
            for (start, end), is_valid in zip(
                pairwise(byte_offsets[offsets]),
                id_lists.is_valid().to_pylist(),
                strict=True,
            )
        ]

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge queue entry for each symbol pair, with the position field unset."""
        return self._entries[self._pairs.find(_hash_pairs(left, right))]

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Test adjacent characters. False means no piece contains the pair, so no merge spans it."""
        return self._inner_pairs[_filter_slots(left, right)]

    def _index_pieces(self, piece_to_id: dict[str, int]) -> None:
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._of_character = np.full(max(code_point_to_id) + 2, self._other)
        self._of_character[list(code_point_to_id)] = list(code_point_to_id.values())
        self.lengths = np.ones(self._other + 1, np.int64)
        self.lengths[list(piece_to_id.values())] = list(map(len, piece_to_id))
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self._unknown] = "\ufffd".encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self._other)]
        )

    def _index_merges(
        self, piece_to_id: dict[str, int], model: SentencePieceProcessor
    ) -> None:
        left_ids, right_ids, merged_ids, left_chars, right_chars = np.array(
            [
                (
                    piece_to_id[piece[:split]],
                    piece_to_id[piece[split:]],
                    piece_id,
                    *map(ord, piece[split - 1 :][:2]),
                )
                for piece, piece_id in piece_to_id.items()
                for split in range(1, len(piece))
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id
            ]
        ).T
        ranks = np.unique(
            np.negative(model.get_score(merged_ids.tolist())), return_inverse=True
        )[1]
        self._pairs, order = HashIndex.build(_hash_pairs(left_ids, right_ids))
        self._entries = np.append((ranks << _RANK_SHIFT | merged_ids)[order], _NO_MERGE)
        self._inner_pairs = np.zeros(1 << _PAIR_FILTER_BITS, bool)
        adjacent_symbols = self._of_character.take(
            [left_chars, right_chars], mode="clip"
        )
        self._inner_pairs[_filter_slots(*adjacent_symbols)] = True


class _BpeMergeState:
    """Merge queues for a batch of texts. Each word has its own, since merges never cross words.

    A candidate is identified by its *boundary*, the index of the first character of its right half.
    A piece's id is stored in ``symbols`` at its first and last character, where lookups from
    adjacent pieces read it.
    """

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.salts = salts
        self.skip_below = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.starts_piece = np.ones(len(symbols), bool)

    def run(self) -> np.ndarray:
        """Drain all merge queues and return a mask of the characters that start a piece."""
        may_merge = self.model.may_join(self.symbols[:-1], self.symbols[1:])
        offsets = np.concatenate(
            [[0], np.flatnonzero(~may_merge) + 1, [len(self.symbols) - 1]]
        )
        starts, lengths = offsets[:-1], np.diff(offsets)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            word_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._run_side_by_side(starts[word_indices], lengths[word_indices], width)
        for word_index in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._run_on_heap(starts[word_index], lengths[word_index])
        return self.starts_piece

    def _run_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Store each word's queue as a matrix column, and apply every column's best merge per step."""
        queues = np.full((width + 1, len(starts)), _NO_MERGE)
        flat_queues = queues.ravel()

        def enqueue(word_indices, boundaries):
            positions = boundaries - starts[word_indices]
            entries = self._candidates(boundaries)
            flat_queues[positions * len(starts) + word_indices] = (
                entries | positions << _PLACE_SHIFT
            )

        enqueue(
            np.repeat(np.arange(len(starts)), lengths - 1),
            concat_ranges(starts + 1, lengths - 1),
        )
        while len(
            word_indices := np.flatnonzero(
                (best_entries := queues.min(axis=0)) != _NO_MERGE
            )
        ):
            best_entries = best_entries[word_indices]
            positions = best_entries >> _PLACE_SHIFT & 0xFF
            flat_queues[positions * len(starts) + word_indices] = _NO_MERGE
            for boundaries in self._merge(
                starts[word_indices] + positions, best_entries & _PIECE_MASK
            ):
                enqueue(word_indices, boundaries)

    def _run_on_heap(self, start: int, length: int) -> None:
        heap, latest_entries = [], {}

        def enqueue(boundaries):
            for boundary, entry in zip(
                boundaries.tolist(), self._candidates(boundaries).tolist()
            ):
                latest_entries[boundary] = entry
                if entry != _NO_MERGE:
                    heapq.heappush(heap, (entry >> _RANK_SHIFT, boundary, entry))

        enqueue(np.arange(start + 1, start + length))
        while heap:
            _, boundary, entry = heapq.heappop(heap)
            if latest_entries[boundary] == entry:
                enqueue(np.array(self._merge(boundary, entry & _PIECE_MASK)))

    def _candidates(self, boundaries: np.ndarray) -> np.ndarray:
        """Return each boundary's merge entry, or ``_NO_MERGE`` if it has none or dropout skips it."""
        entries = self.model.merges(
            self.symbols[boundaries - 1], self.symbols[boundaries]
        )
        dropout_hashes = mix64(
            self.salts[boundaries] + (entries & _PIECE_MASK).view(np.uint64)
        )
        entries[np.flatnonzero(dropout_hashes < self.skip_below)] = _NO_MERGE
        return entries

    def _merge(self, boundaries, piece_ids):
        """Merge the pair at each boundary and return the start and end boundaries of the results."""
        starts = boundaries - self.model.lengths[self.symbols[boundaries - 1]]
        ends = starts + self.model.lengths[piece_ids]
        self.symbols[starts] = self.symbols[ends - 1] = piece_ids
        self.starts_piece[boundaries] = False
        return starts, ends


def encode(
    documents_df: DataFrame,
    model: PieceModel,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``piece_ids`` column, skipping each candidate merge with probability ``dropout``.

    Rows with the same key and text get the same ids; a null key is treated like any other key. A
    null text encodes to null, and an empty text to an empty array.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        documents_df,
        [
            quoted_column(text).cast("string"),
            F.xxhash64(F.lit(seed).cast("long"), quoted_column(key)),
        ],
        lambda texts, keys: [
            broadcast_model.value.encode(texts, keys.to_numpy(), dropout)
        ],
        "piece_ids array<int>",
        _SLICE_SIZE,
    )


def decode(
    encoded_df: DataFrame, model: PieceModel, *, ids: str = "piece_ids"
) -> DataFrame:
    """Decode the piece ids into a ``decoded`` text column. A null list decodes to null.

    Control ids are omitted. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        encoded_df,
        [quoted_column(ids)],
        lambda id_lists: [broadcast_model.value.decode(id_lists)],
        "decoded string",
    )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left << _PLACE_SHIFT | right).view(np.uint64) * GOLDEN_RATIO_64


def _filter_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_hash_pairs(left, right) >> 64 - _PAIR_FILTER_BITS).view(np.int64)
