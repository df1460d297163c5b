"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the ``SubsequenceKernel`` over all pairs of their words,
approximated with Nyström landmarks. A sentence's margin is therefore a bias plus one weight per
word. Each word's weight is computed once, even for out-of-vocabulary words. An insult obfuscated with
inserted characters or spaced-out letters remains similar to its original spelling.

A text is scored by its two most toxic sentences. Labels may apply to sentences or to longer texts:
all sentences of a clean text are clean, and a toxic text is represented by a sentence that the
previous training pass classified as toxic. See Andrews et al., "Support Vector Machines for
Multiple-Instance Learning" (NIPS 2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched, compress
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    mix64,
    concat_ranges,
    reduce_segments,
    offsets_to_segment_ids,
    hash_tuples,
)
from fundlake.llm.hash_arrays import HashCache
from fundlake.llm.string_kernel import Landmarks, SubsequenceKernel
from fundlake.llm.words import Words
from fundlake.llm.workers import (
    quoted_column,
    map_batches,
    iter_slices,
    with_arrow_columns,
)
from fundlake.operators.frames import union_all

# Longer sentences and words are split so that they neither inflate scores nor mask toxic content.
_SENTENCE_WORDS, _WORD_LETTERS = 24, 40
_TRAINING_PASSES = 3
# Log odds ratio at which a word marks its sentence as toxic before the first training pass.
_MIN_TOXIC_WORD_SCORE = 4.0
# Places an empty sentence on the margin of the clean class.
_BIAS = -1.0
# Fraction of a text's second-highest sentence score that is added to the highest.
_RUNNER_UP_WEIGHT = 0.3
# The top score among clean sentences grows by about this fraction per tenfold increase in their count.
_LENGTH_PENALTY = 0.1
# A sentence on the margin gets a score of 0.05 or 0.95.
_SIGMOID_SLOPE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: Landmarks
    coefficients: np.ndarray
    _weights: HashCache = field(default_factory=lambda: HashCache(1), repr=False)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-adjusted margin from its top two sentences, or -1 if it has no words."""
        sentences = Sentences.of(texts)
        words = sentences.vocabulary

        def compute_weights(cache_misses):
            return self.landmarks.project(
                words.take(cache_misses).to_pylist(), self.coefficients
            )

        sentence_scores = sentences.sums(
            self._weights.get(Words.of(words).hashes(), compute_weights)[:, 0]
        )
        text_scores = reduce_segments(sentence_scores, sentences.texts, np.maximum)
        sentence_scores[sentences.worst(sentence_scores)] = 0
        text_scores += _RUNNER_UP_WEIGHT * reduce_segments(
            sentence_scores, sentences.texts, np.maximum
        )
        length_factor = 1 + _LENGTH_PENALTY * np.log10(
            np.maximum(np.diff(sentences.texts), 1)
        )
        return text_scores / length_factor + _BIAS


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences, each stored as a range of ``words`` that index into ``vocabulary``.

    A word is a whitespace-delimited token, lowercased and stripped of non-letters. Words are
    deduplicated within each sentence, so repeating a harmless word does not raise the score.
    """

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        tokens, token_offsets = flatten_list_array(
            pc.utf8_split_whitespace(_normalize_texts(texts))
        )
        tokens = tokens.dictionary_encode()
        token_ids = tokens.indices.to_numpy().astype(np.intp)
        ends_sentence = pc.match_substring_regex(tokens.dictionary, r"[.!?…。]\PL*$")
        vocabulary, word_ids, word_offsets = _extract_words(tokens.dictionary)
        counts = np.diff(word_offsets)[token_ids]
        word_ids = word_ids[concat_ranges(word_offsets[token_ids], counts)]
        word_offsets = lengths_to_offsets(counts)

        boundaries = np.zeros(len(word_ids) + 1, bool)
        boundaries[
            word_offsets[1:][ends_sentence.to_numpy(zero_copy_only=False)[token_ids]]
        ] = True
        boundaries[word_offsets[token_offsets]] = True
        boundaries[:-1] = (
            concat_ranges(0, np.diff(np.flatnonzero(boundaries))) % _SENTENCE_WORDS == 0
        )
        boundaries = np.flatnonzero(boundaries)
        texts = np.searchsorted(boundaries, word_offsets[token_offsets])

        unique_indices = np.sort(
            np.unique(
                offsets_to_segment_ids(boundaries) << 32 | word_ids, return_index=True
            )[1]
        )
        return cls(
            vocabulary,
            word_ids[unique_indices],
            np.searchsorted(unique_indices, boundaries),
            texts,
        )

    @classmethod
    def joined(cls, parts: Sequence["Sentences"]) -> "Sentences":
        """Concatenate the texts of all parts and merge their vocabularies."""
        words = (
            pa.DictionaryArray.from_arrays(part.words, part.vocabulary)
            for part in parts
        )
        words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
        sentence_offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.bounds) for part in parts])
        )
        text_offsets = lengths_to_offsets(
            np.concatenate([np.diff(part.texts) for part in parts])
        )
        return cls(
            words.dictionary, words.indices.to_numpy(), sentence_offsets, text_offsets
        )

    def spelled(self, sentence_ids: np.ndarray) -> list[list[str]]:
        """Decode the given sentences into lists of words."""
        encoded_sentences = (
            self.words[self.bounds[i] : self.bounds[i + 1]] for i in sentence_ids
        )
        return [
            self.vocabulary.take(word_ids).to_pylist() for word_ids in encoded_sentences
        ]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum or the maximum of each sentence's word weights, whichever is greater.

        This prevents benign words from cancelling out a word that would be toxic on its own.
        """
        weights = weights[self.words]
        return np.maximum(
            *(
                reduce_segments(weights, self.bounds, ufunc)
                for ufunc in (np.add, np.maximum)
            )
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each non-empty text's highest-scoring sentence, taking the first on ties."""
        order = np.lexsort((-scores, offsets_to_segment_ids(self.texts)))
        return order[self.texts[:-1][np.diff(self.texts) > 0]]


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    kernel: SubsequenceKernel = SubsequenceKernel(),
    num_landmarks: int = 640,
    cost: float = 2.0,
    max_texts: int = 5_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as 1 (toxic) or 0 (clean).

    Documents are sampled by a hash of the id, up to ``max_texts`` texts and ``max_bytes`` bytes, with
    half of each limit per class. Rows with a null id, text or label are ignored, and an id with both
    labels is treated as toxic. If either class is absent, the model classifies every text as clean.
    """
    texts_df = documents.select(
        quoted_column(id).alias("id"), quoted_column(text).cast("string").alias("text")
    )
    labels_df = labels.select(
        quoted_column(id).alias("id"),
        (quoted_column(label).cast("int") > 0).alias("toxic"),
    )
    sample_df = _sample_by_label(
        texts_df.dropna(), labels_df.dropna(), max_texts // 2, max_bytes // 2
    )

    def fit_partition(batches):
        if batches := list(batches):
            rows = pa.concat_batches(batches).sort_by("draw")
            is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
            model = fit(rows["text"], is_toxic, kernel, num_landmarks, cost)
            yield model.landmarks.words, model.coefficients

    # The sample is bounded, so one executor can train on it. Only the landmarks are collected.
    rows = map_batches(
        sample_df.repartition(1), fit_partition, "word string, coefficient double"
    ).collect()
    landmarks = Landmarks(kernel, [row.word for row in rows])
    return ToxicityModel(landmarks, np.array([row.coefficient for row in rows]))


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    num_landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Fit a model in memory. ``cost`` (the SVM's C) trades training error against margin width.

    Half of the landmarks are the most discriminative words. The rest are added between passes by
    hard negative mining: they are words from clean texts that the previous pass scored as toxic.
    """
    sentences = Sentences.joined(
        [Sentences.of(texts[row_slice]) for row_slice in iter_slices(texts)]
    )
    keep_mask = _near_dedup_mask(sentences)
    if not (is_toxic & keep_mask).any() or not (~is_toxic & keep_mask).any():
        return ToxicityModel(Landmarks(kernel, []), np.empty(0))
    toxic_freqs, clean_freqs = (
        _document_frequencies(sentences, keep_mask & mask)
        for mask in (is_toxic, ~is_toxic)
    )
    prior = (is_toxic & keep_mask).sum() / keep_mask.sum()
    log_odds = np.log((toxic_freqs + prior) / prior) - np.log(
        (clean_freqs + 1 - prior) / (1 - prior)
    )
    landmark_ids = np.argsort(-log_odds, kind="stable")[: num_landmarks // 2]
    log_odds = np.minimum(log_odds, _MIN_TOXIC_WORD_SCORE)
    sentence_scores = reduce_segments(
        log_odds[sentences.words], sentences.bounds, np.maximum
    )

    text_ids = offsets_to_segment_ids(sentences.texts)
    hard_negatives = np.empty(0, np.int64)
    for remaining_passes in reversed(range(_TRAINING_PASSES)):
        top_sentence_ids = sentences.worst(sentence_scores)
        top_sentence_ids = top_sentence_ids[keep_mask[text_ids[top_sentence_ids]]]
        hard_negatives = np.union1d(
            hard_negatives, top_sentence_ids[~is_toxic[text_ids[top_sentence_ids]]]
        )
        example_ids = np.concatenate(
            [top_sentence_ids[is_toxic[text_ids[top_sentence_ids]]], hard_negatives]
        )
        landmarks = Landmarks(
            kernel, sentences.vocabulary.take(landmark_ids).to_pylist()
        )
        model = _fit_sentences(
            landmarks,
            sentences.spelled(example_ids),
            is_toxic[text_ids[example_ids]],
            cost,
        )
        if remaining_passes:
            weights = landmarks.project(
                sentences.vocabulary.to_pylist(), model.coefficients
            )
            sentence_scores = sentences.sums(weights) + _BIAS
            # Cap scores so any toxic sentence can represent its text; otherwise milder insults are never learned.
            np.minimum(
                sentence_scores, 0, out=sentence_scores, where=is_toxic[text_ids]
            )
            false_positive_scores = weights * np.log1p(clean_freqs)
            false_positive_scores[landmark_ids] = -np.inf
            num_to_add = (num_landmarks - len(landmark_ids)) // remaining_passes
            landmark_ids = np.union1d(
                landmark_ids,
                np.argsort(-false_positive_scores, kind="stable")[:num_to_add],
            )
    return model


def score(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a per-document ``score`` in [0, 1] and a ``predicted`` label (1 if score >= 0.5, else 0).

    Texts that are null or contain no letters are classified as clean, with a score of 0.05.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts):
        scores = (
            1 + np.tanh(_SIGMOID_SLOPE / 2 * broadcast_model.value.margins(texts))
        ) / 2
        return [scores, (scores >= 0.5).astype(np.int32)]

    input_cols = [quoted_column(text).cast("string")]
    return with_arrow_columns(
        documents, input_cols, score_batch, "score double, predicted int"
    )


def _sample_by_label(
    texts_df: DataFrame, labels_df: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Take a stratified sample with per-label limits, selecting on ids and sizes to avoid shuffling text."""
    sizes_df = texts_df.groupBy("id").agg(F.max(F.octet_length("text")).alias("size"))
    labelled_df = (
        labels_df.groupBy("id").agg(F.max("toxic").alias("toxic")).join(sizes_df, "id")
    )
    labelled_df = labelled_df.where(F.col("size") <= max_bytes).withColumn(
        "draw", F.xxhash64("id")
    )
    sampled_ids_df = union_all(
        labelled_df.where(predicate).orderBy("draw").limit(max_texts)
        for predicate in ("toxic", "NOT toxic")
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    sampled_ids_df = sampled_ids_df.withColumn("spent", cumulative_bytes).where(
        F.col("spent") <= max_bytes
    )
    grouped_sample = texts_df.join(F.broadcast(sampled_ids_df), "id").groupBy(
        "draw", "toxic"
    )
    return grouped_sample.agg(F.min("text").alias("text"))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Join three or more spaced-out letters with hyphens, and replace line breaks with full stops."""
    data, offsets = flatten_binary_array(
        pc.replace_substring(texts.fill_null(""), "\n", ". ")
    )
    data = np.insert(data, offsets[1:], ord("\n"))
    is_letter = np.pad((data | 0x20) - np.uint8(ord("a")) < 26, 3)
    is_word_char = is_letter | np.pad(data >= 0x80, 3)
    is_single_letter = is_letter[1:-1] & ~is_word_char[:-2] & ~is_word_char[2:]
    is_gap = np.pad(
        (data == ord(" ")) & is_single_letter[1:-3] & is_single_letter[3:-1], 2
    )
    data[is_gap[2:-2] & (is_gap[:-4] | is_gap[4:])] = ord("-")
    return to_binary_array(data, offsets + np.arange(len(offsets))).view(
        pa.large_string()
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened word ids of all tokens, and each token's offset into them."""
    letters = pc.replace_substring_regex(pc.utf8_lower(tokens), r"\PL+", "")
    is_long = pc.greater(pc.utf8_length(letters), _WORD_LETTERS)
    split_words = pc.replace_substring_regex(
        letters.filter(is_long), f".{{{_WORD_LETTERS}}}", r"\0 "
    )
    letters = pc.replace_with_mask(
        letters, is_long, pc.ascii_rtrim_whitespace(split_words)
    )
    letters = pc.if_else(pc.equal(letters, ""), None, letters)
    words, offsets = flatten_list_array(pc.ascii_split_whitespace(letters))
    words = words.dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), offsets


def _near_dedup_mask(sentences: Sentences) -> np.ndarray:
    """Return a mask of non-empty texts that are not near-duplicates of earlier ones, using MinHash LSH.

    Without deduplication, copies of one toxic text would make all of its words appear toxic.
    """
    text_offsets = sentences.bounds[sentences.texts]
    keep_mask = np.diff(text_offsets) > 0
    shifted_word_ids = np.arange(len(sentences.vocabulary)) << 8
    for band in np.arange(24).reshape(4, 6):
        hashes = (mix64(shifted_word_ids | seed)[sentences.words] for seed in band)
        band_keys = hash_tuples(
            [reduce_segments(values, text_offsets, np.minimum) for values in hashes]
        )
        keep_mask &= np.isin(
            np.arange(len(band_keys)), np.unique(band_keys, return_index=True)[1]
        )
    return keep_mask


def _document_frequencies(sentences: Sentences, text_mask: np.ndarray) -> np.ndarray:
    """Return each word's document frequency over the texts selected by ``text_mask``."""
    vocab_size = len(sentences.vocabulary)
    text_ids = offsets_to_segment_ids(sentences.bounds[sentences.texts])
    pairs = np.sort((text_ids * vocab_size + sentences.words)[text_mask[text_ids]])
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
    )


def _fit_sentences(
    landmarks: Landmarks, examples: list[list[str]], is_toxic: np.ndarray, cost: float
) -> ToxicityModel:
    """Fit a model on the sentences, with label-preserving data augmentation.

    Adding typos doesn't change a label. Subsets of clean sentences are labelled clean, so that a text
    is not penalised merely for lacking benign words.
    """
    rng = Random(0)
    typo_examples = [[_add_typo(word, rng) for word in words] for words in examples]
    clean_subsets = [
        rng.sample(words, (len(words) + 1) // 2)
        for words in compress(examples, ~is_toxic)
    ]
    whitening = landmarks.whitening()
    features = []
    for batch in batched(examples + typo_examples + clean_subsets, 16):
        word_similarities = landmarks.similarities(
            [word for words in batch for word in words]
        )
        sentence_similarities = np.add.reduceat(
            word_similarities, lengths_to_offsets(list(map(len, batch)))[:-1]
        )
        features.append((sentence_similarities @ whitening).astype(np.float32))
    features = np.concatenate(features)
    labels = np.concatenate([is_toxic, is_toxic, np.zeros(len(clean_subsets), bool)])
    weights = _fit_svm(features, labels, cost)
    return ToxicityModel(landmarks, whitening @ weights)


def _add_typo(word: str, rng: Random) -> str:
    position = rng.randint(1, len(word))
    return word[:position] + rng.choice(ascii_lowercase) + word[position:]


def _fit_svm(features: np.ndarray, is_toxic: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights that minimise the squared hinge loss, using Newton's method.

    See Chapelle, "Training a Support Vector Machine in the Primal" (Neural Computation 2007).
    """
    targets = np.where(is_toxic, 1, -1).astype(features.dtype)

    def compute_slack(weights):
        return 1 - targets * (features @ weights.astype(features.dtype) + _BIAS)

    def compute_loss(weights):
        return (
            weights @ weights / cost
            + (np.maximum(compute_slack(weights), 0) ** 2).sum()
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = compute_slack(weights) >= 0
        support_vectors = features[is_support]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / cost
        step = (
            np.linalg.solve(hessian, (targets[is_support] - _BIAS) @ support_vectors)
            - weights
        )
        loss_threshold = compute_loss(weights) * (1 - 1e-6)
        candidates = (weights + step / 2**halvings for halvings in range(10))
        next_weights = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < loss_threshold
            ),
            None,
        )
        if next_weights is None:
            return weights
        weights = next_weights
