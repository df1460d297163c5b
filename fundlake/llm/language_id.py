"""Language identification by character n-gram models.

Each language gets an interpolated Kneser-Ney model of its lowercase letters and word separators,
counted in Spark and stored as sorted hash arrays. A text is assigned the language with the lowest
per-character cross-entropy. It is rejected if that cross-entropy still exceeds a threshold
calibrated on held-out labelled texts.
"""

import math
import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm import kneser_ney, task_files
from fundlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    reduce_segments,
    hash_tuples,
    sliding_windows,
)
from fundlake.llm.hash_arrays import HashCache
from fundlake.llm.kneser_ney import KneserNey
from fundlake.llm.workers import quoted_column, iter_slices, with_arrow_columns
from fundlake.operators.frames import run_in_parallel
from fundlake.storage.scratch import Scratch

UNDETERMINED = "und"

_WORD_SEPARATOR = ord(" ")
_BITS_PER_DIGIT = math.log2(10)
_CALIBRATION_FOLDS = 5
# Beyond this many characters, cross-entropy varies more with topic than with sampling noise.
_REFERENCE_LENGTH = 400
_SLICE_SIZE = 1 << 19
_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """An n-gram model for each of the ``languages``, with rejection thresholds.

    ``usual`` holds each language's median cross-entropy. A text is rejected if it exceeds that by
    more than ``margin`` bits per character, and the excess is above ``limit`` after adjusting for
    the higher variance of short texts.
    """

    languages: list[str]
    grams: KneserNey | None
    usual: list[float]
    margin: float = 0.0
    limit: float = math.inf


def train(
    documents_df: DataFrame,
    output_dir: str | None = None,
    *,
    text: str = "text",
    language: str = "lang",
    order: int = 4,
    false_rejection_rate: float = 0.001,
    margin: float = 1.0,
    max_languages: int = 1000,
) -> LanguageModels:
    """Train on all rows that have a language label and at least one letter.

    The models are written to a new ``output_dir``, or to scratch space. The rejection limit is
    calibrated to reject at most ``false_rejection_rate`` of such texts. Calibration scores a
    held-out fifth with models trained on the rest; duplicate texts stay in the same split.
    ``margin`` protects valid texts when the sample is too small to estimate so low a rate. A
    language with no calibration text is never rejected. More than ``max_languages`` distinct labels
    raise ``ValueError``.
    """
    spark = documents_df.sparkSession
    labelled_df = documents_df.select(
        quoted_column(text).cast("string").alias("text"),
        quoted_column(language).cast("string").alias("lang"),
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    language_rows = (
        labelled_df.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"column {language} holds more than {max_languages} languages")
    languages = sorted(row.lang for row in language_rows)
    if not languages:
        return LanguageModels([], None, [])

    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    with Scratch(spark) as scratch:
        training_jobs = [
            (labelled_df, task_files.resolve_output_dir(spark, output_dir)),
            (
                labelled_df.where(~is_holdout),
                task_files.resolve_output_dir(spark, f"{scratch.folder}/trial"),
            ),
        ]
        models, calibration_models = run_in_parallel(
            spark, lambda job: _fit_ngram_models(*job, languages, order), training_jobs
        )
        calibration_df = identify(
            labelled_df.where(is_holdout), calibration_models
        ).where("lang_pred = lang")
        calibration_df = scratch.materialize(
            calibration_df.select("lang", "cross_entropy", "n_symbols")
        )
        return _calibrate(
            replace(models, margin=margin), calibration_df, false_rejection_rate
        )


def identify(
    documents_df: DataFrame, models: LanguageModels, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language of each row's full text.

    ``lang_pred`` is the most likely language, with ties broken by name, and ``score`` is its
    posterior probability among the trained languages. ``cross_entropy`` is in bits per symbol, over
    ``n_symbols`` letters and word separators. ``rejected`` flags texts that are probably in none of
    the languages. A text that is null or has no letters is labelled ``und``, scored 0 and rejected,
    as is every text if no language was trained.
    """
    identify_fn = partial(_identify_batch, models, HashCache(len(models.languages)))
    return with_arrow_columns(
        documents_df,
        [quoted_column(text).cast("string")],
        identify_fn,
        _RESULT_SCHEMA,
        _SLICE_SIZE,
    )


def _fit_ngram_models(
    labelled_df: DataFrame, output_dir: str, languages: list[str], order: int
) -> LanguageModels:
    language_to_id = {
        language: language_id for language_id, language in enumerate(languages)
    }

    def iter_sequences(batch):
        for row_slice in iter_slices(batch["text"], _SLICE_SIZE):
            letters, offsets, _ = _extract_letters(batch["text"][row_slice])
            language_ids = [
                language_to_id[language]
                for language in batch["lang"][row_slice].to_pylist()
            ]
            symbols, _ = kneser_ney.pad_sequences(letters, offsets, order)
            yield symbols * np.int64(len(language_to_id)) + np.repeat(
                language_ids, np.diff(offsets) + order - 1
            )

    n_shards = labelled_df.sparkSession.sparkContext.defaultParallelism
    ngram_model = kneser_ney.estimate(
        labelled_df, iter_sequences, output_dir, order, n_shards, len(languages)
    )
    return LanguageModels(languages, ngram_model, [math.inf] * len(languages))


def _calibrate(
    models: LanguageModels, calibration_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    medians = (
        calibration_df.groupBy("lang")
        .agg(F.percentile_approx("cross_entropy", 0.5))
        .collect()
    )
    baselines = [dict(medians).get(language, math.inf) for language in models.languages]
    if not medians:
        return models
    baseline_by_language = F.map_from_arrays(F.lit(models.languages), F.lit(baselines))
    excess = F.col("cross_entropy") - baseline_by_language[F.col("lang")]
    threshold = F.percentile_approx(
        excess / _length_variability_factor(F.col("n_symbols")),
        1 - false_rejection_rate,
        100_000,
    )
    return replace(
        models, usual=baselines, limit=calibration_df.agg(threshold).first()[0]
    )


def _length_variability_factor(length):
    """Return the variability of cross-entropy at this length, relative to a very long text."""
    return (1 + _REFERENCE_LENGTH / length) ** 0.5


def _identify_batch(models: LanguageModels, known: HashCache, texts: pa.Array) -> list:
    letters, offsets, has_letter = _extract_letters(texts)
    lengths = np.diff(offsets)
    if not models.languages:
        n_texts = len(texts)
        return [
            [UNDETERMINED] * n_texts,
            [0.0] * n_texts,
            [None] * n_texts,
            lengths,
            [True] * n_texts,
        ]
    bit_costs = _compute_bit_costs(models, known, letters, offsets)
    predicted_ids = bit_costs.argmin(axis=0)
    min_costs = bit_costs.min(axis=0)
    cross_entropy = min_costs / lengths
    excess = cross_entropy - np.array(models.usual)[predicted_ids]
    is_outlier = (excess > models.margin) & (
        excess / _length_variability_factor(lengths) > models.limit
    )
    return [
        np.where(
            has_letter, np.array(models.languages, object)[predicted_ids], UNDETERMINED
        ),
        has_letter / np.exp2(min_costs - bit_costs).sum(axis=0),
        pa.array(cross_entropy, mask=~has_letter),
        lengths,
        is_outlier | ~has_letter,
    ]


def _compute_bit_costs(
    models: LanguageModels, known: HashCache, letters: np.ndarray, offsets: np.ndarray
):
    """Return each text's cost in bits per language, looking up each distinct n-gram only once."""
    order = models.grams.order
    n_languages = len(models.languages)
    symbols, positions = kneser_ney.pad_sequences(letters, offsets, order)
    hashes = hash_tuples(sliding_windows(symbols, order))[positions]
    unique_indices, inverse_indices = distinct(hashes)

    def compute_ngram_costs(cache_misses):
        ngrams = (
            symbols[positions[unique_indices[cache_misses], None] + np.arange(order)]
            .ravel()
            .astype(np.int64)
        )
        log_probs = [
            models.grams.log10(ngrams * n_languages + language_id)[::order]
            for language_id in range(n_languages)
        ]
        return np.stack(log_probs, axis=1) * -_BITS_PER_DIGIT

    costs_by_language = known.get(hashes[unique_indices], compute_ngram_costs).T.copy()
    bit_costs = np.stack(
        [
            reduce_segments(costs[inverse_indices], offsets)
            for costs in costs_by_language
        ]
    )
    # Exclude models with no training data: their only symbol, unknown, would match any input.
    bit_costs[[total == 0 for total, *_ in models.grams.figures[0]]] = np.finfo(
        float
    ).max
    return bit_costs


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the letters with one separator after each word, text offsets and a has-letter mask."""
    lowercase_table, is_letter = _build_alphabet_tables()
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(
        " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    symbols = lowercase_table[code_points]
    selection = symbols != _WORD_SEPARATOR
    selection[1:] |= selection[:-1].copy()
    has_letter = reduce_segments(is_letter[code_points], offsets, np.logical_or)
    selection[offsets[1:][~has_letter] - 1] = True
    selection = np.flatnonzero(selection)
    return symbols[selection], np.searchsorted(selection, offsets), has_letter


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: the lowercase of letters and marks, and an is-letter flag."""
    lowercase_table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.int32)
    is_letter = np.zeros(len(lowercase_table), bool)
    for character in filter(str.isprintable, map(chr, range(len(lowercase_table)))):
        if unicodedata.category(character)[0] in "LM":
            lowercase_table[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return lowercase_table, is_letter
