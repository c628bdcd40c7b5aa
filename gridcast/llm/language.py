"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. For each bit, a naive Bayes classifier over byte n-grams separates the
+1 languages from the -1 languages. A text is assigned the language whose codeword is nearest to the classifier outputs,
with each bit weighted by its reliability for that language (Escalera, Pujol and Radeva, "Loss-weighted decoding for
error-correcting output coding", 2008).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.arrays import (
    slice_by_size,
    flatten_bytes,
    random_bits,
    struct_array,
    text_sizes,
)
from gridcast.llm.columns import SLICE_BYTES, map_texts, with_struct_fields
from gridcast.operators.reshape import from_records
from gridcast.scratch import materialize, scope
from gridcast.shipping import cache_per_worker

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS = (2, 4)
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.02
_MAX_CODEWORD_BITS = 63
_SAMPLING_STEPS = 1 << 40

_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` and ``reliability`` have one row per language; ``classifiers`` has one row of weights per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        best_index = np.zeros(len(texts), np.int64)
        score = np.ones(len(texts))
        if len(self.languages) > 1:
            losses = (
                1
                - _score_texts(texts, self.classifiers)
                @ (self.codewords * self.reliability).T
            ) / 2
            best_loss, second_loss = np.sort(losses, axis=1)[:, :2].T
            best_index = losses.argmin(axis=1)
            score = np.clip(
                (second_loss - best_loss) / np.maximum(second_loss, 1e-9), 0, 1
            )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classified = has_letter & bool(self.languages)
        score = score.round(6)
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                np.where(is_classified, best_index + 1, 0)
            ),
            score=np.where(is_classified, score, 0.0),
            ambiguous=is_classified & (score < min_score),
        )


def fit(
    documents: DataFrame,
    sample_per_language: int = 4000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. All other rows and columns are ignored.

    Languages with more than ``sample_per_language`` rows are downsampled to roughly that size by text hash, so the
    model does not depend on partitioning or row order. The sample stays on the executors: only a fixed number of
    counts per language is collected. If there are no usable rows, the model has no languages.
    """
    spark = documents.sparkSession
    labelled_df = documents.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    labelled_df = labelled_df.filter(F.isnotnull("lang"))
    label_counts = (
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang_col} has more than {MAX_LANGUAGES} different labels."
        )
    with_counts_df = labelled_df.join(
        F.broadcast(from_records(spark, label_counts, "lang string, size long")), "lang"
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_STEPS)) / _SAMPLING_STEPS
    downsampled_df = with_counts_df.filter(
        F.when(
            hash_fraction * F.col("size") < sample_per_language,
            F.col("text").rlike(r"\p{L}"),
        )
    )
    with scope(spark):
        # Duplicate texts share a hash and are sampled together, so deduplicate to count each once.
        sample_df = materialize(downsampled_df.drop("size").distinct(), "sample")
        languages, counts = _count_ngrams(sample_df)
        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            return LanguageModel(
                languages, codewords, np.zeros((0, _BUCKETS)), np.zeros(codewords.shape)
            )
        classifiers = _fit_naive_bayes(counts, codewords)
        return LanguageModel(
            languages,
            codewords,
            classifiers,
            _estimate_bit_reliability(sample_df, languages, codewords, classifiers),
        )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.05,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous``, computed per row from the full text without a shuffle.

    The score is 1 if the outputs match a codeword and 0 if the two nearest codewords tie. Ties are broken by
    language name. Texts scoring below ``min_score`` are flagged as ambiguous. If the text is null or has no letters,
    or the model has no languages, the result is ``und`` with score 0 and is not ambiguous. Duplicates are preserved
    and empty input produces empty output. Existing output columns are overwritten, and all others pass through.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)
    output_schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        documents,
        map_texts(
            lambda texts: get_model().predict(texts, min_score), output_schema, text_col
        ),
    )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code with one bit per binary split of the languages.

    If that needs too many bits, use the random candidate code with the largest minimum Hamming distance.
    """
    if 1 << num_languages <= 2 * (_MAX_CODEWORD_BITS + 1):
        return (
            2
            * (
                np.arange(1, (1 << num_languages) // 2)
                >> np.arange(num_languages)[:, None]
                & 1
            )
            - 1
        )
    random_matrices = (
        random_bits(num_languages * _MAX_CODEWORD_BITS, seed).reshape(num_languages, -1)
        for seed in range(100)
    )
    candidate_codes = (
        np.where(matrix.argsort(axis=0) < num_languages // 2, 1, -1)
        for matrix in random_matrices
    )
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the hash bucket at each byte for each n-gram order, the text offsets, and the letter byte count per text.

    Non-letter ASCII characters are treated as spaces, and all-space n-grams map to bucket 0.
    """
    padding = pa.scalar("    ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts).fill_null(""), padding, separator
        )
    )
    letter_codes = np.concatenate(
        [_LETTER_OR_SPACE[data] - np.uint8(32), np.zeros(4, np.uint8)]
    )
    byte_windows = np.ndarray(len(data), "<u4", letter_codes, strides=(1,)).copy()
    multipliers = random_bits(len(_ORDERS)).astype(np.uint32) | np.uint32(1)
    buckets_by_order = [
        (
            (byte_windows & np.uint32(256**order - 1)) * multiplier
            >> np.uint32(32 - _BUCKET_BITS)
        ).astype(np.intp)
        for order, multiplier in zip(_ORDERS, multipliers)
    ]
    return (
        buckets_by_order,
        offsets,
        np.add.reduceat(letter_codes > 0, offsets[:-1], dtype=np.int64),
    )


def _score_texts(texts: pa.Array, classifiers: np.ndarray) -> np.ndarray:
    """Score each text with each classifier, normalizing by letter byte count and clipping to [-1, 1]."""
    buckets_by_order, offsets, letter_counts = _hash_ngrams(texts)
    raw_scores = [
        sum(
            np.add.reduceat(weights.take(buckets), offsets[:-1])
            for buckets in buckets_by_order
        )
        for weights in classifiers
    ]
    return np.clip(np.array(raw_scores) / np.maximum(letter_counts, 1), -1, 1).T


def _iter_texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slice_by_size(text_sizes(texts), SLICE_BYTES):
                yield language, texts[row_slice]


def _totals_by_language(
    sample_df: DataFrame, width: int, count_fn
) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and, for each, the sum of ``count_fn(language, texts)`` as ``width`` counts."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for language, texts in _iter_texts_by_language(batches):
            totals[language] += count_fn(language, texts)
        for language, counts in totals.items():
            indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(indices)),
                    "place": indices,
                    "n": counts[indices],
                }
            )

    partial_counts_df = sample_df.mapInArrow(
        aggregate_partition, "lang string, place long, n long"
    )
    counts_table = (
        partial_counts_df.groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = counts_table["lang"].unique().sort()
    totals = np.zeros((len(languages), width))
    totals[
        pc.index_in(counts_table["lang"], languages).to_numpy(),
        counts_table["place"].to_numpy(),
    ] = counts_table["n"].to_numpy()
    return languages.to_pylist(), totals


def _count_ngrams(sample_df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Count hashed n-grams per language. Bucket 0 is not a feature and stores the letter byte count instead."""

    def count_buckets(_: str, texts: pa.Array) -> np.ndarray:
        buckets_by_order, _, letter_counts = _hash_ngrams(texts)
        counts = sum(
            np.bincount(buckets, minlength=_BUCKETS) for buckets in buckets_by_order
        )
        counts[0] = letter_counts.sum()
        return counts

    return _totals_by_language(sample_df, _BUCKETS, count_buckets)


def _fit_naive_bayes(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit one naive Bayes classifier per codeword bit.

    Weights are n-gram log odds, shifted and scaled so that the closest languages of the two classes average +1 and -1.
    """
    counts_per_letter = counts[:, 1:] / counts[:, :1]
    probs = counts_per_letter / counts_per_letter.sum(axis=1, keepdims=True)
    smoothed_probs = probs * (1 - _SMOOTHING) + _SMOOTHING / _BUCKETS
    classifiers = np.zeros((codewords.shape[1], _BUCKETS), np.float32)
    for weights, is_positive in zip(classifiers, codewords.T > 0):
        log_odds = np.log(
            smoothed_probs[is_positive].mean(axis=0)
            / smoothed_probs[~is_positive].mean(axis=0)
        )
        expected_log_odds = probs @ log_odds
        low = expected_log_odds[~is_positive].max()
        high = expected_log_odds[is_positive].min()
        weights[1:] = (2 * log_odds - high - low) / (
            max(high - low, 1e-3) * counts_per_letter.sum(axis=1).mean()
        )
    return classifiers


def _estimate_bit_reliability(
    sample_df: DataFrame,
    languages: list[str],
    codewords: np.ndarray,
    classifiers: np.ndarray,
) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalized so that each language's weights sum to 1."""

    def count_total_and_correct(language: str, texts: pa.Array) -> np.ndarray:
        is_correct = (
            _score_texts(texts, classifiers) * codewords[languages.index(language)] > 0
        )
        return np.concatenate([[len(texts)], is_correct.sum(axis=0)])

    correct_counts = (
        _totals_by_language(sample_df, 1 + len(classifiers), count_total_and_correct)[
            1
        ][:, 1:]
        + 1
    )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
