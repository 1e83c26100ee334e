"""Document quality scoring, trained without negative examples.

Trusted texts are easy to obtain, but a representative sample of low-quality text is not. The corpus itself is
therefore used as the unlabelled mixture of both classes, and the model learns how it differs from the trusted texts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from spanloom.llm.arrays import (
    flatten_to_bytes,
    offsets_to_run_ids,
    run_start_mask,
    hash_shingles,
    iter_text_chunks,
    hash_words,
)
from spanloom.llm.corpus import PassthroughFrame
from spanloom.llm.optimize import sigmoid
from spanloom.llm.positive_unlabelled import estimate_prior, fit_non_negative
from spanloom.llm.sampling import sample_distinct

# Character classes whose per-word frequencies are used as features.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|\t",
    "#$%&*+<=>@\\^_`{}~",
    "\n",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NGRAM_SIZES = (1, 2, 4)

# Word counts are feature-hashed into `_WORD_BINS` bins. So many features overfit easily, so they are scaled down,
# and scaled down further when there are fewer than `_MIN_EXAMPLES_FOR_WORD_FEATURES` trusted texts.
_WORD_BINS = 128
_WORD_DAMPING = 0.3
_MIN_EXAMPLES_FOR_WORD_FEATURES = 1000

_N_FEATURES = len(_CHAR_CLASSES) + len(_NGRAM_SIZES) + 3 + _WORD_BINS

# Smooth rates by adding this many plain words to each text, so that very short texts do not get extreme values.
_PADDING_WORDS = 3


def _chunk_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS.take(data)
    positions = np.flatnonzero(char_classes > 0)
    class_bins = (
        offsets_to_run_ids(np.searchsorted(positions, offsets)) * len(_CHAR_CLASSES)
        + char_classes[positions]
        - 1
    )
    char_counts = np.bincount(
        class_bins, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)
    words = hash_words(texts)
    text_ids = offsets_to_run_ids(words.bounds)
    n_words = np.diff(words.bounds) + _PADDING_WORDS
    consecutive_repeats = np.bincount(
        text_ids[~run_start_mask(words.hashes, text_ids)], minlength=len(texts)
    )
    ngrams_by_size = (hash_shingles(words, size) for size in _NGRAM_SIZES)
    ngram_repeats = [
        np.diff(ngrams.bounds - ngrams.distinct().bounds) for ngrams in ngrams_by_size
    ]
    rates = (
        np.column_stack((char_counts, consecutive_repeats, *ngram_repeats))
        / n_words[:, None]
    )
    bytes_per_word = (np.diff(offsets) + 6 * _PADDING_WORDS) / n_words
    word_bins = text_ids * _WORD_BINS + words.hashes.view(np.int64) % _WORD_BINS
    term_frequencies = (
        np.bincount(word_bins, minlength=len(texts) * _WORD_BINS).reshape(
            len(texts), -1
        )
        / n_words[:, None]
    )
    word_features = _WORD_DAMPING * np.sqrt(term_frequencies)
    return np.column_stack(
        (
            np.tanh(2 * rates),
            np.log(bytes_per_word),
            np.log(n_words) / 10,
            word_features,
        )
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per full text: character class and repetition rates, word length, word count and hashed words."""
    return np.concatenate(
        [
            np.empty((0, _N_FEATURES)),
            *(_chunk_features(texts[chunk]) for chunk in iter_text_chunks(texts)),
        ]
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        text_features(texts).ravel(), _N_FEATURES
    ).cast(pa.list_(pa.float32()))


def _predict_probabilities(
    weights: tuple[float, ...], bias: float, texts: pa.Array
) -> pa.Array:
    return pa.array(sigmoid((text_features(texts) * weights).sum(axis=1) + bias))


def _sample_features(docs: DataFrame, max_rows: int) -> np.ndarray:
    sample = sample_distinct(docs, "text", max_rows).select(
        arrow_udf(_feature_lists, "array<float>")("text")
    )
    features = (
        sample.toArrow()
        .column(0)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return features[np.lexsort(features.T)]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `text_features`, with the class prior (fraction of good documents) used to fit it."""

    prior: float
    bias: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, trusted: DataFrame, unlabelled: DataFrame, max_rows: int = 20_000
    ) -> "QualityModel":
        """Fit the model on at most `max_rows` distinct `text` values from each DataFrame.

        If either has no text, the classes cannot be separated and the model scores every document 0.5.
        """
        positives, mixture = (
            _sample_features(docs, max_rows) for docs in (trusted, unlabelled)
        )
        if not len(positives) or not len(mixture):
            return cls(0.5, 0.0, (0.0,) * _N_FEATURES)
        mean = positives.mean(axis=0)
        scale = np.ones_like(mean)
        scale[-_WORD_BINS:] = (
            min(len(positives) / _MIN_EXAMPLES_FOR_WORD_FEATURES, 1) ** 0.5
        )
        positives, mixture = (
            np.insert((sample - mean) * scale, 0, 1.0, axis=1)
            for sample in (positives, mixture)
        )
        prior = estimate_prior(positives, mixture)
        coefficients = fit_non_negative(positives, mixture, prior)
        weights = coefficients[1:] * scale
        return cls(
            prior, float(coefficients[0] - mean @ weights), tuple(weights.tolist())
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality."""
        # Capture only the parameters in the closure. Pickling the model would pull in code that executors may lack.
        weights, bias = self.weights, self.bias
        return arrow_udf(
            lambda texts: _predict_probabilities(weights, bias, texts), "double"
        )(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1, computed from the full `text` alone. Does not shuffle.

    Null text is scored as an empty string, and identical texts get identical scores.
    """
    frame = PassthroughFrame(docs, ["text"])
    return frame.restore(frame.rows, score=model.score(col("text")))
