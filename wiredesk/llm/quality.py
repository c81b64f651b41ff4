"""A text quality classifier trained with positive-unlabelled (PU) learning.

The corpus is an unlabelled mixture of high-quality (positive) and low-quality (negative) text, with
a trusted subset known to be positive. Given the class prior, the fraction of positives, the loss on
negatives is the loss on the corpus minus the loss on positives. Training minimises this unbiased
risk while keeping that difference non-negative, following Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator" (2017). The prior is estimated from the top-scoring part
of the corpus, following Garg et al., "Mixture proportion estimation and PU learning" (2021).

The model is linear in language-independent surface features (signals). Spark aggregates all texts
into bins of similar signals, and the risk is minimised over the bin counts. The number of bins is
bounded regardless of corpus size, so training uses every document without sampling.
"""

import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    sort_array,
    sqrt,
    xxhash64,
)

from wiredesk.llm.batches import apply_text_udf
from wiredesk.llm.ragged import Ragged, lengths_to_offsets
from wiredesk.llm.training import sigmoid
from wiredesk.llm.words import ngrams, tokenize_whitespace
from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import salt

# Character classes whose relative frequencies in a text are used as signals.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`|~{}[]",
    " \t",
    "\n",
)
_IS_KIND = np.array(
    [[chr(byte) in kind for kind in _CHARACTER_KINDS] for byte in range(256)]
)
_SIGNAL_COUNT = len(_CHARACTER_KINDS) + 3
# Smoothing terms added to the denominators so that very short texts do not get extreme ratios.
_EXTRA_BYTES, _EXTRA_WORDS = 40, 8

# All signals are ratios, so they share one scale. Standardising each would amplify the noisy ones.
_SIGNAL_SCALE = 0.1
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_NUM_FOLDS = 5
_SCORE_THRESHOLDS = np.linspace(0, 1, 1001)

# Levels on each side of a signal's mean, giving fewer than 125,000 bins in total.
_QUANTIZATION_LEVELS = 24
# Signals are summed as integer multiples of this step so that results do not depend on row order.
_ROUNDING_STEP = 2.0**-20


class QualityModel(NamedTuple):
    """A linear model: one weight per signal, a bias, and the class prior assumed in training."""

    weights: tuple[float, ...]
    bias: float
    prior: float = 1.0

    def score(self, signals: Column) -> Column:
        """Return the probability that a text with these signals is high quality."""
        terms = (weight * signals[index] for index, weight in enumerate(self.weights))
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return a materialised DataFrame of each row's `doc_id` and the `signals` of its full text.

    Null text is treated as empty, with all signals 0. Duplicate rows and null ids are preserved;
    other columns are ignored.
    """
    return stored(
        docs.select("doc_id", _build_signal_column(docs).alias("signals")), "signals"
    )


def score_quality(signals: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row from `compute_quality_signals`."""
    return signals.select("doc_id", model.score(col("signals")).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, preserving all columns."""
    return docs.where(model.score(_build_signal_column(docs)) >= threshold)


def fit_quality_model(
    signals: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on `compute_quality_signals` output, with `trusted` `doc_id`s as positives.

    All rows are used to fit the weights and, if it is not given, to estimate the prior. Null,
    duplicate and unknown trusted ids have no effect. Without any trusted document, negatives cannot
    be identified and the model scores every text as 1.
    """
    bins = _aggregate_bins(signals, trusted)
    if not bins.trusted.any():
        return QualityModel((), np.inf)
    if prior is None:
        prior = _estimate_prior(bins)
    gradient_fn = partial(_nnpu_risk_gradients, prior=prior)
    return _minimise_loss(
        gradient_fn, bins, bins.trusted.sum(axis=1), shrinkage=0.05
    )._replace(prior=prior)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute character class ratios and three repetition ratios for each text."""
    text_bytes = Ragged.of_bytes(texts)
    char_counts = (
        np.array([np.bincount(row, minlength=256) for row in text_bytes.rows()])
        @ _IS_KIND
    )
    words = tokenize_whitespace(texts)
    distinct_words, word_counts = words.counted()
    repeats_previous = np.diff(words.values, prepend=np.uint64(0)) == 0
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False
    trigrams = ngrams(words, 3)
    repeat_counts = [
        words.reduce(np.add, repeats_previous.astype(np.int64)),
        distinct_words.reduce(np.maximum, word_counts - 1),
        trigrams.lengths - trigrams.counted()[0].lengths,
    ]
    ratios = [
        char_counts.T / (text_bytes.lengths + _EXTRA_BYTES),
        repeat_counts / (words.lengths + _EXTRA_WORDS),
    ]
    return np.vstack(ratios).T


def _build_signal_column(docs: DataFrame) -> Column:
    def compute_signal_arrays(texts: pa.Array) -> pa.Array:
        offsets = _SIGNAL_COUNT * np.arange(len(texts) + 1)
        return Ragged(
            compute_text_signals(texts).astype(np.float32).ravel(), offsets
        ).to_lists()

    return apply_text_udf(docs.sparkSession, compute_signal_arrays, "ARRAY<FLOAT>")


class _BinStats(NamedTuple):
    """Per-bin statistics: mean `signals`, count of `rows`, and `trusted` row count per fold."""

    signals: np.ndarray
    rows: np.ndarray
    trusted: np.ndarray


def _aggregate_bins(signals: DataFrame, trusted: DataFrame) -> _BinStats:
    quantised = (
        floor(col("signals")[index] / _ROUNDING_STEP) for index in range(_SIGNAL_COUNT)
    )
    means = array(
        *(F.sum(signal) / count("*") * _ROUNDING_STEP for signal in quantised)
    )
    binned = signals.withColumn("cell", _assign_bin(signals.agg(means).first()[0]))
    corpus_stats = binned.groupBy("cell").agg(
        means.alias("signals"), count("*").alias("rows")
    )

    # Derive folds from the signals so that duplicate texts cannot leak across folds.
    fold_counts = array(
        *(count_if(salt(["signals"], _NUM_FOLDS) == fold) for fold in range(_NUM_FOLDS))
    )
    positives = binned.join(trusted.select("doc_id"), "doc_id", "left_semi")
    bins = corpus_stats.join(
        positives.groupBy("cell").agg(fold_counts.alias("trusted")), "cell", "left"
    )
    bins = bins.withColumn("trusted", coalesce("trusted", lit([0] * _NUM_FOLDS)))
    bins = bins.toArrow().sort_by("cell")
    return _BinStats(
        Ragged.of_lists(bins["signals"]).values.reshape(-1, _SIGNAL_COUNT),
        bins["rows"].to_numpy(),
        Ragged.of_lists(bins["trusted"]).values.reshape(-1, _NUM_FOLDS),
    )


def _assign_bin(means: list[float]) -> Column:
    """Hash the index, sign and level of the two largest deviations from the mean into a bin id."""
    codes = []
    for index, mean in enumerate(means):
        deviation = col("signals")[index] - lit(mean)
        level = floor(sqrt(F.abs(deviation)) * _QUANTIZATION_LEVELS)
        codes.append((level * _SIGNAL_COUNT + index) * 2 + (deviation > 0).cast("int"))
    return xxhash64(F.slice(sort_array(array(*codes), asc=False), 1, 2))


def _minimise_loss(
    gradient_fn: Callable, bins: _BinStats, trusted_counts: np.ndarray, shrinkage: float
) -> QualityModel:
    """Minimise a loss with Adam, given the number of trusted rows in each bin.

    `gradient_fn` takes each bin's score and its fractions of the positive and unlabelled texts, and
    returns the gradient of the loss with respect to the bin's logit.
    """
    good = trusted_counts / trusted_counts.sum()
    mixed = bins.rows / bins.rows.sum()
    signal_means = mixed @ bins.signals
    design_matrix = np.column_stack(
        [(bins.signals - signal_means) / _SIGNAL_SCALE, np.ones(len(mixed))]
    )
    weights = np.zeros(_SIGNAL_COUNT + 1)
    moment1 = moment2 = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = (
            gradient_fn(sigmoid(design_matrix @ weights), good, mixed) @ design_matrix
        )
        gradient[:-1] += shrinkage / trusted_counts.sum() * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    unscaled_weights = weights[:-1] / _SIGNAL_SCALE
    return QualityModel(
        tuple(unscaled_weights.tolist()),
        float(weights[-1] - unscaled_weights @ signal_means),
    )


def _logistic_loss_gradients(
    scores: np.ndarray, good: np.ndarray, mixed: np.ndarray
) -> np.ndarray:
    """Return gradients of the positive-vs-unlabelled logistic loss, which ranks texts well."""
    return mixed * scores - good * (1 - scores)


def _nnpu_risk_gradients(
    scores: np.ndarray, good: np.ndarray, mixed: np.ndarray, prior: float
) -> np.ndarray:
    """Return gradients of  prior * P[loss_pos] + max(0, U[loss_neg] - prior * P[loss_neg]).

    P and U are means over the trusted texts (`good`) and all texts (`mixed`). The positive class
    uses the logistic loss, whose gradient does not vanish on misclassified trusted texts. The
    negative class uses the sigmoid loss, which is bounded and keeps the difference stable.
    """
    positive_grad = -prior * good * (1 - scores)
    negative_mass = mixed - prior * good
    return (
        positive_grad
        if negative_mass @ scores < 0
        else positive_grad + negative_mass * scores * (1 - scores)
    )


def _estimate_prior(bins: _BinStats) -> float:
    """Estimate the class prior as the corpus pass rate divided by recall at a score threshold.

    Assumes that only positives score above the threshold. Each fold of trusted texts is ranked by a
    model fitted on the other folds, since a model ranks its own training examples too high. Among
    thresholds with recall of at least 0.5, the one with the lowest upper confidence bound is used.
    Returns 1 if the trusted texts span fewer than two folds.
    """
    trusted_counts = bins.trusted.sum(axis=1)
    if np.count_nonzero(bins.trusted.sum(axis=0)) < 2:
        return 1.0
    recall = np.zeros_like(_SCORE_THRESHOLDS)
    for held_out in bins.trusted.T:
        ranker = _minimise_loss(
            _logistic_loss_gradients, bins, trusted_counts - held_out, shrinkage=1.0
        )
        rank_order = np.argsort(-bins.signals @ ranker.weights, kind="stable")
        cum_rows, cum_positives = (
            lengths_to_offsets(counts[rank_order]) for counts in (bins.rows, held_out)
        )
        recall += np.interp(
            _SCORE_THRESHOLDS,
            cum_rows / cum_rows[-1],
            cum_positives / trusted_counts.sum(),
        )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_counts, bins.rows)
    )
    positive_rate = recall[recall >= 0.5]
    corpus_rate = _SCORE_THRESHOLDS[recall >= 0.5]
    best_index = np.argmin((corpus_rate + error_bound) / positive_rate)
    return float(min(corpus_rate[best_index] / positive_rate[best_index], 1))
