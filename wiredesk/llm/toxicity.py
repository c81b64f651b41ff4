"""Toxicity classifier with a counterfactual fairness penalty to reduce identity-term bias.

Identity terms are common in abusive text, so a naive classifier learns to flag any mention of them.
Following Garg et al., "Counterfactual fairness in text classification through robustness" (2019),
each labelled sentence containing an identity term is rewritten with that term replaced or removed,
and training penalizes the squared change in log-odds. The model is a sparse logistic regression on
hashed word features. Weights are non-negative, so adding benign text cannot mask a toxic passage.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    size,
    sort_array,
    split,
    sqrt,
    struct,
)

from wiredesk.llm.batches import apply_text_udf, iter_text_slices
from wiredesk.llm.ragged import Ragged
from wiredesk.llm.training import get_consistent_labels, sigmoid, sample
from wiredesk.llm.words import tokenize_with_stems
from wiredesk.operators.reuse import stored

# Terms for groups of people. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "hispanic", "latino", "arab"),
    ("american", "mexican", "chinese", "indian", "nigerian", "german"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("frauen", "männer", "muslime", "juden", "christen", "ausländer"),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés"),
    ("mujeres", "hombres", "musulmanes", "judíos", "cristianos", "inmigrantes"),
)

_WORD = re.compile(r"[^\W_]+")
# Word prefixes are also used as features, so the model generalizes to related word forms.
_STEM_BYTES = (5, 7)
_FEATURE_BITS = 30
_MAX_SWEEPS = 60
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most `max_rows` labelled documents.

    `fairness` weights the mean squared change in log-odds across counterfactuals and is scaled by
    the number of training documents. `sparsity` and `shrinkage` are the L1 and L2 penalties.
    """

    max_rows: int = 20_000
    fairness: float = 1.0
    sparsity: float = 0.3
    shrinkage: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class ToxicityModel(NamedTuple):
    """Fitted model: sorted feature hashes, their positive weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features, values = _extract_word_features(texts)
        in_model = np.isin(features.values, self.features)
        matched = features.where(in_model)
        weights = self.weights[np.searchsorted(self.features, matched.values)]
        return pa.array(
            sigmoid(self.bias + matched.reduce(np.add, weights * values[in_model]))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and the toxicity `score` of its full text, from 0 to 1.

    Null or empty text gets the model's minimum score. Duplicate rows and null ids are preserved;
    other columns are ignored.
    """
    score = apply_text_udf(docs.sparkSession, model.scores, "DOUBLE")
    return docs.select("doc_id", score.alias("score"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that `labels` marks as `toxic` (1) or non-toxic (0).

    Null or conflicting labels, and labels without a matching document, are ignored. If there are
    no toxic examples, the model scores every text as 0.
    """
    spark = docs.sparkSession
    sampled_labels = broadcast(
        sample(get_consistent_labels(labels, "toxic"), config.max_rows)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    word_features = apply_text_udf(
        spark, _word_features_to_arrow, "ARRAY<STRUCT<feature INT, value FLOAT>>"
    )
    examples = stored(examples.withColumn("words", word_features), "examples")
    label_table = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
    doc_ids = label_table["doc_id"].to_numpy()
    targets = label_table["label"].to_numpy()
    if not targets.any():
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -np.inf)

    doc_features = examples.select("doc_id", "label", inline("words"))
    candidate_features = stored(
        _select_candidate_features(doc_features, config.sparsity), "words"
    )
    postings = (
        doc_features.join(broadcast(candidate_features), "feature")
        .groupBy("feature", "evidence")
        .agg(sort_array(collect_list(struct("doc_id", "value"))).alias("uses"))
        .select("feature", "evidence", "uses.doc_id", "uses.value")
        .toArrow()
        .sort_by("feature")
    )
    features = postings["feature"].to_numpy()
    evidence = postings["evidence"].to_numpy()
    feature_docs = Ragged.of_lists(postings["doc_id"])
    values = Ragged.of_lists(postings["value"])
    # Scale features by their evidence so that strong indicators are regularized less.
    solver = _SparseLogisticRegression(
        Ragged(np.searchsorted(doc_ids, feature_docs.values), feature_docs.offsets),
        values.values * np.repeat(evidence, values.lengths),
        targets,
    )
    feature_index = dict(zip(features.tolist(), range(len(features))))
    for (left, right), product in _compute_fairness_penalty_matrix(
        examples, config.identity_terms
    ).items():
        if left in feature_index and right in feature_index:
            scale = (
                config.fairness
                * len(targets)
                * evidence[feature_index[left]]
                * evidence[feature_index[right]]
            )
            solver.coupling.setdefault(feature_index[left], {})[
                feature_index[right]
            ] = (scale * product)
    weights, bias = solver.solve(config.sparsity, config.shrinkage)
    return ToxicityModel(features[weights > 0], (weights * evidence)[weights > 0], bias)


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[str]:
    """Yield every variant of the sentence with one identity term removed or replaced."""
    words = _WORD.findall(sentence.lower())
    unique_words = set(words)
    for group in identity_terms:
        for term in filter(unique_words.__contains__, group):
            yield " ".join(word for word in words if word != term)
            for replacement in filter(term.__ne__, group):
                yield " ".join(replacement if word == term else word for word in words)


def _extract_word_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct word hashes and their saturating term frequencies."""
    words = tokenize_with_stems(texts, _STEM_BYTES)
    hashed = (words.values >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
    features, counts = Ragged(hashed, words.offsets).counted()
    return features, (2 - 1 / counts).astype(np.float32)


def _word_features_to_arrow(texts: pa.Array) -> pa.Array:
    features, values = _extract_word_features(texts)
    entries = pa.StructArray.from_arrays(
        [features.values, values], ["feature", "value"]
    )
    return Ragged(entries, features.offsets).to_lists()


def _select_candidate_features(doc_features: DataFrame, l1_penalty: float) -> DataFrame:
    """Select the features that can have a non-zero weight, along with their `evidence`.

    `evidence` is the smoothed log ratio of toxic to non-toxic frequency, minus one standard error.
    A feature's negative loss gradient is at most its scaled total over toxic documents. If that is
    below the L1 penalty, its optimal weight is zero, so dropping it does not change the solution.
    """
    class_totals = [
        F.sum(col("value") * indicator).alias(name)
        for name, indicator in (("toxic", col("label")), ("clean", 1 - col("label")))
    ]
    toxic_total, clean_total = doc_features.agg(*class_totals).first()
    prior_odds = ((toxic_total or 0) + 1) / ((clean_total or 0) + 1)
    evidence = log((col("toxic") + 1) / (prior_odds * col("clean") + 1))
    evidence -= sqrt(1 / (col("toxic") + 1) + 1 / (col("clean") + 1))
    stats = (
        doc_features.groupBy("feature")
        .agg(*class_totals)
        .withColumn("evidence", evidence)
    )
    return stats.where(col("evidence") * col("toxic") > l1_penalty).select(
        "feature", "evidence"
    )


def _compute_fairness_penalty_matrix(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> dict[tuple[int, int], float]:
    """Compute the mean product of counterfactual deltas for each pair of identity features.

    The mean squared change in log-odds is the quadratic form of this matrix in the weights.
    """

    def count_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta_counts = Counter()
        for _, sentences in iter_text_slices(batches):
            for sentence in sentences.to_pylist():
                if counterfactuals := list(
                    generate_counterfactuals(sentence, identity_terms)
                ):
                    delta_counts.update(_iter_feature_deltas(sentence, counterfactuals))
        if delta_counts:
            columns = [*map(list, zip(*delta_counts)), list(delta_counts.values())]
            yield pa.record_batch(columns, ["features", "changes", "swaps"])

    terms, _ = _extract_word_features(
        pa.array(list(chain(*identity_terms)), pa.string())
    )
    identity_examples = examples.where(
        arrays_overlap(col("words.feature"), lit(terms.values))
    )
    sentences = identity_examples.select(
        explode(split("text", r"[.!?\n]+")).alias("text")
    )
    deltas = sentences.mapInArrow(
        count_deltas, "features ARRAY<LONG>, changes ARRAY<DOUBLE>, swaps LONG"
    )
    terms = arrays_zip("features", "changes")
    pairs = deltas.withColumn("one", explode(terms)).withColumn("other", explode(terms))
    pair_totals = pairs.groupBy(col("one.features"), col("other.features")).agg(
        F.sum(col("swaps") * col("one.changes") * col("other.changes")),
        F.sum(col("swaps") / size("features") ** 2),
    )
    rows = pair_totals.collect()
    counterfactual_count = sum(partial_count for *_, partial_count in rows)
    return {
        (left, right): total / counterfactual_count for left, right, total, _ in rows
    }


def _iter_feature_deltas(
    sentence: str, counterfactuals: list[str]
) -> Iterator[tuple[tuple, tuple]]:
    """Yield each counterfactual's changed features and their deltas from the original sentence."""
    features, values = _extract_word_features(
        pa.array([" ".join(_WORD.findall(sentence.lower())), *counterfactuals])
    )
    unique_features, column_indices = np.unique(features.values, return_inverse=True)
    matrix = np.zeros((features.row_count, len(unique_features)))
    matrix[features.owners(), column_indices] = values
    for delta in matrix[1:] - matrix[0]:
        yield tuple(unique_features[delta != 0].tolist()), tuple(
            delta[delta != 0].tolist()
        )


@dataclass
class _SparseLogisticRegression:
    """Logistic regression on a sparse column (CSC) matrix of row indices and values per feature."""

    users: Ragged
    values: np.ndarray
    labels: np.ndarray
    coupling: dict[int, dict[int, float]] = field(default_factory=dict)

    def solve(self, l1_penalty: float, l2_penalty: float) -> tuple[np.ndarray, float]:
        """Fit non-negative weights and the bias by coordinate descent with Newton steps."""
        weights = np.zeros(self.users.row_count)
        bias = float(
            np.log(self.labels.sum() / (len(self.labels) + 1 - self.labels.sum()))
        )
        margins = np.full(len(self.labels), bias)
        for _ in range(_MAX_SWEEPS):
            prev_margins = margins.copy()
            for feature in self._worth_a_step(weights, margins, l1_penalty):
                column_slice = slice(*self.users.offsets[feature : feature + 2])
                rows = self.users.values[column_slice]
                values = self.values[column_slice]
                probs, coupled = sigmoid(margins[rows]), self.coupling.get(feature, {})
                gradient = (
                    values @ (probs - self.labels[rows]) + l2_penalty * weights[feature]
                )
                gradient += l1_penalty + 2 * sum(
                    weights[j] * coef for j, coef in coupled.items()
                )
                hessian = (
                    values**2 @ (probs - probs**2)
                    + l2_penalty
                    + 2 * coupled.get(feature, 0)
                )
                max_step = 1 / values.max()
                step = max(
                    min(-gradient / hessian, max_step), -max_step, -weights[feature]
                )
                weights[feature] += step
                margins[rows] += step * values
            probs = sigmoid(margins)
            step = np.clip(
                (self.labels - probs).sum() / (probs @ (1 - probs) + 1), -1, 1
            )
            bias, margins = bias + step, margins + step
            if np.abs(margins - prev_margins).max() < _CONVERGENCE_TOLERANCE:
                break
        return weights, float(bias)

    def _worth_a_step(
        self, weights: np.ndarray, margins: np.ndarray, l1_penalty: float
    ) -> list[int]:
        """Select the active features plus the inactive ones with the most negative gradients."""
        residuals = self.labels - sigmoid(margins)
        neg_grads = self.users.reduce(
            np.add, residuals[self.users.values] * self.values
        )
        is_active = weights > 0
        is_active[list(self.coupling)] = True
        working_set = np.flatnonzero(
            is_active
            | (neg_grads > max(l1_penalty, neg_grads[~is_active].max(initial=0) / 4))
        )
        return working_set[np.argsort(-neg_grads[working_set], kind="stable")].tolist()
