"""Train and apply headline classifiers using editor-assigned labels."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    map_from_arrays,
    unwrap_udt,
)

from wiredesk.errors import MissingInputError
from wiredesk.functions.text import WORD_PATTERN
from wiredesk.functions.times import timestamp_ntz_literal
from wiredesk.operators.reuse import with_column_evaluated_once
from wiredesk.sources import storage

logger = logging.getLogger(__name__)

TONES = ("negative", "neutral", "positive")

# Feature hashing bounds the model size without dropping any words from the vocabulary.
_NUM_FEATURES = 1 << 18
_SMOOTHING = 0.5

_MODEL_SCHEMA = "label STRING, prior DOUBLE, buckets ARRAY<INT>, weights ARRAY<DOUBLE>"


@dataclass(frozen=True, eq=False)
class HeadlineClassifier:
    """Naive Bayes classifier over title words. Trains in one pass and scores without a shuffle.

    `weights` has one row per label and one column per entry in `buckets`. Both `weights` and
    `priors` are log probabilities.
    """

    labels: list[str]
    priors: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, examples: DataFrame) -> "HeadlineClassifier":
        """Train on `title` and `label` rows. Duplicate and conflicting rows are all counted."""
        # Append a sentinel bucket to every title to count the examples per label.
        bucket = explode(array_append("buckets", _NUM_FEATURES)).alias("bucket")
        label_buckets = _with_hash_buckets(examples).select(
            col("label").cast("string"), bucket
        )
        count_table = label_buckets.groupBy("label", "bucket").count().toArrow()
        if not count_table.num_rows:
            raise MissingInputError("there are no labelled headlines to learn from")

        labels = count_table["label"].unique().sort()
        buckets, col_indices = np.unique(
            count_table["bucket"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(labels), len(buckets)))
        counts[pc.index_in(count_table["label"], labels).to_numpy(), col_indices] = (
            count_table["count"].to_numpy()
        )
        class_counts = counts[:, -1]
        # Exclude buckets found in no examples or in all of them; they only dilute the smoothing.
        is_informative = counts.sum(axis=0) < class_counts.sum()
        return cls(
            labels.to_pylist(),
            _smoothed_log_probs(class_counts),
            buckets[is_informative],
            _smoothed_log_probs(counts[:, is_informative]),
        )

    @classmethod
    def load(cls, model_path: str) -> "HeadlineClassifier":
        """Load a saved classifier to score new data without retraining."""
        spark = SparkSession.active()
        # Earlier versions saved the same parameters as a Spark ML pipeline.
        if storage.exists(spark, storage.join_path(model_path, "stages")):
            indexer, _, _, vectorizer, naive_bayes = PipelineModel.load(
                model_path
            ).stages
            buckets = np.array(vectorizer.vocabulary, dtype=np.int32)
            return cls(
                indexer.labels,
                naive_bayes.pi.toArray(),
                buckets,
                naive_bayes.theta.toArray(),
            )
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(
            model_path, pathGlobFilter="*.parquet"
        )
        labels, priors, buckets, weights = (
            column.to_numpy() for column in model_df.toArrow().sort_by("label")
        )
        return cls(labels.tolist(), priors, buckets[0], np.stack(weights))

    def save(self, model_path: str) -> None:
        """Save the classifier to a new folder as Parquet, with one row per label."""
        model_table = pa.table(
            {
                "label": self.labels,
                "prior": self.priors,
                "buckets": [self.buckets] * len(self.labels),
                "weights": list(self.weights),
            }
        )
        # One batch per label keeps each task small regardless of the number of labels.
        model_table = pa.Table.from_batches(model_table.to_batches(max_chunksize=1))
        SparkSession.active().createDataFrame(model_table, _MODEL_SCHEMA).write.parquet(
            model_path
        )

    def score(self, titles: DataFrame) -> DataFrame:
        """Add the `predicted` label and class probabilities (`chances`) for non-null titles."""
        probabilities = self._chances(titles.sparkSession)
        scored_df = with_column_evaluated_once(
            _with_hash_buckets(titles), "chances", probabilities
        )
        labels = lit(self.labels)
        best_position = array_position("chances", array_max("chances"))
        return scored_df.select(
            *titles.columns,
            element_at(labels, best_position.cast("int")).alias("predicted"),
            map_from_arrays(labels, "chances").alias("chances"),
        )

    def accuracy(self, examples: DataFrame) -> float | None:
        """Return the fraction of rows whose `label` is predicted correctly, or None if empty."""
        is_correct = (col("predicted") == col("label")).cast("double")
        return self.score(examples).agg(avg(is_correct)).first()[0]

    def _chances(self, spark: SparkSession) -> Column:
        """Compute class probabilities from each row's `buckets` with a vectorized Arrow UDF."""
        bucket_lookup = np.full(_NUM_FEATURES, -1, dtype=np.int32)
        bucket_lookup[self.buckets] = np.arange(len(self.buckets))
        broadcast_model = spark.sparkContext.broadcast(
            (self.priors, bucket_lookup, self.weights)
        )

        @arrow_udf("ARRAY<DOUBLE>")
        def predict_proba(buckets: pa.Array) -> pa.Array:
            priors, bucket_to_col, weights = broadcast_model.value
            row_indices = np.repeat(
                np.arange(len(buckets)), buckets.value_lengths().to_numpy()
            )
            col_indices = bucket_to_col[buckets.flatten().to_numpy()]
            row_indices, col_indices = (
                row_indices[col_indices >= 0],
                col_indices[col_indices >= 0],
            )
            log_likelihoods = [
                np.bincount(row_indices, w[col_indices], len(buckets)) for w in weights
            ]
            scores = priors + np.stack(log_likelihoods, axis=1)
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            probabilities = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(probabilities) + 1, len(priors)), probabilities
            )

        return predict_proba("buckets")


def train_classifier(
    labels: DataFrame, label_col: str, cutoff: datetime, model_path: str
) -> HeadlineClassifier:
    """Train a classifier for `label_col` on rows labelled before `cutoff`; save to `model_path`.

    Accuracy is evaluated on the remaining rows, then logged and saved to `evaluation.json`.
    """
    examples = labels.select(
        "title", col(label_col).alias("label"), "labelled_at"
    ).dropna()
    if label_col == "tone":
        examples = examples.where(col("label").isin(*TONES))
    is_train = col("labelled_at") < timestamp_ntz_literal(cutoff)
    classifier = HeadlineClassifier.train(examples.where(is_train))
    classifier.save(model_path)

    evaluation = {
        "label": label_col,
        "cutoff": cutoff.isoformat(),
        "accuracy": classifier.accuracy(examples.where(~is_train)),
    }
    storage.write_text(
        labels.sparkSession,
        storage.join_path(model_path, "evaluation.json"),
        json.dumps(evaluation),
    )
    logger.info(
        "%(label)s model: accuracy %(accuracy)s on labels from %(cutoff)s on",
        evaluation,
    )
    return classifier


def categorise(articles: DataFrame, classifier: HeadlineClassifier) -> DataFrame:
    """Return each distinct title's predicted `category`, `confidence` and `table_rows` count."""
    return classifier.score(_count_rows_by_title(articles)).select(
        "title",
        col("predicted").alias("category"),
        col("chances")[col("predicted")].alias("confidence"),
        "table_rows",
    )


def score_tone(articles: DataFrame, classifier: HeadlineClassifier) -> DataFrame:
    """Return each distinct title's predicted `tone` and `tone_score`: P(positive) - P(negative)."""
    positive_prob, negative_prob = (
        coalesce(col("chances")[tone], lit(0.0)) for tone in ("positive", "negative")
    )
    return classifier.score(_count_rows_by_title(articles)).select(
        "title",
        col("predicted").alias("tone"),
        (positive_prob - negative_prob).alias("tone_score"),
    )


def _with_hash_buckets(titles: DataFrame) -> DataFrame:
    """Add `buckets`, the distinct hashed feature indices of the words in each title."""
    tokenizer = RegexTokenizer(
        inputCol="title", outputCol="words", pattern=WORD_PATTERN, gaps=False
    )
    hasher = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=_NUM_FEATURES, binary=True
    )
    hashed_df = hasher.transform(tokenizer.transform(titles))
    return hashed_df.withColumn("buckets", unwrap_udt("hashed")["indices"])


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert each row of counts to log probabilities with additive smoothing."""
    smoothed = counts + _SMOOTHING
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def _count_rows_by_title(articles: DataFrame) -> DataFrame:
    return (
        articles.dropna(subset="title")
        .groupBy("title")
        .agg(count("*").alias("table_rows"))
    )
