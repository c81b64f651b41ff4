"""Predict whether an article will remain on the headline lists, based on its earliest row."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    hour,
    lit,
    struct,
    weekday,
)

from wiredesk.functions.text import distinct_words
from wiredesk.functions.times import timestamp_ntz_literal
from wiredesk.operators.articles import nulls_last
from wiredesk.operators.reuse import checkpoint_reliably
from wiredesk.sources.storage import join_path, create_scratch_folder

# Minimum row count for an article to be labelled as retained. Each poll that lists it adds a row.
RETENTION_THRESHOLD_ROWS = 4

# Divided by the training row count, so regularization weakens as the training set grows.
_REGULARIZATION_ROWS = 10.0


def predict_retention(articles: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `stayed` and predicted `stay_chance` for URLs first published at or after `cutoff`.

    Trains a logistic regression on URLs published before the cutoff, using the title words, source,
    hour and weekday of each URL's earliest row. The probability is 0.5 without training data.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=1 << 16, binary=True
    )
    features = checkpoint_reliably(
        hashing_tf.transform(_build_article_features(articles)).drop("traits")
    )
    is_before_cutoff = col("publishedat") < timestamp_ntz_literal(cutoff)
    train = features.where(is_before_cutoff)
    holdout = features.where(~is_before_cutoff)
    train_count = train.count()
    if train_count == 0:
        return holdout.select("url", "stayed", lit(0.5).alias("stay_chance"))

    regression = LogisticRegression(
        family="binomial",
        regParam=_REGULARIZATION_ROWS / train_count,
        standardization=False,
        maxIter=20,
    )
    labelled = train.withColumn("label", col("stayed").cast("double"))
    # Save and reload to drop the training summary, which holds the session and may not serialise.
    model_path = join_path(
        create_scratch_folder(articles.sparkSession, "models"), "staying"
    )
    regression.fit(labelled).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(holdout)
    return scored.select(
        "url", "stayed", vector_to_array("probability")[1].alias("stay_chance")
    )


def compute_roc_auc(predictions: DataFrame) -> float:
    """Return the area under the ROC curve for `stay_chance` against the `stayed` label."""
    labelled = predictions.withColumn("label", col("stayed").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="stay_chance").evaluate(
        labelled
    )


def _build_article_features(articles: DataFrame) -> DataFrame:
    first_row = F.min(struct("publishedat", "title", *nulls_last("source"))).alias(
        "first"
    )
    by_url = articles.dropna(subset=["url", "title", "publishedat"]).groupBy("url")
    first_rows = by_url.agg(
        first_row, (count("*") >= RETENTION_THRESHOLD_ROWS).alias("stayed")
    ).select("url", "stayed", "first.*")
    categoricals = {
        "source": col("source"),
        "hour": hour("publishedat"),
        "weekday": weekday("publishedat"),
    }
    tokens = array(
        *(concat_ws("=", lit(name), value) for name, value in categoricals.items())
    )
    return first_rows.select(
        "url",
        "stayed",
        "publishedat",
        concat(distinct_words("title"), tokens).alias("traits"),
    )
