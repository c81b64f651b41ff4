"""Classify names as firms, people or places using editor annotations.

Annotated names are assigned a type by majority vote. Since many names are never annotated, the
annotated ones also train a Naive Bayes model on features such as the word following a mention.
The model classifies each remaining name using all of its features across the corpus. It is kept
as a Spark DataFrame, so no names or features need to be dropped.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    log,
    lower,
    regexp_replace,
    struct,
    trim,
)

from wiredesk.operators.reuse import stored
from wiredesk.operators.skew import salted_left_join

ENTITY_TYPES = ("firm", "person", "place")

# Pseudocount of names added to each feature, distributed according to the class priors.
_SMOOTHING = 3.0


def classify_entity_types(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each name's `kind` from distinct (`name`, `cue`) rows and the `marks` in `labels`.

    Annotations are matched after normalizing case and whitespace. Those without a name or a known
    type are ignored, and ties go to the alphabetically last type. The result is empty if no
    annotation matches.
    """
    features = features.withColumn("spelling", lower("name"))
    features = stored(
        features.join(_get_majority_labels(labels), "spelling", "left"), "cues"
    )
    count_exprs = [
        count_if(col("marked") == entity_type).alias(entity_type)
        for entity_type in ENTITY_TYPES
    ]
    totals = features.agg(*count_exprs).first()
    if not any(totals):
        return features.select("name", col("marked").alias("kind")).dropna()

    priors = {
        entity_type: totals[entity_type] / sum(totals)
        for entity_type in ENTITY_TYPES
        if totals[entity_type]
    }
    scores = (
        struct(
            (math.log(prior) + F.sum(log(col(entity_type) / prior + _SMOOTHING))).alias(
                "score"
            ),
            lit(entity_type).alias("kind"),
        )
        for entity_type, prior in priors.items()
    )
    entity_type = coalesce(F.max("marked"), array_max(array(*scores))["kind"])
    feature_counts = salted_left_join(
        features, features.groupBy("cue").agg(*count_exprs), "cue", ["name"]
    )
    return feature_counts.groupBy("name").agg(entity_type.alias("kind"))


def _get_majority_labels(labels: DataFrame) -> DataFrame:
    annotations = labels.select(inline("marks")).where(col("kind").isin(*ENTITY_TYPES))
    normalized_name = lower(trim(regexp_replace("name", r"[\s\u00a0]++", " "))).alias(
        "spelling"
    )
    votes = annotations.groupBy(normalized_name, "kind").count()
    return votes.groupBy("spelling").agg(
        F.max(struct("count", "kind"))["kind"].alias("marked")
    )
