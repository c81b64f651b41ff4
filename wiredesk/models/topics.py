"""Unsupervised topic clustering of headlines.

Headlines are too short for per-document models, so this uses corpus-wide word co-occurrence. Word
pairs that co-occur more often than chance get an *affinity* weight. Block power iteration over the
affinity matrix produces word embeddings. Each title is embedded as the normalised sum of its word
vectors, and k-means clusters the titles. The vocabulary size is not capped.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from wiredesk.functions.text import distinct_words
from wiredesk.functions.values import digest
from wiredesk.operators.reuse import (
    checkpoint_reliably,
    stored,
    with_column_evaluated_once,
)
from wiredesk.operators.skew import SkewedKeys
from wiredesk.operators.spectral import (
    compute_spectral_embedding,
    pseudorandom_vector,
    vector_sum,
)

# Co-occurrence window: two words of a title co-occur if fewer than this many words separate them.
_NEAR = 12
# A pair counts as a name or fixed phrase if it covers at least this share of the rarer word's uses.
_PHRASE_SHARE = 0.3
_DIMENSIONS = 20
_RANDOM_SEED = 7


def find_topics(
    articles: DataFrame, num_topics: int = 20, num_keywords: int = 5
) -> DataFrame:
    """Assign a `topic_id` and its keywords (`topic_words`) to each distinct title that has words."""
    tokenized = with_column_evaluated_once(
        articles.select("title").distinct(), "words", distinct_words("title")
    )
    titles = stored(tokenized.where(size("words") > 0), "titles")
    tokens = titles.select(explode("words").alias("word"))
    word_counts = stored(
        tokens.groupBy("word").agg(count("*").alias("members")), "words"
    )
    skewed_words = SkewedKeys(word_counts, "word")
    word_vectors = compute_spectral_embedding(
        _compute_word_affinities(titles, word_counts, skewed_words), _DIMENSIONS
    )
    embedded = checkpoint_reliably(
        _embed_titles(titles, word_vectors.toDF("word", "position"), skewed_words)
    )
    vector_hash = xxhash64(vector_to_array("position"))
    # Spark's k-means needs at least two distinct points, and its block solver needs `num_topics`.
    if embedded.agg(F.min(vector_hash) < F.max(vector_hash)).first()[0]:
        k_means = KMeans(
            k=num_topics,
            featuresCol="position",
            predictionCol="topic_id",
            maxIter=10,
            seed=_RANDOM_SEED,
        )
        model = k_means.setSolver("row").fit(embedded)
        clustered = checkpoint_reliably(model.transform(embedded).drop("position"))
    else:
        clustered = embedded.withColumn("topic_id", lit(0))
    topic_keywords = broadcast(_extract_topic_keywords(clustered, num_keywords))
    return clustered.join(topic_keywords, "topic_id").select(
        "title", "topic_id", "topic_words"
    )


def _compute_word_affinities(
    titles: DataFrame, word_counts: DataFrame, skewed_words: SkewedKeys
) -> DataFrame:
    """Return word pairs (`a`, `b`) with their noise-adjusted correlation as `weight`."""
    tokens = titles.select("words", posexplode("words").alias("place", "first"))
    cooccurrences = tokens.select(
        "first", explode(F.slice("words", col("place") + 2, _NEAR))
    )
    pair_keys = least("first", "col").alias("a"), greatest("first", "col").alias("b")
    pairs = cooccurrences.groupBy(*pair_keys).count().where("count > 1")
    for join_key, other_key in ("ab", "ba"):
        pairs = skewed_words.join(
            pairs,
            word_counts.toDF(join_key, f"{join_key}_titles"),
            join_key,
            [other_key],
        )
    pair_count = col("count")
    count_product = col("a_titles").cast("double") * col("b_titles")
    weight = (
        pair_count - count_product / max(titles.count(), 1) - sqrt(pair_count)
    ) / sqrt(count_product)
    is_phrase = pair_count >= _PHRASE_SHARE * least("a_titles", "b_titles")
    return pairs.where(~is_phrase & (weight > 0)).select(
        "a", "b", weight.alias("weight")
    )


def _embed_titles(
    titles: DataFrame, word_vectors: DataFrame, skewed_words: SkewedKeys
) -> DataFrame:
    """Add `position`, the normalised sum of the title's word vectors.

    Words without affinities fall back to a tiny pseudorandom vector, so titles containing only such
    words cluster by the words they share instead of collapsing into one topic.
    """
    keyed = titles.withColumn("wording", digest(array_join("words", " ")))
    tokens = keyed.select("wording", explode("words").alias("word"))
    fallback = transform(
        pseudorandom_vector("word", _DIMENSIONS), lambda value: value * 1e-9
    )
    joined = skewed_words.join(tokens, word_vectors, "word", ["wording"], "left")
    summed = vector_sum(col("position"), _DIMENSIONS)
    grouped = joined.withColumn("position", coalesce("position", fallback)).groupBy(
        "wording"
    )
    embedded = keyed.join(grouped.agg(array_to_vector(summed).alias("sum")), "wording")
    return (
        Normalizer(inputCol="sum", outputCol="position")
        .transform(embedded)
        .drop("wording", "sum")
    )


def _extract_topic_keywords(clustered: DataFrame, num_keywords: int) -> DataFrame:
    """Return one row per topic with its top keywords, ranked by frequency and exclusivity."""
    counts = (
        clustered.select("topic_id", explode("words").alias("word"))
        .groupBy("topic_id", "word")
        .count()
    )
    weight = col("count") * (
        col("count") / F.sum("count").over(Window.partitionBy("word"))
    )
    rank = row_number().over(
        Window.partitionBy("topic_id").orderBy(desc("weight"), "word")
    )
    top_words = (
        counts.withColumn("weight", weight)
        .withColumn("place", rank)
        .where(col("place") <= num_keywords)
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        array_join(sorted_words, " ").alias("topic_words")
    )
