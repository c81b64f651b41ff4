"""Headline search with BM25 ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    log1p,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from wiredesk.functions.text import distinct_words, words
from wiredesk.operators.reuse import checkpoint_reliably, with_column_evaluated_once
from wiredesk.operators.skew import join_dimension

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Round scores before ranking so that floating-point summation order cannot change ranks.
_RANKING_DECIMALS = 9


def search_titles(
    articles_df: DataFrame, rules_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` distinct titles for each rule's phrase, filtered by its source if set.

    The join produces one row per word shared by a title and a rule. Only the first match is kept
    and scored against the whole phrase, which avoids a shuffle to sum the per-term scores.
    """
    titles_df = checkpoint_reliably(_get_searchable_titles(articles_df, rules_df))
    doc_count, avg_doc_length = titles_df.agg(count("*"), avg(size("words"))).first()
    postings_df = titles_df.withColumn("word", explode(array_distinct("words")))
    query_terms_df = checkpoint_reliably(
        _weight_query_terms(rules_df, postings_df, doc_count)
    )

    doc_length = size("words")
    length_norm = K1 * (1 - B + B * doc_length / (avg_doc_length or 1.0))

    def add_term_score(score: Column, term: Column) -> Column:
        term_freq = doc_length - size(array_remove("words", term["word"]))
        return score + term["rarity"] * (K1 + 1) * term_freq / (term_freq + length_norm)

    scores_df = (
        join_dimension(postings_df, query_terms_df, "word", "inner", ["title"])
        .where(col("watched").isNull() | array_contains("watched_by", col("watched")))
        .where(~arrays_overlap("words", "earlier_words"))
        .select(
            "rule_id",
            "title",
            aggregate("terms", lit(0.0), add_term_score).alias("score"),
        )
    )
    # Spark keeps only each task's top rows per rule before shuffling for this window.
    rounded_score = F.round("score", _RANKING_DECIMALS)
    hit_rank = row_number().over(
        Window.partitionBy("rule_id").orderBy(rounded_score.desc(), "title")
    )
    ranked_df = scores_df.select(
        "rule_id", hit_rank.alias("hit_rank"), "title", "score"
    )
    return ranked_df.where(col("hit_rank") <= top_n)


def _weight_query_terms(
    rules_df: DataFrame, postings_df: DataFrame, doc_count: int
) -> DataFrame:
    """Return one row per rule and indexed query `word`, with the rule's IDF-weighted `terms`."""
    doc_freq = count("*")
    idf_df = postings_df.groupBy("word").agg(
        log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    return (
        rules_df.withColumn("word", explode(distinct_words("phrase")))
        .join(idf_df, "word")
        .groupBy("rule_id", col("source").alias("watched"))
        .agg(sort_array(collect_list(struct("word", "rarity"))).alias("terms"))
        .select("*", posexplode("terms.word").alias("place", "word"))
        .withColumn("earlier_words", F.slice("terms.word", 1, "place"))
    )


def _get_searchable_titles(articles_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return distinct titles that contain words. `watched_by` lists only sources named in rules."""
    rule_sources_df = rules_df.select(
        "source", col("source").alias("watched")
    ).distinct()
    joined_df = join_dimension(
        articles_df.select("title", "source"),
        rule_sources_df,
        "source",
        "left",
        ["title"],
    )
    titles_df = joined_df.groupBy("title").agg(
        collect_set("watched").alias("watched_by")
    )
    return with_column_evaluated_once(titles_df, "words", words("title")).where(
        size("words") > 0
    )
