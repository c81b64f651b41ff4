"""Validate saved feed responses and extract their articles.

A poll is validated as a whole. It succeeds if its HTTP status is 2xx and its body is one JSON
object whose `articles` is absent or an array of objects, each with a `source` that is absent or an
object. An explicit null does not count as absent. A failed poll yields no articles.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    forall,
    format_string,
    from_json,
    lit,
    posexplode,
    replace,
    transform,
    when,
)

from wiredesk.functions.json_text import (
    STRING_TAG,
    parse_json_object,
    may_be_reformatted,
    protect_json_literals,
    restored,
    tag_strings,
)
from wiredesk.functions.values import let
from wiredesk.operators.reuse import with_column_evaluated_once

PAGE_SIZE = 10

_ARTICLES_SCHEMA_TEMPLATE = "articles ARRAY<STRUCT<title STRING, source {source}, publishedAt STRING, url STRING>>"
_SOURCE_SCHEMA = "STRUCT<name STRING>"


def validate_polls(responses: DataFrame) -> DataFrame:
    """Replace `body` with `failure` and `articles`, exactly one of which is null in each row."""
    return _parse_and_validate(responses, _parse_articles_verbatim())


def get_successful_polls(responses: DataFrame) -> DataFrame:
    """Return the successful polls, with an `articles` array in place of the body."""
    return validate_polls(responses).where(col("failure").isNull()).drop("failure")


def unnest_articles(polls: DataFrame) -> DataFrame:
    """Explode `articles` into one row per `article` struct, with a 1-based `list_rank`."""
    other_cols = [name for name in polls.columns if name != "articles"]
    exploded = polls.select(
        *other_cols, posexplode("articles").alias("list_rank", "article")
    )
    return exploded.withColumn("list_rank", col("list_rank") + 1)


def flatten_articles(unnested: DataFrame) -> DataFrame:
    """Flatten the `article` struct into its title, source name, raw publication time and url."""
    return unnested.withColumns(
        {
            "title": col("article.title"),
            "source": col("article.source.name"),
            "publishedat": col("article.publishedAt"),
            "url": col("article.url"),
        }
    ).drop("article")


def extract_poll_articles(
    validated: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Flatten validated polls to one row per article, keeping each one's first `page_size` if set."""
    if page_size is not None:
        validated = validated.withColumn("articles", F.slice("articles", 1, page_size))
    return flatten_articles(unnest_articles(validated))


def polled_articles(responses: DataFrame, page_size: int | None = None) -> DataFrame:
    """Validate the responses and apply `extract_poll_articles` to the successful polls."""
    return extract_poll_articles(get_successful_polls(responses), page_size)


def distinct_article_urls() -> Column:
    """Return the distinct non-null urls in a successful poll's `articles`."""
    return array_distinct(array_compact("articles.url"))


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return each poll's outcome: status 200 with its article count, or 500 with the error."""
    # The articles are only counted here, so their fields need not be preserved verbatim.
    articles_json = parse_json_object(col("body"), "articles STRING")["articles"]
    articles = coalesce(
        "_typed.url", from_json(articles_json, "ARRAY<STRING>"), array()
    )
    return summarize_validated_polls(_parse_and_validate(responses, articles)).drop(
        "failed_step"
    )


def summarize_validated_polls(
    validated: DataFrame, publish_error: str | None = None
) -> DataFrame:
    """Return each validated poll's outcome and `failed_step`. A `publish_error` fails every poll."""
    message = coalesce("failure", lit(publish_error))
    succeeded = message.isNull()
    return validated.select(
        "poll_id",
        when(succeeded, 200).otherwise(500).alias("status_code"),
        when(succeeded, "success").otherwise("error").alias("status"),
        when(col("failure").isNotNull(), "fetch")
        .when(~succeeded, "publish")
        .alias("failed_step"),
        when(succeeded, array_size("articles")).cast("long").alias("articles_sent"),
        message.alias("message"),
    )


def _parse_and_validate(responses: DataFrame, articles: Column) -> DataFrame:
    typed_articles, failure = _build_validation_columns()
    parsed = with_column_evaluated_once(responses, "_typed", typed_articles)
    return (
        with_column_evaluated_once(parsed, "failure", failure)
        .withColumn("articles", when(col("failure").isNull(), articles))
        .drop("body", "_typed")
    )


@cache
def _build_validation_columns() -> tuple[Column, Column]:
    """Build the `_typed` and `failure` expressions. Cached to avoid rebuilding them per batch."""
    body = col("body")
    status = col("http_status")
    typed_articles = col("_typed")
    # Fast path: one typed parse validates nearly every poll. It cannot distinguish null from absent,
    # so polls with either go through the full schema check.
    all_have_source = forall(
        typed_articles, lambda article: article["source"].isNotNull()
    )
    failure = (
        when(status.isNull(), "the feed did not reply")
        .when(~status.between(200, 299), format_string("HTTP status %d", status))
        .when(all_have_source, None)
        .otherwise(_get_schema_error(body))
    )
    return (
        parse_json_object(
            body, _ARTICLES_SCHEMA_TEMPLATE.format(source=_SOURCE_SCHEMA)
        )["articles"],
        failure,
    )


@cache
def _parse_articles_verbatim() -> Column:
    typed_articles = col("_typed")
    needs_fallback = exists(
        typed_articles,
        lambda article: may_be_reformatted(*_get_text_fields(article).values()),
    )
    return coalesce(
        when(~needs_fallback, typed_articles),
        _parse_articles_fallback(col("body")),
        array(),
    )


def _get_text_fields(article: Column) -> dict[str, Column]:
    """Return an article's text fields, keyed by field path."""
    top_level_fields = {name: article[name] for name in ("title", "publishedAt", "url")}
    return top_level_fields | {"source.name": article["source"]["name"]}


def _get_schema_error(body: Column) -> Column:
    """Return the schema error message for a response body, or null if the body is valid."""
    # With strings tagged and nulls turned into booleans, every value that is present is read as
    # text whose first character gives its type.
    tagged = replace(tag_strings(body), lit("null"), lit("true"))
    articles_key = f"{STRING_TAG}articles"
    source_key = f"{STRING_TAG}source"

    def has_non_object(values: Column) -> Column:
        return exists(values, lambda value: ~value.startswith("{"))

    def get_error(response: Column) -> Column:
        articles = response[articles_key]
        elements = from_json(articles, "ARRAY<STRING>")
        sources = from_json(articles, f"ARRAY<STRUCT<{source_key} STRING>>")[source_key]
        return (
            when(response.isNull(), "the body is not one JSON object")
            .when(~articles.startswith("["), "articles is not an array")
            .when(has_non_object(elements), "an article is not an object")
            .when(has_non_object(sources), "an article's source is not an object")
        )

    return let(parse_json_object(tagged, f"{articles_key} STRING"), get_error)


def _parse_articles_fallback(body: Column) -> Column:
    """Parse articles on the slow path, which handles duplicate keys and non-string fields."""

    def restore_literals(article: Column) -> Column:
        for path, text in _get_text_fields(article).items():
            article = article.withField(path, restored(text))
        return article

    articles_json = parse_json_object(protect_json_literals(body), "articles STRING")[
        "articles"
    ]
    articles = transform(
        from_json(
            articles_json,
            _ARTICLES_SCHEMA_TEMPLATE.removeprefix("articles ").format(source="STRING"),
        ),
        lambda article: article.withField(
            "source", from_json(article["source"], _SOURCE_SCHEMA)
        ),
    )
    return transform(articles, restore_literals)
