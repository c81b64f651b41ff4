"""Data quality checks for the news table and its consistency with the extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    trim,
    when,
)

from wiredesk.functions.times import wall_clock
from wiredesk.functions.urls import canonical_url
from wiredesk.functions.values import strip_padding, total
from wiredesk.operators.articles import count_duplicates, with_source_details
from wiredesk.operators.reuse import checkpoint_reliably
from wiredesk.operators.skew import salted_left_join
from wiredesk.sources.extract import extract_articles

# The fields that must match in each kind of comparison between two rows with the same URL.
_COMPARISON_FIELDS = {
    "url": (),
    "title": ("title",),
    "source": ("source",),
    "time": ("publishedat",),
    "any": ("title", "source", "publishedat"),
}


def profile_sources(articles: DataFrame, directory: DataFrame) -> DataFrame:
    """Profile each source, including null: duplicates, missing values, time range, directory match."""

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("copies")))

    profile = (
        count_duplicates(articles)
        .groupBy("source")
        .agg(
            F.sum("copies").alias("table_rows"),
            count("*").alias("distinct_rows"),
            count_distinct("url").alias("articles"),
            count_rows_where(col("title").isNull() | (trim("title") == "")).alias(
                "missing_titles"
            ),
            count_rows_where(col("publishedat").isNull()).alias("missing_times"),
            count_rows_where(col("url").isNull()).alias("missing_urls"),
            F.min("publishedat").alias("first_published"),
            F.max("publishedat").alias("last_published"),
        )
    )
    known_sources = directory.withColumn("in_directory", lit(True))
    return with_source_details(profile, known_sources, "in_directory").fillna(
        {"in_directory": False}
    )


def audit_join_cardinality(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the input rows on each side and output rows of the report join per URL, including null."""
    combined = extract_articles(lines).select("url", lit(True).alias("in_extract"))
    combined = combined.unionAll(articles.select("url", lit(False)))
    extract_rows = count_if("in_extract")
    table_rows = count_if(~col("in_extract"))
    found_in = (
        when(table_rows == 0, "extract_only")
        .when(extract_rows == 0, "table_only")
        .otherwise("both")
    )
    return combined.groupBy("url").agg(
        extract_rows.alias("extract_rows"),
        table_rows.alias("table_rows"),
        (extract_rows * table_rows).alias("report_rows"),
        found_in.alias("found_in"),
    )


def find_url_near_matches(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Find extract URLs that the report drops but that match the table after canonicalization.

    `table_url` is the smallest matching URL variant, and `table_rows` counts rows across all variants.
    """
    extract_counts = (
        extract_articles(lines).groupBy("url").agg(count("*").alias("extract_rows"))
    )
    table_counts = checkpoint_reliably(articles.groupBy("url").count())
    canonical_key = canonical_url(strip_padding(col("url"))).alias("address")
    variants = table_counts.groupBy(canonical_key).agg(
        F.min("url").alias("table_url"), F.sum("count").alias("table_rows")
    )
    unmatched = checkpoint_reliably(
        extract_counts.join(table_counts, "url", "anti").select("*", canonical_key)
    )
    return (
        salted_left_join(unmatched, variants, "address", ["url"])
        .drop("address")
        .dropna(subset="table_url")
    )


def count_field_conflicts(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Count row pairs with the same non-null URL, and their conflicts, per table-side source.

    Pairs are counted without being materialized. The number matching on a set of fields is the
    product of both sides' row counts, summed over those fields' values. All other pairs conflict.
    """
    parsed = extract_articles(lines).withColumn(
        "publishedat", wall_clock(col("publishedat"))
    )
    extract = checkpoint_reliably(
        count_duplicates(parsed.where(col("url").isNotNull()))
    )
    table = count_duplicates(articles).join(extract.select("url"), "url", "semi")
    extract_counts = (
        _build_comparison_keys(extract)
        .groupBy("agreed")
        .agg(F.sum("copies").alias("lines"))
    )
    table_counts = (
        _build_comparison_keys(table)
        .groupBy("agreed", "source")
        .agg(F.sum("copies").alias("rows"))
    )

    def count_matches(kind: str) -> Column:
        return total(when(col("agreed.kind") == kind, col("lines") * col("rows")))

    conflicts = [
        (count_matches("url") - count_matches(kind)).alias(f"{kind}_conflicts")
        for kind in _COMPARISON_FIELDS
        if kind != "url"
    ]
    matched = table_counts.join(extract_counts, "agreed")
    return matched.groupBy("source").agg(
        count_matches("url").alias("pairs"), *conflicts
    )


def _build_comparison_keys(row_counts: DataFrame) -> DataFrame:
    """Build a join key for each distinct row and kind of comparison."""
    keys = [
        struct(
            lit(kind).alias("kind"),
            "url",
            *(
                when(lit(name in fields), col(name)).alias(name)
                for name in _COMPARISON_FIELDS["any"]
            ),
        )
        for kind, fields in _COMPARISON_FIELDS.items()
    ]
    return row_counts.select("source", "copies", explode(array(*keys)).alias("agreed"))
