"""Article deduplication, upserts and version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wiredesk.operators.articles import (
    count_duplicates,
    current_articles,
    latest_version,
)
from wiredesk.operators.messages import MESSAGE_ORDER, decode_messages
from wiredesk.operators.ordered import (
    SLICE,
    agg_following,
    with_running_aggregates,
    agg_preceding,
    assign_range_slices,
    agg_group,
)
from wiredesk.operators.reuse import checkpoint_reliably
from wiredesk.sources.batches import BatchTable

# Output table names in the warehouse.
CURRENT_TABLE = "current_articles"
HISTORY_TABLE = "headline_history"

_CURRENT_SCHEMA = (
    "url STRING, title STRING, source STRING, publishedat TIMESTAMP_NTZ, "
    "change STRING, merge_no BIGINT"
)


def deduplicate(articles: DataFrame) -> DataFrame:
    """Return the latest row per non-null URL, with counts of `copies` and distinct `versions`."""
    versions = count_duplicates(articles.where(col("url").isNotNull()))
    return (
        versions.groupBy("url")
        .agg(
            latest_version(),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select(
            "url",
            "current.title",
            "current.source",
            "current.publishedat",
            "copies",
            "versions",
        )
    )


def merge_articles(incoming: DataFrame, location: str) -> DataFrame:
    """Upsert rows into the current articles table at `location` and return the full table.

    A new URL is `inserted`. An existing URL is `updated` if its latest incoming row was published
    later, or has a timestamp where the stored one is null; otherwise it is `kept`. Only changed
    rows are written, in one atomic batch, so an interrupted merge leaves the table unchanged.
    """
    table = BatchTable.create(incoming.sparkSession, location, _CURRENT_SCHEMA, ["url"])
    batch_id = table.last_batch() + 1

    existing = table.read().select("url", struct("publishedat").alias("stored"))
    incoming_ts = col("publishedat")
    existing_ts = col("stored.publishedat")
    change_type = when(col("stored").isNull(), "inserted").when(
        coalesce(incoming_ts > existing_ts, incoming_ts.isNotNull()), "updated"
    )
    joined = current_articles(incoming).join(existing, "url", "left")
    changes = joined.withColumns({"change": change_type, "merge_no": lit(batch_id)})
    table.write(batch_id, changes.where(col("change").isNotNull()))

    outcome = when(col("merge_no") == batch_id, col("change")).otherwise("kept")
    return table.read().withColumn("outcome", outcome).drop("change", "merge_no")


def build_title_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a URL's messages with the same title.

    Reverting to an earlier title starts a new version. The latest version has a null `valid_to`.
    """
    headlines = (
        decode_messages(messages)
        .select("url", *MESSAGE_ORDER, "title")
        .dropna(subset=["url", "title"])
    )
    sequenced = with_running_aggregates(
        assign_range_slices(headlines, ["url"], MESSAGE_ORDER),
        ["url"],
        MESSAGE_ORDER,
        previous=agg_preceding(F.max, struct(*MESSAGE_ORDER, "title")),
        place=agg_preceding(F.sum, lit(1)),
        url_messages=agg_group(F.sum, lit(1)),
    )
    title_changes = sequenced.where(~col("title").eqNullSafe(col("previous.title")))
    versions = with_running_aggregates(
        checkpoint_reliably(
            title_changes.select(
                "url", "title", "sent_at", "place", "url_messages", SLICE
            )
        ),
        ["url"],
        ["place"],
        earlier=agg_preceding(F.sum, lit(1)),
        next=agg_following(F.min, struct("place", "sent_at")),
    )
    return versions.select(
        "url",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "title",
        col("sent_at").alias("valid_from"),
        col("next.sent_at").alias("valid_to"),
        (coalesce("next.place", "url_messages") - col("place")).alias("messages"),
    )
