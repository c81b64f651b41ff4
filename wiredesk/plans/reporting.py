"""Reporting jobs that join the extract with the news table on URL."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    struct,
    substring_index,
)

from wiredesk.operators.articles import current_articles, with_source_details
from wiredesk.operators.key_filter import BloomFilter
from wiredesk.operators.merge import align_join_columns, lowercase_columns, merge_tables
from wiredesk.operators.reuse import stored
from wiredesk.schemas import ARTICLE_COLUMNS, REPORT_COLUMNS
from wiredesk.sources.batches import BatchTable
from wiredesk.sources.catalog_table import CatalogTable
from wiredesk.sources.exports import export_csv
from wiredesk.sources.extract import (
    extract_articles_strict,
    extract_articles,
    extract_cells,
    parse_extract,
)
from wiredesk.sources.warehouse import LoadedTable

REPORT_NAME = "final_report"
ARTICLE_REPORT_NAME = "article_report"


def normalize_extract(lines: DataFrame) -> DataFrame:
    """Parse the extract and lowercase its column names.

    Missing title, source and timestamp columns are added as nulls to keep the report schema stable.
    The `url` join key is never added, so an extract without it fails at the join.
    """
    extract = lowercase_columns(parse_extract(lines))
    missing_columns = [
        name for name in ARTICLE_COLUMNS if name not in [*extract.columns, "url"]
    ]
    return extract.select(
        "*", *(lit(None).cast("string").alias(name) for name in missing_columns)
    )


def build_report(
    lines: DataFrame, articles: DataFrame, null_urls_match: bool = True
) -> DataFrame:
    """Join the extract lines with the articles on URL, returning one row per matching pair."""
    return merge_tables(normalize_extract(lines), articles, "url", null_urls_match)


def build_core_report(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Build only the report's seven article columns. Extract field names are case-insensitive."""
    return merge_tables(extract_articles_strict(lines), articles).select(
        *REPORT_COLUMNS
    )


def preview_inputs(lines: DataFrame, table: DataFrame, rows: int = 5) -> DataFrame:
    """Unpivot the first extract lines and the first table rows (sorted by all columns)."""
    renamed_df = table.toDF(*(f"c{i}" for i in range(len(table.columns))))
    sort_keys = [asc_nulls_last(name) for name in renamed_df.columns]
    string_values = [
        (
            substring_index(col(name).cast("string"), ".", 1)
            if dtype.startswith("timestamp")
            else col(name).cast("string")
        )
        for name, dtype in renamed_df.dtypes
    ]
    top_rows = renamed_df.orderBy(*sort_keys).limit(rows)
    cells = top_rows.withColumn(
        "row_no", row_number().over(Window.orderBy(*sort_keys))
    ).select(
        "row_no", explode(map_from_arrays(lit(table.columns), array(*string_values)))
    )
    extract = extract_cells(lines, rows).select(lit("extract").alias("input_name"), "*")
    return extract.union(cells.select(lit("table"), "*"))


def export_report(report: DataFrame, folder: str, single_file: bool = False) -> str:
    """Export the report to `folder` as `REPORT_NAME` and return its path."""
    return export_csv(report, folder, REPORT_NAME, single_file)


def preview_report(lines: DataFrame, articles: DataFrame, rows: int = 5) -> DataFrame:
    """Return the report's first rows, sorted by all article columns and numbered from 1.

    The extract's columns lead the sort order, so these rows come from the first few extract lines
    that have a match. Joining only those lines avoids computing the full report.
    """
    extract, table = align_join_columns(extract_articles_strict(lines), articles, "url")
    table = table.withColumnRenamed("url", "table_url")
    same_url = col("url").eqNullSafe(col("table_url"))
    extract_sort_keys = [name for name in REPORT_COLUMNS if name in extract.columns]

    matched_df = extract.select(*extract_sort_keys).join(
        table.select("table_url").distinct(), same_url, "semi"
    )
    top_lines = matched_df.orderBy(*extract_sort_keys).limit(rows)
    top_rows = (
        table.join(broadcast(top_lines), same_url).orderBy(*REPORT_COLUMNS).limit(rows)
    )
    row_no = row_number().over(Window.orderBy(*REPORT_COLUMNS))
    return top_rows.select(row_no.alias("row_no"), *REPORT_COLUMNS)


def build_article_report(
    lines: DataFrame, articles: DataFrame, directory: DataFrame
) -> DataFrame:
    """Join the last extract line with the latest table row for each non-null URL in both inputs."""
    parsed_df = extract_articles(lines).where(col("url").isNotNull())
    last_line = max_by(struct("title", "source", "publishedat"), "line_no").alias(
        "last"
    )
    extract, table = align_join_columns(
        parsed_df.groupBy("url").agg(last_line).select("url", "last.*"),
        with_source_details(
            current_articles(articles), directory, "source_description"
        ),
        "url",
    )
    return extract.join(table, "url").select(*REPORT_COLUMNS, "source_description")


class IncrementalReport:
    """A materialized report over a static extract, updated with one batch per table load."""

    def __init__(self, lines: DataFrame, table: LoadedTable, location: str):
        self.extract = stored(
            extract_articles(lines).select(*ARTICLE_COLUMNS), "extract"
        )
        self.table = table
        left, right = align_join_columns(
            self.extract, table.rows().select(*ARTICLE_COLUMNS), "url"
        )
        schema = left.join(right, "url").select(*REPORT_COLUMNS).schema
        self.stored = BatchTable.create(lines.sparkSession, location, schema)

    def refresh(self) -> None:
        """Append report rows for each load committed since the last completed refresh."""
        for load_id in range(self.stored.last_batch() + 1, self.table.last_load() + 1):
            self.stored.write(
                load_id, merge_tables(self.extract, self.table.rows(load_id))
            )

    def rows(self) -> DataFrame:
        """Return the report as of the last refresh."""
        return self.stored.read()


def make_report_refresher(
    lines: DataFrame,
    table: LoadedTable,
    folder: str,
    single_file: bool = False,
    target: CatalogTable | None = None,
) -> Callable[[], str]:
    """Return a callback that exports the report from the table's current contents.

    The extract is parsed once. If `target` is given, the table's loads are synced to it first and
    the report is built from `target`. A Bloom filter drops nearly all rows whose URL is not in the
    extract before the join shuffles them.
    """
    extract = normalize_extract(lines)
    get_url_filter = cache(lambda: BloomFilter(extract, "url"))

    def refresh() -> str:
        if target:
            target.catch_up(table)
        left, right = align_join_columns(extract, (target or table).rows(), "url")
        return export_report(
            merge_tables(left, get_url_filter().candidates(right)), folder, single_file
        )

    return refresh
