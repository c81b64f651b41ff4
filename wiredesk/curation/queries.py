"""Curation queries that run on a dataset folder. Outputs are written to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.curation import addresses, archive, repair, salvage, versions
from wiredesk.operators.records import get_loadable_records
from wiredesk.sources.dataset import read_stage, read_table, read_tables
from wiredesk.sources.storage import create_scratch_folder
from wiredesk.sources.warehouse import create_scratch_warehouse


def news_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the news table's latest row per URL and return the deduplicated table."""
    deduplicated = versions.deduplicate(read_table(spark, data_dir, "news_articles"))
    return create_scratch_warehouse(spark).store(versions.CURRENT_TABLE, deduplicated)


def news_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records into the news table's current articles and return the result."""
    location = create_scratch_folder(spark, "current-articles")
    versions.merge_articles(read_table(spark, data_dir, "news_articles"), location)
    staged_records = get_loadable_records(read_stage(spark, data_dir).scan())
    return versions.merge_articles(staged_records, location)


def headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the version history of each article's headline."""
    history = versions.build_title_history(
        read_table(spark, data_dir, "topic_messages")
    )
    return create_scratch_warehouse(spark).store(versions.HISTORY_TABLE, history)


def stage_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stage into an archive partitioned by day and return a daily summary."""
    location = create_scratch_folder(spark, "archive")
    archive.compact_stage(read_stage(spark, data_dir), location)
    return archive.summarize_archive_by_day(archive.read_archive(spark, location))


def broken_quote_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from staged or quarantined files that are truncated or misquoted."""
    staged_files, quarantined_files = read_tables(
        spark, data_dir, "staged_files", "damaged_files"
    )
    return salvage.salvage_records(staged_files.union(quarantined_files))


def load_reject_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records made loadable by repairing their timestamp or field order."""
    return repair.repair_rejects(read_stage(spark, data_dir))


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of the same canonical URL, which the report treats as distinct join keys."""
    return addresses.find_url_variants(read_table(spark, data_dir, "news_articles"))


def source_fill_from_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing article sources from the URL host."""
    return addresses.infer_sources_from_hosts(
        read_table(spark, data_dir, "news_articles")
    )


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each article that appears under multiple URLs to a single identity."""
    return addresses.resolve_article_identities(
        read_table(spark, data_dir, "news_articles")
    )
