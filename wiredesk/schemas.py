"""Schemas shared by the readers, jobs and stored tables."""

# Article JSON keys used by the feed and the topic, and the column names used everywhere else.
ARTICLE_KEYS = ("title", "source", "publishedAt", "url")
ARTICLE_COLUMNS = ("title", "source", "publishedat", "url")

ARTICLE_TEXT_SCHEMA = "title STRING, source STRING, publishedat STRING, url STRING"
ARTICLE_SCHEMA = "title STRING, source STRING, publishedat TIMESTAMP_NTZ, url STRING"

# The report's article columns: `_x` comes from the extract and `_y` from the news table.
REPORT_COLUMNS = (
    "title_x",
    "source_x",
    "publishedat_x",
    "url",
    "title_y",
    "source_y",
    "publishedat_y",
)

FEED_RESPONSE_SCHEMA = (
    "poll_id BIGINT, feed_id BIGINT, polled_at TIMESTAMP_NTZ, country STRING, page_size INT, "
    "http_status INT, body STRING"
)
TOPIC_MESSAGE_SCHEMA = (
    "msg_offset BIGINT, msg_partition BIGINT, sent_at TIMESTAMP_NTZ, msg_key BINARY, "
    "msg_value BINARY"
)
STAGED_FILE_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ, file_text STRING"

# The tables of a dataset folder, each stored as `NAME.parquet`.
DATASET_TABLES = {
    "feed_responses": FEED_RESPONSE_SCHEMA,
    "topic_messages": TOPIC_MESSAGE_SCHEMA,
    "staged_files": STAGED_FILE_SCHEMA,
    "damaged_files": STAGED_FILE_SCHEMA,
    "load_ledger": "file_path STRING, target_table STRING, loaded_at TIMESTAMP_NTZ",
    "load_results": "load_id BIGINT, loaded_at TIMESTAMP_NTZ, result_fields ARRAY<STRING>",
    "news_articles": ARTICLE_SCHEMA,
    "extract_lines": "line_no BIGINT, line_text STRING",
    "headline_labels": (
        "label_id BIGINT, title STRING, category STRING, tone STRING, labelled_at TIMESTAMP_NTZ"
    ),
    "entity_labels": (
        "label_id BIGINT, title STRING, marks ARRAY<STRUCT<name STRING, kind STRING>>, "
        "labelled_at TIMESTAMP_NTZ"
    ),
    "source_directory": "source STRING, source_description STRING, category STRING, country STRING",
    "alert_rules": "rule_id BIGINT, phrase STRING, source STRING",
}
