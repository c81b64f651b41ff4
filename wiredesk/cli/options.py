"""Shared CLI option definitions. Each option has the same meaning in every job that accepts it."""

from datetime import datetime

from wiredesk.catalog import QUERIES
from wiredesk.cli.jobs import LIVE_VIEWS, SCORERS
from wiredesk.sources.feed import KEY_VARIABLE
from wiredesk.sources.warehouse import LOADED_TABLE_SCHEMAS

OPTIONS = {
    "archived": {
        "action": "store_true",
        "help": "the stage is a Parquet table of files, not a folder of them",
    },
    "catalog_table": {
        "help": "name of an existing table with title, source, publishedat and url"
    },
    "checkpoint": {"help": "folder in which the job keeps its progress"},
    "connections": {"type": int, "help": "most requests open at a time"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "labels from this time on only judge the model",
    },
    "data": {"help": "dataset folder with one NAME.parquet per table"},
    "directory": {"help": "Parquet table of sources"},
    "endpoint": {
        "help": f"feed address with {{country}}, {{page_size}} and {{key}} (from ${KEY_VARIABLE})"
    },
    "every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "extract": {"help": "JSON Lines file of articles"},
    "feeds": {
        "help": "Parquet table of standing requests: feed_id, country, page_size"
    },
    "generated_at": {
        "type": datetime.fromisoformat,
        "help": "time to stamp rows with; now by default",
    },
    "home": {"help": "folder for the flow's stage, warehouse and progress"},
    "label": {"choices": list(SCORERS), "help": "what the model predicts"},
    "labels": {"help": "Parquet table of editors' judgements"},
    "late_minutes": {
        "type": int,
        "help": "lateness that still counts (default: %(default)s)",
    },
    "model": {"help": "folder of the model"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of those that `queries` lists",
    },
    "namespace": {
        "help": "the warehouse's name in the catalog; derived from its location by default"
    },
    "output": {"help": "where the result goes"},
    "page_size": {"type": int, "help": "publish only this many articles of each poll"},
    "partitions": {"type": int, "help": "how many partitions the topic has"},
    "pattern": {
        "help": "regular expression for the paths to load (default: %(default)s)"
    },
    "responses": {"help": "Parquet folder of saved polls"},
    "rules": {"help": "Parquet table of watched phrases"},
    "single_file": {
        "action": "store_true",
        "help": "export one CSV file instead of a folder",
    },
    "skip_header": {
        "action": "store_true",
        "help": "skip each file's first record instead of rejecting it",
    },
    "skip_null_urls": {
        "action": "store_true",
        "help": "do not match rows without a url with each other",
    },
    "stage": {"help": "folder of CSV files"},
    "store": {
        "action": "store_true",
        "help": "also store the report as a warehouse table",
    },
    "table": {
        "choices": list(LOADED_TABLE_SCHEMAS),
        "help": "table to load (default: %(default)s)",
    },
    "topic": {"help": "kafka://BROKERS/NAME, or a folder of Parquet files"},
    "view": {"choices": list(LIVE_VIEWS), "help": "the live table to maintain"},
    "warehouse": {"help": "folder of the warehouse's tables"},
}
