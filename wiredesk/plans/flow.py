"""Orchestration of the main pipeline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wiredesk.plans.ingest import publish_polls
from wiredesk.plans.loading import load_if_pending, load_pending
from wiredesk.plans.reporting import build_report, export_report
from wiredesk.sources import storage
from wiredesk.sources.stage import FolderStage
from wiredesk.sources.topic import FolderTopic, Topic
from wiredesk.sources.warehouse import LoadedTable, Warehouse
from wiredesk.streaming.landing import start_landing
from wiredesk.streaming.running import await_queries, stopping

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Flow:
    """A pipeline whose runs share a topic, stage, news table and checkpoint folder.

    Each step keeps its own checkpoint and processes only new data, so an interrupted run can be
    resumed from any point by repeating the same call.
    """

    topic: Topic
    stage: FolderStage
    table: LoadedTable
    progress: str

    @classmethod
    def under(
        cls, spark: SparkSession, base_dir: str, topic: Topic | None = None
    ) -> "Flow":
        """Create a flow with its stage, warehouse, checkpoints and default topic in `base_dir`."""
        return cls(
            topic or FolderTopic(storage.join_path(base_dir, "topic")),
            FolderStage(spark, storage.join_path(base_dir, "stage")),
            Warehouse(spark, storage.join_path(base_dir, "warehouse")).create_table(),
            storage.join_path(base_dir, "progress"),
        )

    def run(self, responses: DataFrame) -> DataFrame:
        """Publish, land and load new polls from a stream, running the steps sequentially.

        The load picks up every new CSV file in the stage, including files from other producers.
        Returns the outcome of every poll so far. Per-load totals are in the table's ledger.
        """
        outcomes = publish_polls(responses, self.topic, self.progress)
        await_queries(self._start_landing(self.topic.stream(self.stage.spark)))
        load_pending(self.stage, self.table)

        failed_count = outcomes.where(col("status") == "error").count()
        if failed_count:
            logger.warning(
                "%d polls have failed so far and published nothing", failed_count
            )
        return outcomes

    def run_with_report(
        self,
        responses: DataFrame,
        lines: DataFrame,
        folder: str,
        single_file: bool = False,
    ) -> str:
        """Run the pipeline, export the extract joined with the table, and return the export path."""
        self.run(responses)
        return export_report(
            build_report(lines, self.table.rows()), folder, single_file
        )

    def follow(
        self,
        messages: DataFrame,
        trigger_interval: str | None = None,
        after_load: Callable[[], object] = lambda: None,
        poll_interval_seconds: int = 5,
    ) -> None:
        """Land and load concurrently until the topic drains, or indefinitely with `trigger_interval`.

        `after_load` is called after each load while landing continues. A run with nothing to land
        or load still calls it once, in case an earlier run stopped between a load and the callback.
        """
        self.table.require_current()
        landing_query = self._start_landing(messages, trigger_interval)
        with stopping(landing_query):
            callback_invoked = False
            while True:
                is_terminated = landing_query.awaitTermination(poll_interval_seconds)
                is_idle = is_terminated or not landing_query.status["isDataAvailable"]
                if load_if_pending(self.stage, self.table) or (
                    is_idle and not callback_invoked
                ):
                    after_load()
                    callback_invoked = True
                if is_terminated:
                    return

    def _start_landing(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        checkpoint = storage.join_path(self.progress, "landing")
        return start_landing(
            messages, self.stage.location, checkpoint, trigger_interval
        )
