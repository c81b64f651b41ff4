"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the dataset directory with the
labels and benchmark tables. Every stage except the last preserves the input schema.

`run` returns the sequence assignment of each document chunk. `build`, which also backs the CLI,
writes the sequences themselves and is resumable.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiredesk.llm import quality, queries
from wiredesk.llm.decontamination import drop_contaminated
from wiredesk.llm.near_duplicates import drop_near_duplicates
from wiredesk.llm.resuming import write_once
from wiredesk.llm.secret_scan import redact_secrets
from wiredesk.operators.reuse import stored
from wiredesk.session import build_session
from wiredesk.sources import storage

logger = logging.getLogger("wiredesk.corpus")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty."""
    trusted_df = queries.read_trusted_documents(spark, sf_dir)
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(quality.compute_quality_signals(docs), trusted_df),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per class of exact and near duplicates. Null and blank texts form one class."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields only the EOS token."""
    return queries.pack_documents(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like `pack`, but return one row per sequence, with its token IDs."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result to shared storage."""
    df = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), name)
    return df


def build(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Write each stage's result and the final sequences under `output`; return the sequences path.

    Stages already completed under `output` are skipped, so use a new `output` when the documents
    change. Logs each stage's row count.
    """
    source_path = storage.qualify_path(spark, sf_dir)
    df = queries.read(spark, sf_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", fill_sequences)]:
        run_stage = partial(stage, spark, df, sf_dir)
        stage_path = write_once(
            spark, storage.join_path(output, name), source_path, run_stage
        )
        df = spark.read.parquet(stage_path)
        logger.info("%s: %d rows at %s", name, df.count(), stage_path)
    return stage_path


def main() -> None:
    """Build training sequences for the dataset given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    build(build_session("corpus pipeline"), args.dataset, args.output)


if __name__ == "__main__":
    main()
