"""Queries that run the corpus operators with production settings on a dataset folder's tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from wiredesk.llm import packing, quality, token_records, warc
from wiredesk.llm.decontamination import find_contamination
from wiredesk.llm.near_duplicates import assign_duplicate_classes
from wiredesk.llm.secret_scan import GENERIC_RULES, scan_secrets
from wiredesk.llm.token_counts import count_tokens
from wiredesk.llm.token_ids import get_vocabulary_path
from wiredesk.llm.top_k import top_inner_products
from wiredesk.llm.toxicity import fit_toxicity, score_toxicity
from wiredesk.llm.training import in_fold, get_consistent_labels
from wiredesk.sources.dataset import table_path
from wiredesk.sources.storage import create_scratch_folder

BYTE_BPE_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset."""
    return spark.read.parquet(table_path(spark, data_dir, table))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    return _to_predictions(score_toxicity(docs, model), held_out, threshold=0.3)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near-duplicates."""
    return assign_duplicate_classes(read(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the generic rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read(spark, data_dir, "documents"), whole_matches=True).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read back each one's offset, length and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    docs = read(spark, data_dir, "documents")
    token_records.write_records(
        docs, folder, get_vocabulary_path(BYTE_BPE_VOCABULARY), end_id=2
    )
    return token_records.read_records(spark, folder).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    # Non-finite components become null, which excludes their vectors from the search.
    quantised = transform("embedding", lambda x: _finite_floor(x.cast("double") * 256))
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its training sequence and offset."""
    return pack_documents(read(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed the context window."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        get_vocabulary_path(SENTENCEPIECE_VOCABULARY),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder, revisit_bytes=0)
    # Revisit records omit the payload, so take its length from the HTTP headers.
    content_length = regexp_extract("http_head", r"\nContent-Length: (\d+)", 1).cast(
        "long"
    )
    length = when(col("record_type") == "revisit", content_length).otherwise(
        F.length("payload")
    )
    return warc.read_archives(spark, folder).select(
        warc.page_id_of("record_id").alias("page_id"),
        length.alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match position."""
    return find_contamination(
        *(read(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positives in two thirds of the labels."""
    signals = quality.compute_quality_signals(read(spark, data_dir, "documents"))
    model = quality.fit_quality_model(signals, read_trusted_documents(spark, data_dir))
    return _to_predictions(
        quality.score_quality(signals, model), _is_quality_holdout(), threshold=0.5
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").where(~_is_quality_holdout())
    return get_consistent_labels(labels, "quality").where("label = 1")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with a checksum."""
    digests = (
        _split_documents(docs)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build token id sequences with the same layout as `pack_documents`."""
    return packing.assemble_sequences(
        packing.pack_pieces(_split_documents(docs), SEQUENCE_TOKENS)
    )


def _split_documents(docs: DataFrame) -> DataFrame:
    vocabulary_path = get_vocabulary_path(BYTE_BPE_VOCABULARY)
    return packing.tokenize_and_split(
        docs, vocabulary_path, end_id=0, capacity=SEQUENCE_TOKENS
    )


def _is_quality_holdout() -> Column:
    return in_fold(3, 1)


def _finite_floor(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), floor(value))


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
