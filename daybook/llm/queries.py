"""Queries that run each operator on a data directory's full tables, hashing large outputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from daybook.llm import tables
from daybook.llm.lengths import length_histogram
from daybook.llm.mixing import cycled_weights, plan_mix
from daybook.llm.near_duplicates import near_duplicate_classes
from daybook.llm.packing import pack_documents, explode_sequence_pieces
from daybook.llm.pii import find_personal_data
from daybook.llm.quality_ranker import quality_scores
from daybook.llm.quality_rules import QualityRules, select_high_quality_docs
from daybook.llm.repeated_spans import remove_repeated_spans
from daybook.llm.similar_vectors import vector_classes
from daybook.llm.token_store import TokenStore
from daybook.llm.tokens import Encoder
from daybook.sources.workspace import new_folder

SOURCE_WEIGHTS = (5, 2, 1)
PACKED_END_ID = 2
STORED_END_ID = 1
_COUNTED_KINDS = ("email", "ip", "card", "phone")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_spans(
        tables.documents(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email, IP, card and phone matches per document, and list all of its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles."""
    return near_duplicate_classes(tables.documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2, 1."""
    docs = tables.documents(spark, data_dir)
    return plan_mix(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).per_document()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    encoder = Encoder.load(spark, end_id=PACKED_END_ID)
    sequences = pack_documents(
        tables.documents(spark, data_dir), encoder, capacity=4096
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = tables.read_labels(spark, data_dir).filter(~is_held_out)
    scores = quality_scores(
        tables.documents(spark, data_dir), train_labels, score_at_cut=0.3
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result, trusting those labelled high quality."""
    docs = tables.documents(spark, data_dir)
    trusted_docs = select_high_quality_docs(docs, tables.read_labels(spark, data_dir))
    return QualityRules.fit(docs, trusted_docs).verdicts(docs)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return vector_classes(tables.read_embeddings(spark, data_dir), min_cosine=0.98)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and read back each document's offset, length and checksum."""
    encoder = Encoder.load(spark, end_id=STORED_END_ID)
    store = TokenStore.write(
        tables.documents(spark, data_dir), new_folder(spark, "tokens"), encoder
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with totals for each context limit."""
    return length_histogram(tables.documents(spark, data_dir), Encoder.load(spark))


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    queries = (
        repeated_spans,
        personal_data,
        near_duplicates,
        source_mix,
        packed_pieces,
        quality_ranking,
        quality_verdicts,
        vector_duplicates,
        token_files,
        token_lengths,
    )
    return {query.__name__: query for query in queries}
