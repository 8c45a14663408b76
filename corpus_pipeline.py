"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve
their input columns, including any extra ones. Every stage returns empty output for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from daybook.llm import tables
from daybook.llm.mixing import cycled_weights, plan_mix
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.packing import pack_documents, pad_sequences
from daybook.llm.pii import redact_personal_data
from daybook.llm.quality_rules import QualityRules, select_high_quality_docs
from daybook.llm.queries import PACKED_END_ID, SOURCE_WEIGHTS
from daybook.llm.tokens import Encoder
from daybook.session import build_session
from daybook.sources.workspace import Run

SEQUENCE_TOKENS = 4096


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike those labelled high quality."""
    return QualityRules.fit(
        docs, select_high_quality_docs(docs, tables.read_labels(spark, sf_dir))
    ).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row per group of exact or near duplicates. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, preserving all rows and null texts."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the source weights. Drop texts with no words."""
    return plan_mix(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into padded sequences with their ``doc_ids``. Treat null text as empty."""
    sequences = pack_documents(
        docs, Encoder.load(spark, end_id=PACKED_END_ID), SEQUENCE_TOKENS
    )
    return pad_sequences(sequences, SEQUENCE_TOKENS).withColumn(
        "doc_ids", col("pieces.doc_id")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage's output.

    Outputs are saved in ``run_dir`` under their stage names. Rerunning with the same directory
    resumes after the last completed stage.
    """
    pipeline_run = Run(spark, run_dir) if run_dir else Run.fresh(spark, "corpus")
    pipeline_run.pin(f"the corpus in {sf_dir}")
    df = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        if not pipeline_run.has_saved(name):
            pipeline_run.save(name, stage(spark, df, sf_dir))
        df = spark.read.parquet(pipeline_run.path(name))
    return df


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents and their labels"
    )
    parser.add_argument(
        "run_dir", help="a new folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.run_dir)
