"""Token statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Reverse cumulative sums then
give totals, quantiles and the effect of any context limit without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from daybook.llm.batches import Batches, map_batches
from daybook.llm.frames import saved, with_running_total
from daybook.llm.tokens import Encoder, prepare_for_encoding


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct document ``length``, measured in tokens.

    ``n_docs`` counts the documents of that length. ``docs_at_least`` and ``tokens_at_least`` sum
    over that length and all greater ones, so the shortest length holds the corpus totals.
    ``quantile`` is the fraction of documents of at most that length, and ``truncated_tokens`` is
    the corpus size after truncating to it. Null texts are treated as empty, duplicate rows are
    all counted, and empty input returns no rows.
    """
    lengths = map_batches(
        prepare_for_encoding(docs),
        partial(_encoded_lengths, encoder=encoder),
        "length long",
    )
    histogram = saved(
        lengths.groupBy("length").agg(count("*").alias("n_docs")), "length-histogram"
    )
    n_docs = col("n_docs")
    n_tokens = col("n_docs") * col("length")
    total_docs, total_tokens = (
        total or 0 for total in histogram.agg(F.sum(n_docs), F.sum(n_tokens)).first()
    )
    histogram = with_running_total(histogram, [desc("length")], n_docs, "longer_docs")
    histogram = with_running_total(
        histogram, [desc("length")], n_tokens, "longer_tokens"
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return histogram.select(
        "length",
        "n_docs",
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_tokens).alias("tokens_at_least"),
        ((total_docs - longer_docs) / max(total_docs, 1)).alias("quantile"),
        (total_tokens - longer_tokens + longer_docs * col("length")).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile (``share``), return the minimum ``length`` covering that share of documents."""
    total_docs = histogram.agg(F.max("docs_at_least")).first()[0] or 0
    exploded = histogram.withColumn(
        "share", explode(lit([Decimal(str(q)) for q in quantiles]))
    )
    cumulative_docs = total_docs - col("docs_at_least") + col("n_docs")
    candidates = exploded.filter(cumulative_docs >= col("share") * total_docs)
    by_quantile = candidates.groupBy(col("share").cast("double").alias("share"))
    return by_quantile.agg(F.min("length").alias("length"))


def truncation_losses(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each context ``limit``."""
    exploded = histogram.withColumn(
        "limit", explode(lit(list(limits)).cast("array<long>"))
    )
    limit_stats = exploded.groupBy("limit").agg(
        expr("max(IF(length > limit, docs_at_least, 0)) AS docs_cut"),
        expr("max(IF(length > limit, tokens_at_least, 0)) AS their_tokens"),
        F.max("tokens_at_least").alias("all_tokens"),
    )
    tokens_lost = col("their_tokens") - col("docs_cut") * col("limit")
    tokens_kept = col("all_tokens") - tokens_lost
    return limit_stats.select(
        "limit",
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _encoded_lengths(batches: Batches, encoder: Encoder) -> Batches:
    for _, _, bounds in encoder.encode(batches):
        yield pa.record_batch({"length": np.diff(bounds)})
