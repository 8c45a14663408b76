"""Quality filtering with two fixed thresholds and a trusted-to-raw text likelihood ratio.

Unigrams and bigrams are hashed into buckets and counted, once over trusted texts and once over
the whole corpus. A document's score is the mean log ratio of the two multinomials over its
n-grams. Text that is typical of the corpus but not of the trusted subset scores below zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.llm.batches import (
    Batches,
    map_batches,
    map_text_column,
    text_or_empty,
    slice_text_batches,
)
from daybook.llm.id_sets import IdSet
from daybook.llm.kernels import ragged
from daybook.llm.kernels.text_stats import base_counts
from daybook.llm.kernels.texts import Hashes, TextBuffer

_PSEUDO_COUNT = 8
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Fitted per-bucket log ratios and the thresholds a document must meet.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. It is kept if it passes the base rules
    and its mean log ratio is at least ``min_log_ratio``. Null text is treated as empty, with no
    words and a log ratio of 0. Results depend only on the text, so duplicate rows get the same one.
    """

    log_ratios: np.ndarray
    min_log_ratio: float = -0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted_docs: DataFrame,
        n_buckets: int = 1 << 16,
        **thresholds: float,
    ) -> QualityRules:
        """Fit log ratios on the ``text`` n-grams of both tables, collecting only bucket counts.

        Corpus counts are scaled to the trusted total before both are smoothed, so a bucket with
        few observations has a ratio near 1. Without trusted text, only the base rules reject rows.
        """
        corpus_counts = _bucket_counts(corpus, n_buckets)
        trusted_counts = _bucket_counts(trusted_docs, n_buckets)
        expected_counts = (
            corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
            if corpus_counts.any()
            else trusted_counts
        )
        return cls(
            np.log(
                (trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
            ),
            **thresholds,
        )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and ``log_ratio``."""
        return docs.select("doc_id", self._verdict(docs).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that pass, preserving all columns. Does not shuffle."""
        return docs.filter(self._verdict(docs)["kept"])

    def _verdict(self, docs: DataFrame) -> Column:
        return map_text_column(docs, self._judge, _RESULT_SCHEMA)

    def _judge(self, column: pa.Array) -> pa.Array:
        texts = TextBuffer(column)
        counts = base_counts(texts)
        log_ratio_sums = np.zeros(len(column))
        ngram_counts = np.zeros(len(column))
        for ngrams in _bucketed_ngrams(texts, len(self.log_ratios)):
            ngram_log_ratios = self.log_ratios[ngrams.values]
            log_ratio_sums += np.bincount(
                ragged.parent_indices(ngrams.bounds), ngram_log_ratios, len(column)
            )
            ngram_counts += ngrams.counts
        log_ratio = log_ratio_sums / np.maximum(ngram_counts, 1)
        base_failed = (counts["n_words"] < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        is_kept = ~base_failed & (log_ratio >= self.min_log_ratio)
        result = counts | {
            "base_failed": base_failed,
            "kept": is_kept,
            "log_ratio": log_ratio,
        }
        return pa.record_batch(result).to_struct_array()


def select_high_quality_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with ``quality`` 1, for use as trusted text."""
    high_quality_ids = IdSet.of(labels.filter(col("quality") == 1), "doc_id")
    return high_quality_ids.keep(docs.select("doc_id", "text"), "doc_id")


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    count_buckets = partial(_count_partition_buckets, n_buckets=n_buckets)
    partition_counts = map_batches(
        docs.select(text_or_empty()), count_buckets, "bucket long, n long"
    )
    totals = partition_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_partition_buckets(batches: Batches, n_buckets: int) -> Batches:
    counts = np.zeros(n_buckets, np.int64)
    for batch in slice_text_batches(batches):
        for ngrams in _bucketed_ngrams(TextBuffer(batch["text"]), n_buckets):
            np.add.at(counts, ngrams.values, 1)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _bucketed_ngrams(texts: TextBuffer, n_buckets: int) -> list[Hashes]:
    tokens = texts.tokens()
    return [
        Hashes((ngrams.values % n_buckets).view(np.int64), ngrams.bounds)
        for ngrams in (tokens, tokens.windows(2))
    ]
