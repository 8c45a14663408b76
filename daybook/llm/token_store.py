"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

A shard is a compressed file of token ids for consecutive documents, in ascending ``doc_id`` order.
It stores the bit-planes, the alphabet, and the document ids and lengths. Each shard is a single-row
Parquet file, so Spark can commit it on any file system and failed tasks leave no partial files.
Token counts, searches and lookups run directly on the bit-planes, without decoding the shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from daybook.llm.batches import Batches, split_by_size, map_batches
from daybook.llm.frames import broadcast_if_small, saved, with_running_total
from daybook.llm.kernels import ragged
from daybook.llm.kernels.wavelet import WaveletMatrix
from daybook.llm.tokens import Encoder, prepare_for_encoding

_SHARD_CONTENT_SCHEMA = (
    "n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet array<long>, planes binary"
)
_TOKENS_PER_BATCH = 1 << 20


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """A directory of shard files. A token's ``position`` is its zero-based index in the corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, encoder: Encoder, shard_tokens: int = 1 << 22
    ) -> TokenStore:
        """Tokenize documents into a new directory, in shards of about ``shard_tokens`` tokens.

        Documents are never truncated or split across shards. Null or empty text encodes to just the
        encoder's end id. Rows with a duplicate ``doc_id`` are all stored, ordered by text hash, and
        null ids sort last. Empty input produces an empty store.
        """
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        sorted_docs = (
            prepare_for_encoding(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        build_fn = partial(_build_shards, encoder=encoder, shard_tokens=shard_tokens)
        shards = map_batches(sorted_docs, build_fn, _SHARD_CONTENT_SCHEMA)
        shards_with_id = shards.select(
            monotonically_increasing_id().alias("shard"), "*"
        )
        # Disable statistics for the bit-planes, which would otherwise be copied into the footer.
        options = {
            "maxRecordsPerFile": 1,
            "parquet.column.statistics.enabled#planes": False,
        }
        shards_with_id.write.options(**options).parquet(path, compression="zstd")
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``."""
        return self._per_shard(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` and the document frequency ``n_docs`` for each ``token``."""
        count_fn = partial(_count_tokens, tokens=sorted(set(tokens)))
        per_shard = self._per_shard(
            count_fn, "token long, n_occurrences long, n_docs long"
        )
        return per_shard.groupBy("token").agg(
            *(F.sum(c).alias(c) for c in per_shard.columns[1:])
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""
        find_fn = partial(_find_occurrences, token=token)
        return self._per_shard(find_fn, "position long, doc_id long, offset long")

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each ``position``, skipping out-of-range positions."""
        lookup_fn = partial(
            _tokens_at, positions=np.unique(np.asarray(positions, np.int64))
        )
        return self._per_shard(lookup_fn, "position long, token long")

    def _per_shard(
        self, answer: Callable[[_Shard], Iterator[dict]], schema: str
    ) -> DataFrame:
        shards = self.spark.read.schema(f"shard long, {_SHARD_CONTENT_SCHEMA}").parquet(
            self.path
        )
        sizes = shards.select("shard", "n_tokens")
        offsets = with_running_total(sizes, ["shard"], col("n_tokens"), "start").drop(
            "n_tokens"
        )
        with_offsets = shards.join(
            broadcast_if_small(saved(offsets, "shard-starts")), "shard"
        )
        return map_batches(with_offsets, partial(_answer_all, answer=answer), schema)


def _build_shards(batches: Batches, encoder: Encoder, shard_tokens: int) -> Batches:
    buffer, n_tokens = [], 0
    for doc_ids, ids, bounds in encoder.encode(batches):
        doc_lengths = np.diff(bounds)
        for chunk in split_by_size(doc_lengths, max(shard_tokens // 8, 1)):
            buffer.append(
                (
                    doc_ids[chunk],
                    doc_lengths[chunk],
                    ids[bounds[chunk.start] : bounds[chunk.stop]],
                )
            )
            n_tokens += doc_lengths[chunk].sum()
            if n_tokens >= shard_tokens:
                yield _shard_row(*zip(*buffer))
                buffer, n_tokens = [], 0
    if buffer:
        yield _shard_row(*zip(*buffer))


def _shard_row(
    doc_ids: Sequence[pa.Array],
    doc_lengths: Sequence[np.ndarray],
    ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(ids))
    list_cols = {
        "doc_ids": pa.concat_arrays(doc_ids),
        "doc_tokens": np.concatenate(doc_lengths),
        "alphabet": matrix.alphabet,
    }
    return pa.record_batch(
        {
            "n_tokens": [sum(map(len, ids))],
            **{
                name: ragged.to_lists(items, [0, len(items)])
                for name, items in list_cols.items()
            },
            "planes": [matrix.to_bytes()],
        }
    )


def _answer_all(
    batches: Batches, answer: Callable[[_Shard], Iterator[dict]]
) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            alphabet = row["alphabet"].values.to_numpy()
            n_tokens = row["n_tokens"].as_py()
            matrix = WaveletMatrix.from_bytes(alphabet, row["planes"].as_py(), n_tokens)
            bounds = ragged.sizes_to_bounds(row["doc_tokens"].values.to_numpy())
            shard = _Shard(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)
            yield from map(pa.record_batch, answer(shard))


def _read_documents(shard: _Shard) -> Iterator[dict]:
    ids = shard.matrix.decode()
    doc_lengths = np.diff(shard.bounds)
    for chunk in split_by_size(doc_lengths, _TOKENS_PER_BATCH):
        bounds = shard.bounds[chunk.start : chunk.stop + 1]
        yield {
            "doc_id": shard.doc_ids[chunk],
            "start": shard.start + bounds[:-1],
            "n_tokens": doc_lengths[chunk],
            "ids": ragged.to_binary(ids[bounds[0] : bounds[-1]], bounds - bounds[0]),
        }


def _count_tokens(shard: _Shard, tokens: list[int]) -> Iterator[dict]:
    for token in tokens:
        per_doc = np.diff(shard.matrix.rank(token, shard.bounds))
        yield {
            "token": [token],
            "n_occurrences": [per_doc.sum()],
            "n_docs": [(per_doc > 0).sum()],
        }


def _find_occurrences(shard: _Shard, token: int) -> Iterator[dict]:
    local_positions = shard.matrix.occurrences(token)
    doc_indices = np.searchsorted(shard.bounds, local_positions, side="right") - 1
    yield {
        "position": shard.start + local_positions,
        "doc_id": shard.doc_ids.take(doc_indices),
        "offset": local_positions - shard.bounds[doc_indices],
    }


def _tokens_at(shard: _Shard, positions: np.ndarray) -> Iterator[dict]:
    in_shard = positions[
        slice(*np.searchsorted(positions, shard.start + shard.bounds[[0, -1]]))
    ]
    yield {"position": in_shard, "token": shard.matrix.access(in_shard - shard.start)}
