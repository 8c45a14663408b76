"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from daybook.llm.batches import text_or_empty, slice_text_batches
from daybook.llm.kernels.word_coder import CachingWordEncoder

# Token id columns are binary, with each id stored as a little-endian uint32.
ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for use in Spark tasks, with an optional end-of-document token id."""

    definition: Broadcast
    end_id: int | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int | None = None
    ) -> Encoder:
        """Read and broadcast a tokenizer file, by default from ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(
            spark.sparkContext.broadcast(file.read_text(encoding="utf-8")), end_id
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield doc ids, token ids and bounds for each slice of ``prepare_for_encoding`` output."""
        word_encoder = _get_word_encoder(self.definition.value)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, bounds = word_encoder.encode(batch["text"])
            if self.end_id is not None:
                ids = np.insert(ids, bounds[1:], self.end_id)
                bounds = bounds + np.arange(len(bounds))
            # Copy the doc ids so the buffer they share with the text can be freed.
            yield pa.concat_arrays([batch["doc_id"]]), ids, bounds
        # The worker is reused and would otherwise retain this task's peak memory allocation.
        pa.default_memory_pool().release_unused()


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> CachingWordEncoder:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingWordEncoder(definition)
