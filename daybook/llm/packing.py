"""Pack documents into training sequences using the minimum bin slack heuristic.

The first pass splits only documents longer than a sequence. Each task packs its own documents, one
bounded pool at a time, to avoid shuffling tokens. Only underfilled sequences are shuffled, unpacked
and repacked in a second pass. Any that still cannot be filled with whole pieces are then filled by
splitting pieces.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    when,
    xxhash64,
)

from daybook.llm.batches import Batches, split_by_size, map_batches
from daybook.llm.frames import saved
from daybook.llm.kernels import ragged
from daybook.llm.kernels.bin_slack import pack_windows, fill_underfull_windows
from daybook.llm.tokens import ID_TYPE, Encoder, prepare_for_encoding

_SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    pool_tokens: int = 1 << 22,
    min_fill: float = 0.99,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, using each token exactly once.

    Each row has a unique ``sequence_id``, ``n_tokens``, the unpadded ``ids`` and ``pieces``. Each
    piece has its ``doc_id``, its ``start`` and ``length`` in that document, the document's
    ``doc_tokens``, and its ``offset`` in the sequence. A task buffers about ``pool_tokens`` tokens
    at a time. Sequences with a fill ratio below ``min_fill`` are repacked, leaving at most one
    underfilled per pool. With ``min_fill=0``, documents that fit in a sequence are never split.

    Null or empty texts encode to just the EOS token. Duplicate rows are packed separately, a null
    ``doc_id`` is preserved, and empty input returns no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    pack = partial(_pack_pools, capacity=capacity, pool_tokens=pool_tokens)
    first_pass = map_batches(
        prepare_for_encoding(docs),
        lambda batches: pack(_encode_and_chunk(batches, encoder, capacity)),
        _SEQUENCE_SCHEMA,
    )
    min_tokens = math.ceil(min_fill * capacity)
    is_underfilled = col("n_tokens") < min_tokens
    ids = col("ids")
    # Store underfilled sequences' ids separately so column pruning can skip the rest on read.
    id_columns = {
        "ids": when(~is_underfilled, ids),
        "loose_ids": when(is_underfilled, ids),
    }
    first_pass = saved(
        _with_sequence_id(first_pass, parity=0).withColumns(id_columns), "sequences"
    )

    underfilled = first_pass.filter(is_underfilled).withColumn("ids", col("loose_ids"))
    n_pools = (underfilled.agg(F.sum("n_tokens")).first()[0] or 0) // pool_tokens + 1
    repartitioned = underfilled.repartition(
        n_pools, pmod(xxhash64("sequence_id"), n_pools)
    )
    pieces = explode_sequence_pieces(
        repartitioned.sortWithinPartitions("sequence_id")
    ).drop("sequence_id", "offset")
    second_pass = map_batches(
        pieces, partial(pack, min_tokens=min_tokens), _SEQUENCE_SCHEMA
    )
    second_pass = saved(_with_sequence_id(second_pass, parity=1), "sequences")
    return first_pass.filter(~is_underfilled).drop("loose_ids").unionByName(second_pass)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = expr(
        f"substring(ids, int({bytes_per_id} * offset + 1), int({bytes_per_id} * length))"
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def pad_sequences(
    sequences: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Pad ``ids`` to ``capacity`` and add ``n_padding``. Power-of-two lengths are left unpadded."""
    is_power_of_two = bit_count("n_tokens") == 1
    padded_length = when(is_power_of_two, col("n_tokens")).otherwise(capacity)
    n_bytes = (padded_length * ID_TYPE.itemsize).cast("int")
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumns(
        {
            "ids": rpad("ids", n_bytes, padding),
            "n_padding": padded_length - col("n_tokens"),
        }
    )


def _with_sequence_id(sequences: DataFrame, parity: int) -> DataFrame:
    return sequences.select(
        (2 * monotonically_increasing_id() + parity).alias("sequence_id"), "*"
    )


def _encode_and_chunk(batches: Batches, encoder: Encoder, capacity: int) -> Batches:
    for doc_ids, ids, bounds in encoder.encode(batches):
        doc_tokens = np.diff(bounds)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(doc_ids)), n_pieces)
        starts = capacity * ragged.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": ragged.to_binary(ids, ragged.sizes_to_bounds(lengths)),
            }
        )


def _pack_pools(
    pieces: Batches, capacity: int, pool_tokens: int, min_tokens: int = 0
) -> Batches:
    pool, n_tokens = [], 0
    for batch in filter(len, pieces):
        lengths = batch["length"].to_numpy()
        for row_slice in split_by_size(lengths, pool_tokens):
            pool.append(batch[row_slice])
            n_tokens += lengths[row_slice].sum()
            if n_tokens >= pool_tokens:
                yield from _pack_pool(pa.concat_batches(pool), capacity, min_tokens)
                pool, n_tokens = [], 0
    if pool:
        yield from _pack_pool(pa.concat_batches(pool), capacity, min_tokens)


def _pack_pool(pool: pa.RecordBatch, capacity: int, min_tokens: int) -> Batches:
    ids, id_bounds = ragged.from_binary(pool["ids"], ID_TYPE)
    lengths = pool["length"].to_pylist()
    initial_windows = [
        [(i, 0, lengths[i]) for i in window]
        for window in pack_windows(lengths, capacity)
    ]
    windows = list(fill_underfull_windows(initial_windows, capacity, min_tokens))
    for batch_slice in split_by_size(
        np.full(len(windows), capacity), _TOKENS_PER_BATCH
    ):
        row_indices, piece_starts, piece_lengths = np.concatenate(
            windows[batch_slice]
        ).T
        piece_ids = [
            ids[start : start + n]
            for start, n in zip(id_bounds[row_indices] + piece_starts, piece_lengths)
        ]
        piece_bounds = ragged.sizes_to_bounds(
            [len(window) for window in windows[batch_slice]]
        )
        token_offsets = ragged.sizes_to_bounds(piece_lengths)
        window_bounds = token_offsets[piece_bounds]
        pieces = {
            "doc_id": pool["doc_id"].take(row_indices),
            "start": pool["start"].to_numpy()[row_indices] + piece_starts,
            "length": piece_lengths,
            "doc_tokens": pool["doc_tokens"].take(row_indices),
            "offset": token_offsets[:-1]
            - window_bounds[ragged.parent_indices(piece_bounds)],
        }
        yield pa.record_batch(
            {
                "n_tokens": np.diff(window_bounds),
                "ids": ragged.to_binary(np.concatenate(piece_ids), window_bounds),
                "pieces": ragged.to_lists(
                    pa.record_batch(pieces).to_struct_array(), piece_bounds
                ),
            }
        )
