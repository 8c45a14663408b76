"""Running array code in tasks, on Arrow batches of a bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from daybook.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Arrays with an entry per byte of this much text stay in the processor's cache.
_SLICE_BYTES = 1 << 18


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_text_column(
    docs: DataFrame, function: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """A column computed from each whole ``text`` of the documents; a null text is an empty one."""

    def apply(texts: pa.Array) -> pa.Array:
        lengths = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [function(texts[part]) for part in split_by_size(lengths)]
        )

    ship_package(docs.sparkSession)
    # Being "nondeterministic" keeps the optimizer from computing the column once for each use.
    return arrow_udf(apply, data_type).asNondeterministic()(
        make_valid_utf8(text_or_empty())
    )


def split_by_size(sizes: np.ndarray, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut items into runs whose sizes, without that of a run's last item, sum to under a limit."""
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return (slice(first, end) for first, end in pairwise(cuts))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _SLICE_BYTES
) -> Batches:
    """The same rows, in batches with about ``limit`` bytes of ``text``."""
    for batch in batches:
        if batch.num_rows:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            yield from (batch[part] for part in split_by_size(lengths, limit))


def rebatch_by_group(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Cut rows that are sorted by an integer column anew, so that no value spans two batches."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        values = batch[column].to_numpy()
        last_group = int(np.searchsorted(values, values[-1]))
        if last_group or (held and held[0][column][0].as_py() != values[-1]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
