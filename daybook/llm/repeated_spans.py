"""Exact substring deduplication using a suffix array built bucket by bucket.

Suffixes are bucketed by an anchor within their first ``min_bytes`` bytes (``kernels.stretches``).
Suffixes that share that prefix share a bucket. About 35 adjacent suffixes are shuffled as one text
segment, which avoids shuffling each byte once per suffix.

1. Count the segments per bucket, without their text. A single-segment bucket is already sorted.
2. Extract the other segments and deduplicate them before the shuffle, keeping the earliest. Split
   buckets that are still oversized using a longer anchor, and finally the whole window.
3. Sort each bucket with deep-shallow sorting (``kernels.suffix_sort``). Among adjacent suffixes
   that share a ``min_bytes``-byte prefix, the earliest is a first occurrence.
4. Remove every window that neither step 1 nor step 3 resolved as a first occurrence.

Hashes are only used for bucketing; equality is always checked on the bytes. A text whose windows
are all resolved skips the later steps and passes from the scan to the output unchanged.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    zip_with,
)

from daybook.llm.batches import (
    Batches,
    split_by_size,
    map_batches,
    text_or_empty,
    slice_text_batches,
    rebatch_by_group,
)
from daybook.llm.frames import KeyedFrame, saved
from daybook.llm.id_sets import IdSet
from daybook.llm.kernels import ragged
from daybook.llm.kernels.stretches import (
    find_anchored_segments,
    unresolved_runs,
    pack_runs,
    split_runs,
)
from daybook.llm.kernels.suffix_sort import sort_suffixes
from daybook.operators.keyed import lookup_join

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CLEANED_SCHEMA = f"key long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
_NO_RESOLVED_RUNS = "CAST(NULL AS array<long>) AS settled"
_SLICE_BYTES = 1 << 16


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_bucket_size: int = 1024
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings never cross documents and are matched against the original input. Each output row
    has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``) and the ``kept``
    bytes, which may be split mid-character. Null text is treated as empty. Duplicate rows count as
    copies of the first, and null ids sort last. Each sorted bucket has at most ``max_bucket_size``
    segments.
    """
    if min_bytes < 12 or max_bucket_size < 1:
        raise ValueError(
            "min_bytes must be at least 12, and bucket_stretches at least 1"
        )
    keyed = KeyedFrame.by(docs, "doc_id", "text")
    texts = keyed.select(
        lit(0).cast("long").alias("start"), text_or_empty().cast("binary")
    )
    texts = texts.toDF("key", "start", "text")
    windows = texts.selectExpr(
        "key", f"length(text) - {min_bytes - 1} AS n_open", _NO_RESOLVED_RUNS
    )
    unresolved = _mark_resolved(windows, _singleton_segments(texts, min_bytes))
    unresolved_texts = (
        IdSet.of(unresolved, "key").keep(texts, "key").join(unresolved, "key")
    )
    colliding_segments = _colliding_segments(
        unresolved_texts, min_bytes, max_bucket_size
    )
    buckets = reduce(DataFrame.union, colliding_segments).repartition("bucket")
    sorted_buckets = buckets.sortWithinPartitions("bucket", "key", "start")
    first_occurrences = map_batches(
        sorted_buckets,
        partial(_first_occurrences, length=min_bytes),
        "key long, run long",
    )
    cleaned = _remove_duplicate_windows(
        texts, _mark_resolved(unresolved, first_occurrences), min_bytes
    )
    return keyed.as_ids(cleaned, doc_id="key").select(
        "doc_id", "n_bytes", "spans", "kept"
    )


def _anchor_lengths(length: int) -> tuple[int, ...]:
    return length // 3, length - length // 8, length


def _mark_resolved(windows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``runs`` to each text's ``settled`` array and drop texts with no unresolved windows."""
    runs_by_key = runs.repartition("key").groupBy("key")
    resolved = runs_by_key.agg(
        collect_list("run").alias("runs"), F.sum(_run_size(col("run"))).alias("n_found")
    )
    updated = windows.join(resolved, "key", "left").selectExpr(
        "key",
        "n_open - coalesce(n_found, 0) AS n_open",
        "concat(coalesce(settled, array()), coalesce(runs, array())) AS settled",
    )
    return saved(
        updated.filter("n_open > 0").withColumn(
            "settled", _merge_adjacent_runs("settled")
        ),
        "open-windows",
    )


def _run_size(run: Column) -> Column:
    return run.bitwiseAND(0xFFFFFFFF)


def _merge_adjacent_runs(runs_col: str) -> Column:
    """Merge adjacent runs in an array of packed, disjoint runs."""
    starts = transform(runs_col, lambda run: shiftright(run, 32))
    ends = transform(runs_col, lambda run: shiftright(run, 32) + _run_size(run))
    return zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: shiftleft(start, 32) + end - start,
    )


def _remove_duplicate_windows(
    texts: DataFrame, unresolved: DataFrame, length: int
) -> DataFrame:
    """Remove unresolved windows from the texts that have any; pass the rest through unchanged."""
    keys = IdSet.of(unresolved, "key")
    to_clean = (
        keys.keep(texts, "key").join(unresolved, "key").select("key", "text", "settled")
    )
    unchanged = keys.drop(texts, "key").selectExpr(
        "key", "bigint(length(text))", f"CAST(array() AS {_SPANS_TYPE})", "text"
    )
    return map_batches(
        to_clean, partial(_remove_unresolved_windows, length=length), _CLEANED_SCHEMA
    ).union(unchanged)


def _singleton_segments(texts: DataFrame, length: int) -> DataFrame:
    extract_metadata = partial(
        _extract_segment_metadata, length=length, anchor=_anchor_lengths(length)[0]
    )
    unresolved_texts = texts.selectExpr("*", _NO_RESOLVED_RUNS)
    buckets = map_batches(
        unresolved_texts, extract_metadata, "bucket long, key long, run long"
    ).groupBy("bucket")
    bucket_counts = buckets.agg(
        count("*").alias("n"), F.max("key").alias("key"), F.max("run").alias("run")
    )
    return bucket_counts.filter("n = 1").select("key", "run")


def _colliding_segments(
    texts: DataFrame, length: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield distinct segments of unresolved windows, at most ``max_bucket_size`` per bucket."""
    for anchor in _anchor_lengths(length):
        extract_text = partial(_extract_segment_text, length=length, anchor=anchor)
        segments = map_batches(
            texts, extract_text, "bucket long, key long, start long, text binary"
        )
        segments = saved(_deduplicate_segments(segments), "stretches")
        bucket_sizes = segments.groupBy("bucket").count()
        oversized = saved(
            bucket_sizes.filter(col("count") > max_bucket_size).select("bucket"),
            "crowded-buckets",
        )
        if anchor == length or oversized.isEmpty():
            yield segments
            return
        yield lookup_join(segments, oversized, ["bucket"], "left_anti")
        texts = lookup_join(segments, oversized, ["bucket"], "left_semi")
        texts = texts.repartition("key", "start").selectExpr(
            "key", "start", "text", _NO_RESOLVED_RUNS
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    # Pack (key, start) into one number to allow hash aggregation; a struct would require a sort.
    min_position = expr(f"min(CAST(key AS decimal(20)) * {1 << 31} + start) AS place")
    deduplicated = segments.groupBy("bucket", "text").agg(min_position)
    start = f"pmod(place, {1 << 31})"
    return deduplicated.selectExpr(
        "bucket",
        f"(place - {start}) DIV {1 << 31} AS key",
        f"bigint({start}) AS start",
        "text",
    )


def _iter_segments(
    batches: Batches, length: int, anchor: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the segments of unresolved windows, with their offsets (``at``) into ``data``.

    Segment boundaries depend only on the containing text, so task retries give the same segments.
    """
    for batch in batches:
        texts, bounds = ragged.from_binary(batch["text"])
        runs = split_runs(
            unresolved_runs(bounds, batch["settled"], length), _SLICE_BYTES
        )
        keys = batch["key"].to_numpy()[runs.text]
        starts = batch["start"].to_numpy()[runs.text] + runs.first
        offsets, sizes = bounds[runs.text] + runs.first, runs.size + length - 1
        for chunk in split_by_size(sizes, _SLICE_BYTES) if len(sizes) else ():
            data = np.concatenate(
                [
                    texts[offset : offset + n]
                    for offset, n in zip(offsets[chunk], sizes[chunk])
                ]
            )
            piece_bounds = ragged.sizes_to_bounds(sizes[chunk])
            segments, buckets = find_anchored_segments(
                data, piece_bounds, length, anchor
            )
            yield {
                "bucket": buckets,
                "key": keys[chunk][segments.text],
                "start": starts[chunk][segments.text] + segments.first,
                "size": segments.size,
                "at": piece_bounds[segments.text] + segments.first,
                "data": data,
            }


def _extract_segment_metadata(batches: Batches, length: int, anchor: int) -> Batches:
    for segments in _iter_segments(batches, length, anchor):
        runs = pack_runs(segments["start"], segments["size"])
        yield pa.record_batch(
            {"bucket": segments["bucket"], "key": segments["key"], "run": runs}
        )


def _extract_segment_text(batches: Batches, length: int, anchor: int) -> Batches:
    for segments in _iter_segments(batches, length, anchor):
        sizes = segments["size"] + length - 1
        content = segments["data"][ragged.concat_ranges(segments["at"], sizes)]
        columns = {name: segments[name] for name in ("bucket", "key", "start")}
        yield pa.record_batch(
            columns | {"text": ragged.to_binary(content, ragged.sizes_to_bounds(sizes))}
        )


def _first_occurrences(batches: Batches, length: int) -> Batches:
    """Yield runs of first-occurrence windows. Rows in each bucket must be in corpus order."""
    for batch in rebatch_by_group(batches, "bucket"):
        data, bounds = ragged.from_binary(batch["text"])
        keys = batch["key"].to_numpy()
        starts = batch["start"].to_numpy()
        n_windows = np.diff(bounds) - length + 1
        bucket_sizes = np.diff(ragged.run_bounds(batch["bucket"].to_numpy()))
        # Windows within a segment are distinct, since each has the anchor at a different offset.
        is_singleton = np.repeat(bucket_sizes == 1, bucket_sizes)
        yield pa.record_batch(
            {"key": keys, "run": pack_runs(starts, n_windows)}
        ).filter(is_singleton)

        n_windows[is_singleton] = 0
        suffixes = ragged.concat_ranges(bounds[:-1], n_windows)
        bucket_bounds = np.unique(
            ragged.sizes_to_bounds(n_windows)[ragged.sizes_to_bounds(bucket_sizes)]
        )
        order, is_new_prefix = sort_suffixes(data, suffixes, bucket_bounds, length)
        is_first = np.zeros(len(data), bool)
        is_first[suffixes[order[is_new_prefix]]] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        )
        row_idx = np.searchsorted(bounds, run_starts, side="right") - 1
        runs = pack_runs(
            starts[row_idx] + run_starts - bounds[row_idx], run_ends - run_starts
        )
        yield pa.record_batch({"key": keys[row_idx], "run": runs})


def _remove_unresolved_windows(batches: Batches, length: int) -> Batches:
    for batch in slice_text_batches(batches, 1 << 22):
        data, bounds = ragged.from_binary(batch["text"])
        text_idx, starts, sizes = unresolved_runs(bounds, batch["settled"], length)
        ends = starts + sizes + length - 1
        is_gap = np.ones(len(text_idx) + 1, bool)
        is_gap[1:-1] = (text_idx[1:] != text_idx[:-1]) | (starts[1:] > ends[:-1])
        text_idx = text_idx[is_gap[:-1]]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]

        split_offsets = np.column_stack(
            [bounds[text_idx] + starts, bounds[text_idx] + ends]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(split_offsets) + 1) % 2 == 0,
            np.diff([0, *split_offsets, len(data)]),
        )
        span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        spans = pa.record_batch({"start": starts, "end": ends}).to_struct_array()
        output_bounds = bounds - ragged.sizes_to_bounds(ends - starts)[span_bounds]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_bytes": np.diff(bounds),
                "spans": ragged.to_lists(spans, span_bounds),
                "kept": ragged.to_binary(data[keep_mask], output_bounds),
            }
        )
