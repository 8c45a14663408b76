"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

1. Fingerprint each text with a digest of its shingle set, band keys and an odd sketch. Texts with
   identical sets are deduplicated to the one with the smallest key.
2. Treat texts that share a band as candidates. Estimate their similarity from the Hamming distance
   between odd sketches, and connect those that pass into groups. This step shuffles no text.
3. Recompute shingles only for texts in a candidate group, and verify matches on the full sets.

Steps 2 and 3 run on bounded-size tiles (see ``tiles``) and never materialize all pairs in a group.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, explode, length

from daybook.llm.batches import Batches, map_batches, text_or_empty, slice_text_batches
from daybook.llm.components import find_component_roots
from daybook.llm.frames import KeyedFrame, saved
from daybook.llm.id_sets import IdSet
from daybook.llm.kernels import ragged
from daybook.llm.kernels.minhash import MinHashConfig
from daybook.llm.kernels.texts import Hashes
from daybook.llm.tiles import BlockLoad, spanning_links
from daybook.operators.keyed import lookup_join

_FINGERPRINT_SCHEMA = (
    "key long, n_shingles long, digest binary, bands array<long>, sketch binary"
)
_SHINGLE_SET_SCHEMA = (
    "group long, subgroups array<long>, key long, sketch binary, shingles binary"
)
_SLICE_BYTES = 1 << 19
# Shingle sets larger than this count as multiple documents when sizing a block.
_TYPICAL_SET_BYTES = 4096


def near_duplicate_classes(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), block_docs: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component and identifies the document to
    keep. Words are split on whitespace with A-Z lowercased, and shingles are compared as 64-bit
    hashes. Null texts and texts without words never match. Repeated rows count as duplicates and
    one is kept; null ids sort last. Each task compares at most two blocks of ``block_docs``
    documents at a time.
    """
    keyed = KeyedFrame.by(docs, "doc_id", "text")
    clusters = keyed.as_ids(
        _cluster_documents(keyed, similarity, block_docs),
        doc_id="key",
        component_id="root",
    )
    return clusters.selectExpr(
        "doc_id", "n_shingles", "component_id", "key = root AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), block_docs: int = 4096
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as kept, with all original columns."""
    keyed = KeyedFrame.by(docs, "doc_id", "text")
    duplicate_keys = IdSet.of(
        _cluster_documents(keyed, similarity, block_docs).filter("key <> root"), "key"
    )
    return keyed.without_key(duplicate_keys.drop(keyed.rows, keyed.key))


def _cluster_documents(
    docs: KeyedFrame, similarity: MinHashConfig, block_docs: int
) -> DataFrame:
    texts = docs.select(text_or_empty())
    fingerprints = map_batches(
        texts,
        partial(_compute_fingerprints, similarity=similarity),
        _FINGERPRINT_SCHEMA,
    )
    fingerprints = saved(fingerprints, "fingerprints")
    canonical_keys = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("first"))
    )
    canonical_keys = saved(canonical_keys, "distinct-sets")
    distinct_fingerprints = fingerprints.join(
        canonical_keys.selectExpr("first AS key"), "key", "left_semi"
    )

    candidate_groups = _find_candidate_groups(
        distinct_fingerprints, similarity, block_docs
    )
    candidates = (
        IdSet.of(candidate_groups, "key")
        .keep(texts, "key")
        .join(candidate_groups, "key")
    )
    roots = _verify_candidates(candidates, similarity, block_docs)
    key_mapping = lookup_join(
        fingerprints.select("key", "n_shingles", "digest"), canonical_keys, ["digest"]
    )
    key_mapping = key_mapping.withColumn("first", coalesce("first", "key"))
    return lookup_join(key_mapping, roots.toDF("first", "root"), ["first"]).select(
        "key", "n_shingles", coalesce("root", "first").alias("root")
    )


def _find_candidate_groups(
    fingerprints: DataFrame, similarity: MinHashConfig, block_docs: int
) -> DataFrame:
    """Assign a ``group`` to each ``key`` that shares a band and a similar sketch with another."""
    banded = fingerprints.select("key", explode("bands").alias("group"))
    shared_bands = banded.groupBy("group").count().filter("count > 1").select("group")
    sketches = fingerprints.selectExpr("key", "sketch", "1 AS load")
    candidates = lookup_join(banded, shared_bands, ["group"], "left_semi").join(
        sketches, "key"
    )
    build_forests = partial(_build_spanning_forests, similarity=similarity)
    edges = spanning_links(candidates, build_forests, BlockLoad(block_docs, block_docs))
    components = find_component_roots(edges)
    roots = components.select("root").distinct().selectExpr("root AS key", "root")
    return saved(components.union(roots).toDF("key", "group"), "neighbourhoods")


def _verify_candidates(
    candidates: DataFrame, similarity: MinHashConfig, block_docs: int
) -> DataFrame:
    shingle_sets = map_batches(
        candidates,
        partial(_compute_shingle_sets, similarity=similarity),
        _SHINGLE_SET_SCHEMA,
    )
    shingle_sets = shingle_sets.withColumn(
        "load", ceil(length("shingles") / _TYPICAL_SET_BYTES)
    )
    build_forests = partial(_build_spanning_forests, similarity=similarity)
    # Comparing full sets is expensive, so allow small blocks when they improve parallelism.
    load_limits = BlockLoad(block_docs // 64, block_docs)
    return find_component_roots(
        spanning_links(shingle_sets, build_forests, load_limits)
    )


def _compute_fingerprints(batches: Batches, similarity: MinHashConfig) -> Batches:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = similarity.shingle_sets(batch["text"])
        signatures = similarity.samples(shingle_sets)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.values[start:end])
            for start, end in pairwise(shingle_sets.bounds)
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": shingle_sets.counts,
                "digest": digests,
                "bands": ragged.to_lists(
                    *_matrix_to_ragged(similarity.bands(signatures))
                ),
                "sketch": ragged.to_binary(
                    *_matrix_to_ragged(similarity.odd_sketches(signatures))
                ),
            }
        )


def _compute_shingle_sets(batches: Batches, similarity: MinHashConfig) -> Batches:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        shingle_sets = similarity.shingle_sets(batch["text"])
        signatures = similarity.samples(shingle_sets)
        yield pa.record_batch(
            {
                "group": batch["group"],
                "subgroups": ragged.to_lists(
                    *_matrix_to_ragged(similarity.bands(signatures))
                ),
                "key": batch["key"],
                "sketch": ragged.to_binary(
                    *_matrix_to_ragged(similarity.odd_sketches(signatures))
                ),
                "shingles": ragged.to_binary(*shingle_sets),
            }
        )


def _build_spanning_forests(
    rows: pa.RecordBatch, bounds: np.ndarray, similarity: MinHashConfig
) -> np.ndarray:
    """Connect rows with similar sketches, verifying each edge against the shingle sets if present."""
    sketches = ragged.from_binary(rows["sketch"], np.uint64)[0].reshape(len(rows), -1)
    if "shingles" not in rows.column_names:
        return similarity.forests(sketches, bounds)
    shingle_sets = Hashes(*ragged.from_binary(rows["shingles"], np.uint64))
    return similarity.forests(
        sketches, bounds, partial(similarity.reach_threshold, shingle_sets)
    )


def _matrix_to_ragged(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
