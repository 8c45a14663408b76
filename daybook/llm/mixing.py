"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size blocks.

Each source's words, repeated up to ``max_epochs`` times, are split into equal-sized blocks. Block j
gets the quotient weight / (2j + 1), and blocks are selected by descending quotient until the budget
is reached. When a source is exhausted, its unmet share is redistributed by weight. Consecutive
selected blocks form a shard, so each shard has integer quotas close to the overall proportions.

Quotas are filled by seeded sampling: a source's documents are concatenated in seeded order and split
into blocks, and each shard takes the next ones. No step collects a source into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from daybook.llm.batches import map_text_column
from daybook.llm.frames import (
    KeyedFrame,
    broadcast_if_small,
    saved,
    unique_column_name,
    with_running_total,
)
from daybook.llm.kernels.texts import TextBuffer
from daybook.operators.keyed import lookup_join

_BLOCKS_PER_SOURCE = 512
_BLOCKS_PER_DOCUMENT = 4
_BASE_BLOCK_ALLOWANCE = 1 << 14
_CANDIDATES_PER_CHUNK = 64


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix, with sizes measured in words.

    - ``sources``: ``source``, ``weight``, ``source_size`` and ``target``.
    - ``quotas``: the ``n_blocks`` allocated per ``shard`` and ``source``.
    - ``pieces``: the document spans (``n_words`` starting at ``first_word``) sampled per ``shard``
      and ``epoch``.
    """

    docs: KeyedFrame
    sizes: DataFrame
    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int
    seed: int

    def per_document(self) -> DataFrame:
        """Return the number of words sampled from each document.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_words = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        doc_stats = lookup_join(
            self.sizes.join(sampled_words, "key", "left"), self.sources, ["source"]
        )
        return doc_stats.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents with their original columns, in seeded order per shard.

        A document appears once for each epoch in which its middle word is sampled.
        """
        midpoint_pieces = self.pieces.filter(
            "size DIV 2 - first_word BETWEEN 0 AND n_words - 1"
        )
        docs = self.docs.rows
        key_col, shard_col, epoch_col = (
            unique_column_name(docs, name) for name in ("drawn", "shard", "epoch")
        )
        samples = saved(
            midpoint_pieces["key", "shard", "epoch"].toDF(
                key_col, shard_col, epoch_col
            ),
            "mix-draws",
        )
        sampled_docs = docs.join(
            broadcast_if_small(samples), col(self.docs.key) == col(key_col)
        )
        sort_key = xxhash64(key_col, epoch_col, lit(self.seed))
        sorted_docs = sampled_docs.repartition(shard_col).sortWithinPartitions(
            shard_col, sort_key
        )
        return self.docs.without_key(sorted_docs.drop(key_col, shard_col, epoch_col))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    max_block_words: int = 4096,
    blocks_per_shard: int = 128,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget_fraction`` of all words across sources by ``weights`` (source, weight).

    Blocks shrink below ``max_block_words`` if the average source would otherwise get only a few.
    A null source is treated as a regular source. Sources without a positive weight get nothing,
    and multiple weights for a source are summed. Null and empty texts have size 0 and are never
    sampled. Duplicate rows count as separate documents. Quotient ties are broken by source, nulls
    last. The plan is deterministic for the same rows and seed; empty input gives an empty plan.
    """
    if min(max_epochs, max_block_words, blocks_per_shard) < 1 or budget_fraction < 0:
        raise ValueError(
            "Epochs, blocks and shards must be positive, and the budget not negative"
        )
    keyed = KeyedFrame.by(docs, "doc_id", "text", "source")
    word_count = map_text_column(docs, _count_words, "long").alias("size")
    sizes = saved(keyed.select("doc_id", "source", word_count), "mix-sizes")
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = lookup_join(
        source_sizes, source_weights, ["source"]
    ).withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "supply": max_epochs * col("source_size"),
        }
    )
    weighted_sources = saved(weighted_sources, "mix-sources")
    n_sources, n_words = weighted_sources.agg(count("*"), F.sum("source_size")).first()
    budget = round(budget_fraction * (n_words or 0))
    block_words = max(
        1, min(max_block_words, budget // _target_block_count(n_sources, sizes.count()))
    )

    target = least(
        col("weight") * _words_per_weight(weighted_sources, budget), "supply"
    )
    sources = weighted_sources.withColumn("target", target)
    quotas = saved(
        _allocate_shard_quotas(weighted_sources, budget, block_words, blocks_per_shard),
        "mix-quotas",
    )
    pieces = _sample_blocks(sizes, quotas, max_epochs, block_words, seed)
    return MixPlan(
        keyed, sizes, sources.drop("supply"), quotas, pieces, block_words, seed
    )


def cycled_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = saved(docs.select("source").distinct(), "source-names")
    indexed_sources = with_running_total(
        sources, [asc_nulls_last("source")], lit(1), "number"
    )
    weight = lit([float(w) for w in weight_cycle])[
        (col("number") % len(weight_cycle)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def _target_block_count(n_sources: int, n_docs: int) -> int:
    """Return enough blocks to closely match the targets without far exceeding the document count."""
    max_blocks = max(_BASE_BLOCK_ALLOWANCE, _BLOCKS_PER_DOCUMENT * n_docs)
    return min(_BLOCKS_PER_SOURCE * max(n_sources, 1), max_blocks)


def _words_per_weight(sources: DataFrame, budget: int) -> float:
    """Solve for the words per unit weight at which supply-capped targets sum to the budget."""
    rate = 0.0
    while True:
        is_exhausted = (col("weight") > 0) & (col("supply") <= col("weight") * rate)
        exhausted_supply, active_weight = sources.agg(
            F.sum(when(is_exhausted, col("supply"))),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if (
            not active_weight
            or (next_rate := (budget - (exhausted_supply or 0)) / active_weight) <= rate
        ):
            return rate
        rate = next_rate


def _allocate_shard_quotas(
    sources: DataFrame, budget: int, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Return the quota per shard and source as ``n_blocks`` starting at ``first_block``."""
    eligible_sources = sources.filter("weight > 0 AND supply > 0")
    chunks = eligible_sources.withColumn(
        "last", expr(f"(supply - 1) DIV {block_words}")
    ).withColumn("lot", explode(expr(f"sequence(0L, last, {_CANDIDATES_PER_CHUNK}L)")))
    blocks = expr(f"sequence(lot, least(last, lot + {_CANDIDATES_PER_CHUNK - 1}))")
    candidates = (
        chunks.repartition("source", "lot")
        .withColumn("block", explode(blocks))
        .selectExpr(
            "source",
            "block",
            "weight / (2 * block + 1) AS quotient",
            f"least({block_words}, supply - block * {block_words}) AS n_words",
        )
    )
    priority_order = [desc("quotient"), asc_nulls_last("source")]
    ranked = with_running_total(candidates, priority_order, col("n_words"), "spent")
    selected = ranked.filter(2 * col("spent") + col("n_words") <= 2 * budget)
    shard = expr(f"spent DIV {block_words * blocks_per_shard}").alias("shard")
    return selected.groupBy(shard, "source").agg(
        F.min("block").alias("first_block"), count("*").alias("n_blocks")
    )


def _sample_blocks(
    sizes: DataFrame, quotas: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split each source into blocks in seeded document order and return the pieces within quota."""
    seeded_order = ["source", xxhash64("key", lit(seed)), "key"]
    doc_offsets = with_running_total(
        sizes.filter("size > 0"), seeded_order, col("size"), "place"
    )
    doc_offsets = saved(doc_offsets, "mix-tapes")
    source_ranges = doc_offsets.groupBy("source").agg(
        F.min("place").alias("origin"), F.sum("size").alias("lap")
    )
    doc_blocks = (
        lookup_join(doc_offsets, source_ranges, ["source"], "inner")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("first", expr("place - origin + epoch * lap"))
        .withColumn("end", expr("first + size"))
        .withColumn(
            "blocks",
            expr(f"sequence(first DIV {block_words}, (end - 1) DIV {block_words})"),
        )
        .withColumn("block", explode("blocks"))
    )
    quota_blocks = expr("sequence(first_block, first_block + n_blocks - 1)")
    # Force a sort-merge join: the planner underestimates the exploded size and would broadcast it.
    selected_blocks = quotas.select(
        "shard", "source", explode(quota_blocks).alias("block")
    ).hint("merge")
    start = greatest("first", col("block") * block_words)
    end = least("end", (col("block") + 1) * block_words)
    return lookup_join(
        doc_blocks, selected_blocks, ["source", "block"], "inner"
    ).select(
        *("shard", "source", "block", "key", "doc_id", "size", "epoch"),
        (start - col("first")).alias("first_word"),
        (end - start).alias("n_words"),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(TextBuffer(texts).n_words())
