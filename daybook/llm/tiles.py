"""Link similar members within groups of any size, using tiles that each fit in one task.

A tile returns a spanning forest rather than all its pairs. A group too large for one tile is
hash-partitioned into blocks, with a few hub members replicated to every block. The hubs connect a
dense cluster of near duplicates into one core in a single linear pass. Only non-core members are
then compared with the rest of their group, so any two members share a tile or are already
connected.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from daybook.llm.batches import Batches, map_batches, rebatch_by_group
from daybook.llm.frames import saved
from daybook.llm.kernels import ragged
from daybook.operators.keyed import lookup_join

# Takes a batch of tiles and their bounds; returns, per row, the first row index in its component.
ForestBuilder = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]

_N_HUBS = 16


class BlockLoad(NamedTuple):
    """Target load per block: the average load per task, clamped between ``least`` and ``most``."""

    least: int
    most: int

    def of(self, members: DataFrame) -> int:
        if self.least == self.most:
            return self.most
        n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        load_per_task = (members.agg(F.sum("load")).first()[0] or 0) // n_tasks
        return max(min(load_per_task, self.most), self.least, 1)


def spanning_links(
    members: DataFrame, forests: ForestBuilder, loads: BlockLoad
) -> DataFrame:
    """Return (``key``, ``root``) links that connect similar members within each ``group``.

    A member's ``load`` is its cost as an integer. A tile holds up to two blocks.

    Members may list ``subgroups``; any two similar members must share at least one. A sparsely
    connected group, such as a long chain, is then split into its subgroups if that replicates
    fewer rows than tiling would.
    """
    members = saved(members, "group-members")
    block_load = loads.of(members)
    n_blocks = _n_blocks(lit(True), block_load).alias("n_blocks")
    group_sizes = members.groupBy("group").agg(
        expr("count(*) AS n"), expr("min(key) AS first"), n_blocks
    )
    large_groups = saved(group_sizes.filter("n_blocks > 1"), "large-groups")
    if large_groups.isEmpty():
        return _link_within_tiles(members, array(lit(0)), forests).drop("group")

    is_hub = expr(f"key = first OR pmod(xxhash64(key), n) < {_N_HUBS}").eqNullSafe(True)
    n_blocks = coalesce("n_blocks", lit(1))
    block_ids = when(is_hub, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_block_id(n_blocks))
    )
    links = saved(
        _link_within_tiles(
            lookup_join(members, large_groups, ["group"]), block_ids, forests, is_hub
        ),
        "block-links",
    )
    large_group_members = _with_core_flag(
        lookup_join(members, large_groups, ["group"], "left_semi"), links
    )
    return links.drop("group").union(
        _link_non_core_members(large_group_members, forests, block_load, loads)
    )


def _with_core_flag(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``in_core``: whether a member is connected to its group's root with the most links."""
    link_counts = links.groupBy("group", "root").count()
    core_roots = link_counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    core = lookup_join(links, core_roots, ["group", "root"], "left_semi").select(
        "group", "key"
    )
    core = core.union(core_roots).distinct().withColumn("in_core", lit(True))
    return saved(
        lookup_join(members, core, ["group", "key"]).fillna(False, "in_core"), "crowds"
    )


def _link_non_core_members(
    members: DataFrame, forests: ForestBuilder, block_load: int, loads: BlockLoad
) -> DataFrame:
    """Compare each non-core block with every block in its group, skipping core-to-core pairs."""
    in_core = col("in_core")
    n_non_core = col("n_outer")
    n_core = col("n_core")
    block_counts = members.groupBy("group").agg(
        _n_blocks(~in_core, block_load).alias("n_outer"),
        _n_blocks(in_core, block_load).alias("n_core"),
    )
    candidates = lookup_join(
        members,
        saved(block_counts.filter(n_non_core > 0), "outsiders"),
        ["group"],
        "inner",
    )
    block_id = when(in_core, n_non_core + _block_id(n_core)).otherwise(
        _block_id(n_non_core)
    )
    paired_block_ids = sequence(
        lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    tiles = transform(
        paired_block_ids, lambda other_id: sort_array(array(block_id, other_id))
    )
    should_split = (
        n_non_core > size("subgroups") if "subgroups" in members.columns else lit(False)
    )
    links = _link_within_tiles(candidates.filter(~should_split), tiles, forests).drop(
        "group"
    )
    if candidates.filter(should_split).isEmpty():
        return links
    subgroup_members = candidates.filter(should_split).withColumn(
        "group", explode("subgroups")
    )
    subgroup_members = subgroup_members.drop(
        "subgroups", "in_core", "n_outer", "n_core"
    )
    return links.union(spanning_links(subgroup_members, forests, loads))


def _n_blocks(condition: Column, block_load: int) -> Column:
    """Count the blocks needed for members matching ``condition``; a block fits at least two."""
    load = when(condition, F.least("load", lit(max(block_load // 2, 1)))).otherwise(0)
    return ceil(F.sum(load) / block_load)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "key"), n_blocks)


def _link_within_tiles(
    members: DataFrame,
    tiles: Column,
    forests: ForestBuilder,
    is_hub: Column | None = None,
) -> DataFrame:
    """Replicate members to their ``tiles`` and link each tile. Hubs sort first to become roots."""
    tiled = members.drop("subgroups").withColumn("tile", explode(tiles))
    tiled = tiled.withColumn("tile", xxhash64("group", "tile")).repartition("tile")
    sort_cols = ["tile", "key"] if is_hub is None else ["tile", ~is_hub, "key"]
    compute_links = partial(_compute_tile_links, forests=forests)
    return map_batches(
        tiled.sortWithinPartitions(*sort_cols),
        compute_links,
        "group long, key long, root long",
    )


def _compute_tile_links(batches: Batches, forests: ForestBuilder) -> Batches:
    for batch in rebatch_by_group(batches, "tile"):
        roots = forests(batch, ragged.run_bounds(batch["tile"].to_numpy()))
        links = batch.select(["group", "key"]).append_column(
            "root", batch["key"].take(roots)
        )
        yield links.filter(roots != np.arange(len(roots)))
