"""Filter wide rows, such as documents, by a set of ids without shuffling the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, getbit, shiftright

from daybook.llm.frames import broadcast_if_small, saved, unique_column_name


@dataclass(frozen=True)
class IdSet:
    """A set of integer ids stored as a sparse bitmap, with one row per non-empty block of 64 ids.

    The bitmap is broadcast if its row count is small enough, which fits up to 64 times as many ids
    as a plain id list. Larger sets fall back to a shuffle join with the same result. Null ids are
    never members, and duplicate ids are ignored.
    """

    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> IdSet:
        ids_df = df.select(col(id_column).cast("long").alias("id")).dropna()
        by_block = ids_df.groupBy(shiftright("id", 6).alias("block"))
        blocks_df = by_block.agg(expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
        return cls(broadcast_if_small(saved(blocks_df, "id-set")))

    def keep(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._join(df, id_column, "left_semi")

    def drop(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return self._join(df, id_column, "left_anti")

    def _join(self, df: DataFrame, id_column: str, how: str) -> DataFrame:
        block_column = unique_column_name(df, "block")
        bits_column = unique_column_name(df, "bits")
        row_id = col(id_column).cast("long")
        in_block = shiftright(row_id, 6) == col(block_column)
        is_bit_set = getbit(bits_column, row_id.bitwiseAND(63).cast("int")) == 1
        return df.join(
            self.blocks.toDF(block_column, bits_column), in_block & is_bit_set, how
        )
