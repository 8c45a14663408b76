"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from daybook.operators.keyed import lookup_join
from daybook.sources.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared workspace and clean up its shuffle files."""
    conf = df.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label, compression="zstd")
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count. Intended for DataFrames with only a few numeric columns.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the running total of integer ``amount``, excluding the current row.

    Rows are range-partitioned and summed in parallel, and one total per partition is collected to
    the driver. The input is evaluated twice, so it should be cheap to compute.
    """
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = saved(ranged_df, "ordered-ranges")
    partition_totals = dict(
        sorted(ranged_df.groupBy("_range").agg(F.sum(amount)).collect())
    )
    offsets = {
        "_range": pa.array(partition_totals, pa.int32()),
        "_base": pa.array([0, *accumulate(partition_totals.values())][:-1], pa.int64()),
    }
    w = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.withColumn(name, F.sum(amount).over(w) - amount)
        .join(broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "_range")
        .withColumn(name, col(name) + col("_base"))
        .drop("_range", "_base")
    )


@dataclass(frozen=True)
class KeyedFrame:
    """A DataFrame with a unique integer ``key`` column that preserves id order.

    The key is normally the id itself. If any ids are duplicated or null, a surrogate key is
    assigned by ordering on id (nulls last) and content hash, so every row is still identifiable.
    """

    rows: DataFrame
    id_column: str
    key: str

    @classmethod
    def by(cls, df: DataFrame, id_column: str, *content: str) -> KeyedFrame:
        id_counts = df.groupBy(id_column).count()
        if id_counts.filter(isnull(id_column) | (col("count") > 1)).isEmpty():
            return cls(df, id_column, id_column)
        key = unique_column_name(df, "key")
        nested = df.select(id_column, xxhash64(*content), struct("*")).toDF(
            "id", "tie", "row"
        )
        numbered = with_running_total(
            nested, [asc_nulls_last("id"), "tie"], lit(1), "number"
        )
        keyed_df = saved(numbered.select("row.*", col("number").alias(key)), "keyed")
        return cls(keyed_df, id_column, key)

    def select(self, *columns: str | Column) -> DataFrame:
        """Select the key column, aliased as ``key``, followed by the given columns."""
        return self.rows.select(col(self.key).cast("long").alias("key"), *columns)

    def as_ids(self, df: DataFrame, **key_columns: str) -> DataFrame:
        """Map keys back to their original ids, adding one column per ``name=key_column`` pair."""
        for name, key_column in key_columns.items():
            if self.key == self.id_column:
                df = df.withColumn(name, col(key_column))
            else:
                id_lookup = self.select(col(self.id_column).cast("long")).toDF(
                    key_column, name
                )
                df = lookup_join(df, id_lookup, [key_column])
        return df

    def without_key(self, df: DataFrame) -> DataFrame:
        """Drop the surrogate key column from ``df``, if one was added."""
        return df if self.key == self.id_column else df.drop(self.key)
