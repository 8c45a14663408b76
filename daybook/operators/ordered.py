"""Order-dependent operations for skewed keys with too many rows to sort in one task.

A plain window sends all rows for a key to one task. These operations split each key's timeline into
independently processed buckets, then resolve the boundaries in a second pass. Only each bucket's
first and last rows are combined across buckets; all other rows stay partitioned by bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    date_add,
    flatten,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from daybook.operators.keyed import lookup_join


@dataclass(frozen=True)
class Timeline:
    """Defines how rows are ordered and bucketed within each key.

    ``order`` must be unique within a key. ``bucket`` must be non-null and non-decreasing in that
    order, such as the date or hour of a timestamp.
    """

    keys: Sequence[str]
    order: Sequence[str]
    bucket: Column

    def with_previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the previous row's ``value`` as column ``name``; null for each key's first row."""
        return self._with_neighbour(df, value, name, lag)

    def with_next(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the next row's ``value`` as column ``name``; null for each key's last row."""
        return self._with_neighbour(df, value, name, lead)

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key. This scans ``df`` twice."""
        bucketed = df.withColumn("_bucket", self.bucket)
        window = Window.partitionBy(*self.keys).orderBy("_bucket")
        bucket_sizes = bucketed.groupBy(*self.keys, "_bucket").count()
        offsets = bucket_sizes.select(
            *self.keys,
            "_bucket",
            (F.sum("count").over(window) - col("count")).alias("_offset"),
        )
        numbered = bucketed.withColumn(name, row_number().over(self._within("_bucket")))
        joined = lookup_join(numbered, offsets, [*self.keys, "_bucket"], "inner")
        return joined.withColumn(name, col(name) + col("_offset")).drop(
            "_bucket", "_offset"
        )

    def collapse_runs(
        self,
        df: DataFrame,
        is_same_run: Callable[[Column, Column], Column],
        sums: Mapping[str, Column] | None = None,
        sets: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Collapse each maximal run of rows where ``is_same_run(previous, current)`` into one row.

        Returns the keys, ``n_rows``, and three structs of the non-key columns: the run's ``first``
        and ``last`` row and the ``next`` row after it. ``sums`` are summed over the run; ``sets``
        collect its distinct values and are intended for low-cardinality columns, such as dates.
        """
        sums = {"n_rows": lit(1), **(sums or {})}
        sets = sets or {}
        value_cols = [
            name for name in df.columns if name not in (*self.keys, *self.order)
        ]
        row = struct(*self.order, *value_cols)
        runs = df.select(
            *self.keys,
            self.bucket.alias("_bucket"),
            self.bucket.alias("_lane"),
            row.alias("first"),
            row.alias("last"),
            lit(None).alias("next"),
            *(value.alias(name) for name, value in sums.items()),
            *(array(value).alias(name) for name, value in sets.items()),
        )
        window = Window.partitionBy(*self.keys, "_lane").orderBy("first")
        same_run = is_same_run(lag("last").over(window), col("first"))

        def merge(runs: DataFrame, same_run: Column) -> DataFrame:
            flagged = runs.withColumns(
                {
                    "_starts": when(same_run, 0).otherwise(1),
                    "_opens_lane": row_number().over(window) == 1,
                    "next": coalesce("next", lead("first").over(window)),
                }
            )
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            numbered = flagged.withColumn("_run", F.sum("_starts").over(running_window))
            return numbered.groupBy(*self.keys, "_lane", "_run").agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                max_by("next", "last").alias("next"),
                F.max("_opens_lane").alias("_opens_lane"),
                *(F.sum(name).alias(name) for name in sums),
                *(
                    array_distinct(flatten(collect_set(name))).alias(name)
                    for name in sets
                ),
            )

        partition = when(~col("_opens_lane") & isnotnull("next"), col("_lane"))
        partial = merge(runs, same_run).withColumns(
            {"_bucket": col("_lane"), "_lane": partition}
        )
        merged = merge(
            partial, same_run & (lag("_bucket").over(window) != col("_bucket"))
        )
        return merged.drop("_lane", "_run", "_opens_lane")

    def _within(self, partition_col: str) -> Window:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)

    def _with_neighbour(
        self, df: DataFrame, value: Column, name: str, shift: Callable[[Column], Column]
    ) -> DataFrame:
        bucket_window = self._within("_bucket")
        boundary_window = self._within("_lane")
        is_interior = lag("_bucket").over(bucket_window) == lead("_bucket").over(
            bucket_window
        )
        bucketed = df.withColumn("_bucket", self.bucket).withColumns(
            {
                name: shift(value).over(bucket_window),
                "_found": isnotnull(shift(col("_bucket")).over(bucket_window)),
                "_lane": when(is_interior, col("_bucket")),
            }
        )
        shifted = when(col("_found"), col(name)).otherwise(
            shift(value).over(boundary_window)
        )
        return bucketed.withColumn(name, shifted).drop("_bucket", "_found", "_lane")


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time: str, max_age: timedelta
) -> DataFrame:
    """Add an ``as_of`` struct with the key's latest history row at or before each row's time.

    The struct is null if there is no match or the match is older than ``max_age`` (at most one
    day). ``history`` must be unique by key and time. Each (key, day) partition is sorted separately
    with the previous day's last row carried forward. Each distinct key and time is looked up once.
    """
    if max_age > timedelta(days=1):
        raise ValueError("max_age may be one day at most")
    day = to_date(time).alias("_day")
    value_cols = [name for name in history.columns if name not in (key, time)]
    records = history.select(key, day, time, struct(time, *value_cols).alias("as_of"))
    carryover = (
        records.groupBy(key, date_add("_day", 1).alias("_day"))
        .agg(F.max("as_of").alias("as_of"))
        .withColumn(time, col("as_of")[time])
    )
    lookup_keys = df.select(key, day, time).distinct()
    combined = records.unionByName(carryover).unionByName(
        lookup_keys, allowMissingColumns=True
    )
    history_first = Window.partitionBy(key, "_day").orderBy(time, isnull("as_of"))
    latest = last("as_of", ignorenulls=True).over(history_first)
    candidates = combined.withColumn("_latest", latest).filter(isnull("as_of"))
    matches = candidates.filter(col(time) - col("_latest")[time] <= lit(max_age))
    return lookup_join(
        df, matches.select(key, time, col("_latest").alias("as_of")), [key, time]
    )
