"""Skew-tolerant joins, filters and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table aggregated by key, using null-safe equality.

    Adaptive query execution only splits a skewed key when both sides come directly from a shuffle.
    With ``=``, a ``lookup_df`` just grouped by the join keys would skip its shuffle, leaving the
    skewed key in one task. The null-safe condition partitions differently, forcing the shuffle.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def filter_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows where all key columns are non-null."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def filter_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows where any key column is null."""
    return df.filter(" OR ".join(f"`{key}` IS NULL" for key in keys))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark also applies the limit before the shuffle, so a skewed key sends one row per input task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")
