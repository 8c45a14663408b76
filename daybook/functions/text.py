"""Helpers for normalizing free-text labels and hashing rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    java_method,
    lit,
    lower,
    nullif,
    trim,
    when,
)

NO_LABEL = "(none)"


def clean_label(column: str | Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(column))


def label_or_none(column: str | Column) -> Column:
    """Return the cleaned label, or ``(none)`` if it is null or empty."""
    return coalesce(nullif(clean_label(column), lit("")), lit(NO_LABEL))


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations."""
    normalizer = lit("com.ibm.icu.text.Normalizer")
    return when(
        text.isNotNull(), java_method(normalizer, lit("compose"), text, lit(False))
    )


def row_digest(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns as a string, to avoid shuffling wide rows.

    Spark's hash functions skip nulls, so ``('a', NULL)`` and ``(NULL, 'a')`` would collide.
    Each value is therefore followed by a null indicator.
    """
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return expr(
        f"concat(hex(xxhash64(1, {hash_args})), ':', hex(xxhash64(2, {hash_args})))"
    )


def quoted(name: str) -> str:
    """Quote and escape a column or field name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
