"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = ["an", "be", "ção", "di", "el", "fo", "gü", "ha", "in", "jo", "ka", "lu"]
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "s", "r")
]

# Names that collide with the operators' internal columns, including case variants.
CONFLICTING_COLUMNS = [
    "key",
    "KEY_",
    "root",
    "group",
    "copy",
    "shard",
    "size",
    "kept",
    "start",
    "row",
    "_range",
    "a.b",
]


def prose(seed: int, n_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list, n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts, or from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(n_partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples sorted by all columns, nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


LONG_TEXT = prose(1, 70_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no break \x00 😀 İ",
    "x" * 3000,
    LONG_TEXT,
]
# A duplicate row, an id with two different texts, and a null id.
EDGE_CASE_ID_ROWS = [
    (-5, prose(2)),
    (-5, prose(2)),
    (7, prose(3)),
    (7, prose(4)),
    (None, prose(3)),
]
