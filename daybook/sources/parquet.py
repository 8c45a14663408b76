"""Batch and streaming readers for the input tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from daybook.layouts import (
    EVENT_SCHEMA,
    INTAKE_SCHEMA,
    REPLY_SCHEMA,
    SESSION_SCHEMA,
    USER_SCHEMA,
)
from daybook.sources import files

DEFAULT_BATCH_BYTES = 8 << 30


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files or directories into one DataFrame, empty if no paths are given."""
    if not paths:
        empty_df = spark.range(1).limit(0)
        return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")
    return spark.read.schema(schema).parquet(*paths)


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or all files arriving under a directory, recursively.

    Each micro-batch reads up to about ``batch_bytes``, and at least one file. Remaining files are
    deferred to later batches. Partition discovery is disabled, so files must contain every column.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match the file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class InputTable:
    """An input table stored under the data directory as a ``NAME.parquet`` file or directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_parquet(spark, self.schema, self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        return stream_parquet(spark, self.schema, self.path(data_dir), batch_bytes)


USERS = InputTable("api_users", USER_SCHEMA)
REPLIES = InputTable("report_payloads", REPLY_SCHEMA)
SESSIONS = InputTable("chat_sessions", SESSION_SCHEMA)
STAGING = InputTable("session_staging", SESSION_SCHEMA)
EVENTS = InputTable("person_events", EVENT_SCHEMA)
INTAKE = InputTable("event_intake", INTAKE_SCHEMA)
INPUT_TABLES = (USERS, REPLIES, SESSIONS, STAGING, EVENTS, INTAKE)
