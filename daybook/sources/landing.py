"""The append-only landing zone for raw replies::

    LANDING/report=97/day=2024-01-24/part-....parquet
    LANDING/_ids/0000000001.json

Data files contain every column, so streaming readers can ignore the partition directories. Batch
readers use them for partition pruning. The root may also contain unpartitioned reply files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daybook.layouts import REPLY_SCHEMA
from daybook.sources import files
from daybook.sources.parquet import read_parquet

_PARTITION_COLUMNS = {"report_id": "report", "query_date": "day"}
_PARTITIONED_SCHEMA = (
    StructType([*REPLY_SCHEMA]).add("report", "integer").add("day", "date")
)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read replies from a file or directory. A missing path yields an empty DataFrame."""
    names = files.list_names(spark, path)
    report_dirs = [f"{path}/{name}" for name in names if name.startswith("report=")]
    if not report_dirs:
        return read_parquet(spark, REPLY_SCHEMA, *[path] if names else []).select(
            REPLY_SCHEMA.names
        )
    df = (
        spark.read.schema(_PARTITIONED_SCHEMA)
        .option("basePath", path)
        .parquet(*report_dirs)
    )
    columns = (
        col(_PARTITION_COLUMNS.get(name, name)).alias(name)
        for name in REPLY_SCHEMA.names
    )
    unpartitioned_paths = (
        f"{path}/{name}" for name in names if not name.startswith("report=")
    )
    return df.select(*columns).unionByName(
        read_parquet(spark, REPLY_SCHEMA, *unpartitioned_paths)
    )


def append_replies(replies: DataFrame, path: str) -> None:
    """Append replies, committing per task so that completed tasks' output survives a failure."""
    partitions = {name: col(source) for source, name in _PARTITION_COLUMNS.items()}
    writer = (
        replies.withColumns(partitions).write.mode("append").partitionBy(*partitions)
    )
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def reserve_ids(spark: SparkSession, path: str, n_ids: int) -> int:
    """Reserve ``n_ids`` payload IDs greater than all previous ones and return the first.

    Only the first call scans the landing data.
    """
    ids_dir = f"{path}/_ids"
    if number := files.find_last_file_number(spark, ids_dir):
        first_id = files.read_json(spark, files.numbered_path(ids_dir, number))["next"]
    elif files.list_names(spark, path):
        first_id = (
            read_landing(spark, path).agg(F.max("payload_id")).first()[0] or 0
        ) + 1
    else:
        first_id = 1
    files.create_json(
        spark, files.numbered_path(ids_dir, number + 1), {"next": first_id + n_ids}
    )
    return first_id
