"""Plan the daily requests and write their raw replies to the landing folder."""

import math
from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from daybook.functions.local_time import is_on_days
from daybook.layouts import REQUEST_KEY
from daybook.sources.landing import append_replies, read_landing, reserve_ids
from daybook.sources.parquet import USERS, read_parquet
from daybook.sources.service import SENDING_ORDER, ReportService, with_parameters
from daybook.sources.workspace import materialize, new_folder
from daybook.windows import DEFAULT_AS_OF, LOADS, Load

# As-of dates whose windows cross a year boundary, fall within one month, and include a leap day.
_PLANNED_DATES = (date(2024, 1, 3), DEFAULT_AS_OF, date(2024, 2, 3))


def plan_requests(
    users: DataFrame, as_of_dates: Sequence[date], loads: Sequence[Load] = LOADS
) -> DataFrame:
    """Build one request per as-of date, load, user and day in that load's window."""
    windows = [
        struct(
            lit(as_of).alias("as_of"),
            lit(load.name).alias("job"),
            lit(load.report.report_id).alias("report_id"),
            load.window(as_of).days().alias("days"),
        )
        for as_of in as_of_dates
        for load in loads
    ]
    requests = users.select("user_id", inline(array(*windows))).select(
        "as_of", "job", "user_id", explode("days").alias("query_date"), "report_id"
    )
    return with_parameters(requests)


def plan_refetch(date_ranges: DataFrame) -> DataFrame:
    """Build one request per user, report and day from ``first_day`` to ``last_day`` inclusive."""
    days = explode(sequence("first_day", "last_day"))
    return date_ranges.select("user_id", "report_id", days.alias("query_date"))


def land_replies(
    requests: DataFrame,
    service: ReportService,
    path: str,
    fetched_at: datetime,
    since_id: int = 0,
    share_size: int = 250,
) -> DataFrame:
    """Send each distinct request once, append the replies to the landing folder, and return them.

    ``fetched_at`` is the fetch's scheduled local time. Reusing it resumes the fetch, skipping
    requests that have already landed with that timestamp and an ID of at least ``since_id``. This
    check scans only the requested days. Each task fetches and writes a shard of at most
    ``share_size`` requests, so an interruption loses at most one shard per connection.
    """
    spark = requests.sparkSession
    fetch_timestamp = lit(fetched_at.isoformat()).cast("timestamp_ntz")
    query_dates = {day for (day,) in requests.select("query_date").distinct().collect()}
    is_current_fetch = (col("fetched_at") == fetch_timestamp) & (
        col("payload_id") >= since_id
    )
    is_current_fetch &= is_on_days("query_date", query_dates)
    completed = read_landing(spark, path).filter(is_current_fetch)
    pending = (
        requests.select(REQUEST_KEY)
        .distinct()
        .join(completed, REQUEST_KEY, "left_anti")
    )

    for wave, n_shards in _split_into_waves(pending, service, share_size):
        first_id = reserve_ids(spark, path, n_shards * share_size)
        payload_id = (
            first_id + n_shards * _row_index_in_partition() + spark_partition_id()
        )
        replies = service.fetch(wave, n_shards)
        append_replies(
            replies.withColumns(
                {"payload_id": payload_id, "fetched_at": fetch_timestamp}
            ),
            path,
        )
    return read_landing(spark, path).filter(is_current_fetch)


def _split_into_waves(
    requests: DataFrame, service: ReportService, share_size: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each wave (a group of request shards that may run concurrently) and its shard count.

    Without ``max_connections`` there is a single wave, and shards run as cores become available.
    """
    spark = requests.sparkSession
    sharded = _assign_shards(requests, service.n_connections(spark), share_size)
    sharded = materialize(sharded, "pending-requests")
    n_shards = sharded.agg(zeroifnull(F.max("share") + 1)).first()[0]
    shards_per_wave = service.max_connections or n_shards
    if n_shards > shards_per_wave:
        # Partition by wave so that each wave reads only its own requests.
        folder = new_folder(spark, "request-waves")
        wave_columns = {
            "wave": expr(f"share DIV {shards_per_wave}"),
            "share": col("share") % shards_per_wave,
        }
        by_wave = sharded.withColumns(wave_columns).hint("rebalance", "wave")
        by_wave.write.partitionBy("wave").parquet(folder)
        for wave_index in range(math.ceil(n_shards / shards_per_wave)):
            yield read_parquet(
                spark, sharded.schema, f"{folder}/wave={wave_index}"
            ), shards_per_wave
    elif n_shards:
        yield sharded, n_shards


def _assign_shards(
    requests: DataFrame, n_connections: int, share_size: int
) -> DataFrame:
    """Split each connection's user range into shards in date order, numbered round-robin.

    Each shard therefore covers adjacent users over few days, which keeps its file count low.
    """
    partitioned = requests.repartitionByRange(n_connections, *REQUEST_KEY)
    shard_id = (
        floor(_row_index_in_partition() / share_size) * n_connections
        + spark_partition_id()
    )
    return partitioned.sortWithinPartitions(SENDING_ORDER).withColumn("share", shard_id)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() % (1 << 33)


def request_manifest(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = _PLANNED_DATES
) -> DataFrame:
    """Return the requests that the three loads would make for every user on each as-of date."""
    return plan_requests(USERS.read(spark, data_dir), as_of_dates)
