"""An append-only feed of new events, deduplicated from overlapping daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from daybook.functions.local_time import is_on_days
from daybook.layouts import EVENT_COLUMNS, EVENT_REPORT, EVENT_SCHEMA
from daybook.operators.replies import deduplicate_bodies, filter_replies
from daybook.operators.validation import event_rows, validate
from daybook.sources.parquet import EVENTS, REPLIES
from daybook.sources.stored import DatePartitioning, StoredTable
from daybook.sources.workspace import Run
from daybook.streaming.batches import start_stream

_FEED_SCHEMA = StructType([*EVENT_SCHEMA, StructField("delivery", LongType())])


def feed_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the feed table, partitioned by request date.

    Rows are immutable, and consumers use ``delivery`` as the offset to resume after.
    """
    return StoredTable(
        spark, path, _FEED_SCHEMA, DatePartitioning("request_date", "data_consulta")
    )


def deliver_new_events(
    replies: DataFrame,
    stored: DataFrame,
    feed: StoredTable,
    run: Run,
    every: str | None = None,
) -> StreamingQuery:
    """Append each event exactly once, skipping those already in ``stored`` or the feed.

    The feed itself serves as the deduplication state. Each micro-batch is compared only against
    rows with the same request dates.
    """

    def process_batch(batch_df: DataFrame, batch_run: Run) -> None:
        if feed.counts_of("deliver_new_events", batch_run) is not None:
            return
        validated = validate(deduplicate_bodies(batch_df), EVENT_REPORT)
        incoming_df = batch_run.save("arrived", event_rows(validated))
        days = {
            day for (day,) in incoming_df.select("data_consulta").distinct().collect()
        }
        if not days:
            return
        delivered_df = feed.read(days=days).drop("delivery")
        existing_df = stored.filter(is_on_days("data_consulta", days)).unionByName(
            delivered_df
        )
        combined_df = incoming_df.withColumn("is_known", lit(False)).unionByName(
            existing_df.withColumn("is_known", lit(True))
        )
        deduped_df = combined_df.groupBy(EVENT_COLUMNS).agg(
            bool_or("is_known").alias("is_known")
        )
        new_df = deduped_df.filter("NOT is_known").drop("is_known")
        offset = lit(feed.n_changes() + 1).cast("bigint")
        feed.append(new_df.withColumn("delivery", offset)).publish(
            "deliver_new_events", batch_run
        )

    return start_stream(
        filter_replies(replies, EVENT_REPORT), process_batch, run, every
    )


def stream_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available replies and return the events that aren't already stored."""
    run = Run.fresh(spark, "event-feed")
    feed = feed_table(spark, run.path("feed"))
    replies = REPLIES.stream(spark, data_dir)
    stored = EVENTS.read(spark, data_dir)
    deliver_new_events(replies, stored, feed, run).awaitTermination()
    return feed.read().drop("delivery")
