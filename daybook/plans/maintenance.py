"""Deduplicate and compact the tables that grow with repeated loads and fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, struct, unhex

from daybook.layouts import EVENT_BATCH, EVENT_COLUMNS, REPLY_ORDER, REQUEST_KEY
from daybook.operators.keyed import lookup_join
from daybook.operators.ordered import Timeline
from daybook.operators.replace import repeat_rows
from daybook.operators.replies import fetch_time_bucket
from daybook.plans.event_refresh import events_copy
from daybook.sources.parquet import REPLIES
from daybook.sources.stored import StoredTable
from daybook.sources.workspace import Run


def repair_duplicate_events(target: StoredTable, run: Run) -> DataFrame:
    """Remove duplicates caused by retried loads, and return the removed row count per batch.

    A batch loaded n times contains every event at least n times, so n is inferred from the minimum
    count among its timestamped events. Dividing by n preserves genuine duplicates from the source.
    Events with a null timestamp were never deleted and accumulate with every run, so they are
    reduced to one copy.
    """
    event_counts = run.save(
        "distinct_events", target.read().groupBy(EVENT_COLUMNS).count()
    )
    n_loads = expr("min(count) FILTER (WHERE data_hora IS NOT NULL) AS n_loads")
    batches = run.save("batches", event_counts.groupBy(EVENT_BATCH).agg(n_loads))
    # Events stored only once are unchanged, so only duplicates need the join.
    duplicates = lookup_join(
        event_counts.filter("count > 1"), batches, EVENT_BATCH, "inner"
    ).withColumn(
        "copies", expr("IF(data_hora IS NULL, 1, (count + n_loads - 1) DIV n_loads)")
    )
    if target.counts_of("repair_duplicates", run) is None:
        unique_events = event_counts.filter("count = 1").drop("count")
        repaired = unique_events.union(
            repeat_rows(duplicates.select(*EVENT_COLUMNS, "copies"), "copies")
        )
        target.replace(repaired).publish("repair_duplicates", run)
    removed_counts = duplicates.groupBy(EVENT_BATCH).agg(
        expr("sum(count - copies) AS rows_removed")
    )
    report = (
        batches.drop("n_loads")
        .join(removed_counts, EVENT_BATCH, "left")
        .fillna({"rows_removed": 0})
    )
    return run.save("rows_removed", report)


def compact_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate consecutive identical replies for each request key, keeping the first.

    The result has the landing table schema, plus ``last_fetched_at`` and ``n_replies`` for each run
    of identical replies, ``body_bytes`` and ``is_current``. Bodies are compared by SHA-256 hash, so
    the full bodies are shuffled only once, in the final join.
    """
    fingerprint = struct("http_status", "error", unhex(sha2("body", 256))).alias(
        "answer"
    )
    timeline = Timeline(REQUEST_KEY, REPLY_ORDER, fetch_time_bucket())
    reply_runs = timeline.collapse_runs(
        replies.select(*REQUEST_KEY, *REPLY_ORDER, fingerprint),
        lambda previous, current: previous["answer"] == current["answer"],
    )
    run_summaries = reply_runs.selectExpr(
        "first.payload_id",
        "last.fetched_at AS last_fetched_at",
        "n_rows AS n_replies",
        "next IS NULL AS is_current",
    )
    return replies.join(run_summaries, "payload_id").selectExpr(
        *replies.columns,
        "last_fetched_at",
        "n_replies",
        "bigint(octet_length(body)) AS body_bytes",
        "is_current",
    )


def events_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table after removing duplicates caused by retried loads."""
    run = Run.fresh(spark, "repair-events")
    target = events_copy(run, data_dir)
    repair_duplicate_events(target, run)
    return target.read()


def payload_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted landing table and return it without the HTTP status, body and error."""
    run = Run.fresh(spark, "compact-replies")
    compacted = run.save("replies", compact_replies(REPLIES.read(spark, data_dir)))
    return compacted.drop("http_status", "body", "error")
