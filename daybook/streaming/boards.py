"""Small streaming dashboard tables for service health, queue metrics and agent status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook.functions.json_values import strict_document
from daybook.functions.local_time import floor_minutes, is_on_days
from daybook.functions.sessions import ENDED_AT, STARTED_AT
from daybook.layouts import REPLY_ORDER, SESSION_KEY, SESSION_REPORT
from daybook.operators.keyed import latest_per_key, semi_join
from daybook.operators.replies import (
    RECORD_ORDER,
    deduplicate_bodies,
    latest_per_session,
    filter_replies,
)
from daybook.operators.validation import session_records, validate
from daybook.reports.presence import LOGIN, state_after, state_events
from daybook.sources.parquet import EVENTS, REPLIES
from daybook.sources.stored import SESSION_PARTITIONING, StoredTable
from daybook.sources.workspace import Run
from daybook.streaming.batches import start_stream

HEALTH_BOARD_SCHEMA = """report_id int, window_start timestamp_ntz, n_requests bigint, n_no_reply bigint,
                  n_http_error bigint, n_bad_json bigint, body_bytes bigint"""
QUEUE_BOARD_SCHEMA = """fila string, n_sessions bigint, n_open bigint, oldest_open_at timestamp_ntz,
                 n_rated bigint, rating_sum decimal(20,2)"""
STATUS_BOARD_SCHEMA = """person string, agent_state string, last_event_at timestamp_ntz,
                  last_login_at timestamp_ntz"""


def board_table(spark: SparkSession, path: str, columns: str) -> StoredTable:
    """Return a dashboard table for one of the DDL schemas above."""
    return StoredTable(spark, path, StructType.fromDDL(columns))


def track_fetch_health(
    replies: DataFrame, board: StoredTable, run: Run, every: str | None = None
) -> StreamingQuery:
    """Count requests and failures per report in 15-minute windows.

    The state holds at most 96 rows per report per day, regardless of request volume.
    """
    is_bad_json = when(col("http_status") < 400, strict_document(col("body")).isNull())
    window_start = floor_minutes(col("fetched_at"), 15).alias("window_start")
    metrics_df = replies.groupBy("report_id", window_start).agg(
        count("*").alias("n_requests"),
        count_if(isnull("http_status")).alias("n_no_reply"),
        count_if(col("http_status") >= 400).alias("n_http_error"),
        count_if(is_bad_json).alias("n_bad_json"),
        F.sum(zeroifnull(octet_length("body"))).alias("body_bytes"),
    )

    def process_batch(batch_df: DataFrame, batch_run: Run) -> None:
        board.replace(batch_df).publish("track_fetch_health", batch_run)

    return start_stream(metrics_df, process_batch, run, every, "complete")


def track_queues(
    replies: DataFrame, board: StoredTable, run: Run, every: str | None = None
) -> StreamingQuery:
    """Count open and rated sessions per queue, using the latest record for each session.

    A newer record can close the oldest open session, which a running aggregate can't retract. The
    job therefore stores the required columns of each session's latest record, plus metrics per
    queue and start date. Each micro-batch recomputes only the affected dates.
    """

    def process_batch(batch_df: DataFrame, batch_run: Run) -> None:
        records_df = session_records(
            validate(deduplicate_bodies(batch_df), SESSION_REPORT), *REPLY_ORDER
        )
        incoming_df = batch_run.save(
            "arrived",
            records_df.select(
                *SESSION_KEY, *RECORD_ORDER, STARTED_AT, ENDED_AT, "nota"
            ),
        )
        state_table = StoredTable(
            run.spark, run.path("latest"), incoming_df.schema, SESSION_PARTITIONING
        )
        days = _changed_days(state_table, incoming_df, batch_run)
        if state_table.counts_of("track_queues", batch_run) is None:
            staged = state_table.rewrite(
                lambda df: latest_per_session(df.unionByName(incoming_df)), days
            )
            staged.publish("track_queues", batch_run)
        metrics_df = _day_figures(state_table.read(days=days))
        daily_table = StoredTable(run.spark, run.path("day_figures"), metrics_df.schema)
        staged = daily_table.rewrite(
            lambda df: df.filter(~is_on_days("day", days)).unionByName(metrics_df)
        )
        staged.publish("track_queues", batch_run)
        board.replace(_aggregate_queue_metrics(staged.rows)).publish(
            "track_queues", batch_run
        )

    return start_stream(
        filter_replies(replies, SESSION_REPORT), process_batch, run, every
    )


def _changed_days(
    table: StoredTable, incoming_df: DataFrame, batch_run: Run
) -> set[date | None]:
    """Return the old and new start dates of the incoming sessions.

    The result is persisted, so a replayed batch gets the same dates as its first attempt.
    """

    def collect_days() -> dict:
        versions_df = semi_join(table.read(), incoming_df, SESSION_KEY).unionByName(
            incoming_df
        )
        days_df = versions_df.select(to_date(STARTED_AT)).distinct()
        return {"days": [day for (day,) in days_df.collect()]}

    return {
        day and date.fromisoformat(day)
        for day in batch_run.remember("changed", collect_days)["days"]
    }


def _day_figures(sessions: DataFrame) -> DataFrame:
    is_open = isnull(ENDED_AT)
    return sessions.groupBy("fila", to_date(STARTED_AT).alias("day")).agg(
        count("*").alias("n_sessions"),
        count_if(is_open).alias("n_open"),
        F.min(when(is_open, col(STARTED_AT))).alias("oldest_open_at"),
        count("nota").alias("n_rated"),
        F.sum("nota").alias("rating_sum"),
    )


def _aggregate_queue_metrics(daily_metrics_df: DataFrame) -> DataFrame:
    return daily_metrics_df.groupBy("fila").agg(
        F.sum("n_sessions").alias("n_sessions"),
        F.sum("n_open").alias("n_open"),
        F.min("oldest_open_at").alias("oldest_open_at"),
        F.sum("n_rated").alias("n_rated"),
        zeroifnull(F.sum("rating_sum")).cast("decimal(20,2)").alias("rating_sum"),
    )


def track_agents(
    events: DataFrame, board: StoredTable, run: Run, every: str | None = None
) -> StreamingQuery:
    """Track each person's current status and last login, with one state row per person.

    Only events timestamped on the request date or the day after are used. Otherwise, a single
    timestamp years in the future would freeze a person's status.
    """
    valid_df = events.filter("datediff(date(data_hora), data_consulta) IN (0, 1)")
    latest_event = F.max(struct("at", "step"))
    status_df = (
        state_events(valid_df)
        .groupBy("person")
        .agg(
            state_after(latest_event["step"]).alias("agent_state"),
            latest_event["at"].alias("last_event_at"),
            F.max(when(col("step") == LOGIN, col("at"))).alias("last_login_at"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_run: Run) -> None:
        def upsert(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
                batch_df.withColumn("is_new", lit(True))
            )
            return latest_per_key(combined_df, ["person"], ["is_new"]).drop("is_new")

        board.rewrite(upsert).publish("track_agents", batch_run)

    return start_stream(status_df, process_batch, run, every, "update")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available replies and return the report service's health metrics."""
    run = Run.fresh(spark, "fetch-health")
    board = board_table(spark, run.path("board"), HEALTH_BOARD_SCHEMA)
    track_fetch_health(REPLIES.stream(spark, data_dir), board, run).awaitTermination()
    return board.read()


def stream_queue_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available replies and return the queue metrics."""
    run = Run.fresh(spark, "queue-board")
    board = board_table(spark, run.path("board"), QUEUE_BOARD_SCHEMA)
    track_queues(REPLIES.stream(spark, data_dir), board, run).awaitTermination()
    return board.read()


def stream_agent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored events and return each person's current status."""
    run = Run.fresh(spark, "agent-status")
    board = board_table(spark, run.path("board"), STATUS_BOARD_SCHEMA)
    track_agents(EVENTS.stream(spark, data_dir), board, run).awaitTermination()
    return board.read()
