"""Reconstruct session change history, which the upsert overwrites, from overlapping fetches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    struct,
    when,
)

from daybook.functions.local_time import floor_minutes
from daybook.functions.text import row_digest
from daybook.layouts import REPLY_ORDER, SESSION_COLUMNS, SESSION_KEY, SESSION_REPORT
from daybook.operators.keyed import latest_per_key, filter_non_null_keys
from daybook.operators.ordered import Timeline
from daybook.operators.replies import (
    RECORD_ORDER,
    get_validated_replies,
    fetch_time_bucket,
)
from daybook.operators.validation import session_records
from daybook.sources.parquet import REPLIES
from daybook.sources.stored import StoredTable, sessions_table
from daybook.sources.workspace import Run

_MINUTES_PER_SYNC = 12 * 60


def replay_syncs(replies: DataFrame, target: StoredTable, run: Run) -> DataFrame:
    """Rebuild the sessions table from all ingested syncs and return merge metrics per sync.

    A sync covers 12 hours of fetches. A session's merge action depends only on how it compares with
    its previously synced record, so all syncs are computed at once instead of merged sequentially.
    """
    records = session_records(
        get_validated_replies(replies, SESSION_REPORT), *REPLY_ORDER
    ).withColumns(
        {
            "run_start": floor_minutes(col("fetched_at"), _MINUTES_PER_SYNC),
            # Null keys never match, so treat each null-key record as a separate session.
            "unkeyed": expr(
                "IF(protocolo IS NULL OR fila IS NULL, struct(payload_id, item_index), NULL)"
            ),
        }
    )
    keys = [*SESSION_KEY, "unkeyed"]
    latest_per_sync = latest_per_key(records, [*keys, "run_start"], RECORD_ORDER)
    sync_window = Window.partitionBy(*keys).orderBy("run_start")
    prev_record = lag("record").over(sync_window)
    action = (
        when(isnotnull("unkeyed"), "null_key")
        .when(prev_record.isNull(), "inserted")
        .when(prev_record == col("record"), "unchanged")
        .otherwise("updated")
    )
    packed = latest_per_sync.select(
        *keys, "run_start", struct(*SESSION_COLUMNS).alias("record")
    )
    final_record = when(lead("run_start").over(sync_window).isNull(), col("record"))
    merge_actions = run.save(
        "applied",
        packed.select("run_start", action.alias("action"), final_record.alias("final")),
    )
    if target.counts_of("replay_syncs", run) is None:
        rebuilt = merge_actions.filter("final IS NOT NULL").select("final.*")
        target.replace(rebuilt).publish("replay_syncs", run)

    counts = merge_actions.groupBy("run_start").agg(
        *(
            count_if(col("action") == name).alias(f"n_{name}")
            for name in ("inserted", "updated", "unchanged", "null_key")
        )
    )
    # Only two rows per day remain, so an unpartitioned window is safe.
    total_rows = F.sum(col("n_inserted") + col("n_null_key")).over(
        Window.orderBy("run_start")
    )
    return counts.withColumn("table_rows", total_rows)


def version_history(replies: DataFrame, run: Run) -> DataFrame:
    """Build the SCD Type 2 history: every version of each session with its validity interval.

    A new version starts when a record differs from the session's record in the previous reply.
    Changes are detected on row hashes, so the wide records are shuffled only for the final join.
    """
    records = session_records(
        get_validated_replies(replies, SESSION_REPORT), *REPLY_ORDER
    )
    records = run.save("records", filter_non_null_keys(records, SESSION_KEY))
    row_hash = row_digest(SESSION_COLUMNS).alias("digest")
    hashed = records.select(*SESSION_KEY, *RECORD_ORDER, row_hash)
    deduplicated = latest_per_key(hashed, [*SESSION_KEY, "payload_id"], ["item_index"])

    timeline = Timeline(SESSION_KEY, REPLY_ORDER, fetch_time_bucket())
    runs = timeline.collapse_runs(
        deduplicated, lambda prev, curr: prev["digest"] == curr["digest"]
    )
    version_starts = runs.selectExpr(
        *SESSION_KEY, "first.*", "next.fetched_at AS valid_to"
    )
    version_starts = run.save("openings", version_starts.drop("digest"))
    versions = timeline.with_row_number(version_starts, "version_no").selectExpr(
        "payload_id",
        "item_index",
        "int(version_no)",
        "fetched_at AS valid_from",
        "valid_to",
    )
    history = records.join(versions, ["payload_id", "item_index"])
    return history.select(*SESSION_COLUMNS, "version_no", "valid_from", "valid_to")


def sync_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ingested syncs in order into an empty sessions table and return merge metrics."""
    run = Run.fresh(spark, "replay")
    target = sessions_table(spark, run.path("sessions"))
    return replay_syncs(REPLIES.read(spark, data_dir), target, run)


def session_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table, with ``version_no``, ``valid_from`` and ``valid_to``."""
    run = Run.fresh(spark, "history")
    return run.save("history", version_history(REPLIES.read(spark, data_dir), run))
