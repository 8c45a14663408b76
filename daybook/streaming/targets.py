"""Streaming jobs that update the sessions and events tables from ingested replies.

Each job uses its own state table to track which reply last wrote each session or day, so that
late-arriving older replies are ignored. The state table is committed after the target: if the job
fails between the two commits, the retried batch selects the same rows and finds the target
already updated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    regexp_extract,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.sessions import STARTED_AT
from daybook.layouts import (
    EVENT_REPORT,
    REPLY_ORDER,
    SESSION_COLUMNS,
    SESSION_KEY,
    SESSION_REPORT,
)
from daybook.operators.keyed import (
    latest_per_key,
    lookup_join,
    filter_non_null_keys,
    semi_join,
    filter_null_keys,
    anti_join,
)
from daybook.operators.ledger import USER_DAY, prepare_for_write, rejected_replies
from daybook.operators.replies import (
    RECORD_ORDER,
    deduplicate_bodies,
    get_validated_replies,
    filter_replies,
)
from daybook.operators.validation import (
    USABLE_STATUSES,
    request_failed,
    session_records,
    validate,
)
from daybook.plans.event_refresh import stage_event_batches, events_copy
from daybook.plans.session_merges import merge_sessions, sessions_copy
from daybook.sources.parquet import REPLIES, read_parquet
from daybook.sources.stored import Days, StoredTable
from daybook.sources.workspace import Run
from daybook.streaming.batches import start_stream
from daybook.windows import DateWindow


def upsert_sessions(
    replies: DataFrame, target: StoredTable, run: Run, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each session. Records with a null key are always inserted.

    The state table tracks each session's partition, so only a batch containing a previously unseen
    key scans the keys of the entire target.
    """

    def process_batch(batch_df: DataFrame, batch: Run) -> None:
        validated_df = batch.save(
            "checked",
            prepare_for_write(get_validated_replies(batch_df, SESSION_REPORT)),
        )
        batch.save("quarantine", rejected_replies(validated_df))
        records_df = session_records(validated_df, *REPLY_ORDER)
        keyed_df = filter_non_null_keys(records_df, SESSION_KEY)
        state = _Applied(run, batch, keyed_df, SESSION_KEY, RECORD_ORDER, STARTED_AT)
        updates_df = batch.save("winners", state.newer())
        staged_df = updates_df.unionByName(filter_null_keys(records_df, SESSION_KEY))
        all_keys_known = anti_join(updates_df, state.known, SESSION_KEY).isEmpty()
        partition_dates = target.days_of(state.known) if all_keys_known else None
        merge_sessions(
            staged_df.select(SESSION_COLUMNS), target, batch, known_days=partition_dates
        )
        state.record(updates_df, batch)

    return start_stream(
        filter_replies(replies, SESSION_REPORT), process_batch, run, every
    )


def replace_event_days(
    replies: DataFrame, target: StoredTable, run: Run, every: str | None = None
) -> StreamingQuery:
    """Overwrite the events for each user and day with those of the latest loaded or empty reply."""
    date_cache = _RequestDateCache(target)

    def process_batch(batch_df: DataFrame, batch: Run) -> None:
        usable_df = _get_latest_usable_replies(batch_df, batch)
        state = _Applied(
            run, batch, usable_df.select(*USER_DAY, *REPLY_ORDER), USER_DAY, REPLY_ORDER
        )
        updates_df = batch.save("winners", state.newer())
        request_dates = {
            day for (day,) in updates_df.select("query_date").distinct().collect()
        }
        if not request_dates:
            return
        if target.counts_of("replace_event_days", batch) is None:
            new_replies_df = usable_df.join(updates_df, "payload_id", "left_semi")
            window = DateWindow(min(request_dates), max(request_dates))
            staged_change = stage_event_batches(
                target,
                new_replies_df,
                updates_df,
                window,
                date_cache.stored_on(request_dates),
            )
            staged_change.publish("replace_event_days", batch)
        state.record(updates_df, batch)

    return start_stream(
        filter_replies(replies, EVENT_REPORT), process_batch, run, every
    )


def _get_latest_usable_replies(batch_df: DataFrame, batch: Run) -> DataFrame:
    """Return the latest loaded or empty reply per user and day; write failures to ``quarantine``.

    Duplicate bodies are validated once, and content is retained only for the latest replies.
    """
    is_usable = col("status").isin(USABLE_STATUSES)
    body_hash = xxhash64("body")
    validated_df = validate(deduplicate_bodies(batch_df), EVENT_REPORT).withColumn(
        "failed_body", when(~is_usable, body_hash)
    )
    latest_df = latest_per_key(
        prepare_for_write(validated_df), [*USER_DAY, "failed_body"], REPLY_ORDER
    )
    saved_df = batch.save("checked", latest_df)

    failed_df = saved_df.filter(~is_usable)
    errors_df = failed_df.select(*USER_DAY, "failed_body", "body", "status", "reason")
    successful_requests_df = (
        batch_df.filter(~request_failed())
        .withColumn("failed_body", body_hash)
        .drop("body")
    )
    invalid_bodies_df = rejected_replies(
        lookup_join(
            successful_requests_df, errors_df, [*USER_DAY, "failed_body"], "inner"
        )
    )
    failed_requests_df = batch_df.filter(request_failed()).selectExpr(
        "*", "'failed' AS status", "'request_failed' AS reason"
    )
    batch.save(
        "quarantine",
        invalid_bodies_df.unionByName(rejected_replies(failed_requests_df)),
    )
    return saved_df.filter(is_usable)


class _RequestDateCache:
    """Cache of the request dates in each directory of an events table.

    Directories are immutable, so the stream reads each one once instead of rescanning the table in
    every batch. Only (request date, event date) pairs are cached.
    """

    def __init__(self, table: StoredTable):
        self.table = table
        self._pairs: dict[str, set[tuple[date, date | None]]] = {}

    def stored_on(self, request_dates: set[date]) -> Days:
        """Return the event dates that contain rows for the given request dates."""
        if not self.table.n_changes():
            return None
        paths = {"/".join(path.split("/")[-2:]): path for path in self.table.folders()}
        uncached_paths = [
            path for name, path in paths.items() if name not in self._pairs
        ]
        pairs_by_dir = {name: self._pairs.get(name, set()) for name in paths}
        events_df = read_parquet(self.table.spark, self.table.schema, *uncached_paths)
        directory = regexp_extract(input_file_name(), "([^/]+/[^/]+)/[^/]+$", 1)
        date_pairs_df = events_df.select(
            directory, "data_consulta", to_date("data_hora")
        ).distinct()
        for name, *pair in date_pairs_df.collect():
            pairs_by_dir[name].add(tuple(pair))
        self._pairs = pairs_by_dir
        return {
            event_date
            for pairs in pairs_by_dir.values()
            for request_date, event_date in pairs
            if request_date in request_dates
        }


class _Applied:
    """Per-key high-water mark: the ``order`` values of the latest row applied to the target."""

    # Each batch appends a directory; compact them into one when this threshold is reached.
    MAX_FOLDERS = 32

    def __init__(
        self,
        run: Run,
        batch: Run,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *extra_columns: str,
    ):
        """Load the existing state for the batch's keys into ``known``."""
        self.rows, self.keys, self.order = df, keys, order
        state_schema = df.select(*keys, *order, *extra_columns).schema
        self.table = StoredTable(run.spark, run.path("applied"), state_schema)
        self.known = self.table.read()
        if self.table.n_changes():
            # For a small batch this is a broadcast join, which avoids shuffling the state table.
            self.known = batch.save("known", semi_join(self.known, df, keys))

    def newer(self) -> DataFrame:
        """Return the latest row per key, unless that row or a later one was already applied."""
        applied_df = self.known.withColumn("_applied", lit(True))
        combined_df = self.rows.unionByName(applied_df, allowMissingColumns=True)
        latest_df = latest_per_key(combined_df, self.keys, [*self.order, "_applied"])
        return latest_df.filter("_applied IS NULL").drop("_applied")

    def record(self, df: DataFrame, batch: Run) -> None:
        """Mark rows as applied. This operation is idempotent."""
        new_state_df = df.select(self.table.schema.names)
        if len(self.table.folders()) < self.MAX_FOLDERS:
            staged_change = self.table.append(new_state_df)
        else:
            staged_change = self.table.rewrite(
                lambda state_df: latest_per_key(
                    state_df.union(new_state_df), self.keys, self.order
                )
            )
        staged_change.publish("record", batch)


def stream_sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ingested replies into a copy of the sessions table and return the result."""
    run = Run.fresh(spark, "stream-sessions")
    target = sessions_copy(run, data_dir)
    upsert_sessions(REPLIES.stream(spark, data_dir), target, run).awaitTermination()
    return target.read()


def stream_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ingested replies into a copy of the events table and return the result."""
    run = Run.fresh(spark, "stream-events")
    target = events_copy(run, data_dir)
    replace_event_days(REPLIES.stream(spark, data_dir), target, run).awaitTermination()
    return target.read()
