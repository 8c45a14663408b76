"""Reconcile the target tables against each day's latest source data and against each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from daybook.functions.text import clean_label, row_digest
from daybook.layouts import (
    EVENT_BATCH,
    EVENT_COLUMNS,
    EVENT_REPORT,
    REPLY_ORDER,
    REQUEST_KEY,
    SESSION_COLUMNS,
    SESSION_KEY,
    SESSION_REPORT,
)
from daybook.operators.keyed import lookup_join, filter_non_null_keys, semi_join
from daybook.operators.ledger import USER_DAY
from daybook.operators.replies import (
    get_validated_replies,
    get_latest_replies_with_status,
    latest_per_request,
)
from daybook.operators.validation import USABLE_STATUSES, event_rows, session_records
from daybook.sources.parquet import EVENTS, REPLIES, SESSIONS
from daybook.sources.workspace import materialize


def reconcile_sessions(replies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the records in each day's latest loaded reply by match status in the sessions table."""
    digest = row_digest(SESSION_COLUMNS).alias("digest")
    records = session_records(
        get_latest_replies_with_status(replies, SESSION_REPORT), *USER_DAY
    )
    stored_keys = sessions.select(*SESSION_KEY, lit(True).alias("has_key")).distinct()
    stored_digests = sessions.select(digest, lit(True).alias("has_row")).distinct()
    joined = lookup_join(
        records.select(*USER_DAY, *SESSION_KEY, digest), stored_keys, SESSION_KEY
    )
    match_status = expr(
        """CASE WHEN protocolo IS NULL OR fila IS NULL THEN 'null_key'
                WHEN has_row THEN 'equal' WHEN has_key THEN 'stale' ELSE 'missing' END"""
    )
    classified = lookup_join(joined, stored_digests, ["digest"]).withColumn(
        "verdict", match_status
    )
    return classified.groupBy(USER_DAY).agg(
        count("*").alias("n_records"),
        *(
            count_if(col("verdict") == status).alias(f"n_{status}")
            for status in ("null_key", "missing", "equal", "stale")
        ),
    )


def reconcile_events(replies: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each day's latest usable reply with its stored batch, including duplicate counts."""
    latest = get_latest_replies_with_status(replies, EVENT_REPORT, USABLE_STATUSES)
    latest = materialize(latest.select(*USER_DAY, "reason", "content"), "newest-events")
    batches = latest.select("user_id", col("query_date").alias("data_consulta"))
    source = event_rows(latest).withColumn("is_stored", lit(False))
    stored = semi_join(events, batches, EVENT_BATCH).withColumn("is_stored", lit(True))
    row_counts = (
        source.unionByName(stored)
        # Placeholder rows, counted on neither side, keep days with no events in the output.
        .unionByName(batches, allowMissingColumns=True)
        .groupBy(EVENT_COLUMNS)
        .agg(
            expr("count_if(NOT is_stored) AS sent"), expr("count_if(is_stored) AS held")
        )
    )
    return row_counts.groupBy("user_id", col("data_consulta").alias("query_date")).agg(
        expr("sum(sent) AS n_source"),
        expr("sum(held) AS n_stored"),
        expr("sum(greatest(sent - held, 0)) AS n_missing"),
        expr("sum(greatest(held - sent, 0)) AS n_surplus"),
    )


def vanished_sessions(replies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find sessions present in an earlier loaded reply but not in any day's latest loaded reply."""
    reply_key = [*REQUEST_KEY, *REPLY_ORDER]
    records = session_records(
        get_validated_replies(replies, SESSION_REPORT), *reply_key
    )
    occurrences = materialize(
        records.select(*reply_key, *SESSION_KEY).distinct(), "session-sightings"
    )
    latest = latest_per_request(occurrences).select(
        "payload_id", lit(True).alias("is_current")
    )
    joined = lookup_join(
        filter_non_null_keys(occurrences, SESSION_KEY), latest, ["payload_id"]
    )
    session_stats = joined.groupBy(SESSION_KEY).agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        count("*").alias("n_replies"),
        count("is_current").alias("n_current"),
    )
    deleted_upstream = session_stats.filter("n_current = 0").drop("n_current")
    stored_counts = sessions.groupBy(SESSION_KEY).agg(count("*").alias("n_stored"))
    return deleted_upstream.join(stored_counts, SESSION_KEY, "left").fillna(
        {"n_stored": 0}
    )


def unmatched_pickups(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Find sessions whose agent pickup is recorded in only one of the two tables.

    The tables are loaded separately, so this detects missing days even if no reply was retained.
    ``finding`` is ``session_missing``, ``event_missing``, or ``session_stale`` for a stored session
    with no pickup recorded. ``check_date`` is the date to refetch.
    """
    pickups = events.filter(clean_label("evento") == "atendimento").select(
        *SESSION_KEY, "data_consulta"
    )
    session_rows = sessions.selectExpr(
        *SESSION_KEY,
        "true AS is_session",
        "date(inicio_do_atendimento_humano) AS handled_on",
    )
    combined = filter_non_null_keys(
        session_rows.unionByName(pickups, allowMissingColumns=True), SESSION_KEY
    )
    key_stats = combined.groupBy(SESSION_KEY).agg(
        coalesce(F.min("handled_on"), F.min("data_consulta")).alias("check_date"),
        count("is_session").alias("n_sessions"),
        count("handled_on").alias("n_handled"),
        count_if(isnull("is_session")).alias("n_pickups"),
    )
    finding = (
        when(col("n_sessions") == 0, "session_missing")
        .when(col("n_pickups") == 0, "event_missing")
        .otherwise("session_stale")
    )
    unmatched = key_stats.filter("(n_pickups = 0) <> (n_handled = 0)")
    return unmatched.select(
        *SESSION_KEY, finding.alias("finding"), *key_stats.columns[2:]
    )


def sessions_events_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pickups recorded in the sessions table but not the events table, or vice versa."""
    return unmatched_pickups(
        SESSIONS.read(spark, data_dir), EVENTS.read(spark, data_dir)
    )


def sessions_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, matching and stale sessions in the target table per user and day."""
    return reconcile_sessions(
        REPLIES.read(spark, data_dir), SESSIONS.read(spark, data_dir)
    )


def events_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and extra events in the target table per user and day."""
    return reconcile_events(REPLIES.read(spark, data_dir), EVENTS.read(spark, data_dir))


def sessions_vanished_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions that were deleted upstream. Upserts don't propagate these deletes."""
    return vanished_sessions(
        REPLIES.read(spark, data_dir), SESSIONS.read(spark, data_dir)
    )
