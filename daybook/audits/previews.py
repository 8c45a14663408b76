"""Dry runs that preview each load step on the current data without modifying any table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    lit,
    map_keys,
    size,
    to_date,
    transform,
    zeroifnull,
)

from daybook.functions.sessions import STARTED_AT, session_date
from daybook.functions.text import clean_label
from daybook.layouts import SESSION_KEY, SESSION_REPORT
from daybook.operators.ledger import USER_DAY, build_daily_status, is_failed_day
from daybook.operators.merge import Upsert
from daybook.operators.open_fields import (
    EVENT_FIELDS,
    OPEN_EVENT_REPORT,
    positional_mismatch_reason,
    with_columns_seen,
)
from daybook.operators.replies import (
    get_validated_replies,
    union_over_reports,
    get_latest_replies,
)
from daybook.operators.validation import raw_items, session_records
from daybook.sources.parquet import EVENTS, REPLIES, SESSIONS, STAGING, USERS
from daybook.windows import DEFAULT_AS_OF, ROLLING_LOAD, Load


def verdict_counts(replies: DataFrame) -> DataFrame:
    """Count replies by report, fetch date, validation status and reason."""
    columns = ["report_id", "fetched_at", "status", "reason", "user_id", "n_rows"]
    validated = union_over_reports(
        lambda df, report: get_validated_replies(df, report).select(columns), replies
    )
    fetch_date = to_date("fetched_at").alias("fetch_date")
    return validated.groupBy("report_id", fetch_date, "status", "reason").agg(
        count("*").alias("n_replies"),
        count_distinct("user_id").alias("n_users"),
        F.sum("n_rows").alias("n_rows"),
    )


def missing_fields(replies: DataFrame) -> DataFrame:
    """List required fields missing from invalid sessions replies, with rejected record counts.

    ``sent_as`` is a field in the reply whose name differs only in case or surrounding spaces.
    """
    invalid = get_validated_replies(replies, SESSION_REPORT).filter(
        "status = 'invalid'"
    )
    observed_fields = invalid.withColumn("records", raw_items(SESSION_REPORT)).select(
        "payload_id",
        *USER_DAY,
        size("records").cast("bigint").alias("n_records"),
        array_distinct(flatten(transform("records", map_keys))).alias("names"),
    )
    missing_name = explode(array_except(lit(SESSION_REPORT.field_names), "names"))
    matching_names = F.filter(
        "names", lambda name: clean_label(name) == clean_label("field_name")
    )
    missing = observed_fields.withColumn("field_name", missing_name)
    return missing.withColumn("sent_as", array_min(matching_names)).drop("names")


def event_layouts(replies: DataFrame) -> DataFrame:
    """Summarize events replies by column order, counting those a positional insert would reject.

    Replies that are neither ``as_declared`` nor rejected write values to the wrong columns.
    """
    inferred = with_columns_seen(get_validated_replies(replies, OPEN_EVENT_REPORT))
    layouts = inferred.groupBy("columns").agg(
        (col("columns") == lit(EVENT_FIELDS)).alias("as_declared"),
        count("*").alias("n_replies"),
        count(positional_mismatch_reason()).alias("n_rejected"),
        F.min("query_date").alias("first_day"),
        F.max("query_date").alias("last_day"),
    )
    return layouts.withColumn("columns", array_join("columns", ", "))


def merge_effects(sessions: DataFrame, staged: DataFrame) -> DataFrame:
    """Count sessions per start date by the action a merge would take on them."""
    actions = ("insert", "update", "conflict", "unchanged", "retain")
    counts = [
        count_if(col("action") == action).alias(f"n_{action}") for action in actions
    ]
    merged = Upsert(SESSION_KEY).locate(sessions, staged, STARTED_AT).apply(sessions)
    return merged.groupBy(session_date()).agg(*counts)


def days_set_aside(
    replies: DataFrame,
    users: DataFrame,
    events: DataFrame,
    as_of: date,
    load: Load = ROLLING_LOAD,
) -> DataFrame:
    """List the user-days an events load can't reload, with the number of events it would delete."""
    window = load.window(as_of)
    latest_replies = get_latest_replies(replies, load.report, window)
    failed_days = build_daily_status(
        latest_replies, users, window, load.status_column
    ).filter(is_failed_day())
    events_to_delete = events.filter(window.covers("data_hora"))
    delete_counts = events_to_delete.groupBy(
        "user_id", col("data_consulta").alias("query_date")
    ).count()
    return failed_days.join(delete_counts, USER_DAY, "left").select(
        *USER_DAY,
        "payload_id",
        "status",
        "reason",
        zeroifnull("count").alias("n_events_lost"),
    )


def reply_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily validation results, e.g. failed requests, bad JSON, no data or schema errors."""
    return verdict_counts(REPLIES.read(spark, data_dir))


def required_columns_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing required fields that block whole days of sessions, and their likely renames."""
    return missing_fields(REPLIES.read(spark, data_dir))


def infer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column orders of events replies and flag those that break a positional insert."""
    return event_layouts(REPLIES.read(spark, data_dir))


def records_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten loaded sessions replies into typed rows with reply metadata and record position."""
    validated = get_validated_replies(REPLIES.read(spark, data_dir), SESSION_REPORT)
    return session_records(validated, "payload_id", *USER_DAY, "fetched_at")


def affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-day effect of merging the staging table into the sessions table."""
    return merge_effects(SESSIONS.read(spark, data_dir), STAGING.read(spark, data_dir))


def quarantine_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the days the rolling events load would quarantine and count the events it would lose."""
    replies, users, events = (
        table.read(spark, data_dir) for table in (REPLIES, USERS, EVENTS)
    )
    return days_set_aside(replies, users, events, as_of)
