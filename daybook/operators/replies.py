"""Filter and deduplicate landed replies. Each day is fetched repeatedly and its content changes."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright, struct, when

from daybook.functions.local_time import floor_minutes
from daybook.layouts import REPLY_ORDER, REPORTS, REQUEST_KEY, SESSION_KEY, Report
from daybook.operators.keyed import latest_per_key, filter_non_null_keys
from daybook.operators.validation import request_failed, validate
from daybook.windows import DateWindow

# Sort order of a session's records: by reply, then by position within the reply.
RECORD_ORDER = [*REPLY_ORDER, "item_index"]


def fetch_time_bucket() -> Column:
    """Return a per-minute bucket key for a timeline of replies, since fetches come in bursts.

    A scheduled fetch gives all its replies the same whole-minute timestamp, so those are also
    bucketed by ID range.
    """
    minute = floor_minutes(col("fetched_at"), 1)
    is_past_minute = col("fetched_at") > minute
    id_bucket = when(is_past_minute, 0).otherwise(shiftright("payload_id", 14))
    return struct(
        minute.alias("minute"), is_past_minute.alias("is_later"), id_bucket.alias("ids")
    )


def filter_replies(
    replies: DataFrame, report: Report, window: DateWindow | None = None
) -> DataFrame:
    """Filter replies to one report and, optionally, a date window."""
    report_replies = replies.filter(col("report_id") == report.report_id)
    return (
        report_replies.filter(window.covers("query_date")) if window else report_replies
    )


def union_over_reports(
    transform: Callable[[DataFrame, Report], DataFrame], replies: DataFrame
) -> DataFrame:
    """Apply ``transform(replies, report)`` for each report and union the results."""
    return reduce(DataFrame.union, (transform(replies, report) for report in REPORTS))


def latest_per_request(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each user, report and day."""
    return latest_per_key(replies, REQUEST_KEY, REPLY_ORDER)


def get_validated_replies(
    replies: DataFrame, report: Report, window: DateWindow | None = None
) -> DataFrame:
    """Validate and return all replies for a report."""
    return validate(
        _repartition_for_parsing(filter_replies(replies, report, window)), report
    )


def get_latest_replies(
    replies: DataFrame, report: Report, window: DateWindow
) -> DataFrame:
    """Validate and return the latest reply per user and day. Older replies are never parsed."""
    return validate(latest_per_request(filter_replies(replies, report, window)), report)


def get_latest_replies_with_status(
    replies: DataFrame,
    report: Report,
    statuses: Sequence[str] = ("loaded",),
    window: DateWindow | None = None,
) -> DataFrame:
    """Return the latest reply per user and day among those with a status in ``statuses``."""
    candidates = deduplicate_bodies(filter_replies(replies, report, window))
    return latest_per_request(
        validate(candidates, report).filter(col("status").isin(*statuses))
    )


def deduplicate_bodies(replies: DataFrame) -> DataFrame:
    """Drop failed requests and keep the latest reply for each request key and body.

    Most refetches return an unchanged body, and shuffling a body costs far less than parsing it.
    """
    return latest_per_key(
        replies.filter(~request_failed()), [*REQUEST_KEY, "body"], REPLY_ORDER
    )


def latest_per_session(records: DataFrame) -> DataFrame:
    """Return the latest record for each session, dropping records with a null session key."""
    return latest_per_key(
        filter_non_null_keys(records, SESSION_KEY), SESSION_KEY, RECORD_ORDER
    )


def _repartition_for_parsing(replies: DataFrame) -> DataFrame:
    """Ensure at least one partition per core.

    JSON compresses so well that a few input splits can hold a lot of data to parse.
    """
    parallelism = replies.sparkSession.sparkContext.defaultParallelism
    if replies.rdd.getNumPartitions() >= parallelism:
        return replies
    return replies.repartition(parallelism, "payload_id")
