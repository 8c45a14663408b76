"""Validation status and contents of every ingested reply, including superseded fetches."""

from pyspark.sql import DataFrame, SparkSession

from daybook.layouts import EVENT_COLUMNS, EVENT_REPORT, SESSION_REPORT, Report
from daybook.operators.ledger import prepare_for_write, rejected_replies
from daybook.operators.replies import get_validated_replies
from daybook.operators.validation import flatten
from daybook.sources.parquet import REPLIES
from daybook.sources.workspace import Run

_LEDGER_COLUMNS = [
    "payload_id",
    "user_id",
    "query_date",
    "status",
    "strict_status",
    "n_rows",
]


def write_reply_ledger(replies: DataFrame, report: Report, run: Run) -> DataFrame:
    """Write a report's reply statuses to ``ledger`` and its rejected replies to ``quarantine``."""
    validated = run.save(
        "checked",
        prepare_for_write(get_validated_replies(replies, report)).drop("content"),
    )
    run.save("quarantine", rejected_replies(validated))
    return run.save("ledger", validated.select(*_LEDGER_COLUMNS, "reason"))


def session_reply_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sessions reply as loaded, empty, missing a required field or failed."""
    run = Run.fresh(spark, "session-ledger")
    ledger = write_reply_ledger(REPLIES.read(spark, data_dir), SESSION_REPORT, run)
    return ledger.drop("strict_status", "reason")


def event_reply_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each person-events reply under lenient and strict validation."""
    run = Run.fresh(spark, "event-ledger")
    return write_reply_ledger(REPLIES.read(spark, data_dir), EVENT_REPORT, run).drop(
        "reason"
    )


def event_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all loaded replies into typed events with a payload ID and per-person event index."""
    validated = get_validated_replies(REPLIES.read(spark, data_dir), EVENT_REPORT)
    events = flatten(validated, EVENT_REPORT, "payload_id", "user_id", "query_date")
    renamed = events.withColumnsRenamed(
        {"item_index": "event_index", "query_date": "data_consulta"}
    )
    return renamed.select("payload_id", "event_index", *EVENT_COLUMNS)
