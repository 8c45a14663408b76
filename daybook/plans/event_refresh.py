"""Refresh the person-events table. Events have no primary key, so days are deleted and reloaded.

The delete and load are committed atomically: an interruption never leaves a day deleted but not
reloaded, and a restart never appends a day twice.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, to_date

from daybook.layouts import EVENT_BATCH, EVENT_REPORT
from daybook.operators.conversion import find_invalid_batches, convert_columns
from daybook.operators.keyed import lookup_join, semi_join
from daybook.operators.replace import delete_window, replace_batches, replace_window
from daybook.operators.replies import filter_replies
from daybook.operators.validation import USABLE_STATUSES, event_rows
from daybook.plans.outcome import Outcome, check_window
from daybook.sources.parquet import EVENTS, INTAKE, REPLIES
from daybook.sources.stored import Days, StagedChange, StoredTable, events_table
from daybook.sources.workspace import Run
from daybook.windows import DEFAULT_AS_OF, MONTHLY_LOAD, ROLLING_LOAD, DateWindow, Load


def refresh_events(
    replies: DataFrame,
    target: StoredTable,
    load: Load,
    as_of: date,
    run: Run,
    users: DataFrame | None = None,
) -> Outcome:
    """Replace all events timestamped in the load's window with those from the latest replies.

    The whole window is cleared, including days with a bad or missing reply. Valid days are written
    first, then failed days are reported in the outcome. ``rows_affected`` counts the deleted rows.
    If ``users`` is omitted, replies are expected for every user with replies or events in the
    window, so losing a user's events is never reported as a success.
    """
    job = f"events_{load.name}_refresh"
    window = load.window(as_of)
    checked = check_window(
        replies, load, as_of, run, _get_expected_users(users, replies, target, window)
    )
    if (counts := target.counts_of(job, run)) is None:
        new_events = event_rows(checked.replies)
        staged = target.rewrite(
            lambda existing: replace_window(existing, new_events, window), window
        )
        counts = {"deleted": staged.replaced.filter(window.covers("data_hora")).count()}
        staged.publish(job, run, counts)
    outcome = checked.outcome(job, counts["deleted"])
    return replace(outcome, error=outcome.describe_failed_days()).report(run)


def refresh_events_safely(
    replies: DataFrame,
    target: StoredTable,
    load: Load,
    as_of: date,
    run: Run,
    users: DataFrame | None = None,
) -> Outcome:
    """Replace only the batches whose latest reply is loaded or empty.

    Unlike :func:`refresh_events`, failed days keep their existing rows, and events are deleted by
    query date, so those with out-of-window or null timestamps don't accumulate.
    """
    job = f"events_safe_{load.name}_refresh"
    window = load.window(as_of)
    checked = check_window(
        replies, load, as_of, run, _get_expected_users(users, replies, target, window)
    )
    if (counts := target.counts_of(job, run)) is None:
        usable_days = checked.ledger.filter(col("status").isin(USABLE_STATUSES))
        event_dates = target.days_of(
            target.read().filter(window.covers("data_consulta"))
        )
        staged = stage_event_batches(
            target, checked.replies, usable_days, window, event_dates
        )
        window_events = staged.replaced.filter(window.covers("data_consulta"))
        batches = usable_days.withColumnRenamed("query_date", "data_consulta")
        counts = {"deleted": semi_join(window_events, batches, EVENT_BATCH).count()}
        staged.publish(job, run, counts)
    outcome = checked.outcome(job, counts["deleted"])
    return replace(outcome, error=outcome.describe_failed_days()).report(run)


def _get_expected_users(
    users: DataFrame | None, replies: DataFrame, target: StoredTable, window: DateWindow
) -> DataFrame:
    """Return ``users`` if given, otherwise all users with replies or events in the window."""
    if users is not None:
        return users
    reply_users = filter_replies(replies, EVENT_REPORT, window).select("user_id")
    event_users = (
        target.read(days=window).filter(window.covers("data_hora")).select("user_id")
    )
    return reply_users.union(event_users).distinct()


def stage_event_batches(
    target: StoredTable,
    validated: DataFrame,
    user_days: DataFrame,
    window: DateWindow,
    event_dates: Days,
) -> StagedChange:
    """Stage a change that replaces the ``user_days`` batches with the replies' events.

    All batches must fall within the window. ``event_dates`` are the event dates of the existing
    rows whose query date is in the window.
    """
    batches = user_days.withColumnRenamed("query_date", "data_consulta")
    new_events = event_rows(validated)
    return target.rewrite(
        lambda existing: replace_batches(existing, new_events, batches, window),
        event_dates,
    )


def delete_events(target: StoredTable, window: DateWindow, run: Run) -> int:
    """Delete events timestamped in the window and return the count. Other days are untouched."""
    run.pin(f"the delete of {window}")
    if (counts := target.counts_of("delete_events", run)) is None:
        staged = target.rewrite(
            lambda existing: delete_window(existing, "data_hora", window), window
        )
        counts = {"deleted": staged.replaced.filter(window.covers("data_hora")).count()}
        staged.publish("delete_events", run, counts)
    run.report("events_window_delete", **counts)
    return counts["deleted"]


def load_intake(
    intake: DataFrame, target: StoredTable, window: DateWindow, run: Run
) -> dict[str, int]:
    """Convert flat, string-typed intake events and overwrite the window with them.

    If any value fails conversion, its entire batch is written to the run's ``quarantine`` and that
    batch's existing rows are kept. Returns ``deleted``, ``loaded`` and ``quarantined`` row counts.
    """
    run.pin(f"the intake of {window}")
    if (counts := target.counts_of("load_intake", run)) is None:
        invalid_batches = run.save(
            "bad_batches", find_invalid_batches(intake, EVENT_REPORT, EVENT_BATCH)
        )
        quarantined = run.save(
            "quarantine", lookup_join(intake, invalid_batches, EVENT_BATCH, "inner")
        )
        new_events = convert_columns(
            lookup_join(intake, invalid_batches, EVENT_BATCH, "left_anti"), EVENT_REPORT
        )
        staged = target.rewrite(
            lambda existing: replace_window(
                existing, new_events, window, invalid_batches
            ),
            window,
        )
        window_events = staged.replaced.filter(window.covers("data_hora"))
        n_quarantined = quarantined.count()
        counts = {
            "deleted": lookup_join(
                window_events, invalid_batches, EVENT_BATCH, "left_anti"
            ).count(),
            "loaded": intake.count() - n_quarantined,
            "quarantined": n_quarantined,
        }
        staged.publish("load_intake", run, counts)
    run.report("intake_window_replace", **counts)
    return counts


def events_copy(run: Run, data_dir: str) -> StoredTable:
    """Return a run-scoped events table initialised from the one in ``data_dir``."""
    return events_table(run.spark, run.path("events"), initial=EVENTS.path(data_dir))


def events_rolling_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Delete and reload the last seven days, and return the events table with ``origin``."""
    run = Run.fresh(spark, "rolling-refresh")
    target = events_copy(run, data_dir)
    refresh_events(REPLIES.read(spark, data_dir), target, ROLLING_LOAD, as_of, run)
    return target.read(tag="origin")


def events_month_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Delete and reload the calendar month, and return the events table with ``origin``."""
    run = Run.fresh(spark, "month-refresh")
    target = events_copy(run, data_dir)
    refresh_events(REPLIES.read(spark, data_dir), target, MONTHLY_LOAD, as_of, run)
    return target.read(tag="origin")


def events_safe_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Replace the last seven days' valid batches, and return the events table with ``origin``."""
    run = Run.fresh(spark, "safe-refresh")
    target = events_copy(run, data_dir)
    refresh_events_safely(
        REPLIES.read(spark, data_dir), target, ROLLING_LOAD, as_of, run
    )
    return target.read(tag="origin")


def intake_window_replace(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Replace the last seven days from the intake, and return the events table with ``origin``."""
    run = Run.fresh(spark, "load-intake")
    target = events_copy(run, data_dir)
    load_intake(INTAKE.read(spark, data_dir), target, ROLLING_LOAD.window(as_of), run)
    return target.read(tag="origin")


def events_window_delete(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return row counts per event date before and after deleting the last seven days."""
    run = Run.fresh(spark, "delete-events")
    target = events_table(spark, run.path("events"))
    target.replace(EVENTS.read(spark, data_dir)).publish("copy_events", run)
    before = target.read().withColumn("is_after", lit(False))
    delete_events(target, ROLLING_LOAD.window(as_of), run)
    snapshots = before.unionByName(target.read().withColumn("is_after", lit(True)))
    n_before = count_if(~col("is_after"))
    n_after = count_if("is_after")
    return snapshots.groupBy(to_date("data_hora").alias("event_date")).agg(
        n_before.alias("rows_before"),
        (n_before - n_after).alias("rows_deleted"),
        n_after.alias("rows_after"),
    )
