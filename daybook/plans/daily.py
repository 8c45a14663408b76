"""Jobs that fetch replies from the service and load them: the daily run and failed-day retry."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from daybook.functions.text import row_digest
from daybook.layouts import SESSION_COLUMNS
from daybook.operators.keyed import latest_per_key, lookup_join
from daybook.operators.ledger import USER_DAY, is_failed_day
from daybook.operators.validation import event_rows, session_records
from daybook.plans.event_refresh import refresh_events
from daybook.plans.fetch import land_replies, plan_requests
from daybook.plans.outcome import CheckedWindow, Outcome, check_window
from daybook.plans.scheduled import JOBS, run_loads
from daybook.sources.landing import read_landing, reserve_ids
from daybook.sources.service import ReportService
from daybook.sources.stored import StoredTable
from daybook.sources.workspace import Run
from daybook.windows import ROLLING_LOAD, SESSIONS_LOAD, DateWindow, Load


@dataclass(frozen=True)
class Fetcher:
    """Fetches replies from a service into a landing folder.

    ``fetched_at`` is the replies' local timestamp and must not be earlier than the last fetch.
    """

    service: ReportService
    landing: str
    fetched_at: datetime

    def answers(self, requests: DataFrame, run: Run) -> DataFrame:
        """Fetch this run's replies. A new run sends all requests; a restart only pending ones."""
        run.pin(f"the fetch of {self.fetched_at}")
        checkpoint = run.remember(
            "first_id", lambda: {"id": reserve_ids(run.spark, self.landing, 0)}
        )
        return land_replies(
            requests, self.service, self.landing, self.fetched_at, checkpoint["id"]
        )


def fetch_and_load(
    users: DataFrame,
    fetcher: Fetcher,
    targets: Mapping[str, StoredTable],
    staging: StoredTable,
    as_of: date,
    run: Run,
    refresh: Callable[..., Outcome] = refresh_events,
) -> tuple[DataFrame, DataFrame]:
    """Fetch the date window of each job in ``targets`` and load only those replies.

    Returns the run log from ``run_loads`` and the run's ``ledger``. For each job, user and day, the
    ledger has the reply's ``http_status``, ``status`` and ``n_rows``, and the target row count
    ``n_stored``.
    """
    run.pin(f"the fetch and load of {', '.join(sorted(targets))} as of {as_of}")
    requests = plan_requests(users, [as_of], [JOBS[job] for job in targets])
    replies = fetcher.answers(requests, run.part("fetch"))
    run_log = run_loads(replies, targets, staging, as_of, run, users, refresh)

    def build_job_ledger(job: str) -> DataFrame:
        checked = CheckedWindow.kept_by(run.part(job), JOBS[job].window(as_of))
        if JOBS[job] is SESSIONS_LOAD:
            stored_counts = _count_stored_sessions(targets[job], checked.replies)
        else:
            stored_counts = _count_stored_events(targets[job], checked.window)
        user_days = checked.ledger.join(
            checked.replies["payload_id", "http_status"], "payload_id", "left"
        )
        job_ledger = user_days.select(
            lit(job).alias("job"), *USER_DAY, "http_status", "status", "n_rows"
        )
        return _with_stored_count(job_ledger, stored_counts)

    return run_log, run.save(
        "ledger", reduce(DataFrame.union, map(build_job_ledger, targets))
    )


def retry_failed_days(
    users: DataFrame,
    fetcher: Fetcher,
    target: StoredTable,
    as_of: date,
    run: Run,
    max_retries: int = 2,
    load: Load = ROLLING_LOAD,
    wait: Callable[[int], None] = lambda retry: None,
) -> tuple[Outcome, DataFrame]:
    """Refetch the days that ``refresh_events`` failed to reload, and append those that now load.

    A day is retried if its latest landed reply failed or is missing, until a reply succeeds or
    ``max_retries`` is reached. ``wait(n)`` is called before retry n. Nothing is deleted, so don't
    use this on a table that still has rows for the failed days.

    Returns the outcome and the run's ``ledger``. For each user and day, the ledger has
    ``n_retries``, the final ``status`` and ``n_rows``, and the target row count ``n_stored``.
    """
    job = "failed_days_retry"
    landed = read_landing(run.spark, fetcher.landing)
    checked = check_window(landed, load, as_of, run.part("before"), users)
    attempt_ledgers = [checked.ledger.filter("expected")]
    attempt_replies = [checked.replies.limit(0)]
    for retry in range(1, max_retries + 1):
        failed_days = attempt_ledgers[-1].filter(is_failed_day()).select(USER_DAY)
        if failed_days.isEmpty():
            break
        wait(retry)
        retry_run = run.part(f"retry_{retry}")
        requests = failed_days.withColumn("report_id", lit(load.report.report_id))
        replies = fetcher.answers(requests, retry_run.part("fetch"))
        checked = check_window(replies, load, as_of, retry_run, users)
        attempt_ledgers.append(checked.ledger.join(failed_days, USER_DAY, "left_semi"))
        attempt_replies.append(checked.replies)

    numbered_ledgers = (
        df.withColumn("n_retries", lit(n)) for n, df in enumerate(attempt_ledgers)
    )
    last_attempts = latest_per_key(
        reduce(DataFrame.unionByName, numbered_ledgers), USER_DAY, ["n_retries"]
    )
    retried_replies = reduce(DataFrame.unionByName, attempt_replies)
    if target.counts_of(job, run) is None:
        target.append(event_rows(retried_replies)).publish(job, run)

    user_days = last_attempts.select(
        *USER_DAY, "n_retries", "status", "n_rows"
    ).replace("missing", "failed")
    ledger = run.save(
        "ledger",
        _with_stored_count(user_days, _count_stored_events(target, checked.window)),
    )
    append_ledger = last_attempts.withColumn(
        "n_rows", expr("IF(n_retries > 0, n_rows, 0)")
    )
    outcome = CheckedWindow(checked.window, retried_replies, append_ledger).outcome(
        job, rows_affected=0
    )
    return replace(outcome, error=outcome.describe_failed_days()).report(run), ledger


def _count_stored_events(target: StoredTable, window: DateWindow) -> DataFrame:
    window_events = target.read().filter(window.covers("data_consulta"))
    return window_events.groupBy(
        "user_id", col("data_consulta").alias("query_date")
    ).count()


def _count_stored_sessions(target: StoredTable, validated: DataFrame) -> DataFrame:
    """For each reply, count the stored sessions that exactly match one of its records."""
    digest = row_digest(SESSION_COLUMNS).alias("digest")
    records = session_records(validated, *USER_DAY)
    stored_counts = target.read(days=target.days_of(records)).groupBy(digest).count()
    matched = lookup_join(
        records.select(*USER_DAY, digest).distinct(), stored_counts, ["digest"], "inner"
    )
    return matched.groupBy(USER_DAY).agg(F.sum("count").alias("count"))


def _with_stored_count(user_days: DataFrame, stored_counts: DataFrame) -> DataFrame:
    joined = user_days.join(stored_counts, USER_DAY, "left")
    return joined.select(*user_days.columns, zeroifnull("count").alias("n_stored"))
