"""Orchestrate several load jobs as one restartable run with a shared as-of date."""

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from daybook.plans.event_refresh import events_copy, refresh_events
from daybook.plans.outcome import JobCrashedError, Outcome
from daybook.plans.session_loads import sync_sessions
from daybook.plans.session_merges import sessions_copy
from daybook.sources.parquet import REPLIES, USERS
from daybook.sources.stored import StoredTable, staging_table
from daybook.sources.workspace import Run
from daybook.windows import DEFAULT_AS_OF, MONTHLY_LOAD, ROLLING_LOAD, SESSIONS_LOAD

log = logging.getLogger(__name__)

JOBS = {
    "sessions_sync": SESSIONS_LOAD,
    "events_rolling_refresh": ROLLING_LOAD,
    "events_month_refresh": MONTHLY_LOAD,
}

_LOG_ENTRY = (
    "struct<job: string, window_start: date, window_end: date, rows_loaded: bigint, "
    "rows_affected: bigint, n_failed_days: bigint, outcome: string, error: string>"
)


def run_loads(
    replies: DataFrame,
    targets: Mapping[str, StoredTable],
    staging: StoredTable,
    as_of: date,
    run: Run,
    users: DataFrame | None = None,
    refresh: Callable[..., Outcome] = refresh_events,
) -> DataFrame:
    """Run the ``JOBS`` listed in ``targets``, then write and return the run log.

    Jobs on different tables run concurrently; jobs on the same table run sequentially in the order
    given. A failed or crashed job doesn't stop the others. A crash is logged with null counts and
    re-raised after the run log is written. A restart reruns only incomplete steps.
    """

    def run_job(job: str) -> Outcome | Exception:
        load, target = JOBS[job], targets[job]
        if load is SESSIONS_LOAD:
            job_fn = partial(sync_sessions, replies, staging, target)
        else:
            job_fn = partial(refresh, replies, target, load)
        try:
            return job_fn(as_of, run.part(job), users)
        except Exception as error:
            log.exception("%s crashed", job)
            return error

    def run_jobs_for_table(path: str) -> dict[str, Outcome | Exception]:
        return {
            job: run_job(job) for job, target in targets.items() if target.path == path
        }

    paths = {target.path for target in targets.values()}
    with ThreadPoolExecutor(len(paths)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(run.spark)(run_jobs_for_table), path)
            for path in paths
        ]
    outcomes = ChainMap(*(future.result() for future in futures))
    entries = [_log_entry(job, as_of, outcomes[job]) for job in targets]
    rows = run.spark.range(1, numPartitions=1).select(inline(array(*entries)))
    run_log = StoredTable(run.spark, run.path("run_log"), rows.schema)
    run_log.replace(rows).publish("run_loads", run)
    for job in targets:
        if isinstance(outcomes[job], Exception):
            raise JobCrashedError(f"{job} crashed: {outcomes[job]}") from outcomes[job]
    return run_log.read()


def _log_entry(job: str, as_of: date, outcome: Outcome | Exception) -> Column:
    window = JOBS[job].window(as_of)
    if isinstance(outcome, Exception):
        result = (None, None, None, "crashed", f"{type(outcome).__name__}: {outcome}")
    else:
        counts = (outcome.rows_loaded, outcome.rows_affected, outcome.n_failed_days)
        result = (*counts, outcome.verdict, outcome.error)
    values = (job, window.first, window.last, *result)
    return struct(*map(lit, values)).cast(_LOG_ENTRY)


def create_run_targets(run: Run, data_dir: str) -> dict[str, StoredTable]:
    """Create a run-scoped target table for each job, initialized from the data directory."""
    return {
        job: (sessions_copy if load is SESSIONS_LOAD else events_copy)(
            run.part(job), data_dir
        )
        for job, load in JOBS.items()
    }


def scheduled_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run all three loads, each on its own copy of its target, and return their outcomes."""
    run = Run.fresh(spark, "scheduled-run")
    replies = REPLIES.read(spark, data_dir)
    users = USERS.read(spark, data_dir)
    staging = staging_table(spark, run.path("staging"))
    return run_loads(
        replies, create_run_targets(run, data_dir), staging, as_of, run, users
    ).drop("error")
