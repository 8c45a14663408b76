"""CLI commands. Each is a thin wrapper that passes its options to a library job."""

import inspect
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.audits.fetches import uncovered_ranges
from daybook.cli.options import INPUT_SCHEMAS, Options, UsageError
from daybook.cli.reports import REPORT_BUILDERS
from daybook.layouts import REPORTS, SESSION_KEY
from daybook.operators.merge import Upsert
from daybook.plans import (
    daily,
    event_refresh,
    maintenance,
    open_layouts,
    reply_ledgers,
    session_history,
    session_loads,
    session_merges,
    warehouse_loads,
    warehouse_transfer,
)
from daybook.plans.fetch import land_replies, plan_refetch, plan_requests
from daybook.plans.outcome import LoadFailedError
from daybook.plans.scheduled import JOBS, run_loads
from daybook.reports.queue_summary import update_summary_for_merge, summary_table
from daybook.sources.stored import staging_table
from daybook.sources.workspace import materialize
from daybook.streaming import boards, event_feed, targets
from daybook.windows import ROLLING_LOAD, SESSIONS_LOAD

Action = Callable[[Options], None]


class Command(NamedTuple):
    action: Action
    required: list[str]
    optional: list[str]


COMMANDS: list[Command] = []


def command(required: str, optional: str = "") -> Callable[[Action], Action]:
    """Register a function as a CLI command. Options are space-separated ``OPTIONS`` keys."""

    def register(action: Action) -> Action:
        COMMANDS.append(Command(action, required.split(), optional.split()))
        return action

    return register


@command("jobs as_of fetched_at users url replies", "timeout max_connections")
def fetch(given: Options) -> None:
    """Fetch each job's date window from the service and land the raw replies."""
    requests = plan_requests(
        given.users, [given.as_of], [JOBS[job] for job in given["jobs"]]
    )
    land_replies(requests, given.service(), given["replies"], given["fetched_at"])


@command("first last fetched_at users url replies", "timeout max_connections")
def refetch(given: Options) -> None:
    """Refetch the days in a date window that have no usable landed reply."""
    gaps = materialize(
        uncovered_ranges(given.read("replies"), given.users, given.window), "gaps"
    )
    land_replies(
        plan_refetch(gaps), given.service(), given["replies"], given["fetched_at"]
    )


@command(
    "jobs as_of replies run_dir",
    "users staging sessions events sessions_from events_from keep_failed_days",
)
def run(given: Options) -> None:
    """Run load jobs for one as-of date."""
    _raise_on_failed_jobs(
        run_loads(given.read("replies"), users=given.users, **_load_settings(given))
    )


@command(
    "jobs as_of fetched_at users url replies run_dir",
    "staging sessions events sessions_from events_from keep_failed_days timeout max_connections",
)
def fetch_and_run(given: Options) -> None:
    """Fetch each job's date window and load the target tables from only those replies."""
    run_log, _ = daily.fetch_and_load(
        given.users, given.fetcher(), **_load_settings(given)
    )
    _raise_on_failed_jobs(run_log)


@command(
    "as_of fetched_at users url replies events run_dir",
    "job retries pause timeout max_connections",
)
def retry_failed(given: Options) -> None:
    """Retry the days whose latest events reply failed, and append those that succeed."""
    load = JOBS.get(given.get("job"), ROLLING_LOAD)
    if load is SESSIONS_LOAD:
        raise UsageError(
            "only events jobs lose failed days; the next sync mends the sessions"
        )
    outcome, _ = daily.retry_failed_days(
        given.users,
        given.fetcher(),
        given.events_table(),
        given.as_of,
        given.run,
        given["retries"],
        load,
        wait=lambda _: time.sleep(given["pause"]),
    )
    outcome.raise_if_failed()


def _load_settings(given: Options) -> dict:
    keep_failed_days = given["keep_failed_days"]
    return {
        "targets": {
            job: (
                given.sessions_table()
                if JOBS[job] is SESSIONS_LOAD
                else given.events_table()
            )
            for job in given["jobs"]
        },
        "staging": staging_table(
            given.spark, given.get("staging") or given.run.path("staging")
        ),
        "as_of": given.as_of,
        "run": given.run,
        "refresh": (
            event_refresh.refresh_events_safely
            if keep_failed_days
            else event_refresh.refresh_events
        ),
    }


def _raise_on_failed_jobs(run_log: DataFrame) -> None:
    run_log.drop("error").show(truncate=False)
    if failures := run_log.filter("outcome = 'failed'").collect():
        raise LoadFailedError("; ".join(f"{row.job}: {row.error}" for row in failures))


@command(
    "job as_of replies users url table staging_table run_dir",
    "ignore_case max_connections",
)
def run_in_warehouse(given: Options) -> None:
    """Run one load job against target and staging tables in the warehouse."""
    load = JOBS[given["job"]]
    replies = given.read("replies")
    staging = given.warehouse_table("staging_table")
    target = given.warehouse_table()
    if load is SESSIONS_LOAD:
        outcome = warehouse_loads.sync_warehouse_sessions(
            replies,
            staging,
            target,
            given.as_of,
            given.run,
            given.users,
            given["ignore_case"],
        )
    else:
        outcome = warehouse_loads.refresh_warehouse_events(
            replies, staging, target, load, given.as_of, given.run, given.users
        )
    outcome.raise_if_failed()


@command("replies run_dir")
def check_replies(given: Options) -> None:
    """Write a ledger of all landed replies and quarantine the invalid ones."""
    for layout in REPORTS:
        report_run = given.run.part(f"report_{layout.report_id}")
        reply_ledgers.write_reply_ledger(given.read("replies"), layout, report_run)


@command("first last replies sessions run_dir", "sessions_from")
def backfill(given: Options) -> None:
    """Upsert sessions for any date range from the best available landed replies."""
    replies = given.read("replies")
    session_loads.backfill_sessions(
        replies, given.sessions_table(), given.window, given.run
    )


@command("replies sessions run_dir")
def rebuild_sessions(given: Options) -> None:
    """Rebuild the sessions table by replaying all landed syncs."""
    counts = session_history.replay_syncs(
        given.read("replies"), given.sessions_table(), given.run
    )
    given.run.save("syncs", counts)


@command("staged sessions run_dir", "sessions_from summary ignore_case null_keys_match")
def merge(given: Options) -> None:
    """Upsert staged sessions and quarantine conflicting rows."""
    staged = given.read("staged")
    target = given.sessions_table()
    upsert = Upsert(SESSION_KEY, given["ignore_case"], given["null_keys_match"])
    if path := given.get("summary"):
        update_summary_for_merge(
            summary_table(given.spark, path), target.read(), staged, upsert, given.run
        )
    counts = session_merges.merge_sessions(staged, target, given.run, upsert)
    given.run.report("merge_sessions", **counts)


@command("staged sessions run_dir", "sessions_from")
def repair_sessions(given: Options) -> None:
    """Merge staged sessions and deduplicate the table by key."""
    session_merges.repair_sessions(
        given.read("staged"), given.sessions_table(), given.run
    )


@command("first last intake events run_dir", "events_from")
def load_intake(given: Options) -> None:
    """Replace the events in a date window from a table of flat, untyped events."""
    event_refresh.load_intake(
        given.read("intake"), given.events_table(), given.window, given.run
    )


@command("first last replies events run_dir", "events_from")
def append_by_position(given: Options) -> None:
    """Append the events in a date window by column position, ignoring field names."""
    replies = given.read("replies")
    open_layouts.append_events_by_position(
        replies, given.events_table(), given.window, given.run
    )


@command("replies run_dir")
def widen_events(given: Options) -> None:
    """Write all events with schema evolution: one column for every field the service has sent."""
    open_layouts.write_events_with_schema_evolution(given.read("replies"), given.run)


@command("first last events run_dir", "events_from")
def delete_events(given: Options) -> None:
    """Delete events whose timestamps fall in a date window."""
    event_refresh.delete_events(given.events_table(), given.window, given.run)


@command("events run_dir", "events_from")
def repair_events(given: Options) -> None:
    """Remove duplicates left in the events table by retried loads."""
    maintenance.repair_duplicate_events(given.events_table(), given.run)


@command("staged url table", "max_connections")
def reload_warehouse(given: Options) -> None:
    """Clear a warehouse table and reload it with staged sessions."""
    warehouse_transfer.reload_warehouse_table(
        given.read("staged"), given.warehouse_table()
    )


@command("url table output run_dir", "max_connections")
def export(given: Options) -> None:
    """Export sessions from a warehouse table to plain Parquet, partitioned by date."""
    warehouse_transfer.export_sessions(
        given.warehouse_table(), given["output"], given.run
    )


@command("replies sessions run_dir", "sessions_from every batch_bytes")
def stream_sessions(given: Options) -> None:
    """Upsert sessions from the stream of landed replies."""
    replies = given.stream("replies")
    target = given.sessions_table()
    targets.upsert_sessions(
        replies, target, given.run, given.get("every")
    ).awaitTermination()


@command("replies events run_dir", "events_from every batch_bytes")
def stream_events(given: Options) -> None:
    """Overwrite events by day from the stream of landed replies."""
    replies = given.stream("replies")
    target = given.events_table()
    targets.replace_event_days(
        replies, target, given.run, given.get("every")
    ).awaitTermination()


@command("replies events output run_dir", "every batch_bytes")
def stream_feed(given: Options) -> None:
    """Stream landed replies and append events that are not already stored to a feed."""
    feed = event_feed.feed_table(given.spark, given["output"])
    event_feed.deliver_new_events(
        given.stream("replies"),
        given.read("events"),
        feed,
        given.run,
        given.get("every"),
    ).awaitTermination()


@command("replies output run_dir", "every batch_bytes")
def stream_health(given: Options) -> None:
    """Update the report service's health metrics from the stream of landed replies."""
    _run_dashboard_stream(
        given, boards.track_fetch_health, "replies", boards.HEALTH_BOARD_SCHEMA
    )


@command("replies output run_dir", "every batch_bytes")
def stream_queues(given: Options) -> None:
    """Update the dashboard of open and rated sessions from the stream of landed replies."""
    _run_dashboard_stream(
        given, boards.track_queues, "replies", boards.QUEUE_BOARD_SCHEMA
    )


@command("events output run_dir", "every batch_bytes")
def stream_agents(given: Options) -> None:
    """Update each agent's state as event files arrive in a plain Parquet directory."""
    _run_dashboard_stream(
        given, boards.track_agents, "events", boards.STATUS_BOARD_SCHEMA
    )


def _run_dashboard_stream(
    given: Options, start_query: Callable, source: str, schema: str
) -> None:
    dashboard = boards.board_table(given.spark, given["output"], schema)
    start_query(
        given.stream(source), dashboard, given.run, given.get("every")
    ).awaitTermination()


@command("name run_dir", "replies users sessions staged events as_of first last")
def report(given: Options) -> None:
    """Write the result of an audit, report or model to the run directory."""
    builder = REPORT_BUILDERS[given["name"]]
    arguments = [
        given.read(name) if name in INPUT_SCHEMAS else getattr(given, name)
        for name, parameter in inspect.signature(builder).parameters.items()
        if parameter.default is parameter.empty
    ]
    given.run.save(given["name"], builder(*arguments)).show()
