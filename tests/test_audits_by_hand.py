"""Test each audit on a few rows against manually calculated results.

The replies are synthetic, and some are deliberately corrupted.
"""

from collections import Counter
from decimal import Decimal

import pytest

from daybook.audits import contents, fetches, previews, reconciliation, staging, tables
from daybook.functions.sessions import PICKED_UP_AT
from daybook.layouts import (
    EVENT_SCHEMA,
    REPLY_SCHEMA,
    REPORTS,
    SESSION_SCHEMA,
    USER_SCHEMA,
)
from daybook.plans.reply_ledgers import write_reply_ledger
from daybook.windows import DateWindow
from tests.builders import (
    TODAY,
    at,
    row_counts,
    day,
    event,
    event_item,
    events_reply,
    make_df,
    reply,
    read_run_output,
    session,
    session_item,
    sessions_reply,
)

LOGIN, LOGOUT = (event_item(None, evento=name) for name in ("Login", "Logout"))
RENAMED_FIELD_RECORD = {
    name.replace("Canal", "CANAL"): None for name in session_item(None)
}
CURRENT_RECORDS = [
    *map(session_item, ("equal", "missing", None)),
    session_item("stale", canal="app"),
]
REPLIES = [
    sessions_reply(
        day(24), session_item("equal"), session_item("gone"), fetched_at=at(28)
    ),
    sessions_reply(day(24), *CURRENT_RECORDS, fetched_at=at(29)),
    sessions_reply(day(25), RENAMED_FIELD_RECORD, RENAMED_FIELD_RECORD),
    events_reply(day(24), LOGIN, LOGIN, LOGOUT),
    events_reply(day(25), fetched_at=at(28)),
    reply(1, day(25), "<html>"),
    events_reply(day(26), LOGIN, event_item(None, ramal="x")),
]
SESSIONS = [session(key) for key in ("equal", "stale", "gone", "gone")]
EVENTS = [
    event(None, day(24), evento=name)
    for name in ("Login", "Logout", "Logout", "Logout")
]
EVENTS.append(event(at(25), day(25)))


@pytest.fixture
def replies(spark):
    return make_df(spark, REPLY_SCHEMA, REPLIES)


@pytest.fixture
def users(spark):
    return make_df(spark, USER_SCHEMA, [{"user_id": 1}])


@pytest.fixture
def sessions(spark):
    return make_df(spark, SESSION_SCHEMA, SESSIONS)


@pytest.fixture
def events(spark):
    return make_df(spark, EVENT_SCHEMA, EVENTS)


def test_reconciles_tables_with_latest_valid_replies(replies, sessions, events):
    assert row_counts(reconciliation.reconcile_sessions(replies, sessions)) == {
        (1, day(24), 4, 1, 1, 1, 1): 1
    }
    assert row_counts(reconciliation.vanished_sessions(replies, sessions)) == {
        ("gone", "1", at(28), at(28), 1, 2): 1
    }
    assert row_counts(reconciliation.reconcile_events(replies, events)) == Counter(
        [(1, day(24), 3, 4, 1, 2), (1, day(25), 0, 1, 0, 1)]
    )


def test_reports_coverage_gaps_and_failed_days(replies, users, events):
    assert row_counts(
        fetches.uncovered_ranges(replies, users, DateWindow(day(24), day(27)))
    ) == Counter(
        [
            (1, 97, day(25), day(27), 3, 1, at(30, 6)),
            (1, 1, day(26), day(27), 2, 1, at(30, 6)),
        ]
    )
    failures_by_job = {
        row.job: row
        for row in fetches.failed_event_days(replies, users, TODAY).collect()
    }
    assert failures_by_job["rolling"].failed_days == ", ".join(
        f"{n}/01/2024" for n in range(25, 31)
    )
    assert failures_by_job["monthly"].n_failed_days == 30
    totals_df = fetches.count_loads(replies, users, TODAY).filter("query_date IS NULL")
    assert row_counts(totals_df) == Counter(
        [(97, None, 1, 0, 1, 0, 6, 4), (1, None, 1, 0, 0, 2, 4, 3)]
    )
    skipped_days_df = previews.days_set_aside(replies, users, events, TODAY)
    assert row_counts(skipped_days_df, "reason", "n_events_lost") == {
        ("not_json", 1): 1,
        ("off_form", 0): 1,
        (None, 0): 4,
    }


def test_reports_reply_changes_schema_drift_and_rejected_values(replies):
    assert row_counts(contents.changes_by_age(replies)) == {(97, 5, 1, 1, 3, 1, 4): 1}
    assert row_counts(
        contents.fields_sent(replies).filter("lower(field_name) = 'canal'")
    ) == {
        (97, "Canal", True, 2, 6, 5, at(28), at(29), "string"): 1,
        (97, "CANAL", False, 1, 2, 2, at(30, 6), at(30, 6), ""): 1,
    }
    assert row_counts(contents.rejected_values(replies).drop("payload_id")) == {
        (1, "ana", 1, "Ramal", "x"): 1
    }
    missing_fields_df = previews.missing_fields(replies)
    assert row_counts(missing_fields_df, "field_name", "sent_as", "n_records") == {
        ("Canal", "CANAL", 2): 1
    }
    assert row_counts(previews.event_layouts(replies), "as_declared", "n_replies") == {
        (True, 1): 1
    }
    today_counts_df = previews.verdict_counts(replies).filter(
        "report_id = 1 AND day(fetch_date) = 30"
    )
    assert row_counts(today_counts_df, "reason", "n_rows") == Counter(
        [(None, 3), ("not_json", 0), ("off_form", 0)]
    )


def test_ledgers_quarantine_rejected_replies_with_bodies(replies, run):
    quarantined = Counter()
    for report in REPORTS:
        report_run = run.part(str(report.report_id))
        write_reply_ledger(replies, report, report_run)
        quarantined += row_counts(
            read_run_output(report_run, "quarantine"), "body", "status", "reason"
        )
    assert quarantined == {
        (REPLIES[2]["body"], "invalid", "missing_field"): 1,
        ("<html>", "failed", "not_json"): 1,
        (REPLIES[6]["body"], "failed", "off_form"): 1,
    }


def test_outage_requires_at_least_three_consecutive_failed_requests(spark):
    rows = [
        reply(
            1,
            day(1 + i % 2),
            "",
            payload_id=i,
            fetched_at=at(28, i),
            http_status=status,
        )
        for i, status in enumerate([500, None, 404, 200, 500, 500])
    ]
    assert row_counts(fetches.outages(make_df(spark, REPLY_SCHEMA, rows))) == {
        (0, 1, 1, at(28), at(28, 2), 3, 1, 2, at(28, 3)): 1
    }


def test_audits_staged_rows_before_merge(spark, sessions):
    rows = [session("equal"), session("new"), session("gone", nota=Decimal(4))] * 2
    staged_df = make_df(spark, SESSION_SCHEMA, rows)
    assert row_counts(staging.judge_repeated_keys(sessions, staged_df)) == {
        ("equal", "1", 2, 1, 1, 0, "harmless"): 1,
        ("new", "1", 2, 1, 0, 0, "duplicate_insert"): 1,
        ("gone", "1", 2, 1, 2, 2, "abort"): 1,
    }
    assert row_counts(staging.staged_changes(sessions, staged_df)) == {
        ("gone", "1", "nota", None, "4.00"): 1
    }
    assert row_counts(previews.merge_effects(sessions, staged_df)) == {
        (None, 2, 0, 2, 1, 1): 1
    }


def test_finds_unmatched_pickups_between_sessions_and_events(spark):
    picked_up_sessions = [
        session(key, **{PICKED_UP_AT: at(3, 9)}) for key in ("both", "no event", None)
    ]
    pickup_events = [
        event(None, day(day_of_month), evento=" ATENDIMENTO", protocolo=key, fila="1")
        for key in ("both", "stale", "no session", None)
        for day_of_month in (4, 5)
    ]
    unmatched_df = reconciliation.unmatched_pickups(
        make_df(
            spark,
            SESSION_SCHEMA,
            [*picked_up_sessions, session("stale"), session("bot only")],
        ),
        make_df(spark, EVENT_SCHEMA, pickup_events),
    )
    assert row_counts(unmatched_df) == {
        ("no event", "1", "event_missing", day(3), 1, 1, 0): 1,
        ("stale", "1", "session_stale", day(4), 1, 0, 2): 1,
        ("no session", "1", "session_missing", day(4), 0, 0, 2): 1,
    }


def test_invalid_sessions_are_counted_and_written_with_violated_rules(spark, run):
    rows = [
        *SESSIONS,
        session(" ", nota=Decimal(6)),
        session("x", filas="a,,b", total_de_filas=3),
    ]
    totals_df = tables.check_sessions(make_df(spark, SESSION_SCHEMA, rows), run).filter(
        "n_broken > 0"
    )
    assert row_counts(totals_df) == Counter(
        [
            ("key_repeated", 2, 6),
            ("key_missing", 1, 6),
            ("rating_range", 1, 6),
            ("queue_count", 1, 6),
        ]
    )
    invalid_df = read_run_output(run, "broken_rows").selectExpr(
        "protocolo", "array_join(broken_rules, ' ')"
    )
    assert row_counts(invalid_df) == {
        ("gone", "key_repeated"): 2,
        (" ", "key_missing rating_range"): 1,
        ("x", "queue_count"): 1,
    }


def test_detects_event_date_mismatches_and_daily_volume_anomalies(spark):
    events_df = make_df(
        spark, EVENT_SCHEMA, [*EVENTS, event(at(21), day(24)), event(at(25), day(24))]
    )
    assert row_counts(tables.stray_events(events_df)) == {
        (day(24), "no_time", 4, 2, 1, None): 1,
        (day(24), "earlier", 1, 1, 1, 3): 1,
        (day(24), "later", 1, 1, 1, 1): 1,
    }
    monday_events = [
        event(None, day(day_of_month)) for day_of_month in (1, 15, 22, 29, 29)
    ] * 6
    assert row_counts(
        tables.unusual_days(make_df(spark, EVENT_SCHEMA, monday_events))
    ) == Counter([(1, day(8), 0, 6.0, "low"), (1, day(29), 12, 6.0, "high")])
