"""Test the combined fetch-and-load job using a fake service, token and replies."""

from collections import Counter

import pytest

from daybook.layouts import REPLY_SCHEMA, USER_SCHEMA
from daybook.plans.daily import Fetcher, fetch_and_load, retry_failed_days
from daybook.plans.event_refresh import refresh_events
from daybook.sources.landing import append_replies, read_landing
from daybook.sources.service import Answer, ReportService
from daybook.sources.stored import events_table, sessions_table
from daybook.windows import ROLLING_LOAD
from tests.builders import (
    TODAY,
    at,
    row_counts,
    day,
    event_item,
    events_reply,
    make_df,
    reply,
    session_item,
    sessions_reply,
)
from tests.conftest import SimulatedCrash


def down_on_the_25th(url, parameters, headers, timeout) -> Answer:
    if parameters["startDate"].startswith("25"):
        raise TimeoutError
    if parameters["reportId"] == "97":
        return Answer(
            200, sessions_reply(TODAY, session_item(parameters["startDate"]))["body"]
        )
    return Answer(200, events_reply(TODAY, event_item(None, evento="fresh"))["body"])


@pytest.fixture
def fetcher(tmp_path) -> Fetcher:
    service = ReportService(
        "https://reports.invalid", "made-up-token", transport=down_on_the_25th
    )
    return Fetcher(service, str(tmp_path / "landing"), at(30, 12))


@pytest.fixture
def users(spark):
    return make_df(spark, USER_SCHEMA, [{"user_id": 1}])


def test_retry_refetches_only_failed_days_and_appends_idempotently(
    spark, fetcher, users, run, stop_before_publishing
):
    rows = [
        events_reply(day(n), event_item(None, evento="old"))
        for n in (24, 26, 27, 28, 29)
    ]
    rows.append(reply(1, day(24), None, http_status=500, fetched_at=at(30, 7)))
    append_replies(make_df(spark, REPLY_SCHEMA, rows), fetcher.landing)
    target = events_table(spark, run.path("events"))
    refresh_events(
        read_landing(spark, fetcher.landing),
        target,
        ROLLING_LOAD,
        TODAY,
        run.part("first"),
    )

    with stop_before_publishing("failed_days_retry"), pytest.raises(SimulatedCrash):
        retry_failed_days(users, fetcher, target, TODAY, run.part("retry"))
    outcome, ledger_df = retry_failed_days(
        users, fetcher, target, TODAY, run.part("retry")
    )
    assert (outcome.rows_loaded, outcome.error) == (
        2,
        "1 user day(s) failed, on 25/01/2024",
    )
    assert row_counts(ledger_df.filter("n_retries > 0").drop("user_id")) == Counter(
        [
            (day(24), 1, "loaded", 1, 1),
            (day(25), 2, "failed", 0, 0),
            (day(30), 1, "loaded", 1, 1),
        ]
    )
    assert read_landing(spark, fetcher.landing).count() == len(rows) + 4

    retry_failed_days(users, fetcher, target, TODAY, run.part("again"), max_retries=1)
    assert row_counts(target.read(), "evento") == {"old": 4, "fresh": 2}
