import json

import pytest

from daybook.layouts import REPLY_SCHEMA, SESSION_SCHEMA
from daybook.plans.session_history import replay_syncs
from daybook.sources.stored import sessions_table, staging_table
from tests.builders import (
    at,
    row_counts,
    day,
    make_df,
    reply,
    session,
    session_item,
    sessions_reply,
)

STORED = [
    session("old", canal="sms", primeira_mensagem_do_cliente=at(2)),
    session("reopened", canal="sms", primeira_mensagem_do_cliente=at(3)),
]
# The reply for the 25th has a synthetic, deliberately truncated body.
REPLIES = [
    sessions_reply(day(22), session_item("too early")),
    sessions_reply(day(23), session_item("reopened", canal="app"), session_item(None)),
    sessions_reply(day(24)),
    reply(97, day(25), '{"data": [['),
    sessions_reply(day(26), {"Protocolo": "incomplete"}),
    sessions_reply(day(30), session_item("new")),
]
EXPECTED_AFTER_SYNC = {
    ("old", "sms"): 1,
    ("reopened", "app"): 1,
    (None, None): 1,
    ("new", None): 1,
}


@pytest.fixture
def target(spark, tmp_path, run):
    table = sessions_table(spark, str(tmp_path / "sessions"))
    table.replace(make_df(spark, SESSION_SCHEMA, STORED)).publish("fill", run)
    return table


@pytest.fixture
def staging(spark, tmp_path):
    return staging_table(spark, str(tmp_path / "staging"))


def test_replay_rebuilds_table_from_latest_record_per_session(spark, target, run):
    rows = [
        sessions_reply(
            day(23),
            session_item("a", canal=channel),
            session_item(None),
            fetched_at=fetched_at,
        )
        for channel, fetched_at in [
            ("last", at(29, 12)),
            ("first", at(28)),
            ("second", at(29, 11)),
        ]
    ]
    for _ in range(2):
        counts = replay_syncs(make_df(spark, REPLY_SCHEMA, rows), target, run)
    assert row_counts(target.read(), "protocolo", "canal") == {
        ("a", "last"): 1,
        (None, None): 3,
    }
    assert row_counts(counts, "table_rows") == {2: 1, 3: 1, 4: 1}
