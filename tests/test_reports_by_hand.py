"""Test each report on a small dataset against manually calculated results."""

from collections import Counter
from decimal import Decimal

import pytest

from daybook.functions.sessions import ENDED_AT, PICKED_UP_AT, STARTED_AT
from daybook.layouts import EVENT_SCHEMA, SESSION_SCHEMA
from daybook.reports import agents, contacts, presence, queues, tickets
from tests.builders import at, row_counts, day, event, make_df, session


def make_queue_session(
    ticket="t", queue="q", start=None, end=None, pickup=None, **overrides
) -> dict:
    timestamps = {STARTED_AT: start, ENDED_AT: end, PICKED_UP_AT: pickup}
    return session(ticket, queue, **timestamps, **overrides)


SESSION_CASES = {
    queues.peak_backlog: (
        [
            make_queue_session(start=at(1, 9), end=at(3, 1)),
            make_queue_session(start=at(1, 8), end=at(1, 9)),
            make_queue_session(start=at(1, 10), end=at(1, 11)),
            make_queue_session(start=at(1, 10)),
        ],
        [("q", day(1), 2, at(1, 10)), ("q", day(2), 1, at(2)), ("q", day(3), 1, at(3))],
    ),
    queues.daily_service: (
        [
            make_queue_session(
                start=at(1), pickup=at(1, 1), tempo_fila="0:00:10", nota=Decimal(4)
            ),
            make_queue_session(
                start=at(1), end=at(1, 1), tempo_fila="0:01:10", nota=Decimal(9)
            ),
            make_queue_session(start=at(1), end=at(1, 1), tempo_fila="soon"),
            make_queue_session(),
        ],
        [("q", day(1), 3, 1, 2, 40.0, 70, 4.0)],
    ),
    queues.top_outcomes: (
        [
            make_queue_session(start=at(5), tabulacao=code)
            for code in ("É ", "é", "c", "b", "a", " ")
        ],
        [
            (day(1), "q", 1, "é", 2, 0.4),
            (day(1), "q", 2, "a", 1, 0.2),
            (day(1), "q", 3, "b", 1, 0.2),
        ],
    ),
    tickets.durations_in_seconds: (
        [
            make_queue_session(
                tempo_atendimento="25:00:01",
                tempo_no_bot="0:60:00",
                tempo_fila=" 0:00:01",
            )
        ],
        [("t", "q", 90_001, None, None, None, None, 2)],
    ),
    tickets.journeys: (
        [
            *[
                make_queue_session(
                    "t", "b", at(1), at(2), tempo_fila="0:01:00", total_de_mensagens=3
                )
            ]
            * 2,
            make_queue_session("t", "a", at(2), tempo_fila="?"),
            make_queue_session(None),
        ],
        [("t", "b", "a", 2, 2, at(1), None, 60, 3)],
    ),
    tickets.containment: (
        [
            make_queue_session(end=at(1), canal=" App", total_de_mensagens_do_bot=4),
            make_queue_session(end=at(1), canal="app", entrada="Menu", tempo_fila=""),
            make_queue_session(canal="sms"),
        ],
        [
            ("app", "(none)", 1, 1, 1.0, 4.0),
            ("app", "menu", 1, 0, 0.0, None),
            ("app", None, 2, 1, 0.5, 4.0),
            (None, None, 2, 1, 0.5, 4.0),
        ],
    ),
    tickets.transfer_flows: (
        [
            make_queue_session("t", filas="7"),
            make_queue_session("t", filas="7, 007,,7,007"),
            make_queue_session("u", filas="7,7,8"),
        ],
        [("7", "007", 2, 1, 2 / 3), ("007", "7", 1, 1, 1.0), ("7", "8", 1, 1, 1 / 3)],
    ),
    contacts.repeat_rate: (
        [
            make_queue_session("t", start=at(1), id_contato="c"),
            make_queue_session("t", start=at(2), id_contato="c"),
            make_queue_session("u", start=at(8), id_contato="c"),
            make_queue_session("v", start=at(15, 0, 0, 1), id_contato="c"),
            make_queue_session("w", start=at(1), id_contato="anonimo"),
        ],
        [(day(1), 1, 1, 1.0), (day(8), 1, 0, 0.0), (day(15), 1, 0, 0.0)],
    ),
    contacts.identity_clusters: (
        [
            make_queue_session(id_contato=edge[0], origem=edge[1:])
            for edge in ("ax", "bx", "by", "cy", "d", "e")
        ],
        [
            ("a", "a", 3, 4),
            ("b", "a", 3, 4),
            ("c", "a", 3, 4),
            ("d", "d", 1, 1),
            ("e", "e", 1, 1),
        ],
    ),
    agents.scorecards: (
        [
            make_queue_session(
                pickup=at(2),
                primeiro_agente="Ana ",
                tempo_de_resposta_primeiro_agente="0:00:10",
            ),
            make_queue_session(
                pickup=at(3),
                primeiro_agente="ana",
                tempo_de_resposta_primeiro_agente="0:00:15",
            ),
            make_queue_session(
                pickup=at(3), primeiro_agente="rui", total_agentes=2, nota=Decimal(5)
            ),
        ],
        [
            ("ana", day(1), 2, 0, 12.5, None, None, 1),
            ("rui", day(1), 1, 1, None, None, 5.0, 2),
        ],
    ),
}

NIGHT_SHIFT = [
    *[event(at(1, 23), day(1), evento="Login")] * 2,
    event(at(1, 23, 10), day(1), evento="login ", pessoa="ANA"),
    event(at(1, 23, 45), day(1), evento="Pausa"),
    event(at(2, 0, 10), day(1), evento="Retorno"),
    event(at(2, 0, 30), day(1), evento="Logout"),
    event(at(4, 8), day(4), evento="Login"),
]


@pytest.mark.parametrize("report", SESSION_CASES)
def test_session_reports_match_expected_rows(spark, report):
    rows, expected = SESSION_CASES[report]
    assert row_counts(report(make_df(spark, SESSION_SCHEMA, rows))) == Counter(expected)


@pytest.fixture
def events(spark):
    return make_df(spark, EVENT_SCHEMA, NIGHT_SHIFT)


def test_presence_handles_overnight_and_open_ended_shifts(events):
    assert row_counts(presence.shifts(events)) == Counter(
        [("ana", at(1, 23), at(2, 0, 30), 2, 5400.0), ("ana", at(4, 8), None, 1, None)]
    )
    assert row_counts(presence.time_in_state(events)) == Counter(
        [("ana", day(1), 2700.0, 900.0), ("ana", day(2), 1200.0, 600.0)]
    )


def test_state_at_pickup_returns_latest_agent_state(spark, events):
    expected = [
        (at(1, 22), "unknown", None),
        (at(1, 23), "available", at(1, 23)),
        (at(2), "paused", at(1, 23, 45)),
        (at(2, 16, 30), "offline", at(2, 0, 30)),
        (at(2, 16, 31), "unknown", None),
    ]
    rows = [
        make_queue_session(pickup=time, primeiro_agente="Ana")
        for time, _, _ in expected
    ]
    states = presence.state_at_pickup(make_df(spark, SESSION_SCHEMA, rows), events)
    assert row_counts(states, "picked_up_at", "agent_state", "state_since") == Counter(
        expected
    )


def test_staffing_compares_agent_availability_with_queued_sessions(spark, events):
    rows = [
        make_queue_session(start=time, tempo_fila="0:00:01")
        for time in (at(1, 23, 30), at(3))
    ]
    assert row_counts(
        presence.staffing(make_df(spark, SESSION_SCHEMA, rows), events)
    ) == Counter(
        [
            (at(1, 23), 1800.0, 1, 0, 0.0),
            (at(1, 23, 30), 900.0, 1, 1, 4.0),
            (at(2), 1200.0, 1, 0, 0.0),
            (at(3), 0.0, 0, 1, None),
        ]
    )
