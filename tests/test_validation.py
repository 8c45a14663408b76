"""Reply validation tests. All bodies are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, length, lit, repeat

from daybook.audits.contents import fields_sent, rejected_values
from daybook.layouts import EVENT_REPORT, REPLY_SCHEMA, SESSION_REPORT
from daybook.operators.replies import get_latest_replies_with_status, get_latest_replies
from daybook.operators.validation import event_rows, session_rows, validate
from daybook.windows import DateWindow
from tests.builders import (
    at,
    row_counts,
    day,
    event_item,
    events_reply,
    make_df,
    reply,
    session_item,
)

RECORD = session_item("1")
COLUMNAR_RECORDS = {name: [value, value] for name, value in RECORD.items()}
WITHOUT_CHANNEL = {name: value for name, value in RECORD.items() if name != "Canal"}
EVENTS_BY_PERSON = {"p1": [event_item("24/01/2024 08:00:00")] * 2, "p2": [], "p3": [{}]}


def validate_bodies(spark, report, bodies):
    rows = [
        reply(report.report_id, day(24), body, payload_id=n)
        for n, body in enumerate(bodies)
    ]
    return validate(make_df(spark, REPLY_SCHEMA, rows), report)


def verdicts(spark, report, bodies, *columns) -> list[tuple]:
    results = (
        validate_bodies(spark, report, bodies).select("payload_id", *columns).collect()
    )
    return [tuple(row)[1:] for row in sorted(results)]


def wrap(data) -> str:
    return json.dumps({"data": data})


def body_with_raw_field(field: str, raw_json: str) -> str:
    """Build a sessions reply body with `raw_json` inserted verbatim as the value of `field`."""
    return wrap([[RECORD | {field: "@"}]]).replace('"@"', raw_json)


def test_classifies_session_envelopes(spark):
    cases = {
        ("failed", 0): [
            *(None, "", "<html>", "null", "5", "true", wrap([[RECORD]]) + "]"),
            *map(
                wrap,
                ["text", 5, True, "0", {"a": []}, [5], ["x"], [[RECORD, None]], [[5]]],
            ),
            *map(
                wrap,
                [[[RECORD, 5]], [[RECORD, ""]], [[RECORD, [RECORD]]], [[RECORD, "{}"]]],
            ),
            *map(
                wrap,
                [
                    [COLUMNAR_RECORDS | {"Canal": [1]}],
                    [COLUMNAR_RECORDS | {"x": None}],
                    [[WITHOUT_CHANNEL, 5]],
                ],
            ),
        ],
        ("empty", 0): [
            *(
                "{}",
                "[]",
                '"data"',
                f"[{wrap([[RECORD]])}]",
                '{"Data":[[1]]}',
                '{"data":-0e1}',
            ),
            *map(
                wrap, [None, [], {}, "", 0, 0.0, False, [[]], [None], [{}], [{"a": []}]]
            ),
        ],
        ("invalid", 0): map(
            wrap,
            [
                [[WITHOUT_CHANNEL]],
                [[{}]],
                [{"a": [1]}],
                [[WITHOUT_CHANNEL | {"Nota": "x"}]],
            ],
        ),
        ("loaded", 1): map(
            wrap, [[[RECORD], [RECORD]], [[RECORD], 5], [[RECORD | {"x": {"y": 1}}]]]
        ),
        ("loaded", 2): map(
            wrap,
            [
                [[WITHOUT_CHANNEL, RECORD]],
                [[RECORD, {}]],
                [COLUMNAR_RECORDS],
                [COLUMNAR_RECORDS, 1],
            ],
        ),
    }
    expected = {body: result for result, bodies in cases.items() for body in bodies}
    assert (
        dict(
            zip(expected, verdicts(spark, SESSION_REPORT, expected, "status", "n_rows"))
        )
        == expected
    )


def test_classifies_event_envelopes_under_lenient_and_strict_rules(spark):
    cases = {
        ("failed", "failed", 0): [
            *("null", '{"data":{"p":[],"p":[]}}'),
            *map(
                wrap,
                [
                    {"p": None},
                    {"p": [5]},
                    {"p": {}},
                    [EVENTS_BY_PERSON | {"q": [None]}],
                    {"p": "[]"},
                ],
            ),
            *map(
                wrap,
                [{"p": [{"Ramal": 1.0}]}, {"p": [{"Data/Hora": ""}]}, {"p": [[{}]]}],
            ),
        ],
        ("empty", "empty", 0): map(wrap, [None, [], {}, "text", 5, [{}], {"p": []}]),
        ("empty", "failed", 0): map(
            wrap, [[[]], [None], [5, EVENTS_BY_PERSON], [[EVENTS_BY_PERSON]]]
        ),
        ("loaded", "loaded", 3): map(
            wrap,
            [
                EVENTS_BY_PERSON,
                [EVENTS_BY_PERSON],
                [EVENTS_BY_PERSON, EVENTS_BY_PERSON],
                [EVENTS_BY_PERSON, "x"],
            ],
        ),
    }
    expected = {body: result for result, bodies in cases.items() for body in bodies}
    results = verdicts(
        spark, EVENT_REPORT, expected, "status", "strict_status", "n_rows"
    )
    assert dict(zip(expected, results)) == expected


def test_field_names_are_accent_sensitive(spark):
    accented_fields = {"é": [], "ã": []}
    renamed = {name.replace("ã", "â"): value for name, value in RECORD.items()}
    bodies = [
        wrap([[renamed]]),
        wrap([[RECORD | {"Canal": accented_fields}]]),
        wrap(accented_fields),
    ]
    statuses = verdicts(spark, SESSION_REPORT, bodies, "status")
    assert statuses == [("invalid",), ("loaded",), ("failed",)]
    fields_df = fields_sent(
        validate_bodies(spark, SESSION_REPORT, bodies).select(REPLY_SCHEMA.names)
    )
    unexpected_df = fields_df.filter("NOT expected OR json_types = 'object'")
    assert row_counts(unexpected_df, "field_name") == {"Tabulaçâo": 1, "Canal": 1}


def test_failed_request_is_rejected_regardless_of_body(spark):
    overrides = [
        {"http_status": 400},
        {"http_status": None},
        {"error": ""},
        {"http_status": 399},
    ]
    rows = [
        events_reply(day(24), event_item(None), **override) for override in overrides
    ]
    validated_df = validate(make_df(spark, REPLY_SCHEMA, rows), EVENT_REPORT)
    assert row_counts(validated_df, "reason") == {"request_failed": 3, None: 1}


def test_validates_numbers_from_raw_literals(spark):
    valid_ratings = {
        "4.50": "4.5",
        '"3"': "3",
        "12345678.25": "12345678.25",
        "-0.01": "-0.01",
    }
    bodies = [
        body_with_raw_field("Nota", raw)
        for raw in (*valid_ratings, "4.500", "1e1", "123456789", "[4]")
    ]
    bodies += [
        body_with_raw_field("Total Agentes", raw)
        for raw in ("3.0", "1e2", "9" * 19, "false")
    ]
    sessions_df = session_rows(validate_bodies(spark, SESSION_REPORT, bodies))
    assert row_counts(sessions_df, "nota") == dict.fromkeys(
        map(Decimal, valid_ratings.values()), 1
    )


def test_text_columns_preserve_strings_and_store_other_values_as_json(spark):
    expected = {
        r'" ç\/\n "': " ç/\n ",
        '""': "",
        "7": "7",
        "true": "true",
        "null": None,
    }
    expected['{"b":[1,null],"a":"x"}'] = '{"b":[1,null],"a":"x"}'
    bodies = [body_with_raw_field("Fila", raw) for raw in expected]
    sessions_df = session_rows(validate_bodies(spark, SESSION_REPORT, bodies))
    assert row_counts(sessions_df, "fila") == dict.fromkeys(expected.values(), 1)


NUMBER_LITERALS = ["20240130.10", "1.50", "1e2", "-0", "9" * 1500]
NUMBER_LITERALS += ['{"a":1.5}', '[2.50,"2.50",{"b":-1E+2}]']


def test_preserves_session_number_literals_across_payload_variants(spark):
    records = [RECORD | {"Fila": "@", "Nota": rating} for rating in (None, 12345678.25)]
    tables = [[record] for record in records]
    tables += [{name: [value] for name, value in record.items()} for record in records]
    envelopes = [wrap([table]) for table in tables] + [wrap([tables[0], 1.5])]
    bodies = [body.replace('"@"', raw) for body in envelopes for raw in NUMBER_LITERALS]
    sessions_df = session_rows(validate_bodies(spark, SESSION_REPORT, bodies))
    assert row_counts(sessions_df, "fila") == dict.fromkeys(
        NUMBER_LITERALS, len(envelopes)
    )


def test_preserves_event_number_literals(spark):
    events_by_person = {"p": [{"Motivo": "@"}]}
    envelopes = [
        wrap(data)
        for data in (events_by_person, [events_by_person], [events_by_person, 1.5])
    ]
    bodies = [body.replace('"@"', raw) for body in envelopes for raw in NUMBER_LITERALS]
    events_df = event_rows(validate_bodies(spark, EVENT_REPORT, bodies))
    assert row_counts(events_df, "motivo") == dict.fromkeys(
        NUMBER_LITERALS, len(envelopes)
    )


def test_validates_raw_rating_when_field_name_is_escaped(spark):
    bodies = [
        body_with_raw_field("Nota", raw).replace("Nota", r"N\u006fta")
        for raw in ("4.500", "12345678.25")
    ]
    assert verdicts(spark, SESSION_REPORT, bodies, "status") == [
        ("failed",),
        ("loaded",),
    ]


def test_reports_rejected_numbers_verbatim(spark):
    bodies = [body_with_raw_field("Total Agentes", raw) for raw in ("1e2", "2.50")]
    replies_df = validate_bodies(spark, SESSION_REPORT, bodies).select(
        REPLY_SCHEMA.names
    )
    assert row_counts(rejected_values(replies_df), "raw_value") == {"1e2": 1, "2.50": 1}


@pytest.mark.parametrize(
    ("n_events", "n_characters"), [(136, 1 << 20), (1, 21_000_000)]
)
def test_loads_large_replies(spark, n_events, n_characters):
    # user_id is 1; referencing it stops the optimizer from constant-folding the body into the plan.
    reason = repeat(lit("x"), (col("user_id") * n_characters).cast("int"))
    events_json = repeat(concat(lit('{"Motivo":"'), reason, lit('"},')), n_events)
    body = concat(lit('{"data":{"p":['), events_json, lit("{}]}}"))
    replies_df = make_df(spark, REPLY_SCHEMA, [reply(1, day(24), None)]).repartition(1)
    events_df = event_rows(validate(replies_df.withColumn("body", body), EVENT_REPORT))
    assert row_counts(events_df, length("motivo")) == {n_characters: n_events, None: 1}


def test_person_key_and_request_date_override_event_fields(spark):
    event = event_item("25/01/2024 09:30:00", ramal="12") | {
        "Pessoa": "x",
        "Data_Consulta": "y",
    }
    events_df = event_rows(
        validate_bodies(spark, EVENT_REPORT, [wrap({" P ": [event]})])
    )
    assert row_counts(events_df, "data_hora", "ramal", "pessoa", "data_consulta") == {
        (at(25, 9, 30), 12, " P ", day(24)): 1
    }


def test_falls_back_to_older_reply_only_when_filtering_by_status(spark):
    valid_event = event_item(None)
    rows = [
        events_reply(day(24), valid_event, payload_id=9, fetched_at=at(28)),
        events_reply(day(24), valid_event, payload_id=2, fetched_at=at(29)),
        events_reply(
            day(24), valid_event, valid_event, payload_id=1, fetched_at=at(29)
        ),
        reply(1, day(24), "<html>", payload_id=3, fetched_at=at(29)),
    ]
    replies_df = make_df(spark, REPLY_SCHEMA, rows)
    window = DateWindow(day(24), day(24))
    assert row_counts(
        get_latest_replies(replies_df, EVENT_REPORT, window), "payload_id"
    ) == {3: 1}
    assert row_counts(
        get_latest_replies_with_status(replies_df, EVENT_REPORT), "payload_id"
    ) == {2: 1}


def reference_events_status(data) -> tuple[str, int]:
    if not (isinstance(data, dict) or (isinstance(data, list) and data)):
        return "empty", 0
    content = data if isinstance(data, dict) else data[0]
    if not isinstance(content, dict) or not all(
        isinstance(v, list) for v in content.values()
    ):
        return "failed", 0
    events = [event for events in content.values() for event in events]
    if not all(isinstance(event, dict) for event in events):
        return "failed", 0
    return ("loaded" if events else "empty"), len(events)


NAMES = st.sampled_from(["data", "p", "", "é"])
ANY_JSON = st.recursive(
    st.sampled_from([None, True, 0, 1.5, "", "x"]),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(NAMES, inner, max_size=2),
    max_leaves=4,
)
ITEMS = st.lists(st.dictionaries(NAMES, ANY_JSON, max_size=2) | ANY_JSON, max_size=3)
BY_PERSON = st.dictionaries(NAMES, ITEMS, max_size=3)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        ANY_JSON | BY_PERSON | st.lists(BY_PERSON | ANY_JSON), min_size=40, max_size=40
    )
)
def test_event_validation_matches_reference_implementation(spark, values):
    results = verdicts(
        spark, EVENT_REPORT, map(wrap, values), "strict_status", "n_rows"
    )
    assert results == [reference_events_status(value) for value in values]
