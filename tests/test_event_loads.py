import json
from collections import Counter
from pathlib import Path

import pytest

from daybook.layouts import EVENT_SCHEMA, INTAKE_SCHEMA, REPLY_SCHEMA, USER_SCHEMA
from daybook.plans.event_refresh import (
    delete_events,
    load_intake,
    refresh_events,
    refresh_events_safely,
)
from daybook.plans.maintenance import compact_replies, repair_duplicate_events
from daybook.plans.open_layouts import (
    append_events_by_position,
    unpivot_extra_columns,
    write_events_with_schema_evolution,
)
from daybook.sources.stored import events_table
from daybook.windows import MONTHLY_LOAD, ROLLING_LOAD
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
)
from tests.conftest import SimulatedCrash

WINDOW = ROLLING_LOAD.window(TODAY)
STORED = [
    event(at(23, 23, 59, 59), day(23), evento="before"),
    event(at(24), day(24), evento="replaced"),
    event(None, day(24), evento="untimed"),
    event(at(25, 9), day(25), evento="on a failed day"),
    event(at(30, 23, 59, 59), day(30), evento="on an emptied day"),
    event(at(31), day(30), evento="after"),
]
REPLIES = [
    events_reply(
        day(24),
        event_item("24/01/2024 08:00:00", evento="fresh"),
        event_item("01/01/1970 00:00:00", evento="stray"),
    ),
    reply(1, day(25), None, http_status=500),
    *(reply(1, day(number), '{"data": [[]]}') for number in (26, 27, 28, 30)),
]
EXPECTED_AFTER_REFRESH = Counter(["before", "untimed", "after", "fresh", "stray"])


@pytest.fixture
def target(spark, tmp_path, run):
    table = events_table(spark, str(tmp_path / "events"))
    table.replace(make_df(spark, EVENT_SCHEMA, STORED)).publish("fill", run)
    return table


@pytest.fixture
def replies(spark):
    return make_df(spark, REPLY_SCHEMA, REPLIES)


def test_refresh_overwrites_window_and_reports_failed_days(replies, target, run):
    result = refresh_events(replies, target, ROLLING_LOAD, TODAY, run)
    assert row_counts(target.read(), "evento") == EXPECTED_AFTER_REFRESH
    assert (result.rows_loaded, result.rows_affected) == (2, 3)
    assert result.error == "2 user day(s) failed, on 25/01/2024, 29/01/2024"


def test_refresh_restart_is_idempotent(replies, target, run, stop_before_publishing):
    with stop_before_publishing("events_rolling_refresh"), pytest.raises(
        SimulatedCrash
    ):
        refresh_events(replies, target, ROLLING_LOAD, TODAY, run)
    assert target.read().count() == len(STORED)
    results = [
        refresh_events(replies, target, ROLLING_LOAD, TODAY, run) for _ in range(2)
    ]
    assert row_counts(target.read(), "evento") == EXPECTED_AFTER_REFRESH
    assert results[0] == results[1]


def test_restart_with_different_date_raises(replies, target, run):
    refresh_events(replies, target, ROLLING_LOAD, TODAY, run)
    with pytest.raises(
        ValueError, match="belongs to a run for the rolling load of 2024-01-24"
    ):
        refresh_events(replies, target, ROLLING_LOAD, day(31), run)


def test_refresh_fails_when_window_has_no_replies(replies, target, run):
    result = refresh_events(replies.limit(0), target, ROLLING_LOAD, TODAY, run)
    assert (result.verdict, result.n_failed_days) == ("failed", 7)


def test_monthly_load_fails_empty_days_and_ignores_unlisted_users(spark, target, run):
    rows = [events_reply(day(n)) for n in range(1, 31)] + [
        reply(1, day(31), '{"data": [[]]}')
    ]
    rows.append(reply(1, day(1), None, user_id=2))
    users = make_df(spark, USER_SCHEMA, [{"user_id": 1}])
    replies = make_df(spark, REPLY_SCHEMA, rows)
    result = refresh_events(replies, target, MONTHLY_LOAD, TODAY, run, users)
    assert result.failures_by_day == {day(31): 1}
    assert row_counts(target.read(), "evento") == {"untimed": 1}


def test_safe_refresh_preserves_failed_days_and_adds_no_duplicates(
    replies, target, run
):
    for attempt in ("first", "second"):
        result = refresh_events_safely(
            replies, target, ROLLING_LOAD, TODAY, run.part(attempt)
        )
        expected = Counter(["before", "on a failed day", "fresh", "stray"])
        assert row_counts(target.read(), "evento") == expected
    assert sorted(result.failures_by_day) == [day(25), day(29)]


def test_delete_is_idempotent_and_rewrites_no_files(target, run):
    original_files = set(target.read().inputFiles())
    assert [delete_events(target, WINDOW, run.part(name)) for name in "aab"] == [
        3,
        3,
        0,
    ]
    assert row_counts(target.read(), "evento") == Counter(
        ["before", "untimed", "after"]
    )
    assert set(target.read().inputFiles()) < original_files


def test_intake_quarantines_invalid_batch_and_preserves_existing_rows(
    spark, target, run
):
    intake = [
        event("24/01/2024 10:00:00", day(24), evento="fresh", ramal="7"),
        event("25/01/2024 10:00:00", day(25), evento="good, but in a bad batch"),
        event(None, day(25), evento="bad", ramal=""),
    ]
    counts = load_intake(make_df(spark, INTAKE_SCHEMA, intake), target, WINDOW, run)
    assert counts == {"deleted": 2, "loaded": 1, "quarantined": 2}
    retained_events = ["before", "untimed", "on a failed day", "after"]
    assert row_counts(target.read(), "evento") == Counter([*retained_events, "fresh"])
    assert row_counts(read_run_output(run, "quarantine"), "reason") == {
        "ramal is off its form: ''": 2
    }


def test_append_by_position_ignores_column_names_and_reports_rejects(
    spark, target, run
):
    record = event_item("24/01/2024 08:00:00", evento="second", fila="third")
    names = list(record)
    swapped = {
        name: record[name] for name in [names[0], names[2], names[1], *names[3:]]
    }
    rows = [
        events_reply(day(24), swapped),
        events_reply(day(25), record | {"Extra": 1}),
        events_reply(day(26), {"Data_Consulta": None} | record),
        events_reply(day(27), {"Evento": None} | record),
    ]
    for _ in range(2):
        append_events_by_position(
            make_df(spark, REPLY_SCHEMA, rows), target, WINDOW, run
        )
    appended = target.read().filter("fila IS NOT NULL")
    assert row_counts(appended, "evento", "fila") == {("third", "second"): 1}
    assert target.read().count() == len(STORED) + 1
    assert row_counts(
        read_run_output(run, "rejected").selectExpr("reason", "columns[0]")
    ) == {
        ("wrong_width", "Data/Hora"): 1,
        ("request_day_misplaced", "Data_Consulta"): 1,
        ("off_form", "Evento"): 1,
    }


def test_schema_evolution_adds_and_reports_columns_with_stable_names(spark, run):
    def write_and_get_added_columns(name: str, extra_fields: dict) -> dict:
        replies = make_df(
            spark,
            REPLY_SCHEMA,
            [events_reply(day(1), extra_fields | {"null": None}, {})],
        )
        events = write_events_with_schema_evolution(replies, run.part(name))
        assert events.count() == 2
        assert row_counts(
            unpivot_extra_columns(events), "field_name", "field_value"
        ) == Counter(extra_fields.items())
        reported_columns = json.loads(
            Path(run.path(f"{name}/report.json")).read_text()
        )["added_columns"]
        output_schema = read_run_output(run.part(name), "events").schema
        assert reported_columns == {
            c.metadata["field_name"]: c.name for c in output_schema if c.metadata
        }
        return reported_columns

    edge_case_fields = {"evento": "a", "EVENTO": "b", "x.`y": "c", "": "d"}
    narrow_columns = write_and_get_added_columns("few", edge_case_fields)
    wide_columns = write_and_get_added_columns(
        "many", edge_case_fields | {f"a{n}": str(n) for n in range(996)}
    )
    assert (len(narrow_columns), len(wide_columns)) == (
        5,
        1001,
    ) and narrow_columns.items() <= wide_columns.items()


@pytest.mark.parametrize("refresh", [refresh_events, refresh_events_safely])
def test_refresh_without_replies_marks_all_days_missing_for_stored_users(
    spark, target, run, refresh
):
    result = refresh(make_df(spark, REPLY_SCHEMA, []), target, ROLLING_LOAD, TODAY, run)
    assert (result.verdict, result.n_failed_days) == ("failed", 7)
    assert row_counts(read_run_output(run, "ledger"), "user_id", "status") == {
        (1, "missing"): 7
    }


def test_repair_of_double_loaded_batch_preserves_source_duplicates(spark, target, run):
    batch = [
        event(at(1), day(1)),
        event(at(2), day(1)),
        event(at(2), day(1)),
        event(None, day(1)),
    ]
    target.replace(make_df(spark, EVENT_SCHEMA, batch * 2)).publish("fill", run)
    for attempt, n_removed in [("first", 4), ("first", 4), ("second", 0)]:
        removed = repair_duplicate_events(target, run.part(attempt))
        assert row_counts(removed) == {(1, day(1), n_removed): 1}
        assert row_counts(target.read(), "data_hora") == {at(1): 1, at(2): 2, None: 1}


def test_compaction_merges_only_consecutive_identical_bodies(spark):
    bodies = ["a", "a", None, None, "", "a"]
    rows = [
        reply(1, day(1), body, fetched_at=at(28, hour))
        for hour, body in enumerate(bodies)
    ]
    compacted = compact_replies(make_df(spark, REPLY_SCHEMA, rows))
    assert row_counts(compacted, "body", "n_replies", "is_current") == Counter(
        [("a", 2, False), (None, 2, False), ("", 1, False), ("a", 1, True)]
    )
