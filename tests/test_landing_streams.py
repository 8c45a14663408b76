"""Test streaming jobs against the landing layout written by the fetch job, using synthetic replies."""

from pathlib import Path

import pytest

from daybook.layouts import EVENT_SCHEMA, REPLY_SCHEMA
from daybook.plans.fetch import land_replies
from daybook.sources.landing import append_replies
from daybook.sources.parquet import stream_parquet
from daybook.sources.service import Answer, ReportService
from daybook.sources.stored import events_table, sessions_table
from daybook.streaming import boards, event_feed, targets
from tests.builders import (
    at,
    row_counts,
    day,
    event_item,
    events_reply,
    make_df,
    session_item,
    sessions_reply,
)


def replies_for(day_of_month: int, ticket: str) -> list[dict]:
    timestamp = f"{day_of_month}/01/2024 08:00:00"
    record = session_item(ticket, primeira_mensagem_do_cliente=timestamp)
    return [
        sessions_reply(day(day_of_month), record),
        events_reply(day(day_of_month), event_item(timestamp)),
    ]


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


def test_streams_started_on_empty_directory_process_fetched_replies(
    spark, landing, run
):
    sessions = sessions_table(spark, run.path("s"))
    events = events_table(spark, run.path("e"))
    feed = event_feed.feed_table(spark, run.path("f"))
    health = boards.board_table(spark, run.path("h"), boards.HEALTH_BOARD_SCHEMA)
    queues = boards.board_table(spark, run.path("q"), boards.QUEUE_BOARD_SCHEMA)
    jobs = {
        targets.upsert_sessions: [sessions],
        targets.replace_event_days: [events],
        event_feed.deliver_new_events: [make_df(spark, EVENT_SCHEMA, []), feed],
        boards.track_fetch_health: [health],
        boards.track_queues: [queues],
    }
    replies = stream_parquet(spark, REPLY_SCHEMA, landing)
    queries = [
        job(replies, *tables, run.part(job.__name__), "1 second")
        for job, tables in jobs.items()
    ]
    try:
        rows = replies_for(24, "a")
        responses_by_report = {
            str(row["report_id"]): Answer(200, row["body"]) for row in rows
        }
        service = ReportService(
            "https://reports.invalid",
            "made-up-token",
            transport=lambda url, parameters, *args: responses_by_report[
                parameters["reportId"]
            ],
        )
        land_replies(make_df(spark, REPLY_SCHEMA, rows), service, landing, at(30, 6))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert row_counts(sessions.read(), "protocolo") == {"a": 1}
    for table in (events, feed):
        assert row_counts(table.read(), "data_hora", "data_consulta") == {
            (at(24, 8), day(24)): 1
        }
    assert row_counts(health.read(), "report_id", "n_requests") == {
        (1, 1): 1,
        (97, 1): 1,
    }
    assert row_counts(queues.read(), "fila", "n_sessions", "n_open") == {("1", 1, 1): 1}


def test_feed_processes_all_micro_batches_and_reads_only_affected_partitions(
    spark, landing, run
):
    feed = event_feed.feed_table(spark, run.path("feed"))
    stored_events = make_df(spark, EVENT_SCHEMA, [])

    def land_and_deliver(*days_of_month: int) -> None:
        append_replies(
            make_df(
                spark, REPLY_SCHEMA, [replies_for(n, "a")[1] for n in days_of_month]
            ),
            landing,
        )
        replies = stream_parquet(spark, REPLY_SCHEMA, landing, batch_bytes=1)
        event_feed.deliver_new_events(
            replies, stored_events, feed, run
        ).awaitTermination()

    land_and_deliver(24, 25)
    assert row_counts(feed.read(), "delivery") == {1: 1, 2: 1}
    (old_partition_file,) = Path(*feed.folders({day(24)})).glob("part-*")
    old_partition_file.write_text("deliberately corrupted for the test")
    land_and_deliver(25, 26)
    assert row_counts(feed.read(days={day(25), day(26)}), "data_consulta") == {
        day(25): 1,
        day(26): 1,
    }


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (targets.upsert_sessions, sessions_table),
        (targets.replace_event_days, events_table),
    ],
)
def test_updating_existing_day_reads_no_other_target_partitions(
    spark, landing, run, job, table
):
    target = table(spark, run.path("target"))
    query = job(stream_parquet(spark, REPLY_SCHEMA, landing), target, run, "1 second")

    def land_and_process(day_of_month: int) -> None:
        append_replies(
            make_df(spark, REPLY_SCHEMA, replies_for(day_of_month, str(day_of_month))),
            landing,
        )
        query.processAllAvailable()

    try:
        land_and_process(24)
        land_and_process(25)
        (old_partition_file,) = Path(*target.folders({day(24)})).glob("part-*")
        old_partition_file.write_text("deliberately corrupted for the test")
        land_and_process(25)
    finally:
        query.stop()
    assert (target.n_changes(), target.read(days={day(25)}).count()) == (3, 1)


def test_queue_board_aggregates_only_days_changed_by_batch(
    spark, landing, run, monkeypatch
):
    board = boards.board_table(spark, run.path("board"), boards.QUEUE_BOARD_SCHEMA)
    aggregated_tickets = []
    original_day_figures = boards._day_figures

    def spy_day_figures(sessions):
        aggregated_tickets.append(set(row_counts(sessions, "protocolo")))
        return original_day_figures(sessions)

    monkeypatch.setattr(boards, "_day_figures", spy_day_figures)
    for rows in (
        replies_for(24, "moves") + replies_for(25, "stays"),
        replies_for(26, "moves"),
    ):
        append_replies(make_df(spark, REPLY_SCHEMA, rows), landing)
        replies = stream_parquet(spark, REPLY_SCHEMA, landing)
        boards.track_queues(replies, board, run).awaitTermination()
    assert aggregated_tickets == [{"moves", "stays"}, {"moves"}]
    assert row_counts(board.read(), "n_sessions", "oldest_open_at") == {
        (2, at(25, 8)): 1
    }
