"""Streams must converge to the same state regardless of file splits, arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook.plans.event_refresh import events_copy
from daybook.sources.parquet import EVENTS, REPLIES, stream_parquet
from daybook.streaming import boards, event_feed, targets
from tests.builders import row_counts
from tests.comparing import DuckDBReference, assert_same_rows


@pytest.fixture(scope="module")
def database(odd_dir):
    return DuckDBReference(odd_dir)


@pytest.fixture
def stream_in_pieces(spark, odd_dir, tmp_path, stop_before_publishing):
    """Stream a table as three files of out-of-order rows, injecting a failure during the second."""

    def run_stream(table, start_query, stopped_job: str) -> None:
        arrow_table = pq.read_table(table.path(odd_dir))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def write_and_process_file(file_index: int) -> None:
            pq.write_table(
                arrow_table[file_index::3], landing_dir / f"{file_index}.parquet"
            )
            stream_df = stream_parquet(
                spark, table.schema, str(landing_dir), batch_bytes=1
            )
            start_query(stream_df).awaitTermination()

        write_and_process_file(0)
        with stop_before_publishing(stopped_job):
            with pytest.raises(StreamingQueryException, match="killed for the test"):
                write_and_process_file(1)
        write_and_process_file(2)

    return run_stream


@pytest.fixture(autouse=True)
def fold_applied_tables_early(monkeypatch):
    monkeypatch.setattr(targets._Applied, "MAX_FOLDERS", 1)


def n_quarantined(run) -> int:
    files = Path(run.folder).glob("batches/*/quarantine/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("stopped_job", ["replace_event_days", "record"])
def test_event_partitions_converge(
    odd_dir, run, database, stream_in_pieces, stopped_job
):
    target = events_copy(run, odd_dir)
    stream_in_pieces(
        REPLIES,
        lambda stream_df: targets.replace_event_days(stream_df, target, run),
        stopped_job,
    )
    assert_same_rows(target.read(), database.result_of("stream_replace_days"))
    rejected = database.result_of("event_reply_ledger").filter("status = 'failed'")
    assert n_quarantined(run) == len(rejected)


def test_feed_delivers_each_event_exactly_once(
    spark, odd_dir, run, database, stream_in_pieces
):
    feed = event_feed.feed_table(spark, run.path("feed"))
    stored_df = EVENTS.read(spark, odd_dir)
    stream_in_pieces(
        REPLIES,
        lambda stream_df: event_feed.deliver_new_events(
            stream_df, stored_df, feed, run
        ),
        "deliver_new_events",
    )
    assert_same_rows(
        feed.read().drop("delivery"), database.result_of("stream_new_events")
    )
    assert set(row_counts(feed.read(), "delivery")) == {1, 2, 3}


@pytest.mark.parametrize(
    ("track", "table", "columns", "statement"),
    [
        (
            boards.track_fetch_health,
            REPLIES,
            boards.HEALTH_BOARD_SCHEMA,
            "stream_fetch_health",
        ),
        (boards.track_queues, REPLIES, boards.QUEUE_BOARD_SCHEMA, "stream_queue_board"),
        (
            boards.track_agents,
            EVENTS,
            boards.STATUS_BOARD_SCHEMA,
            "stream_agent_status",
        ),
    ],
    ids=["health", "queues", "agents"],
)
def test_boards_converge(
    spark, run, database, stream_in_pieces, track, table, columns, statement
):
    board = boards.board_table(spark, run.path("board"), columns)
    stream_in_pieces(
        table, lambda stream_df: track(stream_df, board, run), track.__name__
    )
    assert_same_rows(board.read(), database.result_of(statement))
