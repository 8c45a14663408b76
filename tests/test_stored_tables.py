from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from daybook.layouts import EVENT_SCHEMA
from daybook.sources import files
from daybook.sources.stored import events_table
from daybook.sources.workspace import Run, materialize
from daybook.windows import DateWindow
from tests.builders import at, row_counts, day, event, make_df, write

ROWS = [
    event(at(1), day(1)),
    event(at(2), day(2)),
    event(at(2), day(2)),
    event(None, day(2)),
]


@pytest.fixture
def table(spark, tmp_path, run):
    table = events_table(spark, str(tmp_path / "events"))
    table.replace(make_df(spark, EVENT_SCHEMA, ROWS)).publish("fill", run)
    return table


def test_new_table_is_empty_with_expected_schema(spark, tmp_path):
    df = events_table(spark, str(tmp_path / "nothing")).read()
    assert df.isEmpty() and df.schema == EVENT_SCHEMA


def test_draft_is_not_visible_until_published(table, run):
    draft = table.rewrite(lambda df: df.distinct())
    assert (table.read().count(), draft.rows.count()) == (4, 3)
    draft.publish("distinct", run, {"removed": 1})
    assert table.read().count() == 3
    assert table.counts_of("distinct", run) == {"removed": 1}
    assert table.counts_of("distinct", run.part("other")) is None


def test_long_history_retains_run_counts_and_version_lookup_avoids_listing(
    table, run, monkeypatch
):
    draft = table.rewrite(lambda df: df)
    for i in range(101):
        replace(draft, base=table._current()).publish(
            "fill", run.part(str(i)), {"n": i}
        )
    assert table.counts_of("fill", run) == {}
    assert table.counts_of("fill", Run(run.spark, f"file:{run.folder}/")) == {}
    assert table.counts_of("fill", run.part("7")) == {"n": 7}

    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "list_names")
    assert table.n_changes() == 102 and exists_spy.call_count < 15


def test_rewrite_preserves_files_of_untouched_partitions(table, run):
    files_before = set(table.read().inputFiles())
    table.rewrite(lambda df: df.distinct(), DateWindow(day(2), day(2))).publish(
        "distinct", run
    )
    assert row_counts(table.read(), "data_hora") == {at(1): 1, at(2): 1, None: 1}
    (replaced_file,) = files_before - set(table.read().inputFiles())
    (unused_dir,) = table.unused_folders()
    assert unused_dir.endswith("event_date=2024-01-02") and unused_dir in replaced_file


def test_repeated_appends_trigger_partition_compaction(spark, table, run):
    for _ in range(9):
        table.append(make_df(spark, EVENT_SCHEMA, ROWS[-1:])).publish("append", run)
    assert row_counts(table.read(), "data_hora") == {at(1): 1, at(2): 2, None: 10}
    assert len(table.folders({None})) == 2


def test_first_commit_copies_initial_data_without_modifying_source(
    spark, tmp_path, run
):
    initial_path = tmp_path / "initial.parquet"
    table = events_table(
        spark, str(tmp_path / "events"), write(initial_path, EVENT_SCHEMA, ROWS)
    )
    original_bytes = initial_path.read_bytes()
    for _ in range(2):
        table.append(make_df(spark, EVENT_SCHEMA, ROWS[:1])).publish("append", run)
    assert row_counts(table.read(), "data_hora") == {at(1): 3, at(2): 2, None: 1}
    assert initial_path.read_bytes() == original_bytes


def test_publish_rejects_stale_draft(table, run):
    first = table.rewrite(lambda df: df.limit(1))
    second = table.rewrite(lambda df: df)
    first.publish("first", run)
    with pytest.raises(FileExistsError):
        second.publish("second", run)
    assert table.read().count() == 1


def test_rewrite_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="ramal"):
        table.rewrite(lambda df: df.withColumn("ramal", df["pessoa"]))


def test_run_skips_completed_steps(spark, run):
    assert (
        run.save("step", spark.range(2)).count()
        == run.save("step", spark.range(5)).count()
        == 2
    )
    assert (
        run.remember("n", lambda: {"n": 1})
        == run.remember("n", lambda: {"n": 2})
        == {"n": 1}
    )


def test_rejects_writes_to_directories_with_unrelated_data(spark, run):
    existing_file = Path(
        write(Path(run.path("events/part.parquet")), EVENT_SCHEMA, ROWS)
    )
    df = make_df(spark, EVENT_SCHEMA, ROWS)
    with pytest.raises(FileExistsError, match="wasn't written by this run"):
        run.save("events", df)
    with pytest.raises(ValueError, match="holds other data"):
        events_table(spark, run.path("events")).replace(df)
    assert list(existing_file.parent.iterdir()) == [existing_file]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )
