"""Test that bucketed operators match a single sort per key, regardless of bucket boundaries."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lag, lead, row_number
from pyspark.sql.types import StructType

from daybook.operators.ordered import Timeline, as_of_join
from tests.builders import at, row_counts, make_df

PICK = random.Random(5).choice
ROWS = [
    {"key": PICK([None, "a", "a", "b"]), "n": n, "v": PICK([None, 1, 1, 2])}
    for n in range(300)
]


@pytest.fixture
def rows(spark):
    return make_df(spark, StructType.fromDDL("key string, n int, v int"), ROWS)


@pytest.fixture(params=[1, 7, 40, 1000])
def timeline(spark, request):
    return Timeline(["key"], ["n"], floor(col("n") / request.param))


def test_lag_lead_and_row_number_match_unbucketed_window(rows, timeline):
    window_spec = Window.partitionBy("key").orderBy("n")
    for actual, window_fn in [
        (timeline.with_previous(rows, col("v"), "x"), lag("v")),
        (timeline.with_next(rows, col("v"), "x"), lead("v")),
        (timeline.with_row_number(rows, "x"), row_number()),
    ]:
        assert row_counts(actual) == row_counts(
            rows.withColumn("x", window_fn.over(window_spec))
        )


def test_collapse_runs_merges_across_bucket_boundaries(rows, timeline):
    expected = Counter()
    for key in (None, "a", "b"):
        key_rows = (row for row in ROWS if row["key"] == key)
        runs = [
            [row["n"] for row in run]
            for _, run in groupby(key_rows, lambda row: row["v"])
        ]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            n_remainders = len({n % 3 for n in run})
            expected[
                key, run[0], run[-1], next_run[0], len(run), sum(run), n_remainders
            ] = 1
    runs = timeline.collapse_runs(
        rows,
        lambda prev_row, row: prev_row["v"].eqNullSafe(row["v"]),
        sums={"total": col("n")},
        sets={"remainders": col("n") % 3},
    )
    columns = [
        "key",
        "first.n",
        "last.n",
        "next.n",
        "n_rows",
        "total",
        "size(remainders)",
    ]
    assert row_counts(runs.selectExpr(*columns)) == expected


def test_as_of_join_matches_across_midnight_within_tolerance(spark):
    schema = StructType.fromDDL("who string, at timestamp_ntz, v int")
    history = make_df(
        spark, schema, [{"who": "a", "at": at(1, hour), "v": hour} for hour in (9, 22)]
    )
    expected_by_time = {
        at(1, 8): None,
        at(1, 9): 9,
        at(2, 1): 22,
        at(2, 1, 0, 1): None,
        at(3): None,
    }
    lookups = make_df(
        spark, schema, [{"who": "a", "at": time} for time in expected_by_time] * 2
    ).drop("v")
    joined = as_of_join(lookups, history, "who", "at", timedelta(hours=3))
    assert row_counts(joined, "at", "as_of.v") == dict.fromkeys(
        expected_by_time.items(), 2
    )
    with pytest.raises(ValueError, match="one day at most"):
        as_of_join(lookups, history, "who", "at", timedelta(hours=25))
