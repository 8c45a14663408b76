import pytest

from daybook.llm import frames
from daybook.llm.id_sets import IdSet
from tests.llm.corpus import sorted_tuples

MEMBERS = [-(2**63), -65, -64, -1, 0, 63, 64, 10**15, 2**63 - 1]
NON_MEMBERS = [1 - 2**63, -63, -2, 1, 62, 65, 127, 2**32, 2**63 - 2, None]


def make_ids_df(spark, ids):
    df = spark.createDataFrame([(n,) for n in ids], "id long").coalesce(2)
    return df.selectExpr("id", "'own' AS block", "'own' AS BITS")


@pytest.mark.parametrize("max_rows", [1000, 0], ids=["broadcast", "shuffled"])
def test_filters_rows_by_membership(
    spark, monkeypatch, only_hinted_broadcasts, max_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_rows)
    id_set = IdSet.of(make_ids_df(spark, [*MEMBERS, *MEMBERS, None]), "id")
    df = make_ids_df(spark, [*MEMBERS, MEMBERS[-1], *NON_MEMBERS])
    assert sorted_tuples(id_set.keep(df, "id")) == [
        (n, "own", "own") for n in [*MEMBERS, MEMBERS[-1]]
    ]
    assert sorted_tuples(id_set.drop(df, "id")) == [
        (n, "own", "own") for n in NON_MEMBERS
    ]


def test_empty_set_matches_no_rows(spark):
    id_set = IdSet.of(spark.range(0), "id")
    df = spark.range(3)
    assert (id_set.keep(df, "id").count(), id_set.drop(df, "id").count()) == (0, 3)


@pytest.mark.parametrize(("n_ids", "is_shuffled"), [(640, False), (641, True)])
def test_avoids_shuffle_up_to_64_times_broadcast_limit(
    spark, monkeypatch, capsys, only_hinted_broadcasts, n_ids, is_shuffled
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    IdSet.of(spark.range(n_ids), "id").drop(spark.range(1000), "id").explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
