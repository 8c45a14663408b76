"""Tests for quality filtering. Low-quality samples are generated by corrupting synthetic text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.kernels.text_stats import base_counts
from daybook.llm.kernels.texts import TextBuffer
from daybook.llm.quality_ranker import fit_weights, quality_scores
from daybook.llm.quality_rules import QualityRules
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_tuples,
)

NOISE_SEPARATORS = [" | ", "### ", "!! "]
TEXTS = [
    prose(n) if n % 4 else prose(n).replace(" ", NOISE_SEPARATORS[n % 3])
    for n in range(200)
]
TEXT_FRAGMENTS = [
    *" \n\n\t\r\x0b#|é😀\x00",
    "a ",
    "b ",
    "a b a ",
    "longer than eight bytes",
    "12345678",
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_base_counts_match_brute_force(texts):
    counts = base_counts(TextBuffer(pa.array(texts)))
    assert list(zip(*counts.values())) == [
        brute_force.base_counts(text)[:5] for text in texts
    ]


def test_ratio_filter_rejects_noisy_text_that_passes_base_rules(spark):
    docs_df = documents(spark, TEXTS)
    trusted_df = documents(spark, [prose(-n) for n in range(300, 360)])
    rules = QualityRules.fit(docs_df, trusted_df)
    assert not any(row.base_failed for row in rules.verdicts(docs_df).collect())
    expected = [
        (n, text, None, *CONFLICTING_COLUMNS) for n, text in enumerate(TEXTS) if n % 4
    ]
    assert sorted_tuples(rules.keep(docs_df)) == expected


def test_only_base_rules_apply_when_trusted_corpus_is_empty(spark):
    half_repeated = " ".join(
        f"w{n}" for n in [*range(15), *range(100, 130), *range(15)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        half_repeated.replace("w100 ", ""),
    ]
    rows = [*enumerate(texts, 10), *EDGE_CASE_ID_ROWS[:2], EDGE_CASE_ID_ROWS[-1]]
    docs_df = documents(spark, rows)
    actual = sorted_tuples(
        QualityRules.fit(docs_df, docs_df.limit(0)).verdicts(docs_df)
    )
    expected = [(doc_id, *brute_force.base_counts(text)) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(
        ((*row, not row[-1], 0.0) for row in expected), key=str
    )
    assert [row[7] for row in actual[-5:-1]] == [False, True, True, False]


def test_ranker_generalizes_to_unseen_texts_and_handles_edge_case_rows_and_labels(
    spark,
):
    docs_df = documents(
        spark, [*enumerate([*TEXTS, *EDGE_CASE_TEXTS]), (None, TEXTS[1]), (1, TEXTS[1])]
    )
    labels = [
        *((n, int(n % 4 > 0)) for n in range(60)),
        (1, 1),
        (61, None),
        (None, 0),
        (999, 0),
    ]
    rows = quality_scores(
        docs_df, make_labels_df(spark, labels), score_at_cut=0.3
    ).collect()
    assert len(rows) == len(TEXTS) + len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.3) for row in rows)
    rows_by_id = {row.doc_id: row for row in rows}
    assert [rows_by_id[n].kept for n in range(60, 200)] == [
        n % 4 > 0 for n in range(60, 200)
    ]
    assert (
        rows_by_id[None].score == rows_by_id[1].score
        and rows_by_id[200].score == rows_by_id[201].score
    )


def test_drops_requested_fraction_of_corpus(spark):
    scores_df = quality_scores(
        documents(spark, TEXTS), make_labels_df(spark, [(0, 0), (1, 1)]), drop_share=0.4
    )
    assert scores_df.filter("NOT kept").count() == 80


def test_single_class_labels_keep_all_documents(spark):
    scores_df = quality_scores(
        documents(spark, TEXTS[:4]), make_labels_df(spark, [(0, 0)])
    )
    assert sorted_tuples(scores_df) == [(n, 0.0, 0.5, True) for n in range(4)]


def test_recovers_true_weights_from_noisy_pairwise_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    vectors, (a, b) = rng.normal(size=(300, 3)), rng.integers(300, size=(2, 20_000))
    a_wins = rng.logistic(size=len(a)) < (vectors[a] - vectors[b]) @ true_weights
    pairs = pa.table(
        {"winner": np.where(a_wins, a, b), "loser": np.where(a_wins, b, a)}
    )
    features = pa.table({"doc_id": np.arange(300), "features": vectors.tolist()})
    fitted_weights = fit_weights(
        spark.createDataFrame(features), spark.createDataFrame(pairs), 20_000
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)
