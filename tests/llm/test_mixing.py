from collections import Counter
from fractions import Fraction

import pytest

from daybook.llm.mixing import cycled_weights, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_tuples,
)

SOURCES = ["Z"] * 2 + ["a"] * 60 + ["é"] * 10 + ["￿"] * 25 + ["😀"] * 8 + [None] * 15
ROWS = [(n, prose(n, 20 + n * 37 % 200), source) for n, source in enumerate(SOURCES)]


def make_mix_plan(spark, rows, n_partitions=3, **options):
    docs_df = documents(spark, rows, n_partitions)
    return plan_mix(docs_df, cycled_weights(docs_df, (5, 2, 1)), **options)


def assert_targets_met(mix, rows):
    source_sizes, sampled_words = Counter(), Counter()
    result = mix.per_document().collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text, *_ in rows
    )
    for row in result:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = brute_force.mix_targets(source_sizes)
    for row in result:
        assert 0 <= row.taken <= 3 * row.size
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 2 * mix.block_words


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(spark, ROWS)


def test_meets_targets_after_capping_and_redistribution(mix):
    assert_targets_met(mix, ROWS)
    assert all(
        row.taken == 3 * row.size
        for row in mix.per_document().filter("source = 'Z'").collect()
    )


def test_shard_quotas_match_sequential_block_allocation(mix):
    sources = sorted_tuples(mix.sources.select("source", "weight", "source_size"))
    remaining = {name: 3 * size for name, _, size in sources}
    budget = sum(remaining.values()) // 3
    allocated = 0
    block_counts = Counter()
    quotas = Counter()
    while True:
        priorities = {
            name: Fraction(w) / (2 * block_counts[name] + 1)
            for name, w, _ in sources
            if remaining[name]
        }
        next_source = max(priorities, key=priorities.get)
        n_words = min(mix.block_words, remaining[next_source])
        if allocated + n_words / 2 > budget:
            break
        quotas[allocated // (128 * mix.block_words), next_source] += 1
        block_counts[next_source] += 1
        remaining[next_source] -= n_words
        allocated += n_words
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas.collect()
    } == quotas


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    baseline = sorted_tuples(mix.per_document())
    assert (
        sorted_tuples(make_mix_plan(spark, ROWS[::-1], n_partitions=1).per_document())
        == baseline
    )
    assert sorted_tuples(make_mix_plan(spark, ROWS, seed=1).per_document()) != baseline


def test_rounds_sampled_words_to_whole_documents(spark, mix):
    mixed_rows = sorted_tuples(mix.documents())
    assert set(mixed_rows) <= set(sorted_tuples(documents(spark, ROWS)))
    copy_counts = Counter(row[0] for row in mixed_rows)
    assert all(
        abs(copy_counts[r.doc_id] * r.size - r.taken) <= r.size / 2
        for r in mix.per_document().collect()
    )


def test_treats_edge_case_rows_as_separate_documents(spark):
    rows = [
        *((n, text, str(n)) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *EDGE_CASE_ID_ROWS,
    ]
    assert_targets_met(make_mix_plan(spark, rows), rows)


def test_excludes_sources_with_zero_or_missing_weight_despite_unused_budget(spark):
    weights_df = spark.createDataFrame(
        [("Z", 1), ("a", 0)], "source string, weight int"
    )
    result = plan_mix(documents(spark, ROWS), weights_df).per_document().collect()
    assert all(
        row.taken == (3 * row.size if row.source == "Z" else 0) for row in result
    )
