"""Test the directory-based queries and the pipeline on sample, empty and edge-case tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from daybook.llm import queries
from daybook.llm.frames import saved
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
)

TABLES = ("documents", "labels", "embeddings")
QUERIES = queries.get_queries_by_name()


def run_concurrently(spark, queries_by_name: dict, data_dir: str) -> dict:
    with ThreadPoolExecutor(4) as pool:
        tables = pool.map(
            lambda query: query(spark, data_dir).toArrow(), queries_by_name.values()
        )
        return dict(zip(queries_by_name, tables))


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_concurrently(spark, QUERIES, sample_dir)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sorted_rows(table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()))


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_repeated_spans(results, texts):
    cleaned_docs = brute_force.without_repeats(list(texts.values()), 100)
    assert sorted_rows(results["repeated_spans"]) == [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for (doc_id, text), (spans, cleaned) in zip(texts.items(), cleaned_docs)
        for size in [len((text or "").encode())]
    ]


def test_personal_data(results, texts):
    for doc_id, *counts, digest, reported_spans in sorted_rows(
        results["personal_data"]
    ):
        spans = brute_force.find_pii_spans(texts[doc_id])
        type_counts, base_spans = Counter(span[0] for span in spans), ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert counts == [
            type_counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(
            base_spans.encode()
        ).hexdigest() and reported_spans.startswith(base_spans)


def test_source_mix_is_within_one_percent_of_each_target(results):
    by_source = results["source_mix"].to_pandas().groupby("source")
    assert (by_source.taken.sum() / by_source.target.first()).between(0.99, 1.01).all()


def test_tokens_are_packed_stored_and_counted(results, texts, encode):
    ids_by_doc = {doc_id: encode(text) for doc_id, text in texts.items()}
    starts = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    assert sorted_rows(results["token_files"]) == [
        (doc_id, start, len(ids) + 1, crc32([*ids, 1]))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert {row[0]: row[1] for row in sorted_rows(results["token_lengths"])} == Counter(
        map(len, ids_by_doc.values())
    )
    chunks = sorted_rows(results["packed_pieces"])
    n_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert all(
        crc == crc32([*ids_by_doc[doc_id], 2][offset : offset + size])
        for doc_id, offset, size, crc, *_ in chunks
    )
    assert sum(chunk[2] for chunk in chunks) == n_tokens
    assert len({chunk[5] for chunk in chunks}) <= n_tokens // 4096 + 2


def test_both_quality_filters_match_labels(results, texts, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scores = results["quality_ranking"].to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() >= 0.97

    filter_results = results["quality_verdicts"]
    assert [row[1:7] for row in sorted_rows(filter_results)] == list(
        map(brute_force.base_counts, texts.values())
    )
    passed = filter_results.to_pandas().query("not base_failed").merge(labels)
    assert (passed.kept == passed.quality).mean() >= 0.99


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    results = run_concurrently(
        spark, {"pipeline": corpus_pipeline.run} | QUERIES, str(tmp_path)
    )
    assert {name: table.num_rows for name, table in results.items()} == dict.fromkeys(
        results, 0
    )


def test_each_pipeline_stage_transforms_edge_case_rows(spark, tmp_path, encode):
    # The email address and low-quality text are synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(prose(2), 1, 1),
        f"{prose(8)} ana@mail.example",
        prose(9, 9000).replace(" ", " | "),
    ]
    docs = documents(
        spark,
        [
            *((doc_id, text, "web") for doc_id, text in enumerate(texts, 10)),
            *EDGE_CASE_ID_ROWS,
        ],
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    labels_df = spark.createDataFrame(
        [(16, 1), (None, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(saved(stage(spark, outputs[-1], str(tmp_path)), name))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    _, filtered, deduplicated, redacted, mixed, packed = (
        output.collect() for output in outputs
    )
    assert Counter(row.doc_id for row in filtered) == Counter(
        [-5, -5, 7, 7, 16, 17, 18, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == [-5, 7, 7, 16, 18]
    expected_texts = {*map(prose, (2, 3, 4)), LONG_TEXT, f"{prose(8)} [EMAIL]"}
    assert {(row.text, row.n_chars) for row in redacted} == {
        (text, len(text)) for text in expected_texts
    }
    assert set(mixed) <= set(redacted) and sum(row.source is None for row in mixed) == 9
    assert sum(row.n_tokens for row in packed) == sum(
        len(encode(row.text)) + 1 for row in mixed
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    first_stage = Mock(side_effect=lambda spark, docs, _: docs.where("doc_id < 3"))
    second_stage = Mock(side_effect=[InterruptedError, spark.range(2)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count() == 2
    assert (first_stage.call_count, second_stage.call_args.args[1].count()) == (1, 3)
