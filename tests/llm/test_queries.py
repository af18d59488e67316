"""Tests for the corpus queries against their reference SQL, and end-to-end pipeline tests."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.session import materialize, run_concurrently, create_scratch_folder


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.common_line_removal, queries.COMMON_LINE_REMOVAL_SQL, id="lines"
        ),
        pytest.param(queries.exact_copies, queries.EXACT_COPIES_SQL, id="copies"),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE documents AS FROM '{medium_dir}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, medium_dir).toArrow(), pa.table(connection.sql(sql))
        )


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    all_queries = [
        queries.quality_verdicts,
        queries.common_line_removal,
        queries.token_digests,
        queries.shard_manifest,
        queries.exact_copies,
        queries.secret_spans,
        queries.personal_data_spans,
        queries.packed_pieces,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ]
    tasks = [
        lambda query=query: query(spark, str(tmp_path)).collect()
        for query in all_queries
    ]
    assert run_concurrently(spark, *tasks) == [[]] * len(tasks)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, 200).replace("\n", " ") for _ in range(80)]
    texts = [f"{text}\nAll rights reserved" for text in clean_texts[:10]] + clean_texts[
        10:
    ]
    texts[20] += " jo@example.org"  # Synthetic email address.
    texts += [
        clean_texts[30],
        clean_texts[31] + " and more",
        generate_prose(rng, 200).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_prose(rng, 80)] * 10
    null_id_text = generate_prose(rng, 200).replace("\n", " ")
    docs = make_documents(
        spark,
        [*enumerate(texts), (None, null_id_text, None, None), (40, clean_texts[40])],
    )

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, with_conflicting_columns(docs), ""))
        assert docs.columns == corpus_pipeline.OUTPUT_COLUMNS
    clean_texts[20] += " [EMAIL]"
    expected = [
        (None, null_id_text),
        *sorted([*enumerate(clean_texts), (40, clean_texts[40])]),
    ]
    actual = docs.sort("doc_id").select("doc_id", "text", "n_chars").collect()
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").sort("doc_id").collect()
    assert [piece.doc_id for piece in pieces] == [doc_id for doc_id, _ in expected]


def test_pipeline_cleans_up_intermediate_tables(spark, small_dir):
    scratch_root = Path(create_scratch_folder(spark, "probe")).parent
    paths_before = set(scratch_root.iterdir())
    pieces = corpus_pipeline.run(spark, small_dir)
    assert len(set(scratch_root.iterdir()) - paths_before) == 1
    assert pieces.count() > 100


def test_each_stage_handles_unfiltered_edge_case_rows(spark):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, None, None, None),
        (4, "a b"),
        (4, "a b"),
    ]
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows))
    tasks = [
        lambda stage=stage: stage(spark, docs, "").collect()
        for _, stage in corpus_pipeline.STAGES
    ]
    filtered, *unchanged, pieces = run_concurrently(spark, *tasks)
    assert filtered == []
    assert all(
        Counter(rows) == Counter(make_documents(spark, edge_case_rows).collect())
        for rows in unchanged
    )
    assert sorted(piece.length for piece in pieces) == [1, 1, 1, 1, 3, 3]
