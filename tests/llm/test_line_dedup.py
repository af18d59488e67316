"""Test line deduplication against a pure-Python reference, and the line index lifecycle."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import LineIndex, SortedRun, drop_common_lines, hash_lines


def expected_rows(rows, min_documents):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_frequency = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequency[normalize(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_removes_common_lines_from_all_documents(spark, many_partitions):
    rng = random.Random(1)
    candidate_lines = [
        f"{prefix}Line {n}{suffix}"
        for n in range(90)
        for prefix, suffix in (("", ""), ("\t", " \r"))
    ]
    candidate_lines += ["É", "é", "", " ", "line 1", "\xa0line 2"]
    texts = [
        "\n".join(rng.choices(candidate_lines, k=rng.randint(1, 9))) for _ in range(70)
    ]
    texts += [*EDGE_CASE_TEXTS, "own\n" * 20, "Line 1\nfree\n" * 50_000]
    rows = [*enumerate(texts), *[(None, "listed often")] * 6, (3, "Line 1\nsame id")]
    stripped_df = drop_common_lines(
        with_conflicting_columns(make_documents(spark, rows)),
        min_documents=4,
        batches=5,
    )
    actual = stripped_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "hash"
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(expected_rows(rows, 4))
    assert {row.hash for row in actual} == {"mine"}


def test_runs_are_compacted_by_level_and_persist_across_restarts(spark, tmp_path):
    for batch_id in (0, 1, 1, 2, 3, 4):
        index = LineIndex(spark, str(tmp_path), min_documents=2, fan_in=2)
        index.add(
            hash_lines(make_documents(spark, [(batch_id, f"footer\nown {batch_id}")])),
            batch_id,
        )
    assert index.runs() == [SortedRun(2, 0, 3), SortedRun(0, 4, 4)]
    assert spark.read.parquet(str(tmp_path / "run-0-4-4")).count() == 1
    assert index.strip(make_documents(spark, ["own 1\nFooter"])).first().text == "own 1"
    assert (
        "Exchange"
        not in index.common_hashes()._jdf.queryExecution().executedPlan().toString()
    )


def test_stripping_before_indexing_keeps_line_in_its_first_batch(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=1)
    stripped_texts = []
    for batch_id, text in enumerate(["a\nb", "b\nc"]):
        batch_df = make_documents(spark, [(batch_id, text)])
        stripped_texts.append(index.strip(batch_df).first().text)
        index.add(hash_lines(batch_df), batch_id)
    assert stripped_texts == ["a\nb", "c"]
