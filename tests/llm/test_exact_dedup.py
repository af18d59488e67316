"""Test exact deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower,
    with_conflicting_columns,
)
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_copies, find_exact_duplicates

LONG_TEXT = "Ab " * 400_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "two",
    LONG_TEXT + "x",
    LONG_TEXT + "y",
    LONG_TEXT.upper() + "X",
    *["hot"] * 50,
]
ROWS = [*enumerate(TEXTS), (None, "one"), (None, "alone"), (5, "ONE")]


def expected_dedup_results():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[lower(text)].append(doc_id)
    for member_ids in ids_by_text.values():
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield from (
            (member_id, keep_id, len(member_ids), member_id == keep_id)
            for member_id in member_ids
        )


def collect_dedup_results(docs):
    return Counter(
        find_exact_duplicates(docs)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_texts_differing_only_in_suffix_are_not_duplicates(spark):
    assert collect_dedup_results(
        with_conflicting_columns(make_documents(spark, ROWS))
    ) == Counter(expected_dedup_results())


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 1)
    assert collect_dedup_results(make_documents(spark, ROWS)) == Counter(
        expected_dedup_results()
    )


def test_deduplication_preserves_all_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, ["a", "A", "b", None, ""]))
    expected_df = docs.filter("doc_id IN (1, 2, 4)")
    assert sorted(drop_copies(docs).collect()) == sorted(expected_df.collect())
