"""Test near-duplicate components against a brute-force pairwise comparison in pure Python."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower,
    generate_prose,
    read_texts_by_id,
    with_conflicting_columns,
    extract_words,
)
from tillhouse.llm import links
from tillhouse.llm.families import SimilarityVerifier
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.shingles import compute_minhash_signature


def expected_rows(texts, shingle_words, min_percent):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in (extract_words(lower(text)) for text in texts)
    ]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        low, high = sorted((component_ids[i], component_ids[j]))
        if low != high and a and 100 * len(a & b) >= min_percent * len(a | b):
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def make_mixed_corpus():
    rng = random.Random(1)
    base_text = generate_prose(rng, 120)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A  b",
        "b a",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[passage] * 30,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(150)]
    texts += [
        f"{passage} {generate_prose(rng, rng.randint(5, 25))}" for _ in range(100)
    ]
    revision = generate_prose(rng, 100)
    for _ in range(40):
        texts += [
            revision := apply_random_edits(rng, revision, 2),
            generate_prose(rng, 30),
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "options"),
    [(5, 80, {}), (3, 85, {"leaf_size": 8, "block_size": 20})],
)
def test_components_match_brute_force(spark, size, percent, options):
    texts = make_mixed_corpus()
    result_df = near_duplicates(
        with_conflicting_columns(make_documents(spark, texts)), size, percent, **options
    )
    assert sorted(row[:4] for row in result_df.collect()) == expected_rows(
        texts, size, percent
    )


def test_query_matches_brute_force_on_stored_corpus(spark, small_dir):
    expected = expected_rows(list(read_texts_by_id(small_dir).values()), 3, 85)
    assert sorted(near_duplicate_groups(spark, small_dir).collect()) == expected


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(num_shingles + 2))
        for pair in range(1000)
        for num_shingles in (100, 85 - pair % 2)
    ]
    duplicate_rows = (
        near_duplicates(make_documents(spark, texts), 3, 85)
        .filter("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in duplicate_rows) == list(range(1, 2000, 4))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts passed to each round of exact comparisons."""
    original_compare = SimilarityVerifier._compare
    counts = []

    def count_and_compare(self, tiles_df):
        counts.append(tiles_df.count())
        return original_compare(self, tiles_df)

    monkeypatch.setattr(SimilarityVerifier, "_compare", count_and_compare)
    return counts


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_templated_pages_are_not_compared_pairwise(spark, compared, with_bare_template):
    # Each page has 90% Jaccard similarity to the template, but only 82% to any other page.
    template = generate_prose(random.Random(3), 92)
    texts = [
        template + "".join(f" p{page}w{n}" for n in range(10)) for page in range(3000)
    ]
    texts += [template] * with_bare_template
    result_df = near_duplicates(make_documents(spark, texts), 3, 85, block_size=100)
    assert result_df.filter("kept").count() == (1 if with_bare_template else len(texts))
    assert sum(compared) < 2 * len(texts)


def test_templated_pages_are_compared_only_with_their_revisions(spark, compared):
    # Few words are unique to a single page, because its revision also contains them.
    template = generate_prose(random.Random(3), 92)
    pages = [
        template + "".join(f" p{page}w{n}" for n in range(10)) for page in range(1500)
    ]
    texts = [*pages, *(f"{page} revised" for page in pages)]
    result_df = near_duplicates(make_documents(spark, texts), 3, 85, block_size=50)
    components = dict(result_df.select("doc_id", "component_id").collect())
    assert components == {doc_id: doc_id % len(pages) for doc_id in range(len(texts))}
    assert sum(compared) < 4 * len(texts)


def test_splitting_dense_node_preserves_components(spark):
    rng = random.Random(7)
    template = [f"t{n}" for n in range(40)]
    passages = [
        [f"p{passage_id}w{n}" for n in range(rng.randint(1, 6))]
        for passage_id in range(60)
    ]
    word_sets = {
        frozenset(rng.sample(template, rng.randint(35, 40))).union(
            *rng.sample(passages, 3)
        )
        for _ in range(400)
    }
    texts = sorted(" ".join(sorted(words)) for words in word_sets)
    expected = expected_rows(texts, 1, 80)
    assert 50 < sum(is_root for *_, is_root in expected) < len(texts) - 50

    members_df = make_documents(spark, texts).selectExpr(
        "doc_id AS set_id",
        "text",
        "bigint(size(split(text, ' '))) AS n_shingles",
        "0L AS family",
    )
    dense_node_df = members_df.selectExpr("set_id", "1L AS node", "true AS is_dense")
    roots_df = SimilarityVerifier(1, 80, block_size=3, anchors=0).roots(
        members_df, dense_node_df
    )
    assert dict(roots_df.collect()) == {
        doc_id: root for doc_id, _, root, is_root in expected if not is_root
    }


def test_long_revision_chain_compares_only_neighbours(spark, compared):
    # Two edits stay above the similarity threshold and three fall just below it, so one candidate
    # group contains many small components.
    rng = random.Random(4)
    revision = generate_prose(rng, 100)
    texts = [
        revision := apply_random_edits(rng, revision, rng.choice([2, 3]))
        for _ in range(600)
    ]
    result_df = near_duplicates(make_documents(spark, texts), 3, 85, block_size=4)
    assert sorted(row[:4] for row in result_df.collect()) == expected_rows(texts, 3, 85)
    assert sum(compared) < 30 * len(texts)


def test_heavily_duplicated_row_is_compared_once(spark, compared):
    text = generate_prose(random.Random(5), 100)
    rows = [*[(1, text)] * 3000, (2, f"{text} more")]
    counts_df = (
        near_duplicates(make_documents(spark, rows))
        .groupBy("doc_id", "component_id")
        .count()
    )
    assert sorted(counts_df.collect()) == [(1, 1, 3000), (2, 1, 1)]
    assert compared == [2]


def test_chain_split_across_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(links, "LINKS_PER_TASK", 10)
    edges_df = spark.range(1, 40).selectExpr("id AS set_id", "id - 1 AS root")
    assert dict(links.find_component_roots(edges_df).collect()) == dict.fromkeys(
        range(1, 40), 0
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (3, None, None, None),
    ]
    result_df = near_duplicates(make_documents(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    expected = [
        (None, None, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 3, True),
    ]
    assert Counter(result_df.collect()) == Counter(expected)


def test_shared_doc_id_does_not_merge_unrelated_components(spark):
    rng = random.Random(6)
    texts = [generate_prose(rng, 60) for _ in range(1500)]
    rows = [*enumerate(texts), *((9999, f"{text} more") for text in texts)]
    result_df = near_duplicates(make_documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    expected = [
        (doc_id, component_id)
        for component_id in range(1500)
        for doc_id in (component_id, 9999)
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_minhash_match_rate_approximates_jaccard_similarity():
    rng = np.random.default_rng(2)
    match_rates = []
    for _ in range(300):
        shingles = rng.integers(0, 2**64, 40, dtype=np.uint64)
        match_rates.append(
            np.mean(
                compute_minhash_signature(shingles[:36])
                == compute_minhash_signature(shingles[4:])
            )
        )
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.005)
    assert np.std(match_rates) == pytest.approx(0.025, abs=0.004)
