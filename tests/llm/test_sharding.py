"""Tests that shards are balanced, have contiguous slots and cut few edges for any link graph."""

import random
import zlib
from collections import Counter, defaultdict

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tillhouse.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(manifest, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in manifest if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(manifest)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_duplicate_texts_are_assigned_to_same_shard(spark, many_partitions):
    texts = [f"group {group}" for group in range(60) for _ in range(2 + group % 4)]
    texts += [f"single {number}" for number in range(1201)]
    manifest = assign_shards(make_documents(spark, texts)).collect()
    assert_balanced_and_contiguous(manifest, 24)
    shards_by_text = defaultdict(set)
    for row in manifest:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_skewed_duplicate_group_spans_few_shards(spark, many_partitions):
    texts = [
        *["copy"] * 800,
        *(f"pair {n // 2}" for n in range(200)),
        *map(str, range(1400)),
    ]
    manifest = assign_shards(make_documents(spark, texts)).collect()
    assert_balanced_and_contiguous(manifest, 24)
    shard_counts = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in manifest}
    )
    # The group fills eight shards and needs a few more because the pairs use some of their capacity.
    assert shard_counts.pop("copy") <= 12
    assert sum(count > 1 for count in shard_counts.values()) <= 2


def test_shards_stay_balanced_with_skew_and_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 2_000_000, *["copy"] * 200]),
        (None, "copy"),
        (4, "one"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    manifest_df = assign_shards(docs, shards=5)
    manifest = manifest_df.collect()
    assert_balanced_and_contiguous(manifest, 5)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )

    write_shards(docs, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert Counter(written_df.collect()) == Counter(
        (r.doc_id, r.shard, r.slot) for r in manifest
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    edges = [
        (node, rng.randrange(node % 4, 400, 4)) for node in range(400) for _ in range(6)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, None), (2, 9999)], "page long, cited long"
    )
    manifest = assign_shards(
        make_documents(spark, map(str, range(400))), edges_df, 4, 10
    ).collect()
    assert_balanced_and_contiguous(manifest, 4)
    shard_by_doc = {row.doc_id: row.shard for row in manifest}
    # Random assignment would cut 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.3 * len(edges)


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(
        assign_shards(make_documents(spark, ["a", "a", None])).collect(), 24
    )
