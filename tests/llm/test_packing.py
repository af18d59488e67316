"""Test that sequence packing is lossless and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    generate_prose,
    read_texts_by_id,
    with_conflicting_columns,
)
from tillhouse.llm.packing import assemble_sequences, pack_windows, pack_documents
from tillhouse.llm.queries import packed_pieces


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_windows_contain_each_item_once_and_respect_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


def test_differencing_matches_known_split_and_adds_window_on_overflow():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(map(sorted, pack_windows(sizes, 16))) == [[0, 2], [1, 3, 4]]
    assert len(pack_windows(sizes, 15)) == 3


def test_sequences_round_trip_and_are_independent_of_partitioning(spark):
    rng = random.Random(1)
    tokenizer = load_reference_tokenizer()
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose(rng, 3000)]
    texts += [generate_prose(rng, rng.randint(1, 40)) for _ in range(200)]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents(spark, texts)),
        capacity=64,
        pool_bytes=20_000,
    )
    pieces = sorted(packed_df.collect())
    single_partition_df = pack_documents(
        make_documents(spark, texts, 1), capacity=64, pool_bytes=20_000
    )
    assert pieces == sorted(single_partition_df.collect())

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    restored_tokens = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert token_ids[sequence.length :] == [7] * (64 - sequence.length)
        assert (
            piece.start == len(restored_tokens[piece.doc_id])
            and piece.offset in sequence.piece_offsets
        )
        restored_tokens[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert restored_tokens == dict(enumerate(expected))
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)


def test_packs_all_duplicate_rows_when_pool_overflows(spark):
    docs = make_documents(spark, [(None, "a b c")] * 12_000)
    pieces = pack_documents(docs, capacity=8, pool_bytes=1000).collect()
    assert Counter(piece.offset for piece in pieces) == {0: 6000, 4: 6000}
    assert len({piece.sequence_id for piece in pieces}) == 6000


def test_padding_overhead_is_low(spark, medium_dir):
    sequence_lengths = (
        packed_pieces(spark, medium_dir).groupBy("sequence_id").sum("length").collect()
    )
    assert max(length for _, length in sequence_lengths) <= 4096
    assert sum(length for _, length in sequence_lengths) > 0.98 * 4096 * len(
        sequence_lengths
    )


def test_query_reports_contiguous_offsets_and_token_checksums(spark, small_dir):
    texts = read_texts_by_id(small_dir)
    tokenizer = load_reference_tokenizer()
    next_offsets = Counter()
    for piece in packed_pieces(spark, small_dir).sort("offset").collect():
        token_ids = [
            *tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids,
            2,
        ]
        piece_token_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(piece_token_ids),
            next_offsets[piece.sequence_id],
        )
        next_offsets[piece.sequence_id] += piece.length
