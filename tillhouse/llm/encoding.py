"""Distributed divide-and-conquer BPE encoding, and decoding.

A long text is recursively bisected into short chunks regardless of word boundaries, so it need not
contain whitespace. The chunks are distributed across the cluster and encoded independently, then
merged pairwise up the tree. Tokens near a chunk boundary may be wrong, so a window around it is
re-encoded, doubling in size until its encoding matches the existing tokens on both sides.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tillhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_by_text_bytes,
    slice_by_weight,
)
from tillhouse.llm.bpe import Codec, codec_for, read_vocabulary
from tillhouse.llm.columns import DOCUMENT_KEY, select_key_and_text

LEAF_CHARS = 32_768

# The initial window is wider than a special token and than the context of any normalizer rule.
_INITIAL_WINDOW_SIZE = 64
# Number of tokens that must match on each side of the replaced range.
_ANCHOR_LENGTH = 4


class _EncodedChunk(NamedTuple):
    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    leaf_chars: int = LEAF_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for every row.

    A null or empty text has no token ids. Duplicate rows and rows with a null ``doc_id`` are encoded
    as usual. Other columns are dropped, and no special tokens are added.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a ``tokenizers`` file; see ``bpe.read_vocabulary``.
        leaf_chars: Texts longer than this are split across tasks. The rest are never shuffled.
        with_decoded: Whether to also decode the ids into a ``decoded`` column in the same pass.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded
    texts = select_key_and_text(docs).withColumn("doc_id", col("doc_id").cast("long"))
    is_long = F.length("text") > leaf_chars

    def build_output_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        decoded = {"decoded": codec_for(vocabulary).decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in _append_token_ids(vocabulary, batches):
            yield build_output_batch(batch["doc_id"], batch["ids"])

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        pairs = zip(leaves["text"], leaves["ids"], strict=True)
        chunks = [
            _EncodedChunk(text.as_py(), ids.values.to_numpy()) for text, ids in pairs
        ]
        ids = pa.array(
            [_merge_chunks(codec_for(vocabulary), chunks).ids], pa.list_(pa.int32())
        )
        first_row = leaves.slice(0, 1).to_batches()[0]
        return pa.table(
            build_output_batch(first_row["doc_id"], ids).append_column(
                "count", first_row["count"]
            )
        )

    encoded_short = map_batches(
        texts.filter(~is_long).drop("text_hash"), encode_short_texts, schema
    )
    leaf_schema = "doc_id long, text_hash long, leaf long, text string"
    leaves = map_batches(
        texts.filter(is_long), partial(_split_into_leaves, leaf_chars), leaf_schema
    )
    # A single shuffle both distributes the leaves and deduplicates those from duplicate rows.
    distinct_leaves = leaves.groupBy(*leaves.columns).count()
    encoded = map_batches(
        distinct_leaves,
        partial(_append_token_ids, vocabulary),
        f"{leaf_schema}, count long, ids array<int>",
    )
    merged = encoded.groupBy(*DOCUMENT_KEY).applyInArrow(
        merge_leaves, f"{schema}, count long"
    )
    encoded_long = merged.withColumn("count", explode(sequence(lit(1), "count")))
    return encoded_short.unionByName(encoded_long.drop("count"))


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text, which is empty for null or empty ``ids``."""
    vocabulary = read_vocabulary(tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_weight(
                batch, batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                decoded = codec_for(vocabulary).decode(rows["ids"])
                yield pa.record_batch({"doc_id": rows["doc_id"], "decoded": decoded})

    token_ids = encoded.selectExpr(
        "CAST(doc_id AS long)", "coalesce(ids, array()) AS ids"
    )
    return map_batches(token_ids, decode_batches, "doc_id long, decoded string")


def _append_token_ids(vocabulary: str, batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches, 2 * SLICE_BYTES):
        yield batch.append_column("ids", codec_for(vocabulary).encode(batch["text"]))


def _split_into_leaves(leaf_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_index, text in enumerate(batch["text"]):
            chunks = list(_bisect_text(text.as_py(), leaf_chars))
            leaves = batch.select(DOCUMENT_KEY).take([row_index] * len(chunks))
            indexed_leaves = leaves.append_column("leaf", pa.array(range(len(chunks))))
            yield indexed_leaves.append_column("text", pa.array(chunks))


def _bisect_text(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively bisect text into chunks, keeping combining marks with their base character."""
    if len(text) > leaf_chars:
        for split_pos in range(len(text) // 2, len(text)):
            if not unicodedata.category(text[split_pos]).startswith("M"):
                yield from _bisect_text(text[:split_pos], leaf_chars)
                yield from _bisect_text(text[split_pos:], leaf_chars)
                return
    yield text


def _merge_chunks(codec: Codec, chunks: Sequence[_EncodedChunk]) -> _EncodedChunk:
    if len(chunks) == 1:
        return chunks[0]
    mid = len(chunks) // 2
    return _merge_adjacent_chunks(
        codec, _merge_chunks(codec, chunks[:mid]), _merge_chunks(codec, chunks[mid:])
    )


def _merge_adjacent_chunks(
    codec: Codec, left: _EncodedChunk, right: _EncodedChunk
) -> _EncodedChunk:
    """Merge two adjacent encoded chunks, replacing only the tokens that change at the boundary."""
    window_size = _INITIAL_WINDOW_SIZE
    while True:
        tail = left.text[-window_size:]
        head = right.text[:window_size]
        tail_ids, head_ids, window_ids = map(
            np.int32, codec.encode_each([tail, head, tail + head])
        )
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        stale_left = len(tail_ids) - prefix_len
        stale_right = len(head_ids) - suffix_len
        left_matches = (
            _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            >= stale_left + _ANCHOR_LENGTH
        )
        right_matches = (
            _common_prefix_length(head_ids, right.ids) >= stale_right + _ANCHOR_LENGTH
        )
        if (left_matches or tail == left.text) and (
            right_matches or head == right.text
        ):
            left_ids = left.ids[: len(left.ids) - stale_left]
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            ids = np.concatenate([left_ids, boundary_ids, right.ids[stale_right:]])
            return _EncodedChunk(left.text + right.text, ids)
        window_size *= 2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
