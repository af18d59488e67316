"""Word shingle sets, MinHash signatures, and batched exact Jaccard comparison."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import counts_to_offsets, split_words

SIGNATURE_TOKENS = 256
TOKEN_BYTES = 2
SKETCH_BYTES = SIGNATURE_TOKENS // 4

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = np.uint64(
    [xxh3_64_intdigest(b"", seed) | 1 for seed in range(SIGNATURE_TOKENS)]
).astype("u4")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 512
_COLUMNS_PER_CHUNK = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A shorter text yields one shingle, and a text with no words none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero padding completes the shingle of a short text and stops shingles from spanning texts.
    padded = np.zeros(len(words.code) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.code)) + shingle_size * words.owner] = word_hashes[
        words.code
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes ^ padded[offset : offset - shingle_size]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    starts = counts_to_offsets(words.counts + shingle_size)[:-1]
    ends = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: 16 bits of the set's minimum under each permutation.

    Two signatures match in a token with probability equal to the Jaccard similarity of their sets.
    """
    values = shingles.astype(np.uint32) | 1
    min_hashes = np.full(SIGNATURE_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        permuted = values[start : start + _SHINGLES_PER_CHUNK, None] * _PERMUTATIONS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes >> 1).astype("<u2")


def signature_to_sketch(signature: np.ndarray) -> bytes:
    """Compress a signature to the two low bits of each token, packed as two bit planes."""
    return np.packbits([signature & 1, signature & 2]).tobytes()


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching tokens in each pair of sketches. Each row is a sketch in 64-bit words."""
    low_diff, high_diff = np.hsplit(left ^ right, 2)
    return SIGNATURE_TOKENS - np.bitwise_count(low_diff | high_diff).sum(
        axis=1, dtype=np.int64
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray], num_queries: int, min_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of set pairs with a Jaccard similarity of at least ``min_percent``.

    The first ``num_queries`` sets are compared with all sets. Intersection sizes are computed
    exactly, by matrix products over the shingles that occur in more than one set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    codes = pd.factorize(np.concatenate(sets))[0]
    is_shared = np.bincount(codes) > 1
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[
        is_shared[codes]
    ]
    column_indices = (is_shared.cumsum(dtype=np.int32) - 1)[codes[is_shared[codes]]]
    order = np.argsort(column_indices)
    chunks = np.split(
        order, np.flatnonzero(np.diff(column_indices[order] // _COLUMNS_PER_CHUNK)) + 1
    )
    intersection_sizes = np.zeros((num_queries, len(sets)), np.int32)
    for chunk in chunks:
        incidence = np.zeros(
            (len(sets), min(len(chunk), _COLUMNS_PER_CHUNK)), np.float32
        )
        incidence[set_indices[chunk], column_indices[chunk] % _COLUMNS_PER_CHUNK] = 1
        intersection_sizes += (incidence[:num_queries] @ incidence.T).astype(np.int32)
    is_similar = [
        (100 + min_percent) * row.astype(np.int64) >= min_percent * (size + sizes)
        for size, row in zip(sizes, intersection_sizes, strict=False)
    ]
    return np.nonzero(np.reshape(is_similar, intersection_sizes.shape))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
