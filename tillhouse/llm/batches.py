"""Helpers for processing size-bounded Arrow batches in Python workers."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import is_local

Batches = Iterator[pa.RecordBatch]

# Arrays derived from a text use roughly 20 times as much memory as the text itself.
SLICE_BYTES = 1 << 20


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode.

    On a cluster, the package must already be installed.
    """
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            Path(__file__).parents[2],
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(str(p) for p in paths if p)
        )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on the workers."""
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def slice_by_weight(batch: pa.RecordBatch, weights: np.ndarray, limit: int) -> Batches:
    """Split a batch into slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.unique(counts_to_offsets(weights)[:-1] // limit, return_index=True)[1]
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), target_bytes
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    For each word, ``owner`` is the index of its source text and ``code`` is its index in
    ``vocabulary``. ``counts`` holds the number of words per text.
    """

    vocabulary: pa.Array
    code: np.ndarray
    owner: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    counts = np.bincount(text_indices, minlength=len(texts))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], text_indices, counts
    )
