"""Pack documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are hash-partitioned into pools of a few megabytes, which also mixes the sources. Each pool
is tokenized and packed independently, so the corpus is shuffled once and the token ids never are. A
pool holds hundreds of sequences, enough for the differencing to balance their lengths.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    SLICE_BYTES,
    ship_package_to_workers,
    slice_by_text_bytes,
)
from tillhouse.llm.bpe import codec_for, read_vocabulary
from tillhouse.llm.columns import text_or_empty

SEQUENCE_CAPACITY = 4096
END_OF_DOCUMENT_ID = 2
POOL_BYTES = 8 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
_ROW_BYTES = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_OF_DOCUMENT_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document, so a null or empty text yields only that id. Only
    documents longer than a sequence are split. Duplicate rows are each packed, null ids are
    preserved, and other columns are dropped. The result does not depend on the input partitioning.

    Returns:
        One row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
        ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
        little-endian 32-bit integers. Sequence ids are unique but not consecutive.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    row_hash = xxhash64("doc_id", "text")
    with_pools = texts.withColumn(
        "pool", pmod(row_hash, lit(math.ceil(total_bytes / pool_bytes)))
    )
    # Sort deterministically so that a retried task produces the same sequences.
    pools = (
        with_pools.repartition("pool")
        .sortWithinPartitions("pool", row_hash)
        .groupBy("pool")
    )

    def tokenize_and_pack(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(key[0].as_py() << 32)
        documents = []
        buffered_bytes = 0
        for batch in slice_by_text_bytes(batches, 3 * SLICE_BYTES):
            encoded = codec_for(vocabulary).encode(batch["text"])
            end_offsets = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy(), end_offsets, end_id).astype(
                _TOKEN_ID_DTYPE
            )
            ids_per_doc = np.split(
                ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1]
            )
            documents += zip(batch["doc_id"].to_pylist(), ids_per_doc, strict=True)
            buffered_bytes += batch["text"].nbytes + _ROW_BYTES * batch.num_rows
            # Flush an oversized pool, which only a heavily duplicated or very large row can cause.
            if buffered_bytes > 3 * pool_bytes:
                yield _pack_pool(documents, capacity, sequence_ids)
                documents, buffered_bytes = [], 0
        if documents:
            yield _pack_pool(documents, capacity, sequence_ids)

    ship_package_to_workers(docs.sparkSession)
    schema = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return pools.applyInArrow(tokenize_and_pack, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences: padded ``ids``, unpadded ``length`` and ``piece_offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        col("pieces.offset").alias("piece_offsets"),
    )


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack the indices of ``sizes`` into balanced windows that each fit within ``capacity``.

    The window count starts at its lower bound and grows by enough to hold the overflow on each retry.
    """
    num_windows = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        partition = _partition_by_differencing(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in partition)
        if not overflow:
            return [members for _, members in partition]
        num_windows += math.ceil(overflow / capacity)


def _partition_by_differencing(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition ``sizes`` into (load, members) windows by the largest differencing method.

    Each item starts as its own partial partition. The two most unbalanced partitions are merged,
    pairing the heaviest windows of one with the lightest of the other, until one remains. A partition
    is a heap of only its non-empty windows, so the cost of a merge scales with the smaller side.
    """
    queue = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, partition_id, left_max, left = heapq.heappop(queue)
        _, _, right_max, right = heapq.heappop(queue)
        smaller, larger = sorted((left, right), key=len)
        num_empty = min(num_windows - len(larger), len(smaller))
        lightest = [(0, [])] * num_empty + [
            heapq.heappop(larger) for _ in range(len(smaller) - num_empty)
        ]
        max_load = max(left_max, right_max)
        for light, heavy in zip(lightest, sorted(smaller, reverse=True), strict=True):
            heapq.heappush(larger, (light[0] + heavy[0], light[1] + heavy[1]))
            max_load = max(max_load, light[0] + heavy[0])
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, larger))
    return queue[0][3] if queue else []


def _pack_pool(
    documents: list[tuple[int | None, np.ndarray]],
    capacity: int,
    sequence_ids: Iterator[int],
) -> pa.RecordBatch:
    """Split a pool's documents into pieces of at most ``capacity`` tokens and pack them."""
    pieces = [
        (doc_id, start, len(ids), ids[start : start + capacity])
        for doc_id, ids in documents
        for start in range(0, len(ids), capacity)
    ]
    rows = []
    for members in pack_windows([len(piece[-1]) for piece in pieces], capacity):
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, start, doc_tokens, ids in map(pieces.__getitem__, members):
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_SCHEMA)
