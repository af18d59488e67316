"""Exact deduplication by progressive refinement, using only DataFrame functions.

Texts are grouped by length, then by prefix hash, and only then by the hash of their full content.
A text in a singleton group is known to be unique, so most are never normalized or hashed in full.
No text is shuffled: each step passes its duplicate keys to the next as a fixed-size bitmap.
A false positive in a bitmap costs one extra hash and cannot change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    getbit,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    ascii_lower,
    select_key_and_text,
    make_temp_column_name,
    text_or_empty,
    drop_rejected,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

PREFIX_CHARS = 128

# A broadcast bitmap has at most this many 64-bit rows, regardless of corpus size.
_BITMAP_WORDS = 1 << 20


def text_digest() -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text, treating null as empty."""
    return sha2(ascii_lower(text_or_empty()), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group exact duplicates, replacing ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    The comparison ignores ASCII case and treats null text as empty. Each group keeps its largest
    ``doc_id``, with null ordered lowest. Duplicate rows each count toward ``group_size`` and get
    the same result. Other columns are preserved.
    """
    text = text_or_empty()
    digest_col = make_temp_column_name()
    length = octet_length(text)
    prefix_hash = xxhash64(length, ascii_lower(substring(text, 1, prefix_chars)))

    fingerprints = materialize(
        docs.select(length.alias("length"), prefix_hash.alias("beginning"))
    )
    fingerprints, same_length = _probe_bitmap(
        fingerprints, col("length"), _build_duplicate_key_bitmap(fingerprints, "length")
    )
    probed, same_prefix = _probe_bitmap(
        docs,
        prefix_hash,
        _build_duplicate_key_bitmap(fingerprints.filter(same_length), "beginning"),
    )
    full_hash = when(same_prefix, unhex(text_digest()))
    hashed = materialize(
        probed.select(docs["*"], full_hash.alias(digest_col)).drop("text")
    )

    candidates = hashed.filter(col(digest_col).isNotNull())
    stats_col = make_temp_column_name()
    group_stats = struct(F.max("doc_id").alias("keep_id"), count("*").alias("size"))
    with_stats = lookup(
        candidates,
        candidates.groupBy(digest_col).agg(group_stats.alias(stats_col)),
        [digest_col],
    )
    all_docs = with_stats.unionByName(
        hashed.filter(col(digest_col).isNull()), allowMissingColumns=True
    )
    keep_id = coalesce(col(stats_col).keep_id, "doc_id")
    result_cols = {
        "keep_id": keep_id,
        "group_size": coalesce(col(stats_col).size, lit(1)),
        "kept": keep_id.eqNullSafe(col("doc_id")),
    }
    return all_docs.withColumns(result_cols).drop(digest_col, stats_col)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns."""
    return drop_rejected(docs, find_exact_duplicates(select_key_and_text(docs)))


def _bitmap_word_index(key: Column) -> Column:
    return pmod(shiftright(key.cast("long"), 6), lit(_BITMAP_WORDS))


def _bitmap_bit_index(key: Column) -> Column:
    return pmod(key, lit(64)).cast("int")


def _build_duplicate_key_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Return a bitmap of the ``key`` values that occur in more than one row."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), _bitmap_bit_index(col(key))
    )
    return duplicate_keys.groupBy(_bitmap_word_index(col(key))).agg(bit_or(bit_mask))


def _probe_bitmap(
    df: DataFrame, key: Column, bitmap: DataFrame
) -> tuple[DataFrame, Column]:
    """Broadcast-join ``bitmap`` and return the result with a membership predicate for ``key``."""
    index_col = make_temp_column_name()
    bits_col = make_temp_column_name()
    joined = df.join(
        broadcast(bitmap.toDF(index_col, bits_col)),
        _bitmap_word_index(key) == col(index_col),
        "left",
    )
    return joined, getbit(bits_col, _bitmap_bit_index(key)) == 1
