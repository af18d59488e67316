"""Reject documents whose statistics are outliers for their language and source."""

import string
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.batches import (
    Batches,
    EncodedWords,
    map_batches,
    get_bytes_and_offsets,
    split_words,
    slice_by_text_bytes,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.mcd import chi_square_quantile, fit_groups, squared_mahalanobis
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.session import materialize, release

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
    "n_capitals",
    "n_stops",
]

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_stops": ".,;:!?",
}
# Maps each feature expression to its minimum scale, the deviation that is always tolerated. The
# arcsine square root transform stabilises variance across small and large proportions. The line
# count is smoothed by four so that one duplicate line in a very short text has little effect.
_FEATURE_SCALE_FLOORS = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_stops / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / (n_word_lines + 4)))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.14,
}
_PEER_GROUP_COLUMNS = ["lang", "source"]


def judge_quality(
    docs: DataFrame,
    *,
    support: float = 0.6,
    confidence: float = 0.999999,
    min_peers: int = 50
) -> DataFrame:
    """Compute quality statistics for every row and flag whether it is ``kept``.

    ``base_failed`` is set for texts that are null, empty, under 50 words, or have over half their
    words in repeated trigrams. The rest are compared with a robust estimate for their ``lang`` and
    ``source``, where null is treated as a regular value. Duplicates count once in the estimates, so
    heavily duplicated documents cannot skew them. Other columns are dropped.

    Args:
        docs: Rows with ``doc_id``, ``text``, ``lang`` and ``source``.
        support: The fraction of documents in each language and source assumed to be inliers.
        confidence: The fraction of normally distributed inliers that would be kept. The default is
            high because real statistics have heavier tails.
        min_peers: The minimum number of distinct documents in a peer group. A smaller source falls
            back to its language, and a smaller language to the corpus. If the corpus is also too
            small, only the base rules apply.

    Returns:
        ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept``, the Mahalanobis ``distance``
        (null where not applicable) and ``text_hash``.
    """
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    doc_stats = materialize(
        _compute_statistics(docs).withColumn(
            "base_failed", is_too_short | is_repetitive
        )
    )
    feature_vector = when(~col("base_failed"), array(*map(expr, _FEATURE_SCALE_FLOORS)))
    doc_stats = doc_stats.withColumn("vector", feature_vector)

    distinct_vectors = materialize(
        doc_stats.where("NOT base_failed")
        .select(*_PEER_GROUP_COLUMNS, "vector")
        .distinct()
    )
    group_vectors = distinct_vectors.select(
        explode(_peer_groups()).alias("group"), "vector"
    )
    estimates = fit_groups(group_vectors, list(_FEATURE_SCALE_FLOORS.values()), support)
    candidate_groups = distinct_vectors.select(*_PEER_GROUP_COLUMNS).distinct()
    candidate_groups = candidate_groups.select(
        *_PEER_GROUP_COLUMNS, posexplode(_peer_groups()).alias("breadth", "group")
    )
    selected_estimates = materialize(
        null_safe_join(
            candidate_groups,
            estimates.where(col("size") >= min_peers),
            ["group"],
            "inner",
        )
        .groupBy(*_PEER_GROUP_COLUMNS)
        .agg(*(min_by(name, "breadth").alias(name) for name in ("centre", "whitening")))
    )
    release(distinct_vectors)

    num_features = len(_FEATURE_SCALE_FLOORS)
    scored = lookup(doc_stats, selected_estimates, _PEER_GROUP_COLUMNS).withColumn(
        "squared", squared_mahalanobis(num_features)
    )
    is_outlier = zeroifnull("squared") > chi_square_quantile(confidence, num_features)
    return scored.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (~col("base_failed") & ~is_outlier).alias("kept"),
        sqrt("squared").alias("distance"),
        "text_hash",
    )


def _peer_groups() -> Column:
    """Return a document's peer group keys, from the most specific to the whole corpus."""
    lang, source = (col(name).cast("string") for name in _PEER_GROUP_COLUMNS)
    return array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))


def _compute_statistics(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    input_df = docs.select(
        "doc_id",
        *_PEER_GROUP_COLUMNS,
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    stat_fields = [StructField(name, LongType()) for name in STATISTICS]
    return map_batches(
        input_df,
        _compute_batch_statistics,
        StructType([*input_df.schema[:-1], *stat_fields]),
    )


def _compute_batch_statistics(batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches, 1 << 18):
        texts = batch["text"]
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.code]
        stats = {
            "n_words": words.counts,
            "word_chars": np.bincount(words.owner, word_lengths, len(texts)),
            "n_repeat_words": _count_repeated_words(words),
            **_count_lines(texts),
            **_count_character_classes(texts),
        }
        passthrough_columns = {name: batch[name] for name in batch.schema.names[:-1]}
        yield pa.record_batch(
            passthrough_columns
            | {name: stats[name].astype(np.int64) for name in STATISTICS}
        )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text covered by a trigram that occurs more than once in that text."""
    starts = np.flatnonzero(words.owner[:-2] == words.owner[2:])
    trigram_ids = words.owner[starts]
    for offset in range(3):
        trigram_ids = pd.factorize(
            trigram_ids * len(words.vocabulary) + words.code[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words.owner), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owner[is_repeated], minlength=len(words.counts))


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    line_codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    total_counts = np.bincount(text_indices, minlength=len(texts))
    distinct_counts = np.bincount(
        np.unique(text_indices * len(lines) + line_codes) // len(lines),
        minlength=len(texts),
    )
    return {"n_word_lines": total_counts, "n_dup_lines": total_counts - distinct_counts}


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    return {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }
