"""Find regex matches in text and collect or mask them, using only built-in DataFrame functions.

A span has a ``kind``, a ``start`` offset and an exclusive ``end`` offset in code points, and the
same offsets in UTF-8 bytes. Its ``priority`` breaks ties between spans with the same start.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from tillhouse.llm.columns import (
    DOCUMENT_KEY,
    bind,
    slice_utf8_bytes,
    select_key_and_text,
    join_annotations,
)

SPAN_COLUMNS = [
    *DOCUMENT_KEY,
    "kind",
    "start",
    "end",
    "byte_start",
    "byte_end",
    "priority",
    "is_base",
]

_CONTEXT_CHARS = 48


class Pattern(NamedTuple):
    """A Java regular expression that must not match the empty string.

    If ``needs`` is set, the regex only runs on text containing at least one of those substrings.
    This prefilter is much cheaper than evaluating the regex.
    """

    kind: str
    expression: str
    needs: Sequence[str] = ()


def find_matches(docs: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return the leftmost non-overlapping matches of each pattern, deduplicated per document.

    Each match has its offsets, its ``value`` and the context ``before`` and ``after`` it. Spark
    does not return match offsets, so they are computed as a running sum of match and gap lengths.
    This runs in linear time and shuffles only the matches.
    """
    text = col("text")

    def build_matches(priority: int, pattern: Pattern) -> Column:
        def build_match_structs(values: Column, gaps: Column) -> Column:
            return transform(
                values,
                lambda value, index: struct(
                    lit(priority).alias("priority"),
                    index.alias("number"),
                    value.alias("value"),
                    length(gaps[index]).alias("gap"),
                    octet_length(gaps[index]).alias("gap_bytes"),
                    right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                    left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
                ),
            )

        values = col(f"values_{priority}")
        match_structs = bind(
            split(text, pattern.expression),
            lambda gaps: build_match_structs(values, gaps),
        )
        return when(size(values) > 0, match_structs).otherwise(array())

    def extract_values(pattern: Pattern) -> Column:
        passes_prefilter = lit(not pattern.needs)
        for substring in pattern.needs:
            passes_prefilter |= text.contains(substring)
        return when(
            passes_prefilter, regexp_extract_all(text, lit(pattern.expression), 0)
        )

    extracted = select_key_and_text(docs).withColumns(
        {
            f"values_{priority}": extract_values(pattern)
            for priority, pattern in enumerate(patterns)
        }
    )
    all_matches = concat(
        *(build_matches(*indexed_pattern) for indexed_pattern in enumerate(patterns))
    )
    matches = extracted.select(*DOCUMENT_KEY, inline(all_matches)).distinct()
    running_window = (
        Window.partitionBy(*DOCUMENT_KEY, "priority")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("gap") + length("value")).over(running_window)
    byte_end = F.sum(col("gap_bytes") + octet_length("value")).over(running_window)
    return matches.repartition(*DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        lit([pattern.kind for pattern in patterns])[col("priority")].alias("kind"),
        (end - length("value")).alias("start"),
        end.alias("end"),
        (byte_end - octet_length("value")).alias("byte_start"),
        byte_end.alias("byte_end"),
        "priority",
        "value",
        "before",
        "after",
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` array sorted by start and priority, empty for documents with no spans."""
    span = struct("start", "priority", "end", "kind", "is_base")
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        array_sort(collect_list(span)).alias("spans")
    )
    return join_annotations(
        docs,
        spans_by_doc,
        lambda annotation: {"spans": coalesce(annotation.spans, array())},
    )


def mask_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into a single mask that uses the first span's kind.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("byte_start", "priority")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    cuts = spans.withColumn(
        "resume", zeroifnull(F.max("byte_end").over(preceding_window))
    )
    mask_start = when(
        expr("byte_start >= resume"), struct("resume", "byte_start", "kind")
    )
    cuts_by_doc = cuts.groupBy(*DOCUMENT_KEY).agg(
        array_sort(collect_list(mask_start)).alias("cuts"),
        F.max("byte_end").alias("tail"),
    )

    def apply_masks(text_bytes: Column, annotation: Column) -> Column:
        parts = transform(
            annotation.cuts,
            lambda cut: concat(
                slice_utf8_bytes(text_bytes, cut.resume, cut.byte_start),
                format_string("[%s]", upper(cut.kind)),
            ),
        )
        return concat(
            array_join(parts, ""),
            slice_utf8_bytes(text_bytes, annotation.tail, length(text_bytes)),
        )

    def build_masked_columns(annotation: Column) -> dict[str, Column]:
        masked_text = bind(
            col("text").cast("binary"),
            lambda text_bytes: apply_masks(text_bytes, annotation),
        )
        return {"text": when(annotation.isNull(), col("text")).otherwise(masked_text)}

    return join_annotations(docs, cuts_by_doc, build_masked_columns)
