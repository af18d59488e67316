"""Column expressions for documents, and helpers for joining annotations back to their rows."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Rows with the same id and text are duplicates of a single document.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and a non-null ``text``."""
    text = text_or_empty()
    return docs.select("doc_id", xxhash64(text).alias("text_hash"), text.alias("text"))


def make_temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``annotations`` on ``DOCUMENT_KEY`` and add ``build_columns(annotation)``.

    Each row of ``docs`` appears once per matching annotation, or once with a null annotation if
    none matches. Texts are shuffled only if an output column or a later step reads them.
    """
    join_key = make_temp_column_name()
    annotation_col = make_temp_column_name()
    keyed_docs = docs.withColumn(
        join_key, struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
    )
    keyed_annotations = annotations.select(
        struct(*DOCUMENT_KEY).alias(join_key), struct("*").alias(annotation_col)
    )
    joined = keyed_docs.join(keyed_annotations, join_key, "left")
    return joined.withColumns(dict(build_columns(col(annotation_col)))).drop(
        join_key, annotation_col
    )


def drop_rejected(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false in ``results``, matching on ``DOCUMENT_KEY``."""
    rejected_keys = results.filter("NOT kept").select(*DOCUMENT_KEY).distinct()
    flag_col = make_temp_column_name()
    flagged = join_annotations(
        docs, rejected_keys, lambda annotation: {flag_col: annotation.isNotNull()}
    )
    return flagged.filter(~col(flag_col)).drop(flag_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, even if ``func`` references it for each element of an array."""
    return transform(array(value), func)[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def slice_utf8_bytes(encoded: Column, start: Column, end: Column) -> Column:
    """Extract a substring by UTF-8 byte offsets. Code point offsets would scan from the start."""
    return substring(encoded, start.cast("int") + 1, (end - start).cast("int")).cast(
        "string"
    )
