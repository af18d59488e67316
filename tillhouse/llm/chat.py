r"""Format conversations for training and parse them back, using only DataFrame functions.

A turn is serialized as ``### role:``, a newline, the text, ``</turn>`` and another newline.
Inside a role or text, the two markers are escaped as ``\h`` and ``\e``, and the backslash itself
as ``\b``. This prevents a text from injecting a turn and keeps the format lossless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.columns import bind, slice_utf8_bytes, text_or_empty
from tillhouse.llm.reply_trees import get_best_path_turns

_OPEN, _SAYS, _CLOSE = "### ", ":\n", "</turn>\n"
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": r"\n"}


def format_chats(
    messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each path from ``reply_trees.select_best_paths`` as one conversation.

    A null role or text is treated as empty, and a null ``conv_id`` as a regular id. Duplicate rows
    for a message appear consecutively. Other columns are dropped. Each aggregation group collects
    only one path, which is the size of one output row.

    Returns:
        ``conv_id``, ``branch``, the ``formatted`` text and its ``loss_mask``. The mask lists the
        span of each ``trained_role`` text: ``start`` and ``end`` in code points and in UTF-8 bytes.
    """
    role = _escape(coalesce("role", lit("")), _ROLE_ESCAPES)
    turns = get_best_path_turns(messages, branches).select(
        "conv_id",
        "branch",
        "position",
        concat(lit(_OPEN), role, lit(_SAYS)).alias("header"),
        _escape(text_or_empty(), _TEXT_ESCAPES).alias("body"),
        (col("role") == trained_role).alias("is_trained"),
    )
    sort_cols = ["position", "header", "body"]
    running_window = Window.partitionBy("conv_id", "branch").orderBy(*sort_cols)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    offset_cols = {}
    for prefix, length in (("", F.length), ("byte_", octet_length)):
        end = F.sum(length("header") + length("body") + len(_CLOSE)).over(
            running_window
        ) - len(_CLOSE)
        offset_cols |= {f"{prefix}start": end - length("body"), f"{prefix}end": end}

    formatted_turns = transform(
        sort_array(collect_list(struct(*sort_cols))),
        lambda turn: concat(turn.header, turn.body, lit(_CLOSE)),
    )
    loss_mask = sort_array(collect_list(when(col("is_trained"), struct(*offset_cols))))
    return (
        turns.withColumns(offset_cols)
        .groupBy("conv_id", "branch")
        .agg(
            array_join(formatted_turns, "").alias("formatted"),
            loss_mask.alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN) + 1)), _SAYS, 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def extract_trained_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text of the loss mask spans, unescaped and concatenated without a separator."""

    def extract_spans(encoded: Column) -> Column:
        parts = transform(
            loss_mask,
            lambda span: slice_utf8_bytes(encoded, span.byte_start, span.byte_end),
        )
        return _unescape(array_join(parts, ""))

    return bind(formatted.cast("binary"), extract_spans)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for raw, escaped in reversed(_ROLE_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(raw))
    return text
