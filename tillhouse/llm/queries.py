"""Ready-made runs of the corpus operators over ``<data_dir>/documents.parquet``.

Each query applies one operator to the whole table, and reports counts and digests in place of the
texts, ids or spans themselves, so that two runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm import credentials, pii
from tillhouse.llm.chat import format_chats, parse_turns, extract_trained_text
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.encoding import encode
from tillhouse.llm.exact_dedup import find_exact_duplicates, text_digest
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.reply_trees import turns_to_linear_trees
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.spans import with_spans


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, and whether it is kept or rejected as an outlier."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_results = judge_quality(read_documents(spark, data_dir))
    return quality_results.select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents, and report line counts and a text digest."""
    cleaned = drop_common_lines(read_documents(spark, data_dir))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, true AS dropped FROM keyed WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded text."""
    encoded = encode(read_documents(spark, data_dir), with_decoded=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards balanced by row count, co-locating identical texts.

    ``law`` names the balancing criterion. ``grown_shard`` is null, as it applies only to hash
    partitioning by key.
    """
    return assign_shards(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    digest = text_digest().alias("text_sha256")
    docs = read_documents(spark, data_dir).select("doc_id", "text", digest)
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document and their associated credential components."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        with_spans(docs, credentials.find_secrets(docs)), credentials.BASE_KINDS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        with_spans(docs, pii.find_personal_data(docs)), pii.BASE_KINDS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens, and report each piece's position."""
    return build_piece_report(pack_documents(read_documents(spark, data_dir))).drop(
        "ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their three-word shingles."""
    groups = near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, min_percent=85
    )
    return groups.drop("text_hash")


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format turns as chats, parse them back, and report counts and digests per conversation."""
    formatted = col("formatted")
    chats = format_chats(turns_to_linear_trees(turns)).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_trained_text(formatted, col("loss_mask")),
        }
    )
    newline = lit("\n")
    turn_strings = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def _build_span_report(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return docs.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
