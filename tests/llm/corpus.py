"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import os
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ber co da el fi go hu in ka lo mé no or pu ri sa tü ve zo".split()
_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Été İstanbul ΣΊΣΥΦΟΣ",
    "été İstanbul ΣΊΣΥΦΟΣ",
    "no\xa0break here\x1c\x00\x85",
    "😀 𝒜 é 日本語のテキスト",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
text_hash hash line line_no kept keep_id size shard slot start end kind value spans pool ids leaf
count vector group n_words n_lines node root first family length beginning rank position branch
""".split()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, with a line break after some sentences."""
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        is_sentence_end = rng.random() < 0.1
        parts += [
            word.title() if is_sentence_start else word,
            rng.choice([". ", ".\n"]) if is_sentence_end else " ",
        ]
        is_sentence_start = is_sentence_end
    return "".join(parts).strip()


def make_documents(spark, rows: Iterable, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts or ``(doc_id, text[, lang, source])`` tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, *metadata = row if isinstance(row, tuple) else (index, row)
        values = (
            doc_id,
            text,
            *(metadata or ("en", "web")),
            None if text is None else len(text),
        )
        records.append(dict(zip(_SCHEMA.names, values, strict=True)))
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(
        num_partitions
    )


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_reference_tokenizer(filename: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(filename))
