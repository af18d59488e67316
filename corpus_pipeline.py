"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return only the ``documents`` columns and drop any others. Nulls, empty texts and duplicate
rows are handled as documented by each stage's operator, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT`` to write the padded sequences.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit

from tillhouse.llm.columns import WHITE_SPACE, drop_rejected
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import assemble_sequences, pack_documents
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.queries import build_piece_report, read_documents
from tillhouse.llm.spans import mask_spans
from tillhouse.session import build_session, materialize_with_cleanup, release

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their group."""
    return drop_rejected(docs.select(OUTPUT_COLUMNS), judge_quality(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and drop any documents this leaves blank."""
    is_blank = btrim("text", lit(WHITE_SPACE)) == ""
    stripped_df = drop_common_lines(docs.select(OUTPUT_COLUMNS))
    return _recompute_char_count(
        stripped_df.filter((col("n_dropped") == 0) | ~is_blank)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component (five-word shingles, Jaccard at least 80%)."""
    components_df = near_duplicates(docs, shingle_words=5, min_percent=80)
    return drop_rejected(docs.select(OUTPUT_COLUMNS), components_df)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a type placeholder such as ``[EMAIL]``. No documents are dropped."""
    return _recompute_char_count(
        mask_spans(docs.select(OUTPUT_COLUMNS), find_personal_data(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the tokenized document pieces, each with its position in a 4096-token sequence."""
    return build_piece_report(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage to read.

    Once a stage's output is written, its temporary tables and the previous output are deleted.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        OUTPUT_COLUMNS
    )


if __name__ == "__main__":
    main()
