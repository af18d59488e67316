"""Run one corpus operator from Parquet to Parquet, with its real output instead of a report."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.chat import format_chats
from tillhouse.llm.columns import drop_rejected
from tillhouse.llm.credentials import find_secrets
from tillhouse.llm.encoding import decode, encode
from tillhouse.llm.exact_dedup import drop_copies
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import SEQUENCE_CAPACITY, assemble_sequences, pack_documents
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.reply_trees import turns_to_linear_trees
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.spans import mask_spans
from tillhouse.session import build_session, local_session, short_lived_tables

Operator = Callable[..., DataFrame]
# A job takes the input DataFrame, the output directory and any command-line options.
Job = Callable[..., None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand given in ``argv``. Fails if the output path already exists."""
    options = vars(_build_parser().parse_args(argv))
    job, source, output, cores = map(options.pop, ("job", "input", "output", "local"))
    spark = spark or (local_session(cores) if cores else build_session())
    with short_lived_tables():
        job(spark.read.parquet(source), output, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, job: Job, **option_types: type
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder for the result")
        for option, option_type in option_types.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, type=option_type, default=argparse.SUPPRESS)
        subparser.set_defaults(job=job)

    add_command(
        "quality",
        "drop poor documents",
        _make_filter_job(judge_quality),
        confidence=float,
    )
    add_command(
        "lines",
        "remove common lines",
        _make_write_job(drop_common_lines),
        min_documents=int,
    )
    add_command(
        "copies", "keep one of each group of equal texts", _make_write_job(drop_copies)
    )
    add_command(
        "near-copies",
        "keep one of each group of similar texts",
        _make_filter_job(near_duplicates),
        shingle_words=int,
        min_percent=int,
    )
    add_command("secrets", "mask credentials", _make_mask_job(find_secrets), reach=int)
    add_command(
        "personal-data", "mask personal data", _make_mask_job(find_personal_data)
    )
    add_command(
        "encode",
        "turn texts into token ids",
        _make_write_job(encode),
        tokenizer_path=str,
    )
    add_command(
        "decode",
        "turn token ids into texts",
        _make_write_job(decode),
        tokenizer_path=str,
    )
    add_command(
        "pack",
        "fill training sequences",
        _run_pack,
        tokenizer_path=str,
        capacity=int,
        end_id=int,
    )
    add_command(
        "shard",
        "write even shards that keep links together",
        _run_shard,
        shards=int,
        links=str,
    )
    add_command(
        "chats",
        "format reply trees, or turns without parent ids",
        _run_format_chats,
        branches=int,
    )
    return parser


def _make_write_job(operator: Operator) -> Job:
    return lambda rows, output, **options: operator(rows, **options).write.parquet(
        output
    )


def _make_filter_job(evaluate: Operator) -> Job:
    return _make_write_job(
        lambda docs, **options: drop_rejected(docs, evaluate(docs, **options))
    )


def _make_mask_job(find_spans: Operator) -> Job:
    return _make_write_job(
        lambda docs, **options: mask_spans(docs, find_spans(docs, **options))
    )


def _run_pack(
    docs: DataFrame, output: str, capacity: int = SEQUENCE_CAPACITY, **options
) -> None:
    assemble_sequences(
        pack_documents(docs, capacity=capacity, **options), capacity
    ).write.parquet(output)


def _run_shard(
    docs: DataFrame, output: str, links: str | None = None, **options
) -> None:
    linked_pairs = docs.sparkSession.read.parquet(links) if links else None
    write_shards(docs, assign_shards(docs, linked_pairs, **options), output)


def _run_format_chats(rows: DataFrame, output: str, **options) -> None:
    messages = rows if "parent_id" in rows.columns else turns_to_linear_trees(rows)
    format_chats(messages, **options).write.parquet(output)
