"""Test each operator through the CLI. All texts, credentials and chat turns are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import make_documents, generate_prose
from tillhouse.llm.cli import main

LONG_TEXT = generate_prose(random.Random(1), 80).replace("\n", " ")


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on a DataFrame and reads back the output."""

    def run_command(df, command_line):
        command, *options = command_line.split()
        input_path = f"{tmp_path}/{command}-input"
        output_path = f"{tmp_path}/{command}-output"
        df.write.parquet(input_path)
        main([command, input_path, output_path, *options], spark)
        return spark.read.parquet(output_path)

    return run_command


@pytest.mark.parametrize(
    ("command_line", "texts", "expected"),
    [
        ("quality", [LONG_TEXT, "short"], {0: LONG_TEXT}),
        ("lines --min-documents 2", ["a\nfooter", "b\nfooter"], {0: "a", 1: "b"}),
        ("copies", ["a", "A"], {1: "A"}),
        (
            "near-copies --shingle-words 1 --min-percent 75",
            ["a b c", "a b c d"],
            {0: "a b c"},
        ),
        ("secrets", ["my token=abcdef"], {0: "my [ASSIGN]"}),
        ("personal-data", ["ask jo@example.org"], {0: "ask [EMAIL]"}),
    ],
)
def test_cleaning_commands_write_documents(spark, run, command_line, texts, expected):
    cleaned_df = run(make_documents(spark, texts), command_line)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == expected


def test_token_ids_are_decoded_and_packed(spark, run):
    docs = make_documents(spark, ["a b c"] * 2)
    decoded_df = run(run(docs, "encode"), "decode")
    assert {row.decoded for row in decoded_df.collect()} == {"a</w> b</w> c</w>"}
    (sequence,) = run(docs, "pack --capacity 10").collect()
    assert (sequence.length, sequence.piece_offsets, len(sequence.ids)) == (
        8,
        [0, 4],
        40,
    )


def test_linked_documents_are_assigned_to_same_shard(spark, run, tmp_path):
    spark.createDataFrame([(3, 8)], "page long, cited long").write.parquet(
        f"{tmp_path}/links"
    )
    docs = make_documents(spark, map(str, range(10)))
    sharded_df = run(docs, f"shard --shards 2 --links {tmp_path}/links")
    shard_by_id = dict(sharded_df.select("doc_id", "shard").collect())
    assert (
        shard_by_id[3] == shard_by_id[8]
        and sorted(shard_by_id.values()) == [0] * 5 + [1] * 5
    )


def test_chats_command_formats_turns_and_does_not_overwrite_output(
    spark, run, tmp_path
):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "hi")], ["conv_id", "turn", "role", "text"]
    )
    assert run(turns_df, "chats").first().formatted == "### user:\nhi</turn>\n"
    with pytest.raises(AnalysisException, match="already exists"):
        main(["chats", f"{tmp_path}/chats-input", f"{tmp_path}/chats-output"], spark)
