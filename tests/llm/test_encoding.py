"""Test encoding and decoding against the tokenizers library applied to unsplit texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    generate_prose,
    sha256,
    read_texts_by_id,
    tokenizer_path,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import WordCodec, codec_for, read_vocabulary
from tillhouse.llm.encoding import decode, encode
from tillhouse.llm.queries import token_digests

FRAGMENTS = [
    *("a", "aaaa", "the", "ING", "é", "ß", "İ", "Σ", "ÿ", "×", "7", "½", "!", "..."),
    *(" ", "  ", "\n", "\xa0", "́", "̣", "日本", "😀", "ᄀ", "ᅡ", "ᆨ"),
    *("'", "'s", "'ll", "<|endoftext|>", "<|", "|>"),
]


def generate_random_text(rng, num_fragments):
    fragments = rng.sample(FRAGMENTS, rng.randint(1, 8))
    return "".join(rng.choices(fragments, k=num_fragments))


def test_word_codec_matches_tokenizers_library():
    rng = random.Random(1)
    codec = codec_for(read_vocabulary())
    texts = [generate_random_text(rng, rng.randint(0, 12)) for _ in range(5000)]
    texts += [
        f"a{chr(code_point)}B {chr(code_point)} {chr(code_point) * 2}."
        for code_point in range(0x400)
    ]
    assert isinstance(codec, WordCodec)
    assert codec.encode(pa.array(texts)).to_pylist() == codec.encode_each(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 3000),
        "a" * 5003,
        "ab" * 999,
        "x" + " " * 3000 + "y",
    ]
    texts += ["a" + "̖" * 400 + "́b", generate_prose(rng, 800).replace(" ", "")]
    texts += [generate_random_text(rng, rng.randint(50, 700)) for _ in range(150)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1]), (None, "short")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    encoded_rows = encode(
        docs, tokenizer_path(name), leaf_chars=150, with_decoded=True
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id,
            tuple(token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        ] += 1
    assert (
        Counter((row.doc_id, tuple(row.ids), row.decoded) for row in encoded_rows)
        == expected
    )


def test_byte_level_vocabulary_round_trips(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(3), 30_000)]
    decoded_df = decode(encode(make_documents(spark, texts), path), path)
    assert dict(decoded_df.collect()) == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }


def test_query_reports_digests_of_token_ids_and_decoded_text(spark, small_dir):
    tokenizer = load_reference_tokenizer()
    expected = []
    for doc_id, text in read_texts_by_id(small_dir).items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert sorted(token_digests(spark, small_dir).collect()) == expected
