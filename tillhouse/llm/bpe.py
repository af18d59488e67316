"""Byte-pair encoding of Arrow batches, with the same results as the ``tokenizers`` library.

The library tracks the offsets of every character, which costs far more than the merges do. When
a vocabulary encodes words independently, each distinct word in a batch is encoded only once, and
Latin-script words use vectorized NumPy merges. All other text falls back to the library.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import counts_to_offsets, get_bytes_and_offsets, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_IDS = pa.list_(pa.int32())
# Preprocessing for a vocabulary with end-of-word suffixes: lowercase, split and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_REGEX = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_REGEX},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Short words of ASCII and accented letters, excluding two special cases: the apostrophe and the
# dotted capital I. These words can be pre-tokenized by classifying individual bytes.
_LATIN_WORD_REGEX = r"^[!-&(-~À-ÖØ-öø-įı-ž]{1,40}$"
_IS_LETTER = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
_IS_DIGIT = np.array([chr(byte) in "0123456789" for byte in range(256)])


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


class Codec:
    """Encodes and decodes with any tokenizer, with no added tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Encode a small list of texts into lists of token ids."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts."""
        return pa.array(
            (self.encode_each([text])[0] for text in texts.to_pylist()), _IDS
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists, including special tokens."""
        if self._tokenizer.decoder is not None:
            texts = self._tokenizer.decode_batch(
                ids.to_pylist(), skip_special_tokens=False
            )
            return pa.array(texts, pa.string())
        offsets = counts_to_offsets(ids.value_lengths().to_numpy())
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")


class WordCodec(Codec):
    """Fast codec for lowercasing vocabularies with an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        super().__init__(tokenizer)
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._special = [token["content"] for token in config["added_tokens"]]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]]
        )
        byte_chars = _bytes_to_unicode()
        self._inner = np.array([vocab[char] for char in byte_chars])
        self._final = np.array(
            [vocab[char + model["end_of_word_suffix"]] for char in byte_chars]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        latin_mask = pc.match_substring_regex(words.vocabulary, _LATIN_WORD_REGEX)
        for token in self._special:
            latin_mask = pc.and_not(
                latin_mask, pc.match_substring(words.vocabulary, token)
            )
        latin_ids = self._encode_latin(words.vocabulary.filter(latin_mask))
        fallback_ids = super().encode(words.vocabulary.filter(pc.invert(latin_mask)))
        is_latin = latin_mask.to_numpy(zero_copy_only=False)
        indices = (
            np.where(is_latin, is_latin.cumsum(), len(latin_ids) + (~is_latin).cumsum())
            - 1
        )
        return _concat_selected_lists(
            pa.concat_arrays([latin_ids, fallback_ids]),
            indices[words.code],
            words.counts,
        )

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], _IDS)
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(words))
        is_letter = _IS_LETTER[data]
        is_digit = _IS_DIGIT[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        pre_tokens = pre_tokens.dictionary_encode()
        counts = np.diff(is_boundary.cumsum()[offsets])
        return _concat_selected_lists(
            self._merge(pre_tokens.dictionary), pre_tokens.indices.to_numpy(), counts
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Merge each pre-token's best-ranked pair until no merge applies, batching by width.

        A merge shortens a pre-token by one symbol, which moves it into the next batch.
        """
        data, offsets = get_bytes_and_offsets(pre_tokens)
        symbols = self._inner[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        counts = np.empty_like(lengths)
        rows = np.empty((0, lengths.max()), np.int64)
        active = np.empty(0, np.int64)
        for width in range(lengths.max(), 0, -1):
            columns = np.arange(width)
            new_indices = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, symbols[offsets[new_indices, None] + columns]])
            active = np.concatenate([active, new_indices])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            # Unknown pairs get index -1, which ranks last when viewed as unsigned.
            ranks = (
                self._pairs.get_indexer(pairs.ravel())
                .view(np.uint64)
                .reshape(pairs.shape)
            )
            done = (ranks >= len(self._merged)).all(axis=1)
            symbols[offsets[active[done], None] + columns] = rows[done]
            counts[active[done]] = width
            if width > 1:
                rows = rows[~done]
                ranks = ranks[~done]
                active = active[~done]
                row_indices = np.arange(len(rows))
                merge_pos = ranks.argmin(axis=1)
                rows = np.where(
                    columns[:-1] < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
                )
                rows[row_indices, merge_pos] = self._merged[
                    ranks[row_indices, merge_pos]
                ]
        ids = symbols[_expand_ranges(offsets[:-1], counts)].astype(np.int32)
        return pa.ListArray.from_arrays(counts_to_offsets(counts), ids)


@lru_cache(maxsize=1)
def codec_for(vocabulary: str) -> Codec:
    """Build a codec from the contents of a tokenizer file, cached per process."""
    # Disable tokenizer parallelism, since each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    supports_word_codec = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            t["normalized"] or " " in t["content"] for t in config["added_tokens"]
        )
    )
    return WordCodec(tokenizer, config) if supports_word_codec else Codec(tokenizer)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists at ``indices``, using ``counts[i]`` of them for output row ``i``."""
    offsets = lists.offsets.to_numpy()
    lengths = np.diff(offsets)[indices]
    ids = lists.values.to_numpy()[_expand_ranges(offsets[indices], lengths)]
    return pa.ListArray.from_arrays(
        counts_to_offsets(lengths)[counts_to_offsets(counts)], ids
    )
