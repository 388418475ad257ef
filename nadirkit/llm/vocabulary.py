"""Load byte-level BPE tokenizer files and pre-tokenize text into words for merging."""

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nadirkit.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    unpack_binary_array,
)

# Maximum number of chunks in each worker's LFU cache. Affects performance only, not results.
CACHED_CHUNKS = 2**18

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "It's a  CamelCase (test), isn't it?\nÉté\n\nx1 12345 a-b.\n end "
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "ignore_merges",
    "byte_fallback",
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. ``folder`` defaults to ``$TOKENIZER_DIR``.

    The operators send this string to the executors, so they do not need access to the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that are word boundaries in any wider context."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_ascii = data < 0x80
    is_newline = data == ord("\n")
    is_non_space = data > ord(" ")
    for byte in _UNICODE_SPACE_BYTES:
        is_non_space[1:] &= is_ascii[1:] | (data[:-1] != byte)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & (is_ascii & ~is_letter)[1:]
    split_mask[1:-1] |= is_non_space[:-1] & (is_newline | (data == ord(" ")))[1:]
    split_mask[1:-1] |= split_mask[:-2] & is_newline[:-1] & is_letter[1:]
    return split_mask


class Vocabulary:
    """A tokenizer's token IDs, merge rules and pre-tokenization steps.

    Texts are first split into *chunks* at guaranteed word boundaries. Most chunks are repeated,
    so normalization, pre-tokenization and merging only run on the distinct ones.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        has_token_flags = any(
            t[k]
            for t in added_tokens
            for k in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if (
            model["type"] != "BPE"
            or has_token_flags
            or any(model.get(key) for key in _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        self.ids = model["vocab"] | self.specials
        self.size = max(self.ids.values()) + 1
        self.decoder = spec["decoder"] and spec["decoder"]["type"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]

        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([self.ids[char] for char in alphabet], np.int32)
        self._final = np.array([self.ids[char + suffix] for char in alphabet], np.int32)
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        sample = b"".join(self._split(" A"))
        self._drops_spaces = b" " not in sample
        self._lowers = b"a" in sample

        expected_words = self._symbols(pa.array(self._split(_PROBE_TEXT)))
        if self.words(self.chunks(pa.array([_PROBE_TEXT]))[1])[1] != expected_words:
            raise ValueError("This tokenizer's words reach across the ends of chunks.")

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return per-text offsets and a flat array of chunks. Each special token is one chunk."""
        text_offsets, data = unpack_binary_array(texts)
        split_mask = _find_safe_split_points(data)
        for start, end in pairwise(text_offsets.tolist()):
            for match in self._special.finditer(data, start, end):
                split_mask[match.start() : match.end()] = False
                split_mask[list(match.span())] = True
        split_mask[text_offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        return np.searchsorted(chunk_offsets, text_offsets), to_binary_array(
            chunk_offsets, data
        ).view(pa.string())

    def words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return per-chunk offsets and all words as lists of unmerged symbol IDs."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words
        plain_words = (
            pc.ascii_ltrim(plain_words, " ") if self._drops_spaces else plain_words
        )
        other_chunks = list(
            zip(
                np.flatnonzero(~is_plain).tolist(), chunks.filter(~is_plain).to_pylist()
            )
        )
        special_ids = {
            i: [self.specials[chunk]]
            for i, chunk in other_chunks
            if chunk in self.specials
        }
        split_words = [
            (i, w)
            for i, chunk in other_chunks
            if i not in special_ids
            for w in self._split(chunk)
        ]
        words = [
            self._symbols(plain_words),
            pa.array(list(special_ids.values()), pa.list_(pa.int32())),
            self._symbols(pa.array([word for _, word in split_words], pa.binary())),
        ]
        other_indices = np.array([*special_ids, *(i for i, _ in split_words)], np.int64)
        chunk_indices = np.concatenate([np.flatnonzero(is_plain), other_indices])
        ordered_words = pa.concat_arrays(words).take(
            np.argsort(chunk_indices, kind="stable")
        )
        return (
            lengths_to_offsets(np.bincount(chunk_indices, minlength=len(chunks))),
            ordered_words,
        )

    def _split(self, text: str) -> list[bytes]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            bytes(map(CHAR_TO_BYTE.get, word))
            for word, _ in self._splitter.pre_tokenize_str(text)
        ]

    def _symbols(self, words: pa.Array) -> pa.ListArray:
        offsets, data = unpack_binary_array(words)
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        return to_list_array(offsets, symbols)


class ChunkCache:
    """An LFU cache that runs ``compute`` only on distinct, uncached chunks."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = compute(self._chunks)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        n_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        indices = encoded.indices[n_cached:]
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[n_cached:])]
        )
        use_counts = np.bincount(indices.to_numpy(), minlength=len(results))
        use_counts[:n_cached] += self._uses
        top_indices = np.argsort(-use_counts)[:CACHED_CHUNKS]
        self._chunks, self._results = encoded.dictionary.take(
            top_indices
        ), results.take(top_indices)
        self._uses = use_counts[top_indices]
        return results.take(indices)
