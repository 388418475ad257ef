"""Vectorised word splitting, sentence splitting and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from nadirkit.llm.batches import (
    lengths_to_offsets,
    apply_arrow_udf,
    slice_by_weight,
    text_or_empty,
)

# Character class bit flags. LETTER covers non-capital letters and combining marks.
SPACE, LETTER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL, STOP, BREAK = (
    1 << bit for bit in range(8)
)

# Sentence terminators that need trailing whitespace, unconditional ones, and other punctuation.
_STOPS = ".!?…؟।"
_BREAKS = "\n\r\u2028\u2029。！？"
_PROSE_MARKS = ",;:'\"¿¡،、，；："

# Bytes of text per batch, sized so that the arrays fit in the CPU cache.
TEXT_BATCH_SIZE = 2**18

# Unicode has no letters, digits or spaces beyond its fourth plane.
_CODE_POINT_LIMIT = 0x40000

# Code point ranges of scripts written without spaces: Thai to Myanmar, Khmer, and East Asian.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0xA4D0,
    0xF900,
    0xFB00,
    0x20000,
    _CODE_POINT_LIMIT,
)

_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return (
            DIGIT
            if category[0] == "N"
            else CAPITAL if category in ("Lu", "Lt") else LETTER
        )
    terminator = BREAK if character in _BREAKS else STOP if character in _STOPS else 0
    if character.isspace():
        return SPACE | terminator
    is_punctuation = (
        terminator
        or character in _PROSE_MARKS
        or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
    )
    return PUNCTUATION | terminator if is_punctuation else SYMBOL


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's character class and case-insensitive hash."""
    char_classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    char_classes[:_CODE_POINT_LIMIT] = [
        _classify_character(chr(code)) for code in range(_CODE_POINT_LIMIT)
    ]
    lowercase = np.arange(len(char_classes), dtype=np.uint64)
    capitals = np.flatnonzero(char_classes == CAPITAL)
    lowercase[capitals] = [ord(chr(code).lower()[0]) for code in capitals]
    return char_classes, mix_hashes(lowercase + 1)


@lru_cache(maxsize=2)
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of its next element."""
    return prefix_hashes * _HASH_BASE + next_hashes


class Spans(NamedTuple):
    """Ordered character spans; ``bounds`` holds the offsets of each text's spans."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class CodePointBatch:
    """A batch of texts concatenated into one code point array, each followed by a newline."""

    def __init__(self, texts: list[str]):
        joined = "".join(text + "\n" for text in texts)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        self._codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        self.kinds = _character_tables()[0].take(self._codes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def has(self, char_classes: int) -> np.ndarray:
        """Return a mask of the characters that belong to any of ``char_classes``."""
        return self.kinds & char_classes != 0

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous spans selected by ``mask``, which must exclude line breaks."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        return self.runs(~self.has(SPACE))

    def count_unspaced(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the letters in each span from scripts written without spaces between words."""
        positions = np.flatnonzero(self._codes >= _UNSPACED_SCRIPT_BOUNDS[0])
        is_unspaced = (
            np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, self._codes[positions], "right")
            % 2
            == 1
        )
        positions = positions[is_unspaced & (self.kinds[positions] == LETTER)]
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    def sentences(self) -> Spans:
        """Return the spans of sentences and lines, with surrounding whitespace trimmed."""
        is_space = self.has(SPACE)
        is_end = self.has(BREAK)
        is_end[:-1] |= self.has(STOP)[:-1] & is_space[1:]
        non_space = np.flatnonzero(~is_space)
        edges = np.searchsorted(
            non_space, np.concatenate([[0], np.flatnonzero(is_end) + 1])
        )
        non_empty = np.diff(edges) > 0
        starts = non_space[edges[:-1][non_empty]]
        ends = non_space[edges[1:][non_empty] - 1] + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each span, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self._codes)
        powers, inverse_powers = _hash_powers(max(size, TEXT_BATCH_SIZE).bit_length())
        terms = _character_tables()[1].take(self._codes)
        terms *= powers[:size]
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        return prefix_sums, inverse_powers


def iter_code_point_batches(texts: pa.Array) -> Iterator[CodePointBatch]:
    """Yield small batches of whole texts. ``texts`` must not contain nulls."""
    for batch_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy() + 1, TEXT_BATCH_SIZE
    ):
        yield CodePointBatch(texts[batch_slice].to_pylist())


def apply_text_udf(
    docs: DataFrame,
    text: str,
    return_type: str,
    function: Callable[[CodePointBatch], pa.Array],
) -> Column:
    """Apply ``function`` to whole texts to get a ``return_type`` column, treating null as empty."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(batch) for batch in iter_code_point_batches(texts)]
        )

    return apply_arrow_udf(docs, text_or_empty(text), return_type, apply_in_batches)
