"""Speculative BPE encoding with verification, and BPE decoding.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers, the layout
that training data loaders memory-map. Spark can measure, slice, concatenate and hash it natively.
"""

from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    unpack_binary_array,
    apply_arrow_udf,
    unpack_list_array,
    offsets_to_segment_ids,
    slice_by_weight,
    text_or_empty,
)
from nadirkit.llm.token_counts import TOMBSTONE, HeapMerger
from nadirkit.llm.vocabulary import CHAR_TO_BYTE, ChunkCache, Vocabulary

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Longer words are merged individually with a heap, because the vectorised merge is quadratic.
SHORT_WORD_LENGTH = 48

# Number of symbols processed at a time, chosen so that the arrays fit in the CPU cache.
SYMBOLS_PER_BATCH = 2**17

_NO_MERGE_RANK = 2**30


class Encoder:
    """Encodes batches of texts.

    A token sequence is a word's BPE encoding if and only if every adjacent pair is *compatible*:
    merging the pair's own symbols reproduces that pair. The encoder proposes a cheap greedy longest
    match for every word, verifies all pairs at once, and runs BPE merges only on words that fail.
    """

    def __init__(self, tokenizer: str):
        self._vocabulary = vocabulary = Vocabulary(tokenizer)
        self._size = vocabulary.size
        self._left, self._right, self._product = np.array(
            vocabulary.merges, np.int64
        ).T.copy()
        self._pairs = pd.Index(self._left * self._size + self._right)
        ranks = np.arange(len(self._pairs))
        self._born = np.full(self._size, -1)
        self._born[self._product] = ranks
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._product] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("Each token must come from one merge of earlier tokens.")
        self._branches, self._spelt = self._build_trie(ranks)
        self._merge_long = HeapMerger(vocabulary).merge
        self._cache = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        text_offsets, chunks = self._vocabulary.chunks(texts)
        offsets, data = unpack_binary_array(self._cache(chunks))
        return to_binary_array(offsets[text_offsets], data)

    def _build_trie(self, ranks: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens reachable by merging, with edges keyed by (node, symbol).

        Return the edge keys and the token completed by each edge (``TOMBSTONE`` if none). A single
        symbol is its own node, and edge *n* leads to node ``size + n``.
        """
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        compatible = self._compatible(self._left, self._right, ranks)
        edges, edge_tokens = {}, {}
        for (left, right, token), is_compatible in zip(
            self._vocabulary.merges, compatible
        ):
            if is_compatible and left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    edge = edges.setdefault(node * self._size + symbol, len(edges))
                    node = self._size + edge
                edge_tokens[edge] = token
        return pd.Index(list(edges)), np.array(
            [edge_tokens.get(n, TOMBSTONE) for n in edges.values()]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        ranks[ranks < 0] = _NO_MERGE_RANK
        return ranks

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, per pair, that no merge ranked below ``rank_limit`` crosses the token boundary.

        Merges adjacent to the boundary are undone in reverse order. After each step, the two tokens
        at the boundary must not be mergeable before the merge that was just undone.
        """
        compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            crosses_boundary = self._rank(left, right) < rank_limit
            compatible[indices[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            latest_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~crosses_boundary & (latest_rank >= 0))
            indices = indices[active]
            latest_rank = latest_rank[active]
            on_right = (right_rank >= left_rank)[active]
            left = np.where(on_right, left[active], self._right[latest_rank])
            right = np.where(on_right, self._left[latest_rank], right[active])
            # Ties go to the leftmost merge, so a merge across the boundary precedes one to its right.
            rank_limit = latest_rank + on_right
        return compatible

    def _propose(self, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return greedy longest-match tokens at their start positions, ``TOMBSTONE`` elsewhere."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts, node = np.arange(len(symbols)), symbols
        longest_match = symbols.copy()
        match_ends = starts + 1
        for depth in count(1):
            active = np.flatnonzero((node >= 0) & (starts + depth < word_ends[starts]))
            if not len(active):
                break
            starts = starts[active]
            edge = self._branches.get_indexer(
                node[active] * self._size + symbols[starts + depth]
            )
            node = np.where(edge < 0, TOMBSTONE, edge + self._size)
            token = self._spelt[edge]
            matched = np.flatnonzero((edge >= 0) & (token >= 0))
            longest_match[starts[matched]], match_ends[starts[matched]] = (
                token[matched],
                starts[matched] + depth + 1,
            )
        tokens = np.full(len(symbols), TOMBSTONE)
        starts = offsets[:-1]
        while len(starts):
            tokens[starts] = longest_match[starts]
            starts = match_ends[starts][match_ends[starts] < word_ends[starts]]
        return tokens

    def _merge_short(self, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Run vectorised BPE over many words, merging each word's lowest-ranked pair per step."""
        tokens = np.full(len(symbols), TOMBSTONE)
        positions = np.arange(len(symbols))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < _NO_MERGE_RANK
            indices = best[has_merge] & 0xFFFFFFFF
            keep_mask = np.repeat(has_merge, lengths)
            tokens[positions[~keep_mask]] = symbols[~keep_mask]
            symbols[indices], keep_mask[indices + 1] = (
                self._product[ranks[indices]],
                False,
            )
            ranks[indices - 1] = self._rank(symbols[indices - 1], symbols[indices])
            ranks[indices] = self._rank(
                symbols[indices], symbols.take(indices + 2, mode="clip")
            )
            active = np.flatnonzero(keep_mask)
            lengths = lengths[has_merge] - 1
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
        return tokens

    def _encode_words(self, words: pa.ListArray) -> pa.Array:
        offsets, symbols = unpack_list_array(words)
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        symbol_word_ids = offsets_to_segment_ids(offsets)
        tokens = self._propose(offsets, symbols)
        proposed = tokens[tokens >= 0]
        token_word_ids = symbol_word_ids[tokens >= 0]
        boundaries = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        compatible = self._compatible(
            proposed[boundaries],
            proposed[boundaries + 1],
            np.full(len(boundaries), _NO_MERGE_RANK),
        )
        failed = (
            np.bincount(token_word_ids[boundaries[~compatible]], minlength=len(words))
            > 0
        )

        failed_short = failed & (lengths <= SHORT_WORD_LENGTH)
        fallback_indices = np.flatnonzero(failed_short[symbol_word_ids])
        tokens[fallback_indices] = self._merge_short(
            lengths[failed_short], symbols[fallback_indices]
        )
        for word_id in np.flatnonzero(failed & ~failed_short):
            span = slice(offsets[word_id], offsets[word_id + 1])
            self._merge_long(merged := symbols[span].tolist())
            tokens[span] = merged
        is_token = tokens >= 0
        return to_binary_array(
            lengths_to_offsets(is_token)[offsets] * ID_BYTES,
            tokens[is_token].astype(ID_TYPE),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        chunk_offsets, words = self._vocabulary.words(chunks)
        batches = slice_by_weight(words.value_lengths().to_numpy(), SYMBOLS_PER_BATCH)
        encoded = pa.chunked_array(
            [self._encode_words(words[batch]) for batch in batches], pa.binary()
        )
        offsets, data = unpack_binary_array(encoded.combine_chunks())
        return to_binary_array(offsets[chunk_offsets], data)


class Decoder:
    """Decodes batches of packed token ids."""

    def __init__(self, tokenizer: str):
        vocabulary = Vocabulary(tokenizer)
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {vocabulary.decoder} is not supported.")
        self._separator = b"" if vocabulary.decoder else b" "
        token_bytes = [None] * (vocabulary.size + 1)
        for token, token_id in vocabulary.ids.items():
            is_byte_level = vocabulary.decoder and CHAR_TO_BYTE.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed token id sequence to text."""
        offsets, data = unpack_binary_array(packed_ids)
        ids = data.view(ID_TYPE)
        is_known = self._known.take(ids, mode="clip")
        tokens = to_list_array(
            lengths_to_offsets(is_known)[offsets // ID_BYTES],
            self._spellings.take(ids[is_known]),
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


@lru_cache(maxsize=2)
def _get_decoder(tokenizer: str) -> Decoder:
    return Decoder(tokenizer)


def encode(
    docs: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Encode ``text_column`` as packed token ids in ``output_column``, without a shuffle.

    ``tokenizer`` comes from ``read_tokenizer``. No tokens are added and there is no truncation or
    padding. Special token strings in the text map to their ids. Null or empty text yields no ids.
    All rows, including duplicates, and all columns other than ``output_column`` are preserved.
    """
    ids = apply_arrow_udf(
        docs,
        text_or_empty(text_column),
        "binary",
        lambda batch: _get_encoder(tokenizer).encode(batch),
    )
    return docs.withColumn(output_column, ids)


def decode(
    df: DataFrame,
    tokenizer: str,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode the packed ids in ``ids_column`` into ``output_column``, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Unknown ids are skipped, invalid
    UTF-8 becomes U+FFFD and null becomes an empty string. Rows and columns are preserved as in
    ``encode``.
    """
    packed_ids = F.coalesce(F.col(ids_column), F.lit(b""))
    texts = apply_arrow_udf(
        df, packed_ids, "string", lambda batch: _get_decoder(tokenizer).decode(batch)
    )
    return df.withColumn(output_column, texts)


def round_trip(docs: DataFrame, tokenizer: str, text_column: str = "text") -> Column:
    """Return a struct column with each document's encoded ``token_ids`` and ``decoded`` text.

    Unlike ``encode`` followed by ``decode``, this needs only one Python worker per task.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(tokenizer).encode(texts)
        decoded = _get_decoder(tokenizer).decode(ids)
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return_type = "struct<token_ids: binary, decoded: string>"
    return apply_arrow_udf(
        docs, text_or_empty(text_column), return_type, encode_and_decode
    )


def count_token_ids(packed_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(packed_ids) / ID_BYTES).cast("long")


def unpack_token_ids(packed_ids: Column | str) -> Column:
    """Convert a packed binary value to an array of token ids."""

    def parse_token_id(hex_digits: Column) -> Column:
        return F.conv(
            F.regexp_replace(hex_digits, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("long")

    return F.transform(
        F.regexp_extract_all(F.hex(packed_ids), F.lit(".{8}"), 0), parse_token_id
    )
