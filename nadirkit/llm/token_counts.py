"""Count BPE tokens without materializing them."""

from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nadirkit.llm.batches import (
    apply_arrow_udf,
    unpack_list_array,
    segment_sums,
    text_or_empty,
)
from nadirkit.llm.vocabulary import ChunkCache, Vocabulary

TOMBSTONE = -1


class HeapMerger:
    """Applies byte-pair merges to a word of any length in O(n log n)."""

    def __init__(self, vocabulary: Vocabulary):
        # The extra last entry is for TOMBSTONE (index -1), which never merges.
        self._ranks = [{} for _ in range(vocabulary.size + 1)]
        self._products = [merged_id for _, _, merged_id in vocabulary.merges]
        for rank, (left, right, _) in enumerate(vocabulary.merges):
            self._ranks[left][right] = rank

    def merge(self, symbols: list[int]) -> int:
        """Merge ``symbols`` in place, marking removed ones ``TOMBSTONE``; return the merge count.

        The live symbols form a doubly linked list, and a heap holds their mergeable pairs, lowest
        rank and then leftmost first. Stale heap entries are skipped when popped.
        """
        ranks = self._ranks
        merged_ids = self._products
        n_symbols = len(symbols)
        heap = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := ranks[left].get(right)) is not None
        ]
        heapify(heap)
        symbols.append(TOMBSTONE)
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))
        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[removed_pos]) != rank:
                continue
            n_merges += 1
            symbols[pos] = merged_id = merged_ids[rank]
            symbols[removed_pos] = TOMBSTONE
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged_id)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[merged_id].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        symbols.pop()
        return n_merges


class TokenCounter:
    """Counts the tokens in batches of texts as the number of initial symbols minus merges."""

    def __init__(self, tokenizer: str):
        self._vocabulary = Vocabulary(tokenizer)
        self._merge = HeapMerger(self._vocabulary).merge
        self._cache = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        offsets, chunks = self._vocabulary.chunks(texts)
        return pa.array(segment_sums(self._cache(chunks).to_numpy(), offsets))

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        chunk_offsets, words = self._vocabulary.words(chunks)
        offsets, symbols = unpack_list_array(words)
        merge_counts = [
            self._merge(symbols[start:end].tolist())
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.array(
            segment_sums(
                np.diff(offsets) - np.array(merge_counts, np.int64), chunk_offsets
            )
        )


@lru_cache(maxsize=2)
def _get_token_counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def with_token_count(
    docs: DataFrame, tokenizer: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add an ``output`` column with the token count of each full ``text``, without a shuffle.

    ``tokenizer`` comes from ``read_tokenizer``. BOS and EOS tokens are not added, and a special
    token in the text counts as one. A null or empty text has 0 tokens. All rows are preserved,
    including duplicates. An existing ``output`` column is replaced; other columns are unchanged.
    """
    counts = apply_arrow_udf(
        docs,
        text_or_empty(text),
        "long",
        lambda texts: _get_token_counter(tokenizer).count(texts),
    )
    return docs.withColumn(output, counts)
