import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain, count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nadirkit.llm import queries
from nadirkit.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from nadirkit.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from nadirkit.llm.vocabulary import read_tokenizer
from tests.llm.corpus import stored
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    def can_pack(remaining: list[int], loads: tuple[int, ...]) -> bool:
        candidate_bins = (
            loads.index(load)
            for load in set(loads)
            if load + sum(remaining[:1]) <= capacity
        )
        next_states = (
            (*loads[:k], loads[k] + remaining[0], *loads[k + 1 :])
            for k in candidate_bins
        )
        return not remaining or any(
            can_pack(remaining[1:], state) for state in next_states
        )

    return next(n for n in count() if can_pack(sorted(sizes, reverse=True), (0,) * n))


def assert_valid_packing(bins: list, sizes: list[int], capacity: int) -> None:
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        0 < sum(b) <= capacity for b in bins
    )


def count_gapless_sequences(rows: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=12))
def test_small_instances_are_solved_optimally(sizes):
    bins = complete_bins(Counter(sizes), 30, steps=10**6)
    assert_valid_packing(bins, sizes, 30)
    assert (
        bin_count_lower_bound(Counter(sizes), 30)
        <= len(bins)
        == optimal_bin_count(sizes, 30)
    )


def test_bin_completion_beats_best_fit_on_triplets_and_is_valid_for_any_budget():
    rng, sizes = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(251, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    n_best_fit_bins = len(best_fit_decreasing(Counter(sizes), 1000))
    for steps in (0, 7, 500, 100_000):
        bins = complete_bins(Counter(sizes), 1000, steps)
        assert_valid_packing(bins, sizes, 1000)
        assert len(bins) <= n_best_fit_bins
    assert len(bins) < 315 < n_best_fit_bins


def test_query_splits_and_packs_every_document(spark, data):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    expected = []
    for doc_id, text in stored(data, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, stop in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            start = max(stop - 2048, 0)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )
    result_df = queries.packed_documents(spark, data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    rows = collect_dicts(result_df)
    assert_same_rows([tuple(row.values())[:5] for row in rows], expected)
    lower_bound = bin_count_lower_bound(Counter(row["length"] for row in rows), 2048)
    assert count_gapless_sequences(rows, 2048) <= lower_bound + 1


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " a" * 3),
        (4, " a" * 4),
        (4, " a" * 4),
        (5, " a" * 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'x' AS piece"
    )
    packed_df = pack_pieces(
        split_into_pieces(docs, read_tokenizer(queries.BYTE_TOKENIZER), 4, 9), 4
    )
    pieces = [(1, 0, 0, 1), (2, 0, 0, 1), (None, 0, 0, 4), (5, 0, 0, 4), (5, 1, 4, 4)]
    assert_same_rows(
        packed_df.select(packed_df.columns[:4]),
        pieces + [(4, 0, 0, 1), (4, 1, 1, 4)] * 2,
    )
    sequences = dict(collect_tuples(assemble_sequences(packed_df).drop("offsets")))
    assert len(sequences) == 6
    for row in collect_dicts(packed_df):
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(
            row["token_ids"]
        )


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces_df = spark.range(3000).selectExpr(
        "1 AS id", "3 AS length", "'old' AS offset", "2 AS row"
    )
    rows = collect_dicts(pack_pieces(pieces_df, 10, shard_pieces=500))
    assert len(rows) == 3000 and count_gapless_sequences(rows, 10) <= 1006
    assert max(Counter(row["sequence_id"] >> 32 for row in rows).values()) < 750


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert collect_tuples(pack_pieces(spark.range(0).toDF("length"), 10)) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(12).toDF("length"), 10)
