"""Test token encoding, decoding and counting against the tokenizers library."""

import json
import random
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nadirkit.llm import queries, vocabulary
from nadirkit.llm.bpe import Decoder, Encoder, decode, encode, unpack_token_ids
from nadirkit.llm.token_counts import TokenCounter, with_token_count
from nadirkit.llm.vocabulary import ChunkCache, Vocabulary, read_tokenizer
from tests.llm.corpus import get_executed_plan, stored
from tests.support.compare import assert_same_rows, collect_tuples

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER]
)

# Synthetic edge cases for the pre-tokenization and normalisation rules.
FRAGMENTS = [
    *"aeltsAZ19 \n\t\r'!.<|>=\x00\x1c\x7f",
    *"éßàÿÉİΣ日。😀\u0301\u0338\u0085\u00a0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\ufeff",
    *(
        "'s",
        "'LL",
        "  ",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "text|>",
    ),
]


@cache
def tools(name: str):
    spec = read_tokenizer(name)
    return Tokenizer.from_str(spec), Encoder(spec), Decoder(spec), TokenCounter(spec)


def expected_ids(name: str, text: str | None) -> list[int]:
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference(name: str, texts: list[str]) -> None:
    reference, encoder, decoder, counter = tools(name)
    batch = pa.array(texts, pa.string())
    ids = [expected_ids(name, text) for text in texts]
    encoded = encoder.encode(batch)
    assert encoded.to_pylist() == [*map(packed, ids)]
    assert counter.count(batch).to_pylist() == [*map(len, ids)]
    assert decoder.decode(encoded).to_pylist() == reference.decode_batch(ids, False)


@parametrize_tokenizers
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference(name, texts)


@parametrize_tokenizers
def test_mixed_edge_case_fragments_match_reference(name):
    rng = random.Random(1)
    assert_matches_reference(
        name,
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(4000)],
    )


@parametrize_tokenizers
def test_repeated_characters_and_long_words_match_reference(name):
    long_word = "".join(random.Random(2).choices("etaoinshr", k=60_000))
    runs = [char * n for char in "a!0 é\n" for n in range(1, 70)]
    assert_matches_reference(name, [*runs, long_word, "a" * 50_001, "ab" * 9_000])


@parametrize_tokenizers
def test_single_and_paired_vocabulary_tokens_match_reference(name):
    reference = tools(name)[0]
    tokens = [
        reference.decode([k]).removesuffix("</w>")
        for k in range(reference.get_vocab_size())
    ]
    shuffled = random.Random(3).sample(tokens, len(tokens))
    assert_matches_reference(
        name,
        ["\n".join(tokens), "\n".join(a + b.strip() for a, b in zip(tokens, shuffled))],
    )


def test_falls_back_to_bpe_merge_only_when_candidate_tokenization_fails(monkeypatch):
    encoder = Encoder(read_tokenizer(queries.BYTE_TOKENIZER))
    merged_lengths = []
    original_merge = encoder._merge_short
    monkeypatch.setattr(
        encoder,
        "_merge_short",
        lambda n, s: merged_lengths.extend(n) or original_merge(n, s),
    )
    encoder.encode(pa.array(["the quick brown fox"]))
    assert merged_lengths == []
    encoder.encode(pa.array([" thereinafterwhtion"]))
    assert merged_lengths == [19]


@parametrize_tokenizers
def test_decoding_random_and_unknown_ids_matches_reference(name):
    reference, _, decoder, _ = tools(name)
    rng = random.Random(4)
    ids = [
        [rng.randrange(rng.choice([256, 52_000])) for _ in range(k % 9)]
        for k in range(2000)
    ]
    actual = decoder.decode(pa.array([*map(packed, ids)])).to_pylist()
    assert actual == reference.decode_batch(ids, False)


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHED_CHUNKS", 2)
    cache_misses = []
    chunk_cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks.to_pylist()) or chunks
    )
    for chunks in ("aaabbc", "cab"):
        assert chunk_cache(pa.array(chunks)).to_pylist() == list(chunks)
    assert cache_misses == list("abcc")


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_rejects_unsupported_pre_tokenizer_config(change):
    spec = json.loads(read_tokenizer(queries.BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="reach across"):
        Vocabulary(json.dumps(spec | {"pre_tokenizer": spec["pre_tokenizer"] | change}))


@pytest.mark.parametrize(
    "texts", [[], [None, "", *["Zwei  Wörter\n"] * 2, "x " * 99_999]]
)
def test_round_trip_handles_edge_cases_and_column_name_collisions(spark, texts):
    name = queries.BYTE_TOKENIZER
    tokenizer = read_tokenizer(queries.BYTE_TOKENIZER)
    schema = "text string, token_ids int, decoded int, n_tokens string"
    docs_df = spark.createDataFrame([(text, 1, 2, "3") for text in texts], schema)
    result_df = with_token_count(
        decode(encode(docs_df, tokenizer), tokenizer), tokenizer
    )
    actual = collect_tuples(
        result_df.select("text", unpack_token_ids("token_ids"), "decoded", "n_tokens")
    )
    assert actual == [
        (t, ids := expected_ids(name, t), t or "", len(ids)) for t in texts
    ]


def test_round_trip_query_hashes_every_document_and_encodes_once(spark, data):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = expected_ids(queries.WORD_TOKENIZER, text)
        decoded = tools(queries.WORD_TOKENIZER)[0].decode(ids, False).encode()
        return (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    result_df = queries.token_round_trip(spark, data)
    assert get_executed_plan(result_df).count(
        "over_batch"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df,
        [
            build_expected_row(*row)
            for row in stored(data, "documents", "doc_id", "text")
        ],
    )


def test_document_lengths_query_matches_reference(spark, data):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        n_tokens = len(expected_ids(queries.BYTE_TOKENIZER, text))
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024

    expected = [
        build_expected_row(*row) for row in stored(data, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.document_lengths(spark, data), expected)
