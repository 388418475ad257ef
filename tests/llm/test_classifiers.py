"""Tests for the toxicity and quality models, evaluated on rows without training labels."""

import base64
import random
import zlib

import numpy as np
import pytest

from nadirkit.llm import queries
from nadirkit.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    quality_score,
    train_quality,
)
from nadirkit.llm.text import CodePointBatch
from nadirkit.llm.toxicity import find_toxic_sentences, toxicity_score, train_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    INSULTS,
    junk,
    get_document_kind,
    get_executed_plan,
    generate_prose,
    stored,
    words,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples


def table(spark, folder: str, name: str):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scores(spark, scorer, model, texts: list) -> list[float]:
    docs = spark.createDataFrame(
        [(None, t, "x") for t in texts], f"{DOCUMENT_SCHEMA}, score string"
    )
    return [score for (score,) in collect_tuples(docs.select(scorer(docs, model)))]


@pytest.fixture(scope="module")
def toxicity(spark, corpus):
    return train_toxicity(
        table(spark, corpus, "documents"), table(spark, corpus, "labels")
    )


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    texts = ["", " One. Two 3.5!  Three\nfour", "\n", "一。二。", "..."]
    starts, ends, doc_offsets = CodePointBatch(texts).sentences()
    joined = "\n".join(texts)
    actual = [joined[start:end] for start, end in zip(starts, ends)]
    assert actual == ["One.", "Two 3.5!", "Three", "four", "一。", "二。", "..."]
    assert doc_offsets.tolist() == [0, 0, 4, 4, 6, 7]


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    rows = collect_dicts(queries.toxicity_scores(spark, corpus))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    )
    assert all(
        r["predicted"] == (get_document_kind(r["doc_id"]) == "toxic") for r in rows
    )
    texts = dict(stored(corpus, "documents", "doc_id", "text"))
    for row in rows:
        assert (
            (row["n_offending"] > 0)
            == (row["worst_start"] is not None)
            == row["predicted"]
        )
        if row["predicted"]:
            worst_sentence = texts[row["doc_id"]][row["worst_start"] :][
                : row["worst_length"]
            ]
            assert (
                any(insult in worst_sentence.lower() for insult in INSULTS)
                and ". " not in worst_sentence
            )

    flip_held_out_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels = table(spark, corpus, "labels").selectExpr("doc_id", flip_held_out_expr)
    labels.write.save(f"{tmp_path}/labels.parquet")
    table(spark, corpus, "documents").repartition(3).write.save(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), [(*r.values(),) for r in rows]
    )


def test_held_out_accuracy_on_realistic_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = {
        row[0]: row[1:]
        for row in stored(folder, "labels", "doc_id", "toxic", "quality")
    }
    toxicity_results = collect_tuples(
        queries.toxicity_scores(spark, folder).filter("held_out")
    )
    toxicity_results = np.array(
        [(labels[row[0]][0], row[3]) for row in toxicity_results if row[0] in labels],
        bool,
    )
    assert (
        toxicity_results[toxicity_results[:, 0], 1].mean() > 0.9
        and toxicity_results[~toxicity_results[:, 0], 1].mean() < 0.015
    )

    quality_results = collect_tuples(queries.quality_scores(spark, folder))
    quality_results = np.array(
        [(labels[row[0]][1], row[2]) for row in quality_results if row[0] in labels],
        bool,
    )
    assert (
        quality_results[quality_results[:, 0], 1].mean() > 0.998
        and quality_results[~quality_results[:, 0], 1].mean() < 0.03
    )


def test_long_text_is_flagged_only_if_it_has_a_toxic_sentence(spark, toxicity):
    long_text = generate_prose(random.Random(1), 30_000)
    texts = [
        None,
        "",
        "...",
        long_text,
        f"{long_text} Ta {INSULTS[0].upper()}",
        *[f"({INSULTS[1]})"] * 2,
    ]
    actual = scores(spark, toxicity_score, toxicity, texts)
    assert max(actual[:4]) < 0.05 and min(actual[4:]) > 0.5 and actual[5] == actual[6]


def test_finds_toxic_sentence_spans(spark, toxicity):
    text = f"Ré 😀 mon. Il {INSULTS[2]} ta!\nQue or ne.\n {INSULTS[3]}"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "Ta il.")], DOCUMENT_SCHEMA)
    result_df = find_toxic_sentences(
        docs.selectExpr("*", "0 AS start"), toxicity, 0.5
    ).drop("score")
    sentences = [f"Il {INSULTS[2]} ta!", INSULTS[3]]
    assert collect_tuples(result_df) == [
        (1, text.index(s), len(s), s) for s in sentences
    ]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(
    spark, corpus
):
    text = f"{generate_prose(random.Random(2), 20)} Bystander ta. Il {INSULTS[0]}."
    duplicates_df = spark.createDataFrame(
        [(-k, f"{text} w{k}") for k in range(1, 300)], DOCUMENT_SCHEMA
    )
    docs = table(spark, corpus, "documents").drop("source").union(duplicates_df)
    null_labels_df = spark.createDataFrame(
        [(None, 1), (2, None)], "doc_id long, toxic long"
    )
    labels = table(spark, corpus, "labels").union(
        duplicates_df.selectExpr("doc_id", "1")
    )
    labels = labels.union(null_labels_df)
    actual = scores(
        spark, toxicity_score, train_toxicity(docs, labels), ["Bystander", INSULTS[0]]
    )
    assert actual[0] < 0.05 and actual[1] > 0.5


def test_learns_all_toxic_terms_despite_oversized_training_document(spark, corpus):
    oversized_df = spark.createDataFrame(
        [(-1, f"{' '.join(INSULTS)}. " * 30_000)], DOCUMENT_SCHEMA
    )
    docs = table(spark, corpus, "documents").drop("source").union(oversized_df)
    labels = table(spark, corpus, "labels").union(
        oversized_df.selectExpr("doc_id", "1")
    )
    model = train_toxicity(docs, labels, max_uses=20_000)
    clean_score, *toxic_scores = scores(
        spark, toxicity_score, model, ["Ta il mon.", *INSULTS]
    )
    assert clean_score < 0.05 and min(toxic_scores) > 0.5


def test_models_trained_on_empty_input_accept_text(spark):
    empty_df = spark.createDataFrame([], f"{DOCUMENT_SCHEMA}, toxic int")
    assert (
        scores(spark, toxicity_score, train_toxicity(empty_df, empty_df), ["Ta."])[0]
        < 0.05
    )
    assert scores(spark, quality_score, train_quality(empty_df), ["Ta."])[0] > 0.5


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.6])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.8, 0.55])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        np.hstack(model),
        np.hstack([0.7, accuracy_on_good, accuracy_on_bad]),
        atol=0.015,
    )


def test_quality_model_learns_from_small_unlabeled_sample(spark, corpus):
    model = train_quality(table(spark, corpus, "documents"), sample_words=30_000)
    rng = random.Random(3)
    good_texts = [*(generate_prose(rng, n) for n in (1, 2, 10, 20_000)), "Ta."]
    bad_texts = [junk(rng) for _ in range(30)]
    actual = scores(
        spark, quality_score, model, [None, "", " \n", *good_texts, *bad_texts]
    )
    assert actual[:3] == [0, 0, 0] and min(actual[3:8]) > 0.5 and max(actual[8:]) < 0.5


def test_duplicates_do_not_change_quality_model(spark, corpus):
    docs = table(spark, corpus, "documents").select("text")
    duplicates_df = spark.createDataFrame(
        [(junk(random.Random(4)),)] * 5000, "text string"
    )
    baseline, with_duplicates = (
        train_quality(docs.union(duplicates_df.limit(n)), "text", 30_000)
        for n in (1, 5000)
    )
    assert baseline.bias == with_duplicates.bias and np.array_equal(
        baseline.weights, with_duplicates.weights
    )


@pytest.mark.parametrize("n_shouted", [300, 3000])
def test_rejects_all_junk_types_when_one_dominates_training_data(
    spark, corpus, n_shouted
):
    rng = random.Random(5)
    uppercase_rows = [("!!! ".join(words(rng, 60)).upper(),) for _ in range(n_shouted)]
    docs = table(spark, corpus, "documents").select("text")
    model = train_quality(
        docs.union(spark.createDataFrame(uppercase_rows, "text string"))
    )
    good_texts = ["Ta.", *(generate_prose(rng, n) for n in (1, 2, 10))]
    bad_texts = [junk(rng) for _ in range(30)]
    actual = scores(spark, quality_score, model, good_texts + bad_texts)
    assert min(actual[:4]) > 0.5 > max(actual[4:])


def generate_junk_blobs(rng: random.Random) -> list[str]:
    # Synthetic test data: random bytes and characters that encode nothing.
    blob = base64.b64encode(rng.randbytes(3000)).decode()
    return [
        blob,
        blob[:250],
        f"{generate_prose(rng, 4)} {blob}",
        base64.encodebytes(rng.randbytes(600)).decode(),
        rng.randbytes(500).hex(),
        "".join(rng.choices("#$%&*+=", k=1000)),
        "".join(words(rng, 300)),
    ]


@pytest.mark.parametrize("n_seen", [0, 10])
def test_rejects_junk_blobs_but_accepts_urls_and_unspaced_scripts(
    spark, corpus, n_seen
):
    rng = random.Random(6)
    # Synthetic test data: a URL, and prose in scripts written without spaces.
    url = f"https://example.org/{'/'.join(words(rng, 15))}"
    unspaced_texts = [
        "今天天气很好，我们一起去公园散步。" * 30,
        "วันนี้อากาศดีเราจึงไปเดินเล่นที่สวน" * 10,
    ]
    training_texts = [text for _ in range(n_seen) for text in generate_junk_blobs(rng)]
    training_texts += [f"{generate_prose(rng, 8)} {url}" for _ in range(100)]
    docs = table(spark, corpus, "documents").select("text")
    model = train_quality(
        docs.union(spark.createDataFrame(zip(training_texts), "text string"))
    )
    good_texts = ["Ta.", f"{generate_prose(rng, 5)} {url}", *unspaced_texts]
    actual = scores(spark, quality_score, model, good_texts + generate_junk_blobs(rng))
    assert min(actual[:4]) > 0.5 > max(actual[4:])


def test_rules_abstain_only_when_word_and_character_counts_are_both_low(spark):
    def fit_prior(text: str) -> float:
        return train_quality(
            spark.createDataFrame([(text,)], "text string")
        ).labels.prior

    assert (
        max(fit_prior("#" * 1000), fit_prior(f"{'#' * 30} " * 10))
        < fit_prior("#" * 30)
        == fit_prior("")
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scoring_runs_in_one_pass_without_shuffle(spark, corpus, query):
    plan = get_executed_plan(query(spark, corpus))
    assert plan.count("over_batch") == 1 and "Exchange" not in plan
