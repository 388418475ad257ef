import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_toxic_text,
    junk,
    get_document_kind,
    generate_prose,
)
from tests.support.compare import collect_tuples

INPUT_SCHEMA = (
    "doc_id long, text string, score string, lot int, fingerprint int, length int"
)


def test_pipeline_packs_exactly_the_clean_deduplicated_documents(spark, corpus):
    packed_ids = {row[0] for row in collect_tuples(corpus_pipeline.run(spark, corpus))}
    assert packed_ids == {
        doc_id for doc_id in range(600) if get_document_kind(doc_id) == "clean"
    }


def test_each_stage_handles_edge_case_rows(spark, corpus, tmp_path):
    rng = random.Random(9)
    clean_rows = [(k, generate_prose(rng, 8)) for k in range(10, 50)]
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, generate_toxic_text(rng)),
        (None, generate_prose(rng, 8)),
        (5, generate_prose(rng, 9_000)),
    ]
    rows = [
        *edge_case_rows,
        *clean_rows,
        clean_rows[0],
        *((k, junk(rng)) for k in range(50, 60)),
    ]
    docs = spark.createDataFrame([(*row, None, 1, 2, 3) for row in rows], INPUT_SCHEMA)
    expected_ids = [row[0] for row in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[3], [1, 2, *range(50, 60)], [10]]
    ):
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert result_df.dtypes == docs.dtypes
        assert sorted((row[0] for row in collect_tuples(result_df)), key=str) == sorted(
            expected_ids, key=str
        )
        docs = result_df
    assert {
        row[0]
        for row in collect_tuples(corpus_pipeline.STAGES[-1][1](spark, docs, corpus))
    } == {*expected_ids}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, corpus, name, stage):
    assert (
        collect_tuples(stage(spark, spark.createDataFrame([], INPUT_SCHEMA), corpus))
        == []
    )


def test_dedup_stage_does_not_broadcast_per_band_rows(spark, corpus, moved):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, corpus)
    assert not any("band" in columns for columns in moved["BroadcastExchange"])
    assert {"node", "band", "complement"} in moved["Exchange"]
