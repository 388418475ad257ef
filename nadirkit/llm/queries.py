"""Predefined queries and pipeline stages over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding, label). Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.llm.batches import text_or_empty
from nadirkit.llm.bpe import count_token_ids, round_trip
from nadirkit.llm.embedding_dedup import cluster_embeddings
from nadirkit.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from nadirkit.llm.packing import split_into_pieces, pack_pieces
from nadirkit.llm.quality import quality_score, train_quality
from nadirkit.llm.token_counts import with_token_count
from nadirkit.llm.top_k import top_k
from nadirkit.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    toxicity_score,
    train_toxicity,
)
from nadirkit.llm.vocabulary import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
TOKEN_LIMIT = 1024
TOXIC_FROM, GOOD_FROM = 0.3, 0.5

# DuckDB equivalent of ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    labels = _read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_read_table(spark, sf_dir, "documents"), labels)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _read_table(spark, sf_dir, "documents")
    return docs.withColumn(
        "trip", round_trip(docs, read_tokenizer(WORD_TOKENIZER))
    ).select(
        "doc_id",
        count_token_ids("trip.token_ids").alias("n_tokens"),
        F.sha2("trip.token_ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's class and link count at a word 5-gram Jaccard threshold of 0.8."""
    classes = cluster_by_jaccard(_read_table(spark, sf_dir, "documents"))
    return classes.withColumn("kept", F.expr("doc_id <=> class_id"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = _read_table(spark, sf_dir, "embeddings")
    return top_k(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return pack_documents(spark, _read_table(spark, sf_dir, "documents"), sf_dir)


def document_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    docs_with_counts = with_token_count(
        _read_table(spark, sf_dir, "documents"), read_tokenizer(BYTE_TOKENIZER)
    )
    return docs_with_counts.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` 25% of labels.

    ``n_offending`` counts the sentences that would flag the document on their own. The span of the
    highest-scoring one (the first, on ties) is given as a zero-based character offset and length.
    """
    docs = _read_table(spark, sf_dir, "documents")
    toxicity = score_toxicity(docs, _train_toxicity_model(spark, sf_dir), TOXIC_FROM)
    scored = docs.select("doc_id", toxicity.alias("found")).select("doc_id", "found.*")
    worst_sentence = "get(sentences, int(array_position(sentences.score, array_max(sentences.score))) - 1)"
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("sentences").alias("n_offending"),
        F.expr(f"{worst_sentence}.start AS worst_start"),
        F.expr(f"{worst_sentence}.length AS worst_length"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a model fit without labels."""
    docs = _read_table(spark, sf_dir, "documents")
    scored = docs.select(
        "doc_id", quality_score(docs, train_quality(docs)).alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= GOOD_FROM)


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links and component within its label at a 0.98 cosine threshold."""
    return cluster_embeddings(
        _read_table(spark, sf_dir, "embeddings"), 0.98, within="label"
    )


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Retained rows and the schema are unchanged. Null and empty texts are kept, and duplicates are
    kept or dropped together.
    """
    return docs.filter(
        toxicity_score(docs, _train_toxicity_model(spark, sf_dir)) < TOXIC_FROM
    )


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on ``docs`` itself.

    Retained rows and the schema are unchanged. Null and empty texts are dropped, and duplicates
    are kept or dropped together.
    """
    return docs.filter(quality_score(docs, train_quality(docs)) >= GOOD_FROM)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the minimum id in each class.

    Retained rows and the schema are unchanged. Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack ``docs``, returning each piece with its token checksum, sequence and offset.

    Every row is a document, including duplicates. A null or empty text yields only the separator.
    """
    pieces = split_into_pieces(
        docs, read_tokenizer(BYTE_TOKENIZER), SEQUENCE_TOKENS, SEPARATOR_ID
    )
    checksummed_pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_pieces, SEQUENCE_TOKENS)
