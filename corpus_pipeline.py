"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last is a filter that returns a
subset of ``docs`` without modifying the rows.
"""

from pyspark.sql import DataFrame, SparkSession

from nadirkit.llm import queries
from nadirkit.session import materialize

STAGES = [
    ("toxicity", queries.without_toxic),
    ("quality", queries.without_junk),
    ("near_duplicates", queries.without_near_duplicates),
    ("packing", queries.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
