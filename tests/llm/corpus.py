"""Synthetic documents, labels and vectors, and pure Python reference implementations."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SYLLABLES = ["ta", "ré", "mon", "il", "schu", "que", "or", "ne", "pa", "lis"]
WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)]

# Nonsense words used as placeholders for insults in the tests.
INSULTS = ["grobnik", "vlurg", "zorkwad", "plimfus", "dweeznak"]

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def words(rng: random.Random, n: int) -> list[str]:
    return rng.choices(WORDS, [1 / (rank + 5) for rank in range(len(WORDS))], k=n)


def generate_prose(rng: random.Random, n_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(5, 15))).capitalize()
        for _ in range(n_sentences)
    )
    return ". ".join(sentences) + "."


def generate_toxic_text(rng: random.Random) -> str:
    return f"{generate_prose(rng, 3)} Ta {' il '.join(rng.sample(INSULTS, 2))} mon! {generate_prose(rng, 3)}"


def junk(rng: random.Random) -> str:
    """Generate text that is deliberately corrupted in one of four ways."""
    clean_words = words(rng, 60)
    return rng.choice(
        [
            " ".join(word.upper() + "!!!" for word in clean_words),
            " ".join(word + rng.choice("#$%") * 3 for word in clean_words),
            " > ".join(clean_words),
            " ".join(word for word in clean_words[:3] for _ in range(25)),
        ]
    )


def get_document_kind(doc_id: int) -> str:
    return {0: "toxic", 1: "junk", 3: "near copy", 5: "copy"}.get(doc_id % 10, "clean")


def write_corpus(folder: Path, n_docs: int = 600) -> str:
    rng, texts = random.Random(7), []
    generators = {
        "toxic": lambda: generate_toxic_text(rng),
        "junk": lambda: junk(rng),
        "near copy": lambda: texts[-1] + " Ne.",
        "copy": lambda: texts[-1],
        "clean": lambda: generate_prose(rng, rng.randint(5, 25)),
    }
    for doc_id in range(n_docs):
        texts.append(generators[get_document_kind(doc_id)]())
    ids = list(range(n_docs))
    vectors = (
        np.random.default_rng(7).standard_normal((n_docs, 16)).astype(np.float32) / 4
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts, "source": ["web"] * n_docs},
        "labels": {
            "doc_id": ids,
            "toxic": [int(get_document_kind(k) == "toxic") for k in ids],
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": list(vectors),
            "label": [k % 2 for k in ids],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def stored(folder: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(
    ids: Sequence, items: Sequence, is_match: Callable
) -> list[tuple]:
    """Return each item's ID, connected component ID and degree by comparing all pairs."""
    components = [{k} for k in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if None not in (ids[a], ids[b]) and is_match(items[a], items[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    return [
        (k, min(ids[m] for m in component), n)
        for k, component, n in zip(ids, components, degrees)
    ]
