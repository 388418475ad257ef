"""Pack tokenised documents into training sequences without splitting documents that fit."""

import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    prepare_session,
)
from nadirkit.llm.bin_completion import complete_bins
from nadirkit.llm.bpe import ID_BYTES, encode
from nadirkit.session import materialize, get_parallelism

# Target number of pieces packed per task. Each shard can leave about one sequence partly empty.
PIECES_PER_SHARD = 32_768

# Search budget per piece. A smaller budget may use more sequences, but still places every piece.
STEPS_PER_PIECE = 60
MIN_SEARCH_STEPS = 200_000


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int,
    separator: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece``, ``start``, ``length`` and packed ``token_ids`` of each piece.

    ``separator`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split; the first piece may be shorter and the rest are
    full. Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoded = encode(docs.select(id_column, text).toDF("id", "text"), tokenizer)
    ids_with_separator = F.concat(
        "token_ids", F.lit(separator.to_bytes(ID_BYTES, "little"))
    )
    last_index = f"(length(ids) div {ID_BYTES} - 1)"
    return (
        encoded.select("id", ids_with_separator.alias("ids"))
        .selectExpr(
            "*", f"explode(sequence(0, int({last_index} div {capacity}))) AS piece"
        )
        .selectExpr("*", f"{last_index} % {capacity} + 1 + piece * {capacity}L AS stop")
        .selectExpr("*", f"greatest(stop - {capacity}, 0) AS start")
        .selectExpr(
            f"id AS `{id_column}`",
            "piece",
            "start",
            "stop - start AS length",
            f"substr(ids, start * {ID_BYTES} + 1, (stop - start) * {ID_BYTES}) AS token_ids",
        )
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([("length", "ascending"), ("lot", "ascending")])
    max_steps = MIN_SEARCH_STEPS + STEPS_PER_PIECE * len(shard)
    bins = complete_bins(Counter(shard["length"].to_pylist()), capacity, max_steps)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets([len(items) for items in bins])
    token_offsets = lengths_to_offsets(lengths)
    length_order = np.argsort(lengths, kind="stable")
    bin_indices = offsets_to_segment_ids(bin_offsets)[length_order]
    return pa.table(
        {
            "row": shard["row"],
            "sequence_id": shard["shard"][0].as_py() << 32 | bin_indices,
            "offset": token_offsets[length_order]
            - token_offsets[bin_offsets[bin_indices]],
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. ``length`` must be 1 to ``capacity``.

    Rows, including duplicates, are hash-partitioned evenly into shards. Each shard is packed by
    bin completion, which never uses more sequences than best-fit decreasing. Existing columns with
    either output name are replaced. Other columns are passed through and shuffled once.
    """
    prepare_session(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    n_pieces, n_valid = pieces.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {capacity}."
        )
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))
    sharded = pieces.selectExpr(
        "struct(*) AS row", "length", "xxhash64(*, _metadata.row_index) AS lot"
    ).withColumn("shard", F.pmod("lot", F.lit(n_shards)))
    output_schema = sharded.selectExpr(
        "row", "lot AS sequence_id", "lot AS offset"
    ).schema
    return (
        sharded.repartition(max(n_shards, get_parallelism(sharded)), "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, capacity), output_schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``token_ids`` and piece ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, token_ids))) AS parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.offset AS offsets",
        )
    )
