"""Skew-safe sorting, row numbering and lag operations within a key.

A plain window sends a whole key to one task, and one name or catalog number may hold a third of all rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.functions.times import time_bucket_start, micros
from nadirkit.operators.joins import lookup_join
from nadirkit.session import materialize, get_parallelism

BLOCK = timedelta(minutes=15)

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
ROW_BITS = 33

# Minimum rows per slice, and samples per slice for estimating boundaries. Neither affects results.
MIN_SLICE_ROWS, DRAWS_PER_SLICE = 5000, 50


def sort_skew_safe(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, splitting rows with equal sort keys across as many partitions as needed.

    Ties are broken by row position in the input partition. Each partition is first sorted by a
    content hash, so a retried task sends the same rows to the same output partitions.
    """
    presorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns))
    presorted_df = presorted_df.withColumn("place", F.monotonically_increasing_id())
    return presorted_df.orderBy(*order_by, "place").drop("place")


def with_row_index(
    df: DataFrame, key: str, order_by: Sequence[Column], index_col: str
) -> DataFrame:
    """Add ``index_col``, a zero-based row number within each key, ordered by ``order_by``.

    A single global sort splits the rows into balanced partitions (slices). Each key's row count
    per slice then determines that slice's starting offset. Null is treated as a regular key.
    """
    sorted_df = sort_skew_safe(df, key, *order_by).withColumn(
        "slot", F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "sorted").withColumn(
        "slice", F.shiftright("slot", ROW_BITS)
    )
    slice_stats = sorted_df.groupBy(key, "slice").agg(
        F.min("slot").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(Window.partitionBy(key).orderBy("slice")) - F.col(
        "n"
    )
    offsets = slice_stats.select(
        key, "slice", (preceding_count - F.col("first")).alias("shift")
    )
    joined_df = lookup_join(sorted_df, offsets, [key, "slice"])
    return joined_df.selectExpr(*df.columns, f"slot + shift AS {index_col}")


def _with_range_bucket(df: DataFrame, n_rows: int, n_slices: int) -> DataFrame:
    """Add ``slice``, assigning rows to similarly sized range buckets by their unique ``place``."""
    fraction = min(1.0, DRAWS_PER_SLICE * n_slices / max(n_rows, 1))
    sample_df = df.sample(fraction, seed=0).selectExpr(
        "sort_array(collect_list(place)) AS drawn"
    )
    boundary_sql = f"get(drawn, int(k * size(drawn) div {n_slices}))"
    boundaries_sql = f"transform(sequence(0L, {n_slices - 1}), k -> {boundary_sql})"
    bucketed_df = df.withColumns(
        {"edges": sample_df.selectExpr(boundaries_sql).scalar(), "slice": F.lit(0)}
    )
    for bit in reversed(range((n_slices - 1).bit_length())):
        candidate_sql = f"slice + {1 << bit}"
        updated_slice = F.expr(
            f"if(get(edges, {candidate_sql}) <= place, {candidate_sql}, slice)"
        )
        bucketed_df = bucketed_df.withColumn("slice", updated_slice)
    return bucketed_df.drop("edges")


def sort_with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort by ``order_by``, nulls last, and add ``index``, a zero-based row number within each key.

    Rows are shuffled once into balanced range partitions (slices), even if many are tied. A small
    aggregate counts each key's rows in earlier slices and is unioned in as a weighted offset row.
    ``df`` is scanned more than once, so pass a materialized DataFrame.
    """
    n_rows = df.count()
    n_slices = min(get_parallelism(df), 1 + n_rows // MIN_SLICE_ROWS)
    sort_key_sql = ", ".join(f"{name} IS NULL, {name}" for name in order_by)
    keyed_df = df.selectExpr("*", "monotonically_increasing_id() AS row_id")
    keyed_df = keyed_df.selectExpr("*", f"struct({sort_key_sql}, row_id) AS place")
    bucketed_df = _with_range_bucket(keyed_df, n_rows, n_slices)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - F.col("count")
    offsets = (
        bucketed_df.groupBy("slice", *keys)
        .count()
        .select("slice", *keys, preceding_count.alias("weight"))
    )
    weighted_df = bucketed_df.selectExpr(
        *df.columns, "slice", "1L AS weight", "true AS is_row"
    )
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    running_window = Window.partitionBy("slice", *keys).orderBy("is_row", *sort_exprs)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if n_slices > 1:
        weighted_df = weighted_df.unionByName(offsets, allowMissingColumns=True)
    return (
        weighted_df.repartitionById(n_slices, "slice")
        .withColumn("index", F.sum("weight").over(running_window) - 1)
        .filter("is_row")
        .select(*df.columns, "index")
        .sortWithinPartitions(*sort_exprs, "index")
    )


def _with_block_lags(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    block_window = Window.partitionBy(key, "block").orderBy(time_col)
    lags = {
        f"previous_{name}": F.lag(name).over(block_window)
        for name in (time_col, *columns)
    }
    return df.withColumns(lags).filter(
        F.col("block") == time_bucket_start(time_col, BLOCK)
    )


def with_bounded_lag(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``previous_<time_col>`` and ``previous_<column>``; null if the gap exceeds ``max_gap``.

    ``df`` has one row per key and time. Each key is split into time blocks, and rows near the end
    of a block are copied to the next. ``block`` is kept because the output is partitioned by it.
    """
    overlap_end = F.timestamp_micros(F.unix_micros(time_col) + micros(max_gap))
    blocks = F.sequence(time_bucket_start(time_col, BLOCK), overlap_end, F.lit(BLOCK))
    lagged_df = _with_block_lags(
        df.withColumn("block", F.explode(blocks)), key, time_col, columns
    )
    within_gap_sql = f"unix_micros({time_col}) - unix_micros(previous_{time_col}) <= {micros(max_gap)}"
    lag_columns = (f"previous_{name}" for name in (time_col, *columns))
    return lagged_df.withColumns(
        {name: F.expr(f"if({within_gap_sql}, {name}, NULL)") for name in lag_columns}
    )


def with_lag(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<time_col>`` and ``previous_<column>``, with no limit on the time gap.

    ``df`` has one row per key and time. Each key is split into time blocks, and only the last row
    of each block is copied to the key's next non-empty block.
    """
    bucketed_df = df.withColumn("block", time_bucket_start(time_col, BLOCK))
    last_rows = bucketed_df.groupBy(key, "block").agg(
        F.max(F.struct(time_col, *columns)).alias("last")
    )
    next_block = F.lead("block").over(Window.partitionBy(key).orderBy("block"))
    carryover_df = last_rows.select(key, next_block.alias("block"), "last.*").filter(
        "block IS NOT NULL"
    )
    combined_df = bucketed_df.unionByName(carryover_df, allowMissingColumns=True)
    return _with_block_lags(combined_df, key, time_col, columns).drop("block")
