"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.session import materialize, get_parallelism

# Maximum number of keys to salt. Any remaining key holds under 1% of the rows and is left to
# Spark's built-in skew join handling.
MAX_HOT_KEYS = 100

# Fraction of rows sampled to detect hot keys. Affects partition balance, never results.
SAMPLE_FRACTION = 0.01

# Keep salt buckets smaller than a task, so two hashing to the same partition cause little skew.
SALTS_PER_TASK = 4

# Limits how many times an as-of join replicates a long-lived version.
MAX_PERIODS = 32


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which is unique on ``keys``, via a null-safe join.

    Spark splits a skewed partition only if both join sides come directly from a shuffle, and it
    would not reshuffle a ``lookup_df`` that was just grouped by ``keys``. Joining on a struct of
    the keys forces that shuffle.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    keyed_df = lookup_df.select(F.struct(*keys).alias("lookup_key"), *value_columns)
    return rows.join(keyed_df, F.struct(*keys) == F.col("lookup_key"), how).drop(
        "lookup_key"
    )


class KeySalter:
    """Salts the most frequent values of the ``key`` column to balance a join across tasks.

    Each value gets salt buckets in proportion to its frequency, so the other side grows by at most
    a few copies per task. Frequencies come from the ``count`` column if ``rows`` is already
    aggregated, and otherwise from a sample. Either way, pass a materialized or cached DataFrame.
    """

    def __init__(self, rows: DataFrame, key: str, count: str | None = None):
        key_weights = rows.selectExpr(f"xxhash64({key}) AS hash", f"{count or 1} AS n")
        key_weights = (
            key_weights if count else key_weights.sample(SAMPLE_FRACTION, seed=0)
        )
        counts_with_total = key_weights.rollup("hash").agg(F.sum("n").alias("n"))
        counts = dict(
            counts_with_total.orderBy(F.desc("n")).limit(MAX_HOT_KEYS + 1).collect()
        )
        rows_per_salt = max(
            1, counts.pop(None, 0) / (SALTS_PER_TASK * get_parallelism(rows))
        )
        salt_counts = {
            key_hash: int(n / rows_per_salt) for key_hash, n in counts.items()
        }
        self._key = key
        self._hot = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in salt_counts.items() if n > 1
        )

    def _salts_of(self, key: str) -> str:
        return f"map({self._hot})[xxhash64({key})]" if self._hot else "NULL"

    def chosen_by(self, columns_sql: str) -> str:
        """Return SQL for a salt that is equal for rows with the same key and ``columns_sql`` values."""
        return f"coalesce(pmod(hash({columns_sql}), {self._salts_of(self._key)}), 0)"

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add ``salt`` to the large side, hashing in the partition ID to distribute duplicates."""
        return rows.selectExpr(
            "*", f"{self.chosen_by('*, spark_partition_id()')} AS salt"
        )

    def repeat(self, other_df: DataFrame, key: str | None = None) -> DataFrame:
        """Replicate each row of the other join side once per ``salt`` value of its key."""
        max_salt = f"coalesce({self._salts_of(key or self._key)}, 1) - 1"
        return other_df.selectExpr("*", f"explode(sequence(0, {max_salt})) AS salt")

    def join(
        self, rows: DataFrame, other_df: DataFrame, *extra_keys: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left or semi join of ``rows`` and ``other_df`` on the key."""
        join_keys = [self._key, *extra_keys, "salt"]
        return (
            self.spread(rows).join(self.repeat(other_df), join_keys, how).drop("salt")
        )


def null_safe_anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` are not in ``existing_df``, treating nulls as equal.

    ``existing_df`` is first filtered to the incoming keys, which avoids shuffling it if ``rows`` is
    small. Both inputs are scanned more than once, so pass materialized or cached DataFrames.
    """
    incoming, existing = (
        df.select(F.struct(*keys).alias("key")) for df in (rows, existing_df)
    )
    matched_keys = (
        KeySalter(existing, "key").join(existing, incoming, how="left_semi").distinct()
    )
    return rows.join(matched_keys, F.struct(*keys) == F.col("key"), "left_anti")


def _period_index_sql(
    micros_sql: str, boundaries: Sequence[int], offset: int = 0
) -> str:
    """Return binary search SQL that counts the sorted ``boundaries`` at or before ``micros_sql``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _period_index_sql(micros_sql, boundaries[:mid], offset)
    right_sql = _period_index_sql(micros_sql, boundaries[mid + 1 :], offset + mid + 1)
    return f"if({micros_sql} < {boundaries[mid]}L, {left_sql}, {right_sql})"


def join_catalog_as_of(
    positions: DataFrame, versions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each position to its object's latest version fetched at or before its ``timestamp``.

    ``versions`` has one row per ``norad_cat_id`` and load. The history is split into periods with
    the same number of load days, and each version is replicated to every period in which it is
    valid. Positions are compared with only one period's versions, and never time-sorted or grouped.
    """
    salter = KeySalter(positions, "norad_id")
    versions = materialize(versions, "catalog-versions")
    load_days = versions.groupBy(F.to_date("fetched_at")).agg(
        F.unix_micros(F.min("fetched_at"))
    )
    first_load_times = sorted(
        start for (start,) in load_days.select(load_days[1]).collect()
    )
    days_per_period = 1 + len(first_load_times) // MAX_PERIODS
    boundaries = first_load_times[days_per_period::days_per_period]

    first_period = _period_index_sql("unix_micros(fetched_at)", boundaries)
    last_period = _period_index_sql("unix_micros(replaced_at) - 1", boundaries)
    periods_sql = f"sequence({first_period}, if(replaced_at IS NULL, {len(boundaries)}, {last_period}))"
    version_window = Window.partitionBy("norad_cat_id").orderBy("fetched_at")
    versions_by_period = (
        versions.withColumn("replaced_at", F.lead("fetched_at").over(version_window))
        .selectExpr("*", f"explode({periods_sql}) AS version_period")
        .transform(salter.repeat, "norad_cat_id")
        .withColumnRenamed("salt", "version_salt")
    )
    bucketed_df = positions.selectExpr(
        "*", f"{_period_index_sql('unix_micros(timestamp)', boundaries)} AS period"
    )
    join_condition = F.expr(
        """norad_id = norad_cat_id AND period = version_period AND salt = version_salt
           AND fetched_at <= timestamp AND (replaced_at IS NULL OR timestamp < replaced_at)"""
    )
    version_columns = [name for name in versions.columns if name != "norad_cat_id"]
    return (
        salter.spread(bucketed_df)
        .join(versions_by_period, join_condition, how)
        .select(*positions.columns, *version_columns)
    )
