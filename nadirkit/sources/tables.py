"""Plain partitioned Parquet tables with idempotent writes and recovery from interrupted rewrites.

Each write goes to its own partitions::

    <table>/day=2025-03-14/series=<writer>-<number>/batch=<number>/part-*.parquet

An append is therefore a dynamic partition overwrite: other partitions are untouched, and a replay
overwrites its own output. Rows are deleted by running ``INSERT OVERWRITE`` on their partitions
after the replacement rows are written. Any Parquet reader can read the table. Concurrent appends
are safe, but only one job may rewrite at a time.
"""

import hashlib
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.schemas import Fields, to_ddl
from nadirkit.session import cached, configure, get_footer_session, create_empty_df
from nadirkit.sources.files import Folder

# Predicate on day partitions. It receives ``None`` for the partition of null timestamps.
DayFilter = Callable[[date | None], bool]
Transform = Callable[[DataFrame], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of a writer's consecutive batches per series. One statement can overwrite a whole series.
SERIES_BATCHES = 32

# Placeholder writer name for writes without a batch. Each such write is a complete series.
ONE_OFF_WRITER = "once"

# Stores the schema for sessions whose catalog lacks it, and marks the directory as a table.
LAYOUT_FILE = "_layout.json"

# Recovery marker recording which partitions to delete if the current rewrite is interrupted.
REDUNDANT_FILE = "_redundant.json"


class Batch(NamedTuple):
    """Identifies a write so that retrying it does not duplicate rows."""

    writer: str
    number: int = 0

    @property
    def key(self) -> str:
        """The batch's partition path, relative to the day partition."""
        writer_hash = hashlib.sha256(self.writer.encode()).hexdigest()[:20]
        return f"series=w{writer_hash}-{self.number // SERIES_BATCHES:010}/batch={self.number}"

    @property
    def follows_a_series(self) -> bool:
        """Whether this is the first batch after a complete series."""
        return self.number > 0 and self.number % SERIES_BATCHES == 0


class ConcurrentChangeError(RuntimeError):
    """Another job already replaced the same rows. Nothing was changed; retry the job."""


def get_writer_prefix(partition: str) -> str:
    """Extract the writer prefix from a partition path or batch key."""
    return partition.partition("series=")[2].partition("-")[0]


def _parse_partition_date(folder: str) -> date | None:
    day = folder.removeprefix("day=")
    return None if day == NULL_PARTITION else date.fromisoformat(day)


def _get_parent_partition(partition: str) -> str:
    return partition.rpartition("/")[0]


def _partition_clause(partition: str, *dynamic_cols: str) -> str:
    """Build a SQL ``PARTITION`` clause from a partition path and any dynamic partition columns."""
    static_specs = (
        re.sub("=([^/]+)", r" = '\1'", partition)
        .replace(f"'{NULL_PARTITION}'", "NULL")
        .split("/")
    )
    return f"PARTITION ({', '.join([*static_specs, *dynamic_cols])})"


class Table:
    """A Parquet table at ``path`` with the database-qualified SQL name ``name``.

    If ``daily_by`` is given, the table is partitioned by the UTC date of that timestamp column. The
    layout arguments apply only to new tables; an existing table keeps its stored layout. With
    ``fields``, a missing table reads as empty. Otherwise the schema comes from the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        fields: Fields | None = None,
        *,
        daily_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.path = path
        self.name = name
        self._folder = Folder(spark, path)
        self._fields = fields
        self._daily_by = daily_by
        self._sorted_by = sorted_by
        self._exists = False

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        if not self._exists and self._folder.exists(LAYOUT_FILE):
            layout = json.loads(self._folder.read_text(LAYOUT_FILE))
            (self._fields, self._daily_by, self._sorted_by), self._exists = layout, True
        return self._exists

    def create(self, fields: Fields | None = None) -> "Table":
        """Create the table if it does not exist. Raise if the directory contains unrelated data."""
        if not self.exists():
            if self._folder.names() and not self.exists():
                raise FileExistsError(
                    f"{self.path} holds files that belong to no table."
                )
            self._fields, self._exists = self._fields or fields, True
            layout = [self._fields, self._daily_by, self._sorted_by]
            self._folder.write_text(LAYOUT_FILE, json.dumps(layout), keep_existing=True)
        return self

    def register(self) -> "Table":
        """Register the table in the Spark catalog and sync partitions written by any process."""
        self.create()._declare()
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        return self

    def partitions(self, days: DayFilter | None = None) -> list[str]:
        """List the table's partitions, optionally filtered by day."""
        series_dirs = self._series(days)
        return [
            f"{folder}/{name}"
            for folder in series_dirs
            for name in self._folder.names(folder)
        ]

    def settled(self, partitions: Sequence[str]) -> list[str]:
        """Filter ``partitions`` to those in complete series, which will not be replayed."""
        latest_by_writer = {
            get_writer_prefix(name): name
            for name in sorted(map(basename, self._series()))
        }
        active_series = {
            name
            for writer, name in latest_by_writer.items()
            if writer != ONE_OFF_WRITER
        }
        return [
            part
            for part in partitions
            if basename(_get_parent_partition(part)) not in active_series
        ]

    def partitions_of(self, batch: Batch) -> list[str]:
        """List the partitions written by ``batch``."""
        return self._with_key(batch.key)

    def rewritable(self, days: DayFilter | None = None) -> list[str]:
        """Complete or roll back any interrupted rewrite, then list the partitions."""
        if self.exists() and self._folder.exists(REDUNDANT_FILE):
            if marker := json.loads(self._folder.read_text(REDUNDANT_FILE)):
                self._empty(
                    marker.get("replaced") or self._with_key(marker["unfinished"])
                )
                self._folder.write_text(REDUNDANT_FILE, "{}")
        return self.partitions(days)

    def load(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given ``partitions``. The DataFrame is valid until they are rewritten."""
        if not (self.exists() or self._fields):
            raise FileNotFoundError(f"No table has been written at {self.path}")
        if not partitions:
            return create_empty_df(self.spark, self._fields)
        reader = self.spark.read.schema(to_ddl(self._fields)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))

    def read(self, days: DayFilter | None = None) -> DataFrame:
        """Read the table's current contents, pruning day partitions before listing files."""
        return self.load(self._days(days))

    def count(self, days: DayFilter | None = None, also: Sequence[str] = ()) -> int:
        """Count the rows in the table, or in the selected days plus the partitions in ``also``.

        Only the Parquet footers are read.
        """
        paths = [f"{self.path}/{folder}" for folder in (*self._days(days), *also)]
        if not paths:
            return 0
        reader = get_footer_session(self.spark).read.schema(to_ddl(self._fields))
        df = reader.option("recursiveFileLookup", True).parquet(*paths)
        # Summing the footer row counts returns null when the directories contain no files.
        return df.selectExpr("count(*)").first()[0] or 0

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read existing rows within the day partitions and timestamp range of ``rows``."""
        if not self._days():
            return self.load([])
        micros = F.unix_micros(self._daily_by)
        bounds_df = rows.groupBy(self._day()).agg(F.min(micros), F.max(micros))
        bounds_by_day = {day: bounds for day, *bounds in bounds_df.collect()}
        existing_df = self.read(bounds_by_day.__contains__)
        if not bounds_by_day or None in bounds_by_day:
            return existing_df
        all_bounds = [bound for bounds in bounds_by_day.values() for bound in bounds]
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(bound))
            for bound in (min(all_bounds), max(all_bounds))
        )
        return existing_df.filter(F.col(self._daily_by).between(min_ts, max_ts))

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``rows`` and return them as written. Cost is independent of earlier batches."""
        return self.swap([], rows, batch)

    def swap(
        self,
        old_partitions: Sequence[str],
        rows: DataFrame,
        batch: Batch | None = None,
        compact: bool = False,
    ) -> DataFrame:
        """Replace ``old_partitions`` (from ``rewritable``) with ``rows``; return the written rows.

        New rows are written before the old ones are deleted, so an interruption loses no data.
        Readers see both in between. Concurrently appended partitions are preserved. ``compact``
        adds a shuffle to produce fewer, evenly sized files that are sorted for data skipping.
        """
        key = (
            batch.key
            if batch
            else f"series={ONE_OFF_WRITER}-{uuid.uuid4().hex}/batch=0"
        )
        if not old_partitions:
            return self.load(self._write(rows, key, compact))
        if not all(map(self._folder.exists, old_partitions)):
            raise ConcurrentChangeError(self.path)
        self._folder.write_text(REDUNDANT_FILE, json.dumps({"unfinished": key}))
        new_partitions = self._write(rows, key, compact)
        self._folder.write_text(
            REDUNDANT_FILE, json.dumps({"replaced": old_partitions})
        )
        self._empty(old_partitions)
        self._folder.write_text(REDUNDANT_FILE, "{}")
        return self.load(new_partitions)

    def replace(self, rows: DataFrame, days: DayFilter | None = None) -> DataFrame:
        """Overwrite the whole table, or the selected days, with ``rows``."""
        return self.swap(self.rewritable(days), rows)

    def merge(self, rows: DataFrame, merge_fn: Transform, batch: Batch) -> None:
        """Rewrite a state table by applying ``merge_fn`` to its union with a new micro-batch."""
        old_partitions = self.rewritable()
        if not old_partitions:
            self.append(merge_fn(rows), batch)
        elif not self.partitions_of(batch):
            with cached(rows):
                self.swap(
                    old_partitions,
                    merge_fn(self.load(old_partitions).unionByName(rows)),
                    batch,
                )

    def clear(self, days: DayFilter) -> None:
        """Delete the selected day partitions without reading them."""
        self._overwrite_with_nothing([day.rstrip("/") for day in self._days(days)])

    def _days(self, days: DayFilter | None = None) -> list[str]:
        """List the selected days' path prefixes, or one empty prefix if not partitioned by day."""
        if not self.exists():
            return []
        if self._daily_by:
            return [
                f"{day}/"
                for day in self._folder.names()
                if not days or days(_parse_partition_date(day))
            ]
        if days:
            raise ValueError(f"The table at {self.path} is not kept by day.")
        return [""]

    def _series(self, days: DayFilter | None = None) -> list[str]:
        return [
            day + name for day in self._days(days) for name in self._folder.names(day)
        ]

    def _with_key(self, key: str) -> list[str]:
        return list(filter(self._folder.exists, (day + key for day in self._days())))

    def _day(self) -> Column:
        day = f"to_date(`{self._daily_by}`)"
        clamped_day = f"least(greatest({day}, DATE '{date.min}'), DATE '{date.max}')"
        return F.expr(f"if({day} IS NULL, NULL, {clamped_day})")

    def _partitioning(self) -> Fields:
        return ({"day": "DATE"} if self._daily_by else {}) | {
            "series": "STRING",
            "batch": "LONG",
        }

    def _declare(self) -> None:
        root = self._folder.path.rpartition("/")[0]
        database = self.name.partition(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?", [root])
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._fields)}) USING parquet
                PARTITIONED BY ({to_ddl(self._partitioning())}) LOCATION ?""",
            [self.path],
        )

    def _write(self, rows: DataFrame, key: str, compact: bool) -> list[str]:
        self.create(dict(rows.dtypes))
        cast_exprs = (
            f"CAST(`{name}` AS {dtype})" for name, dtype in self._fields.items()
        )
        partition_exprs = (
            f"'{value}' AS {col}" for col, value in re.findall(r"(\w+)=([^/]+)", key)
        )
        rows = rows.selectExpr(*cast_exprs, *partition_exprs)
        partition_cols = list(self._partitioning())
        if self._daily_by:
            rows = rows.withColumn("day", self._day())
        if compact:
            sort_cols = filter(
                None, [*partition_cols, *self._sorted_by, self._daily_by]
            )
            rows = rows.hint("rebalance", *partition_cols[:-2]).sortWithinPartitions(
                *sort_cols
            )
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", partition_cols)
        new_partitions = self._with_key(key)
        if new_partitions and self.spark.catalog.tableExists(self.name):
            clauses = " ".join(map(_partition_clause, new_partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        return new_partitions

    def _empty(self, partitions: Sequence[str]) -> None:
        """Truncate partitions, using one statement per series that is complete and fully selected."""
        series_counts = Counter(
            map(
                _get_parent_partition,
                self.settled([*filter(self._folder.exists, partitions)]),
            )
        )
        full_series = {
            series
            for series, n in series_counts.items()
            if n == len(self._folder.names(series))
        }
        remaining = [
            part
            for part in partitions
            if _get_parent_partition(part) not in full_series
        ]
        self._overwrite_with_nothing(
            [*full_series, *filter(self._folder.exists, remaining)]
        )

    def _overwrite_with_nothing(self, folders: Sequence[str]) -> None:
        if folders:
            self._declare()
        for folder in folders:
            dynamic_cols = [
                col for col in self._partitioning() if f"{col}=" not in folder
            ]
            clause = _partition_clause(folder, *dynamic_cols)
            nulls = ", ".join("NULL" for _ in (*self._fields, *dynamic_cols))
            if not dynamic_cols:
                # Spark would create a new, empty directory for a partition missing from its catalog.
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clause}")
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
            )
            if not dynamic_cols:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clause}")
