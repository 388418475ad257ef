"""Retention and compaction jobs for the position table and the position logs."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nadirkit.functions.times import RETENTION, retention_cutoff
from nadirkit.operators.logs import trim_logs
from nadirkit.operators.retention import survivors
from nadirkit.session import cached, materialize, passing_copies
from nadirkit.sources.documents import write_files
from nadirkit.sources.inputs import read_documents
from nadirkit.sources.tables import Batch, DayFilter, Table
from nadirkit.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExpiryStats:
    """Counts of rows deleted, retained, and quarantined for a null timestamp."""

    n_removed: int
    n_kept: int
    n_set_aside: int


@dataclass(frozen=True)
class CompactionStats:
    """Row counts of the rewritten partitions before and after compaction."""

    n_before: int
    n_after: int


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation whose ``n_rows`` metric is available after the write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("n_rows")), observation


def expire_positions(
    warehouse: Warehouse, as_of: datetime | None = None, horizon: timedelta = RETENTION
) -> ExpiryStats:
    """Delete positions at or before ``as_of - horizon`` from the position table.

    Expired date partitions are cleared, later ones are untouched, and only the cutoff date is
    rewritten. Rows with a null timestamp are quarantined in ``undated_positions``. Retained and
    quarantined rows are written before any delete, so an interrupted run loses no data and is safe
    to retry.
    """
    table = warehouse.positions
    cutoff = (as_of or datetime.now(UTC)).astimezone(UTC) - horizon

    def is_expired(day: date | None) -> bool:
        return day is not None and day < cutoff.date()

    undated_partitions = table.rewritable(lambda day: day is None)
    cutoff_partitions = table.partitions(lambda day: day == cutoff.date())
    n_candidates = table.count(is_expired, also=cutoff_partitions)
    quarantine_table = warehouse.table("undated_positions")
    n_quarantined = 0
    for partition in undated_partitions:
        df, quarantine_metrics = _observe_row_count(table.load([partition]))
        quarantine_table.append(df, Batch(partition))
        n_quarantined += quarantine_metrics.get["n_rows"]
    df, retained_metrics = _observe_row_count(
        survivors(table.load(cutoff_partitions), F.lit(cutoff))
    )
    table.swap(undated_partitions + cutoff_partitions, df)
    table.clear(is_expired)

    stats = ExpiryStats(
        n_candidates - retained_metrics.get["n_rows"], table.count(), n_quarantined
    )
    log.info("Retention up to %s: %s", cutoff, stats)
    return stats


def compact_positions(
    warehouse: Warehouse, day_filter: DayFilter | None = None
) -> CompactionStats:
    """Deduplicate and compact the position table, or only the days matching ``day_filter``."""
    table = warehouse.positions
    partitions = table.rewritable(day_filter)
    positions = table.load(partitions)
    n_before = positions.count()
    stats = CompactionStats(
        n_before, table.swap(partitions, positions.distinct(), compact=True).count()
    )
    log.info("Compacted %d partitions: %s", len(partitions), stats)
    return stats


def merge_small_files(table: Table, day_filter: DayFilter | None = None) -> None:
    """Compact the small files of a streaming sink table, keeping every row.

    Each writer's latest series of batches is skipped, because the writer may still replay one.
    """
    partitions = table.settled(table.rewritable(day_filter))
    table.swap(partitions, table.load(partitions), compact=True)


def drop_days_before(table: Table, cutoff_date: date) -> None:
    """Drop a table's date partitions before ``cutoff_date`` without reading them."""
    table.clear(lambda day: day is not None and day < cutoff_date)


def store_logs(warehouse: Warehouse, logs: DataFrame) -> None:
    """Upsert ``logs`` into the position log table by ``log_id``."""
    table = warehouse.position_logs
    partitions = table.rewritable()
    unchanged_logs = table.load(partitions).join(logs, "log_id", "left_anti")
    table.swap(partitions, unchanged_logs.union(logs.select(unchanged_logs.columns)))


def _write_cleanup_report(
    warehouse: Warehouse, trimmed: DataFrame, as_of: datetime, table_name: str
) -> DataFrame:
    """Append and return the report for ``as_of``, preserving rows from earlier attempts."""
    report = trimmed.drop("body").withColumn("as_of", F.lit(as_of))
    table = warehouse.table(table_name, dict(report.dtypes), daily_by="as_of")
    is_run_date = {as_of.astimezone(UTC).date()}.__contains__
    table.append(report.join(table.read(is_run_date), ["log_id", "as_of"], "left_anti"))
    return table.read(is_run_date).filter(F.col("as_of") == as_of).drop("as_of")


def clean_logs(
    warehouse: Warehouse, as_of: datetime, horizon: timedelta = RETENTION
) -> DataFrame:
    """Trim every stored position log to the entries after ``as_of - horizon``.

    Corrupt logs are left unchanged, and missing logs are not written. Returns each log's status
    and counts, which are recorded in ``log_cleanup_reports`` once per ``as_of``.
    """
    table = warehouse.position_logs
    partitions = table.rewritable()
    with cached(
        trim_logs(table.load(partitions), retention_cutoff(F.lit(as_of), horizon))
    ) as trimmed:
        report = _write_cleanup_report(warehouse, trimmed, as_of, "log_cleanup_reports")
        if partitions:
            table.swap(partitions, trimmed.filter("status <> 'missing'"))
    return report


def clean_log_files(
    warehouse: Warehouse, path: str, as_of: datetime, horizon: timedelta = RETENTION
) -> DataFrame:
    """Trim the files under ``path`` in place, like ``clean_logs``. Each remains a JSON array.

    Only files with entries removed are rewritten. The report is stored in ``log_file_reports``.
    """
    logs = read_documents(warehouse.spark, path, "log_id")
    trimmed = trim_logs(logs, retention_cutoff(F.lit(as_of), horizon))
    with passing_copies():
        changed_body = F.expr("if(n_removed > 0, body, NULL)")
        trimmed = materialize(trimmed.withColumn("body", changed_body), "logs")
        report = _write_cleanup_report(warehouse, trimmed, as_of, "log_file_reports")
        write_files(trimmed.filter("body IS NOT NULL"))
    return report
