"""Two-hourly refresh job: stage, validate and summarise the catalog, and trim the position logs."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nadirkit.functions.strict_json import KEEP_NULLS_OPTIONS
from nadirkit.functions.times import RETENTION
from nadirkit.jobs.retention import clean_log_files, clean_logs
from nadirkit.operators import staging
from nadirkit.operators.catalog import get_latest_snapshot, stamp
from nadirkit.schemas import to_ddl
from nadirkit.session import materialize, passing_copies, run_concurrently
from nadirkit.sources.documents import read_parts, write_parts
from nadirkit.warehouse import Warehouse

log = logging.getLogger(__name__)

# Document paths read by downstream consumers, relative to the warehouse root.
STAGING = "documents/staging"
SUMMARY = "documents/summary"
STAGED_LOADS = "documents/loads"
SUMMARIES_PATH = "documents/summaries"


class StagingError(ValueError):
    """Base error for a staging document that fails validation."""


class StagingMissingError(StagingError):
    """The staging document does not exist."""


class StagingUnreadableError(StagingError):
    """The staging document is not a JSON object with an array of objects."""


class StagingEmptyError(StagingError):
    """The staging document contains no objects."""


def read_staging(warehouse: Warehouse, relative_path: str = STAGING) -> DataFrame:
    """Read and parse the staging document lines that this library wrote to ``relative_path``."""
    return staging.parse_staging_lines(
        read_parts(warehouse.spark, f"{warehouse.root}/{relative_path}")
    )


def stage_loads(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Overwrite ``STAGED_LOADS`` with one document per load in ``catalog``, and read them back."""
    with passing_copies():
        loads = materialize(catalog.select("fetched_at").distinct(), "loads")
        lines = staging.build_staging_lines(catalog, loads)
        write_parts(lines, f"{warehouse.root}/{STAGED_LOADS}", "load")
    return read_staging(warehouse, STAGED_LOADS)


def validate_staging(lines: DataFrame) -> tuple[str, int]:
    """Validate one document from ``read_staging`` and return its timestamp and object count.

    Raises ``StagingError`` if the document is missing, unreadable or empty.
    """
    line_stats = lines.groupBy("kind").agg(
        F.count("*").alias("n"), F.max("fetched_at").alias("stamp")
    )
    stats_by_kind = {row.kind: row for row in line_stats.collect()}
    if not stats_by_kind:
        raise StagingMissingError("The staging document is missing.")
    if {kind: row.n for kind, row in stats_by_kind.items() if kind != "object"} != {
        "head": 1,
        "tail": 1,
    }:
        raise StagingUnreadableError("The staging document cannot be read.")
    if "object" not in stats_by_kind:
        raise StagingEmptyError("The staging document lists no objects.")
    return stats_by_kind["head"].stamp, stats_by_kind["object"].n


def write_summaries(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Overwrite ``SUMMARIES_PATH`` with one JSON line per valid document, and read them back.

    Columns of ``documents`` other than ``body`` are passed through to identify each summary.
    """
    metadata = documents.drop("body")
    summaries = staging.summarise_documents(
        staging.parse_documents(documents), *metadata.columns
    )
    path = f"{warehouse.root}/{SUMMARIES_PATH}"
    summaries.write.options(**KEEP_NULLS_OPTIONS).json(path, "overwrite")
    return warehouse.spark.read.schema(
        to_ddl(dict(metadata.dtypes) | staging.SUMMARY_FIELDS)
    ).json(path)


@dataclass(frozen=True)
class RefreshResult:
    """Output of a refresh run: timestamp, object count, counts by type and log cleanup report."""

    generated_at: str
    total_objects: int
    by_type: DataFrame
    logs: DataFrame


def run_refresh(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    catalog: DataFrame | None = None,
    horizon: timedelta = RETENTION,
    log_files: str | None = None,
) -> RefreshResult:
    """Run one scheduled refresh. A validation failure aborts the remaining steps.

    Overwrites the ``STAGING`` and ``SUMMARY`` documents, and trims the files under ``log_files``
    or, if unset, the logs stored in the warehouse. ``catalog`` defaults to the warehouse catalog.
    Retrying with the same ``as_of`` is idempotent.
    """
    spark, as_of = warehouse.spark, as_of or datetime.now(UTC)
    catalog = warehouse.catalog.read() if catalog is None else catalog
    load = spark.range(1).select(F.lit(as_of).alias("fetched_at"))
    lines = staging.build_staging_lines(
        stamp(get_latest_snapshot(catalog), F.lit(as_of)), load
    )
    write_parts(lines, f"{warehouse.root}/{STAGING}")

    staged = read_staging(warehouse)
    generated_at, n_objects = validate_staging(staged)
    log.info("Staged %d objects as of %s", n_objects, as_of)
    objects = staged.filter("kind = 'object'")
    summary_path = f"{warehouse.root}/{SUMMARY}"

    def write_summary() -> None:
        with passing_copies():
            type_counts = materialize(staging.count_by_type(objects), "types")
            write_parts(
                staging.build_summary_lines(
                    objects, type_counts, generated_at, n_objects
                ),
                summary_path,
            )

    def apply_log_retention() -> DataFrame:
        if log_files:
            return clean_log_files(warehouse, log_files, as_of, horizon)
        return clean_logs(warehouse, as_of, horizon)

    _, cleanup_report = run_concurrently(spark, write_summary, apply_log_retention)
    return RefreshResult(
        generated_at,
        n_objects,
        staging.parse_summary_type_counts(read_parts(spark, summary_path)),
        cleanup_report,
    )
