"""Queries on the scheduled refresh's JSON files: staging documents, summaries and position logs."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.functions import times
from nadirkit.jobs.retention import clean_logs
from nadirkit.jobs.staging import (
    STAGING,
    SUMMARY,
    run_refresh,
    stage_loads,
    write_summaries,
)
from nadirkit.operators import logs, staging
from nadirkit.operators.sequences import sort_with_row_index
from nadirkit.plans.common import AS_OF, catalog, create_warehouse
from nadirkit.schemas import STAGED_OBJECT_JSON
from nadirkit.session import materialize
from nadirkit.sources.documents import read_parts, write_files
from nadirkit.sources.files import Folder
from nadirkit.sources.inputs import read_documents, read_input
from nadirkit.warehouse import Warehouse


def _read_staging_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return staging.parse_documents(
        read_input(spark, sf_dir, "staging_documents", spread=True)
    )


def _create_warehouse_with_logs(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    warehouse.position_logs.append(
        read_input(spark, sf_dir, "position_logs", spread=True)
    )
    return warehouse


def staging_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each catalog load as a staging document and read back the staged objects."""
    lines_df = stage_loads(create_warehouse(spark), catalog(spark, sf_dir))
    fetch_times_df = materialize(
        lines_df.filter("kind = 'head'").select("folder", "fetched_at"), "stamps"
    )
    objects_df = lines_df.filter("kind = 'object'").select(
        "folder", "at", *STAGED_OBJECT_JSON
    )
    indexed_df = sort_with_row_index(objects_df, ["folder"], ["folder", "at"]).join(
        fetch_times_df, "folder"
    )
    return indexed_df.selectExpr("fetched_at", "int(index) AS pos", *STAGED_OBJECT_JSON)


def staging_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each readable staging document into one row per object, with its array index."""
    fetched_at = times.parse_iso("fetched_at")
    documents_df = _read_staging_documents(spark, sf_dir).withColumn(
        "fetched_at", fetched_at
    )
    return staging.explode_staged_objects(documents_df, "document_id", "fetched_at")


def staging_load_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document exists and has objects, as ``validate_staging`` requires."""
    return _read_staging_documents(spark, sf_dir).selectExpr(
        "document_id", "status", "bigint(array_size(satellites)) AS n_objects"
    )


def staging_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each staging document's summary and return it with nested fields flattened to text."""
    documents_df = read_input(spark, sf_dir, "staging_documents", spread=True)
    return write_summaries(create_warehouse(spark), documents_df).selectExpr(
        "document_id",
        "generated_at",
        "total_objects",
        "array_join(transform(map_entries(by_type), t -> t.key || '=' || t.value), ';') AS by_type",
        "array_join(object_names, '|', 'null') AS object_names",
    )


def retention_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each past run's retention cutoff from its staging document's fetch time."""
    run_at = times.parse_iso("fetched_at").alias("run_at")
    runs_df = _read_staging_documents(spark, sf_dir).select("document_id", run_at)
    return runs_df.withColumn("cutoff", times.retention_cutoff(F.col("run_at")))


def position_log_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the entries of every readable position log into typed rows."""
    logs_df = read_input(spark, sf_dir, "position_logs", spread=True)
    return logs.explode_log_entries(logs.parse_logs(logs_df))


def position_log_cleanup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply 24-hour retention to stored copies of the position logs and report per-log results."""
    return clean_logs(_create_warehouse_with_logs(spark, sf_dir), AS_OF)


def scheduled_refresh_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the two-hourly refresh and return object counts by type with log cleanup totals."""
    result = run_refresh(
        _create_warehouse_with_logs(spark, sf_dir), AS_OF, catalog(spark, sf_dir)
    )
    return result.by_type.select(
        "object_type",
        "type_count",
        F.lit(result.generated_at).cast("timestamp").alias("generated_at"),
        F.lit(result.total_objects).cast("bigint").alias("total_objects"),
        *(
            result.logs.selectExpr(f"coalesce(sum({count_col}), 0)")
            .scalar()
            .alias(count_col)
            for count_col in ("n_removed", "n_kept")
        ),
    )


def _describe_output_document(warehouse: Warehouse, kind: str, path: str) -> DataFrame:
    lines_df = read_parts(warehouse.spark, f"{warehouse.root}/{path}")
    return staging.get_document_stats(lines_df).selectExpr(
        f"'{kind}' AS kind", "bigint(NULL) AS log_id", f"'{path}' AS path", "*"
    )


def _describe_output_logs(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    logs_df = read_documents(warehouse.spark, f"{warehouse.root}/logs", "file_id")
    log_stats_df = logs.trim_logs(
        logs_df, F.timestamp_micros(F.lit(-(2**62)))
    ).selectExpr("substring_index(path, '/', -2) AS path", "n_kept", "oldest_kept")
    joined_df = files_df.join(log_stats_df, "path", "left")
    return joined_df.selectExpr("'log'", "log_id", "path", "n_kept", "oldest_kept")


def json_file_handoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the refresh twice over log files and summarize the output documents after each run."""
    warehouse = create_warehouse(spark)
    run_reports = []
    files_df = read_input(spark, sf_dir, "position_logs", spread=True).filter(
        "body IS NOT NULL"
    )
    files_df = files_df.selectExpr("*", "'logs/log-' || log_id || '.json' AS path")
    Folder(spark, f"{warehouse.root}/logs").create()
    root_uri = F.lit(Folder(spark, warehouse.root).uri())
    write_files(files_df.withColumn("path", F.concat_ws("/", root_uri, "path")))
    for as_of in (AS_OF, AS_OF + timedelta(hours=2)):
        run_refresh(
            warehouse, as_of, catalog(spark, sf_dir), log_files=f"{warehouse.root}/logs"
        )
        outputs_df = (
            _describe_output_document(warehouse, "staging", STAGING)
            .union(_describe_output_document(warehouse, "summary", SUMMARY))
            .union(_describe_output_logs(warehouse, files_df))
        )
        run_reports.append(
            materialize(outputs_df.select(F.lit(as_of).alias("as_of"), "*"), "handed")
        )
    return reduce(DataFrame.union, run_reports).withColumnRenamed("stamp", "oldest_at")
