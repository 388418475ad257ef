"""Position table maintenance: creation, quality checks, retention and backfills."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.functions.times import retention_cutoff
from nadirkit.jobs import backfill, rollups
from nadirkit.jobs.catalog import apply_loads
from nadirkit.jobs.retention import compact_positions, expire_positions
from nadirkit.operators import quality, retention
from nadirkit.operators.messages import select_valid_positions, decode_messages
from nadirkit.plans.common import (
    AS_OF,
    START,
    catalog,
    read_message_stream,
    create_warehouse,
    positions,
    create_warehouse_with_positions,
)
from nadirkit.schemas import POSITION_FIELDS
from nadirkit.session import configure
from nadirkit.sources.inputs import read_input
from nadirkit.streaming.ingest import start_ingest


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write positions partitioned by day and read them back through the SQL catalog."""
    warehouse = create_warehouse_with_positions(spark, sf_dir)
    warehouse.open_for_sql()
    return warehouse.view("satellite_positions").select(*POSITION_FIELDS)


def ensure_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run job setup against the two existing main tables and return their row counts."""
    warehouse = create_warehouse_with_positions(spark, sf_dir)
    warehouse.catalog.append(catalog(spark, sf_dir))
    warehouse.open_for_sql()
    position_count_df, catalog_count_df = (
        warehouse.view(name).selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in ("satellite_positions", "raw_satellites")
    )
    return position_count_df.union(catalog_count_df)


def shared_store_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize both views from a second session after setup, load, ingestion and retention."""
    warehouse = create_warehouse_with_positions(spark, sf_dir)
    reader = configure(spark.newSession())
    warehouse.catalog.append(catalog(spark, sf_dir))
    loads_df = read_input(spark, sf_dir, "catalog_loads")
    records_df = read_input(spark, sf_dir, "element_records", spread=True)
    jobs = (
        warehouse.open_for_sql,
        lambda: apply_loads(warehouse, loads_df, records_df),
        lambda: start_ingest(
            warehouse, read_message_stream(spark, sf_dir)
        ).awaitTermination(),
        lambda: expire_positions(warehouse, START + timedelta(hours=8)),
    )
    views = {
        "analytics_satellites": ("total_objects", "fetch_date"),
        "analytics_positions": ("total_records", "last_seen"),
    }
    results = []
    for stage, job in enumerate(jobs):
        job()
        for view, (count_col, date_col) in views.items():
            reader.catalog.refreshTable(name := f"{warehouse.database}.{view}")
            aggs = (
                "count(*)",
                f"coalesce(sum({count_col}), 0)",
                f"unix_date(date(max({date_col})))",
            )
            results.append((stage, view, *reader.table(name).selectExpr(*aggs).first()))
    schema = (
        "stage INT, view_name STRING, n_groups BIGINT, n_rows BIGINT, last_date INT"
    )
    report_df = spark.createDataFrame(results, schema)
    return report_df.withColumn("last_date", F.date_from_unix_date("last_date"))


def position_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count data quality issues in the position table by day."""
    return quality.position_quality(positions(spark, sf_dir))


def retention_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return positions from the last 24 hours without modifying the table."""
    return retention.survivors(positions(spark, sf_dir), retention_cutoff(F.lit(AS_OF)))


def retention_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the positions that retention would delete and keep, without modifying the table."""
    return retention.audit_retention(
        positions(spark, sf_dir), retention_cutoff(F.lit(AS_OF))
    )


def position_table_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expire positions older than 24 hours and return the resulting table."""
    warehouse = create_warehouse_with_positions(spark, sf_dir)
    expire_positions(warehouse, AS_OF)
    return warehouse.positions.read()


def position_dedup_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact and deduplicate the position table and return the result."""
    warehouse = create_warehouse_with_positions(spark, sf_dir)
    compact_positions(warehouse)
    return warehouse.positions.read()


def gap_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill short gaps in the position table and return the computed positions."""
    return backfill.fill_gaps(
        create_warehouse_with_positions(spark, sf_dir), catalog(spark, sf_dir)
    )


def log_backfill_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing positions from the logs and return the inserted rows."""
    logs_df = read_input(spark, sf_dir, "position_logs", spread=True)
    return backfill.merge_logs(create_warehouse_with_positions(spark, sf_dir), logs_df)


def rollup_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert two message batches into the hourly position rollup and return the result."""
    warehouse = create_warehouse(spark)
    rollups.upsert_hourly_rollup(
        warehouse, positions(spark, sf_dir), "stored positions"
    )
    messages_df = read_input(spark, sf_dir, "position_messages", spread=True)
    is_early = F.col("received_at") < START + timedelta(hours=3)
    for batch_id, condition in (
        ("early messages", is_early),
        ("later messages", ~is_early),
    ):
        batch_df = select_valid_positions(
            decode_messages(messages_df.filter(condition))
        )
        rollups.upsert_hourly_rollup(warehouse, batch_df, batch_id)
    return rollups.hourly_altitudes(warehouse)
