"""Jobs that load element records and merge two-line element sets (TLEs) into the catalog."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from nadirkit.operators import tle
from nadirkit.operators.catalog import decode_records, newest_rows, parse_epoch, stamp
from nadirkit.schemas import INPUT_SCHEMAS
from nadirkit.session import cached, materialize
from nadirkit.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_loads(
    warehouse: Warehouse, loads: DataFrame, records: DataFrame
) -> DataFrame:
    """Apply catalog loads as if run in time order, each overwriting its UTC date partition.

    A load with any malformed record is rejected entirely; an empty load clears its partition. Only
    the latest accepted load per day affects the result, so all loads are validated in one pass and
    the latest ones are stored in a single write. Returns each load's ``status`` (``loaded``,
    ``superseded`` or ``refused``) and record counts, and appends them to ``catalog_load_reports``.
    """
    warehouse.open_for_sql()
    with cached(decode_records(records).drop("body")) as decoded:
        counts = decoded.groupBy("load_id").agg(
            F.count("*").alias("n_records"), F.count("reason").alias("n_malformed")
        )
        load_stats = loads.join(counts, "load_id", "left").fillna(
            0, ["n_records", "n_malformed"]
        )
        day_window = Window.partitionBy(
            F.to_date("loaded_at"), F.col("n_malformed") > 0
        )
        is_latest = (
            F.row_number().over(
                day_window.orderBy(F.desc("loaded_at"), F.desc("load_id"))
            )
            == 1
        )
        status = F.when(F.col("n_malformed") > 0, "refused").when(is_latest, "loaded")
        report = materialize(
            load_stats.withColumn("status", status.otherwise("superseded")), "loads"
        )

        latest_loads = report.filter("status = 'loaded'")
        days = {day for (day,) in latest_loads.select(F.to_date("loaded_at")).collect()}
        snapshots = stamp(decoded.join(latest_loads, "load_id"), F.col("loaded_at"))
        warehouse.catalog.replace(snapshots, days.__contains__)
    log.info("Replaced the catalog snapshots of %s", sorted(map(str, days)))
    return warehouse.table("catalog_load_reports").append(report)


def load_catalog(
    warehouse: Warehouse, records: DataFrame, loaded_at: datetime, load_id: int = 0
) -> Row:
    """Apply a single load of records with a ``body`` column, and return its report row."""
    load_id_col = F.lit(load_id).cast("bigint").alias("load_id")
    load = warehouse.spark.range(1).select(
        load_id_col, F.lit(loaded_at).alias("loaded_at")
    )
    return apply_loads(warehouse, load, records.select(load_id_col, "body")).first()


def check_element_sets(warehouse: Warehouse, tle_sets: DataFrame) -> DataFrame:
    """Validate TLEs, and quarantine the undecodable ones unchanged in ``undecodable_sets``."""
    validated = tle.validate_sets(tle_sets)
    undecodable = validated.filter("status <> 'ok'").select(*tle_sets.columns, "status")
    warehouse.table("undecodable_sets").replace(undecodable)
    return validated


def merge_element_sets(
    warehouse: Warehouse, catalog: DataFrame, tle_sets: DataFrame
) -> DataFrame:
    """Write each object's latest elements from either source to ``merged_catalog``.

    Undecodable and unmatched TLEs are reported in ``unused_sets``.
    """
    merged = tle.merge_newer_sets(
        parse_epoch(newest_rows(catalog)), tle.decode_sets(tle_sets)
    )
    stored_catalog = warehouse.table("merged_catalog").replace(merged)
    warehouse.table("unused_sets").replace(tle.unused_sets(stored_catalog, tle_sets))
    return stored_catalog


def export_element_sets(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Export each object's latest elements as a TLE, and return all rows with their status.

    Successfully encoded TLEs overwrite ``exported_sets.parquet``, which the feed can use as input.
    """
    tle_sets = materialize(tle.encode_sets(parse_epoch(newest_rows(catalog))), "sets")
    valid_sets = tle_sets.filter("status = 'ok'").withColumnRenamed(
        "norad_cat_id", "set_id"
    )
    warehouse.table("exported_sets.parquet", INPUT_SCHEMAS["tle_sets"]).replace(
        valid_sets
    )
    return tle_sets
