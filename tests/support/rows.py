"""Helpers for building synthetic rows and small test tables."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from nadirkit.schemas import CATALOG_FIELDS, POSITION_FIELDS, Fields

BASE_TIME = datetime(2025, 3, 15, tzinfo=UTC)

ELEMENT_ROW_SCHEMA = CATALOG_FIELDS | {"epoch": "TIMESTAMP"}

ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, **span) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds, **span)


def arrow(fields: Fields, rows) -> pa.Table:
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields.items())
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, fields: Fields, rows) -> DataFrame:
    return spark.createDataFrame(arrow(fields, rows))


def write_parquet(path, fields: Fields, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(fields, rows), path)


def position(
    seconds=0, name="A", norad_id=1, latitude=0.0, longitude=0.0, altitude=400.0
) -> tuple:
    return (
        name,
        norad_id,
        latitude,
        longitude,
        altitude,
        None if seconds is None else at(seconds),
    )


def positions(spark, rows) -> DataFrame:
    return frame(spark, POSITION_FIELDS, rows)


def catalog_row(norad_cat_id=1, **overrides) -> dict:
    return {
        "norad_cat_id": norad_cat_id,
        "object_name": f"OBJECT {norad_cat_id}",
        "epoch": "2025-03-15T00:00:00",
        "mean_motion": 15.0,
        "eccentricity": 0.001,
        "inclination": 53.0,
        "ra_of_asc_node": 10.0,
        "arg_of_pericenter": 20.0,
        "mean_anomaly": 30.0,
        "bstar": 0.0001,
        "object_type": "active",
        "fetched_at": BASE_TIME,
    } | overrides


def element_row(norad_cat_id=1, **overrides) -> dict:
    return catalog_row(norad_cat_id, epoch=BASE_TIME) | overrides
