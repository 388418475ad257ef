"""Parsing and cleanup of position logs, files that each contain a JSON array of positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions import strict_json
from nadirkit.functions.times import parse_iso, parse_iso_sql
from nadirkit.operators.formulas import (
    with_derived_columns,
    select_with_pushdown_barrier,
    stage,
)
from nadirkit.schemas import LOG_ENTRY_JSON, POSITION_FIELDS, Fields


def parse_logs(logs: DataFrame, fields: Fields = LOG_ENTRY_JSON) -> DataFrame:
    """Parse ``body`` into untyped ``entries``, or null if it is not a JSON array of objects."""
    entries_expr = strict_json.parse_objects("body", strict_json.variant_schema(fields))
    return stage(logs, logs.columns, "entries", entries=entries_expr)


def explode_log_entries(
    parsed_logs: DataFrame, keep_unreadable: bool = False
) -> DataFrame:
    """Explode parsed logs into one position per entry. Missing or mistyped fields become null.

    With ``keep_unreadable``, a missing or unreadable log produces one row with a null ``pos``.
    """
    explode_fn = F.posexplode_outer if keep_unreadable else F.posexplode
    entries = parsed_logs.filter("NOT array_size(entries) <=> 0").select(
        "log_id", explode_fn("entries").alias("pos", "entry")
    )
    typed_df = with_derived_columns(
        entries, **strict_json.extract_typed_fields("entry", LOG_ENTRY_JSON)
    )
    positions = typed_df.withColumn("timestamp", parse_iso("timestamp"))
    return select_with_pushdown_barrier(
        positions, list(POSITION_FIELDS), ["log_id", "pos"]
    )


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return unreadable logs and entries missing an ID or timestamp, each with its ``problem``."""
    problem_sql = """CASE WHEN pos IS NULL THEN 'unreadable_log' WHEN norad_id IS NULL THEN 'no_id'
                      WHEN timestamp IS NULL THEN 'no_time' END AS problem"""
    return entries.selectExpr("log_id", "pos", problem_sql).filter(
        "problem IS NOT NULL"
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per catalog number and timestamp, ordered by ``log_id`` then ``pos``."""
    valid_df = entries.filter("norad_id IS NOT NULL AND timestamp IS NOT NULL")
    first_entries = valid_df.groupBy("norad_id", "timestamp").agg(
        F.expr(
            "min(struct(log_id, pos, name, latitude, longitude, altitude_km)) AS first"
        )
    )
    return first_entries.select("norad_id", "timestamp", "first.*").select(
        *POSITION_FIELDS, "log_id"
    )


def trim_logs(logs: DataFrame, cutoff: Column) -> DataFrame:
    """Filter each log's ``body`` to the entries strictly after ``cutoff`` and add entry counts.

    ``status`` is ``missing``, ``failed`` or ``cleaned``. One entry without a parseable timestamp
    fails the whole log, which is left unchanged. Retained entries keep their order and all fields,
    including unknown ones. Each log is processed within its row, so no shuffle is needed.
    """
    raw_timestamps_sql = f"transform(entries, entry -> {strict_json.cast_variant_strict('entry.timestamp', 'STRING')})"
    logs_with_counts = with_derived_columns(
        parse_logs(logs, {"timestamp": "STRING"}).withColumn("cutoff", cutoff),
        times=f"transform({raw_timestamps_sql}, text -> {parse_iso_sql('text')})",
        status="""CASE WHEN body IS NULL THEN 'missing'
                       WHEN forall(times, time -> time IS NOT NULL) THEN 'cleaned'
                       ELSE 'failed' END""",
        kept="if(status = 'cleaned', filter(times, time -> time > cutoff), NULL)",
        n_before="bigint(if(status = 'cleaned', array_size(times), NULL))",
        n_kept="bigint(array_size(kept))",
    )
    retained_sql = (
        "filter(from_json(body, 'ARRAY<STRING>'), (entry, k) -> times[k] > cutoff)"
    )
    return logs_with_counts.selectExpr(
        *logs.drop("body").columns,
        "status",
        "n_before",
        "n_before - n_kept AS n_removed",
        "n_kept",
        "array_min(kept) AS oldest_kept",
        f"if(n_kept < n_before, '[' || array_join({retained_sql}, ',') || ']', body) AS body",
    )
