"""Serialize, parse and summarise staging documents, which hold a catalog load as nested JSON.

External documents arrive as one ``body`` per row. Documents written here have a header line, one
line per object and a footer line, so no task has to hold an entire load in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.functions import strict_json
from nadirkit.functions.times import format_iso, parse_iso
from nadirkit.operators.flat_json import with_json_fields
from nadirkit.operators.formulas import (
    with_derived_columns,
    select_with_pushdown_barrier,
    stage,
)
from nadirkit.operators.sequences import sort_with_row_index
from nadirkit.schemas import STAGED_OBJECT_JSON

DOCUMENT_SCHEMA = f"fetched_at VARIANT, satellites ARRAY<STRUCT<{strict_json.variant_schema(STAGED_OBJECT_JSON)}>>"
HEAD = '{"fetched_at":"%s","satellites":['
TAIL = "]}"
SUMMARY_FIELDS = {
    "generated_at": "STRING",
    "total_objects": "BIGINT",
    "by_type": "MAP<STRING, BIGINT>",
    "object_names": "ARRAY<STRING>",
}


def _with_commas(items: DataFrame, text: Column) -> DataFrame:
    """Add a ``line`` column from ``text``, comma-prefixed except on the first row of a section."""
    return items.withColumn("line", F.concat(F.expr("if(index > 0, ',', '')"), text))


def build_staging_lines(catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Build the sorted lines of one document per ``fetched_at`` in ``loads``, keyed by ``load``.

    Each document lists the ID, name and type of the ``catalog`` rows with that timestamp.
    Inputs should be materialized.
    """
    objects = catalog.selectExpr("fetched_at", "1 AS section", *STAGED_OBJECT_JSON)
    envelope_rows = loads.selectExpr("fetched_at", "explode(array(0, 2)) AS section")
    items = objects.unionByName(envelope_rows, allowMissingColumns=True)
    items = sort_with_row_index(items, ["fetched_at", "section"], items.columns)
    text = (
        F.when(F.col("section") == 0, F.format_string(HEAD, format_iso("fetched_at")))
        .when(F.col("section") == 2, TAIL)
        .otherwise(
            F.to_json(F.struct(*STAGED_OBJECT_JSON), strict_json.KEEP_NULLS_OPTIONS)
        )
    )
    load_key = F.date_format("fetched_at", "yyyyMMdd'T'HHmmss.SSSSSS'Z'")
    return _with_commas(items, text).withColumn("load", load_key)


def parse_staging_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``kind``, the header's ``fetched_at`` string and the object fields.

    ``kind`` is one of ``head``, ``object``, ``tail`` or ``unreadable``.
    """
    objects = with_json_fields(
        with_derived_columns(lines, item="ltrim(',', line)"), "item", STAGED_OBJECT_JSON
    )
    parsed = with_derived_columns(
        objects,
        fetched_at="""split_part(line, '"', 4)""",
        kind=f"""CASE WHEN fault IS NULL THEN 'object' WHEN line = '{TAIL}' THEN 'tail'
                      WHEN line = format_string('{HEAD}', fetched_at) THEN 'head'
                      ELSE 'unreadable' END""",
    )
    return select_with_pushdown_barrier(
        parsed, ["kind", "fetched_at", *STAGED_OBJECT_JSON], lines.drop("line").columns
    )


def build_summary_lines(
    objects: DataFrame, type_counts: DataFrame, generated_at: str, total: int
) -> DataFrame:
    """Build the sorted lines of the summary document (``SUMMARY_FIELDS``) for staged ``objects``.

    ``type_counts`` is the output of ``count_by_type``. Inputs should be materialized.
    """

    def to_json_fragment(collection: Column) -> Column:
        serialized = F.to_json(collection, strict_json.KEEP_NULLS_OPTIONS)
        return F.substr(serialized, F.lit(2), F.length(serialized) - 2).alias("text")

    header = f'{{"generated_at":"{generated_at}","total_objects":{total},"by_type":{{'
    envelope = F.posexplode(F.lit([header, '},"object_names":[', TAIL]))
    items = (
        objects.sparkSession.range(1)
        .select(envelope)
        .selectExpr("2 * pos section", "col text")
    )
    for section in (
        type_counts.select(
            F.lit(1).alias("section"),
            to_json_fragment(F.create_map("object_type", "count")),
        ),
        objects.select(
            F.lit(3).alias("section"), "at", to_json_fragment(F.array("object_name"))
        ),
    ):
        items = items.unionByName(section, allowMissingColumns=True)
    items = sort_with_row_index(items, ["section"], ["section", "at", "text"])
    return _with_commas(items, F.col("text"))


def count_by_type(objects: DataFrame) -> DataFrame:
    """Count rows per ``object_type``. Null becomes ``'null'``, as JSON keys cannot be null."""
    return objects.groupBy(
        F.expr("coalesce(object_type, 'null') AS object_type")
    ).count()


def parse_summary_type_counts(lines: DataFrame) -> DataFrame:
    """Extract ``object_type`` and ``type_count`` from the lines of a summary document."""
    entry_map = "from_json('{' || ltrim(',', line) || '}', 'MAP<STRING, BIGINT>')"
    count_lines = lines.filter(F.col("line").rlike(r'":\d+\z'))
    return count_lines.selectExpr(f"explode({entry_map}) AS (object_type, type_count)")


def get_document_stats(lines: DataFrame) -> DataFrame:
    """Return ``n_entries`` and the timestamp (``stamp``) of a written staging document or summary."""
    is_entry = F.col("line").rlike(r'^,?(\{"norad_cat_id"|null|"(?s:.*)"\z)')
    timestamp_text = F.regexp_extract(
        "line", r'^\{"(?:fetched|generated)_at":"([^"]+)"', 1
    )
    stats = lines.agg(
        F.count_if(is_entry).alias("n_entries"), F.max(timestamp_text).alias("stamp")
    )
    return stats.withColumn("stamp", parse_iso("stamp"))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, the ``fetched_at`` string and the ``satellites`` array.

    ``status`` is ``missing``, ``unreadable``, ``empty`` or ``ok``. The array is null for the first
    two, and its objects are still untyped.
    """
    return stage(
        documents,
        documents.drop("body").columns,
        "status fetched_at satellites",
        parsed=strict_json.parse_object("body", DOCUMENT_SCHEMA),
        fetched_at=strict_json.cast_variant_strict("parsed.fetched_at", "STRING"),
        satellites=f"if({strict_json.all_objects('parsed.satellites')}, parsed.satellites, NULL)",
        status="""CASE WHEN body IS NULL THEN 'missing' WHEN satellites IS NULL THEN 'unreadable'
                       WHEN array_size(satellites) = 0 THEN 'empty' ELSE 'ok' END""",
    )


def explode_staged_objects(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed documents into one typed row per object, with its array index as ``pos``."""
    items = parsed.select(
        *passthrough_cols, F.posexplode("satellites").alias("pos", "item")
    )
    return with_derived_columns(
        items, **strict_json.extract_typed_fields("item", STAGED_OBJECT_JSON)
    ).drop("item")


def summarise_documents(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute ``SUMMARY_FIELDS`` for each parsed document that has objects and a timestamp.

    Each document is a single row, so types are counted by run length in a sorted array to avoid a
    shuffle. Null types become ``'null'``, as JSON keys cannot be null; missing names stay null.
    """
    field_exprs = strict_json.extract_typed_fields("item", STAGED_OBJECT_JSON)
    summaries = with_derived_columns(
        parsed.filter("status = 'ok' AND fetched_at IS NOT NULL"),
        object_names=f"transform(satellites, item -> {field_exprs['object_name']})",
        generated_at="fetched_at",
        total_objects="bigint(size(object_names))",
        types=f"sort_array(transform(satellites, item -> coalesce({field_exprs['object_type']}, 'null')))",
        run_ends="filter(sequence(1, size(types)), k -> NOT types[k - 1] <=> get(types, k))",
        by_type="""map_from_entries(transform(run_ends, (k, run) ->
                       struct(types[k - 1], bigint(k - coalesce(get(run_ends, run - 1), 0)))))""",
    )
    return summaries.select(*passthrough_cols, *SUMMARY_FIELDS)
