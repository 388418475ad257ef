"""Tests for physical plan properties that query results on small datasets would not reveal."""

import re

import pytest
from nadirkit.plans import catalog, dashboard, messages, orbits, tracks, upkeep

# The JVM does not JIT-compile larger methods, and interpreted propagation is seven times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session without automatic broadcast joins or AQE, so plans are final up front."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (orbits.tle_decode, 0),
        (dashboard.object_stats, 1),
        (dashboard.latitude_histogram, 1),
        (orbits.earth_fixed_positions, 1),
        (dashboard.position_kpis, 2),
        (tracks.tracking_gaps, 2),
        (tracks.track_resample, 2),
        (orbits.pass_forecast, 2),
        (orbits.reentry_forecast, 2),
        (orbits.propagation_rejects, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_shuffle_budget_and_no_python_udfs_or_nested_loop_joins(
    spark, data, explain, query, shuffles
):
    plan = explain(query(spark, data))
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_latitude_series_shuffles_positions_once_without_materializing(
    spark, data, explain
):
    plan = explain(dashboard.latitude_series(spark, data), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("latitude#" in columns for columns in shuffle_inputs) == 1
    assert all(
        "satellite_positions" in path for path in re.findall("Location: .*", plan)
    )


def test_time_predicate_pushdown_and_column_pruning(spark, data, explain):
    assert "GreaterThan(timestamp," in explain(upkeep.retention_filter(spark, data))
    assert "LessThan(fetched_at," in explain(
        catalog.catalog_snapshot_of_day(spark, data)
    )
    read_schema = (
        "ReadSchema: struct<name:string,altitude_km:double,timestamp:timestamp>"
    )
    assert read_schema in explain(dashboard.position_kpis(spark, data))


def test_position_sample_applies_group_limit_before_shuffle(spark, data, explain):
    plan = explain(dashboard.chart_position_sample(spark, data))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_filtering_decoded_messages_does_not_reparse_json(spark, data, explain):
    plan = explain(
        messages.message_decode(spark, data).filter("latitude > 0 AND name <> ''")
    )
    assert plan.count("from_json") == plan.count("regexp_replace") == 1


@pytest.mark.parametrize("broadcast_limit", ["-1", "1g"])
def test_screening_shuffles_positions_once_without_materializing_or_broadcasting_them(
    spark, data, explain, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    conjunctions_df = tracks.conjunction_screening(session, data)
    plan = explain(conjunctions_df, "formatted")
    exchanges = re.findall(r"\) (\w*Exchange)\nInput \[\d+\]: (.*)", plan)
    assert [
        exchange_type for exchange_type, columns in exchanges if "x_km#" in columns
    ] == ["Exchange"]
    assert not re.search("ReadSchema: .*x_km", plan)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(conjunctions_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_screening_does_not_rescan_catalog_for_docked_objects(spark, data):
    files = tracks.conjunction_screening(spark, data).inputFiles()
    assert files and not any("raw_satellites" in file for file in files)
