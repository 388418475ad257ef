"""Tests for operators on skewed keys and dense point clusters, checked against brute force."""

import itertools
import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nadirkit.operators import components, conjunctions, spatial
from nadirkit.operators.catalog import get_near_earth_elements
from nadirkit.operators.closest_approach import find_closest_approaches
from nadirkit.operators.components import (
    find_connected_components,
    find_proximity_components,
)
from nadirkit.operators.encounters import summarise_close_approaches
from nadirkit.operators.joins import join_catalog_as_of
from nadirkit.operators.percentiles import exact_percentiles
from nadirkit.operators.propagation import TimeGrid
from nadirkit.operators.sequences import (
    with_row_index,
    sort_skew_safe,
    sort_with_row_index,
)
from nadirkit.plans.dashboard import latitude_series
from nadirkit.schemas import CATALOG_FIELDS
from nadirkit.session import configure, materialize
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.rows import (
    ELEMENT_ROW_SCHEMA,
    BASE_TIME,
    at,
    catalog_row,
    element_row,
    frame,
)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with auto-broadcast and AQE coalescing off, to mimic large-data plans."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_sort_skew_safe_balances_duplicates_across_partitions(spark):
    df = spark.range(8000).selectExpr("greatest(id, 6000) AS value")
    actual = collect_tuples(
        sort_skew_safe(df, "value").withColumn("part", F.spark_partition_id())
    )
    assert actual == sorted(actual)
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 2000


def test_with_row_index_matches_row_number_window(spark):
    df = spark.range(5000).selectExpr(
        "nullif(least(id % 9, 3), 0) key", "nullif(id % 4, 0) v"
    )
    order = [F.desc_nulls_last("v")]
    window = Window.partitionBy("key").orderBy(*order)
    expected_df = df.withColumn("n", F.row_number().over(window) - 1)
    assert_same_rows(with_row_index(df, "key", order, "n"), expected_df)


def test_sort_with_row_index_sorts_indexes_and_balances_skewed_rows(spark):
    columns = ("nullif(least(id % 30, 3), 0) AS key", "nullif(least(id, 900), 7) AS v")
    df = spark.range(40_000).selectExpr(*columns)
    actual = collect_tuples(
        sort_with_row_index(df, ["key"], ["v"]).select("*", F.spark_partition_id())
    )
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("v"))
    expected_df = df.withColumn("n", F.row_number().over(window) - 1)
    assert_same_rows([row[:3] for row in actual], expected_df)
    assert [row[1] for row in actual] == [*sorted(row[1] for row in actual[:-1]), None]
    assert max(Counter(row[3] for row in actual).values()) < 10_000


def test_latitude_series_is_sorted_by_timestamp_nulls_last(spark, data):
    times = [row[-1] for row in collect_tuples(latitude_series(spark, data))]
    non_null_times = sorted(time for time in times if time)
    assert times == non_null_times + [None] * (len(times) - len(non_null_times))


def test_as_of_join_spreads_duplicate_and_null_keys_across_partitions(spark):
    id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id + 1 END AS norad_id"
    positions_df = spark.range(0, 24_000, 1, 8).select(
        F.expr(id_expr), F.lit(at(5)).alias("timestamp")
    )
    schema = {"norad_cat_id": "BIGINT", "fetched_at": "TIMESTAMP"}
    versions_df = frame(spark, schema, [(1, at(days=-400)), (1, at(6)), (2, at(5))])
    actual = collect_tuples(
        join_catalog_as_of(positions_df, versions_df).select(
            "fetched_at", F.spark_partition_id()
        )
    )
    assert Counter(row[0] for row in actual) == {
        at(days=-400): 8000,
        at(5): 1,
        None: 15_999,
    }
    assert max(Counter(row[1] for row in actual).values()) < 8000


def test_as_of_join_handles_long_catalog_history(spark):
    rng = random.Random(0)
    load_times = {
        k: sorted(at(days=d) for d in rng.sample(range(500), 3**k)) for k in range(6)
    }
    position_rows = [
        (k, at(days=d, microseconds=-(d % 2)))
        for k in load_times
        for d in range(-1, 502)
    ]
    expected = [
        (k, t, max((f for f in load_times[k] if f <= t), default=None))
        for k, t in position_rows
    ]
    versions = [(k, fetched_at) for k in load_times for fetched_at in load_times[k]]
    actual_df = join_catalog_as_of(
        frame(spark, {"norad_id": "BIGINT", "timestamp": "TIMESTAMP"}, position_rows),
        frame(spark, {"norad_cat_id": "BIGINT", "fetched_at": "TIMESTAMP"}, versions),
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    sizes = [*range(1, 130), 200, 5000, 5001, 10_000, 10_002, 30_000]
    groups = {size: [rng.expovariate(1) for _ in range(size)] for size in sizes}
    groups[None] = [1.0] * 5000 + [2.0] * 5000
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = frame(spark, {"key": "INT", "v": "DOUBLE"}, [*rows, (0, None)]).repartition(8)
    expected = [(0, None, None, None, None)]
    for key, values in groups.items():
        n, sorted_values = len(values), sorted(values)
        ranks = [
            rank for p in (50, 99) for rank in (-(-n * p // 100), n * p // 100 + 1)
        ]
        expected.append((key, *(sorted_values[rank - 1] for rank in ranks)))
    assert_same_rows(
        exact_percentiles(df, "key", "v", [50, 99], accuracy=accuracy), expected, 0
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((2000, k) for k in range(1000, 1400)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    actual_df = find_connected_components(
        frame(spark, {"a": "BIGINT", "b": "BIGINT"}, [*edges, (None, 1)])
    )
    assert_same_rows(actual_df, brute_force.find_component_roots(edges).items())


@pytest.mark.parametrize("tile_rows", [50, 2000])
def test_spatial_self_join_finds_each_pair_once_with_or_without_tiling(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(spatial, "TILE_ROWS", tile_rows)
    rng = random.Random(0)
    points = [
        (k, *(rng.gauss(0, 2 if k % 2 else 30) for _ in "xy")) for k in range(900)
    ]
    schema = {"id": "INT", "x": "DOUBLE", "y": "DOUBLE"}
    points_df = materialize(frame(spark, schema, points), "points")
    join_condition = F.expr("a.id < b.id AND hypot(a.x - b.x, a.y - b.y) < 1")
    actual_df = spatial.spatial_self_join(
        points_df, [spatial.Axis.within(c, 1) for c in "xy"], join_condition
    )
    assert ("tile_row" in actual_df.columns) == (tile_rows == 50)
    pairs = itertools.combinations(points, 2)
    expected = [(p[0], q[0]) for p, q in pairs if math.dist(p[1:], q[1:]) < 1]
    assert_same_rows(actual_df.select("a.id", "b.id"), expected)


def test_close_approaches_skip_self_pairs_for_hot_key(spark):
    skewed_df = spark.range(300_002).selectExpr(
        "greatest(id, 299999) AS norad_id",
        "10D AS latitude",
        "20D AS longitude",
        "400D AS altitude_km",
        "timestamp_micros(id) AS timestamp",
    )
    expected = [
        (299_999, 300_000, 300_000),
        (299_999, 300_001, 300_000),
        (300_000, 300_001, 1),
    ]
    assert_same_rows(
        summarise_close_approaches(skewed_df).select("id_a", "id_b", "n_encounters"),
        expected,
    )


def test_proximity_components_separate_dense_planes_with_few_comparisons(
    spark, monkeypatch
):
    comparison_counts = []
    original_confirmed = components._confirmed

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(pairs_df.agg(F.sum("cost")).first()[0] or 0)
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(components, "_confirmed", count_comparisons)
    planes_df = spark.range(60_000).selectExpr(
        "id",
        "0D AS w",
        "0.3D * (id div 2 % 200) / 200 AS along",
        "id % 2 * if(id = 1, 1.0001D, 1.1D) AS across",
        "(across + along) / sqrt(2) AS x",
        "(across - along) / sqrt(2) AS y",
        "0.2D * (id div 400) / 150 AS z",
    )
    assert (
        find_proximity_components(planes_df, 1.0, 1.0).select("root").distinct().count()
        == 2
    )
    assert len(comparison_counts) > 1 and sum(comparison_counts) < 30_000**2 / 100


@pytest.mark.parametrize("max_comparisons", [4, 100_000])
def test_proximity_components_match_brute_force_on_dense_clusters(
    spark, monkeypatch, max_comparisons
):
    monkeypatch.setattr(components, "MAX_COMPARISONS", max_comparisons)
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.uniform(-3, 3, (120, 4)), rng.integers(1, 9, 120), axis=0)
    points = np.vstack(
        [centres + rng.normal(0, 0.08, centres.shape), np.zeros((300, 4))]
    )
    ids = [k if k % 50 else 0 for k in range(len(points))]
    deltas = points[:, None] - points[None]
    adjacency = (abs(deltas[..., 0]) < 1) & (
        np.linalg.norm(deltas[..., 1:], axis=2) < 1
    )
    schema = {"id": "BIGINT"} | dict.fromkeys("wxyz", "DOUBLE")
    rows = [(k, *point) for k, point in zip(ids, points.tolist())]
    rows += [(k, 0.0, math.nan, 0.0, 0.0) for k in (-1, -2)] + [
        (-3, 1e300, 0.0, 0.0, 0.0)
    ]
    expected = brute_force.find_component_roots(
        (ids[a], ids[b]) for a, b in np.argwhere(adjacency)
    )
    assert 5 < len(set(expected.values())) < 100
    assert_same_rows(
        find_proximity_components(frame(spark, schema, rows), 1.0, 1.0),
        expected.items(),
    )


@pytest.fixture(scope="module")
def swarm() -> list[dict]:
    """Return orbits crossing near one point at varied angles, docked objects and three re-entries."""
    rng = random.Random(0)
    crossing = [
        {
            "epoch": at(1207),
            "inclination": rng.uniform(20, 160),
            "eccentricity": 0.0,
            "mean_motion": rng.uniform(14.97, 15.03),
            "arg_of_pericenter": 0.0,
            "mean_anomaly": rng.uniform(-0.1, 0.1),
        }
        for _ in range(25)
    ]
    docked = [crossing[0]] * 12 + [crossing[1]] * 3
    reentry_elements = {"mean_motion": 16.3, "eccentricity": 0.04}
    reentering = [
        reentry_elements | {"mean_anomaly": anomaly}
        for anomaly in (200.0, 200.05, 200.05)
    ]
    return [
        element_row(100 - k, **row)
        for k, row in enumerate(crossing + docked + reentering)
    ]


def test_screening_matches_brute_force_when_docked_group_exceeds_tile_size(
    spark, monkeypatch, swarm
):
    monkeypatch.setattr(conjunctions, "TILE_ROWS", 4)
    grid = TimeGrid(at(7), timedelta(seconds=10), 360)
    actual_df = conjunctions.screen_at_instants(
        frame(spark, ELEMENT_ROW_SCHEMA, swarm), grid
    )
    assert_same_rows(
        actual_df, brute_force.find_conjunctions(swarm, grid.start, 10, 360), 1e-6
    )


def test_tiled_screening_reads_materialized_positions(spark, monkeypatch, capsys):
    monkeypatch.setattr(spatial, "TILE_ROWS", 50)
    elements = [element_row(k, mean_anomaly=30 + k / 4000) for k in range(500)]
    grid = TimeGrid(BASE_TIME, timedelta(seconds=10), 6)
    actual_df = conjunctions.screen_at_instants(
        frame(spark, ELEMENT_ROW_SCHEMA, elements), grid
    )
    actual_df.explain()
    plan = capsys.readouterr().out
    assert "tile_row" in plan and "ATAN2" not in plan
    assert_same_rows(
        actual_df, brute_force.find_conjunctions(elements, BASE_TIME, 10, 6), 1e-6
    )


def test_screening_handles_nulls_duplicates_and_empty_catalog(spark):
    def screen_catalog(rows):
        elements_df = get_near_earth_elements(frame(spark, CATALOG_FIELDS, rows))
        return conjunctions.screen_at_instants(
            elements_df, TimeGrid(BASE_TIME, timedelta(seconds=10), 3)
        )

    docked = [catalog_row(1), catalog_row(1), catalog_row(2, object_name=None)]
    undocked = [catalog_row(3, fetched_at=at(-1)), catalog_row(3, mean_anomaly=90.0)]
    invalid = [
        catalog_row(None),
        catalog_row(4, bstar=None),
        catalog_row(5, epoch=None),
    ]
    assert collect_tuples(screen_catalog(docked + undocked + invalid)) == [
        (1, 2, 3, BASE_TIME, 0.0)
    ]
    assert collect_tuples(screen_catalog([])) == []


def test_closest_approaches_include_fast_crossings_between_time_steps(spark, swarm):
    actual = collect_tuples(
        find_closest_approaches(
            frame(spark, ELEMENT_ROW_SCHEMA, swarm), BASE_TIME, at(3600)
        )
    )
    assert len(actual) > 100 + len(
        brute_force.find_conjunctions(swarm, BASE_TIME, 10, 360)
    )
    brute_force.assert_closest_approaches(actual, swarm, BASE_TIME, 3600)


def test_closest_approach_is_found_above_1000_km_per_second(spark):
    # Synthetic elements on two intersecting planes, so stale that they propagate at extreme speed.
    stale_elements = {
        "epoch": at(days=-2000),
        "mean_motion": 16.3,
        "eccentricity": 0.0,
        "bstar": -0.001,
    }
    orbits = [
        element_row(k, inclination=incl, **stale_elements)
        for k, incl in ((1, 50.0), (2, 130.0))
    ]
    seconds = np.arange(0, 300, 0.001)
    equator_seconds = seconds[
        [np.abs(brute_force.path(orbits[0], BASE_TIME, seconds)[:, 2]).argmin()]
    ]
    for orbit in orbits:
        ((x, y, _),) = brute_force.path(orbit, BASE_TIME, equator_seconds)
        orbit["ra_of_asc_node"] -= math.degrees(math.atan2(y, x))
    path_a, path_b = (brute_force.path(orbit, BASE_TIME, seconds) for orbit in orbits)
    assert np.linalg.norm(path_a[150] - path_a[0]) > 200
    assert np.linalg.norm(path_a - path_b, axis=1)[::150].min() > 10

    actual_df = find_closest_approaches(
        frame(spark, ELEMENT_ROW_SCHEMA, orbits), BASE_TIME, at(300)
    )
    ((_, _, closest_at, miss_km),) = collect_tuples(actual_df)
    closest_seconds = np.array([(closest_at - BASE_TIME).total_seconds()])
    distance_km = np.linalg.norm(
        np.subtract(
            *(brute_force.path(orbit, BASE_TIME, closest_seconds) for orbit in orbits)
        )
    )
    assert abs(distance_km - miss_km) < 0.05
    assert miss_km < np.linalg.norm(path_a - path_b, axis=1).min() + 0.05
