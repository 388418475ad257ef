"""Tests that sketches, samples and ML models stay within their error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from nadirkit.operators import charts, element_models, sketches
from nadirkit.operators.catalog import get_current_elements
from nadirkit.operators.learning import classify_types, cluster_orbits
from nadirkit.plans import catalog_sql, common_sql, dashboard, dashboard_sql, learning
from nadirkit.plans.common import catalog
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.rows import (
    ELEMENT_ROW_SCHEMA,
    at,
    element_row,
    frame,
    position,
    positions,
)


def test_distinct_object_estimates(spark, data):
    exact_sql = f"""
        SELECT timestamp::DATE AS day, {dashboard_sql.LATITUDE_BIN} AS bin, count(*),
               count(DISTINCT norad_id)
        FROM satellite_positions
        WHERE norad_id IS NOT NULL AND timestamp IS NOT NULL AND abs(latitude) <= 90
        GROUP BY CUBE (day, bin)"""
    expected = {row[:3]: row[3] for row in collect_tuples(run_sql(data, exact_sql))}
    actual = collect_tuples(dashboard.approx_distinct_objects(spark, data))
    assert_same_rows([row[:3] for row in actual], expected)
    for *key, estimate in actual:
        assert abs(estimate - expected[*key]) <= max(2, 0.05 * expected[*key])


def test_empty_table_has_zero_grand_total_estimate(spark):
    totals_df = sketches.distinct_object_totals(
        sketches.object_sketches(positions(spark, []))
    )
    assert collect_tuples(totals_df) == [(None, None, 0, 0)]


def test_altitude_quantile_estimates(spark, data):
    query = """SELECT name, list(altitude_km ORDER BY altitude_km) FROM satellite_positions
               WHERE altitude_km IS NOT NULL GROUP BY name"""
    altitudes = dict(collect_tuples(run_sql(data, query)))
    actual = collect_tuples(dashboard.approx_altitude_quantiles(spark, data))
    counts = [(name, len(values)) for name, values in altitudes.items()]
    assert_same_rows([row[:2] for row in actual], counts)
    for name, n, *estimates in actual:
        for q, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect.bisect_left(altitudes[name], estimate) + 1
            max_rank = bisect.bisect_right(altitudes[name], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - (0.01 * n + 1) <= q * n <= max_rank + 0.01 * n + 1
            )


def test_sample_is_full_size_unbiased_and_without_replacement(spark, data):
    rows_by_name = defaultdict(list)
    for row in collect_tuples(
        run_sql(data, "FROM satellite_positions ORDER BY timestamp NULLS LAST")
    ):
        rows_by_name[row[0]].append(row)
    samples_by_name = defaultdict(list)
    for name, rank, n_total, *rest in collect_tuples(
        dashboard.chart_position_sample(spark, data)
    ):
        assert n_total == len(rows_by_name[name])
        samples_by_name[name].append((rank, (name, *rest)))

    in_first_half = []
    for name, rows in rows_by_name.items():
        ranks, samples = zip(*samples_by_name[name])
        assert sorted(ranks) == list(range(1, min(100, len(rows)) + 1))
        assert Counter(samples) <= Counter(rows)
        if len(rows) > 100:
            first_half = set(rows[: len(rows) // 2])
            in_first_half += [sample in first_half for sample in samples]
    assert abs(np.mean(in_first_half) - 0.5) <= 0.01 + 2 / math.sqrt(len(in_first_half))


def test_sample_weights_duplicates_and_is_independent_of_partitioning(spark):
    rows = [
        position(max(k, 599), name=str(name)) for name in range(30) for k in range(900)
    ]
    df = positions(spark, rows)
    sample = collect_tuples(charts.sample_per_name(df))
    assert abs(np.mean([row[-1] == at(599) for row in sample]) - 2 / 3) < 0.03
    assert_same_rows(charts.sample_per_name(df.repartition(5)), sample)


def test_classifier_beats_majority_class_baseline_on_held_out_objects(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_dicts(learning.object_type_classifier(spark, data_dir))
    assert (
        len(predictions)
        == run_sql(data_dir, f"FROM {common_sql.CURRENT_ORBITS}").num_rows
    )
    assert {row["predicted_type"] for row in predictions} <= {
        "stations",
        "active",
        "debris",
    }
    held_out = [row for row in predictions if row["split"] == "test"]
    train_counts = Counter(
        row["known_type"] for row in predictions if row["split"] == "train"
    )
    baseline = np.mean(
        [row["known_type"] == train_counts.most_common(1)[0][0] for row in held_out]
    )
    assert len(held_out) >= 200 and all(
        row["norad_cat_id"] % 5 == 0 for row in held_out
    )
    accuracy = np.mean([row["known_type"] == row["predicted_type"] for row in held_out])
    assert accuracy >= baseline + 0.15


def test_held_out_labels_and_partitioning_do_not_affect_predictions(spark, data):
    elements_df = get_current_elements(catalog(spark, data))
    relabelled_df = elements_df.repartition(3).withColumn(
        "object_type", F.expr("if(norad_cat_id % 5 = 0, 'stations', object_type)")
    )
    assert_same_rows(
        *(
            classify_types(df).drop("split", "known_type")
            for df in (elements_df, relabelled_df)
        )
    )


def test_models_handle_degenerate_training_data(spark):
    identical_orbits_df = frame(
        spark, ELEMENT_ROW_SCHEMA, [element_row(k, object_type=None) for k in (1, 2)]
    )
    assert_same_rows(
        classify_types(identical_orbits_df),
        [(k, "unlabelled", None, "active") for k in (1, 2)],
    )
    assert [
        row[-2:] for row in collect_tuples(cluster_orbits(identical_orbits_df))
    ] == [(0, 0.0)] * 2
    assert collect_tuples(cluster_orbits(identical_orbits_df.limit(0))) == []


def test_clusters_are_compact_and_deterministic(spark, data):
    assignments = collect_tuples(learning.orbit_clusters(spark, data))
    points = np.array([row[1:4] for row in assignments])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters, distances = (np.array([row[k] for row in assignments]) for k in (4, 5))
    members = (points[clusters == cluster] for cluster in set(clusters))
    inertia = sum(((group - group.mean(axis=0)) ** 2).sum() for group in members)
    assert set(clusters) <= set(range(8))
    assert inertia - 1e-6 <= (distances**2).sum() <= 0.15 * (points**2).sum()
    assert_same_rows(learning.orbit_clusters(spark, data), assignments, 0)


def test_mean_motion_forecast_beats_naive_baseline(spark, data):
    forecasts = collect_tuples(learning.mean_motion_forecast(spark, data))
    targets_sql = f"FROM ({catalog_sql.MEAN_MOTION_STEPS}) WHERE epoch >= '{learning.TRAIN_BEFORE}'"
    assert_same_rows([row[:4] for row in forecasts], run_sql(data, targets_sql))
    previous, actual, predicted = np.array([row[2:] for row in forecasts]).T
    assert len(forecasts) >= 200 and np.isfinite(predicted).all()
    assert np.median(abs(predicted - actual)) <= 0.8 * np.median(abs(previous - actual))


def make_decaying_orbit_history(step_changes: dict) -> list[dict]:
    """Build ten days of element rows for 30 objects with constant drag and slight noise.

    ``step_changes`` maps ``(norad_id, start_day, element)`` to an offset added from that day on.
    """
    noise = np.random.default_rng(0).normal
    rows = []
    for norad_id in range(30):
        raan = 10.0
        for day in range(10):
            row = element_row(
                norad_id,
                epoch=at(days=day),
                fetched_at=at(days=day, hours=5),
                mean_motion=15.1 + 5e-5 * day + noise(0, 1e-6),
                inclination=90 + noise(0, 1e-4),
                ra_of_asc_node=raan,
            )
            for (changed_id, start_day, element), offset in step_changes.items():
                row[element] += offset * (changed_id == norad_id and day >= start_day)
            rows.append(row)
            raan -= 7.51 * math.cos(math.radians(row["inclination"]))
    return rows


def test_forecast_has_no_target_leakage(spark):
    forecasts = (
        element_models.forecast_mean_motion(
            frame(spark, ELEMENT_ROW_SCHEMA, make_decaying_orbit_history(changes)),
            at(days=7),
        )
        for changes in (
            {},
            {(norad_id, 9, "mean_motion"): 0.01 for norad_id in range(30)},
        )
    )
    assert_same_rows(
        *(forecast.drop("actual_mean_motion") for forecast in forecasts), 0
    )


def test_orbit_raises_have_top_decile_anomaly_scores(spark, data):
    rows = collect_dicts(learning.element_anomaly_scores(spark, data))
    scores = {(row["norad_cat_id"], row["epoch"]): row["score"] for row in rows}
    assert_same_rows(
        scores, run_sql(data, catalog_sql.MEAN_MOTION_STEPS).select([0, 1])
    )
    raise_scores = [
        scores[row[:2]]
        for row in collect_tuples(run_sql(data, catalog_sql.ORBIT_RAISES))
    ]
    assert min(raise_scores) > np.quantile(list(scores.values()), 0.9)


def test_injected_manoeuvres_rank_first_for_review_in_their_loads(spark):
    history = make_decaying_orbit_history(
        {(3, 4, "mean_motion"): -0.002, (17, 8, "inclination"): 0.05}
    )
    scores = collect_dicts(
        element_models.score_updates(frame(spark, ELEMENT_ROW_SCHEMA, history))
    )
    assert len(scores) == 30 * 9
    assert {
        (row["norad_cat_id"], row["epoch"], row["element"], row["review_rank"])
        for row in scores
        if row["score"] > 10
    } == {(3, at(days=4), "mean_motion", 1), (17, at(days=8), "inclination", 1)}
