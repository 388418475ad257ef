"""Brute-force and sequential reference implementations of the distributed algorithms."""

from collections.abc import Iterable
from datetime import datetime, timedelta

import numpy as np

from tests.support import plain_orbits


def timestamp_range(start: datetime, step_seconds: float, count: int) -> list[datetime]:
    return [start + timedelta(seconds=step_seconds * k) for k in range(count)]


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node ID in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def path(elements: dict, start: datetime, seconds: np.ndarray) -> np.ndarray:
    """Return inertial positions at ``seconds`` after ``start``, with NaN where propagation fails."""
    offset = (start - elements["epoch"]) / timedelta(minutes=1)
    points, status = plain_orbits.inertial(elements, offset + seconds / 60)
    return np.where((status == "ok")[:, None], points, np.nan)


def _pair_distances(
    objects: list[dict], start: datetime, seconds: np.ndarray, threshold_km: float
):
    objects = sorted(objects, key=lambda row: row["norad_cat_id"])
    trajectories = np.array([path(row, start, seconds) for row in objects])
    for i, first in enumerate(objects):
        distances = np.linalg.norm(trajectories[i + 1 :] - trajectories[i], axis=2)
        for j in np.flatnonzero((distances < threshold_km).any(axis=1)):
            yield first, objects[i + 1 + j], distances[j]


def find_conjunctions(
    objects: list[dict], start: datetime, step_seconds: float, count: int
) -> list[tuple]:
    return [
        (
            a["norad_cat_id"],
            b["norad_cat_id"],
            int((dist_km < 10).sum()),
            start + timedelta(seconds=step_seconds * int(np.argmax(dist_km < 10))),
            float(np.nanmin(dist_km)),
        )
        for a, b, dist_km in _pair_distances(
            objects, start, step_seconds * np.arange(count), 10
        )
    ]


def compute_min_distances(
    objects: list[dict], start: datetime, span_seconds: int
) -> dict[tuple, float]:
    """Return each close pair's minimum distance by sampling every 10 s and refining local minima."""
    coarse_times = np.arange(0, span_seconds + 1, 10.0)
    min_distances = {}
    for a, b, dist_km in _pair_distances(objects, start, coarse_times, 120):
        padded = np.nan_to_num(np.pad(dist_km, 1, constant_values=np.nan), nan=np.inf)
        for t in coarse_times[
            (dist_km < 120) & (dist_km <= padded[:-2]) & (dist_km < padded[2:])
        ]:
            for half_window in (10, 0.1):
                times = np.clip(
                    t + np.linspace(-half_window, half_window, 401), 0, span_seconds
                )
                refined_km = np.linalg.norm(
                    path(a, start, times) - path(b, start, times), axis=1
                )
                t = times[np.nanargmin(refined_km)]
            pair = (a["norad_cat_id"], b["norad_cat_id"])
            min_distances[pair] = min(
                min_distances.get(pair, np.inf), float(np.nanmin(refined_km))
            )
    return min_distances


def assert_closest_approaches(
    actual: list[tuple], objects: list[dict], start: datetime, span_seconds: int
):
    """Assert all pairs under 9.95 km are reported, with miss distance and time accurate to 50 m."""
    min_distances = compute_min_distances(objects, start, span_seconds)
    by_id = {o["norad_cat_id"]: o for o in objects}
    pairs = [(a, b) for a, b, _, _ in actual]
    assert len(set(pairs)) == len(pairs)
    assert {pair for pair, dist_km in min_distances.items() if dist_km < 9.95} <= set(
        pairs
    )
    for a, b, closest_at, miss_km in actual:
        offset_seconds = np.array([(closest_at - start).total_seconds()])
        separation_km = np.linalg.norm(
            path(by_id[a], start, offset_seconds)
            - path(by_id[b], start, offset_seconds)
        )
        assert 0 <= offset_seconds[0] <= span_seconds and min_distances[a, b] < 10.05
        assert (
            abs(miss_km - min_distances[a, b]) < 0.05
            and abs(separation_km - min_distances[a, b]) < 0.05
        ), (a, b)
