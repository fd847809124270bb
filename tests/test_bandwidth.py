"""Leave-one-out bandwidth scores against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blackspot.operators import bandwidth


def all_pairs(xy: np.ndarray, h: float) -> float:
    exponent = -np.square(xy[:, None] - xy[None]).sum(axis=2) / (2 * h * h)
    np.fill_diagonal(exponent, -np.inf)
    top = exponent.max(axis=1)
    logs = top + np.log(np.exp(exponent - top[:, None]).sum(axis=1))
    return logs.mean() - math.log((len(xy) - 1) * 2 * math.pi * h * h)


def crowd_and_lonely(rng) -> np.ndarray:
    """A crowded junction, repeated positions, scattered points, and one point far from all."""
    junction = rng.normal([14.6, 121.0], 0.0008, (900, 2))
    return np.concatenate([junction, junction[:50], junction[:1].repeat(40, axis=0),
                           rng.uniform([14.4, 120.9], [14.8, 121.2], (150, 2)), [[14.1, 120.2]]])


@pytest.mark.parametrize("points", [
    crowd_and_lonely(np.random.default_rng(3)),
    np.array([[14.5, 121.0], [14.7, 121.1]]),
    np.array([[14.5, 121.0]] * 3),
    np.array([[14.5, 121.0]] * 2 + [[14.5, 121.3]]),
], ids=["mixed", "two", "one place", "pair and one"])
def test_scores_match_all_pairs(spark, points):
    table = spark.createDataFrame(points.tolist(), "latitude double, longitude double")
    got = {r.h: r for r in bandwidth.bandwidth_scores(table).collect()}
    want = {h: all_pairs(points, h) for h in bandwidth.BANDWIDTHS}
    assert {h: r.score for h, r in got.items()} == pytest.approx(want, abs=1e-6)
    assert [h for h, r in got.items() if r.best] == [max(want, key=want.get)]


def test_too_few_points_have_no_score(spark):
    one = spark.createDataFrame([(14.5, 121.0)], "latitude double, longitude double")
    for points in (one, one.limit(0)):
        assert {(r.score, r.best) for r in bandwidth.bandwidth_scores(points).collect()} == {(None, False)}
