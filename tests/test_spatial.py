"""Spatial operators against brute-force NumPy versions on small made-up
point sets (clusters, scatter, coincident points, points on cell edges)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from blackspot.operators import dbscan as db
from blackspot.operators import hotspots, kde, zones
from blackspot.operators.sample import sample_exact

EPS = 0.005


def _points(seed: int, n_cluster: int = 60, n_scatter: int = 40):
    rng = np.random.default_rng(seed)
    centres = [(14.55, 121.0), (14.56, 121.004), (14.70, 121.10)]
    lat, lon = [], []
    for c in centres:
        lat.extend(rng.normal(c[0], 0.002, n_cluster))
        lon.extend(rng.normal(c[1], 0.002, n_cluster))
    lat.extend(rng.uniform(14.4, 14.8, n_scatter))
    lon.extend(rng.uniform(120.9, 121.2, n_scatter))
    lat = np.round(np.array(lat), 5)
    lon = np.round(np.array(lon), 5)
    # Coincident points and a chain with spacing exactly at eps.
    lat = np.concatenate([lat, [14.6, 14.6, 14.6, 14.6, 14.6, 14.45, 14.45 + EPS]])
    lon = np.concatenate([lon, [121.05] * 5 + [121.15, 121.15]])
    return lat, lon


def _frame(spark, lat, lon, severity=None):
    sev = severity or ["Minor"] * len(lat)
    rows = [(1, i + 2, float(a), float(b), s, 2019) for i, (a, b, s) in enumerate(zip(lat, lon, sev))]
    return spark.createDataFrame(
        rows, "file_id long, line_no int, latitude double, longitude double, severity string, year int")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dbscan_matches_brute_force(spark, seed):
    lat, lon = _points(seed)
    pts = _frame(spark, lat, lon)
    labels = db.dbscan(pts, EPS, 5)
    got = (db.label_points(pts, labels).select("line_no", "cluster")
           .orderBy("line_no").toPandas()["cluster"].to_numpy())
    key = list(range(len(lat)))
    want = brute.dbscan(lat, lon, key, EPS, 5)
    assert len(got) == len(lat)
    assert (got == want).all()


def test_neighbor_counts_match_brute_force(spark):
    lat, lon = _points(7)
    pts = _frame(spark, lat, lon)
    got = (db.neighbor_counts(pts, EPS, 5).orderBy("line_no")
           .toPandas()["neighbors"].to_numpy())
    want = np.array([len(n) for n in brute.neighbors_within(lat, lon, EPS)])
    assert (got == want).all()


def test_neighbor_counts_of_a_crowded_cell_come_in_pieces(spark):
    xy = np.unique(np.random.default_rng(3).normal(0, EPS / 4, (600, 2)).round(5) + [14.6, 121.0], axis=0)
    pts = spark.createDataFrame([(1, i, float(a), float(b)) for i, (a, b) in enumerate(xy)],
                                "file_id long, line_no int, latitude double, longitude double")
    got = db.neighbor_counts(pts, EPS, 5, crowd=50).orderBy("line_no").toPandas()["neighbors"]
    want = (((xy[:, None] - xy[None]) ** 2).sum(axis=2) <= EPS ** 2).sum(axis=1)
    np.testing.assert_array_equal(got, want)


def test_kde_surface_matches_direct_sum(spark):
    lat, lon = _points(4)
    pts = _frame(spark, lat, lon)
    surf = kde.kde_surface(pts, h=0.008, n=20, padding=0.1).orderBy("i_lat", "j_lon").toPandas()
    want = brute.kde(surf["lat"], surf["lon"], lat, lon, 0.008)
    assert np.allclose(surf["density"], want, rtol=1e-9, atol=1e-12)
    cut = kde.kde_surface_cutoff(pts, h=0.008, n=20, padding=0.1).orderBy("i_lat", "j_lon").toPandas()
    bound = np.exp(-18.0) / (2 * np.pi * 0.008 ** 2)
    assert np.all(np.abs(cut["density"] - want) <= bound + 1e-9)


def test_density_at_matches_direct_sum(spark):
    lat, lon = _points(5)
    pts = _frame(spark, lat, lon)
    q = spark.createDataFrame([(1, 14.55, 121.0), (2, 14.7, 121.1), (3, None, None), (4, 14.4, 120.9)],
                              "site_id long, latitude double, longitude double")
    got = kde.density_at(q, pts.select("latitude", "longitude"), h=0.008).orderBy("site_id").toPandas()
    want = brute.kde([14.55, 14.7, 14.4], [121.0, 121.1, 120.9], lat, lon, 0.008)
    assert np.isnan(got["density"][2]) or got["density"][2] is None
    assert np.allclose(got["density"].to_numpy()[[0, 1, 3]].astype(float), want, rtol=1e-9)


def _dense_clusters(n):
    """Made-up clusters: one wide, one very dense, small ones, a lone and a coincident one."""
    rng = np.random.default_rng(3)
    lat = np.r_[rng.normal(14.55, 0.05, n), rng.normal(14.60, 1e-4, n), rng.normal(14.8, 0.003, 40),
                rng.normal(14.3, 0.003, 40), [14.9, 14.2, 14.2, 14.2]]
    lon = np.r_[rng.normal(121.0, 0.05, n), rng.normal(121.02, 1e-4, n), rng.normal(121.1, 0.003, 40),
                rng.normal(120.9, 0.003, 40), [121.2, 120.8, 120.8, 120.8]]
    return lat, lon, np.repeat([0, 1, 2, 3, 4, 5], [n, n, 40, 40, 1, 3])


def test_zone_counts_add_up(spark):
    lat, lon = _points(8)
    pts = _frame(spark, lat, lon)
    grid = zones.zone_grid(pts, 0.01, zones.HALF_OPEN)
    assert grid.agg(F.sum("crash_count")).collect()[0][0] == len(lat)
    assert grid.select("zone_id").distinct().count() == grid.count()
    interior = zones.zone_grid(pts, 0.01, zones.INTERIOR)
    assert interior.agg(F.sum("crash_count")).collect()[0][0] <= len(lat)


def test_hotspots_and_summary(spark):
    lat, lon = _points(9)
    sev = (["Fatal", "Minor", "Major"] * len(lat))[:len(lat)]
    pts = _frame(spark, lat, lon, sev)
    lab = db.label_points(pts, db.dbscan(pts, EPS, 5))
    hs = hotspots.hotspots(lab).toPandas()
    pd_lab = lab.toPandas()
    sizes = pd_lab[pd_lab.cluster >= 0].groupby("cluster").size()
    assert sorted(hs["crash_count"]) == sorted(s for s in sizes if s >= 5)
    summ = hotspots.cluster_summary(lab).collect()[0]
    assert summ["n_points"] == len(lat)
    assert summ["n_noise"] == int((pd_lab.cluster < 0).sum())


def test_sample_exact_is_subset_and_repeatable(spark):
    lat, lon = _points(10)
    pts = _frame(spark, lat, lon)
    a = sorted(r["line_no"] for r in sample_exact(pts, 50, seed=3).collect())
    b = sorted(r["line_no"] for r in sample_exact(pts.repartition(4), 50, seed=3).collect())
    assert len(a) == 50 and a == b and len(set(a)) == 50
    assert sample_exact(pts, 10_000).count() == len(lat)


@pytest.mark.parametrize("quantile", [0.3, 0.6, 0.9])
def test_density_within_decides_thresholds_like_brute_force(spark, quantile):
    lat, lon = _points(11)
    pts = _frame(spark, lat, lon).select("latitude", "longitude")
    dens = brute.kde(lat, lon, lat, lon, 0.008)
    thr = float(np.quantile(dens, quantile))
    got = {(r["latitude"], r["longitude"]): r["density"] >= thr
           for r in kde.density_within(pts, pts, 0.008).collect()}
    assert len(got) == len(set(zip(lat.tolist(), lon.tolist())))
    for a, b, d in zip(lat, lon, dens):
        if abs(d - thr) > 1e-9 * thr:
            assert got[(float(a), float(b))] == (d >= thr)


def test_dbscan_with_a_crowded_junction(spark):
    """Two crowds whose nearest points lie just within, or just beyond, eps."""
    rng = np.random.default_rng(8)
    crowd = np.unique(np.round(rng.uniform(0, 0.004, (4000, 2)), 5), axis=0)
    crowd = crowd[crowd.sum(axis=1) < 0.004]
    for gap, clusters in ((0.0049, 1), (0.0051, 2)):
        # The second crowd is the first one turned around, across a slanted gap.
        corner = crowd[crowd.sum(axis=1).argmax()]
        other = 2 * corner + gap / np.sqrt(2) - crowd
        xy = np.concatenate([crowd, other]) + [14.6, 121.0]
        rows = [(1, k, float(a), float(b)) for k, (a, b) in enumerate(xy)]
        points = spark.createDataFrame(rows, "file_id long, line_no int, latitude double, longitude double")
        got = db.label_points(points, db.dbscan(points)).toPandas().sort_values("line_no")["cluster"]
        want = brute.dbscan(xy[:, 0], xy[:, 1], list(range(len(xy))), 0.005, 5)
        assert got.tolist() == want.tolist() and len(set(want)) == clusters


def test_dbscan_of_crowded_cells_shuffles_cells_only(spark):
    """Lines of crowded cells are told apart by their cell, not position by position."""
    rng = np.random.default_rng(12)
    lat, lon = 14.6 + rng.uniform(0, 0.02, 3000), 121.0 + rng.uniform(0, 0.02, 3000)
    # A border point and a lone one, in cells of their own.
    lat, lon = np.r_[lat, lat.max() + 0.0045, 14.7], np.r_[lon, lon[lat.argmax()], 121.1]
    labels = db.dbscan(_frame(spark, lat, lon), EPS, 5)
    assert labels.cells.count() + labels.positions.count() < 200
    got = db.label_points(_frame(spark, lat, lon), labels).orderBy("line_no").toPandas()["cluster"].tolist()
    assert got == brute.dbscan(lat, lon, list(range(len(lat))), EPS, 5).tolist()
    assert got[-2:] == [0, -1]
