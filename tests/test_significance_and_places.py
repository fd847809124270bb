"""Significant zones, yearly prediction, and the places of hotspots, each against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

import brute
from blackspot.operators import hotspots, prediction, zones


@pytest.mark.parametrize("seed, n, spread", [(1, 3000, 0.03), (2, 40, 0.02), (3, 5, 0.001)])
def test_significant_zones(spark, seed, n, spread):
    rng = np.random.default_rng(seed)
    xy = rng.normal(0, spread, (n, 2)) + [14.6, 121.0]
    points = spark.createDataFrame(xy.tolist(), "latitude double, longitude double")
    grid = zones.zone_grid(points).toPandas().sort_values("zone_id")
    rows = int(np.ceil((xy[:, 0].max() - xy[:, 0].min()) / 0.01)) + 1
    counts = grid["crash_count"].to_numpy().reshape(rows, -1)
    padded, ones = np.pad(counts, 1), np.pad(np.ones_like(counts), 1)
    local, k = (np.array([[a[i:i + 3, j:j + 3].sum() for j in range(counts.shape[1])] for i in range(rows)]).ravel()
                for a in (padded, ones))
    size = counts.size
    scale = counts.std() * np.sqrt((size * k - k ** 2.0) / (size - 1))
    got = zones.significant_zones(points).toPandas().sort_values("zone_id")
    assert got["zone_id"].tolist() == grid["zone_id"].tolist() and got["crash_count"].tolist() == counts.ravel().tolist()
    assert got["local_count"].tolist() == local.tolist()
    want = np.where(scale > 0, (local - k * counts.mean()) / np.where(scale > 0, scale, 1), np.nan)
    np.testing.assert_allclose(got["gi_star"].astype(float), want, atol=1e-9)
    assert got["is_hot"].tolist() == (np.nan_to_num(want) >= 1.96).tolist()
    assert got["crash_count"].sum() == n


def test_zones_without_variation_have_no_statistic(spark):
    one = spark.createDataFrame([(14.6, 121.0)], "latitude double, longitude double")
    assert [tuple(r) for r in zones.significant_zones(one).collect()] == [(0, 1, 1, None, False)]
    assert zones.significant_zones(one.filter("latitude < 0")).isEmpty()


def next_year(rows: list[tuple], h: float) -> dict:
    xy, years = np.array([r[:2] for r in rows]), [r[2] for r in rows]
    lo, hi = xy.min(axis=0), xy.max(axis=0)
    axes = [np.linspace(a - 0.1 * (b - a), b + 0.1 * (b - a), 100) for a, b in zip(lo, hi)]
    grid = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, 2)
    want = {}
    for year in sorted({y for y in years if y is not None}):
        train = xy[[y is not None and y < year for y in years]]
        own = xy[[y == year for y in years]]
        if len(train):
            limit = np.percentile(brute.kde(*grid.T, *train.T, h), 80)
            want[year] = (len(train), limit, int((brute.kde(*own.T, *train.T, h) >= limit).sum()), len(own))
    return want


def test_hits_of_next_year(spark):
    rng = np.random.default_rng(4)
    rows = []
    for year, n in [(2015, 30), (2016, 400), (2018, 300), (None, 50), (2019, 1), (2020, 500)]:
        xy = rng.normal(0, 0.02, (n, 2)) + [14.6 + (year or 2015) % 5 * 0.01, 121.0]
        rows += [(float(a), float(b), year) for a, b in xy]
    rows += rows[:40]
    kind = "latitude double, longitude double, year int"
    got = {r.year: tuple(r)[1:] for r in prediction.hit_rate_next_year(spark.createDataFrame(rows, kind)).collect()}
    want = next_year(rows, 0.008)
    assert got.keys() == want.keys() == {2016, 2018, 2019, 2020}
    for year, (train, limit, hits, total) in want.items():
        assert (got[year][0], got[year][2], got[year][3]) == (train, hits, total)
        assert got[year][1] == pytest.approx(limit, rel=1e-9) and got[year][4] == hits / total
    # Later years change nothing in earlier rows, apart from the grid that all share.
    moved = [(a, b, y) if y != 2020 else (min(a, 14.62), b, y) for a, b, y in rows]
    corners = [(a, b, 2021) for a, b in (np.min([r[:2] for r in rows], axis=0).tolist(), np.max([r[:2] for r in rows], axis=0).tolist())]
    again = {r.year: tuple(r)[1:] for r in prediction.hit_rate_next_year(spark.createDataFrame(moved + corners, kind)).collect()}
    assert all(again[year] == pytest.approx(got[year], rel=1e-12) for year in (2016, 2018, 2019))


def test_prediction_without_years(spark):
    points = spark.createDataFrame([(14.6, 121.0, None), (14.7, 121.1, None)], "latitude double, longitude double, year int")
    assert prediction.hit_rate_next_year(points).isEmpty()


def test_places_of_hotspots(spark):
    # Invented cities and sites; cluster 2 names no known city, and one site has no position.
    cities = spark.createDataFrame([(7, "North Port"), (3, "Old Town"), (9, "Far")], "city_id long, city_name string")
    named = [(0, " north port "), (0, "Old Town"), (0, None), (1, "OLD TOWN"), (1, "old town"), (1, "Far"), (2, "?"), (2, None), (-1, "Far")]
    labelled = spark.createDataFrame(named, "cluster int, city string")
    spots = spark.createDataFrame([(0, 14.5, 121.0), (1, 14.6, 121.0), (2, 40.0, 20.0)], "cluster_id int, latitude double, longitude double")
    sites = spark.createDataFrame([(5, "a", 14.503, 121.004), (4, "b", 14.497, 120.996), (6, None, 14.63, 121.04), (1, "x", None, 121.0),
                                   (2, "y", float("nan"), 1.0)], "site_id long, site_name string, latitude double, longitude double")
    got = {r.cluster_id: tuple(r)[1:] for r in hotspots.hotspot_places(labelled, spots, cities, sites).collect()}
    assert got[0][:5] in ((3, "Old Town", 1, 5, "a"), (3, "Old Town", 1, 4, "b")) and got[0][5] == pytest.approx(0.005)
    assert got[1] == (3, "Old Town", 2, 6, None, pytest.approx(0.05))
    assert got[2][:3] == (None, None, 0) and got[2][3:5] == (4, "b")
    none = hotspots.hotspot_places(labelled, spots, cities, sites.filter("site_id < 3")).collect()
    assert len(none) == 3 and {tuple(r)[4:] for r in none} == {(None, None, None)}


def test_nearest_sites_match_all_distances(spark):
    rng = np.random.default_rng(6)
    places, sites = rng.uniform(0, 3, (150, 2)), np.concatenate([rng.normal(1, 0.02, (300, 2)), rng.uniform(-9, 9, (5, 2))])
    got = hotspots.nearest_sites(
        spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(places)], "place int, latitude double, longitude double"),
        spark.createDataFrame([(k, "s", *map(float, p)) for k, p in enumerate(sites)],
                              "site_id long, site_name string, latitude double, longitude double"), "place").collect()
    d = np.hypot(*(places[:, None] - sites[None]).transpose(2, 0, 1))
    assert {r.place: r.site_id for r in got} == dict(enumerate(d.argmin(axis=1))) and len(got) == len(places)


def test_sums_through_nodes_match_those_of_single_points():
    rng = np.random.default_rng(8)
    lat, lon = rng.uniform(14.4, 14.5, (2, 3000))
    box = (lat.min(), lat.max(), lon.min(), lon.max())
    places = [prediction.cell_nodes(*ends, 0.008).ravel() for ends in (box[:2], box[2:])]
    single, shared = prediction._PointSums(*places, 0.008), prediction._NodeSums(*places, 0.008, box)
    for held in (single, shared):
        held.add(lat[:1000], lon[:1000])
        held.add(lat[1000:], lon[1000:])
    np.testing.assert_allclose(shared.sums(), single.sums(), rtol=1e-9)
