"""CSV folders with differing headers, density far from all points, and severity and yearly counts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from blackspot.operators import hotspots, kde, zones
from blackspot.plans import jobs
from blackspot.sources import points


def test_density_far_from_all_points(spark):
    rng = np.random.default_rng(3)
    xy = rng.normal(0, 0.02, (400, 2)) + [14.6, 121.0]
    sites = np.array([[14.6, 121.0], [14.7, 121.05], [14.75, 121.15], [14.45, 120.85], [50.0, 0.0]])
    frame = "latitude double, longitude double"
    got = (kde.density_at(spark.createDataFrame(sites.tolist(), frame), spark.createDataFrame(xy.tolist(), frame), 0.008)
           .toPandas().sort_values(["latitude", "longitude"])["density"].to_numpy())
    d2 = ((sites[np.lexsort((sites[:, 1], sites[:, 0]))][:, None] - xy[None]) ** 2).sum(axis=2)
    want = np.exp(-d2 / (2 * 0.008 ** 2)).sum(axis=1) / (len(xy) * 2 * np.pi * 0.008 ** 2)
    assert (want[:4] > 0).all()
    np.testing.assert_allclose(got, want, rtol=1e-8)


def test_zone_severity_and_hotspot_trend(spark):
    rows = [(14.5, 121.0, 2020, "Minor", 0), (14.501, 121.001, 2020, "Fatal", 0), (14.502, 121.002, 2021, None, 0),
            (14.503, 121.001, None, "Fatal", 0), (14.535, 121.035, 2022, "Major", -1)]
    points = spark.createDataFrame(rows, "latitude double, longitude double, year int, severity string, cluster int")
    got = zones.zone_severity(points).toPandas()
    near = got[got["zone_crashes"] == 4]
    assert dict(zip(near["severity"].map(lambda x: None if pd.isna(x) else x), near["crash_count"])) == {
        "Minor": 1, "Fatal": 2, None: 1}
    assert set(near["severity_score"]) == {(1 + 5 + 5 + 1) / 4}
    trend = hotspots.hotspot_trend(points, hotspots.hotspots(points, 2)).collect()
    assert {tuple(r) for r in trend} == {(0, 2020, 2, 1.0), (0, 2021, 1, 1.0), (0, 2022, 0, 0.0)}


def test_current_points_do_not_depend_on_the_batches(spark, tiny_dir, tmp_path):
    rows, files = (spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("crash_rows", "crash_files"))
    clean = points.clean_points(rows, files)
    want = points.merge_corrections(clean)
    current = None
    # The middle part arrives twice.
    for k, part in enumerate(["line_no % 3 = 2", "line_no % 3 = 0", "line_no % 3 <> 1", "line_no % 3 = 1"]):
        current = jobs.write_current_points(clean.filter(part), str(tmp_path / str(k)), current)
    assert current.count() == want.count()
    assert current.exceptAll(want).count() == 0
