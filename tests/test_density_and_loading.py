"""Density at every crash, files with a bad header, and streams over part files."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from blackspot.operators import kde
from blackspot.plans import catalog
from blackspot.sources import points as points_mod


def test_density_within_matches_direct_sums(spark):
    rng = np.random.default_rng(5)
    xy = np.concatenate([rng.normal(0, 0.01, (300, 2)), rng.uniform(-0.1, 0.1, (60, 2))]) + [14.6, 121.0]
    pts = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(xy)],
                                "i long, latitude double, longitude double")
    got = kde.density_within(pts, pts, 0.008).orderBy("i").toPandas()["density"].to_numpy()
    d2 = ((xy[:, None] - xy[None]) ** 2).sum(axis=2)
    want = np.exp(-d2 / (2 * 0.008 ** 2)).sum(axis=1) / (len(xy) * 2 * np.pi * 0.008 ** 2)
    np.testing.assert_allclose(got, want, rtol=1e-10)


def test_point_density_has_every_box_point_and_its_rank(spark, tiny_dir):
    got = catalog.point_density(spark, tiny_dir).toPandas()
    assert len(got) == catalog.bbox_filter(spark, tiny_dir).count()
    assert not got.duplicated(["file_id", "line_no"]).any()
    want = (got["density"].rank(method="min") - 1) / len(got)
    np.testing.assert_allclose(got["pct_rank"], want)


def test_file_without_latitude_fails_visibly(spark, tiny_dir):
    files = spark.read.parquet(os.path.join(tiny_dir, "crash_files.parquet"))
    rows = spark.read.parquet(os.path.join(tiny_dir, "crash_rows.parquet"))
    bad = rows.groupBy("file_id").count().orderBy("count").first()["file_id"]
    # A header deliberately made wrong for the test.
    changed = files.withColumn("header_line", F.when(F.col("file_id") == bad, F.lit("city,year"))
                               .otherwise(F.col("header_line")))
    own = rows.filter(F.col("file_id") == bad).dropDuplicates(["file_id", "line_no"]).count()
    quarantine = points_mod.point_quarantine(rows, changed)
    assert quarantine.filter((F.col("file_id") == bad) & (F.col("reason") == "header")).count() == own
    left = points_mod.clean_points(rows, changed)
    assert left.count() == points_mod.clean_points(rows, files).filter(F.col("file_id") != bad).count()


def test_stream_reads_a_folder_of_part_files(spark, tiny_dir, tmp_path):
    for name in ("crash_rows", "crash_files"):
        table = spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = catalog.stream_clean_points(spark, str(tmp_path))
    want = catalog.clean_points(spark, tiny_dir)
    key = ["file_id", "line_no"]
    assert got.count() == want.count()
    assert got.select(*key).exceptAll(want.select(*key)).count() == 0


def test_cell_nodes_stand_for_the_points(spark):
    rng = np.random.default_rng(7)
    xy = rng.normal(0, 0.01, (4000, 2)) + [14.6, 121.0]
    pts = spark.createDataFrame(xy.tolist(), "latitude double, longitude double")
    box, n = kde.extent_of(pts)
    lat, lon, weights = kde.point_nodes(pts, box, 0.008)
    np.testing.assert_allclose(weights.sum(), n)
    # From within the crowd to six bandwidths beside it.
    sites = np.array([[14.6, 121.0], [14.61, 121.02], [14.6, 121.07]])
    got = ((kde.kernel(sites[:, 0], lat, 0.008) @ weights) * kde.kernel(sites[:, 1], lon, 0.008)).sum(axis=1)
    d2 = ((sites[:, None] - xy[None]) ** 2).sum(axis=2)
    np.testing.assert_allclose(got, np.exp(-d2 / (2 * 0.008 ** 2)).sum(axis=1), rtol=1e-9)


def test_box_filter_parses_each_coordinate_once(spark, tiny_dir):
    plan = catalog.bbox_filter(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    # One infinity pattern for each parse of a coordinate text.
    assert plan.count("infinity") == 2


def test_grid_sums_reach_far_without_subnormal_numbers():
    rng = np.random.default_rng(5)
    grid = np.linspace(0.0, 0.6, 90)
    lat, lon = rng.uniform(0.0, 0.6, (2, 1500))
    kernel = kde.lifted_kernel(grid, lat, 0.008)
    assert kernel.min() >= np.finfo(float).tiny
    want = np.exp(-((grid[:, None, None] - lat) ** 2 + (grid[:, None] - lon) ** 2) / (2 * 0.008 ** 2)).sum(axis=2)
    np.testing.assert_allclose(kde.grid_sums(grid, grid, lat, lon, 0.008), want, rtol=1e-11, atol=1e-300)
    # A single point leaves the far end of the grid at 0.
    assert kde.grid_sums(grid, grid, np.zeros(1), np.zeros(1), 0.008)[-1, -1] == 0.0
