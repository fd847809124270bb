"""Yearly CSV files, map tiles and the crashes near sites."""

from __future__ import annotations

import datetime
import json
import math
import os

import numpy as np
import pytest

from blackspot.functions.text import year_from_file_name
from blackspot.operators import tiles
from blackspot.plans import jobs
from blackspot.sources import csv_export, points as points_mod

CLEAN = ("file_id long, line_no int, crash_id string, latitude double, longitude double, year int, event_date date, "
         "severity string, vehicle_type string, city string, loaded_at timestamp")


def test_csv_files_keep_every_value(spark, tmp_path):
    # Texts and numbers made up to be hard to write as CSV.
    numbers = [14.6, 5e-324, 1.7976931348623157e308, math.inf, -math.inf, 1e-7, 123456789.12345679, -0.0, 14.600000000000001]
    texts = ['a,b', 'say "no"', '"quoted"', "two\nlines", "back\\slash\\", "\r\nreturn\rhere".strip(), "Ñandú – 東京", "'", "#1",
             "\\N", "null", "x\ty", 'end"', '""']
    day = datetime.date(2019, 2, 3)
    rows = [(k, k, texts[k % len(texts)], numbers[k % len(numbers)], numbers[(k + 1) % len(numbers)],
             [2019, 2020, None, 99, 12019][k % 5], day if k % 3 else None, "Major", texts[(k + 3) % len(texts)],
             texts[(k + 5) % len(texts)] if k % 4 else None, None) for k in range(90)]
    points = spark.createDataFrame(rows, CLEAN)
    folder = str(tmp_path / "csv")
    csv_export.write_yearly_csv(points, folder, lines_per_file=7)
    csv_export.write_yearly_csv(points, folder, lines_per_file=10)
    back = csv_export.read_yearly_csv(spark, folder)
    columns = [c for c in points_mod.CLEAN_COLUMNS if c not in ("file_id", "line_no", "loaded_at")]
    assert sorted(map(repr, back.select(columns).collect())) == sorted(map(repr, points.select(columns).collect()))

    names = [n for n in os.listdir(folder) if n.endswith(".csv") and not n.startswith(".")]
    assert len(names) >= 10 and not [n for n in os.listdir(folder) if os.path.isdir(f"{folder}/{n}")]
    assert {open(f"{folder}/{n}", encoding="utf-8").readline() for n in names} == {",".join(csv_export.HEADER) + "\n"}
    years = {r.name: r.year for r in spark.createDataFrame([(n,) for n in names], "name string")
             .select("name", year_from_file_name("name").alias("year")).collect()}
    assert set(years.values()) == {2019, 2020, None, 99, 1201}
    assert all((year is None) == ("undated" in name) for name, year in years.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_years_count_the_clean_points(spark, data_root, tmp_path, folder):
    rows, files = (spark.read.parquet(f"{data_root}/{folder}/{n}.parquet") for n in ("crash_rows", "crash_files"))
    clean = points_mod.clean_points(rows, files).cache()
    got = jobs.export_yearly_csv(clean, str(tmp_path / "csv"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, csv_export.lines_by_year(clean).collect()))


def test_no_points_give_no_lines(spark, tmp_path):
    empty = spark.createDataFrame([], CLEAN)
    assert jobs.export_yearly_csv(empty, str(tmp_path / "csv")).isEmpty()
    assert jobs.export_map_tiles(empty, str(tmp_path / "tiles")).isEmpty()


def crashes(spark, n: int, seed: int, spread: float = 0.05):
    rng = np.random.default_rng(seed)
    xy = np.round(rng.normal(0, spread, (n, 2)), 4) + [14.6, 121.0]
    kinds = ["Minor", "Major", "Fatal", "Unknown", None]
    rows = [(1, k, float(a), float(b), kinds[k % 5]) for k, (a, b) in enumerate(xy)]
    return rows, spark.createDataFrame(rows, "file_id long, line_no int, latitude double, longitude double, severity string")


def test_tiles_hold_every_crash_at_every_zoom(spark, tmp_path):
    rows, points = crashes(spark, 3000, 1)
    cells = jobs.export_map_tiles(points, str(tmp_path)).collect()
    weight = {"Major": 3, "Fatal": 5}
    for zoom in range(8, 16):
        want: dict = {}
        for _, _, lat, lon, severity in rows:
            u, v = (lon + 180) / 360, (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2
            at = [math.floor(w * 2 ** zoom) for w in (u, v)]
            at += [math.floor(w * 2 ** zoom * 64) - 64 * t for w, t in zip((u, v), at)]
            want.setdefault(tuple(at), []).append((lat, lon, weight.get(severity, 1)))
        got = {tuple(c)[1:5]: c for c in cells if c.zoom == zoom}
        assert got.keys() == want.keys()
        for key, inside in want.items():
            assert got[key].crash_count == len(inside)
            np.testing.assert_allclose(tuple(got[key])[6:], np.mean(inside, axis=0), rtol=1e-12)
    # One file per tile, one feature per cell.
    for zoom, x, y in {tuple(c)[:3] for c in cells if c.zoom in (8, 12)}:
        folder = tmp_path / "tiles" / f"zoom={zoom}" / f"tile_x={x}" / f"tile_y={y}"
        file, = [f for f in folder.iterdir() if f.name.endswith(".txt") and not f.name.startswith(".")]
        found = [json.loads(line)["properties"]["crash_count"] for line in file.read_text().splitlines()]
        assert sorted(found) == sorted(c.crash_count for c in cells if tuple(c)[:3] == (zoom, x, y))
