"""Batch jobs that load, analyse and write every result table.

Each job writes its tables under ``out_dir`` with overwrite semantics (a
rerun after a stop replaces, never appends) and reads written tables back
instead of recomputing their lineage.  Scalars that steer later steps (the
resolved year range, counts) are one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackspot.operators import dbscan as dbscan_mod
from blackspot.operators import features, kde, metrics, site_radius, tiles, zones
from blackspot.operators import hotspots as hot
from blackspot.operators.sample import sample_exact
from blackspot.params import DEFAULT, Params
from blackspot.session import checkpoint_dir
from blackspot.sources import csv_export
from blackspot.sources import files as files_mod
from blackspot.sources import points as points_mod
from blackspot.sources import reports as reports_mod
from blackspot.sources.tables import Tables

PERFORMANCE_SCHEMA = ("hit_rate double, silhouette double, n_clusters long, "
                      "noise_ratio double, total_crashes long")


def _write(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path) if fmt == "parquet" else df


def write_json_row(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def failed_files(files: DataFrame) -> DataFrame:
    """Point files whose normalised header lacks a coordinate column."""
    return (files_mod.point_files(files).filter(~F.col("required_ok"))
            .select("file_id", "file_name", "header_line"))


def load_point_tables(spark: SparkSession, data_dir: str, out_dir: str,
                      start: int | None = None, end: int | None = None,
                      params: Params = DEFAULT) -> tuple[DataFrame, int, int]:
    """Read only the point files of the resolved year range, write the clean
    and quarantine tables and the box point table (lines with a year in
    range); returns the box points read back and the range."""
    t = Tables(spark, data_dir)
    # A bad file fails alone: it is listed, its lines are in quarantine, the others load.
    _write(failed_files(t.crash_files), f"{out_dir}/failed_files")
    rng = files_mod.resolve_year_range(t.crash_files, start, end).collect()
    if not rng:
        raise ValueError("no point file carries a year in its name")
    s, e = rng[0]["start_year"], rng[0]["end_year"]
    selected = files_mod.files_by_year(t.crash_files, s, e, resolve=False).select("file_id")
    rows = t.crash_rows.join(selected, "file_id", "left_semi")
    parsed = points_mod.parsed_lines(rows, t.crash_files).persist()
    try:
        clean = _write(points_mod.clean_from_parsed(parsed), f"{out_dir}/clean_points")
        _write(points_mod.quarantine_from_parsed(parsed), f"{out_dir}/point_quarantine")
    finally:
        parsed.unpersist()
    write_current_points(clean, f"{out_dir}/current_points")
    box = points_mod.filter_years(points_mod.box_points(clean, params), s, e)
    return _write(box, f"{out_dir}/box_points"), s, e


def write_current_points(batch: DataFrame, path: str, current: DataFrame | None = None) -> DataFrame:
    """Merge a batch of clean rows into the current point table and write the
    next one to ``path``, which must not be the current table's own.  Any
    split into batches, and any repeated batch, gives the same table."""
    merged = (points_mod.merge_corrections(batch.dropDuplicates(points_mod.LINE_KEY)) if current is None
              else points_mod.upsert_corrections(current, batch))
    return _write(merged, path)


def analyse_points(points: DataFrame, out_dir: str, params: Params = DEFAULT,
                   with_hit_rate: bool = True) -> DataFrame:
    """Density surface, clusters, hotspots and the performance record of a
    box point table, all on full data; every table is written."""
    surface = _write(kde.kde_surface(points, params.bandwidth, params.grid_n, params.grid_padding),
                     f"{out_dir}/kde_surface")
    _write(zones.zone_grid(points, params.zone_size), f"{out_dir}/zone_grid")
    labels = dbscan_mod.dbscan(points, params.eps, params.min_samples)
    labelled = _write(dbscan_mod.label_points(points, labels), f"{out_dir}/labelled_points")
    spots = _write(hot.hotspots(labelled, params.min_samples, params), f"{out_dir}/hotspots")
    cs = hot.cluster_summary(labelled).collect()[0]
    sil = metrics.silhouette(labelled, metrics.STANDARD).collect()[0]["value"]
    hit = -1.0
    if with_hit_rate:
        frame = kde.grid_frame(points, params.grid_n, params.grid_padding)
        n_hot = spots.agg(F.count(F.lit(1)).alias("n_hotspots"))
        hit = metrics.hit_rate_grid(points, surface, frame, params.grid_n, 20.0,
                                    n_hot).collect()[0]["hit_rate"]
    n_points = cs["n_points"]
    record = points.sparkSession.createDataFrame(
        [(float(hit), float(sil), int(cs["n_clusters"]),
          (cs["n_noise"] / n_points) if n_points else 0.0, int(n_points))],
        PERFORMANCE_SCHEMA)
    write_json_row(record, f"{out_dir}/performance_metrics")
    return record


def hotspot_analysis(spark: SparkSession, data_dir: str, out_dir: str,
                     start: int | None = 2020, end: int | None = 2023,
                     params: Params = DEFAULT) -> DataFrame:
    """The batch analysis of a year range: returns the performance record
    with the range used."""
    box, s, e = load_point_tables(spark, data_dir, out_dir, start, end, params)
    record = analyse_points(box, out_dir, params)
    return record.select(F.lit(s).cast("int").alias("start_year"),
                         F.lit(e).cast("int").alias("end_year"), "*")


def quick_analysis(spark: SparkSession, data_dir: str, out_dir: str,
                   start: int | None = 2020, end: int | None = 2023,
                   params: Params = DEFAULT, kde_sample: int = 50000,
                   dbscan_sample: int = 30000, grid_n: int = 80) -> DataFrame:
    """The fast mode: every file loaded, lines filtered by year, density of a
    sample on a coarse grid, sampled clustering with centroid assignment,
    metrics without hit rate."""
    t = Tables(spark, data_dir)
    parsed = points_mod.parsed_lines(t.crash_rows, t.crash_files).persist()
    try:
        clean = _write(points_mod.clean_from_parsed(parsed), f"{out_dir}/clean_points")
        _write(points_mod.quarantine_from_parsed(parsed), f"{out_dir}/point_quarantine")
    finally:
        parsed.unpersist()
    box = _write(points_mod.filter_years(points_mod.box_points(clean, params), start, end),
                 f"{out_dir}/box_points")
    kde_pts = sample_exact(box, kde_sample)
    _write(kde.kde_surface(kde_pts, params.bandwidth, grid_n, params.grid_padding),
           f"{out_dir}/kde_surface")
    labelled = _write(hot.dbscan_sampled(box, dbscan_sample, 42, params.eps, params.min_samples),
                      f"{out_dir}/labelled_points")
    _write(hot.hotspots(labelled, params.min_samples, params), f"{out_dir}/hotspots")
    cs = hot.cluster_summary(labelled).collect()[0]
    sil = metrics.silhouette(labelled, metrics.STANDARD).collect()[0]["value"]
    n_points = cs["n_points"]
    record = spark.createDataFrame(
        [(-1.0, float(sil), int(cs["n_clusters"]), (cs["n_noise"] / n_points) if n_points else 0.0,
          int(n_points))], PERFORMANCE_SCHEMA)
    write_json_row(record, f"{out_dir}/performance_metrics")
    return record


def report_metrics(spark: SparkSession, data_dir: str, out_dir: str,
                   params: Params = DEFAULT, dbscan_sample: int = 50000) -> DataFrame:
    """The report path: city report counts expanded to points, density
    surface, sampled clustering, exact-density hit rate of all points, and
    silhouette; writes the metrics record and the report row as JSON."""
    t = Tables(spark, data_dir)
    reports = _write(reports_mod.load_reports(t.city_reports, t.crash_files, params), f"{out_dir}/reports")
    expanded = reports_mod.expand_reports(reports, params)
    pts = _write(points_mod.box_points(expanded, params), f"{out_dir}/report_points")
    key = ("file_id", "line_no", "i")
    surface = _write(kde.kde_surface(pts, params.bandwidth, params.grid_n, params.grid_padding),
                     f"{out_dir}/kde_surface")
    checkpoint_dir(spark)
    sample = sample_exact(pts.select(*key, "latitude", "longitude"), dbscan_sample, 42, key).checkpoint()
    labels = dbscan_mod.dbscan(sample, params.eps, params.min_samples, key=key)
    cents = hot.cluster_centroids(dbscan_mod.label_points(sample, labels))
    labelled = _write(hot.assign_to_centroids(pts, cents, 2.0 * params.eps),
                      f"{out_dir}/labelled_points")
    n_points = pts.count()
    hit = metrics.hit_rate_exact(pts, surface, params.bandwidth, 20.0).collect()[0]
    sil = metrics.silhouette(labelled, metrics.STANDARD).collect()[0]
    years = pts.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).collect()[0]
    row = spark.createDataFrame(
        [(n_points, years["lo"], years["hi"], hit["hit_rate_pct"], hit["hits"], hit["threshold"],
          float(sil["value"]), sil["n_clusters"], sil["n_points"])],
        "total_records long, year_min int, year_max int, hit_rate_pct double, hits long, "
        "threshold double, silhouette double, n_clusters long, n_clustered long")
    from blackspot.functions.styles import silhouette_badge
    row = row.withColumn("badge", silhouette_badge(F.col("silhouette")))
    write_json_row(row, f"{out_dir}/report_row")
    return row


def export_map_layers(spark: SparkSession, data_dir: str, out_dir: str,
                      ranges=((None, None), (2020, 2023)), params: Params = DEFAULT) -> DataFrame:
    """For each year range: point features, heat points, zone polygons and
    hotspot features, as JSON lines under out_dir/<range>/<layer>."""
    t = Tables(spark, data_dir)
    clean = _write(points_mod.clean_points(t.crash_rows, t.crash_files), f"{out_dir}/clean_points")
    written = []
    for start, end in ranges:
        tag = f"{start or 'all'}-{end or 'all'}"
        box = _write(points_mod.filter_years(points_mod.box_points(clean, params), start, end),
                     f"{out_dir}/{tag}/box_points")
        layers = {
            "point_features": features.point_features(box),
            "heat_points": box.select(F.to_json(F.array("latitude", "longitude")).alias("feature")),
            "zone_features": features.zone_features(zones.zone_grid(box, params.zone_size)),
        }
        labels = dbscan_mod.dbscan(box, params.eps, params.min_samples)
        spots = hot.hotspots(dbscan_mod.label_points(box, labels), params.min_samples, params)
        layers["hotspot_features"] = features.hotspot_features(spots)
        for name, df in layers.items():
            path = f"{out_dir}/{tag}/{name}"
            features.write_json_lines(df, path)
            written.append((start, end, name, spark.read.text(path).count(), path))
    return spark.createDataFrame(written, "start_year int, end_year int, layer string, "
                                          "rows long, path string")


def export_yearly_csv(points: DataFrame, out_dir: str) -> DataFrame:
    """Write clean points as yearly CSV files and count the lines read back from them."""
    csv_export.write_yearly_csv(points, out_dir)
    return csv_export.lines_by_year(csv_export.read_yearly_csv(points.sparkSession, out_dir))


def export_map_tiles(points: DataFrame, out_dir: str) -> DataFrame:
    """Write the map tiles of all box points as a table and as map features."""
    cells = _write(tiles.map_tiles(points), f"{out_dir}/cells")
    tiles.write_tiles(cells, f"{out_dir}/tiles")
    return cells


def site_incidents(sites: DataFrame, points: DataFrame, out_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Write the incident list of the query sites and return every site's counts."""
    pairs = _write(site_radius.near_pairs(sites, points, params.bandwidth), f"{out_dir}/incidents")
    return site_radius.site_counts(sites, pairs)
