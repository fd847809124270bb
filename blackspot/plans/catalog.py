"""Named result tables over one data folder.

Each function takes ``(spark, data_dir)`` – the folder holding the raw
Parquet tables – and returns a lazy DataFrame with the documented columns.
They compose the operators; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackspot.functions.styles import (marker_color, severity_weight,
                                        silhouette_badge, silhouette_interpretation,
                                        vector_color)
from blackspot.operators import dbscan as dbscan_mod
from blackspot.operators import bandwidth, features, kde, metrics, ordering, prediction, summary, zones
from blackspot.operators import hotspots as hot
from blackspot.operators.sample import sample_exact
from blackspot.params import DEFAULT
from blackspot.sources import files as files_mod
from blackspot.sources import points as points_mod
from blackspot.sources import reports as reports_mod
from blackspot.sources.tables import Tables, table_path
from blackspot.plans import jobs
from blackspot.session import checkpoint_dir, output_dir
from blackspot.streaming import ingest

P = DEFAULT


# ------------------------------------------------------------------ inputs

def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return points_mod.clean_points(t.crash_rows, t.crash_files)


def box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box points with every clean column (queries project what they need)."""
    return points_mod.box_points(clean(spark, data_dir), P)


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports_mod.load_reports(t.city_reports, t.crash_files, P)


# ------------------------------------------------------------ point loading

def clean_points(spark, data_dir):
    return clean(spark, data_dir)


def point_quarantine(spark, data_dir):
    t = Tables(spark, data_dir)
    return points_mod.point_quarantine(t.crash_rows, t.crash_files)


def merge_point_corrections(spark, data_dir):
    return points_mod.merge_corrections(clean(spark, data_dir))


def parse_coordinates(spark, data_dir):
    return points_mod.parse_audit(Tables(spark, data_dir).crash_rows)


def normalize_severity(spark, data_dir):
    t = Tables(spark, data_dir)
    return points_mod.severity_forms(t.crash_rows, t.crash_files)


def event_dates(spark, data_dir):
    t = Tables(spark, data_dir)
    return points_mod.event_dates(t.crash_rows, t.crash_files)


def severity_weights(spark, data_dir):
    return clean(spark, data_dir).select(
        "file_id", "line_no", "severity", severity_weight(F.col("severity"), P).alias("weight"))


def marker_colors(spark, data_dir):
    return clean(spark, data_dir).select(
        "file_id", "line_no", marker_color(F.col("severity")).alias("color"),
        vector_color(F.col("severity")).alias("vector_color"))


def filter_years(spark, data_dir, start=2020, end=2023):
    return (points_mod.filter_years(clean(spark, data_dir), start, end)
            .select("file_id", "line_no", "year", "latitude", "longitude"))


def bbox_filter(spark, data_dir):
    return box(spark, data_dir).select(*points_mod.BOX_COLUMNS)


def quality_funnel(spark, data_dir):
    t = Tables(spark, data_dir)
    pf = files_mod.point_files(t.crash_files).select("file_id", "required_ok")
    lines = (t.crash_rows.join(pf, "file_id")
             .groupBy("file_id", "line_no")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.first("latitude").alias("lat_text"), F.first("longitude").alias("lon_text"),
                  F.first("year").alias("year_text"), F.first("required_ok").alias("required_ok")))
    from blackspot.functions.text import parse_coordinate, parse_year
    parsed = lines.select("copies", "required_ok",
                          parse_coordinate(F.col("lat_text")).alias("latitude"),
                          parse_coordinate(F.col("lon_text")).alias("longitude"),
                          parse_year(F.col("year_text")).alias("year"))
    return summary.quality_funnel(parsed, P)


# ------------------------------------------------------------------ files

def available_years(spark, data_dir):
    return files_mod.available_years(Tables(spark, data_dir).crash_files)


def resolve_year_range(spark, data_dir, start=2020, end=2023):
    return files_mod.resolve_year_range(Tables(spark, data_dir).crash_files, start, end)


def files_by_year(spark, data_dir, start=2020, end=2023):
    return (files_mod.files_by_year(Tables(spark, data_dir).crash_files, start, end)
            .select("file_id", "file_name", "year"))


def normalize_headers(spark, data_dir):
    return files_mod.normalize_headers(Tables(spark, data_dir).crash_files)


# ---------------------------------------------------------------- reports

def load_reports(spark, data_dir):
    return clean_reports(spark, data_dir)


def report_consistency(spark, data_dir):
    t = Tables(spark, data_dir)
    return reports_mod.report_consistency(t.city_reports, t.crash_files, P)


def report_rollup(spark, data_dir):
    t = Tables(spark, data_dir)
    return reports_mod.report_rollup(t.city_reports, t.crash_files, P)


def report_totals(spark, data_dir):
    return reports_mod.report_totals(clean_reports(spark, data_dir))


def expand_reports(spark, data_dir):
    return reports_mod.expand_reports(clean_reports(spark, data_dir), P)


def city_report_totals(spark, data_dir):
    return reports_mod.city_report_totals(clean_reports(spark, data_dir),
                                          Tables(spark, data_dir).cities)


def points_vs_reports(spark, data_dir):
    t = Tables(spark, data_dir)
    cities = t.cities.select("city_id", F.lower(F.col("city_name")).alias("_ck"))
    pts = (box(spark, data_dir).filter(F.col("year").isNotNull())
           .select("year", reports_mod.city_key(F.col("city")).alias("_ck"))
           .join(F.broadcast(cities), "_ck")
           .groupBy("city_id", "year").agg(F.count(F.lit(1)).alias("point_crashes")))
    rep = (city_report_totals(spark, data_dir).filter(F.col("city_id").isNotNull())
           .groupBy("city_id", "year").agg(F.sum("grand_total").cast("long").alias("report_crashes")))
    j = pts.join(rep, ["city_id", "year"], "full")
    return j.select("city_id", "year",
                    F.coalesce("point_crashes", F.lit(0)).cast("long").alias("point_crashes"),
                    F.coalesce("report_crashes", F.lit(0)).cast("long").alias("report_crashes")
                    ).withColumn("diff", F.col("point_crashes") - F.col("report_crashes"))


# ------------------------------------------------------------- summaries

def counts_by_year(spark, data_dir):
    return summary.counts_by_year(box(spark, data_dir))


def severity_breakdown(spark, data_dir):
    return summary.severity_breakdown(box(spark, data_dir))


def monthly_counts(spark, data_dir):
    return summary.monthly_counts(box(spark, data_dir))


def extent_summary(spark, data_dir):
    return summary.extent_summary(box(spark, data_dir))


def map_center(spark, data_dir):
    return summary.map_center(box(spark, data_dir))


def heat_points(spark, data_dir):
    return box(spark, data_dir).select(
        "file_id", "line_no", F.array("latitude", "longitude").alias("point"))


def sample_points(spark, data_dir, n=5000, seed=42):
    return sample_exact(box(spark, data_dir).select("file_id", "line_no", "latitude", "longitude"),
                        n, seed)


# ------------------------------------------------------------------ zones

def zone_grid(spark, data_dir, z=0.01):
    return zones.zone_grid(box(spark, data_dir), z, zones.HALF_OPEN)


def zone_grid_interior(spark, data_dir, z=0.01):
    return zones.zone_grid(box(spark, data_dir), z, zones.INTERIOR)


def active_zones(spark, data_dir):
    return zones.active_zones(zone_grid(spark, data_dir))


def zone_summary(spark, data_dir):
    return zones.zone_summary(zone_grid(spark, data_dir))


def zone_counts_by_year(spark, data_dir, z=0.01):
    return zones.zone_counts_by_year(box(spark, data_dir), z)


def significant_zones(spark, data_dir, z=0.01):
    return zones.significant_zones(box(spark, data_dir), z)


def zone_severity(spark, data_dir, z=0.01):
    return zones.zone_severity(box(spark, data_dir), z)


# -------------------------------------------------------------- density

def kde_grid(spark, data_dir):
    return kde.kde_grid(box(spark, data_dir), P.grid_n, P.grid_padding)


def kde_surface(spark, data_dir):
    return kde.kde_surface(box(spark, data_dir), P.bandwidth, P.grid_n, P.grid_padding)


def kde_surface_cutoff(spark, data_dir):
    return kde.kde_surface_cutoff(box(spark, data_dir), P.bandwidth, P.grid_n, P.grid_padding)


def density_percentile(spark, data_dir, p=90.0):
    return kde.density_percentile(kde_surface(spark, data_dir), p)


def density_statistics(spark, data_dir):
    return kde.density_statistics(kde_surface(spark, data_dir))


def density_thresholds(spark, data_dir):
    return kde.density_thresholds(kde_surface(spark, data_dir))


def approx_density_percentiles(spark, data_dir):
    return kde.approx_density_percentiles(kde_surface(spark, data_dir))


def _sites(spark, data_dir):
    return Tables(spark, data_dir).query_sites.select(
        F.col("site_id").alias("loc_id"), "site_name", "latitude", "longitude")


def _density_at_sites(spark, data_dir, points):
    d = kde.density_at(_sites(spark, data_dir), points, P.bandwidth)
    return d.select(F.col("loc_id").alias("site_id"), "site_name", "density")


def density_at_sites(spark, data_dir):
    return _density_at_sites(spark, data_dir, box(spark, data_dir))


def _site_density_vs(spark, data_dir, ps):
    checkpoint_dir(spark)
    # Surface and sites use the same points; their lines are read once.
    points = box(spark, data_dir).select("latitude", "longitude").checkpoint()
    surface = kde.kde_surface(points, P.bandwidth, P.grid_n, P.grid_padding)
    q = surface.agg(*[F.percentile("density", F.lit(p / 100.0)).alias(f"t{int(p)}") for p in ps])
    d = _density_at_sites(spark, data_dir, points).filter(F.col("density").isNotNull())
    return d.crossJoin(F.broadcast(q))


def is_high_density(spark, data_dir, p=80.0):
    d = _site_density_vs(spark, data_dir, [p])
    return d.select("site_id", (F.col("density") >= F.col(f"t{int(p)}")).alias("high"))


def location_density(spark, data_dir):
    d = _site_density_vs(spark, data_dir, [80.0, 90.0])
    tier = (F.when(F.col("density") >= F.col("t90"), F.lit("Top 10%"))
            .when(F.col("density") >= F.col("t80"), F.lit("Top 20%")))
    return d.select("site_id", "site_name", "density", tier.alias("tier"))


def silhouette_label_of(values: DataFrame) -> DataFrame:
    v = F.col("value")
    return values.select("value", silhouette_interpretation(v).alias("interpretation"),
                         silhouette_badge(v).alias("badge"))


# ------------------------------------------------------------ clustering

def _box_cols(spark, data_dir):
    return box(spark, data_dir).select("file_id", "line_no", "crash_id", "latitude", "longitude",
                                       "year", "severity")


def _stored_points(spark, data_dir, *columns):
    """Box points with the named columns besides key and position, read and parsed once."""
    checkpoint_dir(spark)
    return box(spark, data_dir).select("file_id", "line_no", "latitude", "longitude", *columns).checkpoint()


def _clustered(pts):
    return dbscan_mod.label_points(pts, dbscan_mod.dbscan(pts, P.eps, P.min_samples))


def labelled(spark, data_dir, *columns):
    return _clustered(_stored_points(spark, data_dir, *columns))


def eps_neighbor_counts(spark, data_dir):
    return (dbscan_mod.neighbor_counts(_box_cols(spark, data_dir), P.eps, P.min_samples)
            .select("file_id", "line_no", "neighbors", "is_core"))


def dbscan_labels(spark, data_dir):
    return labelled(spark, data_dir).select("file_id", "line_no", "latitude", "longitude", "cluster")


def cluster_summary(spark, data_dir):
    return hot.cluster_summary(labelled(spark, data_dir))


def hotspots(spark, data_dir):
    return hot.hotspots(labelled(spark, data_dir, "severity"), P.min_samples, P)


def cluster_centroids(spark, data_dir):
    return hot.cluster_centroids(labelled(spark, data_dir))


def assign_to_centroids(spark, data_dir):
    pts = _stored_points(spark, data_dir)
    return (hot.assign_to_centroids(pts, hot.cluster_centroids(_clustered(pts)), 2.0 * P.eps)
            .select("file_id", "line_no", "cluster"))


def dbscan_sampled(spark, data_dir, n=30000, seed=42):
    return (hot.dbscan_sampled(_box_cols(spark, data_dir), n, seed, P.eps, P.min_samples)
            .select("file_id", "line_no", "latitude", "longitude", "cluster"))


def top_hotspots(spark, data_dir, k=5):
    return summary.top_hotspots(hotspots(spark, data_dir), k)


def hotspot_summary(spark, data_dir):
    return summary.hotspot_summary(hotspots(spark, data_dir))


def hotspots_by_year(spark, data_dir):
    pts = _stored_points(spark, data_dir, "year", "severity").filter(F.col("year").isNotNull())
    labels = dbscan_mod.dbscan(pts, P.eps, P.min_samples, ["year"])
    lab = dbscan_mod.label_points(pts, labels, ["year"])
    return (hot.hotspots(lab, P.min_samples, P, by=["year"])
            .select("year", "cluster_id", "latitude", "longitude", "crash_count", "severity_score"))


def hotspot_trend(spark, data_dir):
    lab = labelled(spark, data_dir, "year", "severity").checkpoint()
    return hot.hotspot_trend(lab, hot.hotspots(lab, P.min_samples, P))


def hotspot_places(spark, data_dir):
    lab = labelled(spark, data_dir, "severity", "city").checkpoint()
    t = Tables(spark, data_dir)
    return hot.hotspot_places(lab, hot.hotspots(lab, P.min_samples, P).checkpoint(), t.cities, t.query_sites)


# ---------------------------------------------------------------- metrics

def silhouette(spark, data_dir):
    return metrics.silhouette(labelled(spark, data_dir), metrics.STANDARD)


def silhouette_formula(spark, data_dir):
    return metrics.silhouette(labelled(spark, data_dir), metrics.FORMULA)


def silhouette_points(spark, data_dir):
    return metrics.silhouette_points(labelled(spark, data_dir), metrics.FORMULA)


def silhouette_label(spark, data_dir):
    return silhouette_label_of(silhouette(spark, data_dir))


def point_density(spark, data_dir):
    pts = _box_cols(spark, data_dir).select("file_id", "line_no", "latitude", "longitude")
    checkpoint_dir(spark)
    pts = pts.checkpoint()
    # Ranking joins on the density, so every use must see the same doubles.
    d = kde.density_within(pts, pts, P.bandwidth).checkpoint()
    return ordering.rank_fraction(d, "density").select("file_id", "line_no", "density", "pct_rank")


def _hit_rate_exact(pts, top_percentile=20.0):
    surface = kde.kde_surface(pts, P.bandwidth, P.grid_n, P.grid_padding)
    return metrics.hit_rate_exact(pts, surface, P.bandwidth, top_percentile)


def hit_rate_exact(spark, data_dir, top_percentile=20.0):
    return _hit_rate_exact(_stored_points(spark, data_dir), top_percentile)


def hit_rate_next_year(spark, data_dir, top_percentile=20.0):
    pts = _stored_points(spark, data_dir, "year")
    return prediction.hit_rate_next_year(pts, P.bandwidth, top_percentile, P.grid_n, P.grid_padding)


def choose_bandwidth(spark, data_dir):
    """Candidate bandwidths with their leave-one-out score over all box points."""
    return bandwidth.bandwidth_scores(box(spark, data_dir).select("latitude", "longitude"))


def _hit_rate_grid(lab, top_percentile=20.0):
    n_hot = hot.hotspots(lab, P.min_samples, P).agg(F.count(F.lit(1)).alias("n_hotspots"))
    return metrics.hit_rate_grid(lab, kde.kde_surface(lab, P.bandwidth, P.grid_n, P.grid_padding),
                                 kde.grid_frame(lab, P.grid_n, P.grid_padding), P.grid_n, top_percentile, n_hot)


def hit_rate_grid(spark, data_dir, top_percentile=20.0):
    return _hit_rate_grid(_clustered(_stored_points(spark, data_dir, "severity")), top_percentile)


def performance_metrics(spark, data_dir, with_hit_rate=True):
    """The performance record, also written as JSON; an empty box gives zeros."""
    lab = labelled(spark, data_dir, "severity").checkpoint()
    cs = hot.cluster_summary(lab).first()
    sil = metrics.silhouette(lab, metrics.STANDARD).first()["value"]
    hit = -1.0
    if with_hit_rate:
        hit = _hit_rate_grid(lab).first()["hit_rate"]
    n = cs["n_points"]
    record = spark.createDataFrame([(float(hit or 0.0), float(sil), cs["n_clusters"], cs["n_noise"] / n if n else 0.0, n)],
                                   jobs.PERFORMANCE_SCHEMA)
    jobs.write_json_row(record, output_dir(spark, "performance-metrics"))
    return record


def report_row(spark, data_dir):
    """The row behind the metrics report, also written as JSON."""
    pts = _stored_points(spark, data_dir, "year")
    base = pts.agg(F.count(F.lit(1)).alias("total_records"), F.min("year").alias("year_min"),
                   F.max("year").alias("year_max")).collect()[0]
    hr = _hit_rate_exact(pts).collect()[0]
    sil = metrics.silhouette(_clustered(pts), metrics.STANDARD).collect()[0]
    badge = spark.createDataFrame([(float(sil["value"]),)], "value double").select(
        silhouette_badge(F.col("value")).alias("badge")).collect()[0]["badge"]
    row = spark.createDataFrame(
        [(base["total_records"], base["year_min"], base["year_max"], hr["hit_rate_pct"],
          hr["hits"], hr["threshold"], float(sil["value"]), sil["n_clusters"], sil["n_points"],
          badge)],
        "total_records long, year_min int, year_max int, hit_rate_pct double, hits long, "
        "threshold double, silhouette double, n_clusters long, n_clustered long, badge string")
    jobs.write_json_row(row, output_dir(spark, "report-row"))
    return row


# --------------------------------------------------------------- features

def point_features(spark, data_dir):
    return features.point_features(_box_cols(spark, data_dir))


def hotspot_features(spark, data_dir):
    return features.hotspot_features(hotspots(spark, data_dir))


def zone_features(spark, data_dir):
    return features.zone_features(zone_grid(spark, data_dir))


def summary_report(spark, data_dir):
    """Totals, yearly counts, severity shares, extent and top hotspots as
    (section, metric, value) rows."""
    pts = _stored_points(spark, data_dir, "year", "event_date", "severity")
    hs = hot.hotspots(_clustered(pts), P.min_samples, P).checkpoint()
    d = "double"
    parts = [
        pts.agg(F.lit("total").alias("section"), F.lit("box_points").alias("metric"),
                F.count(F.lit(1)).cast(d).alias("value")),
        summary.counts_by_year(pts).select(F.lit("year").alias("section"),
                                           F.col("year").cast("string").alias("metric"),
                                           F.col("crashes").cast(d).alias("value")),
        summary.severity_breakdown(pts).select(F.lit("severity").alias("section"),
                                               F.col("severity").alias("metric"),
                                               F.col("pct").cast(d).alias("value")),
    ]
    ext = summary.extent_summary(pts)
    for m in ("lat_min", "lat_max", "lon_min", "lon_max"):
        parts.append(ext.select(F.lit("extent").alias("section"), F.lit(m).alias("metric"),
                                F.col(m).cast(d).alias("value")))
    hsum = summary.hotspot_summary(hs)
    for m in ("n_hotspots", "mean_crashes", "max_crashes"):
        parts.append(hsum.select(F.lit("hotspots").alias("section"), F.lit(m).alias("metric"),
                                 F.col(m).cast(d).alias("value")))
    parts.append(summary.top_hotspots(hs, 5).select(
        F.lit("top").alias("section"), F.col("rank").cast("string").alias("metric"),
        F.col("crash_count").cast(d).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ jobs, streams

def hotspot_analysis_run(spark, data_dir, start=2020, end=2023):
    return jobs.hotspot_analysis(spark, data_dir, output_dir(spark, "hotspot-analysis"),
                                 start, end, P)


def crash_analysis_run(spark, data_dir, start=2020, end=2023):
    return jobs.quick_analysis(spark, data_dir, output_dir(spark, "crash-analysis"),
                               start, end, P)


def metrics_report_run(spark, data_dir):
    return jobs.report_metrics(spark, data_dir, output_dir(spark, "metrics-report"), P)


def map_layers_export(spark, data_dir):
    return jobs.export_map_layers(spark, data_dir, output_dir(spark, "map-layers"))


def export_yearly_csv(spark, data_dir):
    return jobs.export_yearly_csv(clean(spark, data_dir), output_dir(spark, "yearly-csv"))


def map_tiles(spark, data_dir):
    return jobs.export_map_tiles(box(spark, data_dir), output_dir(spark, "map-tiles"))


def site_neighbors(spark, data_dir):
    return jobs.site_incidents(Tables(spark, data_dir).query_sites, box(spark, data_dir),
                               output_dir(spark, "site-incidents"), P)


def _line_files(spark, data_dir):
    """Folder and name pattern of the line table, which is one file or a folder of part files."""
    path = table_path(data_dir, "crash_rows")
    name = path.rsplit("/", 1)[1]
    single = Tables(spark, data_dir).crash_rows.inputFiles()[0].rstrip("/").endswith("/" + name)
    return (data_dir, name) if single else (path, "*.parquet")


def _ingested(spark, data_dir):
    out = output_dir(spark, "stream")
    folder, glob = _line_files(spark, data_dir)
    ingest.run_ingest(spark, folder, Tables(spark, data_dir).crash_files, out + "/tables", out + "/checkpoint", P, glob=glob)
    return out + "/tables"


def stream_current_points(spark, data_dir):
    out = output_dir(spark, "current-points")
    folder, glob = _line_files(spark, data_dir)
    ingest.keep_current_points(spark, folder, Tables(spark, data_dir).crash_files, out + "/table", out + "/checkpoint", glob=glob)
    return ingest.current_points(spark, out + "/table")


def stream_clean_points(spark, data_dir):
    return ingest.clean_table(spark, _ingested(spark, data_dir))


def stream_year_counts(spark, data_dir):
    return ingest.year_counts(spark, _ingested(spark, data_dir))


def stream_zone_counts(spark, data_dir):
    return ingest.zone_counts(spark, _ingested(spark, data_dir))


def stream_file_progress(spark, data_dir):
    return ingest.file_progress(spark, _ingested(spark, data_dir))
