"""Hotspots from cluster labels, centroids, and nearest-centroid assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.functions.styles import severity_weight
from blackspot.operators import dbscan as dbscan_mod
from blackspot.operators.sample import sample_exact
from blackspot.params import DEFAULT, Params
from blackspot.session import checkpoint_dir
from blackspot.sources.reports import city_key


def hotspots(labelled: DataFrame, min_size: int = 5, params: Params = DEFAULT,
             by: list[str] | None = None) -> DataFrame:
    """One row per cluster with at least ``min_size`` points: mean position,
    crash count and mean severity weight.  A grouped aggregate with
    map-side partial aggregation; the largest cluster is just a sum."""
    by = list(by or [])
    w = severity_weight(F.col("severity"), params)
    return (labelled.filter(F.col("cluster") != dbscan_mod.NOISE)
            .groupBy(*by, F.col("cluster").alias("cluster_id"))
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("crash_count"), F.avg(w).alias("severity_score"))
            .filter(F.col("crash_count") >= min_size))


def cluster_centroids(labelled: DataFrame) -> DataFrame:
    """Mean position and size of every cluster, no size filter."""
    return (labelled.filter(F.col("cluster") != dbscan_mod.NOISE)
            .groupBy("cluster")
            .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("points")))


def cluster_summary(labelled: DataFrame) -> DataFrame:
    noise = F.col("cluster") == dbscan_mod.NOISE
    return labelled.agg(
        F.count_distinct(F.when(~noise, F.col("cluster"))).alias("n_clusters"),
        F.count_if(noise).alias("n_noise"),
        F.count(F.lit(1)).alias("n_points"),
    ).withColumn("noise_pct", F.lit(100.0) * F.col("n_noise") / F.col("n_points"))


def assign_to_centroids(points: DataFrame, centroids: DataFrame, radius: float) -> DataFrame:
    """Nearest centroid strictly within ``radius`` (ties: lowest cluster), else -1.

    Centroids are bucketed into cells of side ``radius`` and each cell gets
    the list of centroids of its 3 × 3 neighbourhood (one row per cell that
    has any).  Points look up their own cell – an equi-join against a table
    bounded by the number of clusters, so it broadcasts, and the point side
    is never shuffled for it – then take the minimum of (distance², cluster)
    over the short list.
    """
    cx = F.floor(F.col("latitude") / radius).cast("long")
    cy = F.floor(F.col("longitude") / radius).cast("long")
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    lists = (centroids.select(F.col("cluster").alias("c"), F.col("latitude").alias("clat"),
                              F.col("longitude").alias("clon"), cx.alias("cx"), cy.alias("cy"))
             .select("*", F.explode(offs).alias("o"))
             .groupBy((F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"))
             .agg(F.collect_list(F.struct("clat", "clon", "c")).alias("cands")))
    p = points.withColumn("cx", cx).withColumn("cy", cy).join(lists, ["cx", "cy"], "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    best = F.array_min(F.transform(
        F.col("cands"),
        lambda c: F.struct((F.pow(lat - c["clat"], 2) + F.pow(lon - c["clon"], 2)).alias("d2"),
                           c["c"].alias("c"))))
    return (p.withColumn("_best", best)
            .withColumn("cluster", F.when(F.col("_best.d2") < radius * radius, F.col("_best.c"))
                        .otherwise(F.lit(dbscan_mod.NOISE)).cast("int"))
            .drop("cx", "cy", "cands", "_best"))


def dbscan_sampled(points: DataFrame, n: int = 30000, seed: int = 42, eps: float = 0.005,
                   min_samples: int = 5) -> DataFrame:
    """The fast mode: cluster an exact-n sample, then label every point by its
    nearest sample-cluster centroid within 2·eps (else -1)."""
    checkpoint_dir(points.sparkSession)
    sample = sample_exact(points.select("file_id", "line_no", "latitude", "longitude"), n, seed).checkpoint()
    labels = dbscan_mod.dbscan(sample, eps, min_samples)
    labelled = dbscan_mod.label_points(sample, labels)
    cents = cluster_centroids(labelled)
    return assign_to_centroids(points, cents, 2.0 * eps)


def hotspot_trend(labelled: DataFrame, spots: DataFrame) -> DataFrame:
    """Crashes per year inside each hotspot, years without any included, and
    their share of all points of that year."""
    dated = labelled.filter(F.col("year").isNotNull())
    years = dated.groupBy("year").agg(F.count(F.lit(1)).alias("in_year"))
    own = dated.groupBy(F.col("cluster").alias("cluster_id"), "year").agg(F.count(F.lit(1)).alias("own"))
    count = F.coalesce("own", F.lit(0))
    # Every hotspot has a row for every year, so this product is the result itself.
    return (spots.select("cluster_id").crossJoin(years).join(own, ["cluster_id", "year"], "left")
            .select("cluster_id", "year", count.alias("crash_count"), (count / F.col("in_year")).alias("year_share")))


def nearest_sites(places: DataFrame, sites: DataFrame, key: str, reach: float = 0.01) -> DataFrame:
    """(key, site_id, site_name, site_distance) of the site nearest to each place,
    however far; ties go to the smaller site_id.

    Sites within ``reach`` are looked up in the cells around a place.  Places
    without any look again four times as far, until each has found one.  Sites
    without a finite position are left out; without sites there are no rows.
    """
    checkpoint_dir(places.sparkSession)
    ends = [F.col(c) for c in ("latitude", "longitude")]
    usable = sites.filter((F.abs(ends[0]) < float("inf")) & (F.abs(ends[1]) < float("inf"))).select(
        "site_id", "site_name", ends[0].alias("site_lat"), ends[1].alias("site_lon")).checkpoint()
    left = places.select(key, "latitude", "longitude").checkpoint()
    found = None
    while found is None or not (left.isEmpty() or usable.isEmpty()):
        around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                                     for i in (-1, 0, 1) for j in (-1, 0, 1)])).alias("o")
        asked = left.select("*", around).select(
            key, *ends, (F.floor(ends[0] / reach) + F.col("o.i")).alias("ci"), (F.floor(ends[1] / reach) + F.col("o.j")).alias("cj"))
        there = usable.select("*", F.floor(F.col("site_lat") / reach).alias("ci"), F.floor(F.col("site_lon") / reach).alias("cj"))
        distance = F.sqrt(F.pow(ends[0] - F.col("site_lat"), 2) + F.pow(ends[1] - F.col("site_lon"), 2))
        best = (asked.join(there, ["ci", "cj"]).withColumn("site_distance", distance)
                .filter(F.col("site_distance") <= reach)
                .groupBy(key).agg(F.min(F.struct("site_distance", "site_id", "site_name")).alias("b"))
                .select(key, "b.site_id", "b.site_name", "b.site_distance").checkpoint())
        found = best if found is None else found.unionByName(best)
        left = left.join(best, key, "left_anti").checkpoint()
        reach *= 4
    return found


def hotspot_places(labelled: DataFrame, spots: DataFrame, cities: DataFrame, sites: DataFrame) -> DataFrame:
    """City and nearest site of every hotspot.

    The city is the one that most of the hotspot's points name (ties: the smaller
    city_id), with the number of these points; null and 0 if none names a city.
    """
    known = cities.select("city_id", "city_name", city_key(F.col("city_name")).alias("named"))
    named = (labelled.groupBy(F.col("cluster").alias("cluster_id"), city_key(F.col("city")).alias("named"))
             .agg(F.count(F.lit(1)).alias("n")).join(known, "named").groupBy("cluster_id")
             .agg(F.min(F.struct((-F.col("n")).alias("less"), "city_id", "city_name")).alias("b")))
    return (spots.select("cluster_id").join(named, "cluster_id", "left")
            .join(nearest_sites(spots, sites, "cluster_id"), "cluster_id", "left")
            .select("cluster_id", "b.city_id", "b.city_name", F.coalesce(-F.col("b.less"), F.lit(0)).alias("city_crashes"),
                    "site_id", "site_name", "site_distance"))
