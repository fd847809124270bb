"""Square zone grid over the box points: counts, density, colour class.

The point-in-zone join is an arithmetic key, not a geometric test: a point's
zone is ``floor((x - x0) / z)`` on each axis, so counting is a grouped
aggregate with map-side partial aggregation, and the zone table (generated
from the one-row extent) is joined to the counts by (i, j).  Zones without
points are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.functions.styles import severity_weight, zone_color
from blackspot.params import KM_PER_DEGREE
from blackspot.session import checkpoint_dir

HALF_OPEN = "half_open"
INTERIOR = "interior"
ZONE_COLUMNS = ["zone_id", "lat_lo", "lat_hi", "lon_lo", "lon_hi", "center_lat",
                "center_lon", "crash_count", "density", "fill_color"]


def zone_frame(points: DataFrame, z: float = 0.01, mode: str = HALF_OPEN) -> DataFrame:
    """One row with the grid origin and size, from the extent of ``points``.

    Half-open mode: ceil(range/z) + 1 zones per axis, so every point falls in
    exactly one zone.  Interior mode reproduces the older grid: one zone
    fewer per axis when the range is a whole multiple, computed as
    ceil(range/z + 1) - 1 in double precision.
    """
    e = points.agg(F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
                   F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"))
    p = z / 2.0
    if mode == HALF_OPEN:
        n_lat = F.ceil((F.col("lat_max") - F.col("lat_min")) / z) + 1
        n_lon = F.ceil((F.col("lon_max") - F.col("lon_min")) / z) + 1
    elif mode == INTERIOR:
        n_lat = F.ceil((F.col("lat_max") - F.col("lat_min")) / z + 1) - 1
        n_lon = F.ceil((F.col("lon_max") - F.col("lon_min")) / z + 1) - 1
    else:
        raise ValueError(f"unknown zone mode {mode!r}")
    return e.filter(F.col("lat_min").isNotNull()).select(
        (F.col("lat_min") - p).alias("lat0"), (F.col("lon_min") - p).alias("lon0"),
        n_lat.cast("long").alias("n_lat"), n_lon.cast("long").alias("n_lon"))


def zone_index(frame_cols: bool, z: float):
    i = F.floor((F.col("latitude") - F.col("lat0")) / z)
    j = F.floor((F.col("longitude") - F.col("lon0")) / z)
    return i, j


def assign_zones(points: DataFrame, frame: DataFrame, z: float = 0.01,
                 mode: str = HALF_OPEN) -> DataFrame:
    """Points with the (i, j, zone_id) of the zone holding them.

    In interior mode a point on a zone edge, or beyond the last zone, holds
    no zone and is dropped.  The frame is one row, joined by broadcast.
    """
    j = points.crossJoin(F.broadcast(frame))
    i_, j_ = zone_index(True, z)
    j = j.withColumn("i", i_).withColumn("j", j_)
    if mode == INTERIOR:
        lat_lo = F.col("lat0") + F.col("i") * z
        lon_lo = F.col("lon0") + F.col("j") * z
        inside = ((F.col("latitude") > lat_lo) & (F.col("latitude") < lat_lo + z)
                  & (F.col("longitude") > lon_lo) & (F.col("longitude") < lon_lo + z)
                  & (F.col("i") < F.col("n_lat")) & (F.col("j") < F.col("n_lon")))
        j = j.filter(inside)
    else:
        # Clip rounding at the far edge into the last zone.
        j = (j.withColumn("i", F.least(F.greatest(F.col("i"), F.lit(0)), F.col("n_lat") - 1))
              .withColumn("j", F.least(F.greatest(F.col("j"), F.lit(0)), F.col("n_lon") - 1)))
    return j.withColumn("zone_id", F.col("i") * F.col("n_lon") + F.col("j"))


def zone_cells(frame: DataFrame, z: float = 0.01) -> DataFrame:
    """All zones of a frame with their bounds (generated, not read)."""
    rows = (frame.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lat") - 1)).alias("i"))
            .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lon") - 1)).alias("j")))
    lat_lo = F.col("lat0") + F.col("i") * z
    lon_lo = F.col("lon0") + F.col("j") * z
    return rows.select(
        "i", "j", (F.col("i") * F.col("n_lon") + F.col("j")).alias("zone_id"),
        lat_lo.alias("lat_lo"), (lat_lo + z).alias("lat_hi"),
        lon_lo.alias("lon_lo"), (lon_lo + z).alias("lon_hi"),
        (lat_lo + z / 2.0).alias("center_lat"), (lon_lo + z / 2.0).alias("center_lon"))


def zone_grid(points: DataFrame, z: float = 0.01, mode: str = HALF_OPEN) -> DataFrame:
    """Zones with crash count, density per km² and colour class."""
    frame = zone_frame(points, z, mode)
    counts = (assign_zones(points.select("latitude", "longitude"), frame, z, mode)
              .groupBy("zone_id").agg(F.count(F.lit(1)).alias("crash_count")))
    zones = zone_cells(frame, z)
    count = F.coalesce(F.col("crash_count"), F.lit(0)).cast("long")
    area = (KM_PER_DEGREE * z) ** 2
    return (zones.join(counts, "zone_id", "left")
            .select("zone_id", "lat_lo", "lat_hi", "lon_lo", "lon_hi", "center_lat",
                    "center_lon", count.alias("crash_count"),
                    (count / F.lit(area)).alias("density"),
                    zone_color(count).alias("fill_color")))


def active_zones(zones: DataFrame) -> DataFrame:
    return (zones.filter(F.col("crash_count") > 0)
            .select("zone_id", "center_lat", "center_lon", "crash_count"))


def zone_summary(zones: DataFrame) -> DataFrame:
    active = F.col("crash_count") > 0
    return zones.agg(
        F.count(F.lit(1)).alias("total_zones"),
        F.count_if(active).alias("active_zones"),
        F.max("crash_count").alias("max_count"),
        F.avg(F.when(active, F.col("crash_count"))).alias("mean_active"))


def zone_counts_by_year(points: DataFrame, z: float = 0.01) -> DataFrame:
    """Counts per (zone, year) on one grid built from all points."""
    frame = zone_frame(points, z, HALF_OPEN)
    return (assign_zones(points.filter(F.col("year").isNotNull())
                         .select("latitude", "longitude", "year"), frame, z, HALF_OPEN)
            .groupBy("zone_id", "year").agg(F.count(F.lit(1)).alias("crash_count")))


def zone_severity(points: DataFrame, z: float = 0.01) -> DataFrame:
    """Crashes per (zone, severity), with the zone's crashes and mean severity weight."""
    frame = zone_frame(points, z, HALF_OPEN)
    counts = (assign_zones(points.select("latitude", "longitude", "severity"), frame, z, HALF_OPEN)
              .groupBy("zone_id", "severity").agg(F.count(F.lit(1)).alias("crash_count")))
    zone = Window.partitionBy("zone_id")
    total = F.sum("crash_count").over(zone)
    weight = F.sum(F.col("crash_count") * severity_weight(F.col("severity"))).over(zone)
    return counts.select("zone_id", "severity", "crash_count", total.alias("zone_crashes"),
                         (weight / total).alias("severity_score"))


def significant_zones(points: DataFrame, z: float = 0.01, critical: float = 1.96) -> DataFrame:
    """Every zone with the crashes of the 3 × 3 zones around it and their
    Getis-Ord Gi* statistic: how many standard deviations they lie above what
    the mean of all zones would put there.

    A zone at the grid's border has fewer neighbours.  The statistic is null where
    it is undefined: all zones hold the same count, or the block is the whole grid.
    Only zones with crashes are copied to their neighbours.
    """
    checkpoint_dir(points.sparkSession)
    frame = zone_frame(points, z, HALF_OPEN)
    counts = (assign_zones(points.select("latitude", "longitude"), frame, z, HALF_OPEN)
              .groupBy("i", "j", "n_lat", "n_lon").agg(F.count(F.lit(1)).alias("crash_count")).checkpoint())
    # Each axis adds up on its own: first three zones in a row, then three rows.
    local = counts.withColumnRenamed("crash_count", "local_count")
    for axis in ("i", "j"):
        other = "j" if axis == "i" else "i"
        near = F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)).alias(axis)
        local = (local.select(near, other, "local_count").groupBy("i", "j")
                 .agg(F.sum("local_count").alias("local_count")))
    grid = counts.select("n_lat", "n_lon").limit(1)
    cells = (grid.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lat") - 1)).alias("i"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lon") - 1)).alias("j"))
             .join(counts.drop("n_lat", "n_lon"), ["i", "j"], "left").join(local, ["i", "j"], "left")
             .na.fill(0, ["crash_count", "local_count"]))
    overall = cells.agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("crash_count").alias("m"),
                        F.stddev_pop("crash_count").alias("s"))

    def beside(axis: str, size: str):
        """Zones of the block along one axis."""
        return F.least(F.col(axis) + 1, F.col(size) - 1) - F.greatest(F.col(axis) - 1, F.lit(0)) + 1

    n, k = F.col("n"), (beside("i", "n_lat") * beside("j", "n_lon")).cast("double")
    scale = F.col("s") * F.sqrt(F.when(n > 1, (n * k - k * k) / (n - 1)))
    gi = F.when(scale > 0, (F.col("local_count") - k * F.col("m")) / scale)
    return cells.crossJoin(F.broadcast(overall)).select(
        (F.col("i") * F.col("n_lon") + F.col("j")).alias("zone_id"), F.col("crash_count").cast("long").alias("crash_count"),
        F.col("local_count").cast("long").alias("local_count"), gi.alias("gi_star"),
        F.coalesce(gi >= critical, F.lit(False)).alias("is_hot"))


def fixed_zone_counts(points: DataFrame, lat0: float, lon0: float,
                      z: float = 0.01) -> DataFrame:
    """Counts per zone of a grid fixed in advance (origin lat0, lon0)."""
    i = F.floor((F.col("latitude") - F.lit(lat0)) / z).cast("int")
    j = F.floor((F.col("longitude") - F.lit(lon0)) / z).cast("int")
    return (points.select(i.alias("i"), j.alias("j"))
            .groupBy("i", "j").agg(F.count(F.lit(1)).alias("crash_count")))
