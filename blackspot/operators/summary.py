"""Descriptive aggregates over box points: yearly, monthly, severity, extent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.params import DEFAULT, Params
from blackspot.sources.points import in_box


def counts_by_year(points: DataFrame) -> DataFrame:
    return (points.filter(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("crashes"))
            .orderBy("year"))


def monthly_counts(points: DataFrame) -> DataFrame:
    return (points.filter(F.col("event_date").isNotNull())
            .groupBy(F.trunc("event_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("crashes"))
            .orderBy("month"))


def severity_breakdown(points: DataFrame) -> DataFrame:
    """Share per severity label of all points (NULL labels count in the total).

    The total is a one-row aggregate joined by broadcast.
    """
    total = points.agg(F.count(F.lit(1)).alias("total"))
    by = (points.filter(F.col("severity").isNotNull())
          .groupBy("severity").agg(F.count(F.lit(1)).alias("crashes")))
    return (by.crossJoin(F.broadcast(total))
            .select("severity", "crashes",
                    (F.lit(100.0) * F.col("crashes") / F.col("total")).alias("pct"))
            .orderBy(F.desc("crashes"), "severity"))


def extent_summary(points: DataFrame) -> DataFrame:
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
        F.min("event_date").alias("date_min"), F.max("event_date").alias("date_max"))


def map_center(points: DataFrame) -> DataFrame:
    return points.agg(F.avg("latitude").alias("center_lat"),
                      F.avg("longitude").alias("center_lon"))


def quality_funnel(lines_with_copies: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Lines surviving each load step, in one pass over the distinct lines.

    ``lines_with_copies`` has one row per distinct line with ``copies`` (its
    repeats) and the parsed coordinates and year.
    """
    valid = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("required_ok")
    box = valid & in_box(params)
    c = lines_with_copies.agg(
        F.sum("copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(valid).alias("valid_coordinates"),
        F.count_if(box).alias("in_box"),
        F.count_if(box & F.col("year").isNotNull()).alias("with_year"))
    steps = ["lines", "distinct_lines", "valid_coordinates", "in_box", "with_year"]
    stack = F.expr("stack(5, " + ", ".join(
        f"{k + 1}, '{s}', coalesce({s}, 0L)" for k, s in enumerate(steps)) + ") as (seq, step, rows)")
    return c.select(stack).select(F.col("seq").cast("int"), "step", F.col("rows").cast("long"))


def hotspot_summary(hotspots: DataFrame) -> DataFrame:
    return hotspots.agg(F.count(F.lit(1)).alias("n_hotspots"),
                        F.avg("crash_count").alias("mean_crashes"),
                        F.max("crash_count").alias("max_crashes"))


def top_hotspots(hotspots: DataFrame, k: int = 5) -> DataFrame:
    """The k hotspots with most crashes (ties: smaller cluster_id), ranked.

    Sort + limit plans as TakeOrderedAndProject: a per-partition top-k and
    one small merge; the rank is added to the k rows afterwards.
    """
    top = hotspots.orderBy(F.desc("crash_count"), "cluster_id").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("crash_count"), "cluster_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cluster_id",
                      "latitude", "longitude", "crash_count", "severity_score")
