"""How well the density of earlier years tells where a year's crashes happen.

The kernel sums of one year's crashes at fixed nodes need that year's crashes
only.  Running totals over the years then give every year the sums of all
earlier ones, so no crash is summed twice and none of a later year has any
influence.  Between the nodes of a cell the density is interpolated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.operators.kde import (LIFT, NODES, POINT_NODES, TWO_PI, cell_nodes, grid_frame, grid_sums, lifted_kernel,
                                     node_weights, share_out)
from blackspot.session import checkpoint_dir


class _PointSums:
    """Kernel sums at ``lat`` × ``lon`` of points that are added one by one."""

    def __init__(self, lat: np.ndarray, lon: np.ndarray, h: float):
        self.lat, self.lon, self.h = lat, lon, h
        self.total = np.zeros((len(lat), len(lon)))

    def add(self, latitude: np.ndarray, longitude: np.ndarray) -> None:
        self.total += grid_sums(self.lat, self.lon, latitude, longitude, self.h)

    def sums(self) -> np.ndarray:
        return self.total


class _NodeSums(_PointSums):
    """The same through the nodes of the points' cells within ``box``.

    Adding a point takes the same work however large the lattice is.
    """

    def __init__(self, lat: np.ndarray, lon: np.ndarray, h: float, box: tuple[float, float, float, float]):
        self.lat, self.lon, self.h, self.box = lat, lon, h, box
        self.nodes = [cell_nodes(*ends, h, POINT_NODES) for ends in (box[:2], box[2:])]
        self.shares = np.zeros((len(self.nodes[0]), len(self.nodes[1]), POINT_NODES, POINT_NODES))

    def add(self, latitude: np.ndarray, longitude: np.ndarray) -> None:
        share_out(self.shares, latitude, longitude, self.box, self.h)

    def sums(self) -> np.ndarray:
        from_lat, from_lon = (nodes.ravel() for nodes in self.nodes)
        weights = self.shares.transpose(0, 2, 1, 3).reshape(len(from_lat), len(from_lon))
        return (lifted_kernel(self.lat, from_lat, self.h) @ weights
                @ lifted_kernel(self.lon, from_lon, self.h).T) * np.exp(-2.0 * LIFT)


def _sums_of_earlier_years(points: DataFrame, lat: np.ndarray, lon: np.ndarray, h: float, rows: int,
                           box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """(year, band, sums): kernel sums of all earlier years' points at the lattice
    ``lat`` × ``lon``, for every year but the first; a band has ``rows`` latitudes.

    With the points' extent as ``box`` they count through the nodes of their cells.
    A task holds the sums of one year at a time.
    """
    def start() -> _PointSums:
        return _PointSums(lat, lon, h) if box is None else _NodeSums(lat, lon, h, box)

    def bands(year: int, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"year": year, "band": np.arange(len(lat) // rows),
                             "sums": [part.tobytes() for part in total.reshape(-1, rows * len(lon))]})

    def by_year(batches):
        year, held = None, start()
        for pdf in batches:
            for own_year, own in pdf.groupby("year"):
                if own_year != year:
                    if year is not None:
                        yield bands(year, held.sums())
                    year, held = own_year, start()
                held.add(own["latitude"].to_numpy(), own["longitude"].to_numpy())
        if year is not None:
            yield bands(year, held.sums())

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part) for part in pdf["sums"])
        return pdf.iloc[:1].assign(sums=[total.tobytes()])

    def before(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year")
        running = np.cumsum([np.frombuffer(part) for part in pdf["sums"]], axis=0)
        return pdf.iloc[1:].assign(sums=[part.tobytes() for part in running[:-1]])

    kind = "year int, band long, sums binary"
    return (points.select("year", "latitude", "longitude").sortWithinPartitions("year").mapInPandas(by_year, kind)
            .groupBy("year", "band").applyInPandas(added, kind).groupBy("band").applyInPandas(before, kind))


def _spread(batches):
    """One row per number of the sums."""
    for pdf in batches:
        values = [np.frombuffer(part) for part in pdf["sums"]]
        if values:
            yield pd.DataFrame({"year": np.repeat(pdf["year"], [len(v) for v in values]), "s": np.concatenate(values)})


def _by_cell(batches):
    """The node sums of every cell of a band."""
    for pdf in batches:
        for year, i, part in zip(pdf["year"], pdf["band"], pdf["sums"]):
            cells = np.frombuffer(part).reshape(NODES, -1, NODES).transpose(1, 0, 2)
            yield pd.DataFrame({"year": year, "i": i, "j": np.arange(len(cells)), "nodes": [c.tobytes() for c in cells]})


def hit_rate_next_year(points: DataFrame, h: float = 0.008, top_percentile: float = 20.0, grid_n: int = 100,
                       padding: float = 0.1) -> DataFrame:
    """Share of each year's points that lie in the densest ``top_percentile``
    percent of the area, by the density of all earlier years' points.

    The area is the padded grid around all points, those without a year included.
    Returns year, train_crashes (earlier points), threshold, hits, total and
    hit_rate for every year that has earlier points.
    """
    checkpoint_dir(points.sparkSession)
    frame = grid_frame(points, grid_n, padding).first()
    dated = points.filter("year is not null").select("year", "latitude", "longitude").checkpoint()
    ends = dated.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first()
    if ends[0] is None:
        return points.sparkSession.createDataFrame(
            [], "year int, train_crashes long, threshold double, hits long, total long, hit_rate double")
    steps = np.arange(grid_n)
    lat = frame["lat0"] + steps * ((frame["lat1"] - frame["lat0"]) / (grid_n - 1))
    lon = frame["lon0"] + steps * ((frame["lon1"] - frame["lon0"]) / (grid_n - 1))
    surface = _sums_of_earlier_years(dated, lat, lon, h, 1).mapInPandas(_spread, "year int, s double")
    limits = surface.groupBy("year").agg(F.percentile("s", F.lit(1.0 - top_percentile / 100.0)).alias("least"))

    nodes = [cell_nodes(ends[k], ends[k + 1], h).ravel() for k in (0, 2)]
    cells = (_sums_of_earlier_years(dated, *nodes, h, NODES, tuple(ends))
             .mapInPandas(_by_cell, "year int, i long, j long, nodes binary"))
    # Coincident points count once, so a cell's list is bounded by the coordinates' precision.
    lists = (dated.groupBy("year", "latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
             .groupBy("year", F.floor((F.col("latitude") - ends[0]) / h).alias("i"),
                      F.floor((F.col("longitude") - ends[2]) / h).alias("j"))
             .agg(*[F.collect_list(c).alias(c) for c in ("latitude", "longitude", "w")]))

    def count(batches):
        for pdf in batches:
            hits = []
            for row in pdf.itertuples():
                _, u = node_weights(np.asarray(row.latitude), ends[0], h)
                _, v = node_weights(np.asarray(row.longitude), ends[2], h)
                sums = np.einsum("pa,ab,pb->p", u, np.frombuffer(row.nodes).reshape(NODES, NODES), v, optimize=True)
                hits.append(int(np.asarray(row.w)[sums >= row.least].sum()))
            yield pd.DataFrame({"year": pdf["year"], "hits": hits})

    hits = (lists.join(cells, ["year", "i", "j"]).join(limits, "year").mapInPandas(count, "year int, hits long")
            .groupBy("year").agg(F.sum("hits").alias("hits")))
    # One row per year, so a window over all of them is small.
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("total")).withColumn("train_crashes", F.sum("total").over(earlier))
    return totals.join(hits, "year").join(limits, "year").select(
        "year", "train_crashes", (F.col("least") / (F.col("train_crashes") * (TWO_PI * h * h))).alias("threshold"),
        "hits", "total", (F.col("hits") / F.col("total")).alias("hit_rate"))
