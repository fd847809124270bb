"""Gaussian kernel density of crash points, on a grid and at given places.

density(x) = Σ_i exp(−‖x − x_i‖² / (2h²)) / (N · 2π · h²), in degrees.

Grid surface.  The grid is regular and the Gaussian kernel separates by
axis, so the n × n surface of one partition's points is a matrix product
``A · Bᵀ`` with A[i, p] = exp(−(lat_i − lat_p)²/2h²) and B likewise for
longitude.  Each task folds its Arrow batches into one n × n partial
(NumPy BLAS inside ``mapInPandas``) and Spark sums the partials by cell: the
shuffle is n² rows per input partition whatever the data size, and the
result is exact (no cutoff, no sample).

The cutoff surface is the same sum restricted to points within 6h on both
axes, written with native expressions only (explode of the cell ranges,
partial aggregation).

Density at places (query sites, the points themselves) takes the points of each
bandwidth-sized cell together: a fixed number of weighted nodes stands for them,
so neither side meets the other point by point.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.params import DEFAULT, Params
from blackspot.session import checkpoint_dir

PERCENTILES = [10, 25, 50, 75, 80, 85, 90, 95, 99]
TWO_PI = 2.0 * math.pi


def grid_frame(points: DataFrame, n: int = 100, padding: float = 0.1) -> DataFrame:
    """One row: point count and the padded grid extent lat0..lat1, lon0..lon1."""
    e = points.agg(F.count(F.lit(1)).alias("n_points"),
                   F.min("latitude").alias("a"), F.max("latitude").alias("b"),
                   F.min("longitude").alias("c"), F.max("longitude").alias("d"))
    rl = F.col("b") - F.col("a")
    ro = F.col("d") - F.col("c")
    return e.filter(F.col("n_points") > 0).select(
        "n_points",
        (F.col("a") - padding * rl).alias("lat0"), (F.col("b") + padding * rl).alias("lat1"),
        (F.col("c") - padding * ro).alias("lon0"), (F.col("d") + padding * ro).alias("lon1"))


def _steps(n: int):
    return ((F.col("lat1") - F.col("lat0")) / (n - 1)).alias("step_lat"), \
           ((F.col("lon1") - F.col("lon0")) / (n - 1)).alias("step_lon")


def kde_grid(points: DataFrame, n: int = 100, padding: float = 0.1,
             frame: DataFrame | None = None) -> DataFrame:
    """The n × n grid: (i_lat, j_lon, lat, lon) with lat = lat0 + i·step."""
    frame = frame if frame is not None else grid_frame(points, n, padding)
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    g = (frame.select("*", *_steps(n))
         .select("*", F.explode(idx).alias("i_lat"))
         .select("*", F.explode(idx).alias("j_lon")))
    return g.select(
        F.col("i_lat").cast("int"), F.col("j_lon").cast("int"),
        (F.col("lat0") + F.col("i_lat") * F.col("step_lat")).alias("lat"),
        (F.col("lon0") + F.col("j_lon") * F.col("step_lon")).alias("lon"))


#: Added to each axis' exponent and taken off the sums again.  It keeps products that
#: count out of the subnormal numbers, with which processors compute very slowly.
LIFT = 300.0
#: Least exponent: e^-700 is a normal number, and a kernel below it still adds up to 0.
LEAST_EXPONENT = -700.0


def lifted_kernel(grid: np.ndarray, x: np.ndarray, h: float, radius: float | None = None) -> np.ndarray:
    """One axis of the kernel times e^LIFT, for every pair of ``grid`` and ``x``."""
    apart = grid[:, None] - x
    k = np.square(apart)
    k *= -1.0 / (2.0 * h * h)
    k += LIFT
    np.exp(np.maximum(k, LEAST_EXPONENT, out=k), out=k)
    if radius is not None:
        k[np.abs(apart) > radius] = 0.0
    return k


def grid_sums(grid_lat: np.ndarray, grid_lon: np.ndarray, lat: np.ndarray, lon: np.ndarray, h: float,
              radius: float | None = None) -> np.ndarray:
    """Sum of the points' kernels at every pair of ``grid_lat`` and ``grid_lon``.

    The Gaussian separates by axis, so it is a matrix product.  It takes as many
    points at once as a processor's cache holds.
    """
    total = np.zeros((len(grid_lat), len(grid_lon)))
    for k in range(0, len(lat), 1024):
        total += (lifted_kernel(grid_lat, lat[k:k + 1024], h, radius)
                  @ lifted_kernel(grid_lon, lon[k:k + 1024], h, radius).T)
    return total * math.exp(-2.0 * LIFT)


def _surface_partials(n: int, h: float, radius: float | None = None):
    """Per-partition grid sums.  With ``radius``, kernels farther than it on either
    axis are zero (the cutoff surface)."""
    idx = np.arange(n, dtype=np.float64)

    def fold(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            lat0, lat1 = float(pdf["lat0"].iat[0]), float(pdf["lat1"].iat[0])
            lon0, lon1 = float(pdf["lon0"].iat[0]), float(pdf["lon1"].iat[0])
            part = grid_sums(lat0 + idx * ((lat1 - lat0) / (n - 1)), lon0 + idx * ((lon1 - lon0) / (n - 1)),
                             pdf["latitude"].to_numpy(np.float64), pdf["longitude"].to_numpy(np.float64), h, radius)
            acc = part if acc is None else acc + part
        if acc is not None:
            ii, jj = np.meshgrid(np.arange(n, dtype=np.int32), np.arange(n, dtype=np.int32),
                                 indexing="ij")
            yield pd.DataFrame({"i_lat": ii.ravel(), "j_lon": jj.ravel(), "s": acc.ravel()})

    return fold


def _surface(points: DataFrame, h: float, n: int, padding: float,
             radius: float | None) -> DataFrame:
    checkpoint_dir(points.sparkSession)
    # Extent and sums are two passes; the lines behind the points are read once.
    points = points.select("latitude", "longitude").checkpoint()
    frame = grid_frame(points, n, padding)
    pts = points.crossJoin(F.broadcast(frame))
    partial = pts.mapInPandas(_surface_partials(n, h, radius),
                              "i_lat int, j_lon int, s double")
    sums = partial.groupBy("i_lat", "j_lon").agg(F.sum("s").alias("s"))
    norm = frame.select((F.col("n_points") * F.lit(TWO_PI * h * h)).alias("norm"))
    grid = kde_grid(points, n, padding, frame)
    return (grid.join(sums, ["i_lat", "j_lon"], "left").crossJoin(F.broadcast(norm))
            .select("i_lat", "j_lon", "lat", "lon",
                    (F.coalesce(F.col("s"), F.lit(0.0)) / F.col("norm")).alias("density")).checkpoint())


def kde_surface(points: DataFrame, h: float = 0.008, n: int = 100,
                padding: float = 0.1) -> DataFrame:
    """Exact density on the padded n × n grid over all points.

    Each task folds its points into one n × n partial surface (bounded by
    the grid parameter, not the data), and a shuffle of those partials sums
    them; the one-row frame and normaliser are the only broadcasts.
    """
    return _surface(points, h, n, padding, None)


def kde_surface_cutoff(points: DataFrame, h: float = 0.008, n: int = 100,
                       padding: float = 0.1, cutoff: float = 6.0) -> DataFrame:
    """Density on the same grid ignoring points beyond ``cutoff``·h on either
    axis.  Absolute error per cell ≤ exp(−cutoff²/2)/(2πh²)."""
    return _surface(points, h, n, padding, cutoff * h)


# ---------------------------------------------------------------- percentiles

def density_percentile(surface: DataFrame, p: float = 90.0) -> DataFrame:
    """The p-th percentile of the cell densities, linear interpolation
    (exact; the surface has n² rows, a size set by the grid parameter)."""
    return surface.agg(F.lit(float(p)).alias("percentile"),
                       F.percentile("density", F.lit(p / 100.0)).alias("threshold"))


def density_statistics(surface: DataFrame) -> DataFrame:
    q = F.percentile("density", F.array(*[F.lit(p / 100.0) for p in PERCENTILES]))
    s = surface.agg(F.min("density").alias("min"), F.max("density").alias("max"),
                    F.avg("density").alias("mean"), F.stddev_pop("density").alias("std"),
                    q.alias("q"))
    return s.select("min", "max", "mean", F.col("q")[2].alias("median"), "std",
                    *[F.col("q")[k].alias(f"p{p}") for k, p in enumerate(PERCENTILES)])


def percentile_table(surface: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    q = F.percentile("density", F.array(*[F.lit(p / 100.0) for p in percentiles]))
    arr = F.array(*[F.lit(int(p)) for p in percentiles])
    return (surface.agg(q.alias("q"))
            .select(F.posexplode(arr).alias("k", "percentile"), "q")
            .select(F.col("percentile").cast("int"), F.col("q")[F.col("k")].alias("threshold")))


def density_thresholds(surface: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Thresholds with the share of area above each and the cells reaching it.

    The threshold table has one row per requested percentile; it is joined
    by broadcast to the n² cells and counted.
    """
    t = percentile_table(surface, percentiles)
    counted = (surface.select("density").crossJoin(F.broadcast(t))
               .groupBy("percentile", "threshold")
               .agg(F.count_if(F.col("density") >= F.col("threshold")).alias("cells_at_or_above")))
    return counted.select("percentile", "threshold",
                          (F.lit(100) - F.col("percentile")).cast("int").alias("top_share_pct"),
                          "cells_at_or_above").orderBy("percentile")


def approx_density_percentiles(surface: DataFrame, percentiles=PERCENTILES,
                               accuracy: int = 10000) -> DataFrame:
    """Percentiles by the mergeable quantile sketch (rank error ≤ m/accuracy),
    for grids too large for the exact percentile."""
    q = F.percentile_approx("density", F.array(*[F.lit(p / 100.0) for p in percentiles]),
                            accuracy)
    arr = F.array(*[F.lit(int(p)) for p in percentiles])
    return (surface.agg(q.alias("q"))
            .select(F.posexplode(arr).alias("k", "percentile"), "q")
            .select(F.col("percentile").cast("int"), F.col("q")[F.col("k")].alias("value")))


# ------------------------------------------------------- density at places

def _cells(df: DataFrame, side: float) -> DataFrame:
    return (df.withColumn("cx", F.floor(F.col("latitude") / side))
              .withColumn("cy", F.floor(F.col("longitude") / side)))


#: Distance in bandwidths beyond which a kernel is zero in double precision.
UNDERFLOW = 38.7


def _sums_from_afar(locations: DataFrame, points: DataFrame, h: float, tail: float) -> DataFrame:
    """Σ exp(−d²/2h²) at locations that lie away from all points.

    There the nearest points decide the sum.  Those at a squared distance of
    more than the nearest's plus ``2h² · tail`` weigh nothing beside them.  Where
    even the nearest one's kernel is below the smallest double there is no row.  The
    occupied cells are one row, whose size follows the extent, not the points.
    """
    src = _cells(points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w")), h)
    boxes = (src.groupBy("cx", "cy").agg(F.min("latitude").alias("x0"), F.max("latitude").alias("x1"),
                                         F.min("longitude").alias("y0"), F.max("longitude").alias("y1"))
             .agg(F.collect_list(F.struct("cx", "cy", "x0", "x1", "y0", "y1")).alias("cells")))
    x, y = F.col("latitude"), F.col("longitude")

    def nearest(c):
        dx = F.greatest(c["x0"] - x, x - c["x1"], F.lit(0.0))
        dy = F.greatest(c["y0"] - y, y - c["y1"], F.lit(0.0))
        return dx * dx + dy * dy

    def farthest(c):
        dx = F.greatest(F.abs(x - c["x0"]), F.abs(x - c["x1"]))
        dy = F.greatest(F.abs(y - c["y0"]), F.abs(y - c["y1"]))
        return dx * dx + dy * dy

    reach = F.array_min(F.transform("cells", farthest)) + F.lit(2.0 * h * h * tail)
    seen = F.array_min(F.transform("cells", nearest)) <= (UNDERFLOW * h) ** 2
    near = (locations.crossJoin(F.broadcast(boxes)).filter(seen).withColumn("reach", reach)
            .select("latitude", "longitude",
                    F.explode(F.filter("cells", lambda c: nearest(c) <= F.col("reach"))).alias("c"))
            .select("latitude", "longitude", "c.cx", "c.cy"))
    dx, dy = x - F.col("px"), y - F.col("py")
    return (near.join(src.select("cx", "cy", "w", x.alias("px"), y.alias("py")), ["cx", "cy"])
            .groupBy("latitude", "longitude")
            .agg(F.sum(F.col("w") * F.exp((dx * dx + dy * dy) * F.lit(-1.0 / (2.0 * h * h)))).alias("s")))


def density_at(locations: DataFrame, points: DataFrame, h: float = 0.008,
               tol: float = 1e-12) -> DataFrame:
    """Kernel density of ``points`` at every row of ``locations``.

    ``locations`` keeps all its columns and gains ``density``; rows with a
    NULL coordinate get NULL.  The points count through the nodes of their cells
    (:func:`point_nodes`), so the work grows with the points plus the locations.
    Locations whose sum is below a thousandth of one kernel's peak, so far from
    all points, are summed anew from the points nearest to them, where kernels
    that together weigh less than ``tol`` beside the nearest one are dropped.
    The relative error stays below 1e-9.
    """
    checkpoint_dir(points.sparkSession)
    points = points.select("latitude", "longitude").checkpoint()
    box, n_points = extent_of(points)
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~F.isnan("latitude") & ~F.isnan("longitude")
          & (F.abs(F.col("latitude")) < F.lit(float("inf")))
          & (F.abs(F.col("longitude")) < F.lit(float("inf"))))
    # Few small rows, but each takes long, so all cores get a share.
    places = (locations.filter(ok).select("latitude", "longitude").distinct()
              .repartition(4 * points.sparkSession.sparkContext.defaultParallelism))
    if n_points:
        lat, lon, weights = point_nodes(points, box, h)

        @F.pandas_udf("double")
        def summed(latitude: pd.Series, longitude: pd.Series) -> pd.Series:
            total = [((kernel(latitude[k:k + 512], lat, h) @ weights) * kernel(longitude[k:k + 512], lon, h)).sum(axis=1)
                     for k in range(0, len(latitude), 512)]
            return pd.Series(np.concatenate(total) if total else np.empty(0))

        sums = places.withColumn("s", summed("latitude", "longitude")).checkpoint()
    else:
        sums = places.withColumn("s", F.lit(0.0))
    low = F.coalesce("s", F.lit(0.0)) < 1e-3
    far = _sums_from_afar(sums.filter(low).drop("s"), points, h, math.log(max(n_points, 1) / tol))
    sums = sums.filter(~low).unionByName(far)
    norm = float(max(n_points, 1)) * TWO_PI * h * h
    dens = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                  F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(norm))
    return (locations.join(sums, ["latitude", "longitude"], "left")
            .withColumn("density", dens).drop("s"))


def cell_of_grid(points: DataFrame, frame: DataFrame, n: int) -> DataFrame:
    """Each point's lower-edge grid cell (i_lat, j_lon), clipped to the grid."""
    f = frame.select("lat0", "lon0", *_steps(n))
    i = F.floor((F.col("latitude") - F.col("lat0")) / F.col("step_lat"))
    j = F.floor((F.col("longitude") - F.col("lon0")) / F.col("step_lon"))

    def clip(c):
        return F.least(F.greatest(c, F.lit(0)), F.lit(n - 1)).cast("int")

    return (points.crossJoin(F.broadcast(f))
            .withColumn("i_lat", clip(i)).withColumn("j_lon", clip(j))
            .drop("lat0", "lon0", "step_lat", "step_lon"))


#: Interpolation nodes on each axis of a cell with the bandwidth as side.
NODES = 14


def cell_nodes(low: float, high: float, h: float, nodes: int = NODES) -> np.ndarray:
    """Chebyshev nodes of the cells of side ``h`` from ``low`` to ``high``: (cell, node)."""
    cells = int(math.floor((high - low) / h)) + 1
    unit = np.cos((2 * np.arange(nodes) + 1) * math.pi / (2 * nodes))
    return low + (np.arange(cells)[:, None] + 0.5 + unit / 2) * h


def node_weights(x: np.ndarray, low: float, h: float, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each coordinate and its interpolation weight for each node."""
    cell = np.floor((x - low) / h).astype(np.int64)
    at = 2 * ((x - low) / h - cell) - 1
    angle = (2 * np.arange(nodes) + 1) * math.pi / (2 * nodes)
    order = np.arange(1, nodes)
    terms = np.cos(np.arccos(np.clip(at, -1, 1))[:, None] * order)
    return cell, (1 + 2 * terms @ np.cos(order[:, None] * angle)) / nodes


#: Nodes on each axis that stand for the points of a cell.
POINT_NODES = 20


def kernel(x: np.ndarray, nodes: np.ndarray, h: float) -> np.ndarray:
    """One axis of the Gaussian kernel, for every pair of ``x`` and ``nodes``."""
    return np.exp(np.square(np.asarray(x)[:, None] - nodes) * (-1.0 / (2.0 * h * h)))


def extent_of(points: DataFrame) -> tuple[tuple[float, float, float, float], int]:
    """Least and largest latitude and longitude, and the number of rows."""
    *box, n = points.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude"),
                         F.count(F.lit(1))).first()
    return tuple(box), n


def share_out(total: np.ndarray, latitude: np.ndarray, longitude: np.ndarray,
              box: tuple[float, float, float, float], h: float) -> None:
    """Add each point's shares to the nodes of its cell: ``total`` is (cell, cell, node, node)."""
    i, u = node_weights(latitude, box[0], h, POINT_NODES)
    j, v = node_weights(longitude, box[2], h, POINT_NODES)
    cell = i * total.shape[1] + j
    order = np.argsort(cell, kind="stable")
    i, j, u, v = i[order], j[order], u[order], v[order]
    starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    for a, b in zip(starts, np.r_[starts[1:], len(order)]):
        total[i[a], j[a]] += u[a:b].T @ v[a:b]


def point_nodes(points: DataFrame, box: tuple[float, float, float, float],
                h: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted nodes that stand for all ``points`` in a sum of kernels.

    Each point is shared out among the interpolation nodes of its cell of side
    ``h``, which changes the sum at a place up to eight bandwidths away by less
    than 1e-10 of it.  Returns the nodes' latitudes, their longitudes and the
    weight of each pair; the table's size follows the extent over ``h``.
    """
    lat, lon = (cell_nodes(low, high, h, POINT_NODES) for low, high in (box[:2], box[2:]))

    def partial(batches):
        total = np.zeros((len(lat), len(lon), POINT_NODES, POINT_NODES))
        for pdf in batches:
            share_out(total, pdf["latitude"].to_numpy(), pdf["longitude"].to_numpy(), box, h)
        yield pd.DataFrame({"row": np.arange(len(lat)), "sums": [row.tobytes() for row in total]})

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(row) for row in pdf["sums"])
        return pd.DataFrame({"row": pdf["row"].iloc[:1], "sums": [total.tobytes()]})

    rows = (points.select("latitude", "longitude").mapInPandas(partial, "row long, sums binary")
            .groupBy("row").applyInPandas(added, "row long, sums binary").toPandas().sort_values("row"))
    weights = np.stack([np.frombuffer(row) for row in rows["sums"]]).reshape(len(lat), len(lon), POINT_NODES, POINT_NODES)
    return lat.ravel(), lon.ravel(), weights.transpose(0, 2, 1, 3).reshape(lat.size, lon.size)


def density_within(locations: DataFrame, points: DataFrame, h: float = 0.008) -> DataFrame:
    """Kernel density of ``points`` at every row of ``locations``, in linear time.

    The density is smooth at the scale of the bandwidth.  So it is summed at the
    interpolation nodes of cells of side ``h``, from the nodes that stand for the
    points, and interpolated in between, with a relative error of about 1e-12 at
    most places among the points.  The node tables' size follows the extent over
    ``h``, not the number of points.  Every location needs finite coordinates; all
    columns are kept.
    """
    extent, _ = extent_of(locations.select("latitude", "longitude").union(points.select("latitude", "longitude")))
    box, n = extent_of(points)
    if extent[0] is None or not n:
        return locations.withColumn("density", F.lit(None).cast("double"))
    lat, lon = cell_nodes(extent[0], extent[1], h), cell_nodes(extent[2], extent[3], h)
    from_lat, from_lon, weights = point_nodes(points, box, h)
    table = kernel(lat.ravel(), from_lat, h) @ weights @ kernel(lon.ravel(), from_lon, h).T / (n * TWO_PI * h * h)
    table = np.ascontiguousarray(table.reshape(len(lat), NODES, len(lon), NODES).transpose(0, 2, 1, 3))

    @F.pandas_udf("double")
    def interpolated(latitude: pd.Series, longitude: pd.Series) -> pd.Series:
        i, u = node_weights(latitude.to_numpy(), extent[0], h)
        j, v = node_weights(longitude.to_numpy(), extent[2], h)
        return pd.Series(np.einsum("pab,pa,pb->p", table[i, j], u, v, optimize=True))

    return locations.withColumn("density", interpolated("latitude", "longitude"))
