"""Choose the smoothing of the density surface from the crashes themselves.

A bandwidth is good when the density of all other crashes is high where a crash
happened.  Its score is the mean logarithm of that leave-one-out density.

The kernel sums take linear time.  Every crash is spread over the interpolation
nodes of its cell, the nodes' kernel sums follow from two small matrix products,
and each crash reads its own sum from the nodes around it.  Taking the crash's
own kernel away leaves too few digits where hardly anything else is near.  Such
lonely crashes lie at least three bandwidths apart, so the extent bounds their
number; their sums are taken over the nearest crashes, in logarithms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blackspot.operators import kde
from blackspot.session import checkpoint_dir

BANDWIDTHS = (0.001, 0.002, 0.004, 0.008, 0.012)

#: Side of a cell in bandwidths, and its interpolation nodes on each axis (error about 1e-10 of the sum).
_SIDE, _NODES = 4.0, 22
#: A crash is lonely when the other kernels add up to less than this at its place.
_LONELY = 0.01
#: Share of a lonely crash's sum that farther crashes may hold.
_TAIL = 1e-9


def _node_sums(positions: DataFrame, low: tuple, high: tuple, h: float) -> np.ndarray:
    """Kernel sums of all points at the nodes of every cell: (cell, cell, node, node).

    The table's size follows the extent over the bandwidth, not the points.
    """
    side = _SIDE * h
    lat, lon = (kde.cell_nodes(a, b, side, _NODES) for a, b in zip(low, high))

    def spread(batches):
        total: dict[int, np.ndarray] = {}
        for pdf in batches:
            i, u = kde.node_weights(pdf["latitude"].to_numpy(), low[0], side, _NODES)
            j, v = kde.node_weights(pdf["longitude"].to_numpy(), low[1], side, _NODES)
            cell, u = i * len(lon) + j, u * pdf["w"].to_numpy()[:, None]
            order = np.argsort(cell, kind="stable")
            found, begin = np.unique(cell[order], return_index=True)
            for c, own in zip(found.tolist(), np.split(order, begin[1:])):
                total[c] = total.get(c, 0.0) + u[own].T @ v[own]
        yield pd.DataFrame({"cell": np.array(list(total), np.int64), "sums": [t.tobytes() for t in total.values()]})

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cell": pdf["cell"].iloc[:1], "sums": [sum(map(np.frombuffer, pdf["sums"])).tobytes()]})

    spreads = (positions.mapInPandas(spread, "cell long, sums binary")
               .groupBy("cell").applyInPandas(added, "cell long, sums binary").toPandas())
    table = np.zeros((len(lat) * len(lon), _NODES, _NODES))
    for cell, sums in zip(spreads["cell"], spreads["sums"]):
        table[cell] = np.frombuffer(sums).reshape(_NODES, _NODES)
    table = table.reshape(len(lat), len(lon), _NODES, _NODES).transpose(0, 2, 1, 3).reshape(lat.size, lon.size)
    a, b = (np.exp(-np.square(x.reshape(-1, 1) - x.reshape(1, -1)) / (2 * h * h)) for x in (lat, lon))
    table = (a @ table @ b).reshape(len(lat), _NODES, len(lon), _NODES)
    return np.ascontiguousarray(table.transpose(0, 2, 1, 3))


def _with_others(positions: DataFrame, low: tuple, high: tuple, h: float) -> DataFrame:
    """``positions`` with ``others``, the kernel sum there of all points but one of its own."""
    table = _node_sums(positions, low, high, h)
    schema = "latitude double, longitude double, w long, others double"

    def read(batches):
        for pdf in batches:
            sums = []
            for k in range(0, len(pdf), 2_000):
                part = pdf.iloc[k:k + 2_000]
                i, u = kde.node_weights(part["latitude"].to_numpy(), low[0], _SIDE * h, _NODES)
                j, v = kde.node_weights(part["longitude"].to_numpy(), low[1], _SIDE * h, _NODES)
                sums.append((np.matmul(u[:, None, :], table[i, j])[:, 0] * v).sum(axis=1))
            yield pdf.assign(others=np.concatenate([*sums, np.empty(0)]) - 1.0)

    return positions.mapInPandas(read, schema)


def _lonely_logs(lonely: DataFrame, positions: DataFrame, h: float, n: int) -> DataFrame:
    """ln Σ exp(−d²/2h²) over all other points, for positions that hold one point far from the rest."""
    side, slack = _SIDE * h, 2.0 * h * h * math.log(n / _TAIL)
    cell = [F.floor(F.col(c) / side).alias(k) for c, k in (("latitude", "cx"), ("longitude", "cy"))]
    points = positions.select(*cell, F.col("latitude").alias("x"), F.col("longitude").alias("y"), "w")
    # One row for each occupied cell of the extent.
    boxes = points.groupBy("cx", "cy").agg(F.sum("w").alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                                           F.min("y").alias("y0"), F.max("y").alias("y1")).toPandas()
    cx, cy, held, x0, x1, y0, y1 = (boxes[c].to_numpy() for c in ("cx", "cy", "n", "x0", "x1", "y0", "y1"))

    def reached(batches):
        for pdf in batches:
            for k in range(0, len(pdf), 256):
                part = pdf.iloc[k:k + 256]
                x, y = part["latitude"].to_numpy()[:, None], part["longitude"].to_numpy()[:, None]
                near = (np.square(np.maximum(np.maximum(x0 - x, x - x1), 0))
                        + np.square(np.maximum(np.maximum(y0 - y, y - y1), 0)))
                far = np.square(np.maximum(abs(x - x0), abs(x - x1))) + np.square(np.maximum(abs(y - y0), abs(y - y1)))
                alone = (part["cx"].to_numpy()[:, None] == cx) & (part["cy"].to_numpy()[:, None] == cy) & (held == 1)
                near[alone] = far[alone] = np.inf
                row, box = np.nonzero(near <= far.min(axis=1, keepdims=True) + slack)
                yield pd.DataFrame({"latitude": x[row, 0], "longitude": y[row, 0], "cx": cx[box], "cy": cy[box],
                                    "least": near[row, box]})

    cells = (lonely.select("latitude", "longitude", *cell)
             .mapInPandas(reached, "latitude double, longitude double, cx long, cy long, least double").checkpoint())
    place = ["latitude", "longitude"]
    squared = F.pow(F.col("latitude") - F.col("x"), 2) + F.pow(F.col("longitude") - F.col("y"), 2)
    other = (F.col("latitude") != F.col("x")) | (F.col("longitude") != F.col("y"))
    nearest = cells.join(points, ["cx", "cy"]).filter(other).groupBy(place).agg(F.min(squared).alias("nearest"))
    # Relative to the nearest point's kernel no sum is too small for a double.
    return (cells.join(nearest, place).filter(F.col("least") <= F.col("nearest") + slack)
            .join(points, ["cx", "cy"]).filter(other).groupBy(*place, "nearest")
            .agg(F.sum(F.col("w") * F.exp((F.col("nearest") - squared) / (2.0 * h * h))).alias("s"))
            .select((F.log("s") - F.col("nearest") / (2.0 * h * h)).alias("log_sum")))


def bandwidth_scores(points: DataFrame, bandwidths: Sequence[float] = BANDWIDTHS) -> DataFrame:
    """Leave-one-out score of every bandwidth: h, score, best.

    ``points`` needs finite latitude and longitude.  Other points at a point's own
    position count.  ``best`` marks the largest score, of equal ones that of the
    smallest bandwidth.  Fewer than two points give null scores and no best one.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    positions = points.groupBy("latitude", "longitude").agg(F.count("*").alias("w")).checkpoint()
    n, *extent = positions.agg(F.sum("w"), F.min("latitude"), F.min("longitude"),
                               F.max("latitude"), F.max("longitude")).first()
    if (n or 0) < 2:
        return spark.createDataFrame([(float(h), None, False) for h in bandwidths], "h double, score double, best boolean")
    low, high = tuple(extent[:2]), tuple(extent[2:])
    scores = None
    for h in bandwidths:
        sums = _with_others(positions, low, high, h).checkpoint()
        close = sums.filter(F.col("others") >= _LONELY).select((F.col("w") * F.log("others")).alias("log_sum"))
        logs = close.union(_lonely_logs(sums.filter(F.col("others") < _LONELY), positions, h, n))
        score = logs.agg((F.sum("log_sum") / n - math.log((n - 1) * kde.TWO_PI * h * h)).alias("score"))
        own = score.select(F.lit(float(h)).alias("h"), "score")
        scores = own if scores is None else scores.union(own)
    # One row for each bandwidth.
    order = Window.orderBy(F.col("score").desc(), "h")
    return scores.withColumn("best", F.row_number().over(order) == 1)
