"""Web map tiles: crashes summed per cell of a tile at every zoom level.

Positions are projected to the square Mercator world.  Its cells at one zoom
split into four at the next, so only the finest level reads the crashes; every
other level adds up the cells of the level below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackspot.functions.styles import severity_weight
from blackspot.operators import features
from blackspot.session import checkpoint_dir

#: Binary digits of the 64 cells along a tile's side.
CELL_BITS = 6
SUMS = ["crash_count", "lat_sum", "lon_sum", "weight_sum"]


def _world(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Position in the world square: 0 to 1 eastwards and southwards."""
    north = F.asinh(F.tan(F.radians(latitude)))
    return (longitude + 180.0) / 360.0, (1.0 - north / F.pi()) / 2.0


def map_tiles(points: DataFrame, coarsest: int = 8, finest: int = 15) -> DataFrame:
    """One row per zoom, tile and cell with crashes: their number, mean position
    and mean severity weight."""
    u, v = _world(F.col("latitude"), F.col("longitude"))
    side = float(1 << (finest + CELL_BITS))
    checkpoint_dir(points.sparkSession)
    level = (points.groupBy(F.floor(u * side).alias("x"), F.floor(v * side).alias("y"))
             .agg(F.count(F.lit(1)).alias("crash_count"), F.sum("latitude").alias("lat_sum"),
                  F.sum("longitude").alias("lon_sum"), F.sum(severity_weight(F.col("severity"))).alias("weight_sum"))
             .checkpoint())
    levels = [level.withColumn("zoom", F.lit(finest))]
    for zoom in range(finest - 1, coarsest - 1, -1):
        level = (level.groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y"))
                 .agg(*[F.sum(c).alias(c) for c in SUMS]))
        levels.append(level.withColumn("zoom", F.lit(zoom)))
    cells = levels[0]
    for other in levels[1:]:
        cells = cells.unionByName(other)
    count, inside = F.col("crash_count"), F.lit((1 << CELL_BITS) - 1).cast("long")
    return cells.select(
        "zoom", *[F.shiftright(c, CELL_BITS).cast("int").alias(f"tile_{c}") for c in ("x", "y")],
        *[F.col(c).bitwiseAND(inside).cast("int").alias(f"cell_{c}") for c in ("x", "y")],
        count.cast("long").alias("crash_count"), (F.col("lat_sum") / count).alias("latitude"),
        (F.col("lon_sum") / count).alias("longitude"), (F.col("weight_sum") / count).alias("severity_score"))


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Write every tile's cells as map features, one file of JSON lines per tile at
    ``zoom=Z/tile_x=X/tile_y=Y``; earlier tiles are replaced."""
    tile = ["zoom", "tile_x", "tile_y"]
    # A tile has at most 4,096 cells, so none is too large for one task.
    (tiles.repartition(*tile).select(*tile, features.tile_feature().alias("feature"))
     .write.mode("overwrite").partitionBy(*tile).text(path))
