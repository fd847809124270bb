"""DBSCAN over all points, as a distributed DataFrame job.

Semantics (Euclidean distance in degrees): a point is *core* when at least
``min_samples`` points, itself and coincident lines included, lie within
``eps``.  Core points joined by a chain of core points, each step ≤ eps,
form one cluster.  A non-core point within eps of a core point is a border
point and takes the lowest-numbered such cluster; the rest are noise (-1).
Clusters are numbered 0, 1, … in the order of their first core line by
(file_id, line_no).  ``by`` columns (for example the year) cluster each group
on its own.

Plan, never a cartesian product:

1. Lines are bucketed into cells of side eps/√2, in which any two are
   neighbours.  All lines of a cell that holds ``min_samples`` of them are core.
   Such a cell is one row from here on, whatever the number of its lines.
2. Only positions of sparser cells are counted exactly, through cells of side
   eps/2 and smaller: a cell whose bounding box lies wholly within eps adds its
   weight at once, and positions are compared one by one only at the rim.
3. The cluster graph has cells, not points, as nodes (bounded by area / eps²).
   An edge joins two cells with some core pair within eps, decided from bounding
   boxes and the outermost cores first, and by point pairs only where these are
   undecided.
4. Connected components of the cell graph by min-label propagation with
   pointer jumping; each round is one distributed join, checkpointed to the
   shared checkpoint folder so lineage stays short and a lost executor
   recomputes one round only.
5. Numbering by each component's smallest core line key; border positions
   take the smallest cluster number among cores within eps.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blackspot.session import checkpoint_dir

NOISE = -1


def _cell(c: Column, side: float) -> Column:
    return F.floor(c / side).cast("long")


def _node(gx: Column, gy: Column) -> Column:
    """One long per cell, ordered like (gx, gy)."""
    return F.shiftleft(gx, 32) + (gy + F.lit(1 << 31))


# Cells per block side for the local union-find of connected components.
BLOCK_BITS = 6


def _block(gx: Column, gy: Column) -> Column:
    """The block (a square of 2^BLOCK_BITS cells per side) holding a cell."""
    return _node(F.shiftright(gx, BLOCK_BITS), F.shiftright(gy, BLOCK_BITS))


def _box_dist2(x, y, x0, x1, y0, y1):
    """(min², max²) squared distance from point (x, y) to box [x0,x1]×[y0,y1]."""
    dx_min = F.greatest(x0 - x, F.lit(0.0), x - x1)
    dy_min = F.greatest(y0 - y, F.lit(0.0), y - y1)
    dx_max = F.greatest(F.abs(x - x0), F.abs(x - x1))
    dy_max = F.greatest(F.abs(y - y0), F.abs(y - y1))
    return dx_min * dx_min + dy_min * dy_min, dx_max * dx_max + dy_max * dy_max


def _box_box_dist2(a, b):
    """(min², max²) squared distance between two boxes given as column prefixes."""
    def gap(lo1, hi1, lo2, hi2):
        return F.greatest(lo2 - hi1, lo1 - hi2, F.lit(0.0))

    def span(lo1, hi1, lo2, hi2):
        return F.greatest(hi2 - lo1, hi1 - lo2)

    c = F.col
    gx = gap(c(a + "x0"), c(a + "x1"), c(b + "x0"), c(b + "x1"))
    gy = gap(c(a + "y0"), c(a + "y1"), c(b + "y0"), c(b + "y1"))
    sx = span(c(a + "x0"), c(a + "x1"), c(b + "x0"), c(b + "x1"))
    sy = span(c(a + "y0"), c(a + "y1"), c(b + "y0"), c(b + "y1"))
    return gx * gx + gy * gy, sx * sx + sy * sy


def _offsets(radius: int, half: bool = False) -> Column:
    pairs = [(dx, dy) for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)]
    if half:
        pairs = [(dx, dy) for dx, dy in pairs if dx > 0 or (dx == 0 and dy > 0)]
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx, dy in pairs]))


def positions(points: DataFrame, by: list[str],
              key: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Distinct positions per group: weight (lines) and first line key."""
    return (points.groupBy(*by, F.col("latitude").alias("x"), F.col("longitude").alias("y"))
            .agg(F.count(F.lit(1)).alias("w"),
                 F.min(F.struct(*[F.col(k) for k in key])).alias("first")))


def neighbor_weights(pos: DataFrame, eps: float, by: list[str], levels: int = 3,
                     only: DataFrame | None = None) -> DataFrame:
    """Each position with ``n``: the weight of positions within eps (itself
    included).

    Cells form a hierarchy from one finest index (side eps/2^levels): the
    level-L cell is the finest index shifted right, so parents and children
    agree exactly.  A position probes the 5 × 5 level-1 cells (side eps/2)
    around it; a cell whose box lies wholly within eps adds its weight, one
    wholly beyond adds nothing, and a cell straddling the eps circle is
    replaced by its four children at the next level.  Only straddling cells
    of the finest level are compared point by point, so a dense hot spot is
    counted mostly by boxes, not pairs.  ``only`` restricts the probing
    positions (same columns as ``pos``).
    """
    eps2 = eps * eps
    fine = eps / (2.0 ** levels)
    cells = (pos.withColumn("fx", _cell(F.col("x"), fine))
             .withColumn("fy", _cell(F.col("y"), fine)))

    def level_cell(c: str, level: int) -> Column:
        return F.shiftright(F.col(c), levels - level)

    stats = {}
    for lv in range(1, levels + 1):
        stats[lv] = (cells.groupBy(*by, level_cell("fx", lv).alias("tx"),
                                   level_cell("fy", lv).alias("ty"))
                     .agg(F.sum("w").alias("W"), F.min("x").alias("bx0"), F.max("x").alias("bx1"),
                          F.min("y").alias("by0"), F.max("y").alias("by1")))
    probing = cells if only is None else (
        only.withColumn("fx", _cell(F.col("x"), fine)).withColumn("fy", _cell(F.col("y"), fine)))
    probe = (probing.select(*by, "x", "y", level_cell("fx", 1).alias("cx"),
                            level_cell("fy", 1).alias("cy"), _offsets(2).alias("o"))
             .select(*by, "x", "y", (F.col("cx") + F.col("o.dx")).alias("tx"),
                     (F.col("cy") + F.col("o.dy")).alias("ty")))
    wholes = []
    kids = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                               for a in (0, 1) for b in (0, 1)]))
    for lv in range(1, levels + 1):
        j = probe.join(stats[lv], [*by, "tx", "ty"])
        dmin, dmax = _box_dist2(F.col("x"), F.col("y"), F.col("bx0"), F.col("bx1"),
                                F.col("by0"), F.col("by1"))
        j = j.withColumn("dmin", dmin).withColumn("dmax", dmax).filter(F.col("dmin") <= eps2)
        wholes.append(j.filter(F.col("dmax") <= eps2).select(*by, "x", "y", "W"))
        open_ = j.filter(F.col("dmax") > eps2).select(*by, "x", "y", "tx", "ty")
        if lv < levels:
            probe = (open_.select("*", kids.alias("k"))
                     .select(*by, "x", "y", (F.col("tx") * 2 + F.col("k.a")).alias("tx"),
                             (F.col("ty") * 2 + F.col("k.b")).alias("ty")))
    other = cells.select(*by, F.col("x").alias("qx"), F.col("y").alias("qy"),
                         F.col("w").alias("W"), F.col("fx").alias("tx"), F.col("fy").alias("ty"))
    dx = F.col("x") - F.col("qx")
    dy = F.col("y") - F.col("qy")
    wholes.append(open_.join(other, [*by, "tx", "ty"])
                  .filter(dx * dx + dy * dy <= eps2).select(*by, "x", "y", "W"))
    counts = reduce(DataFrame.unionByName, wholes).groupBy(*by, "x", "y").agg(F.sum("W").cast("long").alias("n"))
    base = pos if only is None else only
    return base.join(counts, [*by, "x", "y"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


def _core_cells(df: DataFrame, eps: float) -> DataFrame:
    """Positions with their cell (gx, gy), in which any two are within eps."""
    side = eps / math.sqrt(2.0) * (1.0 - 1e-9)
    return df.withColumn("gx", _cell(F.col("x"), side)).withColumn("gy", _cell(F.col("y"), side))


#: Tables of cells up to this size are sent to the lines; larger ones meet them in a shuffle.
FEW_ROWS = 1_000_000


def meet(lines: DataFrame, table: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join lines with a materialised table that mostly has few rows, so that the
    lines stay where they are."""
    return lines.join(F.broadcast(table) if table.count() <= FEW_ROWS else table, on, how)


#: Directions in which a cell's outermost cores are kept.
TIPS = [(math.cos(k * math.pi / 4), math.sin(k * math.pi / 4)) for k in range(8)]
SHAPE = ["x0", "x1", "y0", "y1", "tips"]


def _shapes(lines: DataFrame, by: list[str]) -> DataFrame:
    """Lines, least key, bounding box and outermost positions of every cell.

    All of these are running numbers, so a task keeps one row per cell and only
    those rows are shuffled.
    """
    x, y = F.col("x"), F.col("y")
    tips = [[F.max_by(c, x * a + y * b) for c in (x, y)] for a, b in TIPS]
    return (lines.groupBy(*by, "gx", "gy")
            .agg(F.count(F.lit(1)).alias("inside"), F.min("k0").alias("k0"),
                 F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
                 *[c.alias(f"{name}{k}") for k, tip in enumerate(tips) for name, c in zip(("tx", "ty"), tip)])
            .select(*by, "gx", "gy", "inside", "k0", *SHAPE[:4],
                    F.array(*[F.struct(F.col(f"tx{k}").alias("x"), F.col(f"ty{k}").alias("y"))
                              for k in range(len(TIPS))]).alias("tips")))


def _around(cells: DataFrame, by: list[str]) -> DataFrame:
    """Distinct cells that may hold positions within eps of those in ``cells``."""
    return (cells.select(*by, "gx", "gy", _offsets(2).alias("o"))
            .select(*by, (F.col("gx") + F.col("o.dx")).alias("gx"), (F.col("gy") + F.col("o.dy")).alias("gy")).distinct())


def _sparse_positions(lines: DataFrame, sparse: DataFrame, eps: float, min_samples: int, by: list[str]) -> DataFrame:
    """Positions of the cells ``sparse`` with ``core``, by exact counts of the
    positions around them."""
    def weighed(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, "x", "y").agg(F.count(F.lit(1)).alias("w"), F.min("k0").alias("k0"))

    near = weighed(meet(lines, _around(sparse, by).checkpoint(), [*by, "gx", "gy"])).checkpoint()
    own = weighed(meet(lines, sparse, [*by, "gx", "gy"])).checkpoint()
    counted = neighbor_weights(near, eps, by, only=own)
    return _core_cells(counted, eps).withColumn("core", F.col("n") >= min_samples).drop("n").checkpoint()


def _core_edges(box: DataFrame, cores: DataFrame, eps: float, by: list[str]) -> DataFrame:
    """Edges (a, b) between core cells holding a core pair within eps.

    Bounding boxes rule out or settle some pairs of cells.  For most others two of
    the cells' outermost cores are close enough, which takes the same work however
    many cores a cell has.  Only cells that these leave undecided, and of those only
    the cores within eps of the other cell's box, are compared one by one.
    """
    eps2 = eps * eps
    x, y = F.col("x"), F.col("y")
    sides = SHAPE
    a = (box.select(*by, "gx", "gy", *[F.col(c).alias("a" + c) for c in sides], _offsets(2, half=True).alias("o"))
         .select(*by, F.col("gx").alias("agx"), F.col("gy").alias("agy"), (F.col("gx") + F.col("o.dx")).alias("bgx"),
                 (F.col("gy") + F.col("o.dy")).alias("bgy"), *["a" + c for c in sides]))
    b = box.select(*by, F.col("gx").alias("bgx"), F.col("gy").alias("bgy"), *[F.col(c).alias("b" + c) for c in sides])
    least, most = _box_box_dist2("a", "b")

    def close(p: Column, q: Column) -> Column:
        dx, dy = p["x"] - q["x"], p["y"] - q["y"]
        return dx * dx + dy * dy <= eps2

    tips = F.exists("atips", lambda p: F.exists("btips", lambda q: close(p, q)))
    pair = [*by, "agx", "agy", "bgx", "bgy"]
    near = (a.join(b, [*by, "bgx", "bgy"]).filter(least <= eps2)
            .withColumn("sure", (most <= eps2) | tips).checkpoint())
    open_ = near.filter("not sure").checkpoint()

    def beside(own: str, other: str, renamed: dict[str, str]) -> DataFrame:
        """Cores of one cell of every undecided pair that the other's box doesn't rule out."""
        of = cores.select(*by, F.col("gx").alias(own + "gx"), F.col("gy").alias(own + "gy"), "x", "y")
        gap, _ = _box_dist2(x, y, *[F.col(other + c) for c in sides[:4]])
        return (meet(of, open_, [*by, own + "gx", own + "gy"]).filter(gap <= eps2)
                .select(*pair, *[F.col(c).alias(name) for c, name in renamed.items()]))

    dx, dy = F.col("x") - F.col("qx"), F.col("y") - F.col("qy")
    found = (beside("a", "b", {"x": "x", "y": "y"}).join(beside("b", "a", {"x": "qx", "y": "qy"}), pair)
             .filter(dx * dx + dy * dy <= eps2).select(*pair).distinct())
    edges = near.filter("sure").select(*pair).unionByName(found)
    return edges.select(*by, _node(F.col("agx"), F.col("agy")).alias("a"), _node(F.col("bgx"), F.col("bgy")).alias("b"),
                        _block(F.col("agx"), F.col("agy")).alias("blk_a"),
                        _block(F.col("bgx"), F.col("bgy")).alias("blk_b"))


def _union_find(by: list[str]):
    def run(pdf):
        parent: dict = {}

        def find(v):
            root = v
            while parent.get(root, root) != root:
                root = parent[root]
            while parent.get(v, v) != root:
                parent[v], v = root, parent[v]
            return root

        for a, b in zip(pdf["a"].tolist(), pdf["b"].tolist()):
            ra, rb = find(a), find(b)
            if ra != rb:
                lo, hi = (ra, rb) if ra < rb else (rb, ra)
                parent[hi] = lo
        nodes = list(set(pdf["a"].tolist()) | set(pdf["b"].tolist()))
        out = pd.DataFrame({"node": nodes, "label": [find(v) for v in nodes]})
        for c in by:
            out[c] = pdf[c].iat[0] if len(pdf) else None
        return out[[*by, "node", "label"]]

    return run


def _propagate(nodes: DataFrame, edges: DataFrame, by: list[str], max_rounds: int) -> DataFrame:
    """Min-label propagation with pointer jumping, one checkpointed round per
    iteration, until no label changes."""
    und = edges.unionByName(edges.select(*by, F.col("b").alias("a"), F.col("a").alias("b")))
    labels = nodes.select(*by, "node", F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        via = (und.join(labels.withColumnRenamed("node", "b"), [*by, "b"])
               .select(*by, F.col("a").alias("node"), "label"))
        best = labels.unionByName(via).groupBy(*by, "node").agg(F.min("label").alias("label"))
        jump = best.join(best.select(*by, F.col("node").alias("label"), F.col("label").alias("l2")),
                         [*by, "label"], "left")
        nxt = jump.select(*by, "node", F.least(F.col("label"), F.coalesce("l2", F.col("label")))
                          .alias("label")).checkpoint(eager=True)
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), [*by, "node"])
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            return labels
    raise RuntimeError("connected components did not converge")


def connected_components(nodes: DataFrame, edges: DataFrame, by: list[str],
                         max_rounds: int = 200) -> DataFrame:
    """Smallest node id of each node's component: (by…, node, label).

    ``nodes`` has (by…, node, blk) and ``edges`` (by…, a, b, blk_a, blk_b).
    Edges inside a block (a bounded square of cells, so a bounded group
    whatever the data size) are contracted by union-find in one task per
    block; the remaining cross-block graph of block components is solved by
    distributed min-label propagation, which then needs few rounds.
    """
    checkpoint_dir(nodes.sparkSession)
    inner = edges.filter(F.col("blk_a") == F.col("blk_b")).select(*by, "blk_a", "a", "b")
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields
                        if f.name in by] + ["node long", "label long"])
    local = (inner.groupBy(*by, "blk_a").applyInPandas(_union_find(by), schema))
    local_of = (nodes.select(*by, "node").join(local, [*by, "node"], "left")
                .select(*by, "node", F.coalesce("label", "node").alias("local"))
                .checkpoint(eager=True))
    la = local_of.select(*by, F.col("node").alias("a"), F.col("local").alias("la"))
    lb = local_of.select(*by, F.col("node").alias("b"), F.col("local").alias("lb"))
    cross = (edges.filter(F.col("blk_a") != F.col("blk_b")).select(*by, "a", "b")
             .join(la, [*by, "a"]).join(lb, [*by, "b"])
             .select(*by, F.col("la").alias("a"), F.col("lb").alias("b"))
             .filter(F.col("a") != F.col("b")).distinct())
    reps = local_of.select(*by, F.col("local").alias("node")).distinct()
    glob = _propagate(reps, cross, by, max_rounds)
    return (local_of.join(glob.withColumnRenamed("node", "local"), [*by, "local"])
            .select(*by, "node", "label"))


class Labels(NamedTuple):
    """Clusters of all positions: one row per cell whose positions are all core, and
    one per position of the other cells."""
    eps: float
    cells: DataFrame
    positions: DataFrame


def _first_lines(cores: DataFrame, cells: DataFrame, by: list[str], key: tuple[str, ...]) -> DataFrame:
    """First core line of every component; ``cells`` has label and least leading key."""
    least = cells.groupBy(*by, "label").agg(F.min("k0").alias("k0"))
    held = cells.join(least, [*by, "label", "k0"]).select(*by, "gx", "gy", "k0", "label").checkpoint()
    return (meet(cores, held, [*by, "gx", "gy", "k0"]).groupBy(*by, "label")
            .agg(F.min(F.struct(*key)).alias("first_core")))


def _border_clusters(rest: DataFrame, cells: DataFrame, cores: DataFrame, eps: float, by: list[str]) -> DataFrame:
    """Smallest cluster with a core within eps of each position of ``rest``.

    Cells with an outermost core within eps settle most positions; single cores are
    looked at only in cells that could still give a smaller cluster.
    """
    eps2 = eps * eps
    x, y = F.col("x"), F.col("y")
    least, _ = _box_dist2(x, y, *[F.col(c) for c in SHAPE[:4]])
    near = (rest.select(*by, "x", "y", "gx", "gy", _offsets(2).alias("o"))
            .select(*by, "x", "y", (F.col("gx") + F.col("o.dx")).alias("gx"), (F.col("gy") + F.col("o.dy")).alias("gy"))
            .join(cells, [*by, "gx", "gy"]).filter(least <= eps2)
            .withColumn("sure", F.exists("tips", lambda t: (t["x"] - x) * (t["x"] - x) + (t["y"] - y) * (t["y"] - y) <= eps2))
            .select(*by, "x", "y", "gx", "gy", "cluster", "sure").checkpoint())
    sure = near.filter("sure").groupBy(*by, "x", "y").agg(F.min("cluster").alias("found"))
    open_ = (near.filter("not sure").join(sure, [*by, "x", "y"], "left").filter("found is null or cluster < found")
             .select(*by, "gx", "gy", "cluster", F.col("x").alias("px"), F.col("y").alias("py")).checkpoint())
    dx, dy = x - F.col("px"), y - F.col("py")
    more = (meet(cores.select(*by, "gx", "gy", "x", "y"), open_, [*by, "gx", "gy"]).filter(dx * dx + dy * dy <= eps2)
            .groupBy(*by, F.col("px").alias("x"), F.col("py").alias("y")).agg(F.min("cluster").alias("found")))
    return sure.unionByName(more).groupBy(*by, "x", "y").agg(F.min("found").alias("border_cluster"))


def dbscan(points: DataFrame, eps: float = 0.005, min_samples: int = 5,
           by: list[str] | None = None,
           key: tuple[str, ...] = ("file_id", "line_no")) -> Labels:
    """Clusters of all positions, for :func:`label_points`.

    ``points`` needs latitude, longitude, the ``key`` of whole numbers and the ``by``
    columns.  It is read several times, so it should be a stored or checkpointed table.
    """
    by = list(by or [])
    checkpoint_dir(points.sparkSession)
    # A missing key comes first, as it does in a sorted table.
    k0 = F.coalesce(F.col(key[0]).cast("long"), F.lit(-(1 << 63)))
    lines = _core_cells(points.select(*by, F.col("latitude").alias("x"), F.col("longitude").alias("y"),
                                      k0.alias("k0"), *key), eps)
    shapes = _shapes(lines, by).checkpoint()
    cell = [*by, "gx", "gy"]
    full = shapes.filter(F.col("inside") >= min_samples)
    sparse = _sparse_positions(lines, shapes.filter(F.col("inside") < min_samples).select(*cell).checkpoint(),
                               eps, min_samples, by)
    cells = full.unionByName(_shapes(sparse.filter("core"), by)).checkpoint()
    in_sparse = sparse.filter("core").select(*by, "x", "y")
    cores = (meet(lines, full.select(*cell).checkpoint(), cell)
             .unionByName(meet(lines, in_sparse.checkpoint(), [*by, "x", "y"])))
    node, block = _node(F.col("gx"), F.col("gy")), _block(F.col("gx"), F.col("gy"))
    edges = _core_edges(cells, cores, eps, by).checkpoint()
    comp = connected_components(cells.select(*by, node.alias("node"), block.alias("blk")), edges, by)
    cells = cells.withColumn("node", node).join(comp, [*by, "node"]).checkpoint()
    order = Window.partitionBy(*by).orderBy("first_core") if by else Window.orderBy("first_core")
    numbers = _first_lines(cores, cells, by, key).select(
        *by, "label", (F.row_number().over(order) - 1).cast("int").alias("cluster"))
    cells = cells.join(numbers, [*by, "label"]).select(*cell, "inside", *SHAPE, "cluster").checkpoint()
    border = _border_clusters(sparse.filter("not core"), cells, cores, eps, by)
    positions = (sparse.join(cells.select(*cell, F.col("cluster").alias("own")), cell, "left")
                 .join(border, [*by, "x", "y"], "left")
                 .select(*by, "x", "y", "core", F.coalesce(F.when(F.col("core"), F.col("own")), "border_cluster",
                                                           F.lit(NOISE)).cast("int").alias("cluster")))
    whole = cells.join(full.select(*cell), cell, "left_semi").select(*cell, "cluster")
    return Labels(eps, whole.checkpoint(), positions.checkpoint())


def label_points(points: DataFrame, labels: Labels, by: list[str] | None = None) -> DataFrame:
    """Attach the cluster of each line's position, and whether it is core."""
    by = list(by or [])
    x, y = F.col("latitude"), F.col("longitude")
    placed = _core_cells(points.withColumn("x", x).withColumn("y", y), labels.eps)
    whole = labels.cells.withColumnRenamed("cluster", "in_cell")
    single = labels.positions.select(*by, "x", "y", F.col("cluster").alias("single"), "core")
    met = meet(meet(placed, whole, [*by, "gx", "gy"], "left"), single, [*by, "x", "y"], "left")
    return (met.withColumn("cluster", F.coalesce("in_cell", "single")).filter("cluster is not null")
            .select(*points.columns, "cluster", (F.col("in_cell").isNotNull() | F.col("core")).alias("core")))


#: Positions of one cell that are counted in one piece.
CROWD = 1_000_000


def _counts_within(eps: float, by: list[str]):
    """Weight within eps of every position of a cell, from all positions around it.

    These are sorted into narrow strips.  In each strip those between two bounds are
    surely near, so a running total counts them, and only those at the rim of the
    circle are compared one by one.
    """
    slack = 1e-12

    def run(own: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        sx, sy, w = around["x"].to_numpy(), around["y"].to_numpy(), around["w"].to_numpy()
        strips = int(np.clip(np.sqrt(len(sx)) / 8, 4, 128))
        width, x0, y0 = eps / strips, sx.min(), sy.min()
        apart = sy.max() - y0 + 4 * eps
        key = np.floor((sx - x0) / width) * apart + (sy - y0)
        order = np.argsort(key)
        key, sx, sy, w = key[order], sx[order], sy[order], w[order]
        total = np.r_[0, np.cumsum(w)]
        # Sorted like the others, neighbouring positions look up neighbouring places.
        own = own.sort_values(["x", "y"])
        counts = []
        for k in range(0, len(own), 16384):
            x, y = own["x"].to_numpy()[k:k + 16384], own["y"].to_numpy()[k:k + 16384]
            strip = np.floor((x - x0) / width)
            n = np.zeros(len(x), dtype=np.int64)
            for step in range(-strips - 1, strips + 2):
                low = x0 + (strip + step) * width
                least = np.maximum(np.maximum(low - x, x - low - width) - slack, 0.0)
                most = np.maximum(np.abs(low - x), np.abs(low + width - x)) + slack
                outer = np.sqrt(np.maximum(eps * eps - least * least, 0.0)) + slack
                inner = np.sqrt(np.maximum(eps * eps - most * most, 0.0)) - slack
                at = (strip + step) * apart + (y - y0)
                a, d = np.searchsorted(key, at - outer), np.searchsorted(key, at + outer, "right")
                b, c = np.searchsorted(key, at - inner), np.searchsorted(key, at + inner, "right")
                b, c = np.where(inner > 0, b, d), np.where(inner > 0, c, d)
                n += total[c] - total[b]
                for start, end in ((a, b), (c, d)):
                    size = end - start
                    of = np.repeat(np.arange(len(x)), size)
                    q = np.arange(len(of)) + np.repeat(start - np.cumsum(size) + size, size)
                    near = (x[of] - sx[q]) ** 2 + (y[of] - sy[q]) ** 2 <= eps * eps
                    n += np.bincount(of[near], w[q[near]], len(x)).astype(np.int64)
            counts.append(n)
        return own[[*by, "x", "y"]].assign(n=np.concatenate(counts))

    def cell(own: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
        own = own.rename(columns={"px": "x", "py": "y"})
        # Chance can leave a piece of a crowded cell without positions.
        return run(own, around) if len(own) else own[[*by, "x", "y"]].assign(n=0)

    return cell


def neighbor_counts(points: DataFrame, eps: float = 0.005, min_samples: int = 5,
                    by: list[str] | None = None, crowd: int = CROWD) -> DataFrame:
    """Each line with ``neighbors`` (lines within eps, itself included) and
    ``is_core``.

    Positions are copied to the cells of side 2 eps that they may have neighbours in,
    four on average, so what is shuffled grows with the positions and not with their
    neighbours.  A crowded cell is counted in pieces.
    """
    by = list(by or [])
    checkpoint_dir(points.sparkSession)
    pos = positions(points, by).select(*by, "x", "y", "w").checkpoint()
    side, reach = 2.0 * eps, eps * (1 + 1e-9)
    # Under names of its own, as both sides of the grouping come from one table.
    own = pos.select(*by, F.col("x").alias("px"), F.col("y").alias("py"), _cell(F.col("x"), side).alias("gx"), _cell(F.col("y"), side).alias("gy"))
    pieces = own.groupBy(*by, "gx", "gy").agg(F.ceil(F.count(F.lit(1)) / crowd).alias("pieces"))

    def cells(c: str) -> Column:
        return F.explode(F.sequence(_cell(F.col(c) - reach, side), _cell(F.col(c) + reach, side)))

    around = (pos.select("*", cells("x").alias("gx")).select("*", cells("y").alias("gy"))
              .join(pieces, [*by, "gx", "gy"])
              .select(*by, "x", "y", "w", "gx", "gy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")))
    own = own.join(pieces, [*by, "gx", "gy"]).withColumn("piece", F.pmod(F.xxhash64("px", "py"), "pieces")).drop("pieces")
    keys = [*by, "gx", "gy", "piece"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in pos.schema.fields if f.name in by]
                       + ["x double, y double, n long"])
    counted = own.groupBy(*keys).cogroup(around.groupBy(*keys)).applyInPandas(_counts_within(eps, by), schema)
    lab = counted.select(*by, F.col("x").alias("latitude"), F.col("y").alias("longitude"), F.col("n").alias("neighbors"))
    return (points.join(lab, [*by, "latitude", "longitude"])
            .withColumn("is_core", F.col("neighbors") >= min_samples))
