"""Lookup expressions: severity weights, map colours and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blackspot.params import DEFAULT, Params

# Zone fill colour by crash count: upper bound of each class and its colour.
# The last colour is for counts above 30.
ZONE_COLOR_CLASSES = [
    (0, "#90EE90"),
    (2, "#98FB98"),
    (5, "#ADFF2F"),
    (10, "#FFFF00"),
    (20, "#FFA500"),
    (30, "#FF6347"),
]
ZONE_COLOR_TOP = "#DC143C"

# Marker colour by severity for the tile map, and the default.
MARKER_COLORS = {"Fatal": "red", "Major": "orange"}
MARKER_DEFAULT = "yellow"

# Marker colour by severity for the vector map, and the default.
VECTOR_COLORS = {"Fatal": "#DC143C", "Major": "#FF6347", "Minor": "#FFA500"}
VECTOR_DEFAULT = "#FFD700"

# Silhouette interpretation: lower cut (exclusive), text and badge.
SILHOUETTE_CLASSES = [
    (0.5, "Excellent clustering", "Excellent"),
    (0.25, "Good clustering", "Good"),
    (0.0, "Fair clustering", "Fair"),
]
SILHOUETTE_POOR = ("Poor clustering (may need parameter adjustment)", "Poor")


def _lookup(c: Column, table: dict, default) -> Column:
    out = F.lit(default)
    for k, v in reversed(list(table.items())):
        out = F.when(c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def severity_weight(c: Column, params: Params = DEFAULT) -> Column:
    """Hotspot weight of a normalised severity label; others and NULL -> default."""
    return _lookup(c, params.severity_weights, params.default_weight).cast("int")


def zone_color(count: Column) -> Column:
    out = F.lit(ZONE_COLOR_TOP)
    for bound, color in reversed(ZONE_COLOR_CLASSES):
        out = F.when(count <= F.lit(bound), F.lit(color)).otherwise(out)
    return out


def marker_color(severity: Column) -> Column:
    return _lookup(severity, MARKER_COLORS, MARKER_DEFAULT)


def vector_color(severity: Column) -> Column:
    return _lookup(severity, VECTOR_COLORS, VECTOR_DEFAULT)


def silhouette_interpretation(v: Column) -> Column:
    out = F.lit(SILHOUETTE_POOR[0])
    for cut, text, _ in reversed(SILHOUETTE_CLASSES):
        out = F.when(v > F.lit(cut), F.lit(text)).otherwise(out)
    return out


def silhouette_badge(v: Column) -> Column:
    out = F.lit(SILHOUETTE_POOR[1])
    for cut, _, badge in reversed(SILHOUETTE_CLASSES):
        out = F.when(v > F.lit(cut), F.lit(badge)).otherwise(out)
    return out
