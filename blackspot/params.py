"""Constants that define the semantics of the analyses.

All of them can be overridden per call; ``DEFAULT`` holds the values the
project's analyses use.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Params:
    # Study box (inclusive on both ends), degrees.
    lat_min: float = 14.4
    lat_max: float = 14.8
    lon_min: float = 120.9
    lon_max: float = 121.2

    # DBSCAN: neighbourhood radius in degrees (Euclidean on lat/lon) and the
    # number of points, the point itself included, that makes a core point.
    eps: float = 0.005
    min_samples: int = 5

    # Kernel density: Gaussian bandwidth in degrees and grid points per axis.
    bandwidth: float = 0.008
    grid_n: int = 100
    grid_padding: float = 0.1

    # Zone grid side in degrees.
    zone_size: float = 0.01

    # Severity weights used in the hotspot score; other labels weigh 1.
    severity_weights: dict = field(
        default_factory=lambda: {"Minor": 1, "Major": 3, "Fatal": 5}
    )
    default_weight: int = 1

    # City report files: the per-file total row sits at this location.
    total_row_lat: float = 14.6042
    total_row_lon: float = 121.0182
    total_row_tol: float = 0.01

    # Report expansion: standard deviation of the per-point offset, degrees.
    jitter_sd: float = 0.003

    def with_(self, **kw) -> "Params":
        return replace(self, **kw)


DEFAULT = Params()

# Kilometres per degree, used for zone areas.
KM_PER_DEGREE = 111.0
