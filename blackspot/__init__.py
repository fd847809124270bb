"""Spatial hotspot analytics for road-crash data on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
native Spark SQL expressions.  Python (NumPy) runs only inside tasks, for
the dense per-partition kernels where it beats row expressions by orders of
magnitude; Spark still partitions and shuffles all the work.

Subpackages:

* ``functions`` – column expressions (coordinate parser, title case, colours,
  severity weights, date parsing).
* ``sources``   – the raw tables: point files, city report files, headers,
  file-name years, query sites.
* ``operators`` – analytics: zone grids, kernel density, DBSCAN, hotspots,
  sampling, quality metrics, map features, summaries.
* ``plans``     – named result tables over a data folder and the batch jobs
  that write them.
* ``streaming`` – incremental ingestion with Structured Streaming.
"""

from blackspot.params import Params, DEFAULT

__all__ = ["Params", "DEFAULT"]
