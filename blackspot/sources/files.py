"""File manifest: header names, years in file names, year-range selection.

The year of a file is the first run of four digits in its name; it decides
which files a year-ranged analysis reads, so the selection happens on the
small manifest before any line is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.functions.text import normalize_name, year_from_file_name

POINTS = "points"
REPORTS = "reports"
REQUIRED_POINT_COLUMNS = ("latitude", "longitude")


def header_names(header: str = "header_line"):
    """Normalised column names of a raw header line, in order."""
    return F.transform(F.split(F.col(header), ","), normalize_name)


def catalog(files: DataFrame) -> DataFrame:
    """Manifest with name year, normalised header names and header flags."""
    names = header_names()
    return files.select(
        "file_id", "folder", "file_name", "header_line", "delivered_at",
        year_from_file_name(F.col("file_name")).alias("name_year"),
        names.alias("columns"),
        F.array_contains(names, "date").alias("has_date"),
        (F.array_contains(names, "latitude") & F.array_contains(names, "longitude"))
        .alias("required_ok"),
    )


def point_files(files: DataFrame) -> DataFrame:
    return catalog(files).filter(F.col("folder") == POINTS)


def report_files(files: DataFrame) -> DataFrame:
    return catalog(files).filter(F.col("folder") == REPORTS)


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per file and header field: position, raw text, normalised name,
    and whether the file names both required coordinate columns."""
    names = header_names()
    required = (F.array_contains(names, "latitude")
                & F.array_contains(names, "longitude"))
    return (files
            .select("file_id", required.alias("required_ok"),
                    F.posexplode(F.split("header_line", ",")).alias("position", "raw_name"))
            .select("file_id", F.col("position").cast("int").alias("position"),
                    "raw_name", normalize_name(F.col("raw_name")).alias("name"),
                    "required_ok"))


def available_years(files: DataFrame) -> DataFrame:
    """Distinct years found in point file names, ascending."""
    return (point_files(files)
            .filter(F.col("name_year").isNotNull())
            .select(F.col("name_year").alias("year"))
            .distinct()
            .orderBy("year"))


def resolve_year_range(files: DataFrame, start: int | None = None,
                       end: int | None = None) -> DataFrame:
    """The year range actually used, as one row (start_year, end_year).

    A missing bound takes the smallest or largest available year; a bound
    outside the available years is replaced by that end; a reversed range
    is swapped.  Lazy: the available range is a one-row aggregate.
    """
    avail = (point_files(files).filter(F.col("name_year").isNotNull())
             .agg(F.min("name_year").alias("lo"), F.max("name_year").alias("hi")))
    lo, hi = F.col("lo"), F.col("hi")
    s = F.lit(start).cast("int") if start is not None else lo
    e = F.lit(end).cast("int") if end is not None else hi
    s = F.when((s < lo) | (s > hi), lo).otherwise(s)
    e = F.when((e < lo) | (e > hi), hi).otherwise(e)
    return avail.select(F.least(s, e).alias("start_year"),
                        F.greatest(s, e).alias("end_year"))


def files_by_year(files: DataFrame, start: int | None = None,
                  end: int | None = None, resolve: bool = True) -> DataFrame:
    """Point files whose name year lies in the (resolved) inclusive range.

    Files without a year in their name are left out, whatever years their
    lines hold.  The one-row range is joined by broadcast (size one).
    """
    pf = point_files(files)
    if resolve:
        rng = resolve_year_range(files, start, end)
        sel = pf.join(F.broadcast(rng),
                      F.col("name_year").between(F.col("start_year"), F.col("end_year")))
    else:
        cond = F.col("name_year").isNotNull()
        if start is not None:
            cond = cond & (F.col("name_year") >= start)
        if end is not None:
            cond = cond & (F.col("name_year") <= end)
        sel = pf.filter(cond)
    return sel.select("file_id", "file_name", F.col("name_year").alias("year"),
                      "has_date", "required_ok")
