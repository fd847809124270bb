"""Point lines: parse, clean, quarantine, box, and upsert of corrections.

A point file line arrives as text.  The clean load keeps one row per
(file_id, line_no) – reloaded copies are equal in every column – parses the
coordinates, year and date, normalises the text fields and drops lines
without two numeric coordinates.  Dropped lines go to the quarantine table
with the reason, so bad input can be traced back to its file and line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackspot.functions.text import (clean_text, normalize_severity, parse_coordinate,
                                      parse_date, parse_year)
from blackspot.params import DEFAULT, Params
from blackspot.sources.files import point_files

CLEAN_COLUMNS = ["file_id", "line_no", "crash_id", "latitude", "longitude", "year",
                 "event_date", "severity", "vehicle_type", "city", "loaded_at"]
BOX_COLUMNS = ["file_id", "line_no", "latitude", "longitude", "year", "severity"]
LINE_KEY = ["file_id", "line_no"]


def _flagged_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of point files, copies included, with the header flags of their file.

    The manifest side is small per file and is joined first, so only lines
    of point files reach the de-duplicating shuffle; AQE turns the join into
    a broadcast when the manifest is small and splits a skewed file when not.
    """
    return rows.join(point_files(files).select("file_id", "has_date", "required_ok"), "file_id")


def point_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct lines of point files, with the header flags of their file."""
    return _flagged_lines(rows, files).dropDuplicates(LINE_KEY)


def parsed_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Every distinct point line with parsed fields and its raw coordinates.

    Fields are parsed before copies drop out: a filter on a parsed field then
    reads the value, where it would otherwise parse the text once more for each
    comparison.
    """
    return parsed_lines_of(_flagged_lines(rows, files)).dropDuplicates(LINE_KEY)


def parsed_lines_of(lines: DataFrame) -> DataFrame:
    """Parse lines that carry their file's header flags."""
    year = parse_year(F.col("year"))
    derived = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    return lines.select(
        "file_id", "line_no",
        clean_text(F.col("crash_id")).alias("crash_id"),
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"),
        year.alias("year"),
        F.when(F.col("has_date"), parse_date(F.col("crash_date")))
         .otherwise(derived).alias("event_date"),
        F.when(F.col("has_date"), F.lit("text")).otherwise(F.lit("derived"))
         .alias("date_source"),
        normalize_severity(F.col("severity")).alias("severity"),
        clean_text(F.col("vehicle_type")).alias("vehicle_type"),
        clean_text(F.col("city")).alias("city"),
        "loaded_at",
        "required_ok",
        F.col("latitude").alias("raw_latitude"),
        F.col("longitude").alias("raw_longitude"),
    )


def clean_from_parsed(parsed: DataFrame) -> DataFrame:
    return (parsed
            .filter(F.col("required_ok") & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull())
            .select(*CLEAN_COLUMNS))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """Dropped lines; ``header`` marks those of a file without coordinate columns."""
    reason = (F.when(~F.col("required_ok"), F.lit("header"))
              .when(F.col("latitude").isNull(), F.lit("latitude"))
              .when(F.col("longitude").isNull(), F.lit("longitude")))
    return (parsed.filter(reason.isNotNull())
            .select("file_id", "line_no", reason.alias("reason"),
                    "raw_latitude", "raw_longitude"))


def clean_points(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The clean point table: one row per kept line."""
    return clean_from_parsed(parsed_lines(rows, files))


def point_quarantine(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Point lines the clean load drops, with the reason."""
    return quarantine_from_parsed(parsed_lines(rows, files))


def event_dates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Event date, month and the date's source ('text' or 'derived')."""
    p = clean_from_parsed_with_source(parsed_lines(rows, files))
    return p.select(
        "file_id", "line_no", "event_date",
        F.trunc("event_date", "month").alias("month"),
        F.when(F.col("event_date").isNotNull(), F.col("date_source")).alias("source"))


def clean_from_parsed_with_source(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("required_ok") & F.col("latitude").isNotNull()
                         & F.col("longitude").isNotNull())


def in_box(params: Params = DEFAULT):
    """Inclusive study-box predicate; infinite coordinates fail it."""
    return (F.col("latitude").between(F.lit(params.lat_min), F.lit(params.lat_max))
            & F.col("longitude").between(F.lit(params.lon_min), F.lit(params.lon_max)))


def box_points(clean: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Clean points inside the study box: the input of all spatial analysis."""
    return clean.filter(in_box(params))


def filter_years(df: DataFrame, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """Rows with start <= year <= end for the bounds given (NULL year fails)."""
    if start is not None:
        df = df.filter(F.col("year") >= start)
    if end is not None:
        df = df.filter(F.col("year") <= end)
    return df


def parse_audit(rows: DataFrame) -> DataFrame:
    """The coordinate parse of every distinct line, all folders, nulls kept."""
    return (rows.select("file_id", "line_no", "latitude", "longitude")
            .dropDuplicates(LINE_KEY)
            .select("file_id", "line_no",
                    parse_coordinate(F.col("latitude")).alias("lat"),
                    parse_coordinate(F.col("longitude")).alias("lon")))


def severity_forms(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines per normalised severity label and the raw spellings behind it."""
    lines = point_lines(rows, files).select(
        "severity", normalize_severity(F.col("severity")).alias("label"))
    return (lines.groupBy("label")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("severity").alias("raw_forms"))
            .select(F.col("label").alias("severity"), "lines", "raw_forms"))


def merge_corrections(points: DataFrame) -> DataFrame:
    """One current row per crash id: the latest loaded_at wins, ties to the
    larger file_id, then the larger line_no.  Rows without crash id stay.

    The winner is a ``max`` over a struct ordered by (loaded_at, file_id,
    line_no), a hash aggregate with map-side partial aggregation – no window
    over crash ids, and the NULL crash ids never meet in one group.  The
    result doesn't depend on input order or batching, so merging a batch
    into the current table (union, then merge) is an idempotent upsert.
    """
    cols = [c for c in CLEAN_COLUMNS if c not in ("loaded_at", "file_id", "line_no")]
    keyed = points.filter(F.col("crash_id").isNotNull())
    best = (keyed.groupBy("crash_id")
            .agg(F.max(F.struct("loaded_at", "file_id", "line_no",
                                *[F.col(c).alias("_" + c) for c in cols])).alias("w"))
            .select(*[F.col("w." + c).alias(c) for c in ("loaded_at", "file_id", "line_no")],
                    *[F.col("w._" + c).alias(c) for c in cols]))
    return (best.select(*CLEAN_COLUMNS)
            .unionByName(points.filter(F.col("crash_id").isNull()).select(*CLEAN_COLUMNS)))


def upsert_corrections(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current table after merging a new batch of clean rows into it."""
    both = current.select(*CLEAN_COLUMNS).unionByName(batch.select(*CLEAN_COLUMNS))
    # A line can arrive in both; keep one copy before the crash-id merge.
    return merge_corrections(both.dropDuplicates(LINE_KEY))
