"""City report files: yearly crash counts per city, and their checks.

Each report file holds one row per city with counts by severity, usually a
total row at a fixed location summing the city rows, and sometimes blank
trailing lines.  The year is known only from the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blackspot.functions.text import strip
from blackspot.params import DEFAULT, Params
from blackspot.sources.files import report_files

COUNTS = ["fatal", "non_fatal_injury", "damage", "grand_total"]
# Severity labels of expanded report points, in the order of the counts.
REPORT_SEVERITIES = ("FATAL", "NON FATAL INJURY", "DAMAGE")


def is_total_row(params: Params = DEFAULT) -> Column:
    """The per-file total row sits within the tolerance of a fixed location."""
    return ((F.abs(F.col("latitude") - F.lit(params.total_row_lat)) < params.total_row_tol)
            & (F.abs(F.col("longitude") - F.lit(params.total_row_lon)) < params.total_row_tol))


def report_lines(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Report rows joined to their file, with the year from the file name."""
    rf = report_files(files).select("file_id", F.col("name_year").alias("year"))
    return reports.join(rf, "file_id")


def _classified(reports: DataFrame, files: DataFrame, params: Params) -> DataFrame:
    lines = report_lines(reports, files)
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    non_blank = F.greatest(*[F.col(c).isNotNull() for c in ["latitude", "longitude", *COUNTS]])
    return lines.select(
        "*",
        non_blank.alias("non_blank"),
        (has_coords & is_total_row(params)).alias("is_total"),
        (has_coords & ~is_total_row(params)).alias("is_city"),
        *[F.coalesce(F.col(c), F.lit(0)).alias("z_" + c) for c in COUNTS],
    )


def load_reports(reports: DataFrame, files: DataFrame,
                 params: Params = DEFAULT) -> DataFrame:
    """Clean report rows: year from the name; no blank, total or empty rows."""
    lines = report_lines(reports, files)
    keep = (F.col("year").isNotNull()
            & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & F.col("grand_total").isNotNull()
            & ~is_total_row(params)
            & (F.col("grand_total") > 0))
    return lines.filter(keep).select(
        "file_id", "line_no", "year", "latitude", "longitude",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in COUNTS])


def report_totals(clean_reports: DataFrame) -> DataFrame:
    """Yearly sums of the clean report rows by severity class."""
    s = {c: F.sum(c).cast("long") for c in COUNTS}
    return (clean_reports.groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in s.items()])
            .withColumn("split_diff", F.col("grand_total")
                        - (F.col("fatal") + F.col("non_fatal_injury") + F.col("damage"))))


def report_consistency(reports: DataFrame, files: DataFrame,
                       params: Params = DEFAULT) -> DataFrame:
    """Per report file: split mismatches of city rows, and whether the total
    row(s) equal the sums over the city rows."""
    c = _classified(reports, files, params)
    split_sum = F.col("z_fatal") + F.col("z_non_fatal_injury") + F.col("z_damage")
    per_file = (c.filter("non_blank").groupBy("file_id").agg(
        F.count_if("is_city").alias("city_rows"),
        F.count_if(F.col("is_city") & (split_sum != F.col("z_grand_total"))).alias("split_mismatches"),
        F.bool_or("is_total").alias("has_total"),
        *[F.sum(F.when(F.col("is_city"), F.col("z_" + k)).otherwise(0)).cast("long").alias("s_" + k)
          for k in COUNTS],
        F.collect_list(F.when(F.col("is_total"), F.struct(*[F.col("z_" + k) for k in COUNTS])))
         .alias("totals"),
    ))
    def match_one(t):
        return ((t["z_fatal"] == F.col("s_fatal"))
                & (t["z_non_fatal_injury"] == F.col("s_non_fatal_injury"))
                & (t["z_damage"] == F.col("s_damage"))
                & (t["z_grand_total"] == F.col("s_grand_total")))

    return per_file.select(
        "file_id", "city_rows", "split_mismatches", "has_total",
        F.when(F.col("has_total"), F.forall("totals", match_one)).alias("total_matches"),
        F.col("s_grand_total").alias("city_sum"))


def report_rollup(reports: DataFrame, files: DataFrame,
                  params: Params = DEFAULT) -> DataFrame:
    """Per-file sums rebuilt from city rows beside the stated total, with a
    subtotal per year (file_id NULL) and a grand total (both NULL)."""
    c = _classified(reports, files, params).filter(F.col("year").isNotNull())
    per_file = c.groupBy("year", "file_id").agg(
        *[F.sum(F.when(F.col("is_city"), F.col("z_" + k)).otherwise(0)).cast("long").alias(k)
          for k in COUNTS],
        F.min(F.when(F.col("is_total"), F.struct("line_no", F.col("grand_total").cast("long").alias("g"))))
         .alias("first_total"),
    ).withColumn("stated_grand_total", F.col("first_total.g")).drop("first_total")
    rolled = per_file.rollup("year", "file_id").agg(
        *[F.sum(k).cast("long").alias(k) for k in COUNTS],
        F.sum("stated_grand_total").cast("long").alias("stated_grand_total"),
        F.grouping_id().alias("_gid"))
    # Rows of the finest level are the files themselves.
    return rolled.select(
        "year", "file_id", *COUNTS, "stated_grand_total",
        F.when(F.col("stated_grand_total").isNotNull(),
               F.col("stated_grand_total") == F.col("grand_total")).alias("matches"))


def city_report_totals(clean_reports: DataFrame, cities: DataFrame,
                       tol: float = 0.00005) -> DataFrame:
    """Report sums per city and year; a row belongs to the city whose centre
    lies within ``tol`` on both axes (cities is a fixed 24-row list, so the
    range join runs against a broadcast of a bounded table)."""
    cc = cities.select("city_id", "city_name", "center_lat", "center_lon")
    cond = ((F.abs(F.col("latitude") - F.col("center_lat")) < tol)
            & (F.abs(F.col("longitude") - F.col("center_lon")) < tol))
    j = clean_reports.join(F.broadcast(cc), cond, "left")
    return (j.groupBy("city_id", "city_name", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[F.sum(k).cast("long").alias(k) for k in COUNTS]))


def city_key(c: Column) -> Column:
    """City text compared ignoring case and outer white space."""
    return F.lower(strip(c))


def _uniform(*cols: Column, salt: int) -> Column:
    """A repeatable uniform in (0, 1) from a hash of the given columns."""
    h = F.xxhash64(*cols, F.lit(salt))
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + 0.5) / float(1 << 53)


def expand_reports(clean_reports: DataFrame, params: Params = DEFAULT,
                   chunk: int = 4096) -> DataFrame:
    """One point per counted crash, for point analysis of report data.

    Point i of a row has severity FATAL for i < fatal, NON FATAL INJURY for
    i < fatal + non_fatal_injury, else DAMAGE, and lies at the row's place
    plus an independent normal offset per axis (sd ``jitter_sd``).  The
    offset comes from a hash of (place, i) by Box–Muller, so point i of a
    place sits at the same spot in every year and file, and the result does
    not depend on partitioning.

    Large counts are exploded in two steps – chunks first, spread across
    tasks, then the points of each chunk – so no task expands a whole city.
    """
    r = clean_reports.select("file_id", "line_no", "year", "latitude", "longitude",
                             "fatal", "non_fatal_injury", "grand_total")
    n_chunks = F.floor((F.col("grand_total") - 1) / chunk).cast("int")
    chunks = (r.filter(F.col("grand_total") > 0)
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), n_chunks)))
              .repartition("file_id", "line_no", "chunk"))
    lo = F.col("chunk") * chunk
    hi = F.least(lo + chunk, F.col("grand_total")) - 1
    pts = chunks.withColumn("i", F.explode(F.sequence(lo, hi)))
    lat0, lon0, i = F.col("latitude"), F.col("longitude"), F.col("i")
    u1 = _uniform(lat0, lon0, i, salt=1)
    u2 = _uniform(lat0, lon0, i, salt=2)
    radius = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.lit(params.jitter_sd)
    angle = F.lit(6.283185307179586) * u2
    severity = (F.when(i < F.col("fatal"), F.lit(REPORT_SEVERITIES[0]))
                .when(i < F.col("fatal") + F.col("non_fatal_injury"), F.lit(REPORT_SEVERITIES[1]))
                .otherwise(F.lit(REPORT_SEVERITIES[2])))
    crash_id = F.format_string("REPORT-%d-%.4f-%.4f-%d", F.col("year"), lat0, lon0, i)
    return pts.select(
        "file_id", "line_no", i.cast("int").alias("i"), crash_id.alias("crash_id"),
        "year", severity.alias("severity"),
        (lat0 + radius * F.cos(angle)).alias("latitude"),
        (lon0 + radius * F.sin(angle)).alias("longitude"))
