"""Write clean points as yearly CSV files that load back without any change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blackspot.sources import points as points_mod

#: Common header of all files.
HEADER = ["latitude", "longitude", "crash_id", "year", "date", "severity", "vehicle_type", "city"]
#: Lines of one file at most; a reader can't split a file whose texts hold line breaks.
LINES_PER_FILE = 1_000_000

# Quotes within a text are doubled, and outer blanks of a field stay.
_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _name_by_year(spark: SparkSession, folder: str) -> None:
    """Move every file of the folder's year folders up, under a name with its year.

    The first four digits of a name are read as its year, so the part number of
    undated files never has four in a row.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    for group in [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]:
        year = group.getName().removeprefix("of=")
        label = f"{int(year):04d}" if year.lstrip("-").isdigit() else "undated"
        for k, file in enumerate(fs.listStatus(group)):
            if not fs.rename(file.getPath(), path(root, f"crashes_{label}_part_{k:_}.csv")):
                raise OSError(f"can't rename {file.getPath()}")
        fs.delete(group, False)
    fs.create(path(root, "_SUCCESS")).close()


def write_yearly_csv(points: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write clean points to ``folder``, one or more files for each year.

    All files lie side by side and have the same header.  A null is an empty field.
    Whatever the folder held before is replaced.  The marker ``_SUCCESS`` comes
    last, when every file has its name.
    """
    # A coordinate's exponent is lower case, as the parser drops a capital E.
    number = {c: F.lower(F.col(c).cast("string")) for c in ("latitude", "longitude")}
    fields = [number.get(c, F.col("event_date").cast("string") if c == "date" else F.col(c)).alias(c) for c in HEADER]
    # Rebalancing splits a year with many lines and joins small parts of one year.
    (points.select(*fields, F.col("year").alias("of")).hint("rebalance", F.col("of"))
     .write.mode("overwrite").partitionBy("of").options(**_FORMAT, maxRecordsPerFile=lines_per_file)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(folder))
    _name_by_year(points.sparkSession, folder)


def read_yearly_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The clean points of a folder of :func:`write_yearly_csv`, parsed like any
    point file; they have neither file nor line number."""
    lines = (spark.read.schema(", ".join(f"{c} string" for c in HEADER)).options(**_FORMAT, multiLine=True).csv(folder)
             .withColumnRenamed("date", "crash_date"))
    none = {"file_id": "long", "line_no": "int", "loaded_at": "timestamp"}
    parsed = points_mod.parsed_lines_of(lines.select(
        "*", *[F.lit(None).cast(kind).alias(c) for c, kind in none.items()],
        F.lit(True).alias("has_date"), F.lit(True).alias("required_ok")))
    return points_mod.clean_from_parsed(parsed).drop(*none)


def lines_by_year(points: DataFrame) -> DataFrame:
    """Lines, distinct crash ids, first and last date of every year, null included."""
    return points.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("crash_id").alias("crash_ids"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))
