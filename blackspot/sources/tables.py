"""Access to the raw tables of a data folder.

A data folder holds one Parquet table per name:

* ``crash_files``  – one row per delivered CSV file (folder, name, raw header).
* ``crash_rows``   – one row per line of a point file, all fields as text.
* ``city_reports`` – one row per line of a city report file.
* ``query_sites``  – places where density is asked for.
* ``cities``       – the fixed city list (24 rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("crash_files", "crash_rows", "city_reports", "query_sites", "cities")


def table_path(data_dir: str, name: str) -> str:
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy readers for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
