"""Column expressions that clean raw text: hand-made edge cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from blackspot.functions import text
from blackspot.functions.text import (normalize_severity, parse_coordinate,
                                      parse_date, parse_year, year_from_file_name)


def _eval(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_parse_coordinate(spark):
    cases = {
        "14.6": 14.6, "14.6°N": 14.6, " 121.05 E": 121.05, "14.6° N ": 14.6,
        "121.0°E": 121.0, "  14.55": 14.55, "14.5°S": 14.5, "1_4.6": 14.6,
        "1E2": 12.0, "1e2": 100.0, "0": 0.0, "14.60000000000000001": 14.6,
        "14,6": None, "12.5d": None, "n/a": None, "nan": None, "?": None,
        "-": None, "TBD": None, "": None, "   ": None, None: None,
    }
    got = _eval(spark, parse_coordinate, list(cases))
    for (text, want), value in zip(cases.items(), got):
        assert value == want, (text, value, want)
    inf = _eval(spark, parse_coordinate, ["inf", "-Infinity"])
    assert inf[0] == math.inf and inf[1] == -math.inf


def test_number_with_a_unit_is_read_without_the_general_parser(spark, monkeypatch):
    monkeypatch.setattr(text, "FLOAT_LITERAL", "^never$")
    cases = {"14.6°N": 14.6, "\t121.05 E\n": 121.05, "° 14.5": 14.5, "1_4.6": None, "14.6 5": None, "14.6N\u2028": None}
    assert _eval(spark, parse_coordinate, list(cases)) == list(cases.values())


def test_parse_year(spark):
    got = _eval(spark, parse_year, ["2019", " 2019", "2019.0", "20x9", None, "2019.5"])
    assert got[:5] == [2019, 2019, 2019, None, None]
    assert got[5] is None


def test_parse_date(spark):
    got = _eval(spark, parse_date, ["3/7/2019", "2019-03-07", "2019-02-30",
                                    "13/45/2020", "yesterday", None])
    assert str(got[0]) == "2019-03-07" and str(got[1]) == "2019-03-07"
    assert got[2:] == [None, None, None, None]


def test_normalize_severity(spark):
    got = _eval(spark, normalize_severity, ["minor", " MAJOR ", "Fatal", "hit-and-run",
                                            "property damage only", None])
    assert got[0] == "Minor" and got[1] == "Major" and got[2] == "Fatal"
    assert got[3] is not None and got[3].lower() == "hit-and-run"
    assert got[4] == "Property Damage Only"


def test_single_word_severity_is_not_trimmed(spark, monkeypatch):
    monkeypatch.setattr(text, "clean_text", lambda c: F.lit("trimmed"))
    got = _eval(spark, normalize_severity, ["mINOR", "Major\n", " fatal", None])
    assert got == ["Minor", "Trimmed", "Trimmed", "Trimmed"]


def test_year_from_file_name(spark):
    got = _eval(spark, year_from_file_name, ["crashes_2019.csv", "incidents-2016-part3.csv",
                                             "backfill_batch12.csv", "export_2021_for_2019.csv"])
    assert got == [2019, 2016, None, 2021]
