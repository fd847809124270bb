"""Result tables compared with their DuckDB statement over the raw tables,
on the small scale and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from blackspot.plans import catalog, sql_checks

TABLES = ["crash_files", "crash_rows", "city_reports", "cities", "query_sites"]

RESULTS = {
    "clean_points": catalog.clean_points,
    "bbox_filter": catalog.bbox_filter,
    "counts_by_year": catalog.counts_by_year,
    "monthly_counts": catalog.monthly_counts,
    "severity_breakdown": catalog.severity_breakdown,
    "map_center": catalog.map_center,
    "extent_summary": catalog.extent_summary,
    "available_years": catalog.available_years,
    "files_by_year": catalog.files_by_year,
    "normalize_headers": catalog.normalize_headers,
    "load_reports": catalog.load_reports,
    "report_totals": catalog.report_totals,
    "city_report_totals": catalog.city_report_totals,
}


def _duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v).date()) if not hasattr(v, "hour") or pd.Timestamp(v).time().isoformat() == "00:00:00" else str(pd.Timestamp(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(RESULTS))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, name, folder):
    data_dir = small_dir if folder == "small" else odd_dir
    got = RESULTS[name](spark, data_dir).toPandas()
    want = _duck(data_dir, sql_checks.ALL[name])
    assert list(want.columns) == list(got.columns)
    assert len(got) == len(want)
    assert _rows(got, list(got.columns)) == _rows(want, list(got.columns))
