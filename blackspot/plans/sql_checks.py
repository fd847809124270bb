"""DuckDB SQL that states independently what some result tables hold.

Each constant is named for the table it computes and is written against the
raw tables registered as views under their own names (crash_files,
crash_rows, city_reports, cities, query_sites).  Tests run the SQL in DuckDB
and compare it with the Spark result; ``ALL`` maps result names to their SQL.
Only tables whose content is fully determined by the raw rows are stated
here; the density and clustering results are checked against brute-force
versions instead.
"""

from __future__ import annotations

# Outer white space as Python's str.strip() sees it.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DIGITS = "[0-9](_?[0-9])*"
# A Python float literal after the degree sign, blanks and N/S/E/W are gone.
_FLOAT = rf"[+-]?(({_DIGITS})(\.({_DIGITS})?)?|\.({_DIGITS}))(e[+-]?({_DIGITS}))?"
_INF = "[+-]?(?i:inf|infinity)"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(col: str) -> str:
    return f"nullif({_strip(col)}, '')"


def _coord(col: str) -> str:
    s = f"regexp_replace({col}, '[°\\sNSEW]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '{_FLOAT}') "
            f"THEN try_cast(replace({s}, '_', '') AS DOUBLE) "
            f"WHEN regexp_full_match({s}, '{_INF}') "
            f"THEN CASE WHEN starts_with({s}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END")


def _title(col: str) -> str:
    """Python str.title(): a cased letter is upper case unless the character
    before it is a cased letter."""
    chars = f"string_split({col}, '')"
    return (f"array_to_string(list_transform({chars}, lambda x, i: CASE WHEN i > 1 AND "
            f"lower({chars}[i - 1]) <> upper({chars}[i - 1]) THEN lower(x) ELSE upper(x) END), '')")


_YEAR_TEXT = _strip("r.year")

# Distinct lines of point files, parsed; the clean point table keeps the
# lines whose file names both coordinates and whose coordinates parse.
CLEAN_POINTS_CTE = f"""
files AS (
  SELECT file_id, folder, file_name,
         list_transform(string_split(header_line, ','),
                        lambda x: replace(lower({_strip('x')}), ' ', '_')) AS names
  FROM crash_files
),
point_files AS (
  SELECT file_id, list_contains(names, 'date') AS has_date,
         list_contains(names, 'latitude') AND list_contains(names, 'longitude') AS required_ok
  FROM files WHERE folder = 'points'
),
lines AS (
  SELECT DISTINCT ON (r.file_id, r.line_no) r.*, f.has_date, f.required_ok
  FROM crash_rows r JOIN point_files f USING (file_id)
),
parsed AS (
  SELECT r.file_id, r.line_no,
         {_text('r.crash_id')} AS crash_id,
         {_coord('r.latitude')} AS latitude,
         {_coord('r.longitude')} AS longitude,
         CASE WHEN regexp_full_match({_YEAR_TEXT}, '[+-]?[0-9]+(\\.0*)?')
              THEN try_cast(regexp_extract({_YEAR_TEXT}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
         r.crash_date, r.has_date, r.required_ok,
         {_title(_text('r.severity'))} AS severity,
         {_text('r.vehicle_type')} AS vehicle_type,
         {_text('r.city')} AS city,
         r.loaded_at
  FROM lines r
),
clean AS (
  SELECT file_id, line_no, crash_id, latitude, longitude, year,
         CASE WHEN has_date THEN coalesce(
                   try_strptime({_strip('crash_date')}, '%m/%d/%Y')::DATE,
                   try_strptime({_strip('crash_date')}, '%Y-%m-%d')::DATE)
              WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS event_date,
         severity, vehicle_type, city, loaded_at
  FROM parsed
  WHERE required_ok AND latitude IS NOT NULL AND longitude IS NOT NULL
),
box AS (
  SELECT * FROM clean
  WHERE latitude BETWEEN 14.4 AND 14.8 AND longitude BETWEEN 120.9 AND 121.2
)
"""

CLEAN_POINTS = f"WITH {CLEAN_POINTS_CTE} SELECT * FROM clean"

BOX_POINTS = (f"WITH {CLEAN_POINTS_CTE} "
              "SELECT file_id, line_no, latitude, longitude, year, severity FROM box")

COUNTS_BY_YEAR = (f"WITH {CLEAN_POINTS_CTE} SELECT year, count(*) AS crashes FROM box "
                  "WHERE year IS NOT NULL GROUP BY year ORDER BY year")

MONTHLY_COUNTS = (f"WITH {CLEAN_POINTS_CTE} SELECT date_trunc('month', event_date)::DATE AS month, "
                  "count(*) AS crashes FROM box WHERE event_date IS NOT NULL GROUP BY 1 ORDER BY 1")

SEVERITY_BREAKDOWN = (f"WITH {CLEAN_POINTS_CTE} SELECT severity, count(*) AS crashes, "
                      "100.0 * count(*) / (SELECT count(*) FROM box) AS pct FROM box "
                      "WHERE severity IS NOT NULL GROUP BY severity")

MAP_CENTER = (f"WITH {CLEAN_POINTS_CTE} SELECT avg(latitude) AS center_lat, "
              "avg(longitude) AS center_lon FROM box")

EXTENT_SUMMARY = (f"WITH {CLEAN_POINTS_CTE} SELECT count(*) AS points, min(latitude) AS lat_min, "
                  "max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max, "
                  "min(year) AS year_min, max(year) AS year_max, min(event_date) AS date_min, "
                  "max(event_date) AS date_max FROM box")

_NAME_YEAR = "try_cast(nullif(regexp_extract(file_name, '([0-9]{4})', 1), '') AS INTEGER)"

AVAILABLE_YEARS = (f"SELECT DISTINCT {_NAME_YEAR} AS year FROM crash_files "
                   f"WHERE folder = 'points' AND {_NAME_YEAR} IS NOT NULL ORDER BY year")

FILES_BY_YEAR_2020_2023 = (f"SELECT file_id, file_name, {_NAME_YEAR} AS year FROM crash_files "
                           f"WHERE folder = 'points' AND {_NAME_YEAR} BETWEEN 2020 AND 2023")

NORMALIZE_HEADERS = f"""
SELECT file_id, (pos - 1)::INTEGER AS position, raw_name,
       replace(lower({_strip('raw_name')}), ' ', '_') AS name,
       bool_or(replace(lower({_strip('raw_name')}), ' ', '_') = 'latitude') OVER w
       AND bool_or(replace(lower({_strip('raw_name')}), ' ', '_') = 'longitude') OVER w AS required_ok
FROM (SELECT file_id, unnest(string_split(header_line, ',')) AS raw_name,
             generate_subscripts(string_split(header_line, ','), 1) AS pos
      FROM crash_files)
WINDOW w AS (PARTITION BY file_id)
"""

CLEAN_REPORTS_CTE = f"""
clean_reports AS (
  SELECT r.file_id, r.line_no, {_NAME_YEAR} AS year, r.latitude, r.longitude,
         coalesce(r.fatal, 0) AS fatal, coalesce(r.non_fatal_injury, 0) AS non_fatal_injury,
         coalesce(r.damage, 0) AS damage, r.grand_total
  FROM city_reports r JOIN crash_files f USING (file_id)
  WHERE f.folder = 'reports' AND {_NAME_YEAR} IS NOT NULL
    AND r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND r.grand_total IS NOT NULL
    AND NOT (abs(r.latitude - 14.6042) < 0.01 AND abs(r.longitude - 121.0182) < 0.01)
    AND r.grand_total > 0
)
"""

LOAD_REPORTS = f"WITH {CLEAN_REPORTS_CTE} SELECT * FROM clean_reports"

REPORT_TOTALS = (f"WITH {CLEAN_REPORTS_CTE} SELECT year, count(*) AS rows, sum(fatal) AS fatal, "
                 "sum(non_fatal_injury) AS non_fatal_injury, sum(damage) AS damage, "
                 "sum(grand_total) AS grand_total, "
                 "sum(grand_total) - sum(fatal) - sum(non_fatal_injury) - sum(damage) AS split_diff "
                 "FROM clean_reports GROUP BY year ORDER BY year")

CITY_REPORT_TOTALS = (f"WITH {CLEAN_REPORTS_CTE} SELECT c.city_id, c.city_name, r.year, "
                      "count(*) AS rows, sum(r.fatal) AS fatal, "
                      "sum(r.non_fatal_injury) AS non_fatal_injury, sum(r.damage) AS damage, "
                      "sum(r.grand_total) AS grand_total FROM clean_reports r "
                      "LEFT JOIN cities c ON abs(c.center_lat - r.latitude) < 0.00005 "
                      "AND abs(c.center_lon - r.longitude) < 0.00005 "
                      "GROUP BY c.city_id, c.city_name, r.year")

ALL: dict[str, str] = {
    "clean_points": CLEAN_POINTS,
    "bbox_filter": BOX_POINTS,
    "counts_by_year": COUNTS_BY_YEAR,
    "monthly_counts": MONTHLY_COUNTS,
    "severity_breakdown": SEVERITY_BREAKDOWN,
    "map_center": MAP_CENTER,
    "extent_summary": EXTENT_SUMMARY,
    "available_years": AVAILABLE_YEARS,
    "files_by_year": FILES_BY_YEAR_2020_2023,
    "normalize_headers": NORMALIZE_HEADERS,
    "load_reports": LOAD_REPORTS,
    "report_totals": REPORT_TOTALS,
    "city_report_totals": CITY_REPORT_TOTALS,
}
