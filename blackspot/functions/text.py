"""Column expressions that clean raw text fields.

All of them are native Spark expressions (regular expressions, casts and
higher-order functions), so they run inside whole-stage code generation or
the JVM interpreter; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a coordinate before it is read as a number: the
# degree sign, white space and the upper-case hemisphere letters.  The
# hemisphere is not applied as a sign ('33.9°S' reads 33.9), and an upper
# case 'E' exponent disappears with the letters ('1E2' reads 12).
COORD_STRIP = "° \t\n\x0b\f\rNSEW"

# A Python float literal: optional sign; digits with single underscores
# between them; optional point and fraction (or a leading point); optional
# lower-case exponent; or inf / infinity in any case.  'nan' is not accepted.
_DIGITS = "[0-9]+(?:_[0-9]+)*"
FLOAT_LITERAL = (
    "^[+-]?(?:(?:" + _DIGITS + ")(?:\\.(?:" + _DIGITS + ")?)?|\\.(?:" + _DIGITS + "))"
    "(?:e[+-]?(?:" + _DIGITS + "))?$"
)
# A plain decimal with nothing but deleted characters around it.
_AROUND = "[" + COORD_STRIP + "]*+"
PLAIN_DECIMAL = "^" + _AROUND + "([0-9]++\\.[0-9]++)" + _AROUND + "\\z"
INF_LITERAL = "^[+-]?(?i:inf|infinity)$"

# Outer white space as Python's str.strip() sees it, for ASCII and Unicode.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def strip(c: Column) -> Column:
    """Remove outer white space (any kind, not only blanks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Trimmed text; empty text becomes NULL."""
    s = strip(c)
    return F.when(F.length(s) > 0, s)


def parse_coordinate(c: Column) -> Column:
    """Coordinate text -> DOUBLE, or NULL when it is not a number.

    '14.6°N' -> 14.6, ' 121.0 E' -> 121.0, '1E2' -> 12, '1e2' -> 100,
    '1_4.6' -> 14.6, 'inf' -> +infinity; '14,6', '12.5d', 'nan', '' -> NULL.
    """
    s = F.translate(c, COORD_STRIP, "")
    number = F.translate(s, "_", "").try_cast("double")
    inf = F.when(F.startswith(s, F.lit("-")), F.lit(float("-inf"))).otherwise(
        F.lit(float("inf")))
    # Nearly all texts are plain decimals, many of them with a unit, which need no further look.
    return (F.when(c.rlike("^[0-9]++\\.[0-9]++$"), c.try_cast("double"))
            .when(c.rlike(PLAIN_DECIMAL), F.regexp_extract(c, PLAIN_DECIMAL, 1).try_cast("double"))
            .when(s.rlike(FLOAT_LITERAL), number)
            .when(s.rlike(INF_LITERAL), inf))


def parse_year(c: Column) -> Column:
    """Year text -> INT when it is a whole number ('2019', ' 2019', '2019.0')."""
    s = strip(c)
    return F.when(
        s.rlike("^[+-]?[0-9]+(?:\\.0*)?$"),
        F.regexp_extract(s, "^([+-]?[0-9]+)", 1).try_cast("int"),
    )


def parse_date(c: Column) -> Column:
    """Date text in M/d/yyyy or yyyy-MM-dd -> DATE; impossible dates -> NULL."""
    s = strip(c)
    # A failed parse is slow, so each text is tried in one format only.
    return F.when(F.contains(s, F.lit("/")), F.try_to_date(s, "M/d/yyyy")).otherwise(F.try_to_date(s, "yyyy-MM-dd"))


def title_case(c: Column) -> Column:
    """Python ``str.title()``: the first letter of every run of letters upper
    case, the others lower case ('hit-and-run' -> 'Hit-And-Run').

    Text of letters and blanks only (nearly all of it) takes the fast
    built-in ``initcap``; other text goes through a per-character transform
    where a letter is upper-cased unless the previous character is a cased
    letter.
    """
    chars = F.split(c, "")
    slow = F.array_join(
        F.transform(
            chars,
            lambda x, i: F.when(
                (i > 0) & (F.lower(F.element_at(chars, i)) != F.upper(F.element_at(chars, i))),
                F.lower(x),
            ).otherwise(F.upper(x)),
        ),
        "",
    )
    return F.when(c.rlike("^[\\p{L} ]*$"), F.initcap(F.lower(c))).otherwise(slow)


def normalize_severity(c: Column) -> Column:
    """Trim, title case; empty -> NULL."""
    # A single word of plain letters, as most labels are, has nothing to trim.
    return F.when(c.rlike("^[A-Za-z]++\\z"), F.initcap(c)).otherwise(title_case(clean_text(c)))


def normalize_name(c: Column) -> Column:
    """Header field -> column name: strip, lower case, blanks -> '_'."""
    return F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_"))


def year_from_file_name(c: Column) -> Column:
    """First run of four digits in a file name, as INT; NULL without one."""
    y = F.regexp_extract(c, "([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))
