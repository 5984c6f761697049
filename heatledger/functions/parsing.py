"""Column expressions that read the text columns of the landed climate tables.

The monthly temperature series arrive as header CSV text, so every measure and
date is a string.  These helpers turn that text into typed values with plain
Spark SQL expressions (no Python UDFs), so they stay inside whole-stage code
generation and can be pushed next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction, optional
# exponent.  Text such as NA, NaN, Infinity or comma decimals does not match.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date written as YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A coordinate as the landed tables write it: an unsigned numeral and a
# hemisphere letter, e.g. 57.05N or 120.33W.
COORDINATE = r"^([0-9]+(\.[0-9]+)?)([A-Za-z]?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(c: Column | str, trim: bool = True) -> Column:
    """True where the text (trimmed of spaces unless ``trim`` is off) is a decimal numeral."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.coalesce(text.rlike(DECIMAL_NUMERAL), F.lit(False))


def numeral(c: Column | str, trim: bool = True) -> Column:
    """The text as a double when it is a decimal numeral, else null."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(DECIMAL_NUMERAL), text.cast("double"))


def iso_date(c: Column | str) -> Column:
    """The text read as a ``YYYY-MM-DD`` date; null when missing or not a real date."""
    text = _col(c)
    # The pattern pins the exact shape; the plain cast then validates the calendar
    # (no 2013-02-30) with Spark's fast date parser instead of a format parser.
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def decade_of(date: Column) -> Column:
    """First year of the decade as a long, e.g. 1990 for 1999."""
    return F.floor(F.year(date) / 10) * 10


def century_index(date: Column) -> Column:
    """floor(year / 100) as a long, so 1999 is 19 and 2000 is 20."""
    return F.floor(F.year(date) / 100)


def month_index(date: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_index(idx: Column) -> Column:
    """The first day of the month numbered by :func:`month_index`, as a date."""
    return F.make_date(F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))


def signed_coordinate(c: Column | str, positive: str, negative: str) -> Column:
    """A coordinate with an uppercase hemisphere suffix as a signed double.

    ``positive`` and ``negative`` are the suffix letters, e.g. ``N`` and ``S``.
    Text with no suffix, a lowercase suffix or another letter gives null.
    """
    text = _col(c)
    value = F.regexp_extract(text, COORDINATE, 1)
    suffix = F.regexp_extract(text, COORDINATE, 3)
    magnitude = F.when(text.rlike(COORDINATE), value.cast("double"))
    return (
        F.when(suffix == F.lit(positive), magnitude)
        .when(suffix == F.lit(negative), -magnitude)
    )


def hemisphere_letter(c: Column | str, letters: str) -> Column:
    """The suffix letter of a well-formed coordinate if it is one of ``letters``."""
    text = _col(c)
    suffix = F.regexp_extract(text, COORDINATE, 3)
    ok = text.rlike(COORDINATE) & suffix.isin(*list(letters))
    return F.when(ok, suffix)


def drop_last_char(c: Column | str) -> Column:
    """The text without its final character."""
    text = _col(c)
    return F.substring(text, F.lit(1), F.length(text) - 1)
