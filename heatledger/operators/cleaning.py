"""Cleaning the raw monthly series into the typed, cleaned zone.

Cleaning is one narrow stage (a projection and a filter, no shuffle): drop the
uncertainty columns, turn the required measures into doubles and keep only
rows where every required measure is a readable number.  Unlisted columns pass
through exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions import iso_date, numeral

__all__ = ["clean", "clean_city", "clean_country", "clean_global", "numeral", "readable"]

COUNTRY_DROP = ("AverageTemperatureUncertainty",)
CITY_DROP = ("AverageTemperatureUncertainty",)
GLOBAL_DROP = (
    "LandAverageTemperatureUncertainty",
    "LandMaxTemperatureUncertainty",
    "LandMinTemperatureUncertainty",
    "LandAndOceanAverageTemperatureUncertainty",
)
GLOBAL_MEASURES = (
    "LandAverageTemperature",
    "LandMaxTemperature",
    "LandMinTemperature",
    "LandAndOceanAverageTemperature",
)


def clean(df: DataFrame, drop: Sequence[str], require: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """Drop ``drop``, parse ``require`` and ``numeric`` as doubles, keep rows where all of ``require`` parse.

    A measure parses when its text, trimmed of spaces, is a decimal numeral;
    NA, NaN, empty text and comma decimals become null.  Rows are never
    deduplicated: repeats and restatements all stay.
    """
    typed = set(require) | set(numeric)
    cols = [
        numeral(F.col(c)).alias(c) if c in typed else F.col(c)
        for c in df.columns
        if c not in set(drop)
    ]
    out = df.select(cols)
    for c in require:
        out = out.where(F.col(c).isNotNull())
    return out


def clean_country(raw: DataFrame) -> DataFrame:
    """Country series: drop the uncertainty, keep rows with a readable temperature."""
    return clean(raw, COUNTRY_DROP, ("AverageTemperature",))


def clean_city(raw: DataFrame) -> DataFrame:
    """City series: drop the uncertainty, keep rows with a readable temperature."""
    return clean(raw, CITY_DROP, ("AverageTemperature",))


def clean_global(raw: DataFrame) -> DataFrame:
    """Global series: drop four uncertainties, keep rows with both land and land-and-ocean means."""
    return clean(
        raw,
        GLOBAL_DROP,
        ("LandAverageTemperature", "LandAndOceanAverageTemperature"),
        numeric=GLOBAL_MEASURES,
    )


def readable(df: DataFrame, value: str = "AverageTemperature", require_date: bool = False) -> DataFrame:
    """Rows whose ``value`` is a readable number, parsed, with the date as ``date``.

    Adds a ``date`` column (dt read as ``YYYY-MM-DD``, null when invalid) and,
    when ``require_date`` is set, keeps only rows that have one.
    """
    out = df.withColumn(value, numeral(F.col(value))).where(F.col(value).isNotNull())
    out = out.withColumn("date", iso_date(F.col("dt")))
    if require_date:
        out = out.where(F.col("date").isNotNull())
    return out
