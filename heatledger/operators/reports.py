"""The ten climate reports over the cleaned monthly series.

Each report is a pure ``DataFrame -> DataFrame`` function over a cleaned
table (typed ``AverageTemperature``, ``dt`` as ``YYYY-MM-DD`` text).  Column
names, periods and ``k`` are parameters whose defaults give the published
reports.  Every report is one scan, hash-aggregated with map-side partial
aggregation; where the classic formulation needs a join or a union of two
scans, the report uses conditional aggregates or a window over the already
aggregated rows instead.

All but ``temperature_rank`` also work on :func:`yearly_sums` of cleaned
tables, which can be kept per batch of new rows and added up: ``rows`` then
names the column that counts the readings behind each sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions import century_index, decade_of, drop_last_char, iso_date, signed_coordinate
from heatledger.operators.ranking import rank_within


def _year_range_prefilter(lo: int, hi: int):
    """A plain string range on ``dt`` implied by ``lo <= year(dt) <= hi`` for valid dates.

    It carries no meaning of its own; it lets the Parquet reader skip row
    groups by their min/max statistics, which ``year(to_date(dt))`` cannot.
    """
    return (F.col("dt") >= F.lit(f"{lo:04d}")) & (F.col("dt") < F.lit(f"{hi + 1:04d}"))


def yearly_sums(df: DataFrame, keys: Sequence[str], value: str = "AverageTemperature", rows: str = "rows") -> DataFrame:
    """Sum of ``value`` and number of rows per ``keys`` and year, with 1 January as ``dt`` (null for rows without a valid date)."""
    year = F.when(iso_date(F.col("dt")).isNotNull(), F.concat(F.substring("dt", 1, 4), F.lit("-01-01")))
    return df.groupBy(*keys, year.alias("dt")).agg(F.sum(value).alias(value), F.count(F.lit(1)).alias(rows))


def _mean(value: Column, rows: str | None, where: Column | None = None) -> Column:
    """Mean reading, over the rows that meet ``where`` if given; ``value`` holds sums of readings if ``rows`` counts them."""
    pick = (lambda c: c) if where is None else (lambda c: F.when(where, c))
    return F.avg(pick(value)) if rows is None else F.sum(pick(value)) / F.sum(pick(F.col(rows)))


def period_mean(
    df: DataFrame, keys: Sequence[str], grain: str, value: str = "AverageTemperature", out: str = "AverageTemperature", rows: str | None = None
) -> DataFrame:
    """Unweighted mean of ``value`` per period and ``keys``.

    ``grain`` is ``"Year"`` (int year), ``"Decade"`` (long, floor(year/10)*10)
    or ``"Century"`` (long, floor(year/100)).  A null or invalid ``dt`` gives a
    null period, which forms its own group.
    """
    date = iso_date(F.col("dt"))
    period = {
        "Year": F.year(date),
        "Decade": decade_of(date),
        "Century": century_index(date),
    }[grain]
    return df.groupBy(period.alias(grain), *[F.col(k) for k in keys]).agg(_mean(F.col(value), rows).alias(out))


def country_decade_mean(country: DataFrame, rows: str | None = None) -> DataFrame:
    """Mean per decade and country, ordered by country then decade (nulls first)."""
    out = period_mean(country, ["Country"], "Decade", rows=rows)
    return out.orderBy(F.col("Country").asc_nulls_first(), F.col("Decade").asc_nulls_first())


def country_year_mean(country: DataFrame, rows: str | None = None) -> DataFrame:
    """Mean per year and country, ordered by country then year (nulls first)."""
    out = period_mean(country, ["Country"], "Year", rows=rows)
    return out.orderBy(F.col("Country").asc_nulls_first(), F.col("Year").asc_nulls_first())


def city_decade_mean(city: DataFrame, keys: Sequence[str] = ("City",), rows: str | None = None) -> DataFrame:
    """Mean per decade and city name; namesakes in different countries merge unless ``keys`` adds Country."""
    out = period_mean(city, list(keys), "Decade", rows=rows)
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys], F.col("Decade").asc_nulls_first())


def top_warming_countries(
    country: DataFrame,
    early: tuple[int, int] = (1913, 1963),
    late: tuple[int, int] = (1963, 2013),
    k: int = 10,
    rows: str | None = None,
) -> DataFrame:
    """Countries whose mean rose most from the ``early`` to the ``late`` period (both inclusive).

    One scan with two conditional means replaces the join of two per-period
    aggregates; countries missing from either period, and null countries, drop
    out as an inner join would drop them.
    """
    lo, hi = min(early[0], late[0]), max(early[1], late[1])
    year = F.year(iso_date(F.col("dt")))
    t = F.col("AverageTemperature")
    means = (
        country.where(F.col("Country").isNotNull() & _year_range_prefilter(lo, hi))
        .withColumn("_y", year)
        .groupBy("Country")
        .agg(
            _mean(t, rows, F.col("_y").between(*early)).alias("AverageTempInFirst50"),
            _mean(t, rows, F.col("_y").between(*late)).alias("AverageTempInSecond50"),
        )
        .where(F.col("AverageTempInFirst50").isNotNull() & F.col("AverageTempInSecond50").isNotNull())
        .withColumn("TemperatureDifference", F.col("AverageTempInSecond50") - F.col("AverageTempInFirst50"))
    )
    return means.orderBy(F.col("TemperatureDifference").desc(), F.col("Country").asc()).limit(k)


def top_city_deviations(city: DataFrame, k: int = 10, rows: str | None = None) -> DataFrame:
    """Cities furthest above their country's mean of city rows, signed.

    Sums and counts per (City, Country) are combined over a window per
    country, so the country baseline is the mean of rows, never a mean of
    city means, and no second scan or join is needed.
    """
    per_city = (
        city.where(F.col("Country").isNotNull())
        .groupBy("Country", "City")
        .agg(F.sum("AverageTemperature").alias("_s"), (F.sum(rows) if rows else F.count(F.lit(1))).alias("_n"))
    )
    w = Window.partitionBy("Country")
    out = per_city.select(
        "Country",
        "City",
        (F.col("_s") / F.col("_n")).alias("AverageTempByCity"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("AverageTempByCountry"),
    ).withColumn("TempDifference", F.col("AverageTempByCity") - F.col("AverageTempByCountry"))
    return out.orderBy(F.col("TempDifference").desc(), F.col("Country").asc(), F.col("City").asc()).limit(k)


def warmest_century(global_: DataFrame, k: int = 1, rows: str | None = None) -> DataFrame:
    """The century (floor(year/100)) with the highest mean land-and-ocean temperature."""
    means = period_mean(global_, [], "Century", value="LandAndOceanAverageTemperature", out="LandAndOceanAverageTemperature", rows=rows)
    return means.orderBy(F.col("LandAndOceanAverageTemperature").desc(), F.col("Century").asc_nulls_first()).limit(k)


def hottest_sites_by_hemisphere(city: DataFrame, k: int = 10, signed: bool = False, rows: str | None = None) -> DataFrame:
    """The ``k`` hottest northern and ``k`` hottest southern sites by mean temperature.

    Sites are grouped first and ranked per hemisphere with a row-number filter
    (planned as a group limit, so each task keeps only its local top ``k``).
    Coordinates lose their suffix letter; with ``signed`` they become doubles,
    negative for south and west.
    """
    site = ["City", "Country", "Latitude", "Longitude"]
    hemi = F.when(F.col("Latitude").endswith("N"), F.lit(0)).when(F.col("Latitude").endswith("S"), F.lit(1))
    means = (
        city.withColumn("_h", hemi)
        .where(F.col("_h").isNotNull())
        .groupBy("_h", *site)
        .agg(_mean(F.col("AverageTemperature"), rows).alias("AverageTemperature"))
    )
    w = Window.partitionBy("_h").orderBy(F.col("AverageTemperature").desc(), *[F.col(c).asc_nulls_first() for c in site])
    top = means.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    if signed:
        lat = signed_coordinate(F.col("Latitude"), "N", "S")
        lon = signed_coordinate(F.col("Longitude"), "E", "W")
    else:
        lat, lon = drop_last_char(F.col("Latitude")), drop_last_char(F.col("Longitude"))
    return top.orderBy("_h", "_r").select(
        "City", "Country", lat.alias("Latitude"), lon.alias("Longitude"), "AverageTemperature"
    )


def hottest_years(city: DataFrame, k: int = 10, rows: str | None = None) -> DataFrame:
    """The ``k`` years with the highest mean over all city rows; ties go to the earlier year."""
    means = period_mean(city, [], "Year", out="AverageTempByYear", rows=rows)
    return means.orderBy(F.col("AverageTempByYear").desc(), F.col("Year").asc_nulls_first()).limit(k)


def country_measurement_counts(country: DataFrame, after_year: int = 1850, rows: str | None = None) -> DataFrame:
    """Rows per country in years strictly after ``after_year``.

    The count is of the Country column, so a null country forms a row with 0.
    """
    year = F.year(iso_date(F.col("dt")))
    readings = F.sum(F.when(F.col("Country").isNotNull(), F.col(rows)).otherwise(0)) if rows else F.count("Country")
    return (
        country.where((F.col("dt") >= F.lit(f"{after_year + 1:04d}")) & (year > after_year))
        .groupBy("Country")
        .agg(readings.alias("Measurements"))
    )


def temperature_rank(city: DataFrame, keys: Sequence[str] = ("City",), value: str = "AverageTemperature") -> DataFrame:
    """Every reading numbered 1..n within its city name, ascending by ``value``.

    The order follows the column's type: numeric for the cleaned double, byte
    order for text.  See :mod:`heatledger.operators.ranking` for why this
    stays balanced when one city holds a large share of the rows.
    """
    return rank_within(city, list(keys), F.col(value), value, "TemperatureRank")
