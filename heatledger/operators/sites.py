"""Per-site analyses of the city series.

A site is (City, Country, Latitude, Longitude) compared exactly; grouping
treats nulls as equal, and joins on a site use null-safe equality.  Whenever a
window runs per site it runs over rows already reduced to one per site and
year, with a column per calendar month (see :func:`month_columns`), so its
partition size is bounded by the calendar however many raw rows a site has, and
a site's long names are grouped and shuffled once a year, not once a month.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions import (
    decade_of,
    hemisphere_letter,
    month_from_index,
    signed_coordinate,
)
from heatledger.operators.climate import readable_rows, trend, yearly_means

T = "AverageTemperature"
SITE = ["City", "Country", "Latitude", "Longitude"]
MONTHS = range(1, 13)


def _readable(city: DataFrame) -> DataFrame:
    return readable_rows(city, require_country=False)


def month_columns(name: str, aggregate: Callable[[Column], Column], value: str = T) -> list[Column]:
    """``aggregate`` of ``value`` in each calendar month of ``date``, as the columns ``<name>1`` to ``<name>12``."""
    return [aggregate(F.when(F.month("date") == k, F.col(value))).alias(f"{name}{k}") for k in MONTHS]


def total(columns: Iterable[Column]) -> Column:
    """Sum of the columns that aren't null, 0 if all are."""
    return reduce(add, [F.coalesce(c, F.lit(0)) for c in columns])


def city_year_mean(city: DataFrame) -> DataFrame:
    """Mean per site and year, with the number of distinct dates (months, in a monthly series) behind it.

    The dates are kept as bits, two months to a number, so rows are grouped and shuffled once, by site and year.
    """
    month = F.month("date") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(month, F.lit(2)) * 31 + F.dayofmonth("date") - 1)
    dates = [F.bit_or(F.when(F.floor(month / 2) == k, bit)) for k in range(6)]
    return _readable(city).groupBy(*SITE, F.year("date").alias("Year")).agg(
        F.avg(T).alias(T), total(F.bit_count(d) for d in dates).cast("long").alias("months")
    )


def site_anomaly_by_year(city: DataFrame, base: tuple[int, int] = (1951, 1980)) -> DataFrame:
    """Each site's yearly mean departure from its own monthly normals over ``base``.

    Rows are first summed per site and year, each month in its own column; the normals are a window over those sums, so
    the table is read once and no raw row is joined.  Months without readings in ``base`` have no normal and don't count.
    """
    yearly = _readable(city).groupBy(*SITE, F.year("date").alias("Year")).agg(*month_columns("s", F.sum), *month_columns("n", F.count))
    site, in_base = Window.partitionBy(*SITE), F.col("Year").between(*base)
    normals = {f"normal{k}": F.sum(F.when(in_base, F.col(f"s{k}"))).over(site) / F.nullif(F.sum(F.when(in_base, F.col(f"n{k}"))).over(site), F.lit(0)) for k in MONTHS}
    departures = total(F.col(f"s{k}") - F.col(f"n{k}") * F.col(f"normal{k}") for k in MONTHS)
    readings = total(F.when(F.col(f"normal{k}").isNotNull(), F.col(f"n{k}")) for k in MONTHS)
    counted = yearly.withColumns(normals).select(*SITE, "Year", departures.alias("departures"), readings.alias("readings"))
    return counted.where("readings > 0").select(*SITE, "Year", (F.col("departures") / F.col("readings")).alias("mean_anomaly"), "readings")


def site_warming_trend(city: DataFrame, years: tuple[int, int] = (1900, 2013), min_years: int = 10) -> DataFrame:
    """Warming rate per site in degrees per century over its yearly means."""
    yearly = yearly_means(city, SITE, years)
    return trend(yearly, SITE, min_years).select(*SITE, "years", "slope_per_century")


def record_high_months_per_site(city: DataFrame) -> DataFrame:
    """Months in which a site beat all its earlier months (its first month included).

    Only years that beat all earlier years can hold such a month, so single months are compared in those alone.
    """
    yearly = _readable(city).groupBy(*SITE, F.year("date").alias("year"), F.dayofmonth("date").alias("day")).agg(*month_columns("hi", F.max))
    earlier = Window.partitionBy(*SITE).orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    top = F.greatest(*[F.col(f"hi{k}") for k in MONTHS])
    years = yearly.withColumn("top", top).withColumn("before", F.max("top").over(earlier)).where("before IS NULL OR top > before")
    months = F.array(*[F.struct(F.make_date("year", F.lit(k), "day").alias("date"), F.col(f"hi{k}").alias("hi")) for k in MONTHS])
    same_year = Window.partitionBy(*SITE, "year").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    single = years.select(*SITE, "year", "before", F.inline(months)).where("hi IS NOT NULL")
    prior = F.greatest("before", F.max("hi").over(same_year))
    return (
        single.withColumn("_prior", prior)
        .where(F.col("_prior").isNull() | (F.col("hi") > F.col("_prior")))
        .select(*SITE, F.col("date").cast("string").alias("dt"), F.col("hi").alias(T))
    )


def site_extremes(city: DataFrame) -> DataFrame:
    """Each site's lowest and highest reading and the earliest month of each.

    Rows are first reduced to the extremes of each site and year, as plain numbers that need no sorting.
    """
    yearly = _readable(city).groupBy(*SITE, F.year("date").alias("year"), F.dayofmonth("date").alias("day")).agg(
        *month_columns("lo", F.min), *month_columns("hi", F.max)
    )

    def first_month(name: str, value: str) -> Column:
        return F.make_date("year", F.coalesce(*[F.when(F.col(f"{name}{k}") == F.col(value), k) for k in MONTHS]), "day")

    rows = yearly.withColumns({"lo": F.least(*[F.col(f"lo{k}") for k in MONTHS]), "hi": F.greatest(*[F.col(f"hi{k}") for k in MONTHS])})
    rows = rows.select(*SITE, "lo", "hi", first_month("lo", "lo").alias("lo_date"), first_month("hi", "hi").alias("hi_date"))
    lowest, highest = F.min(F.struct("lo", "lo_date")), F.min(F.struct((-F.col("hi")).alias("hi"), "hi_date"))
    return rows.groupBy(*SITE).agg(lowest.alias("l"), highest.alias("h"), F.max("hi").alias("max_temp")).select(
        *SITE, F.col("l.lo").alias("min_temp"), F.date_format("l.lo_date", "yyyy-MM-dd").alias("min_dt"),
        "max_temp", F.date_format("h.hi_date", "yyyy-MM-dd").alias("max_dt"),
    )


def hemisphere_year_mean(city: DataFrame) -> DataFrame:
    """Yearly mean city temperature for the northern and southern hemisphere."""
    rows = _readable(city).withColumn("hemisphere", hemisphere_letter(F.col("Latitude"), "NS"))
    return (
        rows.where(F.col("hemisphere").isNotNull())
        .groupBy(F.year("date").alias("Year"), "hemisphere")
        .agg(F.avg(T).alias(T), F.count(F.lit(1)).alias("readings"))
    )


def latitude_band_decade_mean(city: DataFrame, width: int = 10) -> DataFrame:
    """Mean per ``width``-degree latitude band (south negative) and decade."""
    lat = signed_coordinate(F.col("Latitude"), "N", "S")
    rows = _readable(city).withColumn("_lat", lat).where(F.col("_lat").isNotNull())
    band = (F.floor(F.col("_lat") / width) * width).cast("int")
    return rows.groupBy(band.alias("band"), decade_of(F.col("date")).alias("Decade")).agg(
        F.avg(T).alias(T), F.count(F.lit(1)).alias("readings")
    )


def city_vs_country_monthly_gap(city: DataFrame, country: DataFrame) -> DataFrame:
    """Mean gap between each site and its country's series in the same months.

    The country side is reduced to one value per (Country, dt) before the join,
    so the join key spreads a large country over all of its months.
    """
    cval = readable_rows(country).groupBy("Country", "dt").agg(F.avg(T).alias("_cv"))
    rows = readable_rows(city)
    joined = rows.join(cval, ["Country", "dt"], "inner")
    return joined.groupBy(*SITE).agg(
        F.avg(F.col(T) - F.col("_cv")).alias("mean_gap"), F.count(F.lit(1)).alias("matched")
    )


def seasonal_amplitude_per_site(city: DataFrame) -> DataFrame:
    """Warmest minus coldest calendar-month mean, for sites with all twelve months."""
    monthly = _readable(city).groupBy(*SITE, F.month("date").alias("m")).agg(F.avg(T).alias("mean"))
    return (
        monthly.groupBy(*SITE)
        .agg(F.count(F.lit(1)).alias("_months"), (F.max("mean") - F.min("mean")).alias("amplitude"))
        .where(F.col("_months") == 12)
        .select(*SITE, "amplitude")
    )


def longest_gap_per_site(city: DataFrame) -> DataFrame:
    """Longest run of uncovered months between each site's first and last covered month."""
    yearly = _readable(city).groupBy(*SITE, F.year("date").alias("year")).agg(*month_columns("n", F.count))
    covered = [F.when(F.col(f"n{k}") > 0, F.col("year") * 12 + (k - 1)) for k in MONTHS]
    w = Window.partitionBy(*SITE).orderBy("year")
    years = yearly.select(*SITE, "year", F.array_compact(F.array(*covered)).alias("covered"))
    years = years.withColumn("_before", F.lag(F.element_at("covered", -1)).over(w))
    # Each covered month with the one before it, which may lie in an earlier year.
    before = F.concat(F.array("_before"), F.col("covered"))
    gaps = F.transform("covered", lambda m, i: F.struct(F.coalesce(m - before[i] - 1, F.lit(-1)).alias("gap"), (-before[i]).alias("prev")))
    per_site = years.select(*SITE, F.array_max(gaps).alias("longest")).groupBy(*SITE).agg(F.max("longest").alias("b"))
    gap = F.greatest(F.col("b.gap"), F.lit(0)).cast("long")
    start = F.when(gap > 0, F.date_format(month_from_index(1 - F.col("b.prev")), "yyyy-MM-dd"))
    return per_site.select(*SITE, gap.alias("gap_months"), start.alias("gap_start"))


def fill_missing_months(city: DataFrame) -> DataFrame:
    """Linear interpolation of every missing month strictly inside each site's record."""
    yearly = _readable(city).groupBy(*SITE, F.year("date").alias("year")).agg(*month_columns("v", F.avg))
    valued = [F.when(F.col(f"v{k}").isNotNull(), F.struct((F.col("year") * 12 + (k - 1)).alias("mi"), F.col(f"v{k}").alias("v"))) for k in MONTHS]
    w = Window.partitionBy(*SITE).orderBy("year")
    years = yearly.withColumn("_next", F.lead(F.coalesce(*valued)).over(w))
    # Each valued month with the next one, which may lie in a later year.
    months = years.select(*SITE, F.array_compact(F.array(*valued, F.col("_next"))).alias("months"))
    pairs = F.transform(F.slice("months", F.lit(2), F.size("months")), lambda m, i: F.struct(
        F.col("months")[i]["mi"].alias("mi"), F.col("months")[i]["v"].alias("v"), m["mi"].alias("_next"), m["v"].alias("_nv")
    ))
    spans = months.select(*SITE, F.inline(F.filter(pairs, lambda p: p["_next"] - p["mi"] > 1)))
    filled = spans.withColumn("_m", F.explode(F.sequence(F.col("mi") + 1, F.col("_next") - 1)))
    frac = (F.col("_m") - F.col("mi")) / (F.col("_next") - F.col("mi"))
    return filled.select(
        *SITE,
        F.date_format(month_from_index(F.col("_m")), "yyyy-MM-dd").alias("dt"),
        (F.col("v") + (F.col("_nv") - F.col("v")) * frac).alias(T),
    )


def namesake_cities(city: DataFrame) -> DataFrame:
    """City names used in two or more countries, with their sites and rows."""
    return (
        city.groupBy("City")
        .agg(
            F.countDistinct("Country").alias("countries"),
            F.count_distinct(F.struct("Country", "Latitude", "Longitude")).alias("sites"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("countries") >= 2)
    )


def sites_per_country(city: DataFrame) -> DataFrame:
    """Distinct sites and distinct city names per country (null country included)."""
    return city.groupBy("Country").agg(
        F.count_distinct(F.struct("City", "Latitude", "Longitude")).alias("sites"),
        F.countDistinct("City").alias("city_names"),
    )


def countries_without_sites(country: DataFrame, city: DataFrame) -> DataFrame:
    """Countries with a country series but no site in the city series."""
    have = country.where(F.col("Country").isNotNull()).select("Country").distinct()
    used = city.where(F.col("Country").isNotNull()).select("Country").distinct()
    return have.join(used, "Country", "left_anti")


def temperature_histogram(city: DataFrame) -> DataFrame:
    """Count of city readings per decade and one-degree bin (bin = floor of the temperature)."""
    rows = _readable(city)
    return rows.groupBy(decade_of(F.col("date")).alias("Decade"), F.floor(F.col(T)).alias("bin")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def site_month_profiles(city: DataFrame) -> DataFrame:
    """One row per site with its twelve calendar-month mean temperatures as m1..m12.

    Sites missing any calendar month are left out.
    """
    rows = _readable(city)
    m = F.month("date")
    aggs = [F.avg(F.when(m == k, F.col(T))).alias(f"m{k}") for k in range(1, 13)]
    prof = rows.groupBy(*SITE).agg(*aggs)
    return prof.where(F.greatest(*[F.col(f"m{k}").isNull().cast("int") for k in range(1, 13)]) == 0)


__all__ = [
    "MONTHS",
    "SITE",
    "city_vs_country_monthly_gap",
    "city_year_mean",
    "countries_without_sites",
    "fill_missing_months",
    "hemisphere_year_mean",
    "latitude_band_decade_mean",
    "longest_gap_per_site",
    "month_columns",
    "namesake_cities",
    "record_high_months_per_site",
    "seasonal_amplitude_per_site",
    "site_anomaly_by_year",
    "site_extremes",
    "site_month_profiles",
    "site_warming_trend",
    "sites_per_country",
    "temperature_histogram",
    "total",
]
