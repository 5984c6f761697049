"""Country and global series analyses: normals, anomalies, trends and rollups.

All functions take the landed (text) table and read measures with the same
rule as cleaning: a temperature counts when its trimmed text is a decimal
numeral.  Per-country work is aggregated before any window or join, so the
windows below see at most one row per country and period, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions import century_index, decade_of, iso_date, month_index, numeral

T = "AverageTemperature"


def readable_rows(df: DataFrame, require_country: bool = True, value: str = T) -> DataFrame:
    """Rows with a readable ``value`` and a valid date, with ``date`` added."""
    out = df.withColumn(value, numeral(F.col(value))).withColumn("date", iso_date(F.col("dt")))
    cond = F.col(value).isNotNull() & F.col("date").isNotNull()
    if require_country:
        cond = cond & F.col("Country").isNotNull()
    return out.where(cond)


#: Monthly means that can be real, in degrees Celsius.
PLAUSIBLE = (-90.0, 60.0)


def plausible_rows(df: DataFrame, require_country: bool = True) -> DataFrame:
    """Readable, dated rows whose temperature can be real; sentinels such as -999 are missing values."""
    return readable_rows(df, require_country).where(F.col(T).between(*PLAUSIBLE))


def _years(lo: int, hi: int):
    # Implied by lo <= year(dt) <= hi for valid dates; lets Parquet skip row groups.
    return (F.col("dt") >= F.lit(f"{lo:04d}")) & (F.col("dt") < F.lit(f"{hi + 1:04d}"))


def country_monthly_normals(country: DataFrame, base: tuple[int, int] = (1951, 1980)) -> DataFrame:
    """Each country's mean temperature per calendar month over the ``base`` years."""
    rows = readable_rows(country.where(_years(*base)))
    rows = rows.where(F.year("date").between(*base))
    return rows.groupBy("Country", F.month("date").alias("month")).agg(
        F.avg(T).alias("normal"), F.count(F.lit(1)).alias("readings")
    )


def country_anomalies(country: DataFrame, base: tuple[int, int] = (1951, 1980)) -> DataFrame:
    """Every readable country row minus its country's normal for the calendar month.

    The normals are one row per country and month; the join lets adaptive
    execution broadcast them when their measured size allows, and otherwise
    shuffle-join them.
    """
    normals = country_monthly_normals(country, base).select("Country", "month", "normal")
    rows = readable_rows(country).withColumn("month", F.month("date"))
    joined = rows.join(normals, ["Country", "month"], "inner")
    return joined.select("Country", "dt", T, (F.col(T) - F.col("normal")).alias("anomaly"))


def yearly_means(df: DataFrame, keys: list[str], years: tuple[int, int] | None = None, value: str = T) -> DataFrame:
    """Mean of ``value`` per ``keys`` and year, on readable dated rows."""
    rows = df
    if years:
        rows = rows.where(_years(*years))
    rows = rows.withColumn(value, numeral(F.col(value))).withColumn("date", iso_date(F.col("dt")))
    rows = rows.where(F.col(value).isNotNull() & F.col("date").isNotNull())
    if years:
        rows = rows.where(F.year("date").between(*years))
    return rows.groupBy(*[F.col(k) for k in keys], F.year("date").alias("Year")).agg(F.avg(value).alias("mean"))


def trend(yearly: DataFrame, keys: list[str], min_years: int = 10) -> DataFrame:
    """Ordinary least-squares slope of ``mean`` against ``Year``, times 100, per ``keys``.

    Uses Spark's ``regr_slope`` aggregate, which combines partial moments
    across tasks, so a group never has to be gathered in one place.
    """
    x = F.col("Year").cast("double")
    return (
        yearly.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("int").alias("years"), (F.regr_slope(F.col("mean"), x) * 100).alias("slope_per_century"))
        .where(F.col("years") >= min_years)
    )


def country_warming_trend(country: DataFrame, years: tuple[int, int] = (1900, 2013), min_years: int = 10) -> DataFrame:
    """Warming rate per country in degrees per century over yearly means."""
    yearly = yearly_means(country.where(F.col("Country").isNotNull()), ["Country"], years)
    return trend(yearly, ["Country"], min_years).select("Country", "years", "slope_per_century")


def global_land_trend(global_: DataFrame, years: tuple[int, int] = (1900, 2013)) -> DataFrame:
    """One row: the global land series' warming rate in degrees per century."""
    yearly = yearly_means(global_, [], years, value="LandAverageTemperature")
    x = F.col("Year").cast("double")
    return yearly.agg((F.regr_slope(F.col("mean"), x) * 100).alias("global_slope_per_century"))


def countries_warming_faster_than_land(country: DataFrame, global_: DataFrame, years: tuple[int, int] = (1900, 2013)) -> DataFrame:
    """Countries whose warming rate is strictly above the global land rate.

    The global rate is a one-row aggregate used as a scalar subquery, so the
    country rows are filtered against it without any join.
    """
    glob = global_land_trend(global_, years).scalar()
    rates = country_warming_trend(country, years)
    return rates.where(F.col("slope_per_century") > glob).select(
        "Country", "slope_per_century", glob.alias("global_slope_per_century")
    )


def global_decade_means(global_: DataFrame) -> DataFrame:
    """Decade means of land and land-and-ocean temperature, each over its own readable months."""
    date = iso_date(F.col("dt"))
    land = numeral(F.col("LandAverageTemperature"))
    ocean = numeral(F.col("LandAndOceanAverageTemperature"))
    return (
        global_.where(date.isNotNull())
        .groupBy(decade_of(date).alias("Decade"))
        .agg(
            F.avg(land).alias("land_mean"),
            F.avg(ocean).alias("land_ocean_mean"),
            F.count(land).alias("land_months"),
            F.count(ocean).alias("land_ocean_months"),
        )
    )


def global_diurnal_range_by_year(global_: DataFrame) -> DataFrame:
    """Yearly mean of land maximum minus land minimum temperature."""
    date = iso_date(F.col("dt"))
    hi, lo = numeral(F.col("LandMaxTemperature")), numeral(F.col("LandMinTemperature"))
    return (
        global_.select(date.alias("date"), hi.alias("hi"), lo.alias("lo"))
        .where(F.col("date").isNotNull() & F.col("hi").isNotNull() & F.col("lo").isNotNull())
        .groupBy(F.year("date").alias("Year"))
        .agg(F.avg(F.col("hi") - F.col("lo")).alias("mean_range"), F.count(F.lit(1)).alias("months"))
    )


def decade_means(country: DataFrame) -> DataFrame:
    """Mean per (Country, Decade) over readable dated rows with a country."""
    rows = readable_rows(country)
    return rows.groupBy("Country", decade_of(F.col("date")).alias("Decade")).agg(F.avg(T).alias(T))


def warmest_decade_per_country(country: DataFrame) -> DataFrame:
    """Each country's decade with the highest mean; ties go to the earlier decade."""
    best = F.max_by(F.struct("Decade", T), F.struct(F.col(T), -F.col("Decade")))
    return decade_means(country).groupBy("Country").agg(best.alias("b")).select("Country", "b.Decade", F.col(f"b.{T}").alias(T))


def country_temperature_extremes_by_decade(country: DataFrame) -> DataFrame:
    """Each country's highest and lowest monthly temperature per decade, and the earliest month of each."""
    day = F.date_format("date", "yyyy-MM-dd")
    return plausible_rows(country).groupBy("Country", decade_of(F.col("date")).alias("Decade")).agg(
        F.max(T).alias("max_temp"),
        F.min_by(day, F.struct(-F.col(T), F.col("date"))).alias("max_dt"),
        F.min(T).alias("min_temp"),
        F.min_by(day, F.struct(F.col(T), F.col("date"))).alias("min_dt"),
    )


def decade_over_decade_change(country: DataFrame) -> DataFrame:
    """Each country's decade mean and its change from exactly ten years before."""
    means = decade_means(country)
    w = Window.partitionBy("Country").orderBy("Decade")
    prev_decade, prev_mean = F.lag("Decade").over(w), F.lag(T).over(w)
    change = F.when(prev_decade == F.col("Decade") - 10, F.col(T) - prev_mean)
    return means.select("Country", "Decade", T, change.alias("change"))


def rolling_12_month_country_mean(country: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month mean per country, on every month that has readings.

    Rows are first reduced to one sum and count per country and month, then
    a range frame over the month number adds up the trailing months.
    """
    rows = readable_rows(country)
    per_month = rows.groupBy("Country", month_index(F.col("date")).alias("mi")).agg(
        F.sum(T).alias("s"), F.count(F.lit(1)).alias("n"), F.min("date").alias("date")
    )
    w = Window.partitionBy("Country").orderBy("mi").rangeBetween(-(months - 1), 0)
    return per_month.select(
        "Country",
        F.date_format(F.trunc("date", "month"), "yyyy-MM-dd").alias("dt"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("months"),
    )


def country_rank_by_year(country: DataFrame) -> DataFrame:
    """Dense rank of each country's yearly mean within the year, warmest first."""
    yearly = readable_rows(country).groupBy(F.year("date").alias("Year"), "Country").agg(F.avg(T).alias(T))
    w = Window.partitionBy("Year").orderBy(F.col(T).desc())
    return yearly.withColumn("rank", F.dense_rank().over(w).cast("int"))


def hottest_month_per_country(country: DataFrame) -> DataFrame:
    """Each country's calendar month with the highest mean; ties go to the lower month."""
    monthly = readable_rows(country).groupBy("Country", F.month("date").alias("month")).agg(F.avg(T).alias(T))
    best = F.max_by(F.struct("month", T), F.struct(F.col(T), -F.col("month")))
    return monthly.groupBy("Country").agg(best.alias("b")).select("Country", "b.month", F.col(f"b.{T}").alias(T))


def country_century_pivot(country: DataFrame, centuries: tuple[int, ...] = (17, 18, 19, 20)) -> DataFrame:
    """One row per country, with its mean in each century as a column (c18 = 1700-1799, ...).

    Conditional means in a single aggregation, so no pivot value discovery
    pass is needed.
    """
    rows = readable_rows(country)
    c = century_index(F.col("date"))
    aggs = [F.avg(F.when(c == k, F.col(T))).alias(f"c{k + 1}") for k in centuries]
    return rows.groupBy("Country").agg(*aggs)


def country_decade_rollup(country: DataFrame) -> DataFrame:
    """Means and counts per (Country, Decade), per Country and overall, with the level."""
    rows = readable_rows(country).withColumn("Decade", decade_of(F.col("date")))
    level = F.when(F.grouping_id() == 0, 2).when(F.grouping_id() == 1, 1).otherwise(0).cast("int")
    return rows.rollup("Country", "Decade").agg(
        level.alias("level"), F.avg(T).alias(T), F.count(F.lit(1)).alias("readings")
    ).select("Country", "Decade", "level", T, "readings")


def coverage_by_country_decade(country: DataFrame) -> DataFrame:
    """Readable readings and distinct months per country and decade (null country included)."""
    rows = readable_rows(country, require_country=False)
    monthly = rows.groupBy("Country", "date").agg(F.count(F.lit(1)).alias("_n"))
    return monthly.groupBy("Country", decade_of(F.col("date")).alias("Decade")).agg(
        F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("months")
    )
