"""Batch analyses of the hourly weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY = "weather_city_name"
TS = "weather_dt_iso"

READING_COLUMNS = [
    "weather_dt_iso",
    "weather_city_name",
    "weather_temp",
    "weather_temp_min",
    "weather_temp_max",
    "weather_pressure",
    "weather_humidity",
    "weather_wind_speed",
    "weather_wind_deg",
    "weather_rain_1h",
    "weather_rain_3h",
    "weather_clouds_all",
    "weather_id",
    "weather_main",
    "weather_description",
    "weather_icon",
]


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_weather_summary(readings: DataFrame) -> DataFrame:
    """Per city and UTC day: temperature extremes, mean temperature, total rain and row count."""
    return readings.groupBy(CITY, utc_day(F.col(TS)).alias("day")).agg(
        F.min("weather_temp_min").alias("min_temp"),
        F.max("weather_temp_max").alias("max_temp"),
        F.avg("weather_temp").alias("mean_temp"),
        F.sum("weather_rain_1h").alias("rain_mm"),
        F.count(F.lit(1)).alias("readings"),
    )


def weather_condition_shares(readings: DataFrame) -> DataFrame:
    """How often each condition group occurs per city, as a count and a share of the city's rows."""
    counts = readings.groupBy(CITY, "weather_main").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy(CITY))
    return counts.withColumn("share", F.col("readings") / total)


def windiest_hours_per_city(readings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours with the strongest wind per city; ties go to the earlier hour.

    Readings are first reduced to one row per city and hour, then ranked with
    a row-number filter that Spark plans as a per-task group limit.
    """
    hours = readings.groupBy(CITY, TS).agg(F.max("weather_wind_speed").alias("wind_speed"))
    w = Window.partitionBy(CITY).orderBy(F.col("wind_speed").desc_nulls_last(), F.col(TS).asc())
    ranked = hours.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(CITY, "rank", TS, "wind_speed")


def heat_waves(readings: DataFrame, hot_tenths: int = 9, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` days in a row on which a city is hotter than on ``hot_tenths`` tenths of its days.

    The threshold is the least of a city's daily maxima that so many of its days don't exceed.  A date without readings ends
    a run.  Readings are first reduced to one row per city and day, which every later step works on.
    """
    daily = readings.groupBy(CITY, utc_day(F.col(TS)).alias("day")).agg(F.max("weather_temp_max").alias("peak"))
    city = Window.partitionBy(CITY)
    ranked = daily.withColumns({"rank": F.row_number().over(city.orderBy("peak")), "n": F.count("*").over(city)})
    threshold = F.min(F.when(F.col("rank") * 10 >= F.col("n") * hot_tenths, F.col("peak"))).over(city)
    hot = ranked.withColumn("threshold", threshold).where("peak > threshold")
    # Days in a row have the same distance to their number.
    run = F.date_sub("day", F.row_number().over(city.orderBy("day")))
    waves = hot.withColumn("run", run).groupBy(CITY, "run", "threshold").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").cast("int").alias("days"), F.max("peak").alias("peak_temp")
    )
    return waves.where(F.col("days") >= least_days).select(CITY, "start_day", "end_day", "days", "peak_temp", "threshold")


MEASURES = ("weather_temp", "weather_humidity", "weather_wind_speed")


def typical_months(readings: DataFrame) -> DataFrame:
    """For each city and calendar month, the year whose readings are distributed most like those of all years.

    A year's distance is, for each of ``MEASURES``, the mean gap between its own cumulative share at each of its readings and
    the share over all years; the plain mean of the three counts.  Distances that differ by no more than 1e-9 are equal, and the
    earliest such year is chosen.  Returns city, month, year, distance and candidates (years with readings in that month).
    """
    day = utc_day(F.col(TS))
    listed = F.explode(F.array(*[F.struct(F.lit(i).alias("measure"), F.col(m).alias("value")) for i, m in enumerate(MEASURES)]))
    values = readings.select(CITY, F.month(day).alias("month"), F.year(day).alias("year"), listed.alias("m")).select(CITY, "month", "year", "m.*")
    keys = [CITY, "month", "measure"]
    counted = values.groupBy(*keys, "year", "value").agg(F.count("*").alias("n"))

    def share(*by: str) -> F.Column:
        own = Window.partitionBy(*by)
        return F.sum("n").over(own.orderBy("value").rangeBetween(Window.unboundedPreceding, 0)) / F.sum("n").over(own)

    gaps = counted.withColumn("all", share(*keys)).withColumn("gap", F.abs(share(*keys, "year") - F.col("all")))
    each = gaps.groupBy(*keys, "year").agg((F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("distance"))
    years = each.groupBy(CITY, "month", "year").agg(F.avg("distance").alias("distance"))
    month = Window.partitionBy(CITY, "month")
    near = years.withColumns({"least": F.min("distance").over(month), "candidates": F.count("*").over(month).cast("int")}).where("distance <= least + 1e-9")
    return near.groupBy(CITY, "month").agg(F.min("year").alias("year"), F.min_by("distance", "year").alias("distance"), F.first("candidates").alias("candidates"))


def reading_preference(df: DataFrame) -> F.Column:
    """A total order on readings: later time, then warmer, then more humid, then the whole row.

    The trailing columns only make the order total, so that picking the
    greatest reading is deterministic and merging the same rows twice can
    never swap one tied reading for another.
    """
    rest = [c for c in df.columns if c not in (TS, "weather_temp", "weather_humidity")]
    return F.struct(F.col(TS), F.col("weather_temp"), F.col("weather_humidity"), *[F.col(c) for c in rest])


def latest_reading_per_city(readings: DataFrame) -> DataFrame:
    """Each city's most recent reading by :func:`reading_preference`, all columns."""
    cols = readings.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), reading_preference(readings))
    return readings.groupBy(CITY).agg(best.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])
