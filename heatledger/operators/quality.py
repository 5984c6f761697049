"""Data-quality checks: quarantines, coordinate validation and duplicate detection.

Each check is a narrow projection and filter, or one aggregation over the
key it inspects; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions import is_numeral, numeral

SITE = ["City", "Country", "Latitude", "Longitude"]

# Physically possible monthly mean temperatures in degrees Celsius.
TEMPERATURE_RANGE = (-90.0, 60.0)

# Weather reading checks: pressure in hPa, humidity in percent, wind in m/s.
PRESSURE_RANGE = (870.0, 1085.0)
HUMIDITY_RANGE = (0.0, 100.0)
MAX_WIND = 50.0

LATITUDE = r"^[0-9]+(\.[0-9]+)?[NS]\z"
LONGITUDE = r"^[0-9]+(\.[0-9]+)?[EW]\z"


def quarantine_bad_temperatures(city: DataFrame, bounds: tuple[float, float] = TEMPERATURE_RANGE) -> DataFrame:
    """City rows whose temperature is present but unreadable or outside ``bounds``, with the reason."""
    t = F.col("AverageTemperature")
    value = numeral(t)
    reason = (
        F.when(t.isNull(), F.lit(None))
        .when(~is_numeral(t), F.lit("unreadable"))
        .when((value < bounds[0]) | (value > bounds[1]), F.lit("out_of_range"))
    )
    return city.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _coordinate_ok(c: str, pattern: str, limit: float):
    text = F.col(c)
    magnitude = F.regexp_extract(text, r"^([0-9]+(\.[0-9]+)?)", 1).cast("double")
    return F.coalesce(text.rlike(pattern) & (magnitude <= limit), F.lit(False))


def validate_site_coordinates(city: DataFrame) -> DataFrame:
    """Sites whose latitude or longitude is null, malformed or out of range, with their row count."""
    lat_ok = _coordinate_ok("Latitude", LATITUDE, 90.0)
    lon_ok = _coordinate_ok("Longitude", LONGITUDE, 180.0)
    problem = (
        F.when(~lat_ok & ~lon_ok, F.lit("both"))
        .when(~lat_ok, F.lit("latitude"))
        .when(~lon_ok, F.lit("longitude"))
    )
    sites = city.groupBy(*SITE).agg(F.count(F.lit(1)).alias("rows"))
    return sites.withColumn("problem", problem).where(F.col("problem").isNotNull())


def duplicate_city_readings(city: DataFrame) -> DataFrame:
    """Site-months recorded more than once, with the number of distinct temperature texts.

    Most site-months are recorded once: they are dropped before the texts are compared.
    """
    month = [*SITE, "dt"]
    repeated = city.select(*month, "AverageTemperature").withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy(*month))).where("rows >= 2")
    return repeated.groupBy(*month, "rows").agg(F.countDistinct("AverageTemperature").alias("temperatures"))


def conflicting_weather_readings(readings: DataFrame) -> DataFrame:
    """City-hours with two or more readings, and how many distinct readings they hold."""
    whole = F.struct(*[F.col(c) for c in readings.columns])
    return (
        readings.groupBy("weather_city_name", "weather_dt_iso")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def implausible_weather_readings(readings: DataFrame) -> DataFrame:
    """One row per reading and failed range check, with the checked value."""

    def check(name: str, failed, value):
        return F.when(failed, F.struct(F.lit(name).alias("check"), value.cast("double").alias("value")))

    p, h, w = F.col("weather_pressure"), F.col("weather_humidity"), F.col("weather_wind_speed")
    lo, hi = F.col("weather_temp_min"), F.col("weather_temp_max")
    checks = F.array_compact(
        F.array(
            check("pressure", ~p.between(*PRESSURE_RANGE), p),
            check("humidity", ~h.between(*HUMIDITY_RANGE), h),
            check("wind", w > MAX_WIND, w),
            check("temp_order", lo > hi, lo),
        )
    )
    return readings.select("weather_dt_iso", "weather_city_name", F.explode(checks).alias("c")).select(
        "weather_dt_iso", "weather_city_name", "c.check", "c.value"
    )
