"""Aggregates over decoded weather observations, for streaming or batch input.

Each function takes a DataFrame of decoded observations (see
:mod:`heatledger.streaming.decode`) and returns the aggregate; on a streaming
DataFrame Spark keeps the per-key state in its state store and emits changed
keys each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY = "weather_city_name"
TS = "weather_dt_iso"

# Window labels are rendered in UTC whatever the session time zone.
WINDOW_LABEL_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}


def running_wind_mean(obs: DataFrame) -> DataFrame:
    """Mean wind speed per city over every message so far; no window."""
    return obs.groupBy(CITY).agg(F.avg("weather_wind_speed").alias("avg_wind_speed"))


def running_humidity_max(obs: DataFrame) -> DataFrame:
    """Highest humidity per city over every message so far; no window."""
    return obs.groupBy(CITY).agg(F.max("weather_humidity").alias("humidity"))


def sliding_pressure_max(
    obs: DataFrame,
    length: str = "90 minutes",
    slide: str = "30 minutes",
    watermark: str | None = None,
) -> DataFrame:
    """Highest pressure per city in each sliding event-time window, window rendered as text.

    Windows are epoch-aligned and half-open; a null time falls in none.
    Without ``watermark`` late events always count and window state is kept for
    good; with one, state older than the watermark is dropped along with any
    event that arrives behind it.
    """
    src = obs.withWatermark(TS, watermark) if watermark else obs
    agg = src.groupBy(F.window(F.col(TS), length, slide).alias("w"), CITY).agg(
        F.max("weather_pressure").alias("max_pressure")
    )
    return agg.select(F.to_csv(F.col("w"), WINDOW_LABEL_OPTIONS).alias("window"), CITY, "max_pressure")


def hourly_temperature(obs: DataFrame, length: str = "1 hour") -> DataFrame:
    """Mean temperature and message count per city in tumbling event-time windows."""
    agg = obs.where(F.col(TS).isNotNull()).groupBy(F.window(F.col(TS), length).alias("w"), CITY).agg(
        F.avg("weather_temp").alias("avg_temp"), F.count(F.lit(1)).alias("messages")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), CITY, "avg_temp", "messages"
    )


RAIN_GROUPS = ("Rain", "Drizzle", "Thunderstorm")


def rainy(obs: DataFrame) -> DataFrame:
    """Observations of rain: the condition group is rain, drizzle or thunderstorm, or rain fell in the last hour."""
    rain = (F.col("weather_main").isin(*RAIN_GROUPS)) | (F.col("weather_rain_1h") > 0)
    return obs.where(F.coalesce(rain, F.lit(False)) & F.col(TS).isNotNull() & F.col(CITY).isNotNull())


def joined_episodes(episodes: DataFrame) -> DataFrame:
    """Episodes of one city that overlap, as one; what they hold adds up."""
    by_start = Window.partitionBy(CITY).orderBy("episode_start", "episode_end")
    reached = F.max("episode_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("episode_start") >= reached, F.lit(True)).cast("int")
    numbered = episodes.withColumn("_begins", begins).withColumn("_n", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(CITY, "_n").agg(
        F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"), F.sum("messages").alias("messages"), F.sum("rain_mm").alias("rain_mm")
    ).drop("_n")


def changed_episodes(held: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that bring a table of episodes (``held``) up to date with ``new`` ones, which may extend or join them.

    Only episodes that a new one touches are written again.  One that is now part of an earlier one stays as a row without
    messages.
    """
    spans = new.select(F.col(CITY).alias("_city"), F.col("episode_start").alias("_start"), F.col("episode_end").alias("_end"))
    meets = (F.col(CITY) == F.col("_city")) & (F.col("episode_start") < F.col("_end")) & (F.col("_start") < F.col("episode_end"))
    touched = held.where("messages > 0").join(spans, meets, "left_semi")
    joined = joined_episodes(touched.unionByName(new))
    gone = touched.join(joined.select(CITY, "episode_start"), [CITY, "episode_start"], "left_anti")
    return joined.unionByName(gone.withColumns({"messages": F.lit(0).cast("long"), "rain_mm": F.lit(0.0)}))


def rain_episodes(obs: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per city, runs of rainy messages with no gap of ``gap_minutes`` or more, as session windows.

    Session windows also join what lies exactly their gap apart, so theirs is a microsecond shorter.
    """
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"
    src = rainy(obs)
    agg = src.groupBy(F.session_window(F.col(TS), gap).alias("s"), CITY).agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("weather_rain_1h"), F.lit(0.0)).alias("rain_mm")
    )
    return agg.select(
        CITY, F.col("s.start").alias("episode_start"), (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("episode_end"), "messages", "rain_mm"
    )


def first_arrivals(messages: DataFrame) -> DataFrame:
    """One row per distinct message body: the partition and offset of its earliest arrival.

    Arrival order is (timestamp, partition, offset).  As an aggregate keyed by
    the body it gives the same answer however the messages are split into
    micro-batches.
    """
    order = F.struct("timestamp", "partition", "offset")
    agg = messages.groupBy(F.col("value").cast("string").alias("value")).agg(
        F.min_by(F.struct("partition", "offset"), order).alias("first")
    )
    return agg.select("first.partition", "first.offset", "value")
