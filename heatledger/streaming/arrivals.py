"""Order-dependent analyses of the message log: lateness and pressure drops.

Both need, for each message, a running maximum over messages ordered by time.
A single global window (``Window.orderBy`` without a partition) would pull the
whole log into one task, and a window per city puts a busy city in one task.
Both are split into independent blocks instead, with just enough context
carried between blocks to keep the result exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.sources.tables import ensure_checkpoint_dir
from heatledger.streaming.decode import decode_observations

CITY = "weather_city_name"
TS = "weather_dt_iso"

# Plausible sea-level pressure in hPa; readings outside are instrument glitches.
PRESSURE_RANGE = (870.0, 1085.0)


def _micros(c) -> F.Column:
    return F.unix_micros(c)


def late_messages(messages: DataFrame, slack_seconds: int = 3600) -> DataFrame:
    """Messages whose event time lags more than ``slack_seconds`` behind the newest event already received.

    Arrival order is (timestamp, partition, offset).  The log is decoded once, keeping four columns, and dealt into
    ranges of that order: as many as the session has shuffle partitions, balanced even where many messages arrive at
    once.  The newest event before each range comes from one row per range; a running maximum within the range does
    the rest.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    order = ["_arr", "partition", "offset"]
    obs = decode_observations(messages, keep=("timestamp", "partition", "offset")).where(F.col(TS).isNotNull())
    narrow = obs.select(_micros(F.col("timestamp")).alias("_arr"), "partition", "offset", TS).checkpoint()
    dealt = narrow.repartitionByRange(*order).withColumn("_blk", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = dealt.groupBy("_blk").agg(F.max(TS).alias("_bmax")).select("_blk", F.max("_bmax").over(before).alias("_prev"))
    inside = Window.partitionBy("_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = dealt.join(prior, "_blk").withColumn("_run", F.max(TS).over(inside))
    max_seen = F.greatest(F.col("_prev"), F.col("_run"))
    late = seen.withColumn("max_seen", max_seen).where(
        F.col("max_seen").isNotNull() & (_micros(F.col(TS)) < _micros(F.col("max_seen")) - slack_seconds * 1_000_000)
    )
    lateness = F.floor((_micros(F.col("max_seen")) - _micros(F.col(TS))) / 1_000_000).cast("long")
    return late.select("partition", "offset", F.col(TS).alias("event_time"), "max_seen", lateness.alias("lateness_seconds"))


def pressure_drop_alerts(messages: DataFrame, lookback_hours: int = 3, min_drop: float = 10.0) -> DataFrame:
    """Messages whose pressure is at least ``min_drop`` hPa below the city's highest in the prior hours.

    The look-back is the half-open interval [t - lookback, t).  Messages are
    cut into blocks of ``lookback`` hours per city; each block also receives a
    copy of the previous block's messages as context, so a range window inside
    (city, block) sees every message it needs while one busy city spreads over
    many blocks.
    """
    span = lookback_hours * 3600 * 1_000_000
    obs = decode_observations(messages)
    obs = obs.where(
        F.col(TS).isNotNull() & F.col(CITY).isNotNull() & F.col("weather_pressure").between(*PRESSURE_RANGE)
    ).select(CITY, TS, F.col("weather_pressure").alias("pressure"), _micros(F.col(TS)).alias("_t"))
    blk = F.floor(F.col("_t") / span)
    places = F.array(F.struct(blk.alias("_blk"), F.lit(True).alias("_own")), F.struct((blk + 1).alias("_blk"), F.lit(False).alias("_own")))
    both = obs.select("*", F.inline(places))
    w = Window.partitionBy(CITY, "_blk").orderBy("_t").rangeBetween(-span, -1)
    scored = both.withColumn("prior_max", F.max("pressure").over(w)).where(F.col("_own"))
    alerts = scored.where(F.col("prior_max") - F.col("pressure") >= min_drop)
    return alerts.select(
        CITY, F.col(TS).alias("event_time"), "pressure", "prior_max", (F.col("prior_max") - F.col("pressure")).alias("drop")
    )
