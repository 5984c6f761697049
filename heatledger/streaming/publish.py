"""Turning weather readings into topic messages.

A message is keyed by city and carries one CSV line of the reading's 16
columns.  Messages are clustered by city and ordered by event time inside
each city, so a per-key ordered topic (such as one partitioned by key) delivers
every city's readings in time order; order across cities is free.  This is a
distributed sort within partitions, not a global sort.  For a target that keeps the
order of partitions, such as files, a busy city may spread over several of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

CITY = "weather_city_name"
TS = "weather_dt_iso"


def _quote(text: Column) -> Column:
    """CSV-quote text holding a comma, quote or leading/trailing space; double inner quotes."""
    needs = text.rlike(r'[,"\r\n]|^\s|\s$')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def _field(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    kind = df.schema[name].dataType
    if isinstance(kind, TimestampType):
        # The instant in UTC to the microsecond, whatever the session time zone.
        text = F.to_csv(F.struct(c), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"})
    elif isinstance(kind, StringType):
        text = _quote(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def encode_messages(readings: DataFrame, partitions: int | None = None, spread: bool = False) -> DataFrame:
    """One ``(key, value)`` message per reading, clustered by key and time-ordered within it.

    With ``spread``, a key may continue in the next partition; otherwise each has one partition.
    """
    line = F.concat_ws(",", *[_field(readings, c) for c in readings.columns])
    msgs = readings.select(F.col(CITY).alias("key"), line.alias("value"), F.col(TS).alias("_ts"))
    deal, by = (msgs.repartitionByRange, ["key", "_ts"]) if spread else (msgs.repartition, ["key"])
    msgs = deal(partitions, *by) if partitions else deal(*by)
    return msgs.sortWithinPartitions("key", "_ts").drop("_ts")


def write_topic(messages: DataFrame, target: dict) -> None:
    """Send messages to the topic: Kafka when ``target`` says so, else a Parquet folder.

    A folder also keeps each message's place in the order (``sequence``), as files aren't read back in the order written.
    """
    out = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if target.get("format") == "kafka":
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", target["bootstrap"])
            .option("topic", target["topic"])
            .save()
        )
    else:
        out.withColumn("sequence", F.monotonically_increasing_id()).write.mode("overwrite").parquet(target["path"])


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a topic folder in the order in which they were sent, as text."""
    sent = spark.read.parquet(path).orderBy("sequence")
    return sent.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
