"""A lasting archive of the weather topic: decoded observations laid out by day, and a quarantine of bad messages.

Messages with the same bytes are one message.  Each micro-batch adds only what the tables don't hold yet, judged by a
digest of the bytes, so a replayed batch, a restart without its progress, or a topic that is sent again adds nothing.
Equal messages have the same event day, so only the days of the batch are looked at, however long the archive is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators.weather import utc_day
from heatledger.streaming.decode import OBSERVATION_FIELDS, error_reason, message_text, split_fields, typed_field

CITY, TS = "weather_city_name", "weather_dt_iso"
OBSERVATIONS = ", ".join(f"{name} {kind}" for name, kind in OBSERVATION_FIELDS)
ARCHIVE_SCHEMA = f"digest binary, {OBSERVATIONS}, day date"
QUARANTINE_SCHEMA = "digest binary, value binary, reason string, part int"
#: Folders of the quarantine, so that a batch of few bad messages looks at few files.
QUARANTINE_PARTS = 16


def sort_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message: its digest, bytes, typed fields, event day, and why it is bad (null: it isn't)."""
    distinct = messages.select("value", F.sha2("value", 256).alias("digest")).dropDuplicates(["digest"])
    text = message_text(F.col("value"))
    parsed = distinct.withColumn("_f", split_fields(text))
    fields = [typed_field(F.col(f"_f.f{i}"), kind).alias(name) for i, (name, kind) in enumerate(OBSERVATION_FIELDS)]
    typed = parsed.select(F.unhex("digest").alias("digest"), "value", error_reason(text, F.col("_f")).alias("error"), *fields)
    missing = F.when(F.col(TS).isNull() | F.col(CITY).isNull(), F.lit("no_time_or_city"))
    return typed.withColumns({"day": utc_day(F.col(TS)), "reason": F.coalesce("error", missing)}).drop("error")


def read_archive(spark: SparkSession, path: str, schema: str = ARCHIVE_SCHEMA) -> DataFrame:
    """The archive (or the quarantine, by its schema) at ``path``; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # there is no such folder yet
        return spark.createDataFrame([], schema)


def _add(rows: DataFrame, path: str, schema: str, by: str) -> None:
    """Appends the rows whose digest isn't in the table yet, laid out by the column ``by``."""
    spark = rows.sparkSession
    # The distinct values of ``by`` in one batch: they let Spark skip all other folders.
    touched = [value for (value,) in rows.select(by).distinct().collect()]
    held = read_archive(spark, path, schema).where(F.col(by).isin(touched)).select("digest", by)
    new = rows.join(held, ["digest", by], "left_anti")
    new.hint("rebalance", by).write.mode("append").partitionBy(by).parquet(path)


def archive_stream(messages: DataFrame, archive: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Adds all messages that the stream holds beyond its progress in ``checkpoint`` to the two tables, then ends.

    One job at a time may write to a pair of tables.
    """

    def add(batch: DataFrame, _: int) -> None:
        rows = sort_messages(batch).persist()
        try:
            good, bad = rows.where("reason IS NULL"), rows.where("reason IS NOT NULL")
            _add(good.select("digest", *[name for name, _ in OBSERVATION_FIELDS], "day"), archive, ARCHIVE_SCHEMA, "day")
            part = F.pmod(F.xxhash64("digest"), F.lit(QUARANTINE_PARTS)).cast("int")
            _add(bad.select("digest", "value", "reason", part.alias("part")), quarantine, QUARANTINE_SCHEMA, "part")
        finally:
            rows.unpersist()

    return messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def archived_days(archive: DataFrame) -> DataFrame:
    """Observations and distinct cities per day of the archive."""
    return archive.groupBy("day").agg(F.count("*").alias("observations"), F.countDistinct(CITY).alias("cities"))
