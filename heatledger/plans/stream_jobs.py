"""Streaming jobs over the recorded weather topic, each ``(spark, root) -> DataFrame``.

The topic is read with Structured Streaming from ``<root>/weather_messages``
(or from a Kafka topic through :func:`heatledger.streaming.sinks.message_source`).
Each job runs its query to the end of the available messages, keeping its
result in a :class:`MergeTable` under a fresh folder in the cluster's shared
folder, and returns the table's final content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators import weather
from heatledger.sources.merge_table import MergeTable
from heatledger.sources.tables import read_table, read_table_stream, run_dir
from heatledger.streaming import aggregates, archive
from heatledger.streaming.decode import decode_observations
from heatledger.streaming.sinks import MessageCounter, message_source, microbatch_sink

TOPIC = "weather_messages"
CITY = "weather_city_name"

# Instalments in which a recorded topic arrives, when a job needs several micro-batches.
INSTALMENTS = 4


def instalments(spark: SparkSession, root: str, folder: str, number: int = INSTALMENTS) -> Iterator[dict]:
    """Let the recorded topic arrive in ``folder``, one stretch of arrival time after another.

    Each step appends the messages of the next stretch, written in parallel, and yields the source description for
    :func:`message_source`.  A query that drains the source between two steps meets each stretch as one micro-batch,
    whatever order the files of a stretch have.  Messages without an arrival time come first.
    """
    msgs = read_table(spark, root, TOPIC)
    at = F.coalesce(F.unix_micros("timestamp"), F.lit(-1))
    first, last = msgs.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    first, last = first or 0, last or 0
    borders = [first + (last - first) * i // number for i in range(1, number)]
    for low, high in zip([None, *borders], [*borders, None], strict=True):
        stretch = msgs if low is None else msgs.where(at >= low)
        stretch = stretch if high is None else stretch.where(at < high)
        stretch.write.mode("append").parquet(folder)
        yield {"format": "files", "path": folder}


def _await(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def run_aggregate(
    source: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
    work: str,
    mode: str = "upsert",
    output_mode: str = "update",
) -> MergeTable:
    """Decode the messages that ``source`` holds beyond the last run, aggregate them with ``build`` and keep the result.

    Table and progress lie under ``work``; another call with the same folder carries on from there.
    """
    table = MergeTable(f"{work}/table", keys)
    _await(microbatch_sink(build(decode_observations(source)), table, f"{work}/checkpoint", mode=mode, output_mode=output_mode))
    return table


def _single(spark: SparkSession, root: str, label: str, build, keys, output_mode: str = "update") -> DataFrame:
    work = run_dir(spark, label)
    return run_aggregate(read_table_stream(spark, root, TOPIC), build, keys, work, output_mode=output_mode).read(spark)


def _by_instalments(spark: SparkSession, root: str, label: str, build, keys, mode: str = "upsert") -> DataFrame:
    """Run the query anew after each instalment of the topic, on one checkpoint and table."""
    work = run_dir(spark, label)
    for source in instalments(spark, root, f"{work}/topic"):
        table = run_aggregate(message_source(spark, source), build, keys, work, mode=mode)
    return table.read(spark)


def running_wind_mean(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "running_wind_mean", aggregates.running_wind_mean, [CITY])


def running_humidity_max(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "running_humidity_max", aggregates.running_humidity_max, [CITY])


def sliding_pressure_max(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "sliding_pressure_max", aggregates.sliding_pressure_max, ["window", CITY])


def sliding_pressure_max_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Sliding pressure maxima with a one-hour watermark, over the topic replayed in arrival order.

    The watermark bounds the window state; messages more than an hour behind
    the newest event time seen in an earlier micro-batch are dropped.
    """

    def build(obs: DataFrame) -> DataFrame:
        return aggregates.sliding_pressure_max(obs, watermark="1 hour")

    return _by_instalments(spark, root, "sliding_pressure_max_watermarked", build, ["window", CITY])


def hourly_temperature_stream(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "hourly_temperature_stream", aggregates.hourly_temperature, ["window_start", CITY])


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Rain episodes per city, kept up to date: a micro-batch writes only the episodes that it begins, extends or joins."""
    work = run_dir(spark, "rain_episodes")
    return keep_rain_episodes(read_table_stream(spark, root, TOPIC), work)


def keep_rain_episodes(source: DataFrame, work: str) -> DataFrame:
    """Brings the table of episodes under ``work`` up to date with the messages that ``source`` holds beyond the last run."""
    spark, table = source.sparkSession, MergeTable(f"{work}/table", [CITY, "episode_start"])

    def change(batch: DataFrame, batch_id: int) -> DataFrame:
        new = aggregates.rain_episodes(batch)
        # What earlier batches left: a batch that is done again doesn't count twice.
        held = table.read(spark, schema=new.schema, upto=2 * batch_id - 1) if batch_id else spark.createDataFrame([], new.schema)
        return aggregates.changed_episodes(held, new)

    _await(microbatch_sink(aggregates.rainy(decode_observations(source)), table, f"{work}/checkpoint", change=change))
    return table.read(spark).where("messages > 0")


def dedup_weather_messages(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of every distinct message body, kept as a streaming aggregate keyed by the body."""
    work = run_dir(spark, "dedup_weather_messages")
    table = MergeTable(f"{work}/table", ["value"])
    q = microbatch_sink(aggregates.first_arrivals(read_table_stream(spark, root, TOPIC)), table, f"{work}/checkpoint")
    _await(q)
    return table.read(spark)


def weather_topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """The topic kept for good, without resends and bad messages; returns what the archive holds of each day."""
    work = run_dir(spark, "weather_topic_archive")
    _await(archive.archive_stream(read_table_stream(spark, root, TOPIC), f"{work}/archive", f"{work}/quarantine", f"{work}/checkpoint"))
    return archive.archived_days(archive.read_archive(spark, f"{work}/archive"))


def wind_mean_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Running wind means upserted per micro-batch: cities a batch did not touch keep their rows."""
    return _single(spark, root, "wind_mean_table_upsert", aggregates.running_wind_mean, [CITY])


def wind_mean_table_replace(spark: SparkSession, root: str) -> DataFrame:
    """The overwrite sink: each micro-batch's changed cities overwrite the whole table.

    The final table holds only the cities of the last micro-batch; kept to
    show, next to :func:`wind_mean_table_upsert`, what the overwrite loses.
    """
    return _by_instalments(spark, root, "wind_mean_table_replace", aggregates.running_wind_mean, [CITY], mode="replace")


def pressure_windows_restart(spark: SparkSession, root: str) -> DataFrame:
    """The sliding pressure query, stopped after each part of the topic and started again from its checkpoint."""
    return _by_instalments(spark, root, "pressure_windows_restart", aggregates.sliding_pressure_max, ["window", CITY])


# The running aggregates that the streaming job keeps: result table -> (query, keys).
RUNNING = {
    "running_wind_mean": (aggregates.running_wind_mean, [CITY]),
    "running_humidity_max": (aggregates.running_humidity_max, [CITY]),
    "sliding_pressure_max": (aggregates.sliding_pressure_max, ["window", CITY]),
}


def stream_pipeline(spark: SparkSession, source: DataFrame, target: str, checkpoints: str) -> DataFrame:
    """The whole streaming job: three running aggregates at once over one topic, each upserting its table under ``target``.

    Every query has its own checkpoint under ``checkpoints``.  A run reads what no earlier run with these folders has
    read, and ends when it has read everything there.  Returns one row per table: table, messages read, rows held.
    """
    counter = MessageCounter()
    spark.streams.addListener(counter)
    tables = {name: MergeTable(f"{target}/{name}", keys) for name, (_, keys) in RUNNING.items()}
    queries = {
        name: microbatch_sink(build(decode_observations(source)), tables[name], f"{checkpoints}/{name}") for name, (build, _) in RUNNING.items()
    }
    try:
        for query in queries.values():
            _await(query)
        read = {name: counter.total(query) for name, query in queries.items()}
    finally:
        spark.streams.removeListener(counter)
    return spark.createDataFrame([(n, read[n], tables[n].read(spark).count()) for n in RUNNING], "table string, messages bigint, rows bigint")


def stream_aggregates_run(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job over the whole recorded topic; rows per result table."""
    work = run_dir(spark, "stream_aggregates_run")
    return stream_pipeline(spark, read_table_stream(spark, root, TOPIC), f"{work}/tables", f"{work}/checkpoints").select("table", "rows")


def stream_aggregates_resume(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job started again after each month of messages, carrying on from where the last run ended.

    Returns month, table, the messages that the run read and the rows that the table then holds.
    """
    work, topic = run_dir(spark, "stream_aggregates_resume"), read_table(spark, root, TOPIC)
    month = F.substring(F.to_csv(F.struct("timestamp"), {"timeZone": "UTC", "timestampFormat": "yyyy-MM"}), 1, 7)
    runs = None
    for (name,) in topic.where("timestamp IS NOT NULL").select(month.alias("month")).distinct().orderBy("month").collect():
        topic.where(month == name).write.mode("append").parquet(f"{work}/topic")
        source = message_source(spark, {"format": "files", "path": f"{work}/topic"})
        run = stream_pipeline(spark, source, f"{work}/tables", f"{work}/checkpoints").select(F.lit(name).alias("month"), "*")
        runs = run if runs is None else runs.union(run)
    return runs if runs is not None else spark.createDataFrame([], "month string, table string, messages bigint, rows bigint")


def latest_reading_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the weather readings into a table of each city's latest reading.

    The merge keeps the preferred reading per city, so merging them again, or in parts, leaves the same table.
    """
    work = run_dir(spark, "latest_reading_upsert")
    table = MergeTable(f"{work}/table", [CITY], prefer=weather.reading_preference)
    table.merge(read_table(spark, root, "weather_readings"), 0)
    return table.read(spark)
