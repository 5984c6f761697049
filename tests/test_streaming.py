"""Streaming jobs end as the batch aggregate of the whole topic, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from heatledger.operators import weather
from heatledger.plans import stream_jobs
from heatledger.sources.merge_table import MergeTable
from heatledger.sources.tables import read_table, read_table_stream
from heatledger.streaming import aggregates
from heatledger.streaming.decode import decode_observations
from heatledger.streaming.sinks import message_source
from tests.compare import assert_same_rows


def _batch(spark, root, build):
    return build(decode_observations(read_table(spark, root, "weather_messages"))).collect()


def test_running_aggregates_equal_batch(spark, odd):
    assert_same_rows(stream_jobs.running_wind_mean(spark, odd).collect(), _batch(spark, odd, aggregates.running_wind_mean), "wind")
    assert_same_rows(
        stream_jobs.running_humidity_max(spark, odd).collect(), _batch(spark, odd, aggregates.running_humidity_max), "humidity"
    )


def test_sliding_pressure_equals_batch_and_brute_force(spark, odd):
    got = stream_jobs.sliding_pressure_max(spark, odd).collect()
    assert_same_rows(got, _batch(spark, odd, aggregates.sliding_pressure_max), "pressure")
    # Brute force: each event belongs to exactly the three windows starting at its 30-minute bucket and the two before.
    obs = decode_observations(read_table(spark, odd, "weather_messages")).where(F.col("weather_dt_iso").isNotNull())
    start = (F.floor(F.unix_seconds("weather_dt_iso") / 1800) * 1800).cast("long")
    wins = obs.withColumn("k", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))).withColumn("s", start - F.col("k") * 1800)
    label = F.concat(
        F.date_format(F.timestamp_seconds("s"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
        F.lit(","),
        F.date_format(F.timestamp_seconds(F.col("s") + 5400), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"),
    )
    brute = wins.groupBy(label.alias("window"), "weather_city_name").agg(F.max("weather_pressure")).collect()
    assert_same_rows(got, brute, "pressure brute force")


def test_wind_upsert_over_several_batches_equals_running_mean(spark, sf001):
    got = stream_jobs.wind_mean_table_upsert(spark, sf001).collect()
    assert_same_rows(got, _batch(spark, sf001, aggregates.running_wind_mean), "upsert")


def _stretches(spark, root):
    """Messages by the quarter of the topic's arrival time that they fall into."""
    msgs = read_table(spark, root, "weather_messages").withColumn("at", F.unix_micros("timestamp"))
    first, last = msgs.agg(F.min("at"), F.max("at")).first()
    borders = [first + (last - first) * i // 4 for i in (1, 2, 3)]
    return msgs.withColumn("stretch", sum((F.col("at") >= border).cast("int") for border in borders))


def test_replace_sink_keeps_only_last_batch_keys(spark, odd):
    last = _stretches(spark, odd).where("stretch = 3")
    cities = {r[0] for r in decode_observations(last).select("weather_city_name").distinct().collect()}
    wanted = [r for r in _batch(spark, odd, aggregates.running_wind_mean) if r["weather_city_name"] in cities]
    assert_same_rows(stream_jobs.wind_mean_table_replace(spark, odd).collect(), wanted, "replace")


def test_watermark_drops_only_late_windows(spark, tmp_path):
    # Made-up messages: the second stretch brings one reading on time and one that is days late.
    line = lambda time, city, pressure: f"{time}+00:00,{city},1,1,1,{pressure},1,1,1,,,1,800,Clear,clear,01d".encode()
    arrivals = [("00:00", "05 00:00", 10), ("01:00", "05 01:00", 11), ("02:10", "05 02:00", 12), ("03:10", "01 00:00", 99), ("04:00", "05 04:00", 14)]
    rows = [(0, i, f"2019-01-05 {at}:00", line(f"2019-01-{event}:00", "A", pressure)) for i, (at, event, pressure) in enumerate(arrivals)]
    msgs = spark.createDataFrame(rows, "partition int, offset long, timestamp string, value binary").withColumn("timestamp", F.to_timestamp("timestamp"))
    full = msgs.selectExpr("CAST(NULL AS binary) AS key", "value", "'t' AS topic", "partition", "offset", "timestamp", "0 AS timestampType")
    full.write.parquet(f"{tmp_path}/weather_messages.parquet")
    on_time = full.where("offset <> 3")
    wanted = aggregates.sliding_pressure_max(decode_observations(on_time)).collect()
    for _ in range(2):
        assert_same_rows(stream_jobs.sliding_pressure_max_watermarked(spark, str(tmp_path)).collect(), wanted, "watermark")


def test_streaming_job_resumes(spark, odd):
    runs = stream_jobs.stream_aggregates_resume(spark, odd).collect()
    messages = read_table(spark, odd, "weather_messages").count()
    whole = {r["table"]: r["rows"] for r in stream_jobs.stream_aggregates_run(spark, odd).collect()}
    last = max(r["month"] for r in runs)
    assert len({r["month"] for r in runs}) > 1
    assert {r["table"]: r["rows"] for r in runs if r["month"] == last} == whole
    for table in whole:
        assert sum(r["messages"] for r in runs if r["table"] == table) == messages


def test_streaming_job_with_nothing_new_changes_nothing(spark, odd, tmp_path):
    run = lambda: stream_jobs.stream_pipeline(spark, read_table_stream(spark, odd, "weather_messages"), f"{tmp_path}/tables", f"{tmp_path}/progress").collect()
    first, again = run(), run()
    assert [(r["table"], r["rows"]) for r in first] == [(r["table"], r["rows"]) for r in again]
    assert all(r["messages"] == 0 for r in again)


def test_replaced_table_may_be_empty(spark):
    table = MergeTable(tempfile.mkdtemp(prefix="merge-"), ["k"])
    rows = spark.createDataFrame([("a", 1.0)], "k string, v double")
    table.replace(rows, 0)
    table.replace(rows.limit(0), 1)
    assert table.read(spark).collect() == []


def test_restart_from_checkpoint_matches_uninterrupted(spark, sf001):
    got = stream_jobs.pressure_windows_restart(spark, sf001).collect()
    assert_same_rows(got, _batch(spark, sf001, aggregates.sliding_pressure_max), "restart")


def test_stream_aggregates_run_counts(spark, sf001):
    got = {r["table"]: r["rows"] for r in stream_jobs.stream_aggregates_run(spark, sf001).collect()}
    assert got == {
        "running_wind_mean": len(_batch(spark, sf001, aggregates.running_wind_mean)),
        "running_humidity_max": len(_batch(spark, sf001, aggregates.running_humidity_max)),
        "sliding_pressure_max": len(_batch(spark, sf001, aggregates.sliding_pressure_max)),
    }


def test_hourly_rain_and_dedup_equal_batch(spark, odd):
    assert_same_rows(
        stream_jobs.hourly_temperature_stream(spark, odd).collect(), _batch(spark, odd, aggregates.hourly_temperature), "hourly"
    )
    assert_same_rows(stream_jobs.rain_episodes(spark, odd).collect(), _batch(spark, odd, aggregates.rain_episodes), "rain")
    msgs = read_table(spark, odd, "weather_messages").collect()
    first: dict = {}
    for m in sorted(msgs, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        first.setdefault(bytes(m["value"]).decode("utf-8"), (m["partition"], m["offset"]))
    want = [(p, o, v) for v, (p, o) in first.items()]
    assert_same_rows(stream_jobs.dedup_weather_messages(spark, odd).collect(), want, "dedup")


def test_merge_table_upsert_and_replay(spark):
    # Made-up aggregate rows: batch 1 has a and b, batch 2 updates a; a null key is a key of its own.
    path = tempfile.mkdtemp(prefix="merge-")
    table = MergeTable(path, ["k"])
    b1 = spark.createDataFrame([("a", 2.0), ("b", 10.0), (None, 1.0)], "k string, v double")
    b2 = spark.createDataFrame([("a", 3.0), (None, 5.0)], "k string, v double")
    table.merge(b1, 0)
    table.merge(b2, 1)
    table.merge(b2, 1)
    assert sorted(table.read(spark).collect(), key=str) == sorted([("a", 3.0), ("b", 10.0), (None, 5.0)], key=str)
    table.compact(spark, 1)
    table.merge(spark.createDataFrame([("b", 11.0)], "k string, v double"), 2)
    want = sorted([("a", 3.0), ("b", 11.0), (None, 5.0)], key=str)
    assert sorted(table.read(spark).collect(), key=str) == want
    # Replaying the compacted batch leaves the table as it was.
    table.merge(b2, 1)
    table.compact(spark, 1)
    assert sorted(table.read(spark).collect(), key=str) == want
    table.replace(b2, 3)
    assert sorted(table.read(spark).collect(), key=str) == sorted([("a", 3.0), (None, 5.0)], key=str)


def test_latest_reading_in_any_split(spark, odd):
    readings = read_table(spark, odd, "weather_readings")
    best: dict = {}
    for r in readings.collect():
        order = (r["weather_dt_iso"], r["weather_temp"], r["weather_humidity"])
        best[r["weather_city_name"]] = max(order, best.get(r["weather_city_name"], order))
    order_of = lambda rows: {r["weather_city_name"]: (r["weather_dt_iso"], r["weather_temp"], r["weather_humidity"]) for r in rows}
    got = stream_jobs.latest_reading_upsert(spark, odd)
    assert order_of(got.collect()) == best and got.count() == len(best)
    assert got.exceptAll(readings).count() == 0
    table = MergeTable(tempfile.mkdtemp(prefix="merge-"), ["weather_city_name"], prefer=weather.reading_preference)
    part = F.pmod(F.xxhash64(*readings.columns), F.lit(3))
    for number, some in enumerate([readings.where(part == 2), readings.where(part == 0), readings.where(part == 1), readings]):
        table.merge(some, number)
    assert sorted(table.read(spark).collect(), key=str) == sorted(got.collect(), key=str)


def test_rain_episodes_join_across_micro_batches(spark, odd, tmp_path):
    messages = read_table(spark, odd, "weather_messages")
    wanted, last = [], {}
    for r in sorted(aggregates.rainy(decode_observations(messages)).collect(), key=lambda r: r["weather_dt_iso"]):
        city, time, hour = r["weather_city_name"], r["weather_dt_iso"], dt.timedelta(hours=1)
        if city not in last or time >= last[city][2]:  # an hour or more after the message before
            last[city] = [city, time, time + hour, 0, 0.0]
            wanted.append(last[city])
        last[city][2:] = time + hour, last[city][3] + 1, last[city][4] + (r["weather_rain_1h"] or 0)
    assert_same_rows(stream_jobs.rain_episodes(spark, odd).collect(), wanted, "one run")
    # Parts without any order, so later ones fill the gaps of earlier ones.
    for part in range(4):
        messages.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        found = stream_jobs.keep_rain_episodes(message_source(spark, {"format": "files", "path": f"{tmp_path}/topic"}), f"{tmp_path}/work")
    assert_same_rows(found.collect(), wanted, "episodes")
    rows = spark.read.parquet(f"{tmp_path}/work/table").groupBy("batch_id").count().collect()
    assert len(rows) == 4


def test_all_messages_count_in_long_runs(spark, odd, tmp_path):
    messages = read_table(spark, odd, "weather_messages").limit(130)
    messages.repartition(130).write.parquet(f"{tmp_path}/topic")
    files = spark.read.parquet(f"{tmp_path}/topic").inputFiles()
    source = message_source(spark, {"format": "files", "path": f"{tmp_path}/topic", "max_files_per_trigger": -(-len(files) // 3)})
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")  # as if there were very many micro-batches
    try:
        runs = stream_jobs.stream_pipeline(spark, source, f"{tmp_path}/tables", f"{tmp_path}/progress").collect()
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert {r["messages"] for r in runs} == {130}
