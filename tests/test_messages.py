"""Message decoding, error quarantine and publishing, checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from heatledger.plans import pipelines
from heatledger.sources.csv import csv_scan, land_raw
from heatledger.sources.tables import read_table
from heatledger.streaming.decode import OBSERVATION_FIELDS, decode_observations, message_decode_errors
from heatledger.streaming.publish import encode_messages

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2}|Z)?")


def _fields(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text))) if text else [""]


def _expected(text: str) -> tuple:
    f = _fields(text)[:16]
    f += [""] * (16 - len(f))
    out = []
    for raw, (_, kind) in zip(f, OBSERVATION_FIELDS):
        v = raw if raw != "" else None
        if v is None:
            out.append(None)
        elif kind == "double":
            out.append(float(v) if NUMERAL.fullmatch(v) else None)
        elif kind == "timestamp":
            out.append(dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc).replace(tzinfo=None) if TIME.fullmatch(v) else None)
        else:
            out.append(v)
    return tuple(out)


def _rows(spark, messages):
    return [tuple(r) for r in messages.collect()]


def test_decode_matches_csv_module(spark, odd):
    msgs = read_table(spark, odd, "weather_messages").select("partition", "offset", F.col("value"))
    got = decode_observations(msgs, keep=("partition", "offset")).collect()
    texts = {(r["partition"], r["offset"]): bytes(r["value"]).decode("utf-8") for r in msgs.collect()}
    assert len(got) == len(texts)
    for r in got:
        want = _expected(texts[(r["partition"], r["offset"])])
        assert tuple(r)[2:] == want


def test_decode_edge_lines(spark):
    # Made-up message lines: a short line, a bad number, an empty line, a quoted comma and an extra field.
    lines = [
        "2019-01-01 00:40:00+00:00,A,1,2,3,1000",
        "2019-01-01 00:40:00+00:00,A,1,2,3,n/a,50,1,1,,,1,800,Clear,\"sky, clear\",01d",
        "",
        "2019-01-01 00:40:00+00:00, B,1,2,3,1000,50,1,1,0,0,1,800,Clear,clear,01d,extra",
    ]
    df = spark.createDataFrame([(bytearray(s.encode()),) for s in lines], "value binary")
    got = [tuple(r) for r in decode_observations(df).collect()]
    assert got == [_expected(s) for s in lines]
    assert got[1][5] is None and got[1][14] == "sky, clear"
    assert all(v is None for v in got[2])
    assert got[3][1] == " B" and got[3][15] == "01d"


def test_decode_errors_reasons(spark, odd):
    errors = message_decode_errors(read_table(spark, odd, "weather_messages")).collect()
    msgs = read_table(spark, odd, "weather_messages").collect()
    want = {}
    for m in msgs:
        text = bytes(m["value"]).decode("utf-8")
        f = _fields(text)
        if len(f) != 16:
            want[(m["partition"], m["offset"])] = "field_count"
            continue
        bad = any(
            raw != "" and ((kind == "double" and not NUMERAL.fullmatch(raw)) or (kind == "timestamp" and not TIME.fullmatch(raw)))
            for raw, (_, kind) in zip(f, OBSERVATION_FIELDS)
        )
        if bad:
            want[(m["partition"], m["offset"])] = "bad_value"
    assert {(r["partition"], r["offset"]): r["reason"] for r in errors} == want


def test_publish_round_trip(spark, odd):
    readings = read_table(spark, odd, "weather_readings")
    msgs = encode_messages(readings)
    decoded = decode_observations(msgs.select(F.col("value").cast("binary").alias("value"), "key"), keep=("key",))
    back = decoded.drop("key").withColumn("weather_id", F.col("weather_id").cast("bigint"))
    assert back.exceptAll(readings).count() == 0
    assert readings.exceptAll(back).count() == 0
    assert decoded.where(~F.col("key").eqNullSafe(F.col("weather_city_name"))).count() == 0


def test_publish_orders_each_city_by_time(spark, sf001):
    msgs = encode_messages(read_table(spark, sf001, "weather_readings"), partitions=4)
    per_part = msgs.withColumn("_p", F.spark_partition_id()).withColumn("_i", F.monotonically_increasing_id())
    rows = per_part.select("_p", "_i", "key", F.substring("value", 1, 32).alias("t")).collect()
    last: dict = {}
    for r in sorted(rows, key=lambda r: r["_i"]):
        prev = last.get(r["key"])
        assert prev is None or prev[0] == r["_p"], "a city is split across partitions"
        assert prev is None or prev[1] <= r["t"], "a city's messages are out of time order"
        last[r["key"]] = (r["_p"], r["t"])


def test_busy_city_spreads_over_ordered_partitions(spark, sf001):
    readings = read_table(spark, sf001, "weather_readings").withColumn("weather_city_name", F.lit("one"))
    msgs = encode_messages(readings, partitions=4, spread=True)
    rows = msgs.select(F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("i"), F.substring("value", 1, 32).alias("t")).collect()
    times = [r.t for r in sorted(rows, key=lambda r: r.i)]
    assert len({r.p for r in rows}) == 4 and times == sorted(times)


def test_publish_job_writes_topic(spark, sf001):
    out = pipelines.publish_weather_messages(spark, sf001)
    assert out.count() == read_table(spark, sf001, "weather_readings").count()


def test_quotes_backslashes_and_long_fields(spark):
    # Made-up lines: doubled quotes, a backslash before a closing quote, quotes inside plain fields, a very long field, a final newline.
    head, numbers = "2019-01-01 00:40:00", "1,2,3,1000,50,1,1,,,1,800"
    long = "x" * 30_000
    lines = {
        f'{head}+00:00,"say ""hi"", now",{numbers},Clear,a,b': ('say "hi", now', "Clear", None),
        f'{head}+00:00,"ends\\",{numbers},Clear,a,b': ("ends\\", "Clear", None),
        f'{head}+00:00,5" x,{numbers},6" y,a,b': ('5" x', '6" y', None),
        f'{head}+00:00,"{long}",{numbers},Clear,a,b': (long, "Clear", None),
        f"{head}+00:00,A,{numbers},Clear,a,b,c": ("A", "Clear", "field_count"),
        f'{head}+00:00,A,"1\n",2,3,1000,50,1,1,,,1,800,Clear,a,b': ("A", "Clear", "bad_value"),
        f"{head},A,{numbers},Clear,a,b": ("A", "Clear", None),
        "": (None, None, "field_count"),
    }
    msgs = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(lines)], "partition int, offset long, value binary")
    decoded = decode_observations(msgs, keep=("offset",)).orderBy("offset").collect()
    assert [(r["weather_city_name"], r["weather_main"]) for r in decoded] == [(c, m) for c, m, _ in lines.values()]
    errors = {r["offset"]: r["reason"] for r in message_decode_errors(msgs).collect()}
    assert errors == {i: reason for i, (_, _, reason) in enumerate(lines.values()) if reason}


def test_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = spark.sql("SELECT timestamp_seconds(1552185000) AS weather_dt_iso, 'A' AS weather_city_name")  # in the hour that clocks skip
        value = encode_messages(at).first()["value"]
        assert value == "2019-03-10 02:30:00.000000+00:00,A"
        for text in (value, "2019-03-10 02:30:00,A"):
            row = decode_observations(spark.createDataFrame([(text.encode(),)], "value binary")).select(F.unix_seconds("weather_dt_iso")).first()
            assert row[0] == 1552185000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_raw_zone_keeps_every_text(spark, tmp_path):
    # Made-up texts that CSV readers like to change.
    texts = [None, "", " ", "a\nb", 'say "hi", now', "NULL", " padded ", "\\", '"', "é", "a\r\nb"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "n string, t string")
    for _ in range(2):
        assert land_raw(spark, {"texts": df}, str(tmp_path)).first()["rows"] == len(texts)
    found = {r["n"]: r["t"] for r in csv_scan(spark, f"{tmp_path}/texts").collect()}
    assert found == {str(i): t for i, t in enumerate(texts)}
