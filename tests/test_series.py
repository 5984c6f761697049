"""Series breaks, gridded index, heat waves, typical months and the topic archive against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
from bisect import bisect_right
from collections import defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from heatledger.operators import homogeneity, spatial, weather
from heatledger.plans import batch_jobs, pipelines, stream_jobs
from heatledger.sources.tables import read_table
from heatledger.streaming import archive
from heatledger.streaming.decode import decode_observations, message_decode_errors
from heatledger.streaming.publish import encode_messages, read_topic, write_topic
from heatledger.streaming.sinks import message_source
from tests.compare import assert_same_rows

SITE = ["City", "Country", "Latitude", "Longitude"]
NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _months(df, keys):
    """Mean plausible temperature per key and month (year * 12 + month - 1)."""
    found = defaultdict(list)
    for r in df.collect():
        text = (r["AverageTemperature"] or "").strip(" ")
        if r["dt"] and re.fullmatch(r"\d{4}-\d\d-\d\d", r["dt"]) and NUMERAL.fullmatch(text) and -90 <= float(text) <= 60:
            found[tuple(r[k] for k in keys), int(r["dt"][:4]) * 12 + int(r["dt"][5:7]) - 1].append(float(text))
    return {key: fmean(values) for key, values in found.items()}


def _departures(city, country):
    wide = _months(country, ["Country"])
    gaps = defaultdict(dict)
    for (site, month), value in _months(city, SITE).items():
        if site[1] is not None and ((site[1],), month) in wide:
            gaps[site][month] = value - wide[(site[1],), month]
    series = {}
    for site, months in gaps.items():
        usual = {m: fmean(v for k, v in months.items() if k % 12 == m) for m in {k % 12 for k in months}}
        years = defaultdict(list)
        for month, gap in months.items():
            years[month // 12].append(gap - usual[month % 12])
        series[site] = {year: fmean(values) for year, values in sorted(years.items())}
    return series


def _break(series):
    """The likeliest break of {year: d} by trying every year: test value, year and shift; None if there is no test."""
    years, d = list(series), list(series.values())
    if len(d) < 20 or min(d) == max(d):
        return None
    mean, spread = fmean(d), pstdev(d)
    z = [(x - mean) / spread for x in d]
    value, k = max((round(k * fmean(z[:k]) ** 2 + (len(z) - k) * fmean(z[k:]) ** 2, 9), -k) for k in range(1, len(z)))
    return value, years[-k], fmean(d[-k:]) - fmean(d[:-k])


def _segments(series):
    found = _break(series)
    if found is None or found[0] <= 10:
        return [series]
    return [s for part in ({y: d for y, d in series.items() if (y >= found[1]) == late} for late in (False, True)) for s in _segments(part)]


def test_breaks_and_segments_equal_a_search_over_every_year(spark, odd):
    series = _departures(read_table(spark, odd, "city_temps"), read_table(spark, odd, "country_temps"))
    tested = {site: (len(s), *_break(s)) for site, s in series.items() if _break(s)}
    found = {tuple(r)[:4]: (r["years"], r["test_value"], r["break_year"], r["shift"]) for r in batch_jobs.site_series_breaks(spark, odd).collect()}
    assert found.keys() == tested.keys() and len(found) > 10
    assert all(found[s] == pytest.approx(tested[s], abs=1e-6) for s in found)

    wanted = {}
    for site in tested:
        parts = _segments(series[site])
        for part in parts:
            wanted[*site, min(part)] = (max(part), len(part), fmean(parts[-1].values()) - fmean(part.values()))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in pipelines.homogenised_site_series(spark, odd).collect()}
    assert got.keys() == wanted.keys() and len(got) > len(tested)
    assert all(got[s] == pytest.approx(wanted[s], abs=1e-6) for s in got)


def test_correction_removes_a_step(spark):
    # Made-up series: the site follows its country but for a step of 2 degrees from 1950 on; 1930 has no reading of the country.
    months = [(y, m) for y in range(1900, 2000) for m in (1, 7)]
    country = spark.createDataFrame([(f"{y}-{m:02d}-01", str(m + y % 3), "L") for y, m in months if y != 1930], "dt string, AverageTemperature string, Country string")
    rows = [(f"{y}-{m:02d}-01", f"{m + y % 3 + 2 * (y >= 1950) + (y + m) % 2 / 100}", "C", "L", "1.0N", "2.0E") for y, m in months]
    city = spark.createDataFrame([*rows, ("1960-01-01", "-999", "C", "L", "1.0N", "2.0E")], "dt string, AverageTemperature string, City string, Country string, Latitude string, Longitude string")
    (found,) = homogeneity.site_series_breaks(city, country).collect()
    assert found["break_year"] == 1950 and found["shift"] == pytest.approx(2, abs=0.02)
    corrected = homogeneity.corrected_series(city, homogeneity.site_segments(city, country)).collect()
    assert len(corrected) == len(rows)
    assert all(float(r["AverageTemperature"]) == pytest.approx(int(r["dt"][5:7]) + int(r["dt"][:4]) % 3 + 2, abs=0.03) for r in corrected)


def _grid(city):
    def degrees(text, plus, minus):
        return (1 if text[-1] == plus else -1) * float(text[:-1]) if re.fullmatch(rf"[0-9]+(\.[0-9]+)?[{plus}{minus}]", text) else None

    values = defaultdict(dict)
    for (site, month), value in _months(city, SITE).items():
        values[site][month] = value
    cells = defaultdict(lambda: defaultdict(list))
    for site, months in values.items():
        lat, lon = degrees(site[2], "N", "S"), degrees(site[3], "E", "W")
        if lat is None or lon is None or abs(lat) > 90 or abs(lon) > 180:
            continue
        cell = min(math.floor(lat / 5) * 5, 85), -180 if lon == 180 else math.floor(lon / 5) * 5
        for month, value in months.items():
            if base := [v for k, v in months.items() if 1951 <= k // 12 <= 1980 and k % 12 == month % 12]:
                cells[month][cell].append(value - fmean(base))
    rows = []
    for month, held in cells.items():
        weights = {cell: math.cos(math.radians(cell[0] + 2.5)) for cell in held}
        mean = sum(weights[c] * fmean(a) for c, a in held.items()) / sum(weights.values())
        rows.append((f"{month // 12:04d}-{month % 12 + 1:02d}-01", mean, len(held), sum(map(len, held.values()))))
    return rows


def test_gridded_index(spark, odd):
    assert_same_rows(batch_jobs.gridded_land_anomaly(spark, odd).collect(), _grid(read_table(spark, odd, "city_temps")), "grid")
    # Made-up sites at the poles, on cell borders and on both sides of the date line.
    places = [("90N", "10E"), ("90.0N", "12E"), ("89.9N", "14E"), ("90S", "0E"), ("5N", "180E"), ("5N", "180W"), ("9.9N", "176W"), ("0S", "5W"), ("91N", "0E"), ("5n", "0E")]
    rows = [(f"{y}-03-01", str(i * (y - 1960)), str(i), None, *place) for i, place in enumerate(places) for y in (1960, 1990)]
    city = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Country string, Latitude string, Longitude string")
    found = spatial.gridded_land_anomaly(city.where("abs(AverageTemperature) <= 60")).collect()
    assert_same_rows(found, _grid(city.where("abs(AverageTemperature) <= 60")), "edges")
    assert {r["sites"] for r in found} == {8, 3} and {r["cells"] for r in found} == {4, 1}


def _waves(days):
    found = []
    for city in {c for c, _ in days}:
        own = {d: v for (c, d), v in days.items() if c == city}
        threshold = next(v for v in sorted(own.values()) if 10 * sum(w <= v for w in own.values()) >= 9 * len(own))
        hot = {d for d, v in own.items() if v > threshold}
        for start in hot:
            if start - dt.timedelta(1) not in hot:
                end = start
                while end + dt.timedelta(1) in hot:
                    end += dt.timedelta(1)
                if (n := (end - start).days + 1) >= 3:
                    found.append((city, start, end, n, max(own[start + dt.timedelta(i)] for i in range(n)), threshold))
    return found


def test_heat_waves(spark, odd):
    days: dict = {}
    for r in read_table(spark, odd, "weather_readings").select("weather_city_name", F.to_date("weather_dt_iso"), "weather_temp_max").collect():
        days[r[0], r[1]] = max(r[2], days.get((r[0], r[1]), -1))
    assert_same_rows(batch_jobs.heat_waves(spark, odd).collect(), _waves(days), "waves")
    # Made-up days: a missing date cuts five hot days into two and three; another city never has three in a row.
    peaks = {("A", dt.date(2020, 1, 1) + dt.timedelta(i)): 280.0 + i % 3 for i in range(60) if i != 32}
    peaks |= {("A", dt.date(2020, 2, 1) + dt.timedelta(i)): 300.0 for i in (-1, 0, 2, 3, 4)} | {("B", dt.date(2020, 1, d)): float(d % 2) for d in range(1, 31)}
    readings = spark.createDataFrame([(c, dt.datetime(d.year, d.month, d.day, 12), v) for (c, d), v in peaks.items()], "weather_city_name string, weather_dt_iso timestamp, weather_temp_max double")
    found = weather.heat_waves(readings).collect()
    assert_same_rows(found, _waves(peaks), "made up")
    assert [(r["start_day"], r["days"]) for r in found] == [(dt.date(2020, 2, 3), 3)]


def test_typical_months(spark, odd):
    values = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, odd, "weather_readings").collect():
        values[r["weather_city_name"], r["weather_dt_iso"].month][r["weather_dt_iso"].year].append([r[m] for m in weather.MEASURES])
    wanted = []
    for (city, month), years in list(values.items()):
        distance = {}
        for year, rows in years.items():
            gaps = []
            for i in range(3):
                own, everything = sorted(r[i] for r in rows), sorted(r[i] for some in years.values() for r in some)
                gaps.append(fmean(abs(bisect_right(own, x) / len(own) - bisect_right(everything, x) / len(everything)) for x in own))
            distance[year] = fmean(gaps)
        year = min(y for y, d in distance.items() if d <= min(distance.values()) + 1e-9)
        wanted.append((city, month, year, distance[year], len(years)))
    assert_same_rows(pipelines.typical_weather_year(spark, odd).collect(), wanted, "typical")


def test_archive_survives_resends_restarts_and_late_messages(spark, odd, tmp_path):
    topic, tables = f"{tmp_path}/topic", (f"{tmp_path}/archive", f"{tmp_path}/quarantine")

    def run(progress: str) -> tuple[list, list]:
        archive.archive_stream(message_source(spark, {"format": "files", "path": topic}), *tables, f"{tmp_path}/{progress}").awaitTermination()
        rows = [archive.read_archive(spark, t, s).collect() for t, s in zip(tables, (archive.ARCHIVE_SCHEMA, archive.QUARANTINE_SCHEMA), strict=True)]
        return tuple(sorted(r, key=str) for r in rows)

    messages = read_table(spark, odd, "weather_messages")
    late = F.pmod(F.xxhash64("value"), F.lit(3)) == 0
    messages.where(~late).write.parquet(topic)
    run("first")
    messages.where(late).write.mode("append").parquet(topic)  # messages of all days, weeks after the others
    good, bad = run("first")
    assert run("first") == (good, bad)
    messages.write.mode("append").parquet(topic)  # the whole topic once more
    assert run("first") == (good, bad)
    assert run("second") == (good, bad)  # from the start, without any progress

    values = {bytes(r[0]) for r in messages.select("value").collect()}
    errors = {bytes(r[0].encode()) for r in message_decode_errors(messages).select("value").collect()}
    missing = {v for v in values - errors for f in [next(csv.reader(io.StringIO(v.decode())))] if not f[0] or not f[1]}
    assert {bytes(r["value"]) for r in bad} == errors | missing and len(bad) == len(errors | missing)
    assert len(good) == len(values) - len(bad)
    wanted = decode_observations(messages.where(~F.col("value").cast("string").isin([v.decode() for v in errors | missing])).select("value").distinct())
    assert_same_rows([tuple(r)[1:17] for r in good], wanted.collect(), "observations")
    per_day = stream_jobs.weather_topic_archive(spark, odd).collect()
    assert sum(r["observations"] for r in per_day) == len(good) and len({r["day"] for r in per_day}) == len(per_day)


def test_written_topic_keeps_the_order_of_each_city(spark, tmp_path):
    # Made-up readings of one busy city, spread over several files of different sizes.
    readings = spark.range(5000).selectExpr("timestamp_seconds(hash(id) % 100000000) AS weather_dt_iso", "'A' AS weather_city_name", "repeat('x', int(id % 7) * 50) AS note")
    write_topic(encode_messages(readings, partitions=7, spread=True), {"format": "files", "path": f"{tmp_path}/topic"})
    times = [r["value"][:26] for r in read_topic(spark, f"{tmp_path}/topic").collect()]
    assert len(times) == 5000 and times == sorted(times)
