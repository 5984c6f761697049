"""Queries without a DuckDB statement, checked against brute-force Python, plus hand-worked edge cases."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from heatledger.functions import numeral
from heatledger.operators import approx, cleaning, reports, sites, spatial
from heatledger.operators.ranking import expand_counts, rank_within
from heatledger.plans import batch_jobs
from heatledger.sources.tables import read_table
from heatledger.streaming.decode import decode_observations

SITE = ["City", "Country", "Latitude", "Longitude"]


def _readable_city(spark, root, need_date=True):
    rows = []
    for r in read_table(spark, root, "city_temps").collect():
        t = r["AverageTemperature"]
        v = t.strip() if t is not None else None
        try:
            ok = v is not None and v not in ("", "NA", "NaN") and "," not in v and float(v) == float(v)
        except ValueError:
            ok = False
        if not ok or (need_date and r["dt"] is None):
            continue
        rows.append((tuple(r[c] for c in SITE), r["dt"], float(v)))
    return rows


def _mi(d: str) -> int:
    return int(d[:4]) * 12 + int(d[5:7]) - 1


def test_longest_gap_and_fill_against_python(spark, odd):
    per_site = defaultdict(lambda: defaultdict(list))
    for site, d, t in _readable_city(spark, odd):
        per_site[site][_mi(d)].append(t)
    gaps, fills = {}, {}
    for site, months in per_site.items():
        ms = sorted(months)
        best, start = 0, None
        for a, b in zip(ms, ms[1:]):
            if b - a - 1 > best:
                best, start = b - a - 1, a + 1
            va, vb = sum(months[a]) / len(months[a]), sum(months[b]) / len(months[b])
            for m in range(a + 1, b):
                fills[(site, m)] = va + (vb - va) * (m - a) / (b - a)
        gaps[site] = (best, None if start is None else f"{start // 12:04d}-{start % 12 + 1:02d}-01")
    got = {tuple(r[c] for c in SITE): (r["gap_months"], r["gap_start"]) for r in batch_jobs.longest_gap_per_site(spark, odd).collect()}
    assert got == gaps
    got_fill = {(tuple(r[c] for c in SITE), _mi(r["dt"])): r["AverageTemperature"] for r in batch_jobs.fill_missing_months(spark, odd).collect()}
    assert got_fill.keys() == fills.keys()
    assert all(math.isclose(got_fill[k], fills[k], rel_tol=1e-9, abs_tol=1e-9) for k in fills)


def _lat(text, pos, neg, limit):
    if text is None or len(text) < 2 or text[-1] not in (pos, neg):
        return None
    try:
        v = float(text[:-1])
    except ValueError:
        return None
    if not text[:-1].replace(".", "", 1).isdigit() or v > limit:
        return None
    return v if text[-1] == pos else -v


def test_nearest_neighbour_against_all_pairs(spark, sf001):
    city = read_table(spark, sf001, "city_temps")
    pts = []
    for r in city.select(*SITE).distinct().collect():
        la, lo = _lat(r["Latitude"], "N", "S", 90), _lat(r["Longitude"], "E", "W", 180)
        if la is not None and lo is not None:
            pts.append((tuple(r), la, lo))

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    def key(t):
        return tuple((0, "") if v is None else (1, v) for v in t)

    want = {}
    for a in pts:
        cands = [(hav(a, b), key(b[0]), b[0]) for b in pts if b[0] != a[0]]
        if cands:
            d, _, nb = min(cands)
            want[a[0]] = (nb, d)
    # A small first cell forces several widening rounds.
    got_df = spatial.nearest_neighbour_sites(city, initial_cell=0.05)
    got = {tuple(r[c] for c in SITE): (tuple(r[f"nb_{c}"] for c in SITE), r["distance_km"]) for r in got_df.collect()}
    assert got.keys() == want.keys()
    for k, (nb, d) in want.items():
        assert got[k][0] == nb
        assert math.isclose(got[k][1], d, rel_tol=1e-9, abs_tol=1e-6)


def test_late_messages_against_python(spark, odd):
    obs = decode_observations(read_table(spark, odd, "weather_messages"), keep=("timestamp", "partition", "offset"))
    rows = sorted((r for r in obs.collect() if r["weather_dt_iso"] is not None), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want, seen = {}, None
    for r in rows:
        t = r["weather_dt_iso"]
        if seen is not None and t < seen - dt.timedelta(hours=1):
            want[(r["partition"], r["offset"])] = (seen, int((seen - t).total_seconds()))
        seen = t if seen is None else max(seen, t)
    got = {(r["partition"], r["offset"]): (r["max_seen"], r["lateness_seconds"]) for r in batch_jobs.late_message_report(spark, odd).collect()}
    assert got == want


def test_pressure_drop_alerts_against_python(spark, odd):
    obs = decode_observations(read_table(spark, odd, "weather_messages")).collect()
    per_city = defaultdict(list)
    for r in obs:
        p = r["weather_pressure"]
        if r["weather_dt_iso"] is not None and r["weather_city_name"] is not None and p is not None and 870 <= p <= 1085:
            per_city[r["weather_city_name"]].append((r["weather_dt_iso"], p))
    want = []
    for c, items in per_city.items():
        items.sort()
        times = [t for t, _ in items]
        for t, p in items:
            lo = bisect.bisect_left(times, t - dt.timedelta(hours=3))
            hi = bisect.bisect_left(times, t)
            if hi > lo:
                m = max(q for _, q in items[lo:hi])
                if m - p >= 10:
                    want.append((c, t, p, m, m - p))
    got = [tuple(r) for r in batch_jobs.pressure_drop_alerts(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_rank_expansion_survives_huge_ties(spark):
    # Made-up readings: one city with a very large tie, expanded in chunks of 7 numbers.
    df = spark.createDataFrame([("X", 1.0)] * 50 + [("X", 0.5)] * 3 + [("Y", 2.0)], "City string, t double")
    counts = df.groupBy("City", "t").count().withColumnRenamed("count", "n").withColumn("first", F.lit(1).cast("long"))
    got = sorted(tuple(r) for r in expand_counts(counts, "n", "first", "r", chunk=7).collect())
    assert [r for r in got if r[0] == "X" and r[1] == 1.0] == [("X", 1.0, i) for i in range(1, 51)]
    ranked = sorted(tuple(r) for r in rank_within(df, ["City"], F.col("t"), "t", "rank").collect())
    assert ranked[:3] == [("X", 0.5, 1), ("X", 0.5, 2), ("X", 0.5, 3)]
    assert ranked[3:53] == [("X", 1.0, i) for i in range(4, 54)]
    assert ranked[53] == ("Y", 2.0, 1)


def test_large_and_small_groups_are_ranked_alike(spark):
    # Made-up readings: a large city, a small one and one without a name, with ties and a missing value.
    rows = [("X", float(i % 5)) for i in range(40)] + [("Y", 2.0), ("Y", None), ("Y", 2.0)] + [(None, float(-i)) for i in range(12)]
    df = spark.createDataFrame(rows, "City string, t double")
    order = lambda r: (r[0] or "", r[1] is not None, r[1] or 0.0)
    want = [(c, t, sum(r[0] == c for r in sorted(rows, key=order)[: i + 1])) for i, (c, t) in enumerate(sorted(rows, key=order))]
    for group_rows in (1, 10, 1000):
        got = [tuple(r) for r in rank_within(df, ["City"], "t", "t", "rank", group_rows=group_rows).collect()]
        assert sorted(got, key=lambda r: (r[0] or "", r[2])) == want


def test_rank_text_orders_by_bytes(spark):
    # Made-up temperatures from the classic text-ordering example.
    df = spark.createDataFrame([("C", t) for t in ["9.5", "10.25", "-1.5", "-12.0", "2.0"]], "City string, AverageTemperature string")
    text = [r["AverageTemperature"] for r in reports.temperature_rank(df).orderBy("TemperatureRank").collect()]
    assert text == ["-1.5", "-12.0", "10.25", "2.0", "9.5"]
    typed = cleaning.clean_city(df.withColumn("dt", F.lit("2000-01-01")).withColumn("AverageTemperatureUncertainty", F.lit(None)))
    nums = [r["AverageTemperature"] for r in reports.temperature_rank(typed).orderBy("TemperatureRank").collect()]
    assert nums == [-12.0, -1.5, 2.0, 9.5, 10.25]


def test_cleaning_and_reports_edge_cases(spark):
    # Made-up rows covering dirty temperatures and period boundaries.
    raw = spark.createDataFrame(
        [("1999-01-01", "2", "A"), ("2000-01-01", "4", "A"), ("2009-01-01", "6", "A"), ("2000-02-01", "x", "A"),
         ("2000-03-01", " 12,5", "A"), ("2000-04-01", None, "A"), ("2000-05-01", " -999 ", "A"), ("bad", "1", "A")],
        "dt string, AverageTemperature string, Country string",
    ).withColumn("AverageTemperatureUncertainty", F.lit("0.1"))
    clean = cleaning.clean_country(raw)
    assert clean.count() == 5 and "AverageTemperatureUncertainty" not in clean.columns
    dec = {r["Decade"]: r["AverageTemperature"] for r in reports.country_decade_mean(clean).collect()}
    assert dec == {1990: 2.0, 2000: (4 - 999 + 6) / 3, None: 1.0}
    periods = spark.createDataFrame(
        [("1912-01-01", 99.0, "A"), ("1913-01-01", 0.0, "A"), ("1963-01-01", 10.0, "A"), ("2013-01-01", 30.0, "A"),
         ("2014-01-01", 99.0, "A"), ("1920-01-01", 1.0, "B"), ("1950-01-01", 5.0, None), ("1990-01-01", 9.0, None)],
        "dt string, AverageTemperature double, Country string",
    )
    assert [tuple(r) for r in reports.top_warming_countries(periods).collect()] == [("A", 5.0, 20.0, 15.0)]


def test_approx_bounds(spark, odd):
    rows = _readable_city(spark, odd, need_date=False)
    by_city = defaultdict(list)
    for site, _, t in rows:
        by_city[site[0]].append(t)
    city = read_table(spark, odd, "city_temps")
    for r in approx.approx_city_quantiles(city).collect():
        vals = sorted(by_city[r["City"]])
        n = len(vals)
        assert r["readings"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert v in vals and (lo - 0.01 * n <= target <= hi + 0.01 * n)
    exact = {r["Country"]: r["n"] for r in city.where(F.col("Country").isNotNull()).groupBy("Country")
             .agg(F.count_distinct(F.struct("City", "Latitude", "Longitude")).alias("n")).collect()}
    for r in approx.approx_distinct_sites_per_country(city).collect():
        assert abs(r["approx_sites"] - exact[r["Country"]]) <= max(0.05 * exact[r["Country"]], 0.5)


@pytest.mark.parametrize("job", ["site_climate_clusters", "monthly_temperature_forecast", "weather_condition_classifier"])
def test_models_run_and_report(spark, sf001, job):
    out = getattr(batch_jobs, job)(spark, sf001).collect()
    assert out
    if job == "weather_condition_classifier":
        assert 0.5 < out[0]["accuracy"] <= 1.0
    if job == "monthly_temperature_forecast":
        assert all(r["test_months"] > 0 and r["mae"] >= 0 for r in out)


def test_hottest_sites_signed(spark):
    # Made-up sites: one southern-western, one without a hemisphere letter.
    df = spark.createDataFrame(
        [("A", "X", "5.63S", "3.23W", 20.0), ("B", "X", "5.63", "3.23E", 30.0)],
        "City string, Country string, Latitude string, Longitude string, AverageTemperature double",
    )
    assert [tuple(r) for r in reports.hottest_sites_by_hemisphere(df).collect()] == [("A", "X", "5.63", "3.23", 20.0)]
    assert [tuple(r) for r in reports.hottest_sites_by_hemisphere(df, signed=True).collect()] == [("A", "X", -5.63, -3.23, 20.0)]


def test_numeral_rule(spark):
    texts = ["1.5", " 2 ", "-3e2", "NaN", "NA", "", "12,5", "Infinity", None, ".5", "+4."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(numeral(F.col("t"))).collect()]
    assert got == [1.5, 2.0, -300.0, None, None, None, None, None, None, 0.5, 4.0]


def test_site_month_profiles_need_all_months(spark, sf001):
    prof = sites.site_month_profiles(read_table(spark, sf001, "city_temps"))
    assert prof.where(F.greatest(*[F.col(f"m{k}").isNull() for k in range(1, 13)])).count() == 0
