"""Published reports refreshed delivery by delivery against the reports over all rows delivered so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatledger.functions import iso_date
from heatledger.plans import refresh
from heatledger.plans.pipelines import CLEANERS, DATASETS, REPORTS
from heatledger.sources.csv import csv_scan
from heatledger.sources.tables import read_table
from tests.compare import assert_same_rows


def _cut(df, first, end):
    year = F.coalesce(F.year(iso_date(F.col("dt"))), F.lit(0))
    return df.where((year >= first) & (year < end))


def _zones(spark, zones):
    """Rows of both zones as counts and order-free sums of hashes."""
    digest = [F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))]
    return [(csv_scan(spark, f"{zones}/raw/{d}").agg(*digest).first(), spark.read.parquet(f"{zones}/clean/{d}").agg(*digest).first()) for d in DATASETS]


def _assert_current(spark, tables, target):
    for name, (dataset, report) in REPORTS.items():
        published = spark.read.parquet(f"{target['path']}/{name}")
        assert_same_rows(published.collect(), report(CLEANERS[dataset](tables[dataset])).collect(), name)


def test_each_delivery_brings_the_reports_up_to_date(spark, odd, tmp_path, monkeypatch):
    tables = {d: read_table(spark, odd, d) for d in DATASETS}
    zones, target = f"{tmp_path}/zones", {"format": "parquet", "path": f"{tmp_path}/reports"}
    old = {d: _cut(t, 0, 2000) for d, t in tables.items()}
    done = {(r.delivery, r.report): r for r in refresh.deliver_by_year(spark, odd, zones, target, (2000,)).collect()}
    for name, (dataset, report) in REPORTS.items():
        assert done[1, name].new_rows == old[dataset].count()
        assert done[1, name].new_rows + done[2, name].new_rows == tables[dataset].count()
        assert done[1, name].rows == report(CLEANERS[dataset](old[dataset])).count()
    _assert_current(spark, tables, target)

    # The older delivery comes again and stops while it publishes; nothing is counted twice.
    before, publish = _zones(spark, zones), refresh.publish_report

    def stop_at_the_third(df, target, name):
        if name == "top_warming_countries":
            raise RuntimeError("stopped")
        return publish(df, target, name)

    monkeypatch.setattr(refresh, "publish_report", stop_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_reports(spark, 1, old, zones, target)
    assert _zones(spark, zones) == before
    _assert_current(spark, tables, target)


def test_deliveries_without_rows(spark, odd, tmp_path):
    nothing = {d: read_table(spark, odd, d).where("false") for d in DATASETS}
    done = refresh.refresh_reports(spark, 1, nothing, f"{tmp_path}/zones", {"format": "parquet", "path": f"{tmp_path}/reports"}).collect()
    assert {(r.new_rows, r.rows) for r in done} == {(0, 0)} and len(done) == len(REPORTS)
