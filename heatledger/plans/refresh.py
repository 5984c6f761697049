"""Keeping the published climate reports current as new readings are delivered.

Every delivery has its own folder in each zone, ``delivery=<number>``:

* ``raw/<dataset>``: the rows as delivered, as header CSV;
* ``clean/<dataset>``: the typed, readable rows;
* ``sums/<dataset>``: their sums and counts per place and year.

Nine reports add up the sums of all deliveries, so a run reads only its own
rows however long the record is.  ``temperature_rank`` numbers every reading
and goes through the cleaned zone again.  A delivery that is run again, after a
success or a stop part way, replaces its own folders with the same rows and so
counts once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heatledger.functions import iso_date
from heatledger.operators import reports
from heatledger.plans.pipelines import CLEANERS, DATASETS, REPORTS, publish_report
from heatledger.sources.csv import csv_scan, csv_sink
from heatledger.sources.tables import read_table, run_dir, write_table

# What each dataset's sums are kept for, and of which measure.
SUMS = {
    "country_temps": (["Country"], "AverageTemperature"),
    "city_temps": (["City", "Country", "Latitude", "Longitude"], "AverageTemperature"),
    "global_temps": ([], "LandAndOceanAverageTemperature"),
}


def add_delivery(spark: SparkSession, delivery: int, new: DataFrame, dataset: str, zones: str) -> int:
    """Bring one dataset's new rows into the raw zone, the cleaned zone and the sums; returns how many rows came."""
    raw, clean, sums = (f"{zones.rstrip('/')}/{zone}/{dataset}/delivery={delivery:d}" for zone in ("raw", "clean", "sums"))
    csv_sink(new, raw)
    came = Observation()
    landed = csv_scan(spark, raw).observe(came, F.count(F.lit(1)).alias("rows"))
    write_table(CLEANERS[dataset](landed), clean)
    keys, value = SUMS[dataset]
    write_table(reports.yearly_sums(spark.read.parquet(clean), keys, value), sums)
    return came.get["rows"]


def refresh_reports(spark: SparkSession, delivery: int, new: Mapping[str, DataFrame], zones: str, target: dict) -> DataFrame:
    """Add one delivery of the three monthly datasets and bring the ten published reports up to date.

    ``new`` maps each dataset to its new rows; ``zones`` and ``target`` (see ``publish_report``) stay the same from
    delivery to delivery.  Returns delivery, report, new_rows (raw rows that came for the report's dataset) and rows (of
    the published table).
    """
    came = {dataset: add_delivery(spark, delivery, new[dataset], dataset, zones) for dataset in DATASETS}
    done = []
    for name, (dataset, report) in REPORTS.items():
        if name == "temperature_rank":
            current = report(spark.read.parquet(f"{zones.rstrip('/')}/clean/{dataset}"))
        else:
            current = report(spark.read.parquet(f"{zones.rstrip('/')}/sums/{dataset}"), rows="rows")
        done.append((delivery, name, came[dataset], publish_report(current, target, name).count()))
    return spark.createDataFrame(done, "delivery int, report string, new_rows bigint, rows bigint")


def deliver_by_year(spark: SparkSession, root: str, zones: str, target: dict, starts: tuple[int, ...]) -> DataFrame:
    """Load the datasets under ``root`` in deliveries that begin with the years ``starts``; the first takes all earlier and undated rows."""
    year = F.coalesce(F.year(iso_date(F.col("dt"))), F.lit(0))
    bounds = [None, *starts, None]
    out = None
    for number, (first, end) in enumerate(zip(bounds, bounds[1:]), start=1):
        due = F.lit(True) if end is None else year < end
        if first is not None:
            # The text comparison is implied; it lets the reader skip row groups, and most dates go unparsed.
            due = (F.col("dt") >= F.lit(f"{first:04d}")) & (year >= first) & due
        done = refresh_reports(spark, number, {d: read_table(spark, root, d).where(due) for d in DATASETS}, zones, target)
        out = done if out is None else out.unionByName(done)
    return out


def batch_reports_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The record up to 1999, then two decades of new readings, each refreshing the same ten report tables."""
    zones = run_dir(spark, "batch_reports_refresh")
    return deliver_by_year(spark, root, zones, {"format": "parquet", "path": f"{zones}/reports"}, starts=(2000, 2010))
