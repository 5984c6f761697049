"""Zone-writing jobs: landing, cleaning, quarantines, publishing and the full batch run.

Functions named ``*_to`` take explicit folders and are what a deployment
calls.  The ``(spark, root)`` jobs below them write under a fresh folder in
the cluster's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.operators import cleaning, homogeneity, quality, reports, weather
from heatledger.sources.csv import csv_scan, land_raw, write_raw
from heatledger.sources.tables import read_table, run_dir, write_table
from heatledger.streaming.decode import message_decode_errors as decode_errors
from heatledger.streaming.publish import encode_messages, read_topic, write_topic

DATASETS = ("city_temps", "country_temps", "global_temps")

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "country_temps": cleaning.clean_country,
    "city_temps": cleaning.clean_city,
    "global_temps": cleaning.clean_global,
}

# The ten published reports: name -> (cleaned dataset it reads, report function).
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "country_decade_mean": ("country_temps", reports.country_decade_mean),
    "country_year_mean": ("country_temps", reports.country_year_mean),
    "top_warming_countries": ("country_temps", reports.top_warming_countries),
    "city_decade_mean": ("city_temps", reports.city_decade_mean),
    "top_city_deviations": ("city_temps", reports.top_city_deviations),
    "warmest_century": ("global_temps", reports.warmest_century),
    "hottest_sites_by_hemisphere": ("city_temps", reports.hottest_sites_by_hemisphere),
    "hottest_years": ("city_temps", reports.hottest_years),
    "country_measurement_counts": ("country_temps", reports.country_measurement_counts),
    "temperature_rank": ("city_temps", reports.temperature_rank),
}


def land_raw_zone_to(spark: SparkSession, root: str, raw_root: str) -> DataFrame:
    """Land the three monthly datasets under ``raw_root`` as header CSV; rows per dataset."""
    return land_raw(spark, {n: read_table(spark, root, n) for n in DATASETS}, raw_root)


def clean_zone_to(spark: SparkSession, raw_root: str, clean_root: str, dataset: str) -> DataFrame:
    """Clean one raw dataset into ``<clean_root>/<dataset>`` (Parquet), replacing it; returns it read back."""
    raw = csv_scan(spark, f"{raw_root.rstrip('/')}/{dataset}")
    path = f"{clean_root.rstrip('/')}/{dataset}"
    write_table(CLEANERS[dataset](raw), path)
    return spark.read.parquet(path)


def publish_report(df: DataFrame, target: dict, name: str) -> DataFrame:
    """Publish one report as a table replaced whole; returns the published table read back.

    ``target`` is ``{"format": "parquet", "path": folder}`` or
    ``{"format": "jdbc", "url": ..., "properties": {...}}``.
    """
    if target.get("format") == "jdbc":
        from heatledger.sources.jdbc import jdbc_read, jdbc_sink

        jdbc_sink(df, target["url"], name, target.get("properties", {}))
        return jdbc_read(df.sparkSession, target["url"], name, target.get("properties", {}))
    path = f"{target['path'].rstrip('/')}/{name}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def batch_pipeline(spark: SparkSession, root: str, zones: str, target: dict) -> DataFrame:
    """Land, clean, then compute and publish the ten reports; one row per report with its row count.

    Reports are published one after another; a failure leaves the tables
    already published in this run in place, and a rerun replaces every table
    with identical content.
    """
    raw_root, clean_root = f"{zones}/raw", f"{zones}/clean"
    write_raw({n: read_table(spark, root, n) for n in DATASETS}, raw_root)
    cleaned = {d: clean_zone_to(spark, raw_root, clean_root, d) for d in DATASETS}
    counts = []
    for name, (dataset, report) in REPORTS.items():
        published = publish_report(report(cleaned[dataset]), target, name)
        n = published.count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "report string, rows bigint")


# Jobs of (spark, root), writing under the shared folder.


def land_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    return land_raw_zone_to(spark, root, f"{run_dir(spark, 'land_raw_zone')}/raw")


def _clean_job(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    zones = run_dir(spark, f"clean_{dataset}")
    write_raw({dataset: read_table(spark, root, dataset)}, f"{zones}/raw")
    return clean_zone_to(spark, f"{zones}/raw", f"{zones}/clean", dataset)


def clean_country_zone(spark: SparkSession, root: str) -> DataFrame:
    return _clean_job(spark, root, "country_temps")


def clean_city_zone(spark: SparkSession, root: str) -> DataFrame:
    return _clean_job(spark, root, "city_temps")


def clean_global_zone(spark: SparkSession, root: str) -> DataFrame:
    return _clean_job(spark, root, "global_temps")


def batch_reports_run(spark: SparkSession, root: str) -> DataFrame:
    zones = run_dir(spark, "batch_reports_run")
    return batch_pipeline(spark, root, zones, {"format": "parquet", "path": f"{zones}/reports"})


def quarantine_bad_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Write unreadable or impossible city temperatures to a quarantine table; return it."""
    path = f"{run_dir(spark, 'quarantine_bad_temperatures')}/quarantine"
    write_table(quality.quarantine_bad_temperatures(read_table(spark, root, "city_temps")), path)
    return spark.read.parquet(path)


def message_decode_errors(spark: SparkSession, root: str) -> DataFrame:
    """Write messages that do not decode cleanly to a quarantine table; return it."""
    path = f"{run_dir(spark, 'message_decode_errors')}/quarantine"
    write_table(decode_errors(read_table(spark, root, "weather_messages")), path)
    return spark.read.parquet(path)


def publish_weather_messages(spark: SparkSession, root: str) -> DataFrame:
    """Encode every reading as a keyed message, write them to a topic folder, return them as text."""
    msgs = encode_messages(read_table(spark, root, "weather_readings"), spread=True)
    folder = f"{run_dir(spark, 'publish_weather_messages')}/topic"
    write_topic(msgs, {"format": "files", "path": folder})
    return read_topic(spark, folder)


def homogenised_site_series(spark: SparkSession, root: str) -> DataFrame:
    """Write every site's series without the jumps of its instruments as a table; return the corrected stretches."""
    folder, city = run_dir(spark, "homogenised_site_series"), read_table(spark, root, "city_temps")
    write_table(homogeneity.site_segments(city, read_table(spark, root, "country_temps")), f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")
    write_table(homogeneity.corrected_series(city, segments), f"{folder}/series")
    return segments


def typical_weather_year(spark: SparkSession, root: str) -> DataFrame:
    """Write all readings of each city's most typical months as one table; return the months chosen."""
    folder, readings = run_dir(spark, "typical_weather_year"), read_table(spark, root, "weather_readings")
    write_table(weather.typical_months(readings), f"{folder}/months")
    months = spark.read.parquet(f"{folder}/months")
    day = weather.utc_day(F.col(weather.TS))
    dated = readings.withColumns({"month": F.month(day), "year": F.year(day)})
    write_table(dated.join(months.select(weather.CITY, "month", "year"), [weather.CITY, "month", "year"]).select(*readings.columns), f"{folder}/readings")
    return months
