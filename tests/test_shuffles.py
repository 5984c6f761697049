"""How many rows the analyses of long series send between tasks: one per site and year, not one per reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatledger.operators import homogeneity, quality, reports, sites, spatial

YEARS = range(1941, 1991)
MONTHS = 12 * len(YEARS)


def _shuffled(df) -> int:
    """Rows that the exchanges of ``df`` write while it is collected."""
    return _counted(df, "shuffleRecordsWritten")


def _counted(df, name: str, operator: str = "") -> int:
    """Sum of the metric ``name`` over the steps of ``df``, or those called ``operator``, while it is collected."""
    df.collect()

    def rows(node) -> int:
        metric = node.metrics().get(name if operator in node.nodeName() else "")
        children = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(rows(children.apply(i)) for i in range(children.size()))

    return rows(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def whole_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def series(spark):
    """Four sites and their country, fifty years each, in one file part."""
    month = F.col("id") % MONTHS
    dt = F.format_string("%04d-%02d-01", (month / 12).cast("int") + YEARS[0], (month % 12 + 1).cast("int"))
    reading = F.round(10 + 8 * F.sin(month * 0.5236) + F.col("id") % 7, 3).cast("string").alias("AverageTemperature")
    site = (F.col("id") / MONTHS).cast("int").cast("string")
    city = spark.range(0, 4 * MONTHS, 1, 1).select(dt.alias("dt"), reading, F.concat(F.lit("C"), site).alias("City"), F.lit("K").alias("Country"), F.concat(site, F.lit("N")).alias("Latitude"), F.lit("5E").alias("Longitude"))
    return city, spark.range(0, MONTHS, 1, 1).select(dt.alias("dt"), (month % 5).cast("string").alias("AverageTemperature"), F.lit("K").alias("Country"))


@pytest.mark.parametrize("analysis", [
    sites.city_year_mean, sites.site_anomaly_by_year, sites.record_high_months_per_site, sites.site_extremes,
    sites.longest_gap_per_site, sites.fill_missing_months, spatial.gridded_land_anomaly,
])
def test_site_analyses_shuffle_years(whole_plans, series, analysis):
    city, _ = series
    gaps = city.where("dt NOT LIKE '1960%'")
    sent = _shuffled(analysis(gaps))
    assert sent < 4 * MONTHS / 3


@pytest.mark.parametrize("analysis", [homogeneity.yearly_departures, homogeneity.site_series_breaks])
def test_breaks_shuffle_years(whole_plans, series, analysis):
    assert _shuffled(analysis(*series)) < 4 * MONTHS / 3


def test_duplicates_are_shuffled_once(whole_plans, series):
    city, _ = series
    assert _shuffled(quality.duplicate_city_readings(city.union(city.limit(3)))) <= 4 * MONTHS + 10


@pytest.fixture
def distinct_readings(spark):
    return spark.range(0, 2000, 1, 1).select((F.col("id") % 4).cast("string").alias("City"), F.col("id").cast("double").alias("AverageTemperature"))


def test_ranked_readings_are_shuffled_once(whole_plans, distinct_readings):
    assert _shuffled(reports.temperature_rank(distinct_readings)) <= 2000 + 20


def test_ranking_keeps_no_table_of_all_readings_in_memory(whole_plans, distinct_readings):
    assert _counted(reports.temperature_rank(distinct_readings), "numOutputRows", "HashAggregate") <= 20
