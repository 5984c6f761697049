"""Batch jobs over the landed tables, each ``(spark, root) -> DataFrame``.

``root`` is the folder holding ``<table>.parquet`` datasets.  A job reads the
tables it needs, applies cleaning where the report is defined on cleaned
rows, and returns the report lazily; the caller decides when to act.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.operators import approx, cleaning, climate, homogeneity, learning, quality, reports, sites, spatial, weather
from heatledger.streaming import arrivals, decode
from heatledger.sources.tables import read_table


def _country(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_country(read_table(spark, root, "country_temps"))


def _city(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_city(read_table(spark, root, "city_temps"))


def _global(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_global(read_table(spark, root, "global_temps"))


def country_decade_mean(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_decade_mean(_country(spark, root))


def country_year_mean(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_year_mean(_country(spark, root))


def top_warming_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_warming_countries(_country(spark, root))


def city_decade_mean(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_decade_mean(_city(spark, root))


def top_city_deviations(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_city_deviations(_city(spark, root))


def warmest_century(spark: SparkSession, root: str) -> DataFrame:
    return reports.warmest_century(_global(spark, root))


def hottest_sites_by_hemisphere(spark: SparkSession, root: str) -> DataFrame:
    return reports.hottest_sites_by_hemisphere(_city(spark, root))


def hottest_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.hottest_years(_city(spark, root))


def country_measurement_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_measurement_counts(_country(spark, root))


def temperature_rank(spark: SparkSession, root: str) -> DataFrame:
    return reports.temperature_rank(_city(spark, root))


def temperature_rank_text(spark: SparkSession, root: str) -> DataFrame:
    """The ranking on the stored temperature text, compared byte by byte (so -1.5 sorts before -12.0)."""
    raw = read_table(spark, root, "city_temps")
    readable = raw.where(cleaning.numeral(F.col("AverageTemperature")).isNotNull())
    return reports.temperature_rank(readable)


# Country and global series analyses.


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def country_monthly_normals(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_monthly_normals(_raw(spark, root, "country_temps"))


def country_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_anomalies(_raw(spark, root, "country_temps"))


def country_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_warming_trend(_raw(spark, root, "country_temps"))


def countries_warming_faster_than_land(spark: SparkSession, root: str) -> DataFrame:
    return climate.countries_warming_faster_than_land(_raw(spark, root, "country_temps"), _raw(spark, root, "global_temps"))


def global_decade_means(spark: SparkSession, root: str) -> DataFrame:
    return climate.global_decade_means(_raw(spark, root, "global_temps"))


def global_diurnal_range_by_year(spark: SparkSession, root: str) -> DataFrame:
    return climate.global_diurnal_range_by_year(_raw(spark, root, "global_temps"))


def warmest_decade_per_country(spark: SparkSession, root: str) -> DataFrame:
    return climate.warmest_decade_per_country(_raw(spark, root, "country_temps"))


def decade_over_decade_change(spark: SparkSession, root: str) -> DataFrame:
    return climate.decade_over_decade_change(_raw(spark, root, "country_temps"))


def rolling_12_month_country_mean(spark: SparkSession, root: str) -> DataFrame:
    return climate.rolling_12_month_country_mean(_raw(spark, root, "country_temps"))


def country_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_rank_by_year(_raw(spark, root, "country_temps"))


def hottest_month_per_country(spark: SparkSession, root: str) -> DataFrame:
    return climate.hottest_month_per_country(_raw(spark, root, "country_temps"))


def country_century_pivot(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_century_pivot(_raw(spark, root, "country_temps"))


def country_decade_rollup(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_decade_rollup(_raw(spark, root, "country_temps"))


def coverage_by_country_decade(spark: SparkSession, root: str) -> DataFrame:
    return climate.coverage_by_country_decade(_raw(spark, root, "country_temps"))


# Site analyses of the city series.


def city_year_mean(spark: SparkSession, root: str) -> DataFrame:
    return sites.city_year_mean(_raw(spark, root, "city_temps"))


def site_anomaly_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sites.site_anomaly_by_year(_raw(spark, root, "city_temps"))


def site_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    return sites.site_warming_trend(_raw(spark, root, "city_temps"))


def record_high_months_per_site(spark: SparkSession, root: str) -> DataFrame:
    return sites.record_high_months_per_site(_raw(spark, root, "city_temps"))


def site_extremes(spark: SparkSession, root: str) -> DataFrame:
    return sites.site_extremes(_raw(spark, root, "city_temps"))


def hemisphere_year_mean(spark: SparkSession, root: str) -> DataFrame:
    return sites.hemisphere_year_mean(_raw(spark, root, "city_temps"))


def latitude_band_decade_mean(spark: SparkSession, root: str) -> DataFrame:
    return sites.latitude_band_decade_mean(_raw(spark, root, "city_temps"))


def nearest_neighbour_sites(spark: SparkSession, root: str) -> DataFrame:
    return spatial.nearest_neighbour_sites(_raw(spark, root, "city_temps"))


def city_vs_country_monthly_gap(spark: SparkSession, root: str) -> DataFrame:
    return sites.city_vs_country_monthly_gap(_raw(spark, root, "city_temps"), _raw(spark, root, "country_temps"))


def seasonal_amplitude_per_site(spark: SparkSession, root: str) -> DataFrame:
    return sites.seasonal_amplitude_per_site(_raw(spark, root, "city_temps"))


def longest_gap_per_site(spark: SparkSession, root: str) -> DataFrame:
    return sites.longest_gap_per_site(_raw(spark, root, "city_temps"))


def fill_missing_months(spark: SparkSession, root: str) -> DataFrame:
    return sites.fill_missing_months(_raw(spark, root, "city_temps"))


def namesake_cities(spark: SparkSession, root: str) -> DataFrame:
    return sites.namesake_cities(_raw(spark, root, "city_temps"))


def sites_per_country(spark: SparkSession, root: str) -> DataFrame:
    return sites.sites_per_country(_raw(spark, root, "city_temps"))


def countries_without_sites(spark: SparkSession, root: str) -> DataFrame:
    return sites.countries_without_sites(_raw(spark, root, "country_temps"), _raw(spark, root, "city_temps"))


def temperature_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sites.temperature_histogram(_raw(spark, root, "city_temps"))


def country_temperature_extremes_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return climate.country_temperature_extremes_by_decade(_raw(spark, root, "country_temps"))


def gridded_land_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return spatial.gridded_land_anomaly(_raw(spark, root, "city_temps"))


def site_series_breaks(spark: SparkSession, root: str) -> DataFrame:
    return homogeneity.site_series_breaks(_raw(spark, root, "city_temps"), _raw(spark, root, "country_temps"))


# Data quality.


def validate_site_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_site_coordinates(_raw(spark, root, "city_temps"))


def duplicate_city_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_city_readings(_raw(spark, root, "city_temps"))


def conflicting_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_weather_readings(_raw(spark, root, "weather_readings"))


def implausible_weather_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.implausible_weather_readings(_raw(spark, root, "weather_readings"))


# Hourly weather readings.


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    return weather.daily_weather_summary(_raw(spark, root, "weather_readings"))


def weather_condition_shares(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_condition_shares(_raw(spark, root, "weather_readings"))


def windiest_hours_per_city(spark: SparkSession, root: str) -> DataFrame:
    return weather.windiest_hours_per_city(_raw(spark, root, "weather_readings"))


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    return weather.heat_waves(_raw(spark, root, "weather_readings"))


# Sketches.


def approx_city_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_city_quantiles(_raw(spark, root, "city_temps"))


def approx_distinct_sites_per_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_sites_per_country(_raw(spark, root, "city_temps"))


def approx_top_city_names(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_city_names(_raw(spark, root, "city_temps"))


# Models.


def site_climate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.site_climate_clusters(_raw(spark, root, "city_temps"))


def monthly_temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learning.monthly_temperature_forecast(_raw(spark, root, "country_temps"))


def weather_condition_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.weather_condition_classifier(_raw(spark, root, "weather_readings"))


# Message log analyses (batch over the recorded topic).


def decode_weather_messages(spark: SparkSession, root: str) -> DataFrame:
    return decode.decode_observations(_raw(spark, root, "weather_messages"))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.late_messages(_raw(spark, root, "weather_messages"))


def pressure_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    return arrivals.pressure_drop_alerts(_raw(spark, root, "weather_messages"))
