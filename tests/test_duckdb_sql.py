"""Every query with a DuckDB statement returns exactly the rows DuckDB computes from it.

Runs on the sf0.01 tables and on the small tables with nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import pytest

from heatledger.operators import duckdb_sql
from heatledger.plans import batch_jobs, pipelines
from tests.compare import assert_same_rows, duck

CASES = [
    ("clean_country_zone", pipelines.clean_country_zone, duckdb_sql.CLEAN_COUNTRY_ZONE_SQL),
    ("clean_city_zone", pipelines.clean_city_zone, duckdb_sql.CLEAN_CITY_ZONE_SQL),
    ("clean_global_zone", pipelines.clean_global_zone, duckdb_sql.CLEAN_GLOBAL_ZONE_SQL),
    ("country_decade_mean", batch_jobs.country_decade_mean, duckdb_sql.COUNTRY_DECADE_MEAN_SQL),
    ("country_year_mean", batch_jobs.country_year_mean, duckdb_sql.COUNTRY_YEAR_MEAN_SQL),
    ("city_decade_mean", batch_jobs.city_decade_mean, duckdb_sql.CITY_DECADE_MEAN_SQL),
    ("top_warming_countries", batch_jobs.top_warming_countries, duckdb_sql.TOP_WARMING_COUNTRIES_SQL),
    ("top_city_deviations", batch_jobs.top_city_deviations, duckdb_sql.TOP_CITY_DEVIATIONS_SQL),
    ("warmest_century", batch_jobs.warmest_century, duckdb_sql.WARMEST_CENTURY_SQL),
    ("hottest_sites_by_hemisphere", batch_jobs.hottest_sites_by_hemisphere, duckdb_sql.HOTTEST_SITES_BY_HEMISPHERE_SQL),
    ("hottest_years", batch_jobs.hottest_years, duckdb_sql.HOTTEST_YEARS_SQL),
    ("country_measurement_counts", batch_jobs.country_measurement_counts, duckdb_sql.COUNTRY_MEASUREMENT_COUNTS_SQL),
    ("temperature_rank", batch_jobs.temperature_rank, duckdb_sql.TEMPERATURE_RANK_SQL),
    ("temperature_rank_text", batch_jobs.temperature_rank_text, duckdb_sql.TEMPERATURE_RANK_TEXT_SQL),
    ("country_monthly_normals", batch_jobs.country_monthly_normals, duckdb_sql.COUNTRY_MONTHLY_NORMALS_SQL),
    ("country_anomalies", batch_jobs.country_anomalies, duckdb_sql.COUNTRY_ANOMALIES_SQL),
    ("country_warming_trend", batch_jobs.country_warming_trend, duckdb_sql.COUNTRY_WARMING_TREND_SQL),
    ("countries_warming_faster_than_land", batch_jobs.countries_warming_faster_than_land, duckdb_sql.COUNTRIES_WARMING_FASTER_THAN_LAND_SQL),
    ("global_decade_means", batch_jobs.global_decade_means, duckdb_sql.GLOBAL_DECADE_MEANS_SQL),
    ("global_diurnal_range_by_year", batch_jobs.global_diurnal_range_by_year, duckdb_sql.GLOBAL_DIURNAL_RANGE_BY_YEAR_SQL),
    ("country_temperature_extremes_by_decade", batch_jobs.country_temperature_extremes_by_decade, duckdb_sql.COUNTRY_TEMPERATURE_EXTREMES_BY_DECADE_SQL),
    ("warmest_decade_per_country", batch_jobs.warmest_decade_per_country, duckdb_sql.WARMEST_DECADE_PER_COUNTRY_SQL),
    ("decade_over_decade_change", batch_jobs.decade_over_decade_change, duckdb_sql.DECADE_OVER_DECADE_CHANGE_SQL),
    ("rolling_12_month_country_mean", batch_jobs.rolling_12_month_country_mean, duckdb_sql.ROLLING_12_MONTH_COUNTRY_MEAN_SQL),
    ("country_rank_by_year", batch_jobs.country_rank_by_year, duckdb_sql.COUNTRY_RANK_BY_YEAR_SQL),
    ("hottest_month_per_country", batch_jobs.hottest_month_per_country, duckdb_sql.HOTTEST_MONTH_PER_COUNTRY_SQL),
    ("country_century_pivot", batch_jobs.country_century_pivot, duckdb_sql.COUNTRY_CENTURY_PIVOT_SQL),
    ("country_decade_rollup", batch_jobs.country_decade_rollup, duckdb_sql.COUNTRY_DECADE_ROLLUP_SQL),
    ("coverage_by_country_decade", batch_jobs.coverage_by_country_decade, duckdb_sql.COVERAGE_BY_COUNTRY_DECADE_SQL),
    ("city_year_mean", batch_jobs.city_year_mean, duckdb_sql.CITY_YEAR_MEAN_SQL),
    ("site_anomaly_by_year", batch_jobs.site_anomaly_by_year, duckdb_sql.SITE_ANOMALY_BY_YEAR_SQL),
    ("site_warming_trend", batch_jobs.site_warming_trend, duckdb_sql.SITE_WARMING_TREND_SQL),
    ("record_high_months_per_site", batch_jobs.record_high_months_per_site, duckdb_sql.RECORD_HIGH_MONTHS_PER_SITE_SQL),
    ("site_extremes", batch_jobs.site_extremes, duckdb_sql.SITE_EXTREMES_SQL),
    ("hemisphere_year_mean", batch_jobs.hemisphere_year_mean, duckdb_sql.HEMISPHERE_YEAR_MEAN_SQL),
    ("latitude_band_decade_mean", batch_jobs.latitude_band_decade_mean, duckdb_sql.LATITUDE_BAND_DECADE_MEAN_SQL),
    ("city_vs_country_monthly_gap", batch_jobs.city_vs_country_monthly_gap, duckdb_sql.CITY_VS_COUNTRY_MONTHLY_GAP_SQL),
    ("seasonal_amplitude_per_site", batch_jobs.seasonal_amplitude_per_site, duckdb_sql.SEASONAL_AMPLITUDE_PER_SITE_SQL),
    ("namesake_cities", batch_jobs.namesake_cities, duckdb_sql.NAMESAKE_CITIES_SQL),
    ("sites_per_country", batch_jobs.sites_per_country, duckdb_sql.SITES_PER_COUNTRY_SQL),
    ("countries_without_sites", batch_jobs.countries_without_sites, duckdb_sql.COUNTRIES_WITHOUT_SITES_SQL),
    ("temperature_histogram", batch_jobs.temperature_histogram, duckdb_sql.TEMPERATURE_HISTOGRAM_SQL),
    ("quarantine_bad_temperatures", pipelines.quarantine_bad_temperatures, duckdb_sql.QUARANTINE_BAD_TEMPERATURES_SQL),
    ("validate_site_coordinates", batch_jobs.validate_site_coordinates, duckdb_sql.VALIDATE_SITE_COORDINATES_SQL),
    ("duplicate_city_readings", batch_jobs.duplicate_city_readings, duckdb_sql.DUPLICATE_CITY_READINGS_SQL),
    ("conflicting_weather_readings", batch_jobs.conflicting_weather_readings, duckdb_sql.CONFLICTING_WEATHER_READINGS_SQL),
    ("implausible_weather_readings", batch_jobs.implausible_weather_readings, duckdb_sql.IMPLAUSIBLE_WEATHER_READINGS_SQL),
    ("daily_weather_summary", batch_jobs.daily_weather_summary, duckdb_sql.DAILY_WEATHER_SUMMARY_SQL),
    ("weather_condition_shares", batch_jobs.weather_condition_shares, duckdb_sql.WEATHER_CONDITION_SHARES_SQL),
    ("windiest_hours_per_city", batch_jobs.windiest_hours_per_city, duckdb_sql.WINDIEST_HOURS_PER_CITY_SQL),
    ("land_raw_zone", pipelines.land_raw_zone, duckdb_sql.LAND_RAW_ZONE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, job, sql, scale):
    from tests.conftest import data_dir

    root = data_dir(scale)
    got = job(spark, root).collect()
    want = duck(root, sql)
    assert_same_rows(got, want, f"{name}@{scale}")
