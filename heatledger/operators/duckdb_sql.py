"""DuckDB statements of what the batch operators return, used to test them.

Each constant states, over the landed tables registered as views under
their own names, what one operator returns.  They share the same reading
rules as the operators: a measure counts when its trimmed text is a decimal
numeral, and ``dt`` must be a real ``YYYY-MM-DD`` date.
"""

from __future__ import annotations


def _num(c: str) -> str:
    """A text column as a double when its trimmed text is a decimal numeral, else null."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST(trim({c}) AS DOUBLE) END)"
    )


def _date(c: str = "dt") -> str:
    """A ``YYYY-MM-DD`` text column as a date, null when malformed or not a real date."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


_T = _num("AverageTemperature")
_D = _date()

# Readable country rows with a date and a country.
_COUNTRY_ROWS = f"(SELECT Country, dt, {_T} AS t, {_D} AS d FROM country_temps) WHERE t IS NOT NULL AND d IS NOT NULL AND Country IS NOT NULL"
# Readable city rows with a date.
_CITY_ROWS = f"(SELECT City, Country, Latitude, Longitude, dt, {_T} AS t, {_D} AS d FROM city_temps) WHERE t IS NOT NULL AND d IS NOT NULL"

CLEAN_COUNTRY_ZONE_SQL = f"SELECT dt, {_T} AS AverageTemperature, Country FROM country_temps WHERE {_T} IS NOT NULL"

CLEAN_CITY_ZONE_SQL = (
    f"SELECT dt, {_T} AS AverageTemperature, City, Country, Latitude, Longitude FROM city_temps WHERE {_T} IS NOT NULL"
)

CLEAN_GLOBAL_ZONE_SQL = f"""
SELECT dt, {_num('LandAverageTemperature')} AS LandAverageTemperature, {_num('LandMaxTemperature')} AS LandMaxTemperature,
       {_num('LandMinTemperature')} AS LandMinTemperature, {_num('LandAndOceanAverageTemperature')} AS LandAndOceanAverageTemperature
FROM global_temps
WHERE {_num('LandAverageTemperature')} IS NOT NULL AND {_num('LandAndOceanAverageTemperature')} IS NOT NULL
"""

COUNTRY_DECADE_MEAN_SQL = f"""
SELECT CAST(floor(year({_D}) / 10) * 10 AS BIGINT) AS Decade, Country, avg({_T}) AS AverageTemperature
FROM country_temps WHERE {_T} IS NOT NULL
GROUP BY ALL ORDER BY Country NULLS FIRST, Decade NULLS FIRST
"""

COUNTRY_YEAR_MEAN_SQL = f"""
SELECT CAST(year({_D}) AS INTEGER) AS Year, Country, avg({_T}) AS AverageTemperature
FROM country_temps WHERE {_T} IS NOT NULL
GROUP BY ALL ORDER BY Country NULLS FIRST, Year NULLS FIRST
"""

CITY_DECADE_MEAN_SQL = f"""
SELECT CAST(floor(year({_D}) / 10) * 10 AS BIGINT) AS Decade, City, avg({_T}) AS AverageTemperature
FROM city_temps WHERE {_T} IS NOT NULL
GROUP BY ALL ORDER BY City NULLS FIRST, Decade NULLS FIRST
"""

TOP_WARMING_COUNTRIES_SQL = f"""
WITH r AS (SELECT Country, {_T} AS t, year({_D}) AS y FROM country_temps),
a AS (SELECT Country, avg(t) AS AverageTempInFirst50 FROM r WHERE t IS NOT NULL AND y BETWEEN 1913 AND 1963 GROUP BY Country),
b AS (SELECT Country, avg(t) AS AverageTempInSecond50 FROM r WHERE t IS NOT NULL AND y BETWEEN 1963 AND 2013 GROUP BY Country)
SELECT Country, AverageTempInFirst50, AverageTempInSecond50, AverageTempInSecond50 - AverageTempInFirst50 AS TemperatureDifference
FROM a JOIN b USING (Country)
ORDER BY TemperatureDifference DESC, Country LIMIT 10
"""

TOP_CITY_DEVIATIONS_SQL = f"""
WITH r AS (SELECT City, Country, {_T} AS t FROM city_temps WHERE {_T} IS NOT NULL AND Country IS NOT NULL),
c AS (SELECT Country, City, avg(t) AS AverageTempByCity FROM r GROUP BY ALL),
k AS (SELECT Country, avg(t) AS AverageTempByCountry FROM r GROUP BY ALL)
SELECT Country, City, AverageTempByCity, AverageTempByCountry, AverageTempByCity - AverageTempByCountry AS TempDifference
FROM c JOIN k USING (Country)
ORDER BY TempDifference DESC, Country, City LIMIT 10
"""

COUNTRY_TEMPERATURE_EXTREMES_BY_DECADE_SQL = f"""
WITH r AS (SELECT Country, CAST(floor(year({_D}) / 10) * 10 AS BIGINT) AS Decade, {_T} AS t, dt FROM country_temps
           WHERE Country IS NOT NULL AND {_D} IS NOT NULL AND {_T} BETWEEN -90 AND 60),
m AS (SELECT Country, Decade, max(t) AS max_temp, min(t) AS min_temp FROM r GROUP BY ALL)
SELECT Country, Decade, max_temp, min(dt) FILTER (t = max_temp) AS max_dt, min_temp, min(dt) FILTER (t = min_temp) AS min_dt
FROM r JOIN m USING (Country, Decade) GROUP BY Country, Decade, max_temp, min_temp
"""

WARMEST_CENTURY_SQL = f"""
SELECT CAST(floor(year({_D}) / 100) AS BIGINT) AS Century, avg({_num('LandAndOceanAverageTemperature')}) AS LandAndOceanAverageTemperature
FROM global_temps
WHERE {_num('LandAverageTemperature')} IS NOT NULL AND {_num('LandAndOceanAverageTemperature')} IS NOT NULL
GROUP BY ALL ORDER BY LandAndOceanAverageTemperature DESC, Century NULLS FIRST LIMIT 1
"""

HOTTEST_SITES_BY_HEMISPHERE_SQL = f"""
WITH s AS (
  SELECT City, Country, Latitude, Longitude, avg({_T}) AS AverageTemperature,
         CASE WHEN Latitude LIKE '%N' THEN 0 WHEN Latitude LIKE '%S' THEN 1 END AS h
  FROM city_temps WHERE {_T} IS NOT NULL AND (Latitude LIKE '%N' OR Latitude LIKE '%S')
  GROUP BY City, Country, Latitude, Longitude),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY AverageTemperature DESC, City NULLS FIRST, Country NULLS FIRST,
                                   Latitude NULLS FIRST, Longitude NULLS FIRST) AS rn FROM s)
SELECT City, Country, substr(Latitude, 1, length(Latitude) - 1) AS Latitude,
       substr(Longitude, 1, length(Longitude) - 1) AS Longitude, AverageTemperature
FROM r WHERE rn <= 10 ORDER BY h, rn
"""

HOTTEST_YEARS_SQL = f"""
SELECT CAST(year({_D}) AS INTEGER) AS Year, avg({_T}) AS AverageTempByYear
FROM city_temps WHERE {_T} IS NOT NULL
GROUP BY ALL ORDER BY AverageTempByYear DESC, Year NULLS FIRST LIMIT 10
"""

COUNTRY_MEASUREMENT_COUNTS_SQL = f"""
SELECT Country, count(Country) AS Measurements
FROM country_temps WHERE {_T} IS NOT NULL AND year({_D}) > 1850
GROUP BY Country
"""

TEMPERATURE_RANK_SQL = f"""
SELECT City, t AS AverageTemperature, CAST(row_number() OVER (PARTITION BY City ORDER BY t) AS INTEGER) AS TemperatureRank
FROM (SELECT City, {_T} AS t FROM city_temps) WHERE t IS NOT NULL
"""

TEMPERATURE_RANK_TEXT_SQL = f"""
SELECT City, AverageTemperature,
       CAST(row_number() OVER (PARTITION BY City ORDER BY AverageTemperature) AS INTEGER) AS TemperatureRank
FROM city_temps WHERE {_T} IS NOT NULL
"""

COUNTRY_MONTHLY_NORMALS_SQL = f"""
SELECT Country, CAST(month(d) AS INTEGER) AS month, avg(t) AS normal, count(*) AS readings
FROM {_COUNTRY_ROWS} AND year(d) BETWEEN 1951 AND 1980
GROUP BY ALL
"""

COUNTRY_ANOMALIES_SQL = f"""
WITH r AS (SELECT * FROM {_COUNTRY_ROWS}),
n AS (SELECT Country, month(d) AS m, avg(t) AS normal FROM r WHERE year(d) BETWEEN 1951 AND 1980 GROUP BY ALL)
SELECT r.Country, r.dt, r.t AS AverageTemperature, r.t - n.normal AS anomaly
FROM r JOIN n ON r.Country = n.Country AND month(r.d) = n.m
"""

COUNTRY_WARMING_TREND_SQL = f"""
WITH y AS (SELECT Country, year(d) AS yr, avg(t) AS m FROM {_COUNTRY_ROWS} AND year(d) BETWEEN 1900 AND 2013 GROUP BY ALL)
SELECT Country, CAST(count(*) AS INTEGER) AS years, 100 * regr_slope(m, yr) AS slope_per_century
FROM y GROUP BY Country HAVING count(*) >= 10
"""

COUNTRIES_WARMING_FASTER_THAN_LAND_SQL = f"""
WITH y AS (SELECT Country, year(d) AS yr, avg(t) AS m FROM {_COUNTRY_ROWS} AND year(d) BETWEEN 1900 AND 2013 GROUP BY ALL),
c AS (SELECT Country, 100 * regr_slope(m, yr) AS slope_per_century FROM y GROUP BY Country HAVING count(*) >= 10),
g AS (SELECT year(d) AS yr, avg(t) AS m
      FROM (SELECT {_num('LandAverageTemperature')} AS t, {_D} AS d FROM global_temps)
      WHERE t IS NOT NULL AND d IS NOT NULL AND year(d) BETWEEN 1900 AND 2013 GROUP BY ALL),
gs AS (SELECT 100 * regr_slope(m, yr) AS global_slope_per_century FROM g)
SELECT Country, slope_per_century, global_slope_per_century FROM c, gs WHERE slope_per_century > global_slope_per_century
"""

GLOBAL_DECADE_MEANS_SQL = f"""
SELECT CAST(floor(year(d) / 10) * 10 AS BIGINT) AS Decade, avg(l) AS land_mean, avg(o) AS land_ocean_mean,
       count(l) AS land_months, count(o) AS land_ocean_months
FROM (SELECT {_D} AS d, {_num('LandAverageTemperature')} AS l, {_num('LandAndOceanAverageTemperature')} AS o FROM global_temps)
WHERE d IS NOT NULL GROUP BY ALL
"""

GLOBAL_DIURNAL_RANGE_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS Year, avg(hi - lo) AS mean_range, count(*) AS months
FROM (SELECT {_D} AS d, {_num('LandMaxTemperature')} AS hi, {_num('LandMinTemperature')} AS lo FROM global_temps)
WHERE d IS NOT NULL AND hi IS NOT NULL AND lo IS NOT NULL GROUP BY ALL
"""

_DECADE_MEANS = f"(SELECT Country, CAST(floor(year(d) / 10) * 10 AS BIGINT) AS Decade, avg(t) AS AverageTemperature FROM {_COUNTRY_ROWS} GROUP BY ALL)"

WARMEST_DECADE_PER_COUNTRY_SQL = f"""
SELECT Country, Decade, AverageTemperature FROM (
  SELECT *, row_number() OVER (PARTITION BY Country ORDER BY AverageTemperature DESC, Decade) AS rn FROM {_DECADE_MEANS})
WHERE rn = 1
"""

DECADE_OVER_DECADE_CHANGE_SQL = f"""
SELECT a.Country, a.Decade, a.AverageTemperature, a.AverageTemperature - b.AverageTemperature AS change
FROM {_DECADE_MEANS} a LEFT JOIN {_DECADE_MEANS} b ON a.Country = b.Country AND b.Decade = a.Decade - 10
"""

ROLLING_12_MONTH_COUNTRY_MEAN_SQL = f"""
WITH m AS (SELECT Country, year(d) * 12 + month(d) - 1 AS mi, sum(t) AS s, count(*) AS n FROM {_COUNTRY_ROWS} GROUP BY ALL)
SELECT a.Country, strftime(make_date(CAST(a.mi // 12 AS INTEGER), CAST(a.mi % 12 + 1 AS INTEGER), 1), '%Y-%m-%d') AS dt,
       sum(b.s) / sum(b.n) AS rolling_mean, CAST(count(*) AS INTEGER) AS months
FROM m a JOIN m b ON a.Country = b.Country AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.Country, a.mi
"""

COUNTRY_RANK_BY_YEAR_SQL = f"""
SELECT Year, Country, AverageTemperature,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY AverageTemperature DESC) AS INTEGER) AS rank
FROM (SELECT CAST(year(d) AS INTEGER) AS Year, Country, avg(t) AS AverageTemperature FROM {_COUNTRY_ROWS} GROUP BY ALL)
"""

HOTTEST_MONTH_PER_COUNTRY_SQL = f"""
SELECT Country, month, AverageTemperature FROM (
  SELECT *, row_number() OVER (PARTITION BY Country ORDER BY AverageTemperature DESC, month) AS rn
  FROM (SELECT Country, CAST(month(d) AS INTEGER) AS month, avg(t) AS AverageTemperature FROM {_COUNTRY_ROWS} GROUP BY ALL))
WHERE rn = 1
"""

COUNTRY_CENTURY_PIVOT_SQL = f"""
SELECT Country,
       avg(t) FILTER (WHERE year(d) BETWEEN 1700 AND 1799) AS c18,
       avg(t) FILTER (WHERE year(d) BETWEEN 1800 AND 1899) AS c19,
       avg(t) FILTER (WHERE year(d) BETWEEN 1900 AND 1999) AS c20,
       avg(t) FILTER (WHERE year(d) BETWEEN 2000 AND 2099) AS c21
FROM {_COUNTRY_ROWS} GROUP BY Country
"""

COUNTRY_DECADE_ROLLUP_SQL = f"""
SELECT Country, Decade, CAST(CASE grouping(Country, Decade) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       avg(t) AS AverageTemperature, count(*) AS readings
FROM (SELECT Country, CAST(floor(year(d) / 10) * 10 AS BIGINT) AS Decade, t FROM {_COUNTRY_ROWS})
GROUP BY ROLLUP (Country, Decade)
"""

COVERAGE_BY_COUNTRY_DECADE_SQL = f"""
SELECT Country, CAST(floor(year(d) / 10) * 10 AS BIGINT) AS Decade, count(*) AS readings, count(DISTINCT dt) AS months
FROM (SELECT Country, dt, {_T} AS t, {_D} AS d FROM country_temps) WHERE t IS NOT NULL AND d IS NOT NULL
GROUP BY ALL
"""

CITY_YEAR_MEAN_SQL = f"""
SELECT City, Country, Latitude, Longitude, CAST(year(d) AS INTEGER) AS Year, avg(t) AS AverageTemperature,
       count(DISTINCT dt) AS months
FROM {_CITY_ROWS} GROUP BY ALL
"""

SITE_ANOMALY_BY_YEAR_SQL = f"""
WITH r AS (SELECT * FROM {_CITY_ROWS}),
n AS (SELECT City, Country, Latitude, Longitude, month(d) AS m, avg(t) AS normal FROM r
      WHERE year(d) BETWEEN 1951 AND 1980 GROUP BY ALL)
SELECT r.City, r.Country, r.Latitude, r.Longitude, CAST(year(r.d) AS INTEGER) AS Year,
       avg(r.t - n.normal) AS mean_anomaly, count(*) AS readings
FROM r JOIN n ON r.City IS NOT DISTINCT FROM n.City AND r.Country IS NOT DISTINCT FROM n.Country
  AND r.Latitude IS NOT DISTINCT FROM n.Latitude AND r.Longitude IS NOT DISTINCT FROM n.Longitude AND month(r.d) = n.m
GROUP BY ALL
"""

SITE_WARMING_TREND_SQL = f"""
WITH y AS (SELECT City, Country, Latitude, Longitude, year(d) AS yr, avg(t) AS m
           FROM {_CITY_ROWS} AND year(d) BETWEEN 1900 AND 2013 GROUP BY ALL)
SELECT City, Country, Latitude, Longitude, CAST(count(*) AS INTEGER) AS years, 100 * regr_slope(m, yr) AS slope_per_century
FROM y GROUP BY City, Country, Latitude, Longitude HAVING count(*) >= 10
"""

RECORD_HIGH_MONTHS_PER_SITE_SQL = f"""
WITH m AS (SELECT City, Country, Latitude, Longitude, dt, d, max(t) AS hi FROM {_CITY_ROWS} GROUP BY ALL),
p AS (SELECT *, max(hi) OVER (PARTITION BY City, Country, Latitude, Longitude ORDER BY d
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT City, Country, Latitude, Longitude, dt, hi AS AverageTemperature FROM p WHERE prior IS NULL OR hi > prior
"""

SITE_EXTREMES_SQL = f"""
SELECT City, Country, Latitude, Longitude,
       min(t) AS min_temp, strftime(arg_min(d, (t, d)), '%Y-%m-%d') AS min_dt,
       max(t) AS max_temp, strftime(arg_min(d, (-t, d)), '%Y-%m-%d') AS max_dt
FROM {_CITY_ROWS} GROUP BY City, Country, Latitude, Longitude
"""

HEMISPHERE_YEAR_MEAN_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS Year, right(Latitude, 1) AS hemisphere, avg(t) AS AverageTemperature, count(*) AS readings
FROM {_CITY_ROWS} AND regexp_full_match(Latitude, '[0-9]+(\\.[0-9]+)?[NS]')
GROUP BY ALL
"""

LATITUDE_BAND_DECADE_MEAN_SQL = f"""
SELECT CAST(floor(lat / 10) * 10 AS INTEGER) AS band, CAST(floor(year(d) / 10) * 10 AS BIGINT) AS Decade,
       avg(t) AS AverageTemperature, count(*) AS readings
FROM (SELECT *, CAST(left(Latitude, length(Latitude) - 1) AS DOUBLE) * (CASE WHEN right(Latitude, 1) = 'S' THEN -1 ELSE 1 END) AS lat
      FROM {_CITY_ROWS} AND regexp_full_match(Latitude, '[0-9]+(\\.[0-9]+)?[NS]'))
GROUP BY ALL
"""

CITY_VS_COUNTRY_MONTHLY_GAP_SQL = f"""
WITH c AS (SELECT Country, dt, avg(t) AS v FROM {_COUNTRY_ROWS} GROUP BY ALL),
r AS (SELECT * FROM {_CITY_ROWS} AND Country IS NOT NULL)
SELECT r.City, r.Country, r.Latitude, r.Longitude, avg(r.t - c.v) AS mean_gap, count(*) AS matched
FROM r JOIN c ON r.Country = c.Country AND r.dt = c.dt
GROUP BY ALL
"""

SEASONAL_AMPLITUDE_PER_SITE_SQL = f"""
SELECT City, Country, Latitude, Longitude, max(m) - min(m) AS amplitude
FROM (SELECT City, Country, Latitude, Longitude, month(d) AS mo, avg(t) AS m FROM {_CITY_ROWS} GROUP BY ALL)
GROUP BY City, Country, Latitude, Longitude HAVING count(*) = 12
"""

NAMESAKE_CITIES_SQL = """
SELECT City, count(DISTINCT Country) AS countries, count(DISTINCT (Country, Latitude, Longitude)) AS sites, count(*) AS rows
FROM city_temps GROUP BY City HAVING count(DISTINCT Country) >= 2
"""

SITES_PER_COUNTRY_SQL = """
SELECT Country, count(DISTINCT (City, Latitude, Longitude)) AS sites, count(DISTINCT City) AS city_names
FROM city_temps GROUP BY Country
"""

COUNTRIES_WITHOUT_SITES_SQL = """
SELECT DISTINCT Country FROM country_temps
WHERE Country IS NOT NULL AND Country NOT IN (SELECT Country FROM city_temps WHERE Country IS NOT NULL)
"""

TEMPERATURE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(year(d) / 10) * 10 AS BIGINT) AS Decade, CAST(floor(t) AS BIGINT) AS bin, count(*) AS readings
FROM {_CITY_ROWS} GROUP BY ALL
"""

QUARANTINE_BAD_TEMPERATURES_SQL = f"""
SELECT *, CASE WHEN {_T} IS NULL THEN 'unreadable' ELSE 'out_of_range' END AS reason
FROM city_temps
WHERE AverageTemperature IS NOT NULL AND ({_T} IS NULL OR {_T} < -90 OR {_T} > 60)
"""

VALIDATE_SITE_COORDINATES_SQL = """
WITH s AS (SELECT City, Country, Latitude, Longitude, count(*) AS rows,
                  coalesce(regexp_full_match(Latitude, '[0-9]+(\\.[0-9]+)?[NS]')
                           AND CAST(left(Latitude, length(Latitude) - 1) AS DOUBLE) <= 90, false) AS lat_ok,
                  coalesce(regexp_full_match(Longitude, '[0-9]+(\\.[0-9]+)?[EW]')
                           AND CAST(left(Longitude, length(Longitude) - 1) AS DOUBLE) <= 180, false) AS lon_ok
           FROM city_temps GROUP BY City, Country, Latitude, Longitude)
SELECT City, Country, Latitude, Longitude, rows,
       CASE WHEN NOT lat_ok AND NOT lon_ok THEN 'both' WHEN NOT lat_ok THEN 'latitude' ELSE 'longitude' END AS problem
FROM s WHERE NOT lat_ok OR NOT lon_ok
"""

DUPLICATE_CITY_READINGS_SQL = """
SELECT City, Country, Latitude, Longitude, dt, count(*) AS rows, count(DISTINCT AverageTemperature) AS temperatures
FROM city_temps GROUP BY City, Country, Latitude, Longitude, dt HAVING count(*) >= 2
"""

CONFLICTING_WEATHER_READINGS_SQL = """
SELECT weather_city_name, weather_dt_iso, count(*) AS rows, count(DISTINCT r) AS distinct_rows
FROM (SELECT weather_city_name, weather_dt_iso, weather_readings AS r FROM weather_readings)
GROUP BY ALL HAVING count(*) >= 2
"""

IMPLAUSIBLE_WEATHER_READINGS_SQL = """
SELECT weather_dt_iso, weather_city_name, 'pressure' AS "check", weather_pressure AS value FROM weather_readings
  WHERE weather_pressure NOT BETWEEN 870 AND 1085
UNION ALL SELECT weather_dt_iso, weather_city_name, 'humidity', weather_humidity FROM weather_readings
  WHERE weather_humidity NOT BETWEEN 0 AND 100
UNION ALL SELECT weather_dt_iso, weather_city_name, 'wind', weather_wind_speed FROM weather_readings
  WHERE weather_wind_speed > 50
UNION ALL SELECT weather_dt_iso, weather_city_name, 'temp_order', weather_temp_min FROM weather_readings
  WHERE weather_temp_min > weather_temp_max
"""

DAILY_WEATHER_SUMMARY_SQL = """
SELECT weather_city_name, CAST(timezone('UTC', weather_dt_iso) AS DATE) AS day, min(weather_temp_min) AS min_temp,
       max(weather_temp_max) AS max_temp, avg(weather_temp) AS mean_temp, sum(weather_rain_1h) AS rain_mm, count(*) AS readings
FROM weather_readings GROUP BY ALL
"""

WEATHER_CONDITION_SHARES_SQL = """
SELECT weather_city_name, weather_main, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY weather_city_name) AS share
FROM weather_readings GROUP BY weather_city_name, weather_main
"""

WINDIEST_HOURS_PER_CITY_SQL = """
SELECT weather_city_name, CAST(rn AS INTEGER) AS rank, weather_dt_iso, wind_speed FROM (
  SELECT *, row_number() OVER (PARTITION BY weather_city_name ORDER BY wind_speed DESC, weather_dt_iso) AS rn
  FROM (SELECT weather_city_name, weather_dt_iso, max(weather_wind_speed) AS wind_speed FROM weather_readings GROUP BY ALL))
WHERE rn <= 5
"""

LAND_RAW_ZONE_SQL = """
SELECT 'city_temps' AS dataset, count(*) AS rows FROM city_temps
UNION ALL SELECT 'country_temps', count(*) FROM country_temps
UNION ALL SELECT 'global_temps', count(*) FROM global_temps
"""
