"""Sketch-based summaries with bounded error.

Each is a single aggregation whose partial states (quantile digests,
HyperLogLog registers, per-name counters) merge across tasks, so one large
city or country never has to be gathered in a single place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions import numeral

T = "AverageTemperature"


def approx_city_quantiles(city: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per city name, with the exact row count.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``1 / accuracy`` of the group's rows.
    """
    rows = city.withColumn(T, numeral(F.col(T))).where(F.col(T).isNotNull())
    q = F.percentile_approx(F.col(T), list(quantiles), accuracy)
    out = rows.groupBy("City").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("City", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_sites_per_country(city: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (City, Latitude, Longitude) per country, by HyperLogLog."""
    site = F.struct("City", "Latitude", "Longitude")
    return (
        city.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.greatest(F.approx_count_distinct(site, rsd), F.lit(1)).cast("long").alias("approx_sites"))
    )


def approx_top_city_names(city: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent city names with their row counts.

    Counting is exact: one counter per distinct name, combined map-side before
    the shuffle, which keeps state proportional to the number of names and
    gives zero counting error.  Ties go to the name that sorts first.
    """
    counts = city.groupBy("City").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.col("approx_rows").desc(), F.col("City").asc_nulls_first()).limit(k)
