"""Jumps in a site's series that its country's series doesn't share, as a moved or replaced instrument leaves them.

A site is compared with its country month by month, so weather and climate cancel out.  What is left, one value per
site and year, is tested for a shift of its mean: the standard normal homogeneity test.  Its statistic follows from
running sums, so every possible break is tested in one pass over rows that the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.operators.climate import T, plausible_rows
from heatledger.operators.sites import MONTHS, SITE, month_columns, total
from heatledger.sources.tables import ensure_checkpoint_dir

#: Years that a series needs for a test, and the statistic above which a break counts as certain.
MIN_YEARS, CERTAIN = 20, 10.0


def yearly_departures(city: DataFrame, country: DataFrame) -> DataFrame:
    """Mean departure of each site from its country per year (``d``), without the site's usual gap in each calendar month."""
    year = F.year("date").alias("year")
    own = plausible_rows(city).groupBy(*SITE, year).agg(*month_columns("own", F.avg))
    wide = plausible_rows(country).groupBy("Country", year).agg(*month_columns("wide", F.avg))
    gaps = own.join(wide, ["Country", "year"]).select(*SITE, "year", *[(F.col(f"own{k}") - F.col(f"wide{k}")).alias(f"gap{k}") for k in MONTHS])
    site = Window.partitionBy(*SITE)
    departures = gaps.select(*SITE, "year", *[(F.col(f"gap{k}") - F.avg(f"gap{k}").over(site)).alias(f"d{k}") for k in MONTHS])
    months = total(F.col(f"d{k}").isNotNull().cast("int") for k in MONTHS)
    return departures.where(months > 0).select(*SITE, "year", (total(F.col(f"d{k}") for k in MONTHS) / months).alias("d"))


def largest_breaks(yearly: DataFrame, keys: list[str]) -> DataFrame:
    """The likeliest break in each series of ``yearly`` (keys, year, d) that is long enough and not constant.

    Returns the keys, years, break_year (the first year after the break; the earliest of equal ones), test_value and shift:
    the mean from the break on minus the mean before it.
    """
    series = Window.partitionBy(*keys)
    before = series.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    spread = F.stddev_pop("d").over(series)
    rows = yearly.withColumns({
        "n": F.count("d").over(series), "sum": F.sum("d").over(series), "spread": spread, "varies": F.min("d").over(series) < F.max("d").over(series),
        "k": F.count("d").over(before), "sum_before": F.sum("d").over(before),
    }).where((F.col("n") >= MIN_YEARS) & F.col("varies") & (F.col("k") > 0))
    mean, first = F.col("sum") / F.col("n"), F.col("sum_before") / F.col("k")
    rest = (F.col("sum") - F.col("sum_before")) / (F.col("n") - F.col("k"))
    value = F.col("k") * F.pow((first - mean) / F.col("spread"), 2) + (F.col("n") - F.col("k")) * F.pow((rest - mean) / F.col("spread"), 2)
    tested = rows.select(*keys, F.col("n").cast("int").alias("years"), F.col("year").alias("break_year"), value.alias("test_value"), (rest - first).alias("shift"))
    # Rounded, so that equal values don't differ by the order of a sum.
    order = F.struct(F.round("test_value", 9), -F.col("break_year"))
    best = F.max_by(F.struct("years", "break_year", "test_value", "shift"), order)
    return tested.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.*")


def site_series_breaks(city: DataFrame, country: DataFrame) -> DataFrame:
    """The likeliest break of every site's series against its country's, certain or not."""
    return largest_breaks(yearly_departures(city, country), SITE)


def site_segments(city: DataFrame, country: DataFrame, certain: float = CERTAIN) -> DataFrame:
    """Stretches of each site's series without a certain break, with the correction that fits them to the last one.

    A series is split at its likeliest break as long as the test value is above ``certain``; all series are split at once, so
    the number of rounds is that of the most broken one, not of the sites.
    Returns the site, from_year and to_year (its first and last year with a value), years and correction.
    """
    ensure_checkpoint_dir(city.sparkSession)
    yearly = yearly_departures(city, country)
    long_enough = Window.partitionBy(*SITE)
    qualifies = (F.count("d").over(long_enough) >= MIN_YEARS) & (F.min("d").over(long_enough) < F.max("d").over(long_enough))
    open_ = yearly.withColumn("_q", qualifies).where("_q").drop("_q").withColumn("segment", F.lit(0)).checkpoint()
    done = None
    while not open_.isEmpty():
        breaks = largest_breaks(open_, [*SITE, "segment"]).where(F.col("test_value") > certain)
        found = breaks.select(*[F.col(c).alias(f"_{c}") for c in [*SITE, "segment"]], "break_year")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*SITE, "segment"]]
        split = open_.join(found, same, "left").select(*open_.columns, "break_year").checkpoint()
        whole = split.where("break_year IS NULL").drop("break_year")
        done = whole if done is None else done.union(whole)
        # A segment is known by its first year but for the first one.
        open_ = split.where("break_year IS NOT NULL").withColumn("segment", F.expr("IF(year >= break_year, break_year, segment)")).drop("break_year")
    if done is None:
        done = open_
    segments = done.groupBy(*SITE, "segment").agg(F.min("year").alias("from_year"), F.max("year").alias("to_year"), F.count("d").cast("int").alias("years"), F.avg("d").alias("mean"))
    last = F.max_by("mean", "from_year").over(Window.partitionBy(*SITE))
    return segments.select(*SITE, "from_year", "to_year", "years", (last - F.col("mean")).alias("correction"))


def corrected_series(city: DataFrame, segments: DataFrame) -> DataFrame:
    """Every readable temperature of the sites in ``segments`` plus its segment's correction: site, dt and temperature.

    A year without a value of its own belongs to the segment before it, or else to the first.
    """
    site = Window.partitionBy(*SITE).orderBy("from_year")
    spans = segments.select(
        *[F.col(c).alias(f"_{c}") for c in SITE], "correction",
        F.when(F.row_number().over(site) == 1, 0).otherwise(F.col("from_year")).alias("begin"), F.coalesce(F.lead("from_year").over(site), F.lit(10000)).alias("end"),
    )
    same = [F.col(c) == F.col(f"_{c}") for c in SITE]
    year = F.year("date")
    rows = plausible_rows(city).join(spans, [*same, year >= F.col("begin"), year < F.col("end")])
    return rows.select(*SITE, "dt", (F.col(T) + F.col("correction")).alias(T))
