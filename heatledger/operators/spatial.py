"""Exact nearest other site by great-circle distance, without comparing all pairs.

Sites become unit vectors in 3-D; chord length there grows with great-circle
distance, so the nearest site by one is the nearest by the other.  Space is cut
into cubic cells and each site looks only at sites in its own and the 26
neighbouring cells - an equi-join on the cell id.  A site's answer is final
once its best candidate is closer than any point outside that 3x3x3 block
could be; the remaining sites retry with cells twice as large, until the cells
span the whole sphere.  The first cell size follows the number of sites, so
the expected candidates per site stay constant as the data grows.

Only the two smallest site tuples at each distinct coordinate are kept as
candidates: a third site at the same point can never win the tie-break, so
many sites stacked on one point cost no more than two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions import haversine_km, month_from_index, signed_coordinate
from heatledger.operators.climate import plausible_rows
from heatledger.operators.sites import MONTHS, SITE, month_columns
from heatledger.sources.tables import ensure_checkpoint_dir

NB = [f"nb_{c}" for c in SITE]
_EPS = 1e-12


def site_points(city: DataFrame) -> DataFrame:
    """Distinct sites with well-formed coordinates, as degrees and unit vectors."""
    lat = signed_coordinate(F.col("Latitude"), "N", "S")
    lon = signed_coordinate(F.col("Longitude"), "E", "W")
    pts = (
        city.select(*SITE)
        .distinct()
        .withColumn("lat", lat)
        .withColumn("lon", lon)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    )
    rl, rn = F.radians("lat"), F.radians("lon")
    return pts.withColumn("x", F.cos(rl) * F.cos(rn)).withColumn("y", F.cos(rl) * F.sin(rn)).withColumn("z", F.sin(rl))


def gridded_land_anomaly(city: DataFrame, degrees: int = 5, base: tuple[int, int] = (1951, 1980)) -> DataFrame:
    """Monthly land temperature index: site anomalies averaged in grid cells, then over the cells by their area.

    An anomaly is a site's departure from its own mean for the calendar month over ``base``.  Cells hold their southern and
    western edges; the north pole belongs to the cells below it, and 180E is 180W.  Many sites in one place weigh no more than
    a single one elsewhere.  Returns dt (first day of the month), land_anomaly, cells and sites.
    """
    lat, lon = signed_coordinate(F.col("Latitude"), "N", "S"), signed_coordinate(F.col("Longitude"), "E", "W")
    yearly = plausible_rows(city, require_country=False).groupBy(*SITE, F.year("date").alias("year")).agg(*month_columns("value", F.avg))
    placed = yearly.withColumns({"lat": lat, "lon": lon}).where((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    site, in_base = Window.partitionBy(*SITE), F.col("year").between(*base)
    departures = {k: F.col(f"value{k}") - F.avg(F.when(in_base, F.col(f"value{k}"))).over(site) for k in MONTHS}
    row = F.floor(F.least(F.col("lat"), F.lit(90 - degrees / 2)) / degrees)
    column = F.floor(F.when(F.col("lon") == 180, -180).otherwise(F.col("lon")) / degrees)
    years = placed.select("year", row.alias("row"), column.alias("column"), *[d.alias(f"anomaly{k}") for k, d in departures.items()])
    yearly_cells = years.groupBy("year", "row", "column").agg(*[f(f"anomaly{k}").alias(f"{name}{k}") for name, f in (("mean", F.avg), ("sites", F.count)) for k in MONTHS])
    months = F.array(*[F.struct((F.col("year") * 12 + (k - 1)).alias("mi"), F.col(f"mean{k}").alias("anomaly"), F.col(f"sites{k}").alias("sites")) for k in MONTHS])
    cells = yearly_cells.select("row", F.inline(months)).where("sites > 0")
    area = F.cos(F.radians((F.col("row") + 0.5) * degrees))
    index = cells.groupBy("mi").agg((F.sum(F.col("anomaly") * area) / F.sum(area)).alias("land_anomaly"), F.count("*").alias("cells"), F.sum("sites").alias("sites"))
    return index.select(F.date_format(month_from_index(F.col("mi")), "yyyy-MM-dd").alias("dt"), "land_anomaly", "cells", "sites")


def _cells(df: DataFrame, size: float, prefix: str = "c", source: str = "") -> DataFrame:
    """Integer cell coordinates ``<prefix>x/y/z`` of the vector ``<source>x/y/z``."""
    return df.withColumns({f"{prefix}{a}": F.floor(F.col(f"{source}{a}") / size) for a in "xyz"})


def nearest_neighbour_sites(city: DataFrame, initial_cell: float | None = None) -> DataFrame:
    """For every site, the nearest other site and the haversine distance in km.

    Ties in distance go to the neighbour tuple that sorts first (nulls first).
    """
    spark = city.sparkSession
    ensure_checkpoint_dir(spark)
    points = site_points(city)
    rank = Window.partitionBy("lat", "lon").orderBy(*[F.col(c).asc_nulls_first() for c in SITE])
    candidates = (
        points.withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") <= 2)
        .select(*[F.col(c).alias(f"nb_{c}") for c in SITE], F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
                F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"))
    ).checkpoint()
    pending = points.checkpoint()
    if initial_cell is None:
        n = max(candidates.count(), 1)
        # About four candidates per cell on average: few widening rounds, few pairs.
        initial_cell = min(2.0, max(2 * math.sqrt(4 * math.pi / n), 1e-6))
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    results = []
    size = initial_cell
    while True:
        final_level = size >= 2.0
        probe = _cells(pending, size)
        probe = probe.withColumn("_o", F.explode(offsets)).withColumns(
            {"kx": F.col("cx") + F.col("_o.a"), "ky": F.col("cy") + F.col("_o.b"), "kz": F.col("cz") + F.col("_o.c")}
        )
        cand = _cells(candidates, size, prefix="k", source="n")
        same = [F.col(c).eqNullSafe(F.col(f"nb_{c}")) for c in SITE]
        pairs = probe.join(cand, ["kx", "ky", "kz"], "inner").where(~(same[0] & same[1] & same[2] & same[3]))
        pairs = pairs.withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon")))
        pairs = pairs.withColumn(
            "_chord", F.sqrt(F.pow(F.col("x") - F.col("nx"), 2) + F.pow(F.col("y") - F.col("ny"), 2) + F.pow(F.col("z") - F.col("nz"), 2))
        )
        order = F.struct(F.col("distance_km"), *[F.col(c) for c in NB])
        best = pairs.groupBy(*SITE, "x", "y", "z", "cx", "cy", "cz").agg(
            F.min_by(F.struct(*NB, "distance_km", "_chord"), order).alias("b")
        )
        margin = F.least(*[
            F.least(F.col(a) - (F.col(f"c{a}") - 1) * size, (F.col(f"c{a}") + 2) * size - F.col(a)) for a in "xyz"
        ])
        best = best.withColumn("_ok", F.lit(final_level) | (F.col("b._chord") <= margin - _EPS))
        best = best.checkpoint()
        results.append(best.where("_ok").select(*SITE, *[F.col(f"b.{c}") for c in NB], F.col("b.distance_km")))
        if final_level:
            break
        # Sites with no candidate in the block, or whose best might lie outside it.
        settled = best.where("_ok").select(*[F.col(c).alias(f"_s_{c}") for c in SITE])
        cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in SITE]
        pending = pending.join(settled, cond, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
