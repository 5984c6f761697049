"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.sources.tables import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for ``edges`` with the long columns a and b.

    Large-star and small-star steps alternate until the edges stay the same: the first links each node's larger
    neighbours to its smallest one, the second its smaller neighbours.  Every round is written to the shared
    folder, so plans stay short.  Returns node and root for all nodes except the roots themselves.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")

    def kept(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{name}"
        rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(path)
        rows = spark.read.parquet(path)
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    rows, state = kept(edges, "0")
    for number in range(1, 200):
        both = rows.union(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        rows, now = kept(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))), str(number))
        if now == state:
            return rows.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
    raise RuntimeError("components didn't settle")
