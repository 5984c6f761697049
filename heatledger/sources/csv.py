"""Header CSV zones: the raw zone keeps every landed dataset as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for null in the files, so that empty text stays apart from it: the replacement for a null, between controls.
NULL_TEXT = "\x02null\x03"
# Rows per file: values may hold line breaks, so a file is read by one task.
FILE_ROWS = 1_000_000


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV folder or file with every column as text.

    No schema inference: the raw zone is untyped by design and cleaning casts
    by column name.  Quoting and escaping follow RFC 4180 so texts with commas,
    quotes or surrounding spaces come back exactly as written.
    """
    return (
        spark.read.option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with header CSV files of ``df`` as text.

    Nulls are written as :data:`NULL_TEXT` and empty strings as quoted ``""``,
    so a later :func:`csv_scan` tells them apart.
    """
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    (
        text.write.mode("overwrite")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("nullValue", NULL_TEXT)
        .option("maxRecordsPerFile", FILE_ROWS)
        .csv(path)
    )


def write_raw(sources: Mapping[str, DataFrame], raw_root: str) -> None:
    """Copy each dataset, unchanged, into ``<raw_root>/<name>`` as header CSV.

    Each landing replaces the dataset's previous raw copy whole, so running it
    twice leaves the same zone as running it once.
    """
    for name, df in sources.items():
        csv_sink(df, f"{raw_root.rstrip('/')}/{name}")


def land_raw(spark: SparkSession, sources: Mapping[str, DataFrame], raw_root: str) -> DataFrame:
    """:func:`write_raw`, then one row per dataset with the row count read back from the raw copy."""
    write_raw(sources, raw_root)
    counts = []
    for name in sources:
        path = f"{raw_root.rstrip('/')}/{name}"
        counts.append(csv_scan(spark, path).groupBy().count().select(F.lit(name).alias("dataset"), F.col("count").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
