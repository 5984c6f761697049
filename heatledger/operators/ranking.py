"""Skew-safe numbering of rows within groups.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  That is the cheapest way for keys of ordinary size: one shuffle, one
sort that can spill.  It fails when one key holds a large share of the data, so
keys of more than :data:`GROUP_ROWS` rows are numbered by counts.  Rows that tie
on (key, order value) are interchangeable in the output, so their ranks can be
computed on the distinct (key, value) pairs with their multiplicities and
expanded back into one row per input row afterwards:

1. ``groupBy(key, value).count()`` - partial aggregation before the shuffle,
   so a hot key costs one counter per distinct value, not one row per reading;
2. a running sum of the counts over the distinct values of each key;
3. expansion of each (key, value, count) into ``count`` ranked rows, in
   bounded chunks spread over all tasks, so one huge tie never lands whole in
   a single array or task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows one generated array may hold.
EXPAND_CHUNK = 65536
# Largest number of rows of one key that a single task sorts.
GROUP_ROWS = 1_000_000


def expand_counts(df: DataFrame, count_col: str, first_col: str, out_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Replace each row by ``count`` rows numbered ``first .. first + count - 1`` in ``out_col``.

    The numbers are generated in two levels: first one row per chunk of at most
    ``chunk`` numbers, redistributed over the cluster, then the numbers of each
    chunk.
    """
    n, first = F.col(count_col), F.col(first_col)
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))
    per_chunk = (
        df.withColumn("_chunk", F.explode(chunks))
        .withColumn("_lo", first + F.col("_chunk") * chunk)
        .withColumn("_hi", F.least(first + n - 1, F.col("_lo") + (chunk - 1)))
    )
    # Spread the chunks of a large tie across tasks before generating rows.
    keep = [F.col(c) for c in df.columns if c not in (count_col, first_col)]
    per_chunk = per_chunk.repartition(*keep, F.col("_lo"))
    out = per_chunk.withColumn(out_col, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    return out.drop("_chunk", "_lo", "_hi", count_col, first_col)


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Column | str, order_name: str, rank_name: str, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Number the rows of each ``keys`` group 1..n ascending by ``order``.

    Output has ``keys``, ``order_name`` and ``rank_name`` (int).  Tied values get
    consecutive numbers; which tied input row gets which number is immaterial,
    as tied rows are equal in every output column.  Groups of more than
    ``group_rows`` rows are numbered by counts.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    rows = df.select(*keys, order_col.alias(order_name))
    # At most one key per ``group_rows`` rows of input, so the list is small.
    large = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).count().where(F.col("count") > group_rows).drop("count")
    is_large = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    ascending = Window.partitionBy(*keys).orderBy(F.col(order_name).asc_nulls_first())
    numbered = rows.join(F.broadcast(large), is_large, "left_anti").withColumn(rank_name, F.row_number().over(ascending))
    counted = _rank_by_counts(rows.join(F.broadcast(large), is_large, "left_semi"), keys, order_name, rank_name)
    return numbered.unionByName(counted)


def _rank_by_counts(rows: DataFrame, keys: Sequence[str], order_name: str, rank_name: str) -> DataFrame:
    """:func:`rank_within` for groups too large for one task."""
    counts = rows.groupBy(*keys, order_name).agg(F.count(F.lit(1)).alias("_n"))
    running = (
        Window.partitionBy(*keys)
        .orderBy(F.col(order_name).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.withColumn("_first", F.coalesce(F.sum("_n").over(running), F.lit(0)) + 1)
    ranked = expand_counts(counts, "_n", "_first", rank_name)
    return ranked.select(*keys, order_name, F.col(rank_name).cast("int").alias(rank_name))
