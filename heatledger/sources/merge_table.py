"""A keyed result table on plain Parquet with idempotent merges.

Spark's file sinks cannot update rows in place, so the table is kept as a log
of merge batches, ``<path>/batch_id=<n>/``, and resolved on read: for every
key, the winning row across all batches.  Two resolution rules cover the jobs
here:

* ``latest`` - the row from the highest batch id wins.  Streaming aggregates
  emit whole aggregate values per changed key, so the newest batch holds the
  current value of every key it touched and the others keep theirs.
* an explicit ``prefer`` order - the greatest row by a total order wins, which
  makes merging commutative: any split of the input into batches, in any
  order, and any replay, resolves to the same table.

Writing a batch replaces only that batch's folder, and Spark publishes its
files at job commit, so replaying a micro-batch after a failure leaves the
table exactly as a single successful write would.  Keys match null-safely
because grouping treats null as one key.

Micro-batch ``n`` is stored under ``batch_id = 2n``.  :meth:`MergeTable.compact`
writes the resolved table after batch ``n`` under ``batch_id = 2n + 1`` and
records that id in ``<path>/_base``; reads then filter ``batch_id >= base``,
which Spark turns into partition pruning, so a long-running table is resolved
from one snapshot plus the batches after it rather than from its whole log.
A replay of batch ``n`` rewrites both of its folders with the same content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

BATCH = "batch_id"
BASE = "_base"


class MergeTable:
    """A keyed table at ``path`` merged batch by batch; see the module docstring."""

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        prefer: Callable[[DataFrame], Column] | None = None,
    ) -> None:
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.prefer = prefer

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, replacing any earlier attempt of the same batch."""
        out = df
        if self.prefer is not None:
            # Reduce the batch to one row per key before it is stored.
            out = _resolve(df, self.keys, self.prefer(df))
        out.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={2 * int(batch_id)}")

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Store the resolved table as of batch ``batch_id`` as the new base for reads.

        The snapshot is built from folders up to the batch's own, never from the
        snapshot folder being written, so a replayed compaction reads nothing it
        overwrites.
        """
        snapshot = self.read(spark, upto=2 * int(batch_id))
        snapshot.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={2 * int(batch_id) + 1}")
        self._set_base(spark, 2 * int(batch_id) + 1)

    def _set_base(self, spark: SparkSession, base: int) -> None:
        spark.createDataFrame([(base,)], "base long").write.mode("overwrite").parquet(f"{self.path}/{BASE}")

    def _base(self, spark: SparkSession) -> int:
        try:
            rows = spark.read.parquet(f"{self.path}/{BASE}").collect()
        except AnalysisException:
            return 0
        return int(rows[0]["base"]) if rows else 0

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Make ``df`` alone the whole table, as a plain Parquet folder; such a table isn't merged into again.

        Replacing it twice with the same batch leaves it as it is, so ``batch_id`` doesn't matter.
        """
        df.write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession, schema: StructType | None = None, upto: int | None = None) -> DataFrame:
        """The resolved table: one row per key (from stored ids up to ``upto`` when given)."""
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        if BATCH not in log.columns:  # replaced as a whole
            return log
        cols = [c for c in log.columns if c != BATCH]
        base = self._base(spark)
        if base and (upto is None or base <= upto):
            log = log.where(F.col(BATCH) >= base)
        if upto is not None:
            log = log.where(F.col(BATCH) <= upto)
        if self.prefer is None:
            order = F.col(BATCH)
        else:
            order = self.prefer(log.select(*cols))
        return _resolve(log, self.keys, order).select(*cols)


def _resolve(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The greatest row by ``order`` for every key (null keys form one group)."""
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    return df.groupBy(*[F.col(k) for k in keys]).agg(best.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
