"""Exact top-k search by integer inner product.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one group.  In a group the
candidates' components lie as postings per term (component position).  For one query at a time, each of its terms
adds its weighted posting into a dense array of scores, from which the best are picked by partial selection.  The
best of all blocks are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from heatledger.sources.tables import read_table

CANDIDATE_BLOCK, QUERY_BLOCK = 10_000, 2_000
SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_components(vector: str = "embedding", scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if the vector is null or holds a null or non-finite component."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _postings(vectors: pa.ListArray) -> dict[int, tuple[slice | np.ndarray, np.ndarray]]:
    """Per term, the rows that have a weight other than zero and their weights; mostly filled terms keep all rows."""
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), lengths)
    term = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight = vectors.flatten().to_numpy()
    order = np.argsort(term, kind="stable")
    order = order[weight[order] != 0]
    found = {}
    for part in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
        if 2 * len(part) > len(vectors):
            dense = np.zeros(len(vectors), np.int64)
            dense[row[part]] = weight[part]
            found[int(term[part[0]])] = slice(None), dense
        elif len(part):
            found[int(term[part[0]])] = row[part], weight[part]
    return found


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of the block for each query, or all if there are fewer."""
    if not queries.num_rows or not candidates.num_rows:
        return SCORES.empty_table()
    ids = candidates["id"].to_numpy()
    postings = _postings(candidates["weights"].combine_chunks())
    rows = []
    for query_id, weights in zip(queries["id"].to_pylist(), queries["weights"].to_pylist(), strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in enumerate(weights):
            if weight and term in postings:
                at, posting = postings[term]
                scores[at] += weight * posting
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            own = scores[others]
            others = others[own >= np.partition(own, len(own) - k)[len(own) - k]]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        rows.append((np.full(len(best), query_id), ids[best], scores[best]))
    return pa.Table.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows, strict=True)], schema=SCORES)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, ties to the smaller id.

    Both sides have ``id`` (long) and ``weights`` (array of long).  Rows where either is null take no part, and a
    query never meets candidates of its own id.  Vectors may differ in length; missing components are zero.  If a
    query id repeats, its smallest vector is searched; repeated candidates are all returned.  Scores must fit a long.

    Returns query_id, rank (from 1), vec_id and score.
    """
    known = "id IS NOT NULL AND weights IS NOT NULL"
    queries, candidates = queries.where(known).groupBy("id").agg(F.min("weights").alias("weights")), candidates.where(known).select("id", "weights")
    n_query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    n_blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> GroupedData:
        # Each row has one block of its own side and meets every block of the other.
        numbered = rows.withColumn(own, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_own)))
        met = numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))
        return met.groupBy("query_block", "candidate_block")

    left = dealt(queries, "query_block", n_query_blocks, "candidate_block", n_blocks)
    right = dealt(candidates, "candidate_block", n_blocks, "query_block", n_query_blocks)
    best = left.cogroup(right).applyInArrow(lambda q, c: _best(q, c, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), whole_components().alias("weights"))
    return top_k(vectors.where("id % 100 = 0"), vectors)
