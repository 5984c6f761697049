"""Exact ranked search of texts by the terms they share with a set of queries.

Documents are cut into shards, and each keeps a posting list for every term that a query holds.  Within a shard a
query's short lists are summed up term by term.  Their sums then act as one more list with a known bound, and the
documents are gone through block by block: a block, a document or a long list is skipped where the bounds show that the
ten best can't change.  The best of all shards are merged.

Scores are integers, so neither the order of the work nor the number of shards changes a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.llm.common import portions, releasing, stored, word_lists
from heatledger.sources.tables import read_table, run_dir

#: Share of the document length in the score, in percent, and how soon repeats of a term count less.
LENGTH_PERCENT, SLOWNESS = 75, 8
#: Characters of queries that are searched for in one pass over the documents.
QUERY_CHARACTERS = 20_000_000
#: Documents that are scored together, and the shortest posting list, in blocks, that counts as long.
BLOCK, LONG_BLOCKS = 512, 2
_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
#: ASCII letters in lower case; ASCII characters that are neither letters nor digits become spaces.
TERM_BYTES = bytes.maketrans(_OTHER, b" " * len(_OTHER))
SHARD = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())), ("starts", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size: runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    return word_lists((text or "").encode().translate(TERM_BYTES).lower())


def _shards(wanted: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that makes a shard of each batch of doc_id and text, with the lists of the ``wanted`` terms.

    A shard's documents are in the order of their ids (without one: last), so equal scores keep that order.
    """

    @releasing
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = wanted.get
        for batch in batches:
            lengths, docs, numbers, times = [], [], [], []
            for doc, text in enumerate(text for some in portions(batch.column(1)) for text in some):
                counts: Counter = Counter()
                for words in terms(text):
                    counts.update(map(number, words))
                lengths.append(counts.total())
                counts.pop(None, None)
                docs.append(np.full(len(counts), doc))
                numbers.extend(counts)
                times.extend(counts.values())
            if not lengths:
                continue
            order = np.lexsort((batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            docs, numbers = place[np.concatenate(docs)], np.array(numbers, np.int64)
            by_term = np.lexsort((docs, numbers))
            found, starts = np.unique(numbers[by_term], return_index=True)
            columns = batch.column(0).take(pa.array(order)), np.array(lengths)[order], found, np.append(starts, len(docs)), docs[by_term], np.array(times, np.int64)[by_term]
            yield pa.RecordBatch.from_arrays([pa.array([pa.array(c).cast(t.value_type)], t) for c, t in zip(columns, SHARD.types, strict=True)], schema=SHARD)

    return indexed


class Shard:
    """The posting lists of a shard with the scores that they bring, and the best documents for a query."""

    def __init__(self, doc_ids: pa.Array, columns: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.doc_ids = doc_ids
        lengths, numbers, starts, self.docs, times = (column.astype(np.int64) for column in columns)
        longer = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n_docs // max(n_terms, 1)
        term_of = np.repeat(numbers, np.diff(starts))
        self.scores = weights[term_of] * (1_000_000_000 * times // (1000 * times + SLOWNESS * longer[self.docs]))
        self.lists = {n: slice(a, b) for n, a, b in zip(numbers.tolist(), starts.tolist(), starts[1:].tolist(), strict=False)}
        self.borders = np.arange(0, len(lengths) + BLOCK, BLOCK)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _blocks(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each block of documents begins in a long list, and the highest score in each block."""
        if number not in self.blocks:
            at = self.lists[number]
            self.blocks[number] = self._bounds(self.docs[at], self.scores[at])
        return self.blocks[number]

    def _bounds(self, docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.searchsorted(docs, self.borders)
        most = np.maximum.reduceat(np.append(scores, 0), begins[:-1]) if len(begins) > 1 else np.zeros(0, np.int64)
        return begins, np.where(np.diff(begins) > 0, most, 0)

    def best(self, query: dict[int, int], k: int) -> list[tuple[int, int]]:
        """The ``k`` highest-scoring documents (place, score) for a query of terms and their repeats."""
        known = [n for n in query if n in self.lists]
        is_long = {n: self.lists[n].stop - self.lists[n].start >= LONG_BLOCKS * BLOCK for n in known}
        # Term at a time: the sums over all short lists.
        short = [self.lists[n] for n in known if not is_long[n]]
        docs, place = np.unique(np.concatenate([self.docs[s] for s in short] or [np.zeros(0, np.int64)]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, place, np.concatenate([self.scores[self.lists[n]] * query[n] for n in known if not is_long[n]] or [np.zeros(0, np.int64)]))
        begins, bounds = self._bounds(docs, sums)
        # Document at a time, over these sums and the long lists.
        long = [(n, query[n], *self._blocks(n)) for n in known if is_long[n]]
        least = int(np.partition(sums, -k)[-k]) if len(sums) >= k else 1
        most_long = sum((most * repeats for _, repeats, _, most in long), np.zeros(len(bounds), np.int64))
        best: list[tuple[int, int]] = []
        for block in np.flatnonzero(bounds + most_long >= least):
            if bounds[block] + most_long[block] < least:  # it has risen meanwhile
                continue
            own = slice(begins[block], begins[block + 1])
            rest = int(most_long[block])
            if rest < least:  # long lists alone don't suffice, so only documents of the short ones count
                near = sums[own] + rest >= least
                at, score = docs[own][near], sums[own][near]
            else:
                at = np.arange(self.borders[block], min(self.borders[block + 1], len(self.doc_ids)))
                score = np.zeros(len(at), np.int64)
                score[docs[own] - at[0]] = sums[own]
            for number, repeats, starts, most in sorted(long, key=lambda entry: -entry[3][block] * entry[1]):
                if not len(at):
                    break
                first = self.lists[number].start
                listed = slice(first + starts[block], first + starts[block + 1])
                if listed.stop > listed.start:
                    found = np.minimum(np.searchsorted(self.docs[listed], at), listed.stop - listed.start - 1)
                    score = score + np.where(self.docs[listed][found] == at, self.scores[listed][found] * repeats, 0)
                rest -= int(most[block]) * repeats
                near = score + rest >= least
                at, score = at[near], score[near]
            best = sorted([*best, *((int(a), int(s)) for a, s in zip(at, score, strict=True) if s > 0)], key=lambda entry: (-entry[1], entry[0]))[:k]
            if len(best) == k:
                least = max(least, best[-1][1])
        return best


def _searcher(queries: list[tuple[int | None, dict[int, int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @releasing
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                shard = Shard(row[0].values, [column.values.to_numpy() for column in row[1:]], weights, n_docs, n_terms)
                rows = [(item, shard.doc_ids[at].as_py(), score) for item, query in queries for at, score in shard.best(query, k)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=FOUND)

    return found


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``queries`` (item_id, text).

    A term's weight falls with the number of documents that hold it; repeats in a document count ever less, and less in
    long documents; repeats in a query count in full.  Returns item_id, rank (from 1), doc_id and score, which is above 0.
    Equal scores go by ascending doc_id, documents without an id last.  Queries with the same item_id are searched for
    each by itself, and share its ranks.  A query without terms, or none of whose terms any document holds, has no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lexical-search")
    sized = queries.select("item_id", "text").where("text IS NOT NULL")
    passes = max(1, math.ceil((sized.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_CHARACTERS))
    sized = stored(sized.withColumn("turn", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))), f"{folder}/queries")
    found = None
    for turn in range(passes):
        some = _search_some(docs, [(r["item_id"], [t for some in terms(r["text"]) for t in some]) for r in sized.where(F.col("turn") == turn).toLocalIterator()], k, f"{folder}/{turn}")
        found = some if found is None else found.union(some)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_some(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], k: int, folder: str) -> DataFrame:
    """The best documents of every shard for each query: item_id, doc_id and score."""
    wanted = {term: number for number, term in enumerate(sorted({t for _, words in queries for t in words}))}
    shards = stored(docs.select("doc_id", "text").mapInArrow(_shards(wanted), "doc_ids array<long>, lengths array<long>, terms array<int>, starts array<long>, docs array<int>, times array<int>"), f"{folder}/shards")
    with_terms = F.size(F.filter("lengths", lambda n: n > 0))
    n_docs, n_terms = shards.agg(F.coalesce(F.sum(with_terms), F.lit(0)), F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
    # One number per term of the queries.
    sizes = F.transform("terms", lambda term, i: F.struct(term.alias("term"), (F.get("starts", i + 1) - F.get("starts", i)).alias("n")))
    held = np.zeros(len(wanted), np.int64)
    for term, n in shards.select(F.explode(sizes).alias("t")).groupBy("t.term").agg(F.sum("t.n")).toLocalIterator():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    numbered = [(item, dict(Counter(wanted[t] for t in words))) for item, words in queries]
    return shards.mapInArrow(_searcher(numbered, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long")


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the ``documents`` table that match each ``benchmark`` item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
