"""Near-duplicate texts by SimHash, from an exact comparison of all fingerprints.

Distinct fingerprints are sorted into tiles by their number of set bits.  Two fingerprints within the radius differ
in that number by no more than the radius, so tile pairs further apart are skipped; the others are compared with
exclusive-or and bit counts.  Each tile pair reports a spanning forest of its links, never all pairs of a group, and
the forests' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import packed, portions, releasing, stored, word_lists
from heatledger.llm.components import connected_components
from heatledger.sources.tables import read_table, run_dir

SEED = 42
#: Hashes whose bits are counted at once.
MOST_HASHES = 200_000
TILE = pa.schema([("band", pa.int32()), ("tile", pa.int32()), ("data", pa.binary())])


def _fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """One signed 64-bit fingerprint per text; 0 for a text without words."""
    votes, number = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    hashes: list[int] = []
    owners: list[tuple[int, int]] = []  # text and first hash of each run
    digest = xxhash.xxh64_intdigest

    def count() -> None:
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            own, firsts = np.array(owners).T
            np.add.at(votes, own, np.add.reduceat(bits, firsts, axis=0, dtype=np.int64))
            np.add.at(number, own, np.diff(np.append(firsts, len(hashes))))
            hashes.clear()
            owners.clear()

    for i, text in enumerate(texts):
        rest: list[bytes] = []  # the words that the next shingle begins with
        short = True
        for some in word_lists(text.encode().lower()):
            words = rest + some
            rest = words[max(0, len(words) - shingle + 1) :]
            if len(words) >= shingle:
                short = False
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                starts = np.concatenate([[0], ends[:-1] + 1])
                owners.append((i, len(hashes)))
                hashes += [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=False)]
                if len(hashes) >= MOST_HASHES:
                    count()
        if short and rest:
            owners.append((i, len(hashes)))
            hashes.append(digest(b" ".join(rest), SEED))
    count()
    return np.packbits(2 * votes > number[:, None], axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprint(text: str = "text", shingle: int = 4) -> Column:
    """The SimHash of a whole text over its word shingles, as a long (null or no words: 0)."""

    @F.arrow_udf("long")
    @releasing
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([_fingerprints(some, shingle) for some in portions(texts)] or [np.zeros(0, np.int64)]))

    return hashed(F.col(f"`{text}`"))


def _forest(first: np.ndarray, second: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles, or within one: each linked fingerprint and the smallest of its local group."""
    sort = lambda tile: tile[np.argsort(np.bitwise_count(tile), kind="stable")]
    first = sort(first)
    other = first if second is None else sort(second)
    everything = first if second is None else np.concatenate([first, other])
    shift = 0 if second is None else len(first)
    label = np.arange(len(everything))
    ones, other_ones = np.bitwise_count(first).astype(np.int64), np.bitwise_count(other).astype(np.int64)
    low = np.searchsorted(other_ones, ones - radius) if second is not None else np.arange(1, len(first) + 1)
    high = np.searchsorted(other_ones, ones + radius, "right")
    for i in np.flatnonzero(low < high):
        near = np.flatnonzero(np.bitwise_count(other[low[i] : high[i]] ^ first[i]) <= radius)
        if len(near):
            groups = np.unique(np.append(label[near + low[i] + shift], label[i]))
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    linked = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
    return everything[linked].view(np.int64), everything[label[linked]].view(np.int64)


def near_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits, directly or in steps."""
    spark = fingerprints.sparkSession
    band = F.floor(F.bit_count("fingerprint") / (radius + 1)).cast("int")
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct().withColumn("band", band)
    counts = {r["band"]: r["count"] for r in distinct.groupBy("band").count().collect()}
    # Tiles grow with the square root of the input, which balances their number against their size.
    size = int(np.clip(64 * sum(counts.values()) ** 0.5, 8192, 262144))
    tiles = {band: -(-n // size) for band, n in counts.items()}
    number = spark.createDataFrame(list(tiles.items()) or [(0, 1)], "band int, tiles int")

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        data = rows["fingerprint"].to_numpy().tobytes()
        return pa.table({"band": [key[0].as_py()], "tile": [key[1].as_py()], "data": pa.array([data], pa.binary())}, TILE)

    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int").alias("tile")
    dealt = distinct.join(F.broadcast(number), "band").select("band", tile, "fingerprint").groupBy("band", "tile").applyInArrow(packed, "band int, tile int, data binary")
    # A tile meets itself, the later tiles of its band, and all tiles of the next band; the pair is named by both.
    tiles_of = F.broadcast(number.select(F.col("band").alias("other"), F.col("tiles")))
    near = dealt.withColumn("other", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1))).join(tiles_of, "other")
    met = near.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    own, partner = F.struct("band", "tile"), F.struct(F.col("other").alias("band"), F.col("met").alias("tile"))
    pairs = met.select(F.least(own, partner).alias("low"), F.greatest(own, partner).alias("high"), "data")

    def compared(rows: pa.Table) -> pa.Table:
        sides = [np.frombuffer(data, np.uint64) for data in rows["data"].to_pylist()]
        a, b = _forest(sides[0], sides[1] if len(sides) > 1 else None, radius)
        return pa.table({"a": a, "b": b})

    # A stated number of partitions: the packed tiles are small, but comparing them is the work.
    return pairs.repartition(max(1, 8 * sum(tiles.values())), "low", "high").groupBy("low", "high").applyInArrow(compared, "a long, b long").where("a <> b")


def with_components(hashed: DataFrame, radius: int = 4) -> DataFrame:
    """Adds ``component_id`` to rows of doc_id and fingerprint: the smallest doc_id among all that links reach.

    Texts are linked if their fingerprints differ in at most ``radius`` bits.  Rows without a doc_id take part but never
    name a component; one that only such rows form has a null id.
    """
    folder = run_dir(hashed.sparkSession, "simhash-groups")
    first = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = connected_components(near_links(hashed, radius))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # Written before they are joined, so that Spark can split a large group's rows.
    rooted = stored(rooted.select("fingerprint", "doc_id", "root"), f"{folder}/rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), f"{folder}/smallest")
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), f"{folder}/named")
    return hashed.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text)."""
    path = run_dir(docs.sparkSession, "simhash")
    docs.select("doc_id", fingerprint("text", shingle).alias("fingerprint")).write.parquet(path)
    grouped = with_components(docs.sparkSession.read.parquet(path), radius)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the first row of each group stays, with all its columns.

    Groups are those of ``near_duplicates``; texts without words form one.  The rows are written once to the shared folder,
    where their numbers stay fixed.
    """
    path = run_dir(docs.sparkSession, "simhash")
    rows = stored(packed(docs, F.monotonically_increasing_id().alias("number"), fingerprint("text", shingle).alias("fingerprint")), path)
    grouped = with_components(rows.select(F.col("number").alias("doc_id"), "fingerprint"), radius)
    first = grouped.where("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: doc_id, fingerprint, component_id."""
    return near_duplicates(read_table(spark, root, "documents"))
