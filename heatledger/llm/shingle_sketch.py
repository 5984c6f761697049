"""Near-duplicate texts by the word shingles that they share.

Each set of shingles gets a sketch by rounds of hashed bin placement: in every round each shingle falls into one bin,
and a bin keeps the least of what the first round to reach it brought.  Two sketches agree in a bin with the
probability that a shingle of either set is in both, and after at most as many rounds as bins every bin is full.
Texts whose sketches agree in a whole band of bins are compared on their full sets.

Equal sets are compared once.  In a group of many near copies, each set is first compared with the one of its bands that
agrees with most others, often the text that all were copied from.  Only sets that are still in different groups after
that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import releasing, stored, word_lists
from heatledger.llm.components import connected_components
from heatledger.sources.tables import read_table, run_dir

#: Bins of a sketch (a power of two), and neighbouring bins that make a band.  Two sets that share 85% agree in some band
#: with a probability of 0.999999; sets that share 40% do so in one case of 17.  The rest of the bins belongs to no band.
BINS, BAND = 256, 7
#: Shingles in a tile of sets that are compared at once.
TILE_ITEMS = 200_000
SKETCHED = pa.struct([("n", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(1, 2**63, 2 * BINS, np.uint64) << np.uint64(1) | np.uint64(1)
_BIN_BITS = np.uint64(64 - (BINS - 1).bit_length())
_ROUND_BITS = _BIN_BITS - np.uint64(BINS.bit_length())
_FIRST_OF_BIN = np.arange(BINS, dtype=np.uint64) << _BIN_BITS


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return (values ^ values >> np.uint64(29)) * _SEEDS[0]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text in lower case (A to Z only).

    Fewer words make one shingle; no words, none.
    """
    hashes = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_lists((text or "").encode().lower())]
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles += words[i : i + len(shingles)] * _SEEDS[i + 1]
    return np.unique(_mixed(shingles))


def sketch(items: np.ndarray) -> np.ndarray:
    """The ``BINS`` coordinates of a set that isn't empty.

    A coordinate holds its bin, the round that filled it and the least hash of that round, from the highest bit down, so
    rounds may be done several at once: an earlier one always wins.
    """
    found, empty = np.zeros(BINS, np.uint64), np.ones(BINS, bool)
    together = max(1, 1024 // len(items))
    for first in range(0, BINS, together):
        rounds = np.arange(first, min(first + together, BINS))
        hashes = _mixed(items ^ _SEEDS[rounds, None])
        low = (hashes << np.uint64(64) - _BIN_BITS) >> np.uint64(64) - _ROUND_BITS
        placed = np.sort((hashes >> _BIN_BITS << _BIN_BITS | rounds[:, None].astype(np.uint64) << _ROUND_BITS | low).ravel())
        least = placed[np.minimum(np.searchsorted(placed, _FIRST_OF_BIN), len(placed) - 1)]
        filled = empty & (least >> _BIN_BITS << _BIN_BITS == _FIRST_OF_BIN)
        found[filled] = least[filled]
        empty &= ~filled
        if not empty.any():
            return found
    # One more round for each bin that is still empty, in which all items fall into it.
    for left in np.flatnonzero(empty):
        found[left] = _FIRST_OF_BIN[left] | np.uint64(BINS) << _ROUND_BITS | _mixed(items ^ _SEEDS[BINS + left]).min() >> np.uint64(64) - _ROUND_BITS
    return found


def _bands(coordinates: np.ndarray) -> np.ndarray:
    bands = coordinates[: BINS // BAND * BAND].reshape(-1, BAND)
    return _mixed((bands * _SEEDS[:BAND]).sum(axis=1)).view(np.int64)


def _sketched(text: Column, width: int) -> Column:
    """Number of distinct shingles, key of their set and bands of its sketch; a text without words has neither key nor bands."""

    @F.arrow_udf("n long, set_key binary, bands array<long>")
    @releasing
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                items = shingle_set(text.as_py(), width)
                rows.append({"n": len(items), "set_key": xxhash.xxh128_digest(items), "bands": _bands(sketch(items))} if len(items) else {"n": 0})
            yield pa.array(rows, SKETCHED)

    return sketched(text)


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that gives the shingles of each text, under the key of their set."""

    @releasing
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"set_key": list(map(xxhash.xxh128_digest, sets)), "items": [items.tobytes() for items in sets]})

    return full


def _n_common(first: str, second: str) -> Column:
    """Number of items in both of two columns of sets."""

    @F.arrow_udf("long")
    def counted(first: pa.Array, second: pa.Array) -> pa.Array:
        common = []
        for sets in zip(first, second, strict=True):
            both = np.sort(np.concatenate([np.frombuffer(items.as_buffer(), np.uint64) for items in sets]))
            common.append(int((both[1:] == both[:-1]).sum()))
        return pa.array(common, pa.int64())

    return counted(first, second)


class Links:
    """Links between sets that share enough, found and kept in ``folder``.

    ``members`` lists the sets of each bucket (node, their size ``n``, and ``mates``: how many sets they meet in all their
    buckets), ``sets`` their items; ``percent`` of the shingles of either set must be in both.
    """

    def __init__(self, members: DataFrame, sets: DataFrame, percent: int, folder: str) -> None:
        self.members, self.sets, self.percent, self.folder = members, sets, percent, folder
        self.found: list[str] = []
        self.groups = members.select("node", F.col("node").alias("root")).limit(0)

    def near(self, one: str, other: str) -> Column:
        """Whether two sets are of sizes that can share enough."""
        return (F.least(one, other) * 100 >= F.greatest(one, other) * self.percent) & (F.col(one) > 0)

    def add(self, pairs: DataFrame) -> tuple[int, int]:
        """Compares pairs (a, b) and brings the groups up to date; how many pairs there were, and how many are linked."""
        path = f"{self.folder}/links-{len(self.found)}"
        a, b = (self.sets.select(F.col("node").alias(name), F.col("items").alias(f"items_{name}")) for name in "ab")
        both = pairs.join(a, "a").join(b, "b").withColumn("common", _n_common("items_a", "items_b"))
        union = (F.octet_length("items_a") + F.octet_length("items_b")) / 8 - F.col("common")
        compared = stored(both.select("a", "b", (F.col("common") * 100 >= union * self.percent).alias("linked")), path)
        self.found.append(path)
        n, linked = compared.agg(F.count("*"), F.count_if("linked")).first()
        if linked:
            links = compared.sparkSession.read.parquet(*self.found).where("linked").select("a", "b")
            self.groups = connected_components(links)
        return n, linked

    def apart(self) -> DataFrame:
        """Members of the buckets that still hold several groups, with their group (``root``)."""
        named = self.members.join(self.groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        named = stored(named.select("bucket", "node", "n", "mates", "root"), f"{self.folder}/named-{len(self.found)}")
        several = named.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        several = stored(several.select("bucket"), f"{self.folder}/several-{len(self.found)}")
        return named.join(several, "bucket")

    def compare_with_one(self) -> tuple[int, int]:
        """Compares each set with the one of its buckets that has the most mates, if that is in another group.

        Numbers of mates count with a random factor, so another call tries other sets.
        """
        apart = stored(self.apart(), f"{self.folder}/apart-{len(self.found)}")
        factor = 1 + F.pmod(F.xxhash64("node", F.lit(len(self.found))), F.lit(1000)) / 1000 * min(len(self.found), 1)
        ones = apart.groupBy("bucket").agg(F.max(F.struct((F.col("mates") * factor).alias("weight"), "node", "root", "n")).alias("one"))
        ones = stored(ones, f"{self.folder}/ones-{len(self.found)}")
        tried = apart.join(ones, "bucket").withColumn("one_n", F.col("one.n")).where((F.col("root") != F.col("one.root")) & self.near("n", "one_n"))
        return self.add(tried.groupBy(F.col("node").alias("a")).agg(F.max("one").alias("one")).select("a", F.col("one.node").alias("b")))

    def compare_rest(self) -> None:
        """Compares all sets that share a bucket and are in different groups.

        The largest group of each bucket is cut into tiles of bounded size, and the other sets of the bucket are compared with
        whole tiles.  Those others form tiles of the bucket, to be compared among themselves.  So no pairs are listed.
        """
        folder = f"{self.folder}/rest"
        apart = stored(self.apart(), f"{folder}/apart")
        largest = apart.groupBy("bucket", "root").count().groupBy("bucket").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
        nodes = stored(apart.select("node", "n", "root").distinct(), f"{folder}/nodes")
        totals = stored(nodes.groupBy("root").agg(F.ceil(F.sum("n") / TILE_ITEMS).alias("parts")), f"{folder}/totals")
        tiled = stored(nodes.join(totals, "root").withColumn("part", F.expr("pmod(xxhash64(node), parts)")).drop("parts"), f"{folder}/tiled")
        marked = stored(apart.join(stored(largest, f"{folder}/largest"), "bucket").join(tiled.select("node", "part"), "node"), f"{folder}/marked")

        others = stored(marked.where("root <> largest").select("bucket", "node", "n"), f"{folder}/others")
        # Tiles of a group (root, part) and the sets that call on them, a bounded chunk at a time.
        tiles = marked.where("root = largest").select("bucket", F.col("root").alias("tile"), "part").distinct()
        meets = stored(others.join(tiles, "bucket").select("tile", "part", "node", "n").distinct(), f"{folder}/meets")
        chunks = stored(meets.groupBy("tile", "part").agg(F.ceil(F.sum("n") / TILE_ITEMS).alias("chunks")), f"{folder}/chunks")
        callers = meets.join(chunks, ["tile", "part"]).select("tile", "part", F.expr("pmod(xxhash64(node), chunks)").alias("chunk"), F.lit(True).alias("calls"), "node")
        own = tiled.withColumnRenamed("root", "tile").join(chunks, ["tile", "part"])
        called = own.select("tile", "part", F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"), F.lit(False).alias("calls"), "node")
        # Tiles of a bucket: each part calls on itself and on those before it.  Negative numbers keep them apart from groups.
        parts = stored(others.groupBy("bucket").agg(F.count("*").alias("sets"), F.ceil(F.sum("n") / TILE_ITEMS).alias("parts")).where("sets > 1"), f"{folder}/parts")
        dealt = others.join(parts, "bucket").withColumn("own", F.expr("pmod(xxhash64(node), parts)"))
        among = dealt.select(F.col("bucket").alias("tile"), F.explode(F.expr("sequence(0, own)")).alias("part"), F.expr("-1 - own").alias("chunk"), F.lit(True).alias("calls"), "node")
        among = among.union(dealt.select("bucket", "own", F.explode(F.expr("sequence(-1 - own, -parts)")), F.lit(False), "node"))
        key = ["tile", "part", "chunk"]
        sides = callers.union(called).union(among).join(nodes.select("node", "root"), "node").join(self.sets, "node")
        sides = sides.repartition(*key).sortWithinPartitions(*key, "calls")
        links = sides.select(*key, "calls", "node", "root", "items").mapInArrow(_tile_links(self.percent), "a long, b long")
        stored(links.withColumn("linked", F.lit(True)), f"{folder}/links")
        self.found.append(f"{folder}/links")
        self.groups = connected_components(nodes.sparkSession.read.parquet(*self.found).where("linked").select("a", "b"))


def _tile_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that compares the sets which call on a tile with its own, and links each to one of every other group.

    Rows come sorted by tile, part and chunk, a tile's own sets first.
    """

    @releasing
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, nodes, roots, own, index = None, [], [], [], None
        for batch in batches:
            links = []
            for *key, calls, node, root, items in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != tile:
                    tile, nodes, roots, own, index = key, [], [], [], None
                if not calls:
                    nodes.append(node)
                    roots.append(root)
                    own.append(np.frombuffer(items, np.uint64))
                    continue
                if index is None:
                    sizes, values = np.array([len(o) for o in own]), np.concatenate(own)
                    order = np.argsort(values)
                    index = values[order], np.repeat(np.arange(len(own)), sizes)[order]
                values = np.frombuffer(items, np.uint64)
                low, high = np.searchsorted(index[0], values), np.searchsorted(index[0], values, "right")
                at = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
                common = np.bincount(index[1][at], minlength=len(own))
                near = np.flatnonzero(common * 100 >= (sizes + len(values) - common) * percent)
                links += [(node, other) for group, other in {roots[i]: nodes[i] for i in near}.items() if group != root]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return linked


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """Groups the rows of ``docs`` (doc_id, text) whose sets of ``width``-word shingles share ``percent`` or more.

    Returns doc_id, n_shingles (distinct), component_id (the smallest doc_id that links reach, in any number of steps)
    and kept (doc_id = component_id).  Texts without words are linked with nothing.  Rows without a doc_id link others but
    name no group and aren't kept; rows that repeat the smallest doc_id are all kept.  Much below 80 percent, more and more
    links are missed.
    """
    folder = run_dir(docs.sparkSession, "shingle-sketch")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    hashed = stored(keyed.select("doc_id", "text_key", _sketched(F.col("text"), width).alias("s")).select("doc_id", "text_key", "s.*"), f"{folder}/hashed")
    # Equal sets are one node.
    one = [F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("n").alias("n"), F.first("bands").alias("bands")]
    nodes = hashed.where("set_key IS NOT NULL").groupBy("set_key").agg(*one).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, f"{folder}/nodes")
    dealt = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = stored(dealt.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), f"{folder}/shared")
    met = stored(dealt.join(shared, "bucket"), f"{folder}/met")
    mates = stored(met.groupBy("node").agg(F.sum("size").alias("mates")), f"{folder}/mates")
    members = stored(met.join(mates, "node").select("bucket", "node", "n", "mates"), f"{folder}/members")

    compared = nodes.join(mates.select("node"), "node")
    texts = keyed.join(compared.select("text_key").distinct(), "text_key", "left_semi").select("text")
    sets = texts.mapInArrow(_full_sets(width), "set_key binary, items binary").dropDuplicates(["set_key"])
    sets = stored(sets.join(compared.select("set_key", "node"), "set_key").select("node", "items"), f"{folder}/sets")

    links = Links(members, sets, percent, folder)
    tried, linked = links.compare_with_one()
    while linked * 50 > tried:  # most sets of a large group find it in the first turns
        tried, linked = links.compare_with_one()
    links.compare_rest()

    rooted = nodes.join(links.groups, "node", "left").select("set_key", "doc_id", F.coalesce("root", "node").alias("root"))
    rooted = stored(rooted, f"{folder}/rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), f"{folder}/smallest")
    named = stored(rooted.join(smallest, "root").select("set_key", "component_id"), f"{folder}/components")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    grouped = hashed.join(named, "set_key", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
