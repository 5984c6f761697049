"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else.  To find these strings without
comparing everything with everything, each of them is named by the least hash among its ``GRAM``-byte strings: equal
strings get equal names, and neighbouring strings mostly share one, which makes a stretch.

* Names that occur once are unique, and so are their strings.
* Stretches that occur twice as a whole are repeated throughout.
* What is left, the ends of longer matches, goes into run-compressed indexes, which tell the strings that match.
* A name with more of them than an index takes, as a passage of very many texts has, is cut into finer names: strings
  are named by the bytes that they share with their neighbours around the naming gram, in the end each by itself.

Texts are known by a hash of their content, so equal texts share their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import releasing
from heatledger.llm.run_index import repeated_starts
from heatledger.sources.tables import read_table, run_dir

LENGTH, GRAM = 200, 50
NAMES = LENGTH - GRAM + 1
#: Bytes of a text that are hashed at once, and bytes that go into one index.
PIECE, INDEX_BYTES = 1 << 20, 2 << 20
#: Neighbouring strings that get a finer name together: first a few, then each its own.
WIDTHS = (12, 1)
STRETCHES = pa.schema([("name", pa.int64()), ("whole", pa.int64()), ("text_key", pa.int64()), ("at", pa.int64()), ("n", pa.int32()), ("loops", pa.bool_())])
_FACTOR = 0xD6E8FEB86659FD93
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % 2**64, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _gram_hashes(sums: np.ndarray, down: np.ndarray) -> np.ndarray:
    """Hash of each ``GRAM``-byte string, with the low byte free."""
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[: len(sums) - GRAM]
    return ((grams ^ grams >> np.uint64(32)) * _MIX) & ~np.uint64(255)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


class Stretcher:
    """Finds the stretches of texts: neighbouring ``LENGTH``-byte strings of one name."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_FACTOR, PIECE + LENGTH), _powers(pow(_FACTOR, -1, 2**64), PIECE + LENGTH)

    def __call__(self, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Name, hash of the whole stretch, first byte, number of strings, and whether one may repeat inside."""
        for begin in range(0, len(data) - LENGTH + 1, PIECE):
            piece = np.frombuffer(data, np.uint8, min(PIECE + LENGTH - 1, len(data) - begin), begin)
            sums = np.concatenate([[np.uint64(0)], np.cumsum((piece + np.uint64(1)) * self.up[: len(piece)])])
            grams = _gram_hashes(sums, self.down)
            # The low byte holds the place, once rising and once falling: if both least values name one place, it's the only one.
            place = np.arange(len(grams), dtype=np.uint64) & np.uint64(255)
            first, last = _least(grams | place, NAMES), _least(grams | np.uint64(255) - place, NAMES)
            twice = (first & np.uint64(255)) != np.uint64(255) - (last & np.uint64(255))
            names = first >> np.uint64(8)
            at = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            counts = np.diff(np.append(at, len(names)))
            if counts.max() > NAMES:  # only in texts that repeat themselves at once
                parts = -(-counts // NAMES)
                inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                ends = np.repeat(at + counts, parts)
                at = np.repeat(at, parts) + inner * NAMES
                counts = np.minimum(ends - at, NAMES)
            whole = (sums[at + counts + LENGTH - 1] - sums[at]) * self.down[at]
            whole = (whole ^ whole >> np.uint64(29)) * _MIX ^ counts.astype(np.uint64)
            loops = np.logical_or.reduceat(twice, at)
            yield names[at].view(np.int64), whole.view(np.int64), at + begin, counts.astype(np.int32), loops


@releasing
def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stretch = Stretcher()
    for batch in batches:
        found: list[tuple] = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for name, whole, at, n, loops in stretch(text.as_buffer().to_pybytes()):
                found.append((name, whole, np.full(len(at), key), at, n, loops))
        if found:
            columns = [pa.array(np.concatenate(column), field.type) for column, field in zip(zip(*found, strict=True), STRETCHES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=STRETCHES)


class Splitter:
    """Cuts a stretch into pieces of at most ``width`` strings, at fixed distances from the naming gram.

    Equal strings have that gram at the same distance, so they lie in pieces of the same kind.  A piece is named by the
    bytes that all strings of its kind share: equal strings get equal names here too, and none is twice in a piece.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.up, self.down = _powers(_FACTOR, NAMES + LENGTH), _powers(pow(_FACTOR, -1, 2**64), NAMES + LENGTH)

    def __call__(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Name, hash of the whole piece, first byte and number of strings."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * self.up[: len(data)])])
        grams, strings = _gram_hashes(sums, self.down), np.arange(len(data) - LENGTH + 1)
        naming = np.flatnonzero(grams == grams[:NAMES].min())
        distance = naming[np.searchsorted(naming, strings)] - strings
        kind = distance // self.width
        at = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | (distance[1:] >= distance[:-1])]))
        counts, kind, gram = np.diff(np.append(at, len(strings))), kind[at], at + distance[at]
        nearest = kind * self.width
        farthest = np.minimum(nearest + self.width, NAMES) - 1
        names = self._hash(sums, gram - nearest, gram - farthest + LENGTH) ^ kind.astype(np.uint64)
        return names.view(np.int64), (self._hash(sums, at, at + counts + LENGTH - 1) ^ counts.astype(np.uint64)).view(np.int64), at, counts

    def _hash(self, sums: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        hashes = (sums[end] - sums[first]) * self.down[first]
        return (hashes ^ hashes >> np.uint64(29)) * _MIX


@releasing
def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that match within rows of name, text_key, at and bytes, which come sorted by name."""
    keys: list[int] = []
    starts: list[int] = []
    held: list[bytes] = []
    size, last = 0, None

    def indexed() -> pa.RecordBatch:
        found = np.flatnonzero(np.diff(repeated_starts(held, LENGTH).astype(np.int8), prepend=0, append=0))
        first, end = found[::2], found[1::2]
        begins = np.cumsum([len(h) + 1 for h in held]) - [len(h) + 1 for h in held]
        row = np.searchsorted(begins, first, "right") - 1
        columns = [np.array(keys)[row], np.array(starts)[row] + first - begins[row], end - first]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "at", "n"])

    for batch in batches:
        for name, key, at, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= INDEX_BYTES and name != last:
                yield indexed()
                keys, starts, held, size = [], [], [], 0
            keys.append(key)
            starts.append(at)
            held.append(data)
            size, last = size + len(data), name
    if held:
        yield indexed()


def repeated_strings(texts: DataFrame, folder: str) -> DataFrame:
    """Runs of repeated strings in ``texts`` (text_key, text): text_key and spans, an array of first byte ``at`` and number ``n``.

    ``n`` strings of ``LENGTH`` bytes each start at ``at`` and the next bytes.  Texts without any have no row.
    """
    spark = texts.sparkSession
    named = texts.where(F.octet_length("text") >= LENGTH).select("text_key", "text").mapInArrow(_stretches, "name long, whole long, text_key long, at long, n int, loops boolean")
    again = named.groupBy("name").agg(F.count("*").alias("times"), F.max("loops").alias("loops")).where("times > 1 OR loops").select("name")
    named.join(again, "name").write.parquet(f"{folder}/stretches")
    named = spark.read.parquet(f"{folder}/stretches")
    wholes = named.groupBy("name", "whole").agg(F.count("*").alias("times"), F.max("loops").alias("loops"), F.min(F.struct("text_key", "at", "n")).alias("one"))
    wholes.write.parquet(f"{folder}/wholes")
    wholes = spark.read.parquet(f"{folder}/wholes")
    throughout = named.join(wholes.where("times > 1").select("name", "whole"), ["name", "whole"]).select("text_key", "at", F.col("n").cast("long").alias("n"))
    # One text for each different stretch of a name, if the name has several or may repeat inside one.
    size = F.sum(F.col("one.n") + F.lit(LENGTH - 1))
    several = wholes.groupBy("name").agg(F.count("*").alias("different"), F.max("loops").alias("loops"), (size > INDEX_BYTES).alias("large"))
    several.where("different > 1 OR loops").select("name", "large").write.parquet(f"{folder}/several")
    several = spark.read.parquet(f"{folder}/several")
    cut = _one_each(texts, wholes, several.where("NOT large")).mapInArrow(_cut, "name long, text_key long, at long, data binary").distinct()
    matched = cut.repartition("name").sortWithinPartitions("name").mapInArrow(_matches, "text_key long, at long, n long")
    found = throughout.union(matched)
    large = several.where("large")
    if not large.isEmpty():
        found = found.union(_finer_matches(texts, wholes, large, folder))
    return found.groupBy("text_key").agg(F.collect_set(F.struct("at", "n")).alias("spans"))


def _one_each(texts: DataFrame, wholes: DataFrame, names: DataFrame) -> DataFrame:
    """Texts with the places (``ends``) at which they stand for the different stretches of ``names``."""
    ends = wholes.join(names.select("name"), "name").groupBy("one.text_key").agg(F.collect_list(F.struct("name", "one.at", "one.n")).alias("ends"))
    return texts.join(ends, "text_key").select("text_key", "text", "ends")


def _finer_matches(texts: DataFrame, wholes: DataFrame, names: DataFrame, folder: str) -> DataFrame:
    """Strings that match within the stretches of ``names``, found by counts alone, however many stretches a name has."""
    found = None
    for width in WIDTHS:
        pieces = _one_each(texts, wholes, names).mapInArrow(_split(width), "name long, whole long, text_key long, at long, n long")
        pieces.distinct().write.parquet(f"{folder}/pieces-{width}")
        pieces = texts.sparkSession.read.parquet(f"{folder}/pieces-{width}")
        wholes = pieces.groupBy("name", "whole").agg(F.count("*").alias("times"), F.min(F.struct("text_key", "at", "n")).alias("one"))
        throughout = pieces.join(wholes.where("times > 1").select("name", "whole"), ["name", "whole"]).select("text_key", "at", "n")
        found = throughout if found is None else found.union(throughout)
        names = wholes.groupBy("name").agg(F.count("*").alias("different")).where("different > 1")
    return found


def _split(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that gives the pieces of the stretches that rows of text_key, text and ends name."""

    @releasing
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter(width)
        for batch in batches:
            for key, text, ends in zip(*batch.columns, strict=True):
                data, found = text.as_py().encode(), []
                for end in ends.as_py():
                    names, wholes, at, n = split(data[end["at"] : end["at"] + end["n"] + LENGTH - 1])
                    found.append((names, wholes, np.full(len(at), key.as_py()), at + end["at"], n))
                columns = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["name", "whole", "text_key", "at", "n"])

    return pieces


@releasing
def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that rows of text_key, text and ends name."""
    for batch in batches:
        rows = []
        for key, text, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            rows += [(e["name"], key, e["at"], data[e["at"] : e["at"] + e["n"] + LENGTH - 1]) for e in ends]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["name", "text_key", "at", "data"])


def _without(text: str | None, spans: list[dict] | None, whole: bool) -> tuple[bytes, int, int]:
    """The bytes that stay, how many went and in how many runs."""
    data = (text or "").encode()
    if not spans:
        return data, 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [s["at"] for s in spans], 1)
    np.add.at(edges, [s["at"] + s["n"] + LENGTH - 1 for s in spans], -1)
    gone = np.cumsum(edges[:-1]) > 0
    if whole:  # a character goes with any of its bytes
        character = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80) - 1
        gone = (np.bincount(character, gone) > 0)[character]
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def remove_repeats(docs: DataFrame, text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Adds ``kept`` (the bytes of the text that stay), ``n_removed`` and ``n_spans`` (removed bytes and runs) to every row.

    A null text counts as empty.  Strings are judged on the texts as they come, so all places of a repeated one go.
    With ``whole_characters``, a character that a removed span cuts apart goes too, so ``kept`` is valid UTF-8.
    Columns of these names are replaced.
    """

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    @releasing
    def removed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = [_without(t.as_py(), s.as_py(), whole_characters) for t, s in zip(texts, spans, strict=True)]
            kept, n_removed, n_spans = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    key = F.xxhash64(F.col(text))
    spans = repeated_strings(docs.select(key.alias("text_key"), F.col(text).alias("text")), run_dir(docs.sparkSession, "repeated-spans"))
    joined = docs.withColumn("_key", key).join(spans.select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans")), "_key", "left")
    names: dict[str, Column] = {name: F.col(f"_removed.{name}") for name in ("kept", "n_removed", "n_spans")}
    return joined.withColumn("_removed", removed(F.col(text), F.col("_spans"))).withColumns(names).drop("_key", "_spans", "_removed")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut down to what ``remove_repeats`` leaves, in whole characters; null stays null."""
    own = [F.col(name).alias(f"own_{name}") for name in docs.columns if name != "text"]
    cleaned = remove_repeats(docs.select("text", *own), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return cleaned.select(*[text.alias(name) if name == "text" else F.col(f"own_{name}").alias(name) for name in docs.columns])


def span_report(docs: DataFrame) -> DataFrame:
    """What leaves each document of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    cleaned = remove_repeats(docs.select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Repeated spans of the ``documents`` table."""
    return span_report(read_table(spark, root, "documents"))
