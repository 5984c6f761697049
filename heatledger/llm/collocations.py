"""Phrases whose words occur together more often than chance, mined from indexes of parts of a corpus.

Tasks cut the documents into shards and index each one (see ``phrase_index``).  Phrases grow word by word.  At every
length, each shard sends the keys and counts of its phrases, sorted and packed by ranges of the key.  The counts are
added up per range, and each shard learns which of its phrases are frequent in the whole corpus, and how frequent.
Only phrases whose parts are frequent grow further, so rare ones are left early, but no frequent one is lost.

A phrase that is frequent has frequent parts, and all of them occur wherever it does.  So any shard that holds it can tell
all counts that its score needs; the shard named for it does.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.llm.common import brief_shuffles, open_store, portions, release, releasing, stored, word_lists
from heatledger.llm.phrase_index import DEPTH, Phrases, extend, single_words, transform
from heatledger.sources.tables import read_table, run_dir

#: Words after which a shard ends, at the end of a piece, and phrases, about, that are added up in one task.
SHARD_WORDS, RANGE_PHRASES = 1_000_000, 2_000_000
#: Language of documents that have none.
UNDETERMINED = "und"
#: Stands between pieces of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_TO_BREAK = bytes.maketrans(_PIECE_ENDS, BREAK * len(_PIECE_ENDS))

#: Arrays that describe the phrases of one length.
FIELDS = len(fields(Phrases))


def _planes(values: np.ndarray) -> np.ndarray:
    """The bytes of numbers, all lowest ones first: small numbers then have long runs of zeros, which compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.copy()


def _numbers(planes: pa.Buffer | np.ndarray | bytes, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _write(path: str, arrays: list[np.ndarray]) -> str:
    """Writes arrays to a new file in a folder; returns its name."""
    store, folder = open_store(path)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{folder}/{name}", compression="zstd") as file:
        for values in arrays:
            for part in (np.array(values.dtype.str), _planes(values)):
                np.lib.format.write_array(file, part, allow_pickle=False)
    return name


def _read(path: str, name: str, n: int) -> list[np.ndarray]:
    store, folder = open_store(path)
    with store.open_input_stream(f"{folder}/{name}", compression="zstd") as file:
        read = lambda: np.lib.format.read_array(file, allow_pickle=False)
        return [_numbers(planes, np.dtype(str(kind))) for kind, planes in ((read(), read()) for _ in range(n))]


def _packed(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(BREAK.join(values), np.uint8)


def _unpacked(values: np.ndarray) -> list[bytes]:
    return values.tobytes().split(BREAK)


def _by_frequency(size: np.ndarray) -> np.ndarray:
    """0 and the numbers of a shard's words, most frequent first: transforms are stored as places in this list.

    Most places are small, so they take less room than the numbers, which follow the words' keys.
    """
    return np.append(0, np.argsort(-size.astype(np.int64), kind="stable") + 1).astype(np.int32)


class _Words:
    """Words of a shard as numbers, each language with its own; 0 stands between pieces."""

    def __init__(self) -> None:
        self.ids, self.next = array("i", [0]), count(1).__next__
        self.tables: dict[str, defaultdict[bytes, int]] = {}
        self.n_words: dict[str, int] = defaultdict(int)

    def add(self, lang: str, words: list[bytes]) -> None:
        table = self.tables.setdefault(lang, defaultdict(self.next, {BREAK: 0}))
        self.ids.extend(map(table.__getitem__, words))
        self.n_words[lang] += len(words) - words.count(BREAK)

    def arrays(self) -> list[np.ndarray]:
        """The word numbers in order, then each word's key, the words, their languages as numbers, and the languages.

        Words are numbered anew in the order of their keys, which differ between languages.
        """
        words = [word for table in self.tables.values() for word in table if word != BREAK]
        langs = np.repeat(np.arange(len(self.tables), dtype=np.int32), [len(table) - 1 for table in self.tables.values()])
        numbers = np.array([number for table in self.tables.values() for number in table.values() if number], np.int64)
        seeds = [xxhash.xxh64_intdigest(lang.encode()) for lang in self.tables]
        keys = np.array([xxhash.xxh64_intdigest(word, seeds[lang]) for word, lang in zip(words, langs.tolist(), strict=True)], np.uint64)
        order = np.argsort(keys)
        new = np.zeros(len(order) + 1, np.int32)
        new[numbers[order]] = np.arange(1, len(order) + 1)
        return [new[np.frombuffer(self.ids, np.int32)], keys[order], _packed([words[i] for i in order]), langs[order], _packed([lang.encode() for lang in self.tables])]


def _shards(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that writes the words of documents (lang, text) into shards."""

    @releasing
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Words()

        def shard() -> pa.RecordBatch:
            name = _write(folder, held.arrays())
            return pa.RecordBatch.from_pydict({"shard": [name], "langs": [list(held.n_words)], "n_words": [list(held.n_words.values())]})

        for batch in batches:
            langs = iter(batch.column(0).to_pylist())
            for texts in portions(batch.column(1)):
                for text in texts:
                    lang = next(langs)
                    data = text.encode().lower().translate(_TO_BREAK).replace(BREAK, b" \xff ")
                    for words in word_lists(data):
                        if len(held.ids) >= SHARD_WORDS and BREAK in words:
                            end = words.index(BREAK) + 1
                            held.add(lang, words[:end])
                            yield shard()
                            held, words = _Words(), words[end:]
                        held.add(lang, words)
                    held.add(lang, [BREAK])
        yield shard()

    return written


@dataclass
class Index:
    """What is known of a shard: its transforms (forward, backward), its frequent words with their languages, and its
    frequent phrases of each length so far."""

    transforms: list[np.ndarray]
    names: list[np.ndarray]
    levels: list[Phrases]

    @classmethod
    def read(cls, folder: str, shard: str, levels: list[str]) -> Index:
        """The index in the files named ``shard`` and ``levels``, one for each length of phrases."""
        forward, backward, *names = _read(folder, shard, 5)
        known = [Phrases(*_read(folder, level, FIELDS)) for level in levels]
        words = _by_frequency(known[0].size)
        return cls([words[forward], words[backward]], names, known)

    @classmethod
    def of_words(cls, folder: str, shard: str, frequent: np.ndarray) -> Index:
        """The index of a shard for its frequent words; the others end a phrase as the end of a piece does."""
        ids, keys, words, lang, langs = _read(folder, shard, 5)
        number = np.zeros(len(keys) + 1, np.int32)
        number[frequent + 1] = np.arange(1, len(frequent) + 1)
        ids = number[ids]
        ids = ids[np.concatenate([[True], (ids[1:] != 0) | (ids[:-1] != 0)])]
        texts = _unpacked(words)
        return cls([transform(ids), transform(ids[::-1])], [_packed([texts[i] for i in frequent]), lang[frequent], langs], [single_words(keys[frequent], ids)])

    def longer(self) -> Phrases:
        words = len(self.levels) + 1
        return extend(self.levels[-1], words, self.transforms[words % 2], self.levels[0].key)


def _counts(folder: str, words: int, ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that gives the keys and counts of the shards' phrases of so many words, by ranges of the key."""
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    @releasing
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, levels in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if words == 1:
                    ids, keys = _read(folder, shard, 2)
                    sizes = np.bincount(ids, minlength=len(keys) + 1)[1:]
                else:
                    found = Index.read(folder, shard, levels).longer()
                    keys, sizes = found.key, found.size
                ends = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
                for number in np.flatnonzero(np.diff(ends)).tolist():
                    own = slice(ends[number], ends[number + 1])
                    gaps = np.diff(keys[own], prepend=np.uint64(0))
                    columns = [pa.array([shard]), pa.array([number], pa.int32()), pa.array([_planes(gaps).tobytes()]), pa.array([_planes(sizes[own].astype(np.uint32)).tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "range", "keys", "counts"])

    return counted


def _add_up(least: int) -> Callable[[pa.Table], pa.Table]:
    """A function that tells the shards which of their phrases occur ``least`` times in all, from the blocks of one range."""

    def totals(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(_numbers(gaps.as_buffer(), np.uint64)) for gaps in table["keys"]]
        keys, counts = np.concatenate(parts), np.concatenate([_numbers(c.as_buffer(), np.uint32) for c in table["counts"]])
        order = np.argsort(keys)
        keys = keys[order]
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        total, named = np.empty(len(keys), np.int64), np.zeros(len(keys), bool)
        total[order] = np.repeat(np.add.reduceat(counts[order], begin, dtype=np.int64), np.diff(begin, append=len(keys)))
        named[order[begin]] = True
        del keys, counts, order, begin
        ends = np.cumsum([len(part) for part in parts])[:-1]
        rows = []
        for sums, names in zip(np.split(total, ends), np.split(named, ends), strict=True):
            kept = sums >= least
            rows.append((len(sums), np.packbits(kept).tobytes(), _planes(sums[kept]).tobytes(), np.packbits(names[kept]).tobytes()))
        n, *packed = zip(*rows, strict=True)
        del total, named
        release()
        return pa.table([table["shard"], table["range"], pa.array(n, pa.int32()), *map(pa.array, packed)], ["shard", "range", "n", "kept", "totals", "named"])

    return totals


def _keep(folder: str, words: int, texts: str) -> Callable[[pa.Table], pa.Table]:
    """A function that adds the frequent phrases of so many words to a shard's index, from all the totals of the shard.

    One row has the names of the shard's files and no totals.  ``texts`` is the folder of the words from which indexes are made.
    """

    def kept(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        shard, levels = next((row["shard"], row["levels"]) for row in rows if row["range"] is None)
        rows = sorted((row for row in rows if row["range"] is not None), key=lambda row: row["range"])
        bits = lambda data, n: np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)
        frequent = np.flatnonzero(np.concatenate([np.zeros(0, bool), *(bits(row["kept"], row["n"]) for row in rows)]))
        if words == 1:
            known = Index.of_words(texts, shard, frequent)
            level = known.levels[0]
            place = np.argsort(_by_frequency(level.size)).astype(np.int32)
            shard = _write(folder, [*(place[t] for t in known.transforms), *known.names])
        else:
            level = Index.read(folder, shard, levels).longer().take(frequent)
        level.total = np.concatenate([np.zeros(0, np.int64), *(_numbers(row["totals"], np.int64) for row in rows)])
        level.named = np.concatenate([np.zeros(0, bool), *(bits(row["named"], len(row["totals"]) // 8) for row in rows)])
        added = _write(folder, level.arrays())
        del level, rows, frequent
        release()
        return pa.table({"shard": [shard], "levels": [[*levels, added]]})

    return kept


def _report(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that lists the phrases named by each shard, without those that only occur in a longer one.

    ``cuts`` has the occurrences of both parts for a cut after each word.
    """

    @releasing
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, levels in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                known = Index.read(folder, shard, levels)
                texts, word_lang, langs = _unpacked(known.names[0]), known.names[1], [lang.decode() for lang in _unpacked(known.names[2])]
                for words in range(2, DEPTH + 1):
                    level, inside = known.levels[words - 1], np.zeros(len(known.levels[words - 1].key), bool)
                    for longer in known.levels[words : words + 1]:
                        for part in (longer.prefix, longer.suffix):
                            inside[part[longer.total == level.total[part]]] = True
                    start = end = np.flatnonzero(level.named & ~inside)
                    if not len(start):
                        continue
                    # From the whole phrase down to one word: its first words, and its last words.
                    total, first, last, spelled = level.total[start], [], [], []
                    for shorter in range(words, 0, -1):
                        own = known.levels[shorter - 1]
                        first.append(own.total[start])
                        last.append(own.total[end])
                        spelled.append(own.last[start])
                        if shorter > 1:
                            start, end = own.prefix[start], own.suffix[end]
                    phrases = [b" ".join(texts[i - 1] for i in row).decode() for row in np.array(spelled[::-1]).T.tolist()]
                    cuts = pa.StructArray.from_arrays([pa.array(np.array(side).T.ravel()) for side in (first[:0:-1], last[1:])], ["l", "r"])
                    each = pa.ListArray.from_arrays(pa.array(np.arange(len(phrases) + 1) * (words - 1), pa.int32()), cuts)
                    lang = [langs[i] for i in word_lang[spelled[-1] - 1]]
                    yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(phrases), pa.array(total), each], ["lang", "phrase", "a", "cuts"])

    return listed


def frequent_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of 2 to ``DEPTH`` words that occur ``least`` times in a language of ``docs`` (lang, text), and its words.

    Phrases lie within pieces of text between the characters .,;:!? and line ends; A to Z count as lower case.  A phrase
    that only occurs inside one longer phrase is left out.  Returns (lang, phrase, a, cuts), where ``a`` is the number of
    occurrences and ``cuts`` has those of both parts for a cut after each word, and (lang, n): words of each language.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "collocations")
    files, texts = f"{folder}/files", f"{folder}/texts"
    store, path = open_store(folder)
    store.create_dir(f"{path}/files")
    store.create_dir(f"{path}/texts")
    named = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    shards = stored(named.mapInArrow(_shards(texts), "shard string, langs array<string>, n_words array<long>"), f"{folder}/shards")
    each = shards.select(F.explode(F.arrays_zip("langs", "n_words")).alias("s"))
    sizes = stored(each.groupBy(F.col("s.langs").alias("lang")).agg(F.sum("s.n_words").alias("n")), f"{folder}/sizes")
    n_shards, ranges = max(1, shards.count()), math.ceil((sizes.agg(F.sum("n")).first()[0] or 1) / RANGE_PHRASES)
    shards = shards.select("shard", F.array().cast("array<string>").alias("levels"))
    with brief_shuffles(spark):
        for words in range(1, DEPTH + 1):
            # A stated number of partitions: rows are few and small, but each stands for a shard's work.
            blocks = shards.repartition(n_shards, "shard").mapInArrow(_counts(texts if words == 1 else files, words, ranges), "shard string, range int, keys binary, counts binary")
            totals = blocks.groupBy("range").applyInArrow(_add_up(least), "shard string, range int, n int, kept binary, totals binary, named binary")
            totals = stored(totals, f"{folder}/totals-{words}").unionByName(shards, allowMissingColumns=True)
            kept = totals.repartition(n_shards, "shard").groupBy("shard").applyInArrow(_keep(files, words, texts), "shard string, levels array<string>")
            shards = stored(kept, f"{folder}/shards-{words}")
            if words == 1:
                store.delete_dir(f"{path}/texts")
    return shards.repartition(n_shards, "shard").mapInArrow(_report(files), "lang string, phrase string, a long, cuts array<struct<l: long, r: long>>"), sizes


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most often beyond chance.

    A phrase of ``a`` occurrences, cut into parts that occur ``l`` and ``r`` times among ``n`` words, scores 1000 a n / (l r),
    rounded down; its lowest-scoring cut counts, the first of equal ones.  Equal scores go by ``a``, then by phrase.
    Documents without a language count as one language, ``und``.  Returns lang, rank (from 1), phrase, a, l, r, n and score.
    """
    phrases, sizes = frequent_phrases(docs, least)
    score = "CAST(1000 AS DECIMAL(38, 0)) * a * n DIV (CAST(c.l AS DECIMAL(38, 0)) * c.r)"  # products may pass 64 bits
    cut = F.expr(f"array_min(transform(cuts, (c, i) -> struct({score} AS score, i, c.l AS l, c.r AS r)))")
    scored = phrases.join(sizes, "lang").withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of every language in the ``documents`` table."""
    return collocations(read_table(spark, root, "documents"))
