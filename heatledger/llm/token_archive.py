"""Documents as token ids in compressed binary files, in ascending document order.

Layout of a file: blocks of whole documents, one after another.  A block holds a header (number of documents,
ids, code words), each document's id, whether it has one, its number of ids, the checkpoints and the Huffman
code words.  The code table comes from the ids' counts over all documents and lies once beside the files.  The
index has a row for each block: its file, byte range and the number of ids before it in its part.

Files are written by the tasks that hold the sorted documents.  Each attempt of a task writes a file of its
own, and the index, which Spark commits, names only the files of attempts that ended well.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatledger.llm import huffman
from heatledger.llm.common import open_store, portions, read_local_file, releasing, stored
from heatledger.sources.tables import read_table, run_dir

#: Ids after which a block ends; a longer document makes a longer block.
BLOCK_IDS = 250_000
#: Bytes of blocks that one task reads.
TASK_BYTES = 16 << 20
INDEX = pa.schema([("part", pa.int64()), ("file", pa.string()), ("at", pa.int64()), ("bytes", pa.int64()), ("ids_before", pa.int64()), ("n_ids", pa.int64())])
#: Size of the table of known words; most of the work is encoding words that aren't in it.
KNOWN_WORDS = 800_000
#: The first character after the Latin letters and combining marks, whose lower case depends on no context.
LATIN_END = "\u0370"
#: Byte-level tokenizers spell visible bytes as themselves and the others, in order, as the characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
HEADER = np.dtype([("docs", "<i8"), ("ids", "<i8"), ("words", "<i8")])


class WordTokenizer(dict):
    """Ids of texts for a tokenizers file that drops white space, from one encoding per distinct word.

    The dictionary holds the ids of the words met so far, as binary numbers of the given kind; it is emptied when it reaches
    ``KNOWN_WORDS``, so its memory stays bounded.
    """

    def __init__(self, definition: str, end_id: int, kind: str = "<u4") -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.code, self.end = "H" if kind == "<u2" else "I", np.array([end_id], kind).tobytes()
        parts = json.loads(definition)
        split = _split_step(parts)
        if split is None:
            raise ValueError("this tokenizer encodes white space; words can't be encoded one by one")
        self.model, self.pieces = self.tokenizer.model, regex.compile(split["pattern"]["Regex"])
        self.added = [token["content"] for token in parts["added_tokens"]]
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        # These steps do little to a word of visible Latin letters and signs, so such words may go to the model at once.
        self.direct = [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]

    def __missing__(self, key: bytes) -> bytes:
        word = key.decode()
        plain = word.isascii()
        if self.direct and word.isprintable() and (plain or max(word) < LATIN_END) and not ("<" in word and any(a in word for a in self.added)):
            lower = word.lower() if plain else unicodedata.normalize("NFC", word).lower()
            pieces = (lower,) if lower.isalpha() else self.pieces.findall(lower)
            if not plain:
                pieces = [piece.encode().decode("latin-1").translate(BYTE_CHARACTERS) for piece in pieces]
            ids = [token.id for piece in pieces for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[key] = found = array(self.code, ids).tobytes()
        return found

    def __call__(self, text: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split())) + self.end  # at ASCII white space


@functools.lru_cache(maxsize=1)
def worker_tokenizer(definition: str, end_id: int, kind: str) -> WordTokenizer:
    """The tokenizer of this Python worker, so that its later tasks find the words that earlier ones met."""
    return WordTokenizer(definition, end_id, kind)


def _split_step(definition: dict) -> dict | None:
    """The step that cuts texts into pieces and drops the white space between them, if the tokenizer has one."""
    pre = definition["pre_tokenizer"] or {}
    return next((s for s in pre.get("pretokenizers", [pre]) if s.get("type") == "Split" and s["behavior"] == "Removed" and s["invert"]), None)


def _tokenized(text: Column, definition: str, end_id: int, kind: str) -> Column:
    """The ids of each text, its end id included, as binary numbers of the given kind."""

    @F.arrow_udf("binary")
    @releasing
    def tokenized(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize = worker_tokenizer(definition, end_id, kind)
        for batch in batches:
            yield pa.array([tokenize(text) for texts in portions(batch) for text in texts], pa.binary())

    return tokenized(text)


def write_archive(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Writes ``docs`` (doc_id, text) below ``folder``: ``ids/*.bin``, ``lengths.bin`` and the index ``index.parquet``.

    Documents without an id come first.  Equal ids are ordered by a hash of their texts; equal rows are
    interchangeable.  ``folder`` must be new and reachable by all tasks.  Documents are tokenised once, as they come; only
    their ids are sorted, and coded when the counts of all ids are known.
    """
    spark, size = docs.sparkSession, max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    store, path = open_store(folder)
    store.create_dir(f"{path}/ids")
    tokens = stored(docs.select("doc_id", F.xxhash64("text").alias("tie"), _tokenized(F.col("text"), definition, end_id, kind).alias("ids")), f"{folder}/tokens")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(size, np.int64)
        for batch in batches:
            times += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=size)
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_pydict({"id": used, "times": times[used]})

    # One number per vocabulary entry.
    totals = tokens.select("ids").mapInArrow(counted, "id long, times long").groupBy("id").agg(F.sum("times").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[totals["id"].to_numpy(np.int64)] = totals["n"]
    lengths = huffman.code_lengths(counts)
    with store.open_output_stream(f"{path}/lengths.bin") as file:
        file.write(lengths.tobytes())

    @releasing
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = huffman.canonical_codes(lengths), TaskContext.get().partitionId()
        store, path = open_store(f"{folder}/ids")
        name, before, rows, doc_ids, ids, held = f"{uuid.uuid4().hex}.bin", 0, [], [], [], 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:

            def end_block() -> None:
                nonlocal before, held
                data, n_ids = block(pa.array(doc_ids, pa.int64()), np.array([len(i) for i in ids], np.int64), np.concatenate(ids), lengths, codes)
                rows.append((part, name, file.tell(), len(data), before, n_ids))
                file.write(data)
                before, held = before + n_ids, 0
                doc_ids.clear()
                ids.clear()

            for batch in batches:
                for doc_id, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.frombuffer(own.as_buffer().to_pybytes(), kind))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        end_block()
            if doc_ids:
                end_block()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), INDEX.types, strict=True)], schema=INDEX)

    order = ["doc_id", "tie", "row"]
    ordered = tokens.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
    ordered.mapInArrow(coded, "part long, file string, at long, bytes long, ids_before long, n_ids long").write.parquet(f"{folder}/index.parquet")
    store.delete_dir(f"{path}/tokens")


def block(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, int]:
    """One block of the file format, and its number of ids."""
    words, checkpoints = huffman.pack(ids, lengths, codes)
    header = np.array([(len(doc_ids), len(ids), len(words))], HEADER)
    present = np.array(doc_ids.is_valid(), "u1")
    parts = header, doc_ids.fill_null(0).to_numpy().astype("<i8"), present, counts.astype("<i8"), checkpoints.astype("<i8"), words
    return b"".join(p.tobytes() for p in parts), len(ids)


def read_block(data: bytes, table: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, whether each has one, their numbers of ids, and all ids of a block."""
    docs, n_ids, n_words = map(int, np.frombuffer(data, HEADER, 1)[0])
    at, parts = HEADER.itemsize, []
    for kind, size in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<i8", -(-n_ids // huffman.STEP)), (">u4", n_words)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    return parts[0], parts[1].astype(bool), parts[2], huffman.unpack(parts[4], parts[3], n_ids, table, top)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an archive, from its files alone.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids (binary, little-endian unsigned
    32-bit integers).
    """
    blocks = spark.read.parquet(f"{folder}/index.parquet")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task, however many documents there are.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").select("file", "at", "bytes", (F.col("before") + F.col("ids_before")).alias("start"))
    size = blocks.agg(F.sum("bytes")).first()[0] or 0

    @releasing
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        with store.open_input_file(f"{path}/lengths.bin") as file:
            table, top = huffman.decoding_table(np.frombuffer(file.read(), "u1"))
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/ids/{row['file']}") as file:
                    data = file.read_at(row["bytes"], row["at"])
                doc_ids, present, counts, ids = read_block(data, table, top)
                ends = np.cumsum(counts)
                text_ids = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)]
                columns = [pa.array(doc_ids, mask=~present), pa.array(row["start"] + ends - counts), pa.array(counts), pa.array(text_ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    spread = placed.repartition(max(1, -(-size // TASK_BYTES)), "file", "at")
    return spread.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def archive_digests(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes ``docs`` (doc_id, text) as an archive below ``folder`` and reports what its files hold.

    Returns doc_id, start, n_tokens (with the end id that closes each document) and ids_crc32.  A null text
    counts as empty: it is the end id alone.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_archive(docs, folder, read_local_file(path).decode(), end_id)
    archive = read_archive(docs.sparkSession, folder)
    return archive.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archive_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table written to a new token archive in the shared folder and read back."""
    return archive_digests(read_table(spark, root, "documents"), run_dir(spark, "token-archive"))
