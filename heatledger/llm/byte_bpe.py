"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary file lists byte strings with their merge ranks.  From it a sentencepiece BPE model is
serialised directly: each byte becomes one private character, each vocabulary entry a piece whose score is
its negative rank, and normalisation is the identity, so sentencepiece merges exactly the pairs that the
ranks order first.  Texts are cut into pre-tokens by the vocabulary's split pattern, every distinct pre-token
of a task is encoded once, and decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import Memo, portions, read_local_file, releasing
from heatledger.sources.tables import read_table

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as a regular expression's character class lists it.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
#: Bytes that stand for themselves in pieces, the visible ASCII characters; byte b of the others is the character 256 + b.
VISIBLE = range(0x21, 0x7F)
BYTE_CHARACTERS = {b: 0x100 + b for b in range(256) if b not in VISIBLE}
SPACE = chr(BYTE_CHARACTERS[0x20])


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a vocabulary file with one ``base64 rank`` pair per line."""
    pairs = (line.split() for line in read_local_file(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _as_characters(text: str) -> str:
    """One character for each UTF-8 byte of the text."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", SPACE)
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model whose piece ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must number the vocabulary from 0 without gaps")
    model = proto.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=token.decode("latin-1").translate(BYTE_CHARACTERS), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts into the bytes of little-endian unsigned 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, pattern: str) -> None:
        self.ranks = ranks
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pre_token = regex.compile(pattern)
        # No pre-token reaches over a border between chunks: a word with the one space before it, or white space.
        self.chunks = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall
        self.memo = Memo(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        found: dict[str, bytes] = {}
        split = {c: self.pre_token.findall(c) for c in chunks if not c[1:].isalpha() or not (c[0] == " " or c[0].isalpha())}
        matches = {match for matches in split.values() for match in matches}.union(set(chunks).difference(split))
        unknown = []
        for match in matches:
            rank = self.ranks.get(match.encode())
            if rank is None:
                unknown.append(match)
            else:
                found[match] = array("I", (rank,)).tobytes()
        pieces = self.pieces.encode(list(map(_as_characters, unknown)), num_threads=1)
        found.update((match, array("I", ids).tobytes()) for match, ids in zip(unknown, pieces, strict=True))
        return [b"".join(map(found.__getitem__, split[c])) if c in split else found[c] for c in chunks]

    def __call__(self, texts: list[str]) -> list[bytes]:
        chunked = [self.chunks(text) for text in texts]
        ids_of = self.memo.learn(chain.from_iterable(chunked))
        return [b"".join(map(ids_of, chunks)) for chunks in chunked]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds ``ids``: the token ids of the whole text as binary, little-endian unsigned 32-bit integers.

    A null text counts as empty and gets an empty binary.  A column that is already named ``ids`` is replaced;
    all other columns and every row stay, repeated rows included.
    """
    ranks = load_ranks(ranks_path)
    model = serialise_model(ranks)

    @F.arrow_udf("binary")
    @releasing
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, model, SPLIT_PATTERN)
        for texts in batches:
            yield pa.array([ids for some in portions(texts) for ids in encoder(some)], pa.binary())

    return docs.withColumn(ids, encoded(F.col(f"`{text}`")))


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds ``decoded``: the UTF-8 bytes that the ids stand for (null ids: empty)."""
    ranks = load_ranks(ranks_path)

    @F.arrow_udf("binary")
    @releasing
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        for batch in batches:
            rows = (np.frombuffer(row.as_py() or b"", "<u4").tolist() for row in batch)
            yield pa.array([b"".join(map(tokens.__getitem__, row)) for row in rows], pa.binary())

    return docs.withColumn(decoded, joined(F.col(f"`{ids}`")))


def encode_documents(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256; a null text is encoded as an empty one.
    """
    return token_digests(read_table(spark, root, "documents"), ranks_path)


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encodes ``docs`` (doc_id, text), decodes the ids again and reports both as digests."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = decode(encode(docs.select("doc_id", "text"), path), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
