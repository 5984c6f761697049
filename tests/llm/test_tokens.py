"""Encoders, counts and archives against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from heatledger.llm import byte_bpe, huffman, token_archive, token_counts
from heatledger.sources.tables import run_dir

VOCABULARIES = os.environ["TOKENIZER_DIR"]
#: Made-up characters and strings that tokenizers treat apart: white space of many kinds, digits, marks, special tokens.
ALPHABET = [*"ab'stre   \n\t\x0b\x1c\x85\xa0 　éñ12,.!漢字🙂́\x00ǅ▁", "<|endoftext|>", "</s>", "'re"]
SCHEMA = "doc_id long, text string, ids string, n_tokens string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random.seed(7)
    made = ["".join(random.choices(ALPHABET, k=random.randint(0, 40))) for _ in range(400)]
    return [None, "", " ", "  ", "a ", "word " * 30_000, "x" * 50_000, *made, *made[:20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two columns carry names that the operators write themselves.
    return spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], SCHEMA)


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    path = f"{VOCABULARIES}/byte_bpe_50k.tiktoken"
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [known.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]


def test_counts_equal_sentencepiece(docs, texts):
    path = f"{VOCABULARIES}/piece_bpe_32k.model"
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(known.encode(t or "")) for t in texts]


def test_archive_returns_what_the_tokenizer_gives(spark, docs, texts):
    path = f"{VOCABULARIES}/word_bpe_49k.json"
    known = tokenizers.Tokenizer.from_file(path)
    folder = run_dir(spark, "archive-test")
    token_archive.write_archive(docs.repartition(3), folder, open(path).read(), end_id=2)
    rows = token_archive.read_archive(spark, folder).orderBy("doc_id").collect()
    wanted = [[*known.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == wanted
    assert [r.start for r in rows] == np.cumsum([0, *map(len, wanted)])[:-1].tolist()
    assert [zlib.crc32(r.ids) for r in rows] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in wanted]


def test_archive_places_repeated_and_missing_ids(spark):
    rows = [(None, "a b"), (3, "b"), (3, "b"), (None, None), (1, "c c c"), (-5, "a")]
    found = token_archive.archive_digests(spark.createDataFrame(rows, "doc_id long, text string"), run_dir(spark, "archive-test")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -5, 1, 3, 3]
    assert [r.start for r in found][1:] == np.cumsum([r.n_tokens for r in found]).tolist()[:-1]


@pytest.mark.parametrize("n_ids", [1, 2, 3, 700, 40_000])
def test_huffman_round_trip_within_limit(n_ids):
    random = np.random.default_rng(n_ids)
    counts = random.zipf(1.2, n_ids) % 10**8 + 1
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS
    ids = random.integers(0, n_ids, 10_001).astype(np.uint32)
    words, checkpoints = huffman.pack(ids, lengths, huffman.canonical_codes(lengths))
    assert (huffman.unpack(words, checkpoints, len(ids), *huffman.decoding_table(lengths)) == ids).all()


def test_code_lengths_are_the_shortest():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 0])
    # Plain Huffman needs 7 bits for the rarest two; the best codes of at most 4 bits cost 137.
    assert int((counts * huffman.code_lengths(counts, 7)).sum()) == 132
    limited = huffman.code_lengths(counts, 4)
    assert limited.max() == 4 and limited[8] == 0 and sum(2.0 ** -limited[:8].astype(float)) == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.token_digests(empty).count() == 0
    assert token_counts.document_lengths(empty).count() == 0
    assert token_archive.archive_digests(empty, run_dir(spark, "archive-test")).count() == 0
