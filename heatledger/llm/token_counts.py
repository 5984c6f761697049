"""Token counts of whole texts without making their token ids; only distinct words are ever encoded.

The model's pieces never hold a space behind another character, so a text falls into pre-tokens (a word and
the spaces before it) whose counts simply add up.  A task dictionary-encodes the pre-tokens of a block of
documents, counts the pieces of each distinct one once, joins those counts to the documents' pre-tokens by
their dictionary position and sums them per document.  The join stays inside the task: the distinct
pre-tokens of a corpus grow with it, so a shuffled join would move about as many rows as there are words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import Memo, portions, read_local_file, releasing
from heatledger.sources.tables import read_table

#: The model writes a space as this character, and takes one in a text for a space.
SPACE_PIECE = "▁"
#: A border between pre-tokens: the first space after another character.
BORDER = re.compile(r"(?<=[^ ]) ")


class PieceCounter:
    """Counts the pieces of texts for one sentencepiece model."""

    def __init__(self, model: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for piece in map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())):
            if SPACE_PIECE in piece.lstrip(SPACE_PIECE):
                raise ValueError(f"piece {piece!r} reaches over a border between words")
        self.memo = Memo(self._count)

    def _count(self, pre_tokens: list[str]) -> list[int]:
        # The model puts a space before each input, which stands for the border that was cut away.
        counts = list(map(len, self.pieces.encode(pre_tokens, num_threads=1)))
        return [count if pre_token else 1 for pre_token, count in zip(pre_tokens, counts, strict=True)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        split = [BORDER.split(t) if "  " in t or t[:1] == " " else t.split(" ") for t in (t.replace(SPACE_PIECE, " ") for t in texts)]
        ends = np.cumsum([len(parts) for parts in split])
        words = pa.array([part for parts in split for part in parts], pa.string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        counts = np.fromiter(map(self.memo.learn(distinct), distinct), np.int64, len(distinct))
        sums = np.diff(np.cumsum(counts[words.indices.to_numpy()])[ends - 1], prepend=0)
        return np.where([bool(t) for t in texts], sums, 0)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Adds ``n_tokens`` (long): the pieces of the whole text, without begin or end marks.

    Null and empty texts have none.  A column that is already named ``n_tokens`` is replaced; every row stays.
    """
    model = read_local_file(model_path)

    @F.arrow_udf("long")
    @releasing
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model)
        for texts in batches:
            yield pa.array(np.concatenate([counter(some) for some in portions(texts)] or [np.zeros(0, np.int64)]), pa.int64())

    return docs.withColumn(n_tokens, counted(F.col(f"`{text}`")))


def document_lengths(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it holds more than ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit; a null text counts as empty.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(docs.select("doc_id", "text"), path)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the ``documents`` table: doc_id, n_bytes, n_tokens, over_limit."""
    return document_lengths(read_table(spark, root, "documents"))
