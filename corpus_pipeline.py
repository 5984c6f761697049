"""From raw documents to token ids: language, near-duplicates, repeated passages, source mix, encoding.

Each stage takes (spark, docs, root) and returns the documents that it keeps, with the columns of the
``documents`` table; the last returns token ids.  ``run`` writes every stage's result to the shared folder and
reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm import byte_bpe, language_id, repeated_spans, simhash, source_mix
from heatledger.llm.common import packed
from heatledger.sources.tables import read_table, run_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sets ``lang`` to the language of the text; documents without any (no text, no letter) go.

    If there are no labelled texts to learn from, ``lang`` stays as it is.
    """
    model = language_id.fit(docs.where(~language_id.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_language(packed(docs, "text"), model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_each(docs, shingle=4, radius=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts strings of 200 bytes and more that occur more than once; ``n_chars`` follows the text."""
    return repeated_spans.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out or repeats documents until the sources have their target weights."""
    sized = docs.select("source", source_mix.word_count().alias("size"))
    whole = packed(docs, source_mix.word_count().alias("size"), F.array("source").alias("sources"))
    mixed = source_mix.mix(whole, F.col("size"), F.col("sources"), source_mix.source_targets(sized))
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text (binary, little-endian unsigned 32-bit); ``byte_bpe.decode`` gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode(docs, ranks)
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
