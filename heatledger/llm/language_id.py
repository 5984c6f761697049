"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in a sample of a language.  A suffix automaton
of the sample follows all its substrings, so a phrase ends where the automaton has no way on.  The language whose
sample needs the fewest phrases, each weighed by the bits that name a place in the sample, wins.

The automata are dense tables, and tasks follow them for many stretches of text side by side.  A stretch begins a new
phrase, which costs every language the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.llm.common import portions, releasing
from heatledger.sources.tables import read_table

#: Bounds of the training sample per language: documents and characters.
SAMPLE_DOCS, SAMPLE_CHARACTERS = 200, 16_000
#: Symbols of the automata: 0 is anything but a letter, then the most frequent letters, rarer ones folded together, padding.
SYMBOLS, FREQUENT = 64, 46
PADDING = SYMBOLS - 1
STRETCH = 192
UNDETERMINED = "und"


def _automaton(symbols: list[int]) -> np.ndarray:
    """Suffix automaton as a flat table: from state * SYMBOLS + symbol to the next state * SYMBOLS.

    Where a phrase ends, the entry is the complement of the state that the next phrase begins with.
    """
    ways: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(ways)
        ways.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in ways[at]:
            ways[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = ways[at][symbol]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(ways)
                ways.append(dict(ways[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and ways[at].get(symbol) == target:
                    ways[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.empty((len(ways), SYMBOLS), np.int32)
    table[:] = [~(ways[0].get(symbol, 0) * SYMBOLS) for symbol in range(SYMBOLS)]
    for state, way in enumerate(ways):
        table[state, list(way)] = [SYMBOLS * to for to in way.values()]
    table[:, PADDING] = np.arange(len(ways)) * SYMBOLS
    return table.ravel()


def _alphabet(texts: list[str]) -> np.ndarray:
    """The symbol of every code point."""
    points = np.zeros(0x110000, np.uint8)
    letters = np.fromiter((c for c in range(0x110000) if chr(c).isalpha()), np.int64)
    points[letters] = 1 + FREQUENT + letters % (PADDING - 1 - FREQUENT)
    common = Counter(c for text in texts for c in text if c.isalpha()).most_common(FREQUENT)
    for symbol, (letter, _) in enumerate(sorted(common, key=lambda item: (-item[1], item[0])), 1):
        points[ord(letter)] = symbol
    return points


def _symbols(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Symbols of a text in lower case, runs of other characters as one."""
    found = alphabet[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    return found[(found != 0) | (np.concatenate([[1], found[:-1]]) != 0)] if len(found) else found


class Model:
    """Automata of several languages over one alphabet."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        self.alphabet = _alphabet([samples[name].lower() for name in self.languages])
        texts = [_symbols(samples[name], self.alphabet) for name in self.languages]
        self.tables = [_automaton(text.tolist()) for text in texts]
        self.bits = np.array([np.log2(len(text) + 2) for text in texts])

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each text, and whether the text has a letter."""
        found = [_symbols(text, self.alphabet) for text in texts]
        stretches = np.array([-(-len(f) // STRETCH) for f in found])
        lanes = np.full((int(stretches.sum()), STRETCH), PADDING, np.int32)
        flat, at = lanes.reshape(-1), 0
        for symbols, n in zip(found, stretches.tolist(), strict=True):
            flat[at : at + len(symbols)] = symbols
            at += n * STRETCH
        steps = np.ascontiguousarray(lanes.T)
        owner = np.repeat(np.arange(len(texts)), stretches)
        costs = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(len(lanes), np.int32), np.ones(len(lanes), np.int32)
            for symbol in steps:
                state = table[state + symbol]
                ended = state >> 31
                phrases -= ended
                state ^= ended
            costs[:, k] = np.bincount(owner, phrases, len(texts)) * self.bits[k]
        return costs, np.array([bool(f.any()) for f in found])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The cheapest language of each text and its share of the probability that the costs imply."""
        costs, letters = self.costs(texts)
        best = costs.argmin(1)
        gap = costs - costs.min(1, keepdims=True)
        score = 1 / np.exp2(-np.minimum(gap, 1000)).sum(1)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters, strict=True)], np.where(letters, score, 0.0)


def fit(labelled: DataFrame) -> Model | None:
    """A model from ``labelled`` (doc_id, text, lang); None if no row has both text and language.

    Of each language it takes up to ``SAMPLE_DOCS`` documents by a hash of their id and the same number of characters from each,
    ``SAMPLE_CHARACTERS`` in all.
    """
    usable = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL AND octet_length(text) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sampled = usable.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS)
    # The ids are few; only the beginnings of their texts come back.
    texts = usable.join(F.broadcast(sampled.select("doc_id").distinct()), "doc_id").select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
    rows = texts.toPandas().drop_duplicates().sort_values(["lang", "doc_id", "text"])
    samples = {}
    for lang, group in rows.groupby("lang"):
        each = max(1, SAMPLE_CHARACTERS // len(group))
        samples[lang] = " ".join(text[:each] for text in group["text"])
    return Model(samples) if samples else None


def predict_language(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) for the whole text of every row; other columns never matter.

    A null text, one without a letter, and every text if there is no model get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    @releasing
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [], []
            for some in portions(texts):
                found = shared.value.predict(some) if shared.value else ([UNDETERMINED] * len(some), np.zeros(len(some)))
                langs += found[0]
                scores.append(found[1])
            yield pd.DataFrame({"lang_pred": langs, "score": np.concatenate(scores) if scores else []})

    found = docs.withColumn("_found", predicted(F.col(f"`{text}`")))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: a fixed fifth by its id, and never one without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learns from the documents that aren't held out and predicts all: doc_id, held_out, lang_pred, score."""
    predicted = predict_language(docs.select("doc_id", "text"), fit(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    return identify(read_table(spark, root, "documents"))
