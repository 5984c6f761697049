"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents whose signal lies above a cutoff.  A cutoff is used only if a holdout of documents
labelled good shows, by an exact binomial test, that it rejects at most a stated share of good documents.  The
tests run in each stratum by itself and are corrected for their number: every rule and stratum gets an equal
part of the allowed error probability (Bonferroni), and within one, cutoffs are tested from the mildest to the
strictest until the first that fails, which needs no further correction.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.common import releasing, stored
from heatledger.sources.tables import read_table, run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words in a window that is looked for again in the same text.
WINDOW = 5
#: Cutoffs to be tested for each rule, from the mildest to the strictest.
CUTOFFS = {
    "symbol_share": (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03),
    "duplicate_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05),
    "long_word_excess": (60.0, 40.0, 25.0, 15.0, 10.0, 7.0, 5.0, 4.0, 3.0),
}
#: Word counts at which a new stratum begins.
LENGTH_STRATA = (0, 200)
#: Mean word length from which the rule against overlong words measures their excess.
USUAL_WORD = 5.0


def _counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of one text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    n_repeated = 0
    if len(seen := Counter(windows)) < len(windows):
        covered = np.zeros(len(words), bool)
        starts = np.flatnonzero([seen[w] > 1 for w in windows])
        for i in range(WINDOW):
            covered[starts + i] = True
        n_repeated = int(covered.sum())
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), n_repeated


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long), counted over the whole text.

    A null text counts as empty.  Columns of these names are replaced; all rows stay.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{name} long" for name in names))
    @releasing
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(np.array([_counts(t) for t in texts], np.int64).reshape(-1, len(names)), columns=list(names))

    measured = docs.withColumn("_counted", counted(F.col(f"`{text}`")))
    return measured.withColumns({name: F.col(f"_counted.{name}") for name in names}).drop("_counted")


def signals() -> dict[str, Column]:
    """The rules' signals, from the columns that ``measure`` adds; higher is worse, and null rejects nothing."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    mean_length = F.col("word_chars") / words
    return {
        "symbol_share": F.col("n_symbols") / F.nullif(F.col("word_chars"), F.lit(0)),
        "duplicate_line_share": F.col("n_dup_lines") * 10 / words,
        "long_word_excess": mean_length - USUAL_WORD,
    }


def length_stratum() -> Column:
    """The stratum of a document: the number of word counts in ``LENGTH_STRATA`` that it reaches."""
    return sum((F.col("n_words") >= n).cast("int") for n in LENGTH_STRATA)


def binomial_tail(rejected: int, good: int, share: float, enough: float = 1.0) -> float:
    """Probability of at most ``rejected`` among ``good`` documents if each is rejected with probability ``share``.

    Terms are added from the largest down.  The sum ends once it is above ``enough`` or no further term changes it, so it takes
    few steps for any number of documents.
    """
    if rejected >= good:
        return 1.0
    largest = min(rejected, int((good + 1) * share))
    odds = share / (1 - share)
    log_term = math.lgamma(good + 1) - math.lgamma(largest + 1) - math.lgamma(good - largest + 1) + largest * math.log(share) + (good - largest) * math.log1p(-share)
    total = first = math.exp(log_term)
    for step in (-1, 1):
        k, term = largest, first
        while 0 <= k + step <= rejected and total <= enough:
            term *= k / (good - k + 1) / odds if step < 0 else (good - k) / (k + 1) * odds
            k += step
            total += term
            if term < total * 1e-17:
                break
    return min(1.0, total)


def select_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.05, error: float = 0.05) -> dict[tuple[int, str], float]:
    """The strictest proven cutoff per stratum and rule; a pair without one has no entry, so it rejects nothing.

    ``labels`` holds doc_id and quality (1: good); a document that is labelled twice counts once, and as good only if
    no label says otherwise.  With probability ``1 - error`` all cutoffs together reject at most ``max_rejected``
    of the good documents of every stratum.  Only counts per stratum, rule and cutoff reach the caller.
    """
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    held = measured.join(good, "doc_id").withColumn("_stratum", length_stratum())
    above = [
        F.count_if(signal > cutoff).alias(f"{rule}:{i}") for rule, signal in signals().items() for i, cutoff in enumerate(CUTOFFS[rule])
    ]
    rows = held.groupBy("_stratum").agg(F.count("*").alias("good"), *above).collect()
    share, level = max_rejected / len(CUTOFFS), error / (len(CUTOFFS) * len(LENGTH_STRATA))
    chosen: dict[tuple[int, str], float] = {}
    for row in rows:
        for rule, cutoffs in CUTOFFS.items():
            for i, cutoff in enumerate(cutoffs):
                if binomial_tail(row[f"{rule}:{i}"], row["good"], share, level) > level:
                    break
                chosen[row["_stratum"], rule] = cutoff
    return chosen


def apply_cutoffs(measured: DataFrame, chosen: dict[tuple[int, str], float]) -> DataFrame:
    """Adds ``kept`` (boolean): no rule's signal lies above the cutoff of the document's stratum."""
    signal = signals()
    rejected = F.lit(False)
    for (stratum, rule), cutoff in sorted(chosen.items()):
        rejected = rejected | F.coalesce((length_stratum() == stratum) & (signal[rule] > cutoff), F.lit(False))
    return measured.withColumn("kept", ~rejected)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures ``docs`` (doc_id, text), applies the fixed base limits and then the proven cutoffs.

    Returns doc_id, the five counts, base_failed (under 10 words, or over a fifth of the words in repeated windows)
    and kept (false if base_failed).  Documents that fail the base limits take no part in the holdout.
    """
    # Texts are gone through once; the counts serve the cutoffs and the verdicts.
    measured = stored(measure(docs.select("doc_id", "text")).drop("text"), run_dir(docs.sparkSession, "quality-rules"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    chosen = select_cutoffs(measured.where(~failed), labels)
    judged = apply_cutoffs(measured, chosen).withColumn("base_failed", failed)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table, with cutoffs proven on the ``labels`` table."""
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
