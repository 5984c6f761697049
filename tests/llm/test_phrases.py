"""Collocations, ranked search and near-duplicates by shingles against plain Python over whole small corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from heatledger.llm import collocations, lexical_search, shingle_sketch

SCHEMA = "doc_id long, text string, lang string, score long, kept string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: few words, so that phrases repeat; copies with changes; null, empty and very long texts."""
    random.seed(5)
    vocabulary = ["la", "The", "the", "Éa", "éa", "x1", "a-b", "\x1c", "wörd", *map(str, range(12))]
    text = lambda n: "".join(random.choice(vocabulary) + random.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "? "]) for _ in range(n))
    texts = [text(random.randint(0, 60)) for _ in range(90)]
    base = " ".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=120)).split()
    copies = [" ".join(base[:i] + ["new"] * (i % 3) + base[i + i % 4 :]) for i in range(60)]
    texts += [*copies, None, "", " \n", "one", "One two", "one two", "!?", text(300_000), *texts[:5], *copies[:5]]
    return [(i if i % 13 else None, t, [None, "en", "de"][i % 3], 7, "old") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    n, times = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = set()
    for lang, count in times.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i : i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * count[p] * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found |= {(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize(("least", "top"), [(3, 50), (40, 2000)])
def test_collocations_equal_plain_counts(docs, rows, least, top):
    found = collocations.collocations(docs, least, top).collect()
    assert {tuple(r) for r in found} == _phrases(rows, least, top)
    assert len(found) == len(set(found)) > 20


def test_stored_transforms_take_little_room(tmp_path):
    # Made-up words; a few are frequent and most are rare, as in any language.
    random.seed(4)
    held = collocations._Words()
    held.add("en", [b"w%d" % random.paretovariate(0.7) for _ in range(60_000)] + [collocations.BREAK])
    arrays = held.arrays()
    shard, n = collocations._write(str(tmp_path), arrays), len(arrays[1])
    all_of_them, totals = np.packbits(np.ones(n, bool)).tobytes(), np.full(n, 100).tobytes()
    rows = [{"shard": shard, "range": None, "levels": []}, {"shard": shard, "range": 0, "n": n, "kept": all_of_them, "totals": totals, "named": all_of_them}]
    schema = pa.schema([("shard", pa.string()), ("range", pa.int32()), ("levels", pa.list_(pa.string())), ("n", pa.int32()), *[(c, pa.binary()) for c in ("kept", "totals", "named")]])
    (index,) = collocations._keep(str(tmp_path), 1, str(tmp_path))(pa.Table.from_pylist(rows, schema)).to_pylist()
    transforms = collocations._read(str(tmp_path), index["shard"], 2)
    stored = collocations._write(str(tmp_path), transforms)
    assert (tmp_path / stored).stat().st_size < 0.73 * 2 * 60_000
    known = collocations.Index.read(str(tmp_path), index["shard"], index["levels"])
    assert np.bincount(known.transforms[0])[1:].tolist() == known.levels[0].size.tolist()


def test_search_equals_scoring_everything(spark, docs, rows):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    queries = [(i, t) for i, (_, t, *_) in enumerate(rows[:140:7])] + [(50, None), (51, ""), (52, "nowhere"), (None, "the 3 3 3 wörd")]
    texts = [(r[0], Counter(term.findall(_lower(r[1])))) for r in rows]
    held = Counter(t for _, c in texts for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    wanted = Counter()
    for item, text in queries:
        scores = []
        for doc, c in texts:
            longer = 25 + 75 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * longer)) for t in term.findall(_lower(text)) if c[t])
            scores += [(-score, doc is None, doc or 0)] if score else []
        wanted.update((item, rank, None if none else doc, -s) for rank, (s, none, doc) in enumerate(sorted(scores)[:10], 1))
    found = lexical_search.search(docs, spark.createDataFrame(queries, "item_id long, text string"))
    assert Counter(tuple(r) for r in found.collect()) == wanted


def test_skipping_blocks_loses_nothing(spark):
    # One term in most documents and rarer ones, over more documents than a block holds.
    random.seed(2)
    texts = ["the " * random.randint(0, 9) + " ".join(random.choices("abcdefgh", [99, 50, 20, 9, 5, 2, 1, 1], k=random.randint(0, 12))) for _ in range(5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    queries = spark.createDataFrame([(0, "the"), (1, "the a h"), (2, "the a b c"), (3, "g h f the the")], "item_id long, text string")
    whole = lexical_search.search(docs.coalesce(1), queries).collect()
    assert sorted(whole) == sorted(lexical_search.search(docs.repartition(40), queries).collect())
    assert len(whole) == 40


def _groups(rows: list[tuple], percent: int) -> Counter:
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    near = lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
    left, found = set(range(len(rows))), Counter()
    while left:
        group = todo = {left.pop()}
        while todo:
            todo = {j for j in left if any(near(sets[i], sets[j]) for i in todo)}
            left -= todo
            group = group | todo
        least = min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        found.update((rows[i][0], len(sets[i]), least, rows[i][0] is not None and rows[i][0] == least) for i in group)
    return found


@pytest.mark.parametrize("percent", [85, 95])
def test_shingle_groups_equal_all_pairs(docs, rows, percent):
    assert Counter(tuple(r) for r in shingle_sketch.near_duplicates(docs, percent=percent).collect()) == _groups(rows, percent)


def test_empty_tables(docs, spark):
    nothing = docs.limit(0)
    assert collocations.collocations(nothing).collect() == []
    assert shingle_sketch.near_duplicates(nothing).collect() == []
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(nothing, queries).collect() == []
    assert lexical_search.search(docs, queries.limit(0)).collect() == []
