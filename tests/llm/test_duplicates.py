"""Near-duplicate groups and repeated spans against comparisons of everything with everything."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash

from heatledger.llm import components, repeated_spans, run_index, simhash
from heatledger.llm.common import word_lists

SCHEMA = "doc_id long, text string, fingerprint string, kept string"


def _words(n: int) -> str:
    return " ".join("".join(random.choices("abcdefé", k=random.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random.seed(11)
    passages = [_words(60) for _ in range(6)]
    made = [_words(random.randint(0, 40)) + random.choice(passages)[random.randint(0, 90) :] + _words(random.randint(0, 70)) for _ in range(120)]
    changed = [p[:i] + "#" + p[i + 1 :] for p in (passages[0] + passages[1],) for i in (100, 205, 350)]
    loops = ["a" * 199, "a" * 200, "a" * 201, "a" * 1000, "ab" * 700, "xyz" * 90]
    return [None, "", " \n", "one", "One two", *loops, *made, *changed, *passages[:2], *passages[:2], made[0].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i if i % 17 else None, t, "old", "old") for i, t in enumerate(texts)], SCHEMA)


def _simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints: list[int], radius: int) -> list[set[int]]:
    left, groups = set(range(len(prints))), []
    while left:
        group = todo = {left.pop()}
        while todo:
            todo = {j for j in left if any((prints[i] ^ prints[j]).bit_count() <= radius for i in todo)}
            left -= todo
            group = group | todo
        groups.append(group)
    return groups


@pytest.mark.parametrize("radius", [0, 4, 20])
def test_simhash_groups_equal_all_pairs(docs, texts, radius):
    prints = [_simhash(t) for t in texts]
    wanted = Counter()
    for group in _groups(prints, radius):
        ids = [i for i in group if i % 17]
        wanted.update((i if i % 17 else None, f"{prints[i]:016x}", min(ids, default=None)) for i in group)
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs, radius=radius).collect()) == wanted


def test_long_texts_in_slices(monkeypatch):
    random.seed(1)
    texts = [_words(3000), "", _words(3), _words(4), "x" * 5000 + " " + _words(700)]
    monkeypatch.setattr(simhash, "MOST_HASHES", 100)
    monkeypatch.setattr(simhash, "word_lists", lambda data: word_lists(data, 50))
    assert [int(p) % 2**64 for p in simhash._fingerprints(texts, 4)] == [_simhash(t) for t in texts]


def test_one_document_of_each_group_stays(docs, texts):
    kept = simhash.keep_one_each(docs).collect()
    assert len(kept) == len(_groups([_simhash(t) for t in texts], 4))
    assert set(kept[0].asDict()) == {"doc_id", "text", "fingerprint", "kept"}


def test_long_chain_is_one_component(spark):
    chain = list(range(200))
    random.shuffle(chain)
    found = components.connected_components(spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(1, 200)}


def _without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if strings[d[i : i + length]] > 1:
                gone[i : i + length] = True
        found.append((int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return found


def test_removed_spans_equal_a_count_of_all_strings(docs, texts):
    rows = repeated_spans.remove_repeats(docs).select("text", "n_removed", "n_spans", "kept").collect()
    wanted = Counter(zip(texts, _without_repeats(texts, repeated_spans.LENGTH), strict=True))
    assert Counter((r.text, (r.n_removed, r.n_spans, bytes(r.kept))) for r in rows) == wanted


def test_passage_of_many_texts_overfills_no_index(spark, monkeypatch):
    # Made-up texts that share a passage, or only its end, between words of their own; some also repeat one byte.
    random.seed(8)
    passage, most, matches = _words(110), 20_000, repeated_spans._matches
    texts = [_words(30) + passage[random.choice([0, 0, 0, i]) :] + random.choice(["", "a" * (200 + i % 9)]) + _words(30) for i in range(300)]
    texts += texts[:3]

    def bounded(batches):
        sizes = Counter()
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                sizes[name] += len(data)
            assert max(sizes.values()) <= most, "a name has more bytes than an index takes"
            yield from matches(iter([batch]))

    monkeypatch.setattr(repeated_spans, "INDEX_BYTES", most)
    monkeypatch.setattr(repeated_spans, "_matches", bounded)
    rows = repeated_spans.remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    wanted = Counter(zip(texts, _without_repeats(texts, repeated_spans.LENGTH), strict=True))
    assert Counter((r.text, (r.n_removed, r.n_spans, bytes(r.kept))) for r in rows) == wanted


@pytest.mark.parametrize("most", [0, 2000])
def test_finer_names_find_what_an_index_finds(docs, texts, monkeypatch, most):
    monkeypatch.setattr(repeated_spans, "INDEX_BYTES", most)
    test_removed_spans_equal_a_count_of_all_strings(docs, texts)


def test_cut_characters_go_whole(spark):
    # Made-up texts whose repeated bytes begin in the middle of a character: é and © share their last byte.
    rows = [(1, "é" + "x" * 220, "old"), (2, "©" + "x" * 220 + "è", "old"), (3, None, "old")]
    cleaned = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert cleaned.columns == ["doc_id", "text", "kept"]
    found = {r.doc_id: (r.text, r.kept) for r in cleaned.collect()}
    assert found == {1: ("", "old"), 2: ("è", "old"), 3: (None, "old")}


def test_run_index_equals_a_count_of_all_strings():
    random.seed(3)
    for _ in range(300):
        length, base = random.choice([1, 2, 9, 17]), "".join(random.choices("ab\0", k=60)).encode()
        texts = [base[(i := random.randint(0, 50)) : i + random.randint(0, 40)] for _ in range(random.randint(1, 6))]
        strings = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        wanted = [i + length <= len(t) and strings[t[i : i + length]] > 1 for t in texts for i in range(len(t) + 1)]
        assert run_index.repeated_starts(texts, length).tolist() == wanted


def test_run_index_takes_little_memory():
    random.seed(5)
    words = [_words(1) for _ in range(3000)]
    texts = [" ".join(random.choices(words, k=60)).encode() for _ in range(1500)]
    tracemalloc.start()
    run_index.repeated_starts(texts, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 70 * sum(map(len, texts))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert repeated_spans.span_report(empty).count() == 0
