"""Quality rules, source mixing, language identification, archives of pages, vector search and the whole pipeline."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatledger.llm import byte_bpe, language_id, quality_rules, source_mix, vector_search, warc
from heatledger.llm.common import open_store
from heatledger.sources.tables import run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_counts_of_a_text():
    repeated = "a b c d e x\na b c d e\n\n \na b c d e"
    assert quality_rules._counts(repeated) == (16, 16, 0, 1, 15)
    assert quality_rules._counts("é# $ x") == (2, 5, 2, 0, 0)  # a no-break space is part of a word
    assert quality_rules._counts(None) == quality_rules._counts("") == (0, 0, 0, 0, 0)


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.binomial_tail(3, 3, 0.5) == 1
    for rejected, good, share in [(3, 60, 0.05), (10, 60, 0.05), (59, 60, 0.3), (0, 1, 0.9), (40, 1000, 0.05)]:
        exact = sum(math.comb(good, k) * share**k * (1 - share) ** (good - k) for k in range(rejected + 1))
        assert quality_rules.binomial_tail(rejected, good, share) == pytest.approx(exact, rel=1e-9)
    assert 0.4 < quality_rules.binomial_tail(5_000_000, 100_000_000, 0.05) < 0.6


def test_proven_cutoffs_spare_good_documents(spark):
    # Made-up texts: good ones are plain words, bad ones are full of symbols.
    good = [(i, f"w{i} " * 2 + " ".join(f"word{i * j % 997}" for j in range(30)), 1) for i in range(900)]
    bad = [(i, " ".join(f"w{i * j % 991}$#" for j in range(30)), 0) for i in range(900, 1000)]
    table = spark.createDataFrame([*good, *bad, (None, None, None), (2000, "", 1)], "doc_id long, text string, quality int")
    verdicts = {r.doc_id: r for r in quality_rules.judge(table.drop("quality"), table.select("doc_id", "quality")).collect()}
    assert len(verdicts) == 1002
    assert sum(not verdicts[i].kept for i in range(900)) <= 45
    assert not any(verdicts[i].kept for i in range(900, 1000))
    assert verdicts[None].base_failed and not verdicts[None].kept
    # Too few labels prove nothing, so nothing is rejected by the cutoffs.
    few = quality_rules.judge(table.drop("quality"), table.select("doc_id", "quality").where("doc_id < 50"))
    assert few.where("NOT base_failed AND NOT kept").count() == 0


def test_targets_stop_at_three_times_the_size():
    targets = source_mix.weighted_targets({"b": 100, "a": 10, None: 50, "é": 0})
    assert targets["a"] == 30 and targets["é"] == 0  # weights: a 5, b 2, é 1, null 5
    assert targets["b"] + targets[None] == pytest.approx(130)
    assert targets[None] == pytest.approx(130 * 5 / 7)


def test_flow_prefers_first_copies_of_overlapping_sources():
    sizes, members = {"ab": 100, "a": 100}, {"ab": ["a", "b"], "a": ["a"]}
    # b is served by the shared documents alone; a then takes the rest without a second copy.
    assert source_mix.route(sizes, members, {"a": 100, "b": 100}, 3) == {"ab": 100, "a": 100}
    assert source_mix.route(sizes, members, {"a": 0, "b": 250}, 3) == {"ab": 250, "a": 0}
    assert source_mix.route(sizes, members, {"a": 900, "b": 900}, 3) == {"ab": 300, "a": 300}


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BORDER_DOCS", 40)
    random.seed(1)
    rows = [(i, "w " * random.randint(0, 30), None, random.choice(["a", "a", "a", "b", None]), 0) for i in range(3000)]
    docs = spark.createDataFrame([*rows, *[(9, "same row", None, "a", 0)] * 2000, (None, None, None, "empty", None)], DOCS)
    found = source_mix.mix_report(docs).collect()
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert r.taken <= 3 * r.size
    assert len(found) == 5001
    assert all(abs(taken[s] - target[s]) <= 31 for s in target)
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix_report(docs).collect()))


def test_mix_takes_any_number_of_sources(spark):
    random.seed(5)
    rows = [(i, "w " * random.randint(1, 9), None, f"site{i % 1500}" if i % 1501 else None, 0) for i in range(6000)]
    found = source_mix.mix_report(spark.createDataFrame(rows, DOCS)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += text.count("w")
    targets = source_mix.weighted_targets(sizes)
    assert len(found) == 6000
    for r in found:
        source = rows[r.doc_id][3]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    assert all(0 <= round(targets[s]) - taken[s] < 9 for s in sizes)


def test_overlapping_sources_share_documents(spark):
    docs = spark.createDataFrame([(i, ["a", "b"] if i < 100 else ["a"] if i < 200 else ["c"]) for i in range(300)], "id long, sources array<string>")
    targets = spark.createDataFrame([("a", 0.0), ("b", 250.0), ("c", 30.0)], "name string, target double")
    mixed = source_mix.mix(docs, F.lit(1).cast("long"), F.col("sources"), targets)
    assert {tuple(r.sources): r.n for r in mixed.groupBy("sources").agg(F.sum("copies").alias("n")).collect()} == {("a", "b"): 250, ("a",): 0, ("c",): 30}


def test_later_documents_fill_what_a_long_one_leaves(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BORDER_DOCS", 10)
    # Each long document is a notable share of the source, and some lie where the words run out.
    docs = spark.createDataFrame([(i, 1000 if i % 5 == 0 else 1) for i in range(1000)], "id long, size long")
    for seed in range(3):
        targets = spark.createDataFrame([(None, 100_700.0)], "name string, target double")
        mixed = source_mix.mix(docs, F.col("size"), F.array(F.lit(None).cast("string")), targets, seed=seed)
        assert mixed.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 100_700


def test_languages_of_held_out_texts(spark):
    # Made-up languages: each has its own syllables.
    random.seed(2)
    syllables = {"xa": ["ka", "to", "mi", "ra"], "xb": ["sch", "ei", "ung", "ra"], "xc": ["li", "que", "oux", "to"]}
    say = lambda lang, n: " ".join("".join(random.choices(syllables[lang], k=random.randint(1, 4))) for _ in range(n))
    rows = [(i, say(lang := random.choice(list(syllables)), random.randint(5, 60)), lang, None, None) for i in range(600)]
    odd = [(None, "ka to", "xa", None, None), (1000, None, "xa", None, None), (1001, "12 !", "xa", None, None), (1002, "kato " * 50_000, None, None, None)]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame([*rows, *odd], DOCS)).collect()}
    held = [r for r in rows if found[r[0]].held_out]
    assert 60 < len(held) < 180
    assert sum(found[r[0]].lang_pred == r[2] for r in held) >= 0.95 * len(held)
    assert found[1000].lang_pred == found[1001].lang_pred == "und" and found[1002].lang_pred == "xa" and not found[None].held_out
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = spark.createDataFrame(rows[:5], DOCS).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify(unlabelled).collect()} == {"und"}


def test_pages_come_back_from_archives(spark):
    pages = [(5, "http://a.example/x\r\ny", "<p>é</p>"), (3, None, "<p>é</p>"), (7, "u", None), (8, "u", ""), (None, "u", "<p>é</p>"), (9, "u", "only\r\n\r\nhere" * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "warc-test")
    index = warc.write_warc(table, folder)
    found = {r.page_id: r for r in warc.read_warc(index, folder).collect()}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert found[page_id].payload_bytes == len(body)
        assert bytes(found[page_id].payload) == (b"" if found[page_id].record_type == "revisit" else body)
    assert {i: r.refers_to for i, r in found.items()} == {5: 3, 3: None, 7: None, 8: 7, None: 3, 9: None}
    chosen = warc.read_warc(index.where("page_id IN (9, 3)"), folder).collect()
    assert {r.page_id for r in chosen} == {3, 9}
    assert warc.read_warc(warc.write_warc(table.limit(0), run_dir(spark, "warc-test")), folder).count() == 0


def test_digest_and_size_are_those_of_the_payload_read(spark):
    # A made-up record, deliberately damaged: its payload lost bytes after the header was written.
    member, digest = warc.record(1, "u", b"<p>whole</p>", None, False)
    damaged = gzip.compress(gzip.decompress(member).replace(b"<p>whole</p>\r\n\r\n", b"<p>who"))
    folder = run_dir(spark, "warc-test")
    store, path = open_store(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/a.warc.gz", compression=None) as file:
        file.write(damaged)
    index = spark.createDataFrame([(1, "u", digest, 12, "a.warc.gz", 0, len(damaged))], warc.INDEX)
    found = warc.read_warc(index, folder).first()
    assert (found.payload_digest, found.payload_bytes) == (warc.payload_digest(b"<p>who"), 6)


def test_search_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    random = np.random.default_rng(4)
    vectors = np.round(random.normal(size=(500, 6)), 1)  # coarse values make ties
    vectors[100:160] = vectors[0]
    odd = [(None, [1.0]), (1000, None), (1100, [None, 1.0]), (1200, [float("nan")]), (1300, [float("inf"), 0.0]), (1400, [])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    whole = table.select(F.col("vec_id").alias("id"), vector_search.whole_components().alias("weights"))
    found = vector_search.top_k(whole.where("id % 100 = 0"), whole).where("query_id < 1000 AND vec_id < 1000")
    exact = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    wanted = set()
    for q in range(0, 500, 100):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:10]
        wanted |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == wanted
    assert vector_search.top_k(whole.limit(0), whole.limit(0)).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark):
    random.seed(6)
    text = " ".join(random.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=400))
    rows = [(i, text[i * 7 : 1200 + i * 31], "xa", random.choice(["s", None]), 1) for i in range(20)]
    odd = [(None, None, None, None, None), (1, "", None, "s", 0), (2, "!!", "xa", "s", 2), rows[0], rows[0]]
    for table in (rows + odd, []):
        docs = spark.createDataFrame(table, DOCS)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").cache()
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        decoded = byte_bpe.decode(encoded, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
        assert sorted(bytes(r.decoded).decode() for r in decoded.collect()) == sorted(r.text or "" for r in docs.collect())


def test_texts_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, "12 !", None, "s", 4), (3, None, "xa", "s", 0), (4, "é", None, None, 1)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def _cheapest(sizes: dict, members: dict, targets: dict, copies: int) -> tuple[int, int]:
    """Most words that reach the quotas, and the least cost of that many, by trying all amounts per pattern and source."""
    links = [(p, s) for p in sizes for s in members[p]]
    best = (0, 0)
    for sent in itertools.product(range(max(targets.values()) + 1), repeat=len(links)):
        into, out = Counter(), Counter()
        for (p, s), n in zip(links, sent, strict=True):
            into[s] += n
            out[p] += n
        if all(into[s] <= targets[s] for s in targets) and all(out[p] <= copies * sizes[p] for p in sizes):
            best = max(best, (sum(sent), -sum(i // sizes[p] for p in sizes for i in range(out[p]))))
    return best


def test_route_is_the_cheapest_of_all_allocations():
    random.seed(3)
    for _ in range(60):
        members = {"x": ["a"], "y": random.choice([["b"], ["a", "b"]]), "z": ["a", "b"]}
        sizes, targets = {p: random.randint(1, 3) for p in members}, {s: random.randint(0, 4) for s in "ab"}
        taken = source_mix.route(sizes, members, targets, 3)
        cost = -sum(i // sizes[p] for p in sizes for i in range(taken[p]))
        assert (sum(taken.values()), cost) == _cheapest(sizes, members, targets, 3)


def test_many_overlapping_sets_of_sources(spark):
    # 1,100 documents, each with a set of sources of its own: chains of 11 that share a source with the next.
    rows = [(i, [f"s{i}"] + ([f"s{i + 1}"] if i % 11 < 10 else [])) for i in range(1100)]
    docs = spark.createDataFrame([*rows, (2000, []), (2001, None)], "copies long, sources array<string>")
    targets = spark.createDataFrame([(f"s{i}", 2.0) for i in range(1100)], "name string, target double")
    mixed = source_mix.mix(docs, F.lit(1).cast("long"), F.col("sources"), targets)
    found = mixed.groupBy(F.size("sources") > 0).agg(F.sum("copies"), F.min("copies"), F.max("copies")).collect()
    assert sorted(map(tuple, found)) == [(False, 0, 0, 0), (True, 2200, 2, 2)]


def test_stages_leave_extra_columns_alone(spark):
    # Made-up documents whose extra columns have names that the stages use themselves.
    random.seed(8)
    names = ["copies", "score", "lang_pred", "_key", "_size", "_pattern", "_row", "_fingerprint", "row", "size", "sources", "kept", "text_key"]
    rows = [(i, " ".join(random.choices(["ab", "cd", "ef", "gh", "ij", "kl"], k=40)), "xa", f"s{i % 3}", 0, *(f"{name}-{i}" for name in names)) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {name} string" for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns and docs.count()
    assert all(r[name] == f"{name}-{r['doc_id']}" for r in docs.collect() for name in names)
