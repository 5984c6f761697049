"""Mixing documents of overlapping sources to target weights.

Documents that belong to the same set of sources are interchangeable, so the amounts are settled on one row per
such pattern.  A flow sends words from the patterns to the quotas of their sources at the least cost, where each further
copy of a pattern costs more than the one before.  The last, partial copy of a pattern goes through its documents in the order of a seeded hash
and takes each one that still fits.
"""

from __future__ import annotations

import json
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.llm.common import packed
from heatledger.llm.components import connected_components
from heatledger.sources.tables import read_table, run_dir

#: Most sources whose targets are worked out on one machine; more are weighed in Spark, with the same result.
MAX_SOURCES = 1000
#: Documents of a pattern, about, that are gone through one by one where its sums reach the amount.
BORDER_DOCS = 2000
KEY_BITS, TIE_BITS = 60, 20


def word_count(text: str = "text") -> Column:
    """Words of a text, cut at ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> dict[str | None, float]:
    """Shares of the total size by weight, none above ``most`` times its source's size.

    Sources take the weights in turn, by code point with null last.  What a capped source can't take is shared
    among the others by weight, again and again until no target is above its cap.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while names:
        total = sum(weight[n] for n in names)
        share = {n: left * weight[n] / total for n in names}
        above = [n for n in names if share[n] > most * sizes[n]]
        targets.update({n: float(most * sizes[n]) for n in above} if above else share)
        left -= sum(targets[n] for n in above)
        names = [n for n in names if n not in targets]
    return targets


def route(sizes: dict[str, int], members: dict[str, list], targets: dict[str | None, float], copies: int) -> dict[str, int]:
    """Words to take from each pattern so that the sources' quotas fill at the least cost of repetition.

    All patterns offer a first copy before any offers a second, and so on.  Costs lie on the patterns' own supply
    alone, and a path that adds flow never takes back supply, so filling copy by copy gives the cheapest flow.
    """
    sent = {(p, s): 0 for p in sizes for s in members[p]}
    taken = dict.fromkeys(sizes, 0)
    room = {s: round(t) for s, t in targets.items()}
    suppliers: dict[str | None, list[str]] = {}
    for p, s in sent:
        suppliers.setdefault(s, []).append(p)
    for copy in range(1, copies + 1):
        for start in sizes:
            while taken[start] < copy * sizes[start]:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "s" and room.get(node, 0) > 0:
                        end = at
                    steps = [("s", s) for s in members[node]] if kind == "p" else [("p", p) for p in suppliers[node] if sent[p, node] > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = at
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                hops = list(zip(path, path[1:], strict=False))
                back = [sent[b[1], a[1]] for a, b in hops if a[0] == "s"]
                amount = min([copy * sizes[start] - taken[start], room[end[1]], *back])
                for a, b in hops:
                    if a[0] == "p":
                        sent[a[1], b[1]] += amount
                    else:
                        sent[b[1], a[1]] -= amount
                taken[start] += amount
                room[end[1]] -= amount
    return taken


def mix(docs: DataFrame, size: Column, sources: Column, targets: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """Adds ``copies`` (int): how often the mix takes each document, from 0 to ``most``.

    ``size`` is a document's number of words, ``sources`` the array of the sources it belongs to (null is a source
    too), ``targets`` (name, target) the words wanted from each source; nothing is taken from sources without a target, or from
    documents without a source.  A column ``copies`` of ``docs`` is replaced.  Every row of ``docs`` stays; equal rows are
    interchangeable and may get different numbers.  The same input and seed give the same mix.  The rows are written once to the
    shared folder, so a lost task can't deal them out anew.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "source-mix")
    # High bits: the document's hash; low bits: any order among equal rows.
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.lit(seed), *docs.columns), 64 - KEY_BITS + TIE_BITS), TIE_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - TIE_BITS)
    )
    keyed = packed(docs, size.alias("_size"), F.to_json(F.array_sort(F.array_distinct(sources))).alias("_pattern"), key.alias("_key"))
    keyed.write.parquet(f"{folder}/docs")
    keyed = spark.read.parquet(f"{folder}/docs")
    keyed.groupBy("_pattern").agg(F.sum("_size").alias("size"), F.count("*").alias("docs")).write.parquet(f"{folder}/patterns")
    patterns = spark.read.parquet(f"{folder}/patterns")
    whole = F.when(F.col("size") > 0, F.expr("taken DIV size")).otherwise(0)
    amounts = patterns.join(_amounts(patterns, targets, most), "_pattern", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).withColumn("_whole", whole)
    amounts.select("_pattern", "docs", "_whole", (F.col("taken") - F.col("_whole") * F.col("size")).alias("left")).write.parquet(f"{folder}/amounts")
    amounts = spark.read.parquet(f"{folder}/amounts")
    amounts.join(_last_copies(keyed, amounts, folder), "_pattern", "left").select("_pattern", "_whole", "_steps").write.parquet(f"{folder}/plan")
    mixed = keyed.join(spark.read.parquet(f"{folder}/plan"), "_pattern")
    extra = F.expr("_size > 0 AND exists(_steps, s -> _key < s.below AND _size <= s.most)")
    own = [F.col(f"row.`{name}`") for name in docs.columns if name != "copies"]
    return mixed.select(*own, (F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int").alias("copies"))


def _amounts(patterns: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Words to take (``taken``) from each of ``patterns`` (_pattern, size) that has a source.

    Sources that share documents, directly or in steps, form a group.  Each group is settled by its own flow, in one task;
    it holds a row per pattern and source, however many documents there are.
    """
    members = F.from_json("_pattern", "array<string>")
    each = patterns.select("_pattern", "size", F.explode(members).alias("source")).withColumn("node", F.xxhash64("source"))
    shared = patterns.where(F.size(members) > 1).select(F.transform(members, lambda s: F.xxhash64(s)).alias("nodes"))
    grouped = each.withColumn("root", F.col("node"))
    if not shared.isEmpty():
        roots = connected_components(shared.select(F.col("nodes")[0].alias("a"), F.explode("nodes").alias("b")))
        grouped = each.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    wanted = grouped.join(targets.select("name", "target"), F.col("source").eqNullSafe(F.col("name")), "left")

    def settled(rows: pa.Table) -> pa.Table:
        quotas = dict(zip(rows["source"].to_pylist(), rows["target"].to_pylist(), strict=True))
        sizes = dict(sorted(zip(rows["_pattern"].to_pylist(), rows["size"].to_pylist(), strict=True)))
        taken = route(sizes, {p: json.loads(p) for p in sizes}, {s: quota or 0 for s, quota in quotas.items()}, most)
        return pa.table({"_pattern": pa.array(taken.keys(), pa.string()), "taken": pa.array(taken.values(), pa.int64())})

    return wanted.select("root", "_pattern", "size", "source", "target").groupBy("root").applyInArrow(settled, "_pattern string, taken long")


def _fitting(most: int, left: int, docs: list, end: int) -> tuple[int, list[tuple[int, int]]]:
    """Takes each of ``docs`` (key, size) that still fits into ``left`` words.

    The steps tell which: those with a key below ``below`` and at most ``most`` words, by any step.
    """
    steps = []
    for key, size in docs:
        if size <= left:
            left -= size
        elif left < most:  # some were taken since the last one that didn't fit
            steps.append((key, most))
            most = left
    return left, [*steps, (end, most)]


def _last_copies(keyed: DataFrame, amounts: DataFrame, folder: str) -> DataFrame:
    """Which documents of each pattern get one more copy, as the steps of ``_fitting``: _pattern and _steps.

    Sums over ranges of the key show the range in which the words still wanted (``left``) run out.  Its documents
    are gone through one by one.  What is left then goes to later documents that are small enough, in the next round.
    """
    spark, end, rounds = keyed.sparkSession, 1 << KEY_BITS, []
    fitting = F.udf(_fitting, "left long, steps array<struct<below: long, most: long>>", useArrow=False)
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("docs") / BORDER_DOCS))).cast("int")
    wanted = amounts.where("left > 0").select("_pattern", "left", F.lit(0).cast("long").alias("begin"), (KEY_BITS - bits).alias("shift"))
    while not wanted.isEmpty():
        small = keyed.select("_pattern", "_key", "_size").join(wanted, "_pattern").where("_size > 0 AND _size <= left AND _key >= begin")
        small = small.withColumn("part", F.expr("shiftright(_key, shift)"))
        sums = small.groupBy("_pattern", "part", "left", "shift").agg(F.sum("_size").alias("size"))
        upto = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("_pattern").orderBy("part")))
        # The range where the words run out, or else the last one.
        last = F.coalesce(F.min(F.when(F.col("upto") > F.col("left"), F.struct("part", "upto", "size"))), F.max(F.struct("part", "upto", "size")))
        borders = upto.groupBy("_pattern", "left", "shift").agg(last.alias("last")).select("_pattern", F.col("last.part").alias("part"), F.expr("left - last.upto + last.size").alias("rest"))
        near = small.join(borders, ["_pattern", "part"]).groupBy("_pattern", "left", "rest", "part", "shift").agg(F.sort_array(F.collect_list(F.struct("_key", "_size"))).alias("docs"))
        stop = F.expr("shiftleft(part + 1, shift)")
        near.select("_pattern", "shift", stop.alias("begin"), fitting("left", "rest", "docs", stop).alias("fit")).write.parquet(f"{folder}/round-{len(rounds)}")
        rounds.append(f"{folder}/round-{len(rounds)}")
        wanted = spark.read.parquet(rounds[-1]).where(f"fit.left > 0 AND begin < {end}").select("_pattern", F.col("fit.left").alias("left"), "begin", "shift")
    if not rounds:
        return spark.createDataFrame([], "_pattern string, _steps array<struct<below: long, most: long>>")
    return spark.read.parquet(*rounds).groupBy("_pattern").agg(F.flatten(F.collect_list("fit.steps")).alias("_steps"))


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Sizes of the sources of ``docs`` (source, size), and their targets by weight: name, source_size and target."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "source-targets")
    sizes = docs.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size"))
    order = F.col("name").asc_nulls_last()
    sizes.repartitionByRange(order).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    sizes = spark.read.schema("name string, source_size long, part int").parquet(folder)
    few = {r["name"]: r["source_size"] for r in sizes.limit(MAX_SOURCES + 1).collect()}
    if len(few) <= MAX_SOURCES:
        targets = weighted_targets(few, weights, most)
        return spark.createDataFrame([(s, few[s], targets[s]) for s in few], "name string, source_size long, target double")
    # The same as weighted_targets: each source's number in the order, then caps until no target is above its own.
    before = sizes.groupBy("part").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    number = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    weighed = sizes.join(F.broadcast(before), "part").select("name", "source_size", weight.alias("weight"))
    total, capped, left, weights_left = None, 0, 0.0, 1
    cap = F.col("source_size") * most
    while True:
        above = F.lit(left) * F.col("weight") / F.lit(weights_left) > cap
        row = weighed.agg(F.sum("source_size"), F.count_if(above), F.sum(F.when(above, cap).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight")))).first()
        if total is not None and row[1] == capped:
            return weighed.select("name", "source_size", F.when(above, cap.cast("double")).otherwise(F.lit(left) * F.col("weight") / F.lit(weights_left)).alias("target"))
        total, capped, left, weights_left = row[0], row[1], float(row[0] - row[2]), row[3]


def mix_report(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What the mix takes of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, size, source_size, target (of the document's source) and taken: words with repeats.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"))
    targets = source_targets(sized, weights, most)
    mixed = mix(sized, F.col("size"), F.array("source"), targets, most)
    return mixed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table mixed so that its sources weigh 5, 2, 1 in turn."""
    return mix_report(read_table(spark, root, "documents"))
