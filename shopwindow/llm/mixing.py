"""Mix documents of overlapping sources to target weights.

Documents are summed by membership pattern, the set of sources that hold them.
A min-cost flow routes the words of the patterns to the quotas of the sources,
where each further repetition of a pattern costs more than the one before. The
flow says how many words each pattern gives; seeded documents then give them.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.common import WORD, ranked_in_group, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def source_targets(sizes: dict[str | None, int], words: int, weights: Sequence[float] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words wanted of each source: ``words`` shared by weight, within ``most_repeats`` of its size.

    Sources take the weights in turn, by code point with null last. What a
    source can't give is shared again among the others, by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, float(words), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most_repeats * sizes[s]]
        for s in full or open_:
            targets[s] = float(most_repeats * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def routed_words(patterns: dict[tuple, int], targets: dict[str | None, float],
                 most_repeats: int = MOST_REPEATS) -> dict[tuple, dict[str | None, int]]:
    """A min-cost flow: the words that each pattern gives to each of its sources.

    Only repetitions cost, the later the more. So it is cheapest to fill the
    quotas as far as one copy of everything goes, then to open the second copy,
    and so on; flow found earlier may be rerouted but never taken back.
    """
    quota = {s: round(t) for s, t in targets.items()}
    spare = dict.fromkeys(patterns, 0)
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in patterns}
    holders = defaultdict(list)
    for p in patterns:
        for s in p:
            holders[s].append(p)
    for _ in range(most_repeats):
        for p, size in patterns.items():
            spare[p] += size
        while True:
            came: dict = {("p", p): None for p in patterns if spare[p] > 0}
            queue, end = deque(came), None
            while queue and end is None:
                kind, at = node = queue.popleft()
                if kind == "s" and quota[at] > 0:
                    end = node
                    break
                steps = [("s", s) for s in at] if kind == "p" else [
                    ("p", p) for p in holders[at] if flow[p][at] > 0]
                for step in steps:
                    if step not in came:
                        came[step] = node
                        queue.append(step)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            edges = list(zip(path, path[1:]))
            amount = min([spare[path[0][1]], quota[end[1]],
                          *(flow[b[1]][a[1]] for a, b in edges if a[0] == "s")])
            for a, b in edges:
                if a[0] == "p":
                    flow[a[1]][b[1]] += amount
                else:
                    flow[b[1]][a[1]] -= amount
            spare[path[0][1]] -= amount
            quota[end[1]] -= amount
    return flow


def _shares(rows: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size give one repetition more, for one pattern.

    Every size gives its even share, rounded down; the sizes from the largest
    on fill what is missing with one document each, where it fits.
    """
    rows = rows.sort_values("size", ascending=False)
    total, extra = float((rows["size"] * rows["n"]).sum()), int(rows["extra"].iloc[0])
    part = extra / total if total else 0.0
    more = (rows["n"] * part).astype("int64").clip(upper=rows["n"]).tolist()
    gap = extra - sum(m * s for m, s in zip(more, rows["size"]))
    for i, (size, n) in enumerate(zip(rows["size"], rows["n"])):
        if 0 < size <= gap and more[i] < n:
            more[i] += 1
            gap -= size
    return rows.assign(more=more)[["pattern", "size", "more"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_repeats: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id``, ``sources`` (an array: all sources holding the
    document, null being a source too) and ``size`` (its words). Returns these
    with ``source_sizes`` and ``targets`` in the order of ``sources``, and
    ``taken``, a multiple of ``size`` from 0 to ``most_repeats``. A source
    misses its target by less than its smallest document left out. Equal seeds
    give equal mixes; repeated rows count as documents of their own. A document
    of size 0 or without sources gives nothing. An empty table gives no rows.

    The driver sees sums by pattern only.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.array_sort(F.array_distinct("sources")).alias("sources"), "size")
    docs = docs.withColumn("pattern", F.to_json(F.struct("sources"), {"ignoreNullFields": "false"}))
    sums = docs.groupBy("pattern", "sources").agg(F.sum("size").alias("size")).collect()
    names = {r["pattern"]: tuple(r["sources"] or ()) for r in sums}
    patterns = {names[r["pattern"]]: int(r["size"] or 0) for r in sums}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, size in patterns.items():
        for s in p:
            sizes[s] += size
    targets = source_targets(sizes, sum(patterns.values()), weights, most_repeats)
    flow = routed_words(patterns, targets, most_repeats)
    plan = []
    for text, p in names.items():
        given = sum(flow[p].values())
        full, extra = divmod(given, patterns[p]) if patterns[p] else (0, 0)
        plan.append((text, [sizes[s] for s in p], [targets[s] for s in p], full, extra))
    plan = _table(spark, plan, "pattern string, source_sizes array<bigint>, targets array<double>, "
                               "full bigint, extra bigint")
    strata = docs.groupBy("pattern", "size").agg(F.count(F.lit(1)).alias("n")).join(
        F.broadcast(plan.select("pattern", "extra")), "pattern")
    shares = strata.groupBy("pattern").applyInPandas(
        _shares, "pattern string, size bigint, more bigint").where("more > 0")
    order = F.xxhash64(F.lit(seed), "doc_id")
    ranked = ranked_in_group(docs, ["pattern", "size"], order, ["doc_id"])
    return (ranked.join(F.broadcast(plan.drop("extra")), "pattern").join(shares, ["pattern", "size"], "left")
            .withColumn("taken", F.col("size") * (
                F.col("full") + (F.col("rank") < F.coalesce("more", F.lit(0))).cast("bigint")))
            .select("doc_id", "sources", "size", "source_sizes", "targets", "taken"))


def _table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def words_in(text: str = "text"):
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, every document having one source."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), words_in().alias("size")),
                   "document-sizes")
    return mix_sources(sized).select(
        "doc_id", "size", F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"), "taken")
