"""Find the phrases of each language whose words belong together, best first.

A phrase scores by how often it occurs against how often the two parts of its
weakest cut do. Phrases grow from counted words to pairs and from pairs to
triples. No triple can score above the share of its first word, or of its last,
that the pair there makes up, so the counts of pairs bound the scores of all that
may grow from them. Only triples whose bound reaches the frontier are counted,
and those that hold a pair beyond it, as they may replace the pair. The frontier
starts among the best pairs and is lowered for the languages that have too few
surviving phrases above it.

Words travel as 64-bit hashes of language and word; their spelling is joined at
the end. Tables of a fixed size tell tasks which words and pairs are worth
counting; where their slots are shared, more is counted than needed, never less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwindow.llm.common import packed_bytes, packed_column, row_blocks, stored
from shopwindow.llm.shingles import mixed
from shopwindow.llm.words import word_hashes, word_places

LEAST = 10
TOP = 2000
SCALE = 1_000_000
BLOCK = 2 << 20
SLOTS, PAGE = 1 << 24, 1 << 16
FREQUENT, HEAD, TAIL, AHEAD = 1, 2, 4, 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]
_STOP = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_BLANK = _STOP | np.isin(np.arange(256), [0x20, 0x09])
_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def _paired(first, second):
    """One number for two words in order."""
    return mixed(first * _FACTOR + second)


def _parts(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of texts as the number of the first and the edges of all; long texts are cut between pieces."""
    for a, b in row_blocks(starts, BLOCK):
        at, end = int(starts[a]), int(starts[b])
        while end - at > BLOCK and b == a + 1:
            stops = np.flatnonzero(_STOP[data[at:at + BLOCK]])
            if not len(stops):
                break
            yield a, np.array([at, at + int(stops[-1]) + 1])
            at += int(stops[-1]) + 1
        yield a, np.concatenate([[at], starts[a + 1:b + 1]])


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The lower-case bytes of a block, its words' places and texts, their hashes, and whether the next goes on."""
    data, starts = packed_bytes(batch.column("text"))
    salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
    for first, edges in _parts(data, starts):
        low = _LOWER[data[edges[0]:edges[-1]]]
        edges = edges - edges[0]
        begin, end = word_places(low, edges, _BLANK)
        text = np.searchsorted(edges, begin, "right") - 1
        piece = np.cumsum(_STOP[low], dtype=np.int32)[begin] + text
        hashes = mixed(word_hashes(low, begin, end) + salts[first + text])
        yield low, begin, end, first + text, hashes, piece[1:] == piece[:-1]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a block; the null word stands for all words of a language."""
    for batch in batches:
        langs = batch.column("lang")
        for low, begin, end, text, hashes, _ in _blocks(batch):
            texts, sizes = np.unique(text, return_counts=True)
            distinct, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            size = (end - begin)[at]
            starts = np.append(0, np.cumsum(size))
            letters = low[np.repeat(begin[at] - starts[:-1], size) + np.arange(starts[-1])]
            spelled = packed_column(letters, starts).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([langs.take(pa.array(text[at])), langs.take(pa.array(texts))]),
                 pa.concat_arrays([spelled, pa.nulls(len(texts), pa.string())]),
                 pa.array(np.append(distinct.view(np.int64), np.zeros(len(texts), np.int64))),
                 pa.array(np.append(counts, sizes))], ["lang", "word", "id", "f"])


def _counted(columns: list[str], hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """How often each phrase starts among the words ``at``."""
    key = hashes[at]
    for i in range(1, len(columns)):
        key = _paired(key, hashes[at + i])
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [*[pa.array(hashes[at[first] + i].view(np.int64)) for i in range(len(columns))], pa.array(counts)],
        [*columns, "f"])


def _pairs(table) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes, goes_on in _blocks(batch):
                frequent = table.value[hashes % SLOTS] > 0
                yield _counted(["w1", "w2"], hashes, np.flatnonzero(goes_on & frequent[:-1] & frequent[1:]))

    return count


def _triples(table) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes, goes_on in _blocks(batch):
                marks = table.value[_paired(hashes[:-1], hashes[1:]) % SLOTS] * goes_on
                before, behind = marks[:-1], marks[1:]
                reaches = (before & HEAD > 0) & (behind & TAIL > 0)
                holds = (before > 0) & (behind > 0) & ((before | behind) & AHEAD > 0)
                yield _counted(["w1", "w2", "w3"], hashes, np.flatnonzero(reaches | holds))

    return count


def _slot_table(rows: DataFrame, words: list[str]) -> np.ndarray:
    """``SLOTS`` bytes; that of a word or pair holds its ``marks`` and those of all that share it."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, *more = (batch.column(c).to_numpy().view(np.uint64) for c in words)
            slot = reduce(_paired, more, key) % SLOTS
            yield pa.RecordBatch.from_arrays(
                [pa.array((slot // PAGE).astype(np.int32)), pa.array((slot % PAGE).astype(np.int32)),
                 batch.column("marks")], ["page", "place", "marks"])

    def page(found: pa.Table) -> pa.Table:
        marks = np.zeros(PAGE, np.uint8)
        np.bitwise_or.at(marks, found.column("place").to_numpy(), found.column("marks").to_numpy().astype(np.uint8))
        return pa.table({"page": found.column("page").slice(0, 1), "marks": pa.array([marks.tobytes()], pa.binary())})

    found = (rows.select(*words, "marks").mapInArrow(slots, "page int, place int, marks int")
             .groupBy("page", "place").agg(F.bit_or("marks").alias("marks"))
             .groupBy("page").applyInArrow(page, "page int, marks binary"))
    table = np.zeros((SLOTS // PAGE, PAGE), np.uint8)
    for row in found.collect():  # at most SLOTS bytes
        table[row["page"]] = np.frombuffer(row["marks"], np.uint8)
    return table.ravel()


def _ratio(a: str, left: str, right: str) -> Column:
    """``floor(SCALE * a * a / (left * right))`` without overflow."""
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    return F.expr(f"({SCALE} * {wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)})")


def _named(table: DataFrame, names: dict[str, str]) -> DataFrame:
    return table.select(*[F.col(old).alias(new) for old, new in names.items()])


def _best_first(lang: str, order: list[Column], count: int, df: DataFrame) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(lang).orderBy(*order))).where(F.col("rank") <= count)


def _survivors(texts: DataFrame, pairs: DataFrame, frontier: DataFrame, least: int) -> DataFrame:
    """All phrases that score at least their language's ``reach``, without those that a longer one replaces."""
    pairs = pairs.join(frontier, "lang").withColumn("ahead", F.col("score") >= F.col("reach"))
    marks = F.lit(FREQUENT)
    for mark, holds in ((HEAD, F.expr(f"{SCALE} * cast(f as decimal(19, 0)) div f1") >= F.col("reach")),
                        (TAIL, F.expr(f"{SCALE} * cast(f as decimal(19, 0)) div f2") >= F.col("reach")),
                        (AHEAD, F.col("ahead"))):
        marks = marks.bitwiseOR(F.when(holds, mark).otherwise(0))
    table = texts.sparkSession.sparkContext.broadcast(_slot_table(pairs.withColumn("marks", marks), ["w1", "w2"]))
    triples = (texts.mapInArrow(_triples(table), "w1 bigint, w2 bigint, w3 bigint, f bigint")
               .groupBy("w1", "w2", "w3").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    triples = stored(
        triples.join(_named(pairs, {"w1": "w1", "w2": "w2", "f": "f12", "f1": "f1", "lang": "lang", "reach": "reach"}), ["w1", "w2"])
        .join(_named(pairs, {"w1": "w2", "w2": "w3", "f": "f23", "f2": "f3"}), ["w2", "w3"])
        .withColumn("cut1", _ratio("f", "f1", "f23")).withColumn("cut2", _ratio("f", "f12", "f3")), "word-triples")
    replaced = (triples.select("w1", "w2", "f").union(triples.select("w2", "w3", "f"))
                .groupBy("w1", "w2").agg(F.max("f").alias("longer")))
    whole = pairs.where("ahead").join(replaced, ["w1", "w2"], "left").where("longer is null or 2 * longer < f")
    first = F.col("cut1") <= F.col("cut2")
    return whole.select("lang", "w1", "w2", F.lit(None).cast("bigint").alias("w3"), F.col("f").alias("a"),
                        F.col("f1").alias("l"), F.col("f2").alias("r"), "score").union(
        triples.where(F.least("cut1", "cut2") >= F.col("reach")).select(
            "lang", "w1", "w2", "w3", "f", F.when(first, F.col("f1")).otherwise(F.col("f12")),
            F.when(first, F.col("f23")).otherwise(F.col("f3")), F.least("cut1", "cut2")))


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of two or three words of every language by how closely their words belong together.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text
    empty. A-Z count as a-z. Phrases don't cross any of ``.,;:!?`` or a line's
    end. With ``a`` occurrences of a phrase, ``l`` of the words before a cut and
    ``r`` of those behind it, the phrase scores ``floor(1000000 * a * a / (l * r))``
    at its lowest cut. It needs ``least`` occurrences and goes if a longer such
    phrase holds it and occurs at least half as often. Returns ``lang``, ``rank``
    from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; ties go to the more frequent phrase, then by spelling. An empty
    table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).withColumn(
        "salt", F.xxhash64("lang"))
    words = (texts.mapInArrow(_words, "lang string, word string, id bigint, f bigint")
             .groupBy("lang", "word", "id").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("word").isNull()))
    words = stored(words, "frequent-words")
    totals, words = words.where("word is null").select("lang", F.col("f").alias("n")), words.where("word is not null")

    texts = texts.select("text", "salt")
    table = context.broadcast(_slot_table(words.withColumn("marks", F.lit(FREQUENT)), ["id"]))
    pairs = (texts.mapInArrow(_pairs(table), "w1 bigint, w2 bigint, f bigint")
             .groupBy("w1", "w2").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    pairs = stored(pairs.join(_named(words, {"id": "w1", "f": "f1", "lang": "lang"}), "w1")
                   .join(_named(words, {"id": "w2", "f": "f2"}), "w2").withColumn("score", _ratio("f", "f1", "f2")), "word-pairs")

    open_langs, found, tried = totals.select("lang"), [], 2 * top
    while True:
        best = _best_first("lang", [F.desc("score")], tried, pairs.join(open_langs, "lang", "left_semi"))
        reach = best.groupBy("lang").agg(F.when(F.count(F.lit(1)) == tried, F.min("score")).otherwise(0).alias("reach"))
        frontier = stored(reach, "phrase-frontier")
        if frontier.isEmpty():
            break
        survivors = stored(_survivors(texts, pairs, frontier, least), "surviving-phrases")
        enough = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        settled = F.coalesce("found", F.lit(0)) >= top
        frontier = frontier.join(enough, "lang", "left").withColumn("settled", settled | (F.col("reach") == 0))
        found.append(survivors.join(frontier.where("settled"), "lang", "left_semi"))
        open_langs, tried = frontier.where("not settled").select("lang"), 8 * tried
    if not found:
        return docs.sparkSession.createDataFrame([], RESULT)

    phrases = reduce(DataFrame.union, found)
    for i in (1, 2, 3):
        phrases = phrases.join(_named(words, {"id": f"w{i}", "word": f"word{i}"}), f"w{i}", "left")
    phrases = phrases.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return _best_first("lang", order, top, phrases).join(totals, "lang").select(
        *[F.col(c.split()[0]).cast(c.split()[1]) for c in RESULT.split(", ")])


RESULT = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
