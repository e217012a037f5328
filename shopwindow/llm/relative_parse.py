"""Cut passages that repeat, by parsing every document against reference blocks of all documents.

A text is read as the sequence of its windows, each a fixed number of consecutive
words. Its windows are dealt to blocks by the lowest hash among the short word
groups inside them, so equal windows meet in one block and neighbours mostly stay
together. Each block indexes its windows by their earliest place and factors the
passages greedily: from the first window with an earlier place a factor goes on
as long as the next window has one too. So a factor is long enough by itself, and
the windows that reach over its end are checked one by one before the next begins.

Each task first parses what it reads against windows it met before. A passage
that very many documents share thus reaches its block about once for each task,
not once for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.common import packed_bytes, row_blocks, stored
from shopwindow.llm.repeats import _restored, _squeezed
from shopwindow.llm.shingles import mixed, powers
from shopwindow.llm.words import word_hashes, word_places

WINDOW = 20
GROUP = 4
TEXT_BYTES = 8 << 20
WORDS_AT_ONCE = 1 << 19
BLOCK_BYTES = 12 << 20  # of text behind the windows of one reference block
RECENT = 1 << 20
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTOR = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_LAST = (1 << 63) - 1

PASSAGES = "block int, windows binary, size binary, at binary, rank binary, row binary, found binary"
PASSAGE_KINDS = {"size": ("<u2",), "at": ("<u4", True), "rank": ("<i8", True), "row": ("<i8", True)}
FACTORS = "part int, row binary, at binary, size binary"
FACTOR_KINDS = {"row": ("<i8", True), "at": ("<u4", True), "size": ("<u4",)}


def window_hashes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``words`` (hashes) its own hash and the lowest of its groups of ``GROUP`` words."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words), _FACTOR), out=sums[1:])
    back = powers(len(words) + 1, _INVERSE)
    group = min(GROUP, window)
    of = lambda size: mixed((sums[size:] - sums[:-size]) * back[:len(sums) - size])
    lowest, wide, count = of(group), 1, window - group + 1
    while 2 * wide <= count:
        lowest, wide = np.minimum(lowest[:-wide], lowest[wide:]), 2 * wide
    if wide < count:
        lowest = np.minimum(lowest[:wide - count], lowest[count - wide:])
    return of(window), lowest


def _stretches(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of consecutive ``at`` with equal values of ``same`` begin, and how long they are."""
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at)))


class _Recent:
    """Windows that a task met lately, each with the earliest place known."""

    def __init__(self):
        self.windows = np.zeros(RECENT, np.uint64)
        self.places = np.zeros((3, RECENT), np.int64)

    def _earlier(self, slot: np.ndarray, windows: np.ndarray, places: np.ndarray) -> np.ndarray:
        same = np.flatnonzero(self.windows[slot] == windows)
        known, own = self.places[:, slot[same]], places[:, same]
        before = known[2] < own[2]
        for i in (1, 0):
            before = (known[i] < own[i]) | (known[i] == own[i]) & before
        earlier = np.zeros(len(windows), bool)
        earlier[same[before]] = True
        return earlier

    def repeated(self, windows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Which windows are known from an earlier place; the others are kept in mind."""
        slot = (windows % RECENT).astype(np.int64)
        new = np.flatnonzero(~self._earlier(slot, windows, places))[::-1]  # of equal ones, the first stays
        self.windows[slot[new]] = windows[new]
        self.places[:, slot[new]] = places[:, new]
        return self._earlier(slot, windows, places)


def _packed(values: dict[str, np.ndarray], kinds: dict[str, tuple], order: np.ndarray) -> list[bytes]:
    return [_squeezed(values[c][order], *kind) for c, kind in kinds.items()]


def _by_part(row: np.ndarray, at: np.ndarray, size: np.ndarray, parts: int) -> Iterator[tuple]:
    """Factors as rows of ``FACTORS``, one for each part of the texts."""
    part = row % parts
    order = np.lexsort((at, row, part))
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
    for a, b in zip(edges, edges[1:]):
        yield int(part[order[a]]), *_packed({"row": row, "at": at, "size": size}, FACTOR_KINDS, order[a:b])


def _passages(window: int, blocks: int) -> Callable:
    """Windows by reference block, without those that the task knows to repeat; these come as ``found``."""

    def block_rows(words: np.ndarray, text: np.ndarray, at: np.ndarray, ranks: np.ndarray, rows: np.ndarray,
                   recent: _Recent) -> Iterator[tuple]:
        hashes, lowest = window_hashes(words, window)
        whole = np.flatnonzero(text[:len(hashes)] == text[window - 1:])
        hashes, lowest, text, at = hashes[whole], lowest[whole], text[whole], at[whole]
        known = recent.repeated(hashes, np.stack([ranks[text], rows[text], at]))
        first, size = _stretches(at[known], text[known])
        found = np.stack([rows[text[known][first]], at[known][first], size]).astype("<i8").tobytes()
        hashes, lowest, text, at = hashes[~known], lowest[~known], text[~known], at[~known]
        first, size = _stretches(at, text, lowest)
        block = (lowest[first] >> np.uint64(16)) % np.uint64(blocks)
        order = np.argsort(block, kind="stable")
        keys = lowest << np.uint64(48) | hashes >> np.uint64(16)
        values = {"size": size, "at": at[first], "rank": ranks[text[first]], "row": rows[text[first]]}
        edges = np.flatnonzero(np.diff(block[order].astype(np.int64), prepend=-1, append=blocks))
        for a, b in zip(edges, edges[1:]):
            here = order[a:b]
            ends = np.cumsum(size[here])
            places = np.repeat(first[here] - ends + size[here], size[here]) + np.arange(ends[-1])
            yield int(block[here[0]]), _squeezed(keys[places], "<u8"), *_packed(values, PASSAGE_KINDS, here), found
            found = b""
        if found:
            yield 0, b"", *[b""] * len(PASSAGE_KINDS), found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent, names = _Recent(), [c.split()[0] for c in PASSAGES.split(", ")]
        for batch in batches:
            data, starts = packed_bytes(batch.column("text"))
            ranks, rows = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("rank", "row"))
            for a, b in row_blocks(starts, TEXT_BYTES):
                letters, edges = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                begin, end = word_places(letters, edges, _BLANK)
                text = a + np.searchsorted(edges, begin, "right") - 1
                at = np.arange(len(text)) - np.searchsorted(text, text)
                for i in range(0, len(text) - window + 1, WORDS_AT_ONCE):
                    part = slice(i, i + WORDS_AT_ONCE + window - 1)
                    words = word_hashes(letters, begin[part], end[part])
                    found = list(block_rows(words, text[part], at[part], ranks, rows, recent))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*found))], names)

    return find


def _factors(parts: int) -> Callable:
    """Index the windows of a block by their earliest place and factor its passages."""

    def factor(block: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), "<i8").reshape(3, -1) for x in block.column("found")]
        windows = np.concatenate(_restored(block.column("windows"), "<u8"))
        size, at, rank, row = (np.concatenate(_restored(block.column(c), *kind)) for c, kind in PASSAGE_KINDS.items())
        size, begin = size.astype(np.int64), np.cumsum(size, dtype=np.int64) - size
        order = np.lexsort((at, row, rank))
        size, begin, at, rank, row = size[order], begin[order], at[order].astype(np.int64), rank[order], row[order]
        text = np.cumsum(np.diff(rank, prepend=rank[:1]).astype(bool) | np.diff(row, prepend=row[:1]).astype(bool))
        passage = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(passage)) - np.repeat(np.cumsum(size) - size, size)
        windows, place = windows[begin[passage] + step], text[passage] << 32 | at[passage] + step

        index = np.argsort(windows, kind="stable")  # places stay in order
        new = np.ones(len(index), bool)
        new[1:] = windows[index[1:]] != windows[index[:-1]]
        earliest = np.empty_like(place)
        earliest[index] = place[index[np.flatnonzero(new)[np.cumsum(new) - 1]]]
        repeats = np.flatnonzero(earliest < place)
        first, length = _stretches(place[repeats])
        first = repeats[first]
        rows = _by_part(*map(np.concatenate, zip(*found, (row[passage[first]], place[first] & 0xFFFFFFFF, length))), parts)
        columns = list(zip(*rows)) or [()] * 4
        return pa.table([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
                        [c.split()[0] for c in FACTORS.split(", ")])

    return factor


def _cut(window: int) -> Callable:
    def cut(texts: pa.Table, factors: pa.Table) -> pa.Table:
        marks = [np.zeros(0, np.int64)] * 3
        if len(factors):
            marks = [np.concatenate(_restored(factors.column(c), *kind)).astype(np.int64) for c, kind in FACTOR_KINDS.items()]
        order = np.argsort(marks[0], kind="stable")
        row, at, size = (x[order] for x in marks)
        own = texts.column("row").to_numpy() if len(texts) else np.zeros(0, np.int64)
        counts, removed, kept = [], [], []
        for text, a, b in zip(texts.column("text"), np.searchsorted(row, own), np.searchsorted(row, own, "right")):
            words = text.as_buffer().to_pybytes().split()
            counts.append(len(words))
            if a < b:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, at[a:b], 1)
                np.add.at(change, at[a:b] + size[a:b] + window - 1, -1)
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return cut


def without_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start at an earlier place.

    ``docs`` has ``doc_id`` and ``text``; words are runs of characters other than
    ASCII white space, compared exactly. A place is earlier in a document with a
    smaller id, or further ahead in the same one; windows are judged on the input
    and never cross documents. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space, one row for each input row. Null
    texts have no words. A null id counts as larger than all others. Different
    texts with one id come in a fixed order; rows alike in id and text count as
    one document. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("rank", F.coalesce("doc_id", F.lit(_LAST))).withColumn("row", F.xxhash64("rank", "text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, blocks = max(8, total // TEXT_BYTES), max(8, total // BLOCK_BYTES)
    passages = texts.select("rank", "row", "text").mapInArrow(_passages(window, blocks), PASSAGES)
    factors = stored(passages.groupBy("block").applyInArrow(_factors(parts), FACTORS), "repeated-factors")
    part = F.pmod("row", F.lit(parts)).cast("int").alias("part")
    return texts.select("doc_id", "row", "text", part).groupBy("part").cogroup(factors.groupBy("part")).applyInArrow(
        _cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that stand earlier in the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
