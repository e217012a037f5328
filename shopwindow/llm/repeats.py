"""Find passages that an earlier document holds already, by grouping hashes of strings around anchors.

Every string of ``length`` bytes contains an anchor, the n-gram with the lowest
hash inside it; equal strings have equal anchors. So each anchor stands for the
run of strings around it, and only hashes of the anchor, the run and what lies
before and behind the anchor are dealt to buckets, by sampled splitters. A bucket
sorts these hashes, not the texts, and settles runs that occur as a whole in an
earlier document. Runs that agree in their anchor and what lies before or behind
it, or may do so with one beyond the bucket's edge, are compared once more by the
hash of every single string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.common import packed_bytes, row_blocks, stored
from shopwindow.llm.shingles import _STEP, mixed, powers

BLOCK = 1 << 19
BUCKET_ROWS = 1_500_000
PART_BYTES = 8 << 20
SAMPLED_TEXTS = 2000
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_LETTER = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
_LAST = (1 << 63) - 1
SUFFIXES = ("bucket int, lead binary, body binary, before binary, behind binary, at binary, size binary, "
            "owner binary, owners binary")
SUFFIX_KINDS = {"lead": ("<u4",), "body": ("<u8",), "before": ("<u2",), "behind": ("<u2",), "at": ("<u4", True), "size": ("<u4",), "owner": ("<u4", True)}
MARKS = "part int, settled boolean, row binary, at binary, size binary"
MARK_KINDS = {"row": ("<i8", True), "at": ("<u4", True), "size": ("<u4",)}


def _squeezed(values: np.ndarray, kind: str, steps: bool = False) -> bytes:
    """Numbers with equal bytes side by side, so that shuffle files compress; ``steps`` stores differences."""
    values = values.astype(kind)
    if steps:
        values = np.diff(values, prepend=values.dtype.type(0))
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _restored(column: pa.ChunkedArray, kind: str, steps: bool = False) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    found = [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]
    return [np.cumsum(x, dtype=kind) for x in found] if steps else found


class _Hashes:
    """Hashes of any substring of a block, from running sums."""

    def __init__(self, data: np.ndarray):
        self.inverse = powers(len(data) + 1, _INVERSE)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER[data] * powers(len(data)), out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin])


def _blocks(starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Blocks of whole texts; a longer text comes in parts that overlap by less than a string."""
    for a, b in row_blocks(starts, BLOCK):
        for begin in range(int(starts[a]), max(int(starts[b]), int(starts[a]) + 1), BLOCK):
            end = int(starts[b]) if starts[b] - starts[a] <= BLOCK else min(int(starts[b]), begin + BLOCK + length - 1)
            yield np.clip(starts[a:b + 1], begin, end), a, begin


def _runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first start, number of strings, then hashes.

    These are of the anchor, of the run, and of the anchor with the bytes before
    and behind it. Equal strings share at least half of what they hold besides the
    anchor on one of its sides.
    """
    gram = length // 2 - 1
    window = length - gram + 1
    strings = len(data) - length + 1
    if strings < 1:
        return (*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(4)))
    hashes = _Hashes(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    low = grams >> np.uint64(20) << np.uint64(20) | at.astype(np.uint64)
    wide = 1
    while 2 * wide <= window:
        low = np.minimum(low[:-wide], low[wide:])
        wide *= 2
    if wide < window:
        low = np.minimum(low[:wide - window], low[window - wide:])
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:strings]
    valid = np.flatnonzero(np.arange(strings) + length <= starts[1:][text])
    anchor = (low[valid] & np.uint64((1 << 20) - 1)).astype(np.int64)
    new = np.ones(len(valid), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1] + 1)
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(valid)))
    begin = valid[first]
    anchor, half = anchor[first], window // 2
    body = hashes.of(begin, begin + size + length - 1) ^ (anchor - begin).astype(np.uint64)
    before = hashes.of(np.maximum(anchor - half, 0), anchor + gram)
    behind = hashes.of(anchor, np.minimum(anchor + gram + half, len(data)))
    return text[begin], begin, size, grams[anchor], body >> np.uint64(16), before >> np.uint64(48), behind >> np.uint64(48)


def _packed(found: list[tuple[np.ndarray, ...]], rows: np.ndarray, orders: np.ndarray,
            splitters: np.ndarray) -> pa.RecordBatch:
    """Suffixes of texts, as ``_runs`` gives them, one row for each bucket."""
    owner, at, size, lead, body, before, behind = (
        np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.uint64)] * 7
    lead = (lead >> np.uint64(32)).astype(np.uint32)
    bucket = np.searchsorted(splitters, lead.astype(np.uint64) << np.uint64(32) | body >> np.uint64(16), "right")
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    buckets = len(splitters) + 1
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = [pa.array([_squeezed(x[order[a:b]], *t) for a, b in zip(edges, edges[1:])], pa.binary())
               for x, t in zip((lead, body, before, behind, at, size, owner), SUFFIX_KINDS.values())]
    owners = np.stack([rows, orders], 1).astype("<i8").tobytes()
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(buckets, dtype=np.int32)), *columns, pa.array([owners] * buckets, pa.binary())],
        [c.split()[0] for c in SUFFIXES.split(", ")])


def _suffixes(length: int, splitters):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            new = []  # a copy of a text met before with a smaller id is removed as a whole anyway
            for digest, rank in zip(batch.column("digest").to_pylist(), batch.column("rank").to_pylist()):
                new.append(rank <= seen.get(digest, _LAST))
                if new[-1]:
                    seen[digest] = rank
            batch = batch.filter(pa.array(new, pa.bool_()))
            data, starts = packed_bytes(batch.column("text"))
            rows, orders = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "rank"))
            for a, b in row_blocks(starts, 16 * BLOCK):
                found = []
                for edges, first, begin in _blocks(starts[a:b + 1], length):
                    text, at, *others = _runs(data[edges[0]:edges[-1]], edges - edges[0], length)
                    found.append((text + first, at + begin - starts[a + first + text], *others))
                yield _packed(found, rows[a:b], orders[a:b], splitters.value)

    return find


def _shared(lead: np.ndarray, side: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Which suffixes have the lead and side of a suffix from another run."""
    key = lead.astype(np.uint64) << np.uint64(16) | side
    order = np.argsort(key, kind="stable")  # runs stay in order
    key, run = key[order], run[order]
    edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    sizes = np.diff(np.append(edges, len(key)))
    shared = np.zeros(len(key), bool)
    shared[order] = np.repeat(run[edges] != run[edges + sizes - 1], sizes)
    return shared


def _settle(parts: int, splitters, whole: bool):
    """Mark the runs of a bucket that an earlier document holds, and those that others share in part."""

    def settle(bucket: pa.Table) -> pa.Table:
        values = {c: _restored(bucket.column(c), *t) for c, t in SUFFIX_KINDS.items()}
        owners = [np.frombuffer(x.as_buffer(), "<i8").reshape(-1, 2)[o]
                  for x, o in zip(bucket.column("owners"), values.pop("owner"))]
        lead, body, before, behind, at, size = (np.concatenate(x) for x in values.values())
        row, rank = np.concatenate(owners).T
        order = np.lexsort((rank, body, lead))
        lead, body, rank = lead[order], body[order], rank[order]
        same_lead = lead[1:] == lead[:-1]
        new = np.ones(len(lead), bool)
        new[1:] = ~same_lead | (body[1:] != body[:-1])
        earliest = rank[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(rank) else rank
        settled = rank > earliest
        keep = settled
        if whole:
            keep = settled | np.isin(lead, (splitters.value >> np.uint64(32)).astype(np.uint32))
            for side in (before[order], behind[order]):
                keep |= _shared(lead, side, np.cumsum(new))
        order, settled = order[keep], settled[keep]
        row, at, size = row[order], at[order], size[order]
        group = 2 * (row % parts) + settled
        order = np.lexsort((at, row, group))
        edges = np.searchsorted(group[order], np.arange(2 * parts + 1))
        full = np.diff(edges) > 0
        kept = np.append(edges[:-1][full], edges[-1])
        where = np.flatnonzero(full)
        return pa.Table.from_arrays(
            [pa.array((where // 2).astype(np.int32)), pa.array(where % 2 == 1),
             *[pa.array([_squeezed(x[order[a:b]], *t) for a, b in zip(kept, kept[1:])], pa.binary())
               for x, t in zip((row, at, size), MARK_KINDS.values())]], [c.split()[0] for c in MARKS.split(", ")])

    return settle


def _whole(copies: pa.Table) -> pa.Table:
    """Marks on all strings of texts that are copies of an earlier one."""
    row, size = copies.column("row").to_numpy(), copies.column("size").to_numpy()
    values = zip((row, np.zeros(len(row)), size), MARK_KINDS.values())
    return pa.Table.from_arrays([copies.column("part").slice(0, 1), pa.array([True]), *[
        pa.array([_squeezed(x, *t)], pa.binary()) for x, t in values]], [c.split()[0] for c in MARKS.split(", ")])


def _marked(texts: pa.Table, marks: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every text its number and the starts and sizes of its marked runs."""
    row, at, size = (np.concatenate(_restored(marks.column(c), *t) or [np.zeros(0, t[0])])
                     for c, t in MARK_KINDS.items())
    order = np.lexsort((at, row))
    row, at, size = row[order], at[order].astype(np.int64), size[order].astype(np.int64)
    rows = texts.column("row").to_numpy()
    for i, (a, b) in enumerate(zip(np.searchsorted(row, rows), np.searchsorted(row, rows, "right"))):
        yield i, at[a:b], size[a:b]


def _strings(length: int, splitters):
    """The single strings of runs that are not settled, as suffixes of their own."""

    def find(texts: pa.Table, marks: pa.Table) -> pa.Table:
        data, starts = packed_bytes(texts.column("text").combine_chunks())
        found = []
        for i, at, size in _marked(texts, marks):
            for begin in range(0, int(starts[i + 1] - starts[i]) if len(at) else 0, BLOCK):
                here = (at >= begin) & (at < begin + BLOCK)
                if here.any():
                    n = size[here]
                    string = np.repeat(at[here] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                    stop = min(int(starts[i + 1]), int(starts[i]) + begin + BLOCK + 2 * length)
                    hashes = _Hashes(data[starts[i] + begin:stop]).of(string - begin, string - begin + length)
                    none = np.zeros(len(string), np.uint64)
                    found.append((np.full(len(string), i), string, none + np.uint64(1), hashes,
                                  mixed(hashes + _STEP) >> np.uint64(16), none, none))
        rows, orders = (texts.column(c).to_numpy() for c in ("row", "rank"))
        return pa.Table.from_batches([_packed(found, rows, orders, splitters.value)])

    return find


def _long_spans(text: np.ndarray, gone: np.ndarray, words: int, size: int) -> np.ndarray:
    """``gone`` without the spans that hold at most ``words`` words and less than ``size`` bytes."""
    gone = gone.copy()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    for a, b in edges.reshape(-1, 2).tolist():
        if b - a < size and len(text[a:b].tobytes().split()) <= words:
            gone[a:b] = False
    return gone


def _cut(length: int, whole_characters: bool, least: tuple[int, int] | None):
    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        data, starts = packed_bytes(texts.column("text").combine_chunks())
        removed, spans, kept = [], [], []
        for i, at, size in _marked(texts, marks):
            text = data[starts[i]:starts[i + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + size + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters and gone.any():
                begins = (text & 0xC0) != 0x80
                gone = np.minimum.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]
            if least:
                gone = _long_spans(text, gone, *least)
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            kept.append(text[~gone].tobytes())
        return pa.Table.from_arrays(
            [texts.column("doc_id"), pa.array(np.diff(starts)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.large_binary()).cast(pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def _splitters(texts: DataFrame, rows: int, buckets: int, length: int) -> np.ndarray:
    """Keys that deal the suffixes of a sample of at most about ``SAMPLED_TEXTS`` texts evenly to ``buckets``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = packed_bytes(batch.column(0))
            for edges, _, _ in _blocks(starts, length):
                *_, lead, body, _, _ = _runs(data[edges[0]:edges[-1]], edges - edges[0], length)
                key = lead >> np.uint64(32) << np.uint64(32) | body >> np.uint64(16)
                yield pa.RecordBatch.from_arrays([pa.array([np.sort(key)[::16].tobytes()], pa.binary())], ["keys"])

    share = min(1.0, SAMPLED_TEXTS / max(rows, 1))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("text")
    found = np.sort(np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in
                                    chosen.mapInArrow(keys, "keys binary").collect()] or [np.zeros(0, np.uint64)]))
    return found[np.arange(1, buckets) * len(found) // buckets] if len(found) else found


def without_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False,
                    least: tuple[int, int] | None = None) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8 bytes; strings are judged
    on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the other bytes, binary), one row for
    each input row. With ``whole_characters`` a character goes only if all its
    bytes do, so that what is kept is text. With ``least``, a number of words and
    one of bytes, only runs of more words or at least as many bytes are removed.
    Null texts are empty. Rows with equal ids never cut each other; a null id
    counts as larger than all others.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "rank", F.coalesce("doc_id", F.lit(_LAST)))
    digests = stored(docs.select("rank", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("digest")),
                     "text-digests")
    rows, total = digests.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    firsts = digests.where(F.col("n") >= length).groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")).where("last > first")
    copies = stored(digests.join(firsts, "digest").where("rank > first").select("rank", "digest", "n").distinct(),
                    "whole-copies")
    row = F.xxhash64("rank", "digest")
    texts = docs.withColumn("digest", F.sha2("text", 256))
    parts = max(8, total // PART_BYTES)
    buckets = max(8, total * 4 // (length * BUCKET_ROWS))
    splitters = spark.sparkContext.broadcast(_splitters(docs, rows, buckets, length))
    even = spark.sparkContext.broadcast(
        (np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)).astype(np.uint64))
    part = F.pmod(row, F.lit(parts)).cast("int").alias("part")
    in_parts = texts.select("doc_id", "rank", row.alias("row"), "text", part).groupBy("part")

    suffixes = texts.select("digest", row.alias("row"), "rank", "text").mapInArrow(_suffixes(length, splitters), SUFFIXES)
    marks = stored(suffixes.groupBy("bucket").applyInArrow(_settle(parts, splitters, True), MARKS), "repeated-runs")
    strings = in_parts.cogroup(marks.where("not settled").groupBy("part")).applyInArrow(_strings(length, even), SUFFIXES)
    more = stored(strings.groupBy("bucket").applyInArrow(_settle(parts, even, False), MARKS), "repeated-strings")

    whole = copies.select(part, row.alias("row"), (F.col("n") - length + 1).alias("size")).groupBy("part").applyInArrow(
        _whole, MARKS)
    return in_parts.cogroup(marks.where("settled").union(more).union(whole).groupBy("part")).applyInArrow(
        _cut(length, whole_characters, least), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
