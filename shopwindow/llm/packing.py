"""Pack tokenised documents into as few training sequences as possible.

The lengths of all pieces form a histogram of at most ``capacity`` entries. A
linear program over configurations (multisets of lengths that fit one sequence)
covers it with few sequences: multiplicative weights price the lengths, and a
knapsack by dynamic programming finds the best configuration at these prices.
Its solution is rounded down, what is left is solved again, and a small rest is
packed best fit. The plan is as small as the histogram; Spark numbers the pieces
of every length and looks their places up.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.common import ranked_in_group, stored

CAPACITY = 1024
END_OF_DOCUMENT = 2
RATE = 3.0
POWER = 1.3
SLACK = 0.03
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# The split pattern of the byte-level BPE that GPT-2 made public.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(definition: str):
    """An encoder with the ids of a byte-level BPE tokenizer, given as the JSON of its file.

    Its ids must follow the order of its merges, as those of GPT-2 do. Special
    tokens written in a text are ordinary text.
    """
    import tiktoken

    letters = _byte_letters()
    model = json.loads(definition)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i
             for word, i in model["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end: int = END_OF_DOCUMENT) -> DataFrame:
    """The pieces of every document: its ids and ``end``, cut only if longer than ``capacity``.

    ``tokenizer`` is the tokenizer's JSON definition. Of a document that is cut
    the first piece takes the remainder, all others are full. Null texts are
    empty and give the end id alone; a null ``doc_id`` stays null.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), end).astype("<u4")
                n = len(ids)
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit(""))).mapInArrow(cut, PIECES)


def best_configurations(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity``: the highest sum of prices that fits it, and a length to begin with.

    ``prices[n]`` is the price of length ``n``. A beginning of 0 leaves one unit free.
    """
    best, begin = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        sums = best[room - 1::-1] + prices[1:room + 1]
        n = int(sums.argmax())
        if sums[n] > best[room - 1]:
            best[room], begin[room] = sums[n], n + 1
        else:
            best[room] = best[room - 1]
    return best, begin


def fractional_packing(counts: np.ndarray, capacity: int, steps: int) -> Counter:
    """An approximate solution of the configuration program: sequences of each configuration.

    Long pieces are harder to place, so prices grow faster than lengths. The
    price of a length falls exponentially with the share of its pieces
    covered so far. Each step prices once, then covers a small share of every
    length whose best configuration is worth nearly as much as the best of all.
    """
    lengths = np.flatnonzero(counts)
    covered = np.zeros(len(counts))
    plan: Counter = Counter()
    for _ in range(steps):
        share = covered[lengths] / counts[lengths]
        if share.min() >= 1:
            break
        prices = np.zeros(capacity + 1)
        prices[lengths] = lengths ** POWER * np.exp(-RATE * (share - share.min()))
        best, begin = best_configurations(prices, capacity)
        begin = begin.tolist()
        value = prices[lengths] + best[capacity - lengths]
        for n in lengths[(value >= (1 - SLACK) * value.max()) & (share < 1)].tolist():
            config, room = [n], capacity - n
            while room > 0:
                if begin[room]:
                    config.append(begin[room])
                room -= begin[room] or 1
            amount = counts[n] / steps
            plan[tuple(sorted(config))] += amount
            for m in config:
                covered[m] += amount
    return plan


def packing_plan(counts: np.ndarray, capacity: int = CAPACITY, steps: int = 60,
                 rest: int = 20_000) -> list[tuple[tuple, int]]:
    """Configurations and how many sequences follow each, covering every piece exactly once.

    ``counts[n]`` is the number of pieces of length ``n`` up to ``capacity``.
    The program is solved and rounded down once at least, and again until about
    ``rest`` pieces are left.
    Only configurations that waste no more than any solution must on average are
    kept, so what is left can still be packed well.
    """
    sizes = np.arange(len(counts))
    left = counts.astype(np.int64).copy()
    plan: Counter = Counter({(capacity,): int(left[capacity])} if left[capacity] else {})
    left[capacity] = 0
    before = 0
    while left.sum() > (rest if before else 0):
        before = left.sum()
        filled = (left * sizes).sum() / max((left * sizes).sum() / capacity, left[capacity // 2 + 1:].sum())
        for config, amount in sorted(fractional_packing(left, capacity, steps).items(), key=lambda x: (-x[1], x[0])):
            kinds, times = np.unique(config, return_counts=True)
            sequences = min(int(amount), int((left[kinds] // times).min()))
            if sequences and sum(config) >= int(filled):
                plan[config] += sequences
                left[kinds] -= sequences * times
        if left.sum() > 0.98 * before:
            break
    for config in best_fit(left, capacity):
        plan[config] += 1
    return sorted(plan.items())


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple]:
    """Pack a small histogram one sequence at a time, each filled as far as its lengths allow."""
    left, packed = counts.copy(), []
    while left.any():
        room, config = capacity, []
        first = int(np.flatnonzero(left)[-1])
        left[first] -= 1
        config.append(first)
        room -= first
        reach = _fill(left, room)
        for n in reach:
            left[n] -= 1
        packed.append(tuple(sorted([*config, *reach])))
    return packed


def _fill(counts: np.ndarray, room: int) -> list[int]:
    """Pieces at hand whose lengths sum nearest to ``room`` without exceeding it."""
    last = np.full(room + 1, -1, np.int64)
    last[0] = 0
    for n in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        for _ in range(min(int(counts[n]), room // n)):
            new = np.flatnonzero((last[n:] < 0) & (last[:room + 1 - n] >= 0)) + n
            if not len(new):
                break
            last[new] = n
        if last[room] >= 0:
            break
    at, used = int(np.flatnonzero(last >= 0)[-1]), []
    while at:
        used.append(int(last[at]))
        at -= used[-1]
    return used


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and its offset there; sequences have no gaps and no overlaps.

    ``pieces`` has ``doc_id``, ``piece``, ``start``, ``length`` from 1 to
    ``capacity`` and ``ids_crc32``. Repeated rows are packed as pieces of their
    own. An empty table gives no rows.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    runs, first = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for config, sequences in packing_plan(counts, capacity):
        offset = 0
        for n, times in sorted(Counter(config).items()):
            runs.append((n, int(taken[n]), times, first, offset))
            taken[n] += sequences * times
            offset += n * times
        first += sequences
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, since, times, first, offset = plan.value.T
        keys = lengths << 44 | since
        for batch in batches:
            n, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            run = np.searchsorted(keys, n << 44 | rank, "right") - 1
            nth = rank - since[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first[run] + nth // times[run]),
                 pa.array(offset[run] + nth % times[run] * n)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = ranked_in_group(pieces, ["length"], F.xxhash64("doc_id", "piece"), ["doc_id", "piece", "ids_crc32"])
    return ranked.select(*names, F.col("rank").cast("bigint")).mapInArrow(
        place, PIECES + ", sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``); one row for each piece."""
    return packed(stored(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the byte-level BPE in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_definition())
