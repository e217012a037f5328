"""Join texts whose sets of word n-grams are similar, by vertical partitioning.

All n-grams follow one global order, rare ones first. Two sets can reach the
threshold only if the beginnings of both, in this order, overlap. The order is
cut into fragments; each fragment counts by itself how much of the beginnings
two texts share there, and the counts are summed for every pair. Pairs that can
still reach the threshold are compared in full.

Texts with equal sets form one class and are joined once. A text that has too many
n-grams of its own cannot link with any other; half of all n-grams, chosen by
their hash, are counted to tell such texts, which take no part in the join.

In a few turns, every
group of classes is first compared with the most similar of some leaders, which
connects large groups of near copies by few pairs; then all pairs across the
groups found so far follow, so that no link between groups is lost. An n-gram
that only one group has cannot be part of such a link. Each text first learns
how many of its n-grams other groups have too, which tells most pairs that
cannot link before they are written.

Before two texts are compared in full, short marks of their sets are: these differ
in no more bits than the sets in n-grams. So texts are sent only for pairs that
are similar indeed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.common import likely_among, packed_bytes, packed_column, row_blocks, stored
from shopwindow.llm.components import components
from shopwindow.llm.shingles import mixed, shingle_sets

BLOCK = 1 << 20
COUNTERS = 1 << 20
CHUNKS = 16
FRAGMENT_ROWS = 750_000
PAIRS_AT_ONCE = 100_000
COUNTED_AT_ONCE = 2_000_000
LEADERS = 4
TRIES = 2
TURNS = 2
MARK_WORDS = 16  # of 64 bits
POSTING = np.dtype([("gram", "<u8"), ("class", "<i8"), ("group", "<i8"), ("size", "<i4"), ("place", "<i4")])
CROSSING = np.dtype(POSTING.descr + [("before", "<i4"), ("after", "<i4")])


def _classes(grams: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and class of each set; equal sets have equal classes."""
    size = np.bincount(text, minlength=texts)
    total = np.zeros(texts, np.uint64)
    np.add.at(total, text, mixed(grams ^ np.uint64(0x51ED270B35F0C4A7)))
    return size, mixed(total + size.astype(np.uint64)).view(np.int64)


def _summaries(words: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "size", "class", "counted", "chunk", "counts"]
        for batch in batches:
            data, starts = packed_bytes(batch.column(1))
            sizes, classes, counted = np.zeros((3, len(batch)), np.int64)
            for a, b in row_blocks(starts, BLOCK):
                grams, text = shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], words)
                sizes[a:b], classes[a:b] = _classes(grams, text, b - a)
                counted[a:b] = np.bincount(text[_counted(grams)], minlength=b - a)
                seen += np.bincount(grams % np.uint64(COUNTERS), minlength=COUNTERS).astype(np.uint32)
            nothing = pa.nulls(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(classes, mask=sizes == 0), pa.array(counted),
                 nothing.cast(pa.int32()), nothing.cast(pa.binary())], names)
        nothing = pa.nulls(CHUNKS).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, nothing, nothing, nothing, pa.array(range(CHUNKS), pa.int32()),
             pa.array([x.tobytes() for x in np.split(seen, CHUNKS)], pa.binary())], names)

    return summarise


_SUMMARY = "doc_id bigint, size bigint, class bigint, counted bigint, chunk int, counts binary"


def _counted(grams: np.ndarray) -> np.ndarray:
    """Whether an n-gram is in the half that tells texts which cannot link."""
    return grams & np.uint64(1) == 0


def _owner(classes: np.ndarray) -> np.ndarray:
    return classes.astype(np.uint64) & np.uint64(0xFFFFFFFF)


def _held(words: int, parts: int):
    """The counted n-grams of each class, dealt by hash; half of the bits of each name n-gram and class."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = packed_bytes(batch.column(0))
            for a, b in row_blocks(starts, 2 * BLOCK):
                grams, text = shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], words)
                owner = _owner(_classes(grams, text, b - a)[1])[text]
                some = _counted(grams)
                grams, owner = grams[some], owner[some]
                yield _dealt(grams >> np.uint64(1) << np.uint64(32) | owner,
                             (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32))

    return deal


def _shared_by_owner(rows: pa.Table) -> pa.Table:
    """How many n-grams of a part each class shares with others.

    Where bits of different n-grams or classes agree, too many count as shared, never too few.
    """
    held = np.unique(_unpacked(rows, np.dtype("<u8")))
    grams = held >> np.uint64(32)
    same = grams[1:] == grams[:-1]
    shared = np.append(same, False) | np.append(False, same) if len(held) else np.zeros(0, bool)
    owners, counts = np.unique(held[shared] & np.uint64(0xFFFFFFFF), return_counts=True)
    return pa.table({"owner": owners.astype(np.int64), "shared": counts.astype(np.int64)})


def _that_may_link(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The classes whose sets don't have too many n-grams that no other set has."""
    total = classes.agg(F.sum("counted")).first()[0] or 0
    shared = (docs.select("text").mapInArrow(_held(words, max(8, total // COUNTED_AT_ONCE)), _POSTED)
              .groupBy("fragment").applyInArrow(_shared_by_owner, "owner bigint, shared bigint")
              .groupBy("owner").agg(F.sum("shared").alias("shared")))
    own = F.col("counted") - F.coalesce("shared", F.lit(0))
    return (classes.withColumn("owner", F.col("class").bitwiseAND(F.lit(0xFFFFFFFF))).join(shared, "owner", "left")
            .where(100 * (F.col("size") - own) >= percent * F.col("size")).select("first", "class", "size"))


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in rows["counts"])
    return pd.DataFrame({"chunk": rows["chunk"][:1], "counts": [total.tobytes()]})


def _global_order(summaries: DataFrame, postings: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of all n-grams and its fragments.

    Gives a level for each counter, 0 for n-grams of usual frequency and one more
    for each doubling, and for each level its first fragment and their number.
    Within a level, n-grams follow by their hash.
    """
    chunks = (summaries.where("chunk is not null").select("chunk", "counts").groupBy("chunk")
              .applyInPandas(_added, "chunk int, counts binary").collect())
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint64) for r in sorted(chunks, key=lambda r: r["chunk"])]
                            or [np.zeros(COUNTERS, np.uint64)])
    levels = np.log2(1 + counts / max(8.0, 1.5 * counts.mean())).astype(np.uint8)
    number = 1 + np.minimum(np.bincount(levels, counts), postings).astype(np.uint64) // np.uint64(FRAGMENT_ROWS)
    number[0] = max(8, number[0])
    return levels, np.cumsum(number) - number, number


def _fragments(grams: np.ndarray, order: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    levels, first, number = order
    level = levels[grams % np.uint64(COUNTERS)]
    return first[level] + ((grams >> np.uint64(32)) * number[level] >> np.uint64(32))


def _dealt(rows: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Postings packed by the part that each belongs to."""
    order = np.argsort(part, kind="stable")
    parts, edges = np.unique(part[order], return_index=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)),
         packed_column(rows[order].tobytes(), np.append(edges, len(rows)) * rows.dtype.itemsize)],
        ["fragment", "postings"])


def _beginnings(words: int, percent: int, order):
    """Postings of the first n-grams of each set in the global order."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = packed_bytes(batch.column(2))
            wanted, group = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("class", "group"))
            found = []
            for a, b in row_blocks(starts, BLOCK):
                grams, text = shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], words)
                size, classes = _classes(grams, text, b - a)
                ranks = np.lexsort((grams, order.value[0][grams % np.uint64(COUNTERS)], text))
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                keep = (place <= size[text] - -(-percent * size[text] // 100)) & (classes == wanted[a:b])[text]
                rows = np.empty(int(keep.sum()), POSTING)
                rows["gram"], rows["class"] = grams[ranks][keep], classes[text[keep]]
                rows["group"] = group[a:b][text[keep]]
                rows["size"], rows["place"] = size[text[keep]], place[keep]
                found.append(rows)
            rows = np.concatenate(found) if found else np.empty(0, POSTING)
            yield _dealt(rows, _fragments(rows["gram"], order.value))

    return post


def _unpacked(rows: pa.Table, kind: np.dtype = POSTING) -> np.ndarray:
    return np.frombuffer(packed_bytes(rows.column("postings").combine_chunks())[0].tobytes(), kind)


def _fragment(rows: pa.Table, kind: np.dtype = POSTING) -> np.ndarray:
    """The postings of one fragment, sorted by n-gram and class, each once."""
    found = _unpacked(rows, kind)
    found = found[np.lexsort((found["class"], found["gram"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["gram"][1:] != found["gram"][:-1]) | (found["class"][1:] != found["class"][:-1])
    return found[new]


def _pair_table(left: np.ndarray, right: np.ndarray, percent: int) -> pa.Table:
    """Partial overlaps of pairs of postings; pairs whose sizes are too far apart are left out."""
    small, large = (f(left["size"], right["size"]).astype(np.int64) for f in (np.minimum, np.maximum))
    near = (100 * small >= percent * large) & (left["class"] != right["class"])
    left, right = left[near], right[near]
    swap = left["class"] > right["class"]
    a, b = np.where(swap, right, left), np.where(swap, left, right)
    order = np.lexsort((b["class"], a["class"]))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a["class"][1:] != a["class"][:-1]) | (b["class"][1:] != b["class"][:-1])
    at = np.flatnonzero(new)
    most = lambda x: np.maximum.reduceat(x, at) if len(at) else x
    return pa.table({"a": a["class"][at], "b": b["class"][at], "shared": np.diff(np.append(at, len(a))),
                     "a_size": a["size"][at], "b_size": b["size"][at],
                     "a_last": most(a["place"]), "b_last": most(b["place"]),
                     "a_group": a["group"][at], "b_group": b["group"][at]}).cast(_PAIRS)


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shared", pa.int64()), ("a_size", pa.int32()),
                    ("b_size", pa.int32()), ("a_last", pa.int32()), ("b_last", pa.int32()),
                    ("a_group", pa.int64()), ("b_group", pa.int64())])


def _merged(found: list[pa.Table]) -> pa.Table:
    """The overlaps that one fragment counted in several portions, each pair once."""
    if len(found) < 2:
        return found[0] if found else _PAIRS.empty_table()
    most = _PAIRS.names[3:]
    merged = pa.concat_tables(found).group_by(["a", "b"]).aggregate([("shared", "sum"), *[(c, "max") for c in most]])
    return merged.select(["a", "b", "shared_sum", *[f"{c}_max" for c in most]]).rename_columns(_PAIRS.names).cast(_PAIRS)


_POSTED = "fragment int, postings binary"
_PAIR_COLUMNS = ("a bigint, b bigint, shared bigint, a_size int, b_size int, a_last int, b_last int, "
                 "a_group bigint, b_group bigint")


def _lists(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the list of each n-gram starts, and its length."""
    new = np.ones(len(postings), bool)
    new[1:] = postings["gram"][1:] != postings["gram"][:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(postings)))


def _with_leaders(percent: int, turn: int):
    """Pairs of each class with the leaders of its lists in other groups; every turn has the next leaders.

    An n-gram's leaders have the fewest rarer ones before it: of near copies,
    those with the fewest changes of their own.
    """

    def count(rows: pa.Table) -> pa.Table:
        postings = _fragment(rows)
        postings = postings[np.lexsort((postings["class"], postings["place"], postings["gram"]))]
        starts, lengths = _lists(postings)
        starts, place = np.repeat(starts, lengths), np.arange(len(postings)) - np.repeat(starts, lengths)
        found = [_PAIRS.empty_table()]
        for i in range(turn * LEADERS, (turn + 1) * LEADERS):
            member = np.flatnonzero(place > i)
            member = member[postings["group"][starts[member] + i] != postings["group"][member]]
            for at in range(0, len(member), PAIRS_AT_ONCE):
                some = member[at:at + PAIRS_AT_ONCE]
                found.append(_pair_table(postings[starts[some] + i], postings[some], percent))
        return _merged(found)

    return count


def _held_by_several_groups(portions: int):
    """Postings of n-grams that more than one group has, dealt by class."""

    def keep(rows: pa.Table) -> pa.Table:
        postings = _fragment(rows)
        starts, lengths = _lists(postings)
        other = postings["group"] != np.repeat(postings["group"][starts], lengths)
        several = np.logical_or.reduceat(other, starts) if len(starts) else other
        postings = postings[np.repeat(several, lengths)]
        high = postings["class"].astype(np.uint64) >> np.uint64(32)
        return pa.Table.from_batches([_dealt(postings, high * np.uint64(portions) >> np.uint64(32))])

    return keep


def _with_counts_before(order):
    """Postings with the numbers of earlier and later ones of their class, dealt to the fragments again."""

    def count(rows: pa.Table) -> pa.Table:
        postings = _unpacked(rows)
        postings = postings[np.lexsort((postings["place"], postings["class"]))]
        new = np.ones(len(postings), bool)
        new[1:] = postings["class"][1:] != postings["class"][:-1]
        counted = np.empty(len(postings), CROSSING)
        for name in POSTING.names:
            counted[name] = postings[name]
        at = np.arange(len(postings))
        counted["before"] = at - np.maximum.accumulate(np.where(new, at, 0))
        number = np.diff(np.append(np.flatnonzero(new), len(at)))
        counted["after"] = np.repeat(number, number) - counted["before"] - 1
        return pa.Table.from_batches([_dealt(counted, _fragments(counted["gram"], order.value))])

    return count


def _may_link(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets in different groups that share an n-gram may reach the threshold.

    Before it they share at most the n-grams that several groups have. From it on they share at most all that the
    smaller rest holds, and no more than such n-grams in both beginnings and what follows the beginning that ends first.
    """
    sizes = left["size"].astype(np.int64), right["size"].astype(np.int64)
    beyond = -(-percent * np.maximum(*sizes) // 100) - 1
    most = np.minimum(left["before"], right["before"]) + np.minimum(
        np.minimum(sizes[0] - left["place"], sizes[1] - right["place"]),
        1 + np.minimum(left["after"], right["after"]) + beyond)
    return (100 + percent) * most >= percent * (sizes[0] + sizes[1])


def _across_groups(percent: int):
    def count(rows: pa.Table) -> pa.Table:
        postings = _fragment(rows, CROSSING)
        group = postings["group"]
        order = np.lexsort((postings["size"], group, postings["gram"]))
        postings, group = postings[order], group[order]
        starts, lengths = _lists(postings)
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        new[starts] = True
        ends = np.append(np.flatnonzero(new)[1:], len(group))[np.cumsum(new) - 1] if len(group) else group
        others = np.repeat(starts + lengths, lengths) - ends  # later members of the list in other groups
        found, begin, before = [], 0, np.append(0, np.cumsum(others))
        while begin < len(postings):
            end = max(begin + 1, int(np.searchsorted(before, before[begin] + PAIRS_AT_ONCE, "right")) - 1)
            n = others[begin:end]
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends[begin:end], n)
            left, right = np.repeat(postings[begin:end], n), postings[right]
            may = _may_link(left, right, percent)
            found.append(_pair_table(left[may], right[may], percent))
            begin = end
        return _merged(found)

    return count


def _can_reach(percent: int):
    """Whether a pair may reach the threshold: all they share beyond the last common n-gram still counts."""
    more = F.least(F.col("a_size") - F.col("a_last"), F.col("b_size") - F.col("b_last")) - 1
    return (100 + percent) * (F.col("shared") + more) >= percent * (F.col("a_size") + F.col("b_size"))


def _can_reach_in_all(percent: int):
    """Whether a pair may reach the threshold, if all that the beginnings of both share was counted.

    Up to where the first of the two beginnings ends nothing else is shared, and beyond it at most the rest of that set.
    """
    rest = F.ceil(percent * F.greatest("a_size", "b_size") / 100) - 1
    return (100 + percent) * (F.col("shared") + rest) >= percent * (F.col("a_size") + F.col("b_size"))


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), *[F.max(c).alias(c) for c in _PAIRS.names[3:]])


def _most_similar(pairs: DataFrame) -> DataFrame:
    """For every group a few pairs with other groups, those with the fewest n-grams of one side only so far."""
    pair = F.struct("a", "b").alias("pair")
    agreed = (2 * F.col("shared") - F.col("a_last") - F.col("b_last")).alias("agreed")
    either = pairs.select(F.col("a_group").alias("group"), F.col("b").alias("other"), agreed, pair).union(
        pairs.select("b_group", "a", agreed, pair))
    best = either.groupBy("group", F.pmod("other", F.lit(TRIES))).agg(
        F.max_by("pair", F.struct("agreed", "other")).alias("pair"))
    return best.select("pair.a", "pair.b").distinct()


def _marked(words: int):
    """Each class with its text and mark, which has a bit for each hash value that an odd number of n-grams has.

    Other texts under the same id are left out.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = packed_bytes(batch.column(2))
            wanted = batch.column(0).to_numpy(zero_copy_only=False)
            marks, own = np.zeros((len(batch), MARK_WORDS), np.uint64), np.zeros(len(batch), bool)
            for a, b in row_blocks(starts, BLOCK):
                grams, text = shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], words)
                own[a:b] = _classes(grams, text, b - a)[1] == wanted[a:b]
                bit = (grams >> np.uint64(32)) % np.uint64(64 * MARK_WORDS)
                np.bitwise_xor.at(marks[a:b], (text, (bit >> np.uint64(6)).astype(np.int64)),
                                  np.uint64(1) << (bit & np.uint64(63)))
            marks = packed_column(marks.tobytes(), np.arange(len(batch) + 1) * 8 * MARK_WORDS)
            yield pa.RecordBatch.from_arrays([*batch.columns, marks], ["class", "size", "text", "mark"]).filter(pa.array(own))

    return mark


def _with_both(pairs: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """Pairs with columns of both classes."""
    side = lambda s: texts.select(F.col("class").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in columns])
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", *[f"{s}_{c}" for c in columns for s in "ab"])


def _with_similar_marks(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs that may reach the threshold by the sizes and marks of their sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(batch.column(c).to_numpy(zero_copy_only=False) for c in (2, 3))
            left, right = (np.frombuffer(packed_bytes(batch.column(c))[0].tobytes(), np.uint64) for c in (4, 5))
            apart = np.bitwise_count(left ^ right).reshape(-1, MARK_WORDS).sum(1, dtype=np.int64)
            yield batch.select([0, 1]).filter(pa.array((100 + percent) * (sizes - apart) >= 2 * percent * sizes))

    return _with_both(pairs, texts, "size", "mark").mapInArrow(compare, "a bigint, b bigint")


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [packed_bytes(batch.column(c)) for c in (2, 3)]
            similar = np.zeros(len(batch), bool)
            for a, b in row_blocks(texts[0][1] + texts[1][1], BLOCK):
                sets = [shingle_sets(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], words)
                        for data, starts in texts]
                grams, text = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((grams, text))
                grams, text = grams[order], text[order]
                both = np.bincount(text[1:][(grams[1:] == grams[:-1]) & (text[1:] == text[:-1])], minlength=b - a)
                similar[a:b] = 100 * both >= percent * (np.bincount(text, minlength=b - a) - both)
            yield batch.select([0, 1]).filter(pa.array(similar))

    pairs = stored(_with_similar_marks(pairs, texts, percent), "similar-pairs")
    texts = likely_among(texts.select("class", "text"), "class", pairs.select("a").union(pairs.select("b")))
    return _with_both(pairs, texts, "text").mapInArrow(compare, "a bigint, b bigint")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every text among links of similar sets of word n-grams.

    ``docs`` has ``doc_id`` and ``text``. Two texts link when ``100 * shared >=
    percent * united`` for their sets of distinct ``words``-grams; ASCII letters
    count as lower case. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, one row for
    each input row. A text that is null, empty or blank has no n-grams and links
    with nothing. Repeated ids are texts of their own; a null id never names a
    component unless all its ids are null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    summaries = stored(docs.mapInArrow(_summaries(words), _SUMMARY), "ngram-sets")
    sets = summaries.where("chunk is null").drop("chunk", "counts")
    classes = sets.where("size > 0").groupBy("class").agg(
        F.min("doc_id").alias("first"), F.max("size").alias("size"), F.max("counted").alias("counted"))
    classes = stored(_that_may_link(classes, docs, words, percent), "ngram-classes")
    total = classes.agg(F.sum("size")).first()[0] or 0
    order = _global_order(summaries, total * (104 - percent) // 100)
    portions = int(order[2].sum())
    order = spark.sparkContext.broadcast(order)
    firsts = likely_among(docs, "doc_id", classes.select("first")).join(classes, F.col("doc_id").eqNullSafe(F.col("first")))
    texts = stored(firsts.select("class", "size", "text").mapInArrow(
        _marked(words), "class bigint, size bigint, text string, mark binary"), "ngram-texts")

    def postings(groups: DataFrame) -> DataFrame:
        grouped = texts.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
            "class", F.coalesce("root", "class").alias("group"), "text")
        return grouped.mapInArrow(_beginnings(words, percent, order), _POSTED)

    def overlaps(posted: DataFrame, count) -> DataFrame:
        return _summed(posted.groupBy("fragment").applyInArrow(count, _PAIR_COLUMNS)).where(_can_reach(percent))

    groups = spark.createDataFrame([], "id bigint, root bigint")
    for turn in range(TURNS):
        led = stored(_most_similar(overlaps(postings(groups), _with_leaders(percent, turn))), "leader-pairs")
        groups = components(groups.union(stored(_linked(led, texts, words, percent), "leader-links")))
    foreign = (postings(groups).groupBy("fragment").applyInArrow(_held_by_several_groups(portions), _POSTED)
               .groupBy("fragment").applyInArrow(_with_counts_before(order), _POSTED))
    crossing = stored(overlaps(foreign, _across_groups(percent)).where(_can_reach_in_all(percent)), "crossing-pairs")
    more = stored(_linked(crossing, texts, words, percent), "crossing-links")
    groups = components(groups.select("id", "root").union(more))

    named = sets.join(groups.withColumnRenamed("id", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents whose 4-word shingles overlap by 85 %."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
