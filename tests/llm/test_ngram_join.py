import random
import re

import pyarrow as pa
import pytest
from shopwindow.llm import ngram_join
from shopwindow.llm.common import likely_among
from shopwindow.llm.components import components
from shopwindow.llm.ngram_join import similar_texts
from shopwindow.llm.shingles import shingle_sets


def expected(rows, words, percent):
    """Every pair of sets compared, then links followed."""
    sets = []
    for _, text in rows:
        found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        found = [w.lower() for w in found]
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 50)])
def test_components_equal_those_of_all_pairs(spark, words, percent):
    # Texts made up for the test: families of near copies, some chained by small steps.
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ÉA", "the", "The"]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two"), (6, "ONE\vtwo\r")]
    while len(rows) < 260:
        text = [rng.choice(vocabulary) for _ in range(rng.choice((3, 6, 30, 80, 200)))]
        if rng.random() < 0.3:
            text += passage
        for _ in range(rng.choice((1, 1, 1, 2, 5, 25))):
            rows.append((len(rows), " ".join(text)))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert sorted(map(tuple, similar_texts(docs, words, percent).collect())) == expected(rows, words, percent)


def test_texts_that_share_single_phrases_are_not_paired(spark, monkeypatch):
    # Texts made up for the test: each two share one phrase, and two of them are near copies.
    texts = [[f"w{i}x{j}" for j in range(400)] for i in range(30)]
    for i in range(30):
        for j in range(i):
            for text, at in ((texts[i], j), (texts[j], i)):
                text[at * 10:at * 10 + 4] = [f"p{i}x{j}x{k}" for k in range(4)]
    texts.append(texts[7][:-5])
    rows = {}

    def stored(df, label):
        df = original(df, label)
        rows[label] = rows.get(label, 0) + df.count()
        return df

    original = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", stored)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = similar_texts(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i for i in range(30)} | {30: 7}
    assert (rows["leader-pairs"], rows["crossing-pairs"], rows["ngram-texts"]) == (1, 0, 2)


def test_texts_are_sent_only_for_similar_pairs(spark, monkeypatch):
    # Texts made up for the test: three that share five in six n-grams, and a near copy of the first.
    shared = [f"w{i}" for i in range(84)]
    texts = [shared + [f"{x}{i}" for i in range(16)] for x in "abc"]
    texts.append(texts[0][:-1])
    sent, original = [], ngram_join.likely_among

    def likely_among(df, column, keys):
        sent.append(original(df, column, keys))
        return sent[-1]

    monkeypatch.setattr(ngram_join, "likely_among", likely_among)
    docs = spark.createDataFrame([*enumerate(" ".join(t) for t in texts), *((i, " ".join(f"{i}x{j}" for j in range(40))) for i in range(10, 200))],
                                 "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in similar_texts(docs).collect()}
    assert {i for i, c in found.items() if i != c} == {3} and found[3] == 0
    assert sent[0].count() < 20 and [s.count() for s in sent[1:]] == [2, 0, 0]


def test_few_rows_stay_besides_those_with_a_wanted_key(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS x")
    keys = rows.where("x % 500 = 0 OR x IS NULL")
    left = {r["x"] for r in likely_among(rows, "x", keys).collect()}
    assert left >= {None, *range(0, 20_000, 500)} and len(left) < 1000


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert similar_texts(docs).count() == 0
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (7, "d e f"), (None, "a b c"), (9, "d e f")],
                                 "doc_id bigint, text string")
    found = similar_texts(docs).collect()
    assert [r["component_id"] for r in found] == [7] * 5


def test_long_chains_are_one_component(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (500, 500)], "x bigint, y bigint")
    assert {(r["id"], r["root"]) for r in components(links).collect()} == {(i, 0) for i in range(1, 200)} | {(501, 500)}


def test_shared_ngrams_are_counted_from_small_portions_of_text(monkeypatch):
    portions = []

    def noting(data, starts, words):
        portions.append(len(data))
        return shingle_sets(data, starts, words)

    monkeypatch.setattr(ngram_join, "shingle_sets", noting)
    texts = pa.array([" ".join(f"w{i}x{j}" for j in range(5000)) for i in range(200)])
    list(ngram_join._held(4, 8)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
    assert sum(portions) > 4 * ngram_join.BLOCK and max(portions) <= 2 * ngram_join.BLOCK
