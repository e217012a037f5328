import random

import pytest
from shopwindow.llm import repeats


def expected(rows, length):
    first, texts = {}, [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - length + 1):
            string = text[at:at + length]
            first[string] = min(first.get(string, i), i)
    found = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        spans = [s for s in bytes(gone).split(b"\0") if s]
        found.append((i, len(text), sum(gone), len(spans), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found)


@pytest.mark.parametrize("length", [20, 50, 200])
def test_cuts_equal_those_of_a_full_index(spark, length, monkeypatch):
    # Texts made up for the test from shared passages, repeated lines and copies.
    rng = random.Random(length)
    write = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [write(rng.randint(length // 2, 4 * length)) for _ in range(12)] + ["ab" * length, "x" * 3 * length]
    rows = [(0, None), (1, ""), (2, "short"), (3, "short")]
    while len(rows) < 150:
        text = "".join(rng.choice((write(rng.randint(0, 80)), rng.choice(passages))) for _ in range(rng.randint(1, 8)))
        rows += [(len(rows) + i, text) for i in range(rng.choice((1, 1, 1, 1, 4)))]
    rows.append((len(rows), write(600_000) + passages[0] + write(100)))
    rows.append((len(rows), write(50) + rows[-1][1][400_000:]))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = repeats.without_repeats(docs, length).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == expected(rows, length)


def test_empty_table_and_odd_ids(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    text = "0123456789" * 6
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (4, text + "!"), (5, None)],
                                 "doc_id bigint, text string")
    found = sorted((r["doc_id"] or 99, r["n_bytes"], r["n_removed"]) for r in repeats.without_repeats(docs).collect())
    assert found == [(4, 60, 0), (4, 60, 0), (4, 61, 0), (5, 0, 0), (99, 60, 60)]
