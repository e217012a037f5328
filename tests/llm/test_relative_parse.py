import random

import numpy as np
import pytest
from shopwindow.llm import relative_parse
from shopwindow.llm.relative_parse import without_repeated_words

SCHEMA = "doc_id bigint, text string, n_words string, row string"


def expected(rows, window):
    first, found = {}, []
    texts = sorted(((i, (t or "").encode().split()) for i, t, *_ in rows), key=lambda x: x[0])
    for i, words in texts:
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), (i, at))
    for i, words in texts:
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < (i, at):
                gone[at:at + window] = [True] * window
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        found.append((i, len(words), sum(gone), kept.decode()))
    return found


@pytest.mark.parametrize("window", [3, 20, 31])
def test_cuts_equal_those_of_a_full_index(spark, window):
    # Texts made up for the test from shared passages, near copies and one word repeated.
    rng = random.Random(window)
    vocabulary = ["a", "A", "b,", "the", "É", "naïve", "x" * 40, "x" * 41] + [str(i) for i in range(300)]
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [write(rng.randint(window - 1, 3 * window)) for _ in range(10)] + [["of"] * 4 * window]
    rows = [(-5, None), (-4, ""), (-3, " \n "), (-2, "short"), (-1, "short")]
    for i in range(300):
        words = sum((rng.choice((write(rng.randint(0, 30)), rng.choice(passages))) for _ in range(rng.randint(1, 7))), [])
        if i % 5 == 0 and len(rows) > 20:
            words = rng.choice(rows[10:])[1].split()
            words.insert(rng.randrange(len(words) + 1), "changed")
        rows.append((3 * i, rng.choice((" ", "\n", " \t ")).join(words)))
    rng.shuffle(rows)
    found = without_repeated_words(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(3), window)
    assert sorted(map(tuple, found.collect())) == expected(rows, window)


def test_long_text_is_read_in_portions(spark):
    words = [str(i * i % 1_000_003) for i in range(relative_parse.WORDS_AT_ONCE + 5000)]
    edge = relative_parse.WORDS_AT_ONCE
    rows = [(1, " ".join(words)), (2, "new " + " ".join(words[edge - 15:edge + 15]) + " end")]
    found = sorted(map(tuple, without_repeated_words(spark.createDataFrame(rows, "doc_id int, text string")).collect()))
    assert found[1] == (2, 32, 30, "new end")


def test_windows_known_to_a_task_are_earlier_ones():
    recent = relative_parse._Recent()
    places = lambda *ranks: np.array([ranks, [0] * len(ranks), range(len(ranks))])
    windows = np.array([5, 7, 5, 5 + relative_parse.RECENT], np.uint64)
    assert recent.repeated(windows[:3], places(4, 4, 4)).tolist() == [False, False, True]
    assert recent.repeated(windows[:2], places(3, 9)).tolist() == [False, True]
    assert recent.repeated(windows[[3, 0]], places(9, 3)).tolist() in ([False, False], [False, True])


def test_odd_ids_and_no_rows(spark):
    assert without_repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(25)))
    rows = [(4, text), (4, text), (4, text + " more"), (None, text), (5, None)]
    found = without_repeated_words(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    removed = sorted((r["doc_id"] or 9, r["n_words"], r["n_removed"]) for r in found)
    assert removed in ([(4, 25, 0), (4, 25, 0), (4, 26, 25), (5, 0, 0), (9, 25, 25)],
                       [(4, 25, 25), (4, 25, 25), (4, 26, 0), (5, 0, 0), (9, 25, 25)])
