import random
import re
import string
from collections import Counter

import numpy as np
from shopwindow.llm import collocations as module
from shopwindow.llm.collocations import collocations
from shopwindow.llm.words import word_hashes

SCHEMA = "doc_id bigint, text string, lang string, n bigint, score string"


def expected(rows, top, least):
    words, phrases = {}, {}
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words.setdefault(lang, Counter()).update(found)
            for size in (1, 2, 3):
                phrases.setdefault(lang, Counter()).update(
                    tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in phrases.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = {}
        for p in frequent:
            for part in (p[:-1], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer.get(part, 0), f[p])
        scored = []
        for p in frequent:
            if 2 * longer.get(p, 0) >= f[p] and p in longer:
                continue
            score, cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, sum(words[lang].values()), -score))
    return sorted(result)


def mined(docs, **options):
    return sorted(map(tuple, collocations(docs, **options).collect()))


def test_phrases_equal_those_of_a_full_count(spark):
    # Texts made up for the test: common words, set phrases that others contain, and words of many bytes.
    rng = random.Random(3)
    common = ["the", "of", "É", "a b", "ab" * 9, "x", "-"]
    phrases = ["New York", "new york city", "salt and pepper", "ad hoc", "x x x", "tick, tock", "über alles"]
    rows = [(0, None, "en", 1, ""), (1, "", None, 1, ""), (2, " .,\n", "fr", 1, "")]
    for i in range(400):
        parts = [rng.choice(common * 3 + phrases + [str(rng.randint(0, 60))]) for _ in range(rng.randint(0, 60))]
        rows.append((i, rng.choice([" ", "  ", "\t"]).join(parts).replace("x -", "x\x0b-"),
                     rng.choice(["en", "en", "fr", None, "und"]), 1, ""))
    rows += rows[50:60]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for top in (3, 25, 2000):
        assert mined(docs, top=top, least=5) == expected(rows, top, 5)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 100)
    text = b"one two three. four five " * 40
    data = np.frombuffer(b"ab cd" + text + b"x" * 300, np.uint8)
    parts = [(first, edges.tolist()) for first, edges in module._parts(data, np.array([0, 5, 5 + len(text), len(data)]))]
    assert parts[0] == (0, [0, 5]) and parts[-1] == (2, [1005, 1305])
    assert all(edges[0] == 5 or data[edges[0] - 1] == ord(".") for first, edges in parts if first == 1)
    assert [p[1][0] for p in parts[1:]] == [p[1][-1] for p in parts[:-1]]


def test_words_that_differ_in_two_letters_are_told_apart():
    letters = string.ascii_lowercase + string.digits
    for frame in ("prefix%s", "prefix%sending", "long words, prefix%s"):
        words = [frame.replace(" ", "-") % (a + b) for a in letters for b in letters]
        data = np.frombuffer("".join(words).encode(), np.uint8)
        edges = np.arange(len(words) + 1) * len(words[0])
        assert len(np.unique(word_hashes(data, edges[:-1], edges[1:]))) == len(words)


def test_few_and_no_texts(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(1, "few words", "en", 1, "")], SCHEMA)) == []
