import random

import numpy as np
from shopwindow.llm.language import codewords, fit_languages, told_languages

# Word endings made up for the test; each "language" prefers its own.
ENDINGS = {"aa": ["ing", "ed", "the"], "bb": ["eux", "éa", "que"], "cc": ["ung", "sch", "über"], "dd": ["ción", "ños", "lar"]}


def write(rng, lang, words):
    return " ".join(rng.choice("bcdfglmnprst") + rng.choice(ENDINGS[lang]) + rng.choice(("", ".", "!!", "%%%")) for _ in range(words))


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(3)
    schema = "doc_id bigint, text string, lang string, score string"
    learn = [(i, write(rng, lang, rng.randint(5, 80)), lang, "x") for i in range(100) for lang in ENDINGS]
    model = fit_languages(spark.createDataFrame(learn + [(0, None, "aa", ""), (0, "a", None, "")], schema))
    asked = [(i, write(rng, lang, 30), lang, "x") for i in range(50) for lang in ENDINGS]
    asked += [(100, write(rng, "bb", 300_000), "bb", "x"), (101, None, "und", ""), (102, "", "und", ""), (103, " 12 !", "und", ""), (104, "\u0301", "und", "")]
    found = told_languages(spark.createDataFrame(asked, schema), model).collect()
    assert len(found) == len(asked)
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.99
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] >= 100)
    assert all(0 <= r["score"] <= 1 and r["ambiguous"] == (r["score"] < 0.7) for r in found)


def test_without_and_with_one_language(spark):
    schema = "text string, lang string"
    texts = spark.createDataFrame([("some words", None), (None, None)], schema)
    assert {r["lang_pred"] for r in told_languages(texts, fit_languages(texts)).collect()} == {"und"}
    one = fit_languages(spark.createDataFrame([("words", "aa")], schema))
    assert {r["lang_pred"] for r in told_languages(texts, one).collect()} == {"aa", "und"}
    assert told_languages(texts.limit(0), one).count() == 0


def test_codewords_are_far_apart():
    for n in (2, 4, 9, 60):
        codes = codewords(n)
        assert ((codes @ codes.T - codes.shape[1] * np.eye(n)).max() < codes.shape[1] / 2) and (abs(codes.sum(0)) < n).all()
