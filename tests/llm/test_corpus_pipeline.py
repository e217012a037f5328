import random

import corpus_pipeline


def test_rows_with_null_and_repeated_ids_are_documents_like_others(spark, tmp_path):
    rng = random.Random(4)  # the words are made up
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(12)]
    ids = [None, None, None, 7, 7, 7, 1, 2, 3, 4, 5, 6]
    rows = [(i, text, "en", "web", len(text)) for i, text in zip(ids, texts)]
    copies = [rows[0], rows[3], (None, texts[6], "en", "web", len(texts[6]))]
    docs = spark.createDataFrame(rows + copies, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        found = [(r["doc_id"], r["text"]) for r in docs.collect()]
        if name == "language":
            assert len(found) == 15
        elif name == "source mix":
            assert set(found) <= {r[:2] for r in rows} and {None, 7} <= {i for i, _ in found}
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        else:
            assert sorted(found, key=str) == sorted((r[:2] for r in rows), key=str)


def test_shared_passages_of_short_words_are_cut_and_short_lines_stay(spark):
    rng = random.Random(6)  # the words are made up
    short = " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60))
    line = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(15))
    rows = [(0, 0, f"First. {short}"), (1, 1, f"SECOND {short}"), (2, 2, f"Third: {line}"), (3, 3, f"FOURTH {line}")]
    docs = spark.createDataFrame(rows, "row_id bigint, doc_id bigint, text string")
    kept = {r["doc_id"]: r["text"].strip() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: rows[0][2], 1: "SECOND", 2: rows[2][2], 3: rows[3][2]}


def test_only_documents_in_learned_languages_stay(spark):
    rng = random.Random(8)  # the words are made up; each language has its own letters

    def write(letters, words):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(words))

    known = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr"}
    rows = [(i, write(letters, 80), lang, "kept") for i in range(60) for lang, letters in known.items()]
    rows += [(500, write("stuvwx", 80), None, "other"), (501, write("stuvwx", 4), None, "short"),
             (502, None, "aa", "null"), (503, "12 34", "aa", "digits")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    stay = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert stay.columns == [*docs.columns, "row_id"]
    found = [r["score"] for r in stay.collect()]
    assert found.count("kept") == 180 and sorted(set(found)) == ["kept", "short"]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0
