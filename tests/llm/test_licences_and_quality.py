import random
import textwrap
from importlib.resources import files

from pyspark.sql import functions as F
from shopwindow.llm.licences import document_licences, licensed_texts
from shopwindow.llm.quality import highest, quality_sample, resampled


def test_canonical_texts_match_and_others_do_not(spark):
    known = spark.createDataFrame([("L", "The Licence, v2.0\nUse it."), ("M", "Do as you like"), ("N", None)],
                                  "licence string, text string")
    texts = [(1, "Copyright (c) 2020 Somebody\n\nthe LICENSE -- version 2.0; use it"), (2, "do as you like!"),
             (3, "do as you like not"), (4, None), (5, ""), (6, "Copyright 2020")]
    found = licensed_texts(spark.createDataFrame(texts, "doc_id int, text string"), known).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == [(1, "L"), (2, "M")]


def test_full_texts_are_found_however_they_are_wrapped(spark, tmp_path):
    rows, expected = [], {}
    for file in files("shopwindow.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt").partition("~")[0], file.read_text("utf-8")
        for form in (text, textwrap.fill(text, 50, break_long_words=False), "\n".join(text.split())):
            expected[len(rows)] = licence
            rows.append((len(rows), form))
        if licence in ("MIT", "BSD-3-Clause"):  # the owner is made up
            for width in range(20, 100, 7):
                expected[len(rows)] = licence
                rows.append((len(rows), "Copyright (c) 2020 Some Body\n\n" + textwrap.fill(text, width)))
    rows += [(len(rows), files("shopwindow.llm").joinpath("licence_texts/MIT.txt").read_text() + "\nBut not on Sundays.")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_licences(spark, str(tmp_path)).where("whole_text").collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == sorted(expected.items())


def test_good_texts_are_sampled(spark):
    rng = random.Random(8)
    words = {True: ["calm", "river", "stone", "light"], False: ["BUY!!", "now$$$", "click", "river"]}
    rows = [(i, " ".join(rng.choice(words[i % 2 == 0]) for _ in range(40)), i % 2 == 0 if i % 5 == 0 else None)
            for i in range(1000)] + [(2000, None, None), (2001, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, is_target boolean")
    found = resampled(table, 0.5).collect()
    chosen = [r["doc_id"] for r in found if r["selected"]]
    assert len(found) == 1002 and len(chosen) == 501
    assert sum(i % 2 == 0 for i in chosen) > 495
    assert resampled(table.limit(0), 0.5).count() == 0


def test_cut_is_exact_with_ties(spark):
    table = spark.range(5000).withColumn("key", F.floor(F.col("id") / 100).cast("double"))
    for k in (0, 1, 2345, 5000):
        got = {r["id"] for r in highest(table, "key", k, "id").where("selected").collect()}
        assert got == {r["id"] for r in table.orderBy(F.desc("key"), "id").limit(k).collect()}


def test_target_model_learns_from_good_labelled_texts(spark, tmp_path):
    texts = [(i, "calm river stone" if i % 2 else "buy now click") for i in range(200)]  # made up for the test
    labels = [(i, i % 2, 0) for i in range(0, 60)] + [(61, 1, 1), (63, None, 0), (None, 1, 0), (1, 1, 0)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/some/labels.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    found = quality_sample(spark, f"{tmp_path}/some").collect()
    weights = [[r["log_weight"] for r in found if r["doc_id"] % 2 == good] for good in (0, 1)]
    assert len(found) == 200 and max(weights[0]) < min(weights[1])
    assert quality_sample(spark, f"{tmp_path}/none").where("selected").count() == 200
