"""Prepare a table of documents for training: each stage works on all that its predecessor kept.

    python corpus_pipeline.py FOLDER

reads ``FOLDER/documents.parquet`` and prints how many pieces and sequences come out.

The first stage gives every row a ``row_id`` of its own, in the order of ``doc_id``
with null last, and the others join by it. So rows whose ``doc_id`` is null or
repeated are documents like all others and keep their ``doc_id``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm import language, mixing, ngram_join, packing, repeats
from shopwindow.llm.common import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows; drop documents in a language that the labelled ones don't teach.

    Texts without letters are dropped, null ones too. So are texts of ``JUDGED_LENGTH``
    characters or more that are far from the codeword of every learned language;
    shorter ones can't be judged and stay. With one labelled language there is nothing
    to be far from; with none, no language can be told and all documents go. An
    empty table stays empty.
    """
    rows = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn(
        "row_id", F.monotonically_increasing_id())
    model = language.fit_languages(docs.where(~language.held_out()))
    names = {c: c if c == "text" else f"_{c}" for c in rows.columns}  # apart from those that the prediction adds
    told = language.told_languages(rows.select(*[F.col(c).alias(name) for c, name in names.items()]), model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (
        (F.length("text") < JUDGED_LENGTH) | (F.col("nearness") >= LEAST_NEARNESS))
    return told.where(known).select(*[F.col(name).alias(c) for c, name in names.items()])


def by_row(docs: DataFrame) -> DataFrame:
    """Row ids and texts, for operators that tell documents apart by ``doc_id``."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near copies."""
    first = ngram_join.similar_texts(by_row(docs)).where("doc_id = component_id")
    return docs.join(first.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier row holds already; drop documents with nothing left.

    A passage has more than ``PASSAGE_WORDS`` words, which take twice as many bytes
    at least, or ``PASSAGE_BYTES`` bytes; shorter shared lines stay.
    """
    cut = repeats.without_repeats(by_row(docs), 2 * PASSAGE_WORDS + 1, whole_characters=True,
                                  least=(PASSAGE_WORDS, PASSAGE_BYTES))
    cut = cut.select(F.col("doc_id").alias("row_id"), F.col("kept").cast("string").alias("_kept")).where("length(_kept) > 0")
    return docs.join(cut, "row_id").select(*[
        {"text": F.col("_kept"), "n_chars": F.length("_kept").cast("bigint")}.get(c, F.col(c)).alias(c)
        for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it; left-out documents and row ids go."""
    sized = docs.select(F.col("row_id").alias("doc_id"), F.array("source").alias("sources"), mixing.words_in().alias("size"))
    mix = mixing.mix_sources(stored(sized, "document-sizes"))
    times = mix.where("taken > 0").select(F.col("doc_id").alias("row_id"), (F.col("taken") / F.col("size")).cast("int").alias("times"))
    return (docs.join(times, "row_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select(*[c for c in docs.columns if c != "row_id"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, packing.tokenizer_definition())


JUDGED_LENGTH = 200
LEAST_NEARNESS = 0.2
PASSAGE_WORDS = 50
PASSAGE_BYTES = 200
STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    from shopwindow.session import build_session

    run(build_session("corpus-pipeline"), sys.argv[1]).agg(
        F.count(F.lit(1)).alias("pieces"), F.countDistinct("sequence_id").alias("sequences")).show()
