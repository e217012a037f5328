"""Tell the language of texts by error-correcting output codes.

Every language has a codeword of bits. One binary n-gram classifier for each
bit says to which half of the languages a text belongs; the codeword with the
smallest weighted loss over all bits names the language. Where two codewords
come near each other, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.llm.common import packed_bytes, row_blocks

UNDETERMINED = "und"
GRAM = 4
BUCKETS = 1 << 16
TRAINING_ROWS = 20_000
BLOCK = 1 << 18


@dataclass
class LanguageCodes:
    """``weights[gram, bit]`` votes for a bit; ``codes[language, bit]`` is 1 or -1.

    ``usual[language]`` is the mean vote of the n-grams it was learned from for its own codeword.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    usual: np.ndarray


def letters_only(text: Column) -> Column:
    """The words of a text in lower case, each after a blank; everything but letters is dropped."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte, as far as one fits."""
    n = max(0, len(data) - GRAM + 1)
    key = np.zeros(n, np.uint32)
    for i in range(GRAM):
        key = key << np.uint32(8) | data[i:n + i]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        data, starts = packed_bytes(batch.column(1))
        for i, lang in enumerate(batch.column(0).to_pylist()):
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(_grams(data[starts[i]:starts[i + 1]]), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
        ["lang", "counts"])


def _sum(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
    return pd.DataFrame({"lang": rows["lang"][:1], "counts": [total.tobytes()]})


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """Codewords of 1 and -1, far apart from each other; no bit is the same for all languages."""
    bits = 15 if languages <= 8 else 8 * int(np.ceil(np.log2(languages)))
    random, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        codes = random.choice((-1, 1), (languages, bits))
        same = np.abs(codes.sum(0)) == languages
        codes[0, same] *= -1
        gaps = (bits - codes @ codes.T) // 2
        nearest = int((gaps + bits * np.eye(languages, dtype=int)).min())
        if nearest > apart:
            best, apart = codes, nearest
    return best


def fit_languages(docs: DataFrame, most_rows: int = TRAINING_ROWS) -> LanguageCodes:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null teach nothing.

    The n-grams of about ``most_rows`` texts of each language are counted; texts
    are chosen by a hash of their content. The driver gets one row of counts for
    each language.
    """
    docs = docs.where("text is not null and lang is not null").select("lang", "text")
    rows = docs.groupBy("lang").count().collect()
    if not rows:
        return LanguageCodes([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros(0))
    share = F.create_map(*[x for r in rows for x in (F.lit(r["lang"]), F.lit(min(1.0, most_rows / r["count"])))])
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = (chosen.select("lang", letters_only(F.col("text"))).mapInArrow(_count, "lang string, counts binary")
              .groupBy("lang").applyInPandas(_sum, "lang string, counts binary").collect())
    counts = {r["lang"]: np.frombuffer(r["counts"], np.int64) for r in counts}
    languages = sorted(counts)
    grams = np.array([counts[x] for x in languages], float) + 0.1
    grams /= grams.sum(1, keepdims=True)
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((1, 1), int)
    weights = np.empty((BUCKETS, codes.shape[1]), np.float32)
    for bit, side in enumerate(codes.T):
        inside = grams[side > 0].mean(0) if (side > 0).any() else grams.mean(0)
        outside = grams[side < 0].mean(0) if (side < 0).any() else grams.mean(0)
        weights[:, bit] = np.log(inside / outside)
    votes = grams @ weights
    trust = np.abs(votes).min(0)
    trust = trust / trust.sum() if trust.sum() else trust + 1
    return LanguageCodes(languages, codes, weights, trust, (votes * codes) @ trust)


def _decoded(model: LanguageCodes, votes: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest codeword, its share of the belief and the vote for it against the usual, from mean votes by bit."""
    margin = votes * np.minimum(grams, 60)[:, None]
    loss = np.logaddexp(0, -margin[:, None, :] * model.codes[None]) @ model.trust
    belief = np.exp(loss.min(1, keepdims=True) - loss)
    best = loss.argmin(1)
    vote, usual = (votes * model.codes[best]) @ model.trust, model.usual[best]
    near = np.divide(vote, usual, out=np.ones(len(vote)), where=usual > 0)
    return best, belief.max(1) / belief.sum(1), near


def told_languages(docs: DataFrame, model: LanguageCodes, ambiguous_below: float = 0.7) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` from 0 to 1, ``ambiguous`` and ``nearness``, from whole texts alone.

    ``nearness`` compares the mean vote of the text's n-grams for the codeword
    chosen with that of the texts it was learned from. It is near 1 as a rule, low
    for texts in a language that was never learned, and always 1 if only one
    language was. A text that is null or has no letter is
    ``und`` with score and nearness 0, as is every text if the model knows no
    language. All other columns pass through; columns of the names above are
    replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous", "nearness")]
    kept = docs.select(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tell(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        data, starts = packed_bytes(pa.array(texts, pa.string()))
        lengths = np.diff(starts)
        votes = np.zeros((len(texts), model.codes.shape[1]))
        known = (lengths > 2) & bool(model.languages)
        for a, b in row_blocks(starts, BLOCK) if model.languages else ():
            for begin in range(int(starts[a]), int(starts[b]), 4 * BLOCK):  # a very long text comes in parts
                end = min(int(starts[b]), begin + 4 * BLOCK)
                grams = model.weights[_grams(data[begin:end + GRAM - 1 if end < starts[b] else end])]
                edges = np.clip(starts[a:b + 1] - begin, 0, len(grams))
                ends = np.maximum(np.clip(starts[a + 1:b + 1] - GRAM + 1 - begin, 0, len(grams)), edges[:-1])
                sums = np.add.reduceat(np.vstack([grams, np.zeros_like(grams[:1])]),
                                       np.stack([edges[:-1], ends], 1).ravel())[::2]
                votes[a:b] += np.where((ends > edges[:-1])[:, None], sums, 0)
        count = np.maximum(lengths - GRAM + 1, 1)
        nothing = np.zeros(len(texts))
        best, score, near = _decoded(model, votes / count[:, None], count) if model.languages else (None, nothing, nothing)
        pred = np.array(model.languages, object)[best] if model.languages else np.full(len(texts), UNDETERMINED)
        return pd.DataFrame({"lang_pred": np.where(known, pred, UNDETERMINED), "score": np.where(known, score, 0.0),
                             "nearness": np.where(known, near, 0.0)})

    told = F.pandas_udf(tell, "lang_pred string, score double, nearness double")
    letters = F.when(F.col("text").rlike(r"\p{L}"), letters_only(F.col("text"))).otherwise("")
    return (kept.withColumn("_told", told(letters))
            .select(*names, "_told.lang_pred", "_told.score",
                    (F.col("_told.score") < ambiguous_below).alias("ambiguous"), "_told.nearness"))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def with_language(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out third, then tell the language of all."""
    return told_languages(docs, fit_languages(docs.where(~held_out())))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
