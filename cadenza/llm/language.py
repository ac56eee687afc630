"""Language identification with a string kernel.

Two texts are as alike as the letter sequences of one to three characters that both contain: the
blended-spectrum presence kernel, normalised by each text's own count.  A bounded sample of labelled
texts is compared with a few landmark texts (Nystrom approximation) and a ridge regression per language
is solved on these kernel values.  Scoring a batch of whole texts is one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.common import hash_axis
from cadenza.sources.tables import load

_LETTERS = 128
_CODES = _LETTERS + _LETTERS**2 + _LETTERS**3
UNKNOWN = "und"


@cache
def _alphabet() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters, 1-26 for a-z, the other letters folded into the rest."""
    codes = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    folded = np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 101)
    return np.where(letter, folded, 0).astype(np.int32)


def _sequences(text: str) -> np.ndarray:
    """Codes of all sequences of one, two and three symbols, with repeats."""
    one = _alphabet()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    two = one[:-1] * _LETTERS + one[1:]
    three = two[:-1] * _LETTERS + one[2:]
    return np.concatenate((one, two + _LETTERS, three + (_LETTERS + _LETTERS**2)))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _sequence_set(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(_sequences(t.as_py())) for t in texts], pa.list_(pa.int32()))


@dataclass
class LanguageModel:
    """``codes``: the landmarks' sequences; ``weights``: what each adds to each language's score."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str], places: np.ndarray) -> np.ndarray:
        """Regression values by text and language; ``places`` maps a sequence to its column or the last."""
        present = np.zeros((len(texts), len(self.codes) + 1), np.float32)
        for row, text in zip(present, texts):
            row[places[_sequences(text)]] = 1
        present = present[:, :-1]
        return present @ self.weights / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))

    def places(self) -> np.ndarray:
        table = np.full(_CODES, len(self.codes), np.int32)
        table[self.codes] = np.arange(len(self.codes))
        return table


def fit(labelled: DataFrame, *, text: str = "text", lang: str = "lang", sample: int = 2000, landmarks: int = 200,
        ridge: float = 0.1) -> LanguageModel:
    """Fit on about ``sample`` labelled texts, the same number for each language (all if it has fewer).

    Rows without a text or a language are left out, and copies of a text count once.  The sample follows from the texts' hashes.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    labelled = labelled.withColumn("h", hash_axis(F.col("text")))
    sizes = dict(map(tuple, labelled.select("lang", "h").distinct().groupBy("lang").count().collect()))
    if not sizes:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    languages = sorted(sizes)
    each = max(1, sample // len(languages))
    chosen = F.get(F.lit([float(1 << 62) * min(1.0, each / sizes[x]) for x in languages]), F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1)
    rows = labelled.where(F.col("h") <= chosen).dropDuplicates(["lang", "h"]).select("lang", _sequence_set("text"), "h").collect()
    rows.sort(key=lambda r: (r[2], r[0]))
    marks = [r for x in languages for r in [r for r in rows if r[0] == x][:math.ceil(landmarks / len(languages))]]
    codes = np.unique(np.concatenate([np.array(r[1], np.int64) for r in marks]))

    def presence(group: list) -> np.ndarray:
        out = np.zeros((len(group), len(codes)), np.float32)
        for row, (_, own, _) in zip(out, group):
            row[np.flatnonzero(np.isin(codes, own, assume_unique=True))] = 1
        return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))

    base = presence(marks)
    kernel = presence(rows) @ base.T
    wanted = np.array([[1.0 if r[0] == x else -1.0 for x in languages] for r in rows])
    left = kernel.T.astype(float) @ kernel + ridge * (base @ base.T + 1e-3 * np.eye(len(marks)))
    return LanguageModel(languages, codes, (base.T @ np.linalg.solve(left, kernel.T @ wanted)).astype(np.float32))


_PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def predict(docs: DataFrame, model: LanguageModel, *, text: str = "text", column: str = "language", together: int = 128) -> DataFrame:
    """Add ``column``: struct of ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A null text, or one without any letter, gives ``und`` with score 0, and so does a model fitted on
    no rows.  Texts are scored ``together`` at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        places = model.places()
        for texts in batches:
            names, values = [], []
            for start in range(0, len(texts), together):
                part = [t or "" for t in texts[start:start + together].to_pylist()]
                known = [bool(model.languages) and any(map(str.isalpha, t)) for t in part]
                scores = model.scores(part, places) if model.languages else np.zeros((len(part), 1))
                best = scores.argmax(1)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                values += np.where(known, np.clip((1 + scores.max(1)) / 2, 0, 1), 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.float64())], fields=list(_PREDICTION))

    return docs.withColumn(column, language(F.col(text)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    docs = load(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.where(~held_out))
    found = predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def language_shares(docs: DataFrame, *, source: str = "source", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per source the number and share of documents in each predicted language; null where a text is null or has no letter.

    Two models each learn from one half of the texts and judge the other, so a document's label, or a copy's, never decides its own language.
    """
    half = F.pmod(F.xxhash64(text), F.lit(2))
    docs = docs.select(F.col(source).alias("source"), F.col(text).alias("text"), F.col(lang).alias("lang"), half.alias("half"))
    judged = [predict(docs.where(F.col("half") == k), fit(docs.where(F.col("half") != k))) for k in (0, 1)]
    found = judged[0].unionByName(judged[1]).select("source", F.nullif("language.lang_pred", F.lit(UNKNOWN)).alias("language"))
    counts = found.groupBy("source", "language").agg(F.count("*").alias("documents"))
    # Sums over a handful of rows for each source.
    share = F.col("documents") / F.sum("documents").over(Window.partitionBy("source"))
    return counts.withColumn("share", share)


def document_languages_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the documents of each source split over languages, to watch a crawl's drift."""
    return language_shares(load(spark, base_dir, "documents"))
