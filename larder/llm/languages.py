"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the hashed n-grams of every labelled text and sums them in Spark.  The resulting
log-probabilities form a matrix of fixed size (buckets by languages), which is broadcast.  A
text's score is the sum of its n-grams' rows, taken for a whole slice of texts at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import mixed, text_slices
from larder.tables import load

#: Hash buckets of the n-grams, and their lengths.
BUCKETS = 2**14
SIZES = (2, 3)
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts' letters, and the text that each belongs to."""
    cleaned = [" " + _NO_LETTERS.sub(" ", t.decode().lower()) + " " for t in texts]
    points = np.frombuffer("".join(cleaned).encode("utf-32-le"), np.uint32).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(c) for c in cleaned])
    buckets, owners = [], []
    for size in SIZES:
        h = np.zeros(max(0, len(points) - size + 1), np.uint64)
        for i in range(size):
            h = h * np.uint64(0x100000001B3) + points[i:i + len(h)]
        own = text[:len(h)]
        inside = own == text[size - 1:size - 1 + len(h)]
        buckets.append((mixed(h + np.uint64(size)) >> np.uint64(50)).astype(np.int64)[inside])
        owners.append(own[inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _count(batches):
    totals: dict[str, np.ndarray] = {}
    for batch, texts in text_slices(batches):
        buckets, text = _grams(texts)
        langs = batch.column("lang").to_pylist()
        names = sorted(set(langs))
        lang = np.array([names.index(x) for x in langs])[text]
        found = np.bincount(lang * BUCKETS + buckets, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
        for name, row in zip(names, found, strict=True):
            totals[name] = totals.get(name, 0) + row
    for name, row in totals.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                                         ["lang", "bucket", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log-probabilities of shape buckets x languages) from all labelled texts.

    Rows without text or language are left out.  Every language is equally likely beforehand.
    The sums that reach the driver number at most BUCKETS per language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sums = (rows.mapInArrow(_count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sums["lang"].unique())
    counts = np.ones((BUCKETS, len(names)))
    counts[sums["bucket"].to_numpy(np.int64), [names.index(x) for x in sums["lang"]]] += sums["n"].to_numpy(np.int64)
    return names, np.log(counts / counts.sum(axis=0))


def _predict(model):
    def run(batches):
        names, weights = model.value
        for batch, texts in text_slices(batches):
            known = np.array([bool(names) and any(map(str.isalpha, t.decode())) for t in texts])
            langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            if known.any():
                buckets, text = _grams(texts)
                sums = np.stack([np.bincount(text, column[buckets], len(texts)) for column in weights.T], axis=1)
                # Neighbouring n-grams depend on each other; dividing by their length tempers the odds.
                odds = np.exp((sums - sums.max(axis=1, keepdims=True)) / sum(SIZES))
                best = sums.argmax(axis=1)
                langs[known] = np.array(names, object)[best[known]]
                scores[known] = (odds.max(axis=1) / odds.sum(axis=1))[known]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["id", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred`` and its ``score`` between 0 and 1.

    Only the text is read.  A text that is null or has no letter, or a model without languages,
    gives ``und`` with score 0.  Ties go to the first language in alphabetical order.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)),
                           f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: crc32 of its id, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == fold, F.lit(False))


def run_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = load(spark, tables_dir, "documents")
    model = train(docs.where(~held_out("doc_id", 4, 2)))
    return identify(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
