"""Prepares a text corpus for training: filter, deduplicate, decontaminate, redact, tokenize.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and returns a
DataFrame; all but the last return documents with the columns they came with.  ``run`` writes every
step's result to the shared folder and gives it to the next one, so a failed run loses one step at
most and no step depends on the memory of another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, decontamination, near_duplicates, quality_rules, secrets
from larder.llm.batches import staged
from larder.tables import load


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which no two rows share: the id, null ids last, and the row's place in the stored table.

    Decisions are matched on it, as ids may be null or repeated.  Rows that are not read straight
    from a table are stored first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = staged(docs, "corpus-rows")
    return docs.select("*", F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("place")).alias("_row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row is not among the rejected ones."""
    return docs.join(rejected.select("_row"), "_row", "left_anti").drop("_row")


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    docs, labels = _placed(docs), load(spark, tables_dir, "labels").withColumnRenamed("doc_id", "_row")
    judged = quality_rules.judge(docs, labels, "_row", label_id="_row.doc_id")
    return _without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    docs = _placed(docs)
    return _without(docs, near_duplicates.near_duplicates(docs, "_row").where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the ``benchmark`` items."""
    docs = _placed(docs)
    found = decontamination.contamination(docs, load(spark, tables_dir, "benchmark"), "_row")
    return _without(docs, found.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by marks and ``n_chars`` brought up to date."""
    clean = secrets.redact(_placed(docs), "_row").drop("_row")
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that are left of ``documents`` after all stages."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
