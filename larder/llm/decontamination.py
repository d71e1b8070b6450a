"""Benchmark decontamination by winnowed fingerprints.

Both sides keep the smallest hash of a six-word run in every sliding group of five such runs
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).  A shared span of ten words always
holds one whole group, so it always shares a fingerprint.  Documents and benchmark items are
joined on fingerprints, and each hit is extended to the ten-word windows around it, which are
joined in turn with the items' windows.

Almost no document fingerprint occurs in a benchmark.  A bit table of fixed size, filled from the
benchmark's fingerprints, drops most of the others before the join; it lets every shared one pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import run_hashes, staged, text_slices, word_hashes, word_table
from larder.tables import load

#: Words of a window; of a fingerprinted run; and runs that a window holds.
WINDOW, RUN = 10, 6
GROUP = WINDOW - RUN + 1
#: Bits of the table that prefilters document fingerprints (1 MB).
FILTER_BITS = 2**23
#: Words are runs of letters, digits and all non-ASCII characters.
ALPHANUMERIC = word_table(bytes(c for c in range(128) if not chr(c).isalnum()))

_HIT = "struct<fingerprint: long, start: int, size: int, window: long>"
_HIT_TYPE = pa.list_(pa.struct([("fingerprint", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                                ("window", pa.int64())]))


def _runs_inside(words: np.ndarray, room: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size``-word runs by start position; the largest value where the text ends."""
    out = np.full(len(words), np.uint64(2**64 - 1))
    runs = run_hashes(words, size)
    fits = room[:len(runs)] >= size
    out[:len(runs)][fits] = runs[fits]
    return out


def _winnowed(runs: np.ndarray) -> np.ndarray:
    """Marks every run that is the smallest of a group of GROUP consecutive ones (ties: all)."""
    if not len(runs):
        return np.zeros(0, bool)
    most = np.uint64(2**64 - 1)
    padded = np.concatenate([np.full(GROUP - 1, most), runs, np.full(GROUP - 1, most)])
    lowest = np.lib.stride_tricks.sliding_window_view(padded, GROUP).min(axis=1)
    lowest[lowest == most] = 0
    return (np.lib.stride_tricks.sliding_window_view(lowest, GROUP).max(axis=1) == runs) & (runs != most)


def _hits(words: np.ndarray, bounds: np.ndarray, short: list[int], passes) -> tuple[np.ndarray, ...]:
    """(text, fingerprint, start, size, window) of every window that may be shared.

    ``passes`` tells which fingerprints to keep.  Windows of ``short`` sizes stand for items with
    fewer than WINDOW words and are their own fingerprints.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    room, place = bounds[1:][text] - np.arange(len(words)), np.arange(len(words)) - bounds[:-1][text]
    found = []
    runs = _runs_inside(words, room, RUN)
    at = np.flatnonzero(_winnowed(runs))
    at = at[passes(runs[at])]
    starts = (at[:, None] - np.arange(GROUP)).ravel()
    prints = np.repeat(runs[at], GROUP)
    fits = (np.tile(np.arange(GROUP), len(at)) <= np.repeat(place[at], GROUP))
    starts, prints = starts[fits], prints[fits]
    fits = room[starts] >= WINDOW
    starts, prints = starts[fits], prints[fits]
    found.append((starts, prints, WINDOW, _windows(words, starts)))
    for size in short:
        runs = _runs_inside(words, room, size)
        at = np.flatnonzero((runs != np.uint64(2**64 - 1)) & passes(runs))
        found.append((at, runs[at], size, runs[at]))
    starts = np.concatenate([f[0] for f in found])
    return (text[starts], np.concatenate([f[1] for f in found]).view(np.int64), place[starts].astype(np.int32),
            np.concatenate([np.full(len(f[0]), f[2], np.int32) for f in found]),
            np.concatenate([f[3] for f in found]).view(np.int64))


def _windows(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.empty(0, np.uint64)
    return run_hashes(words[(starts[:, None] + np.arange(WINDOW)).ravel()], WINDOW)[::WINDOW]


def _scan(short: list[int], bits):
    def passes(prints: np.ndarray) -> np.ndarray:
        slot = prints & np.uint64(FILTER_BITS - 1)
        table = bits.value
        return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def run(batches):
        for batch, texts in text_slices(batches):
            words, bounds = word_hashes(texts, ALPHANUMERIC)
            text, *columns = _hits(words, bounds, short, passes)
            order = np.argsort(text, kind="stable")
            hits = pa.StructArray.from_arrays([pa.array(c[order]) for c in columns], fields=list(_HIT_TYPE.value_type))
            offsets = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), hits).cast(_HIT_TYPE)], ["id", "n_words", "hits"])
    return run


def _item_windows(batches):
    """Every window of a benchmark item with its fingerprints; a short item is one window."""
    for batch, texts in text_slices(batches):
        words, bounds = word_hashes(texts, ALPHANUMERIC)
        sizes = np.diff(bounds)
        text, prints, _, size, windows = _hits(words, bounds, sorted({int(s) for s in sizes if 0 < s < WINDOW}),
                                                 lambda prints: np.ones(len(prints), bool))
        own = (size == WINDOW) | (size == sizes[text])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(text[own])), pa.array(prints[own]), pa.array(size[own]), pa.array(windows[own])],
            ["item", "fingerprint", "size", "window"])


def _filter_table(spark: SparkSession, fingerprints: DataFrame):
    """The bit table of all fingerprints, as a broadcast of FILTER_BITS bits whatever their number."""
    slot = F.col("fingerprint").bitwiseAND(FILTER_BITS - 1)
    words = fingerprints.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(fingerprint & 63 as int)))").alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words:
        table[word] = bits
    return spark.sparkContext.broadcast(table.view(np.uint64))


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the (start, size) spans."""
    def add(state, span):
        end = span["start"] + span["size"]
        return F.struct((state["words"] + F.greatest(F.lit(0), end - F.greatest(state["end"], span["start"]))).alias("words"),
                        F.greatest(state["end"], end).alias("end"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add)["words"]


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A window
    is ten consecutive words of a benchmark item, or the whole of a shorter item.  ``n_hit``
    counts document words inside any occurrence of a window, and ``items`` lists the ids (as
    sorted strings) of the items whose windows occur.

    Null and empty texts have no words and match nothing, on either side.  Repeated documents
    are separate rows with equal results; repeated items count once by id.  An item without an
    id makes words count as hit but is not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    windows = staged(items.mapInArrow(_item_windows, "item string, fingerprint long, size int, window long"),
                     "benchmark-windows")
    short = sorted(r[0] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect())
    fingerprints = windows.select("fingerprint").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    scanned = staged(rows.mapInArrow(_scan(short, _filter_table(spark, fingerprints)),
                                     f"id {id_type}, n_words long, hits array<{_HIT}>")
                     .withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")

    shared = (scanned.where(F.size("hits") > 0).select("row", F.inline("hits"))
              .join(fingerprints, "fingerprint").select("row", "start", "size", "window").distinct())
    owners = windows.groupBy("window", "size").agg(F.array_sort(F.collect_set("item")).alias("owners"))
    found = shared.join(owners, ["window", "size"]).groupBy("row").agg(
        _covered(F.collect_list(F.struct("start", "size"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return scanned.select("row", "id", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in each of ``documents``, as counts and a digest of the item ids."""
    found = contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
