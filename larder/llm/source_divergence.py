"""How far the word shares of a corpus's sources lie apart, language by language.

Every task indexes its texts in memory in one pass.  When the index is full, it is written as a run
of pages sorted by shard, language and term, and a new one begins (Heinz and Zobel, "Efficient
single-pass index construction for text databases", JASIST 2003).  The pages of a shard come together
in the order of their first terms and are merged through a heap, which holds about one page per run.
Terms that too few texts have are dropped there.

Two sources without a term still differ by a constant, as every term counts a few times more than it
occurs.  So the distance of a pair is that constant for every term, and the terms stream by once to
add, for those that either source has, by how much they differ from it.  All numbers are exact integers.
"""

from __future__ import annotations

import heapq
import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.batches import staged, text_slices
from larder.tables import load

#: Letters and all bytes of non-ASCII characters stay, A-Z as a-z; other bytes part terms.
_TERMS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
#: A share of one, and how often every term counts beyond its occurrences.
WHOLE, EXTRA = 1_000_000_000, 5
#: Shards into which the terms are dealt.
SHARDS = 500


def _runs(memory: int, page: int):
    """Term-sorted runs of the texts' postings, as pages; a run ends when ``memory`` postings are held."""
    def run(batches):
        counts, texts_with = defaultdict(Counter), defaultdict(Counter)
        for batch, texts in text_slices(batches):
            groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            for (lang, source), text in zip(groups, texts, strict=True):
                terms = text.translate(_TERMS).split()
                counts[lang, source].update(terms)
                texts_with[lang].update(set(terms))
            if sum(map(len, counts.values())) >= memory:
                yield from _pages(counts, texts_with, page)
                counts.clear()
                texts_with.clear()
        yield from _pages(counts, texts_with, page)
    return run


def _pages(counts: dict, texts_with: dict, page: int) -> Iterator[pa.RecordBatch]:
    """The index in order of (lang, shard, term), cut into pages of about ``page`` postings of one shard."""
    for lang, texts in texts_with.items():
        postings = defaultdict(list)
        for (other, source), found in counts.items():
            if other == lang:
                for term, n in found.items():
                    postings[term].append((source, n))
        shards = defaultdict(list)
        for term in sorted(postings):
            shards[zlib.crc32(term) % SHARDS].append((term, texts[term], postings[term]))
        pages = []
        for shard, entries in shards.items():
            ends = np.cumsum([len(own) for _, _, own in entries]) // page
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(entries)]
            pages += [(shard, lang, entries[i][0], pickle.dumps(entries[i:j])) for i, j in pairwise(cuts)]
        for i in range(0, len(pages), 100):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*pages[i:i + 100], strict=True), [pa.int32(), pa.string(), pa.binary(), pa.binary()], strict=True)], ["shard", "lang", "first", "entries"])


def _merged(pages: Iterator[tuple]) -> Iterator[tuple]:
    """(shard, lang, term, texts, postings) of all runs in order, from pages sorted by their first entry."""
    heap: list = []

    def step() -> tuple:
        (shard, lang, term), _, at, entries = heap[0]
        if at + 1 < len(entries):
            heapq.heapreplace(heap, ((shard, lang, entries[at + 1][0]), heap[0][1], at + 1, entries))
        else:
            heapq.heappop(heap)
        return shard, lang, term, *entries[at][1:]

    for number, (shard, lang, first, entries) in enumerate(pages):
        while heap and heap[0][0] < (shard, lang, first):
            yield step()
        heapq.heappush(heap, ((shard, lang, first), number, 0, entries))
    while heap:
        yield step()


def _frequencies(least_texts: int):
    """Terms with their number of occurrences by source, of those that ``least_texts`` texts have."""
    def rows(batches):
        for batch in batches:
            yield from zip(batch.column("shard").to_pylist(), [v.encode() for v in batch.column("lang").to_pylist()],
                           batch.column("first").to_pylist(), map(pickle.loads, batch.column("entries").to_pylist()), strict=True)

    def record(kept: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([lang.decode() for lang, _, _ in kept], pa.string()), pa.array([term.decode() for _, term, _ in kept], pa.string()),
            pa.array([list(n) for _, _, n in kept], pa.list_(pa.string())),
            pa.array([list(n.values()) for _, _, n in kept], pa.list_(pa.int64()))], ["lang", "term", "sources", "counts"])

    def run(batches):
        kept, at, total, by_source = [], None, 0, Counter()
        for shard, lang, term, texts, postings in _merged(rows(batches)):
            if (shard, lang, term) != at:
                if total >= least_texts:
                    kept.append((*at[1:], by_source))
                    if len(kept) >= 10_000:
                        yield record(kept)
                        kept = []
                at, total, by_source = (shard, lang, term), 0, Counter()
            total += texts
            for source, n in postings:
                by_source[source] += n
        if at and total >= least_texts:
            kept.append((*at[1:], by_source))
        yield record(kept)
    return run


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * (counts + EXTRA) / totals), worked out three digits at a time, so that no product overflows."""
    rest, share = counts + EXTRA, 0
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def _add_corrections(sums: np.ndarray, n: np.ndarray, share: np.ndarray, without: np.ndarray) -> None:
    """Add to the pairs (a, b) by how much their distance on the terms of a differs from that without any occurrence."""
    for a in range(len(sums)):
        own = np.flatnonzero(n[:, a])
        change = np.abs(share[own] - share[own, a, None]) - np.abs(without - without[a])
        change[:, :a][n[own, :a] > 0] = 0  # terms of both sources count once, for the first
        sums[a] += change.sum(axis=0)


def _streamed(groups, top: int):
    """Corrections of the distance of every two sources, and the ``top`` terms of this task that a source favours most."""
    def tables(batches):
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(languages):
                sources, totals, total = groups.value[lang]
                column = {s: i for i, s in enumerate(sources)}
                own = batch.filter(pa.array(languages == lang))
                step = max(1, 1_000_000 // len(sources))
                for part in (own.slice(start, step) for start in range(0, own.num_rows, step)):
                    found = part.column("sources").to_pylist()
                    n = np.zeros((len(found), len(sources)), np.int64)
                    n[np.repeat(np.arange(len(found)), [len(f) for f in found]), [column[s] for f in found for s in f]] = (
                        part.column("counts").flatten().to_numpy())
                    yield lang, sources, part.column("term").to_pylist(), n, totals, total

    def run(batches):
        pairs: dict[str, np.ndarray] = {}
        best: dict[tuple[str, str], list] = defaultdict(list)
        for lang, sources, terms, n, totals, total in tables(batches):
            share = shares(n, totals)
            _add_corrections(pairs.setdefault(lang, np.zeros((len(sources),) * 2, np.int64)), n, share, shares(np.zeros_like(totals), totals))
            lead = np.where(n > 0, share - shares(n.sum(axis=1), total)[:, None], 0)
            for source, value in zip(sources, lead.T, strict=True):
                least = max(1, np.partition(value, -top)[-top]) if len(value) > top else 1
                best[lang, source] = heapq.nsmallest(top, best[lang, source] + [
                    (-int(value[i]), terms[i].encode()) for i in np.flatnonzero(value >= least)])
        out = [("term", lang, source, term.decode(), -value) for (lang, source), found in best.items() for value, term in found]
        for lang, sums in pairs.items():
            sources, sums = groups.value[lang][0], sums + sums.T
            out += [("pair", lang, sources[a], sources[b], int(sums[a, b])) for a, b in np.argwhere(sums).tolist() if a != b]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out, strict=True) if out else [[]] * 5, [pa.string()] * 4 + [pa.int64()], strict=True)], ["part", "lang", "source", "item", "value"])
    return run


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_texts: int = 30, top: int = 50, memory: int = 500_000, page: int = 20_000) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Terms are runs of letters and non-ASCII characters, with A-Z as a-z; those in fewer than
    ``least_texts`` texts of the language are left out.  A term's share in a source, or in the whole
    language, is counted in billionths, with every term seen five times more than it occurs.

    Rows with ``part`` "pair" hold each other source of the language as ``item`` and as ``value`` the
    sum of the differences between the two sources' shares.  Rows with ``part`` "term" hold the
    ``top`` terms whose share in the source exceeds that in the language most, and by how much.
    ``rank`` counts from 1 by falling value, then by item.

    A null language, source or text counts as empty; sources without terms have pairs too, at a
    distance of 0 if the language has no terms.  Repeated rows count repeatedly, long texts whole.
    An empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = staged(rows.mapInArrow(_runs(memory, page), "shard int, lang string, first binary, entries binary")
                  .repartition("shard").sortWithinPartitions("shard", "lang", "first")
                  .mapInArrow(_frequencies(least_texts), "lang string, term string, sources array<string>, counts array<long>"), "term-frequencies")

    counted = (kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("n"))
               .groupBy("lang", F.col("n.sources").alias("source")).agg(F.sum("n.counts").alias("n")))
    size = F.coalesce("n", F.lit(0)) + EXTRA * F.coalesce("terms", F.lit(0))
    groups = staged(rows.select("lang", "source").distinct().join(counted, ["lang", "source"], "left")
                    .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
                    .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), size.alias("size")), "source-sizes")

    # The result has a row for every two sources of a language, so their list is short beside it.
    known = defaultdict(list)
    for r in groups.where("terms > 0").orderBy("lang", "source").collect():
        known[r["lang"]].append((r["source"], r["size"], r["terms"]))
    sizes = {lang: ([s for s, _, _ in own], np.array([n for _, n, _ in own]), sum(n for _, n, _ in own) - EXTRA * own[0][2] * (len(own) - 1))
             for lang, own in known.items()}
    found = staged(kept.mapInArrow(_streamed(spark.sparkContext.broadcast(sizes), top),
                                   "part string, lang string, source string, item string, value long"), "source-differences")

    without = F.when(F.col("size") > 0, F.expr(f"{WHOLE * EXTRA}L div size")).otherwise(0)
    one = groups.select("lang", "source", "terms", without.alias("without"))
    other = groups.select("lang", F.col("source").alias("item"), without.alias("other"))
    corrections = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (one.join(other, "lang").where("source != item").join(corrections, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * F.abs(F.col("without") - F.col("other")) + F.coalesce("value", F.lit(0))).alias("value")))
    terms = found.where("part = 'term'").select("lang", "source", "part", "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all ``documents``."""
    return source_divergence(load(spark, tables_dir, "documents"))
