"""Language-model scores by logistic context mixing of bit predictors.

A byte is coded as a few binary decisions, by a prefix code made for the corpus.  For every
decision, predictors keyed by the hashed preceding 1, 2, 3 and 5 bytes give the odds that they saw
in training.  A mixer adds the odds with weights that a gate selects (how deep the decision is, and
which of the longer contexts are known), and a last table refines the mixed odds by what followed
such odds before (after Mahoney, "Adaptive weighing of context models for lossless data
compression", 2005).  The probabilities of all decisions multiply to that of the text.

All training texts feed the predictors.  Every sixteenth does so only after it has taught the mixer
online, on contexts as the mixer meets them in new texts.  The tables have a fixed size, so they can be
broadcast whatever the corpus; only frequent words' counts are broadcast, and the rest are joined.
"""

from __future__ import annotations

import heapq
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import staged, text_slices, word_hashes
from larder.llm.languages import held_out
from larder.tables import load

#: Preceding bytes that each predictor looks at, and the bits of its table.
ORDERS = {1: 16, 2: 20, 3: 22, 5: 22}
#: Slots that travel together when tables are summed.
BLOCK = 2**16
#: Gates of the mixer: depth of the decision (up to 12) by knowledge of the two longest contexts.
DEPTHS = 12
GATES = DEPTHS * 4
#: Odds are stored as logarithms in steps of 1/16, from -12 to 12.
STEPS, LIMIT = 16, 12
#: Most words whose counts are broadcast.
FREQUENT_WORDS = 250_000
#: Bits of the number of byte sequences whose probabilities a task remembers.
REMEMBERED = 20
_END = 255  # never occurs in UTF-8


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(length, node, bit) of every byte's decisions, by Huffman's method on smoothed counts."""
    heap = [(float(c) + counts.sum() / 2**14 + 1, i, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    for inner in range(256, 511):
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (inner, 0), (inner, 1)
        heapq.heappush(heap, (a + b, inner, inner))
    paths = []
    for byte in range(256):
        path, node = [], byte
        while node in parent:
            node, bit = parent[node]
            path.append((node - 256, bit))
        paths.append(path[::-1])
    length = np.array([len(p) for p in paths])
    node, bit = np.zeros((2, length.max(), 256), np.uint32)
    for byte, path in enumerate(paths):
        for depth, (n, b) in enumerate(path):
            node[depth, byte], bit[depth, byte] = n, b
    return length, node, bit


def _sequences(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts and one end mark for each, text after text, with the bytes before it.

    A sequence is one number, the earliest byte lowest.  All that the models say of a byte follows from it.
    """
    pad = bytes([_END]) * max(ORDERS)
    data = pad + pad.join([*texts, b""])
    starts = np.repeat(np.arange(len(texts)) * (len(pad) - 1), [len(t) + 1 for t in texts])
    starts += np.arange(len(starts))
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts] & np.uint64(256**(len(pad) + 1) - 1)


def _decisions(sequences: np.ndarray, code):
    """Yields (depth, positions, slots by order, bit) for the last bytes of the sequences.

    Positions come with the longest codes first, so those with a decision at some depth are the first ones.
    """
    length, node, bit = code
    last = max(ORDERS)
    symbol = sequences.view(np.uint8)[last::8]
    position = np.argsort(int(length.max()) - length[symbol].astype(np.uint8), kind="stable")
    data = sequences[position].view(np.uint8)
    symbol = data[last::8]
    deeper = len(symbol) - np.cumsum(np.bincount(length[symbol], minlength=int(length.max()) + 1))
    before = {k: data[last - k::8].astype(np.uint32) for k in range(1, last + 1)}
    contexts = []
    for order in ORDERS:
        context = before[1].copy()
        for k in range(2, order + 1):
            context = context * np.uint32(0x2F0B4C47) + before[k] + np.uint32(k)
        contexts.append(context)
    for depth, count in enumerate(deeper.tolist()):
        if not count:
            return
        active = symbol[:count]
        own, spread = node[depth][active], (node[depth] * np.uint32(0x85EBCA6B))[active]
        slots = []
        for context, bits in zip(contexts, ORDERS.values(), strict=True):
            if bits == 16:
                slot = context[:count] << np.uint32(8)
                slot |= own
            else:
                slot = context[:count] ^ spread
                slot *= np.uint32(0x9E3779B1)
                slot >>= np.uint32(32 - bits)
            slots.append(slot)
        yield depth, position[:count], slots, bit[depth][active]


def _count_words(batches):
    """(kind, key, n): how often each word hash ("w") and byte ("b") occurs; texts and words in all ("n")."""
    total = np.zeros(256, np.int64)
    rows = words = 0
    for _, texts in text_slices(batches, limit=2_000_000):
        found, _ = word_hashes(texts)
        total += np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256)
        rows, words = rows + len(texts), words + len(found)
        keys, n = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(["w"] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])
    yield pa.RecordBatch.from_arrays([pa.array(["b"] * 256 + ["n"] * 2), pa.array([*range(256), 0, 1]),
                                      pa.array([*total.tolist(), rows, words])], ["kind", "key", "n"])


def _count_bits(code):
    """Counts of zeros and ones by predictor and slot, as compressed blocks."""
    def run(batches):
        tables = [np.zeros(2**(bits + 1), np.int32) for bits in ORDERS.values()]
        for _, texts in text_slices(batches, limit=4_000_000):
            # Sequences recur often, so each is taken apart once with the number of its occurrences.
            sequences, times = np.unique(_sequences(texts), return_counts=True)
            times = times.astype(np.int32)
            for start in range(0, len(sequences), 500_000):  # which bounds the memory where few recur
                part = slice(start, start + 500_000)
                for _, position, slots, bit in _decisions(sequences[part], code.value):
                    own = times[part][position]
                    for table, slot in zip(tables, slots, strict=True):
                        np.add.at(table, slot * np.uint32(2) + bit, own)
        for number, table in enumerate(tables):
            for start in range(0, len(table), BLOCK):
                part = table[start:start + BLOCK]
                if part.any():
                    yield _block(number * 1000 + start // BLOCK, part)
    return run


def _block(key: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([zlib.compress(values.tobytes(), 1)], pa.binary())], ["block", "data"])


def _sum_blocks(final: bool):
    """Adds up equal blocks as they arrive; at last, turns counts into the logarithm of the odds."""
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, data in zip(batch.column("block").to_pylist(), batch.column("data").to_pylist(), strict=True):
                values = np.frombuffer(zlib.decompress(data), np.int32).astype(np.int64)
                sums[key] = sums[key] + values if key in sums else values
        for key, values in sums.items():
            if final:
                zeros, ones = values[::2], values[1::2]
                odds = np.log((ones + 0.3) / (zeros + 0.3)) * STEPS
                odds = np.where((zeros + ones > 0) & (np.abs(odds) < 1), 1, odds)  # zero stands for an unknown slot
                yield _block(key, np.clip(np.rint(odds), -127, 127).astype(np.int8))
            else:
                yield _block(key, np.minimum(values, 2**31 - 1).astype(np.int32))
    return run


def _inputs(tables, depth: int, slots: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The gate of each decision and the predictors' odds."""
    odds = [table.take(slot) for table, slot in zip(tables, slots, strict=True)]  # faster than table[slot]
    gate = min(depth, DEPTHS - 1) * 4 + 2 * (odds[-1] != 0) + (odds[-2] != 0)
    return gate, odds


_WIDTH = len(ORDERS) + 1
_BUCKETS = 2 * LIMIT + 1


def _learn_mixer(model):
    """Online Newton steps on the mixer's weights; yields sums to average them over tasks.

    Row 0 holds each gate's curvature, row 1 curvature times weights, row 2 the outcomes by mixed odds.
    """
    def run(batches):
        code, tables = model.value
        weights = np.full((GATES, _WIDTH), 0.35)
        weights[:, -1] = 0
        curvature = np.tile(np.eye(_WIDTH) * 50, (GATES, 1, 1))
        outcomes = np.zeros((GATES, _BUCKETS, 2))
        for _, texts in text_slices(batches, limit=100_000):
            for depth, _, slots, bit in _decisions(_sequences(texts), code):
                gate, odds = _inputs(tables, depth, slots)
                for g in np.flatnonzero(np.bincount(gate)):
                    own = np.flatnonzero(gate == g)
                    x = np.stack([*[o[own] / STEPS for o in odds], np.ones(len(own))], axis=1)
                    mixed = np.clip(x @ weights[g], -LIMIT, LIMIT)
                    p = 1 / (1 + np.exp(-mixed))
                    bucket = (np.rint(mixed).astype(int) + LIMIT) * 2 + bit[own]
                    outcomes[g] += np.bincount(bucket, minlength=2 * _BUCKETS).reshape(-1, 2)
                    curvature[g] += (x * (p * (1 - p))[:, None]).T @ x
                    weights[g] += np.linalg.solve(curvature[g], x.T @ (bit[own] - p))
        values = np.concatenate([curvature.ravel(), np.einsum("gij,gj->gi", curvature, weights).ravel(), outcomes.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])
    return run


def _costs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(weights, log10 probability of a 0 or 1 by gate and mixed odds) from the mixers' sums."""
    a, b = GATES * _WIDTH**2, GATES * _WIDTH
    curvature = values[:a].reshape(GATES, _WIDTH, _WIDTH)
    weights = np.stack([np.linalg.solve(c, v) for c, v in zip(curvature, values[a:a + b].reshape(GATES, _WIDTH), strict=True)])
    outcomes = values[a + b:].reshape(GATES, _BUCKETS, 2)
    grid = np.arange(-LIMIT * STEPS, LIMIT * STEPS + 1) / STEPS
    p = 1 / (1 + np.exp(-grid))
    centre = 1 / (1 + np.exp(-np.arange(-LIMIT, LIMIT + 1)))
    # How much more often ones followed than the odds said, in log odds, between the bucket centres.
    shift = np.log((outcomes[..., 1] + 30 * centre) / (outcomes[..., 0] + 30 * (1 - centre))) - np.arange(-LIMIT, LIMIT + 1)
    refined = np.stack([grid + np.interp(grid, np.arange(-LIMIT, LIMIT + 1), s) for s in shift])
    p = (p + 1 / (1 + np.exp(-refined))) / 2
    return weights, np.log10(np.stack([1 - p, p], axis=-1)).astype(np.float32)


def _coster(code, tables, weights, costs):
    """A function from sequences to the log10 probabilities of their last bytes.

    The models no longer change, so it remembers the sequences that it met last and works out only others.
    """
    weights, flat = weights.astype(np.float32), costs.ravel()
    width = np.int64(costs.shape[1])
    offset = weights[:, -1] * np.float32(STEPS) + np.float32(LIMIT * STEPS + 0.5)
    weights = weights[:, :-1].T.copy().T
    known, remembered = np.full(2**REMEMBERED, 2**64 - 1, np.uint64), np.zeros(2**REMEMBERED)

    def work_out(sequences: np.ndarray) -> np.ndarray:
        spent = np.zeros(len(sequences))
        for depth, position, slots, bit in _decisions(sequences, code):
            gate, odds = _inputs(tables, depth, slots)
            order = position if depth == 0 else order
            mixed = offset[gate]
            for i, o in enumerate(odds):
                mixed += weights[:, i][gate] * o
            np.clip(mixed, 0, 2 * LIMIT * STEPS, out=mixed)
            spent[:len(mixed)] += flat.take((gate * width + mixed.astype(np.int64)) * 2 + bit)
        cost = np.empty(len(spent))
        cost[order] = spent
        return cost

    def run(sequences: np.ndarray) -> np.ndarray:
        place = ((sequences * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - REMEMBERED)).view(np.int64)
        cost = remembered.take(place)
        new = np.flatnonzero(known.take(place) != sequences)
        if len(new):
            cost[new] = work_out(sequences[new])
            known[place[new]], remembered[place[new]] = sequences[new], cost[new]
        return cost
    return run


def _score(model):
    def run(batches):
        *mixer, keys, logs = model.value
        costs = _coster(*mixer)
        for batch, texts in text_slices(batches, limit=250_000):
            sizes = np.array([len(t) + 1 for t in texts])
            cost = costs(_sequences(texts))
            words, bounds = word_hashes(texts)
            at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
            frequent = keys[at] == words if len(keys) else np.zeros(len(words), bool)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            rare = np.flatnonzero(~frequent)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array(np.diff(bounds).astype(np.int64)), pa.array((sizes - 1).astype(np.int64)),
                pa.array(np.add.reduceat(cost, np.cumsum(sizes) - sizes)),
                pa.array(np.bincount(text[frequent], logs[at[frequent]] if len(keys) else None, len(texts)).astype(float)),
                pa.array(np.bincount(text[frequent], minlength=len(texts)).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(words[rare].view(np.int64)))],
                ["id", "held_out", "n_words", "n_bytes", "score", "log_counts", "n_frequent", "rare"])
    return run


def _counts(texts: DataFrame, code) -> DataFrame:
    """The predictors' counts over all ``texts``, as blocks summed in two steps."""
    shared = texts.sparkSession.sparkContext.broadcast(code)
    counted = texts.mapInArrow(_count_bits(shared), "block int, data binary")
    # First sums within groups of tasks, so that no task reads a block from all others.
    groups = max(1, math.isqrt(texts.rdd.getNumPartitions()))
    grouped = counted.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(groups))).repartition("part", "block").select("block", "data")
    counts = staged(grouped.mapInArrow(_sum_blocks(False), "block int, data binary"), "context-counts")
    shared.destroy()
    return counts


def _tables(counts: DataFrame) -> list[np.ndarray]:
    """The predictors' log odds from blocks of counts."""
    tables = [np.zeros(2**bits, np.int8) for bits in ORDERS.values()]
    for key, data in counts.repartition("block").mapInArrow(_sum_blocks(True), "block int, data binary").collect():
        start = key % 1000 * (BLOCK // 2)
        tables[key // 1000][start:start + BLOCK // 2] = np.frombuffer(zlib.decompress(data), np.int8)
    return tables


def score(docs: DataFrame, held_out_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its log10 probability under models learned from the others.

    Rows where ``held_out_col`` is true are not learned from.  ``score`` is the mixing model's log10
    probability of the whole text and its end, and ``bits_per_byte`` the same as a rate.
    ``base_score`` is that of a word model with add-one smoothing, in which a text is its words
    (A-Z lower-cased, parted by ASCII white space) and one end; ``n_tokens`` counts them, ``n_known``
    those seen in training, and ``train_tokens`` all tokens of the training texts.

    Null texts are empty and score as an immediate end.  Repeated rows count repeatedly in training.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(held_out_col), F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    training = rows.where("not held_out")
    counted = staged(training.select("text").mapInArrow(_count_words, "kind string, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "word-counts")
    small = {(kind, key): n for kind, key, n in counted.where("kind != 'w'").collect()}
    code = prefix_code(np.array([small.get(("b", i), 0) for i in range(255)] + [small.get(("n", 0), 0)]))
    texts = small.get(("n", 0), 0)
    words = counted.where("kind = 'w'")

    teaches = F.pmod(F.crc32(F.concat(F.lit("mixer"), F.coalesce(F.col("id").cast("string"), F.lit("")))), F.lit(16)) == 0
    counts = _counts(training.where(~teaches).select("text"), code)
    shared = spark.sparkContext.broadcast((code, _tables(counts)))
    sums = (training.where(teaches).select("text")
            .mapInArrow(_learn_mixer(shared), "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    shared.destroy()
    values = sums["value"].to_numpy()
    if not len(values):  # nothing to learn from: the plain mean of the predictors
        values = np.concatenate([np.tile(np.eye(_WIDTH), (GATES, 1, 1)).ravel(), np.tile([0.35] * (_WIDTH - 1) + [0], GATES),
                                 np.zeros(GATES * _BUCKETS * 2)])
    weights, costs = _costs(values)
    tables = _tables(counts.unionByName(_counts(training.where(teaches).select("text"), code)))

    # Words are frequent from the power of two on that leaves no more than FREQUENT_WORDS.
    level, distinct, least = F.floor(F.log2("n")).cast("int"), 0, 62
    by_level = dict(words.groupBy(level.alias("level")).count().collect())
    for at in sorted(by_level, reverse=True):
        if distinct + by_level[at] > FREQUENT_WORDS:
            break
        distinct, least = distinct + by_level[at], at
    frequent = words.where(F.col("n") >= F.lit(2**least)).select("key", "n").toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    logs = np.log10(frequent["n"].to_numpy(np.float64)[order] + 1)

    id_type = rows.schema["id"].dataType.simpleString()
    scored = staged(rows.mapInArrow(
        _score(spark.sparkContext.broadcast((code, tables, weights, costs, keys[order], logs))),
        f"id {id_type}, held_out boolean, n_words long, n_bytes long, score double, log_counts double, n_frequent long, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words.where(F.col("n") < F.lit(2**least)).select("key", "n"), "key")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count(F.lit(1)).alias("n_rare")))
    train_tokens = small.get(("n", 1), 0) + texts
    total = math.log10(train_tokens + sum(by_level.values()) + (texts > 0) + 1)
    n_tokens = F.col("n_words") + 1
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(texts + 1) - n_tokens * total).alias("base_score"),
        "score", (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents`` under models learned from six sevenths of them."""
    docs = load(spark, tables_dir, "documents")
    return score(docs.select("doc_id", "text", held_out("doc_id", 7, 2).alias("apart")), "apart")
