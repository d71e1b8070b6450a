"""Near-duplicate groups by a chosen-path similarity join over word shingles.

Documents with equal shingle sets form a class, and only classes are compared.  Every class has
a sketch of min-hash tokens.  Each of several independent trees sends a class to the node named
by one sketch token; nodes that are still large send their members on by further tokens, chosen
by the node's own path, so similar sets stay together while others part (Christiani and Pagh,
"Set similarity search beyond MinHash", STOC 2017).  Inside a small node all sketches are
compared, then the promising members' full shingle sets, and only links that hold on the full
sets are kept.  Connected components of the links are the groups.

Every large node has two ways on, so two sets at the similarity limit of 0.8 meet in a given tree
with a chance of about 0.75 at any node size, hence in one of the ten trees with a chance of about
0.999999; the comparison of sketches then misses about 4 in 100,000 such links.  A node that keeps over half of the members of the node above it is not divided further,
as its members agree in many tokens.  It is dealt into blocks that share a set of hubs, which joins
most members of a large group; then every pair of blocks that still holds members of different
components is compared in a task of its own, so all members of the node meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import run_hashes, staged, text_slices, word_hashes
from larder.operators.components import star_forest
from larder.tables import load

#: Min-hash tokens per sketch, and the odd multipliers that order the shingles for each.
SKETCH = 64
MULTIPLIERS = np.random.default_rng(20).integers(1, 2**31, SKETCH).astype(np.uint32) * np.uint32(2) + np.uint32(1)
#: Estimated similarities err by 0.05 (one deviation); so much below the limit is still checked.
MARGIN = 0.2
#: Size of the table that tells which texts' full sets may be needed.  Other texts are not shuffled; with a
#: crowded table a few more are, and the join on set keys leaves them out.
FILTER_BITS = 2**26


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words is one run; one without words gives an empty set.
    """
    words, bounds = word_hashes(texts)
    runs = run_hashes(words, size)
    sets = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= size:
            own = runs[start:stop - size + 1].copy()
            own.sort()
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(run_hashes(words[start:stop], stop - start) ^ np.uint64(stop - start) if stop > start
                        else np.empty(0, np.uint64))
    return sets


def _key(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _sketches(sets: list[np.ndarray]) -> list[np.ndarray | None]:
    """The smallest shingle under each of the orders, per set; None for an empty set."""
    full = [i for i, s in enumerate(sets) if len(s)]
    out: list[np.ndarray | None] = [None] * len(sets)
    if full:
        tokens = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])[:-1]])
        table = np.stack([np.minimum.reduceat(tokens * m, starts) for m in MULTIPLIERS], axis=1).view(np.int32)
        for i, row in zip(full, table, strict=True):
            out[i] = row
    return out


def _describe(size: int):
    def run(batches):
        for batch, texts in text_slices(batches):
            sets = shingle_sets(texts, size)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_key(s) for s in sets], pa.binary()),
                pa.array(_sketches(sets), pa.list_(pa.int32()))], ["id", "n_shingles", "set_key", "sketch"])
    return run


def _full_sets(size: int, wanted):
    """Keys and shingles of the texts whose ``place`` is set in the bits of ``wanted``."""
    def run(batches):
        for batch in batches:
            place = batch.column("place").to_numpy()
            asked = np.frombuffer(wanted.value, np.uint8)[place >> 3] >> (place & 7).astype(np.uint8) & 1
            for _, texts in text_slices([batch.filter(pa.array(asked == 1))]):
                sets = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays([
                    pa.array([_key(s) for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "shingles"])
    return run


def _marked(ids: DataFrame) -> bytes:
    """A table of FILTER_BITS bits in which the place of every id is set.

    Its parts come in one job: they are 2048 at most, of 4 KB each, whatever the number of ids.
    """
    bits, part = bytearray(FILTER_BITS // 8), 2**15
    marks = ids.select(_place("id").alias("place")).groupBy(F.expr(f"place div {part}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % part).alias("bits"))
    for number, found in marks.collect():
        bits[number * part // 8:(number + 1) * part // 8] = found
    return bytes(bits)


def _place(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each node, from batches sorted by node; a node may span batches."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        nodes = table.column("node").to_numpy()
        cuts = np.flatnonzero(nodes[1:] != nodes[:-1]) + 1
        if len(cuts):
            yield from _cut(table.slice(0, cuts[-1]), [0, *cuts.tolist()])
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None:
        yield rest.combine_chunks()


def _cut(table: pa.Table, cuts: list[int]) -> Iterator[pa.Table]:
    table = table.combine_chunks()
    for start, stop in zip(cuts, cuts[1:], strict=False):
        yield table.slice(start, stop - start)


def _promising(percent: int):
    """Members of a node whose sketch comes near the limit with that of a member of another component."""
    least = int((percent / 100 - MARGIN) * SKETCH)

    def run(batches):
        nodes, keys = [], []
        for table in _nodes(batches):
            m = table.num_rows
            if m < 2:
                continue
            sketch = table.column("sketch").combine_chunks()
            sketch = (sketch.chunk(0) if isinstance(sketch, pa.ChunkedArray) else sketch).flatten().to_numpy().reshape(m, SKETCH)
            equal = np.zeros((m, m), np.uint8)
            for column in sketch.T:
                equal += column[:, None] == column[None, :]
            component = table.column("component").to_numpy()
            equal[component[:, None] == component[None, :]] = 0
            near = np.flatnonzero(equal.max(axis=1) >= least)
            if len(near):
                node, member = table.column("node")[0].as_py(), table.column("set_key").to_pylist()
                nodes += [node] * len(near)
                keys += [member[i] for i in near]
            if len(keys) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(keys, pa.binary())], ["node", "set_key"])
                nodes, keys = [], []
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(keys, pa.binary())], ["node", "set_key"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix: 100 * size of the intersection >= percent * size of the union.

    Shingles are compared by ranges of their values and rows by slices, so that beside the sets and
    one number per pair only small tables are held.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    # Single precision counts exactly up to 2**24.
    common = np.zeros((m, m), np.float32 if sizes.max() < 2**24 else np.float64)
    ranges = int(sizes.sum()) // 1_000_000 + 1
    edges = np.array([2**64 * i // ranges for i in range(1, ranges)], np.uint64)
    cuts = np.stack([np.concatenate([[0], np.searchsorted(s, edges), [len(s)]]) for s in sets])
    for start, end in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        _, column, times = np.unique(np.concatenate([s[i:j] for s, i, j in zip(sets, start, end, strict=True)]), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(m), end - start), times[column] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        columns = int(column[-1]) + 1 if len(column) else 0
        width = min(max(1, columns), max(1, 2_000_000 // m))
        for first in range(0, columns, width):
            i, j = np.searchsorted(column, [first, first + width])
            part = np.zeros((m, width), np.float32)
            part[row[i:j], column[i:j] - first] = 1
            common += part @ part.T
    near = np.empty((m, m), bool)
    for i in range(0, m, 100):
        near[i:i + 100] = 100 * common[i:i + 100].astype(float) >= percent * (sizes[i:i + 100, None] + sizes - common[i:i + 100])
    return near


def _links(percent: int):
    """Links that join the members of a node into its components: each to the smallest key."""
    def run(batches):
        for table in _nodes(batches):
            if table.num_rows < 2:
                continue
            keys = table.column("set_key").to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            near = linked(sets, percent)
            a, b, left = [], [], np.ones(len(keys), bool)
            while left.any():
                first = int(np.argmax(left))
                reached, front = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
                front[first] = True
                while front.any():
                    reached |= front
                    front = near[front].any(axis=0) & ~reached
                left &= ~reached
                members = np.flatnonzero(reached)
                if len(members) > 1:
                    centre = min(keys[i] for i in members)
                    b += [keys[i] for i in members if keys[i] != centre]
                    a += [centre] * (len(b) - len(a))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["src", "dst"])
    return run


def _divided(classes: DataFrame, trees: int, node_size: int) -> tuple[DataFrame, DataFrame]:
    """(node, set_key, size, tree) of the nodes of at most ``node_size`` members, and of larger ones whose members are alike."""
    members = classes.select("set_key", F.posexplode(F.slice("sketch", 1, trees)).alias("tree", "token")).select(
        F.xxhash64("tree", "token").alias("node"), "set_key", F.array("tree").alias("path"), F.lit(2**62).alias("above"))
    small, alike = [], []
    while True:
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        members = staged(members.join(sizes, "node"), "near-duplicate-nodes")
        large, stays = F.col("size") > node_size, F.col("size") > F.col("above") / 2
        small.append(members.where(~large).select("node", "set_key", "size", F.col("path")[0].alias("tree")))
        alike.append(members.where(large & stays).select("node", "set_key", "size", F.col("path")[0].alias("tree")))
        members = members.where(large & ~stays)
        if members.isEmpty():
            return reduce(DataFrame.unionByName, small), reduce(DataFrame.unionByName, alike)
        # Two ways on, each by a token that the path has not used.
        unused = F.array_except(F.sequence(F.lit(0), F.lit(SKETCH - 1)), "path")
        place = F.pmod(F.pmod(F.xxhash64("node"), F.size("unused")) + F.col("way") * F.ceil(F.size("unused") / 2), F.size("unused"))
        members = (members.select("node", "set_key", "path", "size", unused.alias("unused"), F.explode(F.array(F.lit(0), F.lit(1))).alias("way"))
                   .withColumn("position", F.get("unused", place.cast("int")))
                   .join(classes.select("set_key", "sketch"), "set_key")
                   .select(F.xxhash64("node", "way", F.get("sketch", "position")).alias("node"), "set_key",
                           F.array_append("path", F.col("position")).alias("path"), F.col("size").alias("above")))


def _with_hubs(alike: DataFrame, node_size: int) -> DataFrame:
    """Large nodes in blocks of about ``node_size`` members, with about 32 hubs in every block."""
    blocks = F.ceil(F.col("size") / node_size)
    place = F.pmod(F.xxhash64("set_key", "node"), F.col("size"))
    block = F.explode(F.when(place < 32, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(place, blocks))))
    return alike.withColumn("block", block).select(F.xxhash64("node", "block").alias("node"), "set_key", "tree")


def _block_pairs(alike: DataFrame, groups: DataFrame, node_size: int) -> DataFrame:
    """Pairs of blocks in which all members of a large node meet that are not in one component yet.

    The largest component of a node has blocks of its own, which need not meet each other.
    """
    held = alike.join(groups, "set_key", "left").withColumn("component", F.xxhash64(F.coalesce("component", "set_key")))
    largest = (held.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("node").agg(F.max(F.struct("n", "component")).alias("largest")))
    first, rest = F.ceil(F.col("largest.n") / node_size), F.ceil((F.col("size") - F.col("largest.n")) / node_size)
    own, place = F.col("component") == F.col("largest.component"), F.xxhash64("set_key", "node")
    return (held.join(largest, "node").where(F.col("size") > F.col("largest.n"))
            .select("node", "set_key", "component", own.alias("own"), first.alias("first"), (first + rest - 1).alias("last"),
                    F.when(own, F.pmod(place, first)).otherwise(first + F.pmod(place, rest)).alias("block"))
            .withColumn("other", F.explode(F.sequence(F.when(F.col("own"), F.col("first")).otherwise(F.lit(0).cast("long")), "last")))
            .where("other != block")
            .select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "set_key", "component"))


def _compared(rows: DataFrame, classes: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (src, dst) between the members of each node that hold on the full shingle sets."""
    near = (members.join(classes.select("set_key", "sketch"), "set_key")
            .repartition("node").sortWithinPartitions("node")
            .mapInArrow(_promising(percent), "node long, set_key binary").checkpoint())
    wanted = _marked(near.select("set_key").distinct().join(classes, "set_key").select(F.col("first_id").alias("id")))
    sets = (rows.select(_place("id").alias("place"), "text")
            .mapInArrow(_full_sets(shingle, rows.sparkSession.sparkContext.broadcast(wanted)), "set_key binary, shingles binary")
            .dropDuplicates(["set_key"]))
    return (near.join(sets, "set_key").repartition("node").sortWithinPartitions("node")
            .mapInArrow(_links(percent), "src binary, dst binary").checkpoint())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, trees: int = 10, node_size: int = 1000) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``kept``.

    Words are runs without ASCII white space, A-Z lower-cased; a document is its set of
    ``shingle``-word runs.  Two documents are linked if their sets overlap by ``percent`` percent
    or more.  ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that has it.

    Null, empty or blank texts have no shingles and are linked with nothing; a text with fewer
    words is one shingle.  Repeated rows are copies of each other: each stays a row, and those
    with the component's id are kept.  A null id never names a component that has another id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    described = staged(rows.mapInArrow(
        _describe(shingle), f"id {id_type}, n_shingles long, set_key binary, sketch array<int>"), "near-duplicate-sketches")
    classes = staged(described.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.first("sketch").alias("sketch")), "near-duplicate-classes")

    small, alike = _divided(classes, trees, node_size)
    members = small.select("node", "set_key", "tree").unionByName(_with_hubs(alike, node_size))
    members = members.withColumn("component", F.xxhash64("set_key"))
    # The first tree finds most links.  Members that it links to the same one need not meet in the others.
    links = _compared(rows, classes, members.where("tree = 0"), shingle, percent)
    same = links.groupBy(F.col("dst").alias("set_key")).agg(F.xxhash64(F.min("src")).alias("centre"))
    others = members.where("tree > 0").join(same, "set_key", "left").withColumn("component", F.coalesce("centre", "component"))
    links = links.unionByName(_compared(rows, classes, others, shingle, percent))
    groups = star_forest(links).withColumnRenamed("node", "set_key")
    if not alike.isEmpty():
        pairs = _block_pairs(alike, groups, node_size).checkpoint()
        if not pairs.isEmpty():
            links = _compared(rows, classes, pairs, shingle, percent)
            joined = groups.select(F.col("component").alias("src"), F.col("set_key").alias("dst"))
            groups = star_forest(links.unionByName(joined)).withColumnRenamed("node", "set_key")
    groups = groups.withColumnRenamed("component", "root")
    rooted = classes.select("set_key", "first_id").join(groups, "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("set_key", "component_id")
    component = F.coalesce("component_id", "id")
    return described.select("id", "n_shingles", "set_key").join(components, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 percent of their three-word shingles."""
    return near_duplicates(load(spark, tables_dir, "documents"), shingle=3, percent=85)
