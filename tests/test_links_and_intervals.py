"""Connected components, co-occurrence pairs and interval overlaps against brute force on
small made-up graphs and intervals."""

import datetime as dt
import itertools
import random

import pytest
from larder.operators.components import connected_components
from larder.operators.intervals import overlapping_pairs
from larder.operators.pairs import shared_group_pairs


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_chain_star_and_random(spark):
    rnd = random.Random(7)
    edges = [(i, i + 1) for i in range(0, 40)]              # a long chain
    edges += [(100, j) for j in range(101, 160)]             # a star with a hot centre
    edges += [(rnd.randrange(200, 400), rnd.randrange(200, 400)) for _ in range(150)]
    edges += [(500, 500)]                                    # a self-loop only
    nodes = {n for e in edges for n in e}
    want = _union_find([e for e in edges if e[0] != e[1]], nodes)
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_components_with_string_ids(spark):
    edges = [("customer:1", "email:a"), ("profile:9", "email:a"), ("profile:9", "email:b"),
             ("customer:7", "email:b"), ("customer:3", "email:c"), ("profile:2", "email:c")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got["customer:7"] == got["customer:1"] == "customer:1"
    assert got["customer:3"] == got["profile:2"] == "customer:3"


def test_shared_group_pairs(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(12), rnd.randrange(15)) for _ in range(120)]
    rows += rows[:10]  # repeated memberships count once
    groups = {}
    for item, g in set(rows):
        groups.setdefault(g, set()).add(item)
    counts = {}
    for members in groups.values():
        for a, b in itertools.combinations(sorted(members), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = {k: v for k, v in counts.items() if v >= 2}
    df = spark.createDataFrame(rows, "item bigint, g bigint")
    got = {(r.a, r.b): r.shared for r in shared_group_pairs(df, "item", "g").collect()}
    assert got == want


@pytest.mark.parametrize("threshold", [1000, 4, 1])
def test_shared_group_pairs_with_heavy_groups(spark, threshold):
    rnd = random.Random(5)
    rows = [(rnd.randrange(30), rnd.randrange(6)) for _ in range(150)]   # a few large groups
    rows += [(rnd.randrange(30), 10 + rnd.randrange(20)) for _ in range(60)]  # many small ones
    groups = {}
    for item, g in set(rows):
        groups.setdefault(g, set()).add(item)
    counts = {}
    for members in groups.values():
        for a, b in itertools.combinations(sorted(members), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = {k: v for k, v in counts.items() if v >= 2}
    df = spark.createDataFrame(rows, "item bigint, g bigint")
    got = {(r.a, r.b): r.shared for r in shared_group_pairs(df, "item", "g", heavy_threshold=threshold).collect()}
    assert got == want


def test_overlapping_intervals(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2022, 8, 1)
    rows = []
    for i in range(300):
        s = t0 + dt.timedelta(hours=rnd.randrange(0, 24 * 40))
        kind = rnd.random()
        if kind < 0.1:
            e = None
        elif kind < 0.15:
            e = s - dt.timedelta(hours=3)          # empty: returned before rented
        elif kind < 0.2:
            e = s                                  # zero length
        else:
            e = s + dt.timedelta(hours=rnd.randrange(1, 24 * 6))
        rows.append((rnd.randrange(8), i, s, e))
    rows.append((99, 1000, t0, t0 + dt.timedelta(days=1)))
    rows.append((99, 1001, t0 + dt.timedelta(days=1), None))   # touching: no overlap
    big = dt.datetime.max

    def ok(r):
        return r[3] is None or r[3] >= r[2]

    want = set()
    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0] and ok(a) and ok(b) and a[2] < (b[3] or big) and b[2] < (a[3] or big):
            want.add((a[0], min(a[1], b[1]), max(a[1], b[1])))
    df = spark.createDataFrame(rows, "k bigint, id bigint, s timestamp_ntz, e timestamp_ntz")
    got = {(r.k, r.a, r.b) for r in overlapping_pairs(df, "k", "id", "s", "e").collect()}
    assert got == want and len(want) > 10
