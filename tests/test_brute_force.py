"""Operators checked against plain-Python versions on small built rows."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from headway.functions.stats import nearest_rank
from headway.operators import graph as G
from headway.operators.dedupe import dedupe_positions
from headway.operators.positions import valid_positions
from headway.operators.sequence import running_max_before, with_previous

from tests.helpers import messages, position


def test_nearest_rank_matches_definition(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(-50, 50)) for g in range(6) for _ in range(rng.randint(1, 40))]
    rows += [(9, 5)] * 7 + [(9, 1)]            # a heavy tie
    df = spark.createDataFrame(rows, "g int, x long")
    got = {r.g: (r.p50, r.p90) for r in df.groupBy("g").agg(
        nearest_rank("x", 0.5).alias("p50"), nearest_rank("x", 0.9).alias("p90")).collect()}
    for g in {r[0] for r in rows}:
        xs = sorted(x for gg, x in rows if gg == g)

        def nr(p):
            return next(v for v in xs if sum(1 for y in xs if y <= v) >= p * len(xs))
        assert got[g] == (nr(0.5), nr(0.9))


def test_dedupe_keeps_first_copy(spark):
    # Made-up republished reports: copies share id and timestamp.
    values = [position(ts="100"), position(ts="100", status="INCOMING_AT"), position(ts="101"),
              position(ts=None), position(ts=None), position(ts="n/a"), position(ts="100", eid="V2")]
    df = valid_positions(messages(spark, values))
    kept = dedupe_positions(df)
    got = sorted((r.kafka_offset, r.id, r.timestamp) for r in kept.collect())
    assert got == [(0, "V1", "100"), (2, "V1", "101"), (3, "V1", None), (4, "V1", None),
                   (5, "V1", "n/a"), (6, "V2", "100")]
    again = dedupe_positions(kept)
    assert sorted(r.kafka_offset for r in again.collect()) == [g[0] for g in got]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 1000)), min_size=1,
                max_size=40, unique_by=lambda t: (t[0], t[1])))
def test_with_previous_matches_sort(spark, rows):
    df = spark.createDataFrame(rows, "k int, t long, v long")
    out = with_previous(df, ["k"], ["t"], F.floor(F.col("t") / 7), ["v"]).collect()
    expect = {}
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    for k, items in by_key.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            expect[(k, t)] = items[i - 1] if i else (None, None)
    assert {(r.k, r.t): (r.prev_t, r.prev_v) for r in out} == expect


def test_running_max_before(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 500)) for i in range(60)]
    df = spark.createDataFrame(rows, "o long, v long")
    out = {r.o: r.m for r in running_max_before(df, "v", ["o"], F.floor(F.col("o") / 9), "m").collect()}
    for i, _ in rows:
        prior = [v for o, v in rows if o < i]
        assert out[i] == (max(prior) if prior else None)


def _random_graph(seed, n=40, m=45):
    rng = random.Random(seed)
    nodes = [f"s{i:02d}" for i in range(n)]
    edges = {(rng.choice(nodes), rng.choice(nodes)) for _ in range(m)}
    return nodes, sorted(e for e in edges if e[0] != e[1])


def test_components_match_union_find(spark):
    nodes, edges = _random_graph(1)
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in nodes:
        groups[find(x)].append(x)
    expect = {x: (min(g), len(g)) for g in groups.values() for x in g}
    nd = spark.createDataFrame([(x,) for x in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component_id, r.component_size) for r in G.connected_components(nd, ed).collect()}
    assert got == expect


def test_pagerank_matches_power_iteration(spark):
    nodes, edges = _random_graph(2, n=25, m=40)
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[x]] for x in nodes if not out[x])
        for a, bs in out.items():
            for b in bs:
                new[idx[b]] += 0.85 * r[idx[a]] / len(bs)
        new += 0.85 * dangling / n
        r = new
    nd = spark.createDataFrame([(x,) for x in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {row.node: row.r for row in G.pagerank(nd, ed, tol=1e-13).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-9


def test_hops_match_bfs(spark):
    nodes, edges = _random_graph(4, n=30, m=50)
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    dist, frontier = {nodes[0]: 0}, [nodes[0]]
    while frontier:
        nxt = []
        for a in frontier:
            for b in adj[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        frontier = nxt
    src = spark.createDataFrame([(nodes[0],)], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    assert {r.node: r.hops for r in G.hop_distances(src, ed).collect()} == dist


def test_running_max_before_small_groups(spark):
    rng = random.Random(8)
    rows = [(i, rng.randint(0, 500)) for i in range(80)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = running_max_before(df, "v", ["o"], F.floor(F.col("o") / 3), "m", fan_out=4).collect()
    out = {r.o: r.m for r in got}
    for i, _ in rows:
        prior = [v for o, v in rows if o < i]
        assert out[i] == (max(prior) if prior else None)
