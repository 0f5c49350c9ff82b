"""Graph jobs over the stop network, as iterative DataFrame programs.

Each round is a few joins and aggregations; the round's result is cut from
its lineage with ``checkpoint()`` into the session's checkpoint folder, so
plans stay small and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window, functions as F

from headway.operators.schedule import sequence_number
from headway.functions.time import service_seconds


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def schedule_links(stop_times: DataFrame) -> DataFrame:
    """(src, dst) for consecutive distinct integer sequences of every trip,
    from the lower to the higher sequence, each distinct pair once."""
    rows = (stop_times.select("trip_id", sequence_number().alias("seq"), "stop_id")
            .filter(F.col("seq").isNotNull()).distinct())
    ranked = rows.withColumn("r", F.dense_rank().over(Window.partitionBy("trip_id").orderBy("seq")))
    a = ranked.select("trip_id", "r", F.col("stop_id").alias("src"))
    b = ranked.select("trip_id", (F.col("r") - 1).alias("r"), F.col("stop_id").alias("dst"))
    return a.join(b, ["trip_id", "r"]).select("src", "dst").distinct()


def stop_nodes(stop_times: DataFrame) -> DataFrame:
    return stop_times.select(F.col("stop_id").alias("node")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node that has a link to another one:
    the smallest node of its undirected component.  Alternates large-star and
    small-star rounds (Kiveris et al., 2014), which need a logarithmic number
    of rounds rather than the diameter, until one leaves the edges as they
    were.  Then every edge leads from a node to its smallest node."""
    edges = _cut(links.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        edges = _cut(_small_star(_large_star(edges)))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")).distinct())


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component
    and the component's size."""
    labelled = nodes.join(component_labels(links), "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id")


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal for equal sets."""
    wide = "decimal(38,0)"
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast(wide)),
                           F.sum(F.xxhash64("v", "u", F.lit(1)).cast(wide))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = both.join(m, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
    m = oriented.groupBy("a").agg(F.min("b").alias("m"))
    leaves = oriented.join(m, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    centre = m.select(F.col("a").alias("x"), F.col("m").alias("y"))
    out = leaves.unionByName(centre).filter(F.col("x") != F.col("y"))
    return out.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct()


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             check_every: int = 10) -> DataFrame:
    """PageRank with the rank of nodes without out-links spread evenly over
    all nodes; iterates until one round changes the ranks by less than
    ``tol`` in total (L1).

    The spread goes through one virtual node: every node without out-links
    links to it, and it links to every node with weight 1/N.  A round is
    then one join of the rank table with the weighted links and one
    aggregation; the virtual node carries the previous round's dangling
    total, which leaves the fixed point unchanged.
    """
    n = nodes.count()
    edges = links.filter(F.col("src") != F.col("dst")).distinct()
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    real = edges.join(outdeg, "src").select(F.lit(False).alias("sv"), "src", F.lit(False).alias("dv"),
                                            "dst", (1.0 / F.col("deg")).alias("w"))
    dangling = (nodes.join(outdeg, nodes.node == outdeg.src, "left_anti")
                .select(F.lit(False).alias("sv"), F.col("node").alias("src"), F.lit(True).alias("dv"),
                        F.lit("").alias("dst"), F.lit(1.0).alias("w")))
    spread = nodes.select(F.lit(True).alias("sv"), F.lit("").alias("src"), F.lit(False).alias("dv"),
                          F.col("node").alias("dst"), F.lit(1.0 / n).alias("w"))
    weights = _cut(real.unionByName(dangling).unionByName(spread))
    start = nodes.select(F.lit(False).alias("v"), "node", F.lit(1.0 / n).alias("r"))
    virtual_start = dangling.agg((F.count(F.lit(1)) / F.lit(float(n))).alias("r")).select(
        F.lit(True).alias("v"), F.lit("").alias("node"), "r")
    ranks = _cut(start.unionByName(virtual_start))
    checked = ranks
    base = (1.0 - damping) / n
    for i in count(1):
        contrib = (ranks.join(weights, (ranks.v == weights.sv) & (ranks.node == weights.src))
                   .groupBy("dv", "dst").agg(F.sum(F.col("r") * F.col("w")).alias("s")))
        ranks = contrib.select(F.col("dv").alias("v"), F.col("dst").alias("node"),
                               F.when(F.col("dv"), F.col("s"))
                                .otherwise(F.lit(base) + F.lit(damping) * F.col("s")).alias("r"))
        if i % check_every == 0:
            ranks = _cut(ranks)
            delta = (ranks.filter(~F.col("v")).join(checked.filter(~F.col("v")).withColumnRenamed("r", "old"),
                                                    ["v", "node"])
                     .agg(F.sum(F.abs(F.col("r") - F.col("old")))).first()[0])
            checked = ranks
            if delta < tol:
                break
    return ranks.filter(~F.col("v")).select("node", "r")


def hop_distances(source: DataFrame, links: DataFrame) -> DataFrame:
    """Breadth-first hop counts from the source node(s) over directed links."""
    edges = _cut(links.filter(F.col("src") != F.col("dst")).distinct())
    dist = _cut(source.select("node", F.lit(0).alias("hops")))
    frontier = dist.select("node")
    for hop in count(1):
        nxt = (frontier.join(edges, frontier.node == edges.src).select(F.col("dst").alias("node"))
               .distinct().join(dist, "node", "left_anti"))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        dist = _cut(dist.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt
    return dist


def earliest_arrivals(stop_times: DataFrame, source: DataFrame, depart_s: int) -> DataFrame:
    """Earliest arrival (service seconds) at every stop reachable from the
    source stop(s) leaving at ``depart_s``, riding scheduled trips and
    changing at stops.  Round k allows k trips (a round-based scan in the
    manner of RAPTOR): board each trip at its first reachable stop, ride to
    every later stop, keep improvements."""
    events = (stop_times.select("trip_id", sequence_number().alias("seq"), "stop_id",
                                service_seconds(F.col("arrival_time"), any_hour_digits=True).alias("arr"),
                                service_seconds(F.col("departure_time"), any_hour_digits=True).alias("dep"))
              .filter(F.col("seq").isNotNull())
              .groupBy("trip_id", "seq").agg(F.min(F.struct("stop_id", "arr", "dep")).alias("e"))
              .select("trip_id", "seq", "e.stop_id", "e.arr", "e.dep"))
    events = _cut(events)
    reach = _cut(source.select(F.col("node").alias("stop_id"), F.lit(depart_s).cast("long").alias("t"),
                               F.lit(0).alias("trips")))
    for k in count(1):
        boards = (events.join(reach, "stop_id").filter(F.col("dep").isNotNull() & (F.col("dep") >= F.col("t")))
                  .groupBy("trip_id").agg(F.min("seq").alias("board_seq")))
        rides = (events.join(boards, "trip_id").filter((F.col("seq") > F.col("board_seq")) & F.col("arr").isNotNull())
                 .groupBy("stop_id").agg(F.min("arr").alias("t_new")))
        better = rides.join(reach, "stop_id", "left").filter(F.col("t").isNull() | (F.col("t_new") < F.col("t")))
        better = _cut(better.select("stop_id", F.col("t_new").alias("t"), F.lit(k).alias("trips")))
        if better.isEmpty():
            break
        reach = _cut(reach.join(better.select("stop_id"), "stop_id", "left_anti").unionByName(better))
    return reach
