"""Near-duplicate embeddings: cross-polytope hashing and exact cosine checks.

Each vector is turned by random rotations (sign flips and fast Hadamard
transforms); a hash function names the axis, with its sign, to which the
turned vector lies closest.  A bucket joins several functions of one table.
Every vector also enters the buckets that its second-best axes give
(multiprobe), so a few tables find nearly all close pairs.  Pairs that share
a bucket are compared by their true cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.operators.graph import component_labels
from headway.session import checkpoint_root

# Rows of one comparison: larger buckets are compared block against block.
BLOCK = 512


@dataclass(frozen=True)
class CrossPolytope:
    """Hash tables, each joining ``functions`` rotations; two axes are probed
    per function.  Eight tables of three find about 99 % of the pairs at
    cosine 0.9 in 64 dimensions, and more above."""

    tables: int = 8
    functions: int = 3
    seed: int = 5

    def axes(self, x: np.ndarray) -> np.ndarray:
        """The two closest signed axes per row, table and function."""
        n, size = x.shape
        width = 1 << max(0, size - 1).bit_length()
        signs = np.random.Generator(np.random.PCG64([self.seed, width])).choice(
            [-1.0, 1.0], (self.tables, self.functions, 3, width))
        padded = np.zeros((n, width))
        padded[:, :size] = x
        out = np.empty((n, self.tables, self.functions, 2), np.uint16)
        for t, f in product(range(self.tables), range(self.functions)):
            y = padded
            for flips in signs[t, f]:
                y = hadamard(y * flips)
            order = np.argsort(-np.abs(y), axis=1, kind="stable")[:, [0, min(1, width - 1)]]
            out[:, t, f] = order * 2 + (np.take_along_axis(y, order, 1) > 0)
        return out

    def buckets(self, axes: np.ndarray) -> np.ndarray:
        """The bucket numbers of each row: every choice of probed axes."""
        numbers = []
        for choice in product((0, 1), repeat=self.functions):
            number = np.broadcast_to(np.arange(self.tables), axes.shape[:2]).astype(np.int64)
            for f, c in enumerate(choice):
                number = (number << 16) | axes[:, :, f, c]
            numbers.append(number)
        return np.concatenate(numbers, axis=1)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (width a power of two)."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.9, hashing: CrossPolytope = CrossPolytope()) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (the row with that id).  Vectors that are null, all zero, or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths.  A row without an id links with nothing, has no component and is
    kept.  Equal vectors are compared once, as one class; rows that repeat an
    id count as further vectors of that id.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("id").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = (rows.filter(F.col("vector").isNotNull()).groupBy("vector")
               .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    hashed = classes.mapInArrow(
        lambda batches: _hash(batches, hashing),
        "node long, copies long, size int, unit binary, axes binary, buckets array<long>").checkpoint()

    entries = hashed.select("size", "node", F.explode("buckets").alias("bucket")).distinct()
    shared = (entries.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (entries.join(shared, ["size", "bucket"])
               .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
               .join(hashed.select("node", "copies", "unit", "axes"), "node")
               .select("size", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "own", "node", "copies", "unit", "axes"))
    cell = ["size", "bucket", "i", "j"]
    found = (members.repartition(*cell).sortWithinPartitions(*cell, "node")
             .mapInArrow(lambda batches: _compare(batches, threshold, hashing),
                         "node long, links long, root long").checkpoint())

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    links = found.filter("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst"))
    labelled = (classes.join(counts, "node", "left").join(component_labels(links), "node", "left")
                .select("vector", F.coalesce("component_id", "node").alias("component_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.join(labelled, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _hash(batches: Iterable[pa.RecordBatch], hashing: CrossPolytope) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, np.float64) for v in batch.column("vector").to_pylist()]
        node, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "copies"))
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            x = np.stack([vectors[i] for i in at])
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            axes = hashing.axes(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[at]), pa.array(copies[at]), pa.array(np.full(len(at), size, np.int32)),
                 pa.array([v.tobytes() for v in x], pa.binary()),
                 pa.array([a.tobytes() for a in axes], pa.binary()),
                 pa.array(list(hashing.buckets(axes)), pa.list_(pa.int64()))],
                ["node", "copies", "size", "unit", "axes", "buckets"])


def _groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in key], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            now = tuple(keys[start])
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterable[pa.RecordBatch], threshold: float,
             hashing: CrossPolytope) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches, ["size", "bucket", "i", "j"]):
        size, bucket, i, j = (group.column(c)[0].as_py() for c in ("size", "bucket", "i", "j"))
        node, copies, own = (group.column(c).to_numpy() for c in ("node", "copies", "own"))
        x = np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(len(node), size)
        axes = np.frombuffer(b"".join(group.column("axes").to_pylist()), np.uint16).reshape(
            len(node), hashing.tables, hashing.functions, 2)
        close = np.triu(x @ x.T >= threshold, 1)
        if i != j:
            close &= own[:, None] != own[None, :]
        a, b = np.nonzero(close)
        first = _first_shared(axes[a], axes[b], bucket, hashing)
        a, b = a[first], b[first]
        if not len(a):
            continue
        links = np.zeros(len(node), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = _roots(len(node), a, b)
        at = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[at]), pa.array(links[at]), pa.array(node[root[at]])], ["node", "links", "root"])


def _first_shared(p: np.ndarray, q: np.ndarray, bucket: int, hashing: CrossPolytope) -> np.ndarray:
    """Whether this is the first of the buckets that two vectors share, so
    that each pair counts once: the first table in which every function has
    an axis in common, and there the smallest common axis."""
    table = bucket >> (16 * hashing.functions)
    none = np.uint16(65535)
    common = np.minimum(np.where((p == q) | (p == q[..., ::-1]), p, none)[..., 0],
                        np.where((p == q) | (p == q[..., ::-1]), p, none)[..., 1])
    wanted = np.array([(bucket >> (16 * (hashing.functions - 1 - f))) & 0xFFFF for f in range(hashing.functions)])
    earlier = (common[:, :table] != none).all(axis=2).any(axis=1)
    return ~earlier & (common[:, table] == wanted).all(axis=1)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each by the links (a, b)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and kept vector of every row of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
