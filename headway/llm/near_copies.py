"""Near-duplicate documents by consistent weighted sampling.

A text is a weighted set of five-word shingles.  A shingle weighs its count in
the text times the mean inverse document frequency of its words, so shared
stock phrases count for less than shared content.  Improved consistent
weighted sampling (Ioffe, 2010) draws samples that two sets have in common
with a probability equal to their weighted Jaccard similarity.  Samples are
joined into bands.  Documents that share a band are candidates: first all are
compared with a few hubs of their band, then those still in different groups
with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.near_vectors import _groups
from headway.llm.words import mix, shingle_hashes, word_hashes
from headway.operators.graph import component_labels
from headway.session import checkpoint_root

# Word frequencies are kept by hash, so the table that every task gets has a
# fixed size (half a megabyte) however large the vocabulary is.
WORD_SLOTS = 1 << 17
# Entries of each table of random draws; three independent tables are combined.
DRAWS = 1 << 12
ROWS_AT_ONCE = 2048
# Rows of one comparison: larger buckets are compared block against block.
BLOCK = 512
CELL = ["bucket", "i", "j"]


@dataclass(frozen=True)
class Bands:
    """16 bands of 5 samples find 99.8 % of the pairs at similarity 0.8."""

    bands: int = 16
    samples: int = 5
    seed: int = 3

    def draws(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gamma, gamma and uniform draws of the sampling scheme."""
        rng = np.random.Generator(np.random.PCG64(self.seed))
        shape = (DRAWS, self.bands * self.samples)
        return (rng.gamma(2, 1, shape).astype(np.float32), np.log(rng.gamma(2, 1, shape)).astype(np.float32),
                rng.random(shape).astype(np.float32))

    def least_equal(self, threshold: float, missed: float = 1e-9) -> int:
        """Equal samples that a pair at ``threshold`` has, but for a share of
        ``missed`` of such pairs."""
        size, least = self.bands * self.samples, 0
        below = (1 - threshold) ** size
        while least < size and below <= missed:
            least += 1
            below += math.comb(size, least) * threshold ** least * (1 - threshold) ** (size - least)
        return least


def weighted_shingles(text: str | None, idf: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, and their weights."""
    words = word_hashes(text)
    shingles = shingle_hashes(words, size)
    if not len(shingles):
        return shingles, np.empty(0, np.float32)
    sums = np.concatenate([[0.0], np.cumsum(idf[words % np.uint64(WORD_SLOTS)], dtype=np.float64)])
    width = len(words) - len(shingles) + 1
    means = (sums[width:] - sums[:-width]) / width
    kinds, first, counts = np.unique(shingles, return_index=True, return_counts=True)
    # Rounded, so that a shingle weighs the same wherever it stands in a text.
    return kinds, np.round(means[first] * counts, 3).astype(np.float32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    total = float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared
    return shared / total if total else 0.0


def sample(shingles: np.ndarray, weights: np.ndarray, draws: tuple) -> np.ndarray:
    """One consistent weighted sample per column of the draws, as a hash."""
    gamma, log_c, beta = draws
    best = np.full(gamma.shape[1], np.inf, np.float32)
    out = np.zeros(gamma.shape[1], np.uint64)
    columns = np.arange(gamma.shape[1])
    log_weights = np.log(weights)[:, None]
    for start in range(0, len(shingles), ROWS_AT_ONCE):
        part = shingles[start:start + ROWS_AT_ONCE]
        slot = [(part >> np.uint64(12 * i)) & np.uint64(DRAWS - 1) for i in range(3)]
        r = gamma[slot[0]]
        b = beta[slot[2]]
        level = np.floor(log_weights[start:start + ROWS_AT_ONCE] / r + b)
        value = log_c[slot[1]] - r * (level - b + 1)
        row = value.argmin(axis=0)
        low = value[row, columns]
        better = low < best
        best[better] = low[better]
        picked = part[row] + mix(level[row, columns].astype(np.int64).astype(np.uint64))
        out[better] = picked[better]
    return out


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """1 + ln((1 + documents) / (1 + documents with the word)) per word slot,
    counted over all documents."""
    counted = docs.select("text").mapInArrow(_count_words, "slot long, n long")
    counts = counted.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(WORD_SLOTS + 1)
    totals[counts["slot"].to_numpy(np.int64)] = counts["n"]
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(WORD_SLOTS + 1, np.int64)
    for batch in batches:
        for text in batch.column(0):
            slots = word_hashes(text.as_py()) % np.uint64(WORD_SLOTS)
            totals[np.unique(slots)] += 1
            totals[-1] += 1
    slot = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(totals[slot])], ["slot", "n"])


def near_copies(docs: DataFrame, threshold: float = 0.8, bands: Bands = Bands()) -> DataFrame:
    """Group documents whose weighted Jaccard similarity is at least
    ``threshold``, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``group_id`` (smallest doc_id
    of the group), ``n_links`` (differing texts found similar to this one) and
    ``kept`` (the row that stays for its group).  Texts with the same words in
    the same order are one class and are compared once.  A text that is null
    or has no words, and a row without an id, is a group of its own and is
    kept.  Rows that repeat an id share its fate.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with drop_finished_shuffles(spark):
        idf = spark.sparkContext.broadcast(inverse_frequencies(docs))
        signed = docs.mapInArrow(lambda batches: _sign(batches, idf.value, bands),
                                 "doc_id long, words binary, bands array<long>, samples binary").checkpoint()
        named = signed.filter(F.col("doc_id").isNotNull() & F.col("words").isNotNull())
        classes = named.groupBy("words").agg(F.min("doc_id").alias("node"))
        nodes = classes.select("node").distinct()
        banded = (signed.join(nodes, signed.doc_id == nodes.node, "left_semi")
                  .select(F.col("doc_id").alias("node"), "bands", "samples"))
        entries = banded.select("node", _buckets())
        shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        fellows = entries.join(shared, "bucket").groupBy("node").agg(F.sum("n").alias("fellows"))
        members = banded.join(fellows, "node").checkpoint()
        texts = (docs.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                 .select(F.col("doc_id").alias("node"), "text").checkpoint())

        links = _compare(_hub_pairs(members), texts, idf, threshold).checkpoint()
        near = _near_cells(members, component_labels(links.toDF("src", "dst")), bands.least_equal(threshold))
        links = links.unionByName(_compare_cells(near, texts, idf, threshold)).distinct().checkpoint()
        component = component_labels(links.toDF("src", "dst"))

    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("n_links"))
    result = (classes.join(component, "node", "left").join(ends, "node", "left")
              .withColumn("component_id", F.coalesce("component_id", "node")))
    return (signed.select("doc_id", "words").join(result.drop("node"), "words", "left")
            .select("doc_id", F.coalesce("component_id", "doc_id").alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True))))


@contextmanager
def drop_finished_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of a query when it ends.  The search stores the
    result of each step, so none of its shuffles is read again."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _sign(batches: Iterable[pa.RecordBatch], idf: np.ndarray, bands: Bands) -> Iterator[pa.RecordBatch]:
    draws = bands.draws()
    for batch in batches:
        digests, keys, samples = [], [], []
        for text in batch.column("text"):
            text = text.as_py()
            words = word_hashes(text)
            if not len(words):
                digests.append(None)
                keys.append(None)
                samples.append(None)
                continue
            digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
            picked = sample(*weighted_shingles(text, idf), draws).reshape(bands.bands, bands.samples)
            key = np.zeros(bands.bands, np.uint64)
            for i in range(bands.samples):
                key = mix(key + picked[:, i])
            keys.append(key.view(np.int64))
            samples.append(picked.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(samples, pa.binary())], ["doc_id", "words", "bands", "samples"])


def _buckets() -> Column:
    """One bucket per band."""
    return F.explode(F.transform("bands", lambda key, band: F.xxhash64(band, key))).alias("bucket")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a < b) of each member of a bucket with the bucket's three hubs.

    One hub is the member with most fellows in all its buckets: a text with
    many edited copies shares more bands with them than they do with each
    other.  The other two are random.  This joins most copies at a cost in
    proportion to the size of a bucket.
    """
    rank = F.xxhash64("node")
    entries = members.select("node", "fellows", _buckets())
    hubs = entries.groupBy("bucket").agg(F.array_distinct(F.array(
        F.max(F.struct("fellows", "node"))["node"], F.min_by("node", rank), F.max_by("node", rank))).alias("hubs"))
    return (entries.join(hubs.filter(F.size("hubs") > 1).select("bucket", F.explode("hubs").alias("hub")), "bucket")
            .filter("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
            .distinct())


def _near_cells(members: DataFrame, component: DataFrame, least: int) -> DataFrame:
    """Members of a bucket that have ``least`` equal samples with one of
    another group, by the cell in which the two meet.

    The largest group of a bucket needs no comparison within itself.  So all
    members, in blocks ``i``, meet only those outside that group, in blocks
    ``j``: every pair of different groups shares a cell.
    """
    now = (members.join(component, "node", "left")
           .select("node", F.coalesce("component_id", "node").alias("component_id"), "samples", _buckets()))
    buckets = (now.groupBy("bucket", "component_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component_id")).alias("main"))
               .filter("n > main.n")
               .select("bucket", F.col("main.component_id").alias("main"), F.ceil(F.col("n") / BLOCK).alias("rows"),
                       F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("columns")))

    def cells(i: Column, j: Column, outside: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), F.lit(outside).alias("outside"))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    as_row = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1),
                         lambda j: cells(block("rows"), j, False))
    as_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1),
                            lambda i: cells(i, block("columns"), True))
    spread = F.when(F.col("component_id") == F.col("main"), as_row).otherwise(F.concat(as_row, as_column))
    met = now.join(buckets, "bucket").select("bucket", "node", "component_id", "samples", F.explode(spread).alias("cell"))
    return (met.select("bucket", "cell.*", "node", "component_id", "samples")
            .repartition(*CELL).sortWithinPartitions(*CELL)
            .mapInArrow(lambda batches: _near(batches, least), "bucket long, i long, j long, node long, component_id long"))


def _near(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for cell in _groups(batches, CELL):
        node, component, outside = (cell.column(c).to_numpy() for c in ("node", "component_id", "outside"))
        samples = np.frombuffer(b"".join(cell.column("samples").to_pylist()), np.uint8).reshape(len(node), -1)
        rows, columns = np.flatnonzero(~outside), np.flatnonzero(outside)
        equal = np.zeros((len(rows), len(columns)), np.int16)
        for x, y in zip(samples[rows].T, samples[columns].T):
            equal += x[:, None] == y
        near = (equal >= least) & (component[rows][:, None] != component[columns])
        if near.any():
            at = np.concatenate([rows[near.any(axis=1)], columns[near.any(axis=0)]])
            at = at[np.unique(node[at], return_index=True)[1]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.full(len(at), cell.column(c)[0].as_py())) for c in CELL), pa.array(node[at]),
                 pa.array(component[at])], [*CELL, "node", "component_id"])


def _compare_cells(near: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """Similar pairs (a < b) that join all groups with similar texts in a cell."""
    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, CELL):
            node, component = (cell.column(c).to_numpy() for c in ("node", "component_id"))
            a, b = joining_pairs([weighted_shingles(text.as_py(), idf.value) for text in cell.column("text")],
                                 component, threshold)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[a], node[b])),
                                              pa.array(np.maximum(node[a], node[b]))], ["a", "b"])

    return (near.join(texts, "node").select(*CELL, "node", "component_id", "text")
            .repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(similar, "a long, b long"))


def joining_pairs(sets: list[tuple[np.ndarray, np.ndarray]], group: np.ndarray,
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar sets of different groups: enough pairs to reach
    every set that is similar to another one, directly or through others."""
    ends = np.cumsum([len(kinds) for kinds, _ in sets])
    starts = ends - [len(kinds) for kinds, _ in sets]
    distinct, slots = np.unique(np.concatenate([kinds for kinds, _ in sets]), return_inverse=True)
    weights = np.concatenate([w for _, w in sets])
    totals = np.add.reduceat(weights, starts, dtype=np.float64)
    own = np.zeros(len(distinct), np.float32)
    unseen = np.ones(len(sets), bool)
    a, b = [], []
    for first in range(len(sets)):
        queue = [first] if unseen[first] else []
        unseen[first] = False
        while queue:
            at = queue.pop()
            part = slice(starts[at], ends[at])
            own[slots[part]] = weights[part]
            shared = np.add.reduceat(np.minimum(own[slots], weights), starts, dtype=np.float64)
            own[slots[part]] = 0
            found = np.flatnonzero(unseen & (group != group[at]) & (shared / (totals[at] + totals - shared) >= threshold))
            unseen[found] = False
            queue.extend(found)
            a.extend([at] * len(found))
            b.extend(found)
    return np.array(a, np.int64), np.array(b, np.int64)


def _compare(pairs: DataFrame, texts: DataFrame, idf, threshold: float) -> DataFrame:
    """The pairs whose texts have at least this weighted Jaccard similarity."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            verdicts = []
            for a, text_a, text_b in zip(*(batch.column(c) for c in ("a", "text_a", "text_b"))):
                if a.as_py() != last:
                    last, held = a.as_py(), weighted_shingles(text_a.as_py(), idf.value)
                verdicts.append(weighted_jaccard(held, weighted_shingles(text_b.as_py(), idf.value)) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(verdicts, pa.bool_()))

    return (pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(similar, "a long, b long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every row of ``documents``."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
