"""Phrases whose words occur together more often than their parts suggest.

Every phrase of a few words gets a fingerprint: a difference of two prefix
sums of a polynomial over the hashes of its words (Karp and Rabin, 1987), in
two independent halves of 64 bits.  Only fingerprints, counts and the id of a
document that holds the phrase are shuffled.  Where the count is high enough,
the phrase is looked up in that document and compared with its fingerprint.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from headway.llm.near_copies import drop_finished_shuffles
from headway.llm.words import mix
from headway.session import checkpoint_root

NO_LANGUAGE = "und"
BYTES_AT_ONCE = 1 << 22
STRETCHES_AT_ONCE = 1 << 17
LONG_WORD = 500
SHARES = 64
# A phrase doesn't reach across any of these.
BREAKS = b".,;:!?\n\x0b\x0c\r"

_PLAIN = bytes(range(256)).lower().translate(bytes(10 if b in BREAKS else 32 if b == 9 else b for b in range(256)))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


@dataclass(frozen=True)
class Polynomial:
    """Hashes of stretches of numbers: prefix sums of a polynomial modulo 2^64."""

    base: int

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per stretch; equal for equal stretches.  Both ends ascend."""
        out = np.empty(len(starts), np.uint64)
        for at in range(0, len(starts), STRETCHES_AT_ONCE):
            begin, end = starts[at:at + STRETCHES_AT_ONCE], ends[at:at + STRETCHES_AT_ONCE]
            part = values[begin[0]:end[-1]].astype(np.uint64)
            size = 1 << len(part).bit_length()
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _powers(self.base, size)[:len(part)], out=sums[1:])
            down = _powers(pow(self.base, -1, 1 << 64), size)[begin - begin[0]]
            out[at:at + STRETCHES_AT_ONCE] = mix(
                (sums[end - begin[0]] - sums[begin - begin[0]]) * down + (end - begin).astype(np.uint64))
        return out


HALVES = (Polynomial(0x9E3779B97F4A7C15), Polynomial(0xD1342543DE82EF95))


class Words:
    """The words of some texts, in one row, and the fingerprints of phrases."""

    def __init__(self, texts: list[str], languages: np.ndarray):
        plain = [text.encode("utf-8", "replace").translate(_PLAIN) for text in texts]
        self.raw = b"\n".join([*plain, b""])
        data = np.frombuffer(self.raw, np.uint8)
        inside = np.zeros(len(data) + 1, bool)
        inside[1:] = (data != 32) & (data != 10)
        self.starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        # Number of the piece that each word stands in, and of its text.
        self.piece = np.searchsorted(np.flatnonzero(data == 10), self.starts)
        self.text = np.searchsorted(np.cumsum([len(text) + 1 for text in plain]), self.starts, side="right")
        self.words = [half.hashes(data, self.starts, self.ends) for half in HALVES]
        # Powers of two leave long words with too few different remainders.
        for word in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            digest = hashlib.blake2b(self.raw[self.starts[word]:self.ends[word]], digest_size=16).digest()
            for half, value in zip(self.words, np.frombuffer(digest, "<u8")):
                half[word] = value
        self.language = languages.astype(np.uint64)[self.text]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of a size, and their fingerprints (two rows)."""
        first = np.arange(len(self.starts) - max(size, 1) + 1 if len(self.starts) >= size else 0)
        if size > 1:
            first = first[self.piece[first] == self.piece[first + size - 1]]
        marks = [mix(half.hashes(words, first, first + size) ^ self.language[first])
                 for half, words in zip(HALVES, self.words)]
        return first, np.stack(marks)

    def written(self, first: int, size: int) -> str:
        return b" ".join(self.raw[s:e] for s, e in zip(
            self.starts[first:first + size].tolist(), self.ends[first:first + size].tolist())).decode()


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows whose texts together have about BYTES_AT_ONCE bytes."""
    start = held = 0
    for row, text in enumerate(batch.column("text")):
        held += len(text.as_buffer() or b"") if text.is_valid else 0
        if held >= BYTES_AT_ONCE or row + 1 == batch.num_rows:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0


def _words(rows: pa.RecordBatch) -> Words:
    return Words([text or "" for text in rows.column("text").to_pylist()], rows.column("language").to_numpy())


def _distinct(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal fingerprints together, and where in it each
    group begins.  Groups that share one half may be cut into several."""
    order = np.argsort(marks[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (marks[:, order[1:]] != marks[:, order[:-1]]).any(axis=0)
    return order, np.flatnonzero(new)


def _count(batches: Iterable[pa.RecordBatch], sizes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the phrases of some texts, how often each occurs, and
    the id of a document that holds it."""
    for batch in batches:
        for rows in _portions(batch):
            words = _words(rows)
            doc_ids = rows.column("doc_id").to_numpy()
            for size in sizes:
                first, marks = words.phrases(size)
                order, at = _distinct(marks)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(half[order[at]].view(np.int64)) for half in marks),
                     pa.array(np.diff(np.append(at, len(order)))), pa.array(doc_ids[words.text[first[order[at]]]])],
                    ["mark", "check", "n", "doc_id"])


def _look_up(batches: Iterable[pa.RecordBatch], sizes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Write out the phrases that documents are asked for."""
    for batch in batches:
        for rows in _portions(batch):
            wanted = rows.column("wanted").flatten()
            keys = wanted.field("mark").to_numpy()
            counts = dict(zip(zip(keys.tolist(), wanted.field("check").to_pylist()), wanted.field("n").to_pylist()))
            words, langs, found = _words(rows), rows.column("lang").to_pylist(), []
            for size in sizes:
                first, marks = words.phrases(size)
                marks = marks.view(np.int64)
                near = np.flatnonzero(np.isin(marks[0], keys))
                order, at = _distinct(marks[:, near])
                near = near[order[at]]
                for place, mark, check in zip(first[near].tolist(), *marks[:, near].tolist()):
                    n = counts.pop((mark, check), None)
                    if n is not None:
                        found.append((langs[words.text[place]], size, words.written(place, size), n))
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))], ["lang", "size", "phrase", "n"])


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in
    the texts of a language: lang, size, phrase, n.

    A phrase of size 0, the empty one, counts all words of its language.  Texts
    are lower-cased (ASCII letters only) and cut at punctuation and line ends;
    words stand between blanks and tabs.  Occurrences may overlap.  A null
    language is ``und``, a null text empty.  Rows may repeat ids or lack them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    docs = docs.filter("text is not null").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), lang.alias("lang"),
        F.xxhash64(lang).alias("language"), "text")
    counted = []
    with drop_finished_shuffles(spark):
        # One length at a time, so that only its fingerprints are on disk.
        for sizes in ((0, 1), *((size,) for size in range(2, longest + 1))):
            marks = docs.select("doc_id", "language", "text").mapInArrow(
                lambda batches, sizes=sizes: _count(batches, sizes), "mark long, check long, n long, doc_id long")
            counted.append(marks.groupBy("mark", "check").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
                           .filter(F.col("n") >= least).checkpoint())
        every = counted[0]
        for more in counted[1:]:
            every = every.unionByName(more)
        wanted = every.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "check", "n")).alias("wanted"))
        found = docs.join(wanted, "doc_id").mapInArrow(
            lambda batches: _look_up(batches, tuple(range(longest + 1))), "lang string, size int, phrase string, n long")
        # Rows that share an id may both hold a phrase.
        return found.distinct().checkpoint()


def _part(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, limit: int | None = 2000) -> DataFrame:
    """Rank the phrases of 2 to ``longest`` words of each language.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and
    ``r`` times; its score is a * a / (l * r) in millionths, rounded down, for
    the cut with the lowest score (ties: the shortest first part).  A phrase is
    left out if a longer one that contains it occurs at least half as often.
    Returns the first ``limit`` phrases per language (None: all) by score, then
    ``a``, then phrase: lang, rank, phrase, a, l, r, n (words of the language),
    score.
    """
    known = frequent_phrases(docs, longest, least)
    phrases = (known.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
               .withColumn("words", F.split("phrase", " ")))
    parts = known.filter("size > 0").select("lang", "phrase", "n")

    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = (cuts.withColumn("left", _part("words", 1, F.col("k")))
            .withColumn("right", _part("words", F.col("k") + 1, F.col("size") - F.col("k")))
            .join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    # Products of counts may pass 64 bits.
    whole = "decimal(18,0)"
    score = F.expr(f"(1000000 * cast(a as {whole}) * cast(a as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter("size > 2").select("lang", F.col("a").alias("within"), "words", "size", F.explode(
        F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("lang", "within", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("at"))
    inner = (inner.select("lang", _part("words", F.col("at"), F.col("length")).alias("phrase"), "within")
             .groupBy("lang", "phrase").agg(F.max("within").alias("within")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .filter(F.col("within").isNull() | (100 * F.col("within") < 50 * F.col("a"))))

    order = F.desc("cut.score"), F.desc("a"), "phrase"
    if limit is not None:
        # The best of each share first, so that no task ranks a whole language.
        share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
        best = F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))
        kept = kept.withColumn("place", best).filter(F.col("place") <= limit)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    totals = known.filter("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
