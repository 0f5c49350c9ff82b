"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a reference text
of a language.  Text of the same language needs few, long phrases; foreign
text needs many short ones (Ziv and Merhav, 1993).  A suffix automaton of each
reference finds the phrases in one pass; many stretches of text are parsed at
once, one array operation per character.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

UNKNOWN = "und"
ALPHABET = 64
OTHER_LETTER = ALPHABET - 1
STRETCH = 1024
CHARS_AT_ONCE = 1 << 20


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning, by its id alone."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds)) == 0


def reference_texts(docs: DataFrame, docs_per_language: int = 40, chars_per_doc: int = 700) -> dict[str, str]:
    """A bounded sample of labelled text per language: ``chars_per_doc``
    characters of ``docs_per_language`` documents.  Hashes of the id choose the
    documents and the place in each text, so that headers and menus which many
    texts begin with don't fill the sample."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    last = F.greatest(F.length("text") - chars_per_doc, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("doc_id", F.lit("place")), last) + 1).cast("int")
    chosen = (labelled.select("lang", "doc_id", F.col("text").substr(begin, F.lit(chars_per_doc)).alias("text"))
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= docs_per_language))
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").select("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts) for lang, parts in sorted(texts.items())}


def suffix_automaton(codes: np.ndarray) -> np.ndarray:
    """Transitions (state, code) -> state of the automaton that reads every
    substring of ``codes`` from state 0; -1 where there is none."""
    follow = np.full((2 * len(codes) + 1, ALPHABET), -1, np.int32)
    link, length = [-1], [0]
    last = 0
    for code in codes.tolist():
        new = len(link)
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and follow[state, code] < 0:
            follow[state, code] = new
            state = link[state]
        if state >= 0:
            target = int(follow[state, code])
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(link)
                follow[copy] = follow[target]
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and follow[state, code] == target:
                    follow[state, code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return follow[:len(link)]


class CrossParser:
    """Counts the phrases of texts against every language at once."""

    def __init__(self, references: dict[str, str]):
        self.languages = list(references)
        common = Counter(c for text in references.values() for c in text.lower() if c.isalpha())
        self.codes = np.array([OTHER_LETTER * chr(c).isalpha() for c in range(0x110000)], np.uint8)
        for code, (letter, _) in enumerate(common.most_common(OTHER_LETTER - 1), 1):
            self.codes[ord(letter)] = code
        tables, self.starts, size = [], [], 0
        self.bits = []
        for text in references.values():
            codes = self.encode(text)
            follow = suffix_automaton(codes)
            # Where no phrase goes on, the next one starts with this letter;
            # such steps are marked by the complement of their state.
            begin = np.where(follow[0] < 0, 0, follow[0])
            tables.append(np.where(follow < 0, ~((begin + size) * ALPHABET), (follow + size) * ALPHABET))
            self.starts.append(size * ALPHABET)
            self.bits.append(math.log2(len(codes) + 2))
            size += len(follow)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.empty(0, np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Letters as numbers, anything between them as a single 0."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        keep = codes != 0
        keep[1:] |= codes[:-1] != 0
        return codes[keep]

    def phrases(self, stretches: list[np.ndarray]) -> np.ndarray:
        """Phrases per language (rows) and stretch (columns)."""
        sizes = np.array([len(s) for s in stretches])
        order = np.argsort(-sizes, kind="stable")
        text = np.zeros((sizes.max(), len(stretches)), np.uint8)
        for lane, i in enumerate(order):
            text[:sizes[i], lane] = stretches[i]
        active = np.searchsorted(-sizes[order], -np.arange(len(text)), side="left")
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(stretches), axis=1)
        count = np.ones(state.shape, np.int32)
        for codes, lanes in zip(text, active):
            now = self.table[state[:, :lanes] + codes[:lanes]]
            count[:, :lanes] += now < 0
            state[:, :lanes] = now ^ (now >> 31)
        out = np.empty_like(count)
        out[:, order] = count
        return out

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        phrases = np.zeros((len(self.languages), len(texts)))
        letters, chars = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        stretches, owners, held = [], [], 0

        def parse() -> None:
            np.add.at(phrases, (slice(None), np.array(owners)), self.phrases(stretches))
            stretches.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for start in range(0, len(text or ""), CHARS_AT_ONCE):
                codes = self.encode(text[start:start + CHARS_AT_ONCE])
                letters[i] += np.count_nonzero(codes)
                chars[i] += len(codes)
                for at in range(0, len(codes), STRETCH):
                    stretches.append(codes[at:at + STRETCH])
                    owners.append(i)
                held += len(codes)
                if held >= CHARS_AT_ONCE:
                    parse()
                    held = 0
        if stretches:
            parse()
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        cost = phrases * np.array(self.bits)[:, None] / np.maximum(chars, 1)
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        rest = ranked[1] if len(ranked) > 1 else np.full(len(texts), np.inf)
        score = 1 - ranked[0] / np.maximum(rest, 1e-9)
        return [(self.languages[b], float(s)) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, score, letters)]


@functools.lru_cache(maxsize=1)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(references))


def identify_languages(docs: DataFrame, references: dict[str, str], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    ``lang_pred`` is the language whose reference needs the fewest phrases,
    normalised by text and reference length; ``und`` for a text that is null
    or has no letters.  ``score`` (0 to 1) tells how many phrases fewer that
    is than for the next language.  Ties go to the first language by name.
    Other columns stay; columns with these two names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(references.items()))
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(sent.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                found = parser.identify(batch.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64())],
                    [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def learn_languages(docs: DataFrame) -> dict[str, str]:
    """Reference texts from the labelled documents that aren't held out."""
    return reference_texts(docs.filter(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four
    fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(texts, learn_languages(docs)).drop("text")
