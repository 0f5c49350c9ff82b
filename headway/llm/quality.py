"""Quality rules: a table of thresholds compiled into one projection.

Everything is built from Spark's own functions, so the rules run inside the
scan of the documents, without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.expressions import BLANK, let

# Frequent words per language.
STOP_WORDS = {
    "en": "the be to of and that have with in is it for on as was",
    "fr": "le la les de des et un une que qui dans pour",
    "de": "der die das und ist ein eine zu den von mit nicht",
    "es": "el los las y en que por con para una no",
}


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``; where it is null, the
    rule doesn't apply."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value, held = F.expr(self.measure), F.lit(True)
        if self.least is not None:
            held = held & (value >= self.least)
        if self.most is not None:
            held = held & (value <= self.most)
        return F.coalesce(held, F.lit(True))


# Each measure is an expression over the columns that ``measured`` adds.
RULES = (
    Rule("mean word length", "word_chars / n_words", 2, 20),
    Rule("symbols per word", "n_symbols / n_words", most=0.25),
    Rule("exclamation marks per word", "n_exclamations / n_words", most=0.25),
    Rule("distinct stop words", "n_stop_words", least=2),
    Rule("share of repeated lines", "n_dup_lines / n_lines", most=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Equal windows are neighbours after sorting, which takes n log n steps
    however often a phrase repeats.  Hashes come first in the order, so words
    are compared only where hashes are equal.
    """
    def window(i: Column) -> Column:
        a, b, c = (F.get(words, i + k) for k in range(3))
        return F.struct(F.xxhash64(a, b, c).alias("hash"), a.alias("a"), b.alias("b"), c.alias("c"), i.alias("at"))

    def count(windows: Column) -> Column:
        def same(i: Column) -> Column:
            one, two = F.get(windows, i), F.get(windows, i + 1)
            return (one["hash"] == two["hash"]) & (one["a"] == two["a"]) & (one["b"] == two["b"]) & (one["c"] == two["c"])

        pairs = F.filter(F.sequence(F.lit(0), F.size(windows) - 2), same)
        places = F.sort_array(F.flatten(F.transform(pairs, lambda i: F.array(
            F.get(windows, i)["at"], F.get(windows, i + 1)["at"]))))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda seen, p: F.struct((seen["words"] + p + 3 - F.greatest(seen["end"], p)).alias("words"),
                                     (p + 3).alias("end")),
            lambda seen: seen["words"].cast("long"))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(F.sort_array(windows), count))


def measured(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the measures that the rules use.  A null text has no words;
    ``n_stop_words`` is null for languages without a list of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))

    def stop_words(lower: Column) -> Column:
        found = F.lit(None).cast("long")
        for lang, listed in STOP_WORDS.items():
            distinct = F.size(F.array_intersect(F.array(*map(F.lit, listed.split())), lower)).cast("long")
            found = F.when(F.col(lang_col) == lang, distinct).otherwise(found)
        return found

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda kept: F.struct(
                F.size(kept).cast("long").alias("n_lines"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^!]+", "")).cast("long").alias("n_exclamations"),
            stop_words(F.transform(words, F.lower)).alias("n_stop_words"))

    words = F.array_remove(F.split(text, f"[{BLANK}]+"), "")
    found = docs.withColumn("_measures", let(words, of))
    names = ("n_words", "word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines", "n_repeat_words",
             "n_exclamations", "n_stop_words")
    return found.withColumns({n.split(".")[-1]: F.col(f"_measures.{n}") for n in names}).drop("_measures")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows.  ``kept``: not so, and every rule holds.  Stop words are
    asked for only in languages that have a list (``STOP_WORDS``).  A column of
    ``docs`` with the name of a measure is replaced.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    holds = F.lit(True)
    for rule in rules:
        holds = holds & rule.holds()
    return (measured(docs, text_col, lang_col).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(holds)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept")
