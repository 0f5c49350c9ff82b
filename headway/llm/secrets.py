"""Secret scans over a ledger of text versions.

Every version of a text is a blob, named by its SHA-256.  The ledger holds the
findings of each blob under each version of the rules.  A run scans only the
blobs that the ledger lacks, once each, appends what it found, and joins the
findings back to every document with that text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from headway.session import checkpoint_root


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.  ``pattern`` finds candidates from left to right; one
    counts if its capture group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE_RULES = (
    SecretRule("assign", _ASSIGN, 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}+"),
    SecretRule("hex", r"[0-9a-f]{16,}+"),
)
# A private key runs to its END line; without one, over the lines of base64
# (or of its two headers) that follow, also where they stand in quotes.
_GAP = r"""(?:[\s"'+,#>*|]|\\[nrt])*+"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info): [^\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/]++=*+(?=[\"']?\x20*+(?:\r?\n|\\[nr]|$)))?)")
# Public formats of widely used credentials.
MORE_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}+"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES
# Raise this with every change of the rules, so that the ledger scans anew.
RULE_VERSION = 2

LEDGER = "rule_version int, blob string, spans array<struct<start: long, rank: int, end: long>>"


def blob_name(text: Column) -> Column:
    """SHA-256 of the text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Findings of each (blob, text) row, ordered by start, then rule.

    Start and end count code points from 0, the end exclusive.  A match's
    place is the sum of the lengths before it: of the gaps that splitting at
    the pattern leaves, and of the earlier matches.
    """
    text = F.col("text")

    def matches(rank: int, rule: SecretRule) -> Column:
        found = F.struct(
            F.lit(rank).alias("rank"),
            F.arrays_zip(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap")).alias("found"))
        return F.when(text.rlike(rule.pattern), found)

    per_rule = blobs.select("blob", F.explode(F.filter(
        F.array(*(matches(i, rule) for i, rule in enumerate(rules))), lambda x: x.isNotNull())).alias("r"))
    hits = (per_rule.select("blob", F.col("r.rank").alias("rank"), F.posexplode("r.found").alias("place", "hit"))
            .select("blob", "rank", "place", F.col("hit.match").alias("match"), F.col("hit.gap").alias("gap"))
            .filter(F.col("match").isNotNull()))
    before = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("blob", "rank").orderBy("place"))
    counted = F.lit(False)
    for i, rule in enumerate(rules):
        counted = counted | ((F.col("rank") == i) & (
            F.length(F.regexp_extract("match", rule.pattern, rule.group)) >= rule.least))
    spans = (hits.withColumn("end", before).filter(counted)
             .withColumn("start", F.col("end") - F.length("match"))
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end"))).alias("spans")))
    return blobs.select("blob").join(spans, "blob", "left").select(
        "blob", F.coalesce("spans", F.expr("cast(array() as array<struct<start: long, rank: int, end: long>>)"))
        .alias("spans"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def with_secrets(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Add ``secret_spans`` to every row: the findings in its whole text.

    Blobs new to the ledger at path ``ledger`` are scanned and appended first,
    each once, however many rows share it.  Running again scans nothing.  All
    columns stay; ``secret_spans`` and ``_blob`` are replaced if present.
    """
    spark = docs.sparkSession
    docs = docs.drop("secret_spans").withColumn("_blob", blob_name(F.col(text_col)))
    texts = docs.select(F.col("_blob").alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = read_ledger(spark, ledger)
    if known is not None:
        texts = texts.join(known.filter(F.col("rule_version") == RULE_VERSION), "blob", "left_anti")
    unseen = texts.groupBy("blob").agg(F.first("text").alias("text"))
    (scan(unseen).select(F.lit(RULE_VERSION).alias("rule_version"), "blob", "spans")
     .write.mode("append").parquet(ledger))
    # Told apart by their number as well, the findings get a shuffle of their own for
    # the join; adaptive execution can then split a text that very many rows share.
    found = (read_ledger(spark, ledger).filter((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("secret_spans"), F.size("spans").alias("n"))
             .dropDuplicates(["_blob", "n"]).drop("n"))
    none = F.expr("cast(array() as array<struct<start: long, rank: int, end: long>>)")
    return (docs.join(found, "_blob", "left").drop("_blob")
            .withColumn("secret_spans", F.coalesce("secret_spans", none)))


def redact(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Replace everything that the rules find by ``[SECRET]``."""
    # Keys go first: another rule could blank a part of one and hide the rest.
    for rule in sorted(rules, key=lambda rule: rule.kind != "private_key"):
        pattern = rule.pattern.replace("]+)", f"]{{{rule.least},}})") if rule.group else rule.pattern
        text = F.regexp_replace(text, pattern, "[SECRET]")
    return text


def written(spans: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every row of ``documents``.  ``ledger`` defaults to a new one
    below the session's shared checkpoint folder."""
    ledger = ledger or f"{checkpoint_root(spark)}/secret-ledger/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")

    def count(rank: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")

    base = F.filter(spans, lambda s: s["rank"] < len(BASE_RULES))
    return with_secrets(docs, ledger).select(
        "doc_id", *(count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)),
        F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"))
