"""Mix sources by temperature.

A source's weight is its share of the tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is found by bisection,
from a wanted evenness or a limit on repeats.  The weights are then realised
by blocks: each source's documents are dealt into blocks by hash, and a
permutation of the blocks decides which of them fill the last, partial pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from headway.session import checkpoint_root

BLOCKS = 1024
BYTES_PER_TOKEN = 4
STEPS = 20


def token_estimate(text: Column) -> Column:
    """Tokens of a text with its end mark, from its length in bytes."""
    return (F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / BYTES_PER_TOKEN) + 1).cast("long")


def source_weights(tokens: DataFrame, max_repeats: float | None = None, evenness: float | None = None,
                   budget: int | None = None) -> DataFrame:
    """Weight and number of passes per source.

    ``tokens`` has ``source`` and ``tokens`` (over 0), one row per source.
    Takes the smallest exponent at which no source is used more than
    ``max_repeats`` times, or the largest at which the entropy of the weights
    reaches ``evenness`` times that of equal weights; if both are given, the
    repeat limit wins.  ``budget`` counts tokens; by default it is the least
    that uses every document at least once.  If even the shares as they are
    break the limit (a large budget), the exponent is 1.
    """
    total = tokens.agg(F.sum("tokens")).first()[0] or 1
    shares = tokens.withColumn("share", F.col("tokens") / total)

    def state(exponent: float) -> tuple[float, float, float]:
        """Scale of the passes, most passes of a source, evenness."""
        ratio, power = F.pow("share", F.lit(exponent - 1)), F.pow("share", F.lit(exponent))
        powers, logs, count, low, high = shares.agg(
            F.sum(power), F.sum(power * F.log("share")), F.count(F.lit(1)), F.min(ratio), F.max(ratio)).first()
        if not count:
            return 1.0, 1.0, 1.0
        scale = budget / total / powers if budget else 1 / low
        entropy = math.log(powers) - exponent * logs / powers
        return scale, scale * high, entropy / math.log(count) if count > 1 else 1.0

    def fits(exponent: float) -> bool:
        _, most, even = state(exponent)
        return most <= max_repeats if max_repeats is not None else even < (evenness or 0)

    # Both tests fail up to some exponent and hold from there on.
    low, high = 0.0, 1.0
    if fits(0.0):
        high = 0.0
    for _ in range(STEPS if high else 0):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    exponent = low if max_repeats is None else high
    scale = state(exponent)[0]
    passes = F.pow("share", F.lit(exponent - 1)) * scale
    return shares.select("source", "tokens", passes.alias("passes"),
                         (passes * F.col("share") / F.sum(passes * F.col("share")).over(Window.partitionBy(F.lit(0))))
                         .alias("weight"))


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column is called so."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def mix(docs: DataFrame, max_repeats: float | None = 2.0, evenness: float | None = None,
        budget: int | None = None, seed: int = 17, tokens: Column | None = None) -> DataFrame:
    """Repeat or thin out the documents of each source to its weight.

    Returns the rows of ``docs`` (``doc_id``, ``text``, ``source`` and any
    others), each as often as it is used, with ``mix_pass`` (1, 2 ...) and
    ``mix_order``: sorting by both gives the training order.  A null source is
    a source of its own.  Documents of one id share a block.  A source's
    tokens are met to within one of its 1,024 blocks.

    ``tokens`` gives the real number of tokens of a row, where it is known.  By
    default it is estimated from the text's bytes, which is good enough for
    shares but not for an exact ``budget``.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("mix_pass", "mix_order")
    own, source, of, n_uses = (_free(docs, name) for name in ("_block", "_source", "_of", "_uses"))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    blocks = (docs.select(F.col("source"), block.alias("_block"),
                          (token_estimate(F.col("text")) if tokens is None else F.coalesce(tokens, F.lit(0)) + 1)
                          .cast("long").alias("tokens"))
              .groupBy("source", "_block").agg(F.sum("tokens").alias("block_tokens")).checkpoint())
    weights = source_weights(blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens")).checkpoint(),
                             max_repeats, evenness, budget).select(F.col("source").alias("_source"), "tokens", "passes")
    order = Window.partitionBy("source").orderBy(F.xxhash64("_block", "source", F.lit(seed)), "_block")
    middle = F.sum("block_tokens").over(order) - F.col("block_tokens") / 2
    whole = F.floor(F.col("passes") + 1e-9)
    uses = (blocks.withColumn("middle", middle).join(weights, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("_source").alias(source), F.col("_block").alias(of),
                    (whole + (F.col("middle") < (F.col("passes") - whole) * F.col("tokens")).cast("int"))
                    .cast("int").alias(n_uses)).filter(F.col(n_uses) > 0))
    return (docs.withColumn(own, block)
            .join(uses, F.col("source").eqNullSafe(F.col(source)) & (F.col(own) == F.col(of)))
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.col(n_uses))))
            .withColumn("mix_order", F.xxhash64(own, "source", "mix_pass", F.lit(seed)).bitwiseXOR(
                F.xxhash64("doc_id", "mix_pass").bitwiseAND(F.lit(0xFFFFFFFF))))
            .drop(own, source, of, n_uses))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of ``documents`` with its sources mixed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "mix_pass", "mix_order")
