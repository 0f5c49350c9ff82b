"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

# How the vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 18

# No match of the split pattern goes on from a visible character into a blank,
# so a text can be cut there without changing its tokens.
_SAFE_CUT = re.compile(r"(?<=\S) ")


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters whose tokens,
    put together, are those of the whole text."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@functools.lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _rank_file(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as ``ids_col``: binary, each id a
    little-endian unsigned 32-bit integer.

    Strings that look like special tokens are ordinary text.  A null or empty
    text has no tokens.  Other columns stay; one already called ``ids_col`` is
    replaced.  The rank file is read where the job starts and sent to the
    tasks (about a megabyte).
    """
    ranks = _rank_file(docs.sparkSession, rank_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            ids = [b"".join(np.array(encoding.encode_ordinary(part), "<u4").tobytes()
                            for part in safe_parts(text.as_py() or "")) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             [*batch.schema.names, ids_col])

    docs = docs.drop(ids_col)
    return docs.mapInArrow(run, docs.select("*", F.lit(b"").alias(ids_col)).schema)


def decode(tokens: DataFrame, rank_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Replace the ids of ``encode`` by the bytes they stand for.

    The bytes come straight from the rank table, so ids that end inside a
    character decode too.  Null ids give no bytes.
    """
    ranks = _rank_file(tokens.sparkSession, rank_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            texts = [encoding.decode_bytes(np.frombuffer(ids.as_py() or b"", "<u4").tolist())
                     for ids in batch.column(ids_col)]
            kept = [name for name in batch.schema.names if name != ids_col]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(texts, pa.binary())],
                                             [*kept, bytes_col])

    tokens = tokens.drop(bytes_col)
    return tokens.mapInArrow(run, tokens.drop(ids_col).select("*", F.lit(b"").alias(bytes_col)).schema)


def document_tokens(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every
    row of ``documents``.  ``rank_path`` defaults to the multilingual rank file
    in the folder that TOKENIZER_DIR names."""
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = encode(docs, rank_path).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"))
    return decode(ids, rank_path).select("doc_id", "n_tokens", "ids_sha256",
                                         F.sha2("decoded", 256).alias("decoded_sha256"))
