"""Token files: ids packed into the fewest bits that hold the vocabulary.

A token file set is a Parquet table of blocks.  Each block holds the ids of
whole documents, about ``BLOCK_TOKENS`` together, as one run of fixed-width
numbers, with the documents' lengths and the block's offset in its shard.
Any id is found by its offset alone, and a block unpacks in a few array
operations.  Spark's own writer commits the files, so a lost executor leaves
no half-written shard.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from headway.llm.tokens import safe_parts
from headway.session import checkpoint_root

BLOCK_TOKENS = 1 << 16
# Entries of a task's memory of encoded words; it starts anew beyond that.
KNOWN_WORDS = 800_000
DOCS_AT_ONCE = 256
# New words that the library gets as one line.
LINE_WORDS = 64

BLOCKS = ("shard int, block int, offset long, tokens long, bits int, doc_ids array<long>, "
          "lengths array<long>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, highest bit first."""
    wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:  # whole bytes
        return wide[:, 4 - bits // 8:].tobytes()
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits:]).tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Read ``count`` ids from position ``start`` on, touching only their bytes."""
    first = start * bits
    raw = np.frombuffer(packed, np.uint8)[first // 8:-(-(first + count * bits) // 8)]
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, 4 - bits // 8:] = raw.reshape(count, bits // 8)
        return whole.view(">u4").ravel().astype("<u4")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(raw)[first % 8:first % 8 + count * bits].reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Byte-level BPE never merges from a visible character into a blank, so a
    text's ids are those of its words, each with the blank before it.
    """

    _words = re.compile(r"(?<=\S)(?=\s)")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level vocabularies write a blank as this letter.
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes | None] = {}

    def _learn(self, words: set[str]) -> None:
        new = [word for word in words if word not in self.known]
        # After a blank or an empty word, the next blank belongs to the same run.
        whole = [word for word in new if word and not word[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        if not whole:
            return
        lines = [" " + " ".join(whole[i:i + LINE_WORDS]) for i in range(0, len(whole), LINE_WORDS)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in found for i in line.ids], "<u4")
        starts = (4 * np.flatnonzero(self.opens_word[ids])).tolist()
        raw = ids.tobytes()
        for word, start, end in zip(whole, starts, starts[1:] + [len(raw)], strict=True):
            self.known[word] = raw[start:end]

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        heads = self._plain([words[0] for words in split])
        self._learn({w for words in split for w in words[1:]})
        out = []
        for text, head, words in zip(texts, heads, split):
            try:
                if words[0][-1:].isspace() or (len(words) > 1 and not words[0]):
                    raise TypeError
                out.append(head + b"".join(map(self.known.__getitem__, words[1:])))
            except TypeError:  # runs of white space
                out.append(b"".join(self._plain(self._words.split(text))))
        return out


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer_path: str, target: str, end_id: int) -> None:
    """Encode ``doc_id, text`` rows and write them in ascending doc_id order.

    Every document ends with ``end_id``, so a null or empty text is that one
    id.  Rows without an id come first; rows that repeat one follow each other.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        shard, block, offset = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = {"shard": shard, "block": block, "offset": offset, "tokens": len(ids), "bits": encoder.bits,
                   "doc_ids": list(doc_ids), "lengths": [len(e) // 4 for e in encoded],
                   "packed": pack(ids, encoder.bits)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("offset", pa.int64()), ("tokens", pa.int64()),
                ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("packed", pa.binary())]))

        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(start, DOCS_AT_ONCE)
                parts = [list(safe_parts(text.as_py() or "")) for text in batch.column("text")]
                ids = iter(encoder.encode([part for text in parts for part in text]))
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), parts):
                    doc_ids.append(doc_id)
                    encoded.append(b"".join([next(ids) for _ in text]) + end)
                    held += len(encoded[-1]) // 4
                    if held >= BLOCK_TOKENS:
                        yield close()
                        block, offset, held = block + 1, offset + held, 0
                        doc_ids.clear()
                        encoded.clear()
        if encoded:
            yield close()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(run, BLOCKS).write.parquet(target))


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """One row per document of the files: doc_id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers)."""
    blocks = spark.read.parquet(source)
    # One row per shard: the running total needs no more than that.
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    starts = shards.select("shard", before.alias("before"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bits, start, doc_ids, lengths, packed = (
                    batch.column(c)[row].as_py() for c in ("bits", "start", "doc_ids", "lengths", "packed"))
                ends = np.cumsum(lengths)
                ids = unpack(packed, bits, 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, "shard")
            .select("bits", (F.col("before") + F.col("offset")).alias("start"), "doc_ids", "lengths", "packed")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                         target: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of ``documents``, read them back and return each
    document's place, length and checksum.

    ``tokenizer_path`` defaults to the byte-level vocabulary in TOKENIZER_DIR,
    ``target`` to a new folder below the session's shared checkpoint folder.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = target or f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path, target, end_id)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
