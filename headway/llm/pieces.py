"""SentencePiece encoding and decoding with a local model file.

SentencePiece writes every blank as a marker.  If no piece of the vocabulary
goes on from another character into a marker, no merge does either, so the ids
of a text are those of its marked words, one after another.  Each task keeps a
table of the marked words it has met, segments each of them once, and puts the
ids of a text together by position.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
# Characters of marked words in a task's table; it starts anew beyond that.
KNOWN_CHARS = 1 << 23
# Longer words are segmented each time, so that the table stays small.
LONGEST_KNOWN = 256

_MARKED_WORD = re.compile(r"[ ▁]+[^ ▁]*|[^ ▁]+")


class PieceEncoder:
    """Encodes texts exactly as the library does, each marked word once."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        # A text gets one marker of its own, and its blanks stay as they are.
        probe = self.library.encode("  a  a ", out_type=str)
        marker = self.library.piece_to_id(MARKER)
        self.by_word = (marker != self.library.unk_id() and "".join(probe) == f"{MARKER * 3}a{MARKER * 2}a{MARKER}"
                        and not any(MARKER in piece.lstrip(MARKER) for piece in pieces))
        self.ends = [array("I", [i] if i >= 0 else []).tobytes()
                     for i in (self.library.bos_id(), self.library.eos_id())]
        # The library gives nothing for an empty text, and so can't segment a marker alone.
        self.marker = array("I", [marker]).tobytes()
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _segment(self, words: list[str]) -> list[bytes]:
        # The library puts a marker before what it gets.
        found = self.library.encode([word[1:] for word in words], num_threads=1)
        return [array("I", ids).tobytes() if len(word) > 1 else self.marker for word, ids in zip(words, found)]

    def _learn(self, words: set[str]) -> None:
        new = [word for word in words if word not in self.known]
        self.held += sum(map(len, new))
        self.known.update(zip(new, self._segment(new), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and the end id, as little-endian
        unsigned 32-bit integers; a null text counts as an empty one."""
        begin, end = self.ends
        if not self.by_word:
            found = self.library.encode([text or "" for text in texts], num_threads=1)
            return [begin + array("I", ids).tobytes() + end for ids in found]
        if self.held > KNOWN_CHARS:
            self.known.clear()
            self.held = 0
        out = []
        for text in texts:
            words = _MARKED_WORD.findall(f" {text}") if text else []
            distinct = set(words)
            long = {word for word in distinct if len(word) > LONGEST_KNOWN}
            self._learn(distinct - long)
            if long:
                ids = self.known | dict(zip(long, self._segment(list(long)), strict=True))
            else:
                ids = self.known
            out.append(begin + b"".join(map(ids.__getitem__, words)) + end)
        return out


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _model(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the ids of every whole text as ``ids_col``: binary, each id a
    little-endian unsigned 32-bit integer, with the begin and the end id.

    A null or empty text has just these two.  Strings that look like control
    pieces are ordinary text.  Other columns stay; one already called
    ``ids_col`` is replaced.  The model file is read where the job starts and
    sent to the tasks (about half a megabyte).
    """
    model = _model(docs.sparkSession, model_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            ids = encoder.encode(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())],
                                             [*batch.schema.names, ids_col])

    docs = docs.drop(ids_col)
    return docs.mapInArrow(run, docs.select("*", F.lit(b"").alias(ids_col)).schema)


def decode_pieces(ids: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Replace the ids of ``encode_pieces`` by the text that the library makes
    of them.  Null ids give an empty text."""
    model = _model(ids.sparkSession, model_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(model.value).library
        for batch in batches:
            texts = [library.decode(np.frombuffer(found.as_py() or b"", "<u4").tolist())
                     for found in batch.column(ids_col)]
            kept = [name for name in batch.schema.names if name != ids_col]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(texts, pa.string())],
                                             [*kept, text_col])

    ids = ids.drop(text_col)
    return ids.mapInArrow(run, ids.drop(ids_col).select("*", F.lit("").alias(text_col)).schema)


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text of every
    row of ``documents``.  ``model_path`` defaults to the 32,000-piece model in
    the folder that TOKENIZER_DIR names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = encode_pieces(docs, model_path).select(
        "doc_id", "piece_ids", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"))
    return decode_pieces(ids, model_path).select("doc_id", "n_tokens", "ids_sha256",
                                                 F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
