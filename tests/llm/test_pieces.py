"""SentencePiece operator against the library itself."""

import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from headway.llm import pieces
from headway.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.llm.samples import SCHEMA, documents, odd_texts, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library_ids(texts):
    library = SentencePieceProcessor(model_file=MODEL)
    return [np.array(library.encode(t or "", add_bos=True, add_eos=True), "<u4").tobytes() for t in texts]


def encoder():
    with open(MODEL, "rb") as file:
        return PieceEncoder(file.read())


def test_ids_and_texts_equal_the_library(spark):
    texts = odd_texts() + [(20, "</s> it's  10x▁new\r\n \n a "), (21, "\x00　"), (22, "w" * 5000)]
    ids = encode_pieces(documents(spark, texts), MODEL)
    wanted = library_ids([t for _, t in texts])
    key = repr
    assert sorted(((r.doc_id, bytes(r.piece_ids)) for r in ids.collect()), key=key) == sorted(
        zip([i for i, _ in texts], wanted), key=key)
    library = SentencePieceProcessor(model_file=MODEL)
    back = [(r.doc_id, r.decoded) for r in decode_pieces(ids, MODEL).collect()]
    assert sorted(back, key=key) == sorted(
        [(i, library.decode(np.frombuffer(w, "<u4").tolist())) for (i, _), w in zip(texts, wanted)], key=key)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), MODEL).count() == 0


def test_random_texts_with_runs_of_blanks():
    rng = random.Random(2)
    letters = [*"ab et  ▁\n\t.é漢<>/s0x41\x00　​'🙂", "the", "ing", " of", "</s>"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(20_000)]
    assert encoder().encode(texts) == library_ids(texts)


def test_a_full_table_starts_anew(monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_CHARS", 100)
    own = encoder()
    for seed in (1, 2, 1, 3):
        assert own.encode([prose(seed, 60)]) == library_ids([prose(seed, 60)])


def test_pieces_that_cross_words_switch_the_table_off():
    own = encoder()
    own.by_word = False
    texts = ["a  b ", None, " x"]
    assert own.encode(texts) == library_ids(texts)
