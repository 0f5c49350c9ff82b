"""Token operators against the libraries they build on, and round trips."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from headway.llm import token_files, tokens
from headway.llm.token_files import WordEncoder, pack, read_token_files, unpack, write_token_files
from tests.llm.samples import SCHEMA, documents, odd_texts, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_library_and_decodes(spark):
    texts = [(i, t) for i, t in odd_texts() if i is not None] + [(20, "<|endoftext|> it's  10x  new\r\n \n a")]
    with open(RANKS, "rb") as file:
        plain = tokens._encoding(file.read())
    ids = tokens.encode(documents(spark, texts), RANKS)
    wanted = sorted((i, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in texts)
    assert sorted((r.doc_id, bytes(r.token_ids)) for r in ids.collect()) == wanted
    back = tokens.decode(ids, RANKS).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in back) == sorted((i, (t or "").encode()) for i, t in texts)
    assert tokens.encode(spark.createDataFrame([], SCHEMA), RANKS).count() == 0


def test_long_texts_are_cut_at_safe_places():
    text = prose(3, 5000) + "  \n  " + prose(4, 3000)
    parts = list(tokens.safe_parts(text, 500))
    assert len(parts) > 20 and "".join(parts) == text
    with open(RANKS, "rb") as file:
        plain = tokens._encoding(file.read())
    assert [i for part in parts for i in plain.encode_ordinary(part)] == plain.encode_ordinary(text)


def test_packed_ids_unpack_from_any_place():
    ids = np.random.default_rng(1).integers(0, 1 << 13, 1001).astype("<u4")
    for bits in (13, 16, 17, 24, 32):
        packed = pack(ids, bits)
        assert len(packed) == -(-1001 * bits // 8)
        assert (unpack(packed, bits, 0, 1001) == ids).all() and (unpack(packed, bits, 777, 9) == ids[777:786]).all()


def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    texts = [(i, t) for i, t in odd_texts() if i not in (None, 1)] + [(1, "x  y"), (30, " lead"), (31, "\n in\n  ")]
    write_token_files(documents(spark, texts), VOCABULARY, f"{scratch_dir}/files", end_id=2)
    got = sorted(read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(VOCABULARY)
    start = 0
    for row, (doc_id, text) in zip(got, sorted(texts), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids) // 4)
        assert zlib.crc32(row.ids) == zlib.crc32(ids)
        start += row.n_tokens


def test_texts_without_new_words_are_encoded():
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    library = Tokenizer.from_file(VOCABULARY)
    for texts in ([], ["", "one"], ["a few words"], ["a few words", "words few a"], ["two  blanks "]):
        wanted = [np.array(library.encode(t).ids, "<u4").tobytes() for t in texts]
        assert encoder.encode(texts) == wanted


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    library = Tokenizer.from_file(VOCABULARY)
    for seed in (1, 2, 3, 1, 4, 2):
        text = prose(seed, 60)
        assert encoder.encode([text]) == [np.array(library.encode(text).ids, "<u4").tobytes()]
