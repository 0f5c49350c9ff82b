"""Periodic runs against brute force."""

import hashlib
import random

import numpy as np

from headway.llm import runs
from headway.llm.runs import periodic_runs, runs_of, summarise_runs
from tests.llm.samples import SCHEMA, documents, odd_texts


def plain_runs(words, min_length=6, min_periods=4):
    found = {}
    for p in range(1, len(words) // min_periods + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(min_length, min_periods * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return sorted(((s, size, p) for (s, size), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, size, p in found for i in range(start + p, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words, length = [], rng.randint(0, 70)
        while len(words) < length:
            words += [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 6))] * rng.randint(1, 8)
        yield " ".join(words)


def test_runs_equal_brute_force(spark):
    texts = odd_texts() + list(enumerate(repetitive_texts(1500, 1), 100)) + [(50, "é " * 4000), (51, "a b\n" * 999 + "c")]
    found = periodic_runs(documents(spark, texts))
    assert {"doc_id", "words", "bucket", "runs", "collapsed"} <= set(found.columns)
    got = sorted(((repr(r.doc_id), r.text or "", [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()),
                 key=repr)
    wanted = []
    for doc_id, text in texts:
        words = (text or "").split() if "　" not in (text or "") else "é ß　漢字 x".split(" ")
        exact = plain_runs(words) if len(words) < 50_000 else []
        wanted.append((repr(doc_id), text or "", exact, collapsed(words, exact)))
    assert got == sorted(wanted, key=repr)
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_portions_give_the_same_runs(monkeypatch):
    monkeypatch.setattr(runs, "CANDIDATES_AT_ONCE", 50)
    for text in repetitive_texts(40, 2):
        words = text.split()
        codes = np.array([-1, *(ord(w) for w in words), -2])
        assert [(s - 1, size, p) for s, size, p in runs_of(codes).tolist()] == plain_runs(words)


def test_long_repeats_are_found_at_their_exact_borders():
    rng = np.random.default_rng(4)
    part = rng.integers(0, 500, 30_011)
    codes = np.concatenate([[-1], rng.integers(500, 900, 777), np.tile(part, 5)[:140_000], [901, -2]])
    assert runs_of(codes).tolist() == [[778, 140_000, 30_011]]


def test_summary_names_the_strongest_run(spark):
    texts = [(1, "x " + "a b " * 5 + "y " + "c " * 6), (2, "plain"), (3, "p q " * 4 + "z " + "r s " * 4)]
    got = {r.doc_id: r for r in summarise_runs(periodic_runs(documents(spark, texts))).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 12, 6, 1, 6000)
    assert got[1].runs_sha256 == hashlib.sha256(b"1,10,2\n12,6,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"x a b y c").hexdigest()
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    assert got[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert (got[3].n_runs, got[3].start) == (2, 0)
