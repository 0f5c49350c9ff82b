"""Near-duplicate documents and vectors against brute force."""

import math

import numpy as np

from headway.llm.near_copies import near_copies
from headway.llm.near_vectors import near_vectors
from tests.llm.samples import SCHEMA, documents, odd_texts, prose


def test_copies_share_a_group_and_others_do_not(spark):
    base = prose(100, 300)
    near = base.split(" ")
    near[50] = "changed"
    texts = [(10, base), (11, base.upper()), (12, " ".join(near)), (13, prose(101, 300)), (14, prose(102, 300))]
    got = {r.doc_id: (r.group_id, r.kept) for r in near_copies(documents(spark, texts)).collect()}
    assert got == {10: (10, True), 11: (10, False), 12: (10, False), 13: (13, True), 14: (14, True)}


def test_chain_of_edits_is_one_group(spark):
    words = prose(7, 400).split()
    texts = []
    for step in range(12):
        words[step * 30] = f"edit{step}"
        texts.append((step, " ".join(words)))
    assert {r.group_id for r in near_copies(documents(spark, texts)).collect()} == {0}


def test_copies_join_through_their_source_whatever_its_id(spark):
    words = [f"w{i}" for i in range(600)]
    rng = np.random.default_rng(1)
    texts = [(1000, " ".join(words))]
    for copy in range(600):
        edited = list(words)
        for place in rng.choice(120, 8, replace=False) * 5:
            edited[place] = f"edit{copy}"
        texts.append((copy, " ".join(edited)))
    assert {r.group_id for r in near_copies(documents(spark, texts)).collect()} == {0}


def test_few_copies_are_found_among_many_texts_with_a_shared_passage(spark):
    passage = prose(1, 260)
    texts = [(i, f"{passage} {prose(1000 + i, 60)}") for i in range(600)]
    texts += [(2000 + i, texts[i][1] + " more") for i in range(300, 310)]
    got = {r.doc_id: r.group_id for r in near_copies(documents(spark, texts)).collect()}
    assert all(got[2000 + i] == got[i] for i in range(300, 310)) and len(set(got.values())) == 600


def test_odd_documents(spark):
    rows = near_copies(documents(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        if r.doc_id in (2, 3, 4):
            assert (r.group_id, r.n_links, r.kept) == (r.doc_id, 0, True)
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    x = np.concatenate([centres + 0.12 * rng.normal(size=centres.shape) for _ in range(20)] + [centres[:5], centres[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [math.nan] * 32), (9004, [1.0, None]), (9005, []), (None, [1.0] * 32)]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + odd
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    found = {r.vec_id: r for r in got}
    assert len(got) == len(rows)
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= wanted).all() and links.sum() >= 0.98 * wanted.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
