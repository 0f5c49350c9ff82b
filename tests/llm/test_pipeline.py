"""The corpus pipeline, stage by stage, on documents with every kind of oddity."""

import os

import corpus_pipeline as pipeline
from headway.llm.tokens import decode
from tests.llm.samples import odd_texts, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# A made-up credential.
SECRET = "password = 'abcdefghijkl0123'"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en" if n % 3 else None, f"s{n % 2}", len(t or "")) for n, (i, t) in
                                  enumerate(texts)], COLUMNS)


def test_each_stage_decides_on_all_its_rows(spark, scratch_dir):
    texts = odd_texts() + [(i, prose(i, 150)) for i in range(100, 130)]
    texts += [(200, prose(100, 150) + " more"), (201, prose(101, 150)), (300, f"{prose(300)} {SECRET}")]
    stages = dict(pipeline.STAGES)
    assert list(stages) == ["language", "near copies", "secrets", "mixing", "tokens"]
    docs = table(spark, texts)

    told = stages["language"](spark, docs, scratch_dir).cache()
    assert told.columns == docs.columns and told.filter("lang is null").isEmpty()
    assert sorted(repr(r.doc_id) for r in told.collect()) == sorted(
        repr(i) for i, t in texts if t and any(c.isalpha() for c in t))

    single = stages["near copies"](spark, told, scratch_dir).cache()
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns
    assert len(set(ids) & {100, 200}) == 1 and len(set(ids) & {101, 201}) == 1 and ids.count(1) <= 1
    assert set(range(102, 130)) <= set(ids)

    clean = stages["secrets"](spark, single, scratch_dir).cache()
    assert clean.columns == docs.columns and clean.count() == single.count()
    assert clean.filter("text like '%abcdefghijkl%'").isEmpty()
    assert clean.join(single, ["doc_id", "text"], "left_semi").count() >= single.filter("doc_id is not null").count() - 1

    mixed = stages["mixing"](spark, clean, scratch_dir).cache()
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in clean.collect()}

    ids = stages["tokens"](spark, mixed, scratch_dir)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    back = decode(ids, ranks).select("decoded").collect()
    assert sorted(bytes(r.decoded).decode() for r in back) == sorted(r.text for r in mixed.collect())


def test_pipeline_of_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert pipeline.run(spark, scratch_dir).count() == 0
