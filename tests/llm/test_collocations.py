"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from headway.llm import collocations as col
from headway.llm.collocations import collocations, frequent_phrases
from tests.llm.samples import SCHEMA, odd_texts


def plain_counts(texts, longest):
    """Occurrences of every phrase of up to ``longest`` words per language."""
    found = Counter()
    for lang, text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und", ()] += len(words)
            for size in range(1, longest + 1):
                found.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return found


def plain_collocations(texts, longest=3, least=10, limit=2000):
    f = plain_counts(texts, longest)
    often = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    within = Counter()
    for (lang, words), a in often.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                within[lang, words[i:i + size]] = max(within[lang, words[i:i + size]], a)
    rows = []
    for (lang, words), a in often.items():
        if 100 * within[lang, words] >= 50 * a:
            continue
        score, k = min((1_000_000 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words)))
        rows.append((lang, -score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= limit:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, f[lang, ()], -score))
    return out


def sample_texts(count=400, seed=5):
    rng = random.Random(seed)
    words = ["new", "York", "NEW", "city", "the", "of", "é", "É", "a\tb", "  x", "漢 字", "hall.", "town,", "hall", "w" * 900]
    return [(rng.choice(["en", "fr", None]), " ".join(rng.choice(words[:rng.randint(2, 15)])
                                                      for _ in range(rng.randint(0, 60)))) for _ in range(count)]


def rows(spark, texts):
    return spark.createDataFrame([(i // 2 if i % 7 else None, t, lang, None, None, "x", 1)
                                  for i, (lang, t) in enumerate(texts)], SCHEMA)


def test_ranking_equals_a_plain_count(spark):
    texts = sample_texts() + [("en", t) for _, t in odd_texts()]
    for longest, limit in ((3, 2000), (4, 5)):
        got = sorted(tuple(r) for r in collocations(rows(spark, texts), longest, 10, limit).collect())
        assert got == sorted(plain_collocations(texts, longest, 10, limit)) and got


def test_counts_do_not_depend_on_portions(spark, monkeypatch):
    monkeypatch.setattr(col, "BYTES_AT_ONCE", 100)
    monkeypatch.setattr(col, "STRETCHES_AT_ONCE", 7)
    texts = sample_texts(60, 6)
    plain = col.Words([t for _, t in texts], col.np.zeros(60, col.np.int64))
    whole = {size: sorted(map(tuple, plain.phrases(size)[1].T.tolist())) for size in range(4)}
    parts = [col.Words([t], col.np.zeros(1, col.np.int64)) for _, t in texts]
    for size in range(4):
        assert sorted(tuple(m) for p in parts for m in p.phrases(size)[1].T.tolist()) == whole[size]


def test_empty_tables_and_rare_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    few = frequent_phrases(rows(spark, [("en", "one two"), ("en", None)]), least=2)
    assert [tuple(r) for r in few.collect()] == [("en", 0, "", 2)]
