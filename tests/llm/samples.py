"""Invented rows for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, bucket long"


def prose(seed: int, words: int = 120) -> str:
    """Made-up words in made-up lines."""
    rng = random.Random(seed)
    parts = ["".join(rng.choice(["ba", "ke", "li", "mo", "su", "tra", "ne"]) for _ in range(rng.randint(1, 4)))
             for _ in range(words)]
    return "\n".join(" ".join(parts[i:i + 12]) for i in range(0, words, 12))


def documents(spark, texts):
    """(doc_id, text) pairs as rows with further columns of clashing names."""
    return spark.createDataFrame(
        [(i, t, "en", f"s{(i or 0) % 3}" if i is None or i % 5 else None, None, "x", 1) for i, t in texts], SCHEMA)


def odd_texts():
    """Null, empty, blank and long texts, repeated rows, and a row without id."""
    return [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (4, " \n\t "), (5, prose(5, 60_000)), (None, prose(1)),
            (6, "a"), (7, "  é ß　漢字 \n\n x  "), (8, prose(8)), (9, "!" * 3000)]
