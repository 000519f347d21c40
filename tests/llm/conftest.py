from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("", "ra", "shi", "to", "vel", "zen")]


def sentence(seed: int, n: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) for _ in range(n))


DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size long, key long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents with nulls, empty and long texts, repeated rows and clashing columns."""
    rows = [(i, sentence(i, 80), "en", f"s{i % 3}") for i in range(30)]
    rows += [(30, sentence(1, 80) + " end", "en", "s0"), (31, "", None, None), (32, None, None, "s1"),
             (33, " \t\n ", "en", "s1"), (34, "two words", "en", None), (None, sentence(99, 60), "en", "s2"),
             (35, "é" * 3000 + " " + sentence(7, 6000), "fr", "s0"), (36, "7" * 5000, "en", "s0")]
    rows += [rows[3], rows[3]]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 5, 6) for r in rows], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
