"""Small made-up tables for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


def sentence(rng: random.Random, words: int, alphabet: str = "abcde") -> str:
    return " ".join("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents with extra columns whose names the operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, text, "en", "made up", len(text or ""), 0.5, "x") for i, text in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Copies, near copies, shared passages, and texts that are null, blank, short, long or not ASCII."""
    rng = random.Random(seed)
    base, passage = sentence(rng, 200), sentence(rng, 70)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    shared = [f"{sentence(rng, 30)} {passage} {sentence(rng, rng.randint(0, 40))}" for _ in range(6)]
    return [None, "", "  \n\t ", "one", base, base, near, near.upper(), *shared, passage, "a " * 300,
            "Élan ÉLAN élan \u00a0 x\u2003y \u2581 z\x00", sentence(rng, 5000), *(sentence(rng, n) for n in (3, 9, 10, 49, 50, 51))]
