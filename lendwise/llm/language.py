"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  The vectors of three
neighbouring letters, each rotated by its place, are multiplied into one n-gram
vector; a text's n-gram vectors are added up.  The prototype of a language is
the sum of its texts' unit vectors, and a text gets the language whose
prototype has the largest cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import TextBlock, blocks

DIMENSIONS = 1024
SYMBOLS = 64
BLOCK_BYTES = 1 << 20
FIT_ROWS = 20_000
UNKNOWN = "und"


@cache
def letter_symbols() -> np.ndarray:
    """Symbol of every code point: 0 for all but letters, a to z apart, other letters by code."""
    symbols = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            symbols[code] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return symbols


@cache
def letter_vectors() -> np.ndarray:
    """Random vectors of the symbols, one table for each place in an n-gram."""
    base = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in (2, 1, 0)])


def text_vectors(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text of a block, and whether it has a letter."""
    raw, vectors = block.data.tobytes(), letter_vectors()
    symbols = letter_symbols()
    grams, owners, lettered = [], [], np.zeros(len(block.starts), bool)
    for row, (start, end) in enumerate(zip(block.starts.tolist(), block.ends.tolist())):
        codes = np.frombuffer(raw[start:end].decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        line = symbols[codes]
        lettered[row] = line.any()
        # Whatever lies between two words counts as one gap.
        line = np.concatenate([[0], line[(line > 0) | np.append(line[1:] > 0, False)], [0]]).astype(np.int32)
        gram = (line[:-2] * SYMBOLS + line[1:-1]) * SYMBOLS + line[2:]
        found, counts = np.unique(gram, return_counts=True)
        grams.append((found, counts))
        owners.append(np.full(len(found), row))
    all_grams = np.concatenate([found for found, _ in grams])
    used, column = np.unique(all_grams, return_inverse=True)
    table = np.zeros((len(grams), len(used)), np.float32)
    table[np.concatenate(owners), column] = np.concatenate([counts for _, counts in grams])
    bound = (vectors[0][used // SYMBOLS ** 2] * vectors[1][used // SYMBOLS % SYMBOLS] * vectors[2][used % SYMBOLS])
    return table @ bound.astype(np.float32), lettered


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  max_rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """Unit prototype of every language, learnt from about ``max_rows`` labelled texts.

    A random share of the rows is read when there are more.  Texts that are
    null, have no letter or no language are left out.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = known.select(lang).count()
    if rows > max_rows:
        known = known.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int((1 << 20) * max_rows / rows))

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for block in blocks(batch.column(0), BLOCK_BYTES):
                vectors, lettered = text_vectors(block)
                vectors, names = unit(vectors)[lettered], langs[block.first:block.last][lettered]
                for name in set(names):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0, dtype=float)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "sums": [x.tolist() for x in sums.values()]})

    parts = known.select(text, lang).mapInArrow(bundled, "lang string, sums array<double>")
    totals = (parts.select("lang", F.posexplode("sums").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for name, place, value in totals:
        prototypes.setdefault(name, np.zeros(DIMENSIONS))[place] = value
    return {name: unit(prototypes[name]) for name in sorted(prototypes)}


def language(prototypes: dict[str, np.ndarray], text: Column) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with that language's prototype (0 at least).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when no language was learnt.  Ties go to the first name.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    table = np.stack([*prototypes.values()]).astype(np.float32).T if prototypes else None

    @F.arrow_udf("lang string, score double")
    def best(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in blocks(column, BLOCK_BYTES):
            vectors, lettered = text_vectors(block)
            if table is None:
                lettered[:] = False
            cosine = unit(vectors) @ table if table is not None else np.zeros((len(vectors), 1))
            winner = np.where(lettered, cosine.argmax(axis=1), len(names) - 1)
            langs.extend(names[winner])
            scores.append(np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0.0).astype(float))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([[], *scores]))],
                                          names=["lang", "score"])

    return best(text)
