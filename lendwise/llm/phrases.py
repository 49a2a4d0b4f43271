"""Frequent phrases of a corpus, mined level by level over relations of occurrences.

A relation lists where the phrases of one length stand.  Texts are cut into
pieces at punctuation and into words, and a place counts the words of a block of
texts one by one, leaving one free between two pieces.  A block's relation is
stored in order of place, as one array that holds the number of the phrase at
each place, or 0.

Every level takes the relation of the one before it, keeps the occurrences of
frequent phrases and joins those at neighbouring places to phrases one word
longer, which are written, counted, and feed the next level.  Phrases whose
beginning or end is rare are so never built.

The frequent phrases reach the tasks as a bitmap of fixed size, in which a rare
phrase may pass for a frequent one but never the reverse.  Counts are taken of the
phrases themselves, so what passed wrongly is dropped by its count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import blocks
from lendwise.llm.scratch import Scratch

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
# A shorter phrase goes if a longer one around it has this share of its occurrences, in percent.
CONTAINED_PERCENT = 50
UNKNOWN = "und"
BLOCK_BYTES = 1 << 20
# Bits of the bitmap of frequent phrases: 16 MB for every task.
FILTER_BITS = 1 << 27
_BUCKET_BITS = 1 << 15  # bits of one row of bitmap_construct_agg
BREAK = b"\xff"  # stands in no UTF-8 text
_PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(ascii_uppercase.encode() + b"\t" + _PUNCTUATION,
                         ascii_lowercase.encode() + b" " + BREAK * len(_PUNCTUATION))
# A row holds a block; its phrases are joined by line breaks, which none contains.
_RELATION = "lang string, places binary, phrases binary"


def _block(lang: str, places: np.ndarray, phrases: list[bytes]) -> pa.RecordBatch:
    """One row of a relation; ``places`` holds numbers of ``phrases``, from 1."""
    return pa.RecordBatch.from_pydict({"lang": [lang], "places": [places.astype(np.int32).tobytes()],
                                       "phrases": [b"\n".join(phrases)]})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Language, places and phrases of every block."""
    for batch in batches:
        for lang, places, phrases in zip(*(batch[name] for name in ("lang", "places", "phrases"))):
            yield lang.as_py(), np.frombuffer(places.as_buffer(), np.int32), phrases.as_py().split(b"\n")


def word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words, from batches of ``lang`` and ``text``."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for block in blocks(batch.column(1), BLOCK_BYTES):
            raw, rows = block.data.tobytes(), defaultdict(list)
            for lang, start, end in zip(langs[block.first:block.last], block.starts.tolist(), block.ends.tolist()):
                rows[lang].append(raw[start:end])
            for lang, values in rows.items():
                words = BREAK.join(values).translate(_PLAIN).replace(BREAK, b" " + BREAK + b" ").split()
                numbers = defaultdict(count().__next__)
                numbers[BREAK]  # is 0
                places = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                if len(numbers) > 1:
                    yield _block(lang, places, list(numbers)[1:])


def occurrences_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase stands in each block, as lang, phrase and n."""
    for lang, places, phrases in _rows(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).view(pa.string()),
             pa.array(np.bincount(places, minlength=len(phrases) + 1)[1:], pa.int64())], names=["lang", "phrase", "n"])


def frequent_bits(frequent: DataFrame) -> np.ndarray:
    """Bitmap of the hashes of ``lang`` and ``phrase``."""
    bit = F.xxhash64("lang", "phrase").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = (frequent.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _BUCKET_BITS).cast("int").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("bit") % _BUCKET_BITS).alias("bits"))
            .collect())  # FILTER_BITS / _BUCKET_BITS rows at most
    bits = np.zeros((FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, part in rows:
        bits[bucket] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def longer_occurrences(relation: DataFrame, bits: np.ndarray) -> DataFrame:
    """The relation of phrases one word longer, joined from neighbouring frequent ones."""
    bits = relation.sparkSession.sparkContext.broadcast(bits)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bits.value
        for lang, places, phrases in _rows(batches):
            seed = xxhash.xxh64_intdigest(lang.encode(), 42)
            hashes = np.fromiter((xxhash.xxh64_intdigest(phrase, seed) for phrase in phrases),
                                 np.uint64, len(phrases)) & np.uint64(FILTER_BITS - 1)
            frequent = np.append(False, known[hashes >> np.uint64(3)] >> (hashes & np.uint64(7)).astype(np.uint8) & 1 > 0)
            here = np.where(frequent[places], places, 0)
            meets = np.flatnonzero((here[:-1] > 0) & (here[1:] > 0))  # the next place continues the piece
            pairs, number = np.unique(here[meets].astype(np.int64) * len(frequent) + here[meets + 1], return_inverse=True)
            if len(pairs):
                longer = np.zeros(len(here), np.int32)
                longer[meets] = number + 1
                last = {i: phrases[i - 1].rpartition(b" ")[2] for i in np.flatnonzero(frequent).tolist()}
                yield _block(lang, longer, [phrases[left - 1] + b" " + last[right] for left, right in zip(
                    (pairs // len(frequent)).tolist(), (pairs % len(frequent)).tolist())])

    return relation.mapInArrow(joined, _RELATION)


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text: str = "text",
                     lang: str = "lang") -> tuple[list[DataFrame], DataFrame]:
    """Tables of ``lang, phrase, n``, one for each number of words, and ``lang, n`` with all words of a language.

    A phrase is listed if it occurs ``min_count`` times in its language; occurrences
    may overlap, but don't reach over punctuation or line ends.  Null texts have no words;
    a null language counts as ``und``.
    """
    scratch, levels = Scratch(docs.sparkSession, "phrases"), []
    relation = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).mapInArrow(
        word_occurrences, _RELATION)
    for size in range(1, max_words + 1):
        relation, path = scratch.write(relation, large_rows=True)
        if size > 1:
            scratch.drop(previous)
        counted = relation.mapInArrow(occurrences_in_blocks, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
            F.sum("n").alias("n"))
        if size == 1:
            counted, words_path = scratch.write(counted)
            totals, _ = scratch.write(counted.groupBy("lang").agg(F.sum("n").alias("n")))
        frequent, _ = scratch.write(counted.where(F.col("n") >= min_count))
        levels.append(frequent)
        if size < max_words:
            relation, previous = longer_occurrences(relation, frequent_bits(frequent)), path
    scratch.drop(path)
    scratch.drop(words_path)
    return levels, totals


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words stand together more often than alone.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts, cut where they explain it best), n (words of the language) and score =
    floor(1000000 * a * a / (l * r)).  A phrase that mostly stands inside one
    longer phrase is left out.  Ties go to the more frequent phrase, then in byte order.
    """
    levels, totals = frequent_phrases(docs, max_words, min_count, text, lang)
    known = levels[0]
    for level in levels[1:-1]:
        known = known.union(level)
    candidates = levels[1]
    for level in levels[2:]:
        candidates = candidates.union(level)
    candidates = candidates.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size, cut = F.size("words"), F.col("cut")
    halves = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
              .select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("first"), part(cut + 1, size - cut).alias("rest"))
              .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    # Decimals of this size are exact for up to 10**14 occurrences.
    exact = {name: f"cast({name} as decimal(14, 0))" for name in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    scored = (halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    length, start = F.col("length"), F.col("start")
    around = (candidates.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), size - length + 1)))
              .select("lang", part(start, length).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
