"""Toxicity score that reads through disguised spellings.

Writers hide words behind digits and symbols (``l0ser``), spaces or dots between
letters (``l o s e r``) and repeated letters (``looooser``).  Such a spelling is
a noisy version of one or more words: it is laid out as a lattice of letters it
may stand for and, where letters are set apart, of gaps between words.  A digit or
symbol may also be just that (``the!!``), which reads as a gap.  The most likely
path restores the words (Viterbi decoding).  A path spells each word
either as a frequent word of the labelled texts or by a letter trigram model of
the whole corpus.

A text is then scored by its two most telling words.  The evidence of a word or
of a word's beginning is the log ratio of its frequency among toxic and among
other texts, learnt from a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import blocks
from lendwise.llm.language import SYMBOLS, letter_symbols
from lendwise.llm.quality import logistic_fit

# Letters that a digit or symbol may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
WORD = r"[^\W\d_]+"
# A whole run of letters and disguises that has both.
REPLACED = (r"(?<![^\W\d_])(?<![013457-9@$!|+])(?:[^\W\d_]++[013457-9@$!|+]|[013457-9@$!|+]++[^\W\d_])"
            r"(?:[013457-9@$!|+]|[^\W\d_])*+")
# Two or more single letters or disguises set apart.
SPACED = (r"(?<![^\W_])(?:[^\W\d_]|[013457-9@$!|+])"
          r"(?:[ ._*-](?:[^\W\d_]|[013457-9@$!|+])(?![^\W_]))++")
SEPARATORS = " ._*-"
REPEATED = r"(.)\1\1"
# Frequent words that restored spellings are compared with, and their longest length; others are read by their letters.
KNOWN_WORDS = 30_000
KNOWN_LETTERS = 32
# Log probability that a word is none of them.
NEW_WORD = -4.0
PREFIXES = (4, 5, 6, 7)
FIT_ROWS = 16_000
MIN_TOXIC_TEXTS = 3
MIN_EVIDENCE = 1.5
MEMO_WORDS = 50_000
MEMO_LETTERS = 64
# Log-odds of every text where no toxic text is labelled.
NOTHING_LEARNT = -10.0
# Features that a task counts before it passes the counts on.
COUNTED_FEATURES = 100_000


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of a letter after the two before it, from every text of the corpus.

    Letters are the symbols of ``letter_symbols``; 0 is the gap between words.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, counts = letter_symbols(), np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0), 1 << 20):
                codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
                line = symbols[codes].astype(np.int32)
                if len(line) > 2:
                    counts += np.bincount((line[:-2] * SYMBOLS + line[1:-1]) * SYMBOLS + line[2:], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"gram": found, "n": counts[found]})

    totals = np.zeros(SYMBOLS ** 3)
    for gram, n in (docs.where(F.col(text).isNotNull()).select(text).mapInArrow(counted, "gram long, n long")
                    .groupBy("gram").agg(F.sum("n")).collect()):  # at most SYMBOLS ** 3 rows
        totals[gram] = n
    table = totals.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = table.sum(axis=0) + 1.0 / SYMBOLS
    after_one = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((table + 4 * after_one) / (table.sum(axis=2, keepdims=True) + 4)).astype(np.float32)


def known_words(sample: DataFrame, sizes: dict[bool, int]) -> dict[str, float | None]:
    """Log probability of the most frequent words of ``sample``; beginnings of words that are none have a null.

    Toxic and other texts count half each, however few are toxic.
    """
    share = F.when(F.col("toxic"), 0.5 / max(sizes.get(True, 0), 1)).otherwise(0.5 / max(sizes.get(False, 0), 1))
    found = (sample.select(share.alias("share"), F.explode(F.array_distinct(
                 F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
             .where(F.length("word") <= KNOWN_LETTERS).groupBy("word").agg(F.sum("share").alias("share"))
             .orderBy(F.desc("share"), "word").limit(KNOWN_WORDS).collect())
    total, known = sum(row["share"] for row in found), {}
    for word, share in found:
        known.update((word[:size], None) for size in range(1, len(word)) if word[:size] not in known)
        known[word] = math.log(share / total)
    return known


def restore(spelling: str, model: np.ndarray, known: dict[str, float | None]) -> list[str]:
    """Most likely words behind a disguised spelling (in lower case)."""
    symbols = letter_symbols()
    # Longer paths are not to lose by their length alone.
    per_letter = 2.5
    # Best path by its state: the beginning of a known word, or the last two symbols of another (none between words).
    between = (0, 0)
    paths: dict[str | tuple[int, int], tuple[float, tuple | None]] = {between: (0.0, None)}

    def ended(state: str | tuple[int, int], score: float) -> float | None:
        """Score if the word ends here; null if it cannot."""
        if isinstance(state, str):
            return None if known[state] is None else score + known[state]
        return score if state == between else score + float(model[state[0], state[1], 0])

    before, apart = "", False
    for sign in spelling:
        options = DISGUISES.get(sign, sign if sign.isalpha() else "")
        if not options:
            apart = apart or sign in SEPARATORS
            continue
        following: dict[str | tuple[int, int], tuple[float, tuple | None]] = {}

        def reach(state: str | tuple[int, int], score: float, path: tuple | None) -> None:
            if state not in following or following[state][0] < score:
                following[state] = (score, path)

        def begin(score: float, path: tuple | None, letter: str) -> None:
            symbol = int(symbols[ord(letter)])
            reach((0, symbol), score + NEW_WORD + float(model[0, 0, symbol]) + per_letter, (path, letter))
            if letter in known:
                reach(letter, score + per_letter, (path, letter))

        for state, (score, path) in paths.items():
            if state == between:
                if sign in DISGUISES:
                    reach(between, score, path)
                for letter in options:
                    begin(score, path, letter)
                continue
            repeated = options == before
            if repeated:  # it may stand for the letter before it
                reach(state, score, path)
            end = ended(state, score) if apart or sign in DISGUISES else None
            if end is not None and sign in DISGUISES:
                reach(between, end, (path, " "))
            for letter in options:
                if isinstance(state, str):
                    if state + letter in known:
                        reach(state + letter, score + per_letter, (path, letter))
                else:
                    symbol = int(symbols[ord(letter)])
                    if not (repeated and state == (symbol, symbol)):  # no letter stands three times
                        reach((state[1], symbol), score + float(model[*state, symbol]) + per_letter, (path, letter))
                if apart and end is not None:
                    begin(end, (path, " "), letter)
        paths, before, apart = following, options, False
    _, path = max(((end, path) for state, (score, path) in paths.items() if (end := ended(state, score)) is not None),
                  key=lambda found: found[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)).split()


class Reader:
    """Words of a text with disguised ones restored."""

    def __init__(self, model: np.ndarray, known: dict[str, float | None]):
        self.model, self.known, self.restored = model, known, {}
        self.words, self.spaced = re.compile(WORD).findall, re.compile(SPACED).findall
        self.replaced, self.repeated = re.compile(REPLACED).findall, re.compile(REPEATED).search

    def restore(self, spelling: str) -> list[str]:
        if len(spelling) > MEMO_LETTERS:  # hardly met again
            return restore(spelling, self.model, self.known)
        if spelling not in self.restored:
            if len(self.restored) >= MEMO_WORDS:
                self.restored.clear()
            self.restored[spelling] = restore(spelling, self.model, self.known)
        return self.restored[spelling]

    def read(self, text: str) -> set[str]:
        low = text.lower()
        spaced = [run for run in self.spaced(low) if self.words(run)]  # not of digits and symbols alone
        return set(self.words(low)).union(*map(self.restore, spaced + self.replaced(low)))

    def features(self, word: str) -> list[str]:
        """The word and its beginnings; also of what it restores to, if a letter is repeated."""
        found = [word, *(f"{word[:size]}*" for size in PREFIXES if len(word) > size)]
        if self.repeated(word):
            found += [feature for plain in self.restore(word) if not self.repeated(plain) for feature in self.features(plain)]
        return found


class Evidence(dict):
    """Evidence of each word met so far."""

    def __init__(self, reader: Reader, weights: dict[str, float]):
        super().__init__()
        self.reader, self.weights = reader, weights

    def __missing__(self, word: str) -> float:
        value = max(self.weights.get(feature, 0.0) for feature in self.reader.features(word))
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = value
        return value

    def of(self, text: str) -> float:
        """Sum of the two strongest words."""
        values = sorted(map(self.__getitem__, self.reader.read(text)))
        return float(sum(values[-2:]))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic") -> dict:
    """Letter model of all ``docs``, and frequent words and word evidence from ``labelled``, a bounded table of texts and 0/1 labels.

    Repeated texts count once.  Without toxic texts, or without any labelled text, every score is near 0.
    """
    model = letter_model(docs, text)
    sample = (labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
              .select(F.col(text).alias("text"), (F.col(label) == 1).alias("toxic"))
              .dropDuplicates(["text"]).persist())
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    known = known_words(sample, sizes)

    def counts(texts: DataFrame, among: set[str] | None) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, found = Reader(model, known), Counter()

            def report() -> pa.RecordBatch:
                return pa.RecordBatch.from_pydict({"feature": pa.array(found.keys(), pa.string()),
                                                   "n": pa.array(found.values(), pa.int64())})

            for batch in batches:
                for value in batch.column(0):
                    features = {feature for word in reader.read(value.as_py()) for feature in reader.features(word)}
                    found.update(features if among is None else features & among)
                    if len(found) >= COUNTED_FEATURES:
                        yield report()
                        found.clear()
            yield report()

        return texts.select("text").mapInArrow(counted, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))

    # The sample is bounded, and so are the features that several of its toxic texts share.
    toxic = dict(map(tuple, counts(sample.where("toxic"), None).where(F.col("n") >= MIN_TOXIC_TEXTS).collect()))
    other = dict(map(tuple, counts(sample.where("not toxic"), set(toxic)).collect())) if toxic else {}
    base = math.log((sizes.get(False, 0) + 1) / (sizes.get(True, 0) + 1))
    weights = {feature: math.log((n + 0.5) / (other.get(feature, 0) + 0.5)) + base for feature, n in toxic.items()}
    fitted = {"letters": model, "known": known,
              "weights": {feature: weight for feature, weight in weights.items() if weight >= MIN_EVIDENCE}}
    if not sizes.get(True):
        sample.unpersist()
        return fitted | {"slope": 0.0, "offset": NOTHING_LEARNT}
    scored = sample.select(_evidence(fitted, F.col("text")).alias("evidence"), "toxic").toPandas()
    sample.unpersist()
    slope, offset = logistic_fit(scored["evidence"].to_numpy(float), scored["toxic"].to_numpy(bool))
    return fitted | {"slope": max(slope, 0.0), "offset": offset}


def _evidence(model: dict, text: Column) -> Column:
    letters, words, weights = model["letters"], model["known"], model["weights"]

    @F.arrow_udf("double")
    def evidence(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Evidence(Reader(letters, words), weights)
        for column in columns:
            yield pa.array([known.of(value.as_py() or "") for value in column], pa.float64())

    return evidence(text)


def toxicity_score(model: dict, text: Column) -> Column:
    """Probability that a text is toxic, from 0 to 1.  A null reads as empty text."""
    return 1 / (1 + F.exp(-(_evidence(model, text) * model["slope"] + model["offset"])))
