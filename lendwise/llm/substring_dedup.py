"""Remove long passages that an earlier document has already.

Passages of ``WINDOW`` words or more are found by winnowing: documents are cut
into blocks by their own words alone, and blocks or windows are compared by hash:

1. Every window of words chooses an anchor, the smallest hash of a run of
   ``GRAM`` words in it.  Neighbouring windows with one anchor form a block.
   Equal windows choose equal anchors, so a passage shared by two documents
   lies in blocks with common anchors.
2. The blocks of all documents are indexed by anchor.  Where every block with
   an anchor has the same words, it is copied as a whole from the first
   document that has it.
3. Where blocks with an anchor differ, a copied passage begins or ends inside them.
   There single windows are compared, which finds the exact boundary.

Windows are compared by 64-bit hashes.  Only one row per block and the windows
at the boundaries of passages are shuffled, and groups are reduced to their first
document before the shuffle.  The first documents are written before they are
joined back, so that Spark can split a passage that very many documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.llm.arrow_text import TextBlock, blocks
from lendwise.llm.names import unused_name
from lendwise.llm.scratch import Scratch

WINDOW = 50
GRAM = 15
BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, computed as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(size, step, np.uint64)])) for step in (_STEP, pow(_STEP, -1, 1 << 64)))
        return self.up[:size], self.down[:size]


POWERS = Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of ``values``; equal contents have equal hashes wherever they stand."""
    up, down = POWERS.reach(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the block, and the first word of each row (and one more)."""
    inside = ~_IS_SPACE[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = block.ends > block.starts
    opens[block.starts[filled]] = inside[block.starts[filled]]
    closes[block.ends[filled] - 1] = inside[block.ends[filled] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.append(np.searchsorted(starts, block.starts), len(starts))


def smallest_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest value of each run of ``length`` values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def anchored_blocks(block: TextBlock) -> tuple[np.ndarray, ...]:
    """(row, first window, number of windows, anchor, hash of all its words) of every block."""
    starts, ends, firsts = word_spans(block)
    if len(starts) < WINDOW:
        return tuple(np.empty(0, kind) for kind in (np.int64,) * 3 + (np.uint64,) * 2)
    hashes = range_hashes(_BYTE_VALUES[block.data], starts, ends)
    place = np.arange(len(hashes) - GRAM + 1)
    anchors = smallest_in_runs(range_hashes(hashes, place, place + GRAM), WINDOW - GRAM + 1)
    rows = np.repeat(np.arange(len(block.starts)), np.diff(firsts))
    whole = np.flatnonzero(rows[:len(anchors)] == rows[WINDOW - 1:])  # windows inside one row
    if not len(whole):
        return tuple(np.empty(0, kind) for kind in (np.int64,) * 3 + (np.uint64,) * 2)
    anchor, row = anchors[whole], rows[whole]
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    counts = np.diff(np.append(begins, len(whole)))
    first = whole[begins]
    return (row[begins], first - firsts[row[begins]], counts, anchor[begins],
            range_hashes(hashes, first, first + counts + WINDOW - 1))


def window_hashes(text: pa.Array, spans: list[list[dict]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, window, hash) of the windows in each text's ``spans`` (first window, number)."""
    for block in blocks(text, BLOCK_BYTES):
        starts, ends, firsts = word_spans(block)
        hashes = range_hashes(_BYTE_VALUES[block.data], starts, ends)
        wanted = [(row, span["first"], span["windows"]) for row in range(block.first, block.last) for span in spans[row]]
        rows, first, count = np.array(wanted, np.int64).reshape(-1, 3).T
        rows, window = np.repeat(rows, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = firsts[rows - block.first] + window
        yield rows, window, range_hashes(hashes, at, at + WINDOW)


def duplicate_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, version, spans): the windows of each text that also start in a text with a smaller key.

    A span is a first window and a number of windows; ``version`` is the XXH64
    of the text, which tells rows with one key apart.  Texts without such
    windows have no row.  Rows without a key are neither cut nor copied from.
    """
    scratch = Scratch(docs.sparkSession, "substrings")
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    names = ["key", "version"]
    span = "first int, windows int"

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                row, first, count, anchor, content = anchored_blocks(block)
                owners = [batch[name].take(pa.array(row + block.first)) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*owners, pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=[*names, "first", "windows", "anchor", "content"])

    key_type = texts.schema["key"].dataType
    owner = T.StructType([T.StructField("key", key_type), T.StructField("version", T.LongType())])
    found, index_path = scratch.write(texts.mapInArrow(indexed, T.StructType(
        [*owner.fields, *T._parse_datatype_string(f"{span}, anchor long, content long").fields])))
    anchors, anchors_path = scratch.write(found.groupBy("anchor").agg(F.min("key").alias("earliest"), F.max("key").alias("latest"),
                                               (F.min("content") == F.max("content")).alias("uniform"))
                                          .where("earliest < latest").drop("latest"))
    shared, _ = scratch.write(found.join(anchors, "anchor").where("not uniform or key > earliest")
                                        .select(*names, "first", "windows", "uniform"))
    scratch.drop(index_path)
    scratch.drop(anchors_path)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, window, hashed in window_hashes(batch["text"], batch["spans"].to_pylist()):
                owners = [batch[name].take(pa.array(row)) for name in names]
                yield pa.RecordBatch.from_arrays([*owners, pa.array(window.astype(np.int32)), pa.array(hashed.view(np.int64))],
                                                 names=[*names, "first", "content"])

    edges = shared.where("not uniform").groupBy(*names).agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    windows, _ = scratch.write(texts.dropDuplicates(names).join(edges, names).select(*names, "text", "spans").mapInArrow(
        compared, T.StructType([*owner.fields, *T._parse_datatype_string("first int, content long").fields])))
    earliest, _ = scratch.write(windows.groupBy("content").agg(F.min("key").alias("earliest"), F.max("key").alias("latest"))
                                .where("earliest < latest").drop("latest"))
    copied = windows.join(earliest, "content").where("key > earliest").select(*names, "first", F.lit(1).alias("windows"))
    return (shared.where("uniform").select(*names, "first", "windows").union(copied)
            .groupBy(*names).agg(F.collect_list(F.struct("first", "windows")).alias("spans")))


def cut(text: Column, spans: Column) -> Column:
    """Struct of the words that no window of ``spans`` covers, joined by spaces, n_words and n_removed."""

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def kept_words(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        kept, totals, removed = [], [], []
        for value, row_spans in zip(texts, all_spans):
            parts = (value.as_py() or "").encode().split()
            totals.append(len(parts))
            keep = None
            if row_spans.is_valid:
                keep = np.ones(len(parts), bool)
                for one in row_spans.as_py():
                    keep[one["first"]:one["first"] + one["windows"] + WINDOW - 1] = False
                parts = [parts[i] for i in np.flatnonzero(keep)]
            removed.append(totals[-1] - len(parts))
            kept.append(b" ".join(parts))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                                           pa.array(removed, pa.int64())], names=["kept", "n_words", "n_removed"])

    return kept_words.asNondeterministic()(text, spans)  # so marked, it runs once, however often the result is read


def with_copied_windows(docs: DataFrame, name: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the windows of each text that an earlier one has in a new column ``name``, null if there are none."""
    marks = {column: unused_name(docs, f"_copied_{column}") for column in ("key", "version")}
    spans = duplicate_spans(docs, key, text).withColumnsRenamed(marks | {"spans": name})
    joined = docs.join(spans, (docs[key] == spans[marks["key"]]) & (F.xxhash64(docs[text]) == spans[marks["version"]]), "left")
    return joined.drop(*marks.values())


def without_copied_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``cut``: the words kept, and how many there were and are removed.

    A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("cut")
    found = with_copied_windows(docs, spans := unused_name(docs, "_copied"), key, text)
    return found.withColumn("cut", cut(F.col(text), F.col(spans))).drop(spans)
