"""Find benchmark passages in documents by winnowed fingerprints, in DataFrame operations only.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item, or
the whole item if it is shorter.  Of the word k-grams in a window, the one with
the smallest hash is its fingerprint.  Equal windows have equal fingerprints,
so joining those of documents and items finds every document that shares a window.
In these documents hits are then extended to whole windows, whose words must be
equal.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.scratch import Scratch

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The benchmark's windows are measured; beyond this size the join shuffles them.
BROADCAST_BYTES = 64 << 20


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Words of a text, with A to Z (and no other letters) in lower case.  A null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)  # then lower() does the same, and faster
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))

    def without_ends(parts: Column) -> Column:  # only the first and the last part can be empty
        lead = (F.get(parts, F.lit(0)) == "").cast("int")
        trail = ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("int")
        return F.slice(parts, lead + 1, F.size(parts) - lead - trail)

    return bind(F.split(lowered, SEPARATORS), without_ends)


def windows(word_list: Column, size: int) -> Column:
    """One struct per word: it and the ``size - 1`` words after it (null beyond the end), as fields 0 on.

    The last field holds the number of words in the first struct, and is null
    in the others; a text without words has that one struct.
    """
    def zipped(found: Column) -> Column:
        shifted = (F.slice(found, place + 1, F.size(found)) for place in range(size))
        return F.arrays_zip(*shifted, F.array(F.size(found)))

    return bind(word_list, zipped)


def fingerprints(word_list: Column, size: int) -> Column:
    """Distinct fingerprints of all windows of ``size`` words: each the smallest hash of a k-gram in it.

    Runs of two, four and more words are joined from shorter ones, and so are
    the smallest hashes, so a step costs one pass over the list.
    """
    gram = 1 << max(0, (size.bit_length() - 2))  # 4 words of 10

    def sliding(values: Column, width: int, length: int, join: Callable[[Column, Column], Column]) -> Column:
        """From runs of ``width`` elements to runs of ``length``."""
        if width == length:
            return values
        step = min(width, length - width)
        return sliding(bind(values, lambda run: F.zip_with(run, F.slice(run, step + 1, F.size(run)), join)),
                       width + step, length, join)

    hashed = sliding(F.transform(word_list, lambda word: F.xxhash64(word)), 1, gram, lambda a, b: F.xxhash64(a, b))
    # Runs that go beyond the end of the text come last; they are cut off before the smallest are sought.
    whole = bind(hashed, lambda run: F.slice(run, 1, F.greatest(F.size(run) - (gram - 1), F.lit(0))))
    return F.array_distinct(sliding(whole, 1, size - gram + 1, lambda a, b: F.least(a, b)))


def spread_out(texts: DataFrame, size: int) -> DataFrame:
    """All windows of ``texts`` (column ``text``), with their ``place``."""
    return texts.select(*(name for name in texts.columns if name != "text"),
                        F.posexplode(windows(words(F.col("text")), size)).alias("place", "window"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document: its words, those inside a benchmark passage, and the items these come from.

    Returns ``key``, ``n_words``, ``n_hit`` and ``items`` (sorted as strings).
    Texts that are null have no words; items without words match nothing, and
    items without an id count as the empty id.  Repeated rows stay repeated.
    Other columns of ``docs`` are left out.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    lengths = items.select(F.least(F.size(words(F.col("text"))), F.lit(WINDOW)).alias("size")).distinct().collect()
    sizes = sorted({row["size"] for row in lengths} - {0}) or [WINDOW]  # at most WINDOW numbers
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))

    scratch = Scratch(docs.sparkSession, "decontamination")
    counted, _ = scratch.write(_suspects(texts, items, sizes))
    suspects = counted.where("suspect").select("key", "version")
    if suspects.count() * 64 <= BROADCAST_BYTES:
        suspects = F.broadcast(suspects)
    same = texts["key"].eqNullSafe(suspects["key"]) & texts["version"].eqNullSafe(suspects["version"])
    suspected = texts.join(suspects, same, "left_semi").dropDuplicates(["key", "version"])
    passages = reduce(DataFrame.union, [_passages(items, size) for size in sizes]).distinct()
    hits, _ = scratch.write(reduce(DataFrame.union, [_hits(suspected, passages, size) for size in sizes]))
    # A passage that many items hold meets their ids once for each text, however often it stands there.
    sources = hits.select("key", "version", "passage").distinct().join(passages, "passage").select("key", "version", "item")
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda span: F.sequence(span["first"], span["first"] + span["size"] - 1))))
    per_text = (hits.select("key", "version", F.struct("first", "size").alias("span"))
                .unionByName(sources, allowMissingColumns=True).groupBy("key", "version")
                .agg(F.collect_set("span").alias("spans"), F.collect_set("item").alias("items"))
                .select(F.col("key").alias("hit_key"), F.col("version").alias("hit_version"),
                        F.size(covered).cast("long").alias("n_hit"), F.array_sort("items").alias("items")))
    return (counted.join(per_text, F.col("key").eqNullSafe(F.col("hit_key"))
                         & (F.col("version") == F.col("hit_version")), "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))


def _suspects(texts: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """(key, version, n_words, copies, suspect): whether a text shares a fingerprint with an item."""
    def listed(found: Column) -> Column:
        return F.concat(*(fingerprints(found, size) for size in sizes))

    index = items.select(F.explode(bind(words(F.col("text")), listed)).alias("gram"), F.lit(True).alias("shared")).distinct()
    if index.count() * 64 <= BROADCAST_BYTES:
        index = F.broadcast(index)
    # Each text's first row holds its number of words, the others its fingerprints.
    rows = texts.select("key", "version", F.posexplode(bind(words(F.col("text")), lambda found: F.concat(
        F.array(F.size(found).cast("long")), listed(found)))).alias("place", "gram"))
    first = F.col("place") == 0
    return (rows.join(index, "gram", "left").where(first | F.col("shared"))
            .groupBy("key", "version").agg(F.max(F.when(first, F.col("gram"))).alias("n_words"),
                                           F.count(F.when(first, 1)).cast("int").alias("copies"),
                                           F.coalesce(F.bool_or(~first), F.lit(False)).alias("suspect")))


def _passage(size: int) -> Column:
    """The words of a whole window of ``size`` words; null for those that the end of the text cuts short."""
    window = [F.col("window").getField(str(place)) for place in range(size)]
    return F.when(window[-1].isNotNull(), F.concat_ws(" ", *window)).alias("passage")


def _passages(items: DataFrame, size: int) -> DataFrame:
    """(item, passage) for every window of ``size`` words.  Below ``WINDOW`` words only whole items are windows."""
    spread = spread_out(items, size)
    if size < WINDOW:
        spread = spread.where(F.col("window").getField(str(size)) == size)
    return spread.select("item", _passage(size)).where("passage is not null")


def _hits(texts: DataFrame, passages: DataFrame, size: int) -> DataFrame:
    """(key, version, first, size, passage) for every window of ``size`` words that is among ``passages``."""
    found = spread_out(texts, size).select("key", "version", F.col("place").alias("first"), F.lit(size).alias("size"), _passage(size))
    return found.where("passage is not null").join(passages.select("passage").distinct(), "passage", "left_semi")
