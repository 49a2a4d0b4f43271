"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints of eight one-byte segments, read as a ring, that differ in at
most four bits have a segment from which every chain of consecutive segments
stays within its share of the budget: half a bit for each segment of the chain.
So the first segment is equal, at least one of the next two, and at least two
of the next four.  Fingerprints meet by three equal segments placed that way;
a pair then has to keep the budget over the chain of five segments before all
64 bits are compared.

Only distinct fingerprints meet.  Each meeting place reports a spanning tree of
its links rather than every pair, which keeps large groups of near copies cheap
and leaves the components as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import texts
from lendwise.llm.components import connected_components
from lendwise.llm.scratch import Scratch

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = 8
CHAIN = 5
CHAIN_BITS = CHAIN * MAX_BITS // SEGMENTS
# Places of the three equal segments after the start of a chain.
EQUAL_PLACES = [(0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4)]


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` words (of all words, if fewer), A to Z in lower case."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    line = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:count].tolist(), (ends[min(words, len(parts)) - 1:] - 1).tolist())
    return np.frombuffer(b"".join([digest(line[start:end], SEED) for start, end in spans]), ">u8")


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingle hashes; 0 without words."""
    hashes = shingle_hashes(text, words)
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        votes += np.add.reduce(part, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text as a signed long.  A null reads as empty text, whose fingerprint is 0."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(text, words) for text in texts(column)], np.uint64).view(np.int64))

    return hashed(text)


def _linked(turned: np.ndarray, one: np.ndarray | np.uint64) -> np.ndarray:
    """Which fingerprints, turned so that their chain starts at the top byte, link to ``one``."""
    differing = turned ^ one
    close = np.bitwise_count(differing >> np.uint64(64 - 8 * CHAIN)) <= CHAIN_BITS
    close[close] = np.bitwise_count(differing[close]) <= MAX_BITS
    return close


def spanning_links(place: np.ndarray, turned: np.ndarray, small: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that join what belongs together within each run of equal ``place``."""
    edges = np.flatnonzero(np.diff(place, prepend=place[:1] - 1, append=place[-1:] + 1))
    sizes = np.diff(edges)
    left, right = [], []
    rows = np.flatnonzero(np.repeat(sizes <= small, sizes))
    for shift in range(1, int(sizes[sizes <= small].max(initial=1))):
        rows = rows[rows + shift < len(place)]
        rows = rows[place[rows] == place[rows + shift]]
        near = rows[_linked(turned[rows], turned[rows + shift])]
        left.append(near)
        right.append(near + shift)
    for start, size in zip(edges[:-1][sizes > small].tolist(), sizes[sizes > small].tolist()):
        waiting = np.arange(start, start + size)
        while len(waiting):
            queue, waiting = [waiting[0]], waiting[1:]
            while queue and len(waiting):
                one = queue.pop()
                near = _linked(turned[waiting], turned[one])
                found, waiting = waiting[near], waiting[~near]
                queue.extend(found)
                left.append(np.full(len(found), one))
                right.append(found)
    return np.concatenate([np.empty(0, np.int64), *left]), np.concatenate([np.empty(0, np.int64), *right])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values whose components are those of all links."""
    value, places = F.col("fingerprint"), []
    for start in range(SEGMENTS):
        turned = value if start == 0 else F.shiftleft(value, 8 * start).bitwiseOR(
            F.shiftrightunsigned(value, 64 - 8 * start))
        for number, equal in enumerate(EQUAL_PLACES):
            place = F.lit(start * len(EQUAL_PLACES) + number).cast("long")
            for segment in equal:
                byte = F.shiftrightunsigned(turned, 56 - 8 * segment).bitwiseAND(F.lit(255).cast("long"))
                place = F.shiftleft(place, 8).bitwiseOR(byte)
            places.append(place)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, value = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            place = np.concatenate([place, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(place, place[-1])) if len(place) else 0
            yield from report(place[:last], value[:last])  # the last place may go on in the next batch
            place, value = place[last:], value[last:]
        yield from report(place, value)

    def report(place: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(place) > 1:
            turn = ((place >> 24) // len(EQUAL_PLACES) * 8).astype(np.uint64)
            turned = (value << turn) | np.where(turn > 0, value >> ((np.uint64(64) - turn) % np.uint64(64)), np.uint64(0))
            left, right = spanning_links(place, turned)
            yield pa.RecordBatch.from_pydict({"a": value[left].view(np.int64), "b": value[right].view(np.int64)})

    met = fingerprints.select("fingerprint").distinct().select(F.explode(F.array(*places)).alias("place"), "fingerprint")
    return (met.repartition("place").sortWithinPartitions("place")
            .mapInArrow(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint, component_id) for every row: the smallest key reachable over links.

    Rows without a text have fingerprint 0 and link like any others.  Other
    columns of ``docs`` are left out; repeated rows stay repeated.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    hashed, _ = scratch.write(docs.select(key, fingerprint(F.col(text), words).alias("fingerprint")))
    roots = connected_components(fingerprint_links(hashed)).select(F.col("node").alias("fingerprint"), "root")
    first = (hashed.groupBy("fingerprint").agg(F.min(key).alias("first"))
             .join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = first.groupBy("root").agg(F.min("first").alias("component_id"))
    return (hashed.join(first.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(key, "fingerprint", "component_id"))
