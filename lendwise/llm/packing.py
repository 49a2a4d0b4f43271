"""Pack tokenised documents into training sequences of one length, balanced by cost.

A document costs ``linear * n + quadratic * n**2`` for its ``n`` tokens, since
attention grows with the square.  Documents are placed in descending order,
each into the sequence of lowest cost so far that still has room.  One that
fits nowhere whole is cut over the sequences that have room.  What a group has
beyond full sequences goes to shorter ones whose lengths are powers of two, so
that every sequence is full and none needs padding.

Tokenising and packing happen in the same task over groups of about
``GROUP_TOKENS`` tokens, so token ids never cross the network.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 20
LINEAR, QUADRATIC = 1.0, 1 / 4096
TEXT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document, at ``offset`` of a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def document_cost(length: int) -> float:
    return LINEAR * length + QUADRATIC * length * length


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[Piece]:
    """Place documents of the given token counts; sequences are numbered from 0."""
    pieces, tails, sequence = [], [], 0
    for item, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append(Piece(item, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            tails.append((length - whole, item, whole))
    total = sum(length for length, _, _ in tails)
    tails.sort(key=lambda tail: (-tail[0], tail[1]))
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    open_sequences = [(0.0, sequence + i, size, 0) for i, size in enumerate(sizes)]  # cost, number, room, tokens

    for length, item, start in tails:
        passed = []
        while open_sequences and open_sequences[0][2] < length:
            passed.append(heappop(open_sequences))
        if open_sequences:
            places = [heappop(open_sequences)]
        else:  # no sequence has room for all of it
            places, room = [], 0
            passed.sort(key=lambda x: -x[2])
            while room < length:
                places.append(passed.pop(0))
                room += places[-1][2]
        for cost, number, free, used in places:
            part = min(length, free)
            pieces.append(Piece(item, start, part, number, used))
            start, length = start + part, length - part
            if part < free:
                passed.append((cost + document_cost(part), number, free - part, used + part))
        for entry in passed:
            heappush(open_sequences, entry)
    return pieces


def byte_pair_encoder(tokenizer_path: str):
    """Encoder with the vocabulary and special tokens of a byte-level BPE ``tokenizer.json``."""
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    # Byte-level files write bytes that don't print as the letters from U+0100 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(byte): byte for byte in printable}
    byte_of |= {chr(256 + i): byte for i, byte in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(byte_of[letter] for letter in token): rank
             for token, rank in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=TEXT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


PIECES = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                       T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
                       T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a sequence.

    Every document gets ``end_id`` after its tokens; a null reads as empty text
    and has that id alone.  ``ids_crc32`` is the CRC-32 of the piece's ids as
    little-endian 32-bit numbers; ``with_ids`` adds the ids themselves.
    Sequence ids are unique over all tasks, but have gaps.  Other columns of
    ``docs`` are left out.
    """
    key_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), *PIECES.fields,
                           *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        keys, ids, tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            pieces = pack([len(x) for x in ids])
            parts = [ids[p.item][p.start:p.start + p.length] for p in pieces]
            columns = [pa.array(keys).take(pa.array([p.item for p in pieces], pa.int64())),
                       [p.start for p in pieces], [p.length for p in pieces], [crc32(part) for part in parts],
                       [len(ids[p.item]) for p in pieces], [sequence + p.sequence for p in pieces],
                       [p.offset for p in pieces]]
            sequence += 1 + max(p.sequence for p in pieces)
            columns = [columns[0], *(pa.array(column, pa.int64()) for column in columns[1:])]
            if with_ids:
                columns.append(pa.array([part.astype(np.int32) for part in parts], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1)):
                encoded = encoder.encode_to_numpy(value.as_py() or "", allowed_special="all")
                keys.append(name)
                ids.append(np.append(encoded, end_id).astype("<u4"))
                tokens += len(ids[-1])
                if tokens >= GROUP_TOKENS:
                    yield flush()
                    keys, ids, tokens = [], [], 0
        if ids:
            yield flush()

    return docs.select(key, text).mapInArrow(packed, schema)
