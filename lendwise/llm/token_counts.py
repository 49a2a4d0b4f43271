"""Token counts of a byte-pair vocabulary, without producing token ids.

A word starts as a linked list of characters.  A heap holds its adjacent pairs
by rank; the lowest rank is popped and merged until no pair is left in the
vocabulary.  The count is the number of symbols at the start minus the number
of merges, where a character outside the vocabulary counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A space belongs to the word after it.  FINE also cuts between letters and other characters.
COARSE = r" *[^ ]+| +$"
FINE = r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +$"
MEMO_WORDS = 800_000


def read_vocabulary(model_path: str) -> dict[str, int]:
    """Rank of every piece of a sentencepiece BPE model, with spaces as plain spaces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return {model.id_to_piece(i).replace("▁", " "): int(-model.get_score(i)) for i in plain}


def word_pattern(ranks: dict[str, int]) -> re.Pattern:
    """The finest cut of a text that no piece of the vocabulary spans."""
    fine = re.compile(FINE)
    if all(len(fine.findall(piece)) == 1 for piece in ranks):
        return fine
    if any(" " in piece.lstrip(" ") for piece in ranks):
        return re.compile(r"(?s).+")
    return re.compile(COARSE)


def count_word(word: str, ranks: dict[str, int]) -> int:
    """Number of tokens of one word."""
    size = len(word)
    count = sum(1 if symbol in ranks else len(symbol.encode()) for symbol in word)
    pairs = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(pairs)
    after = list(range(1, size + 1))    # where the symbol that starts here ends
    before = list(range(-1, size - 1))  # where the symbol before this one starts
    while pairs:
        _, left, end = heappop(pairs)
        middle = after[left]
        # Skip a pair whose left or right symbol has been merged meanwhile.
        if middle <= left or middle >= end or after[middle] != end:
            continue
        after[left], after[middle] = end, -1
        count -= 1
        if end < size:
            before[end] = left
            if (rank := ranks.get(word[left:after[end]])) is not None:
                heappush(pairs, (rank, left, after[end]))
        if (start := before[left]) >= 0 and (rank := ranks.get(word[start:end])) is not None:
            heappush(pairs, (rank, start, end))
    return count


class WordCounts(dict):
    """Token counts of the words met so far; starts afresh at ``MEMO_WORDS`` words."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = count_word(word, self.ranks)
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = count
        return count


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of each whole text under the sentencepiece BPE model at ``model_path``.

    Begin, end and other special tokens are not added, and their strings in a
    text are ordinary text.  A null reads as empty text, which has no tokens.
    """
    ranks = read_vocabulary(model_path)
    pattern = word_pattern(ranks).pattern

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find, counts = re.compile(pattern).findall, WordCounts(ranks)
        for column in columns:
            yield pa.array([sum(map(counts.__getitem__, find(" " + text.replace("▁", " ")))) if text else 0
                            for text in (value.as_py() for value in column)], pa.int64())

    return count(text)
