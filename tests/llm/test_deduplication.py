"""Near duplicates, copied passages and benchmark leaks against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from corpus import documents, odd_texts, sentence

from lendwise.llm import decontamination, simhash, substring_dedup
from lendwise.llm.components import connected_components

IDS = [None, 7, 7, 3, *range(20, 60)]


def texts_and_ids():
    texts = odd_texts()
    texts += texts[4:5]  # a repeated row
    ids = IDS[:len(texts) - 1]
    return texts, [*ids, ids[4]]


def roots(count: int, pairs) -> list[int]:
    root = list(range(count))
    for a, b in pairs:
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    for i in range(count):
        root[i] = root[root[i]]
    return root


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_near_duplicates_match_all_pairs(spark):
    texts, ids = texts_and_ids()

    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(text) for text in texts]
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = roots(len(prints), close)
    root = [root[r] for r in root]
    smallest = {r: min((i for i, x in zip(ids, root) if x == r and i is not None), default=None) for r in set(root)}
    want = sorted((str(i), np.uint64(p).view(np.int64), smallest[r]) for i, p, r in zip(ids, prints, root))
    got = sorted((str(i), p, c) for i, p, c in simhash.near_duplicates(documents(spark, texts, ids)).collect())
    assert got == want


@pytest.mark.parametrize("spread", [3, 12])
def test_links_keep_the_components_of_large_groups(spark, spread):
    rng = np.random.default_rng(spread)
    centre = rng.integers(0, 1 << 63, 4, np.uint64)
    values = {int(c) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, spread)))) for c in centre for _ in range(150)}
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    raw = np.array(values).view(np.uint64)
    number = {value: i for i, value in enumerate(values)}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    found = roots(len(values), [(number[a], number[b]) for a, b in links])
    pairs = [(i, int(j)) for i in range(len(raw)) for j in np.flatnonzero(np.bitwise_count(raw ^ raw[i]) <= 4)]
    want = roots(len(values), pairs)

    def settled(root):
        while [root[r] for r in root] != root:
            root = [root[r] for r in root]
        return root

    assert settled(found) == settled(want)


def test_copied_passages_match_a_scan_of_all_windows(spark):
    texts, ids = texts_and_ids()
    split = [(text or "").encode().split() for text in texts]
    first: dict[tuple, int] = {}
    for i, words in zip(ids, split):
        for at in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[at:at + 50])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, words in zip(ids, split):
        keep = [True] * len(words)
        for at in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[at:at + 50])] < i:
                keep[at:at + 50] = [False] * 50
        kept = b" ".join(word for word, stays in zip(words, keep) if stays).decode()
        want.append((str(i), len(words), keep.count(False), kept))
    cut = substring_dedup.without_copied_passages(documents(spark, texts, ids))
    assert cut.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "score", "key"]
    got = [(str(i), n, removed, kept) for i, n, removed, kept in
           cut.select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept").collect()]
    assert sorted(got) == sorted(want)
    assert sum(row[2] for row in want) > 300


def test_benchmark_passages_match_a_scan_of_all_windows(spark):
    import random

    texts, ids = texts_and_ids()
    rng = random.Random(4)
    items = [None, "", "...", sentence(rng, 30), " ".join(texts[4].split()[20:45]).upper(), "Élan élan",
             "quite-alone here", sentence(rng, 10), " ".join(texts[8].split()[40:47])]
    texts = [*texts, f"x {items[3]} y", f"{items[7]}", "so quite alone, HERE too", " ".join(texts[8].split()[41:47])]
    ids = [*ids, 90, 91, 92, 93]

    def words(text):
        low = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    windows: dict[tuple, set] = {}
    for item, text in enumerate(items):
        parts = words(text)
        for at in range(max(1, len(parts) - 9) if parts else 0):
            windows.setdefault(tuple(parts[at:at + 10]), set()).add(str(item))
    want = []
    for i, text in zip(ids, texts):
        parts, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(parts) - size + 1):
                if (of := windows.get(tuple(parts[at:at + size]))):
                    hit.update(range(at, at + size))
                    found |= of
        want.append((str(i), len(parts), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = [(str(i), *rest) for i, *rest in decontamination.contamination(documents(spark, texts, ids), benchmark).collect()]
    assert sorted(got) == sorted(want)


def test_empty_tables(spark):
    empty = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    assert substring_dedup.without_copied_passages(empty).count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(documents(spark, ["a b"]), benchmark).first()["n_hit"] == 0


def test_a_passage_that_many_items_share_names_them_all(spark):
    shared, own = " ".join(f"w{i}" for i in range(10)), " ".join(f"v{i}" for i in range(10))
    benchmark = spark.createDataFrame([(f"i{n:03}", f"{shared} {n}") for n in range(300)] * 2 + [("own", own)], "item_id string, text string")
    docs = documents(spark, [f"{shared} and {shared}", f"{own} {shared}", own, "clean"], [None, 1, 2, 3])
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contamination(docs, benchmark).collect()}
    everyone = [f"i{n:03}" for n in range(300)]
    assert got == {None: (20, everyone), 1: (20, [*everyone, "own"]), 2: (10, ["own"]), 3: (0, [])}
