"""Collocations, whitening and personal data against plain versions.  All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from corpus import documents, odd_texts

from lendwise.llm import personal_data as pii
from lendwise.llm import phrases, toxicity, whitening


def counted_phrases(texts: list[str | None], longest: int) -> Counter:
    found = Counter()
    for text in texts:
        plain = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", plain):
            words = re.findall("[^\x20\x09]+", piece)
            found.update(" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return found


def plain_collocations(found: Counter, longest: int, least: int) -> list[tuple]:
    words = {phrase: phrase.split(" ") for phrase, a in found.items() if a >= least and " " in phrase}
    rows = []
    for phrase, parts in words.items():
        a, size = found[phrase], len(parts)
        around = [found[other] for other, whole in words.items() if len(whole) > size
                  and any(whole[i:i + size] == parts for i in range(len(whole) - size + 1))]
        if any(100 * other >= 50 * a for other in around):
            continue
        halves = [(found[" ".join(parts[:k])], found[" ".join(parts[k:])]) for k in range(1, size)]
        score, _, (left, right) = min((1_000_000 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(halves))
        rows.append((phrase, a, left, right, sum(n for word, n in found.items() if " " not in word), score))
    return sorted(rows, key=lambda row: (-row[5], -row[1], row[0].encode()))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_a_plain_count(spark, longest):
    rng = random.Random(longest)
    texts = odd_texts() + [" ".join(rng.choice(["The", "a", "New York", "b.", "x-1\t", "ß", "new,"]) for _ in range(60)) for _ in range(20)]
    docs = documents(spark, texts).drop("lang").selectExpr("*", "if(doc_id % 5 = 0, null, 'en') lang").repartition(5)
    got = phrases.collocations(docs, max_words=longest, min_count=6, top=50).orderBy("lang", "rank").collect()
    for lang, chosen in (("en", [t for i, t in enumerate(texts) if i % 5]), ("und", texts[::5])):
        want = plain_collocations(counted_phrases(chosen, longest), longest, 6)[:50]
        assert [tuple(row)[2:] for row in got if row.lang == lang] == want and want
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_whitened_vectors_equal_direct_eigenvectors(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(0, 100, (300, 50)) * np.linspace(3, 1, 50)).astype(int) + 5000
    x[200:] = x[7]  # a third of all rows are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x")]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, component string"), 4).toPandas()
    got = got.sort_values(["vec_id", "component"])
    assert len(got) == 4 * 300 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-9
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.abs(table * np.sign((table * want).sum(axis=0)) - want).max() < 1e-8
    assert got["explained"].to_numpy()[:4] == pytest.approx(values[::-1][:4] / values.sum())
    assert [int(d) for d in got["deviation"][::4]] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    line = whitening.whiten(spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], schema)).collect()
    assert {row.component for row in line} == {1} and {round(row.explained, 9) for row in line} == {1.0}
    large = whitening.whiten(spark.createDataFrame([(i, [i * 10**12]) for i in range(4)], schema)).orderBy("vec_id").collect()
    assert [int(row.deviation) for row in large] == [(4 * i - 6) ** 2 * 10**24 for i in range(4)]


def plainly_found(text: str) -> list[tuple]:
    """The rules as plain patterns."""
    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    found = [(pii.EMAIL, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(pii.IP, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) < 256 for part in m[0].split("."))]
    found += [(pii.CARD, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return found + [(pii.PHONE, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_rules_find_what_the_plain_patterns_find():
    rng = random.Random(3)
    parts = ["1", "22", ".", "@", "a", "b-", "+", "1 ", "(", ")", "-", " ", "x.y", "255", "4111111111111111", "_", "é"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert [tuple(span) for span in pii.plain_spans(text)] == plainly_found(text), text
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_other_spellings_are_found_and_everyday_numbers_are_not(spark):
    rng = random.Random(8)

    def sentence() -> str:
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        mail = f"{rng.choice(['ann', 'bob.lee', 'eve7'])}@{rng.choice(['mail', 'web3'])}.example.com"
        return f"write to {mail} or call {phone}, from {rng.randint(1, 255)}.{rng.randint(0, 255)}.7.{rng.randint(0, 255)} they say"

    model = pii.fit_personal_data(documents(spark, [sentence() for _ in range(300)] + [None, ""]))
    texts = ["reach me: joe (at) shop.example.org now", "ring (743) 555-3824 today", "on 2023-10-02 we met, 12 of 30", None, "",
             "mail joe@example.org", "3 " * 3000, "it is at home. the end"]
    rows = pii.personal_data(documents(spark, texts, [1, 2, 3, 4, 5, None, 7, 7]), model).collect()
    got = {row.doc_id: [(span.kind, span.plain) for span in row.spans] for row in rows}
    assert len(rows) == 8 and got == {1: [(pii.EMAIL, False)], 2: [(pii.PHONE, False)], 3: [], 4: [], 5: [], None: [(pii.EMAIL, True)], 7: []}
    nothing = pii.fit_personal_data(documents(spark, ["no numbers"]))
    assert nothing.trees is None
    assert [len(row.spans) for row in pii.personal_data(documents(spark, ["a@b.c", "ring (743) 555-3824"]), nothing).orderBy("doc_id").collect()] == [1, 0]


def test_toxicity_without_toxic_labels_flags_nothing(spark):
    docs = documents(spark, ["you are a l0ser", "fine", None])
    for labelled in ([], [("fine words", 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labelled, "text string, toxic int"))
        assert docs.where(toxicity.toxicity_score(model, docs["text"]) > 0.01).count() == 0
