"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Plain forms are found by fixed rules, whose findings always stand.  Other
spellings (``ann (at) mail dot com``, a phone number without its plus) are found in
three steps:

1. Generators propose every span that might be one, overlapping ones and
   several kinds for one span included.
2. Gradient-boosted trees give each candidate a probability from its format and
   the characters around it.
3. A candidate is selected above its kind's threshold, which was set on texts
   not used for fitting; of overlapping ones the most probable stays.

The trees learn from texts of the corpus itself: what the rules find there is
rewritten in other spellings, everyday numbers such as dates and sums are
added, and the model has to tell the two apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.scratch import Scratch

EMAIL, IP, CARD, PHONE = range(4)
KINDS = ["email", "ip", "card", "phone"]
FIT_TEXTS = 4000
SPELLINGS = 6  # rewritten forms of every text
MIN_PRECISION = 0.99
MIN_SELECTED = 20  # held-out findings that a threshold has to rest on
MAX_GROUPS = 6


class Span(NamedTuple):
    kind: int
    start: int
    end: int


# A run that no address follows is passed over as a whole, which keeps long runs cheap; so with digits and IP addresses.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_AT = re.compile(r" ?(?:@|[\[({] ?at ?[\])}]) ?| at ", re.I)
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)[A-Za-z0-9-]+)+", re.I)
_HINT = re.compile(r"phone|mobil|\btel|\bfon|call|card|kart|carte|tarjeta|\bip\b|mail|contact|kontakt", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and place."""
    found = []
    if "@" in text:
        found += [Span(EMAIL, *match.span()) for match in _EMAIL.finditer(text) if match[1]]
    if _DIGITS.search(text):
        found += [Span(IP, *match.span()) for match in _IP.finditer(text)
                  if match[1] and all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split("."))]
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(CARD, *match.span()))
        if "+" in text:
            found += [Span(PHONE, *match.span()) for match in _PHONE.finditer(text)
                      if 8 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """Spans that might be personal data in another form; none touches what the rules find."""
    found = []
    for match in _AT.finditer(text):
        local, domain = _LOCAL.search(text[max(0, match.start() - 64):match.start()]), _DOMAIN.match(text, match.end())
        if local and domain:
            found.append(Span(EMAIL, match.start() - len(local[0]), domain.end()))
    groups = [match.span() for match in _DIGITS.finditer(text)]
    for first, (start, _) in enumerate(groups):
        digits, lead = 0, start
        while lead and text[lead - 1] in "+([":
            lead -= 1
        if lead and text[lead - 1].isalnum():
            continue
        for last in range(first, min(first + MAX_GROUPS, len(groups))):
            here, end = groups[last]
            if last > first and (here - groups[last - 1][1] > 3 or text[groups[last - 1][1]:here].strip(" ().-/[]")):
                break
            digits += end - here
            if digits > 19:
                break
            if end < len(text) and text[end].isalnum():
                continue
            if last - first == 3:
                found.append(Span(IP, lead, end))
            if digits >= 13:
                found.append(Span(CARD, lead, end))
            if 7 <= digits <= 15:
                found.append(Span(PHONE, lead, end))
    return without_overlap(found, plain_spans(text)) if found else found


def without_overlap(spans: list[Span], taken: list[Span]) -> list[Span]:
    """``spans`` that share no character with ``taken``."""
    kept, taken, at, reach = [], sorted(taken, key=lambda span: span.start), 0, 0
    for span in sorted(spans, key=lambda span: span.end):
        while at < len(taken) and taken[at].start < span.end:
            reach, at = max(reach, taken[at].end), at + 1
        if reach <= span.start:
            kept.append(span)
    return kept


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate, and what stands around it."""
    value = text[span.start:span.end]
    sizes = [len(part) for part in _DIGITS.findall(value)] or [0]
    digits = "".join(_DIGITS.findall(value))
    before, after = text[max(0, span.start - 24):span.start], text[span.end:span.end + 1]
    words = re.findall(r"[A-Za-z0-9]+", value)
    signs = [value.count(sign) for sign in " .-()/@"]
    return [float(x) for x in (
        *(span.kind == kind for kind in range(4)), len(value), len(digits), len(sizes), max(sizes), min(sizes),
        sizes[0], sizes[-1], *signs, value.startswith("+"), value.startswith("00"), value.startswith("("),
        luhn(digits) if digits else 0, len(sizes) == 4 and all(0 < size < 4 for size in sizes) and max(map(int, _DIGITS.findall(value))) < 256,
        bool(_HINT.search(before)), bool(_DIGITS.search(before[-3:])), bool(_DIGITS.search(text[span.end:span.end + 3])), before[-1:].isspace() or not before, after.isspace() or not after,
        after in tuple(",.;:!?"), before[-1:] in tuple("=\"'#$"), len(words), len(words[-1]) if words else 0,
        "(" in value or "[" in value or "{" in value, " dot " in value.lower(), any(sign in value[:12] for sign in "._0123456789"))]


def respelt(kind: int, value: str, chance: Random) -> str:
    """Personal data in a spelling that the rules miss."""
    digits = "".join(_DIGITS.findall(value))
    if kind == EMAIL:
        local, domain = (re.sub("[0-9]+", "", part) if chance.random() < 0.5 else part for part in value.split("@", 1))
        local = local.strip(".") or "info"
        at, dot = chance.choice([(" at ", " dot "), ("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", "."), (" [at] ", ".")])
        return local + at + domain.replace(".", dot)
    if kind == IP:
        return value.replace(".", chance.choice(["[.]", " . ", "(.)", "-"]))
    if kind == CARD:
        return chance.choice([".", "/", " - ", "  "]).join(re.findall(".{1,4}", digits))
    area, rest = digits[-10:-7], digits[-7:]
    sign = chance.choice("-. ")
    return chance.choice([f"({area}) {rest[:3]}-{rest[3:]}", f"{area}{sign}{rest[:3]}{sign}{rest[3:]}",
                          f"00{digits[:-10]} {area} {rest}", f"{digits[:-10]}{sign}{area}{sign}{rest[:3]}{sign}{rest[3:]}"])


def everyday_text(chance: Random) -> str:
    """A date, sum, range, order number or place on the web, none of which is personal data."""
    def some(size: int) -> str:
        return str(chance.randrange(10 ** (size - 1), 10 ** size))

    year, month, day = chance.randrange(1900, 2040), chance.randrange(1, 13), chance.randrange(1, 29)
    return chance.choice([f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{day}/{month}/{year}", f"{year}-{year + 5}",
                          f"{some(2)} {some(3)} {some(3)}", f"{some(1)}.{some(3)}.{some(3)}", some(chance.randrange(7, 17)),
                          f"{year}{month:02}{day:02}-{some(4)}", f"{some(3)}-{some(1)}-{some(5)}-{some(3)}-{some(1)}",
                          f"{some(1)}.{some(2)}.{some(4)}.{some(5)}", f"{some(4)} {some(4)}", f"{some(3)}.{some(2)} {some(3)}.{some(2)}",
                          "seen at example.com", "look at www.example.org", f"open at {some(2)}.{some(2)}", f"it costs 3 @ {some(1)}.{some(2)}"])


def examples(text: str, seed: int) -> Iterator[tuple[list[float], int, bool]]:
    """(features, kind, whether it is personal data) of the candidates in a rewritten text."""
    chance, parts, wanted, at, size = Random(seed), [], set(), 0, 0

    def add(part: str) -> None:
        nonlocal size
        parts.append(part)
        size += len(part)

    for span in sorted(plain_spans(text), key=lambda span: span.start):
        if span.start >= at and (span.kind != PHONE or sum(map(len, _DIGITS.findall(text[span.start:span.end]))) >= 10):
            add(text[at:span.start])
            value = respelt(span.kind, text[span.start:span.end], chance)
            wanted.add(Span(span.kind, size, size + len(value)))
            add(value)
            add(f" {everyday_text(chance)} ")
            at = span.end
    add(text[at:])
    rewritten = "".join(parts)
    for span in candidates(rewritten):
        yield features(rewritten, span), span.kind, span in wanted


class Model(NamedTuple):
    """Fitted trees and the least probability of a finding of each kind; no trees if there was nothing to learn from."""

    trees: object | None
    thresholds: list[float]


def fit_personal_data(docs: DataFrame, text: str = "text", max_texts: int = FIT_TEXTS) -> Model:
    """Fit the trees on at most ``max_texts`` texts with plain findings, chosen by a hash of the text."""
    # The rules decide; this only spares them texts that can't have a finding.
    likely = (docs.where(F.col(text).rlike(r"@[A-Za-z0-9-]+\.|[0-9][0-9 .-]{5,}[0-9]|\+[0-9]"))
              .select(F.col(text).alias("text"), F.xxhash64(text).alias("order")))
    last = likely.select("order").distinct().orderBy("order").limit(max_texts).agg(F.max("order")).first()[0]

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                value = value.as_py()
                number = xxhash.xxh64_intdigest(value)
                rows = [row for spelling in range(SPELLINGS) for row in examples(value, number + spelling)]
                if rows:
                    found, kinds, labels = zip(*rows)
                    yield pa.RecordBatch.from_pydict({"features": list(found), "kind": list(kinds), "label": [float(x) for x in labels],
                                                      "held_out": [number % 4 == 0] * len(rows)})

    sample = (likely.where(F.col("order") <= F.lit(last)).select("text").distinct()
              .repartition(docs.sparkSession.sparkContext.defaultParallelism))
    rows, _ = Scratch(docs.sparkSession, "personal-data").write(sample.mapInArrow(
        learnt, "features array<double>, kind long, label double, held_out boolean")
        .withColumn("features", array_to_vector("features")))
    used = rows.where("not held_out")
    thresholds = [2.0] * len(KINDS)
    if used.select("label").distinct().count() < 2:
        return Model(None, thresholds)
    trees = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=9).fit(used)
    scored = (trees.transform(rows.where("held_out")).select("kind", "label", vector_to_array("probability")[1].alias("p"))
              .toPandas().sort_values("p", ascending=False, kind="stable"))  # bounded by max_texts
    for kind, part in scored.groupby("kind"):
        selected = part.groupby("p", sort=False)["label"].agg(["sum", "count"]).cumsum()
        good = selected[(selected["sum"] >= MIN_PRECISION * selected["count"]) & (selected["count"] >= MIN_SELECTED)]
        if len(good):  # halfway to the next candidate, which would cost precision
            lower = selected.index[selected.index < good.index[-1]]
            thresholds[kind] = max(0.5, float(good.index[-1] + (lower.max() if len(lower) else 0.0)) / 2)
    return Model(trees, thresholds)


_SPANS = "array<struct<kind: int, start: int, end: int>>"


def personal_data(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row: structs of kind, start, end and ``plain``, in order of kind and start.

    Places are code points, ends exclusive.  ``plain`` marks what the fixed rules find.
    A null text has no spans.  Other columns are left out; repeated rows stay repeated.
    """
    def proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, maybe = [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                plain.append([span._asdict() for span in plain_spans(value)])
                maybe.append([span._asdict() | {"features": features(value, span)} for span in candidates(value)]
                             if model.trees else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, plain_type), pa.array(maybe, maybe_type)],
                                             names=["key", "plain", "maybe"])

    place = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    plain_type = pa.list_(pa.struct(place))
    maybe_type = pa.list_(pa.struct([*place, ("features", pa.list_(pa.float64()))]))
    key_type = docs.schema[key].dataType.simpleString()
    trees, thresholds = model
    model = Model(trees is not None, thresholds)  # what tasks need to know
    found, _ = Scratch(docs.sparkSession, "personal-data").write(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        proposed, f"key {key_type}, plain {_SPANS}, maybe array<struct<kind: int, start: int, end: int, features: array<double>>>")
        .withColumn("row", F.monotonically_increasing_id()))

    def marked(spans: str, plain: bool):
        return F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                                                     F.lit(plain).alias("plain")))

    spans = marked("plain", True)
    if trees is not None:
        least = F.array(*map(F.lit, thresholds))
        likely = (trees.transform(found.select("row", F.inline("maybe")).withColumn("features", array_to_vector("features")))
                  .withColumn("p", vector_to_array("probability")[1]).where(F.col("p") >= F.get(least, F.col("kind"))))
        chosen = (likely.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "p")).alias("likely"))
                  .select("row", F.arrow_udf(most_probable, _SPANS)("likely").alias("chosen")))
        found = found.join(chosen, "row", "left")
        spans = F.array_sort(F.concat(spans, F.coalesce(marked("chosen", False), F.array())))
    return found.select(F.col("key").alias(key), spans.alias("spans"))


def most_probable(column: pa.Array) -> pa.Array:
    """Of overlapping spans the most probable one, of equally probable ones the longest."""
    rows = []
    for spans in column.to_pylist():
        kept: list[dict] = []
        # Spans that meet form a run; only within it can they overlap.
        runs, reach = [], -1
        for span in sorted(spans, key=lambda x: (x["start"], x["end"], x["kind"])):
            if span["start"] >= reach:
                runs.append([])
            runs[-1].append(span)
            reach = max(reach, span["end"])
        for run in runs:
            best: list[dict] = []
            for span in sorted(run, key=lambda x: (-x["p"], x["start"] - x["end"], x["start"], x["kind"])):
                if all(span["end"] <= other["start"] or other["end"] <= span["start"] for other in best):
                    best.append(span)
            kept += best
        rows.append([{name: span[name] for name in ("kind", "start", "end")} for span in kept])
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))
