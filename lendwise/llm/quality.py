"""Text quality score: naive Bayes features under a linear support vector machine.

Each document is the set of its hashed byte n-grams.  An n-gram's indicator is
scaled by the log ratio of its (smoothed) frequency in good and in poor
documents, and a linear model with hinge loss is fitted on those values by dual
coordinate descent.  A logistic curve fitted on cross-validated margins turns
a margin into a probability.

The fit reads at most ``max_rows`` labelled documents, chosen by a hash of
their id, and runs in one task; scoring reads every document in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.arrow_text import blocks

BITS = 16
LENGTHS = (1, 2, 3, 4)
FIT_ROWS = 8000
_MIX = np.uint32(2654435761)


def ngram_codes(data: np.ndarray) -> list[np.ndarray]:
    """Hashed code of the n-gram that starts at each byte, one array per length."""
    wide = data.astype(np.uint32)
    codes, gram = [], np.zeros(len(data), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        size = len(data) - length + 1
        if size <= 0:
            codes.append(np.empty(0, np.uint16))
            continue
        gram = (gram[:size] * np.uint32(257)) + wide[length - 1:] + np.uint32(1)
        if length in LENGTHS:
            codes.append(((gram * _MIX + np.uint32(length)) * _MIX >> np.uint32(32 - BITS)).astype(np.uint16))
    return codes


def indicator_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the mask of hashed n-grams that occur in it."""
    for block in blocks(column):
        codes = ngram_codes(block.data)
        for start, end in zip(block.starts.tolist(), block.ends.tolist()):
            seen = np.zeros(1 << BITS, bool)
            for length, code in zip(LENGTHS, codes):
                seen[code[start:max(start, end - length + 1)]] = True
            yield seen


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram: log of its share among good documents' n-grams over that among poor ones'."""
    counts = np.full((2, 1 << BITS), smoothing)
    for features, label in zip(rows, good.tolist()):
        counts[int(label), features] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], ratio: np.ndarray, good: np.ndarray,
                            cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model; each row has unit length after scaling."""
    weights, bias = np.zeros(len(ratio)), 0.0
    sign = np.where(good, 1.0, -1.0)
    values = [ratio[features] / max(1e-9, np.sqrt(np.square(ratio[features]).sum())) for features in rows]
    # The rarer label gets the larger cost, so that neither side is ignored.
    limits = np.where(good, len(good) / max(1, 2 * good.sum()), len(good) / max(1, 2 * (~good).sum())) * cost
    alpha, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            features, value = rows[i], values[i]
            gradient = sign[i] * (weights[features] @ value + bias) - 1.0
            moved = min(max(alpha[i] - gradient / 2.0, 0.0), limits[i])  # norm: 1 for the row, 1 for the bias
            if moved != alpha[i]:
                step = (moved - alpha[i]) * sign[i]
                weights[features] += step * value
                bias += step
                alpha[i] = moved
    return weights, bias


def logistic_fit(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the probability curve, by damped Newton steps with softened targets."""
    n1, n0 = good.sum(), (~good).sum()
    if not len(good):
        return 0.0, 0.0
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    middle, spread = margins.mean(), margins.std() or 1.0
    x = np.stack([(margins - middle) / spread, np.ones(len(margins))])
    curve = np.array([0.0, np.log((n1 + 1) / (n0 + 1))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        change = np.linalg.solve(hessian, x @ (target - p) - 1e-3 * curve)
        curve = curve + change * min(1.0, 2.0 / max(1e-12, np.abs(change).max()))
    return float(curve[0] / spread), float(curve[1] - curve[0] * middle / spread)


def margin(features: np.ndarray, ratio: np.ndarray, scaled: np.ndarray, bias: float) -> float:
    """Model output for one document; ``scaled`` is weight times ratio."""
    length = np.sqrt(np.square(ratio[features]).sum())
    return float(scaled[features].sum() / max(1e-9, length) + bias)


def fit(texts: pa.Array, good: np.ndarray) -> dict:
    """Fit weights and the probability curve.  With one label only, its share is the score."""
    rows = [np.flatnonzero(mask).astype(np.uint16) for mask in indicator_rows(texts)]
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        empty = np.zeros(1 << BITS)
        return {"ratio": empty, "scaled": empty, "bias": 0.0, "slope": 0.0,
                "offset": float(np.log(share / (1 - share)))}

    def model(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        chosen = [rows[i] for i in part]
        ratio = log_count_ratio(chosen, good[part])
        weights, bias = dual_coordinate_descent(chosen, ratio, good[part])
        return ratio, weights * ratio, bias

    fold = np.arange(len(rows)) % 3
    margins = np.zeros(len(rows))
    for k in range(3):
        inside = np.flatnonzero(fold != k)
        if good[inside].all() or not good[inside].any():
            inside = np.arange(len(rows))
        part = model(inside)
        for i in np.flatnonzero(fold == k):
            margins[i] = margin(rows[i], *part)
    slope, offset = logistic_fit(margins, good)
    ratio, scaled, bias = model(np.arange(len(rows)))
    return {"ratio": ratio, "scaled": scaled, "bias": bias, "slope": slope, "offset": offset}


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                max_rows: int = FIT_ROWS) -> dict:
    """Fit the model on at most ``max_rows`` labelled texts, chosen by a hash of ``key``.

    Rows without a text or a label are left out.  The rows meet in one task;
    ``max_rows`` bounds them.  An empty table gives a model that scores 0.5.
    """
    sample = (labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
              .select(F.xxhash64(F.col(key).cast("string")).alias("order"), F.col(text).alias("text"),
                      (F.col(label) == 1).alias("good")))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if len(table):
            table = table.sort_by([("order", "ascending"), ("text", "ascending")])
            model = fit(table["text"].combine_chunks(), table["good"].to_numpy())
            yield pa.RecordBatch.from_pydict({
                "ratio": [model["ratio"].tobytes()], "scaled": [model["scaled"].tobytes()],
                **{name: [float(model[name])] for name in ("bias", "slope", "offset")}})

    rows = (sample.orderBy("order").limit(max_rows).coalesce(1)
            .mapInArrow(fitted, "ratio binary, scaled binary, bias double, slope double, offset double").collect())
    if not rows:
        return fit(pa.array([], pa.string()), np.zeros(0, bool))
    model = rows[0].asDict()
    return model | {name: np.frombuffer(model[name]) for name in ("ratio", "scaled")}


def quality_score(model: dict, text: Column) -> Column:
    """Probability that a text is good, from 0 to 1.  A null reads as empty text."""
    ratio, scaled = (model[name].astype(np.float32) for name in ("ratio", "scaled"))
    bias, slope, offset = model["bias"], model["slope"], model["offset"]

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        margins = np.fromiter((margin(seen, ratio, scaled, bias) for seen in indicator_rows(column)), float)
        return pa.array(1 / (1 + np.exp(-(slope * margins + offset))))

    return score(text)
