"""Text quality by naive Bayes support vectors.

The features of a text say which n-grams it has: three bytes in a row, and runs of
word shapes (capitals, digits, the same word again, ...). Each is scaled by the log
ratio of its frequency in good and in bad texts, and a linear hinge-loss model over
the scaled features is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.llm.ngrams import hashed_ngrams

BITS = 18


def _shapes(text: bytes) -> bytes:
    shapes, before = bytearray(), None
    for word in text.split():
        if word == before:
            shape = b"="
        elif word.isdigit():
            shape = b"9"
        elif word.isupper():
            shape = b"A"
        elif word.isalpha():
            shape = b"a"
        else:
            shape = b"T" if word[:1].isupper() else b"."
        shapes += shape
        before = word
    return bytes(shapes)


def features(text: str | None) -> np.ndarray:
    """The distinct features of a text; none for a null or empty one."""
    data = (text or "").encode()
    shapes = _shapes(data)
    found = [hashed_ngrams(data, 3, BITS), *(hashed_ngrams(shapes, n, BITS, 10 + n) for n in (1, 2, 3, 5))]
    return np.unique(np.concatenate(found))


class QualityModel(NamedTuple):
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; higher is better."""
        found = features(text)
        scaled = _unit(self.ratios[found])
        return float(1 / (1 + np.exp(-2 * (self.weights[found] @ scaled + self.bias))))


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; both classes weigh the same in total."""
    scaled = [_unit(ratios[r]) for r in rows]
    signs = np.where(labels, 1.0, -1.0)
    share = max(1, labels.sum()), max(1, (~labels).sum())
    caps = np.where(labels, 1.0, share[0] / share[1])
    weights, bias, dual = np.zeros(2**BITS), 0.0, np.zeros(len(rows))
    order, random = np.arange(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        random.shuffle(order)
        for i in order:
            slack = signs[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            moved = min(max(dual[i] - slack / 2, 0.0), caps[i])  # 2: the squared length of a row with its bias
            if moved != dual[i]:
                step = (moved - dual[i]) * signs[i]
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i] = moved
    return weights, bias


def fit_quality(labelled: DataFrame, max_rows: int = 10_000, rounds: int = 8) -> QualityModel:
    """Learn from rows with ``text`` and ``good`` (boolean); rows with a null label are left out.

    The n-gram counts cover all labelled rows. The support vectors are fitted on
    ``max_rows`` of them, or all if there are fewer: those with the smallest hash of
    all columns. Other columns, such as a key, tell rows with the same text apart, so
    that null and repeated texts keep their share.
    """
    draw = F.xxhash64(*(F.col(f"`{c}`") for c in labelled.columns))
    labelled = labelled.where("good is not null").select("text", "good", draw.alias("draw"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2**BITS), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                total[int(good.as_py()), features(text.as_py())] += 1
        there = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(there), *map(pa.array, total[:, there])], names=["feature", "bad", "good"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype(np.int32).tobytes() for t in batch["text"]]
            columns = [batch["draw"], batch["good"], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["draw", "good", "features"])

    counts = labelled.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad"), F.sum("good"))
    bad, good = np.ones(2**BITS), np.ones(2**BITS)
    for feature, n_bad, n_good in counts.collect():  # at most 2^BITS rows
        bad[feature] += n_bad
        good[feature] += n_good
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    # Only rows up to the part of the hashes that completes max_rows are worth their features.
    part = F.shiftright("draw", 48)
    sizes = sorted(tuple(r) for r in labelled.groupBy(part.alias("part")).count().collect())  # at most 2^16 rows
    reached = np.cumsum([n for _, n in sizes])
    last = sizes[min(int(np.searchsorted(reached, max_rows)), len(sizes) - 1)][0] if sizes else 0
    chosen = labelled.where(part <= last).mapInArrow(vectors, "draw long, good boolean, features binary")
    sample = chosen.orderBy("draw", "good", "features").limit(max_rows).collect()
    rows = [np.frombuffer(r.features, np.int32) for r in sample]
    return QualityModel(ratios, *_descend(rows, np.array([r.good for r in sample], bool), ratios, rounds))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``doc`` (the row as a struct) and ``score``. Every row gets a score, null and empty texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2^BITS weights
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc"], scores], names=["doc", "score"])

    return rows.mapInArrow(run, rows.select("doc", F.lit(0.5).alias("score")).schema)
