"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over letter
n-grams tells the languages with a one from those with a zero. A text gets the
language whose codeword lies nearest to the classifiers' answers; an answer counts
by how well its classifier knows that language, so one that errs is outvoted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.llm.ngrams import hashed_ngrams

BITS = 15

#: The answer for a text without letters.
UNKNOWN = "und"

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letter_ngrams(text: str | None) -> np.ndarray | None:
    """Three bytes in a row of the lower-cased letters; None without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    words = b" ".join(text.lower().encode().translate(_LETTERS).split())
    return hashed_ngrams(b" " + words + b" ", 3, BITS)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` classes.

    Up to five classes get every way to part them in two; more get 15 random
    parts for each doubling of their number, the best spread of 100 draws.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        parts = [p for p in itertools.product((-1, 1), repeat=n) if p[0] == 1 and -1 in p]
        return np.array(parts, float).T
    width = int(np.ceil(15 * np.log2(n)))
    draws = np.random.default_rng(0).choice((-1.0, 1.0), (100, n, width))
    return max(draws, key=lambda d: -(d @ d.T - width * np.eye(n)).max())


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # by n-gram and bit
    trust: np.ndarray  # by language and bit: the classifier's share of right answers

    def answers(self, found: np.ndarray) -> np.ndarray:
        return self.weights[found].mean(axis=0, dtype=np.float64)

    def predict(self, text: str | None, margin: float = 0.2) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1 and whether the runner-up is within ``margin`` of it."""
        found = letter_ngrams(text)
        if found is None or not self.languages:
            return UNKNOWN, 0.0, True
        loss = (self.trust * np.log1p(np.exp(-4 * self.codes * self.answers(found)))).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(np.argmax(share))
        return self.languages[best], float(share[best]), bool((np.delete(share, best) > share[best] - margin).any())


def fit_language(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows with ``text`` and ``lang``; rows with a null label are left out."""
    labelled = labelled.where("lang is not null").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found = letter_ngrams(text.as_py())
                counts = total.setdefault(lang.as_py(), np.zeros(2**BITS))
                if found is not None:
                    counts += np.bincount(found, minlength=2**BITS)
        for lang, counts in total.items():
            there = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(there), pa.string()), pa.array(there), pa.array(counts[there])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "ngram", "n"])

    partial = labelled.mapInArrow(count, "lang string, ngram long, n double")
    rows = partial.groupBy("lang", "ngram").agg(F.sum("n")).collect()  # at most 2^BITS for each language
    languages = sorted({r.lang for r in rows})
    counts = np.full((len(languages), 2**BITS), 0.5)
    for lang, ngram, n in rows:
        counts[languages.index(lang), ngram] += n
    counts /= counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = np.maximum(codes, 0), np.maximum(-codes, 0)
    mean = lambda side: (side.T @ counts) / np.maximum(side.sum(axis=0), 1)[:, None] + 1e-9
    weights = (np.log(mean(ones)) - np.log(mean(zeros))).T.astype(np.float32)
    model = LanguageModel(languages, codes, weights, np.ones_like(codes))
    shared = labelled.sparkSession.sparkContext.broadcast(model)  # bounded by 2^BITS and the number of languages

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        right, total = np.zeros(codes.shape), np.zeros(len(languages))
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found = letter_ngrams(text.as_py())
                if found is not None:
                    i = model.languages.index(lang.as_py())
                    right[i] += model.answers(found) * codes[i] > 0
                    total[i] += 1
        columns = [pa.array(np.arange(len(languages))), pa.array(total), pa.array(list(right), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "n", "hits"])

    judged = labelled.mapInArrow(judge, "i long, n double, hits array<double>")
    sums = judged.select("i", "n", F.posexplode("hits").alias("bit", "hit")).groupBy("i", "bit").agg(F.sum("hit"), F.sum("n"))
    trust = np.ones_like(codes)
    for i, bit, hits, n in sums.collect():  # one row for each language and bit
        trust[i, bit] = (hits + 1) / (n + 1)
    return model._replace(trust=trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9) * codes.shape[1])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``doc`` (the row as a struct), ``lang_pred``, ``score`` and ``ambiguous``.

    Null texts and texts without a letter get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(text).alias("text"))
    schema = rows.select("doc", F.lit("").alias("lang_pred"), F.lit(0.5).alias("score"), F.lit(True).alias("ambiguous")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch["doc"], *columns], names=schema.names)

    return rows.mapInArrow(run, schema)
