"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained by FTRL-proximal: every coordinate has its
own learning rate, and the L1 term keeps weights at zero until their evidence outweighs
it. The few weights left are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import STEP, mixed, word_hashes

#: Weights live in 2 ** BITS slots, which bounds the model whatever the corpus holds.
BITS = 20
#: Most labelled rows one model is fitted on; with more, those with the smallest hashed
#: ids are taken. They fit in one task, and scoring covers every row regardless.
MAX_TRAINING_ROWS = 16_000
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 16.0, 1.0, 6
#: Weight of a toxic row's errors, since toxic rows are rare.
TOXIC_WEIGHT = 3.0
#: ASCII punctuation and digits separate words.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str | None) -> np.ndarray:
    """Distinct slots of a text's words, neighbouring pairs and pairs one word apart."""
    words = word_hashes(text, LETTERS)
    pairs = mixed(words[:-1] * STEP + words[1:])
    skips = mixed(words[:-2] * STEP - words[2:])
    slots = np.concatenate([words, pairs, skips]) >> np.uint64(64 - BITS)
    return np.unique(slots).astype(np.int32)


def fit(rows: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights of ``2 ** BITS`` slots and, last, the bias, from (slots, label) rows.

    Without rows every weight is zero. Rows are taken in the given order in each epoch.
    """
    size = 2**BITS + 1
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    rows = [(np.append(slots, size - 1), label) for slots, label in rows]
    shrink = np.full(size, L1)
    shrink[-1] = 0.0
    for _ in range(EPOCHS):
        for slots, label in rows:
            w = weights[slots]
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            error *= TOXIC_WEIGHT if label else 1.0
            seen = n[slots]
            grown = seen + error * error
            z[slots] += error - (np.sqrt(grown) - np.sqrt(seen)) / ALPHA * w
            n[slots] = grown
            push = z[slots]
            excess = np.maximum(np.abs(push) - shrink[slots], 0.0)
            weights[slots] = -np.sign(push) * excess / ((BETA + np.sqrt(grown)) / ALPHA + L2)
    return weights


def probability(weights: np.ndarray, text: str | None) -> float:
    total = weights[features(text)].sum() + weights[-1]
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``MAX_TRAINING_ROWS`` rows ``text, toxic`` by hashed id, in a fixed order.

    Rows of one id without a label, and labels that are neither 0 nor 1, are left out.
    """
    labelled = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    # The rows taken have at most as many ids, so texts are read for those alone.
    ids = docs.select("doc_id").join(labelled, "doc_id", "left_semi").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").join(labelled, "doc_id")
    order = [F.xxhash64("doc_id"), F.xxhash64("text"), F.col("toxic")]
    return rows.orderBy(*order).limit(MAX_TRAINING_ROWS).select("text", "toxic")


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fits the model on ``docs (doc_id, text)`` joined to ``labels (doc_id, toxic)``.

    One task makes the passes over the bounded training rows and returns the non-zero
    weights, at most ``2 ** BITS``. Without labelled rows the model gives every text 0.5.
    """

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(features(t), int(y)) for b in batches for t, y in zip(b["text"], b["toxic"])]
        weights = fit(rows)
        slots = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": slots.astype(np.int32), "weight": weights[slots]})

    found = training_rows(docs, labels).coalesce(1).mapInPandas(fitted, "slot int, weight double").collect()
    weights = np.zeros(2**BITS + 1)
    for slot, weight in found:
        weights[slot] = weight
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; only ``text`` enters the score.

    Null and empty texts get the score of a text without words. All columns and rows are
    kept; an existing column ``toxicity`` is replaced.
    """
    slots = np.flatnonzero(weights).astype(np.int32)
    values = weights[slots]

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = np.zeros(2**BITS + 1)
        model[slots] = values
        for texts in batches:
            yield pd.Series([probability(model, text) for text in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity(F.col("text")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of the ids that is never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
