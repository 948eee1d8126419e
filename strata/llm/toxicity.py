"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another; each logistic model sees
the words of the text and the probabilities of the earlier categories.
While training, these probabilities come from models that have not seen
the row (out-of-fold predictions), as they do later for new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import per_text, stored

TERMS = 200
FOLDS = 3
STEM = 5
LETTERS = re.compile(r"[^\W\d_]+")

# Seed words that tell two kinds of abuse apart in texts labelled toxic.
INSULTS = {"idiot", "moron", "stupid", "clown", "loser"}
DEGRADING = {"trash", "scum", "worthless", "pathetic", "disgusting"}
CATEGORIES = ["insult", "degrading", "toxic"]


def term_counts(text: bytes) -> tuple[Counter, int]:
    """Counts of the text's words and word beginnings (``stem*``), and its number of words."""
    words = Counter(LETTERS.findall(text.decode("utf-8", "replace").lower()))
    terms = Counter(words)
    for word, n in words.items():
        if len(word) > STEM:
            terms[word[:STEM] + "*"] += n
    return terms, words.total()


def features(texts: list[bytes], terms: list[str]) -> np.ndarray:
    """Per term: whether it occurs, and how densely (logarithm of its count per thousand words)."""
    index = {term: i for i, term in enumerate(terms)}
    out = np.zeros((len(texts), 2 * len(terms)))
    for row, text in enumerate(texts):
        counts, size = term_counts(text)
        for term in counts.keys() & index.keys():
            out[row, index[term]] = 1
            out[row, len(terms) + index[term]] = np.log1p(1000 * counts[term] / (size + 20))
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = logistic(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return logistic(x @ weights[:-1] + weights[-1])


@dataclass(frozen=True)
class ToxicityChain:
    terms: list[str]
    weights: list[np.ndarray]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities, one column for each category."""
        x = features(texts, self.terms)
        for weights in self.weights:
            x = np.column_stack([x, _predict(x, weights)])
        return x[:, 2 * len(self.terms) :]


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Weights of one model per column of ``labels``, each fed with the columns before it."""
    chain = []
    for y in labels.T:
        chain.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for fold in np.unique(folds):
            out = folds == fold
            unseen[out] = _predict(x[out], fit_logistic(x[~out], y[~out]))
        x = np.column_stack([x, unseen])
    return chain


def _telling_terms(sample: DataFrame, number: int) -> list[str]:
    """The terms whose presence tells most about the label (likelihood-ratio test), among toxic texts' own."""

    def count(keys: list, texts: list[bytes]) -> pd.DataFrame:
        seen = {0: Counter(), 1: Counter()}
        for toxic, text in zip(keys, texts):
            seen[toxic].update(term_counts(text)[0].keys())
        rows = [(term, toxic, n) for toxic, terms in seen.items() for term, n in terms.items()]
        return pd.DataFrame(rows, columns=["term", "toxic", "n"])

    total = {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return []
    size = {kind: F.lit(float(total[kind])) for kind in (0, 1)}
    rate = (F.col("in_toxic") + F.col("in_clean")) / (size[0] + size[1])

    def gain(found, whole):
        missing = whole - found
        return found * F.log(F.greatest(found, F.lit(1e-9)) / (whole * rate)) + missing * F.log(
            F.greatest(missing, F.lit(1e-9)) / (whole * F.greatest(1 - rate, F.lit(1e-9)))
        )

    rows = (
        per_text(sample, "toxic", "text", count, "term string, toxic long, n long")
        .groupBy("term")
        .agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("in_toxic"),
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("in_clean"),
        )
        .where((F.col("in_toxic") >= 3) & (F.col("in_toxic") / size[1] > F.col("in_clean") / size[0]))
        .withColumn("gain", gain(F.col("in_toxic"), size[1]) + gain(F.col("in_clean"), size[0]))
        .orderBy(F.desc("gain"), "term")
        .limit(number)
        .collect()
    )
    return [row["term"] for row in rows]


def predict_toxicity(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_labelled: int = 12_000,
    threshold: float = 0.5,
) -> DataFrame:
    """``key``, a probability for each category and ``is_toxic`` for every row of ``df``.

    ``labels`` has ``key`` and ``label`` (1 toxic, 0 not, null ignored).
    The models are fitted on at most ``max_labelled`` labelled texts,
    chosen by a hash of the key.  The labels name no kinds of abuse; those
    of toxic texts are told by seed words.  A null text counts as empty.
    Without labels of both kinds nothing can be learned and all
    probabilities are zero.
    """
    known = (
        labels.select(F.col(key).alias("known"), F.col(label).cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1))
        .orderBy(F.xxhash64("known"), "known")
        .limit(max_labelled)
    )
    docs = df.select(F.col(key).alias("known"), F.col(text).alias("text"))
    sample = stored(docs.join(F.broadcast(known), "known"), "toxicity-sample")
    terms = _telling_terms(sample, TERMS)
    chain = None
    if terms:

        def describe(keys: list, texts: list[bytes]) -> pd.DataFrame:
            words = [term_counts(t)[0].keys() for t in texts]
            return pd.DataFrame(
                {
                    "toxic": keys,
                    "insult": [int(bool(t and w & INSULTS)) for t, w in zip(keys, words)],
                    "degrading": [int(bool(t and w & DEGRADING)) for t, w in zip(keys, words)],
                    "x": list(features(texts, terms).astype(np.float32)),
                }
            )

        schema = "toxic long, insult long, degrading long, x array<float>"
        rows = per_text(sample, "toxic", "text", describe, schema).toPandas()
        x = np.stack(rows["x"]).astype(float)
        # Rows come in no fixed order: folds follow the features, so equal texts share a fold.
        folds = np.array([crc32(row.tobytes()) % FOLDS for row in x])
        chain = ToxicityChain(terms, fit_chain(x, rows[CATEGORIES].to_numpy(dtype=float), folds))

    def predict(keys: list, texts: list[bytes]) -> pd.DataFrame:
        found = chain.predict(texts) if chain else np.zeros((len(texts), len(CATEGORIES)))
        out = pd.DataFrame(found, columns=CATEGORIES)
        out.insert(0, "key", pd.array(keys, dtype="Int64"))
        return out

    schema = "key long, " + ", ".join(f"{name} double" for name in CATEGORIES)
    return (
        per_text(df, key, text, predict, schema)
        .withColumn("is_toxic", F.col(CATEGORIES[-1]) >= threshold)
        .withColumnRenamed("key", key)
    )
