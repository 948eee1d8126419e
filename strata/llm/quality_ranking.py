"""A quality classifier learned from pairwise preferences (Bradley-Terry).

Labels only say that one document is better than another, so the model is
fitted to all pairs of a better and a worse document: the probability that
the better one wins is the logistic function of the difference of their
scores, and a score is linear in the document's features.  A quantile of the
scores then separates the two classes.

The pairs are never formed.  Documents of nearly the same score are added up
first, and each pair of such cells stands for all pairs of its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text_stats import text_stats
from strata.llm.texts import stored

ACCEPT = 0.7
UNIT = 1 << 16
CELL = 1 / 16  # scores this close are added up; the logistic function is nearly straight over so short a way
MAX_CELLS = 2000


def ranking_features() -> dict[str, Column]:
    """Features of a document, from the columns of ``text_stats``; bounded, so no document outweighs others.

    They are whole numbers, 0 to ``UNIT``, so that their sums do not depend on the order of the rows.
    """

    def per(part: str, whole: str) -> Column:
        return F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))

    features = {
        "symbols": per("n_symbols", "n_words"),
        "symbol_words": per("n_symbol_words", "n_words"),
        "capitals": per("n_capitals", "n_bytes"),
        "exclamations": per("n_exclamations", "n_words"),
        "digits": per("n_digits", "n_bytes"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "distinct_words": per("n_distinct_words", "n_words"),
        "length": F.least(F.log1p("n_words") / 10, F.lit(1.0)),
        "word_length": F.least(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)) / 20, F.lit(1.0)),
    }
    return {name: F.round(value * UNIT).cast("long") for name, value in features.items()}


def worth(weights: Sequence[float], features: Iterable[Column]) -> Column:
    """The score of a document before it is scaled to 0 to 1."""
    return reduce(add, [F.lit(float(weight) / UNIT) * feature for weight, feature in zip(weights, features)])


@dataclass(frozen=True)
class RankingModel:
    weights: list[float]
    cut: float
    spread: float

    def score(self, features: dict[str, Column]) -> Column:
        """0 to 1; a document at the cut gets ``ACCEPT``."""
        odds = (worth(self.weights, features.values()) - F.lit(self.cut)) / F.lit(self.spread) + float(np.log(ACCEPT / (1 - ACCEPT)))
        return 1 / (1 + F.exp(-odds))


@dataclass(frozen=True)
class Cells:
    """Documents of one label by score: the share of each cell, and the means of its features and their products."""

    share: np.ndarray
    features: np.ndarray
    products: np.ndarray


def _cells(labelled: DataFrame, names: list[str], weights: np.ndarray) -> tuple[int, int, Cells, Cells]:
    """Numbers of worse and better documents, and their cells under ``weights``."""
    width = max(CELL, np.abs(weights).sum() / MAX_CELLS)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    found = (
        labelled.groupBy("better", F.floor(worth(weights, map(F.col, names)) / width).alias("cell"))
        .agg(
            F.count(F.lit(1)),
            *[F.sum(name) for name in names],
            *[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs],
        )
        .toPandas()
        .sort_values(["better", "cell"])
        .to_numpy(dtype=float)
    )
    sizes, sides = [], []
    for better in (0, 1):
        count, sums = np.split(found[found[:, 0] == better, 2:], [1], axis=1)
        means = sums / count
        products = np.empty((len(means), len(names), len(names)))
        for (i, j), mean in zip(pairs, means[:, len(names) :].T):
            products[:, i, j] = products[:, j, i] = mean / UNIT**2
        sizes.append(int(count.sum()))
        sides.append(Cells(count[:, 0] / max(count.sum(), 1), means[:, : len(names)] / UNIT, products))
    return *sizes, *sides


def _pair_loss(low: Cells, top: Cells, weights: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs with its downward slope and its curvature."""
    gap = (top.features @ weights)[:, None] - (low.features @ weights)[None, :]
    share = top.share[:, None] * low.share[None, :]
    lose = np.exp(-np.logaddexp(0, gap))
    loss = (share * np.logaddexp(0, -gap)).sum() + penalty / 2 * weights @ weights
    pull = share * lose
    slope = pull.sum(axis=1) @ top.features - pull.sum(axis=0) @ low.features - penalty * weights
    bend = pull * (1 - lose)
    crossed = top.features.T @ bend @ low.features
    curve = np.tensordot(bend.sum(axis=1), top.products, 1) + np.tensordot(bend.sum(axis=0), low.products, 1)
    return loss, slope, curve - crossed - crossed.T + penalty * np.eye(len(weights))


def value_at(values: DataFrame, rank: int) -> float:
    """The value of the only column with ``rank`` others before it in ascending order, found by counting in finer and finer cells."""
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        cell = F.floor((value - F.lit(low)) / F.lit(high - low) * 1000).alias("cell")
        cells = values.where(value.between(low, high)).groupBy(cell)
        for _, count, low, high in sorted(cells.agg(F.count(value), F.min(value), F.max(value)).collect()):
            if rank < count:
                break
            rank -= count
    return low


def fit_preferences(labelled: DataFrame, names: list[str], penalty: float = 1e-3) -> RankingModel:
    """Fit scores to all pairs of one better and one worse row by Newton's method.

    ``labelled`` has the features ``names`` and ``better``, 1 or 0; each
    step reads it once.  The cut is the quantile of the scores at the share
    of worse rows.  Without rows of both kinds nothing can be learned: all
    weights are zero and every document gets the score ``ACCEPT``.
    """
    weights = step = np.zeros(len(names))
    least = np.inf
    for _ in range(50):
        n_low, n_top, low, top = _cells(labelled, names, weights)
        if not n_low or not n_top:
            return RankingModel([0.0] * len(names), 0.0, 1.0)
        loss, slope, curve = _pair_loss(low, top, weights, penalty)
        if loss > least + 1e-4:  # the step went too far
            step = step / 2
            weights = weights - step
            continue
        least = loss
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if slope @ step < 1e-7:
            break
    scores = labelled.select(worth(weights, map(F.col, names)).alias("worth"))
    cut = (value_at(scores, n_low - 1) + value_at(scores, n_low)) / 2
    rows = n_low + n_top
    mean = (n_low * low.share @ low.features + n_top * top.share @ top.features) / rows
    products = n_low * np.tensordot(low.share, low.products, 1) + n_top * np.tensordot(top.share, top.products, 1)
    variance = weights @ (products / rows - np.outer(mean, mean)) @ weights
    return RankingModel(weights.tolist(), float(cut), float(max(variance, 1e-18)) ** 0.5 / 3)


def rank_quality(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """``key``, ``score`` and ``accepted`` for every row of ``df``.

    ``labels`` holds ``key`` and ``label`` (1 better, 0 worse, null
    ignored).  The model is fitted on all labelled documents; all documents
    are scored.  Null texts are scored as empty ones.
    """
    features = ranking_features()
    stats = stored(text_stats(df, key, text), "quality-ranking")
    known = labels.select(F.col(key).cast("long").alias(key), F.col(label).cast("int").alias("better"))
    labelled = stats.join(known.where(F.col("better").isin(0, 1)), key).select(
        "better", *[column.alias(name) for name, column in features.items()]
    )
    score = fit_preferences(stored(labelled, "quality-labelled"), list(features)).score(features)
    return stats.select(key, score.alias("score")).withColumn("accepted", F.col("score") >= ACCEPT)
