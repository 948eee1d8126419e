"""Quality filtering by weak supervision.

A dozen rules that each know one kind of bad text would reject too much if
a document had to pass them all.  Here each rule votes for keeping (1), for
dropping (-1) or abstains (0).  Expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule votes which way
on good and on bad documents, without labels; a document is kept if the
posterior probability that it is good reaches a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text_stats import text_stats
from strata.llm.texts import stored


@dataclass(frozen=True)
class Rule:
    """A vote to drop or to keep where ``applies`` holds; elsewhere the rule abstains."""

    name: str
    vote: int
    applies: Column

    def column(self) -> Column:
        return F.when(self.applies, self.vote).otherwise(0).cast("int")


def default_rules() -> list[Rule]:
    """Rules over the columns of ``text_stats``.

    A rule that knows one kind of bad text says nothing about the rest, so
    it abstains there instead of voting to keep.
    """

    def per(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    symbols, varied = per("n_symbols", "n_words"), per("n_distinct_words", "n_words")
    return [
        Rule("symbols", -1, symbols > 0.3),
        Rule("symbol_words", -1, per("n_symbol_words", "n_words") > 0.2),
        Rule("capitals", -1, per("n_capitals", "n_bytes") > 0.35),
        Rule("exclamations", -1, per("n_exclamations", "n_words") > 0.5),
        Rule("repeated_words", -1, per("n_repeat_words", "n_words") > 0.4),
        Rule("repeated_lines", -1, (per("n_dup_lines", "n_lines") > 0.4) & (F.col("n_lines") > 4)),
        Rule("few_distinct_words", -1, (varied < 0.2) & (F.col("n_words") < 2000)),
        Rule("digits", -1, per("n_digits", "n_bytes") > 0.4),
        Rule("plain_words", 1, (symbols < 0.05) & per("word_chars", "n_words").between(3, 12)),
        Rule("varied_words", 1, (varied > 0.6) & (F.col("n_words") > 20)),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Log-odds that a document is good: a prior and the weight of each rule's vote."""

    prior: float
    weights: dict[str, float]

    def probability(self, votes: dict[str, Column]) -> Column:
        total = F.lit(self.prior)
        for name, vote in votes.items():
            total = total + F.when(vote != 0, self.weights[name]).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_votes(
    names: list[str],
    patterns: np.ndarray,
    counts: np.ndarray,
    rounds: int = 200,
    smoothing: float = 1.0,
    trust: float = 0.95,
) -> VoteModel:
    """Estimate the vote model from distinct vote patterns and their document counts.

    Each round estimates how often a rule votes on good and on bad
    documents, which gives its accuracy, and from that the posterior of
    every pattern, by which its documents count for either class.  The first
    posterior doubts every document with a vote to drop.  An abstention
    carries no weight.  ``smoothing`` adds that many imagined
    documents with and without a vote, so a rare vote never decides alone.
    As a prior, each vote counts once more as right with probability
    ``trust``; without it the two classes could change places.
    """
    if not len(patterns):
        return VoteModel(0.0, dict.fromkeys(names, 0.0))
    voted = (patterns != 0).astype(float)
    good = np.where(patterns.min(axis=1) < 0, 0.1, 0.9)
    right = np.where(patterns.sum(axis=0) > 0, trust, 1 - trust)
    prior_votes = np.stack([right, 1 - right]) * (counts @ voted)
    for _ in range(rounds):
        mass = np.stack([good, 1 - good]) * counts
        size = mass.sum(axis=1)
        rates = (mass @ voted + prior_votes + smoothing) / (size[:, None] + prior_votes + 2 * smoothing)
        weights = np.log(rates[0] / rates[1])
        prior = np.log((size[0] + smoothing) / (size[1] + smoothing))
        new = 1 / (1 + np.exp(-np.clip(prior + voted @ weights, -500, 500)))
        change = np.abs(new - good).max()
        good = new
        if change < 1e-6:
            break
    return VoteModel(float(prior), dict(zip(names, weights.tolist())))


def judge_quality(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: list[Rule] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: its counts, the rules' votes, ``probability`` and ``good``.

    Only the table of vote patterns (two to the power of the number of rules
    at most) reaches the driver.  A null text counts as empty; it
    gets the votes that empty counts give.
    """
    rules = default_rules() if rules is None else rules
    names = [rule.name for rule in rules]
    stats = stored(text_stats(df, key, text), "quality-rules")
    voted = stats.withColumns({f"vote_{rule.name}": rule.column() for rule in rules})
    columns = [f"vote_{name}" for name in names]
    patterns = voted.where("n_words > 0").groupBy(*columns).count().collect()
    model = fit_votes(
        names,
        np.array([row[:-1] for row in patterns], dtype=int).reshape(-1, len(names)),
        np.array([row[-1] for row in patterns], dtype=float),
    )
    probability = model.probability({name: F.col(f"vote_{name}") for name in names})
    return voted.withColumn("probability", probability).withColumn("good", F.col("probability") >= threshold)
