"""Mixing sources to target weights by temperature.

With token shares q of the sources, source s gets the weight q_s ** a / sum
of all q ** a.  At a = 1 the corpus stays as it is; towards a = 0 all
sources weigh the same and small ones are repeated more.  The exponent is
bisected to meet a target entropy or a repetition limit.  The weights are then realised as a plan: every
source is read in passes, each pass in a new random order, and cut into
blocks in which every source has its share of the block's token budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import stored

GROUP_ROWS = 64


def _entropy_exponent(sources: DataFrame, target: float, tolerance: float = 1e-9) -> float:
    """Largest exponent in [0, 1] whose weights have at least ``target`` nats of entropy.

    One aggregation evaluates the 31 points of five bisection steps, so the
    table of sources never leaves Spark.
    """
    low, high = 0.0, 1.0
    while high - low > tolerance:
        points = [low + (high - low) * i / 32 for i in range(33)]
        sums = []
        for point in points:
            power = F.exp(F.col("log_share") * point)
            sums += [F.sum(power), F.sum(power * F.col("log_share") * point)]
        row = sources.agg(*[c.alias(f"s{i}") for i, c in enumerate(sums)]).first()
        reached = [
            math.log(row[2 * i]) - row[2 * i + 1] / row[2 * i] >= target - 1e-12 for i in range(len(points))
        ]
        if reached[-1]:
            return high
        last = max((i for i, ok in enumerate(reached) if ok), default=0)
        if last == 0 and not reached[0]:
            return low
        low, high = points[last], points[last + 1]
    return low


def _repetition_exponent(spread: float, max_repeats: float, tolerance: float = 1e-12) -> float:
    """Lowest exponent in [0, 1] that reads the smallest source at most ``max_repeats`` times.

    The largest source is read once and the smallest one exp((1 - a) *
    ``spread``) times, where ``spread`` is the difference of their log shares.
    """
    limit = math.log(max(max_repeats, 1.0))
    if spread <= limit:
        return 0.0
    low, high = 0.0, 1.0
    while high - low > tolerance:
        middle = (low + high) / 2
        low, high = (low, middle) if (1 - middle) * spread <= limit else (middle, high)
    return high


def choose_exponent(
    sources: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None
) -> float:
    """Exponent for sources with ``log_share``; the repetition limit wins over the entropy."""
    row = sources.agg(F.max("log_share"), F.min("log_share")).first()
    if row[0] is None or row[0] == row[1]:
        return 1.0
    exponent = 1.0 if target_entropy is None else _entropy_exponent(sources, target_entropy)
    if target_entropy is None and max_repeats is not None:
        exponent = 0.0
    if max_repeats is not None:
        exponent = max(exponent, _repetition_exponent(row[0] - row[1], max_repeats))
    return exponent


def _running(total: str, by: list[str], order: list[str]) -> Column:
    """Sum of ``total`` over the rows before this one."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(window), F.lit(0))


def mix_sources(
    df: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    target_entropy: float | None = None,
    max_repeats: float | None = 4.0,
    block_tokens: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """The training order: one row per document and pass that reads it.

    Returns ``key``, ``source``, ``tokens``, ``pass`` (0 first), ``weight``
    (of the source), ``block`` and ``rank`` (the order inside a block).
    Every document is read at least once; the largest source exactly once.
    The last pass of a source ends where its budget ends.  ``tokens``
    counts a document's tokens, words of ``text`` if not given; documents
    without any count as one token.  A null source is a source of its own.
    """
    counted = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    docs = stored(
        df.select(
            F.col(key).alias("doc"),
            F.col(source).alias("src"),
            F.greatest(F.coalesce(counted if tokens is None else tokens, F.lit(1)), F.lit(1)).cast("long").alias("n"),
        ),
        "mixing-sizes",
    )
    totals = docs.groupBy("src").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("rows"))
    whole = totals.agg(F.sum("total"), F.max("rows"), F.max("total")).first()
    size, rows, largest = (whole[0] or 1), (whole[1] or 1), (whole[2] or 1)
    sources = stored(totals.withColumn("log_share", F.log(F.col("total") / size)), "mixing-sources")
    exponent = choose_exponent(sources, target_entropy, max_repeats)
    norm = sources.agg(F.sum(F.exp(F.col("log_share") * exponent))).first()[0] or 1.0
    # Repeats of a source when the largest one is read once; rounding never cuts the first pass.
    repeats = F.greatest(F.pow(F.col("total") / largest, F.lit(exponent - 1)), F.lit(1.0))
    plan = sources.select(
        F.col("src").alias("plan_src"),
        "total",
        (F.exp(F.col("log_share") * exponent) / norm).alias("weight"),
        (repeats * F.col("total")).alias("budget"),
    )
    # A pass is ordered by a hash; its leading digits cut it into small groups in two levels, so the
    # running token count is a sum over groups and then over the few rows of one group.
    fan = max(1, math.ceil(math.sqrt(rows / GROUP_ROWS)))
    passes = F.ceil(F.col("budget") / F.col("total") - 1e-9).cast("int")
    read = (
        docs.join(plan, F.col("src").eqNullSafe(F.col("plan_src")))
        .drop("plan_src")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("order", F.xxhash64(F.lit(seed), "pass", "doc"))
        .withColumn("place", F.floor((F.col("order") / 2.0**64 + 0.5) * fan * fan).cast("long"))
        .withColumn("outer", F.floor(F.col("place") / fan))
    )
    inner = read.groupBy("src", "pass", "outer", "place").agg(F.sum("n").alias("n"))
    outer = inner.groupBy("src", "pass", "outer").agg(F.sum("n").alias("n"))
    starts = (
        inner.withColumn("inside", _running("n", ["src", "pass", "outer"], ["place"]))
        .join(
            outer.select(
                F.col("src").alias("o_src"),
                F.col("pass").alias("o_pass"),
                F.col("outer").alias("o_outer"),
                _running("n", ["src", "pass"], ["outer"]).alias("before"),
            ),
            F.col("src").eqNullSafe(F.col("o_src"))
            & (F.col("pass") == F.col("o_pass"))
            & (F.col("outer") == F.col("o_outer")),
        )
        .select(
            F.col("src").alias("g_src"),
            F.col("pass").alias("g_pass"),
            F.col("place").alias("g_place"),
            (F.col("before") + F.col("inside")).alias("group_start"),
        )
    )
    start = F.col("group_start") + _running("n", ["src", "pass", "place"], ["order", "doc"])
    return (
        read.join(
            starts,
            F.col("src").eqNullSafe(F.col("g_src"))
            & (F.col("pass") == F.col("g_pass"))
            & (F.col("place") == F.col("g_place")),
        )
        .withColumn("start", F.col("pass") * F.col("total") + start)
        .where((F.col("pass") == 0) | (F.col("start") < F.col("budget")))
        .select(
            F.col("doc").alias(key),
            F.col("src").alias("source"),
            F.col("n").alias("tokens"),
            "pass",
            "weight",
            F.floor(F.col("start") / (F.col("weight") * block_tokens)).cast("long").alias("block"),
            F.xxhash64(F.lit(seed + 1), "pass", "doc").alias("rank"),
        )
    )
