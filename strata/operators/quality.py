"""Declarative data-quality rules evaluated in a single aggregation.

A rule set becomes one ``agg`` over the target (one scan, one shuffle at
most, for the unique-key count), reshaped into one report row per rule.
The gate is a separate step: it reads the small report and raises
:class:`QualityCheckError` at the failing rule with the lowest position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKS = ("min_rows", "not_null", "unique_key", "accepted_values", "non_negative", "any_match")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityCheckError(ValueError):
    """A data-quality rule failed; carries the layer, rule and observed value."""

    def __init__(self, layer: str, check_name: str, column_name: str | None, observed: int, threshold=None,
                 values: Sequence[str] = ()):
        self.layer = layer
        self.check_name = check_name
        self.column_name = column_name
        self.observed = observed
        self.threshold = threshold
        self.values = list(values)
        where = f" on column '{column_name}'" if column_name else ""
        limit = f" (threshold {threshold})" if threshold is not None else ""
        super().__init__(
            f"[{layer}] quality check '{check_name}'{where} failed: observed {observed}{limit}"
            + (f", unexpected values {self.values}" if values else "")
        )


@dataclass(frozen=True)
class Rule:
    """One check.  ``threshold`` is for ``min_rows``; ``accepted_values`` for
    ``accepted_values`` and ``any_match``."""

    position: int
    check_name: str
    column_name: str | None = None
    threshold: int | None = None
    accepted_values: tuple[str, ...] | None = None
    rule_id: int | None = None
    rule_set: str | None = None

    @property
    def problem(self) -> str | None:
        """Why the rule cannot be evaluated, or None when it can."""
        if self.check_name not in CHECKS:
            return f"unknown check {self.check_name!r}"
        if self.check_name != "min_rows" and not self.column_name:
            return f"check {self.check_name!r} names no column"
        if self.check_name == "min_rows" and self.threshold is None:
            return "min_rows needs a threshold"
        if self.check_name in ("accepted_values", "any_match"):
            if self.accepted_values is None:
                return f"check {self.check_name!r} lists no values"
        return None

    @property
    def values(self) -> list[str]:
        """The accepted values but NULL, which no value equals."""
        return [v for v in self.accepted_values if v is not None]


def _count_if(cond: Column) -> Column:
    # count of rows where cond is true; 0, not NULL, on empty input
    return F.count(F.when(cond, F.lit(1)))


def rule_metric(rule: Rule, schema: T.StructType | None = None) -> Column:
    """The aggregate expression giving ``observed`` for ``rule``.

    A rule that cannot be evaluated (see :attr:`Rule.problem`, a column
    missing from ``schema``, or one that is no number where the sign is
    checked) observes NULL and therefore fails."""
    if rule.problem:
        return F.lit(None).cast("bigint")
    if schema is not None and rule.check_name != "min_rows":
        kind = schema[rule.column_name].dataType if rule.column_name in schema.fieldNames() else None
        if kind is None or (rule.check_name == "non_negative" and not isinstance(kind, T.NumericType)):
            return F.lit(None).cast("bigint")
    c = F.col(rule.column_name) if rule.column_name else None
    if rule.check_name == "min_rows":
        return F.count(F.lit(1))
    if rule.check_name == "not_null":
        return _count_if(c.isNull())
    if rule.check_name == "unique_key":
        # NULL counts as one key value: a struct holding NULL is not NULL.
        return F.count(F.lit(1)) - F.count_distinct(F.struct(c))
    if rule.check_name in ("accepted_values", "non_negative"):
        return _count_if(row_violation(rule))
    if rule.check_name == "any_match":
        return _count_if(c.cast("string").isin(rule.values))
    raise ValueError(rule.check_name)


def row_violation(rule: Rule) -> Column:
    """Whether a row breaks a rule that judges single rows (not NULL, accepted values, non-negative)."""
    c = F.col(rule.column_name)
    if rule.check_name == "not_null":
        return c.isNull()
    if rule.check_name == "accepted_values":
        return c.isNotNull() & ~c.cast("string").isin(rule.values)
    if rule.check_name == "non_negative":
        return c < F.lit(0)  # NULL and NaN are not below zero
    raise ValueError(f"check {rule.check_name!r} does not judge single rows")


def broken_check(rules: Sequence[Rule]) -> Column:
    """Name of the first of the single-row ``rules`` that a row breaks, NULL if it breaks none."""
    ordered = sorted(rules, key=lambda r: r.position)
    return F.coalesce(*[F.when(row_violation(r), F.lit(r.check_name)) for r in ordered], F.lit(None).cast("string"))


def rule_passed(check_name: Column, observed: Column, threshold: Column) -> Column:
    """Pass condition of a report row."""
    cond = (
        F.when(check_name == "min_rows", observed >= threshold)
        .when(check_name == "any_match", observed > 0)
        .otherwise(observed == 0)
    )
    return F.coalesce(cond, F.lit(False))


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule in one pass over ``df``; one report row per rule.

    Columns: rule_id, rule_set, position, check_name, column_name,
    observed, threshold, passed.  Spark folds identical aggregate
    expressions, so repeated metrics are computed once.
    """
    if not rules:
        raise ValueError("no rules given")
    metrics: dict[str, Column] = {}
    names: list[str] = []
    for r in rules:
        m = rule_metric(r, df.schema)
        key = f"__m{len(metrics)}"
        metrics[key] = m.cast("bigint")
        names.append(key)
    agg = df.agg(*[m.alias(k) for k, m in metrics.items()])
    rows = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                F.lit(r.rule_set).cast("string").alias("rule_set"),
                F.lit(r.position).cast("int").alias("position"),
                F.lit(r.check_name).alias("check_name"),
                F.lit(r.column_name).cast("string").alias("column_name"),
                F.col(k).alias("observed"),
                F.lit(r.threshold).cast("bigint").alias("threshold"),
            )
            for r, k in zip(rules, names)
        ]
    )
    report = agg.select(F.inline(rows))
    return report.withColumn(
        "passed", rule_passed(F.col("check_name"), F.col("observed"), F.col("threshold"))
    )


def with_first_failure(report: DataFrame) -> DataFrame:
    """Flag, per rule set, the failing rule with the lowest position (ties: the lowest rule id).

    The report holds one row per rule, so this window is tiny."""
    place = F.struct("position", "rule_id")
    first = F.min(F.when(~F.col("passed"), place)).over(Window.partitionBy("rule_set"))
    return report.withColumn("first_failure", ~F.col("passed") & place.eqNullSafe(first))


def enforce(
    report_rows: Sequence[Row], layer: str, df: DataFrame | None = None, rules: Sequence[Rule] = ()
) -> None:
    """Raise :class:`QualityCheckError` for the lowest failing position.

    With the checked ``df`` and its ``rules``, the error of an accepted-values
    check names every unexpected value, the most frequent first."""
    failing = sorted((r for r in report_rows if not r["passed"]), key=lambda r: r["position"])
    if not failing:
        return
    r = failing[0]
    values = []
    for rule in rules:
        if df is not None and rule.position == r["position"] and rule.check_name == "accepted_values" and r["observed"]:
            found = offending_values(df, rule.column_name, rule.values)
            values = [row[0] for row in found.orderBy(F.col("row_count").desc(), rule.column_name).collect()]
    raise QualityCheckError(layer, r["check_name"], r["column_name"], r["observed"], r["threshold"], values)


def run_gate(df: DataFrame, rules: Sequence[Rule], layer: str) -> list[Row]:
    """Evaluate ``rules`` on ``df`` in one job and raise at the first failure.

    Returns the report rows (one per rule, so bounded by the rule count)."""
    rows = quality_report(df, rules).collect()
    enforce(rows, layer, df, rules)
    return rows


def rule_table_quality(df: DataFrame, rules: DataFrame, per_pass: int = 200) -> DataFrame:
    """The report of :func:`quality_report` for a table of rules of any length.

    ``rules`` has rule_id, rule_set, position, check_name, column_name,
    threshold and accepted_values.  Many rules share what they measure, so
    only the distinct measures are read; ``per_pass`` of them are computed
    in one pass over ``df`` and joined back to the rules.
    """
    measure = ["check_name", "column_name", "accepted_values"]
    measures = rules.select(*measure).distinct().collect()
    if not measures:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    numbered = [
        Rule(i, m.check_name, m.column_name, 0, None if m.accepted_values is None else tuple(m.accepted_values))
        for i, m in enumerate(measures)
    ]
    observed = quality_report(df, numbered[:per_pass]).select("position", "observed")
    for start in range(per_pass, len(numbered), per_pass):
        more = quality_report(df, numbered[start : start + per_pass]).select("position", "observed")
        observed = observed.unionByName(more)
    schema = T.StructType([T.StructField("number", T.IntegerType()), *(rules.schema[name] for name in measure)])
    named = df.sparkSession.createDataFrame([(i, *m) for i, m in enumerate(measures)], schema)
    found = named.join(observed.withColumnRenamed("position", "number"), "number").select(
        *[F.col(name).alias(f"__{name}") for name in measure], "observed"
    )
    same = F.lit(True)
    for name in measure:
        same = same & F.col(name).eqNullSafe(F.col(f"__{name}"))
    unlimited = (F.col("check_name") == "min_rows") & F.col("threshold").isNull()
    found_rules = rules.join(found, same).withColumn("observed", F.when(~unlimited, F.col("observed")))
    report = found_rules.select(*[f.name for f in REPORT_SCHEMA if f.name != "passed"])
    return report.withColumn("passed", rule_passed(F.col("check_name"), F.col("observed"), F.col("threshold")))


def offending_values(df: DataFrame, column: str, accepted: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Each non-NULL value of ``column`` outside ``accepted``, with its row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
