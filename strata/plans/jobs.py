"""Layer-to-layer jobs and the two orders pipelines.

* ingest:  raw source (typed records or CSV files) -> Bronze
* refine:  stored Bronze -> cleaned, priced Silver
* publish: stored Silver -> Gold, partitioned by country
* gated run:  ingest, refine behind the full quality gate, publish; a
  failed check stops the run before the next layer is written.
* staged run: the same steps as separate jobs through stored layers, with
  the reduced checks on stored Silver before publishing.

Each job replaces its output layer whole, so a rerun after any stop gives
the same layers as one clean run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.pricing import money_as_double
from strata.operators.quality import QualityCheckError, broken_check, enforce, quality_report, run_gate
from strata.operators.summary import revenue_totals, summary_from_totals
from strata.plans import orders as preset
from strata.plans.orders import DEFAULT_RULES, GOLD_SCHEMA, OrderRules
from strata.sources.csv_files import read_csv_text, strict_types
from strata.sources.keyed import KeyedLayer
from strata.sources.layers import read_layer, write_layer, write_partitions
from strata.workspace import run_folder

log = logging.getLogger(__name__)

# Partition folders cannot tell country '' from NULL, so Gold data files
# also carry the exact country under this name.
GOLD_COUNTRY_COPY = "country_value"


@dataclass(frozen=True)
class LayerPaths:
    """Where a pipeline keeps its three layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")

    @property
    def quarantine(self) -> str:
        """Where rejected input is kept: a folder beside Bronze."""
        return self.bronze.rsplit("/", 1)[0] + "/quarantine"


def read_csv_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV drop files with the declared nine-column order schema."""
    text = read_csv_text(spark, source, preset.ORDER_COLUMNS)
    return strict_types(text, preset.RAW_ORDER_SCHEMA)


def ingest_records(records: DataFrame, bronze: str) -> int:
    """Store raw records unchanged as Bronze; returns the rows ingested."""
    n = write_layer(records, bronze)
    log.info("bronze: %d rows of %d columns ingested into %s", n, len(records.columns), bronze)
    return n


def ingest_csv(spark: SparkSession, source: str, bronze: str) -> int:
    """Read CSV drop files (declared schema, one pass) into Bronze."""
    return ingest_records(read_csv_orders(spark, source), bronze)


def silver_layer(spark: SparkSession, path: str, rules: OrderRules = DEFAULT_RULES) -> KeyedLayer:
    """Silver as all jobs share it: one row per order, replaced whole or kept current by merges."""
    return KeyedLayer(spark, path, rules.key, lambda rows: preset.order_survivor_ordering(rows, rules))


def refine(spark: SparkSession, bronze: str, silver: str, rules: OrderRules = DEFAULT_RULES) -> dict:
    """Stored Bronze to Silver: clean, price and replace Silver.

    Rows before and after cleaning are observed during the single write."""
    before = Observation("refine_input")
    raw = read_layer(spark, bronze).observe(before, F.count(F.lit(1)).alias("rows"))
    silver_df = preset.silver_orders(raw, rules)
    after = silver_layer(spark, silver, rules).replace(silver_df)
    n_before = int(before.get["rows"])
    counts = {"rows_before": n_before, "rows_after": after, "rows_dropped": n_before - after}
    log.info("silver: %(rows_before)d -> %(rows_after)d rows (dropped %(rows_dropped)d)", counts)
    return counts


def read_silver(spark: SparkSession, silver: str, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    rows = silver_layer(spark, silver, rules).read()
    if rows is None:
        raise FileNotFoundError(f"no Silver layer at {silver}")
    return rows


def read_gold(spark: SparkSession, gold: str) -> DataFrame:
    """Gold with its declared schema and column order (the partition column
    ``country`` is moved back to the front).  Country '' reads back as NULL,
    since both are stored in the same folder."""
    return read_layer(spark, gold, GOLD_SCHEMA)


def read_gold_exact(spark: SparkSession, gold: str) -> DataFrame:
    """Gold with each row's exact country, '' and NULL told apart, taken
    from the ``country_value`` copy its data files carry."""
    schema = T.StructType(GOLD_SCHEMA.fields + [T.StructField(GOLD_COUNTRY_COPY, T.StringType())])
    df = read_layer(spark, gold, schema)
    return df.select(F.col(GOLD_COUNTRY_COPY).alias("country"), *GOLD_SCHEMA.fieldNames()[1:])


GOLD_TOTALS_SCHEMA = T.StructType(
    GOLD_SCHEMA.fields
    + [T.StructField(GOLD_COUNTRY_COPY, T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("cents", "net_rows", "units", "unit_rows")]
)


def gold_files(totals: DataFrame) -> DataFrame:
    """Gold rows as stored, from additive totals: the summary columns, the
    exact country and the totals (so later drops can update Gold by deltas).

    Rows are range-partitioned by (country, product): a small country's
    rows end up in one task and one file, while a country holding a large
    share of the groups is split over several tasks."""
    return (
        summary_from_totals(totals, keep_totals=True)
        .withColumn(GOLD_COUNTRY_COPY, F.col("country"))
        .repartitionByRange("country", "product")
    )


def read_gold_totals(spark: SparkSession, gold: str) -> DataFrame:
    """Stored Gold as additive totals keyed by the exact country; the folder
    value stays available as ``__folder`` for partition pruning."""
    df = read_layer(spark, gold, GOLD_TOTALS_SCHEMA)
    return df.select(
        F.col("country").alias("__folder"),
        F.col(GOLD_COUNTRY_COPY).alias("country"),
        "product",
        "category",
        "cents",
        "net_rows",
        "units",
        "unit_rows",
        "order_count",
    )


def publish(spark: SparkSession, silver: str, gold: str, rules: OrderRules = DEFAULT_RULES) -> int:
    """Stored Silver to Gold, one folder per country, replacing Gold whole.

    No guard: with no completed order Gold becomes an empty layer."""
    totals = revenue_totals(preset.completed_orders(read_silver(spark, silver, rules), rules))
    n = write_layer(gold_files(totals), gold, ["country"])
    log.info("gold: %d summary rows written to %s", n, gold)
    return n


def check_stored_silver(spark: SparkSession, silver: str, rules: OrderRules = DEFAULT_RULES) -> list:
    """The reduced suite on stored Silver; raises at the first failing rule."""
    return run_gate(read_silver(spark, silver, rules), preset.silver_stored_rules(rules), "silver")


@dataclass(frozen=True)
class StepResult:
    """What a finished step of the gated run produced or, for a check, examined."""

    step: str
    row_count: int
    column_count: int
    rows_dropped: int | None = None


GATED_STEPS = ("ingest", "refine", "check", "publish")


def gated_steps(
    spark: SparkSession, records: DataFrame, paths: LayerPaths, rules: OrderRules = DEFAULT_RULES
) -> Iterator[StepResult]:
    """The steps of a run whose Silver must pass the full gate; yields after each one.

    Silver is computed from stored Bronze and checked in one aggregation
    *before* it replaces the layer, so a failed check leaves Silver and Gold
    as they were.  The completed-order guard is part of the same aggregation
    and is enforced after Silver is written, leaving Gold unchanged when it
    fails.
    """
    ingested = ingest_records(records, paths.bronze)
    yield StepResult("ingest", ingested, len(records.columns))
    # Silver waits in a run folder until it has passed its checks.
    staged = f"{run_folder(spark, 'unchecked-silver')}/silver"
    refined = write_layer(preset.silver_orders(read_layer(spark, paths.bronze), rules), staged)
    silver_df = read_layer(spark, staged)
    yield StepResult("refine", refined, len(silver_df.columns), ingested - refined)
    suite = preset.silver_full_rules(rules)
    guard_pos = max(r.position for r in suite) + 1
    rows = quality_report(silver_df, [*suite, preset.completed_guard_rule(rules, guard_pos)]).collect()
    enforce([r for r in rows if r["position"] != guard_pos], "silver", silver_df, suite)
    silver_layer(spark, paths.silver, rules).replace(silver_df)
    yield StepResult("check", refined, len(silver_df.columns))
    enforce([r for r in rows if r["position"] == guard_pos], "gold")
    yield StepResult("publish", publish(spark, paths.silver, paths.gold, rules), len(GOLD_SCHEMA))


def gated_run(spark: SparkSession, source: str, paths: LayerPaths, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """CSV -> Bronze -> Silver behind the full gate -> Gold; returns Gold, or raises the failed check."""
    for result in gated_steps(spark, read_csv_orders(spark, source), paths, rules):
        log.info("gated run: %s done", result.step)
    return read_gold_exact(spark, paths.gold)


RUN_LOG_SCHEMA = (
    "source string, position int, step string, outcome string, row_count bigint, column_count int, "
    "rows_dropped bigint, failed_check string, failed_column string, failed_count bigint"
)


def logged_run(
    spark: SparkSession, source: str, records: DataFrame, paths: LayerPaths, rules: OrderRules = DEFAULT_RULES
) -> list[tuple]:
    """Run the gated steps and return one log row per step (see ``RUN_LOG_SCHEMA``).

    A failed check ends the run but not the caller: its step is logged as
    failed with the check, and the steps after it as skipped.
    """
    rows = []
    steps = gated_steps(spark, records, paths, rules)
    failure = None
    for position, step in enumerate(GATED_STEPS, 1):
        entry = (source, position, step)
        if failure is not None:
            rows.append((*entry, "skipped", *[None] * 6))
            continue
        try:
            done = next(steps)
            rows.append((*entry, "done", done.row_count, done.column_count, done.rows_dropped, None, None, None))
        except QualityCheckError as error:
            failure = error
            log.error("%s run stopped: %s", source, error)
            rows.append((*entry, "failed", None, None, None, error.check_name, error.column_name, error.observed))
    return rows


def combined_run(
    spark: SparkSession, csv_orders: DataFrame, records: DataFrame, paths: LayerPaths, rules: OrderRules = DEFAULT_RULES
) -> DataFrame:
    """One Bronze, Silver and Gold from CSV drops and the database extract; returns Gold with ``csv_order_count``.

    Silver keeps one row per order across both sources; an extracted row
    beats a CSV row, which has no time of ingestion.  Rows with a negative
    net revenue go to the quarantine with the name of the check they break.
    The others must pass the whole suite and hold a completed order before
    Silver and Gold are replaced.
    """
    csv_rows = csv_orders.withColumn("from_csv", F.lit(True))
    bronze = records.withColumn("from_csv", F.lit(False)).unionByName(csv_rows, allowMissingColumns=True)
    ingest_records(bronze, paths.bronze)
    suite = preset.silver_full_rules(rules)
    broken = broken_check([rule for rule in suite if rule.check_name == "non_negative"])
    staged = f"{run_folder(spark, 'combined-silver')}/silver"
    write_layer(preset.silver_orders(read_layer(spark, paths.bronze), rules).withColumn("failed_check", broken), staged)
    checked = read_layer(spark, staged)
    quarantined = write_layer(checked.where(F.col("failed_check").isNotNull()), paths.quarantine)
    log.info("quarantine: %d rows written to %s", quarantined, paths.quarantine)
    silver = checked.where(F.col("failed_check").isNull()).drop("failed_check")
    run_gate(silver, suite, "silver")
    run_gate(silver, [preset.completed_guard_rule(rules)], "gold")
    silver_layer(spark, paths.silver, rules).replace(silver)
    publish(spark, paths.silver, paths.gold, rules)
    keys = ("country", "product", "category")
    from_csv = preset.completed_orders(read_silver(spark, paths.silver, rules), rules).where("from_csv")
    counts = from_csv.groupBy(*[F.col(k).alias(f"csv_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("csv_orders"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"csv_{k}")) for k in keys])
    gold = read_gold_exact(spark, paths.gold).join(counts, same, "left")
    return gold.select(*GOLD_SCHEMA.fieldNames(), F.coalesce("csv_orders", F.lit(0)).alias("csv_order_count"))


def staged_run(spark: SparkSession, source: str, paths: LayerPaths, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Ingest, refine, check stored Silver, publish: four jobs through
    stored layers.  Silver is written before its checks, so a failure
    leaves it in place with its bad rows and skips publishing."""
    ingest_csv(spark, source, paths.bronze)
    refine(spark, paths.bronze, paths.silver, rules)
    check_stored_silver(spark, paths.silver, rules)
    publish(spark, paths.silver, paths.gold, rules)
    return read_gold_exact(spark, paths.gold)


def ingest_drops(records: DataFrame, bronze: str, batch: str = "batch_date") -> int:
    """Append drops to a Bronze layer partitioned by drop day.

    Only the days present in ``records`` are replaced (dynamic overwrite),
    so re-ingesting a day replaces that day and leaves the others alone."""
    n = write_partitions(records, bronze, [batch])
    log.info("bronze: %d rows ingested into the day folders of %s", n, bronze)
    return n
