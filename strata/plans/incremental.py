"""Incremental maintenance: merge daily drops into Silver, update Gold by deltas.

Silver is a :class:`~strata.sources.keyed.KeyedLayer` on ``order_id``.
Merging a drop cleans it with the Silver rules and appends its best row per
order; a stored row is replaced when the new one wins the survivor ordering
(later ``ingested_at``, ties by the other columns).  The merge is idempotent
and order-independent, so the merged Silver equals a full rebuild whatever
the grouping of drops, replays or restarts.

Gold is stored with additive totals.  A drop changes Gold by the totals
of its orders' new rows minus those of their old rows; only the groups
and country folders that delta touches are rewritten, and a group whose
count drops to zero disappears.  A step writes as much as its drop and the
touched countries hold; to find the old rows of its orders it scans Silver
between their lowest and highest id.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.changes import change_ordering
from strata.operators.pricing import money_as_double
from strata.operators.summary import SUMMARY_KEYS, TOTAL_COLUMNS, revenue_totals
from strata.plans import jobs
from strata.plans import orders as preset
from strata.plans.jobs import silver_layer
from strata.plans.orders import DEFAULT_RULES, OrderRules
from strata.sources.keyed import KeyedLayer, Marker
from strata.sources.layers import (
    path_exists,
    read_layer,
    write_layer,
    write_layer_observing,
    write_partitions,
)

log = logging.getLogger(__name__)


def change_layer(spark: SparkSession, path: str) -> KeyedLayer:
    """State of a change feed: the latest event of every order."""
    return KeyedLayer(spark, path, "order_id", lambda _: change_ordering())


def _folder_key(c):
    # '' and NULL share one partition folder
    return F.nullif(c, F.lit(""))


def gold_delta(before: DataFrame | None, after: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Change of Gold totals when ``before`` rows are replaced by ``after`` rows; unchanged groups are left out."""
    plus = revenue_totals(preset.completed_orders(after, rules))
    if before is None:
        return plus
    minus = revenue_totals(preset.completed_orders(before, rules)).select(
        *SUMMARY_KEYS, *[(-F.col(c)).alias(c) for c in TOTAL_COLUMNS]
    )
    delta = plus.unionByName(minus).groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])
    return delta.where(" OR ".join(f"{c} <> 0" for c in TOTAL_COLUMNS))


def priced_drop(drop: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """A drop's raw records as Silver rows, not yet one per order: the merge sees to that."""
    return money_as_double(preset.price_orders(preset.filter_orders(drop, rules), rules))


def merge_drop(drop: DataFrame, silver: KeyedLayer, rules: OrderRules = DEFAULT_RULES) -> None:
    """Merge raw records of one or more drops into Silver."""
    silver.merge(priced_drop(drop, rules))


def prepare_gold_delta(
    spark: SparkSession, gold: str, delta: DataFrame, work: str, rules: OrderRules = DEFAULT_RULES
) -> dict | None:
    """Stage the new Gold totals of the country folders ``delta`` touches.

    Returns what :func:`commit_gold` needs (all paths and plain values, so it
    can be recorded), or None when the delta touches nothing."""
    stage = f"{work.rstrip('/')}/gold-{uuid.uuid4().hex[:12]}"
    # Touched folders are gathered while the delta is written; they are
    # bounded by the number of countries.
    seen = write_layer_observing(delta, f"{stage}/delta", *_folder_metrics())
    folders = _folder_list(seen)
    if not folders:
        return None
    delta = read_layer(spark, f"{stage}/delta")
    named = [f for f in folders if f is not None]
    in_touched = F.col("__folder").isin(named) if named else F.lit(False)
    if None in folders:
        in_touched = in_touched | F.col("__folder").isNull()
    combined = delta
    if path_exists(spark, gold):
        old = jobs.read_gold_totals(spark, gold).where(in_touched).drop("__folder")
        combined = old.unionByName(delta)
    totals = combined.groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])
    kept = write_layer_observing(totals.where(F.col("order_count") > 0), f"{stage}/totals", *_folder_metrics())
    present = set(_folder_list(kept))
    return {"totals": f"{stage}/totals", "vanished": [f for f in folders if f not in present],
            "names": f"{stage}/names"}


def _folder_metrics():
    key = _folder_key(F.col("country"))
    return (F.collect_set(key).alias("folders"), F.max(F.when(key.isNull(), 1).otherwise(0)).alias("null_folder"))


def _folder_list(metrics: dict) -> list:
    folders = list(metrics.get("folders") or [])
    if metrics.get("null_folder"):
        folders.append(None)
    return folders


def commit_gold(spark: SparkSession, gold: str, prepared: dict | None) -> None:
    """Replace the touched Gold folders with staged totals (idempotent)."""
    if not prepared:
        return
    write_partitions(jobs.gold_files(read_layer(spark, prepared["totals"])), gold, ["country"])
    if prepared["vanished"]:
        _empty_partitions(spark, gold, prepared["vanished"], prepared["names"])


def _empty_partitions(spark: SparkSession, gold: str, values: Iterable, scratch: str) -> None:
    """Replace the Gold folders of ``values`` by empty ones (Spark overwrite).

    The folder names are the ones Spark itself gives those values, learned
    by writing them once to ``scratch``, a folder this run owns."""
    names = spark.createDataFrame([(v, 1) for v in values], "country string, marker int")
    names.write.mode("overwrite").partitionBy("country").parquet(scratch)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(scratch)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [st.getPath().getName() for st in fs.listStatus(fs_path) if st.getPath().getName().startswith("country=")]
    body = [f for f in jobs.GOLD_TOTALS_SCHEMA.fields if f.name != "country"]
    empty = spark.createDataFrame([], T.StructType(body))
    for folder in folders:
        empty.write.mode("overwrite").parquet(f"{gold.rstrip('/')}/{folder}")


def publish_full(spark: SparkSession, silver: DataFrame, gold: str, rules: OrderRules = DEFAULT_RULES) -> int:
    """Write Gold whole from a Silver DataFrame."""
    totals = revenue_totals(preset.completed_orders(silver, rules))
    return write_layer(jobs.gold_files(totals), gold, ["country"])


def _step_marker(spark: SparkSession, silver: KeyedLayer) -> Marker:
    return Marker(spark, f"{silver.path}_step")


def finish_step(spark: SparkSession, silver: KeyedLayer, gold: str) -> None:
    """Take a recorded step into Silver and Gold, also one that a stop interrupted."""
    marker = _step_marker(spark, silver)
    text = marker.read()
    if text:
        step = json.loads(text)
        silver.commit(step["silver"])
        commit_gold(spark, gold, step["gold"])
        marker.write("")


def prepare_step(
    spark: SparkSession, drop: DataFrame, silver: KeyedLayer, gold: str, work: str, rules: OrderRules = DEFAULT_RULES
) -> None:
    """Stage a drop's Silver rows and the Gold totals they change, and record both in the step marker."""
    part = silver.stage(priced_drop(drop, rules))
    new = read_layer(spark, part["folder"])
    before, after = silver.read(new.select(silver.key)), new
    if before is not None:
        # The old rows are used twice; written down, the history is searched once.
        old = f"{work.rstrip('/')}/before-{uuid.uuid4().hex[:12]}"
        write_layer(before, old)
        before = read_layer(spark, old)
        after = silver.best(before.unionByName(new, allowMissingColumns=True))
    gold_step = prepare_gold_delta(spark, gold, gold_delta(before, after, rules), work, rules)
    _step_marker(spark, silver).write(json.dumps({"silver": part, "gold": gold_step}))


def merge_and_refresh(
    spark: SparkSession, drop: DataFrame, silver: KeyedLayer, gold: str, work: str, rules: OrderRules = DEFAULT_RULES
) -> None:
    """One incremental step: merge a drop into Silver and update Gold by its delta.

    Both layers' new contents are staged and recorded before either layer
    changes.  Taking them in is idempotent, so a step stopped at any point
    is completed when the next step starts, and Gold never misses a delta
    that Silver already absorbed."""
    finish_step(spark, silver, gold)
    prepare_step(spark, drop, silver, gold, work, rules)
    finish_step(spark, silver, gold)
    silver.compact_if_due()


def drop_groups(records: DataFrame, batch: str = "batch_date", step: str = "month") -> list:
    """The drop days grouped into steps (``day``, ``month``, ``quarter`` or ``year``), ascending.

    Only the distinct days are read to the driver (one per day of history)."""
    days = sorted(r[0] for r in records.select(batch).distinct().collect())
    if step == "day":
        return [[d] for d in days]
    groups: dict = {}
    for d in days:
        part = {"month": d.month, "quarter": (d.month - 1) // 3, "year": 0}[step]
        groups.setdefault((d.year, part), []).append(d)
    return [groups[k] for k in sorted(groups)]


def read_progress(spark: SparkSession, path: str):
    """The last finished drop day recorded at ``path``, or None."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    rows = spark.read.parquet(path).collect()
    return rows[0]["last_finished"] if rows else None


def write_progress(spark: SparkSession, path: str, day) -> None:
    spark.createDataFrame([(day,)], "last_finished date").write.mode("overwrite").parquet(path)


def backfill(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    rules: OrderRules = DEFAULT_RULES,
    step: str = "quarter",
    stop_after: int | None = None,
) -> str:
    """Replay the history drop by drop into Silver and Gold under ``root``.

    After each step the last finished day is recorded; a restart resumes
    with the first unfinished day (a step cut short by a stop is simply
    merged again, which changes nothing it already did).  ``stop_after``
    ends the run after that many steps.  Returns the Gold path."""
    silver = silver_layer(spark, f"{root}/silver", rules)
    gold = f"{root}/gold"
    progress = f"{root}/progress"
    done = read_progress(spark, progress)
    steps = 0
    for group in drop_groups(records, step=step):
        if done is not None and group[-1] <= done:
            continue
        drop = records.where(F.col("batch_date").isin(group))
        merge_and_refresh(spark, drop, silver, gold, f"{root}/work", rules)
        write_progress(spark, progress, group[-1])
        steps += 1
        if stop_after is not None and steps >= stop_after:
            break
    return gold
