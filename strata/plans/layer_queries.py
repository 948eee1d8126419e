"""Queries that run the layer jobs in a fresh run folder and read the result.

Each run gets its own folder under the session's shared checkpoint folder
(see :mod:`strata.workspace`), so runs never see each other's layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.changes import current_state, versions
from strata.plans import incremental, jobs, marts, restatements
from strata.plans import orders as preset
from strata.plans.orders import RAW_ORDER_SCHEMA
from strata.sources import csv_files
from strata.sources.layers import read_layer, write_layer
from strata.sources.tables import read_table
from strata.workspace import run_folder



def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_records")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_csv_lines")


def land_csv_drops(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Rebuild the delivered CSV files from their line captures; returns the folder."""
    landing = f"{folder}/landing"
    csv_files.land_line_files(_lines(spark, tables_dir), landing)
    return landing


def records_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw records as Bronze and read them back."""
    paths = jobs.LayerPaths.under(run_folder(spark, "records-to-bronze"))
    jobs.ingest_records(_records(spark, tables_dir), paths.bronze)
    return read_layer(spark, paths.bronze)


def _silver_from_records(spark: SparkSession, tables_dir: str, name: str) -> jobs.LayerPaths:
    paths = jobs.LayerPaths.under(run_folder(spark, name))
    jobs.ingest_records(_records(spark, tables_dir), paths.bronze)
    jobs.refine(spark, paths.bronze, paths.silver)
    return paths


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine stored Bronze into Silver and read Silver back."""
    paths = _silver_from_records(spark, tables_dir, "bronze-to-silver")
    return jobs.read_silver(spark, paths.silver)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish stored Silver as partitioned Gold; returns the published groups
    with their exact countries (country '' and NULL stay apart)."""
    paths = _silver_from_records(spark, tables_dir, "silver-to-gold")
    jobs.publish(spark, paths.silver, paths.gold)
    return jobs.read_gold_exact(spark, paths.gold)


def _published(spark: SparkSession, tables_dir: str, name: str) -> jobs.LayerPaths:
    paths = _silver_from_records(spark, tables_dir, name)
    jobs.publish(spark, paths.silver, paths.gold)
    return paths


def gold_layer_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole Gold layer read back with its declared schema and order."""
    return jobs.read_gold(spark, _published(spark, tables_dir, "gold-read").gold)


def gold_pruned_read(spark: SparkSession, tables_dir: str, country: str = "INDIA") -> DataFrame:
    """One country's Gold rows; only that country's folder is scanned."""
    gold = _published(spark, tables_dir, "gold-pruned").gold
    return jobs.read_gold(spark, gold).where(F.col("country") == F.lit(country))


def stored_silver_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced suite's report on stored Silver, one row per rule."""
    paths = _silver_from_records(spark, tables_dir, "stored-silver-checks")
    return preset.check_report(jobs.read_silver(spark, paths.silver), preset.silver_stored_rules())


def csv_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the CSV drop files with the declared schema; read Bronze back."""
    folder = run_folder(spark, "csv-to-bronze")
    landing = land_csv_drops(spark, tables_dir, folder)
    paths = jobs.LayerPaths.under(folder)
    jobs.ingest_csv(spark, landing, paths.bronze)
    return read_layer(spark, paths.bronze, RAW_ORDER_SCHEMA)


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the CSV drop files with header names and inferred types."""
    folder = run_folder(spark, "csv-inferred")
    return csv_files.read_csv_inferred(spark, land_csv_drops(spark, tables_dir, folder))


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that do not fit the declared schema, quarantined next to Bronze."""
    paths = jobs.LayerPaths.under(run_folder(spark, "csv-malformed"))
    tagged = csv_files.classify_lines(_lines(spark, tables_dir), RAW_ORDER_SCHEMA)
    write_layer(tagged.where(F.col("reason").isNotNull()), paths.quarantine)
    return spark.read.parquet(paths.quarantine)


def csv_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: header shape, line counts and malformed lines."""
    return csv_files.validate_files(_lines(spark, tables_dir), RAW_ORDER_SCHEMA)


def orders_gated_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The direct gated run over the CSV drops; returns Gold, or raises the failed check."""
    folder = run_folder(spark, "gated-run")
    landing = land_csv_drops(spark, tables_dir, folder)
    paths = jobs.LayerPaths.under(folder)
    return jobs.gated_run(spark, landing, paths)


def orders_staged_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged daily run over the CSV drops; returns Gold, or raises the failed check."""
    folder = run_folder(spark, "staged-run")
    landing = land_csv_drops(spark, tables_dir, folder)
    paths = jobs.LayerPaths.under(folder)
    return jobs.staged_run(spark, landing, paths)


def orders_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of the gated run over the CSV drops and over the database extract, step by step."""
    folder = run_folder(spark, "run-log")
    csv_orders = jobs.read_csv_orders(spark, land_csv_drops(spark, tables_dir, folder))
    rows = []
    for source, orders in (("csv", csv_orders), ("database", _records(spark, tables_dir))):
        rows += jobs.logged_run(spark, source, orders, jobs.LayerPaths.under(f"{folder}/{source}"))
    return spark.createDataFrame(rows, jobs.RUN_LOG_SCHEMA)


def combined_sources_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run over the CSV drops and the database extract; returns Gold with the orders known from CSV only."""
    folder = run_folder(spark, "combined-run")
    csv_orders = jobs.read_csv_orders(spark, land_csv_drops(spark, tables_dir, folder))
    return jobs.combined_run(spark, csv_orders, _records(spark, tables_dir), jobs.LayerPaths.under(folder))


def status_rule_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold if statuses were standardised before the allow-list is applied, beside live Gold."""
    return restatements.replay_status_rule(spark, _published(spark, tables_dir, "status-rule"))


def conformed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold in which spellings that differ only in case or white space form one group."""
    paths = _published(spark, tables_dir, "conformed-gold")
    return marts.conform_gold(jobs.read_gold_totals(spark, paths.gold).drop("__folder"), f"{paths.gold}_conformed")


def warehouse_load(spark: SparkSession, tables_dir: str, first_load_until: str = "2024-01-01") -> DataFrame:
    """Load Silver into a star schema twice, first as it was on an earlier day; returns facts and members."""
    records = _records(spark, tables_dir)
    root = f"{run_folder(spark, 'warehouse')}/star"
    for delivered in (records.where(F.col("batch_date") < F.lit(first_load_until).cast("date")), records):
        marts.load_warehouse(preset.silver_orders(delivered), root)
    return marts.read_warehouse(spark, root).select(
        "order_id", "customer_id", "order_date", "status", "product_key", "product", "category", "country_key",
        "country", "quantity", "total_revenue", "discount", "net_revenue",
    )


def _history_steps(records: DataFrame) -> list:
    return incremental.drop_groups(records, step="quarter")


def silver_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the drops into stored Silver one step at a time, in ascending
    drop order, then merge the last step again (a replay changes nothing).
    Returns the final Silver."""
    records = _records(spark, tables_dir)
    root = run_folder(spark, "silver-merge")
    silver = incremental.silver_layer(spark, f"{root}/silver")
    groups = _history_steps(records)
    for group in groups + groups[-1:]:
        incremental.merge_drop(records.where(F.col("batch_date").isin(group)), silver)
    return silver.read()


def gold_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver and Gold from every drop before the last drop day, then
    merge the last day and rewrite only the Gold groups and folders it touches."""
    records = _records(spark, tables_dir)
    root = run_folder(spark, "gold-refresh")
    last = records.agg(F.max("batch_date")).first()[0]
    silver = incremental.silver_layer(spark, f"{root}/silver")
    gold = f"{root}/gold"
    incremental.merge_drop(records.where(F.col("batch_date") < F.lit(last)), silver)
    incremental.publish_full(spark, silver.read(), gold)
    incremental.merge_and_refresh(
        spark, records.where(F.col("batch_date") == F.lit(last)), silver, gold, f"{root}/work"
    )
    return jobs.read_gold_exact(spark, gold)


def historical_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole history a calendar year of drops at a time into
    Silver and Gold, stopping once part-way and resuming from the recorded
    progress."""
    records = _records(spark, tables_dir)
    root = run_folder(spark, "backfill")
    steps = len(incremental.drop_groups(records, step="year"))
    incremental.backfill(spark, records, root, step="year", stop_after=max(1, steps // 2))
    gold = incremental.backfill(spark, records, root, step="year")
    return jobs.read_gold_exact(spark, gold)


CHANGE_COLUMNS = (
    "order_id", "customer_id", "product", "category", "quantity", "unit_price",
    "order_date", "country", "status", "change_id", "changed_at",
)


def apply_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order from the change feed, kept as a state
    table of latest events merged by order_id."""
    changes = read_table(spark, tables_dir, "order_changes")
    root = run_folder(spark, "order-state")
    state = incremental.change_layer(spark, f"{root}/state")
    state.merge(changes)
    return current_state(state.read(), CHANGE_COLUMNS)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with its period of validity, stored as a table."""
    changes = read_table(spark, tables_dir, "order_changes")
    columns = ["change_id", *[c for c in preset.ORDER_COLUMNS if c != "order_id"]]
    path = f"{run_folder(spark, 'order-history')}/history"
    write_layer(versions(changes, columns), path)
    return read_layer(spark, path)


def gold_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the change feed's current order state (no guard)."""
    orders = apply_order_changes(spark, tables_dir)
    cleaned = preset.filter_orders(orders.drop("change_id", "changed_at"))
    return preset.gold_summary(preset.price_orders(cleaned))
