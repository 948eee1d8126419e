"""The command line runs the staged jobs and reports a failed check by exit status."""

from strata.cli import run
from strata.plans import jobs
from tests.test_layers_and_runs import _records


def test_cli_jobs(spark, tmp_folder):
    src = f"{tmp_folder}/records"
    _records(spark).write.parquet(src)
    root = f"{tmp_folder}/layers"
    assert run(["ingest-records", "--root", root, "--source", src], spark) == 0
    assert run(["refine", "--root", root], spark) == 0
    assert run(["check", "--root", root], spark) == 2  # 16 rows are below the 100-row minimum
    assert run(["publish", "--root", root], spark) == 0
    assert jobs.read_gold(spark, f"{root}/gold").count() == 4


def test_cli_backfill_equals_full_gold(spark, tmp_folder):
    from strata.plans import orders as preset
    from tests.test_incremental import _history, _rows

    records = _history(spark)
    src = f"{tmp_folder}/records"
    records.write.parquet(src)
    root = f"{tmp_folder}/layers"
    assert run(["backfill", "--root", root, "--source", src, "--step", "day"], spark) == 0
    want = _rows(preset.gold_summary(preset.silver_orders(records)))
    assert _rows(jobs.read_gold_exact(spark, f"{root}/gold")) == want
