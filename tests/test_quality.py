"""Each quality check, passing and failing, and the one-pass report."""

import pytest

from strata.operators.quality import (
    QualityCheckError,
    Rule,
    enforce,
    offending_values,
    quality_report,
    rule_table_quality,
    run_gate,
    with_first_failure,
)


def _observed(spark, rows, schema, rule):
    df = spark.createDataFrame(rows, schema)
    r = quality_report(df, [rule]).first()
    return r.observed, r.passed


def test_min_rows_boundary(spark):
    rule = Rule(1, "min_rows", threshold=100)
    assert _observed(spark, [(i,) for i in range(99)], "x int", rule) == (99, False)
    assert _observed(spark, [(i,) for i in range(100)], "x int", rule) == (100, True)


def test_not_null_counts_only_nulls(spark):
    assert _observed(spark, [("a",), ("",), (None,)], "s string", Rule(1, "not_null", "s")) == (1, False)
    assert _observed(spark, [(float("nan"),), (1.0,)], "d double", Rule(1, "not_null", "d")) == (0, True)


def test_unique_key_counts_null_as_one_value(spark):
    assert _observed(spark, [(1,), (1,), (None,), (None,)], "k int", Rule(1, "unique_key", "k")) == (2, False)
    assert _observed(spark, [(1,), (None,)], "k int", Rule(1, "unique_key", "k")) == (0, True)


def test_accepted_values_ignores_null(spark):
    rule = Rule(1, "accepted_values", "s", accepted_values=("A",))
    rows = [("A",), ("b",), ("b",), (None,)]
    assert _observed(spark, rows, "s string", rule) == (2, False)
    offenders = offending_values(spark.createDataFrame(rows, "s string"), "s", ["A"]).collect()
    assert [(r.s, r.row_count) for r in offenders] == [("b", 2)]


def test_non_negative_lets_zero_null_nan_pass(spark):
    rows = [(0.0,), (None,), (float("nan"),), (-0.01,)]
    assert _observed(spark, rows, "v double", Rule(1, "non_negative", "v")) == (1, False)


def test_any_match(spark):
    rule = Rule(1, "any_match", "s", accepted_values=("COMPLETED",))
    assert _observed(spark, [("PENDING",)], "s string", rule) == (0, False)
    assert _observed(spark, [("COMPLETED",)], "s string", rule) == (1, True)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int, s string, v double")
    rules = [
        Rule(1, "min_rows", threshold=1),
        Rule(2, "not_null", "k"),
        Rule(3, "unique_key", "k"),
        Rule(4, "accepted_values", "s", accepted_values=("A",)),
        Rule(5, "non_negative", "v"),
        Rule(6, "any_match", "s", accepted_values=("A",)),
    ]
    got = {r.position: r.passed for r in quality_report(df, rules).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: True, 6: False}


def test_broken_rule_fails_closed(spark):
    df = spark.createDataFrame([(1, "-1")], "k int, text string")
    rules = [Rule(1, "not_null", None), Rule(2, "accepted_values", "k"),
             Rule(3, "not_null", "missing_column"), Rule(4, "non_negative", "text")]
    rows = quality_report(df, rules).collect()
    assert all(r.observed is None and r.passed is False for r in rows)


def test_gate_raises_at_lowest_failing_position(spark):
    df = spark.createDataFrame([(1, -1.0), (1, 2.0)], "k int, v double")
    rules = [Rule(1, "min_rows", threshold=1), Rule(3, "non_negative", "v"), Rule(2, "unique_key", "k")]
    with pytest.raises(QualityCheckError) as err:
        run_gate(df, rules, "silver")
    assert err.value.check_name == "unique_key" and err.value.observed == 1 and err.value.layer == "silver"
    assert "silver" in str(err.value) and "'k'" in str(err.value)


def plan_text(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_report_scans_input_once(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    spark.createDataFrame([(i % 3, float(i)) for i in range(50)], "k int, v double").write.parquet(path)
    df = spark.read.parquet(path)
    rules = [Rule(1, "min_rows", threshold=10), Rule(2, "unique_key", "k"), Rule(3, "non_negative", "v"),
             Rule(4, "not_null", "v")]
    report = quality_report(df, rules)
    assert plan_text(report).count("FileScan parquet") == 1
    assert len(report.collect()) == 4


def test_first_failure_per_rule_set(spark):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    rules = [Rule(1, "min_rows", threshold=5, rule_set="a", rule_id=1), Rule(2, "unique_key", "k", rule_set="a", rule_id=2),
             Rule(1, "not_null", "k", rule_set="b", rule_id=3), Rule(2, "unique_key", "k", rule_set="b", rule_id=4)]
    got = {r.rule_id: r.first_failure for r in with_first_failure(quality_report(df, rules)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}
    assert enforce([], "x") is None


def test_rule_table_of_any_length_is_reported_whole(spark):
    rules = spark.range(12_000).selectExpr(
        "id AS rule_id",
        "'big' AS rule_set",
        "CAST(id AS INT) AS position",
        "'min_rows' AS check_name",
        "CAST(NULL AS STRING) AS column_name",
        "id AS threshold",
        "CAST(NULL AS ARRAY<STRING>) AS accepted_values",
    )
    report = rule_table_quality(spark.range(100), rules)
    assert report.count() == 12_000
    assert report.where("passed").count() == 101


def test_failed_accepted_values_check_names_the_values(spark):
    df = spark.createDataFrame([("A",), ("lost",), ("lost",), ("gone",), (None,)], "status string")
    with pytest.raises(QualityCheckError, match="lost.*gone") as err:
        run_gate(df, [Rule(1, "accepted_values", "status", accepted_values=("A",))], "silver")
    assert err.value.values == ["lost", "gone"] and err.value.observed == 3


def test_null_in_a_list_of_accepted_values_is_ignored(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "s string")
    rules = [Rule(1, "accepted_values", "s", accepted_values=("A", None)), Rule(2, "any_match", "s", accepted_values=(None,))]
    assert [r.observed for r in quality_report(df, rules).collect()] == [1, 0]


def test_first_of_two_failures_at_one_position_has_the_lower_id(spark):
    df = spark.createDataFrame([(None,)], "k int")
    rules = [Rule(1, "not_null", "k", rule_set="a", rule_id=i) for i in (7, 3, 5)]
    assert [r.rule_id for r in with_first_failure(quality_report(df, rules)).where("first_failure").collect()] == [3]


def test_an_empty_rule_table_gives_an_empty_report(spark):
    schema = "rule_id long, rule_set string, position int, check_name string, column_name string, threshold long, accepted_values array<string>"
    assert rule_table_quality(spark.range(3), spark.createDataFrame([], schema)).count() == 0


def test_every_unexpected_value_is_named(spark):
    df = spark.range(30).selectExpr("concat('v', id) AS s")
    with pytest.raises(QualityCheckError) as err:
        run_gate(df, [Rule(1, "accepted_values", "s", accepted_values=("v0",))], "silver")
    assert sorted(err.value.values) == sorted(f"v{i}" for i in range(1, 30))
