"""Physical plans keep the properties that matter on large inputs."""

import re

from reviewlake.plans import evaluation, features, silver_reports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet", plan))


def test_missing_values_scans_once(spark):
    assert _scans(_plan(silver_reports.missing_values(spark, data_dir("sf0.01")))) == 1


def test_scans_read_only_needed_columns(spark):
    plan = _plan(silver_reports.rating_distribution(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<star_rating:int>" in plan
    plan = _plan(silver_reports.summary(spark, data_dir("sf0.01")))
    assert "review_body" not in plan


def test_long_review_flag_uses_a_scalar_subquery(spark):
    df = features.long_review_flag(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan
    physical = _plan(df)
    assert "CartesianProduct" not in physical and "NestedLoopJoin" not in physical


def test_top_k_does_not_sort_everything(spark):
    plan = _plan(silver_reports.top_products(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_confusion_matrix_needs_no_join(spark):
    plan = _plan(evaluation.confusion_matrix(spark, data_dir("sf0.01")))
    assert "Join" not in plan
