"""The whole chain in one run, from both review feeds to a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import training as tm
from reviewlake.operators import training_rows as tr
from reviewlake.plans.jobs import build_gold, write_eda_reports
from reviewlake.plans.streams import build_silver
from reviewlake.session import require_rows, scratch_path


def full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both feeds into silver, write the reports and gold, train on it, and store the best model.

    Every stage reads what the one before it stored below ``out_dir``: ``silver``, ``reports``, ``gold`` and
    ``training`` (see ``operators.training.train_and_select``). A classifier that can't be fitted is
    recorded as failed, and the others go on. Raises ``ValueError`` when silver or gold is empty.

    One row per stage with the number of rows, reports or fitted models it gave: ``silver``, ``reports``,
    ``gold``, ``train``, ``test`` and ``models``.
    """
    out_dir = out_dir or scratch_path(spark, "full-run")
    silver = require_rows(build_silver(spark, tables_dir, f"{out_dir}/silver"), "the silver table")
    reports = write_eda_reports(silver, f"{out_dir}/reports")
    gold = require_rows(build_gold(spark, f"{out_dir}/silver", f"{out_dir}/gold", keep=("review_id",)), "the gold table")
    outcome = tm.train_and_select(tr.training_rows(gold), f"{out_dir}/training", skip_failed=True)
    sides = outcome.results.select("train_rows", "test_rows").first()
    counts = {
        "silver": silver.count(),
        "reports": len(reports),
        "gold": gold.count(),
        "train": sides["train_rows"],
        "test": sides["test_rows"],
        "models": len(outcome.models),
    }
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
