"""Choose among the classifiers by cross-validation, leaving the test rows for one last measurement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators import evaluation as ev
from reviewlake.operators.training import MODEL_SPECS, ModelSpec, arrange_for_fits, fit, score
from reviewlake.operators.training_rows import SPLIT_SEED, train_test_split
from reviewlake.schema import CLASS_COUNT, FEATURES
from reviewlake.session import store

FOLDS = 3

_SCHEMA = (
    "model_name string, spec_order int, fold int, fit_rows bigint, validation_rows bigint, "
    "accuracy double, f1_score double, is_best boolean, test_f1 double"
)


def fold_of(key: str = "review_id", folds: int = FOLDS, seed: int = SPLIT_SEED) -> Column:
    """A fold from the same hash that splits train from test; rows with one key share a fold."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")


def _metrics(scored: DataFrame) -> dict:
    rows = ev.classification_metrics(store(scored, "validation-scores"), "run").collect()  # one row per fit
    return {row["run"]: row for row in rows}


def cross_validate(
    rows: DataFrame, folds: int = FOLDS, specs: list[ModelSpec] | None = None, parallel: int = 5
) -> DataFrame:
    """Fit every spec once per fold and mark the one with the highest mean F1; ties go to the lower order.

    ``rows`` are training rows with ``review_id``, ``label`` and the five features. Each fit uses the
    training rows outside a fold and is scored on those inside. Only the chosen spec is then fitted on the
    whole training side and scored on the test side, so test rows play no part in the choice. Raises ``ValueError`` when the rows
    that a spec would be fitted on lack a class.

    One row per spec and fold: ``model_name``, ``spec_order``, ``fold``, ``fit_rows``,
    ``validation_rows``, ``accuracy``, ``f1_score``, ``is_best`` and ``test_f1`` (of the chosen spec).
    """
    specs = specs or MODEL_SPECS
    split = train_test_split(rows).withColumn("fold", fold_of(folds=folds))
    stored = store(arrange_for_fits(split.select("label", *FEATURES, "split", "fold")), "folds")
    train, test = stored.where("split = 'train'"), stored.where("split = 'test'")
    sizes = {(r["fold"], int(r["label"])): r["count"] for r in train.groupBy("fold", "label").count().collect()}
    for fold in range(folds):
        present = {label for own, label in sizes if own != fold}
        if missing := sorted(set(range(CLASS_COUNT)) - present):
            raise ValueError(f"No training rows outside fold {fold} with rating {[c + 1 for c in missing]}.")

    def validate(task: tuple[int, int]) -> DataFrame:
        run, fold = task
        model = fit(specs[run // folds], train.where(F.col("fold") != fold))
        return score(model, train.where(F.col("fold") == fold)).select(F.lit(run).alias("run"), "label", "prediction")

    tasks = [(place * folds + fold, fold) for place in range(len(specs)) for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        found = _metrics(reduce(DataFrame.union, pool.map(validate, tasks)))

    def mean_f1(place: int) -> float:
        scores = [found[run]["f1_score"] for run in range(place * folds, (place + 1) * folds) if run in found]
        return fmean(scores) if scores else -1.0

    best = max(range(len(specs)), key=lambda place: (mean_f1(place), -specs[place].order))
    last = score(fit(specs[best], train), test).select(F.lit(0).alias("run"), "label", "prediction")
    test_f1 = _metrics(last).get(0)
    total = sum(sizes.values())
    result = []
    for run, fold in tasks:
        spec, own = specs[run // folds], sum(n for (f, _), n in sizes.items() if f == fold)
        scores = (found[run]["accuracy"], found[run]["f1_score"]) if run in found else (None, None)
        chosen = run // folds == best
        result.append((spec.name, spec.order, fold, total - own, own, *scores, chosen, test_f1["f1_score"] if chosen and test_f1 else None))
    return rows.sparkSession.createDataFrame(result, _SCHEMA)
