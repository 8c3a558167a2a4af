"""Confidence intervals of model metrics, by the bootstrap.

Accuracy and F1 depend on nothing but how often each pair of label and prediction occurs. So a run's rows
are first counted by pair, at most one row per cell of its confusion matrix. Drawing N of the N rows with
replacement then means drawing those counts from a multinomial distribution, which costs the same for ten
rows as for ten billion.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 4000  # the percentiles then lie within about 2 % of the interval's width
COVERAGE = 0.95


def sample_metrics(labels: np.ndarray, predictions: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and support-weighted F1 of many samples of one run.

    ``counts`` has a row per sample and a column per pair of ``labels`` and ``predictions``. A class that a
    sample lacks has no weight in it.
    """
    total = counts.sum(axis=1)
    right = counts[:, labels == predictions].sum(axis=1)
    weighted = np.zeros(len(counts))
    for label in np.unique(labels):
        actual = counts[:, labels == label].sum(axis=1)
        predicted = counts[:, predictions == label].sum(axis=1)
        hits = counts[:, (labels == label) & (predictions == label)].sum(axis=1)
        weighted += actual * (2 * hits / np.maximum(actual + predicted, 1))
    return right / total, np.clip(weighted / total, 0.0, 1.0)


def metric_intervals(
    pred: DataFrame, group: str = "run_id", seed: int = 42, samples: int = SAMPLES, coverage: float = COVERAGE
) -> DataFrame:
    """Accuracy and F1 of every group of scored rows, each with a confidence interval.

    Two rows per group: ``metric`` ('accuracy' or 'f1_score'), ``rows``, ``value``, ``low`` and ``high``. Repeated
    rows count each time, and rows without a label or prediction are left out. The same seed gives the
    same intervals, however the rows are partitioned.
    """
    tails = [50 * (1 - coverage), 50 * (1 + coverage)]

    def resample(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label", "prediction"])
        found = cells["n"].to_numpy(np.int64)
        total = int(found.sum())
        own = np.random.default_rng([seed, zlib.crc32(str(cells[group].iloc[0]).encode())])
        drawn = np.vstack([found, own.multinomial(total, found / total, size=samples)])
        values = sample_metrics(cells["label"].to_numpy(), cells["prediction"].to_numpy(), drawn)
        rows = [
            (cells[group].iloc[0], name, total, v[0], *np.percentile(v[1:], tails))
            for name, v in zip(("accuracy", "f1_score"), values)
        ]
        return pd.DataFrame(rows, columns=[group, "metric", "rows", "value", "low", "high"])

    pairs = pred.dropna(subset=["label", "prediction"]).groupBy(group, "label", "prediction").agg(F.count("*").alias("n"))
    kind = pred.schema[group].dataType.simpleString()
    schema = f"`{group}` {kind}, metric string, rows bigint, value double, low double, high double"
    return pairs.groupBy(group).applyInPandas(resample, schema)
