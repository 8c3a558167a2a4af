"""Hard negatives against a search through all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import hard_negatives as mining
from reviewlake.llm.tables import Workspace

SCHEMA = "id long, v array<float>, label string, score double, block int"


def all_pairs(rows):
    """Every anchor's result by sorting all rows."""
    usable = [
        (i, key, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label)
        for i, (key, v, label, *_) in enumerate(rows)
        if None not in (key, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, key, q, label in usable:
        if key % 10:
            continue
        scored = sorted((-int(q @ v), k, j, lab) for j, k, v, lab in usable if j != i)
        for p, positive, *_ in [s for s in scored if s[3] == label][:5]:
            fits = [s for s in scored if s[3] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(key, positive, rank, s[1], -p, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(found)


def mine(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return mining.hard_negatives(Workspace(spark, "test"), df, "id", "v", "label", F.col("id") % 10 == 0)


@pytest.fixture()
def rows():
    """Clustered vectors with ties, exact copies, nulls and broken components."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 20))
    made = [(i, (centres[i % 3] + rng.normal(size=20) / 2).round(1).tolist(), "abc"[i % 3] if i % 7 else "b", 0.0, i) for i in range(300)]
    copies = [(i, made[5][1], "a" if i % 2 else "c", None, None) for i in range(300, 360)]
    broken = [(400, None, "a"), (410, made[0][1], None), (None, made[0][1], "a"), (420, [None] * 20, "a"), (430, [math.nan] * 20, "b"), (440, [math.inf] * 20, "b")]
    return made + copies + [(*row, 1.0, 1) for row in broken]


def test_equals_a_search_through_all_pairs(spark, rows, monkeypatch):
    expected = all_pairs(rows)
    assert len(expected) > 500
    assert sorted(map(tuple, mine(spark, rows).collect())) == expected
    monkeypatch.setattr(mining, "_BLOCK_ROWS", 70)
    monkeypatch.setattr(mining, "_ANCHOR_ROWS", 9)
    assert sorted(map(tuple, mine(spark, rows).collect())) == expected


def test_few_rows_and_none(spark):
    assert mine(spark, []).count() == 0
    assert mine(spark, [(10, [1.0, 0.0], "a", 0.0, 0)]).count() == 0
    rows = [(10, [1.0, 0.0], "a", 0.0, 0), (11, [1.0, 0.0], "a", 0.0, 0), (12, [0.5, 3.0], "b", 0.0, 0), (13, [-1.0, 0.0], "b", 0.0, 0)]
    assert list(map(tuple, mine(spark, rows).collect())) == [(10, 11, 1, 12, 65536, 32768)]
    twice = rows + rows[:1]  # a row with the anchor's key is a row of its own
    assert sorted(map(tuple, mine(spark, twice).collect())) == all_pairs(twice)
    with pytest.raises(ValueError, match="same length"):
        mine(spark, [*rows, (14, [1.0], "b", 0.0, 0)])
    with pytest.raises(ValueError, match="moderate"):
        mine(spark, [*rows, (14, [1e12, 0.0], "b", 0.0, 0)])
