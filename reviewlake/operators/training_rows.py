"""Training rows, feature vectors and the reproducible train/test split."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.schema import CLASS_COUNT, FEATURES

# Default seed of the hash split.
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def _present(df: DataFrame, c: str) -> Column:
    """Not NULL, and for floating-point columns not NaN either.

    Integer features cannot be NaN, and expressions that never give NULL fold to true, so the
    check costs nothing for them and needs none of their inputs.
    """
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def training_rows(gold: DataFrame, validate: bool = True) -> DataFrame:
    """Gold rows with a rating and all five features present, plus ``label = star_rating - 1``.

    Rows with a NULL or NaN rating or feature are dropped; repeated rows stay. With
    ``validate`` one aggregation checks the kept rows and raises ``ValueError`` when a rating
    lies outside 1-5, when a class has no row, or when no row is left.
    """
    kept = gold
    for c in ["star_rating"] + FEATURES:
        kept = kept.where(_present(gold, c))
    passthrough = [c for c in gold.columns if c not in ["star_rating"] + FEATURES]
    out = kept.select(
        *passthrough,
        (F.col("star_rating").cast("double") - F.lit(1.0)).alias("label"),
        "star_rating",
        *FEATURES,
    )
    if validate:
        check_classes(out)
    return out


def check_label_range(rows: DataFrame, label: str = "label") -> None:
    """Raise ``ValueError`` when any label is not a class 0-4 or when there are no rows."""
    r = F.col(label)
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((r < 0) | (r > CLASS_COUNT - 1) | (r != F.floor(r))).alias("out_of_range"),
    ).first()
    if stats["rows"] == 0:
        raise ValueError("No training rows left after dropping incomplete rows.")
    if stats["out_of_range"]:
        raise ValueError(
            f"{stats['out_of_range']} training rows have a rating outside 1-{CLASS_COUNT}."
        )


def check_classes(rows: DataFrame, label: str = "label") -> dict[int, int]:
    """Raise unless every label is a class 0-4 and each class has a row; return class counts."""
    r = F.col(label)
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((r < 0) | (r > CLASS_COUNT - 1) | (r != F.floor(r))).alias("out_of_range"),
        *[F.count_if(r == c).alias(f"class_{c}") for c in range(CLASS_COUNT)],
    ).first()
    if stats["rows"] == 0:
        raise ValueError("No training rows left after dropping incomplete rows.")
    if stats["out_of_range"]:
        raise ValueError(
            f"{stats['out_of_range']} training rows have a rating outside 1-{CLASS_COUNT}."
        )
    counts = {c: stats[f"class_{c}"] for c in range(CLASS_COUNT)}
    missing = [c + 1 for c, n in counts.items() if n == 0]
    if missing:
        raise ValueError(f"No training rows with rating {missing}.")
    return counts


def assemble_features(rows: DataFrame, output: str = "features") -> DataFrame:
    """Add the five features as one unscaled vector in fixed order."""
    return VectorAssembler(inputCols=FEATURES, outputCol=output).transform(rows)


def feature_array(vector: str = "features") -> Column:
    """A vector column as an array of doubles."""
    return vector_to_array(F.col(vector))


def split_hash(key: str | Column = "review_id", seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    Rows with the same key always land on the same side, whatever the partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_side(
    key: str | Column = "review_id", seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION
) -> Column:
    """'test' when the key's hash falls below ``test_fraction``, else 'train'."""
    return F.when(split_hash(key, seed) < F.lit(test_fraction), F.lit("test")).otherwise(
        F.lit("train")
    )


def train_test_split(
    rows: DataFrame,
    key: str = "review_id",
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
    mode: str = "hash",
) -> DataFrame:
    """Mark each row 'train' or 'test' in a ``split`` column.

    ``mode='hash'`` (the default) splits by a hash of the key, reproducible across runs and
    partitionings. ``mode='random'`` uses Spark's seeded ``randomSplit``, which needs no key
    but whose result depends on the input's partitioning.
    """
    if mode == "hash":
        return rows.withColumn("split", split_side(key, seed, test_fraction))
    if mode == "random":
        train, test = rows.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
        return train.withColumn("split", F.lit("train")).unionByName(
            test.withColumn("split", F.lit("test"))
        )
    raise ValueError(f"Unknown split mode {mode!r}.")
