"""Column names, schemas and fixed orders shared by every stage."""

from pyspark.sql import types as T

# The fifteen raw review fields, in the order a review file lists them.
RAW_FIELDS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# Fields that must be present for a review to be kept.
REQUIRED_FIELDS = ["review_id", "product_id", "star_rating", "review_body"]

# Raw fields converted to integers on the way to silver.
INTEGER_FIELDS = ["star_rating", "helpful_votes", "total_votes"]

_SILVER_TYPES = {
    "star_rating": T.IntegerType(),
    "helpful_votes": T.IntegerType(),
    "total_votes": T.IntegerType(),
    "review_date": T.DateType(),
}

SILVER_FIELDS = RAW_FIELDS + ["review_length"]

SILVER_SCHEMA = T.StructType(
    [T.StructField(name, _SILVER_TYPES.get(name, T.StringType()), True) for name in RAW_FIELDS]
    + [T.StructField("review_length", T.IntegerType(), True)]
)

# The five model features, in the order they enter the feature vector.
FEATURES = [
    "review_word_count",
    "helpfulness_ratio",
    "headline_length",
    "is_verified",
    "is_long_review",
]

GOLD_FIELDS = ["star_rating"] + FEATURES

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("star_rating", T.IntegerType(), True),
        T.StructField("review_word_count", T.IntegerType(), True),
        T.StructField("helpfulness_ratio", T.DoubleType(), True),
        T.StructField("headline_length", T.IntegerType(), True),
        T.StructField("is_verified", T.IntegerType(), True),
        T.StructField("is_long_review", T.IntegerType(), True),
    ]
)

# Star ratings 1-5 map to class labels 0-4.
CLASS_COUNT = 5

# Shape of a record read from, or written to, the review topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

MESSAGE_HEADER_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("value", T.BinaryType(), True),
        ]
    )
)
