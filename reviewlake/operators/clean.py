"""From raw review fields to typed silver rows.

The same functions serve the batch backfill, the topic stream and the TSV loader, so every path
into silver cleans alike. Incomplete rows are dropped *before* any conversion: a rating such as
'x' is present, so the row is kept and its rating becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.dates import strict_date
from reviewlake.functions.numbers import lenient_int
from reviewlake.functions.text import char_length
from reviewlake.schema import INTEGER_FIELDS, RAW_FIELDS, REQUIRED_FIELDS
from reviewlake.sources.messages import parse_payloads

# Order in which the missing fields of a rejected message are named.
_REJECT_ORDER = ("review_id", "product_id", "star_rating", "review_body")


def drop_incomplete(decoded: DataFrame) -> DataFrame:
    """Keep rows whose review id, product, rating and body are all present (not NULL).

    The empty string and blank text are present, so such rows stay.
    """
    return decoded.dropna(subset=REQUIRED_FIELDS)


def typed_columns() -> list:
    """The sixteen silver columns as expressions over the fifteen raw text fields."""
    cols = []
    for name in RAW_FIELDS:
        if name in INTEGER_FIELDS:
            cols.append(lenient_int(name).alias(name))
        elif name == "review_date":
            cols.append(strict_date(name).alias(name))
        else:
            cols.append(F.col(name))
    cols.append(char_length("review_body").alias("review_length"))
    return cols


def to_silver(decoded: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Typed silver rows from decoded raw fields: drop incomplete rows, convert, add length.

    Ratings and votes are read leniently as integers and dates strictly as 'yyyy-MM-dd'; a value
    that does not convert becomes NULL. ``review_length`` counts the body's code points,
    untrimmed. Repeated inputs stay repeated. ``keep`` names further columns placed in front.
    """
    return drop_incomplete(decoded).select(*keep, *typed_columns())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no silver row, with the reason and the untouched payload.

    ``reason`` is 'not_object' when the payload is not one JSON object, else 'incomplete';
    ``missing_fields`` names the required fields that are NULL, in fixed order. Blank text is
    present, and values that do not convert are no reason to reject. Repeated messages each count.
    """
    parsed, is_object = parse_payloads(messages, keep=("partition", "offset", "value"))
    missing = F.array_compact(
        F.array(*[F.when(F.col("_review").getField(f).isNull(), F.lit(f)) for f in _REJECT_ORDER])
    )
    return parsed.select(
        "partition",
        "offset",
        F.when(is_object, "incomplete").otherwise("not_object").alias("reason"),
        missing.alias("missing_fields"),
        "value",
    ).where(F.size("missing_fields") > 0)


def reconcile(messages: DataFrame, value: str = "value") -> DataFrame:
    """Account for every message in one pass: not an object, incomplete, or written to silver.

    Among the rows written to silver it also counts NULL ratings, NULL votes and NULL dates after
    conversion. One output row; ``messages = not_object + incomplete + silver_rows``.
    """
    parsed, object_test = parse_payloads(messages, value)
    fields = parsed.select(
        object_test.alias("is_object"), *[F.col("_review").getField(f).alias(f) for f in RAW_FIELDS]
    )
    is_object = F.col("is_object")
    complete = is_object
    for f in REQUIRED_FIELDS:
        complete = complete & F.col(f).isNotNull()
    rating = lenient_int("star_rating")
    helpful = lenient_int("helpful_votes")
    total = lenient_int("total_votes")
    date = strict_date("review_date")
    return fields.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~is_object).alias("not_object"),
        F.count_if(is_object & ~complete).alias("incomplete"),
        F.count_if(complete).alias("silver_rows"),
        F.count_if(complete & rating.isNull()).alias("null_rating"),
        F.count_if(complete & (helpful.isNull() | total.isNull())).alias("null_votes"),
        F.count_if(complete & date.isNull()).alias("null_date"),
    )
