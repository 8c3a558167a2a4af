"""Review topic messages: decoding payloads, publishing and reading the topic.

A message is a record shaped like a Kafka record (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``) whose ``value`` is a UTF-8 JSON object of review
fields. With Kafka brokers the topic is read and written through Spark's Kafka connector;
without them a folder of Parquet files with the same columns serves as the topic, so the same
jobs run offline.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.schema import MESSAGE_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from reviewlake.session import path_exists

log = logging.getLogger(__name__)


def payload_text(value: str | Column = "value") -> Column:
    """The message payload decoded as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


# A payload is parsed as the first element of an array that ends with a marker object. Text after
# the payload's own end then shows: it breaks the array, adds elements to it, or cuts the marker off.
_END_MARKER = "_end_of_payload"
_PARSE_SCHEMA = T.ArrayType(
    T.StructType(RAW_SCHEMA.fields + [T.StructField(_END_MARKER, T.StringType())])
)
_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Everything up to the next bare number: whole strings and other characters. All repetitions are
# possessive, so long texts full of escapes neither backtrack nor nest.
_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])"
_MAY_HAVE_NUMBER = r"[:,\[][ \t\r\n]*+-?+[0-9]"


def quote_numbers(json_text: Column) -> Column:
    """Put quotes around the bare numbers of a JSON text, so that parsing keeps them as written.

    Numbers inside strings stay as they are, and so does whatever is not a valid number.
    """
    quoted = F.regexp_replace(json_text, "(?s)" + _BEFORE_NUMBER + _NUMBER, '$1"$2"')
    return F.when(json_text.rlike(_MAY_HAVE_NUMBER), quoted).otherwise(json_text)


def parse_payloads(
    messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, Column]:
    """Parse every payload once; return the parsed rows and a column telling JSON objects apart.

    The rows hold the ``keep`` columns and ``_review``, the fifteen fields, which is NULL unless
    the payload is exactly one JSON object. The payload is parsed inside a one-row generator:
    Catalyst never copies a generator's output into the filters and projections above it, so steps
    such as dropping incomplete rows read the parsed struct instead of parsing the payload again
    for every field they test. The returned column is true exactly for payloads that are JSON
    objects; malformed or cut-off JSON, text after the object, arrays, ``null``, empty text and
    NULL give false.
    """
    wrapped = F.concat(
        F.lit("["), quote_numbers(payload_text(value)), F.lit(f',{{"{_END_MARKER}":""}}]')
    )
    parsed = messages.select(
        *keep,
        F.inline(F.array(F.struct(F.from_json(wrapped, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_parts")))),
    )
    whole = (F.size("_parts") == 2) & F.get("_parts", F.lit(1)).getField(_END_MARKER).isNotNull()
    review = F.when(whole, F.get("_parts", F.lit(0)))
    return parsed.select(*keep, review.alias("_review")), F.col("_review").isNotNull()


def decode_reviews(
    messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """Decode each message into the fifteen raw review fields, as strings.

    A string member gives its text unchanged and a number member its JSON text ('5'); a null or
    absent member gives NULL; other members are ignored and names match exactly. When the payload
    is not a JSON object every field is NULL. One row per message, repeated payloads included,
    with the ``keep`` columns in front. Each payload is parsed once (see ``parse_payloads``).
    """
    parsed, _ = parse_payloads(messages, value, keep)
    return parsed.select(
        *keep, *[F.col("_review").getField(f).alias(f) for f in RAW_FIELDS]
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read a whole topic as a batch DataFrame of records."""
    if bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", "true")
            .load()
        )
    if folder is None:
        raise ValueError("Give either Kafka bootstrap servers or a topic folder.")
    return spark.read.parquet(folder).where(F.col("topic") == topic)


def read_topic_stream(
    spark: SparkSession,
    topic: str | None = None,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the review topic as a streaming DataFrame of records.

    With Kafka, ``starting_offsets`` ('earliest', 'latest' or a JSON offset map) decides where a
    new query starts; a restarted query always resumes from its checkpoint. Without Kafka,
    ``path`` is a folder or glob of Parquet files in the record shape; every file present is
    read once, in arrival order, and files added later are picked up by later triggers.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return reader.load()
    if path is None:
        raise ValueError("Give either Kafka bootstrap servers or a message path.")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(path)
    return stream.where(F.col("topic") == topic) if topic else stream


def publish(
    records: DataFrame,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> None:
    """Publish records with a ``value`` column (and optional ``headers``) to a topic, keyless.

    With Kafka the write uses ``acks=all``, gzip compression and idempotent retries, and returns
    only after every record is acknowledged; a failed send fails the job. Without Kafka the
    records are appended to a folder of Parquet files in the record shape, which is complete once
    the write returns; their offsets go on from the largest one there, so only one writer may publish
    to a folder at a time. Records are written in parallel by partition, so no file order is kept.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if "headers" in records.columns:
        cols.append(F.col("headers"))
    out = records.select(*cols)
    if bootstrap_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.retries", "3")
            .option("kafka.enable.idempotence", "true")
            .option("kafka.compression.type", "gzip")
            .save()
        )
        return
    if folder is None:
        raise ValueError("Give either Kafka bootstrap servers or a topic folder.")
    spark = records.sparkSession
    used = spark.read.parquet(folder).agg(F.max("offset")).first()[0] if path_exists(spark, folder) else None
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # counts within a partition
    (
        out.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (row + F.lit(-1 if used is None else used) + 1).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            *(["headers"] if "headers" in out.columns else []),
        )
        .write.mode("append")
        .parquet(folder)
    )


def header_value(name: str, headers: str = "headers") -> Column:
    """The text of the record header ``name``, or NULL when the record lacks it."""
    match = F.filter(F.col(headers), lambda h: h.getField("key") == F.lit(name))
    return F.element_at(match, 1).getField("value").cast("string")


def payload_repeats(messages: DataFrame) -> DataFrame:
    """Per topic: messages, distinct payloads, and messages repeating an earlier payload.

    Payloads are compared by their SHA-256 digest, so only 32 bytes per message are shuffled
    instead of whole payloads; a digest collision between different payloads is not a practical
    concern. Payloads repeated many times are combined inside each task before the shuffle.
    """
    per_payload = messages.groupBy("topic", F.sha2(F.col("value"), 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return per_payload.groupBy("topic").agg(
        F.sum("copies").cast("bigint").alias("messages"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_payloads"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_messages"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("repeated_payloads"),
        F.max("copies").cast("bigint").alias("max_copies"),
    )
